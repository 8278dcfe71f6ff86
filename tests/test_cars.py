import numpy as np
import pytest
from pyspark.sql import functions as F

from bramble.plans import cars
from bramble.sources.schemas import CAR_CATEGORICAL, CAR_NUMERIC
from tests.oracle import assert_matches

CASES = [
    (cars.car_ingest, cars.CAR_INGEST_SQL),
    (cars.holdout_split, cars.HOLDOUT_SPLIT_SQL),
    (cars.kfold_blocks, cars.KFOLD_BLOCKS_SQL),
    (cars.ordered_slice, cars.ORDERED_SLICE_SQL),
    (cars.zscore_columns, cars.ZSCORE_COLUMNS_SQL),
    (cars.embedding_info, cars.EMBEDDING_INFO_SQL),
    (cars.label_encode, cars.LABEL_ENCODE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_car_job_matches_reference_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), sql, data_dir)


def _numpy_ols(rows):
    x = np.array([[r[c] for c in CAR_NUMERIC] for r in rows], dtype=float)
    y = np.array([r["price"] for r in rows], dtype=float)
    a = np.column_stack([np.ones(len(x)), x])
    return np.linalg.lstsq(a, y, rcond=None)[0]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_linear_regression_matches_numpy(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r["term"]: r["coefficient"] for r in cars.linear_regression(spark, data_dir).collect()}
    rows = [r for r in cars.valid_cars(spark, data_dir).collect() if all(r[c] is not None for c in CAR_NUMERIC)]
    want = _numpy_ols(rows)
    assert list(got) == ["intercept"] + CAR_NUMERIC
    assert np.allclose([got["intercept"]] + [got[c] for c in CAR_NUMERIC], want, rtol=1e-6, atol=1e-8)


def test_car_price_linear_reports_both_splits(spark, sf_small):
    res = {r["split"]: r for r in cars.car_price_linear(spark, sf_small).collect()}
    assert set(res) == {"train", "test"}
    total = sum(r["rows"] + r["skipped"] for r in res.values())
    assert total == cars.valid_cars(spark, sf_small).count()
    assert res["test"]["rows"] + res["test"]["skipped"] == int(np.ceil(0.25 * total))
    assert 0 < res["train"]["mse"] and 0 < res["test"]["mae"]


def test_quote_pricing_is_null_exactly_when_a_feature_is(spark, sf_small):
    priced = {r["carid"]: r["predicted_price"] for r in cars.car_quote_pricing(spark, sf_small).collect()}
    quotes = cars.read_table(spark, sf_small, "car_quotes").collect()
    assert len(priced) == len(quotes)
    for q in quotes:
        assert (priced[q["carid"]] is None) == any(q[c] is None for c in CAR_NUMERIC)


def test_one_hot_and_preprocessor_agree(spark, sf_small):
    oh = cars.one_hot_encode(spark, sf_small)
    assert oh.count() == 7 * (cars.read_table(spark, sf_small, "cars").count()
                              + cars.read_table(spark, sf_small, "car_quotes").count())
    # Sold cars always find their category.
    assert oh.where((F.col("source") == "cars") & F.col("slot").isNull()).count() == 0
    slots = {}
    for r in oh.collect():
        if r["slot"] is not None:
            slots.setdefault((r["source"], r["carid"]), set()).add(r["offset"] + r["slot"])
    feats = cars.column_preprocessor(spark, sf_small).collect()
    widths = {len(r["features"]) for r in feats}
    assert len(widths) == 1
    for r in feats[:200]:
        hot = {i for i, v in enumerate(r["features"][:-27]) if v == 1.0}
        assert hot == slots.get((r["source"], r["carid"]), set())
    # Categories are numbered without gaps, in code point order, null last.
    per_col = {}
    for r in oh.where(F.col("source") == "cars").select("column", "value", "slot").distinct().collect():
        per_col.setdefault(r["column"], []).append((r["slot"], r["value"]))
    for col in CAR_CATEGORICAL:
        ordered = [v for _, v in sorted(per_col[col])]
        non_null = [v for v in ordered if v is not None]
        assert non_null == sorted(non_null)
        assert ordered[: len(non_null)] == non_null


def test_pair_grid_shape(spark, sf_small):
    grid = cars.pair_grid(spark, sf_small)
    assert grid.count() == 100 * 28 * 28
    assert grid.where(F.col("y_column").isNull()).count() == 100 * 28


def test_sample_is_reproducible_and_exact(spark, sf_small):
    a = sorted(r["carid"] for r in cars.sample_n(spark, sf_small, 37, seed=5).collect())
    b = sorted(r["carid"] for r in cars.sample_n(spark, sf_small, 37, seed=5).collect())
    assert a == b and len(set(a)) == 37
