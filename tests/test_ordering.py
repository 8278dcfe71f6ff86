import numpy as np
from pyspark.sql import functions as F

from bramble.operators import ordering, pca


def _texts(spark, n):
    """Values with a long common beginning, some beyond ASCII."""
    tail = F.when(F.col("id") % 10 == 0, F.concat(F.lit("é"), F.col("id"))).otherwise(F.col("id").cast("string"))
    return spark.range(n).select(F.concat(F.lit("a common beginning of many bytes/"), tail).alias("value"))


def test_strings_with_a_common_beginning_spread_over_ranges(spark):
    keyed = ordering._range_buckets(_texts(spark, 10_000), F.col("value"), [F.col("value")], 8)
    sizes = [r["count"] for r in keyed.groupBy("_bucket").count().collect()]
    assert len(sizes) == 8 and sum(sizes) == 10_000 and max(sizes) < 2_500


def test_string_positions_follow_byte_order(spark):
    texts = _texts(spark, 1_000).union(spark.createDataFrame([(None,), ("",), ("z",), ("𝒳",)], "value string"))
    got = ordering.with_position(texts, ["value"], "value", n_buckets=8).orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(1_004))
    values = [r["value"] for r in got]
    assert values == [None, *sorted((v for v in values if v is not None), key=lambda v: v.encode("utf-8"))]


def test_positions_of_an_empty_table_and_of_one_value(spark):
    none = spark.createDataFrame([], "value string")
    assert ordering.with_position(none, ["value"], "value", n_buckets=8).count() == 0
    same = spark.range(5).select(F.lit("x").alias("value"), "id")
    got = ordering.with_position(same, ["value", "id"], "value", n_buckets=8).collect()
    assert {r["id"]: r["position"] for r in got} == {i: i for i in range(5)}


def test_component_fit_over_many_partitions(spark):
    x = np.random.default_rng(5).normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5]
    rows = spark.createDataFrame([(v.tolist(),) for v in x], "v array<double>").repartition(70)
    model = pca.fit_pca(rows, "v", 6)
    assert model.n == 300 and np.allclose(model.mean, x.mean(axis=0))
    want = np.sort(np.linalg.eigvalsh(np.cov(x, rowvar=False)))[::-1]
    assert np.allclose(model.variances, want)
