"""Hard negatives against a brute-force version, on small rows made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from bramble.llm import hard_negatives

SCHEMA = "id long, label int, vector array<double>"


def brute_force(rows: list[tuple], width: int) -> list[tuple]:
    kept = [(i, label, np.array([*v, *[0.0] * (width - len(v))])) for i, label, v in rows
            if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for anchor, own, vector in kept:
        if anchor % 10:
            continue
        scored = sorted((-int(vector @ v), i, label) for i, label, v in kept if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == own][:5]:
            fitting = [(i, -m) for m, i, label in scored if label != own and -80 * minus <= -100 * m <= -100 * minus][:5]
            out += [(anchor, positive, rank, i, -minus, score) for rank, (i, score) in enumerate(fitting, 1)]
    return sorted(out)


def made_up_rows() -> list[tuple]:
    rng = np.random.default_rng(3)
    points = np.floor(rng.standard_normal((300, 24)) * 16 + 6)
    points[50:90] = points[0] + rng.integers(-2, 3, (40, 24))
    points[100:130] = points[10]  # ties
    rows = [(i, i % 3, p.tolist()) for i, p in enumerate(points)]
    odd = [None, [], [float("nan")] * 24, [None] * 24, [float("inf")] + [0.0] * 23, [40.0] * 5, [0.0] * 24]
    rows += [(1000 + 10 * i, 1, v) for i, v in enumerate(odd)] + [(2000, None, points[0].tolist()), (None, 1, points[0].tolist())]
    return rows + [rows[20], rows[51], rows[51]]


@pytest.mark.parametrize("group_rows", [40, 4096])
def test_against_brute_force(spark, monkeypatch, group_rows):
    monkeypatch.setattr(hard_negatives, "LEAST_GROUP_ROWS", group_rows)
    monkeypatch.setattr(hard_negatives, "RUN_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 7)
    rows = made_up_rows()
    got = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), "id", "label", "vector", F.col("id") % 10 == 0)
    expected = brute_force(rows, 24)
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 100


def test_bounds_hold_at_every_level():
    rng = np.random.default_rng(4)
    left, right = rng.standard_normal((30, 50)), rng.standard_normal((40, 50)) + 1
    for (means, spread), (other_means, other_spread) in zip(hard_negatives.summaries(left), hard_negatives.summaries(right)):
        middle, off = means @ other_means.T, spread @ other_spread.T
        assert (abs(left @ right.T - middle) <= off + 1e-9).all()


def test_empty_and_lone_label(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(none, "id", "label", "vector", F.lit(True)).count() == 0
    lone = spark.createDataFrame([(i, 1, [1.0, 2.0]) for i in range(4)], SCHEMA)
    assert hard_negatives.mine(lone, "id", "label", "vector", F.lit(True)).count() == 0
