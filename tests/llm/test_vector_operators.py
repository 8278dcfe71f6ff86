"""Vector operators against brute-force versions, on small rows made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from bramble.llm import pivot_search, subspace_join

ODD = [None, [], [float("nan")] * 8, [None] * 8, [1.0] * 3, [0.0] * 8]


def vectors(spark):
    rng = np.random.default_rng(5)
    points = rng.standard_normal((150, 8))
    points[40:60] = points[0] + rng.standard_normal((20, 8)) * 0.15
    points[60:70] = points[1]
    listed = [[float(np.float32(x)) for x in p] for p in points] + ODD
    return np.array(listed[:150]), spark.createDataFrame(list(enumerate(listed)), "id long, vector array<float>")


def test_search_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "SLAB_ROWS", 40)
    monkeypatch.setattr(pivot_search, "ANNULUS_ROWS", 8)
    points, df = vectors(spark)
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * 16).cast("double"))
    found = pivot_search.top_products(df.select("id", F.when(F.size("vector") == 8, whole).alias("vector")), "id", "vector",
                                      F.col("id") % 10 == 0, 5).collect()
    steps = np.floor(points * 16)
    ids = np.arange(len(points))
    # The zero vector is a row like any other here: it has an inner product with every query.
    steps, ids = np.vstack([steps, np.zeros(8)]), np.append(ids, 155)
    expected = set()
    for q in range(0, 150, 10):
        scores = steps @ steps[q]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:5]
        expected |= {(q, rank + 1, int(ids[i]), int(scores[i])) for rank, i in enumerate(order)}
    assert {tuple(r) for r in found} == expected


def test_a_repeated_query_is_asked_once(spark):
    rows = [(0, [3.0, 1.0]), (0, [3.0, 1.0]), (0, [9.0, 1.0]), (1, [2.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0])]
    df = spark.createDataFrame(rows, "id long, vector array<double>")
    found = pivot_search.top_products(df, "id", "vector", F.col("id") == 0, 5).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 6), (0, 2, 2, 3), (0, 3, 2, 3)]


def test_links_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(subspace_join, "SLAB_ROWS", 40)
    points, df = vectors(spark)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    label = np.arange(len(points))
    for _ in label:
        label = np.minimum(label, np.where(linked, label, len(label)).min(1))
    expected = {i: (int(linked[i].sum()), int(label[i])) for i in range(len(points))}
    expected |= {150 + i: (0, 150 + i) for i in range(len(ODD))}
    got = {r.key: (r.n_links, r.component_id) for r in subspace_join.link_near(df, "id", "vector").collect()}
    assert got == expected and max(n for n, _ in got.values()) > 9


def test_empty_tables(spark):
    _, df = vectors(spark)
    none = df.where("false")
    assert pivot_search.top_products(none, "id", "vector", F.lit(True), 5).count() == 0
    assert subspace_join.link_near(none, "id", "vector").count() == 0
