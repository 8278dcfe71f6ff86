"""Exact search for the highest inner products with a pivot-distance index.

One more component gives all vectors the same length, after which the highest inner product is
the smallest distance. Each vector is keyed by its nearest pivot and its distance from it; the
index is sorted by both, so neighbouring rows form annuli around a pivot. A query visits annuli
from the nearest on. By the triangle inequality no vector of an annulus is nearer to the query
than the gap between the annulus and the query's own distance from the pivot, and once that gap
exceeds the distance of the query's k-th best, the rest of the annuli are skipped.

Queries and index rows meet in blocks: each pair of a query block and a few index slabs is one
group of a shuffle, from which only the best k of each query go on. Pivots are a bounded sample
of the vectors; they decide what can be skipped, never what is found.

Null vectors and vectors with null or non-finite components take no part, nor do vectors of
another size than most. Repeated ids are separate rows to be found, but no row is found for its own
id. An id that repeats among the queries is one query, with the smallest of its vectors.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.llm.corpus import read_corpus
from bramble.llm.vectors import common_size, matrix, pack, unpack, usable
from bramble.operators.materialize import Outputs

PIVOTS = 64
SLAB_ROWS = 4096
QUERY_ROWS = 4096
SLABS_A_GROUP = 4
ANNULUS_ROWS = 256


class Best:
    """The k best rows found so far for each query of a block: highest score, then smallest id."""

    def __init__(self, queries: np.ndarray, k: int):
        self.queries, self.k = queries, k
        self.found = np.zeros((3, 0))  # query number, score, id
        self.least = np.full(len(queries), -np.inf)  # score that a row must reach to be among them

    def offer(self, numbers: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` has a row for each query number and a column for each id."""
        row, column = np.nonzero(scores >= self.least[numbers, None])
        other = self.queries[numbers[row]] != ids[column]
        row, column = row[other], column[other]
        new = np.array([numbers[row], scores[row, column], ids[column]], object if len(ids) and abs(ids).max() >> 53 else float)
        found = np.hstack([self.found, new])
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        number = found[0].astype(np.int64)
        first = np.searchsorted(number, number)
        place = np.arange(len(number)) - first
        self.found = found[:, place < self.k]
        full = place == self.k - 1
        self.least[number[full]] = found[1, full].astype(float)


def key_step(length: float) -> float:
    """Room for the distances from one pivot in the keys: a power of two, so that keys split exactly."""
    return 2.0 ** math.ceil(math.log2(length * 4))


def search_slab(best: Best, queries: np.ndarray, to_pivots: np.ndarray, length: float, slab: tuple) -> None:
    """Offer a slab's rows to all queries, annulus by annulus, leaving out what cannot matter.

    Slab keys hold the pivot's number times the key step plus the distance from it.
    """
    ids, keys, rows = slab
    pivot, distance = np.divmod(keys, key_step(length))
    edges = np.union1d(np.arange(0, len(ids), ANNULUS_ROWS), np.flatnonzero(np.diff(pivot)) + 1)
    ends = np.append(edges[1:], len(ids))
    own = to_pivots[:, pivot[edges].astype(int)]
    gaps = np.maximum(distance[edges] - own, own - distance[ends - 1]).clip(0)
    squares = (queries ** 2).sum(1) + length ** 2
    for i in np.argsort(gaps.mean(0), kind="stable"):
        reach = np.sqrt(np.maximum(squares - 2 * best.least, 0))
        near = np.flatnonzero(gaps[:, i] <= reach * (1 + 1e-9) + 1e-6 * length)
        if len(near):
            a, b = edges[i], ends[i]
            best.offer(near, queries[near] @ rows[a:b].T, ids[a:b])


def top_products(vectors: DataFrame, key: str, vector: str, is_query: Column, k: int) -> DataFrame:
    """Columns query_id, rank, id and score: the k highest inner products of each query row.

    Components must be whole numbers small enough for doubles to add up their products exactly.
    """
    spark = vectors.sparkSession
    outputs = Outputs(spark, "pivot_search")
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                          is_query.alias("query")).where(usable("vector") & F.col("id").isNotNull())
    size = common_size(rows, "vector")
    rows = rows.where(F.size("vector") == size)
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    sums = rows.agg(F.max(norm).alias("longest"), F.count("*").alias("rows"), F.count_if("query").alias("queries")).first()
    if not sums["queries"]:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    length = max(math.sqrt(sums["longest"]), 1.0)
    sample = rows.orderBy(F.xxhash64("id"), "id").select("vector").limit(PIVOTS).collect()
    pivots = np.array([r["vector"] for r in sample])

    def distances(points: np.ndarray, heights: np.ndarray) -> np.ndarray:
        tops = np.sqrt(np.maximum(length ** 2 - (pivots ** 2).sum(1), 0))
        squares = (points ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * points @ pivots.T
        return np.sqrt(np.maximum(squares + (heights[:, None] - tops) ** 2, 0))

    def key_by_pivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch["vector"], size)
            far = distances(points, np.sqrt(np.maximum(length ** 2 - (points ** 2).sum(1), 0)))
            nearest = far.argmin(1)
            keys = nearest * key_step(length) + far[np.arange(len(far)), nearest]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(keys, pa.float64()), batch["vector"]],
                                             ["id", "key", "vector"])

    keyed = rows.select("id", "vector").mapInArrow(key_by_pivot, "id long, key double, vector array<double>")
    in_order = keyed.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    slabs = outputs.write(pack(in_order, size, SLAB_ROWS), "index")
    blocks = -(-sums["queries"] // QUERY_ROWS)
    asked = rows.where("query").groupBy("id").agg(F.min("vector").alias("vector"))
    queries = asked.select("id", F.lit(0.0).alias("key"), "vector").repartition(blocks, "id")
    queries = outputs.write(pack(queries, size, QUERY_ROWS), "queries")
    numbers = queries.select("slab").distinct()  # one row per query block

    groups = max(1, sums["rows"] // (SLAB_ROWS * SLABS_A_GROUP))
    left = queries.select(F.col("slab").alias("block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"),
                          F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    right = slabs.withColumn("group", F.pmod(F.hash("slab"), F.lit(groups)))
    listed = numbers.agg(F.collect_list("slab").alias("blocks"))
    right = right.join(F.broadcast(listed)).withColumn("block", F.explode("blocks")).drop("blocks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist())
        for _, group in itertools.groupby(met, key=lambda r: (r["block"], r["group"])):
            best = None
            for r in group:
                if best is None:
                    ids, _, points = unpack(r["query_ids"], b"", r["query_vectors"])
                    best, to_pivots = Best(ids, k), distances(points, np.zeros(len(points)))
                search_slab(best, points, to_pivots, length, unpack(r["ids"], r["keys"], r["vectors"]))
            number, score, found = best.found
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[number.astype(np.int64)]), pa.array(found.astype(np.int64)),
                 pa.array(score.astype(np.int64))], ["query_id", "id", "score"])

    met = left.join(right, ["block", "group"]).sortWithinPartitions("block", "group")
    partial = met.mapInArrow(search, "query_id long, id long, score long")
    order = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "id")))
    return (partial.groupBy("query_id").agg(F.slice(order, 1, k).alias("best"))
            .select("query_id", F.posexplode("best").alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "hit.id", (-F.col("hit.minus")).alias("score")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, in whole steps of 1/256, of every fiftieth embedding among all others."""
    rows = read_corpus(spark, data_dir, "embeddings", "vec_id", "embedding")
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    usable_steps = F.when(usable("embedding"), steps)
    found = top_products(rows.select("vec_id", usable_steps.alias("steps")), "vec_id", "steps", F.col("vec_id") % 50 == 0, 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
