"""Hard negatives for contrastive training, found exactly by filtering on segment summaries.

An anchor's positives are the rows of its own label with the highest inner products. Its hard negatives
are rows of other labels that score almost as high as a positive: at most its score, and at least a
given share of it.

Every vector is cut into segments, of which the mean and the deviation are kept. Over one segment, the
inner product of two vectors is the product of the means plus at most, and minus at most, the product of
the deviations (times the segment's length; the inequality of Cauchy and Schwarz for the centred parts).
A block of anchors meets a run of rows first with one segment each, then with more and shorter ones; only
anchors and rows that can still matter to each other go on to the next level, and the last get exact scores.

The rows are dealt to groups that fit in a task's memory and stay there, sorted by label and mean. Copies
of the anchors stream past each group, so the data moved is the table once and the anchors once per group.

Rows with a null id or label, a null vector, or a null or non-finite component take no part. A vector
shorter than the longest counts as ending in zeros. Repeated ids are rows of their own: an anchor
delivered twice is answered twice, but no row is found for its own id. Ties go to the smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bramble.llm.corpus import read_corpus
from bramble.llm.pivot_search import Best
from bramble.llm.vectors import matrix
from bramble.operators.materialize import Outputs

SEGMENTS = (1, 4, 16)
GROUP_BYTES = 64 << 20
LEAST_GROUP_ROWS = 4096
RUN_ROWS = 1024
BLOCK_ROWS = 1024
FOUND = "ask long, place int, id long, score long"


def finite(vector: str) -> Column:
    """Whether a vector is there and holds only finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)), F.lit(False))


def summaries(points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each level, every row's segment means and deviations, both times the root of the segment's length."""
    levels = []
    for count in SEGMENTS:
        parts = np.array_split(points, min(count, points.shape[1]), axis=1)
        means = np.stack([p.mean(1) for p in parts], 1)
        spread = np.stack([np.linalg.norm(p - p.mean(1, keepdims=True), axis=1) for p in parts], 1)
        levels.append((means * np.sqrt([p.shape[1] for p in parts]), spread))
    return levels


class Rows:
    """Rows of one group with their summaries, in an order that puts similar ones together."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        order = np.lexsort((points.mean(1), labels))
        self.ids, self.labels, self.points = ids[order], labels[order], points[order]
        self.levels = summaries(self.points)


def search(rows: Rows, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, low: np.ndarray, high: np.ndarray,
           same_label: bool, k: int) -> np.ndarray:
    """The k best rows for each anchor and each of its score ranges ``low`` to ``high`` (anchors x ranges).

    Returns columns of (anchor number * ranges + range number, score, id).
    """
    ranges = low.shape[1]
    best = Best(np.repeat(ids, ranges), k)
    best.least = low.ravel().copy()
    levels = summaries(points)
    slack = 1e-9 * np.linalg.norm(points, axis=1).max(initial=0) * np.linalg.norm(rows.points, axis=1).max(initial=0)
    for start in range(0, len(rows.ids), RUN_ROWS):
        anchors, met = np.arange(len(ids)), np.arange(start, min(start + RUN_ROWS, len(rows.ids)))
        least, most = best.least.reshape(-1, ranges).min(1) - slack, high.max(1) + slack
        for (means, spread), (row_means, row_spread) in zip(levels, rows.levels):
            middle, off = means[anchors] @ row_means[met].T, spread[anchors] @ row_spread[met].T
            possible = (labels[anchors, None] == rows.labels[met]) == same_label
            possible &= (middle + off >= least[anchors, None]) & (middle - off <= most[anchors, None])
            anchors, met = anchors[possible.any(1)], met[possible.any(0)]
        if not len(anchors):
            continue
        scores = points[anchors] @ rows.points[met].T
        allowed = (labels[anchors, None] == rows.labels[met]) == same_label
        for i in range(ranges):
            fits = allowed & (scores <= high[anchors, i, None])
            best.offer(anchors * ranges + i, np.where(fits, scores, -np.inf), rows.ids[met])
    return best.found


def _best_in_ranges(rows: DataFrame, anchors: DataFrame, groups: int, width: int, same_label: bool, k: int) -> DataFrame:
    """Columns ask, place, id, score and rank: the k best rows for each range (``low``, ``high``) of each anchor."""
    none = F.lit(None).cast("array<double>")
    held = rows.select((F.monotonically_increasing_id() % groups).cast("int").alias("group"), F.lit(None).cast("long").alias("ask"),
                       "id", "label", "vector", none.alias("low"), none.alias("high"))
    passing = anchors.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).select(*held.columns)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored, index = [], None
        for batch in batches:
            first = batch["ask"].null_count  # rows come before anchors
            if first:
                part = batch.slice(0, first)
                stored.append((part["id"].to_numpy(), part["label"].to_numpy(), matrix(part["vector"], width)))
            if stored and index is None and first < batch.num_rows:
                index = Rows(*[np.concatenate(c) for c in zip(*stored)])
                stored.clear()
            for start in range(first, batch.num_rows if index else 0, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                lows, highs = block["low"].to_pylist(), block["high"].to_pylist()
                ranges = max(map(len, lows))
                low = np.array([r + [np.inf] * (ranges - len(r)) for r in lows])
                high = np.array([r + [-np.inf] * (ranges - len(r)) for r in highs])
                number, score, found = search(index, block["id"].to_numpy(), block["label"].to_numpy(), matrix(block["vector"], width),
                                              low, high, same_label, k)
                number = number.astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["ask"].to_numpy()[number // ranges]), pa.array((number % ranges).astype(np.int32)),
                     pa.array(found.astype(np.int64)), pa.array(score.astype(np.int64))], ["ask", "place", "id", "score"])

    dealt = held.unionByName(passing).repartitionById(groups, F.col("group")).sortWithinPartitions(F.asc_nulls_first("ask"))
    order = Window.partitionBy("ask", "place").orderBy(F.desc("score"), "id")
    return dealt.mapInArrow(meet, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, key: str, label: str, vector: str, is_anchor: Column, positives: int = 5, negatives: int = 5,
         least_percent: int = 80) -> DataFrame:
    """Columns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``label`` is a number. Components must be whole numbers small enough for doubles to add up their products exactly.
    """
    spark = vectors.sparkSession
    outputs = Outputs(spark, "hard_negatives")
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("double").alias("label"),
                          F.col(vector).cast("array<double>").alias("vector"), is_anchor.alias("anchor"))
    rows = rows.where(finite("vector") & F.col("id").isNotNull() & F.col("label").isNotNull())
    sums = rows.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")).first()
    width = max(sums["width"] or 0, 1)
    zeros = F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))
    rows = rows.withColumn("vector", F.when(F.size("vector") == width, F.col("vector")).otherwise(F.concat("vector", zeros)))
    fitting = math.ceil(sums["rows"] * width * 8 / GROUP_BYTES)
    groups = max(fitting, min(spark.sparkContext.defaultParallelism, math.ceil(sums["rows"] / LEAST_GROUP_ROWS)), 1)

    asked = outputs.write(rows.where("anchor").select(F.monotonically_increasing_id().alias("ask"), "id", "label", "vector"), "anchors")
    anywhere = asked.withColumns({"low": F.array(F.lit(-1e300)), "high": F.array(F.lit(1e300))})
    near = outputs.write(_best_in_ranges(rows, anywhere, groups, width, True, positives), "positives")
    listed = near.groupBy("ask").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    ranged = asked.join(listed, "ask").withColumns({
        "low": F.transform("positives", lambda p: F.ceil(p.score * least_percent / 100).cast("double")),
        "high": F.transform("positives", lambda p: p.score.cast("double"))})
    found = _best_in_ranges(rows, ranged, groups, width, False, negatives)
    sides = near.select("ask", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (found.join(sides, ["ask", "place"]).join(asked.select("ask", F.col("id").alias("anchor_id")), "ask")
            .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, in whole steps of 1/256; every seventh row carries the next label."""
    rows = read_corpus(spark, data_dir, "embeddings", "vec_id", "embedding", "label")
    steps = F.when(finite("embedding"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine(rows.select("vec_id", label.alias("label"), steps.alias("steps")), "vec_id", "label", "steps", F.col("vec_id") % 100 == 0)
