"""Near-duplicate embeddings: a subspace pigeonhole join on cosine similarity.

Vectors of length one whose cosine reaches the threshold lie within a fixed distance. After a
rotation that spreads every direction over all components, the components are cut into blocks.
Two such vectors cannot exceed the proportional part of the squared distance in every block, so
each pair is found by a range join in at least one of them: rows are sorted by the block's first
component into slabs, and slabs whose ranges come near enough are compared within the block.
Candidates are then verified on whole vectors in double precision, and a pair counts in the
first block that admits it, so no link is missed or counted twice.

Equal vectors are one class with a number of copies. Tasks send on counts and, for each class,
one edge to its group's first member, never the pairs themselves.

Vectors that are null, zero, of another size than most, or that hold null or non-finite
components link with nothing and stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.llm.components import smallest_reachable
from bramble.llm.corpus import read_corpus
from bramble.llm.vectors import common_size, matrix, pack, unpack, usable
from bramble.operators.materialize import Outputs

COSINE = 0.9
BLOCKS = 4
SLAB_ROWS = 8192
_ROWS = 512  # rows compared at once


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(1).standard_normal((size, size)))[0]


def linked_pairs(x: np.ndarray, y: np.ndarray, cuts: list[slice], block: int, cosine: float,
                 same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of linked pairs that ``block`` admits and no earlier block does."""
    budgets = [(2 - 2 * cosine) * (c.stop - c.start) / x.shape[1] for c in cuts]
    a, b = x[:, cuts[block]].astype(np.float32), y[:, cuts[block]].astype(np.float32)
    ends = (b * b).sum(1)
    for at in range(0, len(x), _ROWS):
        part = a[at:at + _ROWS]
        near = part @ b.T * -2 + ends <= budgets[block] + 1e-4 - (part * part).sum(1)[:, None]
        rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        alike = x[at + rows] @ y[columns].T >= cosine
        i, j = np.nonzero(alike & near[np.ix_(rows, columns)])
        i, j = at + rows[i], columns[j]
        if same:
            i, j = i[i < j], j[i < j]
        for start in range(0, len(i), 100_000):
            p, q = i[start:start + 100_000], j[start:start + 100_000]
            squares = (x[p] - y[q]) ** 2
            admitted = np.stack([squares[:, c].sum(1) <= budget for c, budget in zip(cuts, budgets)])
            # Rounding may leave a pair at the very threshold without a block: the first takes it.
            admitted[0] |= ~admitted.any(0)
            first = admitted.argmax(0) == block
            yield p[first], q[first]


def _trees(links: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """For each of ``size`` nodes the smallest node that it reaches by the links."""
    label = np.arange(size)
    while True:
        before = label.copy()
        for i, j in links:
            low = np.minimum(label[i], label[j])
            np.minimum.at(label, i, low)
            np.minimum.at(label, j, low)
        label = label[label]
        if (label == before).all():
            return label


def link_near(vectors: DataFrame, key: str, vector: str, cosine: float = COSINE, blocks: int = BLOCKS) -> DataFrame:
    """For every row its key, n_links (other rows linked directly) and component_id."""
    outputs = Outputs(vectors.sparkSession, "subspace_join")
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"))
    sound = rows.where(usable("vector") & F.exists("vector", lambda x: x != 0))
    size = common_size(sound, "vector")
    if not size:
        return rows.select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    classes = outputs.write(sound.where(F.size("vector") == size).groupBy("vector").agg(
        F.min("key").alias("lowest"), F.count("*").alias("copies")).where("lowest IS NOT NULL"), "classes")
    edges = np.linspace(0, size, min(blocks, size) + 1).astype(int)
    cuts = [slice(a, b) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
    turned = rotation(size)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch["vector"], size)
            points = points / np.abs(points).max(1, keepdims=True)
            points = points / np.linalg.norm(points, axis=1, keepdims=True) @ turned
            lists = pa.FixedSizeListArray.from_arrays(pa.array(points.ravel()), size).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["lowest"], lists], ["id", "vector"])

    points = outputs.write(classes.select("lowest", "vector").mapInArrow(turn, "id long, vector array<double>"), "points")
    slabs = None
    for block, cut in enumerate(cuts):
        keyed = points.select("id", F.col("vector")[cut.start].alias("key"), "vector")
        packed = pack(keyed.repartitionByRange("key", "id").sortWithinPartitions("key", "id"), size, SLAB_ROWS)
        packed = packed.withColumn("block", F.lit(block))
        slabs = packed if slabs is None else slabs.unionByName(packed)
    slabs = outputs.write(slabs, "slabs")

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [np.frombuffer(k) for k in batch["keys"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["block"], batch["slab"], pa.array([k[0] for k in keys], pa.float64()),
                                              pa.array([k[-1] for k in keys], pa.float64())], ["block", "slab", "low", "high"])

    ranges = slabs.select("block", "slab", "keys").mapInArrow(ends, "block int, slab long, low double, high double")
    widest = max(((2 - 2 * cosine) * (c.stop - c.start) / size) ** 0.5 for c in cuts) + 1e-6
    left, right = ranges.alias("l"), ranges.alias("r")
    pairs = left.join(right, F.expr(f"l.block = r.block AND l.slab <= r.slab AND r.low <= l.high + {widest} "
                                    f"AND l.low <= r.high + {widest}")).select(
        "l.block", F.col("l.slab").alias("slab"), F.col("r.slab").alias("other"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
            ids, _, x = unpack(r["ids"], b"", r["vectors"])
            others, _, y = unpack(r["other_ids"], b"", r["other_vectors"])
            same = r["slab"] == r["other"]
            found = list(linked_pairs(x, y, cuts, r["block"], cosine, same))
            shift = 0 if same else len(ids)
            nodes = ids if same else np.append(ids, others)
            weights = np.frombuffer(r["copies"], np.int64) if same else np.append(
                np.frombuffer(r["copies"], np.int64), np.frombuffer(r["other_copies"], np.int64))
            links = [(i, j + shift) for i, j in found]
            counts = np.zeros(len(nodes), np.int64)
            for i, j in links:
                counts += np.bincount(i, weights[j], len(nodes)).astype(np.int64)
                counts += np.bincount(j, weights[i], len(nodes)).astype(np.int64)
            held = np.flatnonzero(counts)
            first = _trees(links, len(nodes))[held]
            yield pa.RecordBatch.from_arrays([pa.array(nodes[held]), pa.array(nodes[first]), pa.array(counts[held])],
                                             ["a", "b", "links"])

    weighted = outputs.write(_with_copies(slabs, classes), "weighted_slabs")
    other = weighted.select("block", F.col("slab").alias("other"), F.col("ids").alias("other_ids"),
                            F.col("vectors").alias("other_vectors"), F.col("copies").alias("other_copies"))
    met = pairs.join(weighted, ["block", "slab"]).join(other, ["block", "other"])
    links = outputs.write(met.mapInArrow(compare, "a long, b long, links long"), "links")
    counts = links.groupBy(F.col("a").alias("lowest")).agg(F.sum("links").alias("others"))
    groups = smallest_reachable(links.select("a", "b")).select(F.col("node").alias("lowest"), "label")
    known = (classes.join(counts, "lowest", "left").join(groups, "lowest", "left")
             .select(F.col("vector").alias("of"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("label", "lowest").alias("component_id")))
    return rows.join(known, F.col("vector") == F.col("of"), "left").select(
        "key", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "key").alias("component_id"))


def _with_copies(slabs: DataFrame, classes: DataFrame) -> DataFrame:
    """Add to each slab how many rows each of its classes has, in the slab's order."""
    def list_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, slab, ids in zip(*[batch[c].to_pylist() for c in ("block", "slab", "ids")]):
                held = np.frombuffer(ids, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(held), block, np.int32)),
                                                  pa.array(np.full(len(held), slab, np.int64)),
                                                  pa.array(np.arange(len(held), dtype=np.int32)), pa.array(held)],
                                                 ["block", "slab", "place", "lowest"])

    placed = slabs.select("block", "slab", "ids").mapInArrow(list_ids, "block int, slab long, place int, lowest long")
    copies = (placed.join(classes.select("lowest", "copies"), "lowest").groupBy("block", "slab")
              .agg(F.array_sort(F.collect_list(F.struct("place", "copies")))["copies"].alias("copies")))

    @F.arrow_udf("binary")
    def as_bytes(column: pa.Array) -> pa.Array:
        return pa.array([np.array(c, np.int64).tobytes() for c in column.to_pylist()], pa.binary())

    return slabs.join(copies.withColumn("copies", as_bytes("copies")), ["block", "slab"])


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates, its group, and whether it is the one to keep."""
    rows = read_corpus(spark, data_dir, "embeddings", "vec_id", "embedding")
    found = link_near(rows, "vec_id", "embedding").withColumnRenamed("key", "vec_id")
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
