"""A dataset manifest as a hash tree, with a proof for every row, by pointer jumping.

Each row is a leaf. The leaves of one part of the dataset (its source, say) stand in key order; every
three consecutive nodes become one node of the next level until a single one, the part's root, is left.
The parts' roots form one more tree, whose root stands for the whole dataset. A row's proof holds the
siblings on its way up: with them, anyone who has the row can recompute the root.

Walking up one level at a time would join the leaves once per level. Instead every node holds a segment
of its proof and the ancestor that the segment reaches. Joining nodes with their ancestors doubles the
distance and concatenates the segments, so a tree of 2^k levels takes k joins. Leaves start at level 0,
hence after a step all of them wait for nodes of one level, a small fraction of the tree.

Nulls are values of their own: a null part comes before all others, a null key before all keys. Rows with
equal keys stand in the order of their digests; equal rows get a leaf each. An empty table has no leaves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.llm.corpus import id_remainder, read_corpus
from bramble.operators.encoders import checked_broadcast, string_range_key
from bramble.operators.materialize import Outputs
from bramble.operators.ordering import with_position

FANOUT = 3
#: Nodes of a level are sent to every task up to this number; a segment has at most 40 levels of 64 bytes.
BROADCAST_NODES = 5_000
LEAST_LONG = float(-2**63)


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text, or a dash for a null."""
    texts = [v.cast("string") for v in values]
    marked = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*[F.coalesce(m, F.lit("-")) for m in marked]), 256)


def _combine(outputs: Outputs, name: str, leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build all levels over ``leaves`` (tree, height, place, digest, item).

    Returns each node below a root with its siblings, and each tree's root.
    """
    item = leaves.schema["item"].dataType
    tallest = leaves.agg(F.max("height")).first()[0] or 0
    nodes, links = leaves, []
    roots = [leaves.where("height = 0").select("tree", "digest")]
    for level in range(tallest):
        member = F.struct("place", "digest", "item")
        runs = outputs.write(nodes.where(F.col("height") > level)
                             .groupBy("tree", "height", F.expr(f"place div {FANOUT}").alias("up"))
                             .agg(F.sort_array(F.collect_list(member)).alias("run")), f"{name}_runs_{level}")
        links.append(runs.select("tree", "height", F.lit(level).alias("level"), "up", "run", F.explode("run").alias("node")))
        together = F.array_join(F.transform("run", lambda m: m.digest), "")
        nodes = runs.select("tree", "height", F.col("up").alias("place"), F.sha2(together, 256).alias("digest"),
                            F.lit(None).cast(item).alias("item"))
        roots.append(nodes.where(F.col("height") == level + 1).select("tree", "digest"))
    roots = outputs.write(reduce(DataFrame.unionAll, roots), f"{name}_roots")
    lone = leaves.where("height = 0").select(
        "tree", "height", F.lit(0).alias("level"), "place", "digest", "item", F.lit(0).alias("above"),
        (-1 - F.col("place")).alias("up"), F.expr("cast(array() as array<struct<left: binary, right: binary>>)").alias("segment"))

    def siblings(wanted) -> Column:
        kept = F.filter("run", wanted)
        return F.unhex(F.array_join(F.transform(kept, lambda m: m.digest), ""))

    def link(rows: DataFrame) -> DataFrame:
        place = F.col("node.place")
        beside = F.struct(siblings(lambda m: m.place < place).alias("left"), siblings(lambda m: m.place > place).alias("right"))
        return rows.select("tree", "height", "level", "node.place", "node.digest", "node.item",
                           (F.col("level") + 1).alias("above"), "up", F.array(beside).alias("segment"))

    return reduce(DataFrame.unionByName, [lone, *map(link, links)]), roots


def _jump(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Let ``rows`` point to their ancestors' ancestors and lengthen their segments by those of the ancestors.

    A row that has reached its root points to a place of its own that no node has, which spreads such
    rows over the tasks.
    """
    if nodes.count() <= BROADCAST_NODES:
        nodes = F.broadcast(nodes)
    far = nodes.select(F.col("tree").alias("_tree"), F.col("level").alias("_level"), F.col("place").alias("_place"),
                       F.col("above").alias("_above"), F.col("up").alias("_up"), F.col("segment").alias("_segment"))
    same = (F.col("tree") == F.col("_tree")) & (F.col("above") == F.col("_level")) & (F.col("up") == F.col("_place"))
    joined = rows.join(far, same, "left").withColumns({
        "above": F.coalesce("_above", "above"), "up": F.coalesce("_up", -1 - F.col("place")),
        "segment": F.when(F.col("_segment").isNull(), F.col("segment")).otherwise(F.concat("segment", "_segment"))})
    return joined.select(*rows.columns)


def prove(outputs: Outputs, name: str, rows: DataFrame, order: str, range_key: Column) -> DataFrame:
    """Hash ``rows`` (tree, digest, item) into one tree per ``tree``, leaves in the order of ``item[order]``.

    Returns tree, digest, item, root, and segment: for each level the digests to the left and to the right.
    ``range_key`` is a number that never decreases along the order.
    """
    sizes = rows.groupBy("tree").agg(F.count("*").alias("leaves"))
    powers = F.array(*[F.lit(FANOUT**i) for i in range(40)])
    heights = sizes.select("tree", F.size(F.filter(powers, lambda p: p < F.col("leaves"))).alias("height"))
    placed = with_position(rows, [F.col(f"item.{order}"), F.col("digest")], range_key, partition_by=["tree"], name="place")
    leaves = outputs.write(placed.join(checked_broadcast(heights), "tree"), f"{name}_leaves")
    nodes, roots = _combine(outputs, name, leaves)
    tallest = leaves.agg(F.max("height")).first()[0] or 0
    proven, inner, distance = nodes.where("level = 0"), nodes.where("level > 0"), 1
    while distance < tallest:
        inner = outputs.write(inner.drop("item", "digest"), f"{name}_reach_{distance}")
        proven = _jump(proven, inner.where(F.col("level") == distance))
        distance *= 2
        inner = _jump(inner.where(F.col("level") % distance == 0), inner) if distance < tallest else inner
        inner = inner.withColumns({"item": F.lit(None), "digest": F.lit(None)})
    return proven.join(checked_broadcast(roots.withColumnRenamed("digest", "root")), "tree").select(
        "tree", "digest", "item", "root", "segment")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest and its proof lead to."""
    def up(node: Column, beside: Column) -> Column:
        return F.sha2(F.concat(F.lower(F.hex(beside.left)), node, F.lower(F.hex(beside.right))), 256)

    return F.aggregate(proof, leaf, up)


def manifest(rows: DataFrame, part: str, key: str, leaf: str) -> DataFrame:
    """Add subroot, root and proof to ``rows``, whose digests are in column ``leaf`` and whose ``key`` is a number.

    All columns of ``rows`` stay, whatever their names, unless they have one of the three new ones.
    """
    outputs = Outputs(rows.sparkSession, "merkle_manifest")
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    leaves = outputs.write(rows.select(tree.alias("tree"), F.col(leaf).alias("digest"), F.struct(*kept).alias("item")), "rows")
    low = F.coalesce(F.col(f"item.{key}").cast("double"), F.lit(LEAST_LONG))
    proven = prove(outputs, "part", leaves, key, low)
    parts = outputs.spark.read.parquet(outputs.path("part_roots")).select(
        F.lit("").alias("tree"), "digest", F.struct(F.col("tree").alias("part")).alias("item"))
    whole = prove(outputs, "whole", parts, "part", string_range_key(F.col("item.part"))).select(
        F.col("item.part").alias("tree"), F.col("root").alias("_whole"), F.col("segment").alias("_rest"))
    return proven.join(checked_broadcast(whole), "tree").select(
        *[F.col("item")[c].alias(c) for c in kept], F.col("root").alias("subroot"), F.col("_whole").alias("root"),
        F.concat("segment", "_rest").alias("proof"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document's place in the corpus, and check the proofs on copies that partly lost their line breaks."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "source", "lang", "n_chars", "text")
    fields = [F.col(c) for c in docs.columns]
    altered = F.when(id_remainder("doc_id", 2) == 0, row_digest(*fields[:-1], F.replace("text", F.lit("\n"), F.lit(""))))
    leaves = docs.select("doc_id", "source", row_digest(*fields).alias("leaf"), altered.alias("altered"))
    proven = manifest(leaves, "source", "doc_id", "leaf")
    beside = F.transform("proof", lambda s: F.lower(F.hex(F.concat(s.left, s.right))))
    folded = proven.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(beside, ""), 256).alias("proof_sha256"),
                           fold(F.coalesce("altered", "leaf"), F.col("proof")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
