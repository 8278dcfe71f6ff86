"""Mixing sources to target weights: iterative proportional fitting and calibrated sampling.

Documents are counted into cells, one for each source, language and topic that occur together.
The cells' token shares are scaled to each marginal's target in turn, until all marginals hold
at once; a document's chance to stay then follows from its cell alone. Everything runs as
DataFrame operations; only the cells, not the documents, are visited more than once.

Nulls in a marginal are a value of their own. Null and empty texts have no tokens: they are
kept with the chance of their cell, or never where a cell has no tokens at all. The draw hashes
the document key, so repeated rows stay or go together and a rerun keeps the same documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bramble.llm.corpus import read_corpus
from bramble.operators.materialize import Outputs

# Production mix: every marginal's shares are flattened by an exponent, languages most.
MIX = {"source": 0.7, "lang": 0.5, "topic": 0.7}
KEPT_SHARE = 0.5
TOLERANCE = 0.001
MAX_ROUNDS = 40
ROUNDS_PER_WRITE = 4


def text_tokens(text: str) -> Column:
    """Space-separated words of a text; none in a null or empty one."""
    return F.when(F.length(text) > 0, F.size(F.split(F.col(text), " "))).otherwise(0).cast("long")


def text_topic(text: str) -> Column:
    """A coarse subject by the marks of a text: tables, licensed matter, contact pages, prose by length."""
    t = F.col(text)
    return (F.when(t.contains(" | "), "table").when(t.contains("icense"), "licensed").when(t.contains("@"), "contact")
            .when(F.length(t) < 1000, "note").when(F.length(t) < 6000, "article").otherwise("long read"))


def _share_of(column: str) -> Column:
    return F.sum("share").over(Window.partitionBy(column))


def fit_cells(counts: DataFrame, targets: Mapping[str, float | Mapping[str, float]]) -> DataFrame:
    """Rake the token shares of cells to target marginals.

    ``counts`` has the marginal columns and ``tokens``, one row per cell. A target is either
    a share per value (values that it leaves out get none) or an exponent that flattens the
    present shares. Adds ``share``, which sums to one over all cells. Cells without tokens get
    none; targets that no cell can meet are met as nearly as the cells allow.
    """
    spark = counts.sparkSession
    outputs = Outputs(spark, "source_mixing")
    everything = Window.partitionBy(F.lit(1))
    cells = counts.withColumn("share", F.coalesce(F.col("tokens") / F.sum("tokens").over(everything), F.lit(0.0)))
    for name, target in targets.items():
        goal = f"_target_{name}"
        if isinstance(target, Mapping):
            given = F.create_map(*[F.lit(x) for pair in target.items() for x in pair])
            cells = cells.withColumn(goal, F.coalesce(given[F.col(name)], F.lit(0.0)).cast("double"))
        else:
            # A value's cells each carry their part of its flattened share, so that the parts add up to it.
            flat = F.when(F.col("share") > 0, F.pow(_share_of(name), float(target)))
            cells = cells.withColumn(goal, flat).withColumn(
                "_part", F.when(F.col("share") > 0, F.col(goal) * F.col("share") / _share_of(name)))
            cells = cells.withColumn(goal, F.coalesce(F.col(goal) / F.sum("_part").over(everything),
                                                      F.lit(0.0))).drop("_part")
    cells = outputs.write(cells, "start")
    for done in range(ROUNDS_PER_WRITE, MAX_ROUNDS + 1, ROUNDS_PER_WRITE):
        for name in list(targets) * ROUNDS_PER_WRITE:
            held = _share_of(name)
            cells = cells.withColumn("share", F.when(held > 0, F.col("share") * F.col(f"_target_{name}") / held)
                                     .otherwise(0.0))
        cells = outputs.write(cells, f"round_{done}")
        off = [F.max(F.abs(_share - F.col(f"_target_{name}")))
               for name in targets for _share in [F.col(f"_held_{name}")]]
        gaps = cells.withColumns({f"_held_{name}": _share_of(name) for name in targets}).where("share > 0").agg(*off)
        if max([x for x in gaps.first() if x is not None], default=0.0) <= TOLERANCE:
            break
    return cells.drop(*[f"_target_{name}" for name in targets])


def keep_probabilities(cells: DataFrame, kept_share: float) -> DataFrame:
    """Each cell's ``probability``, such that ``kept_share`` of all tokens is expected to stay.

    A cell cannot give more than it has: where its fitted share asks for that, all of it stays
    and the other cells give more in proportion.
    """
    wanted = cells.where("share > 0").withColumn("_full_at", F.col("tokens") / F.col("share"))
    earlier = Window.partitionBy(F.lit(1)).orderBy("_full_at").rowsBetween(Window.unboundedPreceding, -1)
    total = cells.agg(F.sum("tokens").alias("_total"))
    scale = (wanted.withColumn("_given", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
             .withColumn("_left", F.sum("share").over(Window.partitionBy(F.lit(1)))
                         - F.coalesce(F.sum("share").over(earlier), F.lit(0.0)))
             .join(F.broadcast(total))
             .withColumn("_scale", (F.col("_total") * kept_share - F.col("_given")) / F.col("_left"))
             .where("_scale <= _full_at").agg(F.min_by("_scale", "_full_at").alias("_scale")))
    chance = F.least(F.lit(1.0), F.coalesce(F.col("_scale"), F.lit(float("inf"))) * F.col("share") / F.col("tokens"))
    return (cells.join(F.broadcast(scale))
            .withColumn("probability", F.when(F.col("share") > 0, chance).otherwise(0.0)).drop("_scale"))


def sample_to_targets(docs: DataFrame, key: str, tokens: Column, marginals: Mapping[str, Column],
                      targets: Mapping[str, float | Mapping[str, float]], kept_share: float) -> DataFrame:
    """Add ``n_tokens``, ``probability`` and ``kept`` to ``docs`` under a struct column ``mix``."""
    cell = {f"_cell_{name}": column for name, column in marginals.items()}
    weighed = docs.withColumns(cell | {"_tokens": tokens})
    counts = weighed.groupBy(*cell).agg(F.sum("_tokens").alias("tokens"))
    counts = counts.select(*[F.col(f"_cell_{name}").alias(name) for name in marginals], "tokens")
    chances = keep_probabilities(fit_cells(counts, targets), kept_share)
    chances = chances.select(*[F.col(name).alias(f"_of_{name}") for name in marginals],
                             F.col("probability").alias("_chance"))
    same: Sequence[Column] = [F.col(f"_cell_{name}").eqNullSafe(F.col(f"_of_{name}")) for name in marginals]
    draw = F.pmod(F.xxhash64(F.lit("mix"), F.col(key)), F.lit(1 << 52)) / float(1 << 52)
    mix = F.struct(*[F.col(f"_cell_{name}").alias(name) for name in marginals], F.col("_tokens").alias("n_tokens"),
                   F.col("_chance").alias("probability"), (draw < F.col("_chance")).alias("kept"))
    return (weighed.join(chances, reduce(Column.__and__, same), "left").withColumn("mix", mix)
            .drop(*cell, "_tokens", "_chance", *[f"_of_{name}" for name in marginals]))


def _production_mix(docs: DataFrame) -> DataFrame:
    marginals = {"source": F.col("source"), "lang": F.col("lang"), "topic": text_topic("text")}
    return sample_to_targets(docs, "doc_id", text_tokens("text"), marginals, MIX, KEPT_SHARE)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its cell, token count, chance to stay and whether it was drawn."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text", "lang", "source")
    return _production_mix(docs).select("doc_id", "mix.*")


def keep_mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents drawn for the production mix, with their own columns."""
    return _production_mix(docs).where("mix.kept").select(*[f"`{c}`" for c in docs.columns])
