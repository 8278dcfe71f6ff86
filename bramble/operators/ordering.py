"""Row positions under a total order, computed without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the order key is cut into ranges at approximate quantiles (a few
boundaries collected once, then fixed as literals; strings are compared whole,
so values with a long common beginning spread too), rows are numbered inside
their range, and each range's offset is the running total of the earlier
ranges' sizes, from a table with one row per range. Numbering is deterministic
because the order is total (callers end it with a unique key), so recomputing
a lost partition reproduces the same positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keys drawn for each range when boundaries between strings are chosen.
SAMPLED_PER_RANGE = 64


def _string_buckets(keyed: DataFrame, chosen_by: Sequence[Column], n_buckets: int) -> DataFrame:
    """Ranges between sampled strings. The sample holds the rows with the smallest hashes, so it is the
    same in every run and its size depends on ``n_buckets`` only."""
    drawn = (keyed.where(F.col("_key").isNotNull()).select("_key", F.xxhash64(*chosen_by).alias("_draw"))
             .orderBy("_draw", "_key").limit(SAMPLED_PER_RANGE * n_buckets).collect())
    keys = sorted((r["_key"] for r in drawn), key=lambda k: k.encode("utf-8"))
    bounds = list(dict.fromkeys(keys[len(keys) * i // n_buckets] for i in range(1, n_buckets))) if keys else []
    if not bounds:
        return keyed.withColumn("_bucket", F.lit(0))
    # Binary search: how many boundaries are at most the key?
    table = F.array(*[F.lit(b) for b in bounds])
    strides = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    found = F.aggregate(strides, F.lit(0), lambda at, stride: F.when(
        F.get(table, at + stride - 1) <= F.col("_key"), at + stride).otherwise(at))
    return keyed.withColumn("_bucket", found)


def _range_buckets(df: DataFrame, key: Column, chosen_by: Sequence[Column], n_buckets: int) -> DataFrame:
    keyed = df.withColumn("_key", key)
    text = isinstance(keyed.schema["_key"].dataType, T.StringType)
    if n_buckets <= 1:
        return keyed.withColumn("_bucket", F.lit(0.0))
    if text:
        return _string_buckets(keyed, chosen_by, n_buckets)
    keyed = keyed.withColumn("_key", F.col("_key").cast("double"))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = sorted(set(b for b in keyed.approxQuantile("_key", probs, 0.001) if b is not None))
    splits = [float("-inf")] + bounds + [float("inf")]
    if len(splits) < 3:
        return keyed.withColumn("_bucket", F.lit(0.0))
    return Bucketizer(splits=splits, inputCol="_key", outputCol="_bucket", handleInvalid="keep").transform(keyed)


def with_position(df: DataFrame, order: Sequence[Column | str], range_key: Column | str,
                  partition_by: Sequence[str] = (), n_buckets: int | None = None,
                  name: str = "position", running: dict[str, str] | None = None) -> DataFrame:
    """Add the 0-based position of each row under ``order`` (within ``partition_by`` groups).

    ``range_key`` is a numeric or string expression that never decreases along
    ``order`` (for example the first order column, or a numeric prefix of a
    hash that the order starts with); it only decides the ranges.
    ``running`` maps numeric columns to the names of their running totals
    (inclusive) along the same order, computed with the same ranges.
    """
    spark = df.sparkSession
    if n_buckets is None:
        n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    running = dict(running or {})
    key = F.col(range_key) if isinstance(range_key, str) else range_key
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    parts = list(partition_by)
    bucketed = _range_buckets(df, key, [*map(F.col, parts), *order_cols], n_buckets)
    inside = Window.partitionBy(*parts, "_bucket").orderBy(*order_cols)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = bucketed.select("*", (F.row_number().over(inside) - 1).alias("_local"),
                               *[F.sum(c).over(upto).alias(f"_local_{c}") for c in running])
    sizes = bucketed.groupBy(*parts, "_bucket").agg(F.count("*").alias("_size"),
                                                   *[F.sum(c).alias(f"_size_{c}") for c in running])
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*parts, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
                           *[F.coalesce(F.sum(f"_size_{c}").over(before), F.lit(0)).alias(f"_offset_{c}")
                             for c in running])
    if not parts:
        # One row per range: a proven bound of n_buckets rows.
        offsets = F.broadcast(offsets)
    out = numbered.join(offsets, [*parts, "_bucket"])
    out = out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
    for c, total in running.items():
        out = out.withColumn(total, F.col(f"_offset_{c}") + F.col(f"_local_{c}"))
    helpers = ["_key", "_bucket", "_local", "_offset"] + [f"_{k}_{c}" for c in running for k in ("local", "offset")]
    return out.drop(*helpers)


def hash_key(seed, id_col: str) -> Column:
    """Lower-case hex MD5 of the string '<seed>:<id>': a reproducible pseudo-random order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def hash_prefix(hex_col: Column) -> Column:
    """First 15 hex digits of an MD5 as a number: never decreases along the hex string order."""
    return F.conv(F.substring(hex_col, 1, 15), 16, 10).cast("double")
