"""Categorical encoders fitted as tables: sorted category codes, one-hot offsets,
standardisation statistics.

The fitted state is a DataFrame (column, value, slot), not a driver-side map:
category positions are numbered with the range-bucketed position operator,
so a column with millions of distinct values is never sorted in one task.
Applying an encoder is a null-safe equi-join on (column, value); the encoder
side is broadcast only after its row count has been checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bramble.operators.ordering import with_position

# Largest encoder table (rows) that is broadcast to every task.
BROADCAST_ROWS = 200_000


def string_range_key(c: Column) -> Column:
    """A number that never decreases along binary (code point) string order: the first 7 UTF-8
    bytes read as an unsigned integer."""
    hexed = F.substring(F.hex(F.encode(c, "UTF-8")), 1, 14)
    return F.conv(F.rpad(hexed, 14, "0"), 16, 10).cast("double")


def long_form(df: DataFrame, ids: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """(ids..., column, value): one row per id and listed column."""
    return df.unpivot(list(ids), list(columns), "column", "value")


def fit_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, slot): each column's distinct values in code point order, 0-based, with null
    (when it occurs) as the last category."""
    pairs = long_form(df.select(*columns), [], columns).distinct()
    known = pairs.where(F.col("value").isNotNull())
    numbered = with_position(known, ["value"], "value", partition_by=["column"], name="slot")
    sizes = known.groupBy("column").agg(F.count("*").alias("n"))
    nulls = (pairs.where(F.col("value").isNull()).select("column")
             .join(sizes, "column", "left")
             .select("column", F.lit(None).cast("string").alias("value"),
                     F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("slot")))
    return numbered.select("column", "value", F.col("slot").cast("bigint")).unionByName(nulls)


def category_offsets(categories: DataFrame, columns: Sequence[str]) -> dict[str, tuple[int, int]]:
    """{column: (offset, size)} in the given column order; one count per column reaches the driver."""
    sizes = {r["column"]: r["n"] for r in categories.groupBy("column").agg(F.count("*").alias("n")).collect()}
    out, offset = {}, 0
    for c in columns:
        n = int(sizes.get(c, 0))
        out[c] = (offset, n)
        offset += n
    return out


def checked_broadcast(table: DataFrame, rows: int | None = None) -> DataFrame:
    """Broadcast ``table`` when its counted size is within BROADCAST_ROWS; otherwise leave the
    join strategy to the planner."""
    n = table.count() if rows is None else rows
    return F.broadcast(table) if n <= BROADCAST_ROWS else table


def apply_categories(long: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``slot`` to long-form (…, column, value) rows: null-safe match on (column, value), null
    slot for values never seen when fitting."""
    enc = checked_broadcast(categories.select(F.col("column").alias("_c"), F.col("value").alias("_v"), "slot"))
    cond = (F.col("column") == F.col("_c")) & F.col("value").eqNullSafe(F.col("_v"))
    return long.join(enc, cond, "left").drop("_c", "_v")


def one_hot_block(slot: Column, size: int) -> Column:
    """``size`` zeros with a one at ``slot``; all zeros for a null slot."""
    def zeros(n):
        return F.array_repeat(F.lit(0.0), n)

    return F.when(slot.isNull(), zeros(F.lit(size))).otherwise(
        F.concat(zeros(slot), F.array(F.lit(1.0)), zeros(F.lit(size - 1) - slot)))


def fit_standardiser(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """{column: (mean, population std or 1 when 0)} over non-null values, in one aggregate."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = df.agg(*aggs).collect()[0]
    out = {}
    for i, c in enumerate(columns):
        s = row[f"s{i}"]
        out[c] = (row[f"m{i}"], 1.0 if s is None or s == 0 else s)
    return out


def zscore(c: str, stats: dict[str, tuple[float, float]]) -> Column:
    mean, sd = stats[c]
    if mean is None:
        return F.lit(None).cast("double")
    return (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)
