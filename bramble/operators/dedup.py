"""Keep-one-row-per-key operators, built on aggregation rather than windows.

A window partitioned by the key sends every row of a key to one task; an
aggregate combines map-side first, so a hot key (say, a review copied under
thousands of products) shrinks to one row per input partition before the
shuffle. The kept row is chosen by a total order over whole rows, which makes
the choice deterministic even when rows tie on the ordering column, so a
recomputed partition after a lost executor gives the same answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keep_one(df: DataFrame, keys: Sequence[str], order: Sequence[str], agg) -> DataFrame:
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_row")
    kept = df.groupBy(*keys).agg(agg(packed).alias("_row"))
    return kept.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}") for c in order + rest]).select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that is largest under ``order`` (then the
    remaining columns). For example the latest fetched version of each review."""
    return _keep_one(df, keys, order, F.max)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that is smallest under ``order``. Null keys are
    equal to each other, as in a keep-first duplicate drop."""
    return _keep_one(df, keys, order, F.min)
