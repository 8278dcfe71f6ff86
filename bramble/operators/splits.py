"""Reproducible train/test splits and cross-validation folds with exact sizes.

Random splits order rows by an MD5 hash of seed and id (independent of
partitioning and of the engine), so the first k rows of that order are an
exact-size sample. Sizes and quotas come from counts collected as a handful
of scalars; rows never leave the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bramble.operators.ordering import hash_key, hash_prefix, with_position


def _literal_lookup(key_col: str, mapping: dict, default=None):
    expr = F.lit(default)
    for k, v in mapping.items():
        expr = F.when(F.col(key_col) == F.lit(k), F.lit(v)).otherwise(expr)
    return expr


def holdout_split(df: DataFrame, id_col: str, test_size: float = 0.25, seed: int = 456) -> DataFrame:
    """Add ``split``: the first ceil(test_size * n) rows in hash order are 'test', the rest 'train'."""
    n = df.count()
    n_test = math.ceil(test_size * n)
    h = hash_key(seed, id_col)
    ranked = with_position(df.withColumn("_h", h), [F.col("_h"), F.col(id_col)], hash_prefix(F.col("_h")),
                           name="_pos")
    return ranked.withColumn("split", F.when(F.col("_pos") < n_test, "test").otherwise("train")).drop("_h", "_pos")


def class_quotas(counts: dict, n_test: int) -> dict:
    """Largest-remainder test quota per class: floor(t*n_c/n) each, then one more to the classes
    with the largest remainders (ties by class ascending) until t rows are assigned."""
    n = sum(counts.values())
    if n == 0:
        return {}
    quota = {c: (n_test * k) // n for c, k in counts.items()}
    left = n_test - sum(quota.values())
    by_remainder = sorted(counts, key=lambda c: (-((n_test * counts[c]) % n), c))
    for c in by_remainder[:left]:
        quota[c] += 1
    return quota


def stratified_split(df: DataFrame, id_col: str, label_col: str, test_size: float = 0.2,
                     seed: int = 20160121) -> DataFrame:
    """Add ``split`` so that each class keeps its share: class quotas by largest remainder, then the
    first rows of each class in hash order are 'test'."""
    counts = {r[0]: r[1] for r in df.groupBy(label_col).count().collect()}
    n_test = math.ceil(test_size * sum(counts.values()))
    quota = class_quotas(counts, n_test)
    h = hash_key(seed, id_col)
    ranked = with_position(df.withColumn("_h", h), [F.col("_h"), F.col(id_col)], hash_prefix(F.col("_h")),
                           partition_by=[label_col], name="_pos")
    limit = _literal_lookup(label_col, quota, 0)
    return ranked.withColumn("split", F.when(F.col("_pos") < limit, "test").otherwise("train")).drop("_h", "_pos")


def kfold_blocks(df: DataFrame, order_col: str, k: int = 4) -> DataFrame:
    """Add ``position`` and ``fold``: unshuffled blocks of floor(n/k) rows; the last n mod k rows
    belong to no validation block (fold null)."""
    n = df.count()
    m = n // k
    out = with_position(df, [order_col], order_col)
    if m == 0:
        return out.withColumn("fold", F.lit(None).cast("int"))
    fold = F.when(F.col("position") < k * m, (F.col("position") / m).cast("int"))
    return out.withColumn("fold", fold.cast("int"))


def expanding_folds(df: DataFrame, order_col: str, n_splits: int = 10) -> DataFrame:
    """Add ``position`` and ``test_fold`` for expanding-window (time-series) cross-validation.

    With t = floor(n / (n_splits + 1)), fold i tests the t rows starting at
    n - (n_splits - i) * t and trains on every earlier row; the first
    n - n_splits * t rows are never tested.
    """
    n = df.count()
    t = n // (n_splits + 1)
    out = with_position(df, [order_col], order_col)
    if t == 0:
        return out.withColumn("test_fold", F.lit(None).cast("int"))
    first = n - n_splits * t
    fold = F.when(F.col("position") >= first, ((F.col("position") - first) / t).cast("int"))
    return out.withColumn("test_fold", fold.cast("int"))


def _count_congruent(x: int, f: int, k: int) -> int:
    """Integers p in [0, x) with p % k == f."""
    return max(0, (x - f + k - 1) // k)


def stratified_kfold(df: DataFrame, order_col: str, label_col: str, k: int = 3) -> DataFrame:
    """Add ``fold`` for unshuffled stratified k-fold over rows in ``order_col`` order.

    Classes are numbered by first appearance; fold f takes, of class c, as many
    rows as c has among every k-th entry (from f) of the sorted class numbers;
    within a class, rows in order fill fold 0's quota, then fold 1's, and so on.
    """
    firsts = df.groupBy(label_col).agg(F.min(order_col).alias("first"), F.count("*").alias("n")).collect()
    classes = sorted(firsts, key=lambda r: r["first"])
    bounds = {}
    start = 0
    for r in classes:
        c, n_c = r[label_col], r["n"]
        quotas = [_count_congruent(start + n_c, f, k) - _count_congruent(start, f, k) for f in range(k)]
        cum = [sum(quotas[: f + 1]) for f in range(k)]
        bounds[c] = cum
        start += n_c
    out = with_position(df, [order_col], order_col, partition_by=[label_col], name="_pos")
    fold = F.lit(None).cast("int")
    for f in reversed(range(k)):
        limit = _literal_lookup(label_col, {c: cum[f] for c, cum in bounds.items()}, 0)
        fold = F.when(F.col("_pos") < limit, F.lit(f)).otherwise(fold)
    return out.withColumn("fold", fold.cast("int")).drop("_pos")
