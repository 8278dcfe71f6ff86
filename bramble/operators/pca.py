"""Principal component analysis of fixed-length vectors held in an array column.

Fitting makes two passes over the rows. The first sums the vectors per
partition for the mean. The second adds up the centred cross products X'X per
partition with NumPy and emits them as square tiles. Sums and tiles of the
partitions are added up in a tree, so the driver receives one d-vector and one
d x d covariance (its size depends on the vector width, never on
the row count) and solves the symmetric eigenproblem. Projection and
reconstruction are Arrow-batched UDFs with the components broadcast: their
size is k x d, fixed by the parameters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TILE = 256
MERGED_AT_ONCE = 32
BLOCK_ROWS = 512


@dataclass
class PcaModel:
    n: int
    mean: np.ndarray            # (d,)
    components: np.ndarray      # (k, d), rows are unit eigenvectors
    variances: np.ndarray       # (k,), eigenvalues of the sample covariance
    total_variance: float       # trace of the sample covariance

    @property
    def ratios(self) -> np.ndarray:
        if self.total_variance <= 0:
            return np.zeros_like(self.variances)
        return self.variances / self.total_variance


def _blocks(vectors: pa.Array) -> Iterator[np.ndarray]:
    """The vectors of an Arrow batch as matrices of at most BLOCK_ROWS rows, read in place. A batch of
    images takes hundreds of MB, so nothing of its size is copied."""
    for start in range(0, len(vectors), BLOCK_ROWS):
        part = vectors.slice(start, BLOCK_ROWS)
        yield part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), len(part[0]))


def _mapped(vectors: pa.Array, width: int, change) -> pa.Array:
    """``change`` of each block, as an array of vectors of ``width``."""
    out = np.empty((len(vectors), width))
    at = 0
    for x in _blocks(vectors):
        out[at:at + len(x)] = change(x)
        at += len(x)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * np.int32(width)), pa.array(out.ravel()))


def _added(parts: DataFrame, keys: list[str], n_parts: int) -> DataFrame:
    """Add up the arrays ``g`` of equal ``keys`` over the parts (numbered by ``part``) in a tree: a task
    receives at most MERGED_AT_ONCE arrays of one key, however many parts there are."""

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[:1].copy()
        first["g"] = [np.sum(np.stack(pdf["g"].to_numpy()), axis=0)]
        return first

    while n_parts > 1:
        n_parts = -(-n_parts // MERGED_AT_ONCE)
        parts = (parts.withColumn("part", F.floor(F.col("part") / MERGED_AT_ONCE).cast("int") % n_parts)
                 .groupBy(*keys, "part").applyInPandas(add, parts.schema))
    return parts


def _parts(df: DataFrame, col: str) -> tuple[DataFrame, int]:
    """The vectors with the number of their partition, and the number of partitions."""
    numbered = df.select(col, F.spark_partition_id().alias("part"))
    last = numbered.agg(F.max("part")).collect()[0][0]
    return numbered, 0 if last is None else last + 1


def _column_sums(numbered: DataFrame, col: str, n_parts: int) -> tuple[int, np.ndarray | None]:
    """Row count and the vectors' sum."""

    def partial(batches):
        s, part = None, 0
        for b in batches:
            for x in _blocks(b[col]):
                part = b["part"][0].as_py()
                own = np.append(x.sum(axis=0), len(x))
                s = own if s is None else s + own
        if s is not None:
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "g": pa.array([s])})

    total = _added(numbered.mapInArrow(partial, "part int, g array<double>"), [], n_parts).collect()
    if not total:
        return 0, None
    s = np.asarray(total[0]["g"])
    return int(s[-1]), s[:-1]


def _covariance(numbered: DataFrame, col: str, n_parts: int, mean: np.ndarray, n: int) -> np.ndarray:
    d = len(mean)
    mean_bc = numbered.sparkSession.sparkContext.broadcast(mean)

    def partial(batches):
        g, part = None, 0
        for b in batches:
            for x in _blocks(b[col]):
                part = b["part"][0].as_py()
                x = x - mean_bc.value
                if g is None:
                    g = np.zeros((d, d))
                g += x.T @ x
        if g is None:
            return
        for i in range(0, d, TILE):
            starts = range(i, d, TILE)
            numbers = [pa.array(v, pa.int32()) for v in ([i] * len(starts), list(starts), [part] * len(starts))]
            tiles = pa.array([g[i:i + TILE, j:j + TILE].ravel() for j in starts])
            yield pa.RecordBatch.from_arrays([*numbers, tiles], ["ti", "tj", "part", "g"])

    tiles = _added(numbered.mapInArrow(partial, "ti int, tj int, part int, g array<double>"), ["ti", "tj"], n_parts).collect()
    gram = np.zeros((d, d))
    for t in tiles:
        i, j = t["ti"], t["tj"]
        h, w = min(TILE, d - i), min(TILE, d - j)
        block = np.asarray(t["g"]).reshape(h, w)
        gram[i:i + h, j:j + w] = block
        gram[j:j + w, i:i + h] = block.T
    mean_bc.unpersist()
    return gram / (n - 1)


def fit_pca(df: DataFrame, col: str, max_components: int) -> PcaModel | None:
    """Top min(max_components, n - 1) principal components of the vectors in ``col``.

    Components are signed so that each one's entry of largest absolute value is
    positive. Returns None when there are no rows.
    """
    numbered, n_parts = _parts(df, col)
    n, s = _column_sums(numbered, col, n_parts)
    if n == 0:
        return None
    mean = s / n
    d = len(mean)
    k = max(0, min(max_components, n - 1, d))
    if n < 2:
        return PcaModel(n, mean, np.zeros((0, d)), np.zeros(0), 0.0)
    cov = _covariance(numbered, col, n_parts, mean, n)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    comps = vectors[:, order].T.copy()
    for r in comps:
        if r[np.argmax(np.abs(r))] < 0:
            r *= -1
    return PcaModel(n, mean, comps, values[order].clip(min=0.0), float(np.trace(cov)))


def project(model: PcaModel, col: Column, spark) -> Column:
    """Scores (x - mean) . v_j for every component j, as an array column."""
    bc = spark.sparkContext.broadcast((model.mean, model.components))

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def scores(vectors: pa.Array) -> pa.Array:
        mean, comps = bc.value
        return _mapped(vectors, len(comps), lambda x: (x - mean) @ comps.T)

    return scores(col)


def reconstruct(model: PcaModel, scores: Column, spark) -> Column:
    """mean + sum_j z_j v_j, as an array column."""
    bc = spark.sparkContext.broadcast((model.mean, model.components))

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def rebuild(found: pa.Array) -> pa.Array:
        mean, comps = bc.value
        return _mapped(found, len(mean), lambda z: mean + z @ comps)

    return rebuild(scores)


def rmse(a: Column, b: Column) -> Column:
    """Root mean square of a - b over two equal-length arrays, computed natively."""
    sq = F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)
    return F.sqrt(sq / F.size(a))
