"""Vectors as DataFrame rows, and sorted rows packed into slabs for block-wise numpy work."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLAB_SCHEMA = "slab long, ids binary, keys binary, vectors binary"


def usable(vector: str) -> Column:
    """Whether a vector is there, is not empty, and holds only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def common_size(vectors: DataFrame, vector: str) -> int:
    """The commonest number of components; vectors of another size cannot be compared with the rest."""
    sizes = vectors.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sizes["n"] if sizes else 0


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A batch's vectors as the rows of a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def pack(rows: DataFrame, size: int, slab_rows: int) -> DataFrame:
    """Pack rows (id long, key double, vector) in their present order into slabs of bounded size.

    Store the result: slabs are numbered by partition, so they must not be computed twice.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: list[pa.RecordBatch] = []

        def slab() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            return pa.RecordBatch.from_pydict({
                "slab": [number], "ids": [table["id"].to_numpy().tobytes()], "keys": [table["key"].to_numpy().tobytes()],
                "vectors": [matrix(table["vector"], size).tobytes()]})

        for batch in batches:
            while batch.num_rows:
                room = slab_rows - sum(b.num_rows for b in held)
                held.append(batch.slice(0, room))
                batch = batch.slice(room)
                if sum(b.num_rows for b in held) == slab_rows:
                    yield slab()
                    number, held = number + 1, []
        if held:
            yield slab()

    return rows.select(F.col("id").cast("long").alias("id"), F.col("key").cast("double").alias("key"),
                       "vector").mapInArrow(gather, SLAB_SCHEMA)


def unpack(ids: bytes, keys: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    held = np.frombuffer(ids, np.int64)
    return held, np.frombuffer(keys), np.frombuffer(vectors).reshape(len(held), -1)
