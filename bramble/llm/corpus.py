"""Reading the corpus tables and shipping small files to the executors."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of one corpus table; only these reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet").select(*columns)


def id_remainder(doc_id: str, divisor: int) -> Column:
    """crc32 of the id's decimal text, modulo ``divisor``: a split that never changes with the data."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def model_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a tokenizer file (a few MB), read once by the driver and sent to the tasks.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the tokenizer folder, or set TOKENIZER_DIR")
    with open(os.path.join(folder, name), "rb") as file:
        return file.read()
