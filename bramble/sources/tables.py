"""Readers for the Parquet source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bramble.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table with its explicit schema (column pruning and filter
    pushdown still reach the Parquet scan)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
