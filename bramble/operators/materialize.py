"""Writing job outputs to the shared folder and reading them back.

Reading a written table back cuts the lineage: later stages (and recomputation
after a lost executor) start from the stored files instead of replaying the
whole plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bramble.session import run_folder

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Outputs:
    """The output folder of one job run, holding one Parquet table per name."""

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self.spark = spark
        self.folder = folder or run_folder(spark, job)
        self.written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: Sequence[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` and return the stored table.

        Spark deletes the shuffle files of the write as soon as it ends. By default they stay until the driver
        collects garbage, and a job of many writes would hold those of all of them.
        """
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        before = self.spark.conf.get(_FREE_SHUFFLES)
        self.spark.conf.set(_FREE_SHUFFLES, "true")
        try:
            writer.parquet(self.path(name))
        finally:
            self.spark.conf.set(_FREE_SHUFFLES, before)
        self.written.add(name)
        return self.spark.read.parquet(self.path(name))

    def keep_only(self, *names: str) -> None:
        """Delete the tables that this object has written, except ``names``, once nothing reads them any more."""
        for name in self.written.difference(names):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self.written.intersection_update(names)
