"""Stored tables: what a write leaves behind."""

import time

from pyspark.sql import functions as F

from bramble.operators.materialize import Outputs


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {path for path in files.mkString("\n").split("\n") if "/shuffle_" in path}


def test_a_write_leaves_no_shuffle_files(spark, tmp_path):
    before = shuffle_files(spark)
    numbers = spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count()
    stored = Outputs(spark, "numbers", str(tmp_path)).write(numbers, "numbers")
    end = time.time() + 10
    while shuffle_files(spark) - before and time.time() < end:  # Spark deletes them in the background
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert stored.count() == 7
