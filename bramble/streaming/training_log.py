"""Streaming ingest of training-log lines into the current log.

Lines may arrive out of logged_at order and hours late; none is dropped. Each
micro-batch writes its own current lines per (run_id, fold, epoch, split,
metric) to a change log, and the current log is the same "latest logged_at,
then largest value" choice over all batches, so it equals the batch ingest of
the same lines whatever the batch boundaries and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bramble.plans.training_log import current_log_of
from bramble.session import run_folder
from bramble.sources.schemas import TRAINING_LOG
from bramble.streaming.changelog import read_log, run_stream, stream_source, write_batch

SOURCE_PATTERN = "training_log.parquet"
FILES_PER_BATCH = 200


def start_training_log_ingest(spark: SparkSession, source_dir: str, folder: str, pattern: str = SOURCE_PATTERN,
                              files_per_batch: int | None = FILES_PER_BATCH, until_drained: bool = True):
    """Stream log lines into the current log kept under ``folder``."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(current_log_of(batch), f"{folder}/changes", batch_id)

    source = stream_source(spark, source_dir, pattern, TRAINING_LOG, files_per_batch)
    return run_stream(source, per_batch, f"{folder}/checkpoint", until_drained)


def current_log_table(spark: SparkSession, folder: str) -> DataFrame:
    """The current log as of the last completed micro-batch."""
    return current_log_of(read_log(spark, f"{folder}/changes", TRAINING_LOG))


def training_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log lines in ``data_dir`` into a new current log until drained, then return it."""
    folder = run_folder(spark, "training_log_stream")
    start_training_log_ingest(spark, data_dir, folder)
    return current_log_table(spark, folder)
