import os
import tempfile

import pyarrow.parquet as pq
import pytest

from bramble.plans import ingest
from bramble.plans.training_log import TRAINING_LOG_INGEST_SQL
from bramble.sources.tables import read_table
from bramble.streaming import training_log as log_streams
from tests.oracle import assert_matches


def _deliveries(data_dir, table, parts, seed=7):
    """The table's rows cut into ``parts`` delivery files in a shuffled order, so that
    older versions often arrive after newer ones, plus a re-delivery of the first file."""
    rows = pq.read_table(os.path.join(data_dir, f"{table}.parquet"))
    order = list(range(rows.num_rows))
    import random
    random.Random(seed).shuffle(order)
    shuffled = rows.take(order)
    size = -(-rows.num_rows // parts)
    files = [shuffled.slice(i * size, size) for i in range(parts)]
    return files + [files[0]]


def _deliver(folder, table, files, start):
    for i, part in enumerate(files, start):
        pq.write_table(part, os.path.join(folder, f"{table}-{i:03d}.parquet"))


def test_review_ingest_quarantines_invalid_rows(spark, odd_dir):
    assert_matches(ingest.review_ingest(spark, odd_dir), ingest.REVIEW_INGEST_SQL, odd_dir)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_training_log_stream_equals_batch_ingest(spark, request, which):
    data_dir = request.getfixturevalue(which)
    source, out = tempfile.mkdtemp(prefix="log-in-"), tempfile.mkdtemp(prefix="log-out-")
    files = _deliveries(data_dir, "training_log", 3)
    _deliver(source, "training_log", files[:1], 0)
    log_streams.start_training_log_ingest(spark, source, out, pattern="training_log-*.parquet")
    _deliver(source, "training_log", files[1:], 1)
    log_streams.start_training_log_ingest(spark, source, out, pattern="training_log-*.parquet")
    assert_matches(log_streams.current_log_table(spark, out), TRAINING_LOG_INGEST_SQL, data_dir)
