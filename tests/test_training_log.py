import math

import numpy as np
import pytest

from bramble.plans import training_log as tl
from tests.oracle import assert_matches

CASES = [
    (tl.training_log_ingest, tl.TRAINING_LOG_INGEST_SQL),
    (tl.epoch_mean_history, tl.EPOCH_MEAN_HISTORY_SQL),
    (tl.ema_smooth, tl.EMA_SMOOTH_SQL),
    (tl.validation_curve, tl.VALIDATION_CURVE_SQL),
    (tl.fold_mean_score, tl.FOLD_MEAN_SCORE_SQL),
    (tl.cv_results_summary, tl.CV_RESULTS_SUMMARY_SQL),
    (tl.final_fit_errors, tl.FINAL_FIT_ERRORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_log_job_matches_reference_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), sql, data_dir)


def test_exponential_smoothing():
    assert list(tl.exponential_smoothing(np.array([10.0, 20.0, 30.0]), 0.9)) == pytest.approx([10, 11, 12.9])
    s = tl.exponential_smoothing(np.array([1.0, float("nan"), 3.0]), 0.9)
    assert s[0] == 1.0 and math.isnan(s[1]) and math.isnan(s[2])


def test_relogged_epoch_keeps_latest_line_and_largest_tie(spark):
    # Made-up log lines: epoch 1 logged twice (a resumed run) and a tie at the same instant.
    rows = [
        (1, 0, 1, "train", "loss", 5.0, "2021-01-01 00:00:00"),
        (1, 0, 1, "train", "loss", 4.0, "2021-01-02 00:00:00"),
        (1, 0, 2, "train", "loss", 2.0, "2021-01-03 00:00:00"),
        (1, 0, 2, "train", "loss", float("nan"), "2021-01-03 00:00:00"),
        (1, None, 1, "train", "loss", 7.0, "2021-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "run_id long, fold int, epoch int, split string, metric string, value double, "
                                     "ts string").selectExpr("*", "CAST(ts AS TIMESTAMP_NTZ) AS logged_at").drop("ts")
    got = {(r["fold"], r["epoch"]): r["value"] for r in tl.current_log_of(df).collect()}
    assert got[(0, 1)] == 4.0 and math.isnan(got[(0, 2)]) and got[(None, 1)] == 7.0


def test_long_series_smooth_alike_in_chunks(spark):
    # Made-up curves: one with a NaN in the middle, one of the final fit (no fold) with gaps between epochs.
    rng = np.random.default_rng(3)
    curves = {0: rng.normal(size=100), None: rng.normal(size=40), 1: rng.normal(size=30)}
    curves[1][17] = float("nan")
    rows = [(1, fold, 3 * e + 1, "train", "loss", float(v)) for fold, values in curves.items()
            for e, v in enumerate(values)]
    log = spark.createDataFrame(rows, "run_id long, fold int, epoch int, split string, metric string, value double")
    got = {(r["fold"], r["epoch"]): r["smoothed"] for r in tl.ema_smooth_of(log, 0.9, chunk_epochs=7).collect()}
    assert len(got) == len(rows)
    for fold, values in curves.items():
        want = tl.exponential_smoothing(values, 0.9)
        assert [got[(fold, 3 * e + 1)] for e in range(len(values))] == pytest.approx(list(want), nan_ok=True)
