"""Training-log jobs: the current log, fold averages, smoothed curves and run summaries.

The raw log may hold re-logged epochs (after a resumed run), repeated lines
and late lines. The current log keeps, per (run_id, fold, epoch, split,
metric) with the final fit's null fold as its own value, the latest line, and
among lines logged at the same instant the largest value (NaN counting as
largest, as it does in Spark's ordering). It is computed by aggregation, so a
repeated key shrinks map-side.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bramble.operators.dedup import latest_per_key
from bramble.operators.materialize import Outputs
from bramble.sources.tables import read_table

LOG_KEY = ["run_id", "fold", "epoch", "split", "metric"]
SERIES_KEY = ["run_id", "fold", "split", "metric"]
LOG_COLUMNS = LOG_KEY + ["value", "logged_at"]
# Epochs of a series that one task smooths at a time.
CHUNK_EPOCHS = 1000


def current_log_of(log: DataFrame) -> DataFrame:
    """One line per key: latest logged_at, then largest value."""
    return latest_per_key(log, LOG_KEY, ["logged_at", "value"]).select(*LOG_COLUMNS)


def current_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_log_of(read_table(spark, data_dir, "training_log"))


CURRENT_LOG_CTE = """
L AS (
  SELECT * FROM training_log
  QUALIFY row_number() OVER (PARTITION BY run_id, fold, epoch, split, metric ORDER BY logged_at DESC, value DESC) = 1
)"""


def training_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw log lines into the current log and write it."""
    return Outputs(spark, "training_log_ingest").write(current_log(spark, data_dir), "current_log")


TRAINING_LOG_INGEST_SQL = f"WITH {CURRENT_LOG_CTE} SELECT {', '.join(LOG_COLUMNS)} FROM L"


def epoch_mean_history_of(current: DataFrame) -> DataFrame:
    val = current.where((F.col("split") == "validation") & (F.col("metric") == "mae") & F.col("fold").isNotNull())
    return val.groupBy("run_id", "epoch").agg(F.count("*").cast("int").alias("folds"), F.avg("value").alias("val_mae"))


def epoch_mean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean validation MAE over cross-validation folds per run and epoch."""
    return epoch_mean_history_of(current_log(spark, data_dir))


EPOCH_MEAN_HISTORY_SQL = f"""WITH {CURRENT_LOG_CTE}
SELECT run_id, epoch, CAST(count(*) AS INTEGER) AS folds, avg(value) AS val_mae
FROM L WHERE split = 'validation' AND metric = 'mae' AND fold IS NOT NULL GROUP BY run_id, epoch"""


def exponential_smoothing(values: np.ndarray, factor: float, before: float | None = None) -> np.ndarray:
    """s[t] = factor * s[t-1] + (1 - factor) * x[t]. A NaN carries forward. ``before`` is the smoothed
    value before the first one; without it s[0] = x[0]."""
    out = np.empty(len(values), dtype=float)
    s = before
    for t, x in enumerate(values):
        s = x if s is None else factor * s + (1.0 - factor) * x
        out[t] = s
    return out


def _nan_flags(pdf: pd.DataFrame, columns) -> pd.DataFrame:
    """Arrow writes a pandas NaN as null; carry NaN-ness in a flag column instead."""
    for c in columns:
        pdf[f"{c}_nan"] = np.isnan(pdf[c].to_numpy(dtype=float))
    return pdf


def _restore_nan(columns):
    return [F.when(F.col(f"{c}_nan"), F.lit(float("nan"))).otherwise(F.col(c)).alias(c) for c in columns]


def ema_smooth_of(current: DataFrame, factor: float = 0.9, chunk_epochs: int = CHUNK_EPOCHS) -> DataFrame:
    """Smoothed value of every series (run_id, fold, split, metric) in epoch order.

    A series is cut into chunks of ``chunk_epochs`` epochs. Smoothing a chunk turns the value before it, s,
    into decay * s + gain, so one row per chunk is enough to find the value before every chunk; then all
    chunks are smoothed side by side. A long series is never in one task.
    """
    chunk = F.floor(F.col("epoch") / F.lit(chunk_epochs))
    current = current.withColumn("chunk", chunk)

    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf.sort_values("epoch")["value"].to_numpy(dtype=float)
        out = pdf[[*SERIES_KEY, "chunk"]].iloc[:1].copy()
        out["fold"] = out["fold"].astype("Int32")
        out["opening"] = exponential_smoothing(x, factor)[-1]
        out["decay"], out["gain"] = factor ** len(x), exponential_smoothing(x, factor, 0.0)[-1]
        return _nan_flags(out, ["opening", "gain"])

    def enter(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("chunk")
        pdf["fold"] = pdf["fold"].astype("Int32")
        entries, s = [], None
        for row in pdf.itertuples():
            entries.append(s)
            opening = float("nan") if row.opening_nan else row.opening
            gain = float("nan") if row.gain_nan else row.gain
            s = opening if s is None else row.decay * s + gain
        pdf["first"] = [e is None for e in entries]
        pdf["before"] = [0.0 if e is None else e for e in entries]
        return _nan_flags(pdf[[*SERIES_KEY, "chunk", "first", "before"]], ["before"])

    key = "run_id bigint, fold int, split string, metric string, chunk bigint"
    summaries = current.select(*SERIES_KEY, "chunk", "epoch", "value").groupBy(*SERIES_KEY, "chunk").applyInPandas(
        summarise, f"{key}, opening double, decay double, gain double, opening_nan boolean, gain_nan boolean")
    entries = summaries.groupBy(*SERIES_KEY).applyInPandas(enter, f"{key}, first boolean, before double, before_nan boolean")
    entries = entries.select(*[F.col(c).alias(f"_{c}") for c in [*SERIES_KEY, "chunk"]], "first", "before", "before_nan")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*SERIES_KEY, "chunk"]]
    entered = current.join(entries, reduce(and_, same))
    schema = ("run_id bigint, fold int, split string, metric string, epoch int, value double, smoothed double, "
              "value_nan boolean, smoothed_nan boolean")

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("epoch")
        pdf["fold"] = pdf["fold"].astype("Int32")
        first, before, lost = pdf[["first", "before", "before_nan"]].iloc[0]
        pdf["smoothed"] = exponential_smoothing(pdf["value"].to_numpy(dtype=float), factor,
                                                None if first else float("nan") if lost else before)
        return _nan_flags(pdf[["run_id", "fold", "split", "metric", "epoch", "value", "smoothed"]],
                          ["value", "smoothed"])

    smoothed = (entered.select(*SERIES_KEY, "chunk", "epoch", "value", "first", "before", "before_nan")
                .groupBy(*SERIES_KEY, "chunk").applyInPandas(smooth, schema))
    return smoothed.select(*SERIES_KEY, "epoch", *_restore_nan(["value", "smoothed"]))


def ema_smooth(spark: SparkSession, data_dir: str, factor: float = 0.9) -> DataFrame:
    """Exponentially smoothed value of every logged metric series, in epoch order."""
    return ema_smooth_of(current_log(spark, data_dir), factor)


EMA_SMOOTH_SQL = f"""WITH RECURSIVE {CURRENT_LOG_CTE}, o AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, fold, split, metric ORDER BY epoch) AS rn FROM L
), r AS (
  SELECT run_id, fold, split, metric, epoch, value, rn, value AS smoothed FROM o WHERE rn = 1
  UNION ALL
  SELECT o.run_id, o.fold, o.split, o.metric, o.epoch, o.value, o.rn, 0.9 * r.smoothed + 0.1 * o.value
  FROM r JOIN o ON o.run_id = r.run_id AND o.fold IS NOT DISTINCT FROM r.fold AND o.split = r.split
    AND o.metric = r.metric AND o.rn = r.rn + 1
)
SELECT run_id, fold, split, metric, epoch, value, smoothed FROM r"""


def validation_curve_of(current: DataFrame, skip: int = 10, factor: float = 0.9) -> DataFrame:
    """Fold-mean validation MAE per epoch of each run in a current log, first ``skip`` points
    dropped, smoothed. One run's curve (one point per epoch) is smoothed in one group."""
    history = epoch_mean_history_of(current)
    schema = "run_id bigint, step int, epoch int, val_mae double, smoothed double, val_mae_nan boolean, smoothed_nan boolean"

    def curve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("epoch").iloc[skip:]
        out = pd.DataFrame({
            "run_id": pdf["run_id"].to_numpy(), "step": np.arange(1, len(pdf) + 1, dtype="int32"),
            "epoch": pdf["epoch"].to_numpy(dtype="int32"), "val_mae": pdf["val_mae"].to_numpy(dtype=float)})
        out["smoothed"] = exponential_smoothing(out["val_mae"].to_numpy(), factor)
        return _nan_flags(out, ["val_mae", "smoothed"])

    curves = history.select("run_id", "epoch", "val_mae").groupBy("run_id").applyInPandas(curve, schema)
    return curves.select("run_id", "step", "epoch", *_restore_nan(["val_mae", "smoothed"]))


def validation_curve(spark: SparkSession, data_dir: str, skip: int = 10, factor: float = 0.9) -> DataFrame:
    """Fold-mean validation MAE per epoch of each run, first ``skip`` points dropped, smoothed."""
    return validation_curve_of(current_log(spark, data_dir), skip, factor)


VALIDATION_CURVE_SQL = f"""WITH RECURSIVE {CURRENT_LOG_CTE}, h AS (
  SELECT run_id, epoch, avg(value) AS val_mae FROM L
  WHERE split = 'validation' AND metric = 'mae' AND fold IS NOT NULL GROUP BY run_id, epoch
), o AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch) - 10 AS step FROM h
), r AS (
  SELECT run_id, step, epoch, val_mae, val_mae AS smoothed FROM o WHERE step = 1
  UNION ALL
  SELECT o.run_id, o.step, o.epoch, o.val_mae, 0.9 * r.smoothed + 0.1 * o.val_mae
  FROM r JOIN o ON o.run_id = r.run_id AND o.step = r.step + 1
)
SELECT run_id, CAST(step AS INTEGER) AS step, epoch, val_mae, smoothed FROM r"""


def _final_values(current: DataFrame) -> DataFrame:
    """(run_id, fold, split, metric, value) at each fold series' largest epoch."""
    folds = current.where(F.col("fold").isNotNull())
    return (folds.groupBy(*SERIES_KEY).agg(F.max(F.struct("epoch", "value")).alias("last"))
            .select(*SERIES_KEY, F.col("last.value").alias("value")))


def fold_mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated score of each run: mean over folds of the final validation MAE."""
    final = _final_values(current_log(spark, data_dir))
    val = final.where((F.col("split") == "validation") & (F.col("metric") == "mae"))
    return val.groupBy("run_id").agg(F.count("*").cast("int").alias("folds"), F.avg("value").alias("mean_val_mae"))


FINAL_VALUES_CTE = CURRENT_LOG_CTE + """, fv AS (
  SELECT run_id, fold, split, metric, arg_max(value, epoch) AS value FROM L
  WHERE fold IS NOT NULL GROUP BY run_id, fold, split, metric
)"""

FOLD_MEAN_SCORE_SQL = f"""WITH {FINAL_VALUES_CTE}
SELECT run_id, CAST(count(*) AS INTEGER) AS folds, avg(value) AS mean_val_mae
FROM fv WHERE split = 'validation' AND metric = 'mae' GROUP BY run_id"""


def cv_results_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: mean final train and validation loss and MAE over folds, ranked by validation MAE
    (NaN and missing last, ties to the smaller run_id)."""
    current = current_log(spark, data_dir)
    final = _final_values(current)

    def mean_of(split: str, metric: str):
        return F.avg(F.when((F.col("split") == split) & (F.col("metric") == metric), F.col("value")))

    runs = final.groupBy("run_id").agg(
        F.count_distinct("fold").cast("int").alias("folds"),
        mean_of("train", "loss").alias("train_loss"), mean_of("train", "mae").alias("train_mae"),
        mean_of("validation", "loss").alias("val_loss"), mean_of("validation", "mae").alias("val_mae"))
    known = F.when(~F.isnan("val_mae"), F.col("val_mae"))
    order = Window.orderBy(known.asc_nulls_last(), F.col("run_id").asc())
    return runs.select("*", F.row_number().over(order).cast("int").alias("rank"))


CV_RESULTS_SUMMARY_SQL = f"""WITH {FINAL_VALUES_CTE}, r AS (
  SELECT run_id, CAST(count(DISTINCT fold) AS INTEGER) AS folds,
    avg(value) FILTER (WHERE split = 'train' AND metric = 'loss') AS train_loss,
    avg(value) FILTER (WHERE split = 'train' AND metric = 'mae') AS train_mae,
    avg(value) FILTER (WHERE split = 'validation' AND metric = 'loss') AS val_loss,
    avg(value) FILTER (WHERE split = 'validation' AND metric = 'mae') AS val_mae
  FROM fv GROUP BY run_id
)
SELECT *, CAST(row_number() OVER (ORDER BY CASE WHEN NOT isnan(val_mae) THEN val_mae END NULLS LAST, run_id) AS INTEGER) AS rank
FROM r"""


def final_fit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training error of each run's final model (fitted on all rows after cross-validation)."""
    current = current_log(spark, data_dir)
    final = current.where(F.col("fold").isNull() & (F.col("split") == "train"))

    def last_of(metric: str):
        return F.max(F.when(F.col("metric") == metric, F.struct("epoch", "value"))).getField("value")

    return final.groupBy("run_id").agg(
        F.max("epoch").alias("epochs"), last_of("loss").alias("mse"), last_of("mae").alias("mae"))


FINAL_FIT_ERRORS_SQL = f"""WITH {CURRENT_LOG_CTE}
SELECT run_id, max(epoch) AS epochs,
  arg_max(value, epoch) FILTER (WHERE metric = 'loss') AS mse,
  arg_max(value, epoch) FILTER (WHERE metric = 'mae') AS mae
FROM L WHERE fold IS NULL AND split = 'train' GROUP BY run_id"""
