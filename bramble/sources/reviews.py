"""Review table: current versions and the deduplicated review set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.operators.dedup import first_per_key, latest_per_key
from bramble.sources.schemas import REVIEW_COLUMNS
from bramble.sources.tables import read_table

# A review is the same review when these agree; product and score are not part of it.
DEDUP_KEYS = ["UserId", "ProfileName", "Time", "Text"]


def raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def current_versions(reviews: DataFrame) -> DataFrame:
    """Each Id's latest fetched version (rows sharing Id and fetched_at are identical)."""
    return latest_per_key(reviews, ["Id"], ["fetched_at"])


def dedup_reviews(current: DataFrame) -> DataFrame:
    """One row per (UserId, ProfileName, Time, Text), keeping the lowest Id.

    Nulls compare equal and text compares exactly; the kept row brings its own
    ProductId, Score, votes, Summary and fetched_at.
    """
    return first_per_key(current, DEDUP_KEYS, ["Id"])


def deduplicated_reviews(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The deduplicated review set that the review reports and text jobs start from.

    With ``columns`` only those columns are returned, and only what the
    deduplication needs besides them is read and shuffled. When the text itself
    is not wanted, reviews are told apart by a SHA-256 digest of the text
    instead, so the largest column never enters a shuffle.
    """
    raw = raw_reviews(spark, data_dir)
    if columns is None:
        return dedup_reviews(current_versions(raw))
    columns = list(columns)
    need = list(dict.fromkeys(["Id", "fetched_at", "UserId", "ProfileName", "Time", *columns]))
    if "Text" in need:
        return dedup_reviews(current_versions(raw.select(*need))).select(*columns)
    keyed = current_versions(raw.select(*need, F.sha2(F.col("Text"), 256).alias("_text")))
    return first_per_key(keyed, ["UserId", "ProfileName", "Time", "_text"], ["Id"]).select(*columns)


def review_rejection() -> Column:
    """Why a review row cannot be used, or null when it can."""
    return (F.when(~F.col("Score").between(1, 5), F.lit("score outside 1 to 5"))
            .when((F.col("HelpfulnessNumerator") < 0) | (F.col("HelpfulnessDenominator") < 0),
                  F.lit("negative vote count"))
            .when(F.col("Text").isNull(), F.lit("missing text")))


def checked_reviews(reviews: DataFrame) -> DataFrame:
    """Review rows with a ``reason`` column (null for a usable row)."""
    return reviews.withColumn("reason", review_rejection())


def latest_valid_versions(checked: DataFrame) -> DataFrame:
    """Each Id's latest valid version, with the eleven source columns unchanged.

    Identical re-delivered rows collapse in the aggregate (they share Id and
    fetched_at), so no separate distinct pass is needed.
    """
    return current_versions(checked.where(F.col("reason").isNull()).select(*REVIEW_COLUMNS))
