"""Batch ingest of review deliveries into the review table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.operators.materialize import Outputs
from bramble.sources.reviews import checked_reviews, latest_valid_versions, raw_reviews
from bramble.sources.schemas import REVIEW_COLUMNS


def review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deliveries with the fixed schema, quarantine invalid rows (score outside 1 to 5,
    negative votes, missing text) with their reason, and write each Id's latest valid version
    as the review table, which is returned."""
    out = Outputs(spark, "review_ingest")
    checked = checked_reviews(raw_reviews(spark, data_dir))
    out.write(checked.where(F.col("reason").isNotNull()).dropDuplicates(["Id", "fetched_at"]), "quarantine")
    return out.write(latest_valid_versions(checked), "reviews")


REVIEW_INGEST_SQL = f"""SELECT {', '.join(REVIEW_COLUMNS)} FROM reviews
WHERE Score BETWEEN 1 AND 5 AND HelpfulnessNumerator >= 0 AND HelpfulnessDenominator >= 0 AND Text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY Id ORDER BY fetched_at DESC) = 1"""
