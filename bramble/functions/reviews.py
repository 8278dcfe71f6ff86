"""Column expressions for review rows. All are native Spark expressions
(whole-stage code generation, no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HELPFUL = "Helpful"
INTERMEDIATE = "Intermediate"
NO_INDICATION = "No Indication"
NOT_HELPFUL = "Not Helpful"
HELPFULNESS_BUCKETS = [HELPFUL, INTERMEDIATE, NO_INDICATION, NOT_HELPFUL]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def helpfulness_bucket(numerator="HelpfulnessNumerator", denominator="HelpfulnessDenominator") -> Column:
    """Bucket a review by its helpful votes n out of d votes.

    No votes is 'No Indication'; otherwise more than three quarters helpful is
    'Helpful', fewer than one quarter 'Not Helpful', the rest 'Intermediate'.
    Both bounds are strict and compared in integers (4n > 3d, 4n < d), so
    n > d is accepted and no rounding creeps in.
    """
    n, d = _col(numerator), _col(denominator)
    return (
        F.when(d == 0, F.lit(NO_INDICATION))
        .when(n * 4 > d * 3, F.lit(HELPFUL))
        .when(n * 4 < d, F.lit(NOT_HELPFUL))
        .otherwise(F.lit(INTERMEDIATE))
    )


def score_class(score="Score") -> Column:
    """Sentiment class of a rating: above 3 is 'Positive', anything else
    (3 and a missing score included) is 'Negative'."""
    return F.when(_col(score) > 3, F.lit("Positive")).otherwise(F.lit("Negative"))


def word_count(text) -> Column:
    """Pieces of the text split on single spaces (U+0020): spaces + 1.

    Empty pieces count; tabs and line breaks do not split. A missing text
    counts as the one word 'nan'. Computed from lengths, without building an
    array per row.
    """
    t = F.coalesce(_col(text), F.lit("nan"))
    return (F.length(t) - F.length(F.replace(t, F.lit(" "), F.lit(""))) + 1).cast("bigint")


def epoch_to_datetime(seconds="Time") -> Column:
    """1970-01-01 00:00:00 plus the given seconds, as a zoneless timestamp.

    Independent of the session time zone, unlike ``timestamp_seconds``.
    """
    return F.timestamp_add("SECOND", _col(seconds), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
