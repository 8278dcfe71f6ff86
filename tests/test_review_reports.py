import pytest

from bramble.plans import review_reports as rr
from tests.oracle import assert_matches

CASES = [
    (rr.review_dedup, rr.REVIEW_DEDUP_SQL),
    (rr.review_enrich, rr.REVIEW_ENRICH_SQL),
    (rr.helpfulness_by_score, rr.HELPFULNESS_BY_SCORE_SQL),
    (rr.review_distribution_report, rr.REVIEW_DISTRIBUTION_REPORT_SQL),
    (rr.monthly_score_pivot, rr.MONTHLY_SCORE_PIVOT_SQL),
    (rr.reviewer_counts, rr.REVIEWER_COUNTS_SQL),
    (rr.top_reviewers, rr.TOP_REVIEWERS_SQL),
    (rr.table_shape, rr.TABLE_SHAPE_SQL),
    (rr.describe_numeric, rr.DESCRIBE_NUMERIC_SQL),
    (rr.value_counts, rr.VALUE_COUNTS_SQL),
    (rr.value_shares, rr.VALUE_SHARES_SQL),
    (rr.length_stats, rr.LENGTH_STATS_SQL),
    (rr.box_stats, rr.BOX_STATS_SQL),
    (rr.violin_density, rr.VIOLIN_DENSITY_SQL),
    (rr.first_per_class, rr.FIRST_PER_CLASS_SQL),
    (rr.head_rows, rr.HEAD_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_report_matches_reference_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), sql, data_dir)
