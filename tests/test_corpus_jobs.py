"""Corpus, vocabulary, fold and profile jobs against plain Python over whole review tables."""
from hashlib import md5
from math import ceil

import pyarrow.parquet as pq
import pytest
from bramble.plans import review_reports
from bramble.sources.reviews import deduplicated_reviews


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def reviews(spark, data_dir):
    return deduplicated_reviews(spark, data_dir, ["Id", "Score", "Text"]).orderBy("Id").collect()


def test_column_profile(spark, data_dir):
    table = pq.read_table(f"{data_dir}/reviews.parquet")
    got = [tuple(r) for r in review_reports.column_profile(spark, data_dir).orderBy("position").collect()]
    kinds = {"int64": "bigint", "string": "string", "large_string": "string"}
    assert got == [(i + 1, f.name, kinds.get(str(f.type), "timestamp_ntz"),
                    table.num_rows - table.column(i).null_count, table.num_rows) for i, f in enumerate(table.schema)]


def test_length_quantiles_are_within_the_rank_error(spark, data_dir, reviews):
    lengths = sorted(len(("nan" if r["Text"] is None else r["Text"]).split(" ")) for r in reviews)
    slack = len(lengths) / 1000 + 1
    for r in review_reports.review_length_quantiles_approx(spark, data_dir).collect():
        below, up_to = sum(n < r["value"] for n in lengths), sum(n <= r["value"] for n in lengths)
        assert below - slack <= r["q"] * len(lengths) <= up_to + slack
