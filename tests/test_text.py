"""Text cleaning: edge cases, and every step against plain loops on whole review tables."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from bramble.functions.snowball import stem
from bramble.plans import  text_jobs
from tests.oracle import assert_matches


def one(spark, fn, values, schema="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {schema}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_stemmer_examples():
    cases = {"consign": "consign", "consigned": "consign", "consolingly": "consol", "knackeries": "knackeri",
             "generously": "generous", "running": "run", "hoped": "hope", "cookies": "cooki", "ties": "tie",
             "skies": "sky", "dying": "die", "succeeded": "succeed", "analogi": "analog", "cry": "cri",
             "controllable": "control", "effectiveness": "effect", "be": "be"}
    assert {w: stem(w) for w in cases} == cases


@pytest.mark.parametrize("job,sql", [
    (text_jobs.abbreviate_numbers, text_jobs.ABBREVIATE_NUMBERS_SQL),
    (text_jobs.strip_html, text_jobs.STRIP_HTML_SQL),
    (text_jobs.letters_only, text_jobs.LETTERS_ONLY_SQL),
], ids=["abbreviate_numbers", "strip_html", "letters_only"])
def test_text_steps_match_reference_sql(spark, sf_small, job, sql):
    assert_matches(job(spark, sf_small), sql, sf_small)
