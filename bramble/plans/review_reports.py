"""Review analytics: deduplication, the enriched review table and the reports on it.

Every report starts from the deduplicated reviews (one row per reviewer,
profile name, review time and text) and is a native aggregate: partial
aggregation runs map-side, so only per-partition partial counts cross the
shuffle, and a hot product or reviewer never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bramble.functions.reviews import (
    HELPFUL,
    INTERMEDIATE,
    NO_INDICATION,
    NOT_HELPFUL,
    epoch_to_datetime,
    helpfulness_bucket,
    score_class,
    word_count,
)
from bramble.operators.materialize import Outputs
from bramble.sources.reviews import current_versions, deduplicated_reviews, raw_reviews
from bramble.sources.schemas import REVIEW_COLUMNS
from bramble.sources.tables import table_path

# Reference SQL (DuckDB) for the current versions C and deduplicated reviews D.
DEDUPLICATED_REVIEWS_CTE = """
cur AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY fetched_at DESC) = 1
), d AS (
  SELECT * FROM cur
  QUALIFY row_number() OVER (PARTITION BY UserId, ProfileName, "Time", Text ORDER BY Id) = 1
)"""

# Reference SQL for word counts, helpfulness bucket and sentiment class on D.
ENRICHED_REVIEWS_CTE = DEDUPLICATED_REVIEWS_CTE + """, e AS (
  SELECT *,
    CASE WHEN HelpfulnessDenominator = 0 THEN 'No Indication'
         WHEN HelpfulnessNumerator > 0.75 * HelpfulnessDenominator THEN 'Helpful'
         WHEN HelpfulnessNumerator < 0.25 * HelpfulnessDenominator THEN 'Not Helpful'
         ELSE 'Intermediate' END AS Helpfulness,
    CASE WHEN Score > 3 THEN 'Positive' ELSE 'Negative' END AS ScoreClass,
    CAST(len(string_split(coalesce(Text, 'nan'), ' ')) AS BIGINT) AS TextLength,
    CAST(len(string_split(coalesce(Summary, 'nan'), ' ')) AS BIGINT) AS SummaryLength,
    TIMESTAMP '1970-01-01 00:00:00' + to_seconds("Time") AS DateTime
  FROM d
)"""


def with_review_features(d: DataFrame) -> DataFrame:
    """Add Helpfulness, DateTime, TextLength, SummaryLength and ScoreClass."""
    return d.select(
        "*",
        helpfulness_bucket().alias("Helpfulness"),
        epoch_to_datetime("Time").alias("DateTime"),
        word_count("Text").alias("TextLength"),
        word_count("Summary").alias("SummaryLength"),
        score_class().alias("ScoreClass"),
    )


def review_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate-free reviews: one row per reviewer, profile name, time and text, lowest Id kept."""
    return deduplicated_reviews(spark, data_dir)


REVIEW_DEDUP_SQL = f"WITH {DEDUPLICATED_REVIEWS_CTE} SELECT {', '.join(REVIEW_COLUMNS)} FROM d"


ENRICHED_COLUMNS = [
    "Id", "ProductId", "UserId", "Score", "Time", "HelpfulnessNumerator", "HelpfulnessDenominator",
    "Helpfulness", "DateTime", "TextLength", "SummaryLength", "ScoreClass",
]


def enriched_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_review_features(deduplicated_reviews(spark, data_dir)).select(*ENRICHED_COLUMNS)


def review_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analytic review table, written to the shared folder and returned from there."""
    out = Outputs(spark, "review_enrich")
    return out.write(enriched_reviews(spark, data_dir), "enriched_reviews")


REVIEW_ENRICH_SQL = f"WITH {ENRICHED_REVIEWS_CTE} SELECT {', '.join(ENRICHED_COLUMNS)} FROM e"


def helpfulness_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crosstab of rating against helpfulness bucket: one row per Score, one count per bucket.

    Conditional counts in a single aggregate instead of a pivot, so the bucket
    columns exist (as zeros) even when a bucket never occurs.
    """
    d = deduplicated_reviews(spark, data_dir, ["Score", "HelpfulnessNumerator", "HelpfulnessDenominator"]).select(
        "Score", helpfulness_bucket().alias("h"))
    counts = [
        F.count_if(F.col("h") == F.lit(bucket)).alias(name)
        for bucket, name in [(HELPFUL, "helpful"), (INTERMEDIATE, "intermediate"),
                             (NO_INDICATION, "no_indication"), (NOT_HELPFUL, "not_helpful")]
    ]
    return d.groupBy("Score").agg(*counts)


HELPFULNESS_BY_SCORE_SQL = f"""WITH {ENRICHED_REVIEWS_CTE}
SELECT Score,
  CAST(count(*) FILTER (WHERE Helpfulness = 'Helpful') AS BIGINT) AS helpful,
  CAST(count(*) FILTER (WHERE Helpfulness = 'Intermediate') AS BIGINT) AS intermediate,
  CAST(count(*) FILTER (WHERE Helpfulness = 'No Indication') AS BIGINT) AS no_indication,
  CAST(count(*) FILTER (WHERE Helpfulness = 'Not Helpful') AS BIGINT) AS not_helpful
FROM e GROUP BY Score"""


def review_distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, percentage shares and ranks of reviews by Score, Helpfulness and ScoreClass.

    Each review emits one (dimension, value) pair per dimension; the partial
    aggregate collapses them map-side, and the share and rank windows then run
    over the few aggregated rows only.
    """
    d = deduplicated_reviews(spark, data_dir, ["Score", "HelpfulnessNumerator", "HelpfulnessDenominator"]).select(
        "Score", helpfulness_bucket().alias("Helpfulness"), score_class().alias("ScoreClass"))
    pairs = d.select(F.explode(F.array(
        F.struct(F.lit("Score").alias("dimension"), F.col("Score").cast("string").alias("value")),
        F.struct(F.lit("Helpfulness").alias("dimension"), F.col("Helpfulness").alias("value")),
        F.struct(F.lit("ScoreClass").alias("dimension"), F.col("ScoreClass").alias("value")),
    )).alias("p")).select("p.*")
    counts = pairs.groupBy("dimension", "value").agg(F.count("*").alias("n"))
    per_dim = Window.partitionBy("dimension")
    ranked = Window.partitionBy("dimension").orderBy(F.desc("n"), F.asc("value"))
    return counts.select(
        "dimension", "value", "n",
        (F.col("n") * 100.0 / F.sum("n").over(per_dim)).alias("share"),
        F.row_number().over(ranked).cast("int").alias("rank"),
    )


REVIEW_DISTRIBUTION_REPORT_SQL = f"""WITH {ENRICHED_REVIEWS_CTE}, p AS (
  SELECT 'Score' AS dimension, CAST(Score AS VARCHAR) AS value FROM e
  UNION ALL SELECT 'Helpfulness', Helpfulness FROM e
  UNION ALL SELECT 'ScoreClass', ScoreClass FROM e
), c AS (SELECT dimension, value, count(*) AS n FROM p GROUP BY ALL)
SELECT dimension, value, CAST(n AS BIGINT) AS n,
  n * 100.0 / sum(n) OVER (PARTITION BY dimension) AS share,
  CAST(row_number() OVER (PARTITION BY dimension ORDER BY n DESC, value) AS INTEGER) AS rank
FROM c"""


def monthly_score_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per calendar (year, month) with one count column per rating 1 to 5."""
    dt = epoch_to_datetime("Time")
    d = deduplicated_reviews(spark, data_dir, ["Time", "Score"]).select(
        F.year(dt).alias("year"), F.month(dt).alias("month"), "Score")
    scores = [F.count_if(F.col("Score") == k).alias(f"score_{k}") for k in range(1, 6)]
    pivot = d.groupBy("year", "month").agg(*scores)
    return pivot.select("*", sum((F.col(f"score_{k}") for k in range(1, 6)), F.lit(0)).alias("total"))


MONTHLY_SCORE_PIVOT_SQL = f"""WITH {ENRICHED_REVIEWS_CTE}, m AS (
  SELECT CAST(year(DateTime) AS INTEGER) AS year, CAST(month(DateTime) AS INTEGER) AS month, Score FROM e
)
SELECT year, month,
  CAST(count(*) FILTER (WHERE Score = 1) AS BIGINT) AS score_1,
  CAST(count(*) FILTER (WHERE Score = 2) AS BIGINT) AS score_2,
  CAST(count(*) FILTER (WHERE Score = 3) AS BIGINT) AS score_3,
  CAST(count(*) FILTER (WHERE Score = 4) AS BIGINT) AS score_4,
  CAST(count(*) FILTER (WHERE Score = 5) AS BIGINT) AS score_5,
  CAST(count(*) FILTER (WHERE Score BETWEEN 1 AND 5) AS BIGINT) AS total
FROM m GROUP BY year, month"""


def reviewer_counts_of(d: DataFrame) -> DataFrame:
    return (d.where(F.col("ProfileName").isNotNull())
            .groupBy("UserId", "ProfileName").agg(F.count("*").alias("reviews")))


def reviewer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated reviews per (UserId, ProfileName); rows without a profile name are left out."""
    return reviewer_counts_of(deduplicated_reviews(spark, data_dir, ["UserId", "ProfileName"]))


REVIEWER_COUNTS_SQL = f"""WITH {DEDUPLICATED_REVIEWS_CTE}
SELECT UserId, ProfileName, CAST(count(*) AS BIGINT) AS reviews
FROM d WHERE ProfileName IS NOT NULL GROUP BY UserId, ProfileName"""


def top_reviewers(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n most prolific (UserId, ProfileName) pairs; ties by UserId, then ProfileName.

    ``orderBy().limit()`` plans as a top-k (each task keeps its best n), so
    only n rows per partition reach the final merge.
    """
    counts = reviewer_counts(spark, data_dir)
    order = [F.desc("reviews"), F.asc("UserId"), F.asc("ProfileName")]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "UserId", "ProfileName", "reviews")


TOP_REVIEWERS_SQL = f"""WITH {DEDUPLICATED_REVIEWS_CTE}, c AS (
  SELECT UserId, ProfileName, CAST(count(*) AS BIGINT) AS reviews
  FROM d WHERE ProfileName IS NOT NULL GROUP BY UserId, ProfileName
)
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, UserId, ProfileName) AS INTEGER) AS rank,
  UserId, ProfileName, reviews
FROM c ORDER BY rank LIMIT 20"""


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the raw reviews, their current versions and the deduplicated set."""
    raw = raw_reviews(spark, data_dir)
    ncols = len(REVIEW_COLUMNS)
    stages = [
        ("raw", raw),
        ("current", raw.select("Id").distinct()),
        ("deduplicated", deduplicated_reviews(spark, data_dir, ["Id"])),
    ]
    parts = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("stage"), "rows",
                                                      F.lit(ncols).alias("columns"))
             for name, df in stages]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_SHAPE_SQL = f"""WITH {DEDUPLICATED_REVIEWS_CTE}
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS rows, 11 AS columns FROM reviews
UNION ALL SELECT 'current', CAST(count(*) AS BIGINT), 11 FROM cur
UNION ALL SELECT 'deduplicated', CAST(count(*) AS BIGINT), 11 FROM d"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-null count of every column of the raw review table, in one scan.

    Types are those stored in the Parquet footer, as a table-info listing shows them.
    """
    raw = spark.read.parquet(table_path(data_dir, "reviews"))
    fields = raw.schema.fields
    agg = raw.agg(F.count("*").alias("_rows"),
                  *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                 F.lit(f.dataType.simpleString()).alias("type"), F.col(f"_nn{i}").alias("non_null"))
        for i, f in enumerate(fields)])
    return (agg.select(F.explode(entries).alias("e"), F.col("_rows").alias("rows"))
            .select("e.position", "e.column", "e.type", "e.non_null", "rows"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of votes and score, in one pass.

    Exact quartiles use ``percentile``, whose buffer keeps one entry per
    distinct value: small for vote counts and ratings at any row count.
    """
    cols = ["HelpfulnessNumerator", "HelpfulnessDenominator", "Score"]
    d = deduplicated_reviews(spark, data_dir, cols)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(c).alias(f"count{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"), F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    row = d.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"count{i}").alias("count"), F.col(f"mean{i}").alias("mean"),
                 F.col(f"std{i}").alias("std"), F.col(f"min{i}").alias("min"),
                 F.col(f"q{i}")[0].alias("p25"), F.col(f"q{i}")[1].alias("p50"), F.col(f"q{i}")[2].alias("p75"),
                 F.col(f"max{i}").alias("max"))
        for i, c in enumerate(cols)])
    return row.select(F.explode(entries).alias("e")).select("e.*")


DESCRIBE_NUMERIC_SQL = f"""WITH {DEDUPLICATED_REVIEWS_CTE}, v AS (
  SELECT 'HelpfulnessNumerator' AS "column", CAST(HelpfulnessNumerator AS DOUBLE) AS x FROM d
  UNION ALL SELECT 'HelpfulnessDenominator', CAST(HelpfulnessDenominator AS DOUBLE) FROM d
  UNION ALL SELECT 'Score', CAST(Score AS DOUBLE) FROM d
)
SELECT "column", CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM v GROUP BY 1"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per Score, most frequent first (rank ties go to the lower Score)."""
    counts = deduplicated_reviews(spark, data_dir, ["Score"]).groupBy("Score").agg(F.count("*").alias("n"))
    return counts.select("Score", "n", F.row_number().over(
        Window.orderBy(F.desc("n"), F.asc("Score"))).cast("int").alias("rank"))


VALUE_COUNTS_SQL = f"""WITH {DEDUPLICATED_REVIEWS_CTE}, c AS (SELECT Score, count(*) AS n FROM d GROUP BY Score)
SELECT Score, CAST(n AS BIGINT) AS n, CAST(row_number() OVER (ORDER BY n DESC, Score) AS INTEGER) AS rank FROM c"""


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of reviews in each helpfulness bucket, exact and rounded half-to-even to 2 places."""
    d = deduplicated_reviews(spark, data_dir, ["HelpfulnessNumerator", "HelpfulnessDenominator"]).select(
        helpfulness_bucket().alias("Helpfulness"))
    counts = d.groupBy("Helpfulness").agg(F.count("*").alias("n"))
    share = F.col("n") * 100.0 / F.sum("n").over(Window.partitionBy(F.lit(1)))
    return counts.select("Helpfulness", "n", share.alias("share")).select(
        "*", F.bround("share", 2).alias("share_display"))


VALUE_SHARES_SQL = f"""WITH {ENRICHED_REVIEWS_CTE}, c AS (SELECT Helpfulness, count(*) AS n FROM e GROUP BY Helpfulness)
SELECT Helpfulness, CAST(n AS BIGINT) AS n, n * 100.0 / sum(n) OVER () AS share,
  round_even(n * 100.0 / sum(n) OVER (), 2) AS share_display FROM c"""


def _field_lengths(d: DataFrame) -> DataFrame:
    """Two rows per review: (field, words) for Text and Summary."""
    return d.select("*", F.explode(F.array(
        F.struct(F.lit("Text").alias("field"), word_count("Text").alias("words")),
        F.struct(F.lit("Summary").alias("field"), word_count("Summary").alias("words")),
    )).alias("_f")).select("*", "_f.field", "_f.words").drop("_f")


def length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest, mean and shortest Text and Summary in words."""
    d = deduplicated_reviews(spark, data_dir, ["Text", "Summary"])
    return (_field_lengths(d).groupBy("field")
            .agg(F.max("words").alias("max_words"), F.avg("words").alias("mean_words"),
                 F.min("words").alias("min_words")))


LENGTH_STATS_SQL = f"""WITH {ENRICHED_REVIEWS_CTE}, l AS (
  SELECT 'Text' AS field, TextLength AS w FROM e UNION ALL SELECT 'Summary', SummaryLength FROM e
)
SELECT field, max(w) AS max_words, avg(w) AS mean_words, min(w) AS min_words FROM l GROUP BY field"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of Text and Summary word counts per Score.

    Quartiles per group come from one aggregate over (field, Score, words)
    counts; the whiskers and outliers need each count against its group's
    fences, so the small quartile table is joined back to the counts (not to
    the reviews): both sides are pre-aggregated to distinct word counts.
    """
    d = deduplicated_reviews(spark, data_dir, ["Score", "Text", "Summary"])
    counts = (_field_lengths(d).groupBy("field", "Score", "words").agg(F.count("*").alias("c")))
    qs = counts.groupBy("field", "Score").agg(
        F.sum("c").alias("n"),
        F.percentile(F.col("words").cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)),
                     F.col("c")).alias("q"))
    qs = qs.select("field", "Score", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                   F.col("q")[2].alias("q3"))
    j = counts.join(qs, ["field", "Score"])
    iqr = F.col("q3") - F.col("q1")
    low_fence = F.col("q1") - 1.5 * iqr
    high_fence = F.col("q3") + 1.5 * iqr
    inside = (F.col("words") >= low_fence) & (F.col("words") <= high_fence)
    return j.groupBy("field", "Score", "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("words") >= low_fence, F.col("words"))).alias("whisker_low"),
        F.max(F.when(F.col("words") <= high_fence, F.col("words"))).alias("whisker_high"),
        F.sum(F.when(~inside, F.col("c")).otherwise(F.lit(0))).cast("bigint").alias("outliers"),
    )


BOX_STATS_SQL = f"""WITH {ENRICHED_REVIEWS_CTE}, l AS (
  SELECT 'Text' AS field, Score, TextLength AS w FROM e UNION ALL SELECT 'Summary', Score, SummaryLength FROM e
), q AS (
  SELECT field, Score, count(*) AS n, quantile_cont(w, 0.25) AS q1, quantile_cont(w, 0.5) AS median,
    quantile_cont(w, 0.75) AS q3 FROM l GROUP BY field, Score
)
SELECT q.field, q.Score, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3,
  min(w) FILTER (WHERE w >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  max(w) FILTER (WHERE w <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  CAST(count(*) FILTER (WHERE w < q1 - 1.5 * (q3 - q1) OR w > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers
FROM l JOIN q USING (field, Score)
GROUP BY q.field, q.Score, q.n, q.q1, q.median, q.q3"""


def violin_density(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density of word counts per (field, helpfulness bucket), on a 100-point grid.

    Reviews are first reduced to (group, word count, multiplicity); the group
    statistics table has at most 2 fields x 4 buckets = 8 rows, a proven bound,
    so it is broadcast. Each distinct count then contributes to the group's
    grid points and a partial sum adds the contributions.
    """
    d = deduplicated_reviews(spark, data_dir, ["HelpfulnessNumerator", "HelpfulnessDenominator", "Text",
                                               "Summary"]).select(
        helpfulness_bucket().alias("Helpfulness"), "Text", "Summary")
    lengths = _field_lengths(d).select("field", "Helpfulness", F.col("words").cast("double").alias("x"))
    counts = lengths.groupBy("field", "Helpfulness", "x").agg(F.count("*").alias("c"))
    stats = (lengths.groupBy("field", "Helpfulness").agg(
        F.count("*").alias("n"), F.stddev_samp("x").alias("s"), F.min("x").alias("lo"), F.max("x").alias("hi"))
        .where((F.col("n") >= 2) & (F.col("hi") > F.col("lo")))
        .select("field", "Helpfulness", "n", "lo", "hi",
                (F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h")))
    grid = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    contrib = counts.join(F.broadcast(stats), ["field", "Helpfulness"]).select(
        "field", "Helpfulness", "n", "h", "x", "c", "lo", "hi", grid)
    lo = F.col("lo") - 2 * F.col("h")
    hi = F.col("hi") + 2 * F.col("h")
    y = lo + (hi - lo) * F.col("point") / F.lit(points - 1)
    contrib = contrib.select("field", "Helpfulness", "point", y.alias("y"), "n", "h",
                             (F.col("c") * F.exp(-F.pow(y - F.col("x"), 2) / (2 * F.col("h") * F.col("h"))))
                             .alias("k"))
    return (contrib.groupBy("field", "Helpfulness", "point", "y", "n", "h")
            .agg(F.sum("k").alias("ksum"))
            .select("field", "Helpfulness", F.col("point").cast("int").alias("point"), "y",
                    (F.col("ksum") / (F.col("n") * F.col("h") * F.lit((2 * 3.141592653589793) ** 0.5)))
                    .alias("density")))


VIOLIN_DENSITY_SQL = f"""WITH {ENRICHED_REVIEWS_CTE}, l AS (
  SELECT 'Text' AS field, Helpfulness, CAST(TextLength AS DOUBLE) AS x FROM e
  UNION ALL SELECT 'Summary', Helpfulness, CAST(SummaryLength AS DOUBLE) FROM e
), g AS (
  SELECT field, Helpfulness, count(*) AS n, stddev_samp(x) AS s, min(x) AS lo, max(x) AS hi
  FROM l GROUP BY field, Helpfulness HAVING count(*) >= 2 AND stddev_samp(x) > 0
), h AS (SELECT *, s * pow(n, -0.2) AS h FROM g
), p AS (
  SELECT field, Helpfulness, n, h, CAST(i AS INTEGER) AS point,
    (lo - 2 * h) + ((hi + 2 * h) - (lo - 2 * h)) * i / 99.0 AS y
  FROM h, range(0, 100) t(i)
)
SELECT p.field, p.Helpfulness, p.point, p.y,
  sum(exp(-pow(p.y - l.x, 2) / (2 * p.h * p.h))) / (p.n * p.h * sqrt(2 * pi())) AS density
FROM p JOIN l USING (field, Helpfulness)
GROUP BY p.field, p.Helpfulness, p.point, p.y, p.n, p.h"""


def first_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest-Id review of each sentiment class, with its text as stored."""
    d = deduplicated_reviews(spark, data_dir, ["Score", "Id", "Text"]).select(
        score_class().alias("ScoreClass"), "Id", "Text")
    return (d.groupBy("ScoreClass").agg(F.min(F.struct("Id", "Text")).alias("r"))
            .select("ScoreClass", "r.Id", "r.Text"))


FIRST_PER_CLASS_SQL = f"""WITH {ENRICHED_REVIEWS_CTE}
SELECT ScoreClass, Id, Text FROM e
QUALIFY row_number() OVER (PARTITION BY ScoreClass ORDER BY Id) = 1"""


def head_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n current reviews by Id, all columns. The n smallest Ids are found first, from the Id
    column alone; only their rows are then read whole and compared by version."""
    reviews = raw_reviews(spark, data_dir)
    first = reviews.select("Id").distinct().orderBy("Id").limit(n).withColumnRenamed("Id", "_first")
    chosen = reviews.join(first, F.col("Id").eqNullSafe(F.col("_first")), "left_semi")
    return current_versions(chosen).orderBy("Id").limit(n)


HEAD_ROWS_SQL = f"""WITH {DEDUPLICATED_REVIEWS_CTE}
SELECT {', '.join(REVIEW_COLUMNS)} FROM cur ORDER BY Id LIMIT 5"""


QUANTILE_LEVELS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def review_length_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate quantiles of review word counts from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per partition (rank error at
    most n / accuracy) and returns values that occur in the data.
    """
    d = deduplicated_reviews(spark, data_dir, ["Text"]).select(word_count("Text").alias("w"))
    qs = d.agg(F.percentile_approx("w", F.array(*[F.lit(q) for q in QUANTILE_LEVELS]), accuracy).alias("v"))
    levels = F.array(*[F.lit(q) for q in QUANTILE_LEVELS])
    return qs.select(F.arrays_zip(levels.alias("q"), F.col("v").alias("value")).alias("z")).select(
        F.explode("z").alias("e")).select(F.col("e.q").alias("q"), F.col("e.value").cast("bigint").alias("value"))
