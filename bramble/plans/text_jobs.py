"""Review text jobs: each cleaning step over the deduplicated reviews, the cleaned
corpora, their vocabularies and approximate corpus statistics.

The cleaning chain and stemming run map-side in Arrow UDFs with per-worker
caches; the single steps are native expressions. Vocabulary
counts are two-level aggregates ((Id, term), then term) with map-side partial
aggregation, so a term used by a third of all reviews costs no more than a
rare one.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bramble.functions import text as tx
from bramble.functions.reviews import score_class
from bramble.functions.stem import stem_terms, stem_tokens
from bramble.operators.materialize import Outputs
from bramble.plans.review_reports import DEDUPLICATED_REVIEWS_CTE
from bramble.sources.reviews import deduplicated_reviews


def _dedup_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicated_reviews(spark, data_dir, ["Id", "Score", "Text"])


def _text_step(spark: SparkSession, data_dir: str, fn) -> DataFrame:
    return _dedup_text(spark, data_dir).select("Id", fn(F.col("Text")).alias("text"))


def expand_contractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased review text with contractions and currency symbols expanded (null -> 'nan')."""
    return _text_step(spark, data_dir, tx.expand_contractions)


def abbreviate_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text with round millions and thousands shortened to m and k."""
    return _text_step(spark, data_dir, tx.abbreviate_numbers)


def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text with HTML tags replaced by spaces."""
    return _text_step(spark, data_dir, tx.strip_html)


def letters_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text with every non-ASCII-letter code point replaced by a space."""
    return _text_step(spark, data_dir, tx.letters_only)


def drop_digit_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text without tokens that hold a digit, trimmed."""
    return _text_step(spark, data_dir, tx.drop_digit_tokens)


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text without web addresses."""
    return _text_step(spark, data_dir, tx.strip_urls)


def drop_elongated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text without words that stretch a character three or more times."""
    return _text_step(spark, data_dir, tx.drop_elongated_words)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letters-only review text split into word tokens, fused colloquial forms split."""
    return _dedup_text(spark, data_dir).select("Id", tx.tokenize(F.col("Text")).alias("tokens"))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review tokens without English stop words (negations kept)."""
    return tokenize(spark, data_dir).select("Id", tx.remove_stopwords("tokens").alias("tokens"))


def cleaned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """(Id, Score, tokens): the unstemmed cleaning chain over the deduplicated reviews."""
    return _dedup_text(spark, data_dir).select("Id", "Score", tx.clean_tokens(F.col("Text")).alias("tokens"))


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deduplicated review cleaned to stemmed, stop-word-free words joined by spaces."""
    c = cleaned_tokens(spark, data_dir)
    return c.select("Id", score_class().alias("ScoreClass"),
                    F.array_join(stem_tokens("tokens"), " ").alias("clean_text"))


def stem_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned terms with their Snowball stem and number of uses; writes the term-to-stem table.

    Terms are counted first (partial aggregation), so the stemmer runs once per
    distinct term rather than once per use.
    """
    terms = (cleaned_tokens(spark, data_dir).select(F.explode("tokens").alias("term"))
             .groupBy("term").agg(F.count("*").alias("occurrences")))
    table = terms.select("term", stem_terms("term").alias("stem"), "occurrences")
    return Outputs(spark, "stem_corpus").write(table, "term_stems")


def sentiment_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """(Id, label, tokens, clean_text): cleaned tokens of 3 to 15 letters, stemmed."""
    c = cleaned_tokens(spark, data_dir)
    stems = stem_tokens(tx.length_filter("tokens"))
    return (c.select("Id", score_class().alias("label"), stems.alias("tokens"))
            .select("Id", "label", "tokens", F.array_join("tokens", " ").alias("clean_text")))


def vocabulary_of(corpus: DataFrame) -> DataFrame:
    """term, documents (rows using it) and occurrences (all uses) of a token-array corpus."""
    per_doc = (corpus.select("Id", F.explode("tokens").alias("term"))
               .groupBy("Id", "term").agg(F.count("*").alias("c")))
    return per_doc.groupBy("term").agg(F.count("*").alias("documents"), F.sum("c").alias("occurrences"))


def sentiment_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, length-filter and stem every deduplicated review with its sentiment label.

    Writes the corpus, its distinct-term vocabulary and a one-row vocabulary
    size table; returns the stored corpus, from which the model jobs start.
    """
    out = Outputs(spark, "sentiment_corpus")
    corpus = out.write(sentiment_tokens(spark, data_dir), "corpus")
    vocab = out.write(vocabulary_of(corpus), "vocabulary")
    out.write(vocab.agg(F.count("*").alias("terms")), "vocabulary_size")
    return corpus


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct terms of the sentiment corpus with document and occurrence counts."""
    return vocabulary_of(sentiment_tokens(spark, data_dir))


def _full_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words of the (unfiltered, stemmed) cleaned corpus; each distinct token is stemmed once."""
    tokens = cleaned_tokens(spark, data_dir).select(F.explode("tokens").alias("token")).distinct()
    return tokens.select(stem_terms("token").alias("term")).distinct()


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct terms of the full cleaned corpus, the length-filtered corpus and its training part.

    The reviews are cleaned once and stored. One pass over them finds each distinct token and whether
    a training review uses it; only these tokens are then stemmed and counted.
    """
    from bramble.plans.sentiment import sentiment_split_of

    cleaned = cleaned_tokens(spark, data_dir).select("Id", score_class().alias("label"), "tokens")
    corpus = Outputs(spark, "vocabulary_size").write(cleaned, "cleaned")
    train = sentiment_split_of(corpus).where(F.col("split") == "train").select("Id", F.lit(1).alias("train"))
    tokens = (corpus.join(train, "Id", "left").select("train", F.explode("tokens").alias("token"))
              .groupBy("token").agg((F.count("train") > 0).alias("train")))
    kept = F.size(tx.length_filter(F.array("token"))) > 0
    terms = (tokens.select(stem_terms("token").alias("term"), kept.alias("filtered"), (kept & F.col("train")).alias("train"))
             .groupBy("term").agg(F.max("filtered").alias("filtered"), F.max("train").alias("train")))
    sizes = terms.agg(F.count("*").alias("full"), F.count_if("filtered").alias("filtered"), F.count_if("train").alias("train"))
    return sizes.unpivot([], ["full", "filtered", "train"], "corpus", "terms")


def word_length_histogram(spark: SparkSession, data_dir: str, bins: int = 90) -> DataFrame:
    """Histogram of the lengths of the full corpus's distinct words in equal-width bins, empty bins kept.

    Words are reduced to a count per length first; the two range ends are
    collected as scalars and the bins are assigned by arithmetic, corrected at
    the edges so that bin b is exactly [lo + b*w, lo + (b+1)*w).
    """
    lengths = (_full_words(spark, data_dir).select(F.length("term").alias("len"))
               .groupBy("len").agg(F.count("*").alias("words")))
    lengths = Outputs(spark, "word_length_histogram").write(lengths, "lengths")
    ends = lengths.agg(F.min("len").alias("lo"), F.max("len").alias("hi")).collect()[0]
    lo, hi = (float(ends["lo"]), float(ends["hi"])) if ends["lo"] is not None else (0.0, 1.0)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    x = F.col("len").cast("double")
    b0 = F.least(F.floor((x - F.lit(lo)) / F.lit(w)), F.lit(bins - 1)).cast("int")

    def lower_of(b):
        return F.lit(lo) + b.cast("double") * F.lit(w)

    b1 = F.when(x < lower_of(b0), b0 - 1).otherwise(b0)
    b2 = F.when((x >= lower_of(b1 + 1)) & (b1 < bins - 1), b1 + 1).otherwise(b1)
    counts = lengths.select(b2.alias("bin"), "words").groupBy("bin").agg(F.sum("words").alias("words"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", lower_of(F.col("bin")).alias("lower"), lower_of(F.col("bin") + 1).alias("upper"),
                    F.coalesce(F.col("words"), F.lit(0)).cast("bigint").alias("words")))


def vocabulary_size_approx(spark: SparkSession, data_dir: str, rsd: float = 0.004,
                           exact_below: int = 2000) -> DataFrame:
    """Estimated number of distinct corpus terms from a HyperLogLog++ sketch.

    Relative standard error ``rsd`` (0.4%, so 2% is five standard errors).
    When the estimate is small the exact distinct count is cheap, so it is
    returned instead.
    """
    terms = sentiment_tokens(spark, data_dir).select(F.explode("tokens").alias("term"))
    estimate = terms.agg(F.approx_count_distinct("term", rsd).alias("terms")).collect()[0]["terms"]
    if estimate < exact_below:
        return terms.agg(F.count_distinct("term").alias("terms"))
    return spark.createDataFrame([(int(estimate),)], "terms bigint")


def frequent_terms_approx(spark: SparkSession, data_dir: str, support: float = 0.001,
                          error: float = 0.0005) -> DataFrame:
    """Heavy-hitter terms: every term above ``support`` of all tokens, with an estimated count.

    Each partition counts its own tokens and ships only the terms above
    ``error`` times its token count, plus its total; the dropped counts sum to
    at most ``error`` times all tokens. Merged counts are therefore
    underestimates by at most error * N, and reporting estimates of at least
    error * N returns every term above support * N and none below error * N,
    while the shuffle carries at most 1/error terms per partition.
    """
    tokens = sentiment_tokens(spark, data_dir).select("tokens")
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("count", T.LongType())])

    def heavy_in_partition(batches):
        counts: dict[str, int] = {}
        total = 0
        for batch in batches:
            flat = [t for arr in batch["tokens"] if arr is not None for t in arr]
            total += len(flat)
            for term, c in pd.Series(flat, dtype="object").value_counts().items():
                counts[term] = counts.get(term, 0) + int(c)
        floor = error * total
        kept = [(t, c) for t, c in counts.items() if c > floor]
        kept.append((None, total))
        yield pd.DataFrame(kept, columns=["term", "count"])

    partial = tokens.mapInPandas(heavy_in_partition, schema)
    merged = Outputs(spark, "frequent_terms_approx").write(partial.groupBy("term").agg(F.sum("count").alias("count")), "merged")
    n = merged.where(F.col("term").isNull()).agg(F.sum("count")).collect()[0][0] or 0
    threshold = math.ceil(error * n) if n else 1
    return merged.where(F.col("term").isNotNull() & (F.col("count") >= threshold))


TEXT_STEP_SQL_PREFIX = f"WITH {DEDUPLICATED_REVIEWS_CTE} "

ABBREVIATE_NUMBERS_SQL = TEXT_STEP_SQL_PREFIX + (
    "SELECT Id, regexp_replace(regexp_replace(Text, '([0-9]+)000000', '\\1m', 'g'), "
    "'([0-9]+)000', '\\1k', 'g') AS text FROM d")

STRIP_HTML_SQL = TEXT_STEP_SQL_PREFIX + "SELECT Id, regexp_replace(Text, '<.*?>', ' ', 'g') AS text FROM d"

LETTERS_ONLY_SQL = TEXT_STEP_SQL_PREFIX + "SELECT Id, regexp_replace(Text, '[^a-zA-Z]', ' ', 'g') AS text FROM d"
