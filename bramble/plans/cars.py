"""Used-car price jobs: ingest, samples and splits, least-squares pricing,
categorical encoders, standardisation and the assembled model input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.operators import encoders as enc
from bramble.operators import splits
from bramble.operators.linear import coefficient_table, complete_rows, fit_least_squares, linear_prediction
from bramble.operators.materialize import Outputs
from bramble.operators.ordering import hash_key, with_position
from bramble.sources.cars import checked_cars, valid_cars
from bramble.sources.schemas import CAR_CATEGORICAL, CAR_COLUMNS, CAR_NUMERIC
from bramble.sources.tables import read_table


def car_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate sold-car listings: rows without a usable price (or with a repeated carid) go to a
    quarantine table with a reason; the valid rows are written as the training table and returned."""
    checked = checked_cars(spark, data_dir)
    out = Outputs(spark, "car_ingest")
    stored = out.write(checked, "checked")
    out.write(stored.where(F.col("reason").isNotNull()), "quarantine")
    return out.write(stored.where(F.col("reason").isNull()).select(*CAR_COLUMNS), "cars")


CAR_INGEST_SQL = """SELECT * FROM cars
WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0
  AND carid IN (SELECT carid FROM cars GROUP BY carid HAVING count(*) = 1)"""


def holdout_split(spark: SparkSession, data_dir: str, test_size: float = 0.25, seed: int = 456) -> DataFrame:
    """Random train-test split of sold cars with an exact test size (hash order of seed and carid)."""
    cars = read_table(spark, data_dir, "cars").select("carid")
    return splits.holdout_split(cars, "carid", test_size, seed).select("carid", "split")


HOLDOUT_SPLIT_SQL = """WITH r AS (
  SELECT carid, row_number() OVER (ORDER BY md5('456:' || CAST(carid AS VARCHAR)), carid) - 1 AS pos FROM cars
)
SELECT carid, CASE WHEN pos < ceil(0.25 * (SELECT count(*) FROM cars)) THEN 'test' ELSE 'train' END AS split FROM r"""


def kfold_blocks(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Unshuffled k-fold validation blocks over sold cars in carid order."""
    cars = read_table(spark, data_dir, "cars").select("carid")
    return splits.kfold_blocks(cars, "carid", k).select("carid", "position", "fold")


KFOLD_BLOCKS_SQL = """WITH r AS (SELECT carid, row_number() OVER (ORDER BY carid) - 1 AS pos FROM cars),
m AS (SELECT count(*) // 4 AS m FROM cars)
SELECT carid, pos AS position, CAST(CASE WHEN pos < 4 * m THEN pos // m END AS INTEGER) AS fold FROM r, m"""


def ordered_slice(spark: SparkSession, data_dir: str, a: int = 10, b: int | None = None) -> DataFrame:
    """Sold cars at positions a to b - 1 in carid order, with their position."""
    cars = read_table(spark, data_dir, "cars")
    numbered = with_position(cars, ["carid"], "carid")
    cond = F.col("position") >= a
    if b is not None:
        cond = cond & (F.col("position") < b)
    return numbered.where(cond).select("position", *CAR_COLUMNS)


ORDERED_SLICE_SQL = """SELECT * FROM (
  SELECT row_number() OVER (ORDER BY carid) - 1 AS position, * FROM cars
) WHERE position >= 10"""


def sample_rows(df: DataFrame, id_col: str, n: int, seed) -> DataFrame:
    """Exactly min(n, rows) rows, each equally likely: the n first in hash order of seed and id.

    Planned as a top-n (each task keeps its n best), so the limit is the
    sample size, not a cap on the input.
    """
    return df.withColumn("_h", hash_key(seed, id_col)).orderBy("_h", id_col).limit(n).drop("_h")


def sample_n(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 0) -> DataFrame:
    """n random sold cars, reproducible for a seed and independent of partitioning."""
    return sample_rows(read_table(spark, data_dir, "cars"), "carid", n, seed)


PAIR_COLUMNS = CAR_NUMERIC + ["price"]


def pair_grid(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 0) -> DataFrame:
    """Long-form table behind a pair plot of 100 sampled cars: every ordered pair of the 28 numeric
    columns, plus one diagonal row per column with y_column null."""
    cars = sample_n(spark, data_dir, n, seed)
    values = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("v")) for c in PAIR_COLUMNS])
    with_vals = cars.select("carid", values.alias("vals"))
    xs = with_vals.select("carid", "vals", F.posexplode("vals").alias("i", "x"))
    pairs = xs.select("carid", "i", "x", F.posexplode("vals").alias("j", "y"))
    return pairs.select(
        "carid", F.col("x.name").alias("x_column"),
        F.when(F.col("i") != F.col("j"), F.col("y.name")).alias("y_column"),
        F.col("x.v").alias("x"), F.when(F.col("i") != F.col("j"), F.col("y.v")).alias("y"))


def linear_regression_coefficients(spark: SparkSession, data_dir: str) -> dict[str, float]:
    return fit_least_squares(valid_cars(spark, data_dir), CAR_NUMERIC, "price")


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of price on the 27 numeric features over all valid cars with
    every feature present."""
    return coefficient_table(spark, linear_regression_coefficients(spark, data_dir))


def car_price_linear(spark: SparkSession, data_dir: str, test_size: float = 0.25, seed: int = 456) -> DataFrame:
    """Linear price baseline: split valid cars, fit on train, report errors on both splits.

    Writes the coefficients and the test predictions.
    """
    cars = valid_cars(spark, data_dir)
    split = splits.holdout_split(cars, "carid", test_size, seed)
    out = Outputs(spark, "car_price_linear")
    split = out.write(split, "split_cars")
    coefs = fit_least_squares(split.where(F.col("split") == "train"), CAR_NUMERIC, "price")
    out.write(coefficient_table(spark, coefs), "coefficients")
    scored = split.select("carid", "split", "price", complete_rows(split, CAR_NUMERIC).alias("complete"),
                          linear_prediction(coefs, CAR_NUMERIC).alias("predicted_price"))
    out.write(scored.where((F.col("split") == "test") & F.col("complete"))
              .select("carid", "price", "predicted_price"), "test_predictions")
    err = F.col("price") - F.col("predicted_price")
    return (scored.groupBy("split").agg(
        F.count_if(F.col("complete")).alias("rows"), F.count_if(~F.col("complete")).alias("skipped"),
        F.avg(F.when(F.col("complete"), err * err)).alias("mse"),
        F.avg(F.when(F.col("complete"), F.abs(err))).alias("mae")))


def car_quote_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every listing awaiting a price with the model fitted on all valid sold cars; writes the
    priced listings."""
    coefs = linear_regression_coefficients(spark, data_dir)
    quotes = read_table(spark, data_dir, "car_quotes")
    priced = quotes.select("carid", linear_prediction(coefs, CAR_NUMERIC).alias("predicted_price"))
    return Outputs(spark, "car_quote_pricing").write(priced, "priced_listings")


def _sources(spark: SparkSession, data_dir: str) -> DataFrame:
    cars = read_table(spark, data_dir, "cars").drop("price").withColumn("source", F.lit("cars"))
    quotes = read_table(spark, data_dir, "car_quotes").withColumn("source", F.lit("car_quotes"))
    return cars.unionByName(quotes)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot slot and block offset of each categorical value, fitted on sold cars and applied to
    sold and quoted cars; unseen values get a null slot (an all-zero block)."""
    cars = read_table(spark, data_dir, "cars")
    categories = enc.fit_categories(cars, CAR_CATEGORICAL)
    offsets = enc.category_offsets(categories, CAR_CATEGORICAL)
    long = enc.long_form(_sources(spark, data_dir), ["source", "carid"], CAR_CATEGORICAL)
    offset = F.lit(0)
    for c in CAR_CATEGORICAL:
        offset = F.when(F.col("column") == c, F.lit(offsets[c][0])).otherwise(offset)
    return enc.apply_categories(long, categories).select(
        "source", "carid", "column", "value", F.col("slot").cast("int").alias("slot"), offset.cast("int").alias("offset"))


def zscore_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of the 27 numeric features with means and population deviations of sold cars."""
    stats = enc.fit_standardiser(read_table(spark, data_dir, "cars"), CAR_NUMERIC)
    z = _sources(spark, data_dir).select("source", "carid", *[enc.zscore(c, stats).alias(c) for c in CAR_NUMERIC])
    return enc.long_form(z, ["source", "carid"], CAR_NUMERIC).withColumnRenamed("value", "z")


ZSCORE_COLUMNS_SQL_TEMPLATE = """SELECT '{source}' AS source, carid, '{c}' AS "column",
  (CAST({c} AS DOUBLE) - (SELECT avg({c}) FROM cars)) /
  (SELECT CASE WHEN stddev_pop({c}) = 0 OR stddev_pop({c}) IS NULL THEN 1 ELSE stddev_pop({c}) END FROM cars) AS z
FROM {source}"""

ZSCORE_COLUMNS_SQL = "\nUNION ALL\n".join(
    ZSCORE_COLUMNS_SQL_TEMPLATE.format(source=s, c=c) for s in ["cars", "car_quotes"] for c in CAR_NUMERIC)


def column_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each car's model input: its one-hot categorical block followed by the 27 z-scores (NaN for a
    missing value), fitted on sold cars and applied to sold and quoted cars.

    Slots are looked up with one size-checked join per categorical column, so
    each car's input is put together in its own row without regrouping: a
    column's block is a run of zeros, a one and a run of zeros.
    """
    cars = read_table(spark, data_dir, "cars")
    categories = enc.fit_categories(cars, CAR_CATEGORICAL)
    offsets = enc.category_offsets(categories, CAR_CATEGORICAL)
    stats = enc.fit_standardiser(cars, CAR_NUMERIC)
    rows = _sources(spark, data_dir)
    for i, c in enumerate(CAR_CATEGORICAL):
        table = categories.where(F.col("column") == c).select(F.col("value").alias(f"_v{i}"),
                                                              F.col("slot").alias(f"_s{i}"))
        rows = rows.join(enc.checked_broadcast(table, offsets[c][1]), F.col(c).eqNullSafe(F.col(f"_v{i}")), "left")
    blocks = [enc.one_hot_block(F.col(f"_s{i}").cast("int"), offsets[c][1]) for i, c in enumerate(CAR_CATEGORICAL)]
    z = F.array(*[F.coalesce(enc.zscore(c, stats), F.lit(float("nan"))) for c in CAR_NUMERIC])
    return rows.select("source", "carid", F.concat(*blocks, z).alias("features"))


def embedding_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cardinality (distinct non-null values) and embedding width min(50, (c + 1) // 2) of each
    categorical car column."""
    cars = read_table(spark, data_dir, "cars").select(*CAR_CATEGORICAL)
    distinct = enc.long_form(cars, [], CAR_CATEGORICAL).where(F.col("value").isNotNull()).distinct()
    counts = distinct.groupBy("column").agg(F.count("*").alias("cardinality"))
    names = spark.createDataFrame([(c,) for c in CAR_CATEGORICAL], "column string")
    card = F.coalesce(F.col("cardinality"), F.lit(0)).cast("bigint")
    return names.join(counts, "column", "left").select(
        "column", card.alias("cardinality"), F.least(F.lit(50), F.floor((card + 1) / 2)).cast("int").alias("width"))


EMBEDDING_INFO_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST(count(DISTINCT {c}) AS BIGINT) AS cardinality, "
    f"CAST(least(50, (count(DISTINCT {c}) + 1) // 2) AS INTEGER) AS width FROM cars"
    for c in CAR_CATEGORICAL)


def label_codes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(codes, encoder): per (carid, column) the value and its sorted-order code, and the encoder
    table (column, value, code)."""
    cars = read_table(spark, data_dir, "cars")
    categories = enc.fit_categories(cars, CAR_CATEGORICAL)
    long = enc.long_form(cars.select("carid", *CAR_CATEGORICAL), ["carid"], CAR_CATEGORICAL)
    codes = enc.apply_categories(long, categories).select("carid", "column", "value",
                                                          F.col("slot").cast("int").alias("code"))
    return codes, categories.select("column", "value", F.col("slot").cast("int").alias("code"))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of the categorical car columns in sorted order (null last); writes the encoder."""
    codes, encoder = label_codes(spark, data_dir)
    out = Outputs(spark, "label_encode")
    out.write(encoder, "encoder")
    return codes


LABEL_ENCODE_SQL = "\nUNION ALL\n".join(
    f"""SELECT carid, '{c}' AS "column", {c} AS value,
  CAST(CASE WHEN {c} IS NULL THEN (SELECT count(DISTINCT {c}) FROM cars)
       ELSE (SELECT count(DISTINCT x.{c}) FROM cars x WHERE x.{c} < cars.{c}) END AS INTEGER) AS code
FROM cars""" for c in CAR_CATEGORICAL)


def embedding_lookup_of(codes: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Replace each (carid, column, code) by its embedding vector: an equi-join on (column, code).

    The embedding table has one row per category, bounded like any fitted
    encoder, and is broadcast after its size is checked.
    """
    table = enc.checked_broadcast(embeddings.select("column", "code", "embedding"))
    return codes.join(table, ["column", "code"], "left").select("carid", "column", "code", "embedding")
