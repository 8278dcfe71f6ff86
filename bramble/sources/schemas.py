"""Explicit schemas of the source tables. Tables are read with these, never inferred."""

from pyspark.sql import types as T

REVIEW_COLUMNS = [
    "Id", "ProductId", "UserId", "ProfileName", "HelpfulnessNumerator", "HelpfulnessDenominator",
    "Score", "Time", "Summary", "Text", "fetched_at",
]

REVIEWS = T.StructType([
    T.StructField("Id", T.LongType()),
    T.StructField("ProductId", T.StringType()),
    T.StructField("UserId", T.StringType()),
    T.StructField("ProfileName", T.StringType()),
    T.StructField("HelpfulnessNumerator", T.LongType()),
    T.StructField("HelpfulnessDenominator", T.LongType()),
    T.StructField("Score", T.LongType()),
    T.StructField("Time", T.LongType()),
    T.StructField("Summary", T.StringType()),
    T.StructField("Text", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

REVIEW_SCORES = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("predicted", T.StringType()),
])

# The 27 numeric car features, in model-input order.
CAR_NUMERIC = [
    "brand", "serial", "model", "mileage", "color", "cityId", "carCode", "transferCount", "seatings",
    "country", "maketype", "modelyear", "displacement", "gearbox", "oiltype", "newprice",
    "anonymousFeature1", "anonymousFeature2", "anonymousFeature3", "anonymousFeature4",
    "anonymousFeature5", "anonymousFeature6", "anonymousFeature8", "anonymousFeature9",
    "anonymousFeature10", "anonymousFeature13", "anonymousFeature14",
]

# The 7 categorical car columns (dates and masked codes kept as strings).
CAR_CATEGORICAL = [
    "tradeTime", "registerDate", "licenseDate", "anonymousFeature7", "anonymousFeature11",
    "anonymousFeature12", "anonymousFeature15",
]

_CAR_DOUBLES = {"mileage", "displacement", "newprice", "anonymousFeature8", "anonymousFeature9"}


def _car_fields(with_price: bool) -> list[T.StructField]:
    fields = [T.StructField("carid", T.LongType())]
    for name in CAR_NUMERIC:
        fields.append(T.StructField(name, T.DoubleType() if name in _CAR_DOUBLES else T.LongType()))
    fields += [T.StructField(name, T.StringType()) for name in CAR_CATEGORICAL]
    if with_price:
        fields.append(T.StructField("price", T.DoubleType()))
    return fields


CARS = T.StructType(_car_fields(True))
CAR_QUOTES = T.StructType(_car_fields(False))
CAR_COLUMNS = [f.name for f in CARS.fields]

PRICE_ESTIMATES = T.StructType([
    T.StructField("carid", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("predicted_price", T.DoubleType()),
])

FACES = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("person", T.StringType()),
    T.StructField("pixels", T.ArrayType(T.FloatType())),
])

TRAINING_LOG = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("split", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])

TABLES = {
    "reviews": REVIEWS,
    "review_scores": REVIEW_SCORES,
    "cars": CARS,
    "car_quotes": CAR_QUOTES,
    "price_estimates": PRICE_ESTIMATES,
    "faces": FACES,
    "training_log": TRAINING_LOG,
}
