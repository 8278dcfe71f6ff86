"""Reading delimited text deliveries with a fixed schema.

Exports quote fields with double quotes, double a quote inside a field, keep
line breaks inside quoted text and write missing values as empty fields or
markers such as ``N/A``, in number columns too. Some rows break off or hold
text where a number belongs. Such rows must neither stop the load nor slip in
half-read, so every record is first cut out as raw text and then parsed; what
cannot be read whole stays raw, with the reason. A file with line breaks in
fields cannot be split between tasks, so a large delivery should come in many
files and be converted to Parquet once, right after it arrives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bramble.operators.materialize import Outputs
from bramble.sources.schemas import CARS, REVIEWS

# Fields that mean "no value", in a column of any type.
NULL_MARKERS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
                "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null"]
FORMAT = {"multiLine": "true", "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false",
          "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE", "maxCharsPerColumn": "-1"}
# What an unquoted empty field reads as; a quoted one reads as an empty string.
NOTHING = "\x01"


def _records(spark: SparkSession, path: str) -> DataFrame:
    """(record): the raw text of every record. Read with one column, each record of several fields counts
    as malformed, and Spark hands over the text of malformed records."""
    one = T.StructType([T.StructField("first", T.StringType()), T.StructField("record", T.StringType())])
    read = (spark.read.schema(one).options(**FORMAT, nullValue=NOTHING).option("header", "true")
            .option("columnNameOfCorruptRecord", "record").csv(path))
    return read.select(F.coalesce("record", "first", F.lit("")).alias("record"))


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType,
                   null_markers: Sequence[str] = NULL_MARKERS) -> DataFrame:
    """Read headed CSV files as the columns of ``schema``, with ``record`` and ``reason``.

    ``reason`` is null for a row that was read whole. Otherwise it says what is wrong with the record: a
    missing or surplus field, or a value that does not fit its column's type. A field that equals one of
    ``null_markers``, quoted or not, is null.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields] + [T.StructField("_bad", T.StringType())])
    parsed = F.from_csv("record", texts.simpleString()[7:-1].replace(":", " ").replace(",", ", "),
                        FORMAT | {"nullValue": NOTHING, "columnNameOfCorruptRecord": "_bad"})

    def value(name: str) -> Column:
        field = F.col(f"_row.{name}")
        return F.when(~field.isin(list(null_markers)), field)

    typed = {f.name: value(f.name).try_cast(f.dataType) for f in schema.fields}
    unfit = [F.when(value(f.name).isNotNull() & typed[f.name].isNull(), F.lit(f"{f.name} is not of type {f.dataType.simpleString()}"))
             for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    reason = F.coalesce(F.when(F.col("_row._bad").isNotNull(), F.lit("missing or surplus fields")), *unfit)
    return _records(spark, path).withColumn("_row", parsed).select(
        *[c.alias(name) for name, c in typed.items()], "record", reason.alias("reason"))


def load_csv(spark: SparkSession, path: str, schema: T.StructType, job: str) -> DataFrame:
    """Store a delivery as a typed table, which is returned, and its unreadable records with their reasons."""
    out = Outputs(spark, job)
    read = out.write(read_csv_table(spark, path, schema), "records")
    out.write(read.where("reason is not null").select("record", "reason"), "quarantine")
    rows = out.write(read.where("reason is null").select(*schema.names), "rows")
    out.keep_only("quarantine", "rows")
    return rows


def load_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Load review deliveries from CSV files: one typed row for each readable record."""
    return load_csv(spark, path, REVIEWS, "review_csv_ingest")


def load_cars(spark: SparkSession, path: str) -> DataFrame:
    """Load sold-car listings from CSV files: one typed row for each readable record."""
    return load_csv(spark, path, CARS, "car_csv_ingest")


def write_csv_table(df: DataFrame, path: str, null_value: str = "\\N") -> None:
    """Write ``df`` as headed CSV with quotes doubled, edge spaces kept and nulls written as
    ``null_value``; ``read_csv_table(..., null_markers=[null_value])`` reads it back unchanged, empty
    strings included."""
    (df.write.option("header", "true").option("quote", '"').option("escape", '"')
     .option("nullValue", null_value).option("emptyValue", '""').option("quoteAll", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .csv(path))
