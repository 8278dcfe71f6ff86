"""bramble: review, used-car, face-image and training-log analytics on Spark.

Every job is a DataFrame (or MLlib) plan over Parquet tables. Sources load
tables with explicit schemas, functions are Column -> Column expressions,
operators are DataFrame -> DataFrame building blocks, plans are the named
jobs and streaming holds the Structured Streaming ingest jobs.
"""

__version__ = "0.1.0"
