"""Operations for preparing language-model training data: classifiers, deduplication,
similarity joins, vector search, page text extraction, source mixing and tokenisation.

Every operator takes and returns DataFrames and is also offered as a job
``job(spark, data_dir) -> DataFrame`` over the corpus tables in ``data_dir``.
"""
