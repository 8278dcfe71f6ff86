"""Stemming as Arrow-batched UDFs over token arrays.

Spark has no stemmer, so this text step runs in Python. It runs map-side on
each partition (no shuffle), takes every distinct word of a batch once, and
caches stems per Python worker: review vocabularies are Zipf-shaped, so almost
every word is a cache hit after the first batches.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bramble.functions.snowball import stem as _stem_word


@lru_cache(maxsize=1 << 18)
def stem_word(word: str) -> str:
    return _stem_word(word)


@F.arrow_udf(T.ArrayType(T.StringType()))
def _stem_arrays(tokens: pa.Array) -> pa.Array:
    words = tokens.flatten().dictionary_encode()
    stems = pa.array([stem_word(w) for w in words.dictionary.to_pylist()], pa.string())
    ends = np.cumsum(tokens.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(np.append(np.int32(0), ends)), stems.take(words.indices), mask=tokens.is_null())


# As with cleaning, exploding the stems must not make Spark stem every array twice.
_stem_arrays = _stem_arrays.asNondeterministic()


@F.pandas_udf(T.StringType())
def _stem_strings(words: pd.Series) -> pd.Series:
    return words.map(lambda w: None if w is None else stem_word(w))


def stem_tokens(tokens) -> Column:
    """English Snowball stem of every token of an array column; order and repeats kept."""
    return _stem_arrays(F.col(tokens) if isinstance(tokens, str) else tokens)


def stem_terms(terms) -> Column:
    """English Snowball stem of a string column (one word per row)."""
    return _stem_strings(F.col(terms) if isinstance(terms, str) else terms)
