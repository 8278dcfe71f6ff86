"""Text fingerprints from improbable byte windows, for telling how alike two texts are.

A text's features are windows of bytes. How many distinct bytes a window holds, and how evenly, is its
entropy; entropies that are rare in the corpus mark the windows least likely to recur by chance. Of
every run of neighbouring windows the rarest is selected (ties go to the smaller hash), so the choice
depends on nearby text only and survives edits elsewhere. Windows of mostly one character, such as
drawn lines, are rare but say nothing and come last.

Selected features go into a chain of Bloom filters, a new one whenever the last is full. Two fingerprints
are compared filter by filter: the bits that both have, less those expected by chance, as a share of the
most possible. Every filter counts with its best partner in the other chain, weighted by its bits.

Equal texts have equal fingerprints within one run; across runs, pass the same ``ranks``. A null text
counts as empty, and an empty text has an empty fingerprint, which is like other empty ones only. A
text shorter than a window is one feature. Texts are read whole, long ones in overlapping pieces.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bramble.llm.corpus import read_corpus
from bramble.llm.hashing import mix

WINDOW = 32  # bytes of a feature
RUN = 32  # neighbouring windows of which one is selected; a power of two, at most WINDOW
PIECE = 1 << 17  # bytes handled at a time
ROWS = 500  # texts handled at a time
FILTER_BITS = 2048
FILTER_FEATURES = 160
FEATURE_BITS = 5
#: Entropy sums are whole thousandths, grouped into levels; a level up to PLAIN belongs to a window of mostly one character.
LEVEL_STEP = 500
_SUMS = np.round([0.0, *(1000 * n * np.log2(n) for n in range(1, WINDOW + 1))]).astype(np.int64)
_GAINS = np.diff(_SUMS, prepend=0)
LEVELS = int(_SUMS[-1]) // LEVEL_STEP + 1
PLAIN = LEVELS // 2
_BYTE_HASH = mix(np.arange(256), 11)
_POWERS = np.cumprod(np.full(PIECE + WINDOW + RUN, 0x9E3779B97F4A7C15, np.uint64))
_INVERSES = np.cumprod(np.full(PIECE + WINDOW + RUN, pow(0x9E3779B97F4A7C15, -1, 2**64), np.uint64))
_LAST = np.uint64(2**64 - 1)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The level of every window of the bytes: 0 where all bytes differ, higher the more they repeat.

    A window's entropy is log2(WINDOW) less the mean of n * log2(n) over its bytes' counts n. Moving on
    by one byte changes two counts, so the sum follows from how often each byte occurs shortly before
    and after its place.
    """
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        same = data[lag:] == data[:-lag]
        before[lag:] += same
        after[:-lag] += same
    first = _SUMS[np.bincount(data[:WINDOW])].sum()
    change = _GAINS[before[WINDOW:] + 1] - _GAINS[after[:-WINDOW] + 1]
    return (first + np.concatenate([[0], np.cumsum(change)])) // LEVEL_STEP


def _pieces(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined or cut into arrays of about PIECE bytes: the bytes, each part's length, and its text's number.

    Parts of one text overlap so that every run of windows lies in exactly one of them.
    """
    held, lengths, numbers = [], [], []
    overlap = WINDOW + RUN - 2
    for number, text in enumerate(texts):
        text = text.ljust(WINDOW, b"\0") if text else text
        for start in range(0, max(len(text) - overlap, 1) if text else 0, PIECE - overlap):
            part = text[start:start + PIECE]
            if held and sum(lengths) + len(part) > PIECE:
                yield np.frombuffer(b"".join(held), np.uint8), np.array(lengths), np.array(numbers)
                held, lengths, numbers = [], [], []
            held.append(part)
            lengths.append(len(part))
            numbers.append(number)
    if held:
        yield np.frombuffer(b"".join(held), np.uint8), np.array(lengths), np.array(numbers)


def _places(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... (counts[0] of them), then those of the next start, and so on."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def level_counts(texts: list[bytes]) -> np.ndarray:
    """How many windows of the texts have each entropy level."""
    counts = np.zeros(LEVELS, np.int64)
    for data, lengths, _ in _pieces(texts):
        inside = _places(np.cumsum(lengths) - lengths, lengths - WINDOW + 1)
        counts += np.bincount(entropy_levels(data)[inside], minlength=LEVELS)
    return counts


def rarity_ranks(counts: np.ndarray) -> np.ndarray:
    """Each level's rank, the rarest first and plain windows last."""
    order = np.lexsort((np.arange(LEVELS), counts, np.arange(LEVELS) > PLAIN))
    ranks = np.empty(LEVELS, np.uint64)
    ranks[order] = np.arange(LEVELS)
    return ranks


def features(texts: list[bytes], ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The selected features of all texts in order, without repeats: text numbers and feature hashes."""
    numbers, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for data, lengths, number in _pieces(texts):
        ends = np.cumsum(lengths)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_HASH[data] * _POWERS[:len(data)])])
        hashes = mix((sums[WINDOW:] - sums[:-WINDOW]) * _INVERSES[:len(data) - WINDOW + 1])
        least = np.full(len(data) + RUN, _LAST)
        least[:len(hashes)] = ranks[entropy_levels(data)] << np.uint64(48) | hashes >> np.uint64(16)
        least[(ends[:, None] - np.arange(1, WINDOW)).ravel()] = _LAST  # windows across two texts
        reach = 1
        while reach < RUN:
            least[:-reach] = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        runs = np.maximum(lengths - WINDOW + 1 - (RUN - 1), 1)
        picked, owner = least[_places(ends - lengths, runs)], np.repeat(number, runs)
        new = np.ones(len(picked), bool)
        new[1:] = (picked[1:] != picked[:-1]) | (owner[1:] != owner[:-1])
        numbers.append(owner[new])
        found.append(picked[new])
    owner, picked = np.concatenate(numbers), np.concatenate(found)
    order = np.lexsort((picked, owner))
    again = (np.diff(owner[order]) == 0) & (np.diff(picked[order]) == 0)
    kept = np.delete(order, np.flatnonzero(again) + 1)
    kept.sort()
    return owner[kept], mix(picked[kept], 5)


def fingerprints(texts: list[bytes], ranks: np.ndarray) -> list[str]:
    """Each text's chain of Bloom filters, in base 64."""
    owner, hashes = features(texts, ranks)
    counts = np.bincount(owner, minlength=len(texts))
    chained = -(-counts // FILTER_FEATURES)
    first = np.cumsum(chained) - chained
    number = first[owner] + _places(np.zeros(len(texts), np.int64), counts) // FILTER_FEATURES
    filters = np.zeros((chained.sum(), FILTER_BITS // 8), np.uint8)
    for i in range(FEATURE_BITS):
        bit = (hashes >> np.uint64(11 * i)).astype(np.int64) % FILTER_BITS
        np.bitwise_or.at(filters, (number, bit >> 3), (1 << (bit & 7)).astype(np.uint8))
    return [base64.b64encode(filters[a:a + n].tobytes()).decode() for a, n in zip(first, chained)]


def likeness(left: str, right: str, block: int = 512) -> float:
    """How alike two fingerprints are, from 0 to 1."""
    if left == right:
        return 1.0
    if not left or not right:
        return 0.0
    chains = [np.frombuffer(base64.b64decode(s), np.uint8).reshape(-1, FILTER_BITS // 8) for s in (left, right)]
    sizes = [np.bitwise_count(c).sum(1, dtype=np.int64) for c in chains]
    best = [np.zeros(len(c)) for c in chains]
    for a in range(0, len(chains[0]), block):
        ones = np.unpackbits(chains[0][a:a + block], axis=1).astype(np.float32)
        for b in range(0, len(chains[1]), block):
            both = ones @ np.unpackbits(chains[1][b:b + block], axis=1).astype(np.float32).T
            x, y = sizes[0][a:a + block, None], sizes[1][b:b + block]
            chance = x * y / FILTER_BITS
            alike = (both - chance) / ((x + y) / 2 - chance)
            best[0][a:a + block] = np.maximum(best[0][a:a + block], alike.max(1))
            best[1][b:b + block] = np.maximum(best[1][b:b + block], alike.max(0))
    total = sum(float(s @ m) for s, m in zip(sizes, best))
    return min(total / float(sizes[0].sum() + sizes[1].sum()), 1.0)


def corpus_ranks(texts: DataFrame, text: str) -> np.ndarray:
    """Ranks of the entropy levels by how rare they are in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                total += level_counts([t.encode() if t else b"" for t in batch[0].slice(start, ROWS).to_pylist()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(total)], ["level", "n"])

    counted = texts.select(text).mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n"))
    counts = np.zeros(LEVELS, np.int64)
    for row in counted.collect():  # one row for each level
        counts[row["level"]] = row["n"]
    return rarity_ranks(counts)


def fingerprint(text: Column | str, ranks: np.ndarray) -> Column:
    """The fingerprint of a text column."""
    @F.pandas_udf(T.StringType())
    def digest(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprints([t.encode() if t else b"" for t in texts], ranks), dtype=object)

    return digest(text)


def in_ring(rows: DataFrame, key: str, text: str) -> DataFrame:
    """``rows`` sorted by a whole-number ``key``, so that in a partition every row is followed by its successor.

    Rows are ordered by key (null first), then by text; the last row's successor is the first. Each partition
    ends with a copy of the next one's first row, marked ``border``, so no partition needs to see another.
    """
    spark = rows.sparkSession
    ordered = rows.withColumn("at", F.coalesce(F.col(key).cast("long"), F.lit(-2**63)))
    ordered = ordered.withColumn("cut", F.col("at").cast("double"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = ordered.approxQuantile("cut", [i / ranges for i in range(1, ranges)], 0.001)
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    number = F.lit(0.0)
    if len(splits) > 2:
        ordered, number = Bucketizer(splits=splits, inputCol="cut", outputCol="bucket").transform(ordered), F.col("bucket")
    ordered = ordered.withColumn("range", number.cast("int")).select(*rows.columns, "at", "range")
    firsts = sorted((r["range"], r["at"]) for r in ordered.groupBy("range").agg(F.min("at").alias("at")).collect())
    before = [(firsts[i - 1][0], at) for i, (_, at) in enumerate(firsts)]  # one row for each range
    leading = Window.partitionBy("before").orderBy(text)
    heads = (ordered.join(F.broadcast(spark.createDataFrame(before, "before int, at long")), "at")
             .withColumn("n", F.row_number().over(leading)).where("n = 1")
             .withColumn("range", F.col("before")).select(*ordered.columns, F.lit(True).alias("border")))
    ring = ordered.withColumn("border", F.lit(False)).unionByName(heads)
    return ring.repartitionById(len(splits) - 1, F.col("range")).sortWithinPartitions("border", "at", text).drop("at", "range")


COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and a copy whose second half comes from the next document, and compare them."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text").withColumn("text", F.coalesce("text", F.lit("")))
    ranks = corpus_ranks(docs, "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []  # the last row, until its successor comes
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                block = pa.concat_batches([*held, batch.slice(start, ROWS)])
                held = [block.slice(block.num_rows - 1)]
                texts = block["text"].to_pylist()
                prints = fingerprints([t.encode() for t in texts], ranks)
                edited = [(a[:len(a) - len(a) // 2] + b[:len(a) // 2]).encode() for a, b in zip(texts, texts[1:])]
                edited_prints = fingerprints(edited, ranks)
                yield pa.RecordBatch.from_arrays([
                    block["doc_id"].slice(0, len(edited)), pa.array(map(len, texts[:-1]), pa.int64()),
                    pa.array([hashlib.sha256(e).hexdigest() for e in edited], pa.string()), pa.array(prints[:-1], pa.string()),
                    pa.array(edited_prints, pa.string()), pa.array(map(likeness, prints, edited_prints), pa.float64()),
                    pa.array(map(likeness, prints, prints[1:]), pa.float64())],
                    ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    # A partition's last row is its border row, which has no successor and is not returned.
    return in_ring(docs, "doc_id", "text").select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(compare, COMPARED)
