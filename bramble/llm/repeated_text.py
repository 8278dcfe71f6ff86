"""Removal of long byte strings that occur more than once, by distributed prefix doubling.

Every position has a name for the string of 8, 16, 32 ... bytes that starts there, made from
the names of its two halves. Names are 64-bit hashes, so a task doubles them for its own texts
without asking for ranks; what has to meet across the corpus are positions of equal name. Spark
groups them at growing lengths and drops those that are unique, until the full length:

1. Half the length. In every full-length string the position with the smallest half-length name
   speaks for it (equal strings choose alike), which leaves about one position in a hundred.
   A run of strings with one speaker is unique if its name is; it is repeated if the run as a
   whole occurs twice. Left open are runs that share a name but differ around it.
2. The distinct open runs, cut into blocks of neighbouring starts. A block is repeated if all of
   it occurs twice, and unique if the part common to all its strings occurs once.
3. The single starts of the blocks still open, at full length.

Nothing is decided on a name that is merely similar, so the result is exact but for hash
collisions of full-length strings. Strings never cross texts. Null and empty texts, and texts
shorter than the length, lose nothing; repeated rows repeat each other and lose everything that
is long enough.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.llm.corpus import read_corpus
from bramble.llm.hashing import join_names
from bramble.operators.materialize import Outputs

LENGTH = 400
BLOCK = 16
_CHUNK = 1 << 15  # starts handled at once: the arrays stay in the processor's cache
_LOW = np.uint64(0xFFFF)
#: Text that a task works on at once: its names, ends and pieces take some thirty times as much memory.
BYTES_AT_ONCE = 1 << 20


def _widen(names: np.ndarray, length: int, wanted: int) -> np.ndarray:
    """Names of the ``wanted``-byte strings, from those of ``length`` bytes."""
    while length * 2 <= wanted:
        names, length = join_names(names[:-length], names[length:]), length * 2
    step = wanted - length
    return join_names(names[:-step], names[step:]) if step else names


def start_names(data: np.ndarray, length: int) -> np.ndarray:
    """A name for the ``length``-byte string (at least 8) at each start."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    wide = data.astype(np.uint64)
    names = wide[:-7].copy()
    for k in range(1, 8):
        names |= wide[k:len(wide) - 7 + k] << np.uint64(8 * k)
    return _widen(join_names(names, names >> np.uint64(7)), 8, length)


def _all_names(data: np.ndarray, length: int) -> np.ndarray:
    """``start_names``, for any amount of data."""
    return np.concatenate([np.zeros(0, np.uint64)] + [
        start_names(data[at:at + _CHUNK + length - 1], length) for at in range(0, len(data) - length + 1, _CHUNK)])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    have = 1
    while have * 2 <= width:
        values, have = np.minimum(values[:-have], values[have:]), have * 2
    step = width - have
    return np.minimum(values[:-step], values[step:]) if step else values


def speaker_runs(data: np.ndarray, ends: np.ndarray, length: int) -> list[np.ndarray]:
    """Runs of starts with one speaker: first start, number of starts, steps from the speaker to
    the first start, the speaker's name, and the whole run's name.

    ``data`` holds texts end to end, and ``ends`` for each byte the end of its text.
    """
    half, found = length // 2, []
    for at in range(0, len(data) - length + 1, _CHUNK):
        piece = data[at:at + _CHUNK + length - 1]
        halves = start_names(piece, half)
        wholes = join_names(halves[:-half], halves[half:])
        ranked = (halves & ~_LOW) | np.arange(len(halves), dtype=np.uint64)
        speakers = (_smallest(ranked, half + 1)[:len(wholes)] & _LOW).astype(np.int64)
        fits = ends[at:at + len(wholes)] >= np.arange(at, at + len(wholes)) + length
        first = np.flatnonzero(np.append(True, (speakers[1:] != speakers[:-1]) | (fits[1:] != fits[:-1])))
        last = np.append(first[1:], len(wholes)) - 1
        first, last = first[fits[first]], last[fits[first]]
        speaker = speakers[first]
        shape = ((last - first) * 1024 + speaker - first).astype(np.uint64)
        found.append([first + at, last - first + 1, first - speaker, halves[speaker],
                      join_names(join_names(wholes[first], wholes[last]), shape)])
    return [np.concatenate(column) for column in zip(*found)] if found else [np.zeros(0, np.uint64)] * 5


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column end to end, and the offsets of its rows."""
    column = pa.concat_arrays([column.cast(pa.large_binary())])
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold at most ``BYTES_AT_ONCE`` of ``column``, or a single row."""
    for batch in batches:
        _, offsets = _bytes_of(batch[column])
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + BYTES_AT_ONCE, side="right")) - 1
            last = max(last, first + 1)
            yield batch.slice(first, last - first)
            first = last


def _runs(texts: DataFrame, length: int) -> DataFrame:
    """Columns key, digest, start, starts, align, name and whole, one row per run."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = _bytes_of(batch["text"])
            ends = np.repeat(offsets[1:], np.diff(offsets))
            first, starts, align, name, whole = speaker_runs(data, ends, length)
            row = np.searchsorted(offsets, first.astype(np.int64), side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch["key"].take(pa.array(row)), batch["digest"].take(pa.array(row)),
                 pa.array((first.astype(np.int64) - offsets[row]).astype(np.int32)), pa.array(starts.astype(np.int32)),
                 pa.array(align.astype(np.int32)), pa.array(name.view(np.int64)), pa.array(whole.view(np.int64))],
                ["key", "digest", "start", "starts", "align", "name", "whole"])

    return texts.mapInArrow(find, "key long, digest long, start int, starts int, align int, name long, whole long")


def _blocks(strings: DataFrame, length: int, block: int) -> DataFrame:
    """Cut runs of starts into blocks, aligned at the speaker so that equal strings are cut alike.

    ``strings`` holds runs with their bytes. ``outer`` names all of a block, ``inner`` the bytes
    that all strings of an uncut block share (the same for blocks of one start).
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "bytes"):
            data, offsets = _bytes_of(batch["bytes"])
            start, starts, align = (batch[c].to_numpy().astype(np.int64) for c in ("start", "starts", "align"))
            before = align % block
            blocks = -(-(starts + before) // block)
            row = np.repeat(np.arange(len(blocks)), blocks)
            edge = (np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * block - before[row]
            a, b, at = np.maximum(edge, 0), np.minimum(edge + block, starts[row]), offsets[row]
            full = _all_names(data, length)
            outer = inner = full[at + a]
            pieces = pa.repeat(pa.scalar(b"", pa.binary()), len(row))
            if block > 1:
                outer = join_names(outer, full[at + b - 1] + (b - a).astype(np.uint64))
                inner = _all_names(data, length - block + 1)[at + edge + block - 1]
                whole = data.tobytes()
                pieces = pa.array([whole[i:j] for i, j in zip((at + a).tolist(), (at + b + length - 1).tolist())], pa.binary())
            source = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch["key"].take(source), batch["digest"].take(source), pa.array((start[row] + a).astype(np.int32)),
                 pa.array((b - a).astype(np.int32)), pa.array((align[row] + a).astype(np.int32)), pieces,
                 batch["copies"].take(source), pa.array(outer.view(np.int64)), pa.array(inner.view(np.int64))],
                ["key", "digest", "start", "starts", "align", "bytes", "copies", "outer", "inner"])

    return strings.mapInArrow(cut, "key long, digest long, start int, starts int, align int, bytes binary, "
                                   "copies long, outer long, inner long")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Starts of repeated strings, as rows key, digest, start and starts (starts in a row).

    ``docs`` has columns key, digest and text; key and digest together tell different texts apart.
    """
    outputs = Outputs(docs.sparkSession, "repeated_text")
    runs = outputs.write(_runs(docs, length), "runs")
    # Counting first shrinks hot names before they meet; unique names end here.
    distinct = runs.groupBy("name", "whole").agg(F.count("*").alias("copies"),
                                                 F.min(F.struct("key", "digest", "start")).alias("one"))
    names = (distinct.groupBy("name").agg(F.sum("copies").alias("uses"), F.count("*").alias("forms"))
             .where("uses > 1"))
    met = outputs.write(distinct.join(names, "name").select("name", "whole", "copies", "forms", "one"), "met")
    spans = (runs.join(met.where("copies > 1").select("name", "whole"), ["name", "whole"], "left_semi")
             .select("key", "digest", "start", "starts"))

    # One run of each open form brings its bytes along; forms with copies are there to be met.
    open_runs = (runs.join(met.where("forms > 1").select("name", "whole", "copies", "one"), ["name", "whole"])
                 .where("one.key <=> key AND one.digest <=> digest AND one.start = start")
                 .groupBy("key", "digest").agg(F.collect_list(F.struct("start", "starts", "align", "copies")).alias("runs")))
    runs_of_text = docs.join(open_runs.hint("shuffle_hash"), _same_text(docs, open_runs)).select(
        docs["key"], docs["digest"], F.col("text").cast("binary").alias("text"), F.inline("runs"))
    strings = runs_of_text.select(
        "key", "digest", "start", "starts", "align", "copies",
        F.expr(f"substring(text, start + 1, starts + {length - 1})").alias("bytes")).dropDuplicates(
        ["key", "digest", "start"])
    strings = outputs.write(strings, "strings")
    for block in (BLOCK, 1):
        blocks = outputs.write(_blocks(strings, length, block), f"blocks_of_{block}")
        whole = blocks.groupBy("outer").agg(F.sum("copies").alias("uses")).where("uses > 1").select("outer")
        single = F.col("copies") == 1  # the others are known to be repeated
        spans = spans.unionByName(blocks.where(single).join(whole, "outer", "left_semi")
                                  .select("key", "digest", "start", "starts"))
        if block > 1:
            cores = blocks.groupBy("inner").agg(F.sum("copies").alias("uses")).where("uses > 1").select("inner")
            strings = blocks.join(cores, "inner", "left_semi").drop("outer", "inner")
    spans = outputs.write(spans, "spans")
    outputs.keep_only("spans")
    return spans


def _same_text(left: DataFrame, right: DataFrame) -> Column:
    return left["key"].eqNullSafe(right["key"]) & left["digest"].eqNullSafe(right["digest"])


def _repeated_bytes(offsets: np.ndarray, spans: pa.Array, length: int) -> np.ndarray:
    """For each byte of the texts between ``offsets`` whether one of its text's spans covers it."""
    texts = np.repeat(offsets[:-1], spans.value_lengths().fill_null(0).to_numpy())
    found = spans.flatten()
    first = texts + found.field("start").to_numpy()
    size = int(offsets[-1]) + 1
    change = np.bincount(first, minlength=size) - np.bincount(first + found.field("starts").to_numpy() + length - 1, minlength=size)
    return np.cumsum(change[:-1]) > 0


def left_over(text: Column, spans: Column, length: int) -> Column:
    """Struct n_bytes, n_removed, n_spans and ``kept``, the bytes that no span covers."""
    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        names = ["n_bytes", "n_removed", "n_spans", "kept"]
        done = [pa.array([], pa.struct(zip(names, [pa.int64()] * 3 + [pa.binary()])))]
        for batch in slices([pa.RecordBatch.from_arrays([texts, found], ["text", "spans"])], "text"):
            data, offsets = _bytes_of(batch["text"])
            gone = _repeated_bytes(offsets, batch["spans"], length)
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            heads = offsets[:-1][offsets[:-1] < len(data)]
            opens[heads] = gone[heads]
            removed, runs = (np.append(0, np.cumsum(marks))[offsets] for marks in (gone, opens))
            kept = pa.Array.from_buffers(pa.large_binary(), len(batch["text"]), [
                None, pa.py_buffer((offsets - removed).astype(np.int64)), pa.py_buffer(data[~gone])])
            done.append(pa.StructArray.from_arrays(
                [pa.array(np.diff(offsets)), pa.array(np.diff(removed)), pa.array(np.diff(runs)), kept.cast(pa.binary())], names))
        return pa.concat_arrays(done)

    return cut(text.cast("binary"), spans)


def with_left_over(docs: DataFrame, key: str, text: str, name: str, length: int = LENGTH) -> DataFrame:
    """Add to ``docs`` a struct column ``name`` with what is left of each text; see ``left_over``."""
    same = F.col(key).cast("long"), F.xxhash64(text)
    spans = repeated_spans(docs.select(same[0].alias("key"), same[1].alias("digest"), F.col(text).alias("text")), length)
    spans = spans.groupBy(F.col("key").alias("_span_key"), F.col("digest").alias("_span_digest")).agg(
        F.collect_set(F.struct("start", "starts")).alias("_spans"))
    met = docs.join(spans.hint("shuffle_hash"), same[0].eqNullSafe(F.col("_span_key"))
                    & same[1].eqNullSafe(F.col("_span_digest")), "left")
    return met.withColumn(name, left_over(F.col(text), F.col("_spans"), length)).drop(
        "_span_key", "_span_digest", "_spans")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document, how many are repeated elsewhere, and the digest of the rest."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    return with_left_over(docs, "doc_id", "text", "rest").select(
        "doc_id", "rest.n_bytes", "rest.n_removed", "rest.n_spans", F.sha2("rest.kept", 256).alias("kept_sha256"))


def remove_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without passages that occur more than once; those with nothing else go.

    A character that a removed passage cuts through goes with it. ``n_chars`` follows the text.
    """
    rest = "_rest_of_text"

    @F.pandas_udf("string")
    def whole_characters(column: pd.Series) -> pd.Series:
        return column.map(lambda kept: kept.decode("utf-8", "ignore"))

    cut = with_left_over(docs, "doc_id", "text", rest).where(f"{rest}.n_removed = 0 OR octet_length({rest}.kept) > 0")
    changed = F.col(rest)["n_removed"] > 0
    text = F.when(changed, whole_characters(F.col(rest)["kept"])).otherwise(F.col("text"))
    return (cut.withColumn("text", text)
            .withColumn("n_chars", F.when(changed, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))).drop(rest))
