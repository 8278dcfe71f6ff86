"""Token ids of documents as binary shards with constant-time access by document key.

Documents are range-partitioned and sorted by key, encoded, closed with an end id, and packed
into shards of bounded size. A shard is one row of a stored table:

- ``payload``: the ids of its documents end to end, little-endian, 16 bits each where the
  vocabulary allows it, else 32;
- ``keys``: its document keys in ascending order (64-bit integers);
- a minimal perfect hash of those keys. Keys fall into as many small buckets as there are
  keys; ``displacements`` has for each bucket the seed that sends its keys to free slots, or
  for a lone key minus its slot minus one. ``fingerprints``, ``offsets`` and ``lengths`` have
  one 32-bit entry per slot, so a lookup reads one bucket and one slot, and the fingerprint
  tells keys that the shard does not hold (all but one in 2**32);
- ``part`` and ``start``: the partition it was written from and the ids before it in there.

Null and empty texts hold just the end id. Rows without a key cannot be looked up and are left
out; of rows that repeat a key one is stored.
"""

from __future__ import annotations

import functools
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bramble.llm.corpus import model_file, read_corpus
from bramble.llm.hashing import mix
from bramble.llm.word_cache import WordCache
from bramble.operators.materialize import Outputs

MODEL_FILE = "byte_bpe_50k.json"
END_ID = 0
SHARD_IDS = 2_000_000
SHARD_DOCUMENTS = 8_192
# Words whose ids a worker process keeps: about 250 MB when full.
CACHED_WORDS = 1_000_000
SHARD_SCHEMA = ("part int, start long, keys binary, displacements binary, fingerprints binary, "
                "offsets binary, lengths binary, width int, payload binary")
# A token never runs over the place between a character and a space that a character follows.
_WORD_STARTS = re.compile(r"(?<=\S)(?= \S)")
# Marks that end a word: they are encoded apart from its letters.
_END_MARKS = ".,;:!?"


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write each byte as a letter: printable ones as themselves, the rest from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(256 + n) for n, b in enumerate(others)}


class ByteTokenizer:
    """The library's encoding, with each space-led word encoded once per worker process."""

    def __init__(self, model: bytes):
        import tokenizers

        self.library = tokenizers.Tokenizer.from_buffer(model)
        self.library.encode_special_tokens = True  # their names in a text are ordinary text
        self.width = 2 if self.library.get_vocab_size() <= 1 << 16 else 4
        self.words = WordCache(self.encode_whole, CACHED_WORDS)
        self.letters = WordCache(self.encode_letters, CACHED_WORDS // 2)
        self.marks = WordCache(self.encode_whole)
        self.byte_letters = _byte_letters()

    def encode_whole(self, text: str) -> bytes:
        return self.packed(self.library.encode(text, add_special_tokens=False).ids)

    def packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def encode_letters(self, word: str) -> bytes:
        """Ids of a space and a word of letters only: one piece, so the merges apply to it directly."""
        written = f" {word}".encode().decode("latin-1").translate(self.byte_letters)
        return self.packed([token.id for token in self.library.model.tokenize(written)])

    def encode_words(self, words: list[str]) -> list[bytes | None]:
        """Ids of each word with a space before it; None where the space belongs to other white space."""
        found: dict[str, bytes | None] = {}
        for word in words:
            letters = word.rstrip(_END_MARKS)
            if letters.isalpha():
                marks = word[len(letters):]
                found[word] = self.letters[letters] + (self.marks[marks] if marks else b"")
            elif not word or word[0].isspace():
                found[word] = None
        others = [w for w in words if w not in found]
        encoded = self.library.encode_batch([f" {w}" for w in others], add_special_tokens=False)
        found.update((w, self.packed(e.ids)) for w, e in zip(others, encoded))
        return [found[w] for w in words]

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        split = [(t or "").split(" ") for t in texts]
        self.words.fill((w for words in split for w in words[1:]), self.encode_words)
        for text, words in zip(texts, split):
            parts = list(map(self.words.__getitem__, words[1:]))
            if None in parts:
                yield b"".join(map(self.encode_whole, _WORD_STARTS.split(text)))
            else:
                yield (self.encode_whole(words[0]) if words[0] else b"") + b"".join(parts)


@functools.lru_cache(maxsize=1)
def _tokenizer(model: bytes) -> ByteTokenizer:
    """One per worker process, with the words it has met."""
    return ByteTokenizer(model)


def perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Displacements of the buckets, and the slot of each key: every slot below len(keys) once."""
    n = len(keys)
    displacements, slots = np.zeros(n, np.int32), np.zeros(n, np.int64)
    buckets = (mix(keys) % np.uint64(n)).astype(np.int64)
    order = np.argsort(buckets, kind="stable")
    numbers, first, sizes = np.unique(buckets[order], return_index=True, return_counts=True)
    free = np.ones(n, bool)
    for k in np.argsort(-sizes, kind="stable"):
        members = order[first[k]:first[k] + sizes[k]]
        if sizes[k] == 1:
            break
        seed = 1
        while True:
            tried = (mix(keys[members], seed) % np.uint64(n)).astype(np.int64)
            if free[tried].all() and len(set(tried.tolist())) == len(tried):
                break
            seed += 1
        free[tried] = False
        displacements[numbers[k]], slots[members] = seed, tried
    lone = sizes == 1
    left = np.flatnonzero(free)
    displacements[numbers[lone]], slots[order[first[lone]]] = -left - 1, left
    return displacements, slots


def find_slots(keys: np.ndarray, displacements: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """The slot of each key, -1 for keys that the index does not hold."""
    n = len(displacements)
    seeds = displacements[(mix(keys) % np.uint64(n)).astype(np.int64)].astype(np.int64)
    slots = -seeds - 1
    for seed in np.unique(seeds[seeds > 0]):
        slots[seeds == seed] = (mix(keys[seeds == seed], int(seed)) % np.uint64(n)).astype(np.int64)
    slots[seeds == 0] = 0
    return np.where(fingerprints[slots] == fingerprint(keys), slots, -1)


def fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys, seed=-1) >> np.uint64(32)).astype(np.uint32)


def _shard(part: int, start: int, width: int, keys: list[int], bodies: list[bytes]) -> dict:
    held = np.array(keys, np.int64)
    displacements, slots = perfect_hash(held)
    lengths = np.array([len(b) // width for b in bodies], np.int64)
    by_slot = np.empty((3, len(held)), np.uint32)
    by_slot[:, slots] = fingerprint(held), np.cumsum(lengths) - lengths, lengths
    return {"part": part, "start": start, "keys": held.tobytes(), "displacements": displacements.tobytes(),
            "fingerprints": by_slot[0].tobytes(), "offsets": by_slot[1].tobytes(), "lengths": by_slot[2].tobytes(),
            "width": width, "payload": b"".join(bodies)}


def write_token_shards(docs: DataFrame, key: str, text: str, model: bytes, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` and store their shards in the shared folder; returns the stored table."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    columns = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("keys", pa.binary()),
                         ("displacements", pa.binary()), ("fingerprints", pa.binary()), ("offsets", pa.binary()),
                         ("lengths", pa.binary()), ("width", pa.int32()), ("payload", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        part, start, size, last = TaskContext.get().partitionId(), 0, 0, None
        keys: list[int] = []
        bodies: list[bytes] = []

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([_shard(part, start, tokenizer.width, keys, bodies)], columns)

        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                for k, body in zip(rows[0].to_pylist(), tokenizer.encode(rows[1].to_pylist())):
                    if k == last:
                        continue
                    last = k
                    keys.append(k)
                    bodies.append(body + tokenizer.packed([end_id]))
                    size += len(bodies[-1]) // tokenizer.width
                    if size >= SHARD_IDS or len(keys) >= SHARD_DOCUMENTS:
                        yield packed()
                        start, size, keys, bodies = start + size, 0, [], []
        if keys:
            yield packed()

    in_order = (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key IS NOT NULL")
                .repartitionByRange("key").sortWithinPartitions("key"))
    return Outputs(spark, "token_shards").write(in_order.mapInArrow(pack, SHARD_SCHEMA), "shards")


def read_token_shards(shards: DataFrame) -> DataFrame:
    """Every stored document, looked up by its key: key, start (ids of all documents before
    it), n_tokens and ids_crc32 (of its ids as little-endian unsigned 32-bit integers)."""
    columns = pa.schema([("part", pa.int32()), ("key", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                         ("ids_crc32", pa.int64())])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys = np.frombuffer(row["keys"], np.int64)
                slots = find_slots(keys, np.frombuffer(row["displacements"], np.int32),
                                   np.frombuffer(row["fingerprints"], np.uint32))
                offsets = np.frombuffer(row["offsets"], np.uint32)[slots].astype(np.int64)
                lengths = np.frombuffer(row["lengths"], np.uint32)[slots].astype(np.int64)
                ids = np.frombuffer(row["payload"], f"<u{row['width']}").astype("<u4")
                sums = [zlib.crc32(ids[o:o + n]) for o, n in zip(offsets.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), row["part"], np.int32)), pa.array(keys),
                     pa.array(offsets + row["start"]), pa.array(lengths), pa.array(sums, pa.int64())], schema=columns)

    found = shards.mapInArrow(look_up, "part int, key long, start long, n_tokens long, ids_crc32 long")
    # One row per written partition: small however many documents there are.
    ends = shards.groupBy("part").agg(F.max(F.col("start") + F.octet_length("payload") / F.col("width"))
                                      .cast("long").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("_before"))
    return (found.join(F.broadcast(ends), "part")
            .select("key", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids_crc32"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token shards of all documents, then read every document's ids back by key."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    shards = write_token_shards(docs, "doc_id", "text", model_file(MODEL_FILE))
    return read_token_shards(shards).withColumnRenamed("key", "doc_id")
