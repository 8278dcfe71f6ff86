"""Exact byte-pair encoding with a SentencePiece model, by backtracking, and its decoding.

A text is a row of words, each led by the marker that stands for its space. Pieces never run
across a marker inside a word, so every word is encoded alone and once per worker process.

Encoding a word: an Aho-Corasick automaton finds all pieces in it. From the left, the longest
piece is taken whose junction with the piece before it is one that merging would leave
(checked by merging the two pieces' characters again). Where nothing fits, the last piece is
dropped, its end is marked as failed, and a shorter piece is tried. A prefix has only one
valid encoding, so a failed position never has to be visited again.

Null and empty texts have no pieces: their ids are only the begin and end ids. Characters
without a piece become byte pieces.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.llm.corpus import model_file, read_corpus
from bramble.llm.word_cache import WordCache

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
_MARKED_WORDS = re.compile(f"{MARK}+[^{MARK}]*")


class PieceTokenizer:
    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.vocab_size()
        self.begin, self.end = library.bos_id(), library.eos_id()
        self.id_bytes: dict[str, bytes] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids = [0] * 256
        self.piece_bytes = [b""] * size
        self.automaton = ahocorasick.Automaton()
        for i in range(size):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.piece_bytes[i] = bytes([int(piece[3:5], 16)])
            elif library.is_unknown(i):
                self.piece_bytes[i] = " ⁇ ".encode()
            elif not library.is_control(i):
                self.id_bytes[piece] = i.to_bytes(4, "little")
                self.scores[piece] = library.get_score(i)
                self.piece_bytes[i] = piece.replace(MARK, " ").encode()
                self.automaton.add_word(piece, len(piece))
        self.longest = max(map(len, self.id_bytes))
        self.automaton.make_automaton()
        self.shorter = {p: self.longest_piece(p[:-1]) for p in self.id_bytes}
        self.fits = WordCache(lambda pair: self.merge(pair[0] + pair[1]) == list(pair))
        self.words = WordCache(self.encode_word)

    def merge(self, text: str) -> list[str]:
        """The pieces that merging leaves: again and again the best-scored neighbours, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def split_word(self, word: str) -> list[str]:
        shorter, fits = self.shorter, self.fits
        failed = bytearray(len(word) + 1)
        parts: list[str] = []
        last, at, end = "", 0, len(word)
        while at < end:
            part = word[at:at + (self.automaton.longest_prefix(word[at:at + self.longest]) or 1)]
            if part not in shorter:
                part = self.longest_piece(part)
            while part and (failed[at + len(part)] or last and not fits[last, part]):
                part = shorter.get(part, "")
            if part:
                parts.append(part)
                last = part
                at += len(part)
            else:
                failed[at] = 1
                at -= len(parts.pop())
                last = parts[-1] if parts else ""
        return parts

    def longest_piece(self, text: str) -> str:
        """The longest piece that ``text`` begins with, else its first character."""
        while len(text) > 1 and text not in self.id_bytes:
            text = text[:-1]
        return text

    def encode_word(self, word: str) -> bytes:
        return b"".join([self.id_bytes.get(part) or self.bytes_of(part) for part in self.split_word(word)])

    def bytes_of(self, char: str) -> bytes:
        return np.array([self.byte_ids[b] for b in char.encode()], "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids with begin and end, as little-endian unsigned 32-bit integers."""
        body = b""
        if text:
            words = (MARK + text.replace(" ", MARK)).split(MARK)[1:]
            if "" in words:  # runs of spaces have pieces of their own
                words = _MARKED_WORDS.findall(MARK + text.replace(" ", MARK))
            else:
                words = [MARK + w for w in words]
            body = b"".join(map(self.words.__getitem__, words))
        return np.array([self.begin], "<u4").tobytes() + body + np.array([self.end], "<u4").tobytes()

    def decode(self, ids: bytes) -> str:
        text = b"".join(map(self.piece_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.removeprefix(b" ").decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def _tokenizer(model: bytes) -> PieceTokenizer:
    """One per worker process, with the words it has met."""
    return PieceTokenizer(model)


def with_pieces(df: DataFrame, text: str, model: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add each text's ids (binary, little-endian unsigned 32-bit) and the text decoded from them."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("ids binary, decoded string")
    def pieces(texts: pd.Series) -> pd.DataFrame:
        tokenizer = _tokenizer(shared.value)
        encoded = [tokenizer.encode(t) for t in texts]
        return pd.DataFrame({"ids": encoded, "decoded": [tokenizer.decode(i) for i in encoded]})

    found = "_pieces_of_text"
    return (df.withColumn(found, pieces(F.col(text)))
            .withColumns({ids: F.col(found)["ids"], decoded: F.col(found)["decoded"]}).drop(found))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    return with_pieces(docs, "text", model_file(MODEL_FILE)).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def encode_for_training(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their ``ids`` and ``n_tokens``; the text becomes what the ids decode to."""
    return (with_pieces(docs, "text", model_file(MODEL_FILE), "ids", "text")
            .withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long")))
