"""Language identification: sparse multinomial logistic regression on character n-grams.

Texts are folded to lower-case letters with single gaps between words; counts of their one- to
three-letter strings, hashed to a fixed number of features, are damped, weighted by inverse
document frequency over all learning texts, and scaled to equal length. The classifier is
trained by follow-the-regularised-leader updates with an elastic-net penalty, which leaves most
weights at zero, and its scores are calibrated by one temperature on texts that it did not
train on.

Document frequencies are counted over every learning text. The weights are fitted on a bounded
sample: about ``SAMPLE_TEXTS`` texts, shared evenly among the languages. Null texts, and texts
without a letter, are ``und`` with score 0; so is everything if there is nothing to learn from.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.llm.corpus import id_remainder, read_corpus

FEATURES = 1 << 16
SAMPLE_TEXTS = 5_000
UNKNOWN = "und"
# Follow-the-regularised-leader: step size, its offset, and the two penalties.
STEP, OFFSET, L1, L2 = 0.5, 1.0, 0.05, 0.5
EPOCHS = 3
# Length of a text's feature vector: at length one the penalties would outweigh short texts.
LENGTH = 10.0


@functools.cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter folded to 16 bits, 0 for anything but letters."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isalpha():
            table[code] = (ord(char.lower()[0]) & 0xFFFF) or 1
        elif unicodedata.combining(char):
            table[code] = code & 0xFFFF
    return table


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of a text and their damped counts; empty if it has no letter."""
    if not any(map(str.isalpha, text or "")):
        return np.zeros(0, np.int64), np.zeros(0, np.float32)
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    codes = np.concatenate([[0], _letters()[codes], [0]]).astype(np.uint32)
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    grams = [codes, codes[:-1] * np.uint32(0x85EBCA6B) + codes[1:]]
    grams.append(grams[1][:-1] * np.uint32(0xC2B2AE35) + codes[2:])
    hashed = np.concatenate([(g * np.uint32(0x9E3779B1) + np.uint32(n)) >> np.uint32(16) for n, g in enumerate(grams)])
    counts = np.bincount(hashed, minlength=FEATURES)
    features = np.flatnonzero(counts)
    return features, np.log1p(counts[features]).astype(np.float32)


def document_frequencies(texts: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """In how many texts each feature occurs, and the number of texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, rows = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for value in batch.iloc[:, 0]:
                found[ngram_counts(value)[0]] += 1
            rows += len(batch)
        held = np.flatnonzero(found)
        yield pd.DataFrame({"feature": np.append(held, -1), "texts": np.append(found[held], rows)})

    sums = texts.select(text).mapInPandas(count, "feature int, texts long").groupBy("feature").agg(F.sum("texts"))
    frequencies, total = np.zeros(FEATURES, np.int64), 0
    for feature, n in sums.collect():  # at most one row per feature
        if feature < 0:
            total = n
        else:
            frequencies[feature] = n
    return frequencies, total


def balanced_sample(rows: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """About ``size`` rows in expectation, shared evenly among the labels, chosen by a hash of the key."""
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    share = size / len(counts)
    chances = F.create_map(*[F.lit(x) for value, n in counts.items() for x in (value, min(1.0, share / n))])
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(draw < chances[F.col(label)])


class LanguageModel:
    def __init__(self, languages: list[str], idf: np.ndarray):
        self.languages, self.idf = languages, idf
        self.weights = np.zeros((FEATURES, len(languages)), np.float32)
        self.temperature = 1.0

    def values(self, counts: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        values = counts[1] * self.idf[counts[0]]
        return values * (LENGTH / max(np.linalg.norm(values), 1e-12))

    def train(self, examples: list[tuple[tuple[np.ndarray, np.ndarray], int]]) -> None:
        z = np.zeros(self.weights.shape)
        n = np.zeros(self.weights.shape)
        for _ in range(EPOCHS):
            for counts, answer in examples:
                at, x = counts[0], self.values(counts)
                w = -(z[at] - np.sign(z[at]) * L1) / ((OFFSET + np.sqrt(n[at])) / STEP + L2)
                w[np.abs(z[at]) <= L1] = 0
                p = softmax(x @ w)
                p[answer] -= 1
                g = x[:, None] * p
                z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / STEP * w
                n[at] += g * g
        w = np.where(np.abs(z) <= L1, 0, -(z - np.sign(z) * L1) / ((OFFSET + np.sqrt(n)) / STEP + L2))
        self.weights = w.astype(np.float32)

    def calibrate(self, examples: list[tuple[tuple[np.ndarray, np.ndarray], int]]) -> None:
        """The temperature under which held-back texts are likeliest."""
        scores = [(self.scores(counts), answer) for counts, answer in examples]

        def loss(t: float) -> float:
            return -sum(np.log(softmax(s / t)[answer] + 1e-12) for s, answer in scores)

        self.temperature = float(min(np.geomspace(0.05, 20, 60), key=loss)) if scores else 1.0

    def scores(self, counts: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        return self.values(counts) @ self.weights[counts[0]]

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = ngram_counts(text)
        if not len(counts[0]) or not self.languages:
            return UNKNOWN, 0.0
        p = softmax(self.scores(counts) / self.temperature)
        best = int(np.argmax(p))
        return self.languages[best], float(p[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max())
    return e / e.sum()


def fit_languages(learning: DataFrame, key: str, text: str, label: str, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Fit the classifier on labelled texts; rows without a label are left out."""
    learning = learning.where(F.col(label).isNotNull())
    frequencies, total = document_frequencies(learning, text)
    sample = balanced_sample(learning, label, key, sample_texts).select(key, label, text)

    def featurise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [ngram_counts(t) for t in batch.iloc[:, 2]]
            yield pd.DataFrame({"key": batch.iloc[:, 0].astype(str), "label": batch.iloc[:, 1],
                                "features": [f.astype(np.uint16).tobytes() for f, _ in found],
                                "counts": [c.tobytes() for _, c in found]})

    rows = sample.mapInPandas(featurise, "key string, label string, features binary, counts binary").collect()
    rows = sorted((r for r in rows if r.features), key=lambda r: (hash_order(r.key), r.label))
    languages = sorted({r.label for r in rows})
    model = LanguageModel(languages, np.log((1 + total) / (1 + frequencies)).astype(np.float32) + 1)
    examples = [((np.frombuffer(r.features, np.uint16).astype(np.int64), np.frombuffer(r.counts, np.float32)),
                 languages.index(r.label)) for r in rows]
    held = len(examples) // 5
    model.train(examples[held:])
    model.calibrate(examples[:held])
    return model


def hash_order(key: str) -> int:
    """A fixed shuffled order of the keys, so that training does not follow theirs."""
    return zlib.crc32(f"order {key}".encode())


def predicted_language(model: LanguageModel, df: DataFrame, text: str) -> Column:
    """Struct ``lang`` and ``score`` of each whole text."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return predict(F.col(text))


def _corpus_model(docs: DataFrame) -> LanguageModel:
    return fit_languages(docs.where(id_remainder("doc_id", 4) != 2), "doc_id", "text", "lang")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is never learned from."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text", "lang")
    found = predicted_language(_corpus_model(docs), docs, "text")
    return docs.select("doc_id", F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
                       found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str, least_score: float = 0.5) -> DataFrame:
    """Documents whose language is recognised; those without letters or with a doubtful language go."""
    found = "_language_found"
    marked = docs.withColumn(found, predicted_language(_corpus_model(docs), docs, "text"))
    return marked.where((F.col(found)["lang"] != UNKNOWN) & (F.col(found)["score"] >= least_score)).drop(found)
