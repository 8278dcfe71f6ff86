"""Toxicity scores by a support vector machine on a subsequence string kernel.

The kernel of two words sums over all four-symbol subsequences that both contain, each weighted
down by the gaps that it spans. An insult with inserted or swapped characters thus stays close
to the insult; runs of single characters are read as one word, and marks inside words are
skipped. A word's first symbol marks its start, so stems count for more than word middles.

The kernel is never evaluated over the corpus. Nyström's method maps words to their kernel
values with a fixed set of landmark words; a linear machine on that map is linear in a word's
subsequences as well, so it folds into one weight per subsequence (``32**4`` weights, 4 MB).

Only whole texts carry labels. Training is therefore on witnesses: the few words of each
labelled text that speak most for toxicity, by how much larger a share of the words holds their
letter groups in toxic than in clean texts. Shares also show stems that clean texts use now and
then and toxic ones all the time. A text is judged by its strongest word, the mean of its
strongest few and how densely toxic words stand in it, turned into a probability by a logistic
curve fitted on texts that the machine did not see.

The fit uses a bounded sample of about ``SAMPLE_TEXTS`` labelled texts, half of them toxic.
Null and empty texts score as the mildest word does. With labels of only one kind, or none,
every text scores 0.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.llm.corpus import id_remainder, read_corpus
from bramble.llm.language_id import balanced_sample
from bramble.llm.word_cache import WordCache
from bramble.operators.materialize import Outputs

SAMPLE_TEXTS = 5_000
WITNESSES = 4
LANDMARKS = 256
SPAN, DECAY = 7, 0.5
THRESHOLD = 0.7
MILDEST = -3.0
# Letter groups that count as evidence: their least share of toxic texts, and log odds of their share of the words.
EVIDENCE_SHARE, EVIDENCE_ODDS = 0.03, 2.5
# Shares of words are summed in millionths, so that sums do not depend on their order; half a word of a usual text.
_WHOLE, _HALF_WORD = 1_000_000, 2_500
SYMBOLS = 32
_GROUPS = SYMBOLS ** 4
_START, _SKIP = 0, 255
_SPACED = re.compile(r"(?<!\S)\S(?: \S){3,}(?!\S)")


@functools.cache
def _symbols() -> np.ndarray:
    """Symbol of each 16-bit code: a to z, five classes of other letters and digits, the rest skipped."""
    table = np.full(1 << 16, _SKIP, np.uint8)
    for code in range(1 << 16):
        if chr(code).isalnum():
            table[code] = code - 96 if 97 <= code <= 122 else 27 + code % 5
    table[ord("\n")] = _START
    return table


def words_of(text: str | None) -> list[str]:
    """Lower-case words, and runs of single characters as one word more."""
    text = (text or "").lower()
    return text.split() + [run.replace(" ", "") for run in _SPACED.findall(text)]


def subsequences(words: list[str], contiguous: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, subsequence and weight of every four symbols within the span, by word."""
    codes = np.frombuffer(("\n" + "\n".join(words)).encode("utf-16-le", "replace"), np.uint16)
    symbols = _symbols()[codes]
    symbols = symbols[symbols != _SKIP].astype(np.int32)
    word = np.cumsum(symbols == _START) - 1
    owners, groups, weights = [], [], []
    for steps in itertools.combinations(range(1, SPAN), 3):
        if steps[2] >= len(symbols) or contiguous and steps != (1, 2, 3):
            continue
        n = len(symbols) - steps[2]
        inside = np.flatnonzero(word[:n] == word[steps[2]:])
        group = symbols[inside]
        for step in steps:
            group = group * SYMBOLS + symbols[inside + step]
        owners.append(word[inside])
        groups.append(group)
        weights.append(np.full(len(inside), DECAY ** (steps[2] - 3), np.float32))
    if not owners:
        return np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.float32)
    owner = np.concatenate(owners)
    weight = np.concatenate(weights)
    length = np.sqrt(np.bincount(owner, weight * weight, minlength=len(words)))
    return owner, np.concatenate(groups), (weight / length[owner]).astype(np.float32)


def word_scores(words: list[str], weights: np.ndarray, bias: float) -> np.ndarray:
    owner, group, weight = subsequences(words)
    scores = np.bincount(owner, weight * weights[group], minlength=len(words)) + bias
    return np.maximum(scores, MILDEST)


def train_machine(words: list[str], toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Weight of each subsequence, and the bias, of a machine trained on labelled words."""
    order = np.random.default_rng(7).permutation(len(words))
    landmarks = np.concatenate([order[toxic[order]][:LANDMARKS // 2], order[~toxic[order]][:LANDMARKS // 2]])
    owner, group, weight = subsequences([words[i] for i in landmarks])
    held, row = np.unique(group, return_inverse=True)
    spectrum = np.zeros((len(held) + 1, len(landmarks)), np.float32)  # the last row is for all others
    np.add.at(spectrum, (row, owner), weight)

    def kernel(some: list[str]) -> np.ndarray:
        of, groups, w = subsequences(some)
        at = np.minimum(np.searchsorted(held, groups), len(held) - 1)
        known = held[at] == groups
        values = np.zeros((len(some), len(landmarks)), np.float32)
        np.add.at(values, of[known], spectrum[at[known]] * w[known, None])
        return values

    lengths, axes = np.linalg.eigh(kernel([words[i] for i in landmarks]).astype(float))
    root = axes / np.sqrt(np.maximum(lengths, 1e-3))
    mapped = np.concatenate([kernel(words[i:i + 500]) for i in range(0, len(words), 500)]) @ root
    mapped = np.hstack([mapped, np.ones((len(words), 1))])
    # Dual coordinate descent for the squared hinge loss, both classes weighted alike.
    sign = np.where(toxic, 1.0, -1.0)
    slack = np.where(toxic, toxic.sum(), (~toxic).sum()) / len(words)
    size, dual, w = (mapped ** 2).sum(1) + slack, np.zeros(len(words)), np.zeros(mapped.shape[1])
    for _ in range(15):
        for i in order:
            step = max(-dual[i], (1 - sign[i] * (mapped[i] @ w) - slack[i] * dual[i]) / size[i])
            if step:
                dual[i] += step
                w += step * sign[i] * mapped[i]
    weights = np.zeros(_GROUPS, np.float32)
    weights[held] = spectrum[:-1] @ (root @ w[:-1])
    return weights, float(w[-1])


def letter_evidence(words: list[str], odds: np.ndarray) -> np.ndarray:
    """The strongest evidence among each word's groups of four letters in a row."""
    owner, group, _ = subsequences(words, contiguous=True)
    found = np.zeros(len(words))
    np.maximum.at(found, owner, odds[group])
    return found


def text_evidence(scores: np.ndarray) -> tuple[float, float, float]:
    """Of a text's distinct words the highest score, the mean of the few highest, and their toxic density.

    The density is the sum of the scores above 0 per 1,000 words, on a log scale that starts at 0.
    """
    best = np.sort(np.append(scores, [MILDEST] * WITNESSES))[-WITNESSES:]
    density = 1000 * np.maximum(scores, 0).sum() / max(len(scores), 1)
    return float(best[-1]), float(best.mean()), float(np.log1p(density))


def _witnesses(texts: DataFrame, odds: np.ndarray) -> dict[str, bool]:
    """The words to train on and whether they are toxic: a few of each text of a bounded sample."""
    shared = texts.sparkSession.sparkContext.broadcast(odds)

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for words, toxic in zip(batch["words"], batch["toxic"]):
                evidence = letter_evidence(list(words), shared.value)
                best = np.argsort(-evidence, kind="stable")[:WITNESSES]
                found.append([words[i] for i in best if not toxic or evidence[i] > evidence[best[0]] / 2])
            yield pd.DataFrame({"toxic": batch["toxic"], "words": found})

    rows = texts.mapInPandas(choose, "toxic int, words array<string>").collect()
    witnesses = {word: True for r in rows if r.toxic for word in r.words}
    return witnesses | {word: False for r in rows if not r.toxic for word in r.words}


def _letter_group_odds(texts: DataFrame) -> np.ndarray:
    """Log odds of the four-letter groups that are evidence, weighted by the toxic texts that hold them.

    The odds compare the mean share of a text's distinct words that hold the group.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shares, uses = np.zeros((2, _GROUPS + 1), np.int64), np.zeros(_GROUPS + 1, np.int32)
        for batch in batches:
            for words, toxic in zip(batch["words"], batch["toxic"]):
                owner, group, _ = subsequences(list(words), contiguous=True)
                groups, holders = np.unique(np.unique(owner * _GROUPS + group) % _GROUPS, return_counts=True)
                shares[toxic, groups] += holders * _WHOLE // max(len(words), 1)
                shares[toxic, -1] += _WHOLE
                uses[groups] += toxic
        held = np.flatnonzero(shares.any(0))
        yield pd.DataFrame({"letters": held, "clean": shares[0, held], "toxic": shares[1, held], "uses": uses[held]})

    sums = (texts.mapInPandas(count, "letters int, clean long, toxic long, uses long").groupBy("letters")
            .agg(*[F.sum(c).alias(c) for c in ("clean", "toxic", "uses")]))
    total = sums.where(F.col("letters") == _GROUPS).first()
    odds = np.zeros(_GROUPS, np.float32)
    if total is None or not total.clean or not total.toxic:
        return odds
    gain = (F.log((F.col("toxic") + _HALF_WORD) / total.toxic) - F.log((F.col("clean") + _HALF_WORD) / total.clean))
    least = max(3, EVIDENCE_SHARE * total.toxic / _WHOLE)
    found = (sums.where((F.col("letters") < _GROUPS) & (F.col("uses") >= least))
             .select("letters", "uses", gain.alias("gain")).where(F.col("gain") > EVIDENCE_ODDS))
    for r in found.collect():
        odds[r.letters] = r.gain * np.sqrt(r.uses)
    return odds


def fit_toxicity(texts: DataFrame, labels: DataFrame, key: str, text: str, label: str,
                 sample_texts: int = SAMPLE_TEXTS) -> tuple[np.ndarray, float, np.ndarray]:
    """Subsequence weights, bias, and the coefficients of the logistic curve."""
    labels = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"),
                                                          F.col(label).cast("string").alias("toxic"))
    chosen = balanced_sample(labels, "toxic", "key", sample_texts)

    @F.pandas_udf("array<string>")
    def distinct_words(column: pd.Series) -> pd.Series:
        return column.map(lambda t: sorted(set(words_of(t))))

    # The sample is bounded by its parameter, so it can be sent to every task.
    sample = (texts.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
              .select(F.col("toxic").cast("int").alias("toxic"), distinct_words("text").alias("words"),
                      F.pmod(F.xxhash64(F.lit("fold"), F.col("key")), F.lit(4)).cast("int").alias("fold")))
    sample = Outputs(texts.sparkSession, "toxicity").write(sample, "sample")
    learning = sample.where("fold > 0")
    witnesses = _witnesses(learning, _letter_group_odds(learning))
    words = sorted(witnesses)
    toxic = np.array([witnesses[w] for w in words], bool)
    if not toxic.any() or toxic.all():
        return np.zeros(_GROUPS, np.float32), MILDEST, np.array([0.0, 0.0, 0.0, -np.inf])
    weights, bias = train_machine(words, toxic)
    shared = texts.sparkSession.sparkContext.broadcast((weights, bias))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [text_evidence(word_scores(list(words), *shared.value)) for words in batch["words"]]
            yield pd.DataFrame(found, columns=["highest", "mean", "density"]).assign(toxic=batch["toxic"].to_numpy())

    held = sample.where("fold = 0").mapInPandas(judge, "highest double, mean double, density double, toxic int").toPandas()
    return weights, bias, logistic_curve(held[["highest", "mean", "density"]].to_numpy(), held["toxic"].to_numpy(float))


def logistic_curve(scores: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Coefficients and intercept, by Newton's method with a small penalty that keeps separable scores finite."""
    x = np.hstack([scores, np.ones((len(scores), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.002 * np.eye(len(w)), x.T @ (p - toxic) + 0.002 * w)
    return w


@functools.lru_cache(maxsize=1)
def _known_words(model: int) -> WordCache:
    """Scores of the words that this worker process has met, for one fitted model."""
    return WordCache(lambda word: MILDEST)


def toxicity(model: tuple[np.ndarray, float, np.ndarray], df: DataFrame, text: str) -> Column:
    """Probability, from 0 to 1, that each whole text is toxic."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    number = hash(model[0].tobytes())

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        weights, bias, curve = shared.value
        known = _known_words(number)

        def score_all(words: list[str]) -> Iterator[float]:
            for i in range(0, len(words), 20_000):
                yield from word_scores(words[i:i + 20_000], weights, bias).tolist()

        logits = []
        for i in range(0, len(texts), 500):
            split = [words_of(t) for t in texts[i:i + 500]]
            known.fill(itertools.chain.from_iterable(split), score_all)
            for words in split:
                # Only distinct words count; few words of a text reach the highest scores.
                scores = np.fromiter(map(known.__getitem__, set(words)), float)
                logits.append(np.dot([*text_evidence(scores), 1.0], curve))
        return pd.Series(1 / (1 + np.exp(-np.clip(logits, -700, 700))))

    return score(F.col(text))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is never learned from."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    labels = read_corpus(spark, data_dir, "labels", "doc_id", "toxic").where(id_remainder("doc_id", 3) != 1)
    model = fit_toxicity(docs, labels, "doc_id", "text", "toxic")
    scored = docs.select("doc_id", F.coalesce(id_remainder("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
                         toxicity(model, docs, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
