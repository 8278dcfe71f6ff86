"""Fingerprints against plain versions of their steps, on texts made up for the tests."""

import hashlib
import random
from collections import Counter
from math import log2

import numpy as np
import pytest

from bramble.llm import rare_features as rf

WORDS = [f"{a}{b}{c}" for a in ("bri", "sto", "mel", "kan") for b in ("da", "ro", "ti", "lu", "ne") for c in ("", "s", "rd", "ck", "n")]
SCHEMA = "doc_id long, text string"


def prose(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) for _ in range(words))


def plain_level(window: bytes) -> int:
    return sum(round(1000 * n * log2(n)) for n in Counter(window).values()) // rf.LEVEL_STEP


def test_entropy_levels_against_counting():
    data = (prose(1, 60) + "-" * 70 + "é" * 9).encode()
    got = rf.entropy_levels(np.frombuffer(data, np.uint8))
    assert got.tolist() == [plain_level(data[i:i + rf.WINDOW]) for i in range(len(data) - rf.WINDOW + 1)]


def test_features_do_not_depend_on_how_texts_are_cut_or_grouped(monkeypatch):
    texts = [prose(i, n).encode() for i, n in enumerate([1, 3, 2_000, 30, 9, 700])] + [b"", b"x" * 5_000]
    ranks = rf.rarity_ranks(rf.level_counts(texts))
    whole = rf.fingerprints(texts, ranks)
    counts = rf.level_counts(texts[:2])
    monkeypatch.setattr(rf, "PIECE", 300)
    assert rf.fingerprints(texts, ranks) == whole == [rf.fingerprints([t], ranks)[0] for t in texts]
    assert whole[6] == "" and all(whole[:6]) and rf.level_counts(texts[:2]).tolist() == counts.tolist()


def test_likeness_follows_shared_text():
    texts = [prose(1, 400), prose(1, 200) + " " + prose(2, 200), prose(3, 400), prose(1, 400) + " " + prose(4, 40), prose(5, 6_000)]
    encoded = [t.encode() for t in texts]
    prints = rf.fingerprints(encoded, rf.rarity_ranks(rf.level_counts(encoded)))
    half, none, most, long = [rf.likeness(prints[0], p) for p in prints[1:]]
    assert none < 0.1 and long < 0.1 and 0.35 < half < 0.65 and most > 0.8
    assert rf.likeness(prints[0], prints[0]) == rf.likeness("", "") == 1 and rf.likeness(prints[0], "") == 0
    assert rf.likeness(prints[4], prints[0], block=3) == pytest.approx(rf.likeness(prints[0], prints[4]))


ODD = [(i * 7 % 61, prose(i, i)) for i in range(61)] + [(None, "no id, but a text that is long enough for a window"), (70, None), (71, ""), (72, "é")]


@pytest.mark.parametrize("rows", [ODD + [(5, "same id"), (6, "again"), (6, "again")], [(1, "alone, with a few words in it")], []],
                         ids=["many", "lone", "none"])
def test_documents_are_paired_in_order(spark, tmp_path, monkeypatch, rows):
    monkeypatch.setattr(rf, "ROWS", 3)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = rf.document_fingerprints(spark, str(tmp_path)).collect()
    ordered = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    expected = []
    for n, (i, text) in enumerate(ordered):
        half = len(text) // 2
        edited = text[:len(text) - half] + ordered[(n + 1) % len(ordered)][1][:half]
        expected.append((i, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    assert sorted((tuple(r)[:3] for r in got), key=str) == sorted(expected, key=str)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)


def test_fingerprint_column(spark):
    texts = [prose(8, 90), None, ""]
    ranks = rf.rarity_ranks(rf.level_counts([prose(9, 500).encode()]))
    rows = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    got = [r[0] for r in rows.orderBy("doc_id").select(rf.fingerprint("text", ranks)).collect()]
    assert got == rf.fingerprints([(t or "").encode() for t in texts], ranks)
