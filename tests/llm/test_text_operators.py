"""Text operators against brute-force versions and the tokenizer libraries, on small rows made up for the tests."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bramble.llm import (language_id, page_text, piece_tokenizer, repeated_text, source_mixing,
                         token_shards, toxicity)
from bramble.llm.corpus import model_file
from bramble.llm.word_cache import WordCache

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, hash string"


def words(seed: int, n: int, letters: str = "abcdefg") -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list(letters), rng.integers(2, 7))) for _ in range(n))


def corpus(spark, texts):
    """Rows with null and repeated marginals and with column names that operators use themselves."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", len(t or ""), 0.5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    passage = words(1, 90)
    near = words(2, 300).split()
    odd = [None, "", " ", "\n\t", "one", "one two three", "one two three", "ab" * 400, "é ü ñ " * 120, "a" * 3000]
    quoting = [words(s, 40) + " " + passage + " " + words(s + 50, 30) for s in range(10, 14)]
    edited = [" ".join(near[:k] + ["zz"] + near[k + 1:]) for k in (20, 100, 250)]
    return odd + quoting + edited + [" ".join(near), " ".join(near), words(7, 4000), "  two  spaces \n here  now "]


def test_repeated_text_against_brute_force(spark, texts):
    length = repeated_text.LENGTH
    data = [(t or "").encode() for t in texts]
    uses: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - length + 1):
            uses[d[i:i + length]] = uses.get(d[i:i + length], 0) + 1
    found = repeated_text.with_left_over(corpus(spark, texts), "doc_id", "text", "rest")
    got = {r.doc_id: r.rest for r in found.collect()}
    assert len(got) == len(texts)
    for i, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for at in range(len(d) - length + 1):
            if uses[d[at:at + length]] > 1:
                gone[at:at + length] = True
        assert (got[i].n_bytes, got[i].n_removed) == (len(d), gone.sum())
        assert bytes(got[i].kept) == bytes(np.frombuffer(d, np.uint8)[~gone])


def test_long_batches_of_text_are_worked_on_in_slices(monkeypatch):
    monkeypatch.setattr(repeated_text, "BYTES_AT_ONCE", 10)
    texts = ["", None, "abcd", "efgh", "ijkl", "m" * 25, None, "n", ""]
    batch = pa.RecordBatch.from_pydict({"key": list(range(len(texts))), "text": texts})
    found = list(repeated_text.slices([batch.slice(1), batch.slice(0, 0)], "text"))
    assert [row for part in found for row in part.to_pylist()] == batch.slice(1).to_pylist()
    assert [sum(len(t or "") for t in part["text"].to_pylist()) for part in found] == [8, 4, 25, 1]


def test_spans_cover_the_bytes_of_their_own_text():
    kind = pa.list_(pa.struct([("start", pa.int32()), ("starts", pa.int32())]))
    spans = pa.array([[{"start": 0, "starts": 9}], [{"start": 1, "starts": 1}, {"start": 2, "starts": 1}], None,
                      [{"start": 0, "starts": 2}]], kind).slice(1)
    covered = repeated_text._repeated_bytes(np.array([0, 5, 7, 10]), spans, 2)
    assert covered.astype(int).tolist() == [0, 1, 1, 1, 0, 0, 0, 1, 1, 1]


def test_pieces_equal_the_library(spark, texts):
    import sentencepiece

    model = model_file(piece_tokenizer.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    odd = texts + ["▁ <s> </s> \x00", "日本語 🎉🎉", " a", "b ", "ﷺ ½"]
    found = piece_tokenizer.with_pieces(corpus(spark, odd), "text", model).collect()
    for row in found:
        ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids)


def test_token_shards_equal_the_library(spark, texts, monkeypatch):
    import tokenizers

    model = model_file(token_shards.MODEL_FILE)
    library = tokenizers.Tokenizer.from_buffer(model)
    shards = token_shards.write_token_shards(corpus(spark, texts), "doc_id", "text", model)
    got = {r.key: r for r in token_shards.read_token_shards(shards).collect()}
    start = 0
    for i, t in enumerate(texts):
        ids = np.array(library.encode(t or "", add_special_tokens=False).ids + [0], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_full_word_cache_keeps_the_words_in_use():
    cache = WordCache(len, limit=4)
    cache.fill(["a", "bb", "ccc"], lambda words: map(len, words))
    cache.fill(iter(["a", "dddd", "eeeee"]), lambda words: map(len, words))
    assert cache == {"a": 1, "dddd": 4, "eeeee": 5}
    assert cache["bb"] == 2


def test_perfect_hash_is_minimal_and_knows_strangers():
    keys = np.random.default_rng(0).integers(-2**62, 2**62, 5000)
    displacements, slots = token_shards.perfect_hash(keys)
    assert sorted(slots) == list(range(len(keys)))
    prints = np.empty(len(keys), np.uint32)
    prints[slots] = token_shards.fingerprint(keys)
    assert (token_shards.find_slots(keys, displacements, prints) == slots).all()
    assert (token_shards.find_slots(keys + 1, displacements, prints) == -1).all()


def test_language_model_on_held_out_texts(spark):
    # Two made-up languages with different letters.
    texts = [words(i, 30, "aeioulmn" if i % 2 else "krtzgxwu") for i in range(200)]
    learning = spark.createDataFrame([(i, t, "soft" if i % 2 else "hard") for i, t in enumerate(texts)],
                                     "doc_id long, text string, lang string")
    model = language_id.fit_languages(learning.where("doc_id < 120"), "doc_id", "text", "lang")
    assert all(model.predict(t)[0] == ("soft" if i % 2 else "hard") for i, t in enumerate(texts) if i >= 120)
    assert model.predict(None) == model.predict("12 34 !") == model.predict("\u0301 \u0302\u0303") == ("und", 0.0)


def test_language_model_without_rows(spark):
    model = language_id.fit_languages(corpus(spark, ["a"]).where("false"), "doc_id", "text", "lang")
    assert model.predict("some text") == ("und", 0.0)


def test_toxicity_tolerates_inserted_characters(spark):
    # Mild made-up insults stand for the toxic vocabulary.
    insults = ["blockhead", "nincompoop", "numbskull"]
    texts = [words(i, 40) + (f" {insults[i % 3]} {insults[(i + 1) % 3]}" if i % 4 == 0 else "") for i in range(400)]
    docs = corpus(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels, "doc_id", "text", "toxic")
    odd = [words(900, 20) + " block-head numb.skull", words(901, 20) + " n i n c o m p o o p blockxhead", None, ""]
    scored = corpus(spark, texts[300:] + odd)
    got = [r.s for r in scored.select("doc_id", toxicity.toxicity(model, scored, "text").alias("s")).orderBy("doc_id").collect()]
    assert min(got[:100:4]) > 0.7 and min(got[100:102]) > 0.7
    assert max(s for i, s in enumerate(got[:100]) if i % 4) < 0.5 and max(got[102:]) < 0.5


def test_toxicity_by_how_often_a_stem_occurs(spark):
    # A made-up stem stands for toxic words: most clean texts use it once, toxic ones 16 times.
    texts = []
    for i in range(400):
        ends = words(2000 + i, 16, "ab").split()
        texts.append(" ".join([words(i, 60)] + ["qumox" + e for e in (ends if i % 4 == 0 else ends[:i % 2])]))
    sets = spark.createDataFrame([(int(i % 4 == 0), sorted(set(t.split()))) for i, t in enumerate(texts)], "toxic int, words array<string>")
    assert toxicity.letter_evidence(["qumox"], toxicity._letter_group_odds(sets))[0] > 0
    docs = corpus(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels, "doc_id", "text", "toxic")
    scored = docs.where("doc_id >= 300").select("doc_id", toxicity.toxicity(model, docs, "text").alias("s"))
    got = [r.s for r in scored.orderBy("doc_id").collect()]
    assert min(got[::4]) > 0.7 and max(s for i, s in enumerate(got) if i % 4) < 0.5


def test_mix_reaches_its_targets(spark):
    rows = [(i, f"s{i % 5 % 2}", None if i % 7 == 0 else "en", 1 + i % 9) for i in range(4000)]
    docs = spark.createDataFrame(rows, "id long, source string, lang string, n int")
    targets = {"source": {"s0": 0.3, "s1": 0.7}, "lang": 0.5}
    marginals = {"source": F.col("source"), "lang": F.col("lang")}
    mixed = source_mixing.sample_to_targets(docs, "id", F.col("n").cast("long"), marginals, targets, 0.2).cache()
    assert mixed.count() == 4000
    expected = mixed.groupBy("source").agg(F.sum(F.col("n") * F.col("mix.probability")).alias("t")).collect()
    total = sum(r.t for r in expected)
    assert total == pytest.approx(0.2 * sum(r[3] for r in rows), rel=1e-6)
    assert {r.source: r.t / total for r in expected} == pytest.approx({"s0": 0.3, "s1": 0.7}, abs=0.005)


def test_shared_lines_are_a_longest_common_subsequence():
    rng = np.random.default_rng(3)
    for _ in range(300):
        a, b = (list(rng.choice(list("abcd"), rng.integers(0, 9))) for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        shared = page_text.shared_lines(a, b)
        rest = iter(b)
        assert len(shared) == table[-1, -1] and all(a[i] in rest for i in sorted(shared))


def test_page_text(spark):
    menu = "<div>Home</div><div>About us</div>"
    pages = [(1, "http://h.org/a/1", f"<body>{menu}<p>First &amp; only\n story</p></body>"),
             (2, "http://h.org/a/2", f"<body>{menu}<p>Second story</p></body>"),
             (3, "http://other.org/x", "<nav>Menu</nav><article><h1>Title</h1><p>Text<aside>Ad</aside></article><p>Out"),
             (4, None, None), (5, "http://h.org/b", "<script>var a='</p>'</script>")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.main_text(df, "page_id", "url", "html").collect()}
    assert got == {1: "First & only story", 2: "Second story", 3: "Title\nText", 4: "", 5: ""}
