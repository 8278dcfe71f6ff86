"""Word tables share one limit in bytes and never lose a word that is in use."""

import pytest

from bramble.llm import word_cache
from bramble.llm.word_cache import WordCache


@pytest.fixture
def small_worker(monkeypatch):
    word_cache._empty_all()
    monkeypatch.setattr(word_cache, "WORKER_BYTES", 20_000)


def test_tables_of_finished_stages_make_room(small_worker):
    first, second = WordCache(str.upper), WordCache(len)
    for i in range(80):
        assert first[f"w{i}"] == f"W{i}"
    assert len(first) == 80
    for i in range(2_000):
        assert second[f"word {i}"] == len(f"word {i}")
        assert word_cache._held_bytes() <= 20_000
    assert not first


def test_words_in_use_stay_when_computing_empties_the_table(small_worker):
    inner, outer = WordCache(str.upper), WordCache(lambda word: pytest.fail("computed alone"))
    for start in range(0, 400, 50):
        words = [f"w{i}" for i in range(start, start + 100)]
        outer.fill(words, lambda new: [inner[w] + inner[w * 9][:0] for w in new])
        assert [outer[w] for w in words] == [w.upper() for w in words]
