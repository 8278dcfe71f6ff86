"""Bounded per-process tables of values computed from words.

Text repeats its words: in a corpus of any size most running words are among a few hundred
thousand. Jobs that derive something costly from a word (its token ids, its hash, its
toxicity) compute it once per worker process and look it up from then on.

Worker processes outlive the stage that started them, so a pipeline would pile up the tables of
all its stages. All tables of a process therefore share one limit in bytes. When it is reached,
all of them are emptied, those of finished stages for good.
"""

from __future__ import annotations

import sys
import weakref
from collections.abc import Callable, Iterable
from typing import Any

WORKER_BYTES = 128 << 20
#: What an entry takes besides its key and value: its place in the table.
ENTRY_BYTES = 100
_tables: weakref.WeakValueDictionary[int, WordCache] = weakref.WeakValueDictionary()


class WordCache(dict):
    """``cache[word]`` is ``compute(word)``, kept until ``limit`` words are stored or memory runs out.

    A full cache is emptied (``fill`` keeps the words that it was asked for) and fills again, so
    memory stays bounded however many distinct words there are; values never depend on what is
    stored.
    """

    def __init__(self, compute: Callable[[Any], Any], limit: int = 400_000):
        super().__init__()
        self.compute, self.limit, self.bytes = compute, limit, 0
        _tables[id(self)] = self

    def __missing__(self, word: Any) -> Any:
        value = self.compute(word)
        if len(self) >= self.limit:
            self.clear()
        self[word] = value
        self._count(word, value)
        return value

    def clear(self) -> None:
        super().clear()
        self.bytes = 0

    def _count(self, word: Any, value: Any) -> None:
        self.bytes += _size(word, value)
        if _held_bytes() > WORKER_BYTES:
            _empty_all()

    def fill(self, words: Iterable[Any], compute_all: Callable[[list], Iterable[Any]]) -> None:
        """Store the values of all ``words`` at once, for functions that are cheaper on a list."""
        wanted = set(words)
        known = {w: self[w] for w in wanted if w in self}
        new = list(wanted.difference(known))
        if new:
            # Computing may use other tables and so empty this one: put back what is wanted of it.
            values = known | dict(zip(new, compute_all(new)))
            size = sum(_size(w, v) for w, v in values.items())
            if len(self) + len(values) > self.limit or _held_bytes() + size > WORKER_BYTES:
                _empty_all()
            self.bytes += sum(_size(w, v) for w, v in values.items() if w not in self)
            self.update(values)


def _size(word: Any, value: Any) -> int:
    parts = sum(map(sys.getsizeof, word)) if isinstance(word, tuple) else 0
    return sys.getsizeof(word) + parts + sys.getsizeof(value) + ENTRY_BYTES


def _held_bytes() -> int:
    return sum(table.bytes for table in _tables.values())


def _empty_all() -> None:
    for table in list(_tables.values()):
        table.clear()
