"""Finds benchmark passages in documents with Wu-Manber multi-pattern search.

Every run of `window` consecutive words of a benchmark item is a pattern.  The
search looks at the last two words of the window at its place in the text: a
shift table says how far the window may move because no pattern holds these two
words any later.  Where the shift is zero, the two words select a bucket of
patterns, and comparing the words decides.  Words are ASCII lower-cased runs of
letters, digits and characters beyond ASCII.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .words import WORD_BYTES, text_function

#: Benchmark text that one search table may be built from; more text is searched in several tables.
TABLE_BYTES = 64 << 20

HITS = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.int64()))])


class Patterns:
    """Shift table and buckets of patterns that all have `length` words."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.shift: dict = {}
        self.buckets: dict = defaultdict(dict)

    def add(self, words: tuple[bytes, ...], item: int | None) -> None:
        for end in range(self.block, self.length + 1):
            block = words[end - self.block:end]
            self.shift[block] = min(self.shift.get(block, self.length), self.length - end)
        self.buckets[words[-self.block:]].setdefault(words, set()).add(item)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """(first word, items) of every occurrence, in order."""
        length, block, shift = self.length, self.block, self.shift.get
        none = length - block + 1
        at, n = length, len(words)
        while at <= n:
            tail = (words[at - 2], words[at - 1]) if block == 2 else (words[at - 1],)
            skip = shift(tail, none)
            if skip:
                at += skip
                continue
            found = self.buckets[tail].get(tuple(words[at - length:at]))
            if found:
                yield at - length, found
            at += 1


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split() if text else []


def build_patterns(items: list[tuple[int | None, bytes | None]], window: int) -> list[Patterns]:
    """One set of patterns for the full window, and one for each shorter length that a short item has."""
    tables: dict[int, Patterns] = {}
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for at in range(len(words) - length + 1 if words else 0):
            tables.setdefault(length, Patterns(length)).add(tuple(words[at:at + length]), item)
    return list(tables.values())


def find_hits(text: bytes | None, tables: list[Patterns]) -> dict:
    words, spans, items = words_of(text), [], set()
    for table in tables:
        for start, found in table.search(words):
            spans.append((start, start + table.length))
            items |= found
    hit = upto = 0
    for start, end in sorted(spans):
        hit += max(0, end - max(start, upto))
        upto = max(upto, end)
    return {"n_words": len(words), "n_hit": hit, "items": sorted(i for i in items if i is not None)}


def benchmark_hits(text: Column, benchmark: DataFrame, window: int = 10) -> Column:
    """A struct for each text: its words, its words inside benchmark windows, and the items found.

    `benchmark` has item_id and text.  An item shorter than the window is one
    pattern; an item without words matches nothing; an item without an id marks
    words but isn't listed.  A null text has no words.  The patterns travel to the
    executors as a broadcast, for which `benchmark` must be at most TABLE_BYTES of
    text; larger sets raise an error, and the caller searches them part by part.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > TABLE_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; search at most {TABLE_BYTES} at a time")
    rows = [(r[0], bytes(r[1]) if r[1] is not None else None) for r in items.collect()]
    shared = benchmark.sparkSession.sparkContext.broadcast(rows)

    def search():
        tables = build_patterns(shared.value, window)
        return lambda texts: pa.array([find_hits(t, tables) for t in texts], HITS)

    return text_function(HITS, search)(text)


def mark_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """doc_id, n_words, n_hit and items of every document (see `benchmark_hits`); other columns are left out."""
    return docs.select("doc_id", benchmark_hits(docs["text"], benchmark, window).alias("hits")).select("doc_id", "hits.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark window."""
    return docs.where(benchmark_hits(docs["text"], benchmark, window)["n_hit"] == 0)
