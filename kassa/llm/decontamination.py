"""Benchmark decontamination with a generalised suffix automaton.

The automaton of the benchmark items accepts every run of words that stands in
an item.  Documents stream through it word by word; at each word it knows the
longest run ending there that also stands in an item.  Where that run is a
whole window of an item, its words are hit.  Items are taken in blocks of
bounded size, each an automaton of its own, so any number of items can be
checked in bounded memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.config import table_path
from kassa.llm.frames import saved, sent_to_tasks, text_slices

WINDOW = 10
BLOCK_WORDS = 300_000  # item words of one automaton
COVERAGE = 0.5
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")  # in lower-cased UTF-8


def item_words(text: str | None) -> list[bytes]:
    """The words of a text: runs of ASCII letters and digits and of all other characters from U+0080, A-Z lower-cased."""
    return WORD.findall((text or "").encode().lower())


class Automaton:
    """Suffix automaton of several items; ``found[state]`` lists the windows that a state recognises."""

    def __init__(self, items: list[tuple[int, list[bytes]]], window: int = WINDOW) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.window = window
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.found: dict[int, dict[int, set[int]]] = {}  # state: length of a window: items
        for item, words in items:
            size = min(window, len(words))
            state = length = 0
            for word in words:
                state, length = self.step(state, length, word)
                if length >= size > 0:
                    at = state
                    while self.length[self.link[at]] >= size:
                        at = self.link[at]
                    self.found.setdefault(at, {}).setdefault(size, set()).add(item)
        # A run ends with every window of the states that its own state links to.
        self.ends: list[list[tuple[int, frozenset[int]]] | None] = [None] * len(self.next)
        for state in sorted(range(len(self.next)), key=self.length.__getitem__):
            own = [(size, frozenset(items)) for size, items in self.found.get(state, {}).items()]
            if state and (above := self.ends[self.link[state]]):
                own = own + above
            self.ends[state] = own or None
        del self.found

    def _extend(self, last: int, word: bytes) -> int:
        """Add ``word`` after the run that ``last`` stands for."""
        if (known := self.next[last].get(word)) is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state = self._new({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[state] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return state

    def _split(self, last: int, word: bytes, known: int) -> int:
        """Give the shorter runs of ``known`` a state of their own."""
        state = self._new(dict(self.next[known]), self.link[known], self.length[last] + 1)
        self.link[known] = state
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = state
            last = self.link[last]
        return state

    def _new(self, following: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def step(self, state: int, length: int, word: bytes) -> tuple[int, int]:
        """The state and the length of the longest known run after one more word."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        if (following := self.next[state].get(word)) is None:
            return 0, 0
        return following, length + 1

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, frozenset[int]]]:
        """``start, stop, items`` of every window that occurs in ``words``."""
        state = length = 0
        root, following, ends = self.next[0], self.next, self.ends
        for at, word in enumerate(words, 1):
            after = following[state].get(word)
            if after is None:
                if not state:
                    continue
                if word not in root:
                    state = length = 0
                    continue
                state, length = self.step(state, length, word)
            else:
                state = after
                length += 1
            if ends[state]:
                for size, items in ends[state]:
                    if size <= length:
                        yield at - size, at, items


def _blocks(items: DataFrame, limit: int) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The items in blocks of about ``limit`` words."""
    block, size = [], 0
    for item, text in items.select(F.col("item_id").cast("long"), "text").where("item_id is not null").toLocalIterator():
        block.append((item, item_words(text)))
        size += len(block[-1][1])
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_spans(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with ``hit_spans`` (start and stop of each hit run of words, disjoint per block) and ``hit_items`` (ids).

    A window is ``window`` consecutive words of an item; an item of fewer words
    is one window, and one without words has none.  A document word inside any
    occurrence of a window is hit.  Null texts and items without an id match
    nothing.  With several blocks of items each pass is saved before the next.
    Columns of these two names are replaced.
    """
    kind = "array<struct<start:int,stop:int>>"
    docs = docs.drop("hit_spans", "hit_items")
    out = docs.withColumns({"hit_spans": F.array().cast(kind), "hit_items": F.array().cast("array<long>")})
    for turn, block in enumerate(_blocks(items, block_words)):
        out = _one_pass(saved(out, "spans") if turn else out, Automaton(block, window))
    return out


def _one_pass(docs: DataFrame, automaton: Automaton) -> DataFrame:
    shared = sent_to_tasks(docs.sparkSession, automaton)
    spans_at, items_at = docs.columns.index("hit_spans"), docs.columns.index("hit_items")

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared()
        for batch in text_slices(batches, "text"):
            spans, items = batch.column("hit_spans").to_pylist(), batch.column("hit_items").to_pylist()
            for row, text in enumerate(batch.column("text")):
                found, runs = set(), []
                for start, stop, which in automaton.matches(item_words(text.as_py())):
                    found |= which
                    while runs and runs[-1]["stop"] >= start:  # a longer window may reach back over earlier runs
                        start = min(start, runs.pop()["start"])
                    runs.append({"start": start, "stop": stop})
                spans[row], items[row] = spans[row] + runs, items[row] + sorted(found)
            columns = batch.columns
            columns[spans_at] = pa.array(spans, batch.schema.field(spans_at).type)
            columns[items_at] = pa.array(items, batch.schema.field(items_at).type)
            yield pa.record_batch(columns, names=batch.schema.names)

    return docs.mapInArrow(match, docs.schema)


def _hit(spans: list[dict], n_words: int) -> np.ndarray:
    hit = np.zeros(n_words + 1, dtype=np.int32)
    for span in spans:
        hit[span["start"]] += 1
        hit[span["stop"]] -= 1
    return np.cumsum(hit[:-1]) > 0


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` for every row of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            n_words = [len(item_words(text.as_py())) for text in batch.column("text")]
            n_hit = [int(_hit(s, n).sum()) if s else 0 for s, n in zip(batch.column("hit_spans").to_pylist(), n_words)]
            counts = {"doc_id": batch.column("doc_id"), "n_words": pa.array(n_words, pa.int64()), "n_hit": pa.array(n_hit, pa.int64())}
            yield pa.record_batch(counts | {"items": batch.column("hit_items")})

    found = find_spans(docs.select(F.col("doc_id").cast("long"), "text"), items, window)
    ids = F.array_sort(F.array_distinct(F.col("items").cast("array<string>")))
    return found.mapInArrow(count, "doc_id long, n_words long, n_hit long, items array<long>").select(
        "doc_id", "n_words", "n_hit", F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def remove_benchmark_text(docs: DataFrame, items: DataFrame, window: int = WINDOW, coverage: float = COVERAGE) -> DataFrame:
    """``docs`` without benchmark passages.

    Hit runs of words are cut out of the text, with the characters between their
    words; a document of which more than the share ``coverage`` is hit is
    removed.  All other rows and columns stay as they are, ``n_chars`` apart,
    which is counted anew where a text was cut.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts, keep = batch.column("text").to_pylist(), np.ones(batch.num_rows, dtype=bool)
            for row, spans in enumerate(batch.column("hit_spans").to_pylist()):
                if not spans:
                    continue
                text = texts[row].encode()
                words = [m.span() for m in WORD.finditer(text.lower())]
                hit = _hit(spans, len(words))
                keep[row] = hit.mean() <= coverage
                edges = np.flatnonzero(np.diff(np.r_[False, hit, False].astype(np.int8)))
                parts, at = [], 0
                for start, stop in edges.reshape(-1, 2):
                    parts.append(text[at : words[start][0]])
                    at = words[stop - 1][1]
                texts[row] = b"".join([*parts, text[at:]]).decode()
            columns = batch.columns
            columns[batch.schema.get_field_index("text")] = pa.array(texts, pa.string())
            yield pa.record_batch(columns, names=batch.schema.names).filter(pa.array(keep))

    found = find_spans(docs, items, window)
    out = found.mapInArrow(cut, found.schema)
    if "n_chars" in docs.columns:
        length = F.when(F.size("hit_spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
        out = out.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in the ``documents`` table."""
    return contamination(spark.read.parquet(table_path(tables, "documents")), spark.read.parquet(table_path(tables, "benchmark")))
