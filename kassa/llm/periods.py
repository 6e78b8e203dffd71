"""Runs of words that repeat at once, such as a menu or a sentence copied over and over.

A run is a stretch of a text whose words equal those ``period`` words further
on.  Texts are searched many at a time, by internal pattern matching (Kociumaka,
Radoszewski, Rytter and Walen, "Internal pattern matching queries in a text and
applications", 2015):

* Prefix doubling sorts the suffixes of all texts and keeps the rank of every
  block of 1, 2, 4, 8 ... words, so that equal blocks have equal ranks.
* A run of period p holds a block of about half to a quarter of p words and, p
  words on, that block again.  For each dyadic block a wavelet tree over the
  suffix array gives the next places of the same block in the neighbouring
  windows where such a p can lie.
* A window is less than two blocks long, so the places in it form an arithmetic
  progression; its distances from the block are the candidate periods.
* Each candidate is extended to both sides by comparing ranks, long blocks first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.llm.frames import split_words, text_slices

MIN_LENGTH = 12
SHORTEST = 2  # level of the shortest blocks searched for, of 4 words
RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def suffix_ranks(symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array, and for each level k the rank of the ``2**k`` symbols from each position.

    ``ends`` gives for each position the end of its text.  Blocks that pass the
    end of their text equal no other.  At the last level no two blocks are equal.
    A rank is the place of the block's first suffix in the suffix array; one more
    entry stands behind the last position and equals no rank.
    """
    n, size = len(symbols), 1
    order = np.argsort(symbols, kind="stable")
    slots, keys, rank = np.arange(n), symbols[order], np.full(n + 1, -1, dtype=np.int32)
    ranks = []
    while True:
        new = np.r_[True, keys[1:] != keys[:-1]][:n]
        rank = rank.copy()
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        ranks.append(rank)
        slots = slots[~(new & np.r_[new[1:], True][: len(new)])]
        if not len(slots):
            return order, ranks
        rows = order[slots]
        after = np.where(rows + size < ends[rows], rank[np.minimum(rows + size, n)], -1)
        keys = rank[rows].astype(np.int64) * (n + 1) + after + 1
        turn = np.argsort(keys, kind="stable")
        order[slots], keys, size = rows[turn], keys[turn], 2 * size


class WaveletTree:
    """Counts and picks by size among any stretch of an array of numbers below ``limit``."""

    def __init__(self, values: np.ndarray, limit: int) -> None:
        self.limit, self.levels = limit, []
        for bit in range(limit.bit_length() - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            zeros = np.r_[0, np.cumsum(~ones)]
            self.levels.append((bit, zeros, zeros[-1]))
            values = np.concatenate([values[~ones], values[ones]])

    def count_below(self, start: np.ndarray, stop: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many numbers of each stretch are smaller than ``value``."""
        value, below = np.minimum(value, self.limit), np.zeros(len(start), dtype=np.int64)
        for bit, zeros, ones_from in self.levels:
            left, right, one = zeros[start], zeros[stop], (value >> bit & 1).astype(bool)
            below += np.where(one, right - left, 0)
            start, stop = np.where(one, ones_from + start - left, left), np.where(one, ones_from + stop - right, right)
        return below

    def pick(self, start: np.ndarray, stop: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The number of each stretch that ``k`` others come before by size."""
        value = np.zeros(len(start), dtype=np.int64)
        for bit, zeros, ones_from in self.levels:
            left, right = zeros[start], zeros[stop]
            one = k >= right - left
            k = np.where(one, k - (right - left), k)
            value |= one.astype(np.int64) << bit
            start, stop = np.where(one, ones_from + start - left, left), np.where(one, ones_from + stop - right, right)
        return value


def _common(ranks: list[np.ndarray], i: np.ndarray, j: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words are equal from positions ``i`` and ``j`` on, or before them; ``i`` is the smaller."""
    far = np.zeros(len(i), dtype=np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        size = 1 << level
        if back:
            a, b = i - far - size, j - far - size
            far += size * ((a >= 0) & (ranks[level][np.maximum(a, 0)] == ranks[level][np.maximum(b, 0)]))
        else:
            far += size * (ranks[level][i + far] == ranks[level][np.minimum(j + far, len(ranks[level]) - 1)])
    return far


def _candidates(order: np.ndarray, ranks: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods that may hold there, with every run among them by its smallest period."""
    n = len(order)
    if len(ranks) <= SHORTEST + 1:  # no two blocks are equal
        return
    sizes = np.bincount(ranks[SHORTEST][:n], minlength=n)
    shared = sizes[ranks[SHORTEST][order]] > 1
    place = np.cumsum(shared) - shared
    tree = WaveletTree(order[shared], n)
    for level in range(SHORTEST, len(ranks) - 1):
        block = 1 << level
        # The shortest blocks also start halfway, which finds all periods below twice their length too.
        step, least = (block // 2, 1) if level == SHORTEST else (block, 2 * block - 1)
        sizes = np.bincount(ranks[level][:n], minlength=n)
        x = np.arange(0, n, step)
        x = x[sizes[ranks[level][x]] > 1]
        start = place[ranks[level][x]]
        stop = start + sizes[ranks[level][x]]
        for nearest in range(least, 4 * block - 1, block):
            before = tree.count_below(start, stop, x + nearest)
            count = tree.count_below(start, stop, x + min(nearest + block, 4 * block - 1)) - before
            some = np.flatnonzero(count)
            at, left, right, before, count = x[some], start[some], stop[some], before[some], count[some]
            first, gap, known = tree.pick(left, right, before) - at, np.zeros(len(at), dtype=np.int64), np.zeros(len(at), dtype=np.int64)
            many = np.flatnonzero(count > 1)
            gap[many] = tree.pick(left[many], right[many], before[many] + 1) - at[many] - first[many]
            known[many] = gap[many] + _common(ranks, at[many], np.minimum(at[many] + gap[many], n))
            which = np.repeat(np.arange(len(at)), count)
            period = first[which] + gap[which] * (np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count))
            # Where the words up to the second block repeat by the progression's own gap, the period is not the smallest.
            smallest = (period <= gap[which]) | (known[which] < period + block)
            yield at[which][smallest], period[smallest]


def find_periods(symbols: np.ndarray, ends: np.ndarray, min_length: int = MIN_LENGTH) -> np.ndarray:
    """Rows ``start, length, period`` of all runs, by start, then period.

    A run has its smallest period, is at least ``min_length`` (10 or more) and
    two periods long, and can't be extended.
    """
    if min_length < 10:
        raise ValueError("runs of fewer than 10 words aren't looked for")
    if not len(symbols):
        return np.zeros((0, 3), dtype=np.int64)
    order, ranks = suffix_ranks(symbols, ends)
    found = [np.zeros((0, 3), dtype=np.int64)]
    for at, period in _candidates(order, ranks):
        start = at - _common(ranks, at, at + period, back=True)
        stop = at + period + _common(ranks, at, at + period)
        long = stop - start >= np.maximum(min_length, 2 * period)
        found.append(np.unique(np.stack([start, stop - start, period], axis=1)[long], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``docs`` with ``runs`` (``start``, ``length`` and ``period`` in words, by start, then period) and ``collapsed``.

    Words are split at ASCII white space.  ``collapsed`` holds the words of the
    text joined by one space, without those that a run repeats: of each run its
    first period stays, unless another run repeats that.  A null or empty text
    has no runs and collapses to an empty one.  Columns of these two names are
    replaced; all others, and every row, stay as they are.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = split_words(batch.column("text"))
            runs = find_periods(words.text * len(words.distinct) + words.codes, words.bounds[1:][words.text], min_length)
            change = np.zeros(len(words.codes) + 1, dtype=np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            keep = np.cumsum(change)[:-1] == 0
            bounds = np.r_[0, np.cumsum(keep)][words.bounds]
            kept = pa.array(words.distinct, pa.string()).take(pa.array(words.codes[keep]))
            text = words.text[runs[:, 0]]
            fields = [pa.array(column) for column in (runs[:, 0] - words.bounds[text], runs[:, 1], runs[:, 2])]
            rows = pa.StructArray.from_arrays(fields, names=["start", "length", "period"])
            places = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)), pa.int32())
            yield batch.append_column("runs", pa.ListArray.from_arrays(places, rows)).append_column(
                "collapsed", pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), kept), " ")
            )

    docs = docs.drop("runs", "collapsed")
    return docs.mapInArrow(search, T.StructType([*docs.schema]).add("runs", RUNS).add("collapsed", "string"))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` its number of runs, the longest one (the first of equals), and digests of all runs and of the collapsed text."""
    # Structs compare field by field: the greatest length, then the smallest start, then the smallest period.
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = find_runs(docs.select("doc_id", "text")).withColumn("longest", F.array_max(ranked))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
