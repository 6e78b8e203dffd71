"""Recommending items to baskets from the baskets that share items with them.

Baskets are arrays of item numbers.  How many baskets hold two items is counted
as a sparse matrix product inside tasks, so a basket's pairs are never rows of a
table.  Scores are a second product, of each basket with the similarities of its
items, and only the best few of a basket leave the task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Functions of this module run inside Spark tasks; ship them by value so that
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELLS = 4_000_000  # products that a task holds at once
SHARED_PAIRS = 10_000_000  # similarities sent to every task at once, 16 bytes each


def portions(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Slices of the rows whose sizes add up to about ``limit``, one row at least."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + limit, side="right")))
        yield slice(start, stop)
        start = stop


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices ``starts[i] .. starts[i] + lengths[i]``, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def common_baskets(baskets: DataFrame, items: int) -> DataFrame:
    """``i, j, baskets``: how many ``baskets`` (column ``idx``, distinct numbers below ``items``) hold both items, for each ``i <> j`` that share one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

        def out() -> pa.RecordBatch:
            i, j = np.divmod(pairs, items)
            other = i != j
            return pa.record_batch({"i": pa.array(i[other]), "j": pa.array(j[other]), "n": pa.array(counts[other])})

        for batch in batches:
            lists = batch.column("idx")
            held, lengths = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), lists.value_lengths().to_numpy(zero_copy_only=False)
            size = np.repeat(lengths, lengths)  # of the basket around each item
            first = np.repeat(np.cumsum(lengths) - lengths, lengths)
            for some in portions(size, CELLS):  # a very large basket is taken in parts
                new = np.repeat(held[some], size[some]) * items + held[ranges(first[some], size[some])]
                new, n = np.unique(new, return_counts=True)
                pairs, where = np.unique(np.r_[pairs, new], return_inverse=True)
                counts = np.bincount(where, weights=np.r_[counts, n]).astype(np.int64)
                if len(pairs) > CELLS:
                    yield out()
                    pairs, counts = pairs[:0], counts[:0]
        yield out()

    return baskets.select("idx").mapInArrow(count, "i long, j long, n long").groupBy("i", "j").agg(F.sum("n").alias("baskets"))


def best_items(baskets: DataFrame, key: str, similarities: DataFrame, items: int, k: int) -> DataFrame:
    """``key, rank, idx, score``: the ``k`` items outside each basket whose similarities to its items add up highest.

    ``similarities`` has ``i, j, similarity`` in both directions, above 0.
    Scores are rounded to six decimals; equal ones go by ascending number.
    Candidates are dealt into ranges whose similarities fit every task, and the
    best of all ranges are merged.
    """
    similarities = similarities.select(F.col("i").cast("int"), F.col("j").cast("int"), "similarity")
    width = -(-items // (similarities.count() // SHARED_PAIRS + 1))
    best = None
    for low in range(0, items, width):
        some = similarities.where((F.col("j") >= low) & (F.col("j") < low + width)).toArrow().sort_by("i")
        i, j, values = (some.column(c).to_numpy() for c in ("i", "j", "similarity"))
        shared = baskets.sparkSession.sparkContext.broadcast((np.searchsorted(i, np.arange(items + 1)), j - low, values))

        def score(batches: Iterator[pa.RecordBatch], shared=shared, low=low) -> Iterator[pa.RecordBatch]:
            bounds, others, values = shared.value
            for batch in batches:
                for part in portions(np.full(batch.num_rows, width), CELLS):
                    lists = batch.column("idx").slice(part.start, part.stop - part.start)
                    held, n = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), len(lists)
                    row = np.repeat(np.arange(n), lists.value_lengths().to_numpy(zero_copy_only=False))
                    total = np.zeros(n * width)
                    lengths = bounds[held + 1] - bounds[held]
                    for few in portions(lengths, CELLS):
                        at = ranges(bounds[held[few]], lengths[few])
                        total += np.bincount(np.repeat(row[few], lengths[few]) * width + others[at], weights=values[at], minlength=n * width)
                    here = (held >= low) & (held < low + width)
                    total[row[here] * width + held[here] - low] = 0
                    total = total.reshape(n, width)
                    known, total = total > 0, np.round(total, 6)
                    least = np.partition(total, -min(k, width), axis=1)[:, -min(k, width)]
                    row, item = np.nonzero(known & (total >= least[:, None]))
                    order = np.lexsort((item, -total[row, item], row))
                    row, item = row[order], item[order]
                    top = np.arange(len(row)) - np.searchsorted(row, row) < k
                    row, item = row[top], item[top]
                    yield pa.record_batch({
                        key: batch.column(key).slice(part.start, n).take(pa.array(row)), "idx": pa.array(item + low), "score": pa.array(total[row, item]),
                    })

        found = baskets.select(key, "idx").mapInArrow(score, f"{key} {baskets.schema[key].dataType.simpleString()}, idx long, score double")
        best = found if best is None else best.unionByName(found)
    if best is None:
        raise ValueError("there are no items")
    order = Window.partitionBy(key).orderBy(F.desc("score"), "idx")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(key, "rank", "idx", "score")
