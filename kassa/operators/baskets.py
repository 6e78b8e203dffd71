"""Frequent item sets and association rules over customer baskets.

A basket is the set of items one customer bought.  Counting pairs by joining
each basket with itself would emit every pair of every basket (quadratic in a
large basket).  Instead, baskets are reduced to the frequent items only (items
that can be part of a frequent set), collected per customer into an array
bounded by the number of frequent items, and each task multiplies its
baskets' indicator matrix with itself (``X^T X``) in NumPy: per-task memory is
O(m^2) for m frequent items, and only non-zero pair counts are shuffled.
Of triples each basket forms only those whose three pairs are all frequent
(Apriori pruning).
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.operators.recommend import CELLS, portions, ranges

# Functions of this module run inside Spark tasks; ship them by value so that
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_CELLS = 20_000_000


def _indicator(index_lists: pd.Series, m: int) -> np.ndarray:
    lens = index_lists.map(len).to_numpy()
    rows = np.repeat(np.arange(len(index_lists)), lens)
    cols = np.concatenate([np.asarray(a, dtype=np.int64) for a in index_lists]) if len(index_lists) else np.array([], dtype=np.int64)
    x = np.zeros((len(index_lists), m), dtype=np.float32)
    x[rows, cols] = 1.0
    return x


def item_baskets(pairs: DataFrame, basket: str, item: str) -> tuple[DataFrame, int]:
    """Distinct (basket, item) pairs and the number of baskets."""
    distinct = pairs.select(basket, item).where(F.col(basket).isNotNull() & F.col(item).isNotNull()).distinct()
    c = distinct.select(basket).distinct().count()
    return distinct, c


def frequent_items(distinct: DataFrame, item: str, min_baskets: int) -> DataFrame:
    """Items in at least ``min_baskets`` baskets, with a dense index 0..m-1."""
    counts = distinct.groupBy(item).agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= min_baskets)
    from kassa.operators.ranking import with_position

    return with_position(counts, [F.col(item).asc()], name="idx")


def basket_vectors(distinct: DataFrame, basket: str, item: str, items: DataFrame) -> DataFrame:
    """Per basket, the array of frequent-item indices it holds (at most m entries)."""
    keep = distinct.join(F.broadcast(items.select(item, "idx")), item)
    return keep.groupBy(basket).agg(F.collect_list("idx").alias("idx"))


def pair_counts(vectors: DataFrame, m: int) -> DataFrame:
    """Baskets holding each pair ``i < j`` of frequent-item indices."""

    def count(batches):
        gram = np.zeros((m, m), dtype=np.float64)
        for pdf in batches:
            step = max(1, BATCH_CELLS // max(m, 1))
            for s in range(0, len(pdf), step):
                x = _indicator(pdf["idx"].iloc[s:s + step], m)
                gram += x.T.astype(np.float64) @ x
        i, j = np.nonzero(np.triu(gram, k=1))
        yield pd.DataFrame({"i": i.astype("int64"), "j": j.astype("int64"), "n": gram[i, j].astype("int64")})

    return vectors.select("idx").mapInPandas(count, "i long, j long, n long").groupBy("i", "j").agg(
        F.sum("n").alias("baskets")
    )


def triple_counts(vectors: DataFrame, m: int, pairs: DataFrame) -> DataFrame:
    """``x, y, z, baskets``: baskets holding each triple ``x < y < z`` all of whose three ``pairs`` (``i < j``) are given.

    Tasks know the pairs as a table of m * m bits for m frequent items, form the
    triples of some baskets at once and count them before the shuffle.
    """
    known = pairs.select("i", "j").toArrow()
    near = np.zeros((m, m), dtype=bool)
    near[known.column("i").to_numpy(), known.column("j").to_numpy()] = True
    shared = vectors.sparkSession.sparkContext.broadcast(np.packbits(near))

    def count(batches):
        near = np.unpackbits(shared.value, count=m * m).astype(bool).reshape(m, m)
        triples, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

        def out():
            pair, z = np.divmod(triples, m)
            return pa.record_batch({"x": pa.array(pair // m), "y": pa.array(pair % m), "z": pa.array(z), "n": pa.array(counts)})

        for batch in batches:
            lists = batch.column("idx")
            item, lengths = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), lists.value_lengths().to_numpy(zero_copy_only=False)
            after = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(item)) - 1  # larger items of the same basket
            for some in portions(after, CELLS):
                x, y = np.repeat(np.arange(len(item))[some], after[some]), ranges(np.arange(len(item))[some] + 1, after[some])
                frequent = near[item[x], item[y]]
                x, y = x[frequent], y[frequent]
                for few in portions(after[y], CELLS):
                    a, b, c = (item[i] for i in (np.repeat(x[few], after[y[few]]), np.repeat(y[few], after[y[few]]), ranges(y[few] + 1, after[y[few]])))
                    frequent = near[a, c] & near[b, c]
                    new, n = np.unique(((a * m + b) * m + c)[frequent], return_counts=True)
                    triples, where = np.unique(np.r_[triples, new], return_inverse=True)
                    counts = np.bincount(where, weights=np.r_[counts, n], minlength=len(triples)).astype(np.int64)
                    if len(triples) > CELLS:
                        yield out()
                        triples, counts = triples[:0], counts[:0]
        yield out()

    rows = vectors.select(F.sort_array("idx").alias("idx")).mapInArrow(count, "x long, y long, z long, n long")
    return rows.groupBy("x", "y", "z").agg(F.sum("n").alias("baskets"))
