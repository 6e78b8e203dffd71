"""Frequent items in one pass with bounded memory (Misra-Gries summaries).

Each Spark partition folds its Arrow batches into a summary of at most ``k``
counters: exact counts of the batch are added and, when more than ``k``
counters exist, the ``(k+1)``-th largest count is subtracted from all of them
and non-positive counters are dropped.  Summaries of all partitions are then
merged the same way.  Estimates never overcount and undercount by at most
``n / (k + 1)`` (Agarwal et al., "Mergeable Summaries", PODS 2012).  Memory
per task is O(k) whatever the data size; only ``k`` rows per partition are
shuffled.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.config import cut_lineage

# Functions of this module run inside Spark tasks; ship them by value so that
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reduce(summary: pd.Series, k: int) -> pd.Series:
    if len(summary) <= k:
        return summary
    cut = np.partition(summary.to_numpy(), len(summary) - (k + 1))[len(summary) - (k + 1)]
    out = summary - cut
    return out[out > 0]


def misra_gries(df: DataFrame, column: str, k: int = 2000) -> tuple[DataFrame, DataFrame]:
    """Heavy-hitter estimates of ``column`` (nulls ignored).

    Returns ``(estimates, totals)``: ``estimates(item string, estimate bigint)``
    and a one-row ``totals(n bigint)`` with the number of non-null values.
    """

    def summarize(batches):
        summary = pd.Series(dtype="int64")
        n = 0
        for pdf in batches:
            values = pdf[column].dropna()
            n += len(values)
            summary = _reduce(summary.add(values.value_counts(), fill_value=0).astype("int64"), k)
        rows = pd.DataFrame({"item": summary.index.astype(str), "count": summary.to_numpy(dtype="int64"), "n": 0})
        yield pd.concat([rows, pd.DataFrame({"item": [None], "count": [0], "n": [n]})], ignore_index=True)

    partial = df.select(F.col(column).cast("string").alias(column)).mapInPandas(
        summarize, "item string, count long, n long"
    )
    partial = cut_lineage(partial)  # read three times below, while the table is scanned once
    merged = partial.groupBy("item").agg(F.sum("count").alias("count"), F.sum("n").alias("n"))
    totals = merged.where(F.col("item").isNull()).select(F.col("n"))
    counts = merged.where(F.col("item").isNotNull()).select("item", "count")
    # The (k+1)-th largest merged count, from a distributed top-k: one number.
    top = counts.orderBy(F.col("count").desc()).limit(k + 1)
    cut = top.agg(F.when(F.count(F.lit(1)) > k, F.min("count")).otherwise(F.lit(0))).first()[0]
    estimates = counts.select("item", (F.col("count") - F.lit(cut)).alias("estimate")).where(F.col("estimate") > 0)
    return estimates, totals
