"""Grouped totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_by(df: DataFrame, keys: list[str], measure: str, alias: str, result_type: str | None = None) -> DataFrame:
    """Sum ``measure`` per group of ``keys`` as ``alias``.

    Null keys form a group; nulls add nothing and a group with only nulls sums
    to null.  Planned as a partial (map-side) and a final hash aggregate, so a
    hot group is reduced on every task before the shuffle.  Works on streams
    too, where the running sum is the aggregation state.
    """
    total = F.sum(measure)
    if result_type:
        total = total.cast(result_type)
    return df.groupBy(*keys).agg(total.alias(alias))
