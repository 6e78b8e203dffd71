"""Global positions and ranks without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task.  Here
rows are range-partitioned on the sort key, sorted inside each partition and
numbered there; a tiny table of per-partition counts (one row per partition,
so its size is bounded by the partition count) turns local numbers into global
ones.  Equal sort keys always land in the same range partition, so ties keep a
stable order only through the explicit tie-break columns the caller passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.config import cut_lineage


def _range_partition(df: DataFrame, order_by: list[Column], partitions: int | None) -> DataFrame:
    """Range-partition on ``order_by``.  Without an explicit count, AQE sizes the
    partitions from the data (it only merges adjacent ranges, so the order
    across partitions holds)."""
    if partitions:
        return df.repartitionByRange(partitions, *order_by)
    return df.repartitionByRange(*order_by)


def with_position(
    df: DataFrame, order_by: list[Column], name: str = "position", start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the row's place in ``order_by`` order, counted from ``start``.

    The order should be total (end it with a unique tie-break); rows that tie
    on every order column are numbered in an arbitrary but gap-free way.  The
    rows of the result are in that order, from partition to partition.
    """
    ordered = _range_partition(df, order_by, partitions).sortWithinPartitions(*order_by)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    # Freeze the numbering so that both uses below see the same partitions.
    tagged = cut_lineage(tagged)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over it is small by construction.
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(start))
        .drop("_pid", "_local", "_offset")
    )


def top_n_per_group(df: DataFrame, group_cols: list[str], order_by: list[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order_by`` order, numbered 1..n.

    Meant for groups of bounded size (for example categories within a mall
    after aggregation); each group is sorted within one task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def equal_height_scores(df: DataFrame, measure: Column, tie_break: Column, name: str, buckets: int = 5, rows: int | None = None) -> DataFrame:
    """Score 1..``buckets`` from the ascending rank of ``measure`` (nulls first),
    ties broken by ``tie_break``: ``1 + floor(buckets * (rank - 1) / n)``.
    ``rows`` is n where the caller has counted already."""
    ranked = with_position(df, [measure.asc_nulls_first(), tie_break.asc()], name="_rank", start=1)
    n = df.count() if rows is None else rows
    return ranked.withColumn(
        name, (F.lit(1) + F.floor(F.lit(buckets) * (F.col("_rank") - 1) / F.lit(max(n, 1)))).cast("int")
    ).drop("_rank")


def with_running_max(
    df: DataFrame, order_by: list[Column], value: str, name: str, partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the greatest ``value`` over all rows strictly before this one
    in ``order_by`` order (null for the first row).

    Range partitions are scanned with a window per partition (each holds about
    1/n of the rows), and the maxima of earlier partitions are carried in via
    a table with one row per partition.
    """
    ordered = _range_partition(df, order_by, partitions).withColumn("_pid", F.spark_partition_id())
    ordered = cut_lineage(ordered)
    local = Window.partitionBy("_pid").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    maxima = ordered.groupBy("_pid").agg(F.max(value).alias("_pmax"))
    carried = maxima.select(
        "_pid", F.max("_pmax").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry")
    )
    return (
        ordered.withColumn("_local", F.max(value).over(local))
        .join(F.broadcast(carried), "_pid")
        .withColumn(name, F.greatest("_carry", "_local"))
        .drop("_pid", "_local", "_carry")
    )


def sort_by_date(df: DataFrame, date_col: str, tie_break: list[str]) -> DataFrame:
    """Global ascending sort on ``date_col`` with missing dates last, then the
    tie-break columns (a range-partitioned, spilling sort)."""
    return df.orderBy(F.col(date_col).asc_nulls_last(), *[F.col(c).asc() for c in tie_break])


def first_n(df: DataFrame, n: int, order_by: list[Column] | tuple = ()) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a distributed top-k), or any
    ``n`` rows when no order is given."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def number_rows(df: DataFrame, date_col: str, tie_break: list[str], name: str = "position") -> DataFrame:
    """Number rows from 0 without gaps in (date, missing last; tie-break) order."""
    order = [F.col(date_col).asc_nulls_last(), *[F.col(c).asc() for c in tie_break]]
    return with_position(df, order, name=name)


def with_running_sum(
    df: DataFrame, group: list[str], order: str, value: str, name: str, partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group up to
    and including this one in ``order`` (null while only nulls were added).

    Rows are range-partitioned on (group, order), so one group may span many
    partitions; each partition sums its slice locally and the sums of a
    group's slices in earlier partitions are carried in from a table with one
    row per (partition, group) slice.  No task holds more than one range
    partition, however large a group is.  Group keys may be null.
    """
    keys = [F.col(g) for g in group]
    ordered = _range_partition(df, [*keys, F.col(order)], partitions).withColumn("_pid", F.spark_partition_id())
    ordered = cut_lineage(ordered)
    slices = ordered.groupBy("_pid", *group).agg(F.sum(value).alias("_slice"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = slices.select(
        F.col("_pid").alias("_cpid"), *[F.col(g).alias(f"_c_{g}") for g in group],
        F.sum("_slice").over(earlier).alias("_carry"),
    )
    local = Window.partitionBy("_pid", *group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ordered.withColumn("_local", F.sum(value).over(local))
    cond = F.col("_pid") == F.col("_cpid")
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_c_{g}"))
    joined = summed.join(carry, cond, "left")
    total = F.when(F.col("_carry").isNull(), F.col("_local")).when(F.col("_local").isNull(), F.col("_carry")).otherwise(
        F.col("_carry") + F.col("_local")
    )
    return joined.withColumn(name, total).drop("_pid", "_local", "_cpid", "_carry", *[f"_c_{g}" for g in group])
