"""Joining rows to the version that was valid at their time, without a task for each key.

All rows are range-partitioned by key and time, so a key with a large share of
them spans many tasks.  Each partition carries its latest version forward, and a
table with one row for each partition hands it on to those that follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.config import cut_lineage


def with_latest(df: DataFrame, key: str, order: list[Column], value: Column, name: str, before: bool = False) -> DataFrame:
    """Add ``name``: the last ``value`` that isn't null among the rows of the same ``key`` up to this one.

    Rows follow each other by ascending ``order``, nulls first, which should be
    total within a key.  With ``before`` the row itself doesn't count.  Rows
    without a key get null.
    """
    held = F.when(value.isNotNull(), F.struct(F.col(key).alias("key"), value.alias("value")))
    rows = df.withColumns({"_place": F.struct(F.col(key), *order), "_held": held}).repartitionByRange("_place")
    rows = cut_lineage(rows.withColumn("_part", F.spark_partition_id()))
    ends = rows.groupBy("_part").agg(F.max_by("_held", F.when(F.col("_held").isNotNull(), F.col("_place"))).alias("_end"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each partition
    ends = ends.select("_part", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    within = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    rows = rows.join(F.broadcast(ends), "_part").withColumn("_found", F.coalesce(F.last("_held", ignorenulls=True).over(within), "_carried"))
    return rows.withColumn(name, F.when(F.col("_found.key") == F.col(key), F.col("_found.value"))).select(*df.columns, name)


def as_of_join(facts: DataFrame, versions: DataFrame, fact_key: str, fact_time: str, version_key: str, version_time: str) -> DataFrame:
    """Each row of ``facts`` with the columns of the latest version of its key whose time isn't after the row's own.

    A version without a time is valid from the start.  Rows without such a
    version, without a key or without a time are left out.  ``versions`` should
    have one row for each key and time.
    """
    def side(df: DataFrame, key: str, time: str, number: int, own: str, other: DataFrame, theirs: str) -> DataFrame:
        none = F.lit(None).cast(other.select(F.struct(*other.columns)).schema[0].dataType)
        return df.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(number).alias("_side"), F.struct(*df.columns).alias(own), none.alias(theirs))

    facts = facts.where(F.col(fact_key).isNotNull() & F.col(fact_time).isNotNull())
    rows = side(versions, version_key, version_time, 0, "_version", facts, "_fact").unionByName(side(facts, fact_key, fact_time, 1, "_fact", versions, "_version"))
    rows = with_latest(rows, "_key", [F.col("_time"), F.col("_side")], F.col("_version"), "_valid")
    return rows.where(F.col("_fact").isNotNull() & F.col("_valid").isNotNull()).select("_fact.*", "_valid.*")
