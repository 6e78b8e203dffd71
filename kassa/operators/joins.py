"""Joining facts to a dimension table without a hot key in one task.

Batch jobs leave the choice to Catalyst and AQE, which broadcast a side whose
statistics prove it small and split skewed partitions at run time.  Streaming
micro-batches run without AQE, so ``dimension_join`` decides up front: it
broadcasts the dimension only when its estimated size is within the session's
broadcast threshold, and otherwise salts the join so that the rows of one hot
key spread over ``salt_buckets`` tasks (the dimension rows are replicated once
per bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNITS = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df`` (from file sizes and pruning), if known."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def broadcast_threshold(spark) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes (-1 when disabled)."""
    text = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10MB")).strip().lower()
    if text.startswith("-"):
        return -1
    digits = "".join(ch for ch in text if ch.isdigit())
    unit = text[len(digits):] or "b"
    return int(digits) * _UNITS.get(unit, 1)


def dimension_join(
    facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, how: str = "inner",
    salt_buckets: int = 16, salt_from: list[str] | None = None,
) -> DataFrame:
    """Join ``facts`` to ``dim`` on ``fact_key = dim_key``.

    The dimension is broadcast when its estimated size is known and within the
    broadcast threshold; otherwise each fact row gets a salt in
    ``0..salt_buckets-1`` (a hash of ``salt_from`` columns, so reruns agree)
    and the dimension is replicated across salts.
    """
    spark = facts.sparkSession
    size, limit = estimated_bytes(dim), broadcast_threshold(spark)
    if size is not None and 0 <= size <= limit:
        return facts.join(F.broadcast(dim), facts[fact_key] == dim[dim_key], how)
    salt_cols: list[Column] = [F.col(c) for c in (salt_from or facts.columns)]
    salted_facts = facts.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)))
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salt_buckets - 1).cast("long"))))
    cond = (salted_facts[fact_key] == salted_dim[dim_key]) & (salted_facts["_salt"] == salted_dim["_salt"])
    return salted_facts.join(salted_dim, cond, how).drop(salted_facts["_salt"]).drop(salted_dim["_salt"])


def join_dimension(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, streaming: bool | None = None) -> DataFrame:
    """Inner equi-join of facts to a dimension on ``fact_key = dim_key``.

    Null and unmatched keys are dropped; a key repeated in the dimension
    repeats the fact rows.  Streaming facts use ``dimension_join`` (no AQE in
    micro-batches); batch joins are left to Catalyst and AQE.
    """
    if streaming if streaming is not None else facts.isStreaming:
        return dimension_join(facts, dim, fact_key, dim_key)
    return facts.join(dim, facts[fact_key] == dim[dim_key], "inner")
