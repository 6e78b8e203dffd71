"""Repeated rows and versions of a key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key, for tables whose rows equal in the key are copies.

    Because copies agree in every column, a plain ``distinct`` over the key and
    the projected columns keeps exactly one row per key.  It plans as a hash
    aggregate with a map-side step (copies are dropped before the shuffle), and
    filters on the kept columns are pushed below it, unlike ``dropDuplicates``
    on the key alone, which needs a sort-based ``first()`` per column.
    """
    keys = [key] if isinstance(key, str) else key
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not selected")
    return df.distinct()


def pick_by_key(
    df: DataFrame, keys: list[str], order: list[Column], values: list[str] | None = None, latest: bool = True,
) -> DataFrame:
    """One row per key: the one with the greatest (``latest``) or least ``order``.

    ``order`` is compared as a struct, field by field, nulls lowest.  Runs as
    ``max_by``/``min_by`` inside a partial aggregate, so a hot key is reduced
    on each map task before the shuffle.
    """
    values = values or [c for c in df.columns if c not in keys]
    pick = F.max_by if latest else F.min_by
    row = pick(F.struct(*[F.col(v) for v in values]), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(row).select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])
