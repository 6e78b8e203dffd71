"""The catalogue of jobs: name to function ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kassa.plans import customers, datasets, messages, models, order_watch, orders, products, receipts, repairs, rollups, sales, streams

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = [sales, receipts, orders, customers, messages, streams, order_watch, repairs, rollups, datasets, products, models]


def catalogue() -> dict[str, Job]:
    """Every public job of the plan modules, by name."""
    jobs: dict[str, Job] = {}
    for module in _MODULES:
        for name in getattr(module, "JOBS", ()):
            jobs[name] = getattr(module, name)
    return jobs
