"""Long-running stream services.

* ``shopping``: shopping messages into the receipts fact table every 5 seconds.
* ``orders``: the order archive (upsert by order id) and the running sales
  per customer source and state (changelog plus console), every 15 seconds,
  as separate queries fed by the same topic, each with its own checkpoint.

Messages come from Kafka (``servers``) or from staged message files.  Output
and checkpoints live under ``root``, a shared folder on a cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHOPPING_TRIGGER = "5 seconds"
ORDERS_TRIGGER = "15 seconds"
# Micro-batches between snapshots of the order store (one an hour at 15 seconds).
COMPACT_EVERY = 240


def _messages(spark: SparkSession, topic: str, servers: str | None, files: str | None, pattern: str) -> DataFrame:
    from kassa.sources import read_topic, read_topic_files

    if servers:
        return read_topic(spark, servers, topic)
    if files:
        return read_topic_files(spark, files, pattern)
    raise ValueError("give Kafka servers or a folder of staged message files")


def start_shopping_service(
    spark: SparkSession, root: str, servers: str | None = None, files: str | None = None,
    pattern: str = "*.parquet", trigger: str | None = SHOPPING_TRIGGER, jdbc: dict | None = None,
):
    """Start the receipts ingest; returns its streaming query."""
    from kassa.plans.streams import start_shopping_ingest

    messages = _messages(spark, "shopping", servers, files, pattern)
    return start_shopping_ingest(messages, f"{root}/facts", f"{root}/checkpoints/facts", trigger=trigger, jdbc=jdbc)


def start_orders_service(
    spark: SparkSession, root: str, customers_path: str, servers: str | None = None, files: str | None = None,
    pattern: str = "*.parquet", trigger: str | None = ORDERS_TRIGGER, console: bool = True, jdbc: dict | None = None,
):
    """Start the order archive and the running sales totals; returns their queries.

    The customer file is read as a static table (a headered CSV or Parquet).
    """
    from kassa.plans.sales import start_sales_stream
    from kassa.plans.streams import start_order_archive
    from kassa.sources import read_csv

    if customers_path.endswith(".csv"):
        customers = read_csv(spark, customers_path, schema="id long, source string, state string")
    else:
        customers = spark.read.parquet(customers_path).select("id", "source", "state")
    archive = start_order_archive(
        _messages(spark, "orders", servers, files, pattern), f"{root}/order_store", f"{root}/order_quarantine",
        f"{root}/checkpoints/order_store", trigger=trigger, compact_every=COMPACT_EVERY,
    )
    totals = start_sales_stream(
        _messages(spark, "orders", servers, files, pattern), customers, f"{root}/sales_changelog",
        f"{root}/checkpoints/sales", trigger=trigger, console=console, jdbc=jdbc,
    )
    return [archive, *totals]
