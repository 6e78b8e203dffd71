"""The customer file: versions of a customer and the current dimension row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.config import cut_lineage
from kassa.operators.asof import as_of_join, with_latest
from kassa.plans.views import customer_rows, order_rows, typed_orders
from kassa.schemas import CUSTOMER_FIELDS


def customer_dimension_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per customer id and the number of distinct versions.

    The kept row has the greatest ``created_at``, then the greatest source,
    state, city and birth date (binary text order, nulls lowest); values are
    kept as stored.  One partial aggregate per id, no window.
    """
    rows = customer_rows(spark, tables_dir)
    values = [c for c in CUSTOMER_FIELDS if c != "id"]
    order = F.struct("created_at", "source", "state", "city", "birth_date")
    out = rows.groupBy("id").agg(
        F.max_by(F.struct(*values), order).alias("_row"),
        F.countDistinct(F.struct(*CUSTOMER_FIELDS)).alias("versions"),
    )
    return out.select("id", *[F.col(f"_row.{v}").alias(v) for v in values], "versions")


def repeated_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids on more than one row, and how their rows differ."""
    rows = customer_rows(spark, tables_dir)
    return rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct(F.struct(*CUSTOMER_FIELDS)).alias("distinct_rows"),
        F.countDistinct("source").alias("sources"), F.countDistinct("state").alias("states"),
        F.min("created_at").alias("first_created"), F.max("created_at").alias("last_created"),
    ).where(F.col("rows") > 1)


def customer_versions(customers: DataFrame) -> DataFrame:
    """Each version of a customer's source and state: ``id, valid_from, valid_to, source, state``.

    A version begins at the first row of an id and wherever source or state
    differ from the row before; of rows with the same ``created_at`` the one with
    the greatest source, then state, counts.  The last version has no end.
    """
    steps = customers.groupBy("id", "created_at").agg(F.max(F.struct("source", "state")).alias("now"))
    steps = with_latest(steps, "id", [F.col("created_at")], F.col("now"), "previous", before=True)
    starts = steps.where(~F.col("now").eqNullSafe(F.col("previous")))
    latest_first = [-F.unix_micros("created_at")]
    return with_latest(starts, "id", latest_first, F.col("created_at"), "valid_to", before=True).select(
        "id", F.col("created_at").alias("valid_from"), "valid_to", "now.source", "now.state"
    )


def customer_history_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue of each version of a customer, credited to the version valid when the order was placed.

    Orders placed before a customer's first version belong to that one; orders
    without a known customer or a readable time are left out.  Versions without
    orders are kept.
    """
    versions = cut_lineage(customer_versions(customer_rows(spark, tables_dir)))
    first = versions.groupBy("id").agg(F.min("valid_from").alias("first"))
    since = versions.join(first, "id").select("id", "valid_from", F.nullif("valid_from", "first").alias("since"))
    orders = typed_orders(order_rows(spark, tables_dir, ["created_at", "total", "customer_id"])).select("customer_key", "created_at", "total")
    sales = as_of_join(orders, since, "customer_key", "created_at", "id", "since").groupBy("id", "valid_from").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue")
    )
    return versions.join(sales, ["id", "valid_from"], "left").select(
        "id", "valid_from", "valid_to", "source", "state", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )


# Jobs of this module, each a function (spark, tables_dir) -> DataFrame.
JOBS = [
    "customer_dimension_latest",
    "repeated_customer_ids",
    "customer_history_sales",
]
