"""Typed views of the raw tables that many jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions import customer_key, dmy_date, line_total, norm_label, order_time, plain_decimal
from kassa.operators.records import parse_json_strings, parse_json_typed
from kassa.operators.dedup import distinct_by_key, pick_by_key
from kassa.schemas import ORDER_FIELDS, SHOPPING_KINDS
from kassa.sources import read_table, read_topic_table


# ---------------------------------------------------------------- receipts

def receipts(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Shop receipts with repeated rows counted once.

    Rows equal in ``invoice_no`` are copies, so one row per invoice number is
    kept.  Only ``columns`` (plus the key) are read and shuffled.
    """
    rows = read_table(spark, tables_dir, "shopping_rows")
    if columns:
        rows = rows.select("invoice_no", *[c for c in columns if c != "invoice_no"])
    return distinct_by_key(rows, "invoice_no")


def with_receipt_measures(df: DataFrame) -> DataFrame:
    """Add ``sale_date``, ``mall`` and ``revenue`` (exact price times quantity)."""
    cols = set(df.columns)
    out = df
    if "invoice_date" in cols:
        out = out.withColumn("sale_date", dmy_date("invoice_date"))
    if "shopping_mall" in cols:
        out = out.withColumn("mall", norm_label("shopping_mall"))
    if {"price", "quantity"} <= cols:
        out = out.withColumn("revenue", receipt_revenue("price", "quantity"))
    return out


def receipt_revenue(price: str, quantity: str):
    """price * quantity as an exact decimal; null when either factor is null or NaN."""
    p = F.col(price)
    return F.when(~F.isnan(p), p.cast("decimal(18,2)") * F.col(quantity).cast("decimal(10,0)"))


# ---------------------------------------------------------------- orders file

def order_rows(spark: SparkSession, tables_dir: str, columns: list[str] | None = None, dedup: bool = True) -> DataFrame:
    rows = read_table(spark, tables_dir, "order_rows")
    if columns:
        rows = rows.select("order_id", *[c for c in columns if c != "order_id"])
    return distinct_by_key(rows, "order_id") if dedup else rows


def typed_orders(df: DataFrame) -> DataFrame:
    """The order text columns as typed values; text that does not read is null."""
    from kassa.functions import integer_value

    exprs = {
        "order_id": integer_value("order_id", "bigint"),
        "created_at": order_time("created_at"),
        "discount": plain_decimal("discount"),
        "product_id": integer_value("product_id", "int"),
        "quantity": integer_value("quantity", "int"),
        "subtotal": plain_decimal("subtotal"),
        "tax": plain_decimal("tax"),
        "total": plain_decimal("total"),
        "customer_key": customer_key("customer_id"),
    }
    present = [k for k in exprs if k in df.columns or (k == "customer_key" and "customer_id" in df.columns)]
    return df.select(*[exprs[k].alias(k) for k in present])


# ---------------------------------------------------------------- customers

def customer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_rows")


def latest_customers(customers: DataFrame, columns: list[str]) -> DataFrame:
    """One row per id: greatest created_at, then greatest source, state, city,
    birth_date (binary text order, null lowest)."""
    order = [F.col("created_at"), F.col("source"), F.col("state"), F.col("city"), F.col("birth_date")]
    keep = [c for c in columns if c != "id"]
    return pick_by_key(customers, ["id"], order, values=keep)


# ---------------------------------------------------------------- messages

def parsed_order_messages(topic: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Order messages with the nine fields as text, keeping the log position.

    JSON strings are kept as sent, numbers as written, booleans as text; null,
    a bare NaN or an absent key give null; a payload that is not a JSON object
    gives nine nulls and ``is_object`` false.
    """
    return parse_json_strings(topic.select("partition", "offset", "timestamp", "value"), fields or ORDER_FIELDS)


def parsed_shopping_messages(topic: DataFrame) -> DataFrame:
    """Shopping messages with the ten typed receipt fields, keeping the log position.

    A field that is absent, null, a bare NaN or not of its JSON type is null;
    the other fields of the message are kept.  ``price`` is rounded to cents.
    """
    return parse_json_typed(topic.select("partition", "offset", "timestamp", "value"), SHOPPING_KINDS)


def order_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_table(spark, tables_dir, "order_topic")


def shopping_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_table(spark, tables_dir, "shopping_topic")


def enrich_receipts(parsed: DataFrame) -> DataFrame:
    """Line total and weekday name of parsed receipts."""
    from kassa.functions import weekday_name

    return parsed.withColumn("total", line_total("price", "quantity")).withColumn(
        "day_of_week", weekday_name("invoice_date")
    )
