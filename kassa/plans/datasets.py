"""Preparing, validating, loading and publishing the raw exports.

* ``prepare_shopping_dataset``: normalise day-first dates, profile quality and
  export every receipt in date order with its position.
* ``shopping_fact_backfill``: load the receipts file into the fact table the
  stream writes, with the same derived columns.
* ``shopping_row_validation``: split receipts into clean and quarantined rows.
* ``publish_*``: turn a table into one JSON message per row for a topic.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.config import run_folder, table_path
from kassa.functions import dmy_date, encode_json, line_total, norm_label, weekday_name
from kassa.operators import profiling
from kassa.operators.ranking import number_rows
from kassa.schemas import ORDER_FIELDS, SHOPPING_FIELDS
from kassa.sinks import write_sorted_csv, write_topic, write_topic_files
from kassa.sources import read_csv_positional, read_table

# The receipt export as text, read before any cleaning.
RAW_RECEIPTS = T.StructType([
    T.StructField(c, T.IntegerType() if c in ("age", "quantity") else T.DoubleType() if c == "price" else T.StringType())
    for c in SHOPPING_FIELDS
])


def positional(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rename columns by position from a fixed list; a different count is an error."""
    if len(df.columns) != len(columns):
        raise ValueError(f"expected {len(columns)} columns, found {len(df.columns)}: {df.columns}")
    return df.toDF(*columns)


def normalised_receipts(rows: DataFrame) -> DataFrame:
    """Receipts with ``invoice_date`` read as a strict day/month/year date."""
    return rows.withColumn("invoice_date", dmy_date("invoice_date"))


def quality_report(rows: DataFrame) -> dict[str, DataFrame]:
    """The checks a data team reviews before publishing the receipts: invalid
    date texts, duplicate rows, and (from one scan) missing values, column
    types and numeric and date summaries of the normalised receipts."""
    dated = normalised_receipts(rows)
    report = {
        "invalid_dates": rows.where(F.col("invoice_date").isNotNull() & dmy_date("invoice_date").isNull()).select(
            "invoice_no", F.col("invoice_date").alias("invoice_date_text")
        ),
        "duplicates": profiling.count_duplicate_rows(rows),
    }
    report.update(profiling.profile_all(dated, ["age", "quantity", "price"], "invoice_date"))
    return report


def prepare_receipts(rows: DataFrame, export_path: str | None = None, report_path: str | None = None) -> DataFrame:
    """All receipts with normalised dates, numbered in (date nulls last, invoice)
    order from 0.  Optionally writes the quality report and a headered CSV
    export in position order (ISO dates, the ten fields, no index column)."""
    if report_path:
        for name, frame in quality_report(rows).items():
            frame.write.mode("overwrite").parquet(f"{report_path}/{name}")
    positioned = number_rows(normalised_receipts(rows), "invoice_date", ["invoice_no"], name="position")
    if export_path:
        write_sorted_csv(positioned, export_path, columns=SHOPPING_FIELDS)  # in order already
    return positioned.select("position", *SHOPPING_FIELDS)


def import_receipts(spark: SparkSession, path: str) -> DataFrame:
    """The receipts of a headered CSV export, every row once: columns named by
    position, missing-value texts as nulls, ages and quantities as integers and
    prices as numbers.  A file without exactly ten columns is refused."""
    return read_csv_positional(spark, path, SHOPPING_FIELDS, schema=RAW_RECEIPTS)


def prepare_shopping_dataset(spark: SparkSession, tables_dir: str, export: bool = True) -> DataFrame:
    """Normalise, profile and export the receipts file, dropping and filling nothing."""
    rows = positional(read_table(spark, tables_dir, "shopping_rows"), SHOPPING_FIELDS)
    folder = run_folder(spark, "prepare_shopping_dataset") if export else None
    return prepare_receipts(
        rows, f"{folder}/export" if folder else None, f"{folder}/report" if folder else None
    )


def receipt_facts(rows: DataFrame) -> DataFrame:
    """Receipts as the fact table holds them: strict date, price in cents,
    line total and weekday; ``batch_id`` null for rows not written by a stream."""
    price = F.when(~F.isnan("price"), F.col("price")).cast("decimal(18,2)")
    out = rows.select(
        *[F.col(c) for c in SHOPPING_FIELDS if c not in ("price", "invoice_date")],
        price.alias("price"), dmy_date("invoice_date").alias("invoice_date"),
    )
    return out.select(
        *SHOPPING_FIELDS, F.lit(None).cast("long").alias("batch_id"),
        line_total("price", "quantity").alias("total"), weekday_name("invoice_date").alias("day_of_week"),
    )


def load_id(path: str) -> str:
    """A stable id of a loaded file, so reloading it replaces its own rows."""
    return hashlib.sha1(path.encode()).hexdigest()[:16]


def shopping_fact_backfill(spark: SparkSession, tables_dir: str, fact_path: str | None = None) -> DataFrame:
    """Load the receipts file into the fact table (one folder per source file:
    a rerun of the same file overwrites its folder, adding nothing twice)."""
    source = table_path(tables_dir, "shopping_rows")
    facts = receipt_facts(read_table(spark, tables_dir, "shopping_rows"))
    target = fact_path or f"{run_folder(spark, 'shopping_facts')}"
    facts.write.mode("overwrite").parquet(f"{target}/load={load_id(source)}")
    return spark.read.parquet(f"{target}/load={load_id(source)}").select(*facts.columns)


VALID_GENDERS = ["female", "male"]
VALID_PAYMENTS = ["cash", "credit card", "debit card"]


def receipt_rule_breaks(rows: DataFrame) -> DataFrame:
    """Every receipt with the list of domain rules it breaks (possibly empty)."""
    g, p = norm_label("gender"), norm_label("payment_method")
    rules = [
        ("bad_date", dmy_date("invoice_date").isNull()),
        ("bad_gender", g.isNull() | ~g.isin(VALID_GENDERS)),
        ("bad_age", F.col("age").isNull() | (F.col("age") < 1) | (F.col("age") > 120)),
        ("bad_quantity", F.col("quantity").isNull() | (F.col("quantity") < 1)),
        ("bad_price", F.col("price").isNull() | F.isnan("price") | (F.col("price") <= 0)),
        ("bad_payment", p.isNull() | ~p.isin(VALID_PAYMENTS)),
        ("no_mall", norm_label("shopping_mall").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    return rows.withColumn("reasons", reasons)


def shopping_row_validation(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Receipts that break at least one rule, with the rules, in rule order.

    The clean rows and the quarantined rows are written to ``output/clean`` and
    ``output/quarantine``; ``output`` is a new run folder by default.
    """
    output = output or run_folder(spark, "shopping_row_validation")
    checked = receipt_rule_breaks(read_table(spark, tables_dir, "shopping_rows"))
    checked.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(f"{output}/clean")
    checked.where(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{output}/quarantine")
    return spark.read.parquet(f"{output}/quarantine").select("invoice_no", "reasons")


def shopping_messages(rows: DataFrame) -> DataFrame:
    """One JSON message per receipt: strings as stored, integers, price as a
    number, the date as ISO ``yyyy-MM-dd`` (null when not a valid date)."""
    rows = positional(rows, SHOPPING_FIELDS)
    body = rows.withColumn("invoice_date", F.date_format(dmy_date("invoice_date"), "yyyy-MM-dd"))
    return body.select("invoice_no", encode_json(body, SHOPPING_FIELDS).alias("value"))


def order_messages(rows: DataFrame) -> DataFrame:
    """One JSON message per order row: the nine fields as JSON strings or null."""
    rows = positional(rows, ORDER_FIELDS)
    return rows.select("order_id", encode_json(rows, ORDER_FIELDS).alias("value"))


def _published(messages: DataFrame, topic: str, key: str, topic_path: str | None) -> DataFrame:
    """Append unkeyed messages to a stored topic, by default in a new run folder,
    and return them as found there: the field ``key`` and the whole ``value``."""
    path = topic_path or f"{run_folder(messages.sparkSession, f'publish-{topic}')}/topic"
    value = F.col("value").cast("string")
    return write_topic_files(messages, path, topic).select(F.get_json_object(value, f"$.{key}").alias(key), value.alias("value"))


def publish_shopping_dataset(spark: SparkSession, tables_dir: str, topic_path: str | None = None) -> DataFrame:
    """Publish the receipts to the shopping topic and return its messages."""
    return _published(shopping_messages(read_table(spark, tables_dir, "shopping_rows")), "shopping", "invoice_no", topic_path)


def publish_order_dataset(spark: SparkSession, tables_dir: str, topic_path: str | None = None) -> DataFrame:
    """Publish the orders file to the orders topic and return its messages."""
    return _published(order_messages(read_table(spark, tables_dir, "order_rows")), "orders", "order_id", topic_path)


# Jobs of this module, each a function (spark, tables_dir) -> DataFrame.
JOBS = [
    "prepare_shopping_dataset",
    "shopping_fact_backfill",
    "shopping_row_validation",
    "publish_shopping_dataset",
    "publish_order_dataset",
]


# ------------------------------------------------------------ pipelines over CSV exports

def prepare_dataset(spark: SparkSession, raw_path: str, out_path: str) -> DataFrame:
    """Prepare a raw receipts CSV export: name the columns by position, read
    the day/month/year dates, write the quality report to ``out_path/report``
    and a headered, date-ordered CSV with positions to ``out_path/export``.
    Nothing is dropped or filled.  Returns the positioned receipts."""
    return prepare_receipts(import_receipts(spark, raw_path), f"{out_path}/export", f"{out_path}/report")


def publish_dataset(spark: SparkSession, path: str, columns: list[str], topic: str, servers: str | None = None,
                    topic_path: str | None = None) -> DataFrame:
    """Publish a headered CSV export as one unkeyed JSON message per row.

    Columns are named by position from ``columns`` (a different count is an
    error).  Messages go to Kafka when ``servers`` is given, else are appended
    to the stored topic at ``topic_path``.  Returns the messages.
    """
    rows = read_csv_positional(spark, path, columns)
    msgs = rows.select(encode_json(rows, columns).alias("value"))
    if servers:
        write_topic(msgs, servers, topic)
    elif topic_path:
        write_topic_files(msgs, topic_path, topic)
    return msgs
