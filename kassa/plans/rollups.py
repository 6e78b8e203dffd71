"""Sales per mall by day, month and year, kept up to date for dashboards.

The stored rollup is a keyed store: each micro-batch adds its own sums and
customer sketches to the stored ones of the periods it touches and writes the
new rows under its batch id.  A batch that is run again after a failure starts
from the rows that earlier batches left, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.config import run_folder
from kassa.functions import norm_label
from kassa.plans.views import parsed_shopping_messages
from kassa.sinks import read_keyed_store, write_batch_partition
from kassa.sources import stream_topic_table
from kassa.streaming import run_micro_batches

KEYS = ["mall", "period", "period_start"]
SKETCH_BITS = 13  # counts are within 1.2 % of the truth, as a standard error
ROLLUP = T.StructType([
    T.StructField("mall", T.StringType()), T.StructField("period", T.StringType()), T.StructField("period_start", T.DateType()),
    T.StructField("messages", T.LongType()), T.StructField("units", T.LongType()), T.StructField("revenue", T.DecimalType(38, 2)),
    T.StructField("sketch", T.BinaryType()), T.StructField("batch_id", T.LongType()),
])


def _merged(rows: DataFrame) -> DataFrame:
    """One row for each key, from rows that each cover a part of its messages."""
    return rows.groupBy(*KEYS).agg(
        F.sum("messages").alias("messages"), F.sum("units").alias("units"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.hll_union_agg("sketch").alias("sketch"),
    )


def rollup_rows(receipts: DataFrame) -> DataFrame:
    """Sums and customer sketches of parsed receipts by mall and day, month and year.  Days are summed first, the longer periods from them."""
    days = receipts.where("invoice_date is not null").groupBy(norm_label("shopping_mall").alias("mall"), "invoice_date").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("quantity").alias("units"),
        F.sum(F.col("price") * F.col("quantity")).cast("decimal(38,2)").alias("revenue"), F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
    )
    periods = [F.struct(F.lit(p).alias("period"), F.trunc("invoice_date", p).alias("period_start")) for p in ("month", "year")]
    day = F.struct(F.lit("day").alias("period"), F.col("invoice_date").alias("period_start"))
    return _merged(days.withColumn("p", F.explode(F.array(day, *periods))).select("mall", "p.*", "messages", "units", "revenue", "sketch"))


def start_mall_rollup(messages: DataFrame, store: str, checkpoint: str, trigger: str | None = None):
    """Bring the rollup at ``store`` up to date with each micro-batch of shopping messages."""

    def update(batch: DataFrame, batch_id: int) -> None:
        new = rollup_rows(batch).persist()
        try:
            rows, stored = new, _stored(batch.sparkSession, store, before=batch_id)
            if stored is not None:
                same = [F.col(f"new.{k}").eqNullSafe(F.col(f"old.{k}")) for k in KEYS]
                rows = new.unionByName(stored.alias("old").join(new.select(*KEYS).alias("new"), same, "left_semi"))
            write_batch_partition(_merged(rows), store, batch_id)
        finally:
            new.unpersist()

    return run_micro_batches(parsed_shopping_messages(messages), update, checkpoint, trigger=trigger, output_mode="append")


def _stored(spark: SparkSession, store: str, before: int) -> DataFrame | None:
    """The rollup as the batches ahead of ``before`` left it; none ahead of the first."""
    if before == 0:
        return None
    earlier = spark.read.schema(ROLLUP).parquet(store).where(F.col("batch_id") < before)
    values = [c for c in ROLLUP.names if c not in (*KEYS, "batch_id")]
    return earlier.groupBy(*KEYS).agg(F.max_by(F.struct(*values), "batch_id").alias("r")).select(*KEYS, "r.*")


def read_mall_rollup(spark: SparkSession, store: str) -> DataFrame:
    """The rollup as dashboards show it, with the estimated number of different customers."""
    rows = read_keyed_store(spark, store, KEYS, [F.col("batch_id")], schema=ROLLUP)
    return rows.select(*KEYS, "messages", "units", "revenue", F.hll_sketch_estimate("sketch").alias("customers"))


def mall_sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per mall by day, month and year after the shopping topic has been streamed into the stored rollup."""
    folder = run_folder(spark, "mall_sales_rollup")
    start_mall_rollup(stream_topic_table(spark, tables_dir, "shopping_topic"), f"{folder}/rollup", f"{folder}/checkpoint")
    return read_mall_rollup(spark, f"{folder}/rollup")


# Jobs of this module, each a function (spark, tables_dir) -> DataFrame.
JOBS = ["mall_sales_rollup"]
