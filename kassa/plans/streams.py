"""Stream jobs over the message topics.

Each job has a ``start_*`` function that wires a streaming DataFrame to its
sink with a checkpoint (what runs in production, with a Kafka source and a
processing-time trigger) and a job function ``(spark, tables_dir)`` that
replays a staged topic through the same code with ``availableNow`` into a
fresh run folder and returns the final sink contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.config import run_folder
from kassa.functions import customer_key, decode_payload, norm_label, order_time, utc_date
from kassa.functions.json import field_amount, field_text, text_fields
from kassa.operators.records import utf8_text
from kassa.plans.sales import join_customers
from kassa.plans.views import customer_rows, enrich_receipts, order_topic, parsed_order_messages, parsed_shopping_messages
from kassa.schemas import ORDER_FIELDS, SHOPPING_FIELDS
from kassa.sinks import read_keyed_store, stamp_batch_id, write_batch_partition
from kassa.sources import read_table, read_topic_table, stream_topic_table
from kassa.streaming import read_batch_log, replay_to_end, run_micro_batches, run_to_keyed_log

MERGE_SESSIONS_FIRST = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
FACT_COLUMNS = SHOPPING_FIELDS + ["batch_id", "total", "day_of_week"]


def _order_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_topic_table(spark, tables_dir, "order_topic")


def _shopping_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_topic_table(spark, tables_dir, "shopping_topic")


# ------------------------------------------------------------ receipts fact table

def start_shopping_ingest(messages: DataFrame, facts_path: str, checkpoint: str, trigger: str | None = None, jdbc: dict | None = None):
    """Parse shopping messages, add line total and weekday, append each
    micro-batch (stamped with its id) to the receipts fact table."""
    enriched = enrich_receipts(parsed_shopping_messages(messages)).select(*SHOPPING_FIELDS, "total", "day_of_week")

    def write(batch: DataFrame, batch_id: int) -> None:
        if jdbc:
            from kassa.sinks import write_jdbc

            write_jdbc(stamp_batch_id(batch, batch_id), jdbc["url"], jdbc["table"], jdbc.get("properties"))
        else:
            write_batch_partition(batch, facts_path, batch_id)

    return run_micro_batches(enriched, write, checkpoint, trigger=trigger, output_mode="append")


def shopping_ingest(spark: SparkSession, tables_dir: str, trigger: str | None = None) -> DataFrame:
    """Stream the shopping topic into the receipts fact table; every message
    becomes one row, broken ones with null fields."""
    folder = run_folder(spark, "shopping_ingest")
    start_shopping_ingest(_shopping_stream(spark, tables_dir), f"{folder}/facts", f"{folder}/checkpoint", trigger)
    return spark.read.parquet(f"{folder}/facts").select(*FACT_COLUMNS)


# ------------------------------------------------------------ keyed order store

def store_order():
    return [F.col("_timestamp"), F.col("_partition"), F.col("_offset")]


def start_order_archive(
    messages: DataFrame, store_path: str, quarantine_path: str, checkpoint: str, trigger: str | None = None,
    compact_every: int | None = None, base: DataFrame | None = None,
):
    """Upsert order messages into the keyed store by ``order_id``.

    Each micro-batch keeps its latest message per order id and lands in the
    store's log; messages without an order id go to a quarantine folder.
    With ``compact_every``, every that many batches the store is compacted
    into a snapshot (over ``base``, the archive it started from), so reading
    the current store never scans the whole history.
    """
    parsed = parsed_order_messages(messages)

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.where(F.col("is_object") & F.col("order_id").isNotNull())
        latest = keyed.groupBy("order_id").agg(
            F.max_by(F.struct(*ORDER_FIELDS[1:], "timestamp", "partition", "offset"),
                     F.struct("timestamp", "partition", "offset")).alias("r")
        ).select(
            "order_id", *[F.col(f"r.{f}").alias(f) for f in ORDER_FIELDS[1:]],
            F.col("r.timestamp").alias("_timestamp"), F.col("r.partition").alias("_partition"),
            F.col("r.offset").alias("_offset"),
        )
        write_batch_partition(latest, store_path, batch_id)
        rejected = batch.where(~F.col("is_object") | F.col("order_id").isNull()).select("partition", "offset", "timestamp")
        write_batch_partition(rejected, quarantine_path, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_order_store(batch.sparkSession, store_path, base)

    return run_micro_batches(parsed, write, checkpoint, trigger=trigger, output_mode="append")


def _archive_base(base: DataFrame) -> DataFrame:
    """Archived rows in store layout; they rank below every message."""
    return base.select(*ORDER_FIELDS).withColumn("_timestamp", F.lit(None).cast("timestamp")).withColumn(
        "_partition", F.lit(None).cast("int")
    ).withColumn("_offset", F.lit(None).cast("long")).withColumn("batch_id", F.lit(-1).cast("long"))


def read_order_store(spark: SparkSession, store_path: str, base: DataFrame | None) -> DataFrame:
    """Current order store: per order id the row of its latest message, else the base row."""
    if base is not None:
        base = _archive_base(base)
    return read_keyed_store(spark, store_path, ["order_id"], store_order(), base=base).select(*ORDER_FIELDS)


def compact_order_store(spark: SparkSession, store_path: str, base: DataFrame | None) -> int | None:
    """Snapshot the order store so that reads skip the batches it covers."""
    from kassa.sinks import compact_keyed_store

    if base is not None:
        base = _archive_base(base)
    return compact_keyed_store(spark, store_path, ["order_id"], store_order(), base=base)


def order_archive(spark: SparkSession, tables_dir: str, trigger: str | None = None) -> DataFrame:
    """Stream order messages into the keyed order store that starts as the archive."""
    folder = run_folder(spark, "order_archive")
    start_order_archive(_order_stream(spark, tables_dir), f"{folder}/store", f"{folder}/quarantine", f"{folder}/checkpoint", trigger)
    return read_order_store(spark, f"{folder}/store", read_table(spark, tables_dir, "archived_orders"))


# ------------------------------------------------------------ raw landing and enrichment

def start_order_landing(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = None):
    """Land raw messages in Parquet partitioned by arrival date.

    The file sink commits each batch in its metadata log together with the
    source offsets in the checkpoint, so restarts neither lose nor repeat
    messages.
    """
    texts = decode_payload(messages, keep=["partition", "offset", "timestamp"])
    rows = texts.withColumn("arrival_date", utc_date("timestamp")).hint("rebalance", "arrival_date")  # one file per arrival date and batch, several where a date has very many messages
    w = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).partitionBy("arrival_date")
    w = w.trigger(processingTime=trigger) if trigger else w.trigger(availableNow=True)
    q = w.start(path)
    if not trigger:
        q.awaitTermination()
    return q


def order_message_landing(spark: SparkSession, tables_dir: str, trigger: str | None = None) -> DataFrame:
    """Every raw order message landed once, partitioned by UTC arrival date."""
    folder = run_folder(spark, "order_message_landing")
    start_order_landing(_order_stream(spark, tables_dir), f"{folder}/landed", f"{folder}/checkpoint", trigger)
    return spark.read.parquet(f"{folder}/landed").select("partition", "offset", "timestamp", "value", "arrival_date")


def start_enriched_orders(messages: DataFrame, customers: DataFrame, path: str, checkpoint: str, trigger: str | None = None):
    """Join streamed orders to the static customer file and append them to a folder."""
    parsed = parsed_order_messages(messages, ["order_id", "total", "customer_id"])
    keyed = parsed.select(
        "partition", "offset", "order_id", customer_key("customer_id").alias("customer_key"),
        F.col("total"),
    ).where(F.col("customer_key").isNotNull())
    from kassa.functions import plain_decimal

    joined = join_customers(keyed, customers.select("id", "source", "state"), streaming=True).select(
        "partition", "offset", "order_id", "customer_key", "source", "state", plain_decimal("total").alias("amount")
    )
    w = joined.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime=trigger) if trigger else w.trigger(availableNow=True)
    q = w.start(path)
    if not trigger:
        q.awaitTermination()
    return q


def enriched_order_stream(spark: SparkSession, tables_dir: str, trigger: str | None = None) -> DataFrame:
    """Orders with their customer's source and state, as written by the stream."""
    folder = run_folder(spark, "enriched_order_stream")
    start_enriched_orders(_order_stream(spark, tables_dir), customer_rows(spark, tables_dir), f"{folder}/out", f"{folder}/checkpoint", trigger)
    return spark.read.parquet(f"{folder}/out")


# ------------------------------------------------------------ event-time windows

def _replay_windows(spark: SparkSession, name: str, windows, stored: DataFrame, streamed: DataFrame, time: str, ahead: str) -> DataFrame:
    """The rows that ``windows`` of the ``streamed`` events writes in append mode, each window once, up to the last one."""
    folder = run_folder(spark, name)
    replay_to_end(
        stored, streamed, time, ahead, f"{folder}/ending",
        lambda events: run_to_keyed_log(windows(events), f"{folder}/log", f"{folder}/checkpoint", output_mode="append"),
    )
    return spark.read.parquet(f"{folder}/log").drop("batch_id")


def order_amounts(messages: DataFrame) -> DataFrame:
    """``event_time`` and ``amount`` of each order message with a creation time."""
    raw = utf8_text("value")
    return messages.select(raw.alias("_raw"), text_fields(raw, ["created_at", "total"]).alias("j")).select(
        order_time(field_text(F.col("j"), F.col("_raw"), "created_at")).alias("event_time"),
        field_amount(F.col("j"), F.col("_raw"), "total").alias("amount"),
    ).where(F.col("event_time").isNotNull())


def hourly_windows(amounts: DataFrame, allowance: str = "21 days") -> DataFrame:
    """Count and sum of the streamed ``amounts`` per hour of ``event_time``."""
    agg = amounts.withWatermark("event_time", allowance).groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("amount").cast("decimal(38,2)").alias("revenue")
    )
    return agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "messages", "revenue")


def hourly_order_totals(messages: DataFrame, allowance: str = "21 days") -> DataFrame:
    """Streaming order count and revenue per hour of order creation."""
    return hourly_windows(order_amounts(messages), allowance)


def hourly_order_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly order totals from the order stream, windows on creation time;
    each window is written once, after the 21-day allowance has passed."""
    stored, streamed = order_amounts(order_topic(spark, tables_dir)), order_amounts(_order_stream(spark, tables_dir))
    return _replay_windows(spark, "hourly_order_totals", hourly_windows, stored, streamed, "event_time", "22 DAYS")


def mall_amounts(messages: DataFrame) -> DataFrame:
    """``timestamp``, normalised ``mall`` and ``revenue`` of each shopping message."""
    return parsed_shopping_messages(messages).select(
        "timestamp", norm_label("shopping_mall").alias("mall"), (F.col("price") * F.col("quantity")).alias("revenue")
    )


def sliding_windows(amounts: DataFrame, allowance: str = "30 days") -> DataFrame:
    """Revenue per mall in one-hour windows sliding every 15 minutes of message time."""
    agg = amounts.withWatermark("timestamp", allowance).groupBy(F.window("timestamp", "1 hour", "15 minutes"), "mall").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")
    )
    return agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "mall", "messages", "revenue")


def sliding_mall_sales_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding one-hour mall revenue from the shopping stream; each window is
    written once, after the 30-day allowance has passed."""
    stored, streamed = read_topic_table(spark, tables_dir, "shopping_topic"), mall_amounts(_shopping_stream(spark, tables_dir))
    return _replay_windows(spark, "sliding_mall_sales", sliding_windows, stored, streamed, "timestamp", "31 DAYS")


# ------------------------------------------------------------ stream dedup

def _replay_keys(spark: SparkSession, name: str, stream: DataFrame, key: str, trigger: str | None) -> DataFrame:
    """The latest row per key that the aggregate ``stream`` writes in update mode."""
    folder = run_folder(spark, name)
    run_to_keyed_log(stream, f"{folder}/log", f"{folder}/checkpoint", trigger=trigger)
    return read_batch_log(spark, f"{folder}/log", [key])


def arrival():
    return F.struct("timestamp", "partition", "offset")


def _first_per_key(parsed: DataFrame, key: str, fields: list[str], retention: str | None) -> DataFrame:
    """First message per key.

    Without ``retention`` the running minimum of (timestamp, partition,
    offset) per key is the aggregation state: exact whatever the arrival
    order, one state row per key for the life of the query.  With
    ``retention`` (longer than any gap between copies) the stream keeps keys
    only that long behind the watermark and drops later copies as they
    arrive, so state stays bounded; the kept copy is then the first to
    arrive, which is the first by time when copies arrive in order.
    """
    if retention:
        return (
            parsed.withWatermark("timestamp", retention).dropDuplicatesWithinWatermark([key]).select(key, *fields)
        )
    return parsed.groupBy(key).agg(F.min_by(F.struct(*fields), arrival()).alias("r")).select(
        key, *[F.col(f"r.{f}").alias(f) for f in fields]
    )


def first_shopping_messages(messages: DataFrame, retention: str | None = None) -> DataFrame:
    """Streaming first message per invoice number (least timestamp, partition, offset)."""
    parsed = parsed_shopping_messages(messages).where(F.col("invoice_no").isNotNull())
    fields = ["partition", "offset", "customer_id", "quantity", "price", "invoice_date", "shopping_mall"]
    return _first_per_key(parsed, "invoice_no", fields, retention)


def shopping_stream_dedup(spark: SparkSession, tables_dir: str, trigger: str | None = None) -> DataFrame:
    """The shopping stream reduced to its first message per invoice number."""
    return _replay_keys(spark, "shopping_stream_dedup", first_shopping_messages(_shopping_stream(spark, tables_dir)), "invoice_no", trigger)


def first_order_messages(messages: DataFrame, retention: str | None = None) -> DataFrame:
    """Streaming first message per order id (see ``_first_per_key``)."""
    parsed = parsed_order_messages(messages, ["order_id", "total"]).where(F.col("order_id").isNotNull())
    return _first_per_key(parsed, "order_id", ["partition", "offset", "timestamp", "total"], retention)


def order_stream_dedup(spark: SparkSession, tables_dir: str, trigger: str | None = None) -> DataFrame:
    """The order stream reduced to its first message per order id."""
    return _replay_keys(spark, "order_stream_dedup", first_order_messages(_order_stream(spark, tables_dir)), "order_id", trigger)


# ------------------------------------------------------------ sessions

def order_events(messages: DataFrame) -> DataFrame:
    raw = utf8_text("value")
    j, r = F.col("j"), F.col("_raw")
    return messages.select(
        "partition", "offset", raw.alias("_raw"), text_fields(raw, ["customer_id", "created_at", "total"]).alias("j")
    ).select(
        "partition", "offset",
        customer_key(field_text(j, r, "customer_id")).alias("customer_key"),
        order_time(field_text(j, r, "created_at")).alias("event_time"),
        field_amount(j, r, "total").alias("amount"),
    ).where(F.col("customer_key").isNotNull() & F.col("event_time").isNotNull())


def session_windows(events: DataFrame, gap_seconds: int = 1800, allowance: str = "21 days") -> DataFrame:
    """Streaming sessions of each customer's ``order_events``: each next order less than
    ``gap_seconds`` after the previous one stays in the session.  In append
    mode a session is written once the watermark (latest creation time minus
    ``allowance``) has passed its end.

    Spark's session windows merge events exactly one gap apart; the window
    gap is therefore one microsecond (the timestamp resolution) shorter, and
    the microsecond is added back to the session end.
    """
    gap = f"{gap_seconds * 1_000_000 - 1} microseconds"
    s = events.withWatermark("event_time", allowance).groupBy("customer_key", F.session_window("event_time", gap)).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("amount").cast("decimal(38,2)").alias("revenue")
    )
    return s.select(
        "customer_key", F.col("session_window.start").alias("session_start"),
        (F.col("session_window.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"), "messages", "revenue",
    )


def order_sessions(messages: DataFrame, gap_seconds: int = 1800, allowance: str = "21 days") -> DataFrame:
    """``session_windows`` of order messages."""
    return session_windows(order_events(messages), gap_seconds, allowance)


def customer_order_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order sessions per customer from the order stream.

    Session windows run in append mode: a session is written once the
    watermark has passed its end.  Orders are merged into sessions before the
    shuffle, so a hot customer sends few rows to its task.
    """
    before = spark.conf.get(MERGE_SESSIONS_FIRST)
    spark.conf.set(MERGE_SESSIONS_FIRST, "true")  # a stream keeps the settings it started with
    try:
        stored, streamed = order_events(order_topic(spark, tables_dir)), order_events(_order_stream(spark, tables_dir))
        return _replay_windows(spark, "customer_order_sessions", session_windows, stored, streamed, "event_time", "22 DAYS")
    finally:
        spark.conf.set(MERGE_SESSIONS_FIRST, before)


def order_log_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """The same sessions computed from the stored order log in batch.

    ``session_starts`` numbers the events in (customer, time) order with a
    distributed numbering and finds session starts with a distributed running
    maximum, so a customer with a large share of all orders is spread over
    many tasks instead of one.
    """
    from kassa.operators.sessions import session_starts

    events = order_events(read_topic_table(spark, tables_dir, "order_topic"))
    tagged = session_starts(events, "customer_key", "event_time", gap_seconds, tie=["partition", "offset"])
    return tagged.groupBy("session").agg(
        F.first("customer_key").alias("customer_key"), F.min("event_time").alias("session_start"),
        (F.max("event_time") + F.make_dt_interval(secs=F.lit(gap_seconds))).alias("session_end"),
        F.count(F.lit(1)).alias("messages"), F.sum("amount").cast("decimal(38,2)").alias("revenue"),
    ).drop("session")


# ------------------------------------------------------------ running mall sales

def running_mall_sales(messages: DataFrame) -> DataFrame:
    """Streaming running receipts and revenue per normalised mall (state per mall, never expires)."""
    parsed = parsed_shopping_messages(messages)
    m = parsed.select(norm_label("shopping_mall").alias("mall"), (F.col("price") * F.col("quantity")).alias("revenue"))
    return m.groupBy("mall").agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")
    )


def start_mall_sales_stream(messages: DataFrame, changelog_path: str, checkpoint: str, trigger: str | None = None, processed_at: str | None = None):
    """Each trigger appends the running totals of the malls it touched,
    stamped with ``processed_at`` and ``batch_id``, to a changelog."""
    from kassa.sinks import stamp_processed_at

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(stamp_processed_at(batch, processed_at), changelog_path, batch_id)

    return run_micro_batches(running_mall_sales(messages), write, checkpoint, trigger=trigger)


def mall_running_sales(spark: SparkSession, tables_dir: str, trigger: str | None = None) -> DataFrame:
    """Running receipts and revenue per mall over the shopping stream, as the
    last changelog row per mall after the stream (re-sent messages count)."""
    folder = run_folder(spark, "mall_running_sales")
    start_mall_sales_stream(_shopping_stream(spark, tables_dir), f"{folder}/changelog", f"{folder}/checkpoint", trigger)
    log = spark.read.parquet(f"{folder}/changelog")
    latest = log.groupBy("mall").agg(F.max_by(F.struct("receipts", "revenue", "batch_id"), F.col("batch_id")).alias("r"))
    return latest.select("mall", "r.receipts", "r.revenue", F.col("r.batch_id").alias("last_batch_id"))


# Jobs of this module, each a function (spark, tables_dir) -> DataFrame.
JOBS = [
    "order_log_sessions",
    "mall_running_sales",
    "shopping_ingest",
    "order_archive",
    "order_message_landing",
    "enriched_order_stream",
    "hourly_order_totals_stream",
    "sliding_mall_sales_stream",
    "shopping_stream_dedup",
    "order_stream_dedup",
    "customer_order_sessions",
]
