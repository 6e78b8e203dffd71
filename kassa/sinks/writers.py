"""Sinks.  Micro-batch writers are idempotent per batch id: a batch that is
replayed after a failure overwrites its own folder instead of adding rows, so
a restart from the stream checkpoint writes no batch twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stamp_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add the micro-batch id to every row as ``batch_id bigint``."""
    return df.withColumn("batch_id", F.lit(batch_id).cast("long"))


def stamp_processed_at(df: DataFrame, at: str | None = None) -> DataFrame:
    """Add one wall-clock text per batch, ``yyyy-MM-dd HH:mm:ss`` in the session
    time zone, or the fixed text ``at`` when given (for reproducible runs)."""
    value = F.lit(at) if at is not None else F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss")
    return df.withColumn("processed_at", value)


def write_jdbc(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
    batch_size: int = 10_000, num_partitions: int | None = None,
) -> None:
    """Append rows to a relational table; never updates a row.

    JDBC appends are at-least-once across a failure in the middle of a batch;
    callers that need exactly-once stamp ``batch_id`` and let the table's key
    on (key columns, batch_id) reject a replay.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    if num_partitions:
        props.setdefault("numPartitions", str(num_partitions))
    df.write.jdbc(url=url, table=table, mode="append", properties=props)


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to ``path/batch_id=N``, replacing an earlier attempt."""
    df.drop("batch_id").write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _snapshot(spark, path: str) -> tuple[int, list[Row]] | None:
    """The batch id that the latest snapshot of the store at ``path`` covers, and
    the snapshot that holds each bucket of keys (``bucket, version, buckets``)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(f"{path}.index")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    done = [
        int(status.getPath().getName().removeprefix("upto=")) for status in fs.listStatus(hpath)
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
    ]
    return (max(done), spark.read.parquet(f"{path}.index/upto={max(done)}").collect()) if done else None


def _snapshot_rows(spark, path: str, index: list[Row]) -> DataFrame:
    folders = [f"{path}.snapshots/upto={r['version']}/_bucket={r['bucket']}" for r in index]
    return spark.read.option("mergeSchema", True).parquet(*folders)


def _union(parts: list[DataFrame | None]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [p for p in parts if p is not None])


def _resolve(data: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    values = [c for c in data.columns if c not in keys]
    row = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*order)).alias("_row")
    return data.groupBy(*keys).agg(row).select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])


def _read_log(spark, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except Exception as err:  # no batch written yet
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return None


def write_keyed_table(df: DataFrame, target: str, keys: list[str], batch_id: int, order: list[str] | None = None) -> None:
    """Upsert a micro-batch into the keyed table at ``target``: within the batch
    the row with the greatest ``order`` wins per key, and the batch lands in
    the table's log, where a later batch wins over earlier ones on read
    (``read_keyed_store`` with ``batch_id`` ordering last)."""
    if order:
        values = [c for c in df.columns if c not in keys]
        df = df.groupBy(*keys).agg(
            F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(c) for c in order])).alias("_r")
        ).select(*keys, *[F.col(f"_r.{v}").alias(v) for v in values])
    write_batch_partition(df, target, batch_id)


def read_keyed_store(
    spark, path: str, keys: list[str], order: list[Column], base: DataFrame | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Current rows of a keyed store: per key, the row with the greatest ``order``.

    ``base`` is the store's content before the log started; its rows rank below
    every logged row.  When the store has been compacted, the latest snapshot
    replaces the base and the batches it covers are pruned from the read.
    """
    log, snapshot = _read_log(spark, path, schema), _snapshot(spark, path)
    if snapshot:
        base = _snapshot_rows(spark, path, snapshot[1])
        log = log.where(F.col("batch_id") > snapshot[0]) if log is not None else None
    if log is None and base is None:
        raise ValueError(f"keyed store {path} is empty and has no base")
    return _resolve(_union([log, base]), keys, order)


def compact_keyed_store(
    spark, path: str, keys: list[str], order: list[Column], base: DataFrame | None = None, buckets: int = 64,
) -> int | None:
    """Bring the store's snapshot up to date with every batch so far.

    Keys are dealt into ``buckets`` by their hash.  The first snapshot holds all
    of them; each later one reads and writes only the buckets that newer batches
    touched and takes the others over from earlier snapshots.  The number of
    buckets is set by the first snapshot: choose it so that one bucket fits a task.
    A snapshot counts once its index is written, last of all, so an attempt that
    failed halfway is never read.  Files that it replaces stay, as a running
    query may still read them.

    Later reads start from the snapshot and read only newer batches.  Batches
    written while compacting are left to later reads.  Returns the batch id the
    snapshot covers (None for an empty log).
    """
    log, snapshot = _read_log(spark, path), _snapshot(spark, path)
    upto = log.agg(F.max("batch_id")).first()[0] if log is not None else None
    if upto is None or (snapshot and upto <= snapshot[0]):
        return upto
    last, index = snapshot or (None, [])
    buckets = index[0]["buckets"] if index else buckets
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    log = log.where(F.col("batch_id") <= upto)
    if index:
        log = log.where(F.col("batch_id") > last)
        touched = {r[0] for r in log.select(bucket).distinct().collect()}  # at most one row for each bucket
        old = [r for r in index if r["bucket"] in touched]
        base = _snapshot_rows(spark, path, old) if old else None
    rows = _union([log, base]).withColumn("batch_id", F.col("batch_id").cast("long")).withColumn("_bucket", bucket)
    target = f"{path}.snapshots/upto={upto}"
    _resolve(rows.repartition("_bucket"), ["_bucket", *keys], order).write.partitionBy("_bucket").mode("overwrite").parquet(target)
    versions = {r["bucket"]: r["version"] for r in index}
    versions |= {r[0]: upto for r in spark.read.parquet(target).select("_bucket").distinct().collect()}
    places = spark.createDataFrame([(b, v, buckets) for b, v in versions.items()], "bucket int, version long, buckets int")
    places.coalesce(1).write.mode("overwrite").parquet(f"{path}.index/upto={upto}")
    return upto


def write_console(stream: DataFrame, output_mode: str = "update", truncate: bool = False, trigger: str | None = None, checkpoint: str | None = None):
    """Show each trigger's changed rows on the console, untruncated."""
    w = stream.writeStream.format("console").outputMode(output_mode).option("truncate", str(truncate).lower())
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime=trigger) if trigger else w.trigger(availableNow=True)
    return w.start()


def show_batch(df: DataFrame, batch_id: int, rows: int = 20) -> None:
    """Print the first ``rows`` rows of a micro-batch, untruncated."""
    print(f"Batch {batch_id}")
    df.show(rows, truncate=False)


def write_topic(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish a table of ``value`` texts as unkeyed Kafka messages, from the executors."""
    (
        messages.select(F.col("value").cast("binary").alias("value"))
        .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    )


def write_topic_files(messages: DataFrame, path: str, topic: str) -> DataFrame:
    """Append messages to a stored topic (Parquet files with the Kafka envelope) and return them as they stand there.

    Each Spark partition writes to the topic partition of its number, in its
    row order.  Offsets go on from the last one stored, or from 0, without
    gaps; earlier messages stay.  ``timestamp`` is the publish time.  One writer
    at a time may publish to a stored topic.
    """
    spark = messages.sparkSession
    stored = _read_log(spark, path)
    ends = stored.groupBy("partition").agg(F.max("offset") + 1).collect() if stored is not None else []  # one row for each topic partition
    ends = F.broadcast(spark.createDataFrame([tuple(r) for r in ends], "partition int, first long"))
    local = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    first = F.coalesce("first", F.lit(0))
    (
        messages.select(F.col("value").cast("binary").alias("value"), F.spark_partition_id().alias("partition"), local.alias("place"))
        .join(ends, "partition", "left")
        .select(
            F.lit(None).cast("binary").alias("key"), "value", F.lit(topic).alias("topic"), "partition",
            (first + F.col("place")).alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
        ).write.mode("append").parquet(path)
    )
    written = spark.read.parquet(path)
    return written.join(ends, "partition", "left").where(F.col("offset") >= first).select(*written.columns)


def write_sorted_csv(df: DataFrame, path: str, order_by: list[Column] | tuple = (), columns: list[str] | None = None) -> None:
    """Export rows with a header in ``order_by`` order, ISO dates, and only
    ``columns`` (all by default; a sort key need not be exported).  Without
    ``order_by`` the rows are written in the order they have, unshuffled.

    A global sort range-partitions the rows; part files are written in range
    order, so reading the parts by name gives the rows in order.  No
    ``coalesce(1)``: the export stays parallel.  Text is written as it is:
    fields with commas, quotes or line breaks are quoted, a quote inside is
    doubled, and outer white space stays.
    """
    ordered = df.orderBy(*order_by) if order_by else df
    if columns:
        ordered = ordered.select(*columns)
    writer = ordered.write.mode("overwrite").option("header", True).option("dateFormat", "yyyy-MM-dd").option("escape", '"')
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
