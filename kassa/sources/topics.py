"""Message topics as tables and streams.

Production reads Kafka (``read_topic``).  The same envelope columns (key,
value, topic, partition, offset, timestamp, timestampType) can be staged as
Parquet files, which ``read_topic_files`` streams and ``read_topic_table``
reads as a bounded table; every downstream operator only sees the envelope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kassa.config import table_path
from kassa.schemas import TOPIC_SCHEMA

FILES_PER_BATCH = 256  # part files that one micro-batch of a stored topic takes at most


def read_topic(
    spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to one Kafka topic as an unbounded table (needs the Kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
        .option("minPartitions", str(spark.sparkContext.defaultParallelism))
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def read_topic_files(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream staged message files (Parquet with the Kafka envelope) from ``folder``.

    Files whose names match ``pattern`` are taken in modification-time order;
    ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_topic_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the stored topic ``name``, whether it is one file or a folder of part files."""
    return read_topic_files(spark, table_path(tables_dir, name) + "*", max_files_per_trigger=max_files_per_trigger)


def read_topic_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A topic's messages as a bounded table (for audits and replays)."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(table_path(tables_dir, name))
