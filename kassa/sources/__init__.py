"""Readers: tables, CSV exports and message topics (Kafka or staged files)."""

from kassa.sources.tables import read_csv, read_csv_positional, read_table
from kassa.sources.topics import read_topic, read_topic_files, read_topic_table, stream_topic_table

__all__ = ["read_csv", "read_csv_positional", "read_table", "read_topic", "read_topic_files", "read_topic_table", "stream_topic_table"]
