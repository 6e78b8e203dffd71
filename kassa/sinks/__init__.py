"""Writers: relational tables, keyed stores, console, topics and CSV exports."""

from kassa.sinks.writers import (
    compact_keyed_store, read_keyed_store, show_batch, stamp_batch_id, stamp_processed_at, write_batch_partition, write_console,
    write_jdbc, write_keyed_table, write_sorted_csv, write_topic, write_topic_files,
)

__all__ = [
    "compact_keyed_store", "read_keyed_store", "show_batch", "stamp_batch_id", "stamp_processed_at", "write_batch_partition", "write_console",
    "write_jdbc", "write_keyed_table", "write_sorted_csv", "write_topic", "write_topic_files",
]
