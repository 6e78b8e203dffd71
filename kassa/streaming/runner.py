"""Running streams in micro-batches.

``run_micro_batches`` hands every micro-batch and its epoch id to a batch
writer.  Every query has its own checkpoint, so a restart resumes from the
last committed offsets and state; writers are idempotent per epoch id, so the
batch a crash interrupted is rewritten, not duplicated.  With no trigger the
query processes what is available and stops (``availableNow``), which is how
bounded replays and tests run; production passes ``"15 seconds"`` and the
like.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kassa.sinks import read_keyed_store, write_batch_partition


def run_micro_batches(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
    trigger: str | None = None, output_mode: str = "update", query_name: str | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Start ``stream`` with ``handler(batch_df, batch_id)`` per micro-batch."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    query = writer.start()
    if wait and not trigger:
        query.awaitTermination()
    return query


def fan_out(queries: list[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait for several queries fed by one source; any failure surfaces.

    Each query keeps its own offsets and state.  An exception in any of them is
    raised here at once, however long the others keep running.  After
    ``timeout_s`` seconds the queries still running are left to run.
    """
    running, began = list(queries), time.monotonic()
    while running and (timeout_s is None or time.monotonic() - began < timeout_s):
        for q in [q for q in running if not q.isActive]:
            if (err := q.exception()) is not None:
                raise RuntimeError(f"stream {q.name or q.id} failed: {err}")
            running.remove(q)
        time.sleep(0.1 if running else 0)


def run_to_keyed_log(
    stream: DataFrame, path: str, checkpoint: str, trigger: str | None = None, output_mode: str = "update",
) -> StreamingQuery:
    """Write each micro-batch's rows to ``path/batch_id=N`` (replay-safe)."""

    def handler(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, path, batch_id)

    return run_micro_batches(stream, handler, checkpoint, trigger=trigger, output_mode=output_mode)


def read_batch_log(spark, path: str, keys: list[str], schema=None) -> DataFrame:
    """The latest row per key over a batch log written by ``run_to_keyed_log``."""
    return read_keyed_store(spark, path, keys, [F.col("batch_id")], schema=schema).drop("batch_id")



def running_totals(stream: DataFrame, keys: list[str], measure: str, alias: str = "total", result_type: str | None = None) -> DataFrame:
    """Running sum of ``measure`` per group as streaming state that never
    expires; in update mode each trigger emits the cumulative totals of only
    the groups it touched."""
    from kassa.operators.aggregates import sum_by

    return sum_by(stream, keys, measure, alias, result_type)
