"""Sessions of events per key, split by gaps, without a key in one task.

``session_window`` aggregation clusters all events of a key in one task, so a
key holding a large share of events becomes the bottleneck.  Here events are
numbered in (key, time) order with a distributed numbering, each event is
joined to its predecessor by number (an equi-join), a new session starts at a
new key or after a gap, and every event takes the number of its session's
first event through a distributed running maximum.  Sessions are then an
ordinary aggregation by that number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.operators.ranking import with_position, with_running_max


def session_starts(events: DataFrame, key: str, time: str, gap_seconds: int, tie: list[str] | None = None) -> DataFrame:
    """Add ``session`` (the position of the session's first event) to every event.

    Consecutive events of a key belong to one session while each follows the
    previous one by less than ``gap_seconds``.
    """
    order = [F.col(key).asc(), F.col(time).asc()] + [F.col(c).asc() for c in (tie or [])]
    numbered = with_position(events, order, name="_pos")
    prev = numbered.select(
        (F.col("_pos") + 1).alias("_pos"), F.col(key).alias("_prev_key"), F.col(time).alias("_prev_time")
    )
    gap = F.unix_micros(F.col(time)) - F.unix_micros(F.col("_prev_time"))
    marked = numbered.join(prev, "_pos", "left").withColumn(
        "_mark",
        F.when(
            F.col("_prev_key").isNull() | (F.col("_prev_key") != F.col(key)) | (gap >= F.lit(gap_seconds * 1_000_000)),
            F.col("_pos"),
        ),
    ).drop("_prev_key", "_prev_time")
    started = with_running_max(marked, [F.col("_pos")], "_mark", "_earlier")
    return started.withColumn("session", F.coalesce("_mark", "_earlier")).drop("_mark", "_earlier", "_pos")
