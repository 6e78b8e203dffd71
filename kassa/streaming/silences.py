"""Noticing in a stream that a key has fallen silent."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kassa.streaming.slices import pack, slice_of, unpack

# Functions of this module run inside Spark tasks; ship them by value so that
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAY_MS = 86_400_000


def merge_times(spells: list[tuple[int, int, int]], times: np.ndarray, counts: np.ndarray, limit: int) -> list[tuple[int, int, int]]:
    """Spells ``first, last, events`` in which no two events in a row lie more than ``limit`` apart, with new events added."""
    merged: list[tuple[int, int, int]] = []
    for first, last, n in sorted([*spells, *zip(times.tolist(), times.tolist(), counts.tolist())]):
        if merged and first - merged[-1][1] <= limit:
            start, end, before = merged.pop()
            first, last, n = start, max(end, last), before + n
        merged.append((first, last, n))
    return merged


def spell_table(past: dict[int, int], spells: dict[int, list[tuple[int, int, int]]]) -> pa.Table:
    """Rows ``key, first, last, events``: the spells of each key, and its events before them in a row without times."""
    rows = [(k, None, None, n) for k, n in past.items()] + [(k, *s) for k, some in spells.items() for s in some]
    columns = zip(*rows) if rows else [[]] * 4
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["key", "first", "last", "events"])


def read_spells(table: pa.Table) -> tuple[dict[int, int], dict[int, list[tuple[int, int, int]]]]:
    """What ``spell_table`` was made of."""
    past, spells = {}, {}
    for k, first, last, n in zip(*(c.to_pylist() for c in table.columns)):
        if first is None:
            past[k] = n
        else:
            spells.setdefault(k, []).append((first, last, n))
    return past, spells


def silences(events: DataFrame, key: str, time: str, limit_days: int, allowance: str) -> DataFrame:
    """``key, last_event, alert_at, events`` for each time that a key has no event for more than ``limit_days``.

    A silence is reported as soon as the watermark, which trails the latest
    event time by ``allowance``, has passed its limit, whether or not the key ever
    returns.  ``events`` counts those of the key up to ``last_event``.  Events may
    arrive in any order within the allowance.  The state of a key is its number
    of events and one spell for each silence that can't be judged yet.
    """
    limit = limit_days * DAY_MS

    def watch(group: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if pd.isna(group[0]):
            return
        past, spells = read_spells(unpack(state.get[0])) if state.exists else ({}, {})
        if not state.hasTimedOut:
            for batch in batches:
                counts = batch.groupby(["key", "ms"]).size()
                keys, times = (counts.index.get_level_values(c).to_numpy() for c in ("key", "ms"))
                starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
                for k, a, b in zip(keys[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(keys)]):
                    spells[k] = merge_times(spells.get(k, []), times[a:b], counts.to_numpy()[a:b], limit)
        watermark, alerts = state.getCurrentWatermarkMs(), []
        for k, open_spells in spells.items():
            while open_spells and open_spells[0][1] + limit < watermark:
                _, last, n = open_spells.pop(0)
                past[k] = past.get(k, 0) + n
                alerts.append((k, last, past[k]))
        state.update((pack(spell_table(past, spells)),))
        if ends := [s[0][1] for s in spells.values() if s]:
            state.setTimeoutTimestamp(min(ends) + limit)
        if alerts:
            yield pd.DataFrame(alerts, columns=["key", "ms", "events"])

    events = events.withWatermark(time, allowance).select(
        slice_of(key).alias("slice"), F.coalesce(key, F.lit(0)).cast("long").alias("key"), time, F.unix_millis(time).alias("ms")
    )
    found = events.groupBy("slice").applyInPandasWithState(
        watch, "key long, ms long, events long", "spells binary", "append", GroupStateTimeout.EventTimeTimeout,
    )
    return found.select(
        F.col("key").alias(key), F.timestamp_millis("ms").alias("last_event"), F.timestamp_millis(F.col("ms") + limit).alias("alert_at"), "events"
    )
