"""Late and corrected orders and silent customers: real streams against plain-Python references, with restarts."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute as B
from kassa.streaming.silences import merge_times


@pytest.fixture(params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def utc(time):
    return time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)


def timed(rows):
    for r in rows:
        order = B.parse(r["value"])
        if order is not None:
            yield r, order, B.order_time(B.as_text(order.get("created_at")))


def parts(spark, tables, folder, count):
    """Append the order topic to ``folder`` part by part, in the order of arrival."""
    topic = spark.read.parquet(f"{tables}/order_topic.parquet")
    rows = sorted(B.read(f"{tables}/order_topic.parquet"), key=lambda r: r["timestamp"])
    ends = [utc(rows[len(rows) * i // count]["timestamp"]) for i in range(1, count)]
    edges = [dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc), *ends, dt.datetime(2200, 1, 1, tzinfo=dt.timezone.utc)]
    for start, stop in zip(edges, edges[1:]):
        topic.where((F.col("timestamp") >= start) & (F.col("timestamp") < stop)).coalesce(1).write.mode("append").parquet(folder)
        yield [r for r in rows if start <= utc(r["timestamp"]) < stop]


def expected_alerts(rows, limit=dt.timedelta(days=90)):
    orders = defaultdict(list)
    for _, order, time in timed(rows):
        customer = B.customer_key(B.as_text(order.get("customer_id")))
        if time and customer is not None:
            orders[customer].append(time)
    clock = max(t for times in orders.values() for t in times)
    for customer, times in orders.items():
        times.sort()
        for i, (time, later) in enumerate(zip(times, [*times[1:], clock]), 1):
            if later - time > limit:
                yield customer, time, time + limit, i


def expected_followups(rows):
    orders = defaultdict(list)
    for r, order, _ in timed(rows):
        if (key := B.as_text(order.get("order_id"))) is not None:
            orders[key].append((utc(r["timestamp"]), r["partition"], r["offset"], B.as_text(order.get("customer_id")), B.amount(order.get("total"))))
    for key, sent in orders.items():
        sent.sort(key=lambda m: m[:3])
        opened, _, _, customer, amount = sent[0]
        if amount is None:
            priced = next((m for m in sent if m[4] is not None), None)
            settled = priced is not None and priced[0] - opened <= dt.timedelta(days=3)
            yield (key, customer, opened, priced[0], priced[4].quantize(Decimal("0.01"), ROUND_HALF_UP)) if settled else (key, customer, opened, None, None)


def followups(df):
    return Counter((r.order_id, r.customer_id, utc(r.opened_at), r.settled_at and utc(r.settled_at), r.total) for r in df.collect())


def test_spells_are_the_same_in_any_order():
    times = np.random.default_rng(2).integers(0, 400, 60)
    whole = merge_times([], *np.unique(times, return_counts=True), 9)
    spells = []
    for some in np.array_split(times, 7):
        spells = merge_times(spells, *np.unique(some, return_counts=True), 9)
    assert spells == whole and sum(n for *_, n in whole) == 60 and len(whole) > 1
