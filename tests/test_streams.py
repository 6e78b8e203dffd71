"""Stream jobs: final results against plain-Python references, and restart
behaviour with real micro-batches from staged files."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import brute as B
from kassa.plans import streams
from kassa.schemas import TOPIC_SCHEMA
from kassa.sources import read_topic_files


@pytest.fixture(params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def _utc(ts):
    return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


def _customers(tables):
    out = defaultdict(list)
    for r in B.read(f"{tables}/customer_rows.parquet"):
        out[r["id"]].append(r)
    return out


def _order_msgs(tables):
    for r in B.read(f"{tables}/order_topic.parquet"):
        yield r, B.parse(r["value"])


def _changelog_reference(tables, slot_seconds=15):
    cust = _customers(tables)
    msgs = list(_order_msgs(tables))
    t0 = min(_utc(r["timestamp"]) for r, _ in msgs)
    slot = lambda r: int((_utc(r["timestamp"]) - t0).total_seconds() * 1_000_000) // (slot_seconds * 1_000_000)
    batch_of = {s: i for i, s in enumerate(sorted({slot(r) for r, _ in msgs}))}
    per = defaultdict(lambda: None)
    touched = set()
    for r, obj in msgs:
        if obj is None:
            continue
        key = B.customer_key(B.as_text(obj.get("customer_id")))
        amt = B.amount(obj.get("total"))
        for c in cust.get(key, []):
            k = (c["source"], c["state"], batch_of[slot(r)])
            touched.add(k)
            if amt is not None:
                per[k] = (per[k] or Decimal(0)) + amt
    running, out = {}, {}
    for (s, st, b) in sorted(touched, key=lambda k: k[2]):
        add = per[(s, st, b)]
        if add is not None:
            running[(s, st)] = running.get((s, st), Decimal(0)) + add
        out[(s, st, b)] = running.get((s, st))
    return out


def test_order_archive_matches_reference(spark, tables):
    store = {r["order_id"]: tuple(r[f] for f in B.ORDER_FIELDS) for r in B.read(f"{tables}/archived_orders.parquet")}
    latest = {}
    for r, obj in _order_msgs(tables):
        if obj is None:
            continue
        fields = tuple(B.as_text(obj.get(f)) for f in B.ORDER_FIELDS)
        if fields[0] is None:
            continue
        order = (_utc(r["timestamp"]), r["partition"], r["offset"])
        if fields[0] not in latest or latest[fields[0]][0] < order:
            latest[fields[0]] = (order, fields)
    store.update({k: v[1] for k, v in latest.items()})
    got = {r["order_id"]: tuple(r[f] for f in B.ORDER_FIELDS) for r in streams.order_archive(spark, tables).collect()}
    assert got == store


def test_order_stream_dedup_matches_reference(spark, tables):
    first = {}
    for r, obj in _order_msgs(tables):
        oid = B.as_text(obj.get("order_id")) if obj else None
        if oid is None:
            continue
        order = (_utc(r["timestamp"]), r["partition"], r["offset"])
        if oid not in first or order < first[oid][0]:
            first[oid] = (order, B.as_text(obj.get("total")))
    want = {k: (v[0][1], v[0][2], v[0][0], v[1]) for k, v in first.items()}
    got = {r["order_id"]: (r["partition"], r["offset"], _utc(r["timestamp"]), r["total"]) for r in streams.order_stream_dedup(spark, tables).collect()}
    assert got == want


def test_hourly_order_totals_stream_matches_reference(spark, tables):
    groups = {}
    for r, obj in _order_msgs(tables):
        if obj is None:
            continue
        t = B.order_time(B.as_text(obj.get("created_at")))
        if t is None:
            continue
        h = t.replace(minute=0, second=0, microsecond=0)
        n, rev = groups.get(h, (0, None))
        amt = B.amount(obj.get("total"))
        groups[h] = (n + 1, rev if amt is None else (rev or Decimal(0)) + amt)
    want = {h: (h + dt.timedelta(hours=1), n, None if rev is None else rev.quantize(Decimal("0.01"))) for h, (n, rev) in groups.items()}
    got = {_utc(r["window_start"]): (_utc(r["window_end"]), r["messages"], r["revenue"]) for r in streams.hourly_order_totals_stream(spark, tables).collect()}
    assert got == want


def test_customer_order_sessions_matches_reference(spark, tables):
    events = defaultdict(list)
    for r, obj in _order_msgs(tables):
        if obj is None:
            continue
        key = B.customer_key(B.as_text(obj.get("customer_id")))
        t = B.order_time(B.as_text(obj.get("created_at")))
        if key is None or t is None:
            continue
        events[key].append((t, B.amount(obj.get("total"))))
    want = {}
    gap = dt.timedelta(minutes=30)
    for key, ev in events.items():
        ev.sort(key=lambda e: e[0])
        start = last = None
        n, rev = 0, None
        for t, a in ev + [(None, None)]:
            if start is not None and (t is None or t - last >= gap):
                want[(key, start)] = (last + gap, n, rev)
                start = None
            if t is None:
                break
            if start is None:
                start, n, rev = t, 0, None
            last = t
            n += 1
            if a is not None:
                rev = (rev or Decimal(0)) + a
    for job in (streams.customer_order_sessions, streams.order_log_sessions):
        got = {(r["customer_key"], _utc(r["session_start"])): (_utc(r["session_end"]), r["messages"], r["revenue"])
               for r in job(spark, tables).collect()}
        assert got == want, job.__name__


def test_shopping_ingest_keeps_every_message(spark, small):
    facts = streams.shopping_ingest(spark, small)
    n = len(B.read(f"{small}/shopping_topic.parquet"))
    assert facts.count() == n
    row = facts.where(F.col("total").isNotNull()).first()
    assert row["total"] == (row["price"] * row["quantity"]).quantize(Decimal("0.01"))
    assert facts.where(F.col("invoice_date").isNotNull() & F.col("day_of_week").isNull()).count() == 0


def test_enriched_order_stream_joins_every_customer_row(spark, small):
    cust = _customers(small)
    want = set()
    for r, obj in _order_msgs(small):
        if obj is None:
            continue
        key = B.customer_key(B.as_text(obj.get("customer_id")))
        for c in cust.get(key, []):
            want.add((r["partition"], r["offset"], key, c["source"], c["state"]))
    got = {(r["partition"], r["offset"], r["customer_key"], r["source"], r["state"]) for r in streams.enriched_order_stream(spark, small).collect()}
    assert got == want


# ------------------------------------------------------------ restarts with staged micro-batches

def _stage(spark, rows, folder, name, mtime):
    """Write one staged message file and set its modification time."""
    df = spark.createDataFrame(rows, TOPIC_SCHEMA)
    out = os.path.join(folder, name)
    df.coalesce(1).write.parquet(out + ".dir")
    part = [f for f in os.listdir(out + ".dir") if f.endswith(".parquet")][0]
    os.replace(os.path.join(out + ".dir", part), out)
    os.utime(out, (mtime, mtime))


def _msg(offset, value, ts):
    return (None, value.encode(), "orders", 0, offset, ts, 0)


def test_order_store_upsert_latest_batch_wins(spark, tmp_folder):
    # Made-up order messages for the test: order 7 twice, in two batches.
    inbox = os.path.join(tmp_folder, "inbox")
    os.makedirs(inbox)
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    _stage(spark, [_msg(0, '{"order_id": "7", "total": "1.00"}', t), _msg(1, '{"total": "9"}', t)], inbox, "m0.parquet", 1_000)
    _stage(spark, [_msg(2, '{"order_id": "7", "total": "2.00"}', t + dt.timedelta(seconds=1))], inbox, "m1.parquet", 2_000)
    store, quarantine, ckpt = (os.path.join(tmp_folder, p) for p in ("store", "quarantine", "ckpt"))
    base = spark.createDataFrame([("7", "0.50"), ("8", "3.00")], "order_id string, total string")
    base = base.select(*[F.col(f) if f in base.columns else F.lit(None).cast("string").alias(f) for f in B.ORDER_FIELDS])
    streams.start_order_archive(read_topic_files(spark, inbox, "m*.parquet", max_files_per_trigger=1), store, quarantine, ckpt)
    current = streams.read_order_store(spark, store, base).collect()
    assert sorted((r["order_id"], r["total"]) for r in current) == [("7", "2.00"), ("8", "3.00")]
    assert spark.read.parquet(quarantine).count() == 1
    # Compacting keeps the answer; a later batch still wins over the snapshot.
    assert streams.compact_order_store(spark, store, base) == 1
    _stage(spark, [_msg(3, '{"order_id": "8", "total": "4.00"}', t + dt.timedelta(seconds=2))], inbox, "m2.parquet", 3_000)
    streams.start_order_archive(read_topic_files(spark, inbox, "m*.parquet", max_files_per_trigger=1), store, quarantine, ckpt)
    current = streams.read_order_store(spark, store, base).collect()
    assert sorted((r["order_id"], r["total"]) for r in current) == [("7", "2.00"), ("8", "4.00")]


def test_landing_survives_restarts_without_duplicates(spark, tmp_folder):
    # Made-up raw messages for the test, landed over two runs.
    inbox = os.path.join(tmp_folder, "inbox")
    os.makedirs(inbox)
    t = dt.datetime(2024, 1, 1, 23, 59, tzinfo=dt.timezone.utc)
    _stage(spark, [_msg(0, "{}", t), (None, None, "orders", 0, 1, t + dt.timedelta(minutes=2), 0)], inbox, "m0.parquet", 1_000)
    landed, ckpt = os.path.join(tmp_folder, "landed"), os.path.join(tmp_folder, "ckpt")
    streams.start_order_landing(read_topic_files(spark, inbox, "m*.parquet"), landed, ckpt)
    _stage(spark, [_msg(2, "[1]", t)], inbox, "m1.parquet", 2_000)
    streams.start_order_landing(read_topic_files(spark, inbox, "m*.parquet"), landed, ckpt)
    streams.start_order_landing(read_topic_files(spark, inbox, "m*.parquet"), landed, ckpt)
    rows = sorted((r["offset"], r["value"], str(r["arrival_date"])) for r in spark.read.parquet(landed).collect())
    assert rows == [(0, "{}", "2024-01-01"), (1, None, "2024-01-02"), (2, "[1]", "2024-01-01")]


def _shopping_msgs(tables):
    from test_messages import _shopping_fields

    for r in B.read(f"{tables}/shopping_topic.parquet"):
        yield r, dict(zip(B.SHOPPING_FIELDS, _shopping_fields(B.parse(r["value"]))))


def test_sliding_mall_sales_matches_reference(spark, tables):
    groups = {}
    for r, f in _shopping_msgs(tables):
        ts = _utc(r["timestamp"])
        mall = (f["shopping_mall"] or "").strip(" \t\n\r\f\v").lower() or None
        rev = f["price"] * f["quantity"] if f["price"] is not None and f["quantity"] is not None else None
        q = ts.replace(minute=ts.minute - ts.minute % 15, second=0, microsecond=0)
        for k in range(4):
            start = q - dt.timedelta(minutes=15 * k)
            n, total = groups.get((start, mall), (0, None))
            groups[(start, mall)] = (n + 1, total if rev is None else (total or Decimal(0)) + rev)
    want = {k: (k[0] + dt.timedelta(hours=1), n, t) for k, (n, t) in groups.items()}
    got = {(_utc(r["window_start"]), r["mall"]): (_utc(r["window_end"]), r["messages"], r["revenue"])
           for r in streams.sliding_mall_sales_stream(spark, tables).collect()}
    assert got == want


def test_shopping_stream_dedup_matches_reference(spark, tables):
    first = {}
    for r, f in _shopping_msgs(tables):
        if f["invoice_no"] is None:
            continue
        order = (_utc(r["timestamp"]), r["partition"], r["offset"])
        if f["invoice_no"] not in first or order < first[f["invoice_no"]][0]:
            first[f["invoice_no"]] = (order, (r["partition"], r["offset"], f["customer_id"], f["quantity"], f["price"],
                                              f["invoice_date"], f["shopping_mall"]))
    want = {k: v[1] for k, v in first.items()}
    cols = ["partition", "offset", "customer_id", "quantity", "price", "invoice_date", "shopping_mall"]
    got = {r["invoice_no"]: tuple(r[c] for c in cols) for r in streams.shopping_stream_dedup(spark, tables).collect()}
    assert got == want


def test_mall_running_sales_matches_reference(spark, tables):
    totals = {}
    for r, f in _shopping_msgs(tables):
        mall = (f["shopping_mall"] or "").strip(" \t\n\r\f\v").lower() or None
        rev = f["price"] * f["quantity"] if f["price"] is not None and f["quantity"] is not None else None
        n, t = totals.get(mall, (0, None))
        totals[mall] = (n + 1, t if rev is None else (t or Decimal(0)) + rev)
    got = {r["mall"]: (r["receipts"], r["revenue"]) for r in streams.mall_running_sales(spark, tables).collect()}
    assert got == totals


def test_hourly_windows_in_append_mode_are_emitted_once_after_the_allowance(spark, tmp_folder):
    # Made-up order messages for the test, created at 10:05, 10:40 and then 12:30 the same day.
    inbox = os.path.join(tmp_folder, "inbox")
    os.makedirs(inbox)
    t = dt.datetime(2024, 1, 1, 10, 5, tzinfo=dt.timezone.utc)
    _stage(spark, [_msg(0, '{"created_at": "2024-01-01 10:05:00", "total": 1}', t),
                   _msg(1, '{"created_at": "2024-01-01 10:40:00", "total": "2.50"}', t)], inbox, "m0.parquet", 1_000)
    _stage(spark, [_msg(2, '{"created_at": "2024-01-01 12:30:00", "total": 4}', t)], inbox, "m1.parquet", 2_000)
    log, ckpt = os.path.join(tmp_folder, "log"), os.path.join(tmp_folder, "ckpt")
    from kassa.streaming import run_to_keyed_log

    stream = read_topic_files(spark, inbox, "m*.parquet", max_files_per_trigger=1)
    run_to_keyed_log(streams.hourly_order_totals(stream, allowance="1 hour"), log, ckpt, output_mode="append")
    rows = [(r["batch_id"], _utc(r["window_start"]).hour, r["messages"], r["revenue"]) for r in spark.read.parquet(log).collect()]
    # The 10:00 window closes once the watermark (12:30 - 1 hour) passes 11:00; 12:00 stays open.
    assert rows and all(h == 10 for _, h, _, _ in rows)
    assert [(n, rev) for _, _, n, rev in rows] == [(2, Decimal("3.50"))]


def test_dedup_with_retention_drops_later_copies(spark, tmp_folder):
    # Made-up order messages for the test: order 5 re-sent in a later batch, order 6 once.
    inbox = os.path.join(tmp_folder, "inbox")
    os.makedirs(inbox)
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    _stage(spark, [_msg(0, '{"order_id": "5", "total": "1.00"}', t), _msg(1, '{"order_id": 6, "total": 2}', t)], inbox, "m0.parquet", 1_000)
    _stage(spark, [_msg(2, '{"order_id": "5", "total": "9.00"}', t + dt.timedelta(hours=1))], inbox, "m1.parquet", 2_000)
    out, ckpt = os.path.join(tmp_folder, "out"), os.path.join(tmp_folder, "ckpt")
    from kassa.streaming import run_to_keyed_log

    stream = read_topic_files(spark, inbox, "m*.parquet", max_files_per_trigger=1)
    run_to_keyed_log(streams.first_order_messages(stream, retention="14 days"), out, ckpt, output_mode="append")
    got = sorted((r["order_id"], r["offset"], r["total"]) for r in spark.read.parquet(out).collect())
    assert got == [("5", 0, "1.00"), ("6", 1, "2")]


def test_shopping_ingest_rows_match_reference(spark, tables):
    from collections import Counter

    want = Counter()
    for r, f in _shopping_msgs(tables):
        total = None if f["price"] is None or f["quantity"] is None else (f["price"] * f["quantity"]).quantize(Decimal("0.01"))
        day = f["invoice_date"].strftime("%A") if f["invoice_date"] else None
        want[tuple(f[c] for c in B.SHOPPING_FIELDS) + (total, day)] += 1
    facts = streams.shopping_ingest(spark, tables)
    got = Counter(tuple(r[c] for c in B.SHOPPING_FIELDS) + (r["total"], r["day_of_week"]) for r in facts.collect())
    assert got == want
    assert facts.where(F.col("batch_id").isNull()).count() == 0


def test_order_message_landing_keeps_every_message(spark, tables):
    want = {(r["partition"], r["offset"]): (_utc(r["timestamp"]), None if r["value"] is None else r["value"].decode("utf-8"),
                                             _utc(r["timestamp"]).date())
            for r in B.read(f"{tables}/order_topic.parquet")}
    got = {(r["partition"], r["offset"]): (_utc(r["timestamp"]), r["value"], r["arrival_date"])
           for r in streams.order_message_landing(spark, tables).collect()}
    assert got == want


def test_session_windows_stream_emits_closed_sessions(spark, tmp_folder):
    # Made-up order messages for the test: customer 1 orders at 10:00 and 10:20, then at 13:00.
    inbox = os.path.join(tmp_folder, "inbox")
    os.makedirs(inbox)
    t = dt.datetime(2024, 1, 1, 10, tzinfo=dt.timezone.utc)
    _stage(spark, [_msg(0, '{"customer_id": 1, "created_at": "2024-01-01 10:00:00", "total": 1}', t),
                   _msg(1, '{"customer_id": "1", "created_at": "2024-01-01 10:20:00", "total": "2"}', t)], inbox, "m0.parquet", 1_000)
    _stage(spark, [_msg(2, '{"customer_id": 1, "created_at": "2024-01-01 13:00:00", "total": 4}', t)], inbox, "m1.parquet", 2_000)
    from kassa.streaming import run_to_keyed_log

    stream = read_topic_files(spark, inbox, "m*.parquet", max_files_per_trigger=1)
    log, ckpt = os.path.join(tmp_folder, "log"), os.path.join(tmp_folder, "ckpt")
    run_to_keyed_log(streams.order_sessions(stream, gap_seconds=1800, allowance="1 hour"), log, ckpt, output_mode="append")
    rows = [(r["customer_key"], _utc(r["session_start"]).hour, _utc(r["session_end"]).minute, r["messages"], r["revenue"])
            for r in spark.read.parquet(log).collect()]
    # The 10:00-10:50 session closes once the watermark (13:00 - 1 hour) passes it; 13:00 stays open.
    assert rows == [(1, 10, 50, 2, Decimal("3.00"))]


def test_enriched_stream_restart_writes_nothing_twice(spark, small, tmp_folder):
    out, ckpt = os.path.join(tmp_folder, "out"), os.path.join(tmp_folder, "ckpt")
    customers = spark.read.parquet(f"{small}/customer_rows.parquet")
    for _ in range(2):
        streams.start_enriched_orders(read_topic_files(spark, small, "order_topic.parquet"), customers, out, ckpt)
    first = spark.read.parquet(out).count()
    assert first == streams.enriched_order_stream(spark, small).count()


def test_orders_exactly_one_gap_apart_start_a_new_session(spark):
    # Made-up order messages for the test: 10:00, 10:30 (exactly one gap later), 10:59:59.
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [_msg(i, '{"customer_id": 5, "created_at": "2024-01-01 %s", "total": 1}' % c, t)
            for i, c in enumerate(["10:00:00", "10:30:00", "10:59:59"])]
    sessions = streams.order_sessions(spark.createDataFrame(rows, TOPIC_SCHEMA)).collect()
    got = sorted((_utc(r["session_start"]).strftime("%H:%M:%S"), _utc(r["session_end"]).strftime("%H:%M:%S"), r["messages"]) for r in sessions)
    assert got == [("10:00:00", "10:30:00", 1), ("10:30:00", "11:29:59", 2)]


def test_order_archive_compacts_on_schedule(spark, tmp_folder):
    # Made-up order messages for the test, one file per micro-batch.
    inbox = os.path.join(tmp_folder, "inbox")
    os.makedirs(inbox)
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    for i in range(3):
        _stage(spark, [_msg(i, '{"order_id": "%d", "total": "1.00"}' % (i % 2), t + dt.timedelta(seconds=i))], inbox, f"m{i}.parquet", 1_000 + i)
    store = os.path.join(tmp_folder, "store")
    stream = read_topic_files(spark, inbox, "m*.parquet", max_files_per_trigger=1)
    streams.start_order_archive(stream, store, os.path.join(tmp_folder, "q"), os.path.join(tmp_folder, "ck"), compact_every=2)
    assert os.path.isdir(os.path.join(tmp_folder, "store.snapshots", "upto=1"))
    current = sorted((r["order_id"], r["total"]) for r in streams.read_order_store(spark, store, None).collect())
    assert current == [("0", "1.00"), ("1", "1.00")]
