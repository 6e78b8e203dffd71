"""Repaired messages, the dashboard rollup and the repurchase model, against plain-Python references."""

import datetime as dt
import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute as B
from kassa.plans import  repairs, rollups
from kassa.plans.views import parsed_shopping_messages
from kassa.schemas import SHOPPING_FIELDS, TOPIC_SCHEMA
from kassa.sources import read_topic_files


@pytest.fixture(params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def date(text):
    for form, pattern in (("%Y-%m-%d", r"\d{4}-\d\d-\d\d"), ("%d/%m/%Y", r"\d{1,2}/\d{1,2}/\d{4}")):
        if re.fullmatch(pattern, text):
            try:
                return dt.datetime.strptime(text, form).date()
            except ValueError:
                return None
    return None


def repaired(message):
    def value(name):
        keys = [name] if name in message else sorted(k for k in message if k.isascii() and k.lower() == name)
        return message[keys[0]] if keys else None

    out = []
    for name in SHOPPING_FIELDS:
        v = value(name)
        if name in ("age", "quantity"):
            number = B.amount(v)
            v = int(number) if number is not None and number == int(number) else None
        elif name == "price":
            number = B.amount(v)
            v = None if number is None else number.quantize(Decimal("0.01"), ROUND_HALF_UP)
        elif not isinstance(v, str) or isinstance(v, B.Num):
            v = None
        elif name == "invoice_date":
            v = date(v.strip())
        out.append(v)
    return tuple(out)


def as_topic(spark, texts, folder):
    rows = [(None, bytearray(t.encode()), "shopping", 0, i, dt.datetime(2024, 1, 1), 0) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(f"{folder}/shopping_topic.parquet")


def test_repair_of_odd_values(spark, tmp_folder):
    # Made-up messages.
    texts = [
        '{"AGE": 31, "Age": 30, "age ": 1, "quantity": "2.0", "price": " 1.005 ", "invoice_date": " 5/8/2022 ", "gender": 7, "İnvoice_no": "x"}',
        '{"age": null, "Age": 30, "quantity": 2.5, "price": NaN, "invoice_date": "31/02/2023", "category": " a ", "extra": {"b": 1}}',
        '{"age": "99999999999", "quantity": -1.0, "price": "1,5", "invoice_no": "I1", "INVOICE_NO": "I2", "shopping_mall": ""}',
        '{"age": true, "quantity": [1], "price": "1e3", "invoice_date": "2022-08-05 "}', '{"age": 2e0, "quantity": "+3", "price": 12}', '{"age"', "[1]",
    ]
    as_topic(spark, texts, tmp_folder)
    got = {r.offset: tuple(r)[2:] for r in repairs.shopping_message_repair(spark, tmp_folder).collect()}
    expected = {i: list(repaired(B.parse(t))) for i, t in enumerate(texts[:5])}
    expected[2][3] = None  # too large for an int
    assert got == {i: tuple(row) for i, row in expected.items()} and got[0][3] == 31 and got[0][5] == 2 and got[4][3] == 2


def rollup_of(rows):
    sums = defaultdict(lambda: [0, None, None, set()])
    for r in rows:
        if r.invoice_date is None:
            continue
        mall = (r.shopping_mall or "").strip(" \t\n\r\f\v").lower() or None
        for period, start in (("day", r.invoice_date), ("month", r.invoice_date.replace(day=1)), ("year", r.invoice_date.replace(month=1, day=1))):
            s = sums[mall, period, start]
            s[0] += 1
            s[1] = s[1] if r.quantity is None else (s[1] or 0) + r.quantity
            s[2] = s[2] if r.quantity is None or r.price is None else (s[2] or 0) + r.price * r.quantity
            s[3].add(r.customer_id)
    return {key: (n, units, revenue, len(who - {None})) for key, (n, units, revenue, who) in sums.items()}


@pytest.mark.parametrize("stops", [1, 3])
def test_rollup_is_kept_up_to_date(spark, tables, tmp_folder, stops):
    topic = spark.read.parquet(f"{tables}/shopping_topic.parquet")
    arrived = topic.where("false")
    for i in range(stops):  # each run goes on from the checkpoint of the one before
        part = topic.where(F.pmod("offset", F.lit(stops)) == i)
        part.write.mode("append").parquet(f"{tmp_folder}/topic")
        arrived = arrived.union(part)
        rollups.start_mall_rollup(read_topic_files(spark, f"{tmp_folder}/topic"), f"{tmp_folder}/rollup", f"{tmp_folder}/checkpoint")
        expected = rollup_of(parsed_shopping_messages(arrived).collect())
        got = {tuple(r)[:3]: tuple(r)[3:] for r in rollups.read_mall_rollup(spark, f"{tmp_folder}/rollup").collect()}
        assert got.keys() == expected.keys() and all(got[k][:3] == expected[k][:3] for k in got)
        assert all(abs(got[k][3] - expected[k][3]) <= (0 if expected[k][3] <= 100 else 0.1 * expected[k][3]) for k in got)


def test_a_batch_run_again_counts_once(spark, small, tmp_folder, monkeypatch):
    runs = []
    monkeypatch.setattr(rollups, "run_micro_batches", lambda stream, update, *_, **__: runs.append((stream, update)))
    rollups.start_mall_rollup(spark.read.parquet(f"{small}/shopping_topic.parquet"), f"{tmp_folder}/rollup", "")
    batch, update = runs[0]
    for batch_id in (0, 1, 1, 1):
        update(batch, batch_id)
    total = rollups.read_mall_rollup(spark, f"{tmp_folder}/rollup").where("period = 'year'").agg(F.sum("messages")).first()[0]
    assert total == 2 * batch.where("invoice_date is not null").count()


def area(scores, labels):
    ranks = np.unique(scores, return_inverse=True, return_counts=True)
    middle = np.cumsum(ranks[2]) - (ranks[2] - 1) / 2
    hits = labels.sum()
    return (middle[ranks[1]][labels].sum() - hits * (hits + 1) / 2) / (hits * (~labels).sum())
