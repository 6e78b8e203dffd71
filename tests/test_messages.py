"""Message-log jobs against plain-Python references on the small and odd tables."""

import datetime as dt
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

import brute as B

SCALES = ["small", "odd"]


@pytest.fixture(params=SCALES)
def tables(request):
    return request.getfixturevalue(request.param)


def _messages(tables, name):
    return B.read(f"{tables}/{name}.parquet")


def _utc(ts):
    return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


def _shopping_fields(obj):
    def integer(v):
        if isinstance(v, B.Num) and re.fullmatch(r"-?[0-9]+", v) and -2**31 <= int(v) < 2**31:
            return int(v)
        return None

    def price(v):
        if isinstance(v, B.Num):
            return Decimal(str(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        return None

    def text(v):
        return v if isinstance(v, str) and not isinstance(v, B.Num) else None

    def date(v):
        if text(v) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
            try:
                return dt.date.fromisoformat(v)
            except ValueError:
                return None
        return None

    kinds = {"age": integer, "quantity": integer, "price": price, "invoice_date": date}
    return tuple((kinds.get(f, text))(obj.get(f)) if obj else None for f in B.SHOPPING_FIELDS)


def _order_reason(value):
    obj = B.parse(value)
    if obj is None:
        return "unparseable"
    if B.as_text(obj.get("order_id")) is None:
        return "no_order_id"
    t = obj.get("total")
    if not (isinstance(t, B.Num) or (isinstance(t, str) and B.plain_decimal(t) is not None)):
        return "bad_total"
    c = obj.get("customer_id")
    if not (isinstance(c, B.Num) or (isinstance(c, str) and B.plain_decimal(c) is not None)):
        return "bad_customer"
    return None


def _shopping_reason(value):
    obj = B.parse(value)
    if obj is None:
        return "unparseable"
    if any(f not in obj for f in B.SHOPPING_FIELDS):
        return "missing_field"
    for f in B.SHOPPING_FIELDS:
        v = obj[f]
        if v is None:
            continue
        if f in ("age", "quantity"):
            ok = isinstance(v, B.Num) and re.fullmatch(r"-?[0-9]+", v) is not None
        elif f == "price":
            ok = isinstance(v, B.Num)
        elif f == "invoice_date":
            ok = _shopping_fields({"invoice_date": v})[8] is not None
        else:
            ok = isinstance(v, str) and not isinstance(v, B.Num)
        if not ok:
            return "bad_type"
    if any(k not in B.SHOPPING_FIELDS for k in obj):
        return "unknown_key"
    return None


def _order_versions(tables):
    by_id = defaultdict(list)
    for r in _messages(tables, "order_topic"):
        obj = B.parse(r["value"])
        fields = tuple(B.as_text(obj.get(f)) if obj else None for f in B.ORDER_FIELDS)
        if fields[0] is not None:
            by_id[fields[0]].append(((_utc(r["timestamp"]), r["partition"], r["offset"]), fields))
    for v in by_id.values():
        v.sort(key=lambda x: x[0])
    return by_id


def test_parsers_read_a_non_utf8_payload_as_no_object(spark):
    from kassa.operators.records import parse_json_strings, parse_json_typed

    # Made-up payloads for the test: the second has a broken UTF-8 byte.
    df = spark.createDataFrame([(b'{"a": "x"}',), (b'{"a": "x\xff"}',)], "value binary")
    typed = parse_json_typed(df, {"a": "string"}).collect()
    text = parse_json_strings(df, ["a"]).collect()
    assert [(r.is_object, r.a) for r in typed] == [(True, "x"), (False, None)]
    assert [(r.is_object, r.a) for r in text] == [(True, "x"), (False, None)]
