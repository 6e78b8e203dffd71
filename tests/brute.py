"""Plain-Python reference implementations used by the tests (no Spark)."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

ORDER_FIELDS = ["order_id", "created_at", "discount", "product_id", "quantity", "subtotal", "tax", "total", "customer_id"]
SHOPPING_FIELDS = ["invoice_no", "customer_id", "gender", "age", "category", "quantity", "price", "payment_method",
                   "invoice_date", "shopping_mall"]
PLAIN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


class Num(str):
    """A JSON number kept as its text."""


class NaNToken:
    pass


NAN = NaNToken()


def read(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def parse(value):
    """The JSON object of a payload with numbers as written; None if not an object."""
    if value is None:
        return None
    try:
        text = value.decode("utf-8") if isinstance(value, (bytes, bytearray)) else value
        obj = json.loads(text, parse_float=Num, parse_int=Num, parse_constant=lambda c: NAN)
    except (ValueError, UnicodeDecodeError):
        return None
    return obj if isinstance(obj, dict) else None


def as_text(v):
    if v is None or v is NAN:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, Num):
        return str(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def plain_decimal(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if not PLAIN.fullmatch(t):
        return None
    try:
        return Decimal(t)
    except InvalidOperation:
        return None


def customer_key(text):
    d = plain_decimal(text)
    return None if d is None else int(d)  # int() truncates toward zero


def amount(v):
    """A JSON number or plain decimal text."""
    if v is None or v is NAN or isinstance(v, bool):
        return None
    if isinstance(v, Num):
        return Decimal(str(v))
    if isinstance(v, str):
        return plain_decimal(v)
    return None


def order_time(text, date_only=True):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    for fmt, pat in [("%Y-%m-%d %H:%M:%S", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"),
                     ("%Y-%m-%dT%H:%M:%S.%fZ", r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z"),
                     ("%Y-%m-%d", r"\d{4}-\d{2}-\d{2}")]:
        if fmt == "%Y-%m-%d" and not date_only:
            continue
        if re.fullmatch(pat, t):
            try:
                return dt.datetime.strptime(t, fmt).replace(tzinfo=dt.timezone.utc)
            except ValueError:
                return None
    return None
