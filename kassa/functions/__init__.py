"""Column expressions shared by all jobs: text clean-up, number and date
reading, JSON field extraction.  Each returns a ``Column`` built from Spark's
built-in functions, so it stays inside whole-stage code generation."""

from kassa.functions.text import clean_text, norm_label
from kassa.functions.numbers import customer_key, integer_value, line_total, plain_decimal
from kassa.functions.dates import (
    dmy_date, hour_start, month_text, order_time, utc_date, utc_hour, weekday_name,
)
from kassa.functions.json import (
    decode_payload, encode_json, json_amount, json_fields, json_integer, json_is_object, json_iso_date,
    json_kind, json_number, json_string, json_text,
)

__all__ = [
    "clean_text", "norm_label", "customer_key", "integer_value", "line_total", "plain_decimal",
    "dmy_date", "hour_start", "month_text", "order_time", "utc_date", "utc_hour", "weekday_name",
    "decode_payload", "encode_json", "json_amount", "json_fields", "json_integer", "json_is_object",
    "json_iso_date", "json_kind", "json_number", "json_string", "json_text",
]
