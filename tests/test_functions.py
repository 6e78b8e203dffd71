"""Column functions on small made-up rows, including odd ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kassa.functions import (
    customer_key, dmy_date, encode_json, json_amount, json_fields, json_integer, json_is_object, json_iso_date,
    json_number, json_string, json_text, line_total, norm_label, order_time, plain_decimal, utc_date, utc_hour,
    weekday_name,
)


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_dmy_date_accepts_one_or_two_digits_and_rejects_impossible(spark):
    got = one_col(spark, ["5/8/2022", "05/08/2022", " 5/8/2022 ", "31/02/2023", "00/07/2023", "15/13/2022",
                          "2022-08-05", "n/a", None, "5/8/22"]).select(dmy_date("v")).collect()
    want = [dt.date(2022, 8, 5)] * 3 + [None] * 7
    assert [r[0] for r in got] == want


def test_plain_decimal_and_customer_key(spark):
    df = one_col(spark, ["7", "007", "7.0", "7.9", " 7 ", "x", None, "12,50", "1e3", "guest", "-3.5", ""])
    rows = df.select(plain_decimal("v").alias("d"), customer_key("v").alias("k")).collect()
    assert [r.k for r in rows] == [7, 7, 7, 7, 7, None, None, None, None, None, -3, None]
    assert rows[-2].d == Decimal("-3.50") and rows[7].d is None and rows[8].d is None


def test_order_time_formats_are_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = one_col(spark, ["2022-01-02 03:04:05", "2022-01-02T03:04:05.000Z", "2022-01-02", "02/01/2022", None])
        rows = df.select(
            F.unix_seconds(order_time("v")).alias("s"), utc_date(order_time("v")).alias("d"),
            utc_hour(order_time("v")).alias("h"), F.unix_seconds(order_time("v", date_only=False)).alias("s2"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = int(dt.datetime(2022, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc).timestamp())
    assert [r.s for r in rows] == [base, base, base - 3 * 3600 - 4 * 60 - 5, None, None]
    assert [r.d for r in rows][:3] == [dt.date(2022, 1, 2)] * 3
    assert [r.h for r in rows][:3] == [3, 3, 0]
    assert rows[2].s2 is None


def test_line_total_is_exact(spark):
    df = spark.createDataFrame([(15.15, 3), (None, 2), (2.5, None), (-1.25, 2)], "p double, q int")
    assert [r[0] for r in df.select(line_total("p", "q")).collect()] == [Decimal("45.45"), None, None, Decimal("-2.50")]


def test_weekday_and_labels(spark):
    assert spark.range(1).select(weekday_name(F.lit(dt.date(2022, 8, 5)))).first()[0] == "Friday"
    got = one_col(spark, [" Cedar Row ", "CEDAR ROW", "   ", None, "İzmir Istanbul"]).select(norm_label("v")).collect()
    assert [r[0] for r in got][:4] == ["cedar row", "cedar row", None, None]
    assert got[4][0].endswith("istanbul")


# Made-up message payloads for the test, covering broken and mistyped JSON.
PAYLOADS = [
    '{"a": 39.7, "b": "12", "c": NaN, "d": "NaN", "e": 7, "f": true, "g": null}',
    '{"A": 1, "a": "x"}',
    '[1, 2]',
    '{oops',
    '',
    None,
    '{"a": 2.0, "e": 2.0}',
]


def test_json_field_kinds(spark):
    df = one_col(spark, PAYLOADS).select(json_fields(F.col("v"), list("abcdefg")).alias("j"))
    rows = df.select(
        json_is_object("j").alias("obj"),
        *[json_text(F.col("j")[c]).alias(f"t{c}") for c in "abcdefg"],
        json_string(F.col("j.b")).alias("sb"), json_integer(F.col("j.e")).alias("ie"),
        json_number(F.col("j.a")).alias("na"), json_amount(F.col("j.b")).alias("ab"),
    ).collect()
    first = rows[0]
    assert first.obj and first.ta == "39.7" and first.tb == "12" and first.tc is None and first.td == "NaN"
    assert first.te == "7" and first.tf == "true" and first.tg is None
    assert first.sb == "12" and first.ie == 7 and first.na == Decimal("39.70") and first.ab == Decimal("12.00")
    assert rows[1].obj and rows[1].ta == "x"
    assert [r.obj for r in rows[2:6]] == [False, False, False, False]
    assert rows[6].ie is None and rows[6].na == Decimal("2.00")


def test_json_iso_date(spark):
    df = one_col(spark, ['{"d": "2022-08-05"}', '{"d": "05/08/2022"}', '{"d": "2023-02-31"}', '{"d": 20220805}'])
    got = df.select(json_iso_date(json_fields(F.col("v"), ["d"])["d"])).collect()
    assert [r[0] for r in got] == [dt.date(2022, 8, 5), None, None, None]


def test_encode_json_keeps_nulls_and_drops_nan(spark):
    import json

    df = spark.createDataFrame([("x", None, float("nan"), 3)], "s string, n string, p double, i int")
    text = df.select(encode_json(df)).first()[0]
    assert json.loads(text) == {"s": "x", "n": None, "p": None, "i": 3}
