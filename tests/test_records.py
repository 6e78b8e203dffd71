"""Record operators and the CSV pipelines, on small made-up rows."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kassa.operators.aggregates import sum_by
from kassa.operators.joins import join_dimension
from kassa.operators.ranking import first_n, number_rows, sort_by_date
from kassa.operators.records import coerce_numeric, flatten_record, parse_day_first_date, parse_json_strings, parse_json_typed
from kassa.plans import datasets
from kassa.schemas import SHOPPING_FIELDS
from kassa.sinks import compact_keyed_store, read_keyed_store, write_keyed_table


def test_flatten_record(spark):
    df = spark.createDataFrame([(1, (2, "x"))], "k int, r struct<a:int,b:string>")
    assert flatten_record(df, "r").columns == ["a", "b"]
    assert flatten_record(df, "r", keep=["k"]).first().asDict() == {"k": 1, "a": 2, "b": "x"}


def test_parse_json_typed_edge_cases(spark):
    # Made-up receipt payloads for the test: broken, mistyped and oddly keyed ones.
    values = ['{"age": 31, "price": 15.155, "invoice_date": "2022-08-05", "gender": "F"}',
              '{"age": "31", "price": "15.15", "invoice_date": "05/08/2022", "gender": 7}',
              '{"age": 2.0, "Price": 1, "extra": 1}', '{oops', '', None, '[1]']
    df = spark.createDataFrame([(v,) for v in values], "value string")
    rows = parse_json_typed(df, {"age": "integer", "price": "number", "invoice_date": "iso_date", "gender": "string"}).collect()
    assert (rows[0].age, rows[0].price, rows[0].invoice_date, rows[0].gender) == (31, Decimal("15.16"), dt.date(2022, 8, 5), "F")
    assert (rows[1].age, rows[1].price, rows[1].invoice_date, rows[1].gender) == (None, None, None, None)
    assert (rows[2].age, rows[2].price, rows[2].is_object) == (None, None, True)
    assert [r.is_object for r in rows[3:]] == [False, False, False, False]


def test_parse_json_strings_numbers_as_written(spark):
    # Made-up order payloads for the test.
    df = spark.createDataFrame([('{"a": 7, "b": 12.50, "c": NaN, "d": "NaN", "e": true}',)], "value string")
    r = parse_json_strings(df, ["a", "b", "c", "d", "e"]).first()
    assert (r.a, r.b, r.c, r.d, r.e) == ("7", "12.50", None, "NaN", "true")


def test_parse_day_first_date_strict_and_lenient(spark):
    df = spark.createDataFrame([("5/8/2022",), ("05/08/2022",), (None,), ("31/02/2022",)], "d string")
    lenient = [r.d for r in parse_day_first_date(df, "d", strict=False).collect()]
    assert lenient == [dt.date(2022, 8, 5), dt.date(2022, 8, 5), None, None]
    valid = spark.createDataFrame([("5/8/2022",), (None,)], "d string")
    assert [r.d for r in parse_day_first_date(valid, "d").collect()] == [dt.date(2022, 8, 5), None]
    with pytest.raises(PySparkException):
        parse_day_first_date(df, "d").collect()


def test_coerce_numeric_and_join_dimension(spark):
    facts = spark.createDataFrame([(k, "1.00") for k in ["7", "007", "7.0", "7.9", "x", None]], "customer_id string, total string")
    typed = coerce_numeric(facts, {"customer_id": "key", "total": "decimal(28,6)"})
    dim = spark.createDataFrame([(7, "a"), (7, "b"), (8, "c")], "ID long, source string")
    joined = join_dimension(typed, dim, "customer_id", "ID")
    assert joined.count() == 8
    assert {r.source for r in joined.collect()} == {"a", "b"}


def test_sum_by_skips_bad_values(spark):
    df = spark.createDataFrame([("g", "1.5"), ("g", "abc"), ("g", None), (None, None)], "k string, total string")
    typed = coerce_numeric(df, {"total": "decimal(28,6)"})
    got = {r.k: r.s for r in sum_by(typed, ["k"], "total", "s").collect()}
    assert got == {"g": Decimal("1.500000"), None: None}


def test_sort_number_and_first_n(spark):
    rows = [("b", dt.date(2022, 1, 2)), ("a", dt.date(2022, 1, 2)), ("c", None), ("d", dt.date(2022, 1, 1))]
    df = spark.createDataFrame(rows, "invoice_no string, invoice_date date")
    assert [r.invoice_no for r in sort_by_date(df, "invoice_date", ["invoice_no"]).collect()] == ["d", "a", "b", "c"]
    numbered = {r.invoice_no: r.position for r in number_rows(df, "invoice_date", ["invoice_no"]).collect()}
    assert numbered == {"d": 0, "a": 1, "b": 2, "c": 3}
    assert [r.invoice_no for r in first_n(df, 2, [F.col("invoice_no")]).collect()] == ["a", "b"]
    assert first_n(df, 3).count() == 3


def test_write_keyed_table_latest_batch_wins(spark, tmp_folder):
    target = os.path.join(tmp_folder, "orders")
    b0 = spark.createDataFrame([("7", "1.00", 1), ("7", "1.50", 2), ("8", "3.00", 1)], "order_id string, total string, seq int")
    b1 = spark.createDataFrame([("7", "2.00", 0)], "order_id string, total string, seq int")
    write_keyed_table(b0, target, ["order_id"], 0, order=["seq"])
    write_keyed_table(b1, target, ["order_id"], 1, order=["seq"])
    got = {r.order_id: r.total for r in read_keyed_store(spark, target, ["order_id"], [F.col("batch_id")]).collect()}
    assert got == {"7": "2.00", "8": "3.00"}


def test_compaction_rewrites_touched_buckets_alone(spark, tmp_folder):
    target, order = os.path.join(tmp_folder, "orders"), [F.col("batch_id")]
    columns = "order_id string, total int"

    def current():
        return {r.order_id: r.total for r in read_keyed_store(spark, target, ["order_id"], order).collect()}

    want = {str(i): i for i in range(100)}
    base = spark.createDataFrame([("base", -1)], columns).withColumn("batch_id", F.lit(-1).cast("long"))
    write_keyed_table(spark.createDataFrame(list(want.items()), columns), target, ["order_id"], 0)
    assert compact_keyed_store(spark, target, ["order_id"], order, base, buckets=8) == 0
    want["base"] = -1
    assert current() == want

    # A later batch has one more column and touches two keys, so at most two buckets.
    write_keyed_table(spark.createDataFrame([("7", 700, "x"), ("new", 1, "y")], f"{columns}, note string"), target, ["order_id"], 1)
    want |= {"7": 700, "new": 1}
    assert compact_keyed_store(spark, target, ["order_id"], order) == 1
    assert compact_keyed_store(spark, target, ["order_id"], order) == 1
    assert len([f for f in os.listdir(f"{target}.snapshots/upto=0") if f.startswith("_bucket=")]) == 8
    assert 1 <= len([f for f in os.listdir(f"{target}.snapshots/upto=1") if f.startswith("_bucket=")]) <= 2
    assert current() == want

    # A snapshot without its index, as a failed attempt leaves it, isn't read.
    spark.createDataFrame([("7", 0, 9, 0)], f"{columns}, batch_id long, _bucket int").write.partitionBy("_bucket").parquet(f"{target}.snapshots/upto=2")
    assert current() == want
    write_keyed_table(spark.createDataFrame([("8", 800)], columns), target, ["order_id"], 2)
    assert compact_keyed_store(spark, target, ["order_id"], order) == 2
    assert current() == want | {"8": 800}


def test_prepare_and_publish_csv_pipelines(spark, small, tmp_folder):
    raw = os.path.join(tmp_folder, "raw")
    spark.read.parquet(f"{small}/shopping_rows.parquet").write.option("header", True).csv(raw)
    prepared = datasets.prepare_dataset(spark, raw, os.path.join(tmp_folder, "prepared"))
    assert prepared.count() == spark.read.parquet(f"{small}/shopping_rows.parquet").count()
    assert os.path.isdir(os.path.join(tmp_folder, "prepared", "export"))
    topic = os.path.join(tmp_folder, "topic")
    msgs = datasets.publish_dataset(spark, raw, SHOPPING_FIELDS, "shopping", topic_path=topic)
    first = json.loads(msgs.first().value)
    assert sorted(first) == sorted(SHOPPING_FIELDS)
    assert spark.read.parquet(topic).count() == prepared.count()
    with pytest.raises(ValueError):
        datasets.publish_dataset(spark, raw, SHOPPING_FIELDS[:-1], "shopping")


def test_read_csv_infers_types_or_takes_a_schema(spark, tmp_folder):
    from kassa.sources import read_csv

    path = os.path.join(tmp_folder, "customers.csv")
    with open(path, "w") as f:
        f.write("ID,source,state\n7,web,Arvel\n8,,Hollin\n")
    inferred = read_csv(spark, path)
    assert dict(inferred.dtypes) == {"ID": "int", "source": "string", "state": "string"}
    given = read_csv(spark, path, schema="ID long, source string, state string")
    assert [tuple(r) for r in given.collect()] == [(7, "web", "Arvel"), (8, None, "Hollin")]


def test_fan_out_surfaces_a_failed_stream(spark, tmp_folder):
    from kassa.streaming import fan_out, run_micro_batches

    inbox = os.path.join(tmp_folder, "inbox")
    os.makedirs(inbox)
    spark.createDataFrame([(1,)], "x int").write.parquet(os.path.join(inbox, "part"))
    stream = spark.readStream.schema("x int").parquet(os.path.join(inbox, "part"))

    def broken(batch, batch_id):
        raise ValueError("sink unavailable")

    ok = run_micro_batches(stream, lambda b, i: None, os.path.join(tmp_folder, "ck1"), wait=False)
    bad = run_micro_batches(stream, broken, os.path.join(tmp_folder, "ck2"), wait=False)
    with pytest.raises(Exception):
        fan_out([ok, bad])
