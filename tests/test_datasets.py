"""Preparing, loading, validating and publishing the raw exports."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from kassa.functions import json_fields, json_string
from kassa.plans import datasets
from kassa.plans.views import parsed_shopping_messages
from kassa.schemas import ORDER_FIELDS, SHOPPING_FIELDS
from kassa.sources import read_csv_positional, read_table


def test_publish_orders_round_trips(spark, odd):
    rows = read_table(spark, odd, "order_rows")
    msgs = datasets.publish_order_dataset(spark, odd)
    assert msgs.count() == rows.count()
    for r in msgs.limit(200).collect():
        obj = json.loads(r["value"])
        assert sorted(obj) == sorted(ORDER_FIELDS) and obj["order_id"] == r["order_id"]
    back = msgs.select(json_fields(F.col("value"), ORDER_FIELDS).alias("j")).select(
        *[json_string(F.col("j")[f]).alias(f) for f in ORDER_FIELDS]
    )
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_publish_shopping_round_trips_with_iso_dates(spark, odd, tmp_folder):
    rows = read_table(spark, odd, "shopping_rows")
    topic = os.path.join(tmp_folder, "topic")
    msgs = datasets.publish_shopping_dataset(spark, odd, topic_path=topic)
    staged = spark.read.parquet(topic)
    assert staged.count() == rows.count() and staged.where(F.col("key").isNotNull()).count() == 0
    parsed = parsed_shopping_messages(staged).select(*SHOPPING_FIELDS)
    expected = datasets.receipt_facts(rows).select(*SHOPPING_FIELDS)
    assert parsed.exceptAll(expected).count() == 0 and expected.exceptAll(parsed).count() == 0
    assert "NaN" not in "".join(r["value"] for r in msgs.collect())


def test_positional_names_need_the_right_column_count(spark, tmp_folder):
    path = os.path.join(tmp_folder, "orders.csv")
    with open(path, "w") as f:
        f.write("a,b\n1,2\n")
    with pytest.raises(ValueError):
        read_csv_positional(spark, path, ORDER_FIELDS)
    assert read_csv_positional(spark, path, ["x", "y"]).columns == ["x", "y"]
    with pytest.raises(ValueError):
        datasets.positional(spark.createDataFrame([(1,)], "a int"), ORDER_FIELDS)


def test_prepared_export_is_in_position_order(spark, small, tmp_folder):
    table = read_table(spark, small, "shopping_rows")
    out = os.path.join(tmp_folder, "export")
    prepared = datasets.prepare_receipts(table, export_path=out, report_path=os.path.join(tmp_folder, "report"))
    assert prepared.count() == table.count()
    import csv

    exported = []
    for part in sorted(glob.glob(os.path.join(out, "part-*.csv"))):
        with open(part, newline="") as f:
            rows = list(csv.reader(f))
            assert rows[0] == SHOPPING_FIELDS
            exported += rows[1:]
    assert len(exported) == read_table(spark, small, "shopping_rows").count()
    keys = [((r[8] or "9999-99-99"), r[0]) for r in exported]
    assert keys == sorted(keys)
    assert all(r[8] == "" or len(r[8]) == 10 and r[8][4] == "-" for r in exported)
    assert os.path.isdir(os.path.join(tmp_folder, "report", "invalid_dates"))


def test_backfill_rerun_adds_nothing(spark, small, tmp_folder):
    fact = os.path.join(tmp_folder, "facts")
    first = datasets.shopping_fact_backfill(spark, small, fact_path=fact).count()
    datasets.shopping_fact_backfill(spark, small, fact_path=fact)
    assert spark.read.parquet(fact).count() == first


def test_validation_splits_clean_and_quarantined(spark, odd, tmp_folder):
    out = os.path.join(tmp_folder, "validated")
    bad = datasets.shopping_row_validation(spark, odd, output=out)
    clean = spark.read.parquet(os.path.join(out, "clean"))
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    assert clean.count() + quarantined.count() == read_table(spark, odd, "shopping_rows").count()
    assert quarantined.count() == bad.count()
