"""CSV exports keep every text, and stored topics every message."""

import csv
import os

import pytest
from pyspark.sql import functions as F

from kassa.plans import datasets
from kassa.schemas import SHOPPING_FIELDS, SHOPPING_ROW_SCHEMA
from kassa.sinks import write_sorted_csv, write_topic_files
from kassa.sources import read_csv, read_csv_positional
from kassa.sources.tables import MISSING

# Made-up texts that a careless reader or writer changes.
TEXTS = [
    "plain", " padded ", "\ttab\t", "a,b", 'say "hi", ok', '"', '""', "two\nlines", "dos\r\nline", "old\rline", "\\", 'back\\"slash', "'", "#", " NA ", "na", "İstanbul ı ğ", "0012", "x" * 5000, "\n", " ", "a\\,b", ",",
]


def test_text_survives_export_and_import(spark, tmp_folder):
    rows = [(f"I{i}", t, t, i, t, i, i + 0.1, t, "31/02/2023", t) for i, t in enumerate(TEXTS)]
    rows += [(f"M{i}", t, None, None, "", None, float("nan"), t, t, "kept") for i, t in enumerate(MISSING)]
    table = spark.createDataFrame(rows, SHOPPING_ROW_SCHEMA)
    write_sorted_csv(table.repartition(3), f"{tmp_folder}/export")
    back = datasets.import_receipts(spark, f"{tmp_folder}/export")
    assert back.schema.simpleString() == SHOPPING_ROW_SCHEMA.simpleString()
    expected = [tuple(None if x in ("", *MISSING) or x != x else x for x in row) for row in rows]
    assert sorted(map(tuple, back.collect())) == sorted(expected)
    assert back.count() == len(rows) and back.select("age").where("age > 3").count() == len(TEXTS) - 4


def test_other_tools_read_the_export_as_it_was(spark, tmp_folder):
    write_sorted_csv(spark.createDataFrame([(t, 1) for t in TEXTS], "text string, n int").coalesce(1), f"{tmp_folder}/export")
    part = next(f for f in os.listdir(f"{tmp_folder}/export") if f.endswith(".csv"))
    with open(f"{tmp_folder}/export/{part}", newline="", encoding="utf-8") as file:
        assert [r[0] for r in csv.reader(file)][1:] == TEXTS


@pytest.mark.parametrize("wrong", [9, 11])
def test_any_file_of_another_width_is_refused(spark, tmp_folder, wrong):
    for name, width in (("a", 10), ("b", wrong)):
        with open(f"{tmp_folder}/{name}.csv", "w") as file:
            file.write("\n".join([",".join(f"c{i}" for i in range(width)), ",".join("1" * width)]) + "\n")
    assert read_csv_positional(spark, f"{tmp_folder}/a.csv", SHOPPING_FIELDS).count() == 1
    for use in (lambda df: df.collect(), lambda df: df.count(), lambda df: df.select("age").collect()):
        with pytest.raises(Exception, match="expected 10 columns"):
            use(read_csv_positional(spark, tmp_folder, SHOPPING_FIELDS, datasets.RAW_RECEIPTS))


def test_types_are_found_beside_missing_values(spark, tmp_folder):
    with open(f"{tmp_folder}/t.csv", "w") as file:
        file.write("a,b.c,d,e,f,g\n1,NA,2024-01-02,2024-01-02 03:04:05,x,\nNA,2.5,,n/a,1,\n3000000000,1,2024-02-29,2024-02-29T00:00:00Z,2,\n")
    assert read_csv(spark, f"{tmp_folder}/t.csv").dtypes == [("a", "bigint"), ("b.c", "double"), ("d", "date"), ("e", "timestamp"), ("f", "string"), ("g", "string")]  # without values: text


def test_publishing_again_adds_to_the_topic(spark, tmp_folder):
    path = f"{tmp_folder}/topic"
    first = write_topic_files(spark.range(10).selectExpr("'a' || id value").repartition(3), path, "t")
    assert first.count() == 10
    later = write_topic_files(spark.range(7).selectExpr("'b' || id value").repartition(2), path, "t").collect()
    assert sorted(r.value.decode() for r in later) == [f"b{i}" for i in range(7)]
    stored = spark.read.parquet(path)
    assert stored.count() == 17 and stored.where("key is not null").count() == 0
    ranges = stored.groupBy("partition").agg(F.min("offset"), F.max("offset") + 1, F.count("*"), F.countDistinct("offset")).collect()
    assert all(low == 0 and end == n == distinct for _, low, end, n, distinct in ranges)
