"""Repairing quarantined shopping messages and sending them again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.config import cut_lineage, run_folder
from kassa.functions import clean_text, dmy_date, encode_json, json_amount, json_kind, json_string
from kassa.functions.dates import iso_date
from kassa.plans.messages import shopping_message_quarantine
from kassa.schemas import SHOPPING_FIELDS, SHOPPING_KINDS
from kassa.sinks import write_topic_files

WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?$"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _field(name: str) -> Column:
    """The value under the exact key, else under the least key that differs in the case of ASCII letters alone."""
    keys = F.map_keys("entries")
    other = F.array_min(F.filter(keys, lambda k: F.translate(k, UPPER, LOWER) == name))
    return F.try_element_at("entries", F.when(F.array_contains(keys, name), F.lit(name)).otherwise(other))


def _whole(value: Column) -> Column:
    """A whole number that fits an int, from a JSON number or trimmed text."""
    text = clean_text(json_string(value))
    number = F.when(json_kind(value) != "STRING", F.try_variant_get(value, "$", "double"))
    from_text = F.when(text.rlike(WHOLE_NUMBER), F.regexp_extract(text, r"^[^.]*", 0).try_cast("int"))
    return F.coalesce(from_text, F.when(json_amount(value).isNotNull() & (number == F.floor(number)), number.cast("decimal(38,0)").try_cast("int")))


def repaired_receipts(quarantined: DataFrame) -> DataFrame:
    """The ten receipt fields of quarantined messages (``raw``) that still are JSON objects, with ``partition`` and ``offset``.

    Keys in another case, numbers sent as text or with a needless fraction, and
    day-first dates are mended.  What can't be read becomes null.
    """
    entries = quarantined.where("reason <> 'unparseable'").select("partition", "offset", F.from_json("raw", "map<string,variant>").alias("entries"))
    values = entries.select("partition", "offset", *[_field(f).alias(f) for f in SHOPPING_FIELDS])
    date = clean_text(json_string(F.col("invoice_date")))
    read = {"integer": _whole, "number": json_amount, "string": json_string, "iso_date": lambda _: F.coalesce(iso_date(date), dmy_date(date))}
    return values.select("partition", "offset", *[read[kind](F.col(f)).alias(f) for f, kind in SHOPPING_KINDS.items()])


def shopping_message_repair(spark: SparkSession, tables_dir: str, topic_path: str | None = None) -> DataFrame:
    """Repair what ``shopping_message_quarantine`` set aside and publish it to the shopping topic, one message for each row returned.

    Messages are added to the stored topic at ``topic_path``, by default a new
    one.  Unparseable messages stay in quarantine.
    """
    fixed = cut_lineage(repaired_receipts(shopping_message_quarantine(spark, tables_dir)))
    body = fixed.select(*SHOPPING_FIELDS)
    write_topic_files(body.select(encode_json(body).alias("value")), topic_path or f"{run_folder(spark, 'shopping_message_repair')}/topic", "shopping")
    return fixed


# Jobs of this module, each a function (spark, tables_dir) -> DataFrame.
JOBS = ["shopping_message_repair"]
