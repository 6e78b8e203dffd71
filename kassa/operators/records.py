"""Record-level operators: payload parsing into fields, flattening, typing.

These are the DataFrame steps the ingest jobs compose; each works the same
on a batch or a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.functions import customer_key, dmy_date, plain_decimal
from kassa.functions.dates import iso_date
from kassa.functions.json import CORRUPT, field_string, field_text, json_is_object, text_fields, typed_fields
from kassa.functions.text import clean_text
from kassa.schemas import ORDER_FIELDS, SHOPPING_KINDS


def utf8_text(column: str) -> Column:
    """The payload as text when it is valid UTF-8; other bytes read as no payload."""
    text = F.col(column).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def flatten_record(df: DataFrame, struct_col: str, keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Promote the fields of ``struct_col`` to columns, keeping only ``keep`` besides."""
    return df.select(*keep, f"{struct_col}.*")


def parse_json_typed(df: DataFrame, kinds: dict[str, str] | None = None, column: str = "value") -> DataFrame:
    """Parse a JSON text (or binary) column into typed fields, one per key of ``kinds``.

    Kinds: ``string`` (JSON strings only, kept as sent), ``integer`` (JSON
    integers only), ``number`` (any JSON number, rounded to cents, NaN and
    infinities null), ``iso_date`` (a ``yyyy-MM-dd`` string naming a real
    date).  A payload that is not a JSON object gives null fields and
    ``is_object`` false; the other columns of ``df`` are kept.
    """
    kinds = kinds or SHOPPING_KINDS
    staged = df.withColumn("_raw", utf8_text(column)).withColumn("_j", typed_fields(F.col("_raw"), kinds))
    j, r = F.col("_j"), F.col("_raw")

    def read(f: str, kind: str):
        if kind == "integer":
            return j[f]
        if kind == "number":
            x = j[f]
            return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x).cast("decimal(18,2)")
        if kind == "iso_date":
            return iso_date(field_string(j, r, f))
        return field_string(j, r, f)

    # A mistyped field flags the record as corrupt although the other fields
    # are kept, so objectness of flagged records is checked with a field-less parse.
    is_object = F.when(j.isNull(), F.lit(False)).when(j[CORRUPT].isNull(), F.lit(True)).otherwise(
        json_is_object(text_fields(r, []))
    )
    keep = [c for c in df.columns if c != column]
    return staged.select(*keep, is_object.alias("is_object"), *[read(f, k).alias(f) for f, k in kinds.items()])


def parse_json_strings(df: DataFrame, fields: list[str] | None = None, column: str = "value") -> DataFrame:
    """Parse a JSON text (or binary) column into text fields: strings as sent,
    numbers exactly as written, true/false as text; null, a bare NaN or a
    missing key give null.  The other columns of ``df`` are kept."""
    fields = fields or ORDER_FIELDS
    staged = df.withColumn("_raw", utf8_text(column))
    staged = staged.withColumn("_j", text_fields(F.col("_raw"), fields))
    keep = [c for c in df.columns if c != column]
    return staged.select(
        *keep, json_is_object(F.col("_j")).alias("is_object"),
        *[field_text(F.col("_j"), F.col("_raw"), f).alias(f) for f in fields],
    )


def parse_day_first_date(df: DataFrame, column: str, strict: bool = True) -> DataFrame:
    """Replace day/month/year text in ``column`` by a date.

    Lenient: text that is not a real d/m/yyyy date becomes null.  Strict: such
    text (present but not a valid date) fails the query with an error naming
    the value.
    """
    text = F.col(column)
    d = dmy_date(text)
    if strict:
        d = F.when(text.isNull() | d.isNotNull(), d).otherwise(
            F.raise_error(F.concat(F.lit(f"not a day/month/year date in {column}: "), text)).cast("date")
        )
    return df.withColumn(column, d)


def coerce_numeric(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Read text columns as numbers; text that does not read becomes null.

    ``types`` maps a column to ``key`` (integer part of a trimmed decimal, as
    customer ids match), ``integer`` (trimmed integer text) or a decimal type
    name such as ``decimal(28,6)`` (trimmed plain decimal text).
    """
    out = df
    for c, t in types.items():
        if t == "key":
            out = out.withColumn(c, customer_key(c))
        elif t == "integer":
            t2 = clean_text(c)
            out = out.withColumn(c, F.when(t2.rlike(r"^[+-]?[0-9]+$"), t2.try_cast("bigint")))
        else:
            precision, scale = (int(x) for x in t[t.index("(") + 1:t.index(")")].split(","))
            out = out.withColumn(c, plain_decimal(c, precision, scale))
    return out
