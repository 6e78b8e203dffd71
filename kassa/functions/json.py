"""Message payloads: decoding, field extraction with exact JSON types, encoding.

A payload is parsed once into a struct of VARIANT fields, one per expected
key.  The variant keeps the JSON type of each value (string, integer, decimal,
double, boolean, null, object), so type checks and "number as written" texts
need no second parse and no regular expressions over the raw payload.  Keys
are matched exactly (case-sensitive); other keys are ignored.  A bare ``NaN``
token parses as a double NaN, a JSON ``null`` as VOID, an absent key as null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.functions.dates import iso_date

CORRUPT = "_corrupt"
INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def decode_payload(messages: DataFrame, keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """The message value as UTF-8 text, dropping the envelope except ``keep``."""
    return messages.select(F.col("value").cast("string").alias("value"), *keep)


def json_fields(text: Column | str, fields: list[str]) -> Column:
    """Parse JSON text into ``struct<field: variant, ..., _corrupt: string>``.

    The struct is null for null or empty text; ``_corrupt`` holds the text when
    it is not a JSON object (cut off, an array, a bare scalar).
    """
    schema = T.StructType(
        [T.StructField(f, T.VariantType()) for f in fields] + [T.StructField(CORRUPT, T.StringType())]
    )
    c = F.col(text) if isinstance(text, str) else text
    return F.from_json(c, schema, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})


def json_is_object(parsed: Column | str) -> Column:
    """True when the payload parsed as a JSON object."""
    parsed = F.col(parsed) if isinstance(parsed, str) else parsed
    return parsed.isNotNull() & parsed[CORRUPT].isNull()


def json_kind(v: Column) -> Column:
    """The JSON type name of a variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, OBJECT<...>, ARRAY<...>, VOID for JSON null; null when absent."""
    return F.schema_of_variant(v)


def _is_nan(v: Column, kind: Column) -> Column:
    return (kind == "DOUBLE") & F.isnan(F.try_variant_get(v, "$", "double"))


NUMBER_TOKEN = r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"


def number_as_written(raw: Column, key: str) -> Column:
    """The text of the JSON number stored under ``key`` in a flat object, exactly
    as written in the payload (``198.0`` stays ``198.0``); empty if not found."""
    return F.regexp_extract(raw, '"' + re.escape(key) + r'"\s*:\s*' + NUMBER_TOKEN, 1)


def json_text(v: Column, raw: Column | None = None, key: str | None = None) -> Column:
    """Any JSON value as text: strings as sent, numbers as written, booleans
    as ``true``/``false``; null, a bare NaN and absence give null.

    Numbers are read back from the payload text ``raw`` under ``key`` when
    given, so their digits are exactly those sent; otherwise they are the
    shortest decimal form of the value.
    """
    kind = json_kind(v)
    text = v.cast("string")
    if raw is not None and key is not None:
        written = number_as_written(raw, key)
        numeric = kind.isin(INTEGER_KINDS) | kind.startswith("DECIMAL") | (kind == "DOUBLE")
        text = F.when(numeric & (written != ""), written).otherwise(text)
    return F.when(kind.isNull() | (kind == "VOID") | _is_nan(v, kind), F.lit(None)).otherwise(text)


def json_string(v: Column) -> Column:
    """The value if it is a JSON string, else null."""
    return F.when(json_kind(v) == "STRING", v.cast("string"))


def json_integer(v: Column, type_name: str = "int") -> Column:
    """The value if it is a JSON integer that fits ``type_name``, else null."""
    return F.when(json_kind(v).isin(INTEGER_KINDS), F.try_variant_get(v, "$", type_name))


def json_number(v: Column, precision: int = 18, scale: int = 2) -> Column:
    """The value if it is a JSON number (not NaN), rounded to ``scale`` decimals."""
    kind = json_kind(v)
    is_number = kind.isin(INTEGER_KINDS) | kind.startswith("DECIMAL") | ((kind == "DOUBLE") & ~_is_nan(v, kind))
    return F.when(is_number, F.try_variant_get(v, "$", "decimal(38,10)").cast(f"decimal({precision},{scale})"))


def json_iso_date(v: Column) -> Column:
    """The value if it is a JSON string ``yyyy-MM-dd`` naming a real date."""
    return iso_date(json_string(v))


def encode_json(df: DataFrame, columns: list[str] | None = None) -> Column:
    """One flat JSON object per row keyed by column name; nulls are written as
    JSON ``null`` (never omitted) and floating NaN becomes ``null``."""
    columns = columns or df.columns
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    parts = []
    for c in columns:
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            parts.append(F.when(~F.isnan(F.col(c)), F.col(c)).alias(c))
        else:
            parts.append(F.col(c))
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})


def json_amount(v: Column, precision: int = 18, scale: int = 2) -> Column:
    """A money amount: a JSON number, or a string that reads as a plain decimal
    after trimming; anything else is null."""
    from kassa.functions.numbers import plain_decimal

    kind = json_kind(v)
    return F.when(kind == "STRING", plain_decimal(v.cast("string"), precision, scale)).otherwise(
        json_number(v, precision, scale)
    )


def _token_is_string(raw: Column, key: str) -> Column:
    return raw.rlike('"' + re.escape(key) + r'"\s*:\s*"')


def text_fields(raw: Column, fields: list[str]) -> Column:
    """Parse JSON text into ``struct<field: string, ..., _corrupt: string>``.

    Strings come back as sent and other values as JSON text; numbers in the
    normalised form of the JSON reader.  Cheaper than VARIANT fields when
    only text is needed; see ``field_text`` for the exact reading.
    """
    schema = T.StructType(
        [T.StructField(f, T.StringType()) for f in fields] + [T.StructField(CORRUPT, T.StringType())]
    )
    return F.from_json(raw, schema, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})


def field_text(parsed: Column, raw: Column, key: str) -> Column:
    """A field of ``text_fields`` as the text that was sent.

    The reader renders a bare ``NaN`` as ``"NaN"`` (quoted) and decimal
    numbers in normal form (``39.70`` as ``39.7``).  Only values that look
    like that are checked against the payload: a bare NaN becomes null and a
    decimal number takes its digits from the payload.
    """
    text = parsed[key]
    looks_decimal = text.rlike(r"^-?[0-9]") & (text.contains(".") | text.contains("E"))
    bare_nan = raw.rlike('"' + re.escape(key) + r'"\s*:\s*NaN')
    return (
        F.when(text == '"NaN"', F.when(bare_nan, F.lit(None)).otherwise(text))
        .when(looks_decimal, F.coalesce(F.nullif(number_as_written(raw, key), F.lit("")), text))
        .otherwise(text)
    )


def field_string(parsed: Column, raw: Column, key: str) -> Column:
    """A field of ``text_fields`` if it was sent as a JSON string, else null.

    Text that could have come from another JSON type (a number, true/false,
    an object or array, a bare NaN) is confirmed against the payload.
    """
    text = parsed[key]
    ambiguous = text.rlike(r'^(-?[0-9]|true$|false$|[\[{"])')
    return F.when(ambiguous, F.when(_token_is_string(raw, key), text)).otherwise(text)


def typed_fields(raw: Column, kinds: dict[str, str]) -> Column:
    """Parse JSON text with Spark types by field kind: ``string`` as text,
    ``integer`` as int (JSON integers only), ``number`` as double (JSON
    numbers; quoted NaN/Infinity strings are accepted by the reader and must
    be cleared by the caller), ``iso_date`` as text."""
    types = {"string": T.StringType(), "iso_date": T.StringType(), "integer": T.IntegerType(), "number": T.DoubleType()}
    schema = T.StructType(
        [T.StructField(f, types[k]) for f, k in kinds.items()] + [T.StructField(CORRUPT, T.StringType())]
    )
    return F.from_json(raw, schema, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})


def field_amount(parsed: Column, raw: Column, key: str, precision: int = 18, scale: int = 2) -> Column:
    """A money amount from a field of ``text_fields``: a JSON number, or a
    string that reads as a plain decimal after trimming; else null.

    The reader writes large or tiny numbers in exponent form; such text
    counts only when the payload holds a number there, not a string.
    """
    from kassa.functions.numbers import plain_decimal

    text = parsed[key]
    exponent = text.rlike(r"^-?[0-9](\.[0-9]+)?E-?[0-9]+$")
    return F.when(
        exponent, F.when(~_token_is_string(raw, key), text.try_cast(f"decimal({precision},{scale})"))
    ).otherwise(plain_decimal(text, precision, scale))
