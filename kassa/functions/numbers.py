"""Reading numbers from text, and money arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kassa.functions.text import clean_text

# A plain decimal number: optional sign, digits, optional point and fraction.
# No thousands separators, no decimal comma, no exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Trimmed text read as a plain decimal, rounded to ``scale``; else null."""
    t = clean_text(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(f"decimal({precision},{scale})"))


def integer_value(c: Column | str, type_name: str = "bigint") -> Column:
    """Trimmed integer text as ``type_name``; anything else (or overflow) is null."""
    t = clean_text(_col(c))
    return F.when(t.rlike(INTEGER), t.try_cast(type_name))


def customer_key(c: Column | str) -> Column:
    """Integer part of a trimmed decimal reading: ``007``, ``7.0`` and ``7.9`` give 7.

    Text that is not a plain decimal number (``guest``, blanks) gives null.
    """
    t = clean_text(_col(c))
    whole = F.regexp_extract(t, r"^[+-]?[0-9]*", 0)  # the text up to its point; nothing there is a zero
    return F.when(t.rlike(PLAIN_DECIMAL), F.when(whole.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(whole.try_cast("bigint")))


def line_total(price: Column | str, quantity: Column | str) -> Column:
    """Exact price times quantity, null if either is null, as ``decimal(18,2)``."""
    return (_col(price).cast("decimal(18,2)") * _col(quantity)).cast("decimal(18,2)")
