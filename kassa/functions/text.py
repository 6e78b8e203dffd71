"""Text clean-up."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space removed around values: space, tab, newline, carriage
# return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\x0b"


def clean_text(c: Column | str) -> Column:
    """The text with surrounding white space removed."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(WHITE_SPACE))


def norm_label(c: Column | str) -> Column:
    """Trimmed, lower-cased label; null or blank text gives null.

    Lower-casing is Spark's ``lower``, the locale-independent Unicode mapping
    (``I`` becomes ``i``, a dotless ``ı`` stays as it is).
    """
    t = F.lower(clean_text(c))
    return F.when(t != "", t)
