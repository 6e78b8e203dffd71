"""Reading dates and times, and calendar parts in UTC.

Everything here is independent of the session time zone: text is parsed with
an explicit UTC offset and calendar parts are taken from epoch seconds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kassa.functions.text import clean_text

DMY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
SPACE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
ISO_MILLIS_Z = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dmy_date(c: Column | str) -> Column:
    """Day/month/year text (one- or two-digit day and month, four-digit year)
    naming a real calendar date, after trimming; anything else is null."""
    t = clean_text(_col(c))
    return F.when(t.rlike(DMY), F.try_to_date(t, "d/M/yyyy"))


def iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text naming a real date (no trimming); else null."""
    t = _col(c)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def order_time(c: Column | str, date_only: bool = True) -> Column:
    """Order creation time text as a UTC timestamp.

    Accepted after trimming: ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-ddTHH:mm:ss.SSSZ``
    and, when ``date_only``, ``yyyy-MM-dd`` (midnight).  Other text is null.
    """
    t = clean_text(_col(c))
    parts = [
        F.when(t.rlike(SPACE_TIME), F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))),
        F.when(t.rlike(ISO_MILLIS_Z), F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))),
    ]
    if date_only:
        parts.append(F.when(t.rlike(ISO_DATE), F.try_to_timestamp(F.concat(t, F.lit(" 00:00:00Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))))
    return F.coalesce(*parts)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day 0..23 in UTC."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / 3600), F.lit(24)).cast("int")


def hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def weekday_name(d: Column | str) -> Column:
    """Full English weekday name (Monday..Sunday) of a date."""
    return F.date_format(_col(d), "EEEE")


def month_text(d: Column | str) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(_col(d), "yyyy-MM")
