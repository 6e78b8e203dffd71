"""Column profiles of a table.

These reproduce a notebook's quality checks (duplicate rows, missing values,
column types, numeric and date summaries) as distributed aggregates.  Each
profile is split into the aggregate expressions it needs and a finisher that
turns the one-row aggregate into its report, so that ``profile_all`` can
compute several profiles in a single scan of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.config import cut_lineage
from kassa.operators.ranking import with_running_sum

QUARTILES = [0.25, 0.5, 0.75]
DAY_US = 86_400_000_000


def _is_float(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def _missing(field: T.StructField) -> Column:
    c = F.col(field.name)
    return (c.isNull() | F.isnan(c)) if _is_float(field.dataType) else c.isNull()


def count_duplicate_rows(df: DataFrame) -> DataFrame:
    """``rows`` and ``duplicate_rows``: rows repeating an earlier row in every
    column, nulls equal to nulls.  Nothing is removed."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
    )


# ------------------------------------------------------------ missing values

def _null_aggs(schema: T.StructType) -> list[Column]:
    return [F.count_if(_missing(f)).alias(f"nul{i}") for i, f in enumerate(schema.fields)]


def _null_report(stats: DataFrame, schema: T.StructType) -> DataFrame:
    fields = schema.fields
    stack = ", ".join(f"{i}, '{f.name}', nul{i}" for i, f in enumerate(fields))
    return stats.selectExpr(f"stack({len(fields)}, {stack}) as (position, column_name, null_count)").select(
        F.col("position").cast("int"), "column_name", F.col("null_count").cast("long")
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Per column: ``position``, ``column_name``, ``null_count`` (NaN counts as missing)."""
    return _null_report(df.agg(*_null_aggs(df.schema)), df.schema)


# ------------------------------------------------------------ column profile

def _column_aggs(schema: T.StructType) -> list[Column]:
    return [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(~_missing(f)).alias(f"nn{i}") for i, f in enumerate(schema.fields)
    ]


def _column_report(stats: DataFrame, schema: T.StructType) -> DataFrame:
    fields = schema.fields
    stack = ", ".join(f"{i}, '{f.name}', '{f.dataType.simpleString()}', nn{i}" for i, f in enumerate(fields))
    return stats.selectExpr(
        f"stack({len(fields)}, {stack}) as (position, column_name, data_type, non_null)", "rows"
    ).select(F.col("position").cast("int"), "column_name", "data_type", F.col("non_null").cast("long"), F.col("rows").cast("long"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: position, name, SQL type name, non-null count, and the row count."""
    return _column_report(df.agg(*_column_aggs(df.schema)), df.schema)


# ------------------------------------------------------------ numeric summary

def _numeric_aggs(columns: list[str]) -> list[Column]:
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        v = F.when(~F.isnan(x), x)
        aggs += [
            F.count(v).alias(f"cnt{i}"), F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"std{i}"),
            F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}"),
        ]
    return aggs


def quartiles(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, p25, p50, p75``: exact quartiles of each column that has a number.

    Distinct values are counted and then placed by a running sum over range
    partitions, so no task holds all distinct values of a column.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]))
    counts = df.select(cells.alias("cell")).select("cell.*").where(F.col("value").isNotNull() & ~F.isnan("value")).groupBy(
        "column_name", "value"
    ).agg(F.count(F.lit(1)).alias("n"))
    placed = with_running_sum(counts, ["column_name"], "value", "n", "upto")
    last = placed.groupBy("column_name").agg((F.max("upto") - 1).alias("last"))  # one row for each column

    def at(place: Column) -> Column:
        return F.min(F.when(F.col("upto") > place, F.col("value")))

    return placed.join(F.broadcast(last), "column_name").groupBy("column_name").agg(*[
        (at(F.floor(F.col("last") * q)) * (1 - F.max(F.col("last") * q % 1)) + at(F.ceil(F.col("last") * q)) * F.max(F.col("last") * q % 1)).alias(name)
        for name, q in zip(("p25", "p50", "p75"), QUARTILES)
    ])


def _numeric_report(stats: DataFrame, columns: list[str], found: DataFrame) -> DataFrame:
    rows = ", ".join(f"'{c}', cnt{i}, mean{i}, std{i}, min{i}, max{i}" for i, c in enumerate(columns))
    return stats.selectExpr(f"stack({len(columns)}, {rows}) as (column_name, count, mean, std, min, max)").join(found, "column_name", "left").select(
        "column_name", F.col("count").cast("long"), "mean",
        F.when(F.col("count") > 1, F.col("std")).alias("std"), "min", "p25", "p50", "p75", "max",
    )


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per numeric column: count, mean, sample std, min, exact quartiles, max.

    Quartiles interpolate linearly at ``q * (n - 1)`` like pandas (see ``quartiles``).
    """
    return _numeric_report(df.agg(*_numeric_aggs(columns)), columns, quartiles(df, columns))


# ------------------------------------------------------------ date summary

def _date_aggs(column: str) -> list[Column]:
    day = F.unix_date(F.col(column))
    return [
        F.count(day).alias("d_count"),
        F.sum(day.cast("decimal(38,0)")).alias("d_sum"),
        F.min(day).alias("d_min"), F.max(day).alias("d_max"),
        F.percentile(day.cast("double"), F.array(*[F.lit(q) for q in QUARTILES])).alias("d_q"),
    ]


def _date_report(stats: DataFrame) -> DataFrame:
    def ts(days_col):
        return F.timestamp_micros(F.floor(days_col * F.lit(DAY_US)).cast("long"))

    mean_us = F.floor(F.col("d_sum") * F.lit(DAY_US) / F.col("d_count")).cast("long")
    return stats.select(
        F.col("d_count").cast("long").alias("count"),
        F.timestamp_micros(mean_us).alias("mean"),
        ts(F.col("d_min").cast("double")).alias("min"),
        ts(F.col("d_q")[0]).alias("p25"), ts(F.col("d_q")[1]).alias("p50"), ts(F.col("d_q")[2]).alias("p75"),
        ts(F.col("d_max").cast("double")).alias("max"),
    )


def describe_dates(df: DataFrame, column: str) -> DataFrame:
    """Count, mean, min, exact quartiles and max of a date column, each date
    standing for its midnight UTC; mean and quartiles truncated to microseconds.

    Quartile positions ``q * (n - 1)`` for q in 1/4, 1/2, 3/4 have fractions
    that are exact in binary, so interpolating in days loses nothing.
    """
    return _date_report(df.agg(*_date_aggs(column)))


# ------------------------------------------------------------ all in one scan

def profile_all(df: DataFrame, numeric: list[str], date_column: str | None) -> dict[str, DataFrame]:
    """Missing values, column profile, numeric and date summaries of ``df``
    from a single scan, quartiles of numbers apart; the one-row aggregate is
    materialised once and each report is a projection of it."""
    aggs = _null_aggs(df.schema) + _column_aggs(df.schema) + _numeric_aggs(numeric)
    if date_column:
        aggs += _date_aggs(date_column)
    stats = cut_lineage(df.agg(*aggs))
    out = {
        "nulls": _null_report(stats, df.schema),
        "columns": _column_report(stats, df.schema),
        "numeric": _numeric_report(stats, numeric, quartiles(df, numeric)),
    }
    if date_column:
        out["dates"] = _date_report(stats)
    return out
