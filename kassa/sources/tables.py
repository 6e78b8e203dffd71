"""Bounded tables: Parquet tables and headered CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.config import table_path

# Texts that mark a missing value in CSV exports, besides an empty field; they count only as a whole and in this case.
MISSING = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]
BROKEN = "_record"
# Types tried in turn for a column without a declared one, and the texts that may be of each.
INFERRED = [("int", ".*"), ("bigint", ".*"), ("double", ".*"), ("date", r"\d{4}-\d{2}-\d{2}"), ("timestamp", r"\d{4}-\d{2}-\d{2}[ T].*")]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None, null_value: str | None = None,
) -> DataFrame:
    """A CSV with a header, or a folder of such files.

    Fields may be quoted and then hold commas, line breaks and doubled quotes.
    Text stays as it is, white space included; an empty field, one of
    ``MISSING`` and ``null_value`` give null, and so does text that isn't of its
    column's type.  ``schema`` applies by position.  Without it the types are
    found from all values, in an extra pass over the data; a column without any is text.

    A record with more or fewer fields than the header fails the query.  Each
    file is read by one task, as a quoted line break may stand anywhere, so a
    large export should come in several files.
    """
    names = _reader(spark).csv(path).columns  # reads one header
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    return _typed(_records(spark, path, schema.names if schema else names, null_value), schema)


def _reader(spark: SparkSession):
    return spark.read.option("header", True).option("quote", '"').option("escape", '"').option("multiLine", True)


def _records(spark: SparkSession, path: str, names: list[str], null_value: str | None = None) -> DataFrame:
    """All fields as text under ``names``, in order; a record of another length in any of the files is an error."""
    fields = [f"field_{i}" for i in range(len(names))]
    schema = T.StructType([T.StructField(f, T.StringType()) for f in [*fields, BROKEN]])
    rows = _reader(spark).option("columnNameOfCorruptRecord", BROKEN).schema(schema).csv(path)
    problem = F.concat(F.lit(f"expected {len(names)} columns in "), F.input_file_name(), F.lit(", in the record that starts "), F.coalesce(fields[0], F.lit("")))
    rows = rows.where(F.when(F.col(BROKEN).isNull(), True).otherwise(F.raise_error(problem).cast("boolean")))
    missing = ["", *MISSING, *([] if null_value is None else [null_value])]
    return rows.select(*[F.when(~F.col(f).isin(missing), F.col(f)).alias(name) for f, name in zip(fields, names)])


def _typed(rows: DataFrame, schema: T.StructType | None) -> DataFrame:
    columns = [F.col(f"`{c}`") for c in rows.columns]
    if schema:
        kinds = [f.dataType.simpleString() for f in schema]
    else:
        fits = [
            F.bool_and(F.when(c.isNotNull(), c.rlike(f"^{form}$") & c.try_cast(kind).isNotNull())).alias(f"{i}_{kind}")
            for i, c in enumerate(columns) for kind, form in INFERRED
        ]
        found = rows.agg(*fits).first()
        kinds = [next((kind for kind, _ in INFERRED if found[f"{i}_{kind}"]), "string") for i in range(len(columns))]
    return rows.select(*[(c if kind == "string" else c.try_cast(kind)).alias(name) for c, kind, name in zip(columns, kinds, rows.columns)])


def read_csv_positional(
    spark: SparkSession, path: str, columns: list[str], schema: T.StructType | None = None,
) -> DataFrame:
    """As ``read_csv``, with ``columns`` in place of the header's names, by position.

    A file with a different number of columns is an error, so a shifted export
    is never published under the wrong names: at once if it is the first file
    of the folder, else when its records are read.
    """
    found = _reader(spark).csv(path).columns  # reads one header
    if len(found) != len(columns):
        raise ValueError(f"{path}: expected {len(columns)} columns, found {len(found)}: {found}")
    return _typed(_records(spark, path, columns), schema)
