"""Helpers shared by the corpus operators: tables between steps, and words of Arrow text columns."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from kassa.config import run_folder

# Text is handled in slices of about this many bytes, so that a worker's memory
# depends on neither the batch size nor the length of its documents.
SLICE_BYTES = 3 << 20


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table in the shared checkpoint folder and read back.

    Cuts lineage: a lost executor costs only the running stage, and nothing
    above is computed twice.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_by(df: DataFrame, column: str, name: str) -> DataFrame:
    """As ``saved``, but in hash buckets of ``column``, so that a join on it doesn't shuffle these rows again."""
    spark, path = df.sparkSession, run_folder(df.sparkSession, name)
    table = "rows_" + path.rsplit("-", 1)[1]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, column).option("path", path).saveAsTable(table)
    rows = spark.table(table)
    rows.schema  # resolved now; the files stay when the name goes
    spark.sql(f"DROP TABLE {table}")
    return rows


def sent_to_tasks(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """A function by which tasks get ``value``; each worker unpickles it once and needs no installed copy of its class."""
    shared = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get() -> Any:
        if "value" not in shared.value:
            shared.value["value"] = pickle.loads(shared.value["pickled"])
        return shared.value["value"]

    return get


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of ``column``, a string or a list of numbers (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column)
        sizes = pc.multiply(pc.list_value_length(values), 8) if pa.types.is_list(values.type) else pc.binary_length(values)
        sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


class Words(NamedTuple):
    """The words of several texts: ``distinct[codes[i]]`` is word ``i``, which stands in text ``text[i]``."""

    distinct: list[str]
    codes: np.ndarray
    text: np.ndarray
    bounds: np.ndarray  # words of text t: bounds[t] .. bounds[t + 1]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split at runs of the ASCII white space characters; ``lower`` changes A-Z alone.  A null text has no words."""
    texts = pc.fill_null(texts, "")
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    words = parts.flatten().dictionary_encode()
    codes, distinct = words.indices.to_numpy(zero_copy_only=False), words.dictionary.to_pylist()
    if "" in distinct:  # white space at either end of a text leaves an empty part
        real = codes != distinct.index("")
        codes, text = codes[real], text[real]
    return Words(distinct, codes, text, np.searchsorted(text, np.arange(len(texts) + 1)))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices ``starts[i] .. starts[i] + lengths[i]``, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
