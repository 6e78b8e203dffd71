"""Text quality by a factorisation machine.

Inputs of a text's score are its hashed words and its structure: shares of
character kinds, lengths, and how much of it repeats.  Each structure statistic
falls into one of a few ranges, so every input is a sparse feature, and the
machine weighs single features and all pairs of them.  Pairs cost no more than
single features: the sum over pairs of <v_i, v_j> x_i x_j equals half of
(sum v_i x_i)^2 - sum (v_i x_i)^2, taken for each factor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.config import table_path
from kassa.llm.frames import sent_to_tasks, split_words, text_slices

BUCKETS = 1 << 15  # of hashed words
FACTORS = 8
RANGES = 16  # of each structure statistic
SAMPLE = 8000  # labelled texts to learn from at most
THRESHOLD = 0.3
WORDS_VALUE, STATISTIC_VALUE = 0.5, 0.5  # length of a text's word features; value of each of its statistics

KINDS = np.full(256, 7, dtype=np.int64)  # signs
for _kind, _bytes in enumerate([b"\n", b" \t\r", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"-()", bytes(range(128, 256))]):
    KINDS[list(_bytes)] = _kind
STATISTICS = 8 + 8


class Features(NamedTuple):
    """Sparse word features of several texts (those of text t: ``bounds[t] .. bounds[t + 1]``) and their statistics."""

    buckets: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    statistics: np.ndarray


def features(texts: pa.Array) -> Features:
    """The hashed words of each text, and its structure; a null text is empty."""
    texts = texts.fill_null("")
    words = split_words(texts, lower=True)
    n, n_words = len(texts), np.diff(words.bounds)
    hashed = np.fromiter((xxhash.xxh3_64_intdigest(w) % BUCKETS for w in words.distinct), dtype=np.int64, count=len(words.distinct))
    found, counts = np.unique(words.text * BUCKETS + hashed[words.codes], return_counts=True)
    text, buckets, values = found // BUCKETS, found % BUCKETS, 1 + np.log(counts)
    norms = np.sqrt(np.bincount(text, values**2, n))

    raw = [t.encode() for t in texts.to_pylist()]
    sizes = np.array([len(t) for t in raw])
    kinds = KINDS[np.frombuffer(b"".join(raw), dtype=np.uint8)]
    shares = np.bincount(np.repeat(np.arange(n), sizes) * 8 + kinds, minlength=8 * n).reshape(n, 8) / np.maximum(sizes, 1)[:, None]
    same = (words.codes[1:] == words.codes[:-1]) & (words.text[1:] == words.text[:-1])
    used, uses = np.unique(words.text * len(words.distinct) + words.codes, return_counts=True)
    used = used // max(len(words.distinct), 1)
    most = np.zeros(n)
    np.maximum.at(most, used, uses)
    lines = [t.split(b"\n") for t in raw]
    n_lines = np.array([len(x) for x in lines])
    per_word = np.maximum(n_words, 1)
    more = [
        np.log1p(sizes), sizes / per_word, np.bincount(used, minlength=n) / np.sqrt(per_word), most / per_word,
        np.bincount(words.text[1:][same], minlength=n) / per_word, np.array([len(set(x)) for x in lines]) / n_lines,
        n_words / n_lines, np.array([sum(x[-1:] in (b".", b"!", b"?") for x in y) for y in lines]) / n_lines,
    ]
    return Features(buckets, WORDS_VALUE * values / norms[text], np.searchsorted(text, np.arange(n + 1)), np.c_[shares, np.stack(more, axis=1)])


class Machine:
    """A factorisation machine for the chance that a text is good."""

    def __init__(self, base: float, ranges: np.ndarray) -> None:
        self.base, self.ranges = base, ranges  # ranges: inner edges for each statistic
        size = BUCKETS + STATISTICS * RANGES
        self.weights = np.zeros((size, 1 + FACTORS))  # single weight, then factors
        self.weights[:, 1:] = np.random.default_rng(1).normal(0, 0.02, (size, FACTORS))

    def rows(self, f: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Feature numbers, their values and the start of each text: words and ranges together."""
        places = np.stack([np.searchsorted(edges, column) for edges, column in zip(self.ranges, f.statistics.T)], axis=1)
        places = places + BUCKETS + RANGES * np.arange(STATISTICS)
        at = np.repeat(f.bounds[1:], STATISTICS)
        numbers = np.insert(f.buckets, at, places.ravel())
        values = np.insert(f.values, at, STATISTIC_VALUE)
        return numbers, values, f.bounds[:-1] + STATISTICS * np.arange(len(f.bounds) - 1)

    def _sums(self, numbers, values, starts):
        terms = self.weights[numbers] * values[:, None]
        sums = np.add.reduceat(terms, starts, axis=0)
        pairs = (sums[:, 1:] ** 2 - np.add.reduceat(terms[:, 1:] ** 2, starts, axis=0)).sum(axis=1) / 2
        return terms, sums, 1 / (1 + np.exp(-np.clip(self.base + sums[:, 0] + pairs, -30, 30)))

    def score(self, f: Features) -> np.ndarray:
        return self._sums(*self.rows(f))[2]

    def learn(self, f: Features, labels: np.ndarray, turns: int = 12, batch: int = 256, rate: float = 0.03, decay: float = 1e-5) -> None:
        """Adam on the logistic loss, over the texts in a new order each turn."""
        numbers, values, starts = self.rows(f)
        lengths = np.diff(np.r_[starts, len(numbers)])
        order, size = np.random.default_rng(2), len(self.weights)
        mean, spread, step = np.zeros_like(self.weights), np.zeros_like(self.weights), 0
        for _ in range(turns):
            for some in np.array_split(order.permutation(len(labels)), -(-len(labels) // batch)):
                own = np.concatenate([np.arange(a, a + n) for a, n in zip(starts[some], lengths[some])])
                at = np.r_[0, np.cumsum(lengths[some])[:-1]]
                terms, sums, chance = self._sums(numbers[own], values[own], at)
                row = np.repeat(np.arange(len(some)), lengths[some])
                error = ((chance - labels[some]) / len(some))[row] * values[own]
                slopes = np.c_[error, error[:, None] * (sums[row, 1:] - terms[:, 1:])]
                slope = np.stack([np.bincount(numbers[own], s, size) for s in slopes.T], axis=1) + decay * self.weights
                step += 1
                mean = 0.9 * mean + 0.1 * slope
                spread = 0.99 * spread + 0.01 * slope**2
                self.weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)


def held_out() -> F.Column:
    """Whether a document is kept from learning: one in five, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Machine | None:
    """A machine learned from labelled texts; none if there are no labels.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  Held-out and
    unlabelled documents are left out; of the others at most ``sample``, chosen
    by a hash of the id, are gathered as sparse features.  Repeated ids count once,
    with the larger label.
    """
    known = labels.where("doc_id is not null and quality is not null").where(~held_out())
    known = known.groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            f = features(batch.column("text"))
            bounds = pa.array(f.bounds, pa.int32())
            flat = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * STATISTICS), pa.array(f.statistics.ravel()))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "quality": batch.column("quality"),
                "buckets": pa.ListArray.from_arrays(bounds, pa.array(f.buckets.astype(np.int32))),
                "values": pa.ListArray.from_arrays(bounds, pa.array(f.values.astype(np.float32))), "statistics": flat,
            })

    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text")
    rows = texts.mapInArrow(gather, "doc_id long, quality int, buckets array<int>, values array<float>, statistics array<double>").toArrow()
    rows = rows.sort_by("doc_id").combine_chunks()
    if not rows.num_rows:
        return None
    column = {c: rows.column(c).combine_chunks() for c in rows.column_names}
    flat = {c: column[c].flatten().to_numpy() for c in ("buckets", "values", "statistics")}
    bounds = np.r_[0, np.cumsum(column["buckets"].value_lengths().to_numpy())]
    statistics = flat["statistics"].reshape(-1, STATISTICS)
    quality = column["quality"].to_numpy().astype(float)
    share = np.clip(quality.mean(), 0.01, 0.99)
    machine = Machine(np.log(share / (1 - share)), np.quantile(statistics, np.arange(1, RANGES) / RANGES, axis=0).T)
    machine.learn(Features(flat["buckets"].astype(np.int64), flat["values"].astype(float), bounds, statistics), quality)
    return machine


def score(docs: DataFrame, machine: Machine | None) -> DataFrame:
    """``docs`` with the ``score`` of each whole text, from 0 to 1; 0.5 for all without a machine.  A column of that name is replaced."""
    docs = docs.drop("score")
    if machine is None:
        return docs.withColumn("score", F.lit(0.5))
    shared = sent_to_tasks(docs.sparkSession, machine)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            yield batch.append_column("score", pa.array(shared().score(features(batch.column("text")))))

    return docs.mapInArrow(add, docs.withColumn("score", F.lit(0.5)).schema)


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, with a ``score`` of their own if they have one."""
    own = next(name for i in range(len(docs.columns) + 1) if (name := f"score_{i}") not in docs.columns)
    scored = score(docs.withColumnRenamed("score", own), train(docs, labels)).where(F.col("score") >= threshold)
    return scored.drop("score").withColumnRenamed(own, "score").select(docs.columns)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality scores of the ``documents`` table, learned from ``labels``."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    scored = score(docs, train(docs, spark.read.parquet(table_path(tables, "labels"))))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
