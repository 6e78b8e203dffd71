"""Repeated passages across documents by prefix-partitioned suffix trees.

A passage of ``window`` words that stands somewhere else too is a deep internal
node of the corpus's suffix tree.  That tree is never held whole:

1. Only sampled suffixes enter it.  Of all phrases inside a window the one with
   the smallest hash marks where its suffix starts, so every copy of a passage
   samples the same places, and about one word in seven starts a suffix.
2. The phrase is the shortest prefix of its suffix.  Phrases that stand once in
   the corpus can't begin a repeat, and their suffixes go no further.
3. The other suffixes meet by prefix.  A task takes as many prefixes at once as
   its memory allows.  One prefix with more suffixes than that is read in turns,
   and of the suffixes already read only those that began something new stay.
4. In each group the suffixes are sorted, and common lengths of neighbours give
   the inner nodes of their subtree; the words to the left are sorted likewise.
   A window that begins before its suffix is a repeat if both sides agree.

Blocks of documents drop suffixes that repeat inside the block, so a passage that
stands in every document reaches the trees once for each block of some megabytes.
Words are compared by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.config import table_path
from kassa.llm.bpe import _unsqueeze_numbers, _unsqueeze_words, text_blocks
from kassa.llm.frames import saved_by, spans

WINDOW = 20
PHRASE = 8  # words of the shortest prefix
GROUP = 200_000  # suffixes whose subtrees a task builds at once
MULTIPLIER = np.uint64(0xD1342543DE82EF95)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, given the hashes of the words."""
    rows = max(0, len(words) - size + 1)
    out = np.zeros(rows, dtype=np.uint64)
    for i in range(size):
        out = out * MULTIPLIER + words[i : i + rows]
    out ^= out >> np.uint64(32)
    return out * MULTIPLIER


class Suffixes(NamedTuple):
    """Sampled suffixes of a block: where each starts, and the first and last start of the windows that it stands for."""

    at: np.ndarray
    first: np.ndarray
    last: np.ndarray
    phrase: np.ndarray

    def take(self, which: np.ndarray) -> Suffixes:
        return Suffixes(*(column[which] for column in self))


def sample_suffixes(words: np.ndarray, bounds: np.ndarray, window: int = WINDOW, phrase: int = PHRASE) -> Suffixes:
    """The suffixes that stand for all windows of documents; document ``d`` holds ``words[bounds[d]:bounds[d + 1]]``."""
    phrases = run_hashes(words, phrase)
    if len(words) < window:
        return Suffixes(*[np.zeros(0, dtype=np.int64)] * 3, phrases[:0])
    marks = np.lib.stride_tricks.sliding_window_view(phrases, window - phrase + 1).argmin(axis=1) + np.arange(len(words) - window + 1)
    starts = np.flatnonzero(np.arange(len(marks)) + window <= np.repeat(bounds[1:], np.diff(bounds))[: len(marks)])
    marks = marks[starts]
    new = np.flatnonzero(np.diff(marks, prepend=-1))
    at = marks[new]
    return Suffixes(at, starts[new], starts[np.r_[new[1:], len(starts)][: len(new)] - 1], phrases[at])


def first_copies(suffixes: Suffixes, words: np.ndarray, order: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Whether each suffix is the first of a block, by ``order``, with its windows; the windows of the others are repeats."""
    runs = run_hashes(words, window)
    same = (runs[suffixes.first] * MULTIPLIER + runs[suffixes.last]) * MULTIPLIER
    same += (suffixes.at - suffixes.first).astype(np.uint64) * np.uint64(window) + (suffixes.at - suffixes.last).astype(np.uint64)
    turn = np.lexsort((suffixes.at, order))
    first = np.zeros(len(turn), dtype=bool)
    first[turn[np.unique(same[turn], return_index=True)[1]]] = True
    return first


def _depths(phrase: np.ndarray, words: np.ndarray) -> list[np.ndarray]:
    """For each depth the number of the node under which each row stands: rows with equal phrases and so many equal words share it."""
    rows = np.concatenate([phrase.astype(">u8").view(np.uint8).reshape(-1, 8), words.astype(">u4").view(np.uint8).reshape(len(words), -1)], axis=1)
    order = np.argsort(np.ascontiguousarray(rows).view(f"V{rows.shape[1]}").ravel(), kind="stable")
    above = np.roll(order, 1)
    differs = np.concatenate([(phrase[order] != phrase[above])[:, None], words[order] != words[above], np.ones((len(order), 1), dtype=bool)], axis=1)
    common = differs.argmax(axis=1)  # with the neighbour above: 0 if the phrases differ, else one more than the words in common
    nodes = []
    for depth in range(words.shape[1] + 1):
        node = np.empty(len(order), dtype=np.int64)
        node[order] = np.cumsum(common <= depth)
        nodes.append(node)
    return nodes


def repeated_windows(phrase: np.ndarray, words: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Windows that an earlier row has too, as bits: bit ``i`` stands for the window that begins ``i`` words before the suffix.

    ``words`` holds the words left of each suffix and, from the middle on, those
    that follow its phrase.  The windows of a row begin ``after`` to ``before``
    words before its suffix.
    """
    reach = words.shape[1] // 2
    right, left = _depths(phrase, words[:, reach:]), _depths(phrase, words[:, :reach][:, ::-1])
    bits = np.zeros(len(phrase), dtype=np.int64)
    for i in range(reach + 1):
        rows = np.flatnonzero((after <= i) & (i <= before))
        again = np.ones(len(rows), dtype=bool)
        again[np.unique(right[reach - i][rows] * (len(phrase) + 1) + left[i][rows], return_index=True)[1]] = False
        bits[rows[again]] |= 1 << i
    return bits


class _Block(NamedTuple):
    rows: pa.RecordBatch
    words: list[str]
    places: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def _read(rows: pa.Scalar, words: pa.Scalar, places: pa.Scalar) -> _Block:
    rows, words, places = pa.RecordBatch.from_struct_array(rows.values), _unsqueeze_words(words.as_py()), _unsqueeze_numbers(places.as_py())
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)[places]
    return _Block(rows, words, places, hashes, np.r_[0, np.cumsum(rows.column("tokens").to_numpy())])


def _shared_suffixes(block: _Block, phrases: pa.Scalar, window: int, phrase: int) -> tuple[Suffixes, np.ndarray, np.ndarray]:
    """The suffixes of a block that begin with one of ``phrases``, the document of each, and whether it is the first of its kind."""
    suffixes = sample_suffixes(block.hashes, block.bounds, window, phrase)
    known = phrases.values.to_numpy().view(np.uint64) if phrases.is_valid else np.zeros(0, dtype=np.uint64)
    suffixes = suffixes.take(np.isin(suffixes.phrase, known))
    document = np.searchsorted(block.bounds, suffixes.at, side="right") - 1
    ids = pc.rank(block.rows.column("doc_id"), null_placement="at_end", tiebreaker="dense").to_numpy()
    return suffixes, document, first_copies(suffixes, block.hashes, ids[document], window)


def remove_repeats(docs: DataFrame, window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """``docs`` without passages that stand earlier in the corpus.

    Words are split at ASCII white space.  Each word covered by a run of
    ``window`` words that also begins earlier, in a document of a smaller
    ``doc_id`` or further up in the same one, is removed; runs are judged on the
    texts as they came.  ``text`` then holds the kept words, joined by one space;
    ``n_words`` and ``n_removed`` are added, in place of columns of these names.
    A null text has no words and becomes an empty one.  Rows without an id come
    last, and rows that repeat an id count one after the other in a fixed order.
    """
    reach = window - phrase
    others = F.struct(*[docs[c] for c in docs.columns if c not in ("text", "n_words", "n_removed")]).alias("others")
    blocks = saved_by(text_blocks(docs.select(F.col("doc_id").cast("long"), others, "text")), "block", "text-blocks")
    content = ("rows", "words", "places")

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, *rest in zip(*(batch.column(c) for c in ("block", *content))):
                block_words = _read(*rest)
                found, count = np.unique(sample_suffixes(block_words.hashes, block_words.bounds, window, phrase).phrase, return_counts=True)
                yield pa.record_batch({"phrase": pa.array(found.view(np.int64)), "block": pa.array(np.full(len(found), block.as_py())), "again": pa.array(count > 1)})

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, *rest, shared in zip(*(batch.column(c) for c in ("block", *content, "phrases"))):
                block_words = _read(*rest)
                found, document, first = _shared_suffixes(block_words, shared, window, phrase)
                found, document = found.take(first), document[first]
                codes = np.pad(block_words.hashes.astype(np.uint32), reach)
                offsets = np.r_[np.arange(-reach, 0), np.arange(phrase, window)]
                for some in np.array_split(np.arange(len(found.at)), len(found.at) // 50_000 + 1):
                    at, low, high = (column[some][:, None] for column in found[:3])
                    words = np.where((at + offsets >= low) & (at + offsets < high + window), codes[at + offsets + reach], 0).astype("<u4")
                    yield pa.record_batch({
                        "phrase": pa.array(found.phrase[some].view(np.int64)), "doc_id": block_words.rows.column("doc_id").take(pa.array(document[some])),
                        "block": pa.array(np.full(len(some), block.as_py())), "at": pa.array(at.ravel(), pa.int32()),
                        "before": pa.array((at - low).ravel(), pa.int32()), "after": pa.array((at - high).ravel(), pa.int32()),
                        "words": pa.FixedSizeBinaryArray.from_buffers(pa.binary(words.shape[1] * 4), len(some), [None, pa.py_buffer(words.tobytes())]).cast(pa.binary()),
                    })

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, kept = [], 0  # the first ``kept`` rows were given out before

        def build(rows: pa.Table, kept: int) -> tuple[pa.RecordBatch, pa.Table]:
            phrase, before, after = (rows.column(c).to_numpy() for c in ("phrase", "before", "after"))
            words = np.frombuffer(b"".join(rows.column("words").to_pylist()), dtype="<u4").reshape(len(rows), -1)
            bits = repeated_windows(phrase, words, before, after)
            open_rows = (phrase == phrase[-1]) & (np.bitwise_count(bits) < before - after + 1)
            new = np.flatnonzero(bits[kept:]) + kept
            out = rows.select(["block", "at"]).take(pa.array(new)).append_column("bits", pa.array(bits[new], pa.int32()))
            return out.combine_chunks(), rows.filter(pa.array(open_rows))

        for batch in batches:
            waiting.append(pa.Table.from_batches([batch]))
            if sum(map(len, waiting)) >= GROUP + kept:
                out, rest = build(pa.concat_tables(waiting), kept)
                yield from out.to_batches()
                waiting, kept = [rest], len(rest)
        if sum(map(len, waiting)) > kept:
            yield from build(pa.concat_tables(waiting), kept)[0].to_batches()

    found = blocks.select("block", *content).mapInArrow(phrases, "phrase long, block long, again boolean")
    found = found.withColumn("blocks", F.count("*").over(Window.partitionBy("phrase"))).where("again or blocks > 1")
    found = found.groupBy("block").agg(F.collect_list("phrase").alias("phrases"))
    blocks = saved_by(blocks.hint("merge").join(found, "block", "left").select("block", "phrases"), "block", "phrases").join(blocks, "block")
    rows = blocks.mapInArrow(suffixes, "phrase long, doc_id long, block long, at int, before int, after int, words binary")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["phrase", F.col("doc_id").asc_nulls_last(), "block", "at"]
    bits = rows.repartition(parts, "phrase").sortWithinPartitions(*order).mapInArrow(subtrees, "block long, at int, bits int")
    bits = bits.groupBy("block").agg(F.collect_list("at").alias("at"), F.collect_list("bits").alias("bits"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *rest, shared, at, bits in zip(*(batch.column(c) for c in (*content, "phrases", "at", "bits"))):
                block = _read(*rest)
                found, _, first = _shared_suffixes(block, shared, window, phrase)
                starts = np.zeros(len(block.places) + 1, dtype=np.int64)
                copies = found.take(~first)
                starts[spans(copies.first, copies.last - copies.first + 1)] = 1
                if at.is_valid:
                    at, bits = at.values.to_numpy(), bits.values.to_numpy()
                    for i in range(reach + 1):
                        starts[at[bits >> i & 1 == 1] - i] = 1
                begun = np.cumsum(starts)[:-1]
                keep = begun == np.r_[np.zeros(window, dtype=np.int64), begun][: len(begun)]
                bounds = np.r_[0, np.cumsum(keep)][block.bounds]
                words = pa.array(block.words, pa.string()).take(pa.array(block.places[keep]))
                text = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), words), " ")
                n_words = np.diff(block.bounds)
                yield pa.record_batch({
                    "others": block.rows.column("others"), "text": text, "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_words - np.diff(bounds), pa.int64()),
                })

    schema = T.StructType([T.StructField("others", docs.select(others).schema["others"].dataType)]).add("text", "string").add("n_words", "long").add("n_removed", "long")
    return blocks.hint("merge").join(bits, "block", "left").mapInArrow(cut, schema).select("others.*", "text", "n_words", "n_removed")


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Words of the ``documents`` table that repeat an earlier passage of 20 words or more, and digests of the rest."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
