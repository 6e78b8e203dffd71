"""BPE encoding through a table of distinct words, and decoding through a table of pieces.

Words are split at white space, where no token of a word tokenizer can cross.

1. Texts are cut into blocks of some megabytes.  A block keeps its distinct words,
   and for every position of its texts the place of the word among them.
2. The words of all blocks meet in buckets by their hash, where the ``tokenizers``
   library encodes each distinct word once for 32 GB of text.  A frequent word
   comes once from each block, however often it stands there.
3. The ids return to their blocks and are joined back by position.

Decoding joins ids with the pieces of the vocabulary.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from kassa.config import table_path
from kassa.llm.frames import saved_by, spans, split_words, text_slices

WORD_TABLE_SIZE = 250_000  # words that a task remembers at most
BLOCK_BYTES = 8 << 20  # text whose words are looked up together
BLOCKS_A_BUCKET = 4
MOST_BUCKETS = 64  # runs that the words of a block are dealt into at most
BLOCKS_A_GROUP = 4096  # 32 GB of text, for which each distinct word is encoded once
ROWS_AT_ONCE = 256  # rows of a block whose tokens are put together at once
HASH_BITS = 31


def read_tokenizer(path: str | None = None) -> str:
    """The JSON text of a tokenizer file; by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


# Words without other characters, hence of composed Latin letters, digits and
# signs alone, are normalised by lower-casing.
NOT_LATIN = r"[^!-~\x{a1}-\x{24f}]"


def _byte_letters() -> dict[int, int]:
    """The letter that byte-level vocabularies write for each byte: itself where it prints, else the next from U+0100."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    return {b: 256 + i for i, b in enumerate(others)}


class WordTable:
    """Ids of each distinct word seen so far.

    The library encodes a word whole.  Where a tokenizer lower-cases and then
    splits by one pattern, Latin words take a shorter way: they are split here,
    and the library's BPE model encodes each distinct part once.
    """

    def __init__(self, tokenizer: str, limit: int = WORD_TABLE_SIZE) -> None:
        self.limit = limit
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.model._resize_cache(0)  # each word comes once
        self.added = [t["content"] for t in json.loads(tokenizer)["added_tokens"]]
        self.pattern = _part_pattern(json.loads(tokenizer))
        self.letters = _byte_letters()
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.parts: dict[str, bytes] = {}  # ids as in an array, which take a third of a list's memory
        self.ids, self.ends = array("i"), array("q", [0])
        self.again = array("b")  # 1 for each word that came again

    def forget_rare(self) -> None:
        """Keep only the words that came again since the last time, or none if they would fill half the table."""
        kept = np.flatnonzero(self.again)
        kept = kept[: 0 if len(kept) > self.limit // 2 else None]
        words, ids, ends = list(self.rows), np.asarray(self.ids), np.asarray(self.ends)
        starts, lengths = ends[kept], ends[kept + 1] - ends[kept]
        ids, parts = ids[spans(starts, lengths)], self.parts
        self.forget()
        if len(parts) <= self.limit // 2:
            self.parts = parts
        self.rows = {words[i]: row for row, i in enumerate(kept.tolist())}
        self.ids.frombytes(ids.tobytes())
        self.ends.frombytes(np.cumsum(lengths).tobytes())
        self.again.frombytes(bytes(len(kept)))

    def _learn(self, words: list[str]) -> None:
        whole = pc.match_substring_regex(pa.array(words, pa.string()), NOT_LATIN).to_pylist() if self.pattern else [True] * len(words)
        text = "\n".join(words)
        if any(t in text for t in self.added):
            whole = [w or any(t in word for t in self.added) for w, word in zip(whole, words)]
        apart = [word for word, w in zip(words, whole) if not w]
        words = [word for word, w in zip(words, whole) if w]
        self.rows.update(zip(apart + words, range(len(self.rows), len(self.rows) + len(whole))))
        if apart:
            parts = self.pattern.findall("\n".join(apart).lower() + "\n")
            for part in set(parts).difference(self.parts, "\n"):
                letters = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
                self.parts[part] = array("i", [t.id for t in self.model.tokenize(letters)]).tobytes()
            for part in parts:
                if part == "\n":
                    self.ends.append(len(self.ids))
                else:
                    self.ids.frombytes(self.parts[part])
        for encoding in self.tokenizer.encode_batch_fast(words, add_special_tokens=False):
            self.ids.extend(encoding.ids)
            self.ends.append(len(self.ids))

    def look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words``, and how many each has."""
        if len(self.rows) > self.limit:
            self.forget_rare()
        known = len(self.rows)
        self._learn([word for word in words if word not in self.rows])
        self.again.frombytes(bytes(len(self.rows) - known))
        row = np.fromiter(map(self.rows.__getitem__, words), dtype=np.int64, count=len(words))
        np.asarray(self.again)[row[row < known]] = 1
        ends = np.asarray(self.ends)
        starts, lengths = ends[row], ends[row + 1] - ends[row]
        return np.asarray(self.ids)[spans(starts, lengths)], lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the bounds of each text in them."""
        words = split_words(texts)
        return place_ids(*self.look_up(words.distinct), words.codes, words.bounds)


def place_ids(ids: np.ndarray, lengths: np.ndarray, places: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the words at ``places`` one after the other, and the ``bounds`` of texts, given in words, as bounds in them."""
    starts = np.cumsum(lengths) - lengths
    return ids[spans(starts[places], lengths[places])], np.r_[0, np.cumsum(lengths[places])][bounds]


def _part_pattern(settings: dict) -> regex.Pattern | None:
    """The pattern by which a tokenizer splits lower-cased words into byte-level parts, and line ends between words; none if it works otherwise."""
    normal = (settings["normalizer"] or {}).get("normalizers", [])
    split = (settings["pre_tokenizer"] or {}).get("pretokenizers", [])
    if [n["type"] for n in normal] != ["NFC", "Replace", "Lowercase"] or normal[1]["pattern"] != {"Regex": r"\s+"}:
        return None
    if [s["type"] for s in split] != ["Split", "ByteLevel"] or not split[0]["invert"] or split[0]["behavior"] != "Removed":
        return None
    return None if split[1]["use_regex"] or split[1]["add_prefix_space"] else regex.compile(split[0]["pattern"]["Regex"] + r"|\n")


def _hashes(words: list[str]) -> np.ndarray:
    return (pd.util.hash_array(np.array(words, dtype=object), categorize=False) >> (64 - HASH_BITS)).astype(np.int64)


def _squeeze(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.Codec("zstd").compress(data, asbytes=True)


def _unsqueeze(data: bytes) -> bytes:
    return pa.Codec("zstd").decompress(data[8:], decompressed_size=int.from_bytes(data[:8], "little"), asbytes=True)


def _squeeze_numbers(numbers: np.ndarray) -> bytes:
    """All lowest bytes come first, as they compress best together."""
    return _squeeze(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unsqueeze_numbers(data: bytes) -> np.ndarray:
    return np.frombuffer(_unsqueeze(data), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int32)


def _squeeze_words(words: list[str]) -> bytes:
    return _squeeze("\n".join(words).encode())


def _unsqueeze_words(data: bytes) -> list[str]:
    return _unsqueeze(data).decode().split("\n")


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def text_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` in blocks: ``block``, its ``rows`` without their text, its distinct ``words`` by hash, and ``places``.

    ``places`` gives each word of the texts, in order, as its index in ``words``;
    ``tokens`` of a row counts the words of its text.  Words and places are compressed.
    """
    row = T.StructType([*docs.drop("text").schema, T.StructField("tokens", T.IntegerType())])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for block, batch in enumerate(text_slices(batches, "text", BLOCK_BYTES), first):
            words = split_words(batch.column("text"))
            order = np.argsort(_hashes(words.distinct), kind="stable")
            place = np.empty(len(order), dtype=np.int64)
            place[order] = np.arange(len(order))
            rows = batch.drop_columns(["text"]).append_column("tokens", pa.array(np.diff(words.bounds), pa.int32()))
            yield pa.record_batch({
                "block": pa.array([block], pa.int64()), "rows": _one_list(rows.to_struct_array()),
                "words": pa.array([_squeeze_words([words.distinct[i] for i in order.tolist()])], pa.binary()),
                "places": pa.array([_squeeze_numbers(place[words.codes])], pa.binary()),
            })

    return docs.mapInArrow(split, T.StructType([
        T.StructField("block", T.LongType()), T.StructField("rows", T.ArrayType(row)),
        T.StructField("words", T.BinaryType()), T.StructField("places", T.BinaryType()),
    ]))


def word_ids(blocks: DataFrame, tokenizer: str, buckets: int, groups: int = 1) -> DataFrame:
    """The ids of the ``words`` of all blocks, in runs: ``block``, ``first`` (index of the run's first word), compressed ``lengths`` and ``ids``.

    Blocks are dealt into ``groups``, and the words of a group into ``buckets``
    by ranges of their hashes, so all copies of a word in a group meet in one
    bucket and the word is encoded once for them.  A task remembers the words of
    one bucket at a time.  With more blocks the groups grow in number and the
    buckets don't, so there are never more than ``buckets`` runs for each block.
    """
    shared = blocks.sparkSession.sparkContext.broadcast(tokenizer)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words in zip(batch.column("block").to_pylist(), batch.column("words")):
                words, group = _unsqueeze_words(words.as_py()), sum(divmod(block, 1 << 32)) % groups
                bucket = (_hashes(words) * buckets >> HASH_BITS) + group * buckets
                first = np.flatnonzero(np.diff(bucket, prepend=-1))
                runs = [_squeeze_words(words[a:b]) for a, b in zip(first.tolist(), [*first[1:].tolist(), len(words)])]
                yield pa.record_batch({
                    "bucket": pa.array(bucket[first], pa.int64()), "block": pa.array([block] * len(runs), pa.int64()),
                    "first": pa.array(first, pa.int32()), "words": pa.array(runs, pa.binary()),
                })

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, last = WordTable(shared.value), None
        for batch in batches:
            lengths, ids = [], []
            for bucket, words in zip(batch.column("bucket").to_pylist(), batch.column("words")):
                if bucket != last:
                    table.forget()
                    last = bucket
                found, sizes = table.look_up(_unsqueeze_words(words.as_py()))
                lengths.append(_squeeze_numbers(sizes))
                ids.append(_squeeze_numbers(found))
            yield pa.record_batch({
                "block": batch.column("block"), "first": batch.column("first"), "lengths": pa.array(lengths, pa.binary()), "ids": pa.array(ids, pa.binary()),
            })

    dealt = blocks.select("block", "words").mapInArrow(deal, "bucket long, block long, first int, words binary")
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(encode, "block long, first int, lengths binary, ids binary")


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with ``tokens array<int>``, its whole ``text`` encoded, in place of the text; a null text has no tokens.

    Ids equal ``encode(text, add_special_tokens=False)`` of the library without
    truncation and padding, for tokenizers that drop white space; others are
    refused.  A column ``tokens`` of ``docs`` is replaced.
    """
    if Tokenizer.from_str(tokenizer).encode(" a  a ", add_special_tokens=False).ids != 2 * Tokenizer.from_str(tokenizer).encode("a", add_special_tokens=False).ids:
        raise ValueError("this tokenizer keeps white space, so its words can't be encoded one by one")
    docs = docs.drop("tokens")
    blocks = saved_by(text_blocks(docs), "block", "text-blocks")
    count = blocks.count()
    runs = word_ids(blocks, tokenizer, min(count // BLOCKS_A_BUCKET + 1, MOST_BUCKETS), count // BLOCKS_A_GROUP + 1)
    found = runs.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("first", "lengths", "ids"))).alias("found"))

    def join_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, places, found in zip(*(batch.column(c) for c in ("rows", "places", "found"))):
                rows = pa.RecordBatch.from_struct_array(rows.values)
                bounds = np.r_[0, np.cumsum(rows.column("tokens").to_numpy())]
                lengths, ids = (np.concatenate([_unsqueeze_numbers(x) for x in found.values.field(c).to_pylist()]) for c in ("lengths", "ids"))
                places = _unsqueeze_numbers(places.as_py())
                for start in range(0, rows.num_rows, ROWS_AT_ONCE):
                    some = rows.slice(start, ROWS_AT_ONCE)
                    words = bounds[start : start + some.num_rows + 1]
                    tokens, ends = place_ids(ids, lengths, places[words[0] : words[-1]], words - words[0])
                    yield some.set_column(some.num_columns - 1, "tokens", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens)))

    schema = T.StructType([*docs.drop("text").schema, T.StructField("tokens", T.ArrayType(T.IntegerType()))])
    return blocks.drop("words").hint("merge").join(found, "block").mapInArrow(join_back, schema)


def decode_tokens(rows: DataFrame, tokenizer: str) -> DataFrame:
    """``rows`` with its ``tokens`` decoded as ``decoded string``: the pieces of the ids, special ones too, joined by spaces.

    That is ``decode(ids, skip_special_tokens=False)`` of a tokenizer without a
    decoder of its own; others are refused.  Ids outside the vocabulary are
    skipped; null tokens give an empty text.
    """
    if json.loads(tokenizer).get("decoder"):
        raise ValueError("this tokenizer has a decoder of its own")
    shared = rows.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Tokenizer.from_str(shared.value).get_vocab(with_added_tokens=True)
        table = np.full(max(pieces.values()) + 1, None, dtype=object)
        table[list(pieces.values())] = list(pieces)
        table = pa.array(table, pa.string())
        for batch in text_slices(batches, "tokens"):
            lists = batch.column("tokens")
            lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            found = table.take(pa.array(np.where((ids >= 0) & (ids < len(table)), ids, -1), mask=(ids < 0) | (ids >= len(table))))
            known = found.is_valid().to_numpy(zero_copy_only=False)
            bounds = np.r_[0, np.cumsum(known)][np.r_[0, np.cumsum(lengths)]]
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found.drop_null()), " ")
            yield batch.append_column("decoded", joined)

    rows = rows.drop("decoded")
    return rows.mapInArrow(decode, T.StructType([*rows.schema, T.StructField("decoded", T.StringType())]))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of the token ids and of the decoded text for the ``documents`` table."""
    tokenizer = read_tokenizer()
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    rows = decode_tokens(encode_texts(docs, tokenizer), tokenizer)
    return rows.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
