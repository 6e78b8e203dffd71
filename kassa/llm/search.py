"""Ranked word search: the best documents of the corpus for each of many query texts.

Scores are BM25 (k1 = 0.8, b = 0.75) in whole numbers, so they are the same on
every machine.  Documents are indexed in segments of some megabytes; for each
segment Spark brings together the inverted lists of the terms that any query
uses, and the queries in packs of bounded size.  A segment is searched in two
ways at once:

* Short lists are taken term by term: their scores are summed for each document.
* The sums then act as one list, with a bound like any other, beside the long
  lists.  Documents are visited in order, some at a time; a long list is only
  looked up for documents that can still reach the best ones found so far.

The best documents of all segments are merged by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.config import table_path
from kassa.llm.frames import Words, saved, split_words, text_slices
from kassa.operators.joins import dimension_join

RESULTS = 10
SEGMENT_BYTES = 8 << 20
PACK_TERMS = 100_000  # query terms that a search task holds at once
SHORT = 16  # a list is short if it holds at most one in so many documents of its segment
VISITED = 1024  # documents visited at a time
LETTERS = bytes(b if chr(b).isalnum() else 32 for b in range(128)).lower() + bytes(range(128, 256))

POSTINGS = "segment long, term long, docs array<int>, counts array<int>, doc_ids array<long>"


def split_terms(texts: pa.Array) -> Words:
    """Terms are runs of ASCII letters and digits and of all characters from U+0080; only A-Z are lower-cased.  A null text has none."""
    texts = pc.fill_null(texts, "")
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
    letters = texts.buffers()[2][int(ends[0]) : int(ends[-1])].to_pybytes().translate(LETTERS) if ends[-1] > ends[0] else b""
    return split_words(pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(letters)))


def _term_hashes(terms: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(terms, dtype=object), categorize=False).view(np.int64)


def _counted(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each term of each text once, by term, then text: the term's code, the text, and how often it stands there."""
    texts = len(words.bounds) - 1
    pairs, counts = np.unique(words.codes.astype(np.int64) * texts + words.text, return_counts=True)
    return *np.divmod(pairs, max(texts, 1)), counts


def inverted_lists(docs: DataFrame) -> DataFrame:
    """The inverted index of ``docs`` (``doc_id``, ``text``) as a table.

    ``docs`` of a row are places in the segment, ascending, and ``counts`` how
    often each holds ``term`` (a hash).  One more row for each segment has
    ``doc_ids``; its ``counts`` are the lengths of the documents in terms.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, batch in enumerate(text_slices(batches, "text", SEGMENT_BYTES), TaskContext.get().partitionId() << 32):
            words = split_terms(batch.column("text"))
            term, doc, count = _counted(words)
            starts = np.flatnonzero(np.diff(term, prepend=-1))
            places = pa.array(np.r_[starts, len(term)], pa.int32())
            rows = len(starts)
            yield pa.record_batch({
                "segment": pa.array(np.full(rows, segment)), "term": pa.array(_term_hashes(words.distinct)[term[starts]]),
                "docs": pa.ListArray.from_arrays(places, pa.array(doc, pa.int32())), "counts": pa.ListArray.from_arrays(places, pa.array(count, pa.int32())),
                "doc_ids": pa.nulls(rows, pa.list_(pa.int64())),
            })
            lengths = pa.array(np.diff(words.bounds), pa.int32())
            yield pa.record_batch({
                "segment": pa.array([segment]), "term": pa.array([segment]), "docs": pa.nulls(1, pa.list_(pa.int32())),
                "counts": pa.ListArray.from_arrays([0, len(lengths)], lengths), "doc_ids": pa.ListArray.from_arrays([0, len(lengths)], batch.column("doc_id")),
            })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, POSTINGS)


def query_terms(queries: DataFrame) -> DataFrame:
    """``query, term, repeats`` for each term of each row of ``queries`` (``query``, ``text``)."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = split_terms(batch.column("text"))
            term, row, count = _counted(words)
            yield pa.record_batch({"query": batch.column("query").take(pa.array(row)), "term": pa.array(_term_hashes(words.distinct)[term]), "repeats": pa.array(count, pa.int64())})

    return queries.select("query", "text").mapInArrow(split, "query long, term long, repeats long")


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], doc_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` documents with the highest sums above 0, equal ones by ascending id.

    Each list gives places of documents, ascending, and what each adds.
    """
    short = [x for x in lists if SHORT * len(x[0]) <= len(doc_ids)]
    long = sorted((x for x in lists if SHORT * len(x[0]) > len(doc_ids)), key=lambda x: -x[1].max())
    sums = np.zeros(len(doc_ids), dtype=np.int64)
    if short:
        np.add.at(sums, np.concatenate([x[0] for x in short]), np.concatenate([x[1] for x in short]))
    rest = np.r_[np.cumsum([x[1].max() for x in long][::-1])[::-1], 0].astype(np.int64)  # what the lists from each on can add
    summed = np.flatnonzero(sums)
    # The k highest sums so far are a bound that the k best documents reach.
    least = max(1, np.partition(sums[summed], -k)[-k]) if len(summed) >= k else 1
    best, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    for start in range(0, len(doc_ids), VISITED):
        stop = start + VISITED
        # A document that only stands in lists which together stay below the bound is never visited.
        visited = [summed[slice(*np.searchsorted(summed, (start, stop)))]]
        visited += [docs[slice(*np.searchsorted(docs, (start, stop)))] for (docs, _), most in zip(long, rest) if most >= least]
        docs = np.unique(np.concatenate(visited)) if len(visited) > 1 else visited[0]
        score = sums[docs]
        for (places, adds), most, after in zip(long, rest, rest[1:]):
            able = score + most >= least
            docs, score = docs[able], score[able]
            if not len(docs):
                break
            at = np.minimum(np.searchsorted(places, docs), len(places) - 1)
            score = score + np.where(places[at] == docs, adds[at], 0)
        able = score >= least
        best, scores = np.r_[best, docs[able]], np.r_[scores, score[able]]
        if len(best) >= k:
            order = np.lexsort((doc_ids[best], -scores))[:k]
            best, scores = best[order], scores[order]
            least = max(least, scores[-1])
    order = np.lexsort((doc_ids[best], -scores))
    return best[order], scores[order]


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = RESULTS) -> DataFrame:
    """``queries`` without their ``text``, each row once for each of its ``k`` best documents: ``rank`` from 1, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``; ``queries`` has ``text`` and any other
    columns, but for ``query``, which numbers its rows here.  A query counts a term as often as it
    repeats it.  Documents with score 0 are left out, so a query may get fewer
    rows or, without known terms, none.  Equal scores go by ascending ``doc_id``,
    rows without an id last.  Columns of ``queries`` with these names are replaced.
    """
    queries = saved(queries.drop("rank", "doc_id", "score").withColumn("query", F.monotonically_increasing_id()), "queries")
    asked = saved(query_terms(queries), "query-terms")
    known = asked.select("term").distinct().withColumn("known", F.lit(True))
    lists = saved(inverted_lists(docs).join(known, "term", "left").where("known or doc_ids is not null").drop("known"), "inverted-lists")
    n, total = lists.where("doc_ids is not null").select(
        F.sum(F.size(F.filter("counts", lambda c: c > 0))), F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, c: a + c))
    ).first()
    n, total = n or 0, total or 1
    found = lists.where("doc_ids is null").groupBy("term").agg(F.sum(F.size("docs")).alias("df"))
    weight = F.floor(1000 * F.log((2 * n + 2) / (2 * F.col("df") + 1)))
    packs = asked.count() // PACK_TERMS + 1
    asked = asked.join(found, "term").groupBy("query").agg(F.collect_list(F.struct("term", (F.col("repeats") * weight).alias("weight"))).alias("terms"))
    asked = asked.groupBy(F.pmod(F.xxhash64("query"), F.lit(packs)).alias("pack")).agg(F.collect_list(F.struct("query", "terms")).alias("queries"))
    segments = lists.where("doc_ids is not null").select("segment", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(packs - 1).cast("long"))).alias("pack_no"))
    asked = dimension_join(segments, saved(asked, "query-packs"), "pack_no", "pack").select("segment", "queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        doc_ids = portion = None
        for batch in batches:
            for term, places, counts, ids, asked in zip(batch.column("term").to_pylist(), *(batch.column(c) for c in ("docs", "counts", "doc_ids", "queries"))):
                if ids.is_valid:  # a segment begins
                    doc_ids = ids.values
                    sortable = pc.fill_null(doc_ids, np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
                    portion, postings = 25 + 75 * counts.values.to_numpy().astype(np.int64) * n // total, {}
                elif places.is_valid:
                    places, counts = places.values.to_numpy(), counts.values.to_numpy().astype(np.int64)
                    postings[term] = places, 1_000_000_000 * counts // (1000 * counts + 8 * portion[places])
                else:
                    rows = []
                    for query in asked.as_py():
                        lists = [(postings[t["term"]][0], postings[t["term"]][1] * t["weight"]) for t in query["terms"] if t["term"] in postings]
                        best, scores = best_documents(lists, sortable, k)
                        rows.append((np.full(len(best), query["query"]), best, scores))
                    which, best, scores = (np.concatenate(x) for x in zip(*rows))
                    yield pa.record_batch({"query": pa.array(which), "doc_id": doc_ids.take(pa.array(best)), "score": pa.array(scores)})

    # A segment's documents come first, then its lists, then the packs of queries, one after the other.
    kind = F.when(F.col("doc_ids").isNotNull(), 0).when(F.col("docs").isNotNull(), 1).otherwise(2)
    rows = lists.unionByName(asked, allowMissingColumns=True).repartition("segment").sortWithinPartitions("segment", kind)
    best = rows.mapInArrow(search, "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return queries.drop("text").join(best, "query").drop("query").select(*[c for c in queries.columns if c not in ("text", "query")], "rank", "doc_id", "score")


def benchmark_sources(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents of the ``documents`` table closest to each ``benchmark`` item."""
    docs, items = (spark.read.parquet(table_path(tables, name)) for name in ("documents", "benchmark"))
    return rank_documents(docs, items.select("item_id", "text"))
