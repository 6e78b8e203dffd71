"""Near-duplicate documents: a Jaccard join on word shingles by T-occurrence search.

Two texts link when their sets of five-word shingles overlap enough.  Spark
routes texts that may link into common cells and each cell is searched exactly:

1. Every text gives its distinct shingles as 64-bit hashes.  Equal sets are one
   node from here on, however many copies there are.
2. Bands of a MinHash signature route: nodes that share a band may link.  With
   128 minima and 100 bands of six, a pair just at similarity 0.75 shares none
   with a chance of about one in 100,000, and a more similar pair with less.
3. The shingle sets of each connected group of such nodes meet in one task,
   where ``linked_groups`` searches inverted lists as DivideSkip does: to share
   T shingles with a query, a text must stand in one of the query's shortest
   lists once the T - 1 longest are set aside; those few lists are merged and
   the long ones only probed for the candidates found.
4. A group too large for one task is dealt over several, each with some common
   pivots; members left unlinked are then compared with all others in blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.config import table_path
from kassa.llm.frames import saved, spans, split_words, text_slices
from kassa.llm.graph import Forest, components

WORDS = 5
PERCENT = 75
MINIMA, BANDS, BAND_ROWS = 128, 100, 6
CELL_SHINGLES = 2_000_000  # shingles that one search task holds at once
PIVOTS = 32

_random = np.random.default_rng(20240229)


def _odd(*shape: int) -> np.ndarray:
    return _random.integers(0, 1 << 63, shape, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


PLACE, MULTIPLY, ADD = _odd(64), _odd(MINIMA), _odd(MINIMA)
BAND_MINIMA = np.stack([_random.permutation(MINIMA)[:BAND_ROWS] for _ in range(BANDS)])
BAND_MULTIPLY = _odd(BANDS, BAND_ROWS)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def shingle_sets(texts: pa.Array, size: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Words are split at ASCII white space with A-Z lower-cased.  A text of fewer
    than ``size`` words has its whole sequence as its one shingle; a text
    without words, or null, has none.
    """
    words = split_words(texts, lower=True)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.distinct), dtype=np.uint64, count=len(words.distinct))[words.codes]
    rows = max(0, len(hashes) - size + 1)
    shingles = np.zeros(rows, dtype=np.uint64)
    for i in range(size):
        shingles += hashes[i : i + rows] * PLACE[i]
    shingles = _mix(shingles)
    out = []
    for start, stop in zip(words.bounds[:-1], words.bounds[1:]):
        if stop - start >= size:
            out.append(np.unique(shingles[start : stop - size + 1]))
        elif stop > start:
            out.append(_mix((hashes[start:stop] * PLACE[size : size + stop - start]).sum(dtype=np.uint64, keepdims=True)))
        else:
            out.append(np.empty(0, dtype=np.uint64))
    return out


def _node(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _minima(shingles: np.ndarray) -> np.ndarray:
    least = np.full(MINIMA, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[i : i + 4096, None] * MULTIPLY + ADD).min(axis=0))
    return least


def sketches(docs: DataFrame, size: int = WORDS) -> DataFrame:
    """``doc_id, n_shingles, node, bands``: a node is a distinct shingle set; both are null for an empty one."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), size)
            full = np.array([len(s) > 0 for s in sets])
            least = np.stack([_minima(s) for s in sets])
            bands = _mix((least[:, BAND_MINIMA] * BAND_MULTIPLY).sum(axis=2, dtype=np.uint64)).view(np.int64)
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel()), mask=pa.array(~full))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "node": pa.array([_node(s) if len(s) else None for s in sets], pa.int64()), "bands": flat,
            })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, "doc_id long, n_shingles long, node long, bands array<long>")


def _routes(sketched: DataFrame) -> DataFrame:
    """Links ``a, b`` that join all nodes sharing a band, a forest for each partition."""

    def first_of_band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, band, lead = Forest(), None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            bands, nodes = (batch.column(i).to_numpy() for i in (0, 1))
            starts = np.r_[True, bands[1:] != bands[:-1]]
            starts[0] = band is None or bands[0] != band
            leads = np.where(starts, nodes, 0)
            last = np.maximum.accumulate(np.where(starts, np.arange(len(nodes)), -1))
            leads = np.where(last >= 0, nodes[last], lead if lead is not None else 0)
            linked = leads != nodes
            for a, b in np.unique(np.stack([leads[linked], nodes[linked]]), axis=1).T.tolist():
                trees.link(a, b)
            band, lead = bands[-1], leads[-1]
        yield trees.edges()

    postings = sketched.where("node is not null").select(F.explode("bands").alias("band"), "node")
    parts = int(sketched.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return postings.repartition(parts, "band").sortWithinPartitions("band", "node").mapInArrow(first_of_band, "a long, b long")


def linked_groups(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set the index of the first set that it reaches by links of enough similarity.

    Takes one set after the other as a query against those not reached yet, so
    each set is searched for once and a large group of near copies shrinks the
    index at its first query.
    """
    sizes = np.array([len(s) for s in sets])
    group, waiting = np.full(len(sets), -1), np.ones(len(sets), dtype=bool)
    left, indexed = len(sets), 0
    for first in range(len(sets)):
        if not waiting[first]:
            continue
        group[first], waiting[first], queue = first, False, [first]
        left -= 1
        while queue and left:
            if not indexed or left < indexed / 2:
                rest = np.flatnonzero(waiting)
                lists = np.concatenate([sets[i] for i in rest])
                order = np.argsort(lists, kind="stable")
                lists, owners, indexed = lists[order], np.repeat(rest, sizes[rest])[order], left
            found = _search(sets[queue.pop()], lists, owners, waiting, sets, sizes, percent)
            waiting[found], group[found] = False, first
            left -= len(found)
            queue += found
    return group


def _search(query, lists, owners, waiting, sets, sizes, percent):
    """Indices of the waiting sets similar to ``query``."""
    starts = np.searchsorted(lists, query, side="left")
    lengths = np.searchsorted(lists, query, side="right") - starts
    overlap = -(-percent * len(query) // 100)  # T: a similar set shares so many shingles at least
    by_length = np.argsort(lengths, kind="stable")
    short, long = by_length[: len(query) - overlap + 1], by_length[len(query) - overlap + 1 :]
    found, shared = np.unique(owners[spans(starts[short], lengths[short])], return_counts=True)
    fits = waiting[found] & (100 * sizes[found] >= percent * len(query)) & (100 * len(query) >= percent * sizes[found])
    probes, out = np.sort(query[long]), []
    for i, common in zip(found[fits].tolist(), shared[fits].tolist()):
        at = np.searchsorted(sets[i], probes)
        common += int((sets[i][np.minimum(at, sizes[i] - 1)] == probes).sum())
        if 100 * common >= percent * (len(query) + sizes[i] - common):
            out.append(i)
    return out


def _cells(docs: DataFrame, sketched: DataFrame, routes: DataFrame, size: int) -> DataFrame:
    """``cell, chunks, chunk, node, shingles`` for one document of each node that may link."""
    members = (
        sketched.join(routes, "node").groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.first("component").alias("cell"), F.first("n_shingles").alias("n"))
    )
    members = saved(members, "cell-members")
    chunks = members.groupBy("cell").agg(F.ceil(F.sum("n") / CELL_SHINGLES).cast("int").alias("chunks"))
    members = members.join(chunks, "cell").withColumn("chunk", F.pmod(F.xxhash64("node"), "chunks").cast("int"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = shingle_sets(batch.column("text"), size)
            same = np.array([_node(s) for s in found]) == batch.column("node").to_numpy()  # ids may repeat with other texts
            rows = batch.drop_columns("text").append_column("shingles", pa.array([s.tobytes() for s in found], pa.binary()))
            yield rows.filter(pa.array(same))

    return (
        docs.select(F.col("doc_id").cast("long"), "text").join(members.hint("merge"), "doc_id")  # the same plan at every size
        .select("cell", "chunks", "chunk", "node", "text")
        .mapInArrow(sets, "cell long, chunks int, chunk int, node long, shingles binary")
    )


def _search_cells(rows: DataFrame, key: list[str], percent: int) -> DataFrame:
    """Links ``a, b`` found among the rows that share a key; every cell fits a task."""

    def links(nodes: list[int], shingles: list[bytes], trees: Forest) -> None:
        distinct = dict(zip(nodes, shingles))
        nodes = list(distinct)
        for node, lead in zip(nodes, linked_groups([np.frombuffer(s, dtype=np.uint64) for s in distinct.values()], percent)):
            trees.link(node, nodes[lead])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, at, nodes, shingles = Forest(), None, [], []
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in (*key, "node", "shingles")]
            for *cell, node, content in zip(*columns):
                if cell != at:
                    links(nodes, shingles, trees)
                    at, nodes, shingles = cell, [], []
                nodes.append(node)
                shingles.append(content)
        links(nodes, shingles, trees)
        yield trees.edges()

    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.select(*key, "node", "shingles").repartition(parts, *key).sortWithinPartitions(*key).mapInArrow(search, "a long, b long")


def _compare_rest(rows: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Links between chunks of large cells: every member outside a cell's largest group against all members, in blocks."""
    groups = components(links).withColumnRenamed("component", "part")
    rows = rows.join(groups, "node", "left").withColumn("part", F.coalesce("part", "node"))
    sizes = rows.groupBy("cell", "part").agg(F.count("*").alias("n"), F.sum(F.length("shingles") / 8).alias("weight"))
    cells = sizes.groupBy("cell").agg(
        F.max_by("part", F.struct("n", "part")).alias("main"),
        F.ceil((F.sum("weight") - F.max_by("weight", F.struct("n", "part"))) / CELL_SHINGLES).cast("int").alias("blocks"),
    )
    rows = rows.join(saved(cells.where("blocks > 0"), "unlinked"), "cell")
    every = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rest = rows.where("part <> main").withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), "blocks").cast("int"))
    rest = rest.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    return _search_cells(every.unionByName(rest), ["cell", "chunk", "block"], percent)


def similar_documents(docs: DataFrame, percent: int = PERCENT, size: int = WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (columns ``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` reachable by links; two texts
    link when ``100 * |A and B| >= percent * |A or B|`` for their shingle sets.
    ``percent`` must be 75 or more, which the routing is laid out for.  A text
    without words links with nothing.  Rows without an id are returned with a
    null component unless copies of their text have ids.  Repeated ids are kept
    as they are; other columns are ignored.
    """
    if percent < PERCENT:
        raise ValueError(f"similarity must be at least {PERCENT} percent")
    sketched = saved(sketches(docs, size), "sketches")
    routes = components(_routes(sketched))
    rows = saved(_cells(docs, sketched, routes, size), "cells")
    large = rows.where("chunks > 1")
    pivots = large.where(F.pmod(F.xxhash64("node", F.lit(2)), F.lit(1 << 20)) * F.col("chunks") < PIVOTS * 1000)
    pivots = pivots.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    links = saved(_search_cells(rows.union(pivots), ["cell", "chunk"], percent), "similar")
    if not large.isEmpty():
        links = links.union(_compare_rest(large, links, percent))
    nodes = sketched.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    nodes = saved(nodes.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node")), "nodes")
    smallest = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = saved(nodes.join(smallest, "component").select("node", "component_id"), "named")
    return sketched.select("doc_id", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group that links join, the document with the smallest id stays.

    Rows without an id, and texts without words, are kept.  Of rows that repeat
    an id and are copies of each other, one stays.
    """
    groups = saved(similar_documents(docs), "groups")
    marks = groups.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("doc_id") != F.col("component_id")).alias("copy"), (F.count("*") > 1).alias("repeated")
    )
    marks = saved(marks.where("copy or repeated").withColumnRenamed("doc_id", "marked_id"), "marks")
    joined = docs.join(marks.hint("merge"), docs["doc_id"] == marks["marked_id"], "left")
    mark = [marks[c] for c in marks.columns]
    once = joined.where(marks["repeated"] & ~marks["copy"]).drop(*mark).dropDuplicates(["doc_id", "text"])
    return joined.where(marks["marked_id"].isNull()).drop(*mark).unionByName(once)


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return similar_documents(spark.read.parquet(table_path(tables, "documents")))
