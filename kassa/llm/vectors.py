"""Near-duplicate embeddings by sorted projection passes.

In each pass every vector gets a new code of concatenated random hyperplane
signs.  Vectors of one label are sorted by that code, so that similar ones tend
to stand close together, and each is compared with a bounded window of
neighbours.  Pairs that reach the similarity are united across all passes.
Signs are taken around the mean of a large label, whose vectors may all point
much the same way, and the passes grow with its rows, so that the chance to miss
a pair stays below one in a million.  A label so dense that this takes more work
than comparing all its vectors is compared in blocks instead.
The links of each vector are then counted within its united group, in blocks of
bounded size, so that a group larger than a window loses no link.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.config import table_path
from kassa.llm.frames import saved
from kassa.llm.graph import Forest, components

SIMILARITY = 0.93
PASSES, WINDOW = 48, 24
BLOCK = 2048  # vectors of a group compared at once
LARGE = 2048  # rows from which a label gets a mean and passes of its own; all means take 1/2048 of the vectors' size at most
MISSED = 1e-6  # chance to miss a pair that is just similar enough


def _vectors(column: pa.Array) -> np.ndarray:
    """Little-endian doubles of equally long unit vectors as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<f8").reshape(len(column), -1)


def unit_vectors(rows: DataFrame) -> DataFrame:
    """``node, label, size, unit`` for the rows that can link: ``unit`` holds the doubles of the vector scaled to length 1.

    Left out are rows whose id or label is null and vectors that are null,
    empty or zero or hold a null or non-finite component.
    """

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, sizes = [], []
            for values in batch.column("embedding"):
                vector = np.array([] if values.as_py() is None else [np.nan if x is None else x for x in values.as_py()], dtype=np.float64)
                largest = np.abs(vector).max(initial=0.0)
                usable = np.isfinite(largest) and largest > 0
                scaled = vector / largest if usable else vector  # before squaring, which could overflow
                units.append((scaled / np.linalg.norm(scaled)).astype("<f8").tobytes() if usable else None)
                sizes.append(len(vector))
            out = pa.record_batch({"node": batch.column("vec_id"), "label": batch.column("label"), "size": pa.array(sizes, pa.int32()), "unit": pa.array(units, pa.binary())})
            yield out.filter(out.column("unit").is_valid())

    known = rows.where("vec_id is not null and label is not null and embedding is not null")
    return known.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding").mapInArrow(
        scale, "node long, label string, size int, unit binary"
    )


def passes_needed(rows: int, centre: np.ndarray, similarity: float, passes: int, window: int) -> int:
    """Passes after which a pair of a label is missed with a chance of ``MISSED``, ``passes`` at least.

    A pair stands within a window if it shares the first signs, as many as
    split the rows into parts of a window's size.  Where more passes were needed
    than compare each vector with every other, the answer is 0.
    """
    common = min(float(centre @ centre), similarity)  # the usual cosine of two vectors
    same = 1 - np.arccos((similarity - common) / (1 - common + 1e-12)) / np.pi
    found = same ** max(0.0, np.log2(rows / window))
    needed = np.log(MISSED) / np.log1p(-min(found, 1 - 1e-12))
    return max(passes, int(np.ceil(needed))) if needed <= max(passes, rows / window) else 0


def _large_labels(units: DataFrame, similarity: float, passes: int, window: int) -> DataFrame:
    """``label, size, turns, centre`` of the labels with many rows: their passes and mean vector."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list(zip(batch.column("label").to_pylist(), batch.column("size").to_pylist()))
            sums: dict[tuple[str, int], np.ndarray] = {}
            for key, unit in zip(keys, batch.column("unit")):
                vector = np.frombuffer(unit.as_py(), dtype="<f8")
                if key in sums:
                    sums[key] += vector
                else:
                    sums[key] = vector.copy()
            counts = Counter(keys)
            rows = [(*key, counts[key], total.tobytes()) for key, total in sums.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(("label", "size", "n", "total"), row)) for row in rows], schema=partial)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def mean() -> pa.RecordBatch:
            centre = total / count
            row = {"label": at[0], "size": at[1], "turns": passes_needed(count, centre, similarity, passes, window), "centre": centre.tobytes()}
            return pa.RecordBatch.from_pylist([row], schema=result)

        at, count, total = None, 0, np.zeros(0)
        for batch in batches:
            for label, size, n, part in zip(*(c.to_pylist() for c in batch.columns)):
                if (label, size) != at:
                    if at:
                        yield mean()
                    at, count, total = (label, size), 0, np.zeros(size)
                count, total = count + n, total + np.frombuffer(part, dtype="<f8")
        if at:
            yield mean()

    partial = pa.schema([("label", pa.string()), ("size", pa.int32()), ("n", pa.int64()), ("total", pa.binary())])
    result = pa.schema([("label", pa.string()), ("size", pa.int32()), ("turns", pa.int32()), ("centre", pa.binary())])
    large = units.groupBy("label", "size").count().where(F.col("count") >= LARGE).select("label", "size")
    sums = units.join(F.broadcast(large), ["label", "size"]).select("label", "size", "unit").mapInArrow(add, "label string, size int, n long, total binary")
    return sums.repartition("label", "size").sortWithinPartitions("label", "size").mapInArrow(finish, "label string, size int, turns int, centre binary")


def _passes(units: DataFrame, large: DataFrame, similarity: float, passes: int, window: int) -> DataFrame:
    """Links ``a, b`` of all passes, a forest for each partition."""

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in set(batch.column("size").to_pylist()):
                same = batch.filter(pa.array(batch.column("size").to_numpy() == size))
                vectors, last = _vectors(same.column("unit")), same.column("turns").to_numpy()
                centres = same.column("centre").dictionary_encode()
                means = np.vstack([np.zeros(size), *(np.frombuffer(c, dtype="<f8") for c in centres.dictionary.to_pylist())])
                mean = centres.indices.fill_null(-1).to_numpy() + 1
                for turn in range(last.max()):
                    if turn in last:  # some labels need no more passes
                        more = last > turn
                        same, vectors, mean, last = same.filter(pa.array(more)), vectors[more], mean[more], last[more]
                    planes = np.random.default_rng([turn, size]).standard_normal((size, 63))
                    code = (vectors @ planes > (means @ planes)[mean]) @ (1 << np.arange(62, -1, -1, dtype=np.int64))
                    turns = pa.array(np.full(len(code), turn, dtype=np.int32))
                    yield pa.record_batch({"turn": turns, "code": pa.array(code), **{c: same.column(c) for c in ("label", "size", "node", "unit")}})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, before, at = Forest(), None, None
        for batch in batches:
            keys = np.array(list(zip(*(batch.column(c).to_pylist() for c in ("turn", "label", "size")))), dtype=object)
            nodes, units = batch.column("node").to_numpy(), batch.column("unit")
            edges = np.r_[0, 1 + np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)), len(keys)] if len(keys) else []
            for start, stop in zip(edges[:-1], edges[1:]):
                run, vectors = nodes[start:stop], _vectors(units.slice(start, stop - start))
                if before is not None and tuple(keys[start]) == at:
                    run, vectors = np.r_[before[0], run], np.r_[before[1], vectors]
                for step in range(1, min(window, len(run) - 1) + 1):
                    near = np.flatnonzero(np.einsum("ij,ij->i", vectors[step:], vectors[:-step]) >= similarity)
                    for a, b in zip(run[near].tolist(), run[near + step].tolist()):
                        trees.link(a, b)
                before, at = (run[-window:], vectors[-window:]), tuple(keys[start])
        yield trees.edges()

    kinds = "turn int, code long, label string, size int, node long, unit binary"
    order = ["turn", "label", "size", "code", "node"]
    units = units.join(F.broadcast(large), ["label", "size"], "left").withColumn("turns", F.coalesce("turns", F.lit(passes)))
    return units.mapInArrow(codes, kinds).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, "a long, b long")


def _compare_blocks(units: DataFrame, groups: DataFrame, similarity: float, links: bool) -> DataFrame:
    """Compare every vector with all others of its group (``node``, ``component``).

    Gives ``node, n``, how many each is similar to in a block, or with ``links``
    a forest ``a, b`` of the links.  Each row of a group is dealt to one of its
    blocks and compared with every block, so a task holds two blocks at most.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, rows, trees = None, [], Forest()

        def compared() -> pa.RecordBatch:
            vectors = np.frombuffer(b"".join(r[2] for r in rows), dtype="<f8").reshape(len(rows), -1)
            nodes, asks = np.array([r[0] for r in rows], dtype=np.int64), np.array([r[1] for r in rows], dtype=bool)
            own, found, others = nodes[asks], [], nodes[~asks]
            for some in np.array_split(np.arange(len(own)), 1 + len(own) // 256):
                near = vectors[asks][some] @ vectors[~asks].T >= similarity
                found.append(near.sum(axis=1))
                for a, b in np.argwhere(near).tolist() if links else ():
                    trees.link(int(own[some[a]]), int(others[b]))
            return pa.record_batch({"node": pa.array(own), "n": pa.array(np.concatenate(found).astype(np.int64))})

        for batch in batches:
            for *cell, node, asks, unit in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and cell != at:
                    counted = compared()
                    if not links:
                        yield counted
                    rows = []
                at = cell
                rows.append((node, asks, unit))
        if rows:
            counted = compared()
            if not links:
                yield counted
        if links:
            yield trees.edges()

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    rows = units.join(groups, "node").join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    queries = rows.select("component", F.col("own").alias("i"), every.alias("j"), "node", F.lit(True).alias("asks"), "unit")
    others = rows.select("component", every.alias("i"), F.col("own").alias("j"), "node", F.lit(False).alias("asks"), "unit")
    cells = queries.union(others)
    parts = int(units.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = "a long, b long" if links else "node long, n long"
    return cells.repartition(parts, "component", "i", "j").sortWithinPartitions("component", "i", "j").mapInArrow(compare, kind)


def _count_links(units: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """``node, n_links``: how many other vectors of its group each vector links with."""
    counts = _compare_blocks(units, groups, similarity, links=False)
    return counts.groupBy("node").agg((F.sum("n") - 1).alias("n_links"))  # a vector is similar to itself


def similar_vectors(rows: DataFrame, similarity: float = SIMILARITY, passes: int = PASSES, window: int = WINDOW) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row (columns ``vec_id``, ``embedding``, ``label``).

    Vectors link when their labels are equal and their cosine in double
    precision is at least ``similarity``.  ``component_id`` is the smallest
    ``vec_id`` reachable by links and ``kept`` marks the vector of that id.  A
    row that can't link (see ``unit_vectors``) has no links and is a group of
    its own; without an id its component is null and it is kept.  Of rows that
    repeat an id the first in value order takes part, and all return its result.
    """
    units = saved(unit_vectors(rows).groupBy("node").agg(F.min(F.struct("label", "size", "unit")).alias("v")).select("node", "v.*"), "units")
    large = saved(_large_labels(units, similarity, passes, window), "large-labels")
    links = _passes(units, large, similarity, passes, window)
    if not large.where("turns = 0").isEmpty():  # labels too dense for passes are compared whole
        dense = units.join(large.where("turns = 0"), ["label", "size"], "left_semi").select("node", F.xxhash64("label", "size").alias("component"))
        links = links.union(_compare_blocks(units, dense, similarity, links=True))
    groups = saved(components(links), "vector-groups")
    counts = saved(groups.join(_count_links(units, groups, similarity), "node"), "vector-links")
    return rows.select(F.col("vec_id").cast("long").alias("vec_id")).join(counts, F.col("vec_id") == F.col("node"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component", "vec_id"), F.lit(True)).alias("kept"),
    )


def vector_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table."""
    return similar_vectors(spark.read.parquet(table_path(tables, "embeddings")))
