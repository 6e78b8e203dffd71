"""Connected components of links between rows, as Spark joins and aggregates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.frames import saved


class Forest:
    """Union-find over the links that one task has seen; each root is the smallest node of its tree."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def find(self, x: int) -> int:
        parent = self.parent
        root = x
        while (up := parent.get(root, root)) != root:
            root = up
        while x != root:
            parent[x], x = root, parent.get(x, x)
        return root

    def link(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        self.parent[max(a, b)] = self.parent[min(a, b)] = min(a, b)

    def edges(self) -> pa.RecordBatch:
        """One link from each node to the root of its tree."""
        pairs = [(x, r) for x in self.parent if (r := self.find(x)) != x]
        a, b = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
        return pa.record_batch({"a": pa.array(a), "b": pa.array(b)})


def forest(links: DataFrame) -> DataFrame:
    """Fewer links ``a, b`` with the same components: a forest for each partition."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = Forest()
        for batch in batches:
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                trees.link(a, b)
        yield trees.edges()

    return links.select("a", "b").mapInArrow(contract, "a long, b long")


def components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """``node, component`` for every node of the undirected ``links`` (columns ``a``, ``b``).

    The component is the smallest node reachable.  Nodes without a link to
    another node are not returned; nulls are no nodes.  Alternates the large
    and small star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), until nothing changes: a number of rounds logarithmic
    in the nodes, each a few joins.  Minima are saved before they are joined
    back, so that Spark can split the rows of a node with very many links.
    """
    now = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    for _ in range(max_rounds):
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            roots = now.select("b").distinct()
            return now.union(roots.select("b", "b")).toDF("node", "component")
        before = state
        both = now.union(now.select("b", "a")).toDF("u", "v")
        least = saved(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "minima")
        large = saved(both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct(), "links")
        least = saved(large.groupBy("a").agg(F.min("b").alias("m")), "minima")
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = saved(small.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
