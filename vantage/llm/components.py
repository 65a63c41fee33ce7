"""Groups of linked ids: union-find inside tasks, stars between them."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.session import shared_dir


class UnionFind:
    """Disjoint sets, each named after its smallest member."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def find(self, x: int) -> int:
        top = x
        while (up := self.parent.get(top, top)) != top:
            top = up
        while x != top:
            self.parent[x], x = top, self.parent.get(x, x)
        return top

    def union(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reduce each batch's links to a forest, whose size follows the ids and not the links."""
    for batch in batches:
        sets = UnionFind()
        for a, b in zip(batch.node.tolist(), batch.up.tolist(), strict=True):
            sets.union(a, b)
        yield pd.DataFrame([(x, sets.find(x)) for x in list(sets.parent) if sets.find(x) != x], columns=["node", "up"], dtype="int64")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every id in the ``a, b`` links but the components' own smallest ids.

    Every id is linked to its smallest neighbour in turn, seen from above and
    from below, until each component is one star around its smallest id. Rows
    with a null end are left out.
    """
    shared_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("up")).filter("a != b").distinct()
    edges, before = edges.mapInPandas(_fold, "node long, up long").checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "up").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.withColumnRenamed("up", "component")
        before = state
        both = edges.unionAll(edges.select(F.col("up").alias("node"), F.col("node").alias("up")))
        low = both.groupBy("node").agg(F.min("up").alias("low")).withColumn("low", F.least("node", "low"))
        edges = both.filter("up > node").join(low, "node").select(F.col("up").alias("node"), F.col("low").alias("up")).distinct()
        low = edges.groupBy("node").agg(F.min("up").alias("low"))
        beside = edges.join(low, "node").filter("up != low").select(F.col("up").alias("node"), F.col("low").alias("up"))
        edges = beside.unionAll(low.withColumnRenamed("low", "up")).distinct().checkpoint()
