"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.shared import Staged

#: Links a task joins up before it hands on what they connect.
LINKS_AT_ONCE = 1_000_000


class UnionFind:
    """Sets of numbers, each known by its smallest member."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def find(self, x: int) -> int:
        parent, root = self.parent, x
        while (up := parent.setdefault(root, root)) != root:
            root = up
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    def union(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)

    def links(self) -> pa.RecordBatch:
        """A link from each member to the smallest of its set."""
        rows = [(x, root) for x in list(self.parent) if (root := self.find(x)) != x]
        both = np.array(rows, np.int64).reshape(-1, 2)
        return pa.record_batch([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])


def _joined_up(batches):
    found = UnionFind()
    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            found.union(a, b)
        if len(found.parent) > LINKS_AT_ONCE:
            yield found.links()
            found = UnionFind()
    yield found.links()


def _towards_smallest(links: DataFrame) -> DataFrame:
    """One round: every member is linked to the smallest neighbour of each of its neighbours.

    First each number's larger neighbours go to its smallest one, then its
    smaller neighbours do; both keep the components as they are.  Counts
    are kept by partial aggregates, so a number with very many neighbours
    is not gathered anywhere.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    smaller = larger.where("a > b").distinct()
    least = smaller.groupBy("a").agg(F.min("b").alias("least"))
    star = smaller.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return star.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> Staged:
    """``node`` and ``component``, the smallest number it is connected with, for all linked numbers.

    ``links`` has bigint columns ``a`` and ``b``.  Tasks first join up the
    links they hold, which leaves at most one link a number and task;
    rounds over the whole table then go on until nothing changes.  A
    component's smallest number has a row as well; links of a number to
    itself count for nothing, and no links give no rows.
    """
    now = Staged(links.select("a", "b").where("a <> b").mapInArrow(_joined_up, "a bigint, b bigint"))
    state = None
    while True:
        after = Staged(_towards_smallest(now.df))
        now.discard()
        now = after
        row = now.df.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if tuple(row) == state:
            break
        state = tuple(row)
    named = now.df.select(F.col("a").alias("node"), F.col("b").alias("component"))
    result = Staged(named.union(named.select("component", "component").distinct()))
    now.discard()
    return result
