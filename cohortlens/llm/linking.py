"""From signatures to groups of linked items, without forming all pairs of a group.

Two items that are close enough share a signature (the callers see to that). So
the items reachable over shared signatures hold all links between them:

1. each signature joins its items to the smallest one (``shared``);
2. connected components of those edges are the candidate groups (``components``);
3. each group is compared in one task, or by pairs of blocks if it is large, and
   returns a spanning forest of its true links, never all of them (``links``).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.runtime import materialize
from cohortlens.llm.common import sized_broadcast

#: Items of a group that are compared in one task; a pair of blocks has twice as many.
BLOCK_ITEMS = 1_500

#: Given the columns of one group, pairs of row numbers that connect all linked rows.
Forest = Callable[[pa.Table], list[tuple[int, int]]]


def shared(signed: DataFrame) -> DataFrame:
    """Edges (a, b), a > b, from each item to the smallest item with an equal signature.

    ``signed`` has ``id`` and ``signatures`` (array of long). Signatures are
    first reduced to their smallest and largest item, which needs no more than
    one row per signature and task even if very many items share one.
    """
    rows = signed.select("id", F.explode("signatures").alias("signature"))
    ranges = rows.groupBy("signature").agg(F.min("id").alias("b"), F.max("id").alias("last"))
    repeated = sized_broadcast(materialize(ranges.where("b < last").select("signature", "b")))
    return rows.join(repeated, "signature").where("id > b").select(F.col("id").alias("a"), "b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each id of ``edges`` (a, b) can reach.

    Alternates two steps until nothing changes: link every larger neighbour to
    the smallest one, then every smaller neighbour. Paths shorten by half or
    more each time, so a few rounds are enough for long chains too.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        roots = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(roots, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                                F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = materialize(small.select("e.*").where("a <> b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def links(items: DataFrame, forest: Forest, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """True links (a, b) that connect the linked items of each candidate group.

    ``items``: ``id``, ``component`` and what ``forest`` compares. Small groups
    are packed into tasks; a large one is cut into blocks, and each pair
    of blocks is one task, so every pair of items meets somewhere.
    """
    sizes = materialize(items.groupBy("component").agg(F.count("*").alias("n")))
    total = sizes.agg(F.sum("n").alias("n")).first()["n"] or 0
    bins = total // block_items + 1
    blocks = F.ceil(F.col("n") / block_items).cast("int")
    placed = items.join(sized_broadcast(sizes), "component").withColumn("blocks", blocks)
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.col("component").alias("part"), F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    alone = F.array(F.struct(F.pmod(F.xxhash64("component"), F.lit(bins)).alias("part"), F.lit(-1).alias("i"), F.lit(-1).alias("j")))
    tasks = placed.withColumn("task", F.explode(F.when(F.col("blocks") == 1, alone).otherwise(pairs)))
    columns = [c for c in items.columns]

    def compare(table: pa.Table) -> pa.Table:
        table = table.take(pa.array(np.lexsort((table["id"].to_numpy(), table["component"].to_numpy()))))
        group, ids = table["component"].to_numpy(), table["id"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
        found = [(ids[start + i], ids[start + j]) for start, end in zip(cuts, cuts[1:]) if end - start > 1
                 for i, j in forest(table.slice(start, end - start))]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return tasks.select("task.*", *columns).groupBy("part", "i", "j").applyInArrow(
        lambda table: compare(table.select(columns)), "a long, b long")


def spanning(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Breadth-first forest over ``count`` rows; ``near(row, others)`` marks which of ``others`` are linked to ``row``."""
    left, edges = np.arange(count), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            row = queue.pop()
            linked = near(row, left)
            edges += [(row, other) for other in left[linked]]
            queue += left[linked].tolist()
            left = left[~linked]
    return edges
