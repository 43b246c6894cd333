"""Approximate nearest neighbours with an inverted multi-index.

Both halves of every vector are quantised on their own, so ``k`` centroids per
half make ``k * k`` cells. A query visits pairs of centroids in order of their
summed distance, taken from a heap, and reranks what lies in the cells by the
exact inner product.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.runtime import materialize
from cohortlens.llm.common import ship_package

#: Vectors from which centroids and the visited share are learnt, at most.
SAMPLE_VECTORS = 8_192
#: Centroids of each half at least, if the sample has enough vectors for them. Their number grows with the
#: table, so that a cell holds about ``CELL_VECTORS`` of it.
CENTROIDS = 16
CELL_VECTORS = 200
#: Vectors in the sample for each centroid.
SAMPLE_PER_CENTROID = 64
TARGET_RECALL = 0.96
BLOCK_VECTORS = 4_096
#: Queries that one task compares with a block, about.
BLOCK_QUERIES = 16_384
#: Rows that a task hands on at a time when it sends queries to blocks.
ROUTED_ROWS = 4_096
NEIGHBOURS = 20


@dataclass
class Codebooks:
    left: np.ndarray
    right: np.ndarray
    share: float  # of the indexed rows, that a query visits

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.left.shape[1]
        return nearest(vectors[:, :half], self.left), nearest(vectors[:, half:], self.right)

    def visit(self, query: np.ndarray, weights: np.ndarray, counts: np.ndarray | None = None, least: int = 0) -> list[tuple[int, int]]:
        """Pairs of centroids by summed distance until ``share`` of the weight is covered, and ``least`` rows by their ``counts``.

        The distance of a centroid is its negative inner product with the query's half.
        """
        half = self.left.shape[1]
        near, far = -(self.left @ query[:half]), -(self.right @ query[half:])
        order_a, order_b = np.argsort(near, kind="stable"), np.argsort(far, kind="stable")
        heap, seen, visited, covered = [(near[order_a[0]] + far[order_b[0]], 0, 0)], {(0, 0)}, [], 0.0
        needed, rows = self.share * weights.sum(), 0
        while heap and (covered < needed or rows < least):
            _, i, j = heapq.heappop(heap)
            a, b = int(order_a[i]), int(order_b[j])
            if weights[a, b]:
                visited.append((a, b))
                covered += weights[a, b]
                rows += counts[a, b] if counts is not None else 0
            for step in ((i + 1, j), (i, j + 1)):
                if step not in seen and step[0] < len(order_a) and step[1] < len(order_b):
                    seen.add(step)
                    heapq.heappush(heap, (near[order_a[step[0]]] + far[order_b[step[1]]], *step))
        return visited


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids * centroids).sum(1) - 2 * points @ centroids.T, axis=1)


def centroids_of(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's k-means from points spread over the sample."""
    found = points[np.linspace(0, len(points) - 1, count).astype(int)].copy()
    for _ in range(rounds):
        own = nearest(points, found)
        for k in range(count):
            if (own == k).any():
                found[k] = points[own == k].mean(axis=0)
    return found


def even_weights(counts: np.ndarray) -> np.ndarray:
    """Rows per cell, those of crowded cells cut to four times the mean: a large group of copies must not use up a query's share."""
    return np.minimum(counts, 4 * counts.sum() / max(1, (counts > 0).sum()))


def learn(sample: np.ndarray, neighbours: int, rows: int = 0, target: float = TARGET_RECALL) -> Codebooks:
    """Fit codebooks for a table of ``rows`` vectors, then find the share of them that holds ``target`` of the sample's true neighbours."""
    wanted = max(CENTROIDS, round((rows / CELL_VECTORS) ** 0.5))
    count, half = max(1, min(wanted, len(sample) // SAMPLE_PER_CENTROID)), sample.shape[1] // 2
    books = Codebooks(centroids_of(sample[:, :half], count), centroids_of(sample[:, half:], count), 1.0)
    if count == 1:
        return books
    a, b = books.cells(sample)
    counts = np.zeros((count, count))
    np.add.at(counts, (a, b), 1)
    weights, needed = even_weights(counts), []
    for q in range(0, len(sample), max(1, len(sample) // 256)):
        scores = sample @ sample[q]
        scores[q] = -np.inf
        covered = np.full((count, count), np.inf)
        done = 0.0
        for pair in books.visit(sample[q], weights):
            covered[pair] = done
            done += weights[pair]
        needed.append(covered[a, b][np.argsort(-scores)[:neighbours]] / weights.sum())
    books.share = float(min(1.0, np.quantile(np.concatenate(needed), target) + 0.01))
    return books


#: What is compared in one task: a block of a first half's centroid, and a part of the queries.
TASK = ["a", "block", "part"]


def deal(placed: DataFrame, books: Codebooks, neighbours: int = NEIGHBOURS) -> tuple[DataFrame, DataFrame]:
    """Queries and indexed rows by ``TASK``. ``placed``: id, vector, is_query and the cell (a, b) of each row."""
    counts, asked = np.zeros((len(books.left), len(books.right))), 0
    for row in placed.groupBy("a", "b").agg(F.count("*").alias("n"), F.count_if("is_query").alias("asked")).collect():  # one row per cell
        counts[row["a"], row["b"]] = row["n"]
        asked += row["asked"]
    blocks, weights = np.ceil(counts.sum(axis=1) / BLOCK_VECTORS).astype(int), even_weights(counts)
    parts, piece_rows = max(1, -(-asked // BLOCK_QUERIES)), ROUTED_ROWS

    def routes(batches):
        for batch in batches:
            for query, vector, part in zip(batch["id"], batch["vector"], batch["part"]):
                cells: dict[int, list[int]] = {}
                for a, b in books.visit(vector, weights, counts, neighbours + 1):  # one may be the query itself
                    cells.setdefault(a, []).append(b)
                for a, bs in cells.items():
                    for block in range(blocks[a]):
                        yield query, vector, part, a, block, bs

    def route(batches):
        rows = routes(batches)
        while piece := list(islice(rows, piece_rows)):
            yield pd.DataFrame(piece, columns=["id", "vector", "part", "a", "block", "cells"])

    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    queries = placed.where("is_query").select("id", "vector", part.alias("part")).mapInPandas(
        route, f"id {dict(placed.dtypes)['id']}, vector array<double>, part int, a int, block int, cells array<int>")
    block = F.pmod(F.xxhash64("id"), F.get(F.lit(blocks.tolist()), F.col("a"))).cast("int")
    entries = placed.withColumn("block", block).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return queries, entries


def search(vectors: DataFrame, is_query, key: str = "vec_id", vector: str = "embedding", neighbours: int = NEIGHBOURS) -> DataFrame:
    """The nearest other rows of every query row by inner product: (query_id, rank, key, score).

    ``is_query`` is a condition on the rows. Scores are inner products of the
    original vectors in double precision; ties go to the smaller key. Vectors
    that are null or zero or hold null or non-finite components take no part,
    nor do rows without a key. Rows that repeat a key count once. All vectors
    must have one length. With fewer candidates than ``neighbours``, all are returned.

    Rows are grouped by the first half's centroid and cut into blocks of about
    ``BLOCK_VECTORS``, so a large group of copies is spread over many tasks.
    A query goes once to each block that holds cells it visits. Queries are dealt
    into parts of about ``BLOCK_QUERIES``, and each block meets each part in a task
    of its own, so that no task grows with the table.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    valid = (F.col(key).isNotNull() & F.col(vector).isNotNull() & F.exists(vector, lambda x: x != 0)
             & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    rows = vectors.where(valid).groupBy(F.col(key).alias("id")).agg(
        F.min(F.col(vector).cast("array<double>")).alias("vector"), F.max(is_query).alias("is_query"))
    sample = rows.orderBy(F.xxhash64("id")).limit(SAMPLE_VECTORS).select("vector").toPandas()["vector"]
    result = f"query_id {dict(vectors.dtypes)[key]}, {key} {dict(vectors.dtypes)[key]}, score double"
    if not len(sample):
        return spark.createDataFrame([], result).selectExpr("query_id", "1 AS rank", key, "score")
    books = learn(np.stack(sample.to_list()), neighbours, vectors.count())

    def place(batches):
        for batch in batches:
            if len(batch):
                a, b = books.cells(np.stack(batch["vector"].to_list()))
                yield batch.assign(a=a.astype("int32"), b=b.astype("int32"))

    types = f"id {dict(vectors.dtypes)[key]}, vector array<double>, is_query boolean, a int, b int"
    placed = materialize(rows.mapInPandas(place, types))
    queries, entries = deal(placed, books, neighbours)

    def rerank(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], key: [], "score": []})
        points, ids, cells, found = np.stack(held["vector"].to_list()), held["id"].to_numpy(), held["b"].to_numpy(), []
        for query, vector_, visited in zip(asked["id"], asked["vector"], asked["cells"]):
            rough = points @ vector_
            rough[~np.isin(cells, visited) | (ids == query)] = -np.inf
            if len(rough) > neighbours:
                cut = np.partition(rough, -neighbours)[-neighbours]
                near = np.flatnonzero((rough >= cut - 1e-9 * (1 + abs(cut))) & (rough > -np.inf)) if cut > -np.inf else np.flatnonzero(rough > -np.inf)
            else:
                near = np.flatnonzero(rough > -np.inf)
            exact = (points[near] * vector_).sum(axis=1)  # the same order of additions for equal vectors, so that ties are ties
            best = np.lexsort((ids[near], -exact))[:neighbours]
            found.append((np.full(len(best), query), ids[near][best], exact[best]))
        return pd.DataFrame(dict(zip(("query_id", key, "score"), map(np.concatenate, zip(*found)))))

    partial = queries.groupBy(*TASK).cogroup(entries.groupBy(*TASK)).applyInPandas(rerank, result)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col(key))
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours) \
        .select("query_id", "rank", key, "score")
