import numpy as np
from pyspark.sql import functions as F

from cohortlens.llm import neighbours


def brute_force(rows, query, count):
    near = [(-float((np.array(v) * np.array(rows[query])).sum()), k) for k, v in rows.items() if k != query]
    return sorted(near)[:count]


def test_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(12, 24))
    data = [(int(i), (centers[i % 12] + 0.6 * rng.normal(size=24)).tolist()) for i in range(3_000)]
    data += [(10_000 + i, data[5][1]) for i in range(700)]  # a large group of copies
    got = neighbours.search(spark.createDataFrame(data, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    rows, found = dict(data), {}
    for r in got:
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    hits = 0
    for query, near in found.items():
        assert sorted(near) == list(range(1, 21))
        hits += len({k for _, k in brute_force(rows, query, 20)} & {k for k, _ in near.values()})
    assert len(found) == 74 and hits / (20 * len(found)) >= 0.9


def test_odd_vectors_ties_and_few_candidates(spark):
    data = [(0, [1.0, 0.0]), (3, [2.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (4, None), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]),
            (7, [float("inf"), 1.0]), (8, [None, 1.0]), (None, [1.0, 1.0]), (9, [-1.0, 5.0]), (10, [])]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>").withColumn("rank", F.lit("x"))
    got = neighbours.search(vectors, F.col("vec_id") == 0).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"])] == [(1, 2, 2.0), (2, 3, 2.0), (3, 9, -1.0)]
    assert neighbours.search(vectors.limit(0), F.col("vec_id") == 0).count() == 0


def test_tasks_hold_a_bounded_number_of_queries(spark, monkeypatch):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(2_000, 8))
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    books = neighbours.learn(points, 20)
    cells = [(i, p.tolist(), i % 2 == 0, int(a), int(b)) for i, (p, a, b) in enumerate(zip(points, *books.cells(points)))]
    placed = spark.createDataFrame(cells, "id long, vector array<double>, is_query boolean, a int, b int")

    def found():
        return {tuple(r) for r in neighbours.search(vectors, F.col("vec_id") % 2 == 0).collect()}

    whole = found()
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 100)
    monkeypatch.setattr(neighbours, "ROUTED_ROWS", 7)
    queries, entries = neighbours.deal(placed, books)
    assert queries.groupBy(*neighbours.TASK).count().agg(F.max("count")).first()[0] < 200  # of 1,000
    assert entries.groupBy(*neighbours.TASK).count().agg(F.max("count")).first()[0] <= neighbours.BLOCK_VECTORS
    assert found() == whole and len(whole) == 20_000


def test_centroids_grow_with_the_table_and_every_query_gets_enough_candidates():
    sample = np.random.default_rng(5).normal(size=(4_096, 8))
    assert [len(neighbours.learn(sample, 5, rows).left) for rows in (0, 100_000, 500_000, 10**9)] == [16, 22, 50, 64]
    books = neighbours.learn(sample, 5, 500_000)
    books.share = 0.0
    a, b = books.cells(sample)
    counts = np.zeros((50, 50))
    np.add.at(counts, (a, b), 1)
    for query in sample[:50]:
        assert sum(counts[cell] for cell in books.visit(query, counts, counts, 21)) >= 21
