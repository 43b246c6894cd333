"""Vector codes against plain Python integers."""

import math

import numpy as np
import pytest

from cohortlens.llm import codes


def plain(rows, parts, entries, rounds, scale=256):
    kept = sorted((k, v) for k, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v))
    ints = {i: [math.floor(scale * x) for x in v] for i, (_, v) in enumerate(kept)}
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(ints[i], p) for i in range(min(entries, len(kept)))] for p in range(parts)]

    def nearest(v, book):
        return min((sum((a - b) ** 2 for a, b in zip(v, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            near = [nearest(cut(v, p), book)[1] for v in ints.values()]
            for e in set(near):
                mine = [cut(v, p) for v, n in zip(ints.values(), near) if n == e]
                book[e] = [sum(c) // len(mine) for c in zip(*mine)]
    out = []
    for i, (key, _) in enumerate(kept):
        found = [nearest(cut(ints[i], p), books[p]) for p in range(parts)]
        out.append((key, "".join(f"{n:02x}" for _, n in found), sum(d for d, _ in found)))
    return sorted(out), books


@pytest.mark.parametrize("size", [1.0, 3e4, 3e5])
def test_equal_to_plain_integers(spark, size):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=8) * size], int(i % 3) if i % 4 else None) for i in range(120)]
    rows += [(200, rows[5][1], 1), (201, rows[5][1], None), (300, None, 1), (301, [1.0] * 7 + [None], 1), (302, [math.nan] * 8, 1), (303, [math.inf] * 8, 1)]
    rows += [(304, [0.0] * 8, 2), (305, [-1 / 512] * 8, 2)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)
    books = codes.train(df, parts=4, entries=10)
    expected, plain_books = plain(rows, 4, 10, codes.ROUNDS)
    assert books.tolist() == plain_books
    coded = codes.with_group_error(codes.compress(df, books))
    got = coded.collect()
    assert sorted((r.vec_id, r.code, r.error) for r in got) == expected
    for row in got:
        assert row.group_error == sum(r.error for r in got if r.label == row.label)


def test_products_are_exact():
    rng = np.random.default_rng(3)
    x, y = (rng.integers(-(1 << 27), 1 << 27, (50, 64)) for _ in range(2))
    assert (codes.dot(x, y) == x.astype(object) @ y.astype(object).T).all()


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, code int, error string, label int"
    none = spark.createDataFrame([(1, None, 1, "x", None), (2, [math.nan], 1, "x", 1)], schema)
    for df in (none, none.limit(0)):
        assert codes.train(df) is None
        assert codes.compress(df, None).count() == 0
    one = spark.createDataFrame([(1, [0.5] * 16, 1, "x", None), (2, [0.5] * 8, 1, "x", 1)], schema)
    row, = codes.compress(one, codes.train(one)).collect()
    assert (row.vec_id, row.code, row.error) == (1, "00" * 16, 0)
