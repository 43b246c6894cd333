import random
from functools import partial

import numpy as np
import pytest

from cohortlens.llm import linking, shingles
from cohortlens.llm.shingles import STRICT, Similarity


def expected(docs, similarity=STRICT):
    size, percent = similarity

    def elements(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets, group = [elements(t) for _, t in docs], {key: key for key, _ in docs}
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = sorted((group[docs[i][0]], group[docs[j][0]]), reverse=True)
                group = {k: new if g == old else g for k, g in group.items()}
    return {key: (len(s), group[key]) for (key, _), s in zip(docs, sets)}


def similar_texts(rng, count):
    """Made-up texts of many sizes, with copies that differ in up to a fifth of their words."""
    docs = []
    while len(docs) < count:
        words = [f"w{rng.randrange(400)}" for _ in range(int(rng.choice([1, 2, 3, 5, 11, 14, 25, 60, 150, 700])))]
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = [w if rng.random() > rng.choice([0, 0.01, 0.03]) else "new" for w in words]
            docs.append((len(docs) * 7 % 10_007, " ".join(copy)))
    return docs


@pytest.mark.parametrize("similarity", [STRICT, Similarity()])
def test_components_equal_brute_force(spark, similarity):
    docs = similar_texts(random.Random(2), 400) + [(20_001, None), (20_002, ""), (20_003, " \n"), (20_004, "A B"), (20_005, "a b"), (20_006, "a b c")]
    got = shingles.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), similarity=similarity).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(docs, similarity)


@pytest.mark.parametrize("percent", [90, 80])
def test_similar_sets_share_a_signature(percent):
    """Sets that are just similar enough, with the differences on one side or on both."""
    rng = np.random.default_rng(3)
    for size in [1, 3, 5, 8, 9, 10, 12, 18, 19, 25, 31, 40, 57, 99, 333, 2_000] * 40:
        a = rng.integers(0, 2**64, size, dtype=np.uint64)
        changed = int(size * (100 - percent) / (100 + percent) + 1e-9)  # in both: union is size + changed
        b = np.concatenate([a[changed:], rng.integers(0, 2**64, changed, dtype=np.uint64)])
        for other in (a[int(size * (100 - percent) / 100 + 1e-9):], b):
            assert 100 * len(np.intersect1d(a, other)) >= percent * len(np.union1d(a, other))
            assert len(np.intersect1d(shingles.signatures(np.sort(a), percent), shingles.signatures(np.sort(other), percent)))


def test_odd_rows_and_one_of_each_group(odd_docs, odd_texts, no_docs):
    rows = {r.doc_id: r for r in shingles.near_duplicates(odd_docs).collect()}
    assert rows[1].component_id == 1 and rows[1].n_shingles == 0 and rows[6].component_id == 5
    assert rows[None].component_id is None
    kept = shingles.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted({str(k) for k, _ in odd_texts} - {"6"})
    assert shingles.near_duplicates(no_docs).count() == 0


def test_large_group_in_pairs_of_blocks(spark):
    rng = random.Random(9)
    base = [f"w{i}" for i in range(120)]
    docs = [(k, " ".join(w if rng.random() > 0.004 else f"x{k}" for w in base)) for k in range(300)]
    want = {k: c for k, (_, c) in expected(docs).items()}
    items = spark.createDataFrame([(k, 0, shingles.shingles(t, 3).view(np.int64).tolist()) for k, t in docs], "id long, component long, elements array<long>")
    found = {r.id: r.component for r in linking.components(linking.links(items, partial(shingles.forest, percent=90), block_items=40)).collect()}
    assert {k: found.get(k, k) for k, _ in docs} == want


def test_components_of_a_long_chain(spark):
    edges = spark.range(500).selectExpr("(id * 37) % 501 AS a", "((id + 1) * 37) % 501 AS b")
    assert {(r.id, r.component) for r in linking.components(edges).collect()} == {(i, 0) for i in range(501)}
