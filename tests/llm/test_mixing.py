import random
import re
from collections import defaultdict

from cohortlens.llm import mixing


def expected_targets(sizes):
    """Share by weight; sources above three times their size stop there and the rest is shared again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, total = {s: i % 3 + 1 for i, s in enumerate(order)}, sum(sizes.values())
    fixed = {}
    while True:
        free = [s for s in order if s not in fixed]
        left = total - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if share[s] > 3 * sizes[s]]
        if not above:
            return fixed | share
        fixed |= {s: 3 * sizes[s] for s in above}


def test_targets_are_met_and_no_row_is_taken_too_often(spark):
    rng = random.Random(3)
    counts = {"a": 900, "b": 40, "c": 300, "tiny": 3, None: 60, "É": 5}
    rows = [(f"{s}{i}", "w " * rng.randint(1, 80), s) for s, n in counts.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string")
    got = mixing.mix(docs).collect()
    sizes, taken, targets, longest = defaultdict(int), defaultdict(int), {}, defaultdict(int)
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r["copies"]
        targets[r.source] = r["target"]
        longest[r.source] = max(longest[r.source], r["size"])
        assert 0 <= r["copies"] <= 3
    assert len(got) == len(rows)
    for source, target in expected_targets(sizes).items():
        assert abs(targets[source] - target) < 1e-6 * max(1, target)
        assert abs(taken[source] - target) <= longest[source]


def test_blocks_of_a_large_source_meet_the_same_target(spark):
    docs = spark.range(4_000).selectExpr("id AS unit", "id % 37 + 1 AS size", "0 AS source_no", "0.37D AS chance")
    chosen = mixing.choose(docs, seed=1, block_units=300).join(docs.select("unit", "size"), "unit").collect()
    assert len(chosen) == 4_000 and {r["chance"] for r in chosen} == {0.0, 1.0}
    assert abs(sum(r["size"] * r["chance"] for r in chosen) - 0.37 * sum(r["size"] for r in chosen)) <= 37
    assert abs(sum(r["chance"] for r in chosen) - 0.37 * 4_000) <= 2


def test_odd_rows_and_repeated_runs(odd_docs, odd_texts, no_docs):
    def once():
        return sorted((str(r.doc_id), r["size"], r["copies"], r["shard"]) for r in mixing.mix(odd_docs).collect())

    first = once()
    assert first == once() and len(first) == len(odd_texts)
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, (_, t) in enumerate(odd_texts)}
    assert all(row[1] == size[row[3]] for row in first)
    assert mixing.mix(no_docs).count() == 0


def test_flight_keeps_both_sums():
    rng = random.Random(1)
    sizes, chances = [rng.randint(0, 9) for _ in range(200)], [rng.random() for _ in range(200)]
    after = mixing.flight(sizes, chances, rng)
    assert sum(0 < c < 1 for c in after) <= 2
    assert abs(sum(after) - sum(chances)) < 1e-6
    assert abs(sum(a * s for a, s in zip(after, sizes)) - sum(c * s for c, s in zip(chances, sizes))) < 1e-6
