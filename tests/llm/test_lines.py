import random
from collections import Counter

from cohortlens.llm import lines


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def changed(rng, text, letters):
    chars = list(text)
    for _ in range(rng.randint(0, 4)):
        kind, at = rng.randrange(3), rng.randint(0, len(chars))
        chars[at:at + (kind > 0)] = rng.choice(letters) if kind < 2 else ""
    return "".join(chars)


def test_bounded_distance_equals_the_full_table():
    rng = random.Random(0)
    for _ in range(5_000):
        a = "".join(rng.choices("abc", k=rng.randint(0, 14)))
        b = changed(rng, a, "abcx")
        for limit in (1, 2, 3):
            assert lines.within(a, b, limit) == (edits(a, b) <= limit), (a, b, limit)


def allowed(a, b):
    shorter = min(len(a), len(b))
    return 0 if shorter < 25 else 1 if shorter < 60 else 2


def test_lines_within_the_limit_share_a_signature():
    rng = random.Random(1)
    for _ in range(4_000):
        a = "".join(rng.choices("abcd", k=rng.choice([rng.randint(25, 90), rng.randint(58, 62)])))
        b = changed(rng, a, "abcdx")
        if 0 < edits(a, b) <= allowed(a, b):
            assert set(lines.line_signatures(a)) & set(lines.line_signatures(b)), (a, b)


def expected(docs):
    """Brute force: connect all pairs of close lines; keep each class's first occurrence."""
    places = [(key, n, line) for key, text in docs for n, line in enumerate((text or "").split("\n")) if line.strip()]
    group = list(range(len(places)))
    for i, (_, _, a) in enumerate(places):
        for j in range(i):
            b = places[j][2]
            if a == b or abs(len(a) - len(b)) <= allowed(a, b) and edits(a, b) <= allowed(a, b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {}
    for (key, n, _), g in zip(places, group):
        first[g] = min(first.get(g, (key, n)), (key, n))
    return {(key, n): first[g] for (key, n, _), g in zip(places, group) if first[g] != (key, n)}


def test_repeated_and_nearly_repeated_lines_go(spark):
    rng = random.Random(5)
    words = ["alpha", "beta", "gamma", "delta", "omega", "sigma"]
    pool = [" ".join(rng.choices(words, k=rng.randint(3, 16))) for _ in range(25)]
    docs = [(key, "\n".join(changed(rng, rng.choice(pool), "xyz") if rng.random() < 0.5 else rng.choice(pool) for _ in range(5))) for key in range(40)]
    rows = lines.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    want = expected(docs)
    assert {(r.doc_id, x.line): (x.kept_doc, x.kept_line) for r in rows for x in r.removed} == want
    for r in rows:
        assert r.text == "\n".join(line for n, line in enumerate(dict(docs)[r.doc_id].split("\n")) if (r.doc_id, n) not in want)


def test_short_lines_that_repeat_go(spark):
    """The texts are made up for the test."""
    docs = [(1, "First story\n\nAll rights reserved."), (2, "Second story\n\nAll rights reserved.\nThe end"), (3, "All rights reserved.\n\nThe end\n7")]
    rows = lines.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == {1: docs[0][1], 2: "Second story\n\nThe end", 3: "\n7"}


def test_shorter_lines_may_differ_by_one_edit(spark):
    """The texts are made up for the test."""
    docs = [(1, "Subscribe to our newsletter today!"), (2, "Subscribe to our newsletter today."), (3, "Subscribe to our newsletters today"), (4, "Page 1 of 9"), (5, "Page 2 of 9")]
    rows = lines.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id for r in rows if r.removed} == {2}


def test_odd_rows(odd_docs, odd_texts, no_docs):
    rows = lines.drop_repeated_lines(odd_docs).collect()
    changed_texts = {6: "", 11: "line\n\nother  \n"}
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((key, changed_texts.get(key, text)) for key, text in odd_texts)
    assert lines.drop_repeated_lines(no_docs).count() == 0


def test_large_group_in_blocks(spark):
    """Thousands of lines that differ in a number are one chain of links, found over several blocks."""
    docs = spark.range(3_200).selectExpr("id AS doc_id", "concat('Entry number ', lpad(id, 4, '0'), ' of the very long list that somebody has made up here') AS text")
    rows = lines.drop_repeated_lines(docs).where("size(removed) = 0").collect()
    assert [r.doc_id for r in rows] == [0]
