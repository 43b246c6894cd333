"""Quality measures against a plain loop over the words."""

import re
from collections import Counter

from cohortlens.llm import quality


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(grams)
    covered = {i + k for i, g in enumerate(grams) if counts[g] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_a_plain_loop(odd_docs, odd_texts):
    extra = [(100, "a b c d e f a b c d e g b c d e f"), (101, "x x x x x x x x"), (102, "a b c d e x a b c d e")]
    docs = odd_docs.select("doc_id", "text").union(odd_docs.sparkSession.createDataFrame(extra, "doc_id long, text string"))
    rows = quality.judge(docs).collect()
    assert len(rows) == len(odd_texts) + len(extra)
    for row in rows:
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert got == expected(row.text), row.doc_id
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        assert not (row.base_failed and row.kept)


def test_each_rule_rejects_its_own_kind_of_text(spark):
    plain = "the report of the year is that many people of the town went to the market and it was good"
    cases = {"plain": plain, "symbols": plain.replace(" ", " | "), "exclamations": plain.replace(" ", "!! "),
             "word_length": " ".join(f"{i}" * 20 for i in range(1, 9)) + " of the year", "duplicate_lines": f"{plain}\nsame of it\nsame of it\nsame of it"}
    docs = spark.createDataFrame(list(cases.items()), "doc_id string, text string")
    for row in quality.judge(docs).collect():
        assert row.failed_rules == ([] if row.doc_id == "plain" else [row.doc_id])
        assert row.kept == (row.doc_id == "plain")


def test_no_python_and_no_rows(no_docs, odd_docs):
    assert quality.judge(no_docs).count() == 0
    plan = quality.judge(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan.replace("RoundRobin", "").split("Project")[0]
