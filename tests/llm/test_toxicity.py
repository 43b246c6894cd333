import random

from cohortlens.llm import toxicity


def test_held_out_texts_are_told_apart(spark, odd_docs, odd_texts, no_docs):
    rng = random.Random(4)
    plain, rude = [f"word{i}" for i in range(300)], ["dolt", "nitwit", "numbskull"]  # made-up corpus
    docs, labels = [], []
    for i in range(700):
        words, bad = rng.choices(plain, k=rng.randint(20, 120)), i % 4 == 0
        if bad:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(rude))
        docs.append((i, " ".join(words)))
        labels.append((i, int(bad)))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    model = toxicity.fit(table, spark.createDataFrame(labels[:500] + [(None, 1), (9_999, 0), (3, None)], "doc_id long, toxic int"))
    scores = {r.doc_id: r.score for r in toxicity.score(table, model).collect()}
    right = [(scores[i] >= 0.5) == bool(bad) for i, bad in labels[500:]]
    assert sum(right) / len(right) > 0.95
    odd = toxicity.score(odd_docs, model).collect()
    assert len(odd) == len(odd_texts) and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.score(no_docs, model).count() == 0


def test_no_labels_give_an_undecided_score(spark, odd_docs):
    model = toxicity.fit(odd_docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.score for r in toxicity.score(odd_docs, model).collect()} == {0.5}
