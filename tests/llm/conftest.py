import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, record string"


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: null, empty, white space only, repeated, very long, and unusual characters."""
    return [
        (1, None), (2, ""), (3, " \t\n\r "), (4, "one"), (5, "Same text here"), (6, "Same text here"), (6, "Same text here"),
        (None, "row without a key"), (7, "word " * 30_000), (8, "x" * 120_000), (9, "a b c d e " * 40),
        (10, "Ünï cödé \x1c sep 日本語 🙂 İΣ \x00 end x"), (11, "line\nline\n\nline\nother  \n"),
        (12, "The #1 *best* $deal | in <town> & more! " * 5), (13, "Licensed under the MIT License. All rights reserved."),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with nulls in every column and extra columns whose names clash with those that operators add."""
    rows = [(k, t, "en" if i % 3 else None, f"s{i % 3}" if i % 4 else None, None, i, "r") for i, (k, t) in enumerate(odd_texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
