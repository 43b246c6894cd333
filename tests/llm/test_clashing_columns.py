"""Extra columns pass through, whatever they are called: also by names that operators use inside."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortlens.llm import bpe, codes, licenses, lines, mixing, pieces, quality, shingles

HELPERS = ["ratio", "source_no", "chance", "unit", "own_source", "doc", "text_hash", "own_key", "own_hash", "row", "rest", "kept_rank", "id", "component", "class",
           "block", "n_words", "kept", "size", "target", "copies", "copy", "removed", "signatures", "rank", "weight", "limit", "units", "line", "at", "a", "b"]
OPERATORS = {
    "mix": mixing.mix, "lines": lines.drop_repeated_lines, "shingles": shingles.drop_near_duplicates, "quality": quality.judge, "licenses": licenses.detect_licenses,
}


@pytest.fixture(scope="module")
def docs(odd_docs):
    return odd_docs.withColumns({name: F.lit(f"own {name}") for name in HELPERS})


@pytest.mark.parametrize("name", OPERATORS)
def test_operators(docs, name):
    before = docs.columns
    out = OPERATORS[name](docs)
    added = set(OPERATORS[name](docs.select("doc_id", "text", "lang", "source", "n_chars")).columns) - {"doc_id", "text", "lang", "source", "n_chars"}
    row = out.first()
    assert set(before) <= set(out.columns)
    assert all(row[c] == f"own {c}" for c in HELPERS if c not in added)


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES[:4], ids=[name for name, _ in corpus_pipeline.STAGES[:4]])
def test_pipeline_stages_return_the_columns_of_their_input(spark, docs, stage):
    good = docs.where("text is not null").withColumn("text", F.concat("text", F.lit(" and the cat of the house sat on a mat with the dog by the old door in the sun ")))
    out = stage[1](spark, good, "")
    assert out.columns == good.columns
    rows = out.collect()
    assert rows and all(r[c] == f"own {c}" for r in rows for c in HELPERS)
