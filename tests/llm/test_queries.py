"""What the queries add to their operators: digests, folds and summaries, over the smallest tables."""

import hashlib
import os
import re
import zlib

import oracle
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cohortlens.llm import queries


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}


def test_token_digests(spark, sf0001, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = queries.token_digests(spark, sf0001).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))


def test_piece_digests(spark, sf0001, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = queries.piece_digests(spark, sf0001).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids)))


def test_collocations_equal_duckdb(spark, sf001):
    expected = oracle.duckdb_frame(sf001, queries.PHRASE_COLLOCATIONS_SQL)
    assert len(expected) > 50
    assert oracle.compare(queries.phrase_collocations(spark, sf001), expected, ["lang", "rank"]) == []


def test_license_places(spark, sf0001, texts):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    for r in queries.license_labels(spark, sf0001).collect():
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in texts[r.doc_id])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places})) and set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))


def test_shards_hold_every_document_once(spark, sf0001, texts):
    rows = queries.shard_assignment(spark, sf0001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    counts = {}
    for r in rows:
        data = texts[r.doc_id].encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        counts.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in counts.values())
    assert set(counts) <= set(range(16)) and max(map(len, counts.values())) - min(map(len, counts.values())) <= 1


def test_toxicity_is_never_trained_on_held_out_documents(spark, sf001):
    rows = queries.toxicity_scores(spark, sf001).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    held = [(r.score, labels[r.doc_id]) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    pairs = [(a > b) + (a == b) / 2 for a, x in held for b, y in held if x > y]
    assert sum(pairs) / len(pairs) > 0.8


def test_source_mix_takes_whole_copies(spark, sf0001, texts):
    rows = queries.source_mix(spark, sf0001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        size = len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id]))
        assert r["size"] == size and r.taken in {0, size, 2 * size, 3 * size}


def test_quality_counts(spark, sf0001, texts):
    for r in queries.document_quality(spark, sf0001).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", texts[r.doc_id])))
        assert not (r.base_failed and r.kept)


def test_vector_codes_and_neighbours_cover_all_vectors(spark, sf0001):
    vectors = spark.read.parquet(f"{sf0001}/embeddings.parquet").where("embedding IS NOT NULL")
    codes = queries.vector_codes(spark, sf0001).collect()
    assert len(codes) == vectors.count() and {len(r.code) for r in codes} == {32} and len({r.codebooks_sha256 for r in codes}) == 1
    found = queries.nearest_vectors(spark, sf0001).collect()
    assert {r.query_id for r in found} == {r.vec_id for r in vectors.where("vec_id % 20 = 0").collect()}


def test_sections_and_lines_cover_every_document(spark, sf0001, texts):
    sections = {}
    for r in queries.section_token_counts(spark, sf0001).collect():
        sections.setdefault(r.doc_id, []).append(r)
    assert {k: sum(r.end - r.start for r in v) for k, v in sections.items()} == {k: len(t) for k, t in texts.items()}
    assert all(sum(r.n_tokens for r in v) == v[0].doc_tokens for v in sections.values())
    for r in queries.line_dedup(spark, sf0001).collect():
        gone = {x.line for x in r.removed}
        assert r.n_removed == len(gone) and (r.text or "") == "\n".join(line for i, line in enumerate(texts[r.doc_id].split("\n")) if i not in gone)
