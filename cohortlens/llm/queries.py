"""Corpus queries over a folder of tables, each a thin function of ``(spark, data_dir)``.

Vocabulary files are read from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.runtime import shared_folder
from cohortlens.llm import (
    bpe, codes, licenses, lines, mixing, neighbours, phrases, pieces, quality, sharding, shingles, spans, toxicity,
)
from cohortlens.llm.common import read_table

#: Every 5th document by this remainder is never trained on.
FOLDS = 5
QUERY_STEP = 20


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted. Trained without the held-out documents."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0, F.lit(False))
    model = toxicity.fit(docs, labels.where(~held_out))
    scored = toxicity.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: doc_id, n_tokens and digests of the ids and of the decoded text."""
    vocabulary = bpe.read_vocabulary(vocabulary_path("word_bpe_49k.json"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = bpe.encode(docs, vocabulary, decoded=True)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          sha256(ids).alias("ids_sha256"), sha256(F.col("decoded")).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.judge(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each line of every document, from one encoding of the whole text."""
    ranks = spans.read_ranks(vocabulary_path("byte_bpe_50k.tiktoken"))
    return spans.section_tokens(read_table(spark, data_dir, "documents"), ranks)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every 20th vector: query_id, rank, vec_id, score."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(vectors, F.col("vec_id") % QUERY_STEP == 0)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that every document mentions, with the places of the base phrases."""
    found = licenses.detect_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("detections", lambda d: d["priority"] == 0)

    def labels(detections: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")

    starts = F.transform(base, lambda d: d["start"])
    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(base).alias("base_labels"), labels(F.col("detections")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("detections", lambda d: d["score"])), F.lit(0.0)).alias("score"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot after a full shuffle into 16 shards of equal row counts, read from the written shards."""
    placed = sharding.shuffle_into_shards(read_table(spark, data_dir, "documents"), ["doc_id", "text"])
    docs = sharding.write_shards(placed, f"{shared_folder(spark)}/shards-{uuid.uuid4().hex}")
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
                       "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with weights 1, 2, 3, repeating over the sources, takes from every document."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document or line holds: doc_id, text, removed, n_removed."""
    docs = lines.drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.withColumn("n_removed", F.size("removed"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingles agree by 90 % or more: doc_id, n_shingles, component_id."""
    return shingles.near_duplicates(read_table(spark, data_dir, "documents"), similarity=shingles.STRICT)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best collocations of 2 to 4 words in each language of the documents."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded in pieces and decoded again: doc_id, n_tokens, digests of the ids, the borders and the decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = pieces.encode(docs, pieces.read_model(vocabulary_path("piece_bpe_32k.model")), decoded=True)

    def joined(numbers: str) -> Column:
        return F.array_join(F.col(numbers).cast("array<string>"), ",")

    return encoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"), sha256(joined("piece_ids")).alias("ids_sha256"),
                          sha256(F.col("piece_text")).alias("decoded_sha256"), F.crc32(joined("piece_borders").cast("binary")).alias("borders_crc32"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of 16 bytes for every vector, its error, the error of its label, and a digest of the codebooks."""
    vectors = read_table(spark, data_dir, "embeddings")
    codebooks = codes.train(vectors)
    coded = codes.compress(vectors.select("vec_id", "embedding", "label"), codebooks).select("vec_id", "code", "error", "label")
    return codes.with_group_error(coded).select("vec_id", "code", "error", F.col("group_error").alias("label_error"),
                                                F.lit("" if codebooks is None else codes.digest(codebooks)).alias("codebooks_sha256"))


def _cuts_sql(longest: int) -> str:
    """All phrases of up to ``longest`` words from consecutive rows of ``occurrences``."""
    parts = []
    for size in range(1, longest + 1):
        following = "".join(f" || ' ' || lead(word, {k}) OVER piece" for k in range(1, size))
        parts.append(f"SELECT lang, {size} AS words, word{following} AS phrase FROM occurrences WINDOW piece AS (PARTITION BY piece ORDER BY place)")
    return " UNION ALL ".join(parts)


#: The collocations of ``documents`` in DuckDB, used to check the Spark query.
PHRASE_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, row_number() OVER () AS piece, words FROM (
    SELECT lang, string_split_regex(unnest(string_split_regex(
      translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')), '[\x20\x09]+') AS words FROM documents)),
occurrences AS (SELECT lang, piece, place, words[place] AS word FROM (SELECT *, unnest(range(1, len(words) + 1)) AS place FROM pieces) WHERE words[place] <> ''),
f AS (SELECT lang, words, phrase, count(*) AS a FROM ({_cuts_sql(phrases.LONGEST)}) WHERE phrase IS NOT NULL GROUP BY ALL),
n AS (SELECT lang, sum(a) AS n FROM f WHERE words = 1 GROUP BY lang),
candidates AS (SELECT *, string_split(phrase, ' ') AS w FROM f WHERE words > 1 AND a >= {phrases.MIN_COUNT}),
cuts AS (SELECT c.lang, c.phrase, c.a, k, l.a AS l, r.a AS r, {phrases.SCORE_UNIT}::HUGEINT * c.a // (l.a + r.a) AS score
  FROM (SELECT *, unnest(range(1, words)) AS k FROM candidates) c
  JOIN f l ON l.lang = c.lang AND l.phrase = array_to_string(w[:k], ' ') JOIN f r ON r.lang = c.lang AND r.phrase = array_to_string(w[k + 1:], ' ')),
scored AS (SELECT lang, phrase, a, arg_min(l, (score, k)) AS l, arg_min(r, (score, k)) AS r, min(score) AS score FROM cuts GROUP BY ALL),
covered AS (SELECT c.lang, c.phrase FROM candidates c JOIN candidates longer
  ON longer.lang = c.lang AND longer.words > c.words AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' ') AND 100 * longer.a >= {phrases.COVERED} * c.a),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank FROM scored ANTI JOIN covered USING (lang, phrase))
SELECT lang, rank, phrase, a, l, r, CAST(n AS BIGINT) AS n, CAST(score AS BIGINT) AS score FROM ranked JOIN n USING (lang) WHERE rank <= {phrases.TOP}
"""
