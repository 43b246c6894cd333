"""From raw documents to training tokens in five stages.

Each stage takes all documents that the one before it kept and returns the
documents it keeps, with the columns of the ``documents`` table; the last one
returns tokens. Stages are written as Parquet in the session's shared folder, so a
failure costs one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.runtime import shared_folder
from cohortlens.llm import bpe, lines, mixing, quality, shingles
from cohortlens.llm.common import read_table, word_count


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return _unpacked(quality.judge(_packed(docs)).where("kept"), docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeated lines go. So does a document that consists of nothing else, as an earlier one holds all of it."""
    cleaned = lines.drop_repeated_lines(_packed(docs))
    left = cleaned.where((F.size("removed") == 0) | (word_count(F.col("text")) > 0))
    changed = F.when(F.size("removed") > 0, F.length("text").cast("long")).otherwise(F.col("rest.n_chars"))
    return _unpacked(left, docs, n_chars=changed)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return shingles.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once, or up to three times."""
    mixed = mixing.mix(_packed(docs)).where("copies > 0")
    return _unpacked(mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))), docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokens of every document, and the text that they decode to."""
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokens = bpe.encode(docs.select("doc_id", "lang", "source", "text"), vocabulary, decoded=True)
    return tokens.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids", "decoded")


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("source mix", mix_sources),
    ("tokens", encode),
]


#: Columns that the operators read. The others go past them in one column, so that none is taken for an operator's own.
READ = ("doc_id", "text", "source")


def _packed(docs: DataFrame) -> DataFrame:
    return docs.select(*READ, F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in READ]).alias("rest"))


def _unpacked(df: DataFrame, like: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``like``, in its order."""
    return df.select(*[changed[c].alias(c) if c in changed else F.col(c) if c in READ else F.col("rest")[c].alias(c) for c in like.columns])


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    folder = f"{shared_folder(spark)}/pipeline-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
