"""Collocations: phrases whose words occur together more often than apart.

Frequent phrases are mined one length after another over occurrence relations, as in
SETM. A relation is a stored table with one row for each document; its text column holds
the occurrences sorted by piece and position, with a line feed wherever an occurrence is
missing. Each length takes three steps:

1. merge-join the relation with itself by piece and adjacent position. As it is
   sorted, the partners are neighbours, and the join needs no shuffle;
2. count the groups (Spark sums the counts of all tasks);
3. semi-join the relation with the frequent groups and store it for the next length.

The semi-join tests a bitmap of fixed size with one bit for each hash of a frequent
group. Different groups can share a bit, so a relation may keep occurrences that it does
not need, but it never loses one that it does. Results come from exact counts of the
phrases themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.common import ship_package, stored, text_slices

#: Phrases don't reach over the characters that end a piece. All of them become line feeds, tabs become spaces, capitals small.
BREAK = "\n"
PIECE_ENDS = b".,;:!?\x0A\x0B\x0C\x0D"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
BYTES = bytes.maketrans(PIECE_ENDS + b"\t" + CAPITALS, BREAK.encode() * len(PIECE_ENDS) + b" " + CAPITALS.lower())

#: Bytes of text that a task handles at a time.
SLICE = 4 << 20

LONGEST = 4
MIN_COUNT = 30
SCORE_UNIT = 2_000_000

#: A phrase goes if a longer one around it has at least this share (in %) of its occurrences.
COVERED = 80
TOP = 2_000

#: Size of the bitmap of frequent groups: 2 ** 27 bits are 16 MB in every task.
FILTER_BITS = 27
MIX = np.uint64(0x9E3779B97F4A7C15)


def plain(texts: pa.StringArray) -> pa.StringArray:
    """Replace ``BYTES``, which never changes the length of a text. Nulls become empty."""
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = data[offsets[0]:offsets[-1]].to_pybytes().translate(BYTES) if data else b""
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data))


class Occurrences:
    """The word occurrences of some texts, in order, with breaks between pieces and between texts."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        padded = pc.replace_substring(plain(texts), BREAK, f" {BREAK} ")
        lists = pc.split_pattern(pc.binary_join_element_wise(padded, pa.scalar(BREAK), " "), " ")
        words = lists.flatten()
        filled = pc.not_equal(words, "")
        row = pc.list_parent_indices(lists).filter(filled)
        coded = words.filter(filled).dictionary_encode()
        self.words: pa.Array = coded.dictionary
        self.codes = coded.indices.to_numpy().astype(np.int64)
        self.row = row.to_numpy()
        end = pc.index(self.words, BREAK).as_py()
        self.is_word = self.codes != end
        lang = langs.dictionary_encode()
        self.langs: pa.Array = lang.dictionary
        self.lang = lang.indices.to_numpy().astype(np.int64)[self.row]

    def starts(self, length: int) -> np.ndarray:
        """Where ``length`` words stand side by side in one piece."""
        size = max(len(self.codes) - length + 1, 0)
        together = np.ones(size, bool)
        for k in range(length):
            together &= self.is_word[k:k + size]
        return np.flatnonzero(together)

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """A 64-bit hash of the language and the words of each occurrence."""
        of_word = pd.util.hash_array(self.words.to_numpy(zero_copy_only=False), categorize=False)
        of_lang = pd.util.hash_array(self.langs.to_numpy(zero_copy_only=False), categorize=False)
        out = of_lang[self.lang[starts]]
        for k in range(length):
            out = (out ^ of_word[self.codes[starts + k]]) * MIX
            out ^= out >> np.uint64(29)
        return out

    def groups(self, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The first occurrence of each phrase of a language, and how often it occurs. Compares words, not hashes."""
        key = self.lang[starts]
        for k in range(length):
            if k > 1:
                key = np.unique(key, return_inverse=True)[1]
            key = key * len(self.words) + self.codes[starts + k]
        _, first, counts = np.unique(key, return_index=True, return_counts=True)
        return starts[first], counts


def _pieces(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """The relation of all word occurrences, computed from the texts whenever it is read."""
    return docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text"))


def _phrase_counts(relation: DataFrame, length: int) -> DataFrame:
    """Exact number of occurrences of each phrase: lang, phrase, words, a."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE):
            found = Occurrences(batch["lang"], batch["text"])
            first, counts = found.groups(found.starts(length), length)
            parts = [found.words.take(pa.array(found.codes[first + k])) for k in range(length)]
            phrase = pc.binary_join_element_wise(*parts, " ") if length > 1 else parts[0]
            yield pa.RecordBatch.from_arrays([found.langs.take(pa.array(found.lang[first])), phrase, pa.array(counts)], ["lang", "phrase", "a"])

    counted = relation.mapInArrow(run, "lang string, phrase string, a long")
    return counted.groupBy("lang", "phrase").agg(F.sum("a").alias("a")).withColumn("words", F.lit(length))


def _group_hashes(relation: DataFrame, length: int) -> DataFrame:
    """Number of occurrences by hash of the phrase: at least that of each phrase with this hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE):
            found = Occurrences(batch["lang"], batch["text"])
            groups, counts = np.unique(found.hashes(found.starts(length), length).view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(groups), pa.array(counts.astype(np.int32))], ["hash", "a"])

    return relation.mapInArrow(run, "hash long, a int").groupBy("hash").agg(F.sum("a").alias("a"))


def _hashes_of(phrases: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "phrase", SLICE):
            found = Occurrences(batch["lang"], batch["phrase"])
            yield pa.RecordBatch.from_arrays([pa.array(found.hashes(found.starts(length), length).view(np.int64))], ["hash"])

    return phrases.select("lang", "phrase").mapInArrow(run, "hash long")


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """One bit for each hash; at most ``2 ** FILTER_BITS / 64`` numbers reach the driver, however many hashes there are."""
    bit = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    cells = hashes.groupBy(F.shiftright(bit, 6).cast("int").alias("cell")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap


def _semi_join(relation: DataFrame, frequent: DataFrame, length: int) -> DataFrame:
    """Keep the occurrences that are part of a frequent group of ``length`` words."""
    shared = relation.sparkSession.sparkContext.broadcast(_bitmap(frequent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE):
            found = Occurrences(batch["lang"], batch["text"])
            starts = found.starts(length)
            bit = (found.hashes(starts, length) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            starts = starts[(shared.value[bit >> 6] >> (bit & 63)) & 1 == 1]
            is_start = np.zeros(len(found.codes) + length, bool)
            is_start[starts] = True
            # A break stands between neighbours that are not in one frequent group.
            kept, joined = is_start.copy(), is_start.copy()
            for k in range(1, length):
                kept[k:] |= is_start[:-k]
                if k < length - 1:
                    joined[k:] |= is_start[:-k]
            at = np.flatnonzero(kept[:len(found.codes)])
            words = found.words.take(pa.array(found.codes[at]))
            ends = np.where(joined[at], " ", BREAK) if length > 1 else np.where(kept[at + 1], " ", BREAK)
            words = pc.binary_join_element_wise(words, pa.array(ends), "")
            offsets = np.searchsorted(found.row[at], np.arange(len(batch) + 1)).astype(np.int32)
            text = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), words), "")
            yield pa.RecordBatch.from_arrays([batch["lang"], text], ["lang", "text"]).filter(pc.not_equal(text, ""))

    return relation.mapInArrow(run, "lang string, text string")


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT, longest: int = LONGEST) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``min_count`` times in a language, and all words.

    Returns lang, phrase (words joined by spaces), a (occurrences, overlapping ones
    included) and words. Upper-case A to Z count as lower case; a null language is
    ``und``. Null and empty texts hold no words; repeated rows count each time; an empty
    table gives no rows.
    """
    ship_package(docs.sparkSession)
    relation = _pieces(docs, text, lang)
    known = [stored(_phrase_counts(relation, 1))]
    frequent = _hashes_of(known[0].where(F.col("a") >= min_count), 1)
    for length in range(2, longest + 1):
        relation = _semi_join(relation, frequent, length - 1)
        if length == 2:
            # Most pairs of words are rare: count their hashes first, which take less room than the pairs.
            groups = _group_hashes(relation, 2).where(F.col("a") >= min_count).select("hash")
            relation = stored(_semi_join(relation, groups, 2))
        elif length < longest:
            relation = stored(relation)
        known.append(stored(_phrase_counts(relation, length).where(F.col("a") >= min_count)))
        frequent = _hashes_of(known[-1], length)
    out = known[0]
    for more in known[1:]:
        out = out.unionByName(more)
    return out


def _exact(count: str) -> Column:
    """Room for products of counts beyond 64 bits."""
    return F.col(count).cast("decimal(20,0)")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT, longest: int = LONGEST,
                 top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how rarely their parts occur apart.

    Cutting a phrase in two gives ``l`` and ``r``, the occurrences of the parts, and the
    score ``floor(2000000 * a / (l + r))``; the cut with the lowest score counts. Phrases
    that mostly occur inside a longer frequent phrase are left out. Returns lang, rank,
    phrase, a, l, r, n (all words of the language) and score. See ``frequent_phrases`` for
    nulls, repeated rows and empty tables.
    """
    known = frequent_phrases(docs, text, lang, min_count, longest)
    totals = known.where("words = 1").groupBy("lang").agg(F.sum("a").alias("n"))
    counts = known.where(F.col("a") >= min_count)
    phrases = counts.where("words > 1")

    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cut = cut.withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - words)")})
    for part, name in (("first", "l"), ("rest", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(name)), ["lang", part])
    cut = cut.withColumn("score", F.expr(f"cast(a as decimal(20,0)) * {SCORE_UNIT} div (cast(l as decimal(20,0)) + r)").cast("long"))
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: F.array_join(F.slice(F.split("phrase", " "), at, size), " "))))
    around = (phrases.where("words > 2").select("lang", "a", F.explode(spans).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    left = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (_exact("longer") * 100 < _exact("a") * COVERED))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
