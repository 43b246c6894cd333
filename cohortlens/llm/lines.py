"""Removal of repeated lines across documents, including lines that differ by a few characters.

A segment-partition edit join: two lines with at most ``n`` edits between them
share one of ``n + 1`` segments unchanged, nearly in place. Each line
is indexed under its segments and probes the substrings at which a line of equal or
slightly smaller length could hold such a segment. Lines that meet are verified
with a banded bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.runtime import materialize
from cohortlens.llm import linking
from cohortlens.llm.common import ship_package, sized_broadcast, text_slices

MAX_EDITS = 2

#: Lines under this length must be equal to count as repeated, as one edit can make another word of them.
MIN_CHARS_EDITED = 25

#: From this length on, ``MAX_EDITS`` edits change little; shorter lines may differ by one.
MIN_CHARS_MAX_EDITS = 60


def edits_allowed(length: int) -> int:
    """Edits by which two lines may differ, the shorter of which has ``length`` characters."""
    return 0 if length < MIN_CHARS_EDITED else 1 if length < MIN_CHARS_MAX_EDITS else MAX_EDITS


@lru_cache(maxsize=100_000)
def probes(length: int, edits: int = MAX_EDITS) -> list[tuple[int, int, int]]:
    """(seed, start, end) of the substrings that a line of ``length`` looks up, for lines of that length down to ``edits`` less.

    Those at the line's own length include its segments, so a line indexes itself by probing.
    A segment moves by at most the edits before it and by at most those after it.
    """
    parts, out = edits + 1, []
    for other in range(max(parts, length - edits), length + 1):
        grown, start = length - other, 0
        for part in range(parts):
            size = other // parts + (part >= parts - other % parts)
            left, right = part, parts - 1 - part
            low = max(0, start - left, start + grown - right)
            high = min(length - size, start + left, start + grown + right)
            out += [(other * parts + part, at, at + size) for at in range(low, high + 1)]
            start += size
    return out


def line_signatures(line: str) -> list[int]:
    digest, length = xxhash.xxh3_64_intdigest, len(line)
    # A line just long enough for more edits also meets shorter ones, which allow fewer.
    limits = {edits_allowed(length), edits_allowed(length - 1)} - {0}
    return [digest(line[start:end].encode("utf-8", "surrogatepass"), seed) for edits in limits for seed, start, end in probes(length, edits)]


def within(a: str, b: str, limit: int = MAX_EDITS) -> bool:
    """Whether at most ``limit`` insertions, deletions or replacements turn ``a`` into ``b``.

    Differences between neighbouring cells of the distance table are kept as
    bits, for the rows at most ``limit`` off the diagonal only. The band moves
    down by one row with each column.
    """
    if abs(len(a) - len(b)) > limit:
        return False
    start, shorter = 0, min(len(a), len(b))
    while start < shorter and a[start] == b[start]:
        start += 1
    end = 0
    while end < shorter - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start:len(a) - end], b[start:len(b) - end]
    if not a or not b:
        return True
    places: dict[str, int] = {}
    for row, char in enumerate(a):
        places[char] = places.get(char, 0) | 1 << row + limit
    band = (1 << 2 * limit + 1) - 1
    up, down = band & ~((1 << limit) - 1), 0
    last, distance = 1 << 2 * limit, min(limit, len(a))
    for column, char in enumerate(b):
        equal = places.get(char, 0) >> column & band
        same = ((equal & up) + up ^ up | equal | down) & band
        rise, fall = (down | ~(same | up)) & band, same & up
        if column + 1 + limit <= len(a):  # the band's last row is inside the table: follow the diagonal
            distance += not same & last
        else:  # below the table: follow its last row, which moves up in the band
            row = 1 << len(a) - (column + 1) + limit
            distance += bool(rise & row) - bool(fall & row)
        if distance > 2 * limit + len(b) - len(a):
            return False
        up, down = (fall | ~(same >> 1 | rise)) & band, same >> 1 & rise
    return distance <= limit


def forest(table: pa.Table) -> list[tuple[int, int]]:
    texts = table["line"].to_pylist()
    letters = np.stack([np.bincount(np.frombuffer(t.encode("utf-32-le", "surrogatepass"), np.uint32) & 31, minlength=32) for t in texts])

    def near(row: int, others: np.ndarray) -> np.ndarray:
        # An edit changes two letter counts at most.
        close = np.abs(letters[others] - letters[row]).sum(axis=1) <= 2 * MAX_EDITS
        close[close] = [within(texts[row], texts[other], edits_allowed(min(len(texts[row]), len(texts[other])))) for other in others[close]]
        return close

    return linking.spanning(len(texts), near)


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Repeated lines: (doc, text_hash, line, kept_doc, kept_line), lines counted from 0.

    The first occurrence of a class of linked lines, by key and line number, is
    kept and not listed. Lines of any length count, except those of white space
    only, which part paragraphs. Lines are told apart by a 64-bit hash.
    """
    ship_package(docs.sparkSession)
    texts = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).alias("doc"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 4 << 20):
            rows, numbers, ids, signed = [], [], [], []
            for row, value in enumerate(batch.column("text").to_pylist()):
                for number, line in enumerate(value.split("\n")):
                    if line and not line.isspace():
                        rows.append(row)
                        numbers.append(number)
                        ids.append(xxhash.xxh3_64_intdigest(line.encode("utf-8", "surrogatepass")))
                        signed.append(line_signatures(line))
            place = pa.array(rows, pa.int32())
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in signed])]).astype(np.int32)
            flat = np.fromiter((v for s in signed for v in s), np.uint64, offsets[-1]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(place), batch.column("text_hash").take(place), pa.array(numbers, pa.int32()),
                 pa.array(np.array(ids, np.uint64).view(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                ["doc", "text_hash", "line", "id", "signatures"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 4 << 20):
            lines = [line for value in batch.column("text").to_pylist() for line in value.split("\n") if len(line) >= MIN_CHARS_EDITED]
            ids = [xxhash.xxh3_64_intdigest(line.encode("utf-8", "surrogatepass")) for line in lines]
            yield pa.RecordBatch.from_arrays([pa.array(np.array(ids, np.uint64).view(np.int64)), pa.array(lines, pa.string())], ["id", "line"])

    kind = dict(texts.dtypes)["doc"]
    signed = materialize(texts.mapInArrow(sign, f"doc {kind}, text_hash long, line int, id long, signatures array<long>"))
    groups = materialize(linking.components(linking.shared(signed.select("id", "signatures"))))
    members = (texts.select("text").mapInArrow(cut, "id long, line string").join(sized_broadcast(groups), "id")
               .groupBy("id").agg(F.first("component").alias("component"), F.first("line").alias("line")))
    linked = sized_broadcast(materialize(linking.components(linking.links(materialize(members), forest))))
    classes = signed.join(linked, "id", "left").select(
        F.coalesce("component", "id").alias("class"), "text_hash", F.struct("doc", "line").alias("at"))
    first = classes.groupBy("class").agg(F.min("at").alias("kept"), F.max("at").alias("last")).where("kept < last").select("class", "kept")
    return classes.join(sized_broadcast(materialize(first)), "class").where("at > kept").select(
        "at.doc", "text_hash", "at.line", F.col("kept.doc").alias("kept_doc"), F.col("kept.line").alias("kept_line"))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its repeated lines taken out of ``text``, and ``removed``: (line, kept_doc, kept_line) for each.

    Of equal lines of any length, and of lines within ``edits_allowed`` (one edit
    from 25 characters on, two from 60 on; directly or over others), the first by
    key and line number stays. Lines of white space only stay too. Documents without key or text stay as they are, and
    so do rows that repeat a document whole. An input column ``removed`` is
    replaced, others pass through.
    """
    docs = docs.drop("removed")
    repeated = materialize(repeated_lines(docs, key, text))
    by_doc = sized_broadcast(repeated).groupBy("doc", "text_hash").agg(
        F.sort_array(F.collect_set(F.struct("line", "kept_doc", "kept_line"))).alias("removed"))
    # Packed, the columns of the input can't clash with those of the join.
    rows = docs.select(F.struct("*").alias("row"), F.col(f"`{key}`").alias("own_key"), F.xxhash64(f"`{text}`").alias("own_hash"))
    joined = rows.join(by_doc, (F.col("own_key") == F.col("doc")) & (F.col("own_hash") == F.col("text_hash")), "left")
    whole, gone = F.col("row")[text], F.transform("removed", lambda r: r["line"])
    kept = F.array_join(F.filter(F.split(whole, "\n", -1), lambda line, i: ~F.array_contains(gone, i)), "\n")
    return joined.select(*[(F.when(F.col("removed").isNull(), whole).otherwise(kept) if c == text else F.col("row")[c]).alias(c) for c in docs.columns],
                         F.coalesce("removed", F.array()).alias("removed"))
