"""Jaccard join of documents by their word n-grams, with PartEnum signatures.

Sets of a similar size that are similar enough differ in no more than ``k``
elements. The domain of elements is cut into more partitions than ``k``
differences can touch, and each subset of untouched partitions gives
a signature, so two such sets share one. Only sets whose sizes lie in
the same or neighbouring bands can be similar enough; signatures carry the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.runtime import materialize
from cohortlens.llm import linking
from cohortlens.llm.common import ship_package, sized_broadcast, text_slices


class Similarity(NamedTuple):
    """Documents are linked if 100 * intersection >= ``percent`` * union of their distinct ``words``-word shingles."""

    words: int = 5
    percent: int = 80


#: Nearly the same text, word for word.
STRICT = Similarity(3, 90)

#: Signatures over fewer elements than this would bring unrelated documents together.
FEW_ELEMENTS = 3

#: Signatures for each size band where partitions are drawn anew: two sets that are just similar enough share
#: each with a chance of about 0.25, and so none of them in one of 10**9 cases.
DRAWN_SIGNATURES = 72


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) >= 200_000:
            self.clear()
        self[word] = value
        return value


HASHES = WordHashes()


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit numbers (the finaliser of SplitMix64)."""
    values = values + np.uint64(0x9E3779B97F4A7C15 * (seed + 1) % 2**64)
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word shingles; a shorter text is one shingle, one without words has none."""
    found = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(HASHES.__getitem__, found), np.uint64, len(found))
    width = min(size, len(found))
    joined = hashes[:len(hashes) - width + 1] + np.uint64(width)
    for place in range(1, width):
        joined = mixed(joined) + hashes[place:len(hashes) - width + 1 + place]
    return np.unique(mixed(joined))


@lru_cache(maxsize=None)
def size_band(size: int, percent: int) -> tuple[int, int]:
    """Number and largest size of the band of ``size``; similar sets are in the same band or the next."""
    band, last = 0, 100 // percent
    while size > last:
        band, last = band + 1, (last + 1) * 100 // percent
    return band, last


@lru_cache(maxsize=None)
def enumeration(largest: int, percent: int) -> tuple[int, np.ndarray, int, int]:
    """Partitions, subsets of them that give signatures, how many signatures similar sets share at least, and rounds.

    Sets of up to ``largest`` elements that are similar enough differ in ``k``
    elements at most. With more than ``k`` partitions, some hold no difference.
    Where those would have too few elements to tell documents apart, there are
    fewer and larger partitions, drawn anew in several rounds.
    """
    k = 2 * largest * (100 - percent) // (100 + percent)
    if k == 0:
        return 1, np.array([[0]]), 1, 1
    if k <= 2:
        return k + 3, np.array(list(combinations(range(k + 3), 2))), comb(3, 2), 1
    if largest >= 8 * k:
        spare = 1 + k // 20
        return k + 1 + spare, np.arange(k + 1 + spare)[:, None], 1 + spare, 1
    if k <= 6:
        return k + 3, np.array(list(combinations(range(k + 3), 3))), 1, 1
    partitions = 4 * k // 5
    return partitions, np.arange(partitions)[:, None], partitions + 1, -(-DRAWN_SIGNATURES // partitions)


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a sorted set of hashes, for its own size band and the next."""
    if not len(elements):
        return np.empty(0, np.int64)
    band, last = size_band(len(elements), percent)
    plans = [(number, *enumeration(largest, percent)) for number, largest in ((band, last), size_band(last + 1, percent))]
    out = []
    for drawn in range(max(plan[-1] for plan in plans)):
        if drawn:
            elements = np.sort(mixed(elements, 5))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(elements, 1))])
        for number, partitions, subsets, common, rounds in plans:
            if drawn >= rounds:
                continue
            if common > partitions:  # drawn partitions: no more of them than needed
                subsets = subsets[:DRAWN_SIGNATURES - drawn * partitions]
            borders = np.searchsorted(elements, np.arange(1, partitions, dtype=np.uint64) * np.uint64((2**64 - 1) // partitions))
            borders = np.concatenate([[0], borders, [len(elements)]])
            content = mixed(sums[borders[1:]] - sums[borders[:-1]] + np.arange(partitions, dtype=np.uint64), number + 2)
            signed = content[subsets].sum(axis=1, dtype=np.uint64)
            few = np.diff(borders)[subsets].sum(axis=1) < FEW_ELEMENTS
            # Equal signatures are few-element ones for both sets. As similar sets share ``common`` of them, fewer can go.
            out.append(signed[~few] if few.sum() < common else signed)
    return np.unique(np.concatenate(out)).view(np.int64)


def list_array(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts).view(np.int64)))


def forest(table: pa.Table, percent: int) -> list[tuple[int, int]]:
    """Links among one group's sets, enough to connect all that are linked."""
    column = table["elements"].combine_chunks()
    starts = column.offsets.to_numpy()
    elements = np.unique(column.values.to_numpy()[starts[0]:starts[-1]], return_inverse=True)[1]
    starts = starts - starts[0]
    sizes, marks = np.diff(starts), np.zeros(len(elements) + 1, np.int32)
    packed: dict[str, np.ndarray] = {}

    def near(row: int, others: np.ndarray) -> np.ndarray:
        if "rows" not in packed or len(others) < len(packed["rows"]) // 2:  # leave out what is already linked
            packed["rows"] = others
            packed["elements"] = np.concatenate([elements[starts[o]:starts[o + 1]] for o in others])
            packed["starts"] = np.concatenate([[0], np.cumsum(sizes[others])[:-1]])
        own = elements[starts[row]:starts[row + 1]]
        marks[own] = 1
        common = np.add.reduceat(marks[packed["elements"]], packed["starts"])[np.searchsorted(packed["rows"], others)]
        marks[own] = 0
        return 100 * common >= percent * (sizes[row] + sizes[others] - common)

    return linking.spanning(len(sizes), near)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: Similarity = Similarity()) -> DataFrame:
    """(key, n_shingles, component_id) for every row: the smallest key reachable over links between similar documents.

    Documents without words link with nothing and are their own component.
    Rows that share a key count as one document. A row without a key takes the
    component of documents with the same shingles, else null. The key is a
    long; other columns are not read. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = [shingles(t, similarity.words) for t in batch.column("text").to_pylist()]
            keys = [np.array([mixed(s, seed).sum(dtype=np.uint64) for s in sets]).view(np.int64) for seed in (3, 4)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, keys),
                                              list_array([signatures(s, similarity.percent) for s in sets])], ["id", "n_shingles", "key_a", "key_b", "signatures"])
        HASHES.clear()

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = [shingles(t, similarity.words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("component"), list_array(sets)], ["id", "component", "elements"])
        HASHES.clear()

    signed = materialize(texts.mapInArrow(sign, "id long, n_shingles long, key_a long, key_b long, signatures array<long>"))
    # Documents with equal sets are one class, represented by its smallest key.
    same = ["key_a", "key_b", "n_shingles"]
    classes = materialize(signed.where("n_shingles > 0 AND id IS NOT NULL").groupBy(*same)
                    .agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    first = signed.select("id", "signatures").join(sized_broadcast(classes.select("id")), "id", "left_semi")
    groups = materialize(linking.components(linking.shared(first)))
    members = texts.join(sized_broadcast(groups), "id").mapInArrow(collect, "id long, component long, elements array<long>")
    linked = linking.components(linking.links(members.where(F.size("elements") > 0), partial(forest, percent=similarity.percent)))
    placed = materialize(classes.join(linked, "id", "left").where("copies > 1 OR component IS NOT NULL")
                   .select(*same, F.coalesce("component", "id").alias("component")))
    return signed.join(sized_broadcast(placed), same, "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: Similarity = Similarity()) -> DataFrame:
    """One document of each group of linked ones: that with the smallest key. Of rows that share a key, one stays.

    Rows without a key or without words stay. Columns pass through.
    """
    found = near_duplicates(docs, key, text, similarity).where(F.col(key).isNotNull())
    ids = materialize(found.groupBy(key).agg(F.min("component_id").alias("component"), F.count("*").alias("rows"))
                      .where(f"component < `{key}` OR rows > 1"))
    repeated = ids.where(f"component = `{key}`").select(key)
    single = docs.join(sized_broadcast(ids.select(key)), key, "left_anti")
    return single.unionByName(docs.join(sized_broadcast(repeated), key, "left_semi").dropDuplicates([key])).select(*docs.columns)
