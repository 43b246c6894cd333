"""Token counts of sections, from one encoding of the whole document.

A document is encoded once. Tokens carry their character spans, which are
interval-joined to the sections' spans, so counts add up to the document's and
no section is encoded out of its context.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortlens.llm.common import ship_package, text_slices

#: How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONG_SPACE = regex.compile(r"\s{1000,}")

#: Given a text, the first and past-the-end character of each section, in order and without overlap.
Sections = Callable[[str], tuple[np.ndarray, np.ndarray]]


def line_sections(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Every line is a section and holds its line feed, so sections cover the text. An empty text is one empty section."""
    ends = np.cumsum([len(line) + 1 for line in text.split("\n")])
    ends[-1] -= 1
    return np.concatenate([[0], ends[:-1]]), ends


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder and the length in bytes of each of its tokens."""
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(table.values()) + 1, np.int64)
    lengths[list(table.values())] = [len(token) for token in table]
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={}), lengths


def encode(text: str, encoding: tiktoken.Encoding) -> list[int]:
    """Tokens of ``text``.

    The library can't search through very long runs of white space. ``SPLIT`` makes one
    piece of such a run, but for its last character if more text follows, so it is encoded as one.
    """
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[at:run.start()])
        ids += encoding._encode_single_piece(text[run.start():end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])


def token_spans(text: str, ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end character of every token. A token with only the tail of a character's bytes spans that character."""
    encoding, lengths = encoder(ranks)
    ends = np.cumsum(lengths[np.asarray(encode(text, encoding), np.int64)])
    begins = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
    characters = np.concatenate([[0], np.cumsum(begins)])
    starts = np.concatenate([[0], ends[:-1]])[:len(ends)]
    whole = np.append(begins, True)
    return characters[starts] - ~whole[starts], characters[ends]


def allocate(starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray, pasts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The section of each token (-1: none), and whether the token crosses a border.

    A token belongs to the section with most of its characters, the earlier one on a tie.
    """
    low = np.searchsorted(pasts, starts, side="right")
    high = np.searchsorted(firsts, ends, side="left") - 1
    owner = np.where(low <= high, low, -1)
    crossing = low < high
    for token in np.flatnonzero(crossing):
        own = np.arange(low[token], high[token] + 1)
        shared = np.minimum(pasts[own], ends[token]) - np.maximum(firsts[own], starts[token])
        owner[token] = own[np.argmax(shared)]
    return owner, crossing


def read_ranks(path: str) -> bytes:
    """A file of byte-level token ranks, read where the job is started and sent to the tasks."""
    with open(path, "rb") as file:
        return file.read()


def section_tokens(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text", sections: Sections = line_sections) -> DataFrame:
    """One row per document and section: key, section (from 0), start, end, n_tokens, n_crossing, doc_tokens.

    ``n_crossing`` counts the section's tokens that reach into a neighbour.
    Null texts count as empty; an empty text has one section without tokens.
    Repeated rows give repeated results; other columns are not read.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    names = ("section", "start", "end", "n_tokens", "n_crossing", "doc_tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            parts, rows = [], []
            for row, value in enumerate(batch.column(text).to_pylist()):
                value = value or ""
                firsts, pasts = sections(value)
                starts, ends = token_spans(value, shared.value)
                owner, crossing = allocate(starts, ends, firsts, pasts)
                inside, count = owner >= 0, len(firsts)
                parts.append((np.arange(count), firsts, pasts, np.bincount(owner[inside], minlength=count),
                              np.bincount(owner[inside & crossing], minlength=count), np.full(count, len(starts))))
                rows.append(np.full(count, row))
            columns = [pa.array(np.concatenate(column), pa.int64()) for column in zip(*parts)]
            yield pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(np.concatenate(rows))), *columns], [key, *names])

    kind = docs.schema[key].dataType
    return docs.select(key, text).mapInArrow(run, T.StructType([T.StructField(key, kind), *(T.StructField(n, T.LongType()) for n in names)]))
