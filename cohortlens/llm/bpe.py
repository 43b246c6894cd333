"""Byte-pair encoding by a search for the one path of tokens that the merges allow.

A token can follow another unless a merge would have fired across their border.
That is worked out from the ranks and parts of the merges when a pair of tokens
is first met, and kept. Every word has exactly one path of tokens that can follow
each other, and that is its encoding. The search tries the longest token first and
steps back from dead ends.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortlens.llm.common import ship_package, text_slices, with_columns

SEPARATORS = regex.compile("[\x1c-\x1f]")

#: Words kept with their tokens by each Python worker.
CACHED_WORDS = 100_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if it is printable Latin-1, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordCache(dict):
    """Results of ``make`` (bytes) by word. When it is full, words not used since the last time go."""

    def __init__(self, make):
        super().__init__()
        self.make = make
        self.older: dict = {}

    def __missing__(self, word: str):
        value = self.older.get(word)
        if value is None:
            value = self.make(word)
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        if len(word) <= 64:
            self[word] = value
        return value


class TokenSearch:
    """Encoder and decoder for one vocabulary whose words end with ``word_end``."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.word_end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = dict(model["vocab"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"]).findall
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.to_symbols = dict(enumerate(byte_symbols()))
        size = max(self.ids.values()) + 1
        lengths: dict[str, set[int]] = {}
        for label in self.ids:
            label = label.removesuffix(self.word_end)
            if len(label) > 3:
                lengths.setdefault(label[:4], {1, 2, 3}).add(len(label))
        #: Lengths of the labels that begin with these four characters, longest first.
        self.spans = {start: tuple(sorted(sizes, reverse=True)) for start, sizes in lengths.items()}
        self.born = [-1] * size
        self.parts: list[tuple[int, int] | None] = [None] * size
        self.fires: dict[tuple[int, int], int] = {}
        for order, merge in enumerate(model["merges"]):
            self.add_merge(order, *(merge.split(" ") if isinstance(merge, str) else merge))
        self.arcs: dict[tuple[int, int], bool] = {}
        self.words = WordCache(self.encode_word)
        self.by_piece = WordCache(self.encode_piece)

    def add_merge(self, order: int, left: str, right: str) -> None:
        """Record the rank and the parts of one merge."""
        pair = self.ids[left], self.ids[right]
        merged = self.ids[left + right]
        self.fires[pair] = order
        self.born[merged], self.parts[merged] = order, pair

    def has_arc(self, state: int, label: int) -> bool:
        """Whether ``label`` can follow ``state``; each cell of the table is worked out when first read.

        The two tokens are taken apart from the latest merge back. The arc is
        closed if, at some point, the parts at the border would have merged
        before the merge that used one of them up (the left one of equals first).
        """
        cell = state, label
        if (known := self.arcs.get(cell)) is not None:
            return known
        limit, is_open = len(self.fires), True
        while is_open:
            is_open = self.fires.get((state, label), limit) >= limit
            if self.parts[state] is None and self.parts[label] is None:
                break
            if self.born[state] > self.born[label]:
                limit, state = self.born[state], self.parts[state][1]
            else:
                limit, label = self.born[label] + 1, self.parts[label][0]
        if len(self.arcs) > CACHED_WORDS:
            self.arcs.clear()
        self.arcs[cell] = is_open
        return is_open

    def encode_piece(self, piece: str) -> bytes:
        """Labels of the one path that spells ``piece``, as 32-bit integers.

        Follows the longest open arc first and steps back from dead ends. As a
        prefix has one path only, a position that failed never needs another try.
        """
        symbols, ids, arcs, spans = piece.encode().decode("latin-1").translate(self.to_symbols), self.ids, self.arcs, self.spans
        end = len(symbols)
        symbols += self.word_end
        path: list[int] = []
        starts: list[int] = []
        dead: set[int] = set()
        at, limit, state = 0, end, -1
        while at < end:
            for size in spans.get(symbols[at:at + 4], (3, 2, 1)):
                to = at + size
                if to > limit or (label := ids.get(symbols[at:to] if to < end else symbols[at:])) is None:
                    continue
                if (state < 0 or (arcs[state, label] if (state, label) in arcs else self.has_arc(state, label))) and to not in dead:
                    path.append(label)
                    starts.append(at)
                    at, limit, state = to, end, label
                    break
            else:
                dead.add(at)
                path.pop()
                at, limit = starts.pop(), at - 1
                state = path[-1] if path else -1
        return array("i", path).tobytes()

    def encode_word(self, word: str) -> bytes:
        """Tokens of a run of characters without white space."""
        lowered = word.lower() if word.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", word)))
        return b"".join(map(self.by_piece.__getitem__, self.pieces(lowered)))

    def encode(self, text: str) -> bytes:
        """Tokens of ``text`` as 32-bit integers, the form in which they are cached and joined."""
        if self.specials and "<|" in text:
            return b"".join(array("i", [self.special[part]]).tobytes() if part in self.special else self.encode_plain(part)
                            for part in self.specials.split(text))
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        # str.split also cuts at the four separators U+001C to U+001F, which are not white space here.
        found = regex.split(r"\s+", text) if SEPARATORS.search(text) else text.split()
        return b"".join(map(self.words.__getitem__, found))


def label_table(spec: dict) -> pa.Array:
    """The label of every token by its number."""
    numbers = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    labels = [""] * (max(numbers.values()) + 1)
    for label, number in numbers.items():
        labels[number] = label
    return pa.array(labels)


def emit_labels(ids: pa.ListArray, table: pa.Array) -> pa.Array:
    """The arc labels of each row, joined by a space."""
    lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), table.take(ids.flatten())), " ")


@lru_cache(maxsize=1)
def labels(spec: str) -> pa.Array:
    return label_table(json.loads(spec))


@lru_cache(maxsize=1)
def searcher(spec: str) -> TokenSearch:
    """One search for each vocabulary and Python worker."""
    return TokenSearch(json.loads(spec))


def read_vocabulary(path: str) -> str:
    """A tokenizer file (JSON) as text, read where the job is started and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary: str, text: str = "text", decoded: bool = False) -> DataFrame:
    """Add ``token_ids``, the tokens of the whole text without special tokens of its own.

    With ``decoded``, also add what ``decode`` would, in the same pass over the data.

    Null and empty texts give an empty list. ``vocabulary`` is the text of a
    tokenizer file; input columns of the added names are replaced, others pass through.
    """
    docs = docs.drop("token_ids", *["decoded"] * decoded)
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = searcher(shared.value)
        for batch in text_slices(batches, text, 4 << 20):
            found = [tokens.encode(t) if t else b"" for t in batch.column(text).to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(f) // 4 for f in found])]).astype(np.int32)
            flat = np.frombuffer(b"".join(found), np.int32)
            added = {"token_ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))}
            if decoded:
                added["decoded"] = emit_labels(added["token_ids"], labels(shared.value))
            yield with_columns(batch, **added)

    fields = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), *[T.StructField("decoded", T.StringType())] * decoded]
    return docs.mapInArrow(run, T.StructType([*docs.schema, *fields]))


def decode(docs: DataFrame, vocabulary: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the labels of the tokens joined by spaces (empty for no tokens)."""
    docs = docs.drop("decoded")
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield with_columns(batch, decoded=emit_labels(batch.column(ids), labels(shared.value)))

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("decoded", T.StringType())]))
