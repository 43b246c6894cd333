"""Encoding with a SentencePiece model, with the place in the original text of every token.

A text is normalised first: at each position the longest prefix that the model's compiled
character map holds is replaced; other characters stay. Every byte of the result records
the byte of the original text from which it came. Tokens are then cut out of the
normalised text, and the records project them to spans of the original bytes.

Covers models of type BPE with byte fallback and without pieces that users defined.
"""

from __future__ import annotations

import codecs
import heapq
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortlens.llm.bpe import WordCache
from cohortlens.llm.common import ship_package, text_slices, with_columns

#: Stands for a space in pieces.
SPACE = "▁"
SPACE_BYTES = SPACE.encode()

#: A run of letters or of other characters, with the spaces before it.
WORDS = rf"{SPACE}*(?:\p{{L}}+|[^\p{{L}}{SPACE}]+)|{SPACE}+"

#: Words of up to so many characters are short. ``NEVER`` is the order of neighbours that form no piece.
SHORT = 40
NEVER = 1 << 62

BYTE_ERRORS = "replace-each-byte"


class CharacterMap:
    """Replacements of character sequences, stored as a double-array trie over their UTF-8 bytes.

    The file format: the size of the trie in bytes, the trie's 32-bit units, and the
    replacements, each ended by a zero byte. A unit holds a label (bits 0 to 7), a flag
    for an end of a key (bit 8) and the offset of its children (from bit 10; bit 9 says
    whether that is in steps of 256). At the end of a key, the child of label 0 holds the
    place of the replacement.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size:]

    @staticmethod
    def children(unit: int) -> int:
        return (unit >> 10) << (8 if (unit >> 9) & 1 else 0)

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """The end of the longest key that starts at ``at``, and its replacement."""
        found, node = None, self.children(self.units[0])
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.units[node]
            if (unit & 0x800000FF) != text[end]:
                break
            node ^= self.children(unit)
            if (unit >> 8) & 1:
                found = end + 1, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        end, place = found
        return end, self.replacements[place:self.replacements.index(0, place)]


class Normaliser:
    def __init__(self, spec):
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.prefix = SPACE_BYTES if spec.escape_whitespaces else b" "
        self.escape, self.add_prefix, self.trim = spec.escape_whitespaces, spec.add_dummy_prefix, spec.remove_extra_whitespaces

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text and, for each of its bytes and its end, the place in ``text``."""
        mapped, source = self.replace(text) if self.map.units else (text, np.arange(len(text) + 1))
        if self.trim:
            mapped, source = self.without_extra_spaces(mapped, source)
        if not mapped:
            return b"", np.zeros(1, np.int64)
        if self.escape:
            width = np.where(np.frombuffer(mapped, np.uint8) == 0x20, len(SPACE_BYTES), 1)
            mapped, source = mapped.replace(b" ", SPACE_BYTES), np.append(np.repeat(source[:-1], width), source[-1])
        if self.add_prefix:
            mapped, source = self.prefix + mapped, np.append(np.repeat(source[:1], len(self.prefix)), source)
        if self.trim:
            mapped = mapped.decode().rstrip(self.prefix.decode()).encode()
        return mapped, source[:len(mapped) + 1]

    def replace(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Longest-prefix replacement. All bytes of a replacement come from the start of what it replaces."""
        parts, starts, at = [], [], 0
        while at < len(text):
            end, part = self.map.longest(text, at) or (at + 1, None)
            if part is None:
                while end < len(text) and (text[end] & 0xC0) == 0x80:
                    end += 1
                part = text[at:end]
            parts.append(part)
            starts.append(at)
            at = end
        return b"".join(parts), np.append(np.repeat(starts, [len(p) for p in parts]), len(text)).astype(np.int64)

    @staticmethod
    def without_extra_spaces(text: bytes, source: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Drop spaces in front and all but the first of a run."""
        data = np.frombuffer(text, np.uint8)
        keep = ~((data == 0x20) & np.append(True, data[:-1] == 0x20))[:len(data)]
        return data[keep].tobytes(), np.append(source[:-1][keep], source[-1])


class PieceEncoder:
    """Encoder and decoder for one model."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        trainer = spec.trainer_spec
        if trainer.model_type != trainer.BPE or not trainer.byte_fallback or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in spec.pieces):
            raise ValueError("only BPE models with byte fallback and without user-defined or unused pieces")
        self.normalise = Normaliser(spec.normalizer_spec)
        #: The order in which pieces form: the highest score first.
        self.ranks = {p.piece: -p.score for p in spec.pieces if p.type == kinds.NORMAL}
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        surfaces = [p.piece.encode() if p.type == kinds.NORMAL else b"" for p in spec.pieces]
        for value, number in self.byte_ids.items():
            surfaces[number] = bytes([value])
        #: Bytes of the normalised text that each token covers.
        self.widths = np.array([len(s) for s in surfaces])
        unknown = next((i for i, p in enumerate(spec.pieces) if p.type == kinds.UNKNOWN), None)
        self.surfaces = [s.replace(SPACE_BYTES, b" ") for s in surfaces]
        if unknown is not None:
            self.surfaces[unknown] = trainer.unk_surface.encode()
        self.from_byte = np.array([p.type == kinds.BYTE for p in spec.pieces])
        self.opens = [p.type == kinds.NORMAL and p.piece.startswith(SPACE) for p in spec.pieces]
        self.drops_prefix = spec.normalizer_spec.add_dummy_prefix or spec.normalizer_spec.remove_extra_whitespaces
        # Words can be encoded apart if no piece reaches from one into the next.
        apart = all(map(regex.compile(WORDS).fullmatch, self.ids))
        self.words = regex.compile(WORDS if apart else r"(?s).+").findall
        self.encoded = WordCache(self.encode_word)
        ranks = {score: rank for rank, score in enumerate(sorted(set(self.ranks.values())))}
        self.tied = {ranks[score] for score, n in Counter(self.ranks.values()).items() if n > 1}
        #: For two tokens, as one number: the rank and the number of the piece that they form, as one number.
        self.joins = {self.ids[piece[:at]] * len(surfaces) + self.ids[piece[at:]]: ranks[self.ranks[piece]] * len(surfaces) + number
                      for piece, number in self.ids.items() for at in range(1, len(piece)) if piece[:at] in self.ids and piece[at:] in self.ids}

    def encode_word(self, word: str) -> bytes:
        """Tokens of ``word`` as 32-bit integers: join the neighbours that form the best piece, the left ones of equals first."""
        short = self.join_short(word) if len(word) <= SHORT else None
        if short is not None:
            return array("i", short).tobytes()
        out = array("i")
        for part in self.join_long(word):
            number = self.ids.get(part)
            out.extend([number] if number is not None else [self.byte_ids[b] for b in part.encode()])
        return out.tobytes()

    def join_short(self, word: str) -> list[int] | None:
        """Look through all neighbours for each join. None if that can't decide: a character without a piece, or equal scores."""
        join, pieces = self.joins.get, len(self.widths)
        tokens = [self.ids.get(character) for character in word]
        if None in tokens:
            return None
        order = [join(left * pieces + right, NEVER) for left, right in zip(tokens, tokens[1:])]
        while order and (best := min(order)) < NEVER:
            rank, joined = divmod(best, pieces)
            if rank in self.tied:
                return None
            at = order.index(best)
            tokens[at:at + 2] = [joined]
            del order[at]
            if at:
                order[at - 1] = join(tokens[at - 1] * pieces + joined, NEVER)
            if at < len(order):
                order[at] = join(joined * pieces + tokens[at + 1], NEVER)
        return tokens

    def join_long(self, word: str) -> list[str]:
        """Keep the possible joins in a heap, so that the time grows little faster than the word."""
        parts: list[str | None] = list(word)
        ranks = self.ranks
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        waiting = [(ranks[pair], at, pair) for at, pair in enumerate(map("".join, zip(word, word[1:]))) if pair in ranks]
        heapq.heapify(waiting)
        while waiting:
            _, at, joined = heapq.heappop(waiting)
            if parts[at] is None or (to := after[at]) >= len(parts) or parts[at] + parts[to] != joined:
                continue  # one of the two has been joined to something else
            parts[at], parts[to] = joined, None
            after[at] = end = after[to]
            if end < len(parts):
                before[end] = at
                if (pair := joined + parts[end]) in ranks:
                    heapq.heappush(waiting, (ranks[pair], at, pair))
            if (start := before[at]) >= 0 and (pair := parts[start] + joined) in ranks:
                heapq.heappush(waiting, (ranks[pair], start, pair))
        return [part for part in parts if part is not None]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of ``text`` and their borders, one more than tokens, as places in its UTF-8 bytes.

        A character that is spelt in bytes belongs to the last of its tokens.
        """
        normalised, source = self.normalise(text.encode("utf-8", "replace"))
        ids = np.frombuffer(b"".join(map(self.encoded.__getitem__, self.words(normalised.decode()))), np.int32)
        ends = np.cumsum(self.widths[ids])
        borders = np.append(0, ends)
        if self.from_byte[ids].any():
            # Inside a character, go back to its first byte.
            data = np.append(np.frombuffer(normalised, np.uint8), 0)
            for _ in range(3):
                borders = borders - ((data[borders] & 0xC0) == 0x80)
        return ids, source[borders].astype(np.int32)

    def decode(self, ids: list[int]) -> str:
        """Bytes that are no valid text come back as one U+FFFD each. The space in front that encoding adds is taken off."""
        surfaces = self.surfaces
        text = b"".join([surfaces[i] for i in ids])
        first = next((i for i in ids if surfaces[i]), None)
        if self.drops_prefix and first is not None and self.opens[first]:
            text = text[1:]
        return text.decode("utf-8", BYTE_ERRORS)


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "\ufffd" * (error.end - error.start), error.end


codecs.register_error(BYTE_ERRORS, _each_byte)


@lru_cache(maxsize=1)
def encoder(model: bytes) -> PieceEncoder:
    """One encoder for each model and Python worker."""
    return PieceEncoder(model)


def read_model(path: str) -> bytes:
    """A model file, read where the job is started and sent to the tasks."""
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes, text: str = "text", spans: bool = True, decoded: bool = False) -> DataFrame:
    """Add ``piece_ids``, the tokens of the whole text, without begin or end tokens.

    With ``spans``, also add ``piece_borders``: token ``i`` covers the bytes of the
    original text (UTF-8) from border ``i`` up to border ``i + 1``. With ``decoded``, also
    add the text that the tokens decode to as ``piece_text``.

    Null and empty texts give no tokens, and empty text. Repeated rows are encoded each, an
    empty table stays empty, and input columns of the added names are replaced.
    """
    docs = docs.drop("piece_ids", *["piece_borders"] * spans, *["piece_text"] * decoded)
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def lists(rows: list[np.ndarray]) -> pa.ListArray:
        offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows).astype(np.int32)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(shared.value)
        for batch in text_slices(batches, text, 4 << 20):
            ids, borders = zip(*[tokens.encode(t or "") for t in batch.column(text).to_pylist()])
            added = {"piece_ids": lists(ids)}
            if spans:
                added["piece_borders"] = lists(borders)
            if decoded:
                added["piece_text"] = pa.array([tokens.decode(i.tolist()) for i in ids], pa.string())
            yield with_columns(batch, **added)

    numbers = T.ArrayType(T.IntegerType())
    fields = [T.StructField("piece_ids", numbers), *[T.StructField("piece_borders", numbers)] * spans,
              *[T.StructField("piece_text", T.StringType())] * decoded]
    return docs.mapInArrow(run, T.StructType([*docs.schema, *fields]))


def decode(docs: DataFrame, model: bytes, ids: str = "piece_ids") -> DataFrame:
    """Add ``piece_text``, the text of the tokens (empty for null and for no tokens)."""
    docs = docs.drop("piece_text")
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(shared.value)
        for batch in batches:
            yield with_columns(batch, piece_text=pa.array([tokens.decode(i or []) for i in batch.column(ids).to_pylist()], pa.string()))

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("piece_text", T.StringType())]))
