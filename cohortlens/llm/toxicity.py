"""Toxicity scores from a convolutional text classifier trained in NumPy.

Words and their beginnings, which carry much of the sense in inflected and
compounding languages, are hashed to rows of an embedding table; a word's vector
is the sum of its rows. Filters of several widths slide
over a text, the largest response of each filter is kept, and a logistic layer
turns those into a score. The decision threshold is calibrated per language,
which is guessed from function words in the text itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.common import ship_package, text_slices, with_columns

BUCKETS = 1 << 16
PARTS = 3
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
TAPS = sum(WIDTHS)

#: Labelled documents that are used for training at most, and the share of them that only calibrates.
SAMPLE_DOCS = 12_000
CALIBRATION_SHARE = 0.25

#: Function words by which a text's language is guessed; the first language wins ties.
LANGUAGES = (
    ("the", "of", "and", "is", "was", "that", "with", "for", "this", "are"),
    ("der", "die", "das", "und", "ist", "von", "zu", "mit", "auf", "ein"),
    ("le", "les", "et", "des", "est", "dans", "pour", "qui", "du", "une"),
    ("el", "los", "las", "y", "por", "con", "una", "del", "para", "se"),
)


class WordHashes(dict):
    """Each word's table rows (the word, its first 4 and first 6 letters) as 16-bit numbers in one integer; row 0 is padding."""

    def __missing__(self, word: str) -> int:
        value = sum(bucket(part) << 16 * place for place, part in enumerate((word, "4" + word[:4], "6" + word[:6])))
        if len(self) >= 200_000:
            self.clear()
        self[word] = value
        return value


def bucket(part: str) -> int:
    return crc32(part.encode("utf-8", "surrogatepass")) % (BUCKETS - 1) + 1


def rows_of(ids: np.ndarray) -> list[np.ndarray]:
    """The table rows packed in each word's number."""
    return [ids >> 16 * place & 0xFFFF for place in range(PARTS)]


HASHES = WordHashes()
WORDS = re.compile(r"[^\W\d_]+")


def word_ids(text: str | None) -> np.ndarray:
    """Numbers of the lower-cased words, in order; none for null."""
    found = WORDS.findall(text.lower()) if text else []
    return np.fromiter(map(HASHES.__getitem__, found), np.int64, len(found))


def pad(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one array, each text followed by enough padding that no filter spans two; and where each text starts."""
    gap = np.zeros(max(WIDTHS), np.int64)
    lengths = np.array([len(t) + len(gap) for t in texts])
    return np.concatenate([part for t in texts for part in (t, gap)]), np.concatenate([[0], np.cumsum(lengths)[:-1]])


@dataclass
class Model:
    words: np.ndarray      # BUCKETS x DIMENSIONS
    taps: np.ndarray       # DIMENSIONS x (TAPS * FILTERS): one matrix for each place in each filter width
    shift: np.ndarray      # responses' offsets
    out: np.ndarray        # weights of the pooled responses
    bias: float
    thresholds: np.ndarray  # log-odds at which a text of each language counts as toxic

    def responses(self, per_tap: np.ndarray) -> np.ndarray:
        """Sum each filter's taps over neighbouring words."""
        n, parts, tap = len(per_tap) - max(WIDTHS) + 1, [], 0
        for width in WIDTHS:
            parts.append(sum(per_tap[k:k + n, (tap + k) * FILTERS:(tap + k + 1) * FILTERS] for k in range(width)))
            tap += width
        return np.concatenate(parts, axis=1)

    def log_odds(self, texts: list[np.ndarray], table: np.ndarray | None = None) -> np.ndarray:
        """``table``: the taps' response to every word bucket, if already worked out."""
        ids, starts = pad(texts)
        parts = rows_of(ids)
        per_tap = sum(table[p] for p in parts) if table is not None else sum(self.words[p] for p in parts) @ self.taps
        pooled = np.maximum.reduceat(self.responses(per_tap), starts, axis=0)
        return np.maximum(pooled + self.shift, 0) @ self.out + self.bias


def guess_language(ids: np.ndarray, table: np.ndarray) -> int:
    return int(np.argmax(np.bincount(table[ids & 0xFFFF], minlength=len(LANGUAGES) + 1)[1:]))


def language_table() -> np.ndarray:
    table = np.zeros(BUCKETS, np.int8)
    for number, group in enumerate(LANGUAGES, 1):
        table[[bucket(w) for w in group]] = number
    return table


def train(texts: list[np.ndarray], toxic: np.ndarray, epochs: int = 8, batch: int = 32, rate: float = 0.01, seed: int = 5) -> Model:
    """Fit with Adam on mini-batches. Only the place of each filter's largest response has a gradient."""
    rng = np.random.default_rng(seed)
    model = Model(rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32),
                  rng.normal(0, 0.5, (DIMENSIONS, TAPS * FILTERS)).astype(np.float32),
                  np.zeros(len(WIDTHS) * FILTERS, np.float32),
                  rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32),
                  float(np.log((toxic.mean() + 1e-3) / (1 - toxic.mean() + 1e-3))), np.zeros(len(LANGUAGES)))
    model.words[0] = 0
    moments: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    step = 0

    def adam(name: str, value: np.ndarray, gradient: np.ndarray, rows=slice(None)) -> None:
        first, second = moments.setdefault(name, (np.zeros_like(value), np.zeros_like(value)))
        first[rows] = 0.9 * first[rows] + 0.1 * gradient
        second[rows] = 0.99 * second[rows] + 0.01 * gradient * gradient
        value[rows] -= rate * (first[rows] / (1 - 0.9 ** step)) / (np.sqrt(second[rows] / (1 - 0.99 ** step)) + 1e-6)

    bias = np.array([model.bias], np.float32)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            step += 1
            chosen = order[at:at + batch]
            ids, starts = pad([texts[i] for i in chosen])
            vectors = sum(model.words[p] for p in rows_of(ids))
            response = model.responses(vectors @ model.taps)
            ends = np.concatenate([starts[1:], [len(response)]])
            peak = np.stack([s + response[s:e].argmax(axis=0) for s, e in zip(starts, ends)])
            pooled = np.take_along_axis(response, peak, axis=0) + model.shift
            active = np.maximum(pooled, 0)
            chance = 1 / (1 + np.exp(-(active @ model.out + bias[0])))
            error = ((chance - toxic[chosen]) / len(chosen)).astype(np.float32)
            back = np.where(pooled > 0, error[:, None] * model.out, 0.1 * error[:, None] * model.out).astype(np.float32)
            taps, touched, pulls, tap = np.zeros_like(model.taps), [], [], 0
            for number, width in enumerate(WIDTHS):
                mine = slice(number * FILTERS, (number + 1) * FILTERS)
                for k in range(width):
                    columns = slice((tap + k) * FILTERS, (tap + k + 1) * FILTERS)
                    at_peak = peak[:, mine] + k
                    taps[:, columns] = np.einsum("nfd,nf->df", vectors[at_peak], back[:, mine])
                    touched += [p.ravel() for p in rows_of(ids[at_peak])]
                    pulls += [(back[:, mine, None] * model.taps[:, columns].T[None]).reshape(-1, DIMENSIONS)] * PARTS
                tap += width
            rows, place = np.unique(np.concatenate(touched), return_inverse=True)
            pull = np.zeros((len(rows), DIMENSIONS), np.float32)
            np.add.at(pull, place, np.concatenate(pulls))
            pull[rows == 0] = 0
            adam("words", model.words, pull, rows)
            adam("taps", model.taps, taps)
            adam("shift", model.shift, back.sum(axis=0))
            adam("out", model.out, active.T @ error)
            adam("bias", bias, np.array([error.sum()], np.float32))
    model.bias = float(bias[0])
    return model


def best_threshold(odds: np.ndarray, toxic: np.ndarray) -> float:
    """The cut with the fewest errors, halfway between its neighbours; 0 if only one class is known."""
    if len(odds) < 20 or toxic.all() or not toxic.any():
        return 0.0
    order = np.argsort(odds)
    odds, toxic = odds[order], toxic[order]
    errors = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum((1 - toxic)[::-1])[::-1], [0]])
    best = np.flatnonzero(errors == errors.min())
    cut = best[len(best) // 2]
    return float((odds[max(cut - 1, 0)] + odds[min(cut, len(odds) - 1)]) / 2)


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id", sample_docs: int = SAMPLE_DOCS) -> Model:
    """Train on at most ``sample_docs`` rows of ``labels`` (0 or 1), chosen by a hash of the key, and their documents.

    Whole texts are used; executors hash the words, so the trainer gets numbers
    only. Other labels, null keys and labels without a document are left out.
    Without any labelled document, every text gets the score 0.5.
    """
    ship_package(docs.sparkSession)
    sample = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64(F.lit("sample"), F.col(key))).limit(sample_docs))
    rows = docs.select(key, F.col(text).alias("text")).join(F.broadcast(sample), key).select("text", "label")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            ids = [word_ids(t).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), batch.column("label")], ["ids", "label"])

    got = rows.mapInArrow(hashed, "ids binary, label int").toArrow()
    texts = [np.frombuffer(b, np.int64) for b in got.column("ids").to_pylist()]
    toxic = np.array(got.column("label").to_pylist(), np.float32)
    if not texts:
        return Model(np.zeros((BUCKETS, DIMENSIONS), np.float32), np.zeros((DIMENSIONS, TAPS * FILTERS), np.float32),
                     np.zeros(len(WIDTHS) * FILTERS, np.float32), np.zeros(len(WIDTHS) * FILTERS, np.float32), 0.0, np.zeros(len(LANGUAGES)))
    order = sorted(range(len(texts)), key=lambda i: (crc32(texts[i].tobytes()), toxic[i]))
    texts, toxic = [texts[i] for i in order], toxic[order]
    held = max(1, int(len(texts) * CALIBRATION_SHARE)) if len(texts) > 20 else 0
    model = train(texts[held:], toxic[held:])
    if held:
        odds = np.concatenate([model.log_odds(texts[i:min(i + 64, held)]) for i in range(0, held, 64)])
        table = language_table()
        spoken = np.array([guess_language(t, table) for t in texts[:held]])
        overall = best_threshold(odds, toxic[:held])
        for number in range(len(LANGUAGES)):
            own = spoken == number
            enough = toxic[:held][own].sum() >= 20
            model.thresholds[number] = best_threshold(odds[own], toxic[:held][own]) if enough else overall
    return model


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) for every whole text; 0.5 is the calibrated threshold of its language.

    Null and empty texts get the score of a text without words. An input column
    ``score`` is replaced; others pass through.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast((model, (model.words @ model.taps).astype(np.float32)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = language_table()
        for batch in text_slices(batches, text, 2 << 20):
            fitted, table = shared.value
            ids = [word_ids(t) for t in batch.column(text).to_pylist()]
            spoken = np.array([guess_language(i, languages) for i in ids])
            odds = np.clip(fitted.log_odds(ids, table) - fitted.thresholds[spoken], -40, 40)
            yield with_columns(batch, score=pa.array(1 / (1 + np.exp(-odds)), pa.float64()))

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("score", T.DoubleType())]))
