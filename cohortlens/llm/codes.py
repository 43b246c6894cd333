"""Compressing vectors to one code byte for each part, with exact integer arithmetic.

Components become integers. Each part of a vector is replaced by the number of the
nearest entry in the codebook of that part, and codebooks follow the parts assigned to
them, as in k-means. Integers give the same codes and errors on every machine and for
every split of the table.

Squared distances need dot products, and matrix products are fast in floating point
only. So integers are split into limbs that are small enough for every sum of products to
stay below 2 ** 53, where float64 is exact. The products of the limbs are put together in
64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.runtime import materialize
from cohortlens.llm.common import ship_package, sized_broadcast

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256

#: Components of this size or more are left out, like infinite ones.
LARGEST = 2.0 ** 54
#: Distances between integers below this fit into 64 bits; larger ones take slower exact integers.
WIDE = 1 << 26
LONG_MAX = (1 << 63) - 1


def limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """Split integers into float64 limbs of ``bits`` bits, lowest first; the last one carries the sign."""
    out = []
    while x.size and (x.max() >= 1 << bits or x.min() < -(1 << bits)):
        out.append((x & (1 << bits) - 1).astype(np.float64))
        x = x >> bits
    return [*out, x.astype(np.float64)]


def dot(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``x @ y.T`` for 64-bit integers, exact as long as the result fits into 64 bits."""
    bits = (53 - max(x.shape[1] - 1, 0).bit_length()) // 2
    out = np.zeros((len(x), len(y)), np.int64)
    for i, a in enumerate(limbs(x, bits)):
        for j, b in enumerate(limbs(y, bits)):
            if (i + j) * bits < 64:
                out += (a @ b.T).astype(np.int64) << (i + j) * bits
    return out


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row of ``x`` to each row of ``y``."""
    if max(abs(x).max(initial=0), abs(y).max(initial=0)) >= WIDE:
        x, y = x.astype(object), y.astype(object)
        return ((x[:, None] - y[None]) ** 2).sum(2)
    return (x * x).sum(1)[:, None] - 2 * dot(x, y) + (y * y).sum(1)


def assign(x: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry for each part (the first of equals), and its squared distance."""
    parts, _, width = codebooks.shape
    codes, errors = np.empty((len(x), parts), np.int64), []
    for part, book in enumerate(codebooks):
        distances = squared_distances(x[:, part * width:(part + 1) * width], book)
        codes[:, part] = distances.argmin(1)
        errors.append(np.take_along_axis(distances, codes[:, part:part + 1], 1)[:, 0])
    return codes, np.sum(errors, axis=0)


def integers(vectors: pa.ListArray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component. ``vectors`` are complete and of equal length."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).astype(np.int64).reshape(len(vectors), -1)


def _usable(vectors: DataFrame, vector: str, scale: int) -> DataFrame:
    real = F.col(vector).cast("array<double>")
    fits = F.forall(real, lambda x: F.coalesce(F.abs(x) < LARGEST * 256 / scale, F.lit(False)))
    return vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & fits)


def train(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
          rounds: int = ROUNDS, scale: int = SCALE) -> np.ndarray | None:
    """Codebooks as integers (part, entry, component), from all vectors; None if there are no usable ones.

    They start as the parts of the ``entries`` vectors with the smallest keys. Each round
    assigns all vectors and moves each entry to the mean of its parts, rounded down; unused
    entries stay.
    """
    usable = _usable(vectors, vector, scale).select(key, F.col(vector).cast("array<double>").alias("vector"))
    first = usable.orderBy(key, "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    if not len(first):
        return None
    length = len(first[0])
    if length % parts:
        raise ValueError(f"{length} components can't be cut into {parts} equal parts")
    first = first.filter(pc.equal(pc.list_value_length(first), length))
    codebooks = integers(first, scale).reshape(len(first), parts, -1).transpose(1, 0, 2)
    same = usable.where(F.size("vector") == length).select("vector")
    ship_package(vectors.sparkSession)
    for _ in range(rounds):
        codebooks = _moved(same, codebooks, scale)
    return codebooks


def _moved(vectors: DataFrame, codebooks: np.ndarray, scale: int) -> np.ndarray:
    """One round: tasks add up the parts of each entry, Spark adds up the tasks. One row for each entry and component comes back."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = integers(batch["vector"], scale)
            codes, _ = assign(x, codebooks)
            cells = (codes + np.arange(parts) * entries).ravel()
            order = np.argsort(cells, kind="stable")
            used, starts, counts = np.unique(cells[order], return_index=True, return_counts=True)
            # High and low halves apart, so that no sum overflows.
            rows = x.reshape(-1, width)[order]
            high, low = (np.add.reduceat(half, starts, axis=0).ravel() if len(rows) else rows.ravel() for half in (rows >> 32, rows & 0xFFFFFFFF))
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(used, width)), pa.array(np.tile(np.arange(width), len(used))), pa.array(high),
                                              pa.array(low), pa.array(np.repeat(counts, width))], ["cell", "component", "high", "low", "n"])

    wide = {name: F.sum(F.col(name).cast("decimal(20,0)")).alias(name) for name in ("high", "low")}
    sums = (vectors.mapInArrow(run, "cell long, component long, high long, low long, n long")
            .groupBy("cell", "component").agg(*wide.values(), F.sum("n").alias("n")).collect())
    moved = codebooks.copy()
    for row in sums:
        total = (int(row["high"]) << 32) + int(row["low"])
        moved[row["cell"] // entries, row["cell"] % entries, row["component"]] = total // row["n"]
    return moved


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, codebooks: np.ndarray | None, vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """Add ``code`` (two hexadecimal digits for each part) and ``error`` (squared distance to what the code stands for).

    Vectors go if they are null or empty, hold a null, a NaN, an infinite component or one
    of 2 ** 54 and more, or have another length than the codebooks. Errors beyond 64 bits
    are given as the largest long. Repeated rows are each kept; without codebooks, nothing is.
    """
    vectors = vectors.drop("code", "error")
    usable = _usable(vectors, vector, scale)
    if codebooks is None:
        return usable.where("false").withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")})
    usable = usable.where(F.size(vector) == codebooks.shape[0] * codebooks.shape[2])
    ship_package(vectors.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = assign(integers(batch[vector], scale), codebooks)
            text = codes.astype(np.uint8).tobytes().hex()
            size = 2 * codes.shape[1]
            code = [text[at:at + size] for at in range(0, len(text), size)]
            error = errors.astype(np.int64) if errors.dtype != object else np.minimum(errors, LONG_MAX).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(code, pa.string()), pa.array(error)], [*batch.schema.names, "code", "error"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema)
    return usable.mapInArrow(run, f"{fields}, code string, error long")


def with_group_error(coded: DataFrame, group: str = "label") -> DataFrame:
    """Add ``group_error``, the error summed over the rows with the same ``group`` (nulls together).

    Each task adds up its rows first, and the sums are joined back, so that a common
    group is never in one task. Sums beyond 64 bits are given as the largest long.
    """
    coded = materialize(coded.drop("group_error"))
    total = F.least(F.sum(F.col("error").cast("decimal(20,0)")), F.lit(LONG_MAX)).cast("long")
    sums = materialize(coded.groupBy(F.col(group).alias("__group")).agg(total.alias("group_error")))
    return coded.join(sized_broadcast(sums), F.col(group).eqNullSafe(F.col("__group"))).drop("__group")
