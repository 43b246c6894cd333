"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.runtime import shared_folder

#: A word is a run of anything but ASCII white space (space, tab, line feed, VT, FF, CR).
WORD = r"[^\x20\x09-\x0D]+"

BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1_000

#: Largest number of rows that ``sized_broadcast`` sends to every executor.
BROADCAST_ROWS = 2_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(table: DataFrame) -> DataFrame:
    """Write ``table`` to the session's shared folder and read it from there.

    Unlike a checkpoint, the result carries nothing of the plan that made it. In a loop,
    Spark would otherwise plan longer with each round.
    """
    path = f"{shared_folder(table.sparkSession)}/stored-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so that Python tasks can import it.

    Imported modules stay loaded between tasks, and with them what they have cached.
    Rows with whole texts are large, so fewer of them go to Python at a time,
    unless the session has its own setting.
    """
    if spark.conf.get(BATCH_CONF, None) is None:
        spark.conf.set(BATCH_CONF, BATCH_ROWS)
    package = __name__.partition(".")[0]
    if not any(path.endswith(f"/{package}.zip") for path in spark.sparkContext.listFiles):
        source = os.path.abspath(__file__)
        for _ in __name__.split("."):
            source = os.path.dirname(source)
        archive = os.path.join(tempfile.mkdtemp(), package)
        spark.sparkContext.addPyFile(shutil.make_archive(archive, "zip", source, package))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Words of ``text`` in order; none for null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def sized_broadcast(side: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``side`` for a broadcast join if it has at most ``max_rows`` rows.

    ``side`` must be narrow (a few numbers per row) and already stored, as it is
    counted here. A larger one is returned as it is and joined by a shuffle.
    """
    return F.broadcast(side) if side.limit(max_rows + 1).count() <= max_rows else side


def text_slices(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about ``max_bytes`` of text, or one longer row.

    After the last one, memory that is free but still held goes back to the
    system: Python workers stay alive between tasks and share their machine.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        parts = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
        del batch
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim:
        trim(0)


def with_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, *columns.values()], [*batch.schema.names, *columns])
