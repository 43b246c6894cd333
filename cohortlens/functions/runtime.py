"""Execution helpers: materialising reused intermediates, shipping Python code."""

from __future__ import annotations

import re
import sys
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"


def ship_by_value(module_name: str) -> None:
    """Pickle functions of ``module_name`` by value for Python workers.

    Executors then need NumPy and pandas but not this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables that the whole cluster can read.

    That is the session's checkpoint folder (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``). A session with local executors gets a
    temporary folder if it names none; a cluster must name one.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not re.fullmatch(r"local(\[.*\])?", context.master):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="cohortlens-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


@contextmanager
def small_methods(spark: SparkSession) -> Iterator[None]:
    """Have Spark split generated code that the JVM would otherwise interpret.

    The JVM compiles no method of more than 8,000 bytes. Scoring a profile against all
    segments, for one, takes more, and is then many times slower.
    """
    before = spark.conf.get(METHOD_LIMIT_CONF)
    spark.conf.set(METHOD_LIMIT_CONF, min(int(before), 8000))
    try:
        yield
    finally:
        spark.conf.set(METHOD_LIMIT_CONF, before)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several passes.

    The result is written to the shared folder and its lineage is cut, so a
    lost executor does not force recomputation from the raw lines.
    """
    shared_folder(df.sparkSession)
    with small_methods(df.sparkSession):
        return df.checkpoint(eager=True)


def keep_columns(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared folder as compressed columns.

    For a wide table of which each later pass needs a few columns or a range of dates.
    """
    path = f"{shared_folder(df.sparkSession)}/columns-{uuid.uuid4().hex}"
    with small_methods(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


INPUT_PARTITIONS_CONF = "spark.cohortlens.input.partitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan out to as many partitions as ``INPUT_PARTITIONS_CONF`` says; by default, leave it as it is.

    For a table kept in one file that Spark can't split, which one task would otherwise clean alone.
    """
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS_CONF, None)
    return df.repartition(int(partitions)) if partitions else df
