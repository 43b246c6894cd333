"""Versioned job outputs: every run writes a new folder, readers take the newest.

A table ``name`` under ``root`` is stored as ``root/name/run=<run id>/``.
Run ids sort by time, so a rerun replaces what readers see without deleting
earlier runs (nothing under a caller's folder is ever removed). A run's
folder only becomes visible once Spark's commit has written ``_SUCCESS``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.runtime import shared_folder

#: For CSV files that keep null, empty text, quotes, line breaks and outer spaces apart: null is an empty field, empty text a quoted one.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

#: Stands for a quoted empty field while a file is read, as Spark would take it for a null. No text holds this character.
EMPTY_TEXT = "\ufdd0"

OUTPUT_CONF = "spark.cohortlens.output.dir"


def new_run_id() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def default_output_root(spark: SparkSession) -> str:
    """Folder for job outputs: the session setting, else one in the shared folder."""
    conf = spark.conf.get(OUTPUT_CONF, None)
    return conf if conf else f"{shared_folder(spark)}/cohortlens-output"


class OutputStore:
    """Write and read the newest run of named output tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id or new_run_id()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}/run={self.run_id}"

    def write(self, df: DataFrame, name: str, fmt: str = "parquet",
              partition_by: list[str] | None = None, options: dict[str, str] | None = None) -> str:
        writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
        if fmt == "json":
            writer = writer.option("encoding", "UTF-8")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        path = self.path(name)
        writer.save(path)
        return path

    def write_csv(self, df: DataFrame, name: str) -> str:
        """Write a report of a few rows as one CSV file with a header."""
        return self.write(df.coalesce(1), name, "csv", options=CSV_OPTIONS)

    def read_csv(self, name: str, schema) -> DataFrame | None:
        """The newest report ``name``, as it was before it was written."""
        path = self.latest_path(name)
        if path is None:
            return None
        read = self.spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True, emptyValue=EMPTY_TEXT).csv(path)
        return read.replace(EMPTY_TEXT, "")

    def runs(self, name: str) -> list[str]:
        """Ids of the completed runs of ``name``, oldest first, on any storage that Spark can write to.

        A table that was never written has none. Storage errors are raised, so
        that they are not taken for a missing table.
        """
        context = self.spark.sparkContext
        path_of = context._jvm.org.apache.hadoop.fs.Path
        base = path_of(f"{self.root}/{name}")
        files = base.getFileSystem(context._jsc.hadoopConfiguration())
        if not files.exists(base):
            return []
        folders = [status.getPath() for status in files.listStatus(base)]
        return sorted(f.getName().removeprefix("run=") for f in folders
                      if f.getName().startswith("run=") and files.exists(path_of(f, "_SUCCESS")))

    def latest_path(self, name: str) -> str | None:
        runs = self.runs(name)
        return f"{self.root}/{name}/run={runs[-1]}" if runs else None

    def read(self, name: str, fmt: str = "parquet", schema=None, run: str | None = None) -> DataFrame | None:
        """The newest completed run of ``name`` (or the given one); None if there is none."""
        path = f"{self.root}/{name}/run={run}" if run else self.latest_path(name)
        if path is None:
            return None
        reader = self.spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)
