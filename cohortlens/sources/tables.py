"""Declared schemas and readers of the input tables.

Raw purchase lines arrive mostly as text; the reader declares their schema,
refuses files that miss a required column, keeps ids as text and parses the
three date columns. The small lookup tables (replay phases, frozen model,
persona names, CRM actions, campaign playbook) are read with their own
declared schemas.
"""

from __future__ import annotations

import csv
import os
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)

from cohortlens.functions.columns import us_date

RAW_LINE_SCHEMA = StructType([
    StructField("ticket_id", StringType()),
    StructField("line_no", LongType()),
    StructField("card_code", StringType()),
    StructField("txn_date", StringType()),
    StructField("sales_vat", StringType()),
    StructField("discount", StringType()),
    StructField("quantity", StringType()),
    StructField("brand", StringType()),
    StructField("axe_desc", StringType()),
    StructField("market_desc", StringType()),
    StructField("channel", StringType()),
    StructField("gender", IntegerType()),
    StructField("age_category", StringType()),
    StructField("age_generation", StringType()),
    StructField("status", StringType()),
    StructField("rfm_segment_id", IntegerType()),
    StructField("customer_city", StringType()),
    StructField("store_city", StringType()),
    StructField("country_iso", StringType()),
    StructField("material_code", StringType()),
    StructField("first_purchase_id", StringType()),
    StructField("material_code_first_purchase", StringType()),
    StructField("axe_desc_first_purchase", StringType()),
    StructField("first_purchase_dt", StringType()),
    StructField("subscription_date", StringType()),
    StructField("loaded_at", TimestampType()),
])

# Columns without which no job can run.
REQUIRED_LINE_COLUMNS = (
    "ticket_id", "line_no", "card_code", "txn_date", "sales_vat", "discount",
    "quantity", "brand", "axe_desc", "market_desc", "channel", "loaded_at",
)

RAW_DATE_COLUMNS = ("txn_date", "first_purchase_dt", "subscription_date")

PHASE_SCHEMA = StructType([
    StructField("phase", StringType()),
    StructField("start_date", DateType()),
    StructField("end_date", DateType()),
    StructField("adjust_seasonality", BooleanType()),
    StructField("emit_new_customers", BooleanType()),
])

SCALER_SCHEMA = StructType([
    StructField("position", IntegerType()),
    StructField("feature", StringType()),
    StructField("mean", DoubleType()),
    StructField("scale", DoubleType()),
])

CENTROID_SCHEMA = StructType([
    StructField("cluster", IntegerType()),
    StructField("center", ArrayType(DoubleType())),
])

PERSONA_NAME_SCHEMA = StructType([
    StructField("cluster", IntegerType()),
    StructField("name", StringType()),
])

CRM_ACTION_SCHEMA = StructType([
    StructField("direction", StringType()),
    StructField("action", StringType()),
    StructField("channel", StringType()),
    StructField("retention_48h", DoubleType()),
    StructField("retention_30d", DoubleType()),
    StructField("cost_per_client", DoubleType()),
])

PLAYBOOK_SCHEMA = StructType([
    StructField("cluster", IntegerType()),
    StructField("title", StringType()),
    StructField("priority", StringType()),
    StructField("channel", StringType()),
    StructField("tag", StringType()),
    StructField("message", StringType()),
])


class MissingColumnError(ValueError):
    """A required input column is absent."""


def check_columns(schema: StructType, required, what: str) -> None:
    present = set(schema.fieldNames())
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnError(f"{what} lacks required columns: {missing}")


def read_declared(spark: SparkSession, path: str, schema: StructType,
                  required=None, what: str | None = None) -> DataFrame:
    """Read Parquet with a declared schema after checking the file's own columns.

    Only the footer is read for the check; the scan itself projects the
    declared schema so Catalyst prunes columns and pushes filters.
    """
    actual = spark.read.parquet(path).schema
    check_columns(actual, required if required is not None else schema.fieldNames(),
                  what or path)
    return spark.read.schema(schema).parquet(path)


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw purchase lines as stored: declared schema, every column as text."""
    return read_declared(spark, path, RAW_LINE_SCHEMA, REQUIRED_LINE_COLUMNS,
                         "purchase lines")


CSV_OPTIONS = {"quote": '"', "escape": '"', "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _csv_files(spark: SparkSession, path: str) -> dict[tuple[tuple[str, ...], bool], list[str]]:
    """Files of ``path`` by their column names and by whether a field may hold a line break.

    Tasks look through the lines: the first one of a file names its columns, and an odd number
    of quotes shows a field that goes on in the next line. One row for each file comes back.
    """
    lines = spark.read.option("pathGlobFilter", "*.csv").text(path).select(
        "value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("id"))
    first = F.when(F.col("file_block_start") == 0, F.col("id"))
    found = lines.groupBy("file_path").agg(
        F.min_by("value", first).alias("header"),
        F.bool_or(F.length(F.regexp_replace("value", '[^"]+', "")) % 2 == 1).alias("broken")).collect()
    files: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    for row in found:
        names = next(csv.reader([row["header"].removeprefix("\ufeff")]))
        files.setdefault((tuple(names), row["broken"]), []).append(unquote(row["file_path"]))
    return files


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw purchase lines from a folder of UTF-8 CSV files with header rows.

    Columns are found by name in each file, so their order may differ. Every
    field is read as text first and then given its declared type; an empty
    field is null. Fields may hold quotes (doubled), commas and line breaks.
    Files without line breaks in fields are split among tasks. One Spark job looks at all
    files, however many there are. Files without a header row are left out.
    Raises ``MissingColumnError`` if any file lacks a required column.
    """
    typed = []
    for (names, broken), paths in sorted(_csv_files(spark, path).items()):
        schema = StructType([StructField(name, StringType()) for name in names])
        check_columns(schema, REQUIRED_LINE_COLUMNS, ", ".join(sorted(paths)[:3]))
        rows = spark.read.schema(schema).options(**CSV_OPTIONS, header=True, emptyValue="", multiLine=broken).csv(paths)
        typed.append(rows.select(*[
            F.nullif(F.col(f.name), F.lit("")).cast(f.dataType).alias(f.name) if f.name in names else F.lit(None).cast(f.dataType).alias(f.name)
            for f in RAW_LINE_SCHEMA.fields]))
    if not typed:
        raise FileNotFoundError(f"no CSV files in {path}")
    return reduce(DataFrame.unionByName, typed)


def parse_line_dates(raw: DataFrame) -> DataFrame:
    """Parse the three date columns as ``M/d/yyyy``; other text becomes null."""
    return raw.withColumns({c: us_date(c) for c in RAW_DATE_COLUMNS if c in raw.columns})


def read_purchase_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines with ids kept as text and the three date columns parsed."""
    return parse_line_dates(read_raw_lines(spark, path))


def read_phases(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, PHASE_SCHEMA, what="replay phases")


def read_scaler(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, SCALER_SCHEMA, what="scaler")


def read_centroids(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, CENTROID_SCHEMA, what="centroids")


def read_persona_names(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, PERSONA_NAME_SCHEMA, what="persona names")


def read_crm_actions(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, CRM_ACTION_SCHEMA, what="CRM actions")


def read_playbook(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, PLAYBOOK_SCHEMA,
                         ["cluster", "title", "priority", "channel", "tag"], "playbook")


def table_path(data_dir: str, name: str) -> str:
    """Path of one table stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")
