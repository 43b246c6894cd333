"""Data quality: cleaning, id repair, date handling, splits and checks.

The cleaning step is one ``select`` plus one ``filter`` over the raw scan,
so it fuses into the same code-generated stage as the Parquet read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from cohortlens.config import CATEGORY_FIXED, CATEGORY_TYPO, UNKNOWN_GENDER_CODE
from cohortlens.functions.columns import (
    any_date, canonical_id, clean_amount, parse_number, pct, ratio, us_date,
)
from cohortlens.operators.phases import phase_columns, phase_rows

CLEAN_COLUMNS = (
    "customer_id", "ticket_id", "line_no", "txn_date", "sales", "discount", "quantity",
    "net_spend", "brand", "category", "market", "channel", "gender", "age_category",
    "age_generation", "status", "legacy_segment", "customer_city", "store_city",
    "country", "loaded_at",
)

# What features and replay read of a line.
PURCHASE_COLUMNS = (
    "customer_id", "ticket_id", "line_no", "txn_date", "sales", "discount", "quantity",
    "brand", "category", "market", "channel",
)

#: Whole rows that one task compares with each other, about.
ROWS_COMPARED_AT_ONCE = 250_000


def _txn_date(raw: DataFrame):
    c = F.col("txn_date")
    # Accept raw text or an already parsed date column.
    if dict(raw.dtypes)["txn_date"] == "date":
        return c
    return us_date(c)


def _missing_text(c):
    return c.isNull() | (c == "")


def clean_category(c):
    """Trim, then repair the whole-value typo; null stays null."""
    t = F.trim(c)
    return F.when(t == CATEGORY_TYPO, F.lit(CATEGORY_FIXED)).otherwise(t)


def clean_transactions(raw: DataFrame, also: Mapping[str, Column] | None = None) -> DataFrame:
    """Typed, cleaned purchase lines; repeated rows are kept. ``also`` has further columns by name.

    Rows whose ``txn_date`` is not a real ``M/d/yyyy`` date are dropped.
    Amounts that are unparsable, null or negative become 0, unknown gender
    (99999) becomes null, missing age fields become ``Unknown`` and the card
    code becomes a canonical customer id.
    """
    sales = clean_amount("sales_vat")
    discount = clean_amount("discount")
    # Exploded, the date is parsed once for each row, and not again in every filter on it.
    date = F.explode(F.array(_txn_date(raw)))
    out = raw.select(
        canonical_id("card_code").alias("customer_id"),
        "ticket_id",
        "line_no",
        date.alias("txn_date"),
        sales.alias("sales"),
        discount.alias("discount"),
        clean_amount("quantity").alias("quantity"),
        (sales - discount).alias("net_spend"),
        "brand",
        clean_category(F.col("axe_desc")).alias("category"),
        F.col("market_desc").alias("market"),
        "channel",
        F.when(F.col("gender") != UNKNOWN_GENDER_CODE, F.col("gender")).alias("gender"),
        F.when(_missing_text(F.col("age_category")), F.lit("Unknown"))
        .otherwise(F.col("age_category")).alias("age_category"),
        F.when(_missing_text(F.col("age_generation")), F.lit("Unknown"))
        .otherwise(F.col("age_generation")).alias("age_generation"),
        "status",
        F.col("rfm_segment_id").alias("legacy_segment"),
        "customer_city",
        "store_city",
        F.col("country_iso").alias("country"),
        "loaded_at",
        *[c.alias(name) for name, c in (also or {}).items()],
    )
    return out.filter(F.col("txn_date").isNotNull())


def count_undated_rows(raw: DataFrame) -> int:
    """Rows that cleaning drops for their date (an action; used for reporting)."""
    return raw.filter(_txn_date(raw).isNull()).count()


def customer_lines(clean: DataFrame) -> DataFrame:
    """Clean lines that belong to a known customer."""
    return clean.filter(F.col("customer_id").isNotNull())


def lines_between(clean: DataFrame, start: dt.date | None = None,
                  end: dt.date | None = None, end_inclusive: bool = True) -> DataFrame:
    """Lines dated in ``[start, end]`` (or ``[start, end)``); open ends allowed."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("txn_date") >= F.lit(start))
    if end is not None:
        cond = cond & ((F.col("txn_date") <= F.lit(end)) if end_inclusive
                       else (F.col("txn_date") < F.lit(end)))
    return clean.filter(cond)


def train_lines(clean: DataFrame, split_date: dt.date) -> DataFrame:
    """Known-customer lines dated before the split: the training period."""
    return lines_between(customer_lines(clean), end=split_date, end_inclusive=False)


def holdout_lines(clean: DataFrame, split_date: dt.date, end: dt.date) -> DataFrame:
    """Known-customer lines of the hold-out period ``[split, end]``."""
    return lines_between(customer_lines(clean), split_date, end)


def normalize_ids(raw: DataFrame, column: str = "card_code") -> DataFrame:
    """One row per distinct stored id text with its canonical id and line count."""
    return (raw.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("raw_code"))
            .agg(F.count(F.lit(1)).alias("n_lines"))
            .select("raw_code", canonical_id("raw_code").alias("customer_id"), "n_lines"))


def harmonize_dates(raw: DataFrame, column: str = "txn_date") -> DataFrame:
    """Dates written as ``M/d/yyyy`` or ISO read into one type and re-emitted as ISO text.

    Rows that read neither way are dropped; ``count_unreadable_dates`` counts them.
    """
    d = any_date(column)
    return (raw.select("ticket_id", "line_no", d.alias("txn_date"))
            .filter(F.col("txn_date").isNotNull())
            .withColumn("date_text", F.date_format("txn_date", "yyyy-MM-dd")))


def count_unreadable_dates(raw: DataFrame, column: str = "txn_date") -> int:
    return raw.filter(any_date(column).isNull()).count()


def label_periods(clean: DataFrame, phases: DataFrame, split_date: dt.date) -> DataFrame:
    """Add ``period``: train, a replay phase name, after_cutoff, or null in a gap.

    The phase table is a small configuration table; its rows become CASE
    expressions rather than a range join.
    """
    rows = phase_rows(phases)
    phase = phase_columns(rows, F.col("txn_date"))["phase"] if rows else F.lit(None)
    last_end = max((r["end_date"] for r in rows), default=None)
    period = F.when(F.col("txn_date") < F.lit(split_date), F.lit("train")).when(
        phase.isNotNull(), phase)
    if last_end is not None:
        period = period.when(F.col("txn_date") > F.lit(last_end), F.lit("after_cutoff"))
    return clean.withColumn("period", period)


def temporal_split(clean: DataFrame, phases: DataFrame, split_date: dt.date) -> DataFrame:
    """Lines, distinct tickets and distinct known customers per period."""
    return period_counts(label_periods(clean, phases, split_date))


def period_counts(labelled: DataFrame) -> DataFrame:
    return (labelled.filter(F.col("period").isNotNull())
            .groupBy("period")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct("ticket_id").alias("n_tickets"),
                 F.count_distinct("customer_id").alias("n_customers")))


def dataset_profile(raw: DataFrame) -> DataFrame:
    """One row: size, distinct cards and tickets, date range and extra row copies."""
    d = us_date("txn_date")
    totals = raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("card_code").alias("n_customers"),
        F.count_distinct("ticket_id").alias("n_tickets"),
        F.min(d).alias("min_date"),
        F.max(d).alias("max_date"),
    )
    # Distinct over all columns compares nulls as equal. It holds a partition's rows in memory, so their number is bounded.
    partitions = -(-raw.count() // ROWS_COMPARED_AT_ONCE) or 1
    n_distinct = raw.repartition(partitions, *raw.columns).distinct().select(F.count(F.lit(1))).scalar()
    return totals.withColumn("n_duplicate_rows", F.col("n_rows") - n_distinct)


def null_profile(raw: DataFrame) -> DataFrame:
    """Null count and percent per column, only for columns with nulls."""
    cols = raw.columns
    counts = raw.agg(F.count(F.lit(1)).alias("__rows"),
                     *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.unpivot("__rows", cols, "column_name", "n_null")
    return (long.filter(F.col("n_null") > 0)
            .select("column_name", F.col("n_null").cast("bigint").alias("n_null"),
                    (F.lit(100.0) * F.col("n_null") / F.col("__rows")).alias("pct_null"))
            .orderBy(F.desc("n_null"), "column_name"))


def _invalid_number(c):
    return parse_number(c).isNull()


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Rows hit by each cleaning rule, and money totals after cleaning."""
    date_ok = _txn_date(raw).isNotNull()
    sales = clean_amount("sales_vat")
    discount = clean_amount("discount")
    counts = {
        "category_typo": F.trim("axe_desc") == CATEGORY_TYPO,
        "category_padded": F.col("axe_desc") != F.trim("axe_desc"),
        "age_category_missing": _missing_text(F.col("age_category")),
        "age_generation_missing": _missing_text(F.col("age_generation")),
        "sales_invalid": _invalid_number("sales_vat"),
        "discount_invalid": _invalid_number("discount"),
        "quantity_invalid": _invalid_number("quantity"),
        "sales_negative": parse_number("sales_vat") < 0,
        "discount_negative": parse_number("discount") < 0,
        "quantity_negative": parse_number("quantity") < 0,
        "gender_unknown": F.col("gender") == UNKNOWN_GENDER_CODE,
        "date_dropped": ~date_ok,
    }
    aggs = [F.count_if(F.coalesce(cond, F.lit(False))).cast("double").alias(name)
            for name, cond in counts.items()]
    aggs += [F.sum(F.when(date_ok, sales)).alias("total_sales"),
             F.sum(F.when(date_ok, discount)).alias("total_discount")]
    wide = raw.agg(*aggs).withColumns({
        "total_sales": F.coalesce("total_sales", F.lit(0.0)),
        "total_discount": F.coalesce("total_discount", F.lit(0.0)),
    }).withColumn("discount_rate", ratio(F.col("total_discount"), F.col("total_sales"), None))
    names = list(counts) + ["total_sales", "total_discount", "discount_rate"]
    return wide.unpivot([], names, "measure", "value")


def validate_table(df: DataFrame, required: Sequence[str], not_null: Sequence[str],
                   min_rows: int = 1) -> DataFrame:
    """One row per check: minimum rows, required columns present, no nulls. All counts come from one scan."""
    present = set(df.columns)
    bad = {"min_rows": F.greatest(F.lit(min_rows) - F.count(F.lit(1)), F.lit(0))}
    bad |= {f"present:{c}": F.lit(int(c not in present)) for c in required}
    bad |= {f"not_null:{c}": F.count_if(F.col(c).isNull()) if c in present else F.lit(1) for c in not_null}
    counts = df.agg(F.array(*[F.struct(F.lit(name).alias("check"), n.cast("bigint").alias("n_bad"))
                              for name, n in bad.items()]).alias("checks"))
    return counts.select(F.inline("checks")).select("check", (F.col("n_bad") == 0).alias("passed"), "n_bad")


def require_passed(checks: DataFrame) -> None:
    """Raise a ``ValueError`` that names the failed checks, if there are any."""
    failed = [r["check"] for r in checks.filter(~F.col("passed")).collect()]
    if failed:
        raise ValueError(f"table checks failed: {failed}")


def key_overlap(left: DataFrame, right: DataFrame, key: str = "customer_id") -> DataFrame:
    """Distinct keys on each side, the shared keys and their share of each side."""
    lk = left.select(F.col(key).alias("k")).filter(F.col("k").isNotNull()).distinct()
    rk = right.select(F.col(key).alias("k")).filter(F.col("k").isNotNull()).distinct()
    both = (lk.withColumn("l", F.lit(1))
            .join(rk.withColumn("r", F.lit(1)), "k", "full_outer"))
    return (both.agg(F.count("l").alias("n_left"), F.count("r").alias("n_right"),
                     F.count_if(F.col("l").isNotNull() & F.col("r").isNotNull()).alias("n_both"))
            .select("n_left", "n_right", "n_both",
                    pct(F.col("n_both"), F.col("n_left")).alias("pct_left"),
                    pct(F.col("n_both"), F.col("n_right")).alias("pct_right")))
