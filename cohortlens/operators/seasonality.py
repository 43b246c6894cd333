"""Monthly seasonality index and seasonally adjusted amounts.

The index has at most twelve rows (one per calendar month), so joining it to
lines is a broadcast hash join whose size is bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.runtime import materialize
from cohortlens.operators.features import (
    STORE_COLUMNS, _assemble, dimension_totals, rfm_from_tickets, ticket_table,
)


def _months(spark):
    return spark.range(1, 13).select(F.col("id").cast("int").alias("month"))


def seasonality_index(lines: DataFrame, clip: tuple[float, float] = (0.3, 3.0),
                      peak: float = 1.10, low: float = 0.90) -> DataFrame:
    """Twelve rows: month total / mean month total (years pooled), clipped.

    A month without lines, and every month when there are no lines or the
    mean is 0, gets exactly 1.0. ``season`` flags peak and low months.
    """
    totals = (lines.groupBy(F.month("txn_date").alias("month"))
              .agg(F.sum("sales").alias("total")))
    # The window holds the twelve months; a subquery for the mean would read all lines again.
    totals = totals.withColumn("mean_total", F.avg("total").over(Window.partitionBy(F.lit(1))))
    raw = F.try_divide(F.col("total"), F.when(F.col("mean_total") != 0, F.col("mean_total")))
    clipped = F.least(F.greatest(raw, F.lit(clip[0])), F.lit(clip[1]))
    out = (_months(lines.sparkSession).join(F.broadcast(totals), "month", "left")
           .select("month", F.coalesce(clipped, F.lit(1.0)).alias("seasonality_index")))
    season = (F.when(F.col("seasonality_index") > peak, F.lit("peak"))
              .when(F.col("seasonality_index") < low, F.lit("low")).otherwise(F.lit("normal")))
    return out.withColumn("season", season)


def seasonality_index_by_line_mean(lines: DataFrame) -> DataFrame:
    """Mean line amount per observed month / mean of those monthly means; unclipped."""
    means = (lines.groupBy(F.month("txn_date").alias("month"))
             .agg(F.avg("sales").alias("month_mean")))
    overall = F.avg("month_mean").over(Window.partitionBy(F.lit(1)))  # at most twelve rows
    return means.select(
        "month",
        F.coalesce(F.try_divide(F.col("month_mean"), F.when(overall != 0, overall)),
                   F.lit(1.0)).alias("seasonality_index"))


def seasonal_adjustment(lines: DataFrame, index: DataFrame) -> DataFrame:
    """Divide each line's amounts by its month's index; add the customer weight.

    ``seasonality_weight`` is the plain mean of ``si_month`` over the
    customer's lines. It is computed by a partial aggregate and joined back
    (adaptive execution splits a skewed customer's partition), not by a window.
    """
    adj = apply_index(lines, index)
    return adj.join(seasonality_weights(adj), "customer_id", "left")


def apply_index(lines: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``si_month`` (1.0 when the month has no index) and the adjusted amounts."""
    idx = F.broadcast(index.select("month", F.col("seasonality_index").alias("si")))
    return (lines.withColumn("month", F.month("txn_date"))
           .join(idx, "month", "left").drop("month")
           .withColumn("si_month", F.coalesce("si", F.lit(1.0))).drop("si")
           .withColumns({
               "sales_adj": F.col("sales") / F.col("si_month"),
               "discount_adj": F.col("discount") / F.col("si_month"),
               "net_spend_adj": F.col("net_spend") / F.col("si_month"),
           }))


def seasonality_weights(adjusted: DataFrame) -> DataFrame:
    """Plain mean of ``si_month`` over each customer's lines (repeats included)."""
    return adjusted.groupBy("customer_id").agg(F.avg("si_month").alias("seasonality_weight"))


ADJUSTMENT_COLUMNS = ("customer_id", "ticket_id", "line_no", "txn_date", "sales", "si_month",
                      "sales_adj", "discount_adj", "net_spend_adj", "seasonality_weight")


def seasonal_impact(adjusted: DataFrame) -> DataFrame:
    """Revenue before and after adjustment, percent change, mean customer weight."""
    totals = adjusted.agg(F.sum("sales").alias("revenue_raw"),
                          F.sum("sales_adj").alias("revenue_adjusted"))
    mean_weight = (adjusted.groupBy("customer_id").agg(F.first("seasonality_weight").alias("w"))
                   .select(F.avg("w")).scalar())
    return totals.select(
        F.coalesce("revenue_raw", F.lit(0.0)).alias("revenue_raw"),
        F.coalesce("revenue_adjusted", F.lit(0.0)).alias("revenue_adjusted"),
        (F.lit(100.0) * F.try_divide(F.col("revenue_adjusted") - F.col("revenue_raw"),
                                     F.when(F.col("revenue_raw") != 0, F.col("revenue_raw"))))
        .alias("pct_change"),
        mean_weight.alias("mean_weight"))


def rfm_features_adjusted(adjusted: DataFrame, as_of: dt.date) -> DataFrame:
    """RFM block on adjusted amounts; fails if the adjusted columns are absent."""
    missing = [c for c in ("sales_adj", "discount_adj") if c not in adjusted.columns]
    if missing:
        raise ValueError(f"adjusted amount columns missing: {missing}")
    return rfm_from_tickets(ticket_table(adjusted, "sales_adj", "discount_adj"), as_of)


def customer_feature_store_adjusted(lines: DataFrame, index: DataFrame,
                                    as_of: dt.date) -> DataFrame:
    """Feature store whose RFM block uses adjusted amounts, plus the customer weight."""
    adjusted = apply_index(lines, index)
    tickets = materialize(ticket_table(lines, with_attributes=True))
    dims = materialize(dimension_totals(lines))
    rfm = rfm_features_adjusted(adjusted, as_of)
    weights = seasonality_weights(adjusted)
    store = _assemble(tickets, dims, as_of, rfm=rfm)
    return (store.join(weights, "customer_id", "left")
            .withColumn("seasonality_weight", F.coalesce("seasonality_weight", F.lit(0.0)))
            .select(*STORE_COLUMNS, "seasonality_weight"))
