"""Retention of acquisition cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Active customers and revenue of each cohort in each month with purchases.

    A customer's cohort is the month of the earliest date on its lines: that of a purchase
    or the ``first_purchase`` they tell of. Lines are added up by customer and month
    first, so that the window over a customer holds one row for each active month.
    """
    months = lines.groupBy("customer_id", F.trunc("txn_date", "month").alias("activity_month")).agg(
        F.sum("sales").alias("revenue"), F.min(F.least("txn_date", "first_purchase")).alias("earliest"))
    customer = Window.partitionBy("customer_id")
    active = months.withColumns({
        "cohort_month": F.trunc(F.min("earliest").over(customer), "month"),
        "is_first": F.row_number().over(customer.orderBy("activity_month")) == 1})
    cells = active.groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).alias("n_active"), F.sum("revenue").alias("revenue"), F.count_if("is_first").alias("n_first"))
    # One row for each pair of months from here on.
    size = F.sum("n_first").over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size).select(
        "cohort_month", "activity_month", F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size", "n_active", (F.col("n_active") / F.col("cohort_size")).alias("retention"), "revenue")
