"""Per-customer behavioural features (the 25 clustering inputs).

Plan shape, chosen so that no step needs all of one customer's lines in one
task (one shared store card may carry a large share of all lines):

* ``ticket_table``: one partial-aggregated ``groupBy(customer, ticket)``.
  Basket, discount, channel, market and "latest attribute" measures all come
  from it, so the lines are scanned once for them.
* ``dimension_totals``: one ``groupBy(customer, dimension, value)`` over an
  exploded array, giving spend per brand, category, channel and month.
* Customer rows are plain partial aggregates over those two tables. Entropy
  uses ``H = log2(T) - sum(s*log2 s)/T`` so no per-customer window is needed.
* The only windows run over one row per customer-day (purchase cadence) and
  one row per customer-month (spend trend): their size is bounded by the
  calendar, not by the data volume.
* Table-wide maxima for the curiosity score are scalar subqueries.
* Lines are dealt out by customer first, so that no block needs another
  shuffle. Only the few customers with very many lines are left out of this:
  their ticket and dimension tables come from partial aggregates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import (
    ATTRIBUTES, CURIOSITY_WEIGHTS, FEATURE_ONLINE_MARKERS, INTEGER_FEATURES,
    MARKET_EXCLUSIVE, MARKET_PRIVATE_LABEL, MARKET_SELECTIVE, MODEL_FEATURES,
)
from cohortlens.functions.columns import contains_any, ratio
from cohortlens.functions.runtime import materialize
from cohortlens.operators.scan import split_keys

RFM_COLUMNS = ("recency_days", "frequency", "monetary", "avg_basket", "max_basket",
               "avg_items_per_basket", "discount_ratio")
DIVERSITY_COLUMNS = ("unique_brands", "brand_entropy", "top_brand_share",
                     "unique_categories", "category_entropy", "top_category_share")
CHANNEL_COLUMNS = ("pct_online", "nb_channels", "is_omnichannel")
MARKET_COLUMNS = ("pct_exclusive", "pct_selective", "pct_private_label")
CADENCE_COLUMNS = ("tenure_days", "avg_days_between_purchases", "purchase_regularity")
STORE_COLUMNS = ("customer_id",) + MODEL_FEATURES + ATTRIBUTES


def ticket_table(lines: DataFrame, amount: str = "sales", discount: str = "discount",
                 online_markers: Sequence[str] = FEATURE_ONLINE_MARKERS,
                 with_attributes: bool = False,
                 keys: Sequence[str] = ("customer_id", "ticket_id")) -> DataFrame:
    """One row per ``(customer_id, ticket_id)``, or other ``keys``, with its totals.

    ``first_date`` dates the ticket by its earliest line. Market spend is
    split into the three tracked markets. With ``with_attributes`` each
    attribute's last non-null value is kept as a ``struct(date, ticket,
    line, value)`` so that the customer-level maximum gives the latest one.
    """
    online = contains_any("channel", online_markers)
    m = F.col("market")
    aggs = [
        F.sum(amount).alias("t_sales"),
        F.sum("quantity").alias("t_quantity"),
        F.sum(discount).alias("t_discount"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
        F.max(online.cast("int")).alias("t_online"),
        F.sum(F.when(m == MARKET_EXCLUSIVE, F.col("sales"))).alias("t_exclusive"),
        F.sum(F.when(m == MARKET_SELECTIVE, F.col("sales"))).alias("t_selective"),
        F.sum(F.when(m == MARKET_PRIVATE_LABEL, F.col("sales"))).alias("t_private"),
        F.sum("sales").alias("t_raw_sales"),
    ]
    if with_attributes:
        for a in ATTRIBUTES:
            aggs.append(F.max(F.when(F.col(a).isNotNull(),
                                     F.struct("txn_date", "ticket_id", "line_no",
                                              F.col(a).alias("v")))).alias(f"last_{a}"))
    return lines.groupBy(*keys).agg(*aggs)


def _rfm_aggs(as_of: dt.date) -> list[Column]:
    return [
        F.datediff(F.lit(as_of), F.max("last_date")).cast("bigint").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("t_sales").alias("monetary"),
        F.avg("t_sales").alias("avg_basket"),
        F.max("t_sales").alias("max_basket"),
        F.avg("t_quantity").alias("avg_items_per_basket"),
        ratio(F.sum("t_discount"), F.sum("t_sales")).alias("discount_ratio"),
    ]


def rfm_from_tickets(tickets: DataFrame, as_of: dt.date) -> DataFrame:
    return tickets.groupBy("customer_id").agg(*_rfm_aggs(as_of))


def rfm_features(lines: DataFrame, as_of: dt.date, amount: str = "sales",
                 discount: str = "discount") -> DataFrame:
    """Recency, frequency, spend, basket sizes and discount ratio per customer.

    A ticket is the lines sharing ``(customer_id, ticket_id)``; repeated rows
    count every time. ``amount``/``discount`` select the money columns, so the
    same plan serves seasonally adjusted amounts.
    """
    for c in (amount, discount):
        if c not in lines.columns:
            raise ValueError(f"amount column {c!r} is missing")
    return rfm_from_tickets(ticket_table(lines, amount, discount), as_of)


def dimension_totals(lines: DataFrame, keys: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Spend per ``(*keys, dim, value)`` for brand, category, channel and month.

    Null brand or category values are left out, as a grouped aggregate over
    that dimension would leave them out.
    """
    month = F.date_format("txn_date", "yyyy-MM")
    entries = F.array(
        F.struct(F.lit("brand").alias("dim"), F.col("brand").alias("value")),
        F.struct(F.lit("category").alias("dim"), F.col("category").alias("value")),
        F.struct(F.lit("channel").alias("dim"), F.col("channel").alias("value")),
        F.struct(F.lit("month").alias("dim"), month.alias("value")),
    )
    return (lines.select(*keys, "sales", F.inline(entries))
            .filter(F.col("value").isNotNull())
            .groupBy(*keys, "dim", "value")
            .agg(F.sum("sales").alias("spend")))


def _diversity_aggs(dim: str, prefix_unique: str, prefix: str):
    on = F.col("dim") == dim
    s = F.col("spend")
    total = F.sum(F.when(on, s))
    plogp = F.sum(F.when(on & (s > 0), s * F.log2(s)))
    n_pos = F.count_if(on & (s > 0))
    top = F.max(F.when(on, s))
    entropy = (F.when((total > 0) & (n_pos > 1),
                      F.greatest(F.log2(total) - plogp / total, F.lit(0.0)))
               .otherwise(F.lit(0.0)))
    share = F.when(total > 0, top / total).otherwise(F.lit(0.0))
    return [F.count_if(on).alias(prefix_unique), entropy.alias(f"{prefix}_entropy"),
            share.alias(f"top_{prefix}_share")]


def diversity_from_dimensions(dims: DataFrame) -> DataFrame:
    """Variety of brands and categories, and the number of channels, per customer."""
    return dims.groupBy("customer_id").agg(
        *_diversity_aggs("brand", "unique_brands", "brand"),
        *_diversity_aggs("category", "unique_categories", "category"),
        F.count_if(F.col("dim") == "channel").alias("nb_channels"),
    )


def diversity_features(lines: DataFrame) -> DataFrame:
    """Distinct values, spend-weighted entropy and top spend share for brand and category."""
    return diversity_from_dimensions(dimension_totals(lines)).select(
        "customer_id", *DIVERSITY_COLUMNS)


def _share_aggs() -> list[Column]:
    """Shares of tickets with a discount and with an online line."""
    return [F.avg((F.col("t_discount") > 0).cast("double")).alias("pct_discounted_txn"),
            F.avg(F.col("t_online").cast("double")).alias("pct_online")]


def discounted_ticket_share(lines: DataFrame) -> DataFrame:
    """Share of a customer's tickets whose summed discount is positive."""
    return ticket_table(lines).groupBy("customer_id").agg(_share_aggs()[0])


def _scaled_sum(df: DataFrame, inputs: Sequence[str], weights: Sequence[float]):
    """Sum of ``w * c / max(c)`` with the maxima from one scalar subquery."""
    maxima = df.agg(F.struct(*[F.max(c).cast("double").alias(c) for c in inputs])).scalar()
    score = F.lit(0.0)
    for w, c in zip(weights, inputs):
        mx = maxima.getField(c)
        score = score + F.lit(w) * F.coalesce(F.try_divide(F.col(c), F.when(mx > 0, mx)),
                                              F.lit(0.0))
    return score


def curiosity_index(diversity: DataFrame, weights=CURIOSITY_WEIGHTS) -> DataFrame:
    """Score in [0, 100] from brand entropy, category entropy and brand count.

    Each input is divided by its maximum over all customers of the table (a
    scalar subquery); a term whose maximum is 0 counts 0.
    """
    inputs = ("brand_entropy", "category_entropy", "unique_brands")
    return diversity.withColumn("curiosity_score",
                                F.lit(100.0) * _scaled_sum(diversity, inputs, weights))


def curiosity_index_equal_weight(features: DataFrame) -> DataFrame:
    """Fallback score: equal weight on whichever of the three inputs exist.

    A table that already has ``curiosity_score`` is returned unchanged.
    """
    if "curiosity_score" in features.columns:
        return features
    inputs = [c for c in ("brand_entropy", "category_entropy", "unique_brands")
              if c in features.columns]
    if not inputs:
        return features.withColumn("curiosity_score", F.lit(0.0))
    weights = [1.0 / len(inputs)] * len(inputs)
    return features.withColumn("curiosity_score",
                               F.lit(100.0) * _scaled_sum(features, inputs, weights))


def channel_features(lines: DataFrame,
                     online_markers: Sequence[str] = FEATURE_ONLINE_MARKERS) -> DataFrame:
    """Distinct channels, share of tickets with an online line, omnichannel flag."""
    online = ticket_table(lines, online_markers=online_markers).groupBy("customer_id").agg(_share_aggs()[1])
    channels = diversity_from_dimensions(dimension_totals(lines))
    return _with_channels(online.join(channels, "customer_id", "left")).select("customer_id", *CHANNEL_COLUMNS)


def _with_channels(customers: DataFrame) -> DataFrame:
    channels = F.coalesce("nb_channels", F.lit(0)).cast("bigint")
    return customers.withColumns({"nb_channels": channels, "is_omnichannel": (channels >= 2).cast("bigint")})


def _market_aggs() -> list[Column]:
    total = F.sum("t_raw_sales")
    return [
        ratio(F.coalesce(F.sum("t_exclusive"), F.lit(0.0)), total).alias("pct_exclusive"),
        ratio(F.coalesce(F.sum("t_selective"), F.lit(0.0)), total).alias("pct_selective"),
        ratio(F.coalesce(F.sum("t_private"), F.lit(0.0)), total).alias("pct_private_label"),
    ]


def market_mix(lines: DataFrame) -> DataFrame:
    """Spend share in the exclusive, selective and private-label markets."""
    return ticket_table(lines).groupBy("customer_id").agg(*_market_aggs())


def cadence_from_tickets(tickets: DataFrame) -> DataFrame:
    """Tenure, mean gap and population std of gaps between consecutive tickets.

    Tickets are first counted per customer-day; consecutive distinct days give
    the non-zero gaps and same-day tickets add zero gaps. The window therefore
    sees at most one row per calendar day of a customer.
    """
    days = tickets.groupBy("customer_id", "first_date").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("customer_id").orderBy("first_date")
    gaps = days.withColumn("gap", F.datediff("first_date", F.lag("first_date").over(w)))
    agg = gaps.groupBy("customer_id").agg(
        F.sum("n").alias("n_tickets"),
        F.datediff(F.max("first_date"), F.min("first_date")).cast("bigint").alias("tenure_days"),
        F.coalesce(F.sum(F.col("gap").cast("bigint") * F.col("gap")), F.lit(0)).alias("sum_g2"),
    )
    m = F.col("n_tickets") - 1
    mean = F.col("tenure_days").cast("double") / m
    # Exact integer numerator before the single division and square root.
    var_num = (F.col("sum_g2") * m - F.col("tenure_days") * F.col("tenure_days")).cast("double")
    std = F.sqrt(F.greatest(var_num, F.lit(0.0))) / m.cast("double")
    return agg.select(
        "customer_id", "tenure_days",
        F.when(m > 0, mean).otherwise(F.lit(0.0)).alias("avg_days_between_purchases"),
        F.when(m > 0, std).otherwise(F.lit(0.0)).alias("purchase_regularity"),
    )


def purchase_cadence(lines: DataFrame) -> DataFrame:
    """Days between first and last ticket, mean and population std of gaps."""
    return cadence_from_tickets(ticket_table(lines))


def trend_from_dimensions(dims: DataFrame, min_months: int = 3) -> DataFrame:
    """Least-squares slope of monthly spend against the active-month number.

    Empty months are skipped; fewer than ``min_months`` active months give 0.
    The window holds one row per active month of a customer.
    """
    months = dims.filter(F.col("dim") == "month")
    w = Window.partitionBy("customer_id").orderBy("value")
    ranked = months.withColumn("x", (F.row_number().over(w) - 1).cast("double"))
    return ranked.groupBy("customer_id").agg(
        F.when(F.count(F.lit(1)) >= min_months, F.regr_slope("spend", "x"))
        .otherwise(F.lit(0.0)).alias("trend_spend_monthly"))


def spend_trend(lines: DataFrame, min_months: int = 3) -> DataFrame:
    """Monthly spend trend per customer."""
    return trend_from_dimensions(dimension_totals(lines), min_months)


def _attribute_aggs() -> list[Column]:
    return [F.max(f"last_{a}").getField("v").alias(a) for a in ATTRIBUTES]


def latest_attributes(lines: DataFrame) -> DataFrame:
    """Last non-null value of each attribute in (date, ticket id, line) order."""
    return ticket_table(lines, with_attributes=True).groupBy("customer_id").agg(*_attribute_aggs())


def _customers(tickets: DataFrame, dims: DataFrame, as_of: dt.date,
               rfm: DataFrame | None = None, with_attributes: bool = True) -> DataFrame:
    """All blocks by customer: one aggregate over each table, plus the two that need an order of days or months."""
    aggs = [*([] if rfm is not None else _rfm_aggs(as_of)), *_share_aggs(), *_market_aggs(), *(_attribute_aggs() if with_attributes else [])]
    customers = tickets.groupBy("customer_id").agg(*aggs)
    if rfm is not None:
        customers = customers.join(rfm, "customer_id", "left")
    values = dims.filter(F.col("dim") != "month")
    for block in (diversity_from_dimensions(values), cadence_from_tickets(tickets), trend_from_dimensions(dims)):
        customers = customers.join(block, "customer_id", "left")
    return customers


def _finish(customers: DataFrame, with_attributes: bool = True) -> DataFrame:
    """Add the curiosity score, which compares a customer with all others, and fill what is missing."""
    out = _with_channels(curiosity_index(materialize(customers)))
    fills = {c: (F.coalesce(F.col(c), F.lit(0)).cast("bigint") if c in INTEGER_FEATURES
                 else F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
             for c in MODEL_FEATURES}
    if with_attributes:
        fills |= {c: F.coalesce(F.col(c), F.lit(0)) for c in ("gender", "legacy_segment")}
    return out.withColumns(fills)


def _assemble(tickets: DataFrame, dims: DataFrame, as_of: dt.date, rfm: DataFrame | None = None) -> DataFrame:
    return _finish(_customers(tickets, dims, as_of, rfm))


def customer_feature_store(lines: DataFrame, as_of: dt.date, with_attributes: bool = True) -> DataFrame:
    """One row per customer: 25 behavioural features and, unless told otherwise, five attributes.

    Numeric nulls become 0 (so an unknown gender is 0); text attributes stay.
    The lines of most customers are dealt out by customer, so that all blocks are computed
    where the lines are. Customers with too many lines for one task are added up in parts.
    """
    few, many = split_keys(lines, "customer_id")
    customers = _customers(ticket_table(few, with_attributes=with_attributes), dimension_totals(few), as_of, with_attributes=with_attributes)
    if many is not None:
        # Each table feeds several blocks: compute it once.
        tickets, dims = materialize(ticket_table(many, with_attributes=with_attributes)), materialize(dimension_totals(many))
        customers = customers.unionByName(_customers(tickets, dims, as_of, with_attributes=with_attributes))
    store = _finish(customers, with_attributes)
    return store.select(*(c for c in STORE_COLUMNS if with_attributes or c not in ATTRIBUTES))
