"""Business value of the segmentation: lifetime value, risk, opportunities, campaigns.

Table-wide figures (totals, percentiles) are scalar subqueries or one-row
aggregates; per-cluster tables have one row per cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import ValueRates
from cohortlens.functions.columns import clv, pct, persona_name, ratio
from cohortlens.operators.stats import exact_percentiles

RATES = ValueRates()


def clv_column(rates: ValueRates = RATES) -> Column:
    return clv(F.col("avg_basket"), F.col("frequency"), F.col("tenure_days"),
               rates.margin, rates.clv_years, rates.min_tenure_years)


def customer_clv(store: DataFrame, rates: ValueRates = RATES) -> DataFrame:
    return store.select("customer_id", clv_column(rates).alias("clv"))


def _percentile(df: DataFrame, col: str, p: float) -> Column:
    """Exact percentile of a column over the whole table, as a scalar subquery."""
    return exact_percentiles(df, col, [p]).select("value").scalar()


def clv_by_segment(scored: DataFrame, rates: ValueRates = RATES) -> DataFrame:
    """Customers, mean, total and median CLV per cluster, plus a grand total."""
    with_clv = scored.select("customer_id", "cluster", clv_column(rates).alias("clv"))
    per = with_clv.rollup("cluster").agg(F.count(F.lit(1)).alias("n_customers"),
                                         F.avg("clv").alias("mean_clv"),
                                         F.sum("clv").alias("total_clv"))
    med_c = exact_percentiles(with_clv, "clv", [0.5], ["cluster"]).select(
        "cluster", F.col("value").alias("median_clv"))
    med_all = _percentile(with_clv, "clv", 0.5)
    out = per.join(med_c, "cluster", "left")
    return out.select(F.col("cluster").cast("int"), "n_customers", "mean_clv", "total_clv",
                      F.when(F.col("cluster").isNull(), med_all).otherwise(F.col("median_clv"))
                      .alias("median_clv"))


def clv_opportunity_ranking(scored: DataFrame, rates: ValueRates = RATES) -> DataFrame:
    with_clv = scored.select("cluster", "monetary", clv_column(rates).alias("clv"))
    per = with_clv.groupBy("cluster").agg(
        F.bround(F.sum("clv"), 0).alias("total_clv"), F.bround(F.avg("clv"), 0).alias("mean_clv"),
        F.bround(F.avg("monetary"), 0).alias("mean_monetary"))
    tot = with_clv.agg(F.struct(F.bround(F.sum("clv"), 0).alias("c"),
                                F.bround(F.sum("monetary"), 0).alias("m"))).scalar()
    w = Window.orderBy(F.desc("total_clv"), "cluster")  # one row per cluster
    return per.select(
        F.col("cluster").cast("int"), "total_clv", "mean_clv", "mean_monetary",
        ratio(F.col("mean_clv"), F.col("mean_monetary"), None).alias("clv_multiple"),
        F.row_number().over(w).alias("rank")).select(
        "*", (F.col("rank") == 1).alias("is_best"),
        ratio(tot.getField("c"), tot.getField("m"), None).alias("overall_multiple"))


def _dormant(rates: ValueRates) -> Column:
    return F.col("recency_days") > rates.dormant_days


def dormant_by_segment(scored: DataFrame, rates: ValueRates = RATES) -> DataFrame:
    total = scored.select(F.sum("monetary")).scalar()
    d = _dormant(rates)
    return scored.rollup("cluster").agg(
        F.count_if(d).alias("n_dormant"), F.count(F.lit(1)).alias("__n"),
        F.coalesce(F.sum(F.when(d, F.col("monetary"))), F.lit(0.0)).alias("dormant_revenue")
    ).select(F.col("cluster").cast("int"), "n_dormant",
             pct(F.col("n_dormant"), F.col("__n")).alias("pct_dormant"), "dormant_revenue",
             pct(F.col("dormant_revenue"), total).alias("pct_of_revenue"))


def declining_by_segment(scored: DataFrame, rates: ValueRates = RATES) -> DataFrame:
    dec = F.col("trend_spend_monthly") < rates.declining_slope
    return scored.rollup("cluster").agg(
        F.count_if(dec).alias("n_declining"), F.count(F.lit(1)).alias("__n"),
        F.coalesce(F.sum(F.when(dec, F.col("monetary"))), F.lit(0.0)).alias("declining_revenue")
    ).select(F.col("cluster").cast("int"), "n_declining",
             pct(F.col("n_declining"), F.col("__n")).alias("pct_declining"), "declining_revenue")


def revenue_at_risk(store: DataFrame, rates: ValueRates = RATES) -> DataFrame:
    d = _dormant(rates)
    agg = store.agg(F.count_if(d).alias("n_dormant"),
                    F.coalesce(F.sum(F.when(d, F.col("monetary"))), F.lit(0.0)).alias("dormant_revenue"),
                    F.sum("monetary").alias("__total"))
    monthly = F.col("dormant_revenue") / F.lit(rates.revenue_months)
    gain = F.col("n_dormant") * F.lit(rates.reactivation_rate * rates.reactivation_value)
    cost = F.col("n_dormant") * F.lit(rates.reactivation_cost)
    return agg.select(
        "n_dormant", "dormant_revenue", monthly.alias("monthly"),
        (monthly * F.lit(12.0)).alias("annualised"),
        pct(F.col("dormant_revenue"), F.col("__total")).alias("pct_of_revenue"),
        gain.cast("double").alias("reactivation_gain"), cost.cast("double").alias("reactivation_cost"),
        ratio(gain, cost, None).alias("gain_to_cost"))


def cross_sell_opportunity(scored: DataFrame, rates: ValueRates = RATES) -> DataFrame:
    p60 = _percentile(scored, "monetary", rates.cross_sell_quantile)
    single = F.col("unique_categories") == 1
    target = single & (F.col("monetary") > p60)
    per = scored.rollup("cluster").agg(
        F.count_if(single).alias("n_single"), F.count_if(target).alias("n_targets"),
        F.avg(F.when(single, F.col("monetary"))).alias("__ms"),
        F.avg(F.when(F.col("unique_categories") >= 2, F.col("monetary"))).alias("__mm"),
        F.grouping_id().alias("__g"))
    overall = F.col("__g") == 1
    gain = F.col("n_targets") * F.lit(rates.cross_sell_conversion) * (F.col("__mm") - F.col("__ms"))
    return per.select(F.col("cluster").cast("int"), "n_single", "n_targets",
                      F.when(overall, p60).alias("p60"),
                      F.when(overall, F.col("__ms")).alias("mean_single"),
                      F.when(overall, F.col("__mm")).alias("mean_multi"),
                      F.when(overall, gain).alias("gain"))


def omnichannel_opportunity(store: DataFrame, rates: ValueRates = RATES) -> DataFrame:
    median = _percentile(store, "monetary", 0.5)
    single = F.col("nb_channels") == 1
    agg = store.agg(
        F.count_if(single & (F.col("monetary") > median)).alias("n_targets"),
        F.avg(F.when(F.col("is_omnichannel") == 1, F.col("monetary"))).alias("mean_omni"),
        F.avg(F.when(single, F.col("monetary"))).alias("mean_single"))
    return agg.select("n_targets", median.alias("median"), "mean_omni", "mean_single",
                      (F.col("n_targets") * F.lit(rates.omni_conversion)
                       * (F.col("mean_omni") - F.col("mean_single"))).alias("gain"))


def action_priorities(scored: DataFrame, rates: ValueRates = RATES) -> DataFrame:
    """Gain, cost and return of four actions, ranked by return, with the total potential."""
    risk = revenue_at_risk(scored, rates).select(
        F.lit("reactivation").alias("action"), F.col("reactivation_gain").alias("gain"),
        F.col("reactivation_cost").alias("cost"))
    omni = omnichannel_opportunity(scored, rates).select(
        F.lit("omnichannel").alias("action"), "gain",
        (F.col("n_targets") * F.lit(rates.omni_cost)).cast("double").alias("cost"))
    cross = cross_sell_opportunity(scored, rates).filter(F.col("cluster").isNull()).select(
        F.lit("cross_sell").alias("action"), "gain",
        (F.col("n_targets") * F.lit(rates.cross_sell_cost)).cast("double").alias("cost"))
    dec = declining_by_segment(scored, rates).filter(F.col("cluster").isNull()).select(
        F.lit("decline_recovery").alias("action"),
        (F.lit(rates.decline_recovery) * F.col("declining_revenue")).alias("gain"),
        (F.col("n_declining") * F.lit(rates.decline_cost)).cast("double").alias("cost"))
    rows = risk.unionByName(omni).unionByName(cross).unionByName(dec)
    rows = rows.withColumn("roi", ratio(F.col("gain"), F.col("cost"), None))
    w = Window.orderBy(F.desc_nulls_last("roi"), "action")  # four rows
    potential = F.sum(F.when(F.col("action") != "decline_recovery", F.col("gain"))).over(
        Window.partitionBy())
    return rows.select("action", "gain", "cost", "roi", F.row_number().over(w).alias("rank"),
                       potential.alias("total_potential"))


SCORECARD_KPIS = ("monetary", "frequency", "avg_basket", "recency_days", "discount_ratio",
                  "pct_online", "curiosity_score", "tenure_days")


def segment_scorecard(scored: DataFrame, names: DataFrame, rates: ValueRates = RATES) -> DataFrame:
    per = scored.rollup("cluster").agg(
        F.count(F.lit(1)).alias("n_customers"), F.sum("monetary").alias("revenue"),
        *[F.avg(F.col(k).cast("double")).alias(k) for k in SCORECARD_KPIS],
        F.avg(clv_column(rates)).alias("mean_clv"),
        F.count_if(_dormant(rates)).alias("n_dormant"))
    out = per.join(names, "cluster", "left")
    name = F.when(F.col("cluster").isNull(), F.lit("All customers")).otherwise(
        persona_name(F.col("name"), F.col("cluster")))
    return out.select(F.col("cluster").cast("int"), name.alias("name"), "n_customers", "revenue",
                      *SCORECARD_KPIS, "mean_clv", "n_dormant")


def inactive_customers(store: DataFrame, holdout: DataFrame) -> DataFrame:
    """Train customers without a hold-out purchase, with their train revenue."""
    # Distinct ids first: partial aggregation collapses a heavy customer's lines.
    active = holdout.select("customer_id").distinct()
    return store.select("customer_id", "monetary").join(active, "customer_id", "left_anti")


def business_kpis(store: DataFrame, holdout: DataFrame, events: DataFrame) -> DataFrame:
    inactive = inactive_customers(store, holdout)
    has_holdout = holdout.select(F.count(F.lit(1))).scalar() > 0
    inact = inactive.agg(F.struct(F.count(F.lit(1)).alias("n"),
                                  F.coalesce(F.sum("monetary"), F.lit(0.0)).alias("rev"))).scalar()
    ev = events.agg(F.struct(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("type") == "migration").alias("m"),
        F.count_if(F.col("type") == "new_client_assignment").alias("c"),
        F.count_distinct("customer_id").alias("u"))).scalar()
    return store.agg(F.count(F.lit(1)).alias("n_customers"), F.sum("monetary").alias("total_spend"),
                     F.avg("monetary").alias("mean_spend"), F.avg("avg_basket").alias("mean_basket")
                     ).select(
        "n_customers", "total_spend", "mean_spend", "mean_basket",
        F.when(has_holdout, inact.getField("n")).cast("bigint").alias("n_inactive"),
        F.when(has_holdout, inact.getField("rev")).alias("inactive_revenue"),
        ev.getField("n").alias("n_events"), ev.getField("m").alias("n_migrations"),
        ev.getField("c").alias("n_new_clients"),
        pct(ev.getField("u"), F.col("n_customers")).alias("pct_in_log"))


def crm_savings(events: DataFrame, scored: DataFrame, actions: DataFrame,
                rates: ValueRates = RATES) -> DataFrame:
    """Value saved per event by the direction's retention campaign, at 48 hours and 30 days."""
    means = scored.groupBy(F.col("cluster").alias("from_cluster")).agg(
        F.avg("monetary").alias("__origin"))
    overall = scored.select(F.avg("monetary")).scalar()
    acts = (actions.select("direction", "retention_48h", "retention_30d",
                                      "cost_per_client"))
    e = (events.join(acts, "direction", "inner")
         .join(F.broadcast(means), "from_cluster", "left"))  # one row per cluster
    origin = F.coalesce(F.col("__origin"), overall)
    s48 = origin * F.col("retention_48h") * F.lit(rates.crm_margin)
    s30 = origin * F.col("retention_30d") * F.lit(rates.crm_margin)
    return e.select("customer_id", "ticket_id", "phase", "date", "direction",
                    F.col("from_cluster").cast("int"), origin.alias("origin_value"),
                    s48.alias("saving_48h"), s30.alias("saving_30d"),
                    F.col("cost_per_client").alias("cost"),
                    ratio(s30, F.col("cost_per_client"), None).alias("roi"))


def campaign_roi(savings: DataFrame) -> DataFrame:
    per = savings.groupBy("direction").agg(
        F.count(F.lit(1)).alias("n_events"), F.sum("cost").alias("total_cost"),
        F.sum("saving_48h").alias("saving_48h"), F.sum("saving_30d").alias("saving_30d"),
        F.avg("roi").alias("mean_roi"))
    net = F.col("saving_30d") - F.col("total_cost")
    return per.select("direction", "n_events", "total_cost", "saving_48h", "saving_30d",
                      "mean_roi", net.alias("net_gain"),
                      pct(net, F.col("total_cost")).alias("net_pct"))


def intervention_timing_value(savings: DataFrame, actions: DataFrame,
                              rates: ValueRates = RATES) -> DataFrame:
    per = savings.groupBy("direction").agg(
        F.count_distinct("customer_id").alias("n_customers"),
        F.sum("saving_48h").alias("saving_48h"), F.sum("saving_30d").alias("saving_30d"),
        F.sum("cost").alias("total_cost"))
    return (per.join(actions.select("direction", "action"), "direction", "left")
            .select("direction", "action", "n_customers", "saving_48h", "saving_30d", "total_cost",
                    ratio(F.col("saving_30d"), F.col("total_cost"), None).alias("roi"),
                    (F.col("saving_48h") - F.lit(rates.early_action_discount) * F.col("saving_30d"))
                    .alias("early_gain")))


def churn_alerts(events: DataFrame, scored: DataFrame, top: int = 3) -> DataFrame:
    means = scored.groupBy(F.col("cluster").alias("from_cluster")).agg(
        F.avg("monetary").alias("__v"))
    down = (events.filter(F.col("direction") == "downgrade")
            .join(F.broadcast(means), "from_cluster", "left"))
    per = down.groupBy("from_cluster").agg(
        F.sum(F.coalesce(F.col("__v"), F.lit(0.0))).alias("recoverable"),
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("customer_id").alias("n_customers"))
    w = Window.orderBy(F.desc("recoverable"), "from_cluster")  # one row per cluster
    return (per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("rank", F.col("from_cluster").cast("int"), "recoverable", "n_events",
                    "n_customers"))


def top_at_risk_customers(savings: DataFrame, top: int = 10) -> DataFrame:
    """Highest-value downgrade events with a full tie-break (a bounded top-k)."""
    order = [F.desc("origin_value"), "date", "customer_id", "ticket_id"]
    best = savings.filter(F.col("direction") == "downgrade").orderBy(*order).limit(top)
    w = Window.orderBy(*order)  # at most ``top`` rows
    return best.select(F.row_number().over(w).alias("rank"), "customer_id", "ticket_id", "date",
                       "from_cluster", "origin_value", "saving_30d")


def churn_risk_flags(scored: DataFrame, rates: ValueRates = RATES) -> DataFrame:
    dormant = _dormant(rates)
    disc = F.col("discount_ratio") > rates.discount_dependence
    reason = (F.when(dormant & disc, F.lit("both")).when(dormant, F.lit("dormant"))
              .when(disc, F.lit("discount_dependent")))
    return scored.select("customer_id", F.col("cluster").cast("int"), (dormant | disc).alias("at_risk"),
                         reason.alias("reason"),
                         F.when(dormant | disc, F.lit("retention_offer")).alias("action"))


def customer_360(current: DataFrame, scored: DataFrame, names: DataFrame, events: DataFrame,
                 actions: DataFrame, as_of: dt.date) -> DataFrame:
    """Profile, persona, migration history up to ``as_of``, last direction and next action."""
    hist = (events.filter(F.col("date") <= F.lit(as_of))
            .groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct(
                "date", "ticket_id", F.col("from_cluster").cast("int").alias("from_cluster"),
                F.col("to_cluster").cast("int").alias("to_cluster"), "direction"))).alias("history")))
    out = (current.select("customer_id", "cluster")
           .join(scored.select("customer_id", "monetary", "frequency"), "customer_id", "left")
           .join(hist, "customer_id", "left")
           .join(names, "cluster", "left"))
    history = F.coalesce(F.col("history"), F.array().cast(
        "array<struct<date:date,ticket_id:string,from_cluster:int,to_cluster:int,direction:string>>"))
    last_dir = F.element_at(F.col("history"), -1).getField("direction")
    out = out.select("customer_id", F.col("cluster").cast("int"),
                     persona_name(F.col("name"), F.col("cluster")).alias("persona"),
                     "monetary", "frequency", history.alias("history"), last_dir.alias("last_direction"))
    acts = (actions.select(F.col("direction").alias("last_direction"),
                                      F.col("action").alias("next_action")))
    return out.join(acts, "last_direction", "left").select(
        "customer_id", "cluster", "persona", "monetary", "frequency", "history", "last_direction",
        "next_action")
