"""Business-value queries: lifetime value, risk, opportunities and campaign returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import migration, value
from cohortlens.plans.clustering_queries import SCORED_STORE_CTES
from cohortlens.plans.context import RetailData
from cohortlens.plans.feature_queries import CUSTOMER_FEATURE_STORE_SQL
from cohortlens.plans.quality_queries import CLEAN_TRANSACTIONS_SQL
from cohortlens.plans.migration_queries import Replay


def clv_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.clv_by_segment(RetailData(spark, data_dir).scored_store)


def clv_opportunity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.clv_opportunity_ranking(RetailData(spark, data_dir).scored_store)


def dormant_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.dormant_by_segment(RetailData(spark, data_dir).scored_store)


def declining_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.declining_by_segment(RetailData(spark, data_dir).scored_store)


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.revenue_at_risk(RetailData(spark, data_dir).train_store)


def cross_sell_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.cross_sell_opportunity(RetailData(spark, data_dir).scored_store)


def omnichannel_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.omnichannel_opportunity(RetailData(spark, data_dir).train_store)


def action_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.action_priorities(RetailData(spark, data_dir).scored_store)


def segment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    d = RetailData(spark, data_dir)
    return value.segment_scorecard(d.scored_store, d.persona_names)


def inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    d = RetailData(spark, data_dir)
    return value.inactive_customers(d.train_store, d.holdout)


def business_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Replay(spark, data_dir)
    return value.business_kpis(r.data.train_features, r.data.holdout, r.events)


def _savings(r: Replay) -> DataFrame:
    return value.crm_savings(r.events, r.data.scored_features, r.data.crm_actions)


def crm_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _savings(Replay(spark, data_dir))


def campaign_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.campaign_roi(_savings(Replay(spark, data_dir)))


def intervention_timing_value(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Replay(spark, data_dir)
    return value.intervention_timing_value(_savings(r), r.data.crm_actions)


def churn_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Replay(spark, data_dir)
    return value.churn_alerts(r.events, r.data.scored_features)


def top_at_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.top_at_risk_customers(_savings(Replay(spark, data_dir)))


def churn_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.churn_risk_flags(RetailData(spark, data_dir).scored_store)


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Replay(spark, data_dir)
    d = r.data
    current = migration.current_segments(r.seed, r.scored)
    return value.customer_360(current, d.scored_features, d.persona_names, r.events, d.crm_actions,
                              d.calendar.holdout_end)


# DuckDB statements of value figures, used to check the Spark plans.
_CLV = ("CASE WHEN tenure_days > 0 AND frequency > 0 THEN avg_basket * frequency / "
        "greatest(tenure_days / 365.25, 0.1) * 0.35 * 3 ELSE 0.0 END")

DORMANT_BY_SEGMENT_SQL = f"""
WITH {SCORED_STORE_CTES}
SELECT cluster, count(*) FILTER (WHERE recency_days > 90) AS n_dormant,
  100.0 * count(*) FILTER (WHERE recency_days > 90) / count(*) AS pct_dormant,
  coalesce(sum(monetary) FILTER (WHERE recency_days > 90), 0.0) AS dormant_revenue,
  100.0 * coalesce(sum(monetary) FILTER (WHERE recency_days > 90), 0.0)
    / nullif((SELECT sum(monetary) FROM scored), 0) AS pct_of_revenue
FROM scored GROUP BY ROLLUP (cluster)
"""

CLV_BY_SEGMENT_SQL = f"""
WITH {SCORED_STORE_CTES}, v AS (SELECT cluster, {_CLV} AS clv FROM scored)
SELECT cluster, count(*) AS n_customers, avg(clv) AS mean_clv, sum(clv) AS total_clv,
  quantile_cont(clv, 0.5) AS median_clv
FROM v GROUP BY ROLLUP (cluster)
"""

INACTIVE_CUSTOMERS_SQL = f"""
WITH store AS ({CUSTOMER_FEATURE_STORE_SQL}), c AS ({CLEAN_TRANSACTIONS_SQL})
SELECT customer_id, monetary FROM store WHERE customer_id NOT IN (
  SELECT customer_id FROM c WHERE customer_id IS NOT NULL
    AND txn_date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31')
"""

REVENUE_AT_RISK_SQL = f"""
WITH store AS ({CUSTOMER_FEATURE_STORE_SQL}),
a AS (SELECT count(*) FILTER (WHERE recency_days > 90) AS n_dormant,
        coalesce(sum(monetary) FILTER (WHERE recency_days > 90), 0.0) AS dormant_revenue,
        sum(monetary) AS total FROM store)
SELECT n_dormant, dormant_revenue, dormant_revenue / 9 AS monthly, dormant_revenue / 9 * 12 AS annualised,
  CASE WHEN total = 0 THEN NULL ELSE 100.0 * dormant_revenue / total END AS pct_of_revenue,
  n_dormant * 0.15 * 80 AS reactivation_gain, n_dormant * 0.5 AS reactivation_cost,
  CASE WHEN n_dormant = 0 THEN NULL ELSE (n_dormant * 0.15 * 80) / (n_dormant * 0.5) END AS gain_to_cost
FROM a
"""

DECLINING_BY_SEGMENT_SQL = f"""
WITH {SCORED_STORE_CTES}
SELECT cluster, count(*) FILTER (WHERE trend_spend_monthly < -5) AS n_declining,
  100.0 * count(*) FILTER (WHERE trend_spend_monthly < -5) / count(*) AS pct_declining,
  coalesce(sum(monetary) FILTER (WHERE trend_spend_monthly < -5), 0.0) AS declining_revenue
FROM scored GROUP BY ROLLUP (cluster)
"""

CHURN_RISK_FLAGS_SQL = f"""
WITH {SCORED_STORE_CTES}
SELECT customer_id, cluster, recency_days > 90 OR discount_ratio > 0.25 AS at_risk,
  CASE WHEN recency_days > 90 AND discount_ratio > 0.25 THEN 'both'
       WHEN recency_days > 90 THEN 'dormant' WHEN discount_ratio > 0.25 THEN 'discount_dependent' END
    AS reason,
  CASE WHEN recency_days > 90 OR discount_ratio > 0.25 THEN 'retention_offer' END AS action
FROM scored
"""

SEGMENT_SCORECARD_SQL = f"""
WITH {SCORED_STORE_CTES},
s AS (SELECT cluster, count(*) AS n_customers, sum(monetary) AS revenue, avg(monetary) AS monetary,
        avg(CAST(frequency AS DOUBLE)) AS frequency, avg(avg_basket) AS avg_basket,
        avg(CAST(recency_days AS DOUBLE)) AS recency_days, avg(discount_ratio) AS discount_ratio,
        avg(pct_online) AS pct_online, avg(curiosity_score) AS curiosity_score,
        avg(CAST(tenure_days AS DOUBLE)) AS tenure_days, avg({_CLV}) AS mean_clv,
        count(*) FILTER (WHERE recency_days > 90) AS n_dormant
      FROM scored GROUP BY ROLLUP (cluster))
SELECT s.cluster, CASE WHEN s.cluster IS NULL THEN 'All customers'
    ELSE coalesce(p.name, 'Persona ' || CAST(s.cluster AS VARCHAR)) END AS name,
  n_customers, revenue, monetary, frequency, avg_basket, recency_days, discount_ratio, pct_online,
  curiosity_score, tenure_days, mean_clv, n_dormant
FROM s LEFT JOIN persona_names p ON p.cluster = s.cluster
"""

OMNICHANNEL_OPPORTUNITY_SQL = f"""
WITH store AS ({CUSTOMER_FEATURE_STORE_SQL}),
m AS (SELECT quantile_cont(monetary, 0.5) AS median FROM store),
a AS (SELECT count(*) FILTER (WHERE nb_channels = 1 AND monetary > median) AS n_targets, median,
        avg(monetary) FILTER (WHERE is_omnichannel = 1) AS mean_omni,
        avg(monetary) FILTER (WHERE nb_channels = 1) AS mean_single
      FROM store, m GROUP BY median)
SELECT n_targets, median, mean_omni, mean_single, n_targets * 0.1 * (mean_omni - mean_single) AS gain
FROM a
"""
