"""Exploratory queries over clean lines and the train feature store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import baskets, explore, quality
from cohortlens.operators.features import customer_feature_store
from cohortlens.config import MODEL_FEATURES
from cohortlens.plans.context import RetailData
from cohortlens.plans.feature_queries import CUSTOMER_FEATURE_STORE_SQL
from cohortlens.plans.quality_queries import CLEAN_TRANSACTIONS_SQL


def brand_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support, confidence and lift of all pairs of brands that were bought together."""
    return baskets.brand_affinity(RetailData(spark, data_dir).clean)


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.describe_features(RetailData(spark, data_dir).train_store)


def feature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.feature_histogram(RetailData(spark, data_dir).train_store)


def bounded_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend trends and numbers of categories of all customers with a purchase up to the reference day."""
    d = RetailData(spark, data_dir)
    full = quality.lines_between(quality.customer_lines(d.clean), end=d.calendar.as_of)
    return explore.bounded_distributions(customer_feature_store(full, d.calendar.as_of))


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.value_distribution(RetailData(spark, data_dir).clean)


def customer_flag_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.customer_flag_shares(RetailData(spark, data_dir).train_store)


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.channel_summary(RetailData(spark, data_dir).clean)


def top_categories_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.top_categories_per_channel(RetailData(spark, data_dir).clean)


def omnichannel_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.omnichannel_comparison(RetailData(spark, data_dir).train_store)


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.category_summary(RetailData(spark, data_dir).clean)


def category_breadth_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.category_breadth_comparison(RetailData(spark, data_dir).train_store)


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.top_brands(RetailData(spark, data_dir).clean)


def premium_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.premium_brands(RetailData(spark, data_dir).clean)


def generation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.generation_profile(RetailData(spark, data_dir).train_store)


def gender_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.gender_comparison(RetailData(spark, data_dir).train_store)


def cohort_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    d = RetailData(spark, data_dir)
    return explore.cohort_category_spend(d.train_store, d.train)


def geographic_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.geographic_ranking(RetailData(spark, data_dir).clean)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.feature_correlation(RetailData(spark, data_dir).train_store)


def top_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    corr = explore.feature_correlation(RetailData(spark, data_dir).train_store)
    return explore.top_correlated_pairs(corr)


def legacy_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.legacy_segment_profile(RetailData(spark, data_dir).train_store)


def minmax_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = explore.legacy_segment_profile(RetailData(spark, data_dir).train_store)
    return explore.minmax_profile(profile)


# DuckDB statements of line summaries, used to check the Spark plans.
CHANNEL_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_TRANSACTIONS_SQL})
SELECT channel, count(DISTINCT ticket_id) AS n_tickets, sum(sales) AS revenue,
  sum(sales) / count(DISTINCT ticket_id) AS avg_ticket,
  CASE WHEN sum(sales) = 0 THEN NULL ELSE sum(discount) / sum(sales) END AS discount_rate,
  count(DISTINCT customer_id) AS n_customers
FROM c GROUP BY channel
"""

TOP_BRANDS_SQL = f"""
WITH c AS ({CLEAN_TRANSACTIONS_SQL}),
b AS (SELECT brand, sum(sales) AS revenue, count(DISTINCT customer_id) AS n_customers,
        sum(sales) / count(DISTINCT ticket_id) AS revenue_per_ticket,
        sum(sales) / (SELECT sum(sales) FROM c) AS share
      FROM c WHERE brand IS NOT NULL GROUP BY brand),
r AS (SELECT CAST(row_number() OVER (ORDER BY revenue DESC, brand) AS INTEGER) AS rank, * FROM b)
SELECT rank, brand, revenue, n_customers, revenue_per_ticket, share FROM r WHERE rank <= 20
"""

VALUE_DISTRIBUTION_SQL = f"""
WITH c AS ({CLEAN_TRANSACTIONS_SQL}),
l AS (SELECT 'category' AS column_name, category AS value FROM c
      UNION ALL SELECT 'channel', channel FROM c UNION ALL SELECT 'market', market FROM c
      UNION ALL SELECT 'age_generation', age_generation FROM c UNION ALL SELECT 'status', status FROM c),
n AS (SELECT column_name, value, count(*) AS n_lines FROM l WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, n_lines, n_lines / sum(n_lines) OVER (PARTITION BY column_name) AS share
FROM n
"""

DESCRIBE_FEATURES_SQL = f"""
WITH store AS ({CUSTOMER_FEATURE_STORE_SQL}),
wide AS (SELECT {", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in MODEL_FEATURES)} FROM store),
long AS (UNPIVOT wide ON {", ".join(MODEL_FEATURES)} INTO NAME feature VALUE value)
SELECT feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
  quantile_cont(value, 0.75) AS p75, max(value) AS max,
  CASE WHEN avg(value) = 0 THEN NULL ELSE stddev_samp(value) / avg(value) END AS cv
FROM long GROUP BY feature
"""

CATEGORY_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_TRANSACTIONS_SQL}), k AS (SELECT * FROM c WHERE category IS NOT NULL),
s AS (SELECT category, sum(sales) AS revenue, count(DISTINCT customer_id) AS n_customers,
        count(DISTINCT ticket_id) AS n_tickets,
        CASE WHEN sum(sales) = 0 THEN NULL ELSE sum(discount) / sum(sales) END AS discount_rate,
        sum(sales) / count(DISTINCT ticket_id) AS revenue_per_ticket,
        sum(sales) / (SELECT sum(sales) FROM k) AS revenue_share
      FROM k GROUP BY category)
SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, category) AS INTEGER) AS rank FROM s
"""

TOP_CATEGORIES_PER_CHANNEL_SQL = f"""
WITH c AS ({CLEAN_TRANSACTIONS_SQL}),
s AS (SELECT channel, category, sum(sales) AS revenue FROM c WHERE category IS NOT NULL GROUP BY 1, 2),
r AS (SELECT channel, CAST(row_number() OVER (PARTITION BY channel ORDER BY revenue DESC, category)
        AS INTEGER) AS rank, category, revenue FROM s)
SELECT * FROM r WHERE rank <= 3
"""

PREMIUM_BRANDS_SQL = f"""
WITH c AS ({CLEAN_TRANSACTIONS_SQL}),
b AS (SELECT brand, count(DISTINCT customer_id) AS n_customers,
        sum(sales) / count(DISTINCT ticket_id) AS revenue_per_ticket
      FROM c WHERE brand IS NOT NULL GROUP BY brand HAVING count(DISTINCT customer_id) >= 100),
r AS (SELECT CAST(row_number() OVER (ORDER BY revenue_per_ticket DESC, brand) AS INTEGER) AS rank, *
      FROM b)
SELECT rank, brand, n_customers, revenue_per_ticket,
  (SELECT sum(sales) / count(DISTINCT ticket_id) FROM c) AS baseline
FROM r WHERE rank <= 10
"""

CUSTOMER_FLAG_SHARES_SQL = f"""
WITH store AS ({CUSTOMER_FEATURE_STORE_SQL}),
f AS (SELECT count(*) AS n,
        count(*) FILTER (WHERE unique_brands = 1) AS single_brand,
        count(*) FILTER (WHERE curiosity_score >= 70) AS curious,
        count(*) FILTER (WHERE is_omnichannel = 1) AS omnichannel,
        count(*) FILTER (WHERE pct_online = 1) AS online_only,
        count(*) FILTER (WHERE trend_spend_monthly > 0) AS growing,
        count(*) FILTER (WHERE trend_spend_monthly < 0) AS shrinking FROM store)
SELECT flag, n_customers, n_customers / n AS share FROM (
  SELECT 'single_brand' AS flag, single_brand AS n_customers, n FROM f
  UNION ALL SELECT 'curious', curious, n FROM f UNION ALL SELECT 'omnichannel', omnichannel, n FROM f
  UNION ALL SELECT 'online_only', online_only, n FROM f UNION ALL SELECT 'growing', growing, n FROM f
  UNION ALL SELECT 'shrinking', shrinking, n FROM f)
"""

GENERATION_PROFILE_SQL = f"""
WITH store AS ({CUSTOMER_FEATURE_STORE_SQL})
SELECT age_generation, count(*) AS n_customers, avg(monetary) AS monetary,
  avg(CAST(frequency AS DOUBLE)) AS frequency, avg(avg_basket) AS avg_basket,
  avg(curiosity_score) AS curiosity_score, avg(pct_online) AS pct_online
FROM store GROUP BY age_generation
"""

LEGACY_SEGMENT_PROFILE_SQL = f"""
WITH store AS ({CUSTOMER_FEATURE_STORE_SQL})
SELECT legacy_segment, count(*) AS n_customers, count(*) / (SELECT count(*) FROM store) AS share,
  avg(CAST(recency_days AS DOUBLE)) AS recency_days, avg(CAST(frequency AS DOUBLE)) AS frequency,
  avg(monetary) AS monetary, avg(avg_basket) AS avg_basket, avg(discount_ratio) AS discount_ratio,
  avg(curiosity_score) AS curiosity_score, avg(pct_online) AS pct_online
FROM store GROUP BY ROLLUP (legacy_segment)
"""

COHORT_CATEGORY_SPEND_SQL = f"""
WITH store AS ({CUSTOMER_FEATURE_STORE_SQL}), c AS ({CLEAN_TRANSACTIONS_SQL}),
k AS (SELECT c.* FROM c WHERE customer_id IN (SELECT customer_id FROM store WHERE curiosity_score >= 70)
      AND category IS NOT NULL AND txn_date < DATE '2025-07-01')
SELECT category, sum(sales) AS revenue, count(DISTINCT customer_id) AS n_customers,
  sum(sales) / (SELECT sum(sales) FROM k) AS share
FROM k GROUP BY category
"""
