"""Dates, thresholds and rates used by the jobs, as frozen dataclasses.

All values are defaults; every operator also takes them as arguments.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Calendar:
    """Period boundaries of the retail year.

    ``split_date``: first day of the hold-out period; train lines are dated before it.
    ``as_of``: the day recency is measured at in the train feature store.
    ``holdout_end``: last day of the hold-out period (inclusive).
    """

    split_date: dt.date = dt.date(2025, 7, 1)
    as_of: dt.date = dt.date(2025, 9, 30)
    holdout_end: dt.date = dt.date(2025, 12, 31)


# Channel texts that count as online, matched as substrings of the
# lower-cased channel. The feature job also accepts 'e-store'; the
# migration replay matches only the first two.
FEATURE_ONLINE_MARKERS = ("estore", "online", "e-store")
REPLAY_ONLINE_MARKERS = ("estore", "online")

# Brand markets whose spend share is a clustering feature.
MARKET_EXCLUSIVE = "EXCLUSIVE"
MARKET_SELECTIVE = "SELECTIVE"
MARKET_PRIVATE_LABEL = "PRIVATE LABEL"

# Category typo repaired by cleaning: whole value, after trimming.
CATEGORY_TYPO = "MAEK UP"
CATEGORY_FIXED = "MAKE UP"
UNKNOWN_GENDER_CODE = 99999

# The 25 clustering features in model order.
MODEL_FEATURES = (
    "recency_days", "frequency", "monetary", "avg_basket", "max_basket",
    "avg_items_per_basket", "discount_ratio", "unique_brands", "brand_entropy",
    "top_brand_share", "unique_categories", "category_entropy", "top_category_share",
    "pct_discounted_txn", "curiosity_score", "pct_online", "nb_channels",
    "is_omnichannel", "pct_exclusive", "pct_selective", "pct_private_label",
    "tenure_days", "avg_days_between_purchases", "purchase_regularity",
    "trend_spend_monthly",
)

# Features stored as whole numbers in the feature store.
INTEGER_FEATURES = frozenset({
    "recency_days", "frequency", "unique_brands", "unique_categories",
    "nb_channels", "is_omnichannel", "tenure_days",
})

# Demographic and loyalty attributes carried next to the features.
ATTRIBUTES = ("gender", "age_category", "age_generation", "status", "legacy_segment")

# Curiosity index weights: brand entropy, category entropy, distinct brands.
CURIOSITY_WEIGHTS = (0.4, 0.3, 0.3)


@dataclass(frozen=True)
class ValueRates:
    """Business-value assumptions (lifetime value, reactivation, conversions)."""

    margin: float = 0.35
    clv_years: float = 3.0
    min_tenure_years: float = 0.1
    dormant_days: int = 90
    declining_slope: float = -5.0
    revenue_months: float = 9.0
    reactivation_rate: float = 0.15
    reactivation_value: float = 80.0
    reactivation_cost: float = 0.5
    cross_sell_quantile: float = 0.6
    cross_sell_conversion: float = 0.2
    cross_sell_cost: float = 10.0
    omni_conversion: float = 0.1
    omni_cost: float = 5.0
    decline_recovery: float = 0.3
    decline_cost: float = 2.0
    crm_margin: float = 0.35
    early_action_discount: float = 0.6
    discount_dependence: float = 0.25
