"""Summaries of customers, segments and events against pandas on the smallest data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens.config import MODEL_FEATURES
from cohortlens.operators import clustering, explore, features, migration, seasonality, value
from cohortlens.plans.migration_queries import Replay


@pytest.fixture(scope="module")
def r(spark, sf0001):
    return Replay(spark, sf0001)


@pytest.fixture(scope="module")
def store(r):
    return r.data.scored_store.toPandas()


@pytest.fixture(scope="module")
def events(r):
    return r.events.toPandas()


@pytest.fixture(scope="module")
def train(r):
    return r.data.train.toPandas()


def table(df, *key):
    """Rows as dictionaries by key."""
    return {tuple(row[k] for k in key) if len(key) > 1 else row[key[0]]: row.asDict() for row in df.collect()}


def near(x):
    return None if x is None or pd.isna(x) else pytest.approx(float(x), rel=1e-9, abs=1e-9)


def test_equal_weight_curiosity(spark):
    rows = spark.createDataFrame([("a", 1.0, 2), ("b", 4.0, 1)], "customer_id string, brand_entropy double, unique_brands long")
    got = table(features.curiosity_index_equal_weight(rows), "customer_id")
    assert got["a"]["curiosity_score"] == near(100 * (0.25 + 1) / 2) and got["b"]["curiosity_score"] == near(100 * (1 + 0.5) / 2)
    none = features.curiosity_index_equal_weight(rows.select("customer_id")).collect()
    assert {x.curiosity_score for x in none} == {0.0}


def test_adjusted_store(r, train):
    index = seasonality.seasonality_index(r.data.train)
    si = {x.month: x.seasonality_index for x in index.collect()}
    lines = train.assign(si=[si[d.month] for d in train.txn_date])
    lines = lines.assign(sales=lines.sales / lines.si, discount=lines.discount / lines.si)
    tickets = lines.groupby(["customer_id", "ticket_id"])[["sales", "discount", "quantity"]].sum().reset_index().groupby("customer_id")
    adjusted = table(seasonality.customer_feature_store_adjusted(r.data.train, index, r.data.calendar.as_of), "customer_id")
    rfm = table(seasonality.rfm_features_adjusted(seasonality.apply_index(r.data.train, index), r.data.calendar.as_of), "customer_id")
    plain = table(r.data.train_store, "customer_id")
    weights = lines.groupby("customer_id").si.mean()
    assert set(adjusted) == set(plain) == set(rfm)
    for customer, mine in tickets:
        for got in (adjusted[customer], rfm[customer]):
            assert got["frequency"] == len(mine) and got["monetary"] == near(mine.sales.sum()) and got["max_basket"] == near(mine.sales.max())
            assert got["avg_basket"] == near(mine.sales.mean()) and got["discount_ratio"] == near(mine.discount.sum() / mine.sales.sum() if mine.sales.sum() else 0)
        assert adjusted[customer]["seasonality_weight"] == near(weights[customer])
        assert adjusted[customer]["brand_entropy"] == near(plain[customer]["brand_entropy"])


def test_customer_groups(r, store):
    omni = table(explore.omnichannel_comparison(r.data.train_store), "kpi")
    for kpi in explore.OMNI_KPIS:
        a, b = store[store.is_omnichannel == 1][kpi].mean(), store[store.is_omnichannel == 0][kpi].mean()
        assert (omni[kpi]["omni_mean"], omni[kpi]["single_mean"], omni[kpi]["delta_pct"]) == (near(a), near(b), near(100 * (a - b) / b))
    breadth = table(explore.category_breadth_comparison(r.data.train_store), "breadth")
    single, multi = store[store.unique_categories == 1], store[store.unique_categories >= 2]
    for name, group in (("single", single), ("multi", multi)):
        assert breadth[name]["n_customers"] == len(group) and breadth[name]["share"] == near(len(group) / len(store))
        assert breadth[name]["mean_monetary"] == near(group.monetary.mean())
        assert breadth[name]["uplift_pct"] == near(100 * (multi.monetary.mean() / single.monetary.mean() - 1))
    gender = table(explore.gender_comparison(r.data.train_store), "gender_label")
    for code, name in ((1, "male"), (2, "female"), (0, "unknown")):
        group = store[store.gender == code]
        assert gender[name]["n_customers"] == len(group) and gender[name]["avg_basket"] == near(group.avg_basket.mean())


def test_places(r, train):
    got = table(explore.geographic_ranking(r.data.train), "ranking", "rank")
    for column, metric, top in (("customer_city", "customers", 15), ("store_city", "sales", 10), ("country", "customers", 10)):
        groups = train[train[column].notna()].groupby(column)
        numbers = groups.customer_id.nunique() if metric == "customers" else groups.sales.sum()
        best = sorted(((-n, name) for name, n in numbers.items()))[:top]
        assert [(got[column, i + 1]["value"], got[column, i + 1]["metric"]) for i in range(len(best))] == [(name, near(-n)) for n, name in best]


def test_correlations(r, store):
    corr = explore.feature_correlation(r.data.train_store)
    got, expected = table(corr, "feature_a", "feature_b"), store[list(MODEL_FEATURES)].astype(float).corr()
    for a in MODEL_FEATURES:
        for b in MODEL_FEATURES:
            assert got[a, b]["r"] == near(expected.loc[a, b])
    pairs = sorted((-abs(expected.iloc[i, j]), i, j) for i in range(25) for j in range(i + 1, 25) if not np.isnan(expected.iloc[i, j]))[:10]
    top = table(explore.top_correlated_pairs(corr), "rank")
    assert [abs(top[i + 1]["r"]) for i in range(10)] == [near(-p[0]) for p in pairs]


def test_minmax_profile(spark):
    profile = spark.createDataFrame([(1, 2.0, 5.0), (2, 4.0, 5.0), (3, 3.0, 5.0), (None, 9.0, 9.0)], "legacy_segment int, a double, b double")
    got = table(explore.minmax_profile(profile, ["a", "b"]), "legacy_segment", "kpi")
    assert {k: v["scaled"] for k, v in got.items()} == {(1, "a"): 0.0, (2, "a"): 1.0, (3, "a"): 0.5, (1, "b"): None, (2, "b"): None, (3, "b"): None}


def test_inertia_and_report(r):
    vectors = r.data.vectors.toPandas()
    inertia = table(clustering.cluster_inertia(r.data.vectors), "cluster")
    sums = (vectors.distance ** 2).groupby(vectors.cluster).sum()
    column = next(k for k in next(iter(inertia.values())) if "inertia" in k)
    assert {c: inertia[c][column] for c in sums.index} == {c: near(v) for c, v in sums.items()}
    report = clustering.validation_report(r.data.vectors).first()
    assert report.n_samples == len(vectors) and report.sizes == vectors.cluster.value_counts().to_dict()
    assert report.calinski_harabasz == near(clustering.calinski_harabasz_value(r.data.vectors)[0]) and sum(report.shares.values()) == near(100)


def test_event_tables(r, events, store):
    moved = events[events.from_cluster.notna()]
    flows = sorted((-n, *k) for k, n in moved.groupby(["from_cluster", "to_cluster"]).size().items())[:10]
    got = table(migration.migration_flows(r.events), "rank")
    assert [(-got[i + 1]["n_events"], got[i + 1]["from_cluster"], got[i + 1]["to_cluster"]) for i in range(len(flows))] == flows
    directions = table(migration.migration_direction_summary(r.events), "direction")
    assert directions[None]["n_events"] == len(events)
    for name, group in events.groupby("direction"):
        assert (directions[name]["n_events"], directions[name]["n_customers"], directions[name]["first_date"]) == (len(group), group.customer_id.nunique(), group.date.min())
    months = table(migration.migration_monthly_timeline(r.events), "month", "type")
    assert {k: v["n_events"] for k, v in months.items()} == dict(events.groupby([[d.replace(day=1) for d in events.date], "type"]).size())
    phases = table(migration.migration_phase_summary(r.events, r.data.phases), "phase")
    for phase in phases:
        mine = events[events.phase == phase]
        assert tuple(phases[phase].values())[1:] == ((mine.type == "migration").sum(), (mine.type != "migration").sum(), mine.customer_id.nunique())
    rates = table(migration.migration_rate_by_segment(r.events, r.seed), "cluster")
    for cluster, row in rates.items():
        left, size = moved[moved.from_cluster == cluster].customer_id.nunique(), (store.cluster == cluster).sum()
        assert (row["initial_size"], row["n_left"], row["rate_pct"]) == (size, left, near(100 * left / size) if size else None)


def test_signals(r, events):
    lines = r.holdout.toPandas()
    lines = lines[lines.customer_id.isin(events.customer_id)]
    got = table(migration.migration_signals(r.events, r.holdout), "dimension", "value")
    for dimension in ("category", "market", "brand"):
        counts = lines[dimension].value_counts()
        best = sorted((-n, v) for v, n in counts.items())[:15 if dimension == "brand" else None]
        assert {(v, -n) for n, v in best} == {(v, x["n_lines"]) for (d, v), x in got.items() if d == dimension}
        assert all(got[dimension, v]["share"] == near(-n / counts.sum()) for n, v in best)


def test_opportunities(r, store):
    p60 = store.monetary.quantile(0.6)
    single = store[store.unique_categories == 1]
    whole = table(value.cross_sell_opportunity(r.data.scored_store), "cluster")[None]
    n, gap = (single.monetary > p60).sum(), store[store.unique_categories >= 2].monetary.mean() - single.monetary.mean()
    assert (whole["n_single"], whole["n_targets"], whole["p60"], whole["gain"]) == (len(single), n, near(p60), near(n * 0.2 * gap))
    actions = table(value.action_priorities(r.data.scored_store), "action")
    assert actions["cross_sell"]["gain"] == near(n * 0.2 * gap) and actions["cross_sell"]["cost"] == near(n * 10)
    dormant = (store.recency_days > 90).sum()
    assert (actions["reactivation"]["gain"], actions["reactivation"]["cost"]) == (near(dormant * 12), near(dormant * 0.5))
    assert sorted(actions, key=lambda a: actions[a]["rank"]) == sorted(actions, key=lambda a: (-actions[a]["roi"], a))
    clv = r.data.scored_store.select("cluster", value.clv_column().alias("clv")).toPandas().groupby("cluster").clv.sum()
    ranking = table(value.clv_opportunity_ranking(r.data.scored_store), "cluster")
    assert sorted(ranking, key=lambda c: ranking[c]["rank"]) == sorted(clv.index, key=lambda c: (-round(clv[c]), c))
    assert all(ranking[c]["total_clv"] == round(clv[c]) for c in clv.index)


def test_headline_figures_and_campaign_returns(r, store, events):
    active = set(r.holdout.select("customer_id").distinct().toPandas().customer_id)
    away = store[~store.customer_id.isin(active)]
    row = value.business_kpis(r.data.train_store, r.holdout, r.events).first()
    assert (row.n_customers, row.total_spend, row.mean_basket) == (len(store), near(store.monetary.sum()), near(store.avg_basket.mean()))
    assert (row.n_inactive, row.inactive_revenue, row.n_events) == (len(away), near(away.monetary.sum()), len(events))
    assert row.pct_in_log == near(100 * events.customer_id.nunique() / len(store))
    savings = value.crm_savings(r.events, r.data.scored_store, r.data.crm_actions)
    each = savings.toPandas().groupby("direction")
    returns, timing = table(value.campaign_roi(savings), "direction"), table(value.intervention_timing_value(savings, r.data.crm_actions), "direction")
    assert set(returns) == set(timing) == set(each.groups)
    for name, mine in each:
        assert (returns[name]["net_gain"], returns[name]["mean_roi"]) == (near(mine.saving_30d.sum() - mine.cost.sum()), near(mine.roi.mean()))
        assert timing[name]["early_gain"] == near(mine.saving_48h.sum() - 0.6 * mine.saving_30d.sum())
        assert timing[name]["n_customers"] == mine.customer_id.nunique()


def test_stored_segments_of_unseen_customers(r):
    current = table(migration.current_segments(r.seed, r.scored), "customer_id")
    last = r.scored.toPandas().sort_values(["phase_order", "date", "ticket_id"]).groupby("customer_id").cluster.last()
    seed = {x.customer_id: x.seed_cluster for x in r.seed.select("customer_id", F.col("seed_cluster")).collect()}
    assert {c: x["cluster"] for c, x in current.items()} == seed | {c: int(k) for c, k in last.items()}
