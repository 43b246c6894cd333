"""Value, persona and event-log summaries against plain Python on the smallest data."""

import datetime as dt

import pytest

from cohortlens.operators import migration, value
from cohortlens.plans.migration_queries import Replay


@pytest.fixture(scope="module")
def replay(spark, sf0001):
    r = Replay(spark, sf0001)
    events = [x.asDict() for x in r.events.collect()]
    scored = [x.asDict() for x in r.data.scored_store.collect()]
    return r, events, scored


def _cluster_means(scored):
    sums = {}
    for s in scored:
        n, t = sums.get(s["cluster"], (0, 0.0))
        sums[s["cluster"]] = (n + 1, t + s["monetary"])
    return {c: t / n for c, (n, t) in sums.items()}


def test_crm_savings_campaign_roi_and_alerts(replay):
    r, events, scored = replay
    actions = {a["direction"]: a for a in (x.asDict() for x in r.data.crm_actions.collect())}
    means = _cluster_means(scored)
    overall = sum(s["monetary"] for s in scored) / len(scored)
    got = {(x["phase"], x["customer_id"], x["ticket_id"]): x for x in
           value.crm_savings(r.events, r.data.scored_store, r.data.crm_actions).collect()}
    want = [e for e in events if e["direction"] in actions]
    assert len(got) == len(want)
    for e in want:
        g = got[(e["phase"], e["customer_id"], e["ticket_id"])]
        origin = means.get(e["from_cluster"], overall)
        a = actions[e["direction"]]
        assert g["origin_value"] == pytest.approx(origin)
        assert g["saving_30d"] == pytest.approx(origin * a["retention_30d"] * 0.35)
        assert g["roi"] == pytest.approx(origin * a["retention_30d"] * 0.35 / a["cost_per_client"])
    alerts = value.churn_alerts(r.events, r.data.scored_store).collect()
    per = {}
    for e in events:
        if e["direction"] == "downgrade":
            per.setdefault(e["from_cluster"], []).append(e)
    ranked = sorted(per, key=lambda c: (-sum(means.get(c, 0.0) for _ in per[c]), c))[:3]
    assert [a["from_cluster"] for a in alerts] == ranked


def test_top_at_risk_tie_break(spark, replay):
    r, events, _ = replay
    savings = value.crm_savings(r.events, r.data.scored_store, r.data.crm_actions)
    rows = [x.asDict() for x in savings.collect() if x["direction"] == "downgrade"]
    want = sorted(rows, key=lambda x: (-x["origin_value"], x["date"], x["customer_id"],
                                       x["ticket_id"]))[:10]
    got = value.top_at_risk_customers(savings).collect()
    assert [g["rank"] for g in got] == list(range(1, len(want) + 1))
    assert [(g["customer_id"], g["ticket_id"]) for g in got] == \
        [(w["customer_id"], w["ticket_id"]) for w in want]


def test_event_summaries(replay):
    r, events, _ = replay
    k = r.data.model.k
    matrix = migration.migration_matrix(r.events, r.data.model.clusters).collect()
    assert len(matrix) == k * k
    assert sum(m["n_events"] for m in matrix) == sum(1 for e in events if e["from_cluster"] is not None)
    snap = migration.migration_snapshot(r.events, dt.date(2025, 9, 30)).first()
    early = [e for e in events if e["date"] <= dt.date(2025, 9, 30)]
    assert snap["n_migrations"] == sum(e["type"] == "migration" for e in early)
    assert snap["n_upgrade"] + snap["n_downgrade"] + snap["n_lateral"] == snap["n_migrations"]
    daily = migration.migration_cumulative_daily(r.events).collect()
    for d in {e["direction"] for e in events}:
        rows = sorted((x for x in daily if x["direction"] == d), key=lambda x: x["day"])
        assert rows[-1]["n_cumulative"] == sum(e["direction"] == d for e in events)
        assert (rows[-1]["day"] - rows[0]["day"]).days == len(rows) - 1


def test_customer_360_history_is_ordered(replay):
    r, events, _ = replay
    current = migration.current_segments(r.seed, r.scored)
    view = value.customer_360(current, r.data.scored_store, r.data.persona_names, r.events,
                              r.data.crm_actions, dt.date(2025, 12, 31))
    by_customer = {}
    for e in events:
        by_customer.setdefault(e["customer_id"], []).append(e)
    for row in view.collect():
        hist = row["history"]
        assert [(h["date"], h["ticket_id"]) for h in hist] == sorted((h["date"], h["ticket_id"]) for h in hist)
        assert len(hist) == len(by_customer.get(row["customer_id"], []))
        if hist:
            assert row["last_direction"] == hist[-1]["direction"]


def test_transition_rates_rows_sum_to_one(replay):
    r, events, _ = replay
    rates = migration.migration_transition_rates(r.events, r.data.model.clusters).collect()
    per = {}
    for x in rates:
        per.setdefault(x["from_cluster"], []).append(x)
    for origin, rows in per.items():
        departures = sum(1 for e in events if e["from_cluster"] == origin)
        if departures:
            assert sum(x["share"] for x in rows) == pytest.approx(1.0)
        else:
            assert all(x["share"] is None for x in rows)
