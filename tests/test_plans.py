"""Plan invariants: no Python in batch plans, no pairwise joins, partition-count independence."""

import re

import pytest

from cohortlens.operators import features, migration, quality, scan
from cohortlens.plans.context import RetailData
from cohortlens.plans.migration_queries import Replay

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_and_replay_plans_stay_in_the_jvm(spark, sf0001):
    d = RetailData(spark, sf0001)
    seed = migration.seed_features(d.train_store, d.model)
    plans = {
        "store": features.customer_feature_store(d.train, d.calendar.as_of),
        "tickets": migration.replay_tickets(
            migration.phase_lines(d.clean, d.phases),
            d.spark.createDataFrame([(m, 1.0) for m in range(1, 13)],
                                    "month int, seasonality_index double")),
        "events": migration.detect_migrations(migration.scored_replay(d.clean, d.phases, seed, d.model)),
    }
    for name, df in plans.items():
        text = _plan(df)
        for op in FORBIDDEN:
            assert op not in text, (name, op)


def test_scan_prunes_columns(spark, sf0001):
    d = RetailData(spark, sf0001)
    text = _plan(features.rfm_features(d.train, d.calendar.as_of))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    for unused in ("customer_city", "material_code", "subscription_date", "store_city"):
        assert unused not in scan


def test_replay_parses_the_lines_once(spark, sf0001):
    replay = Replay(spark, sf0001)
    for lines in (replay.data.train, replay.holdout):
        assert "rlike" not in _plan(lines).lower()
    assert replay.holdout.count() == RetailData(spark, sf0001).holdout.count()


def test_features_shuffle_the_lines_by_customer_only(spark, sf0001):
    d = RetailData(spark, sf0001)
    few, many = scan.split_keys(d.train, "customer_id")
    assert many is None
    customers = features._customers(features.ticket_table(few), features.dimension_totals(few), d.calendar.as_of, with_attributes=False)
    plan = _plan(customers)
    assert {re.sub(r"#\d+", "", keys) for keys in re.findall(r"hashpartitioning\((.*?), \d+\)", plan)} == {"customer_id"}


def test_customers_with_many_lines_have_the_same_features(spark, sf0001, monkeypatch):
    d = RetailData(spark, sf0001)
    want = {r["customer_id"]: r for r in d.train_store.collect()}
    monkeypatch.setattr(scan, "LARGE_KEY", 20)
    assert scan.split_keys(d.train, "customer_id")[1] is not None
    got = {r["customer_id"]: r for r in features.customer_feature_store(d.train, d.calendar.as_of).collect()}
    assert got.keys() == want.keys()
    for customer, row in got.items():
        assert tuple(row) == tuple(v if isinstance(v, str | None) else pytest.approx(v, rel=1e-9, abs=1e-12) for v in want[customer])


def test_replay_keeps_only_what_it_reads(spark, sf0001):
    replay = Replay(spark, sf0001)
    assert tuple(replay.data.purchases.columns) == quality.PURCHASE_COLUMNS
    assert "clean" not in replay.data.__dict__
    assert replay.data.purchases.count() == replay.data.clean.count()


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_store_does_not_depend_on_shuffle_partitions(spark, sf0001, partitions):
    d = RetailData(spark, sf0001)
    base = sorted(map(tuple, d.train_store.collect()))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        other = sorted(map(tuple, features.customer_feature_store(
            d.train.repartition(partitions), d.calendar.as_of).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert len(base) == len(other)
    for a, b in zip(base, other):
        for x, y in zip(a, b):
            assert x == y or x == pytest.approx(y, rel=1e-9, abs=1e-12)
