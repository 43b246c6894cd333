"""Segment-migration queries: seed state, replay, event log and its summaries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.runtime import materialize
from cohortlens.operators import migration
from cohortlens.operators.quality import lines_between
from cohortlens.plans.context import RetailData


class Replay:
    """The replay of one data folder: seed, scored tickets and events."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.data = RetailData(spark, data_dir, keep_lines=True)

    @cached_property
    def seed(self) -> DataFrame:
        return materialize(migration.seed_features(self.data.train_features, self.data.model))

    @cached_property
    def scored(self) -> DataFrame:
        return self._scored(with_features=False)

    @cached_property
    def profiles(self) -> DataFrame:
        """The scored tickets with all features."""
        return self._scored(with_features=True)

    def _scored(self, with_features: bool) -> DataFrame:
        d = self.data
        return migration.scored_replay(d.purchases, d.phases, self.seed, d.model, with_features=with_features)

    @cached_property
    def events(self) -> DataFrame:
        # Most summaries read the event log more than once.
        return materialize(migration.detect_migrations(self.scored))

    @cached_property
    def holdout(self) -> DataFrame:
        d = self.data
        return lines_between(d.purchases.filter("customer_id IS NOT NULL"),
                             d.calendar.split_date, d.calendar.holdout_end)


def seed_state(spark: SparkSession, data_dir: str) -> DataFrame:
    d = RetailData(spark, data_dir)
    return migration.seed_state(d.train_features, d.model)


def incremental_features(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Replay(spark, data_dir)
    return migration.incremental_features(r.profiles, r.data.model)


def replay_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Replay(spark, data_dir).events


def current_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Replay(spark, data_dir)
    return migration.current_segments(r.seed, r.scored)


def migration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Replay(spark, data_dir)
    return migration.migration_matrix(r.events, r.data.model.clusters)


def migration_transition_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Replay(spark, data_dir)
    return migration.migration_transition_rates(r.events, r.data.model.clusters)


def migration_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return migration.migration_flows(Replay(spark, data_dir).events)


def migration_direction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return migration.migration_direction_summary(Replay(spark, data_dir).events)


def migration_monthly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return migration.migration_monthly_timeline(Replay(spark, data_dir).events)


def migration_phase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Replay(spark, data_dir)
    return migration.migration_phase_summary(r.events, r.data.phases)


def migration_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Replay(spark, data_dir)
    return migration.migration_rate_by_segment(r.events, r.seed)


def migration_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Replay(spark, data_dir)
    return migration.migration_signals(r.events, r.holdout)


def migration_cumulative_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return migration.migration_cumulative_daily(Replay(spark, data_dir).events)


def migration_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Replay(spark, data_dir)
    return migration.migration_snapshot(r.events, r.data.calendar.as_of)
