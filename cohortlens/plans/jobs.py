"""The end-to-end jobs: features, seasonal features, training, personas, replay, value.

Each job reads the tables of ``data_dir``, writes its outputs as a new run
under ``output_root`` (see ``cohortlens.sources.outputs``) and returns its
headline table, read back from what was written.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import MODEL_FEATURES
from cohortlens.functions.runtime import keep_columns, materialize
from cohortlens.operators import (
    churn, clustering, features, history, lookup, migration, modeling, personas, quality, recommend, seasonality, sweep, value,
)
from cohortlens.plans.context import RetailData
from cohortlens.plans.migration_queries import Replay
from cohortlens.sources.model_io import save_model
from cohortlens.sources.outputs import OutputStore, default_output_root

log = logging.getLogger(__name__)

CARD_SCHEMA = (
    "cluster_id int, name string, n_clients bigint, pct_clients double, total_revenue double, "
    "kpis struct<monetary_mean:double,avg_basket:double,frequency:double,recency_days:double,"
    "discount_ratio:double,pct_online:double,curiosity_score:double,clv_estimated:double>, "
    "deltas_vs_global struct<monetary:string,avg_basket:string,frequency:string,recency:string,"
    "discount:string>, recommendations array<string>")


def _store(spark: SparkSession, output_root: str | None) -> OutputStore:
    return OutputStore(spark, output_root or default_output_root(spark))


def run_feature_store_job(spark: SparkSession, data_dir: str,
                          output_root: str | None = None) -> DataFrame:
    """Raw lines -> clean lines -> train and full feature stores, plus hold-out lines.

    The clean lines are an output as well: as compressed columns they take a small part of
    the disk that a checkpoint of their rows takes.
    """
    d = RetailData(spark, data_dir)
    out = _store(spark, output_root)
    cal = d.calendar
    log.warning("cleaning drops %d undated rows", quality.count_undated_rows(d.raw))
    out.write(d.clean, "clean_lines")
    clean = out.read("clean_lines", run=out.run_id)
    train = quality.train_lines(clean, cal.split_date)
    full = quality.lines_between(quality.customer_lines(clean), end=cal.as_of)
    out.write(features.customer_feature_store(train, cal.as_of), "train_store")
    out.write(features.customer_feature_store(full, cal.as_of), "full_store")
    out.write(quality.lines_between(clean, start=cal.split_date), "holdout_lines")
    return out.read("train_store")


def run_seasonal_feature_store_job(spark: SparkSession, data_dir: str,
                                   output_root: str | None = None) -> DataFrame:
    """Monthly index over all clean lines and the seasonally adjusted train store."""
    d = RetailData(spark, data_dir)
    out = _store(spark, output_root)
    index = materialize(seasonality.seasonality_index(d.clean))
    out.write(index.select("month", "seasonality_index"), "seasonality_index")
    out.write(seasonality.customer_feature_store_adjusted(d.train, index, d.calendar.as_of),
              "adjusted_store")
    return out.read("adjusted_store")


def run_segmentation_training_job(spark: SparkSession, data_dir: str,
                                  output_root: str | None = None, ks=range(4, 12),
                                  n_init: int = 2) -> DataFrame:
    """Scale the train store, sweep k, fit the chosen k, validate, save model and labels."""
    d = RetailData(spark, data_dir)
    out = _store(spark, output_root)
    scaler = clustering.fit_scaler(d.train_store, MODEL_FEATURES)
    vectors = materialize(clustering.standardize(d.train_store, scaler))
    scores = materialize(sweep.select_k(vectors, ks, 42, n_init))
    out.write(scores, "k_sweep")
    chosen = scores.filter("chosen").select("k").first()
    k = int(chosen["k"]) if chosen else 9
    fit = modeling.fit_kmeans(vectors, scaler, k, 42, n_init)
    save_model(out, fit.model)
    assigned = materialize(clustering.assign_scaled(vectors, fit.model))
    out.write(clustering.validation_report(assigned), "validation_report")
    labelled = d.train_store.join(assigned.select("customer_id", "cluster"), "customer_id")
    out.write(labelled, "train_store_labelled")
    return (out.read("train_store_labelled")
            .select("customer_id", F.col("cluster").cast("int"), F.lit(k).alias("k")))


def run_persona_job(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Segment profile and persona cards (nested UTF-8 JSON that reads back to the same rows)."""
    d = RetailData(spark, data_dir)
    out = _store(spark, output_root)
    profile = materialize(personas.segment_profile(d.scored_store))
    out.write(profile, "segment_profile")
    out.write(personas.persona_cards(profile, d.persona_names), "persona_cards", fmt="json")
    return out.read("persona_cards", fmt="json", schema=CARD_SCHEMA)


def run_migration_replay_job(spark: SparkSession, data_dir: str,
                             output_root: str | None = None) -> DataFrame:
    """Replay hold-out purchases; write the event log by phase, the matrix and final segments."""
    r = Replay(spark, data_dir)
    out = _store(spark, output_root)
    events = r.events
    out.write(events, "event_log", partition_by=["phase"])
    out.write(migration.migration_matrix(events, r.data.model.clusters), "migration_matrix")
    out.write(migration.current_segments(r.seed, r.scored), "current_segments")
    written = out.read("event_log")
    return written.select(*migration.EVENT_COLUMNS)


def run_business_value_job(spark: SparkSession, data_dir: str,
                           output_root: str | None = None) -> DataFrame:
    """Lifetime values, risk and action tables; returns the segment scorecard."""
    d = RetailData(spark, data_dir)
    out = _store(spark, output_root)
    scored = d.scored_store
    out.write(value.customer_clv(scored), "customer_clv")
    out.write(value.clv_by_segment(scored), "clv_by_segment")
    out.write(value.dormant_by_segment(scored), "dormant_by_segment")
    out.write(value.revenue_at_risk(scored), "revenue_at_risk")
    out.write(value.action_priorities(scored), "action_priorities")
    out.write(value.segment_scorecard(scored, d.persona_names), "segment_scorecard")
    return out.read("segment_scorecard")


def refresh_feature_state(d: RetailData, out: OutputStore, loaded_through: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Bring the stored partial sums up to date with the lines loaded since the last refresh.

    Old lines are not read: ``loaded_at`` is filtered in the scan. Returns the sums by
    receipt and by value. Each load must be complete when it is taken in.
    """
    names = ("state_tickets", "state_values", "state_loads")
    complete = set.intersection(*[set(out.runs(name)) for name in names])
    before = {name: out.read(name, run=max(complete)) for name in names} if complete else None
    raw = d.raw
    if before:
        raw = raw.where(F.col("loaded_at") > F.lit(before["state_loads"].first()["loaded_through"]))
    if loaded_through:
        raw = raw.where(F.col("loaded_at") <= F.lit(loaded_through))
    lines = keep_columns(quality.customer_lines(quality.clean_transactions(raw)))
    tickets, values = history.ticket_months(lines), history.value_months(lines)
    loads = raw.select(F.max("loaded_at").alias("loaded_through"))
    if before:
        tickets = history.merge_ticket_months(before["state_tickets"], tickets)
        values = history.merge_value_months(before["state_values"], values)
        loads = loads.unionByName(before["state_loads"]).select(F.max("loaded_through").alias("loaded_through"))
    for name, table in zip(names, (tickets, values, loads)):
        out.write(table, name)
    return out.read("state_tickets", run=out.run_id), out.read("state_values", run=out.run_id)


def run_segment_refresh_job(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Rescore all customers on all purchases to date and compare with their live segments.

    The first run reads all lines, later ones only what was loaded since. Writes the
    refreshed store with its ``cluster``.
    """
    r = Replay(spark, data_dir)
    d, out = r.data, _store(spark, output_root)
    store = history.stores_at(*refresh_feature_state(d, out), [d.calendar.holdout_end])
    out.write(clustering.score_store(store.drop("month_end"), d.model), "refreshed_store")
    refreshed = out.read("refreshed_store", run=out.run_id).select("customer_id", F.col("cluster").cast("int").alias("refreshed_cluster"))
    live = migration.current_segments(r.seed, r.scored).select("customer_id", F.col("cluster").alias("live_cluster"))
    old, new = F.col("live_cluster"), F.col("refreshed_cluster")
    change = F.when(old == new, F.lit("same")).when(new < old, F.lit("upgrade")).when(new > old, F.lit("downgrade"))
    return live.join(refreshed, "customer_id", "full_outer").select("customer_id", "live_cluster", "refreshed_cluster", change.alias("change"))


def write_customer_profiles(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Write what a lookup returns for every scored customer, laid out for point reads. Returns the stored table."""
    r = Replay(spark, data_dir)
    d, out = r.data, _store(spark, output_root)
    campaigns = personas.playbook_assignment(d.scored_store, d.playbook, d.persona_names, personas.segment_profile(d.scored_store))
    profiles = lookup.customer_profiles(d.scored_store, d.persona_names, r.events, campaigns)
    out.write(lookup.for_point_reads(profiles), "customer_profiles", options=lookup.LAYOUT)
    return out.read("customer_profiles", run=out.run_id)


def customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers for all cards used on the last day of the hold-out period, under every way their codes are written."""
    d = RetailData(spark, data_dir)
    day = quality.clean_transactions(d.raw, {"requested_id": F.col("card_code")}).where(F.col("txn_date") == F.lit(d.calendar.holdout_end))
    requests = day.where("requested_id IS NOT NULL").select("requested_id").distinct()
    return lookup.answer(write_customer_profiles(spark, data_dir), requests)


def run_segment_report_job(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Write the profile report and the scorecard as CSV files for spreadsheets; returns the report as read back."""
    d = RetailData(spark, data_dir)
    out = _store(spark, output_root)
    profile = materialize(personas.segment_profile(d.scored_store))
    products = personas.segment_top_products(d.scored_store, d.train)
    report = personas.segment_report(profile, products, personas.segment_deltas(profile, d.scored_store))
    out.write_csv(report, "segment_report")
    out.write_csv(value.segment_scorecard(d.scored_store, d.persona_names), "segment_scorecard_csv")
    return out.read_csv("segment_report", report.schema)


def run_model_renewal_job(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Refit the segmentation on all customers to date; segments keep their ids where most of their customers stay.

    Writes the new scaler and centers as one model, and the customers' features with their new cluster.
    """
    d, out = RetailData(spark, data_dir), _store(spark, output_root)
    store = history.stores_at(*refresh_feature_state(d, out), [d.calendar.holdout_end]).drop("month_end")
    store = materialize(clustering.score_store(store, d.model).withColumnRenamed("cluster", "old_cluster"))
    scaler = clustering.fit_scaler(store, d.model.scaler.features)
    vectors = materialize(clustering.standardize(store, scaler))
    model = modeling.refit(vectors, scaler, d.model.k)
    both = clustering.assign_scaled(vectors, model).join(store.select("customer_id", "old_cluster"), "customer_id")
    overlap = np.zeros((model.k, d.model.k), int)
    for row in both.groupBy("cluster", "old_cluster").count().collect():  # one row for each pair of clusters
        overlap[row["cluster"], d.model.clusters.index(row["old_cluster"])] = row["count"]
    model = modeling.keep_identity(model, overlap, d.model.clusters)
    save_model(out, model)
    labels = modeling.segment_labels(vectors, model)
    renewed = store.join(labels, "customer_id")
    out.write(renewed.drop("center", "old_cluster"), "renewed_store")
    return renewed.select("customer_id", F.col("old_cluster").cast("int"), "cluster", "center")


def run_churn_forecast_job(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Learn from the customers of the train period who stops buying, then forecast it for all customers of the as-of day.

    Saves the model, and logs how well the forecast and the rule for customers at risk rank those who did stop.
    """
    d, out = RetailData(spark, data_dir), _store(spark, output_root)
    learnt, today = d.calendar.split_date - dt.timedelta(days=1), d.calendar.as_of
    lines = quality.customer_lines(d.clean)
    tickets, values = (materialize(f(quality.lines_between(lines, end=today))) for f in (history.ticket_months, history.value_months))
    stores = materialize(history.stores_at(tickets, values, [learnt, today]))
    model = churn.train(churn.outcomes(stores.where(F.col("month_end") == F.lit(learnt)), lines, learnt))
    model.write().save(out.path("churn_model"))
    rows = materialize(churn.outcomes(churn.forecast(stores.where(F.col("month_end") == F.lit(today)), model), lines, today))
    rule = value.churn_risk_flags(rows.withColumn("cluster", F.lit(0))).select("customer_id", "at_risk")
    log.warning("area under the curve: forecast %.3f, rule %.3f", churn.area_under_curve(rows, F.col("churn_probability")),
                churn.area_under_curve(rows.join(rule, "customer_id"), F.col("at_risk")))
    return rows.select("customer_id", "churn_probability", "churned")


def run_brand_recommendation_job(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Write three new brands for each customer of the train period, and log how often hold-out purchases confirm them."""
    d, out = RetailData(spark, data_dir), _store(spark, output_root)
    train = materialize(d.train.select("customer_id", "brand"))
    out.write(recommend.recommend_brands(train), "brand_recommendations")
    offered, popular = out.read("brand_recommendations", run=out.run_id), recommend.recommend_brands(train, by_popularity=True)
    log.warning("share of customers who later buy an offered brand: %s; with the most popular brands: %s",
                recommend.hit_rate(offered, train, d.holdout), recommend.hit_rate(popular, train, d.holdout))
    return offered


REQUIRED_OUTPUTS = (("train_store", "parquet"), ("full_store", "parquet"),
                    ("holdout_lines", "parquet"), ("model/scaler", "parquet"),
                    ("model/centroids", "parquet"), ("event_log", "parquet"),
                    ("migration_matrix", "parquet"), ("persona_cards", "json"))
OPTIONAL_OUTPUTS = (("seasonality_index", "parquet"), ("adjusted_store", "parquet"))


def check_stage_outputs(spark: SparkSession, data_dir: str, output_root: str,
                        strict: bool = True) -> DataFrame:
    """One row per check: outputs exist with rows, event log not empty, id overlap."""
    out = OutputStore(spark, output_root)
    rows = []

    def count(name: str, fmt: str) -> int | None:
        df = out.read(name, fmt=fmt)
        return None if df is None else df.limit(1).count()

    for name, fmt in REQUIRED_OUTPUTS:
        n = count(name, fmt)
        rows.append((f"output:{name}", True, bool(n)))
    for name, fmt in OPTIONAL_OUTPUTS:
        path = out.latest_path(name)
        rows.append((f"output:{name}", False, path is None or bool(count(name, fmt))))
    events = out.read("event_log")
    rows.append(("event_log_not_empty", True, bool(events is not None and events.limit(1).count())))
    d = RetailData(spark, data_dir)
    both = quality.key_overlap(d.train, d.holdout).first()["n_both"]
    rows.append(("id_overlap", True, bool(both and both > 0)))
    result = spark.createDataFrame(rows, "check string, required boolean, passed boolean")
    failed = [c for c, req, ok in rows if req and not ok]
    if strict and failed:
        raise RuntimeError(f"required stage checks failed: {failed}")
    return result


def run_stages_and_check(spark: SparkSession, data_dir: str,
                           output_root: str | None = None) -> DataFrame:
    """Run the feature, seasonal, persona and replay jobs into one folder, then check it."""
    root = output_root or default_output_root(spark)
    store = OutputStore(spark, root)
    run_feature_store_job(spark, data_dir, root)
    run_seasonal_feature_store_job(spark, data_dir, root)
    d = RetailData(spark, data_dir)
    save_model(store, d.model)
    run_persona_job(spark, data_dir, root)
    run_migration_replay_job(spark, data_dir, root)
    return check_stage_outputs(spark, data_dir, root)


# Registered query names: functions of (spark, data_dir).
def feature_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_feature_store_job(spark, data_dir)


def seasonal_feature_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_seasonal_feature_store_job(spark, data_dir)


def segmentation_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_segmentation_training_job(spark, data_dir)


def persona_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_persona_job(spark, data_dir)


def migration_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_migration_replay_job(spark, data_dir)


def business_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_business_value_job(spark, data_dir)


def stage_output_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_stages_and_check(spark, data_dir)


def segment_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A refresh in a folder of its own, on top of an earlier one that ended with the loads of the train period."""
    d = RetailData(spark, data_dir)
    root = f"{default_output_root(spark)}/segment_refresh/{uuid.uuid4().hex}"
    refresh_feature_state(d, OutputStore(spark, root), dt.datetime.combine(d.calendar.split_date, dt.time()))
    return run_segment_refresh_job(spark, data_dir, root)


def segment_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_segment_report_job(spark, data_dir)


def model_renewal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_model_renewal_job(spark, data_dir, f"{default_output_root(spark)}/model_renewal/{uuid.uuid4().hex}")


def churn_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_churn_forecast_job(spark, data_dir)


def brand_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_brand_recommendation_job(spark, data_dir)
