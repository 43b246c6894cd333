"""Edge values of cleaning, binning and scoring, job outputs on URI folders, and plans for hot customers."""

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import raw_lines

from cohortlens.functions.columns import canonical_id
from cohortlens.operators import explore, quality, scan
from cohortlens.operators.clustering import SegmentModel, hash_sample
from cohortlens.operators.phases import phase_columns, phase_rows
from cohortlens.plans import jobs
from cohortlens.sources import tables
from cohortlens.sources.outputs import OutputStore


def test_ids_keep_long_fractions_and_lose_all_white_space(spark):
    cases = {"\t42 \n": "42", "123456789012345678901.5": "123456789012345678901.5", "123456789012345678901.0": "123456789012345678901",
             "-8.170680123456789E+18": "-8170680123456789000", "007.0": "7", "1.5": "1.5", "AB 1": "AB 1",
             "1e-30": "1e-30", "0" * 5 + "123456789" * 5: "123456789" * 5, "5000e-3": "5", "+0.0": "0", "-0": "0", "-12.50e1": "-125", ".5e1": "5",
             "1e2147483647": "1e2147483647", "1e99999999999": "1e99999999999", "-0010": "-10", "": "", "1.": "1"}
    rows = spark.createDataFrame([(k,) for k in cases], "v string").select("v", canonical_id("v").alias("id")).collect()
    assert {r.v: r.id for r in rows} == cases


def test_inner_edges_belong_to_the_upper_bin(spark):
    store = spark.range(393).selectExpr("CAST(id AS double) AS monetary")
    rows = explore.feature_histogram(store, ["monetary"], clip_quantile=1.0).collect()
    counts = np.histogram(np.arange(393.0), bins=20)[0]
    edges = [392 * k / 20 for k in range(21)]
    expected = [sum(lo <= v < hi for v in range(393)) for lo, hi in zip(edges, edges[1:])]
    expected[-1] += 1
    assert [r.n_customers for r in sorted(rows, key=lambda r: r.bin)] == expected and sum(counts) == 393


def test_bounded_distributions(spark):
    values = [(-900.0, 1), (-200.0, 2), (0.0, 8), (6.6, 9), (200.0, 12), (1e6, 1), (-0.0000001, 3)]
    rows = explore.bounded_distributions(spark.createDataFrame(values, "trend_spend_monthly double, unique_categories long")).collect()
    trends = {r.bin: r.n_customers for r in rows if r.feature == "trend_spend_monthly"}
    assert len(trends) == 60 and {b: n for b, n in trends.items() if n} == {1: 2, 31: 3, 60: 2}
    assert {r.bin: r.n_customers for r in rows if r.feature == "unique_categories"} == {1: 2, 2: 1, 3: 1, 8: 3}


def test_any_number_of_phases(spark):
    start = dt.date(2025, 1, 1)
    days = [(f"p{i}", start + dt.timedelta(i), start + dt.timedelta(i), False, False) for i in range(65)]
    phases = phase_rows(spark.createDataFrame(days, tables.PHASE_SCHEMA))
    dates = spark.createDataFrame([(d[1],) for d in days], "d date")
    assert [r[0] for r in dates.select(phase_columns(phases, F.col("d"))["phase"]).orderBy("d").collect()] == [d[0] for d in days]


def test_jobs_return_their_rows_from_a_uri_folder(spark, sf0001):
    root = "file://" + tempfile.mkdtemp(prefix="uri-outputs-")
    assert jobs.run_persona_job(spark, sf0001, root).count() > 0
    assert jobs.run_migration_replay_job(spark, sf0001, root).count() > 0
    assert OutputStore(spark, root).read("never_written") is None


def test_windows_are_dealt_out_by_their_full_key(spark):
    """A join leaves rows partitioned by customer; a heavy customer must still spread over tasks."""
    tickets = spark.range(100).selectExpr("CAST(id % 2 AS string) AS customer_id", "id % 5 AS day", "id AS ticket", "1 AS v")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = tickets.join(spark.createDataFrame([("0", 1), ("1", 2)], "customer_id string, seed int"), "customer_id")
        out = scan.running_totals(joined, "customer_id", ["day"], ["ticket"], {"total": F.col("v")})
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert out.agg(F.max("total")).first()[0] == 50
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    window = plan[plan.index("Window"):]
    assert "hashpartitioning(customer_id" in window and "day" in window[window.index("hashpartitioning("):].split(")")[0]


def test_hash_sample_is_the_smallest_hashes(spark):
    people = spark.range(20_000).selectExpr("CAST(id AS string) AS customer_id")
    plain = people.orderBy(F.xxhash64(F.lit(42), "customer_id"), "customer_id").limit(500)
    assert hash_sample(people, 500).collect() == plain.collect()


def test_csv_import_equals_the_typed_table(spark):
    # Field values made up to hold every character that a CSV file must quote.
    lines = raw_lines(spark, [{"ticket_id": "1", "brand": 'A "quoted", name\\ é'}, {"ticket_id": "2", "brand": "two\nlines", "discount": None},
                              {"ticket_id": "3", "card_code": " 9007199254740993 ", "store_city": "NA"}, {"ticket_id": "4", "txn_date": "13/45/2025"}])
    folder = "file://" + tempfile.mkdtemp(prefix="csv-")
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    lines.where("ticket_id < 3").coalesce(1).write.options(**options).csv(f"{folder}/a")
    lines.where("ticket_id >= 3").select(*reversed(lines.columns)).coalesce(1).write.options(**options).mode("append").csv(f"{folder}/a")
    got = quality.clean_transactions(tables.read_csv_lines(spark, f"{folder}/a"))
    assert sorted(map(str, got.collect())) == sorted(map(str, quality.clean_transactions(lines).collect()))
    # The number of jobs does not grow with the number of files, and files without line breaks can be split.
    group = spark.sparkContext.statusTracker()
    jobs_of = {}
    for name, files in (("few", 2), ("many", 9)):
        lines.where("ticket_id <> 2").repartition(files).write.options(**options).csv(f"{folder}/with space {name}")
        spark.sparkContext.setJobGroup(name, name)
        read = tables.read_csv_lines(spark, f"{folder}/with space {name}")
        jobs_of[name] = len(group.getJobIdsForGroup(name))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert read.count() == 3
    assert jobs_of["few"] == jobs_of["many"]
    lines.drop("card_code").write.options(**options).mode("append").csv(f"{folder}/a")
    with pytest.raises(tables.MissingColumnError):
        tables.read_csv_lines(spark, f"{folder}/a")
