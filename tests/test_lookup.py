"""Lookups of single customers: answers and what they read."""

import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import lookup, value
from cohortlens.plans import jobs
from cohortlens.plans.migration_queries import Replay
from cohortlens.sources.outputs import OutputStore


@pytest.fixture(scope="module")
def replay(spark, sf0001):
    return Replay(spark, sf0001)


@pytest.fixture(scope="module")
def profiles(spark, sf0001):
    return jobs.write_customer_profiles(spark, sf0001, tempfile.mkdtemp(prefix="lookup-", dir="/tmp"))


def test_a_lookup_reads_matching_row_groups_only(spark):
    """Made-up profiles in row groups of some thousand rows."""
    rows = spark.range(200_000).select(F.sha2(F.col("id").cast("string"), 256).alias("customer_id"), F.rand(1).alias("monetary"))
    store = OutputStore(spark, tempfile.mkdtemp(prefix="groups-", dir="/tmp"))
    store.write(lookup.for_point_reads(rows), "profiles", options=lookup.LAYOUT | {"parquet.block.size": str(200_000)})
    table = store.read("profiles")
    wanted = [r.customer_id for r in rows.where("id IN (5, 77777)").collect()]
    found = table.where(F.col("customer_id").isin(wanted))
    plan = found._jdf.queryExecution().executedPlan()
    assert "PushedFilters: [In(customer_id" in plan.toString()
    assert found.count() == 2
    read = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(plan.collectLeaves())[0]
    found._jdf.queryExecution().executedPlan().executeCollect()
    assert 2 <= read.metrics().apply("numOutputRows").value() < 40_000
