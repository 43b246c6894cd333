"""Answering questions about single customers from a table laid out for point reads.

The table is sorted by customer, so each row group covers a narrow range of ids, and a
Bloom filter tells whether a row group holds an id at all. A lookup of a few customers
then reads a few row groups, however large the table is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import canonical_id, persona_name
from cohortlens.operators.value import churn_risk_flags

MIGRATIONS = "array<struct<date:date,ticket_id:string,from_cluster:int,to_cluster:int,direction:string,phase:string>>"

#: Options of the Parquet writer. Row groups are small, as a lookup reads whole ones.
LAYOUT = {"parquet.bloom.filter.enabled#customer_id": "true", "parquet.block.size": str(4 << 20)}

#: So many ids reach the Parquet reader one by one; of more, only their range would.
PUSHED_IDS = 10


def customer_profiles(scored: DataFrame, names: DataFrame, events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """What a lookup returns for each scored customer. ``campaigns`` is a playbook assignment, ``names`` the personas."""
    entry = F.struct("date", "ticket_id", "from_cluster", "to_cluster", "direction", "phase")
    moved = events.where("type = 'migration'").groupBy("customer_id").agg(F.sort_array(F.collect_list(entry)).cast(MIGRATIONS).alias("migrations"))
    key_figures = scored.select("customer_id", F.col("cluster").cast("int"), "monetary", "avg_basket", "frequency", "recency_days")
    out = (key_figures.join(churn_risk_flags(scored).select("customer_id", "at_risk"), "customer_id")
           .join(moved, "customer_id", "left").join(campaigns.select("customer_id", "campaigns"), "customer_id", "left")
           .join(F.broadcast(names), "cluster", "left"))  # one row for each segment
    return out.select("customer_id", "cluster", persona_name(F.col("name"), F.col("cluster")).alias("persona"), "monetary", "avg_basket", "frequency",
                      "recency_days", "at_risk", F.coalesce("migrations", F.array().cast(MIGRATIONS)).alias("migrations"),
                      F.element_at("migrations", -1)["direction"].alias("last_direction"), "campaigns")


def for_point_reads(profiles: DataFrame) -> DataFrame:
    """Sort by customer over all files. To be written with the options in ``LAYOUT``."""
    return profiles.repartitionByRange("customer_id").sortWithinPartitions("customer_id")


def answer(profiles: DataFrame, requests: DataFrame) -> DataFrame:
    """One row for each ``requested_id`` text, in whatever way it writes the customer's id."""
    asked = requests.select("requested_id", canonical_id("requested_id").alias("customer_id"))
    found = profiles.withColumn("found", F.lit(True))
    answers = [c for c in profiles.columns if c != "customer_id"]
    return asked.join(found, "customer_id", "left").select("requested_id", "customer_id", F.coalesce("found", F.lit(False)).alias("found"), *answers)


def look_up(profiles: DataFrame, card_codes: Sequence[str]) -> DataFrame:
    """Answers for a few customers, read from the stored table by their ids."""
    spark = profiles.sparkSession
    requests = spark.createDataFrame([(code,) for code in dict.fromkeys(card_codes)], "requested_id string")
    ids = sorted({row[0] for row in requests.select(canonical_id("requested_id")).collect() if row[0] is not None})
    groups = [ids[at:at + PUSHED_IDS] for at in range(0, len(ids), PUSHED_IDS)] or [[]]
    near = profiles.where(F.col("customer_id").isin(groups[0]))
    for group in groups[1:]:
        near = near.unionByName(profiles.where(F.col("customer_id").isin(group)))
    return answer(near, requests)
