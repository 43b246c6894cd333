"""Continuous segment-migration detection over a stream of purchase lines.

Lines arrive in warehouse-load order; some receipts arrive weeks late. A late receipt
changes every later profile of its customer, so events can be withdrawn again. The stream
therefore writes a change log: each load day inserts events and retracts others, and at
any time inserts minus retracts are what the batch replay gives for the lines so far.

Spark's state store keeps each customer's replayed purchases, in blocks of customers (see
``profiles``), and a micro-batch replays only customers with new lines. What is the same for all of them is
fixed when the stream starts: the model, the replay phases, the seasonality index, and
the customers' starting state, which Spark loads before the first micro-batch.

The change log is written by Spark's file sink, whose own log keeps a micro-batch from
being written twice. After a stop, the checkpoint resumes where the last finished
micro-batch ended. State and log lie under the caller's folder, which on a cluster must be
shared storage.

One task replays a block, all its customers at once. It holds the replayed lines of those
with new purchases in memory, and goes through them once for each load day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlens.config import REPLAY_ONLINE_MARKERS
from cohortlens.functions.columns import contains_any
from cohortlens.functions.runtime import ship_by_value
from cohortlens.operators import migration, quality
from cohortlens.operators.clustering import SegmentModel
from cohortlens.operators.phases import phase_rows
from cohortlens.sources.tables import RAW_LINE_SCHEMA
from cohortlens.streaming import profiles

STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
EVENT = [c for c in migration.EVENT_COLUMNS]
EPOCH = dt.date(1970, 1, 1)

#: Blocks of customers that share a state. A stream must keep the number with which it began.
BLOCKS = 128


class MigrationStream:
    """A restartable stream that keeps the event log of the replay up to date.

    ``seed`` is the table of ``migration.seed_features``; ``index`` has one
    ``seasonality_index`` for each ``month``.
    """

    def __init__(self, spark: SparkSession, phases: DataFrame, seed: DataFrame, model: SegmentModel, index: DataFrame, state_dir: str):
        self.spark = spark
        self.phases = phases
        self.phase_rows = phase_rows(phases)
        self.seed = seed
        self.model = model
        self.index = index
        self.state = state_dir.rstrip("/")

    def start(self, source_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
        """Read raw line files from ``source_dir`` in order of arrival and append to the change log.

        With ``available_now`` the query ends once all present files are consumed.
        """
        reader = self.spark.readStream.schema(RAW_LINE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        ship_by_value(profiles.__name__)
        self.spark.conf.set(STORE_CONF, STORE)
        writer = (self._changes(reader.parquet(source_dir)).writeStream.format("parquet")
                  .option("path", f"{self.state}/changes").option("checkpointLocation", f"{self.state}/checkpoint"))
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def _changes(self, raw: DataFrame) -> DataFrame:
        lines = migration.replay_amounts(migration.phase_lines(quality.clean_transactions(raw), self.phases), self.index)
        sc = self.model.scaler
        block = F.pmod(F.xxhash64("customer_id"), F.lit(BLOCKS)).cast("int").alias("block")
        lines = lines.select(
            block, "customer_id", "ticket_id", "line_no", "phase_order", "amount", "discount",
            contains_any("channel", REPLAY_ONLINE_MARKERS).cast("double").alias("online"),
            F.unix_date("txn_date").alias("day"), F.unix_date(F.to_date("loaded_at")).alias("load_day"))
        start = self.seed.select(block, "customer_id", *sc.features, F.col("seed_cluster").cast("int"))
        start = start.groupBy("block").applyInPandas(profiles.pack_block, "block int, rows binary")
        replay = profiles.CustomerReplay(sc.features, sc.means, sc.scales, self.model.clusters, self.model.centers,
                                         [(r["end_date"] - EPOCH).days for r in self.phase_rows], [bool(r["emit_new_customers"]) for r in self.phase_rows])
        return lines.groupBy("block").transformWithStateInPandas(
            replay, profiles.CHANGE_SCHEMA, "Append", "None", initialState=start.groupBy("block"))

    def _log(self) -> DataFrame:
        """The raw change log; empty before the first micro-batch."""
        try:
            return self.spark.read.schema(profiles.CHANGE_SCHEMA).parquet(f"{self.state}/changes")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return self.spark.createDataFrame([], profiles.CHANGE_SCHEMA)
            raise

    def _events(self) -> DataFrame:
        log = self._log().where("change != 'segment'")
        names = F.element_at(F.array(*[F.lit(r["phase"]) for r in self.phase_rows]), F.col("phase_order"))
        new = F.col("from_cluster").isNull()
        return log.select(
            F.date_from_unix_date("load_day").alias("load_date"), F.when(F.col("change") == "insert", 1).otherwise(-1).alias("n"),
            "customer_id", "ticket_id", F.date_from_unix_date("day").alias("date"), "from_cluster", "to_cluster",
            F.when(new, F.lit("new_client")).otherwise(migration.direction(F.col("from_cluster"), F.col("to_cluster"))).alias("direction"),
            names.alias("phase"), F.when(new, F.lit("new_client_assignment")).otherwise(F.lit("migration")).alias("type"))

    def changes(self) -> DataFrame:
        """Events inserted and retracted by each load day.

        A load day can be spread over several micro-batches; what one of them inserts and
        another takes back doesn't count.
        """
        net = self._events().groupBy("load_date", *EVENT).agg(F.sum("n").alias("n")).where("n != 0")
        return net.select("load_date", F.when(F.col("n") > 0, F.lit("insert")).otherwise(F.lit("retract")).alias("change"), *EVENT)

    def events(self) -> DataFrame:
        """The event log as of the lines consumed so far."""
        return self._events().groupBy(*EVENT).agg(F.sum("n").alias("n")).where("n > 0").select(*EVENT)

    def current_segments(self) -> DataFrame:
        """customer_id and cluster of every customer; those without new purchases keep their starting segment."""
        latest = (self._log().where("change = 'segment'").groupBy("customer_id").agg(F.max_by("to_cluster", "version").alias("latest")))
        return self.seed.select("customer_id", "seed_cluster").join(latest, "customer_id", "full_outer").select(
            "customer_id", F.coalesce("latest", "seed_cluster").cast("int").alias("cluster"))
