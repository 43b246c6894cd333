"""Shared inputs of the queries: the tables of one data folder, read once per plan."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cohortlens.config import ATTRIBUTES, Calendar
from cohortlens.functions.runtime import keep_columns, materialize, spread
from cohortlens.operators import clustering, quality
from cohortlens.operators.features import customer_feature_store
from cohortlens.sources import tables


class RetailData:
    """Lazy views over the tables in ``data_dir``.

    Each property builds its DataFrame once, so one query plan reuses the same
    logical sub-plans (and Spark can reuse their exchanges). With ``keep_lines`` the clean
    lines are parsed once and kept, for queries that go through them several times: ``purchases``
    with the columns that features and replay read, ``clean`` with all.
    """

    def __init__(self, spark: SparkSession, data_dir: str, calendar: Calendar | None = None, keep_lines: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.calendar = calendar or Calendar()
        self.keep_lines = keep_lines

    def path(self, name: str) -> str:
        return tables.table_path(self.data_dir, name)

    @cached_property
    def raw(self) -> DataFrame:
        """Raw lines exactly as stored (declared schema, dates still text)."""
        return spread(tables.read_raw_lines(self.spark, self.path("purchase_lines")))

    @cached_property
    def clean(self) -> DataFrame:
        clean = quality.clean_transactions(self.raw)
        return keep_columns(clean) if self.keep_lines else clean

    @cached_property
    def purchases(self) -> DataFrame:
        """The clean lines with what was bought when, without the customers' attributes."""
        if not self.keep_lines or "clean" in self.__dict__:  # nothing to keep, or all columns are kept already
            return self.clean.select(*quality.PURCHASE_COLUMNS)
        return keep_columns(quality.clean_transactions(self.raw).select(*quality.PURCHASE_COLUMNS))

    @cached_property
    def train(self) -> DataFrame:
        return quality.train_lines(self.clean, self.calendar.split_date)

    @cached_property
    def holdout(self) -> DataFrame:
        return quality.holdout_lines(self.clean, self.calendar.split_date,
                                     self.calendar.holdout_end)

    @cached_property
    def train_store(self) -> DataFrame:
        """Train-period feature store, materialised once: most queries read it repeatedly."""
        return materialize(customer_feature_store(self.train, self.calendar.as_of))

    @cached_property
    def train_features(self) -> DataFrame:
        """The features of the train store, without the customers' attributes: all that the model reads."""
        if "train_store" in self.__dict__:  # computed already
            return self.train_store.drop(*ATTRIBUTES)
        train = quality.train_lines(self.purchases, self.calendar.split_date)
        return customer_feature_store(train, self.calendar.as_of, with_attributes=False)

    @cached_property
    def phases(self) -> DataFrame:
        return tables.read_phases(self.spark, self.path("replay_phases"))

    @cached_property
    def scaler(self) -> DataFrame:
        return tables.read_scaler(self.spark, self.path("scaler_params"))

    @cached_property
    def centroids(self) -> DataFrame:
        return tables.read_centroids(self.spark, self.path("segment_centroids"))

    @cached_property
    def persona_names(self) -> DataFrame:
        return tables.read_persona_names(self.spark, self.path("persona_names"))

    @cached_property
    def crm_actions(self) -> DataFrame:
        return tables.read_crm_actions(self.spark, self.path("crm_actions"))

    @cached_property
    def playbook(self) -> DataFrame:
        return tables.read_playbook(self.spark, self.path("campaign_playbook"))

    @cached_property
    def model(self) -> clustering.SegmentModel:
        """The frozen segmentation model (checked, model-sized)."""
        return clustering.load_segment_model(self.scaler, self.centroids)

    @cached_property
    def scored_store(self) -> DataFrame:
        """Train feature store with the frozen model's ``cluster``."""
        return materialize(clustering.score_store(self.train_store, self.model))

    @cached_property
    def scored_features(self) -> DataFrame:
        """The train features with the frozen model's ``cluster``."""
        return materialize(clustering.score_store(self.train_features, self.model))

    @cached_property
    def vectors(self) -> DataFrame:
        """Standardised train store with cluster and distance under the frozen model.

        Quality measures read it several times, so it is materialised once.
        """
        return materialize(clustering.scored_vectors(self.train_store, self.model))
