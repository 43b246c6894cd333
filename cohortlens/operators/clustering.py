"""Segmentation model: standardisation, scoring and cluster-quality measures.

The model is two small tables: ``scaler(position, feature, mean, scale)`` and
``centroids(cluster, center array<double>)``. Both are model-sized (one row
per feature and per cluster), so they are read once on the driver and inlined
into column expressions: scoring a customer is plain arithmetic inside whole-
stage code generation, with no join and no Python on executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

from cohortlens.config import MODEL_FEATURES
from cohortlens.functions.runtime import ship_by_value

ship_by_value(__name__)


class ModelError(ValueError):
    """The segmentation model is missing, empty or inconsistent."""


@dataclass(frozen=True)
class Scaler:
    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(i, f, float(m), float(s))
                for i, (f, m, s) in enumerate(zip(self.features, self.means, self.scales))]
        return spark.createDataFrame(rows, "position int, feature string, mean double, scale double")


@dataclass(frozen=True)
class SegmentModel:
    scaler: Scaler
    clusters: tuple[int, ...]
    centers: tuple[tuple[float, ...], ...]

    @property
    def k(self) -> int:
        return len(self.clusters)

    def centroid_table(self, spark: SparkSession) -> DataFrame:
        rows = [(int(c), [float(v) for v in center])
                for c, center in zip(self.clusters, self.centers)]
        return spark.createDataFrame(rows, "cluster int, center array<double>")


def scaler_from_table(scaler: DataFrame) -> Scaler:
    rows = sorted(scaler.select("position", "feature", "mean", "scale").collect(),
                  key=lambda r: r["position"])
    if not rows:
        raise ModelError("scaler table is empty")
    positions = [r["position"] for r in rows]
    if positions != list(range(len(rows))):
        raise ModelError(f"scaler positions are not 0..{len(rows) - 1}: {positions}")
    for r in rows:
        if r["scale"] is None or not r["scale"] > 0 or r["mean"] is None:
            raise ModelError(f"invalid mean or scale at position {r['position']}")
    return Scaler(tuple(r["feature"] for r in rows), tuple(float(r["mean"]) for r in rows),
                  tuple(float(r["scale"]) for r in rows))


def load_segment_model(scaler: DataFrame | None, centroids: DataFrame | None) -> SegmentModel:
    """Read and check the two model tables; raise ``ModelError`` if they disagree."""
    if scaler is None or centroids is None:
        raise ModelError("both the scaler and the centroids are required")
    sc = scaler_from_table(scaler)
    rows = sorted(centroids.select("cluster", "center").collect(), key=lambda r: r["cluster"])
    if not rows:
        raise ModelError("centroid table is empty")
    n = len(sc.features)
    for r in rows:
        if r["center"] is None or len(r["center"]) != n:
            raise ModelError(f"center of cluster {r['cluster']} does not have {n} values")
    return SegmentModel(sc, tuple(int(r["cluster"]) for r in rows),
                        tuple(tuple(float(v) for v in r["center"]) for r in rows))


def model_long_table(model: SegmentModel, spark: SparkSession) -> DataFrame:
    """One row per ``(cluster, position)`` with the scaler values and the center value."""
    sc = model.scaler
    rows = [(c, i, sc.features[i], sc.means[i], sc.scales[i], center[i])
            for c, center in zip(model.clusters, model.centers) for i in range(len(sc.features))]
    return spark.createDataFrame(rows, "cluster int, position int, feature string, mean double, "
                                       "scale double, center_value double")


def feature_value(name: str) -> Column:
    """A model input: the store column as double, null counting 0."""
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0))


def fit_scaler(store: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> Scaler:
    """Mean and population std of each feature (std 0 becomes scale 1)."""
    aggs = []
    for i, f in enumerate(features):
        aggs += [F.avg(feature_value(f)).alias(f"m{i}"), F.stddev_pop(feature_value(f)).alias(f"s{i}")]
    row = store.agg(*aggs).first()
    means, scales = [], []
    for i in range(len(features)):
        m, s = row[f"m{i}"], row[f"s{i}"]
        means.append(float(m) if m is not None else 0.0)
        scales.append(float(s) if s is not None and s > 0 else 1.0)
    return Scaler(tuple(features), tuple(means), tuple(scales))


def scaled_columns(scaler: Scaler) -> list[Column]:
    return [(feature_value(f) - F.lit(m)) / F.lit(s)
            for f, m, s in zip(scaler.features, scaler.means, scaler.scales)]


def standardize(store: DataFrame, scaler: Scaler, keep: Sequence[str] = ()) -> DataFrame:
    """``customer_id`` and the ``scaled`` vector in position order."""
    return store.select("customer_id", *keep, F.array(*scaled_columns(scaler)).alias("scaled"))


def _z(i: int) -> Column:
    return F.col("scaled")[i]


def nearest_center(z: Sequence[Column], clusters: Sequence[int],
                   centers: Sequence[Sequence[float]]) -> Column:
    """``struct(d2, cluster)`` of the nearest center; ties go to the lowest id."""
    entries = []
    for c, center in zip(clusters, centers):
        d2 = None
        for zi, ci in zip(z, center):
            term = (zi - F.lit(ci)) * (zi - F.lit(ci))
            d2 = term if d2 is None else d2 + term
        entries.append(F.struct(d2.alias("d2"), F.lit(int(c)).alias("cluster")))
    return F.array_min(F.array(*entries))


def assign_scaled(scaled: DataFrame, model: SegmentModel) -> DataFrame:
    """Add ``cluster`` and ``distance`` to rows carrying a ``scaled`` vector."""
    n = len(model.scaler.features)
    best = nearest_center([_z(i) for i in range(n)], model.clusters, model.centers)
    return (scaled.withColumn("__best", best)
            .withColumns({"cluster": F.col("__best.cluster"),
                          "distance": F.sqrt(F.col("__best.d2"))})
            .drop("__best"))


def assign_segments(store: DataFrame, model: SegmentModel) -> DataFrame:
    """Nearest frozen centroid per customer, with the Euclidean distance to it."""
    z = standardize(store, model.scaler)
    return assign_scaled(z, model).select("customer_id", "cluster", "distance")


def score_store(store: DataFrame, model: SegmentModel) -> DataFrame:
    """The feature store with its ``cluster`` column."""
    z = scaled_columns(model.scaler)
    best = nearest_center(z, model.clusters, model.centers)
    return store.withColumn("cluster", best.getField("cluster"))


def scored_vectors(store: DataFrame, model: SegmentModel) -> DataFrame:
    """``customer_id``, ``scaled``, ``cluster`` and ``distance`` for quality measures."""
    return assign_scaled(standardize(store, model.scaler), model)


def cluster_inertia(assigned: DataFrame) -> DataFrame:
    """Customers and summed squared distance per cluster, plus a total row."""
    return (assigned.rollup("cluster")
            .agg(F.count(F.lit(1)).alias("n_customers"),
                 F.sum(F.col("distance") * F.col("distance")).alias("inertia"))
            .select(F.col("cluster").cast("int"), "n_customers", "inertia"))


def label_means(vectors: DataFrame, n_dims: int) -> dict[int, tuple[int, np.ndarray]]:
    """Member count and mean vector of each cluster (model-sized, collected)."""
    rows = vectors.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(_z(i)).alias(f"m{i}") for i in range(n_dims)]
    ).collect()
    return {int(r["cluster"]): (int(r["n"]), np.array([r[f"m{i}"] for i in range(n_dims)]))
            for r in rows}


def _per_cluster(means: dict[int, tuple[int, np.ndarray]], i: int) -> Column:
    expr = None
    for c, (_, mu) in means.items():
        expr = (F.when(F.col("cluster") == c, F.lit(float(mu[i]))) if expr is None
                else expr.when(F.col("cluster") == c, F.lit(float(mu[i]))))
    return expr


def _sq_to_label_mean(means, n_dims: int) -> Column:
    total = None
    for i in range(n_dims):
        d = _z(i) - _per_cluster(means, i)
        total = d * d if total is None else total + d * d
    return total


def _vector_dims(vectors: DataFrame) -> int:
    row = vectors.select(F.size("scaled").alias("n")).first()
    return int(row["n"]) if row else 0


def calinski_harabasz_value(vectors: DataFrame, n_dims: int | None = None):
    n_dims = n_dims if n_dims is not None else _vector_dims(vectors)
    means = label_means(vectors, n_dims)
    n = sum(c for c, _ in means.values())
    k = len(means)
    if k < 2 or n == 0:
        return None, n, k
    overall = sum(c * mu for c, mu in means.values()) / n
    between = float(sum(c * float(np.sum((mu - overall) ** 2)) for c, mu in means.values()))
    within = vectors.select(F.sum(_sq_to_label_mean(means, n_dims))).first()[0] or 0.0
    if within == 0 or n == k:
        return None, n, k
    return (between / (k - 1)) / (within / (n - k)), n, k


def calinski_harabasz(vectors: DataFrame) -> DataFrame:
    """Between/within dispersion ratio using label means (not model centers)."""
    value, n, k = calinski_harabasz_value(vectors)
    return vectors.sparkSession.createDataFrame(
        [(value, n, k)], "calinski_harabasz double, n_customers bigint, n_clusters bigint")


def davies_bouldin_value(vectors: DataFrame, n_dims: int | None = None):
    n_dims = n_dims if n_dims is not None else _vector_dims(vectors)
    means = label_means(vectors, n_dims)
    if len(means) < 2:
        return None
    spread = {int(r["cluster"]): float(r["s"]) for r in vectors.groupBy("cluster").agg(
        F.avg(F.sqrt(_sq_to_label_mean(means, n_dims))).alias("s")).collect()}
    ids = sorted(means)
    worst = []
    for i in ids:
        ratios = []
        for j in ids:
            if i == j:
                continue
            d = float(np.sqrt(np.sum((means[i][1] - means[j][1]) ** 2)))
            ratios.append((spread[i] + spread[j]) / d if d > 0 else math.inf)
        worst.append(max(ratios))
    return float(np.mean(worst))


def davies_bouldin(vectors: DataFrame) -> DataFrame:
    """Mean over clusters of the worst (s_i + s_j) / d(c_i, c_j)."""
    return vectors.sparkSession.createDataFrame([(davies_bouldin_value(vectors),)],
                                                "davies_bouldin double")


def hash_sample(df: DataFrame, size: int, seed: int = 42, key: str = "customer_id") -> DataFrame:
    """A uniform sample of ``size`` rows: the smallest seeded hashes of the key.

    Deterministic and independent of partitioning. Hashes above a bound under
    which ``size`` rows are expected (with a margin of ten standard deviations) are left out
    before the sort, so that tasks pass on little more than the sample.
    """
    share = min(1.0, (size + 10 * size ** 0.5 + 10) / max(1, df.count()))
    h = F.xxhash64(F.lit(seed), F.col(key))
    near = df.withColumn("__h", h).where(F.col("__h") <= min(2**63 - 1, int(share * 2**64) - 2**63))
    return near.orderBy("__h", key).limit(size).drop("__h")


def _silhouette_scores(sample: np.ndarray, labels: np.ndarray):
    """Closure computing silhouette values of a batch against the whole sample."""
    ids = np.unique(labels)
    onehot = (labels[:, None] == ids[None, :]).astype(np.float64)
    counts = onehot.sum(axis=0)
    sq = np.einsum("ij,ij->i", sample, sample)

    def score(batch: pd.DataFrame) -> pd.DataFrame:
        y = np.stack(batch["scaled"].to_numpy()).astype(np.float64)
        lab = batch["cluster"].to_numpy()
        d2 = (np.einsum("ij,ij->i", y, y)[:, None] + sq[None, :] - 2.0 * y @ sample.T)
        dist = np.sqrt(np.maximum(d2, 0.0))
        sums = dist @ onehot
        own = (lab[:, None] == ids[None, :])
        own_n = counts[None, :] - 1.0
        a = np.where(own, sums / np.maximum(own_n, 1.0), np.inf).min(axis=1)
        other = np.where(own, np.inf, sums / counts[None, :])
        b = other.min(axis=1) if len(ids) > 1 else np.zeros(len(y))
        alone = (own * (counts[None, :] <= 1)).any(axis=1)
        denom = np.maximum(a, b)
        s = np.where(alone | (denom == 0) | (len(ids) < 2), 0.0, (b - a) / np.where(denom == 0, 1, denom))
        return pd.DataFrame({"s": s})

    return score


def silhouette(vectors: DataFrame, sample_size: int = 10000, seed: int = 42,
               partitions: int = 8) -> DataFrame:
    """Mean Euclidean silhouette estimated on a seeded uniform customer sample.

    Both sides come from the sample, whose size is bounded by ``sample_size``:
    it is broadcast to the executors and each task scores its share of the
    sample rows with NumPy, so no pairwise rows are materialised.
    """
    spark = vectors.sparkSession
    sample = hash_sample(vectors.select("customer_id", "scaled", "cluster"), sample_size, seed)
    local = sample.select("scaled", "cluster").collect()
    n = len(local)
    if n == 0:
        return spark.createDataFrame([(None, 0)], "silhouette double, n_used bigint")
    mat = np.array([r["scaled"] for r in local], dtype=np.float64)
    labels = np.array([r["cluster"] for r in local])
    bc = spark.sparkContext.broadcast((mat, labels))

    def run(batches):
        m, lab = bc.value
        fn = _silhouette_scores(m, lab)
        for b in batches:
            yield fn(b)

    scores = sample.repartition(partitions).mapInPandas(run, "s double")
    return scores.agg(F.avg("s").alias("silhouette"), F.count(F.lit(1)).alias("n_used"))


def validation_report(vectors: DataFrame, sample_size: int = 10000, seed: int = 42) -> DataFrame:
    """One row: silhouette, Calinski-Harabasz, Davies-Bouldin, counts, sizes and shares."""
    n_dims = _vector_dims(vectors)
    ch, n, k = calinski_harabasz_value(vectors, n_dims)
    db = davies_bouldin_value(vectors, n_dims)
    sil = silhouette(vectors, sample_size, seed).first()
    sizes = vectors.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    maps = sizes.agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("cluster").cast("int"), "n"))).alias("sizes"),
        F.map_from_entries(F.collect_list(F.struct(
            F.col("cluster").cast("int"),
            F.lit(100.0) * F.col("n") / F.lit(max(n, 1))))).alias("shares"))
    return maps.select(
        F.lit(sil["silhouette"]).cast("double").alias("silhouette"), F.lit(ch).cast("double").alias("calinski_harabasz"),
        F.lit(db).cast("double").alias("davies_bouldin"),
        F.lit(k).cast("bigint").alias("n_clusters"), F.lit(n).cast("bigint").alias("n_samples"),
        "sizes", "shares")


def segment_distribution(scored: DataFrame) -> DataFrame:
    """Customers and revenue per cluster with shares and a rank by size."""
    per = scored.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_customers"),
                                        F.sum("monetary").alias("revenue"))
    totals = scored.agg(F.struct(F.count(F.lit(1)).alias("n"),
                                 F.sum("monetary").alias("rev"))).scalar()
    w = Window.orderBy(F.desc("n_customers"), "cluster")  # one row per cluster
    return per.select(
        F.col("cluster").cast("int"), "n_customers",
        (F.lit(100.0) * F.col("n_customers") / totals.getField("n")).alias("pct_customers"),
        "revenue",
        (F.lit(100.0) * F.try_divide(F.col("revenue"),
                                     F.when(totals.getField("rev") != 0, totals.getField("rev"))))
        .alias("pct_revenue"),
        F.row_number().over(w).alias("rank"))


def adjusted_rand_index(df: DataFrame, a: str, b: str) -> DataFrame:
    """Chance-corrected agreement between two labelings of the same rows.

    The contingency table is aggregated once; cell counts, row sums and
    column sums are tagged, unioned and reduced in a single aggregate, so the
    contingency exchange is reused rather than recomputed.
    """
    def comb(c):
        return c.cast("double") * (c.cast("double") - 1.0) / 2.0

    cont = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("c"))
    parts = (cont.select(F.lit(0).alias("tag"), "c")
             .unionByName(cont.groupBy(a).agg(F.sum("c").alias("c")).select(F.lit(1).alias("tag"), "c"))
             .unionByName(cont.groupBy(b).agg(F.sum("c").alias("c")).select(F.lit(2).alias("tag"), "c")))
    sums = parts.agg(
        F.sum(F.when(F.col("tag") == 0, comb(F.col("c")))).alias("index"),
        F.sum(F.when(F.col("tag") == 1, comb(F.col("c")))).alias("rows"),
        F.sum(F.when(F.col("tag") == 2, comb(F.col("c")))).alias("cols"),
        F.sum(F.when(F.col("tag") == 0, F.col("c"))).alias("n"))
    expected = F.try_divide(F.col("rows") * F.col("cols"),
                            F.when(comb(F.col("n")) != 0, comb(F.col("n"))))
    mx = (F.col("rows") + F.col("cols")) / 2.0
    ari = F.when(mx == expected, F.lit(1.0)).otherwise(
        F.try_divide(F.col("index") - expected, mx - expected))
    return sums.select(ari.alias("ari"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n_customers"))
