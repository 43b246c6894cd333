"""Exploratory analytics over clean lines and the customer feature store.

Grouped statistics, top-k rankings and correlations. Rankings use a
window over an already aggregated table (one row per channel, category,
brand or feature pair), never over raw lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import MODEL_FEATURES
from cohortlens.functions.columns import pct, ratio
from cohortlens.operators.stats import exact_percentiles


def _long(df: DataFrame, cols: Sequence[str], name: str = "feature",
          value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    return df.select(*keep, F.inline(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols])))


def describe_features(store: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Count, mean, sample std, min, quartiles (linear interpolation), max and cv per feature."""
    long = _long(store, features).filter(F.col("value").isNotNull())
    basic = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    q = (exact_percentiles(long, "value", [0.25, 0.5, 0.75], ["feature"])
         .groupBy("feature").pivot("prob", [0.25, 0.5, 0.75]).agg(F.first("value")))
    q = q.toDF("feature", "p25", "p50", "p75")
    return (basic.join(q, "feature", "left")
            .select("feature", "n", "mean", "std", "min", "p25", "p50", "p75", "max",
                    ratio(F.col("std"), F.col("mean"), None).alias("cv")))


def feature_histogram(store: DataFrame, features: Sequence[str] = (
        "monetary", "frequency", "avg_basket", "curiosity_score"), bins: int = 20,
        clip_quantile: float = 0.99) -> DataFrame:
    """Equal-width histograms after clipping at a percentile, with clipped mean and median."""
    long = _long(store, features).filter(F.col("value").isNotNull())
    caps = exact_percentiles(long, "value", [clip_quantile], ["feature"]).select(
        "feature", F.col("value").alias("__cap"))
    clipped = (long.join(F.broadcast(caps), "feature", "inner")  # one row per feature
               .select("feature", F.least("value", "__cap").alias("value")))
    spans = clipped.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                                           F.avg("value").alias("clipped_mean"))
    med = exact_percentiles(clipped, "value", [0.5], ["feature"]).select(
        "feature", F.col("value").alias("clipped_median"))
    span = F.col("hi") - F.col("lo")

    def edge(number: Column) -> Column:
        return F.col("lo") + span * number / F.lit(bins)

    binned = (clipped.join(F.broadcast(spans), "feature", "inner")
              .withColumn("bin", F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
                  # Multiplied first, so that a value on an inner edge lands in the upper bin.
                  F.least(F.floor((F.col("value") - F.col("lo")) * F.lit(bins) / span).cast("int") + 1,
                          F.lit(bins))))
              .groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n_customers")))
    grid = spans.join(med, "feature", "left").select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(binned, ["feature", "bin"], "left")
            .select("feature", "bin", edge(F.col("bin") - 1).alias("bin_low"), edge(F.col("bin")).alias("bin_high"),
                    F.coalesce("n_customers", F.lit(0)).cast("bigint").alias("n_customers"),
                    "clipped_mean", "clipped_median"))


def bounded_distributions(store: DataFrame, trend_bound: float = 200.0, trend_bins: int = 60,
                          most_categories: int = 8) -> DataFrame:
    """Customers by spend trend in equal bins between fixed bounds, and by number of categories up to a cap.

    Trends outside the bounds count in the outer bins; empty bins have 0 customers.
    """
    trend = F.greatest(F.lit(-trend_bound), F.least(F.lit(trend_bound), F.round("trend_spend_monthly", 6)))
    at = F.floor((trend + trend_bound) * trend_bins / (2 * trend_bound)).cast("int") + 1
    counts = store.groupBy(F.least(at, F.lit(trend_bins)).alias("bin")).agg(F.count("*").alias("n"))
    edges = [F.lit(-trend_bound) + (F.col("bin") + k) * (2 * trend_bound) / trend_bins for k in (-1, 0)]
    trends = (store.sparkSession.range(1, trend_bins + 1).select(F.col("id").cast("int").alias("bin")).join(counts, "bin", "left")
              .select(F.lit("trend_spend_monthly").alias("feature"), "bin", edges[0].alias("bin_low"), edges[1].alias("bin_high"),
                      F.coalesce("n", F.lit(0)).cast("bigint").alias("n_customers")))
    held = F.least(F.col("unique_categories"), F.lit(most_categories))
    categories = store.groupBy(held.cast("int").alias("bin")).agg(F.count("*").alias("n_customers")).select(
        F.lit("unique_categories").alias("feature"), "bin", F.col("bin").cast("double").alias("bin_low"),
        F.col("bin").cast("double").alias("bin_high"), "n_customers")
    return trends.unionByName(categories)


DISTRIBUTION_COLUMNS = ("category", "channel", "market", "age_generation", "status")


def value_distribution(lines: DataFrame, columns: Sequence[str] = DISTRIBUTION_COLUMNS) -> DataFrame:
    """Line count and share per non-null value of each categorical column."""
    long = lines.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns]))).filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_lines"))
    w = Window.partitionBy("column_name")  # distinct values of one column
    return counts.select("column_name", "value", "n_lines",
                         (F.col("n_lines") / F.sum("n_lines").over(w)).alias("share"))


def customer_flag_shares(store: DataFrame) -> DataFrame:
    flags = {
        "single_brand": F.col("unique_brands") == 1,
        "curious": F.col("curiosity_score") >= 70,
        "omnichannel": F.col("is_omnichannel") == 1,
        "online_only": F.col("pct_online") == 1,
        "growing": F.col("trend_spend_monthly") > 0,
        "shrinking": F.col("trend_spend_monthly") < 0,
    }
    wide = store.agg(F.count(F.lit(1)).alias("__n"),
                     *[F.count_if(c).alias(k) for k, c in flags.items()])
    return (wide.unpivot("__n", list(flags), "flag", "n_customers")
            .select("flag", F.col("n_customers").cast("bigint"),
                    ratio(F.col("n_customers").cast("double"), F.col("__n"), None).alias("share")))


def channel_summary(lines: DataFrame) -> DataFrame:
    per = lines.groupBy("channel").agg(
        F.count_distinct("ticket_id").alias("n_tickets"), F.sum("sales").alias("revenue"),
        F.sum("discount").alias("__d"), F.count_distinct("customer_id").alias("n_customers"))
    return per.select("channel", "n_tickets", "revenue",
                      ratio(F.col("revenue"), F.col("n_tickets"), None).alias("avg_ticket"),
                      ratio(F.col("__d"), F.col("revenue"), None).alias("discount_rate"),
                      "n_customers")


def _ranked(df: DataFrame, partition: Sequence[str], order: Sequence[Column], top: int | None):
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    out = df.withColumn("rank", F.row_number().over(w))
    return out.filter(F.col("rank") <= top) if top else out


def top_categories_per_channel(lines: DataFrame, top: int = 3) -> DataFrame:
    per = (lines.filter(F.col("category").isNotNull()).groupBy("channel", "category")
           .agg(F.sum("sales").alias("revenue")))
    return _ranked(per, ["channel"], [F.desc("revenue"), "category"], top).select(
        "channel", "rank", "category", "revenue")


def _cohort_means(store: DataFrame, cond_a: Column, cond_b: Column, kpis: Sequence[str]):
    aggs = [F.count_if(cond_a).alias("__na"), F.count_if(cond_b).alias("__nb")]
    for k in kpis:
        aggs += [F.avg(F.when(cond_a, F.col(k).cast("double"))).alias(f"a_{k}"),
                 F.avg(F.when(cond_b, F.col(k).cast("double"))).alias(f"b_{k}")]
    return store.agg(*aggs)


OMNI_KPIS = ("monetary", "frequency", "avg_basket", "unique_brands", "curiosity_score")


def omnichannel_comparison(store: DataFrame, kpis: Sequence[str] = OMNI_KPIS) -> DataFrame:
    wide = _cohort_means(store, F.col("is_omnichannel") == 1, F.col("is_omnichannel") == 0, kpis)
    long = wide.select("__na", "__nb", F.inline(F.array(*[
        F.struct(F.lit(k).alias("kpi"), F.col(f"a_{k}").alias("omni_mean"),
                 F.col(f"b_{k}").alias("single_mean")) for k in kpis])))
    return long.select("kpi", "omni_mean", "single_mean",
                       pct(F.col("omni_mean") - F.col("single_mean"), F.col("single_mean"))
                       .alias("delta_pct"),
                       F.col("__na").alias("n_omni"), F.col("__nb").alias("n_single"))


def category_summary(lines: DataFrame) -> DataFrame:
    cat = lines.filter(F.col("category").isNotNull())
    total = cat.select(F.sum("sales")).scalar()
    per = cat.groupBy("category").agg(
        F.sum("sales").alias("revenue"), F.count_distinct("customer_id").alias("n_customers"),
        F.count_distinct("ticket_id").alias("n_tickets"), F.sum("discount").alias("__d"))
    out = per.select("category", "revenue", "n_customers", "n_tickets",
                     ratio(F.col("__d"), F.col("revenue"), None).alias("discount_rate"),
                     ratio(F.col("revenue"), F.col("n_tickets"), None).alias("revenue_per_ticket"),
                     ratio(F.col("revenue"), total, None).alias("revenue_share"))
    return _ranked(out, [], [F.desc("revenue"), "category"], None)


def category_breadth_comparison(store: DataFrame) -> DataFrame:
    single = F.col("unique_categories") == 1
    multi = F.col("unique_categories") >= 2
    wide = store.agg(F.count(F.lit(1)).alias("__n"), F.count_if(single).alias("ns"),
                     F.count_if(multi).alias("nm"),
                     F.avg(F.when(single, F.col("monetary"))).alias("ms"),
                     F.avg(F.when(multi, F.col("monetary"))).alias("mm"))
    uplift = pct(F.col("mm") - F.col("ms"), F.col("ms"))
    long = wide.select("__n", uplift.alias("uplift_pct"), F.inline(F.array(
        F.struct(F.lit("single").alias("breadth"), F.col("ns").alias("n_customers"),
                 F.col("ms").alias("mean_monetary")),
        F.struct(F.lit("multi").alias("breadth"), F.col("nm").alias("n_customers"),
                 F.col("mm").alias("mean_monetary")))))
    return long.select("breadth", "n_customers",
                       ratio(F.col("n_customers").cast("double"), F.col("__n"), None).alias("share"),
                       "mean_monetary", "uplift_pct")


def top_brands(lines: DataFrame, top: int = 20) -> DataFrame:
    total = lines.select(F.sum("sales")).scalar()
    per = lines.filter(F.col("brand").isNotNull()).groupBy("brand").agg(
        F.sum("sales").alias("revenue"), F.count_distinct("customer_id").alias("n_customers"),
        F.count_distinct("ticket_id").alias("__t"))
    out = per.select("brand", "revenue", "n_customers",
                     ratio(F.col("revenue"), F.col("__t"), None).alias("revenue_per_ticket"),
                     ratio(F.col("revenue"), total, None).alias("share"))
    return _ranked(out, [], [F.desc("revenue"), "brand"], top).select(
        "rank", "brand", "revenue", "n_customers", "revenue_per_ticket", "share")


def premium_brands(lines: DataFrame, min_customers: int = 100, top: int = 10) -> DataFrame:
    base = lines.agg(F.struct(F.sum("sales").alias("s"),
                              F.count_distinct("ticket_id").alias("t"))).scalar()
    baseline = ratio(base.getField("s"), base.getField("t"), None)
    per = lines.filter(F.col("brand").isNotNull()).groupBy("brand").agg(
        F.count_distinct("customer_id").alias("n_customers"),
        ratio(F.sum("sales"), F.count_distinct("ticket_id"), None).alias("revenue_per_ticket"))
    kept = per.filter(F.col("n_customers") >= min_customers)
    return _ranked(kept, [], [F.desc("revenue_per_ticket"), "brand"], top).select(
        "rank", "brand", "n_customers", "revenue_per_ticket", baseline.alias("baseline"))


def generation_profile(store: DataFrame) -> DataFrame:
    return store.groupBy("age_generation").agg(
        F.count(F.lit(1)).alias("n_customers"),
        *[F.avg(F.col(k).cast("double")).alias(k) for k in
          ("monetary", "frequency", "avg_basket", "curiosity_score", "pct_online")])


def gender_comparison(store: DataFrame) -> DataFrame:
    label = (F.when(F.col("gender") == 2, F.lit("female")).when(F.col("gender") == 1, F.lit("male"))
             .when(F.col("gender").isNull() | (F.col("gender") == 0), F.lit("unknown")))
    per = store.withColumn("gender_label", label).filter(F.col("gender_label").isNotNull()) \
        .groupBy("gender_label").agg(
            F.count(F.lit(1)).alias("n_customers"),
            *[F.avg(F.col(k).cast("double")).alias(k) for k in
              ("monetary", "frequency", "avg_basket", "curiosity_score")])
    total = store.select(F.count(F.lit(1))).scalar()
    mean = store.agg(F.struct(
        F.avg(F.when(F.col("gender") == 1, F.col("monetary"))).alias("m"),
        F.avg(F.when(F.col("gender") == 2, F.col("monetary"))).alias("f"))).scalar()
    delta = pct(mean.getField("m") - mean.getField("f"), mean.getField("f"))
    return per.select("gender_label", "n_customers",
                      ratio(F.col("n_customers").cast("double"), total, None).alias("share"),
                      "monetary", "frequency", "avg_basket", "curiosity_score",
                      delta.alias("delta_monetary_pct"))


def cohort_category_spend(store: DataFrame, lines: DataFrame, threshold: float = 70.0) -> DataFrame:
    cohort = store.filter(F.col("curiosity_score") >= threshold).select("customer_id")
    mine = lines.join(cohort, "customer_id", "left_semi").filter(F.col("category").isNotNull())
    total = mine.select(F.sum("sales")).scalar()
    return mine.groupBy("category").agg(
        F.sum("sales").alias("revenue"), F.count_distinct("customer_id").alias("n_customers")
    ).select("category", "revenue", "n_customers",
             ratio(F.col("revenue"), total, None).alias("share"))


def geographic_ranking(lines: DataFrame) -> DataFrame:
    known = lines.filter(F.col("customer_id").isNotNull())

    def rank(col: str, metric: Column, name: str, top: int) -> DataFrame:
        per = known.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(
            metric.cast("double").alias("metric"))
        return _ranked(per, [], [F.desc("metric"), "value"], top).select(
            F.lit(name).alias("ranking"), "rank", "value", "metric")

    return (rank("customer_city", F.count_distinct("customer_id"), "customer_city", 15)
            .unionByName(rank("store_city", F.sum("sales"), "store_city", 10))
            .unionByName(rank("country", F.count_distinct("customer_id"), "country", 10)))


def feature_correlation(store: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Pearson r for every ordered pair of features; null for a constant feature.

    The 25 x 25 matrix comes from one distributed aggregate over a vector
    column (MLlib ``Correlation``); only the model-sized matrix reaches the driver.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Correlation

    vec = store.select(array_to_vector(F.array(*[
        F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features])).alias("v"))
    spread = store.agg(*[F.stddev_pop(F.coalesce(F.col(f).cast("double"), F.lit(0.0))).alias(f)
                         for f in features]).first()
    matrix = Correlation.corr(vec, "v", "pearson").first()[0].toArray()
    rows = []
    for i, a in enumerate(features):
        for j, b in enumerate(features):
            ok = (spread[a] or 0) > 0 and (spread[b] or 0) > 0
            r = 1.0 if i == j else float(matrix[i, j])
            rows.append((a, b, r if ok else None))
    return store.sparkSession.createDataFrame(rows, "feature_a string, feature_b string, r double")


def top_correlated_pairs(corr: DataFrame, features: Sequence[str] = MODEL_FEATURES,
                         top: int = 10) -> DataFrame:
    pos = {f: i for i, f in enumerate(features)}

    def position(c: str) -> Column:
        expr = F.lit(None).cast("int")
        for f, i in pos.items():
            expr = F.when(F.col(c) == f, F.lit(i)).otherwise(expr)
        return expr

    pairs = (corr.withColumns({"__pa": position("feature_a"), "__pb": position("feature_b")})
             .filter((F.col("__pa") < F.col("__pb")) & F.col("r").isNotNull()))
    return _ranked(pairs, [], [F.desc(F.abs("r")), "__pa", "__pb"], top).select(
        "rank", "feature_a", "feature_b", "r")


LEGACY_KPIS = ("recency_days", "frequency", "monetary", "avg_basket", "discount_ratio",
               "curiosity_score", "pct_online")


def legacy_segment_profile(store: DataFrame, kpis: Sequence[str] = LEGACY_KPIS) -> DataFrame:
    total = store.select(F.count(F.lit(1))).scalar()
    return store.rollup("legacy_segment").agg(
        F.count(F.lit(1)).alias("n_customers"),
        *[F.avg(F.col(k).cast("double")).alias(k) for k in kpis]
    ).select(F.col("legacy_segment").cast("int"), "n_customers",
             ratio(F.col("n_customers").cast("double"), total, None).alias("share"), *kpis)


def minmax_profile(profile: DataFrame, kpis: Sequence[str] = LEGACY_KPIS) -> DataFrame:
    """Segment KPI means (rounded to 2 places) rescaled to [0, 1] across segments."""
    segs = profile.filter(F.col("legacy_segment").isNotNull())
    long = segs.select("legacy_segment", F.inline(F.array(*[
        F.struct(F.lit(k).alias("kpi"), F.bround(F.col(k), 2).alias("v")) for k in kpis])))
    w = Window.partitionBy("kpi")  # one row per segment
    lo, hi = F.min("v").over(w), F.max("v").over(w)
    return long.select("legacy_segment", "kpi",
                       F.when(hi == lo, F.lit(None).cast("double"))
                       .otherwise((F.col("v") - lo) / (hi - lo)).alias("scaled"))
