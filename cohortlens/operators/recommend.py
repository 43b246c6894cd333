"""Brands that a customer has not bought yet but is likely to."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.runtime import ship_by_value
from cohortlens.operators.baskets import brand_affinity

#: Brands that can be recommended: those with the most customers. The table of their pairs goes to every task.
CANDIDATES = 1_000
OFFERS = 3


def customer_brands(lines: DataFrame) -> DataFrame:
    """Distinct brands of each customer, without the white space around them; null and empty ones don't count."""
    brand = F.regexp_replace("brand", r"^\s+|\s+$", "")
    return lines.groupBy("customer_id").agg(F.collect_set(F.when(brand != "", brand)).alias("brands"))


def popular_brands(brands: DataFrame, limit: int = CANDIDATES) -> pd.Series:
    """Customers of each of the ``limit`` brands with the most, in that order."""
    counts = brands.select(F.explode("brands").alias("brand")).groupBy("brand").agg(F.count(F.lit(1)).alias("n"))
    best = counts.orderBy(F.desc("n"), "brand").limit(limit).toPandas()
    return pd.Series(best["n"].to_numpy(), best["brand"])


def recommend_brands(lines: DataFrame, offers: int = OFFERS, limit: int = CANDIDATES, by_popularity: bool = False) -> DataFrame:
    """For each customer, the ``offers`` new brands with the highest chance: customer_id, rank, brand.

    The chance of a brand is the share of its buyers among those who bought each of
    the customer's brands, averaged over these and over all customers. With
    ``by_popularity``, only the number of its customers counts.
    """
    brands = customer_brands(lines)
    popular = popular_brands(brands, limit)
    place = {brand: i for i, brand in enumerate(popular.index)}
    chances = np.zeros((len(place), len(place)))
    if not by_popularity and len(place):
        pairs = brand_affinity(lines.select(F.col("customer_id").alias("ticket_id"), "brand"))  # a customer takes the place of a receipt
        names = lines.sparkSession.createDataFrame([(b,) for b in place], "brand string")
        for side in ("brand_a", "brand_b"):
            pairs = pairs.join(F.broadcast(names.withColumnRenamed("brand", side)), side, "left_semi")  # at most ``limit`` rows
        found = pairs.select("brand_a", "brand_b", "confidence_ab", "confidence_ba").toPandas()
        a, b = found["brand_a"].map(place).to_numpy(int), found["brand_b"].map(place).to_numpy(int)
        chances[a, b], chances[b, a] = found["confidence_ab"], found["confidence_ba"]
    base = popular.to_numpy(float) / max(1, brands.count())
    names = popular.index.to_numpy(object)
    ship_by_value(__name__)
    shared = lines.sparkSession.sparkContext.broadcast((place, chances, base, names))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, chances, base, names = shared.value
        for batch in batches:
            rows = []
            for customer, own in zip(batch["customer_id"], batch["brands"]):
                mine = sorted(place[b] for b in own if b in place)
                score = (base + chances[mine].sum(0)) / (1 + len(mine)) + base * 1e-9
                score[mine] = -1
                best = np.lexsort((np.arange(len(score)), -score))[:offers]
                rows += [(customer, rank, names[i]) for rank, i in enumerate((i for i in best if score[i] >= 0), 1)]
            yield pd.DataFrame(rows, columns=["customer_id", "rank", "brand"])

    return brands.mapInPandas(run, "customer_id string, rank int, brand string")


def hit_rate(offered: DataFrame, before: DataFrame, after: DataFrame) -> float | None:
    """Of the customers who later buy a brand new to them, the share who were offered one of these."""
    old = customer_brands(before).withColumnRenamed("brands", "old")
    new = customer_brands(after).join(old, "customer_id").select("customer_id", F.array_except("brands", "old").alias("new")).where(F.size("new") > 0)
    offers = offered.groupBy("customer_id").agg(F.collect_set("brand").alias("offers"))
    hit = F.coalesce(F.arrays_overlap("new", "offers"), F.lit(False))
    return new.join(offers, "customer_id", "left").select(F.avg(hit.cast("double"))).first()[0]
