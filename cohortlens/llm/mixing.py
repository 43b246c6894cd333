"""Mix sources to target weights with balanced (cube method) sampling.

A source that should give ``r`` times its size is taken ``floor(r)`` times whole;
the fraction that is left is every document's probability of one more copy. The
cube method moves those probabilities to 0 or 1 along directions that change
neither the expected number of words nor that of documents, so each source
lands next to its target instead of scattering around it.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.runtime import materialize
from cohortlens.llm.common import ship_package, sized_broadcast, word_count

MAX_COPIES = 3
BLOCK_UNITS = 5_000
SEED = 11
CLOSE = 1e-9


def cyclic_weights(rank: Column) -> Column:
    """1, 2, 3, 1, 2, 3, ... for ranks from 0."""
    return (rank % 3 + 1).cast("double")


def source_targets(sizes: DataFrame, weights=cyclic_weights, max_copies: int = MAX_COPIES) -> DataFrame:
    """Words to take from each source: (source, source_no, units, source_size, target).

    Targets share the words of the whole table in proportion to the sources'
    weights. A source stops at ``max_copies`` times its size; what it cannot
    give is shared again among the others. Sorted by (limit / weight), the
    sources that stop come first, so running sums find them without a loop.
    ``weights`` maps a source's rank (by code point, null last) to its weight.
    """
    everything, before = Window.partitionBy(), Window.orderBy("limit_ratio", "rank").rowsBetween(Window.unboundedPreceding, -1)
    totals = sizes.groupBy("source").agg(F.sum("units").alias("units"), F.sum("size").alias("source_size"))
    ranked = totals.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    limits = (ranked.withColumn("weight", weights(F.col("rank")))
              .withColumn("limit", F.col("source_size") * F.lit(float(max_copies)))
              .withColumn("limit_ratio", F.col("limit") / F.col("weight")))
    rest = (limits.withColumn("words_left", F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            .withColumn("weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
            .withColumn("stops", F.col("words_left") >= F.col("limit_ratio") * F.col("weight_left")))
    share = F.first(F.when(~F.col("stops"), F.col("words_left") / F.col("weight_left")), ignorenulls=True).over(
        Window.partitionBy().orderBy("limit_ratio", "rank").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rest.select("source", F.col("rank").alias("source_no"), "units", "source_size",
                       F.when(F.col("stops"), F.col("limit")).otherwise(share * F.col("weight")).alias("target"))


def flight(sizes: list[int], chances: list[float], rng: random.Random) -> list[float]:
    """Move ``chances`` to 0 or 1 keeping sum(chance) and sum(chance * size).

    Three fractional units at a time have one direction that keeps both sums;
    a random step along it settles at least one of them. At most two
    units stay fractional.
    """
    chances = list(chances)
    active: list[int] = []
    for unit in range(len(sizes)):
        if CLOSE < chances[unit] < 1 - CLOSE:
            active.append(unit)
        if len(active) == 3:
            a, b, c = (sizes[i] for i in active)
            step = (b - c, c - a, a - b) if not a == b == c else (1, -1, 0)
            ahead = min((1 - chances[i] if s > 0 else chances[i]) / abs(s) for i, s in zip(active, step) if s)
            back = min((chances[i] if s > 0 else 1 - chances[i]) / abs(s) for i, s in zip(active, step) if s)
            move = ahead if rng.random() * (ahead + back) < back else -back
            for i, s in zip(active, step):
                value = chances[i] + move * s
                chances[i] = 0.0 if value < CLOSE else 1.0 if value > 1 - CLOSE else value
            active = [i for i in active if 0 < chances[i] < 1]
    return chances


def land(sizes: list[int], chances: list[float], rng: random.Random) -> list[float]:
    """Settle the few units that the flight leaves: each by its own chance, largest first, carrying the error on."""
    chances, owed = list(chances), 0.0
    for i in sorted((i for i, c in enumerate(chances) if 0 < c < 1), key=lambda i: -sizes[i]):
        owed += chances[i] * sizes[i]
        chances[i] = float(owed >= sizes[i] / 2) if sizes[i] else float(rng.random() < chances[i])
        owed -= chances[i] * sizes[i]
    return chances


def settle(units: DataFrame, last: bool, seed: int) -> DataFrame:
    """One flight in each (source_no, block); the ``last`` one also lands."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["unit", "size"], kind="stable")
        rng = random.Random(f"{seed} {group['source_no'].iat[0]} {group['block'].iat[0]}")
        chances = flight(group["size"].tolist(), group["chance"].tolist(), rng)
        if last:
            chances = land(group["size"].tolist(), chances, rng)
        return group.assign(chance=chances)

    return units.groupBy("source_no", "block").applyInPandas(run, units.schema)


def choose(units: DataFrame, seed: int, block_units: int = BLOCK_UNITS) -> DataFrame:
    """Settle every unit's ``chance`` at 0 or 1: (source_no, unit, chance).

    Sources are cut into blocks of about ``block_units``, so a large source is
    spread over many tasks. Each block leaves two units at most; those of a
    source meet in the next round, until one block per source is left.
    """
    done, pending = [], units
    while True:
        most = pending.groupBy("source_no").count().agg(F.max("count").alias("n")).first()["n"] or 0
        last = most <= block_units
        if last:
            block = F.lit(0)
        else:
            counts = pending.groupBy("source_no").agg(F.ceil(F.count("*") / block_units).alias("blocks"))
            pending = pending.join(sized_broadcast(counts), "source_no")
            block = F.pmod(F.xxhash64("unit", F.lit(seed + len(done))), F.col("blocks")).cast("int")
        settled = materialize(settle(pending.select("source_no", "unit", "size", "chance", block.alias("block")), last, seed))
        open_units = F.col("chance").between(CLOSE, 1 - CLOSE)
        done.append(settled.where(~open_units))
        if last:
            break
        pending = settled.where(open_units).drop("block")
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select("source_no", "unit", "chance")


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights=cyclic_weights,
        max_copies: int = MAX_COPIES, seed: int = SEED) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``copies`` (how often the mix takes the row).

    Null texts have size 0; a null source is a source of its own, ranked last.
    Rows with equal key, source and size are taken together. Sources without
    words have target 0 and are not taken. Input columns named like an added
    one are replaced, others pass through; an empty table gives an empty result.
    The same rows and seed give the same mix.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("size", "source_size", "target", "copies")
    size = word_count(F.col(f"`{text}`"))
    unit = F.xxhash64(F.lit(seed), F.col(f"`{key}`"), F.col(f"`{source}`"), F.col("size"))
    sizes = materialize(docs.select(F.col(f"`{source}`").alias("source"), F.col(f"`{key}`").alias("key"), size.alias("size"))
                  .groupBy("source", F.xxhash64(F.lit(seed), "key", "source", "size").alias("unit"))
                  .agg(F.sum("size").alias("size"), F.count("*").alias("units")))
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = sized_broadcast(materialize(source_targets(sizes, weights, max_copies).withColumn("ratio", ratio)))
    units = (sizes.join(targets.drop("units"), sizes["source"].eqNullSafe(targets["source"]))
             .select("source_no", "unit", "size", (F.col("ratio") - F.floor("ratio")).alias("chance")))
    chosen = sized_broadcast(choose(units, seed))
    # Packed, the columns of the input can't clash with those of the joins.
    rows = docs.select(F.struct("*").alias("row"), F.col(f"`{source}`").alias("own_source"), size.alias("size"), unit.alias("unit"))
    placed = rows.join(targets.drop("units"), F.col("own_source").eqNullSafe(F.col("source"))).join(chosen, ["source_no", "unit"])
    return placed.select(*[F.col("row")[c].alias(c) for c in docs.columns], "size", "source_size", "target",
                         (F.floor("ratio") + F.round("chance")).cast("int").alias("copies"))
