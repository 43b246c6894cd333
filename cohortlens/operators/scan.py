"""Ordered running totals and previous values per key, safe for hot keys.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task, which fails when one key (a shared store card, say) holds a large
share of all rows. These helpers split each key's ordered rows into buckets
whose columns are a prefix of the sort order (for example phase, day and the
first characters of the ticket id). Each bucket is scanned by its own window;
bucket totals, one row per bucket, are scanned per key and carried back as
offsets. The per-key window then sees at most one row per bucket, a number
bounded by the calendar and the prefix alphabet rather than by data volume.

Rows that arrive partitioned by the key alone (after a join, say) would satisfy
Spark for the finer window too and stay in one task, so they are dealt out by
the full window key first.

Because the bucket columns are a prefix of the sort order (and a text prefix
sorts consistently with the full text), the results equal a plain
per-key window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Rows of one key that a single task can order.
LARGE_KEY = 250_000


def large_keys(df: DataFrame, key: str) -> list:
    """Keys with more rows than one task should order. They are few, as each has that many rows."""
    return [row[key] for row in df.groupBy(key).count().where(F.col("count") > LARGE_KEY).collect()]


def split_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """The rows of most keys, each key's in one partition, and those of keys with too many rows for that (``None`` without any)."""
    large = [k for k in large_keys(df, key) if k is not None]
    if not large:
        return df.repartition(key), None
    is_large = F.coalesce(F.col(key).isin(large), F.lit(False))
    return df.where(~is_large).repartition(key), df.where(is_large)


def _within(key: str, bucket: Sequence[str], rest: Sequence[str]):
    return Window.partitionBy(key, *bucket).orderBy(*rest)


def running_totals(df: DataFrame, key: str, bucket: Sequence[str], rest: Sequence[str],
                   values: Mapping[str, Column]) -> DataFrame:
    """Add inclusive running sums of ``values`` in ``(bucket..., rest...)`` order per ``key``."""
    w_in = _within(key, bucket, rest).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = df.withColumns({f"__v_{n}": c for n, c in values.items()}).repartition(key, *bucket)
    inner = staged.withColumns({f"__in_{n}": F.sum(f"__v_{n}").over(w_in) for n in values})
    totals = staged.groupBy(key, *bucket).agg(*[F.sum(f"__v_{n}").alias(f"__t_{n}") for n in values])
    w_b = Window.partitionBy(key).orderBy(*bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, *bucket, *[
        F.coalesce(F.sum(f"__t_{n}").over(w_b), F.lit(0)).alias(f"__o_{n}") for n in values])
    out = inner.join(offsets, [key, *bucket], "inner")
    out = out.withColumns({n: F.col(f"__o_{n}") + F.col(f"__in_{n}") for n in values})
    return out.drop(*[f"__{p}_{n}" for n in values for p in ("v", "in", "o")])


def previous_value(df: DataFrame, key: str, bucket: Sequence[str], rest: Sequence[str],
                   column: str, alias: str) -> DataFrame:
    """Add ``alias``: ``column`` of the preceding row in ``(bucket..., rest...)`` order per key."""
    w_in = _within(key, bucket, rest)
    inner = df.repartition(key, *bucket).withColumns({"__lag": F.lag(column).over(w_in),
                            "__first": F.row_number().over(w_in) == 1})
    last = df.groupBy(key, *bucket).agg(
        F.max_by(column, F.struct(*rest)).alias("__last"))
    w_b = Window.partitionBy(key).orderBy(*bucket)
    carried = last.select(key, *bucket, F.lag("__last").over(w_b).alias("__carried"))
    out = inner.join(carried, [key, *bucket], "inner")
    return (out.withColumn(alias, F.when(F.col("__first"), F.col("__carried"))
                           .otherwise(F.col("__lag")))
            .drop("__lag", "__first", "__carried"))
