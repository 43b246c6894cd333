"""Two-pass external shuffle of a table into shards, with DataFrame functions only.

Pass one scatters the records into buckets of bounded size by a seeded hash.
Pass two shuffles each bucket in memory (Spark's ``shuffle`` is a Fisher-Yates
shuffle). The buckets, one after another, are a random order of the table; it
is cut into shards whose row counts differ by one at most. ``write_shards``
stores them, one folder for each shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 16
SEED = 20250101
BUCKET_BYTES = 48 << 20


def scatter_key(keys: list[str], seed: int, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(f"`{k}`") for k in keys]), F.lit(buckets)).cast("int")


def bucket_offsets(docs: DataFrame, bucket: Column) -> DataFrame:
    """Rows before each bucket and in the table: one row for each bucket that has records."""
    counts = docs.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("n"))
    return counts.select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("before"),
                         F.sum("n").over(Window.partitionBy()).alias("total"))


def shuffle_into_shards(docs: DataFrame, keys: list[str], text: str = "text", shards: int = SHARDS, seed: int = SEED,
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All records in random order, with their ``shard`` (from 0) and ``slot`` in it (from 0, gapless).

    Row counts of shards differ by one at most, so with fewer rows than shards
    some stay empty. ``keys`` scatter the records: they should tell rows apart,
    since rows equal in all of them share a bucket. Nulls are hashed like any
    value; an empty table gives an empty result. Input columns named ``shard``
    or ``slot`` are replaced, others pass through. The same table, seed and
    bucket size give the same order.

    The offsets hold one row (20 bytes) for each ``bucket_bytes`` of text, under
    50 MB for 100 TB; that is the bound of the broadcast.
    """
    docs = docs.drop("shard", "slot")
    size = docs.agg(F.sum(F.octet_length(F.coalesce(F.col(f"`{text}`"), F.lit(""))) + F.lit(64)).alias("b")).first()["b"]
    buckets = (size or 0) // bucket_bytes + 1
    bucket = scatter_key(keys, seed, buckets)
    scattered = docs.select(bucket.alias("bucket"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record")) \
        .repartitionById(buckets, "bucket")
    order = [F.col("record").getField(k) for k in keys]
    shuffled = (scattered.sortWithinPartitions("bucket", *order).groupBy("bucket")
                .agg(F.collect_list("record").alias("records"))
                .join(F.broadcast(bucket_offsets(docs, bucket)), "bucket")
                .select("before", "total", F.posexplode(F.shuffle("records", seed)).alias("at", "record")))
    placed = shuffled.select("record", "total", (F.col("before") + F.col("at")).alias("position")).withColumn(
        "shard", F.expr(f"((position + 1) * {shards} - 1) div total"))
    return placed.select("record.*", F.col("shard").cast("int").alias("shard"),
                         F.expr(f"position - (shard * total) div {shards}").alias("slot"))


def write_shards(placed: DataFrame, folder: str) -> DataFrame:
    """Write the result of ``shuffle_into_shards`` to the new folder ``folder`` as Parquet, and return it as read from there.

    Each shard has a folder ``shard=<number>``. Its files, by number, hold its
    rows in the order of their slots: a bucket is a run of slots, and one task writes it.
    """
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
    return placed.sparkSession.read.schema(placed.schema).parquet(folder)
