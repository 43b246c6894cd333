from collections import Counter

import pyarrow.parquet as pq

from cohortlens.llm.sharding import shuffle_into_shards, write_shards


def test_every_row_once_in_gapless_slots_of_even_shards(odd_docs, odd_texts):
    rows = shuffle_into_shards(odd_docs, ["doc_id", "text"], shards=4, bucket_bytes=60_000).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(odd_texts)
    shards = {}
    for r in rows:
        shards.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(shards) == [0, 1, 2, 3] and max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())


def test_order_is_random_and_repeatable(spark):
    docs = spark.range(5_000).selectExpr("id AS doc_id", "repeat('x', 100) AS text")

    def order(seed):
        rows = shuffle_into_shards(docs, ["doc_id"], shards=3, seed=seed, bucket_bytes=100_000).collect()
        return [r["doc_id"] for r in sorted(rows, key=lambda r: (r["shard"], r["slot"]))]

    first = order(1)
    assert first == order(1) and first != order(2)
    moved = sum(abs(place - key) for place, key in enumerate(first)) / len(first)
    assert 1_400 < moved < 1_950  # a third of the length on average for a uniform order


def test_fewer_rows_than_shards_and_none(spark, no_docs):
    few = shuffle_into_shards(spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string"), ["doc_id"]).collect()
    assert len(few) == 2 and {r["slot"] for r in few} == {0} and len({r["shard"] for r in few}) == 2
    assert shuffle_into_shards(no_docs, ["doc_id"]).count() == 0


def test_plan_has_no_python(odd_docs):
    plan = shuffle_into_shards(odd_docs, ["doc_id"])._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "InPandas" not in plan


def test_written_shards_hold_their_rows_in_slot_order(spark, no_docs, tmp_path):
    docs = spark.range(3_000).selectExpr("id AS doc_id", "repeat('x', 100) AS text")
    placed = shuffle_into_shards(docs, ["doc_id"], shards=4, bucket_bytes=50_000)
    back = write_shards(placed, str(tmp_path / "shards"))
    assert Counter(back.select(placed.columns).collect()) == Counter(placed.collect())
    for number in range(4):
        files = sorted((tmp_path / "shards" / f"shard={number}").glob("*.parquet"))
        assert len(files) > 1
        assert [slot for f in files for slot in pq.ParquetFile(f).read(["slot"])["slot"].to_pylist()] == list(range(750))
    assert write_shards(shuffle_into_shards(no_docs, ["doc_id"]), str(tmp_path / "none")).count() == 0
