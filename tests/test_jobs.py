"""Job outputs: versioned runs, JSON round trip of persona cards, stage checks."""

import os
import tempfile
from cohortlens.sources.outputs import OutputStore


def test_rerun_replaces_what_readers_see(spark):
    root = tempfile.mkdtemp(prefix="outputs-test-", dir="/tmp")
    first = OutputStore(spark, root)
    first.write(spark.createDataFrame([(1,)], "v int"), "t")
    second = OutputStore(spark, root)
    second.write(spark.createDataFrame([(2,), (3,)], "v int"), "t")
    assert sorted(r["v"] for r in OutputStore(spark, root).read("t").collect()) == [2, 3]
    assert len([d for d in os.listdir(os.path.join(root, "t")) if d.startswith("run=")]) == 2


def test_csv_reports_keep_every_text_apart(spark):
    texts = [None, "", " ", ' "a", b ', "line\nbreak", "back\\slash", "é,;", '""', "null", "'"]
    rows = spark.createDataFrame([(i, t, i / 3 * 1e9, None if i % 2 else i) for i, t in enumerate(texts)], "id int, t string, x double, n long")
    store = OutputStore(spark, tempfile.mkdtemp(prefix="csv-report-", dir="/tmp"))
    assert store.read_csv("report", rows.schema) is None
    path = store.write_csv(rows, "report")
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    assert sorted(store.read_csv("report", rows.schema).collect()) == sorted(rows.collect())
