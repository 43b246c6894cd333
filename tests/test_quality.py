import datetime as dt
import re
import tempfile

import oracle
from pyspark.sql import functions as F

from cohortlens.functions.runtime import METHOD_LIMIT_CONF, small_methods
from cohortlens.operators import quality
from cohortlens.operators.seasonality import seasonality_index
from rows import raw_lines


def test_odd_rows_are_cleaned_by_the_rules(spark):
    # Deliberately corrupted rows, made up for the test.
    raw = raw_lines(spark, [
        {"ticket_id": "t1", "card_code": " -8.170680123456789E+18 ", "sales_vat": "12,5",
         "discount": "NaN", "quantity": "", "axe_desc": " MAEK UP ", "gender": 99999,
         "age_category": "", "age_generation": None},
        {"ticket_id": "t2", "card_code": "-8170680123456789000.0", "sales_vat": "1.5d",
         "discount": "-2", "quantity": "-1", "txn_date": "01/05/2025"},
        {"ticket_id": "t3", "card_code": "9157767686121426284", "sales_vat": " 3.25 ",
         "discount": "1e0", "txn_date": "2/30/2025"},
        {"ticket_id": "t4", "card_code": "ABC-12", "txn_date": "2025-01-05"},
        {"ticket_id": "t5", "card_code": None, "txn_date": "13/45/2025"},
        {"ticket_id": "t6", "card_code": "0042", "sales_vat": "7", "discount": "1"},
    ])
    rows = {r["ticket_id"]: r for r in quality.clean_transactions(raw).collect()}
    assert set(rows) == {"t1", "t2", "t6"}
    t1, t2, t6 = rows["t1"], rows["t2"], rows["t6"]
    assert t1["customer_id"] == "-8170680123456789000" == t2["customer_id"]
    assert (t1["sales"], t1["discount"], t1["quantity"]) == (0.0, 0.0, 0.0)
    assert t1["category"] == "MAKE UP" and t1["gender"] is None
    assert t1["age_category"] == "Unknown" and t1["age_generation"] == "Unknown"
    assert (t2["sales"], t2["discount"], t2["quantity"]) == (0.0, 0.0, 0.0)
    assert str(t2["txn_date"]) == "2025-01-05"
    assert t6["customer_id"] == "42" and t6["net_spend"] == 6.0
    assert quality.count_undated_rows(raw) == 3


def test_normalized_ids_keep_every_digit(spark):
    raw = raw_lines(spark, [{"card_code": c} for c in [
        "1234567890123456789", "1.234567890123456789E+18", "1234567890123456789.0",
        " 1234567890123456789", "12.5", "x1"]])
    got = {r["raw_code"]: r["customer_id"] for r in quality.normalize_ids(raw).collect()}
    for k in ["1234567890123456789", "1.234567890123456789E+18", "1234567890123456789.0",
              " 1234567890123456789"]:
        assert got[k] == "1234567890123456789"
    assert got["12.5"] == "12.5" and got["x1"] == "x1"


def test_audit_counts_rules(spark):
    raw = raw_lines(spark, [
        {"axe_desc": "MAEK UP", "sales_vat": "N/A"},
        {"axe_desc": " HAIR", "sales_vat": "-4", "gender": 99999},
        {"txn_date": "2025-01-01"},
    ])
    got = {r["measure"]: r["value"] for r in quality.cleaning_audit(raw).collect()}
    assert got["category_typo"] == 1 and got["category_padded"] == 1
    assert got["sales_invalid"] == 1 and got["sales_negative"] == 1
    assert got["gender_unknown"] == 1 and got["date_dropped"] == 1
    assert got["total_sales"] == 0.0 and got["discount_rate"] is None


def test_validate_table_flags_nulls(spark):
    raw = raw_lines(spark, [{"card_code": None}, {}])
    got = {r["check"]: (r["passed"], r["n_bad"]) for r in
           quality.validate_table(raw, ["ticket_id", "missing_col"], ["card_code"], 3).collect()}
    assert got["min_rows"] == (False, 1)
    assert got["present:missing_col"] == (False, 1)
    assert got["not_null:card_code"] == (False, 1)


def _stored(spark, rows):
    path = tempfile.mkdtemp(prefix="lines-test-", dir="/tmp") + "/lines"
    raw_lines(spark, rows).write.parquet(path)
    return spark.read.parquet(path)


def test_a_filter_on_cleaned_columns_does_not_parse_them_again(spark):
    raw = _stored(spark, [{"ticket_id": "t1"}, {"ticket_id": "t2", "card_code": None}, {"ticket_id": "t3", "txn_date": "2/30/2025"},
                          {"ticket_id": "t4", "txn_date": "7/1/2025"}])
    train = quality.train_lines(quality.clean_transactions(raw), dt.date(2025, 7, 1)).select("customer_id", "ticket_id", "txn_date")
    plan = train._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("gettimestamp") == 1
    assert [tuple(r) for r in train.collect()] == [("1", "t1", dt.date(2025, 1, 1))]


def test_copies_are_counted_over_bounded_groups_of_rows(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_COMPARED_AT_ONCE", 10)
    raw = _stored(spark, [{"ticket_id": f"t{i % 98}", "brand": None} for i in range(101)])
    profile = quality.dataset_profile(raw)
    assert re.search(r"RepartitionByExpression .*, 11\n", profile._jdf.queryExecution().optimizedPlan().toString())
    assert profile.first()["n_duplicate_rows"] == 3


def test_stored_intermediates_are_computed_by_methods_that_the_jvm_compiles(spark):
    before = spark.conf.get(METHOD_LIMIT_CONF)
    with small_methods(spark):
        assert int(spark.conf.get(METHOD_LIMIT_CONF)) <= 8000
    assert spark.conf.get(METHOD_LIMIT_CONF) == before
