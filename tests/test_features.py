import datetime as dt
import math

import oracle
import pytest

from cohortlens.operators import features, quality
from rows import raw_lines

AS_OF = dt.date(2025, 9, 30)


def _worked_example(spark):
    # Hand-made lines; expected values are worked out from the feature definitions.
    rows = [
        dict(card_code="A", ticket_id="t1", txn_date="01/10/2025", brand="X", axe_desc="SKINCARE",
             market_desc="SELECTIVE", channel="STORE", sales_vat="60", discount="6", quantity="1", line_no=1),
        dict(card_code="A", ticket_id="t1", txn_date="01/10/2025", brand="Y", axe_desc="MAEK UP",
             market_desc="EXCLUSIVE", channel="STORE", sales_vat="40", discount="0", quantity="2", line_no=2),
        dict(card_code="A", ticket_id="t2", txn_date="2/9/2025", brand="X", axe_desc="SKINCARE",
             market_desc="SELECTIVE", channel="ESTORE", sales_vat="40", discount="0", quantity="1"),
        dict(card_code="A", ticket_id="t3", txn_date="05/10/2025", brand="Y", axe_desc="MAKE UP",
             market_desc="OTHER", channel="STORE", sales_vat="60", discount="14", quantity="2"),
        dict(card_code="B", ticket_id="t4", txn_date="03/01/2025", brand="X", axe_desc="SKINCARE",
             market_desc="SELECTIVE", channel="STORE", sales_vat="-5", discount="abc", quantity="1"),
        dict(card_code="C", ticket_id="t9", txn_date="02/30/2025", brand="X", axe_desc="SKINCARE",
             market_desc="SELECTIVE", channel="STORE", sales_vat="10", discount="0", quantity="1"),
    ]
    clean = quality.clean_transactions(raw_lines(spark, rows))
    return quality.train_lines(clean, dt.date(2025, 7, 1))


def test_worked_example(spark):
    store = {r["customer_id"]: r.asDict() for r in
             features.customer_feature_store(_worked_example(spark), AS_OF).collect()}
    assert set(store) == {"A", "B"}
    a, b = store["A"], store["B"]
    expected_a = dict(recency_days=143, frequency=3, monetary=200.0, avg_basket=200 / 3,
                      max_basket=100.0, avg_items_per_basket=2.0, discount_ratio=0.1,
                      unique_brands=2, brand_entropy=1.0, top_brand_share=0.5,
                      unique_categories=2, category_entropy=1.0, top_category_share=0.5,
                      pct_discounted_txn=2 / 3, curiosity_score=100.0, pct_online=1 / 3,
                      nb_channels=2, is_omnichannel=1, pct_exclusive=0.2, pct_selective=0.5,
                      pct_private_label=0.0, tenure_days=120, avg_days_between_purchases=60.0,
                      purchase_regularity=30.0, trend_spend_monthly=-20.0)
    for k, v in expected_a.items():
        assert a[k] == pytest.approx(v, abs=1e-9), k
    assert (b["recency_days"], b["frequency"], b["monetary"], b["avg_items_per_basket"]) == (213, 1, 0.0, 1.0)
    assert b["curiosity_score"] == pytest.approx(15.0)
    assert (b["brand_entropy"], b["tenure_days"], b["trend_spend_monthly"]) == (0.0, 0, 0.0)


def test_blocks_agree_with_store(spark, sf0001):
    from cohortlens.plans.context import RetailData
    d = RetailData(spark, sf0001)
    store = {r["customer_id"]: r for r in d.train_store.collect()}
    for block in (features.rfm_features(d.train, AS_OF), features.purchase_cadence(d.train),
                  features.spend_trend(d.train), features.latest_attributes(d.train)):
        for r in block.collect():
            for k, v in r.asDict().items():
                if k in ("customer_id", "gender", "legacy_segment"):
                    continue
                s = store[r["customer_id"]][k]
                assert (v is None and s in (None, 0, 0.0)) or s == pytest.approx(v), k
