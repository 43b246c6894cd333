"""Builders of small raw purchase-line tables for tests.

All ids, cities and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from cohortlens.sources.tables import RAW_LINE_SCHEMA

_DEFAULTS = {
    "ticket_id": "t0", "line_no": 1, "card_code": "1", "txn_date": "1/1/2025", "sales_vat": "10", "discount": "0",
    "quantity": "1", "brand": "X", "axe_desc": "SKINCARE", "market_desc": "SELECTIVE",
    "channel": "STORE", "gender": 2, "age_category": "25-34", "age_generation": "Millennials",
    "status": "PLUS", "rfm_segment_id": 3, "customer_city": "Town", "store_city": "Shop",
    "country_iso": "FR", "material_code": "P000001", "first_purchase_id": None,
    "material_code_first_purchase": None, "axe_desc_first_purchase": None,
    "first_purchase_dt": None, "subscription_date": None,
    "loaded_at": dt.datetime(2025, 1, 2, 2, 0, 0),
}


def raw_lines(spark, rows: list[dict]):
    """A raw purchase-line DataFrame; unspecified columns take neutral defaults."""
    names = RAW_LINE_SCHEMA.fieldNames()
    data = []
    for r in rows:
        full = dict(_DEFAULTS)
        full.update(r)
        data.append(tuple(full[n] for n in names))
    return spark.createDataFrame(data, RAW_LINE_SCHEMA)
