"""Monthly stores against separate feature stores, stored sums against a full rebuild, and cohorts and baskets against plain counts."""

import datetime as dt
import itertools
import random
import tempfile
from collections import Counter, defaultdict

import pytest
from rows import raw_lines

from cohortlens.functions.columns import us_date
from cohortlens.operators import cohorts, features, quality


def random_lines(spark, n=900):
    """Made-up purchases of a few customers; some receipts have lines of two months."""
    rng, rows = random.Random(8), []
    for i in range(n):
        ticket = rng.randrange(n // 3)
        day = dt.date(2025, 1, 1) + dt.timedelta(days=(ticket * 37) % 330 + (rng.randrange(40) if ticket % 9 == 0 else 0))
        rows.append({"ticket_id": f"t{ticket}", "card_code": str(ticket % 13) if ticket % 31 else None, "line_no": i, "txn_date": f"{day.month}/{day.day}/{day.year}",
                     "sales_vat": rng.choice(["0", "10", "25.5", "99.9", "-4", None]), "discount": rng.choice(["0", "0", "3", "7.5"]),
                     "quantity": str(rng.randint(1, 4)), "brand": rng.choice(["A", "B", " B ", "C", "", None, "Çd"]),
                     "axe_desc": rng.choice(["SKINCARE", "MAEK UP", "HAIR", None]), "market_desc": rng.choice(["SELECTIVE", "EXCLUSIVE", "PRIVATE LABEL", None]),
                     "channel": rng.choice(["STORE", "ESTORE", "APP"]), "gender": rng.choice([1, 2, 99999, None]), "status": rng.choice(["PLUS", None]),
                     "first_purchase_dt": rng.choice([None, "3/5/2024", "12/31/2024", "2025-01-01", "2/30/2024"]) if ticket % 13 < 5 else None,
                     "loaded_at": dt.datetime.combine(day, dt.time(2)) + dt.timedelta(days=rng.choice([1, 1, 30]))})
    return raw_lines(spark, rows).repartition(4)


def rounded(rows):
    return {tuple(r[:1]): tuple(round(v, 7) if isinstance(v, float) else v for v in r[1:]) for r in map(tuple, rows)}


@pytest.fixture(scope="module")
def lines(spark):
    return quality.clean_transactions(random_lines(spark), {"first_purchase": us_date("first_purchase_dt")})


def _plain(df):
    return sorted((tuple(round(v, 7) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def test_cohort_retention(lines):
    rows = quality.customer_lines(lines).collect()
    first = defaultdict(lambda: dt.date.max)
    for r in rows:
        first[r.customer_id] = min(first[r.customer_id], r.txn_date, r.first_purchase or dt.date.max)
    who, revenue = defaultdict(set), Counter()
    for r in rows:
        cell = first[r.customer_id].replace(day=1), r.txn_date.replace(day=1)
        who[cell].add(r.customer_id)
        revenue[cell] += r.sales
    sizes = Counter(day.replace(day=1) for day in first.values())
    expected = {(c, a): ((a.year - c.year) * 12 + a.month - c.month, sizes[c], len(who[c, a]), round(len(who[c, a]) / sizes[c], 9), round(revenue[c, a], 6)) for c, a in who}
    got = cohorts.cohort_retention(quality.customer_lines(lines)).collect()
    assert {tuple(r[:2]): (*r[2:5], round(r.retention, 9), round(r.revenue, 6)) for r in got} == expected
