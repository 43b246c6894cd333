"""Jobs that learn from all customers: renewed segments, churn forecast, brand recommendations."""

import datetime as dt
import itertools
import tempfile

import numpy as np
import pytest

from cohortlens.operators import  recommend
from cohortlens.operators.clustering import SegmentModel
from cohortlens.plans import jobs
from cohortlens.plans.context import RetailData


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="learning-", dir="/tmp")


def test_recommended_brands_are_new_and_no_worse_than_popular_ones(spark, sf001, out):
    offered = jobs.run_brand_recommendation_job(spark, sf001, out)
    d = RetailData(spark, sf001)
    own = {r.customer_id: set(r.brands) for r in recommend.customer_brands(d.train).collect()}
    everything, got = set().union(*own.values()), {}
    for r in offered.collect():
        got.setdefault(r.customer_id, {})[r["rank"]] = r.brand
    for customer, brands in own.items():
        mine = got.get(customer, {})
        assert sorted(mine) == list(range(1, min(3, len(everything - brands)) + 1))
        assert len(set(mine.values())) == len(mine) and not set(mine.values()) & brands and set(mine.values()) <= everything
    popular = recommend.recommend_brands(d.train, by_popularity=True)
    assert recommend.hit_rate(offered, d.train, d.holdout) >= recommend.hit_rate(popular, d.train, d.holdout) - 0.02
