"""Cluster measures and fits against NumPy brute force on small made-up data."""

import math

import numpy as np
import pytest
from cohortlens.operators import clustering


def _vectors(spark, x, labels):
    rows = [(f"c{i:04d}", [float(v) for v in x[i]], int(labels[i])) for i in range(len(x))]
    return spark.createDataFrame(rows, "customer_id string, scaled array<double>, cluster int")


def _data(seed=0, n=300, d=4, k=3):
    rng = np.random.default_rng(seed)
    centers = rng.normal(0, 5, (k, d))
    labels = rng.integers(0, k, n)
    return centers[labels] + rng.normal(0, 1, (n, d)), labels


def _dist(x):
    return np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))


def test_calinski_harabasz_and_davies_bouldin(spark):
    x, lab = _data()
    v = _vectors(spark, x, lab)
    ch, n, k = clustering.calinski_harabasz_value(v)
    mu = x.mean(0)
    means = {c: x[lab == c].mean(0) for c in np.unique(lab)}
    between = sum((lab == c).sum() * ((m - mu) ** 2).sum() for c, m in means.items())
    within = sum(((x[lab == c] - m) ** 2).sum() for c, m in means.items())
    assert ch == pytest.approx((between / (k - 1)) / (within / (n - k)), rel=1e-9)
    s = {c: np.sqrt(((x[lab == c] - m) ** 2).sum(1)).mean() for c, m in means.items()}
    ids = sorted(means)
    db = np.mean([max((s[i] + s[j]) / np.sqrt(((means[i] - means[j]) ** 2).sum())
                      for j in ids if j != i) for i in ids])
    assert clustering.davies_bouldin_value(v) == pytest.approx(db, rel=1e-9)


def test_adjusted_rand_index(spark):
    rng = np.random.default_rng(3)
    a = rng.integers(0, 4, 500)
    b = np.where(rng.random(500) < 0.7, a, rng.integers(0, 5, 500))
    df = spark.createDataFrame([(int(i), int(j)) for i, j in zip(a, b)], "a int, b int")
    got = clustering.adjusted_rand_index(df, "a", "b").first()["ari"]

    def c2(v):
        return v * (v - 1) / 2

    cont = {}
    for i, j in zip(a, b):
        cont[(i, j)] = cont.get((i, j), 0) + 1
    index = sum(c2(v) for v in cont.values())
    rows = sum(c2((a == i).sum()) for i in np.unique(a))
    cols = sum(c2((b == j).sum()) for j in np.unique(b))
    exp = rows * cols / c2(500)
    want = (index - exp) / ((rows + cols) / 2 - exp)
    assert got == pytest.approx(want, rel=1e-12)
    swapped = clustering.adjusted_rand_index(df, "b", "a").first()["ari"]
    assert swapped == pytest.approx(got, rel=1e-12)
