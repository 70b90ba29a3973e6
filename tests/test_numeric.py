"""Numeric transforms against SQL statements and hand-worked cases."""

from __future__ import annotations

import math

import numpy as np
import pytest

from foldwise.functions.quantiles import exact_quantiles
from foldwise.operators import numeric as nu


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.normal(size=500), 2).tolist() + [5.0] * 300
    df = spark.createDataFrame([(i % 3, float(v)) for i, v in enumerate(vals)], "g int, x double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "x", [0.0, 0.25, 0.5, 0.9, 1.0]).collect()}
    for g in range(3):
        arr = np.array([v for i, v in enumerate(vals) if i % 3 == g])
        for i, q in enumerate([0.0, 0.25, 0.5, 0.9, 1.0]):
            assert got[g][f"q{i}"] == pytest.approx(float(np.quantile(arr, q)), abs=1e-12)


def test_iqr_cap_worked_example(spark):
    train = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 10.0)], "id long, x double")
    test = spark.createDataFrame([(5, None)], "id long, x double")
    out = {r["id"]: r["x"] for r in nu.iqr_cap(train, test, ["x"]).collect()}
    assert out[4] == pytest.approx(9.25)
    assert out[1] == 1.0 and out[5] is None


def test_value_density_small(spark):
    train = spark.createDataFrame([(i, v) for i, v in enumerate([0.0, 0.0, 0.0001, 0.0003])],
                                  "id long, x double")
    test = spark.createDataFrame([(10, None)], "id long, x double")
    rows = {r["id"]: r for r in nu.value_density(train, test, ["x"]).collect()}
    counts = np.array([2.0, 1.0, 0.0, 1.0])
    sigma = (16 * 0.001 * 4) ** (1 / 3)
    ext = {g: counts[g] for g in range(4)}
    for j in range(1, 8):
        ext[-j] = counts[min(j - 1, 3)]
        ext[3 + j] = counts[max(3 - j + 1, 0)]
    def smooth(g):
        return sum(c * math.exp(-(h - g) ** 2 / (2 * sigma ** 2)) for h, c in ext.items() if abs(h - g) <= 4 * sigma)
    assert rows[0]["cnt"] == 2 and rows[0]["smooth"] == pytest.approx(smooth(0))
    assert rows[3]["smooth"] == pytest.approx(smooth(3))
    assert rows[10]["cnt"] is None
