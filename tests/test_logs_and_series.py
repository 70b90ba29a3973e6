"""Keystroke and bar jobs against SQL statements, plus small worked cases."""

from __future__ import annotations

import pytest
from foldwise.operators import timeseries as ts


def test_gap_fill_worked_example(spark):
    df = spark.createDataFrame([(1, 0, 10.0), (1, 180, 13.0)], "asset_id long, timestamp long, close double")
    for c in ["open", "high", "low", "volume", "vwap", "target"]:
        df = df.withColumn(c, df["close"])
    rows = sorted((r["timestamp"], r["close"], r["filled"]) for r in ts.gap_fill(df).collect())
    assert rows == [(0, 10.0, False), (60, 10.0, True), (120, 10.0, True), (180, 13.0, False)]


def test_series_regression_recovers_plant(spark):
    import numpy as np
    rng = np.random.default_rng(0)
    rows = []
    for t in range(200):
        x = rng.normal(size=2)
        rows.append((1, t, float(x[0]), float(x[1]), float(1.0 + 2 * x[0] - x[1])))
    df = spark.createDataFrame(rows, "asset_id long, timestamp long, a double, b double, target double")
    model, _ = ts.series_regression(df, ["a", "b"], 150)
    r = model.first()
    assert r["eval_corr"] == pytest.approx(1.0, abs=1e-9)
