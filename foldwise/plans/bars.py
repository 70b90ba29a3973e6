"""Minute-bar jobs: coverage, gap filling, candle features, correlations and per-asset forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators import timeseries as ts
from foldwise.plans.common import bars, table
from foldwise.plans.splits import epoch
from foldwise.session import cut_lineage, run_dir

SPLIT_TS = epoch("2021-03-10 00:00")


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.series_coverage(bars(spark, data_dir), table(spark, data_dir, "assets"))


def gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.gap_fill(bars(spark, data_dir))


def candle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.candle_features(bars(spark, data_dir))


def bucketed_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily correlation of the two smallest asset ids' one-minute returns."""
    b = bars(spark, data_dir)
    two = [r["asset_id"] for r in b.select("asset_id").distinct().orderBy("asset_id").limit(2).collect()]
    return ts.bucketed_correlation(ts.candle_features(b), two[0], two[1], width=86400)


def cross_series_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.cross_series_correlation(ts.candle_features(bars(spark, data_dir)))


def series_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    b = bars(spark, data_dir)
    feats = ts.candle_features(b).join(b.select("asset_id", "timestamp", "target"), ["asset_id", "timestamp"])
    model, _ = ts.series_regression(feats, ts.CANDLE_FEATURES, SPLIT_TS, min_rows=10)
    return model


def bar_return_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-fill, derive candle features on the minute grid, fit per asset, score the later window.

    Writes the per-asset evaluation correlation and its asset-weighted mean.
    Assets without earlier bars use one model of all assets; without any earlier bar there is no forecast.
    """
    filled = ts.gap_fill(bars(spark, data_dir))
    feats = ts.candle_features(filled).join(
        filled.select("asset_id", "timestamp", "target", "filled"), ["asset_id", "timestamp"])
    model, scored = ts.series_regression(cut_lineage(feats.where(~F.col("filled"))), ts.CANDLE_FEATURES, SPLIT_TS,
                                         min_rows=1, pooled=True)
    out_dir = run_dir(spark, "bar_return_forecast")
    model.select("asset_id", "n_train", "n_eval", "eval_corr").write.parquet(out_dir + "/asset_correlation")
    weights = table(spark, data_dir, "assets").select("asset_id", "weight")
    model.join(weights, "asset_id").agg(
        (F.sum(F.col("eval_corr") * F.col("weight")) / F.sum("weight")).alias("weighted_corr")
    ).write.parquet(out_dir + "/weighted_correlation")
    return scored.select("asset_id", "timestamp", "target", "pred")


# ----------------------------------------------------------------------------- SQL checks

_BARS = "(SELECT DISTINCT * FROM bars)"

CANDLE_FEATURES_SQL = f"""
WITH b AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY asset_id ORDER BY timestamp) AS p FROM {_BARS}),
j AS (SELECT b.*, p1.close AS c1, p5.close AS c5 FROM b
      LEFT JOIN b p1 ON p1.asset_id = b.asset_id AND p1.p = b.p - 1
      LEFT JOIN b p5 ON p5.asset_id = b.asset_id AND p5.p = b.p - 5),
r AS (SELECT *, CASE WHEN close > 0 AND c1 > 0 THEN ln(close) - ln(c1) END AS r1,
             CASE WHEN close > 0 AND c5 > 0 THEN ln(close) - ln(c5) END AS r5 FROM j)
SELECT asset_id, timestamp, high - GREATEST(open, close) AS upper_shadow, LEAST(open, close) - low AS lower_shadow,
       r1 AS ret1, r5 AS ret5, abs(r1) AS abs_ret1 FROM r
"""

GAP_FILL_SQL = f"""
WITH b AS {_BARS},
e AS (SELECT asset_id, MIN(timestamp) AS f, MAX(timestamp) AS l FROM b GROUP BY asset_id),
g AS (SELECT asset_id, unnest(range(f, l + 1, 60)) AS timestamp FROM e)
SELECT g.asset_id, g.timestamp, b.open, b.high, b.low, b.close, b.volume, b.vwap, b.target,
       b.timestamp <> g.timestamp AS filled
FROM g ASOF JOIN b ON b.asset_id = g.asset_id AND b.timestamp <= g.timestamp
"""

SERIES_COVERAGE_SQL = f"""
WITH b AS (SELECT asset_id, timestamp FROM {_BARS}),
s AS (SELECT asset_id, timestamp - LAG(timestamp) OVER (PARTITION BY asset_id ORDER BY timestamp) AS step FROM b),
c AS (SELECT asset_id, step, COUNT(*) AS step_count FROM s WHERE step IS NOT NULL GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY asset_id ORDER BY step_count DESC, step) AS rn FROM c),
t AS (SELECT asset_id, COUNT(*) AS rows, MIN(timestamp) AS f, MAX(timestamp) AS l FROM b GROUP BY asset_id)
SELECT t.asset_id, a.asset_name, t.rows, to_timestamp(t.f) AS first_ts, to_timestamp(t.l) AS last_ts,
       CAST((t.l - t.f) / 60 + 1 - t.rows AS BIGINT) AS missing_minutes, r.step, r.step_count
FROM t LEFT JOIN (SELECT * FROM r WHERE rn <= 3) r ON r.asset_id = t.asset_id
LEFT JOIN assets a ON a.asset_id = t.asset_id
"""

_RET = f"""
WITH b AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY asset_id ORDER BY timestamp) AS p FROM {_BARS}),
ret AS (SELECT b.asset_id, b.timestamp,
               CASE WHEN b.close > 0 AND p1.close > 0 THEN ln(b.close) - ln(p1.close) END AS r
        FROM b LEFT JOIN b p1 ON p1.asset_id = b.asset_id AND p1.p = b.p - 1)
"""

CROSS_SERIES_CORRELATION_SQL = _RET + """
SELECT x.asset_id AS asset_a, y.asset_id AS asset_b, COUNT(*) AS n,
       CASE WHEN stddev_pop(x.r) > 0 AND stddev_pop(y.r) > 0
            THEN covar_pop(x.r, y.r) / (stddev_pop(x.r) * stddev_pop(y.r)) END AS corr
FROM ret x JOIN ret y ON x.timestamp = y.timestamp AND x.asset_id < y.asset_id
WHERE x.r IS NOT NULL AND y.r IS NOT NULL GROUP BY ALL HAVING COUNT(*) >= 2
"""

BUCKETED_CORRELATION_SQL = _RET + """,
ids AS (SELECT asset_id, ROW_NUMBER() OVER (ORDER BY asset_id) AS k FROM (SELECT DISTINCT asset_id FROM bars))
SELECT to_timestamp(floor(x.timestamp / 86400) * 86400) AS bucket_start, COUNT(*) AS pairs,
       CASE WHEN stddev_pop(x.r) > 0 AND stddev_pop(y.r) > 0
            THEN covar_pop(x.r, y.r) / (stddev_pop(x.r) * stddev_pop(y.r)) END AS corr
FROM ret x JOIN ret y ON x.timestamp = y.timestamp
WHERE x.asset_id = (SELECT asset_id FROM ids WHERE k = 1) AND y.asset_id = (SELECT asset_id FROM ids WHERE k = 2)
  AND x.r IS NOT NULL AND y.r IS NOT NULL
GROUP BY 1 HAVING COUNT(*) >= 2
"""
