"""Minute-bar time series: coverage, gap filling, candle features, correlations, regressions.

Bars are keyed by ``(asset_id, timestamp)``. One asset may hold a large share
of all bars, so previous/next bars are found by numbering bars within an asset
with bucketed prefix sums and joining on ``(asset_id, position)`` instead of a
window over the whole asset.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.sequence import earlier, positions

VALUE_COLS = ["open", "high", "low", "close", "volume", "vwap", "target"]
CANDLE_FEATURES = ["upper_shadow", "lower_shadow", "ret1", "ret5", "abs_ret1"]


def numbered(bars: DataFrame) -> DataFrame:
    """Bars with ``pos``: 0-based position within the asset by timestamp."""
    return positions(bars, ["asset_id"], "timestamp", bits=16)


def series_coverage(bars: DataFrame, assets: DataFrame, top: int = 3) -> DataFrame:
    """Rows, first/last time, missing minutes and the most frequent steps per asset."""
    pos = numbered(bars.select("asset_id", "timestamp"))
    steps = earlier(pos, ["asset_id"], [1], ["timestamp"]).where(F.col("timestamp_1").isNotNull()) \
        .select("asset_id", (F.col("timestamp") - F.col("timestamp_1")).alias("step"))
    counts = steps.groupBy("asset_id", "step").agg(F.count(F.lit(1)).alias("step_count"))
    # distinct steps per asset are few; the ranking window runs over them, not over bars
    ranked = counts.withColumn("_r", F.row_number().over(
        Window.partitionBy("asset_id").orderBy(F.col("step_count").desc(), F.col("step").asc())))
    totals = bars.groupBy("asset_id").agg(F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("_f"),
                                          F.max("timestamp").alias("_l"))
    out = totals.join(ranked.where(F.col("_r") <= top), "asset_id", "left").join(assets, "asset_id", "left")
    return out.select(
        "asset_id", "asset_name", "rows", F.timestamp_seconds("_f").alias("first_ts"),
        F.timestamp_seconds("_l").alias("last_ts"),
        ((F.col("_l") - F.col("_f")) / 60 + 1 - F.col("rows")).cast("long").alias("missing_minutes"),
        "step", F.col("step_count").cast("long").alias("step_count"))


def gap_fill(bars: DataFrame, step: int = 60) -> DataFrame:
    """Regular grid first, first + step, ..., last per asset; each point takes the latest bar at or before it."""
    pos = numbered(bars)
    nxt = pos.select("asset_id", (F.col("pos") - 1).alias("pos"), F.col("timestamp").alias("_next"))
    first = bars.groupBy("asset_id").agg(F.min("timestamp").alias("_first"))
    with_next = pos.join(nxt, ["asset_id", "pos"], "left").join(F.broadcast(first), "asset_id")
    # grid indices j with first + step*j in [timestamp, next) (or == timestamp for the last bar)
    j0 = F.ceil((F.col("timestamp") - F.col("_first")) / F.lit(float(step))).cast("long")
    j1 = F.when(F.col("_next").isNull(), F.floor((F.col("timestamp") - F.col("_first")) / F.lit(float(step))))\
        .otherwise(F.ceil((F.col("_next") - F.col("_first")) / F.lit(float(step))) - 1).cast("long")
    cells = with_next.where(j0 <= j1).select(
        "asset_id", "timestamp", "_first", *VALUE_COLS, F.explode(F.sequence(j0, j1)).alias("_j"))
    grid_ts = F.col("_first") + F.col("_j") * step
    return cells.select("asset_id", grid_ts.alias("timestamp"), *VALUE_COLS,
                        (grid_ts != F.col("timestamp")).alias("filled")).select(
        "asset_id", "timestamp", "open", "high", "low", "close", "volume", "vwap", "target", "filled")


def candle_features(bars: DataFrame) -> DataFrame:
    """Shadows and log returns over the previous 1 and 5 existing bars of the same asset."""
    pos = numbered(bars.select("asset_id", "timestamp", "open", "high", "low", "close"))
    lagged = earlier(pos, ["asset_id"], [1, 5], ["close"])

    def ln(c):
        return F.when(F.col(c) > 0, F.log(F.col(c)))
    ret1 = ln("close") - ln("close_1")
    ret5 = ln("close") - ln("close_5")
    return lagged.select(
        "asset_id", "timestamp",
        (F.col("high") - F.greatest("open", "close")).alias("upper_shadow"),
        (F.least("open", "close") - F.col("low")).alias("lower_shadow"),
        ret1.alias("ret1"), ret5.alias("ret5"), F.abs(ret1).alias("abs_ret1"))


def pearson(a: str, b: str):
    """Aggregate expression: Pearson correlation, null when either spread is zero."""
    denom = F.stddev_pop(a) * F.stddev_pop(b)
    return F.when(denom > 0, F.covar_pop(a, b) / denom)


def bucketed_correlation(returns: DataFrame, asset_a: int, asset_b: int, width: int = 86400) -> DataFrame:
    """Correlation of two assets' returns aligned on timestamp, per tumbling bucket (>= 2 pairs)."""
    ra = returns.where(F.col("asset_id") == asset_a).select("timestamp", F.col("ret1").alias("a"))
    rb = returns.where(F.col("asset_id") == asset_b).select("timestamp", F.col("ret1").alias("b"))
    pairs = ra.join(rb, "timestamp").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    bucket = F.floor(F.col("timestamp") / width) * width
    out = pairs.groupBy(bucket.alias("_b")).agg(F.count(F.lit(1)).alias("pairs"), pearson("a", "b").alias("corr"))
    return out.where(F.col("pairs") >= 2).select(F.timestamp_seconds("_b").alias("bucket_start"),
                                                 "pairs", "corr")


def cross_series_correlation(returns: DataFrame) -> DataFrame:
    """Pairwise-complete return correlation for every asset pair (a < b) aligned on timestamp."""
    r = returns.where(F.col("ret1").isNotNull()).select("asset_id", "timestamp", "ret1")
    a = r.select(F.col("asset_id").alias("asset_a"), "timestamp", F.col("ret1").alias("x"))
    b = r.select(F.col("asset_id").alias("asset_b"), "timestamp", F.col("ret1").alias("y"))
    pairs = a.join(b, "timestamp").where(F.col("asset_a") < F.col("asset_b"))
    out = pairs.groupBy("asset_a", "asset_b").agg(F.count(F.lit(1)).alias("n"), pearson("x", "y").alias("corr"))
    return out.where(F.col("n") >= 2)


def _solve(pdf: pd.DataFrame, p: int) -> pd.DataFrame:
    rows = []
    for _, r in pdf.iterrows():
        xtx = np.array(r["xtx"], dtype=float).reshape(p, p)
        xty = np.array(r["xty"], dtype=float)
        coef, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
        rows.append((r["asset_id"], [float(c) for c in coef]))
    return pd.DataFrame(rows, columns=["asset_id", "coef"])


#: Stands for all assets together where a model is fitted on all of them.
ALL_ASSETS = -(2**63)


def _pooled_regression(clean: DataFrame, cols: list[str], min_rows: int,
                       label: str) -> tuple[DataFrame, DataFrame]:
    """``series_regression`` where assets without training rows share one model of all training rows."""
    fitted = clean.where("_train").select("asset_id").distinct().withColumn("_own", F.col("asset_id"))
    known = clean.join(fitted, "asset_id", "left")
    rows = known.where("_train or _own is not null").withColumn("_series", F.col("asset_id"))
    lone = known.where("not _train and _own is null").withColumn("_series", F.lit(ALL_ASSETS))
    shared = clean.where("_train").withColumn("_own", F.lit(None).cast("long")).withColumn("_series", F.lit(ALL_ASSETS))
    keyed = rows.unionByName(lone).unionByName(shared).withColumnsRenamed({"asset_id": "_asset", "_series": "asset_id"})
    # missing features of evaluation rows become the mean, which standardises to 0
    model, scored = _fit_and_score(keyed, cols, min_rows, label, "_asset")
    return model.where(F.col("asset_id") != ALL_ASSETS), scored.drop("asset_id").withColumnRenamed("_asset", "asset_id")


def series_regression(features: DataFrame, feature_cols: Sequence[str], split_ts: int,
                      min_rows: int = 10, label: str = "target", pooled: bool = False) -> tuple[DataFrame, DataFrame]:
    """Per-asset least squares with intercept on standardised features; train before ``split_ts``.

    The Gram matrix X'X and X'y of every asset come from one grouped
    aggregation; only these p x p sums reach the per-asset solve. Returns
    ``(model, scored)`` where ``model`` has one row per asset with
    n_train, n_eval, coef and eval_corr, and ``scored`` holds evaluation rows
    with their predictions. With ``pooled`` every evaluation row with a label is
    scored: a missing feature counts as its mean, and an asset without training
    rows uses a model fitted on the training rows of all assets.
    """
    cols = list(feature_cols)
    clean = features.where(F.col(label).isNotNull()).withColumn("_train", F.col("timestamp") < split_ts)
    complete = F.lit(True)
    for c in cols:
        complete &= F.col(c).isNotNull()
    clean = clean.where(complete | (F.lit(pooled) & ~F.col("_train")))
    if pooled:
        return _pooled_regression(clean, cols, min_rows, label)
    return _fit_and_score(clean, cols, min_rows, label)


def _fit_and_score(clean: DataFrame, cols: list[str], min_rows: int, label: str, *keep: str) -> tuple[DataFrame, DataFrame]:
    stats = clean.where("_train").groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("n_train"),
        *[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols])
    z = clean.join(stats, "asset_id").select(
        "asset_id", *keep, "timestamp", "_train", F.col(label).alias("_y"), "n_train",
        F.array(F.lit(1.0), *[F.coalesce(F.try_divide(F.col(c) - F.col(f"_m_{c}"),
                                                      F.nullif(F.col(f"_s_{c}"), F.lit(0.0))), F.lit(0.0))
                              for c in cols]).alias("_x"))
    p = len(cols) + 1
    gram = z.where("_train").groupBy("asset_id").agg(
        F.array(*[F.sum(F.col("_x")[i] * F.col("_x")[j]) for i in range(p) for j in range(p)]).alias("xtx"),
        F.array(*[F.sum(F.col("_x")[i] * F.col("_y")) for i in range(p)]).alias("xty"))
    schema = T.StructType([T.StructField("asset_id", T.LongType()),
                           T.StructField("coef", T.ArrayType(T.DoubleType()))])
    coefs = gram.groupBy("asset_id").applyInPandas(lambda pdf: _solve(pdf, p), schema)
    scored = z.where(~F.col("_train")).join(coefs, "asset_id").select(
        "asset_id", *keep, "timestamp", F.col("_y").alias(label),
        F.aggregate(F.zip_with("_x", "coef", lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v).alias("pred"))
    evals = scored.groupBy("asset_id").agg(F.count(F.lit(1)).alias("n_eval"),
                                           pearson("pred", label).alias("eval_corr"))
    model = stats.select("asset_id", "n_train").join(evals, "asset_id").join(coefs, "asset_id").where(
        (F.col("n_train") >= min_rows) & (F.col("n_eval") >= min_rows)).select(
        "asset_id", "n_train", "n_eval", "coef", "eval_corr")
    return model, scored
