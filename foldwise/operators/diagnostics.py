"""Error analysis of stored predictions: per-class summaries, error rates by value, worst mistakes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.topk import top_k


def class_error_summary(scored: DataFrame, threshold: float = 0.5, uncertain_below: float = 0.6,
                        warn_ratio: float = 1.5) -> DataFrame:
    """Support, errors, FN/FP, confidence on errors, uncertainty and error-rate-to-share per class."""
    label = F.when(F.col("pred") >= threshold, 1).otherwise(0)
    conf = F.greatest(F.col("pred"), F.lit(1.0) - F.col("pred"))
    rows = scored.select("experiment", F.col("target").cast("int").alias("y"), label.alias("yhat"),
                         conf.alias("conf"))
    per = []
    for c in (0, 1):
        per.append(rows.groupBy("experiment").agg(
            F.lit(c).alias("class"),
            F.count_if(F.col("y") == c).alias("support"),
            F.count_if((F.col("y") == c) & (F.col("yhat") != c)).alias("errors"),
            F.count_if((F.col("y") == c) & (F.col("yhat") != c)).alias("fn"),
            F.count_if((F.col("y") != c) & (F.col("yhat") == c)).alias("fp"),
            F.avg(F.when((F.col("y") == c) & (F.col("yhat") != c), F.col("conf"))).alias("mean_conf_errors"),
            F.count_if((F.col("y") == c) & (F.col("conf") < uncertain_below)).alias("uncertain"),
            F.count(F.lit(1)).alias("_n")))
    out = per[0].unionByName(per[1])
    rate = F.try_divide(F.col("errors").cast("double"), F.col("support"))
    ratio = F.try_divide(rate, F.col("support") / F.col("_n"))
    return out.select("experiment", F.col("class").cast("int"), F.col("support").cast("long"),
                      F.col("errors").cast("long"), rate.alias("error_rate"), F.col("fn").cast("long"),
                      F.col("fp").cast("long"), "mean_conf_errors", F.col("uncertain").cast("long"),
                      ratio.alias("ratio"), F.coalesce(ratio > warn_ratio, F.lit(False)).alias("warn"))


def error_by_feature(scored: DataFrame, features: Sequence[str], k: int = 20, min_rows: int = 10,
                     threshold: float = 0.5) -> DataFrame:
    """Error rate per (feature, value), values with at least ``min_rows`` rows, top k per feature."""
    err = ((F.col("pred") >= threshold).cast("int") != F.col("target")).cast("double")
    long = scored.select(err.alias("_e"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c).cast("string"), F.lit("null")).alias("value"))
        for c in features])).alias("_fv")).select("_e", "_fv.feature", "_fv.value")
    rates = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows"), F.avg("_e").alias("error_rate")) \
        .where(F.col("rows") >= min_rows).withColumn("_negrows", -F.col("rows"))
    return top_k(rates, ["feature"], "error_rate", k, tie_cols=["_negrows", "value"]).select(
        "feature", "rank", "value", "rows", "error_rate")


def worst_errors(scored: DataFrame, k: int = 50, threshold: float = 0.5) -> DataFrame:
    """The k mistakes with the largest 1 - p(true class) per experiment (ties by smaller id)."""
    p_true = F.when(F.col("target") == 1, F.col("pred")).otherwise(F.lit(1.0) - F.col("pred"))
    mistakes = scored.where((F.col("pred") >= threshold).cast("int") != F.col("target")) \
        .withColumn("error_size", F.lit(1.0) - p_true)
    return top_k(mistakes, ["experiment"], "error_size", k, tie_cols=["id"]).select(
        "experiment", "rank", "id", "target", "pred", "error_size")
