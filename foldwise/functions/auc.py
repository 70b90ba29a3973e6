"""Exact and binned area under the ROC curve, for many groups in one job.

Scores are first reduced to one row per ``(group, score)`` with positive and
negative counts, so ties are handled exactly (a tied positive/negative pair
counts one half) and the work after the first aggregation is bounded by the
number of distinct scores, not rows. Running totals use bucketed prefix sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.fanout import attach_row
from foldwise.functions.prefix import _as_list, prefix_sums


def score_counts(df: DataFrame, group_cols, score_col: str, label_col: str) -> DataFrame:
    """Positive/negative counts per (group, distinct score); nulls are left out."""
    group_cols = _as_list(group_cols)
    clean = df.where(F.col(score_col).isNotNull() & F.col(label_col).isNotNull())
    return clean.groupBy(*group_cols, F.col(score_col).alias("score")).agg(
        F.sum(F.when(F.col(label_col) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label_col) == 1, 0).otherwise(1)).cast("long").alias("neg"))


def grouped_auc(df: DataFrame, group_cols, score_col: str, label_col: str,
                auc_col: str = "auc") -> DataFrame:
    """One row per group: ``n_pos``, ``n_neg`` and the exact AUC (null if a class is absent)."""
    group_cols = _as_list(group_cols)
    counts = prefix_sums(score_counts(df, group_cols, score_col, label_col),
                         group_cols, ["score"], ["neg"])
    agg = counts.groupBy(*group_cols).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") * 0.5)).alias("_num"))
    return agg.select(
        *group_cols, "n_pos", "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_num") / (F.col("n_pos").cast("double") * F.col("n_neg")))
        .alias(auc_col))


def roc_points(df: DataFrame, group_cols, score_col: str, label_col: str) -> DataFrame:
    """ROC curve per group: at every distinct score t, fpr and tpr of ``score >= t``."""
    group_cols = _as_list(group_cols)
    counts = prefix_sums(score_counts(df, group_cols, score_col, label_col),
                         group_cols, ["score"], ["neg", "pos"])
    totals = counts.groupBy(*group_cols).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    joined = counts.join(totals, group_cols, "inner") if group_cols else attach_row(counts, totals)
    return joined.select(
        *group_cols, F.col("score").alias("threshold"),
        F.try_divide(F.col("_N") - F.col("neg_before"), F.col("_N").cast("double")).alias("fpr"),
        F.try_divide(F.col("_P") - F.col("pos_before"), F.col("_P").cast("double")).alias("tpr"))


def binned_auc(df: DataFrame, group_cols, score_col: str, label_col: str,
               bins: int = 1 << 16) -> DataFrame:
    """AUC from a histogram of scores in [0, 1] with ``bins`` equal bins.

    Pairs that fall in the same bin count one half. ``error_bound`` is the
    share of positive/negative pairs sharing a bin, which bounds the absolute
    difference from the exact AUC.
    """
    group_cols = _as_list(group_cols)
    binned = df.where(F.col(score_col).isNotNull() & F.col(label_col).isNotNull()).withColumn(
        "_bin", F.least(F.greatest(F.floor(F.col(score_col) * bins), F.lit(0)), F.lit(bins - 1)))
    counts = binned.groupBy(*group_cols, "_bin").agg(
        F.sum(F.when(F.col(label_col) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label_col) == 1, 0).otherwise(1)).cast("long").alias("neg"))
    counts = prefix_sums(counts, group_cols, ["_bin"], ["neg"],
                         bucket=F.floor(F.col("_bin") / F.lit(max(1, bins // 256))))
    agg = counts.groupBy(*group_cols).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") * 0.5)).alias("_num"),
        F.sum(F.col("pos") * F.col("neg").cast("double")).alias("_tied"))
    denom = F.col("n_pos").cast("double") * F.col("n_neg")
    return agg.select(
        *group_cols, (F.col("n_pos") + F.col("n_neg")).alias("n"),
        F.when(denom > 0, F.col("_num") / denom).alias("approx_auc"),
        F.when(denom > 0, F.col("_tied") * 0.5 / denom).alias("error_bound"))
