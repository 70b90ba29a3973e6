"""Exact quantiles with linear interpolation, computed without gathering a group.

Spark's ``percentile`` keeps every value of a group in one buffer. Here values
are reduced to ``(group, value, count)``, ranked with bucketed running totals,
and each group's target ranks (``h = (n - 1) q``, its floor and ceiling) are
matched against the rank interval of every distinct value. The result equals
NumPy/pandas linear interpolation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.fanout import attach_row
from foldwise.functions.prefix import _as_list, prefix_sums


def exact_quantiles(df: DataFrame, group_cols, value_col: str, probs: Sequence[float],
                    prefix: str = "q") -> DataFrame:
    """One row per group with non-null values: ``n`` and ``<prefix>0 .. <prefix>{len-1}``."""
    group_cols = _as_list(group_cols)
    counts = (df.where(F.col(value_col).isNotNull())
              .groupBy(*group_cols, F.col(value_col).cast("double").alias("_v"))
              .agg(F.count(F.lit(1)).alias("_c")))
    return quantiles_of_counts(counts, group_cols, probs, prefix)


def quantiles_of_counts(counts: DataFrame, group_cols: Sequence[str], probs: Sequence[float],
                        prefix: str = "q") -> DataFrame:
    """``exact_quantiles`` of values that are counted already: ``_v`` (a distinct value of its group) and ``_c``."""
    counts = prefix_sums(counts, group_cols, ["_v"], ["_c"])
    sizes = counts.groupBy(*group_cols).agg(F.sum("_c").alias("n"))
    targets = F.array(*[F.struct(
        F.lit(i).alias("i"),
        F.floor((F.col("n") - 1) * F.lit(float(p))).alias("lo"),
        F.ceil((F.col("n") - 1) * F.lit(float(p))).alias("hi"),
        ((F.col("n") - 1) * F.lit(float(p)) - F.floor((F.col("n") - 1) * F.lit(float(p)))).alias("frac"))
        for i, p in enumerate(probs)])
    sized = sizes.select(*group_cols, "n", targets.alias("_t"))
    joined = counts.join(sized, group_cols) if group_cols else attach_row(counts, sized)
    start, end = F.col("_c_before"), F.col("_c_before") + F.col("_c")
    hits = joined.select(*group_cols, "n", F.explode(F.filter(F.transform(
        "_t", lambda t: F.struct(t["i"].alias("i"), t["frac"].alias("frac"),
                                 ((t["lo"] >= start) & (t["lo"] < end)).alias("is_lo"),
                                 ((t["hi"] >= start) & (t["hi"] < end)).alias("is_hi"))),
        lambda x: x["is_lo"] | x["is_hi"])).alias("_h"), "_v")
    per = hits.groupBy(*group_cols, "n", F.col("_h.i").alias("i")).agg(
        F.max(F.when(F.col("_h.is_lo"), F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_h.is_hi"), F.col("_v"))).alias("_hi"),
        F.first("_h.frac").alias("_f"))
    per = per.withColumn("_q", F.col("_lo") + F.col("_f") * (F.col("_hi") - F.col("_lo")))
    return per.groupBy(*group_cols, "n").agg(
        *[F.max(F.when(F.col("i") == i, F.col("_q"))).alias(f"{prefix}{i}") for i in range(len(probs))])


def column_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                     prefix: str = "q") -> DataFrame:
    """Exact quantiles of several numeric columns at once: one row per column name."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols
    ])).alias("_cv")).select("_cv.column", "_cv.value")
    return exact_quantiles(long, ["column"], "value", probs, prefix)
