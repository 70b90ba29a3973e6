"""Distributed running totals and ranks.

A window ordered over a whole table (or over one huge group) runs in a single
task. Instead, rows are cut into ordered buckets - either a caller-supplied
monotone bucket expression or per-group approximate quantile edges - each
bucket is totalled, the small table of bucket totals is accumulated, and the
window only runs inside a bucket. The result equals the global running total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.fanout import attach_row

DEFAULT_BUCKETS = 256


def _as_list(cols) -> list:
    if cols is None:
        return []
    if isinstance(cols, (str, Column)):
        return [cols]
    return list(cols)


def quantile_buckets(df: DataFrame, group_cols: Sequence[str], key_col: str,
                     n_buckets: int = DEFAULT_BUCKETS, bucket_col: str = "_bucket") -> DataFrame:
    """Add a bucket number that is monotone in ``key_col`` within each group.

    Edges are ``n_buckets - 1`` approximate quantiles per group; equal keys
    always share a bucket.
    """
    group_cols = _as_list(group_cols)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    edges = df.groupBy(*group_cols).agg(
        F.percentile_approx(F.col(key_col).cast("double"), probs, 2000).alias("_edges"))
    keyed = df.join(edges, group_cols, "left") if group_cols else attach_row(df, edges)
    return keyed.withColumn(bucket_col, count_below(F.col("_edges"), F.col(key_col).cast("double"), n_buckets)).drop("_edges")


def count_below(edges: Column, key: Column, most: int) -> Column:
    """Number of ascending ``edges`` (fewer than ``2 * most``) below ``key``, by binary search."""
    steps = [1 << i for i in reversed(range(most.bit_length()))]
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda found, step: F.when(
        F.get(edges, found + step - 1) < key, found + step).otherwise(found))


def prefix_sums(df: DataFrame, group_cols, order_cols, sum_cols,
                bucket: Column | None = None, n_buckets: int = DEFAULT_BUCKETS,
                suffix: str = "_before") -> DataFrame:
    """Add ``<c><suffix>``: sum of ``c`` over earlier rows of the same group.

    Rows must be unique per ``(group_cols, order_cols)``; "earlier" means a
    smaller ``order_cols`` tuple. ``bucket`` is an optional integer expression
    that is non-decreasing in the order; without it, per-group quantile edges
    of the first order column are used.
    """
    group_cols = _as_list(group_cols)
    order_cols = _as_list(order_cols)
    sum_cols = _as_list(sum_cols)
    if bucket is not None:
        data = df.withColumn("_bucket", bucket)
    else:
        data = quantile_buckets(df, group_cols, order_cols[0], n_buckets)

    totals = data.groupBy(*group_cols, "_bucket").agg(
        *[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    offset_window = (Window.partitionBy(*group_cols) if group_cols else Window).orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, "_bucket",
        *[F.coalesce(F.sum(f"_tot_{c}").over(offset_window), F.lit(0)).alias(f"_off_{c}")
          for c in sum_cols])

    inner = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols) \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = data.select(
        "*", *[F.coalesce(F.sum(c).over(inner), F.lit(0)).alias(f"_loc_{c}") for c in sum_cols])
    joined = local.join(offsets, [*group_cols, "_bucket"], "left")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"_off_{c}") + F.col(f"_loc_{c}")).alias(f"{c}{suffix}") for c in sum_cols])
    return out


def row_ranks(df: DataFrame, group_cols, key: Column, tie_cols, bucket_bits: int = 8,
              rank_col: str = "rank0") -> DataFrame:
    """0-based position of each row in ``key`` order (ties by ``tie_cols``) within its group.

    ``key`` must be a non-negative 60-bit hash; its top ``bucket_bits`` bits
    are the bucket, so no quantile pass is needed.
    """
    shift = 60 - bucket_bits
    data = df.withColumn("_key", key).withColumn("_one", F.lit(1))
    ranked = prefix_sums(data, group_cols, ["_key", *_as_list(tie_cols)], ["_one"],
                         bucket=F.shiftright(F.col("_key"), shift))
    return ranked.withColumnRenamed("_one_before", rank_col).drop("_key", "_one")
