"""Exact top-k per group without sorting whole groups in one task.

Rows are first reduced to *levels* (distinct values of the sort key per
group, with row counts); a running total over the small level table tells
how many rows rank ahead of each level. Only levels that can still reach the
top k are kept, and only inside them are ties broken. A level with very many
tied rows is dealt over parts first, of which each passes on k rows at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.prefix import _as_list, prefix_sums


def first_k(df: DataFrame, group_cols, order: Sequence[str | Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per group in ``order``, numbered from 1; for a ``k`` that does not grow with the data.

    Each group is dealt over as many parts as the session shuffles to. Only the
    first k rows of every part are ranked against each other.
    """
    groups = _as_list(group_cols)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for within in ([*groups, "_part"], groups):
        dealt = dealt.withColumn(rank_col, F.row_number().over(Window.partitionBy(*within).orderBy(*order)))
        dealt = dealt.where(F.col(rank_col) <= k)
    return dealt.drop("_part")


def top_k(df: DataFrame, group_cols, key_col: str, k: int, tie_cols: Sequence[str] = (),
          descending: bool = True, rank_col: str = "rank") -> DataFrame:
    """Rows with rank 1..k per group by ``key_col`` (descending by default), ties by ``tie_cols`` ascending."""
    group_cols = _as_list(group_cols)
    sign = -1.0 if descending else 1.0
    levels = df.groupBy(*group_cols, key_col).agg(F.count(F.lit(1)).alias("_lc"))
    levels = prefix_sums(levels.withColumn("_ord", F.col(key_col).cast("double") * sign),
                         group_cols, ["_ord"], ["_lc"])
    alive = levels.where(F.col("_lc_before") < k).select(*group_cols, key_col, "_lc_before")
    cand = df.join(alive, [*group_cols, key_col], "inner")
    ranked = first_k(cand, [*group_cols, key_col], list(tie_cols) or [F.lit(0)], k, "_in_level")
    ranked = ranked.withColumn(rank_col, (F.col("_lc_before") + F.col("_in_level")).cast("int"))
    return ranked.where(F.col(rank_col) <= k).drop("_lc_before", "_in_level")
