"""Cross-validation splits, sampling and class balancing.

Every random choice is a seeded hash of the row key (see
``foldwise.functions.hashing``), so assignments depend only on the key set and
the seed, never on partitioning or file order. Exact quotas (fold sizes,
per-class sample counts) come from distributed ranks, not from a global
window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.fanout import attach_row, repeat_over
from foldwise.functions.hashing import seeded_hash, unit_uniform
from foldwise.functions.prefix import prefix_sums, row_ranks


def kfold(df: DataFrame, id_col: str = "id", k: int = 5, seed: int = 42) -> DataFrame:
    """Shuffled k-fold: rows ranked by hash(seed, id); fold = rank mod k.

    Fold sizes differ by at most one.
    """
    ranked = row_ranks(df.select(id_col), [], seeded_hash(seed, id_col), [id_col])
    return ranked.select(id_col, F.pmod(F.col("rank0"), F.lit(k)).cast("int").alias("fold"))


def stratified_kfold(df: DataFrame, id_col: str = "id", label_col: str = "target", k: int = 5,
                     seeds: Sequence[int] = (42,)) -> DataFrame:
    """Repeated stratified k-fold, one repeat per seed.

    Within a class, rows are ranked by hash(seed, id) and dealt round-robin,
    so per-class fold counts differ by at most one.
    """
    rows = repeat_over(df.select(id_col, label_col), [(i, str(s)) for i, s in enumerate(seeds)],
                       [("repeat", "int"), ("seed", "string")])
    key = F.conv(F.substring(F.md5(F.concat(F.col("seed"), F.lit(":"),
                                            F.col(id_col).cast("string"))), 1, 15), 16, 10
                 ).cast("bigint")
    ranked = row_ranks(rows, ["repeat", label_col], key, [id_col])
    return ranked.select("repeat", id_col,
                         F.pmod(F.col("rank0"), F.lit(k)).cast("int").alias("fold"))


def _class_sizes(df: DataFrame, label_col: str) -> DataFrame:
    # One row per class: bounded by the number of classes, safe to broadcast.
    return F.broadcast(df.groupBy(label_col).agg(F.count(F.lit(1)).alias("_n")))


def holdout_split(df: DataFrame, id_col: str = "id", label_col: str = "target",
                  test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Stratified holdout: in each class of size n exactly round(test_size * n) rows are 'valid'."""
    ranked = row_ranks(df.select(id_col, label_col), [label_col], seeded_hash(seed, id_col), [id_col])
    quota = F.round(F.col("_n") * F.lit(test_size)).cast("long")
    return ranked.join(_class_sizes(df, label_col), label_col).select(
        id_col, F.when(F.col("rank0") < quota, "valid").otherwise("train").alias("part"))


def stratified_sample(df: DataFrame, fraction: float, seed: int, id_col: str = "id",
                      label_col: str = "target") -> DataFrame:
    """Exactly round(fraction * n) rows of each class, chosen by hash(seed, id)."""
    ranked = row_ranks(df, [label_col], seeded_hash(seed, id_col), [id_col])
    quota = F.round(F.col("_n") * F.lit(fraction)).cast("long")
    return (ranked.join(_class_sizes(df, label_col), label_col)
            .where(F.col("rank0") < quota).select(*df.columns))


def undersample(df: DataFrame, id_col: str = "id", label_col: str = "target",
                seed: int = 42) -> DataFrame:
    """All minority rows plus as many majority rows (smallest hash ranks)."""
    sizes = _class_sizes(df, label_col)
    m = sizes.agg(F.min("_n").alias("_m"))
    ranked = row_ranks(df, [label_col], seeded_hash(seed, id_col), [id_col])
    return (attach_row(ranked, m)
            .where(F.col("rank0") < F.col("_m")).select(*df.columns))


def oversample(df: DataFrame, id_col: str = "id", label_col: str = "target",
               seed: int = 42) -> DataFrame:
    """Repeat minority rows until each class has the majority count M.

    With m minority rows, q = M div m and r = M mod m: the r minority rows of
    smallest hash rank appear q + 1 times, the others q times. ``copy`` is the
    0-based copy number.
    """
    sizes = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("_n"))
    big = sizes.agg(F.max("_n").alias("_M"))
    ranked = row_ranks(df, [label_col], seeded_hash(seed, id_col), [id_col])
    joined = attach_row(ranked.join(F.broadcast(sizes), label_col), big)
    q = F.floor(F.col("_M") / F.col("_n"))
    r = F.pmod(F.col("_M"), F.col("_n"))
    copies = q + F.when(F.col("rank0") < r, 1).otherwise(0)
    return joined.select(
        *df.columns, F.explode(F.sequence(F.lit(0), (copies - 1).cast("int"))).alias("copy")
    ).select(id_col, "copy", *[c for c in df.columns if c != id_col])


def class_weights(df: DataFrame, id_col: str = "id", label_col: str = "target") -> DataFrame:
    """Balanced weight N / (K n_c) per row and the negatives/positives ratio."""
    sizes = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("_cn"))
    totals = sizes.agg(F.sum("_cn").alias("_total"), F.count(F.lit(1)).alias("_K"),
                       F.sum(F.when(F.col(label_col) == 1, F.col("_cn"))).alias("_pos"),
                       F.sum(F.when(F.col(label_col) != 1, F.col("_cn"))).alias("_neg"))
    return (df.select(id_col, label_col)
            .join(F.broadcast(sizes), label_col).transform(lambda d: attach_row(d, totals))
            .select(id_col, label_col,
                    (F.col("_total") / (F.col("_K") * F.col("_cn"))).alias("weight"),
                    F.try_divide(F.col("_neg").cast("double"), F.col("_pos")).alias("pos_weight")))


def class_shuffle_augment(df: DataFrame, value_cols: Sequence[str], id_col: str = "id",
                          label_col: str = "target", t: int = 2, seed: int = 42) -> DataFrame:
    """Add copies whose columns are independent within-class permutations.

    Positives get ``t`` copies, negatives ``t // 2``. For each (class, copy,
    column) the values are ranked by hash(seed, copy, column, id); the value of
    rank j goes to slot j of the copy, so each copy holds exactly the class's
    multiset per column. Nulls move with their slot.
    """
    long = df.select(id_col, label_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
        for c in value_cols])).alias("_cv")).select(id_col, label_col, "_cv.column", "_cv.value")
    long = repeat_over(long, [(c,) for c in range(1, t + 1)], [("copy", "int")]).where(
        (F.col("copy") <= F.when(F.col(label_col) == 1, F.lit(t)).otherwise(F.lit(t // 2))))
    ranked = row_ranks(long, [label_col, "copy", "column"],
                       seeded_hash(seed, "copy", "column", id_col), [id_col], rank_col="slot")
    wide = (ranked.groupBy(label_col, "copy", "slot").pivot("column", list(value_cols))
            .agg(F.first("value")))
    augmented = wide.select(F.lit(None).cast("bigint").alias(id_col), "copy",
                            *[F.col(c) for c in value_cols], label_col)
    original = df.select(id_col, F.lit(0).alias("copy"),
                         *[F.col(c).cast("double") for c in value_cols], label_col)
    return original.unionByName(augmented)


def group_kfold(groups: DataFrame, group_col: str, size_col: str, k: int = 5) -> DataFrame:
    """Deal groups (largest first, ties by key) to the fold with the fewest rows so far.

    Groups of one size are dealt in turns: the folds that are level take one each,
    again and again, until the next fold is level too. Only the number of groups of
    each size is needed to plan these turns; each group then finds its fold by its
    rank among the groups of its size.
    """
    sized = groups.select(group_col, F.col(size_col).cast("long")).withColumn("_one", F.lit(1))
    counts = {row[size_col]: row["count"] for row in sized.groupBy(size_col).count().collect()}
    turns = groups.sparkSession.createDataFrame(plan_turns(counts, k), f"{size_col} long, _low long, _high long, _turn array<int>")
    text = F.coalesce(F.col(group_col).cast("string"), F.lit(""))
    first_letters = F.ascii(text) * 0x110000 + F.ascii(F.substring(text, 2, 1))  # rises with the key
    ranked = prefix_sums(sized, [size_col], [group_col], ["_one"], bucket=first_letters.cast("long"))
    found = ranked.join(turns, size_col).where("_one_before >= _low and _one_before < _high")
    at = F.pmod(F.col("_one_before") - F.col("_low"), F.size("_turn"))
    return found.select(group_col, size_col, F.get("_turn", at.cast("int")).alias("fold"))


def plan_turns(counts: dict[int, int], k: int) -> list[tuple[int, int, int, list[int]]]:
    """For each size, from the largest: ranges of ranks and the folds that take turns over them."""
    totals, plan = [0] * k, []
    for size in sorted(counts, reverse=True):
        low, left = 0, counts[size]
        while left:
            order = sorted(range(k), key=lambda f: (totals[f], f))
            after = totals[order[0]] + size, order[0]
            level = [f for f in order if (totals[f], f) < after] or order[:1]
            rounds = left // len(level) + 1
            if len(level) < k and size:
                last, following = level[-1], order[len(level)]
                gap = totals[following] - totals[last]
                rounds = min(rounds, gap // size + (1 if gap % size or last < following else 0))
            take = min(left, max(1, rounds) * len(level))
            plan.append((size, low, low + take, level))
            for i, f in enumerate(level):
                totals[f] += size * ((take - i + len(level) - 1) // len(level))
            low, left = low + take, left - take
    return plan


def time_split(df: DataFrame, ts_col: str, train: tuple[int, int], test: tuple[int, int]) -> DataFrame:
    """Label rows 'train' or 'test' by inclusive epoch-second windows; drop the rest."""
    ts = F.col(ts_col)
    part = (F.when(ts.between(train[0], train[1]), "train")
            .when(ts.between(test[0], test[1]), "test"))
    return df.withColumn("part", part).where(F.col("part").isNotNull())


def bootstrap_weight(seed, *key_cols):
    """Poisson(1) bootstrap multiplicity from a hash (inverse CDF on a uniform)."""
    u = unit_uniform(seed, *key_cols)
    # Poisson(1) cumulative probabilities: P(X <= j) for j = 0..6.
    cdf = [0.36787944117144233, 0.7357588823428847, 0.9196986029286058, 0.9810118431238462,
           0.9963401531726563, 0.9994058151824183, 0.9999167588507867]
    expr = F.lit(7)
    for j in reversed(range(len(cdf))):
        expr = F.when(u < cdf[j], F.lit(j)).otherwise(expr)
    return expr
