"""Categorical encoders, including leakage-safe out-of-fold target encoders.

Most encoders work on the long form ``(id, column, value)`` so that one
aggregation serves every encoded column instead of one job per column.

Out-of-fold encoders use *fold statistics*: ``(count, sum of target)`` per
``(column, value, fold)`` is aggregated once; the statistics of "all other
folds" are the total minus the own fold. Training rows look up their own
fold's complement; test rows average the k complements (a value absent from a
fold still has a complement). Lookups are equi-joins whose strategy
(broadcast or shuffle, skew splitting) is chosen by adaptive execution from the
measured size of the statistics table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.fanout import attach_row, repeat_over
from foldwise.functions.hashing import seeded_hash
from foldwise.functions.prefix import prefix_sums, quantile_buckets

NULL_TOKEN = "\u0000null"


def long_form(df: DataFrame, id_col: str, cols: Sequence[str], extra: Sequence[str] = (),
              null_as_value: bool = False) -> DataFrame:
    """``(id, *extra, column, value)`` with ``value`` as string, one row per input cell."""
    def val(c):
        v = F.col(c).cast("string")
        return F.coalesce(v, F.lit(NULL_TOKEN)) if null_as_value else v
    return df.select(id_col, *extra, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), val(c).alias("value")) for c in cols])).alias("_cv")
    ).select(id_col, *extra, "_cv.column", "_cv.value")


def string_bucket(col: Column) -> Column:
    """Integer monotone in the byte order of a string (its first two code points)."""
    return (F.ascii(F.substring(col, 1, 1)).cast("long") * F.lit(1114112)
            + F.ascii(F.substring(col, 2, 1)).cast("long"))


def rank_strings(values: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """0-based byte-order rank of distinct strings within each group (distributed)."""
    data = values.withColumn("_one", F.lit(1))
    ranked = prefix_sums(data, list(group_cols), [value_col], ["_one"],
                         bucket=string_bucket(F.col(value_col)))
    return ranked.withColumnRenamed("_one_before", "rank0").drop("_one")


# --------------------------------------------------------------------------- fixed maps

# Level orders of the ordered categorical columns.
ORD_1_LEVELS = ["Bronze", "Silver", "Gold", "Platinum", "Diamond"]
ORD_2_LEVELS = ["Cold", "Cool", "Mild", "Warm", "Hot", "Scorching"]


def map_levels(col: str, levels: Sequence[str]) -> Column:
    """Exact-match level map; anything else (including case or space variants) is null."""
    mapping = F.create_map(*[x for i, lv in enumerate(levels) for x in (F.lit(lv), F.lit(i))])
    return F.try_element_at(mapping, F.col(col)).cast("int")


def letter_rank(col: str, upper: bool) -> Column:
    """Alphabetical rank of a single letter from 0; other values are null."""
    pattern, base = ("^[A-Z]$", 65) if upper else ("^[a-z]$", 97)
    return F.when(F.col(col).rlike(pattern), F.ascii(F.col(col)) - base).cast("int")


def ordinal_encode(train: DataFrame, test: DataFrame, id_col: str = "id") -> DataFrame:
    """Ordered levels to integers; ``ord_5`` by byte-order rank over both tables."""
    both = train.select(id_col, *[f"ord_{i}" for i in range(1, 6)]).unionByName(
        test.select(id_col, *[f"ord_{i}" for i in range(1, 6)]))
    ranks = rank_strings(both.where(F.col("ord_5").isNotNull()).select("ord_5").distinct(),
                         [], "ord_5")
    return both.join(ranks, "ord_5", "left").select(
        id_col,
        map_levels("ord_1", ORD_1_LEVELS).alias("ord_1_enc"),
        map_levels("ord_2", ORD_2_LEVELS).alias("ord_2_enc"),
        letter_rank("ord_3", upper=False).alias("ord_3_enc"),
        letter_rank("ord_4", upper=True).alias("ord_4_enc"),
        F.col("rank0").cast("int").alias("ord_5_enc"))


# --------------------------------------------------------------------------- count encoders

def _both(train: DataFrame, test: DataFrame, id_col: str, cols: Sequence[str]) -> DataFrame:
    return train.select(id_col, *cols).unionByName(test.select(id_col, *cols))


def one_hot(train: DataFrame, test: DataFrame, cols: Sequence[str], id_col: str = "id") -> DataFrame:
    """Long-form indicators over the training vocabulary; binary columns keep their second level."""
    vocab = long_form(train, id_col, cols).where(F.col("value").isNotNull()) \
        .select("column", F.col("value").alias("level")).distinct()
    sizes = vocab.groupBy("column").agg(F.count(F.lit(1)).alias("_k"),
                                        F.max("level").alias("_last"))
    vocab = vocab.join(sizes, "column").where((F.col("_k") != 2) | (F.col("level") == F.col("_last")))
    rows = long_form(_both(train, test, id_col, cols), id_col, cols)
    return rows.join(vocab.select("column", "level"), "column").select(
        id_col, "column", "level",
        F.when(F.col("value") == F.col("level"), 1).otherwise(0).alias("indicator"))


def sum_contrast(train: DataFrame, test: DataFrame, cols: Sequence[str], id_col: str = "id") -> DataFrame:
    """Sum-contrast codes of columns with few levels: one number fewer than levels, the last level all -1.

    Levels are numbered by first appearance in order of id. Nulls count as the most
    frequent training value; a value that training rows lack is 0 everywhere.
    """
    seen = long_form(train, id_col, cols).groupBy("column", "value").agg(F.count("*").alias("_n"), F.min(id_col).alias("_first"))
    usual = seen.where(F.col("value").isNotNull()).groupBy("column").agg(F.min_by("value", F.struct(-F.col("_n"), "value")).alias("_usual"))
    levels = seen.join(usual, "column").groupBy("column", "_usual", F.coalesce("value", "_usual").alias("value")).agg(
        F.min("_first").alias("_first"))
    coded = levels.groupBy("column", "_usual").agg(  # one short list of levels for each column
        F.transform(F.array_sort(F.collect_list(F.struct("_first", "value"))), lambda level: level["value"]).alias("_levels"))
    rows = long_form(_both(train, test, id_col, cols), id_col, cols).join(F.broadcast(coded), "column", "left")
    place, last = F.array_position("_levels", F.coalesce("value", "_usual")), F.size("_levels")
    numbers = F.transform(F.slice("_levels", 1, F.greatest(last - 1, F.lit(0))), lambda _, i:
                          F.when(place == last, -1).when(place == i + 1, 1).otherwise(0))
    return rows.select(id_col, "column", F.coalesce(numbers, F.array().cast("array<int>")).alias("contrast"))


def binary_encode(train: DataFrame, test: DataFrame, cols: Sequence[str],
                  id_col: str = "id") -> DataFrame:
    """Codes by first appearance (train by id, then test by id); null = max code + 1; bits MSB first."""
    rows = long_form(train, id_col, cols, extra=[]).withColumn("_src", F.lit(0)).unionByName(
        long_form(test, id_col, cols).withColumn("_src", F.lit(1)))
    first = rows.where(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.min(F.struct("_src", id_col)).alias("_first")
    ).select("column", "value", F.col("_first._src").alias("_src"),
             F.col(f"_first.{id_col}").alias("_fid"), F.lit(1).alias("_one"))
    first = quantile_buckets(first, ["column", "_src"], "_fid", bucket_col="_qb") \
        .withColumn("_b", F.col("_src") * 10000 + F.col("_qb"))
    codes = prefix_sums(first, ["column"], ["_src", "_fid"], ["_one"], bucket=F.col("_b")) \
        .select("column", "value", F.col("_one_before").alias("code"))
    n_codes = codes.groupBy("column").agg(F.count(F.lit(1)).alias("_nc"))
    has_null = rows.groupBy("column").agg(
        F.max(F.col("value").isNull().cast("int")).alias("_hn"))
    width = n_codes.join(has_null, "column").select(
        "column", F.col("_nc").alias("_null_code"),
        F.greatest(F.length(F.bin(F.col("_nc") - 1 + F.col("_hn"))), F.lit(1)).alias("_w"))
    out = rows.join(codes, ["column", "value"], "left").join(F.broadcast(width), "column")
    code = F.coalesce(F.col("code"), F.col("_null_code")).cast("int")
    return out.select(id_col, "column", code.alias("code"), "_w").select(
        id_col, "column", "code",
        F.expr("transform(sequence(_w - 1, 0, -1), i -> shiftright(code, i) & 1)").alias("bits"))


def value_counts(train: DataFrame, cols: Sequence[str], id_col: str = "id") -> DataFrame:
    """Training count per (column, non-null value)."""
    return long_form(train, id_col, cols).where(F.col("value").isNotNull()) \
        .groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt"))


def frequency_encode(train: DataFrame, test: DataFrame, cols: Sequence[str],
                     id_col: str = "id") -> DataFrame:
    """ln(1 + count / N) of the training count; null or unseen values give 0."""
    n = train.agg(F.count(F.lit(1)).alias("_N"))
    counts = value_counts(train, cols, id_col)
    rows = long_form(_both(train, test, id_col, cols), id_col, cols)
    return attach_row(rows.join(counts, ["column", "value"], "left"), n).select(
        id_col, "column",
        F.coalesce(F.log1p(F.col("cnt") / F.col("_N")), F.lit(0.0)).alias("freq"))


def count_rank_encode(train: DataFrame, test: DataFrame, cols: Sequence[str],
                      id_col: str = "id") -> DataFrame:
    """Training count and 0-based frequency rank (count desc, value asc); unseen 0 and -1."""
    counts = value_counts(train, cols, id_col)
    # values ranked ahead because of a larger count
    levels = counts.groupBy("column", "cnt").agg(F.count(F.lit(1)).alias("_k"))
    levels = prefix_sums(levels.withColumn("_neg", -F.col("cnt")), ["column"], ["_neg"], ["_k"])
    # values ranked ahead within the same count because of a smaller string
    within = rank_strings(counts, ["column", "cnt"], "value")
    ranked = within.join(levels.select("column", "cnt", "_k_before"), ["column", "cnt"]) \
        .select("column", "value", "cnt", (F.col("_k_before") + F.col("rank0")).alias("rnk"))
    rows = long_form(_both(train, test, id_col, cols), id_col, cols)
    return rows.join(ranked, ["column", "value"], "left").select(
        id_col, "column", F.coalesce("cnt", F.lit(0)).cast("long").alias("cnt"),
        F.coalesce("rnk", F.lit(-1)).cast("int").alias("rnk"))


def _key_text(col: str) -> Column:
    return F.coalesce(F.col(col).cast("string"), F.lit("nan"))


def cross_features(train: DataFrame, test: DataFrame, pairs: Sequence[tuple[str, str]],
                   id_col: str = "id") -> DataFrame:
    """``a_b`` keys of column pairs and ln(1 + training count); unseen keys count 1."""
    cols = sorted({c for p in pairs for c in p})

    def keyed(df):
        return df.select(id_col, F.explode(F.array(*[
            F.struct(F.lit(f"{a}__{b}").alias("pair"),
                     F.concat(_key_text(a), F.lit("_"), _key_text(b)).alias("key_value"))
            for a, b in pairs])).alias("_p")).select(id_col, "_p.pair", "_p.key_value")

    counts = keyed(train.select(id_col, *cols)).groupBy("pair", "key_value") \
        .agg(F.count(F.lit(1)).alias("_cnt"))
    rows = keyed(_both(train, test, id_col, cols))
    return rows.join(counts, ["pair", "key_value"], "left").select(
        id_col, "pair", "key_value",
        F.log1p(F.coalesce(F.col("_cnt"), F.lit(1)).cast("double")).alias("cross"))


def feature_hashing(train: DataFrame, test: DataFrame, cols: Sequence[str], n: int = 64,
                    id_col: str = "id") -> DataFrame:
    """Signed hashing of ``column_value`` tokens into ``n`` buckets (row-local, no shuffle)."""
    both = _both(train, test, id_col, cols)
    tokens = F.filter(F.array(*[
        F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{c}_"), F.col(c).cast("string")))
        for c in cols]), lambda t: t.isNotNull())
    items = F.transform(tokens, lambda t: F.struct(
        F.pmod(F.xxhash64(t), F.lit(n)).cast("int").alias("b"),
        F.when(F.shiftright(F.xxhash64(t), 40).bitwiseAND(F.lit(1)) == 1, F.lit(-1.0))
        .otherwise(F.lit(1.0)).alias("s")))
    vec = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda b: F.aggregate(
        F.filter(items, lambda x: x["b"] == b), F.lit(0.0), lambda acc, x: acc + x["s"]))
    return both.select(id_col, vec.alias("vec"))


def group_aggregate_encode(train: DataFrame, test: DataFrame, keys: Sequence[str],
                           value_col: str, count_col: str, id_col: str = "id") -> DataFrame:
    """Mean and sample std of ``value_col`` and distinct ``count_col`` per key, learned on train.

    Gaps (null or unseen key, null statistic) take the training mean of the
    new column; unseen keys get a distinct count of 0.
    """
    rows_train = long_form(train, id_col, keys, extra=[value_col, count_col]) \
        .withColumnRenamed("column", "key_column")
    stats = rows_train.where(F.col("value").isNotNull()).groupBy("key_column", "value").agg(
        F.avg(value_col).alias("m"), F.stddev_samp(value_col).alias("sd"),
        F.count_distinct(count_col).alias("nu"))
    enc_train = rows_train.join(stats, ["key_column", "value"], "left")
    fill = enc_train.groupBy("key_column").agg(
        F.avg("m").alias("_fm"), F.avg("sd").alias("_fsd"), F.avg("nu").alias("_fnu"))
    rows = long_form(_both(train, test, id_col, keys), id_col, keys) \
        .withColumnRenamed("column", "key_column")
    out = rows.join(stats, ["key_column", "value"], "left").join(F.broadcast(fill), "key_column")
    return out.select(
        id_col, "key_column",
        F.coalesce("m", "_fm").alias(f"{value_col}_mean"),
        F.coalesce("sd", "_fsd").alias(f"{value_col}_std"),
        F.when(F.col("value").isNull(), F.round("_fnu").cast("long"))
        .otherwise(F.coalesce(F.col("nu"), F.lit(0))).cast("long").alias(f"{count_col}_nunique"))


def woe_encode(train: DataFrame, test: DataFrame, cols: Sequence[str], id_col: str = "id",
               target_col: str = "target", eps: float = 1e-6) -> DataFrame:
    """Weight of evidence and target std per category from all training rows; gaps give 0."""
    rows_train = long_form(train, id_col, cols, extra=[target_col]).where(F.col("value").isNotNull())
    stats = rows_train.groupBy("column", "value").agg(
        F.sum(target_col).alias("pos"), F.count(F.lit(1)).alias("n"),
        F.stddev_samp(target_col).alias("sd"))
    totals = stats.groupBy("column").agg(F.sum("pos").alias("_P"),
                                         F.sum(F.col("n") - F.col("pos")).alias("_N"))
    stats = stats.join(F.broadcast(totals), "column").select(
        "column", "value",
        F.log(((F.col("pos") + eps) / F.col("_P")) / ((F.col("n") - F.col("pos") + eps) / F.col("_N")))
        .alias("woe"), F.coalesce("sd", F.lit(0.0)).alias("tstd"))
    rows = long_form(_both(train, test, id_col, cols), id_col, cols)
    return rows.join(stats, ["column", "value"], "left").select(
        id_col, "column", F.coalesce("woe", F.lit(0.0)).alias("woe"),
        F.coalesce("tstd", F.lit(0.0)).alias("tstd"))


# --------------------------------------------------------------------------- out-of-fold encoders

Formula = Callable[[Column, Column, Column], Column]


def smoothed_mean(s: float) -> Formula:
    """(n ybar + s mu) / (n + s)."""
    return lambda n, total, prior: (total + F.lit(s) * prior) / (n + F.lit(s))


def sigmoid_blend(leaf: float, s: float) -> Formula:
    """mu (1 - w) + ybar w with w = sigmoid((n - leaf) / s); an empty group gives mu."""
    def f(n, total, prior):
        w = F.lit(1.0) / (F.lit(1.0) + F.exp(-(n - F.lit(leaf)) / F.lit(s)))
        return F.when(n > 0, prior * (F.lit(1.0) - w) + (total / n) * w).otherwise(prior)
    return f


def m_estimate(m: float) -> Formula:
    """(S + m mu) / (n + m)."""
    return lambda n, total, prior: (total + F.lit(m) * prior) / (n + F.lit(m))


def prior_count() -> Formula:
    """(S + prior) / (n + 1)."""
    return lambda n, total, prior: (total + prior) / (n + F.lit(1.0))


def oof_encode(train: DataFrame, test: DataFrame, cols: Sequence[str], formula: Formula,
               out_col: str, k: int = 5, id_col: str = "id", target_col: str = "target",
               fold_col: str = "fold", null_as_value: bool = False,
               fold_prior: bool = False) -> DataFrame:
    """Out-of-fold encoding of ``cols`` with ``formula(n, S, prior)``.

    ``train`` must carry ``fold_col``. The prior is the global training mean,
    or with ``fold_prior`` the mean of the rows outside the fold. Training rows
    use their own fold's complement; test rows the mean over the ``k`` fold
    maps. Without ``null_as_value`` a null value encodes to the prior.
    """
    spark = train.sparkSession
    folds = F.broadcast(spark.range(k).select(F.col("id").cast("int").alias(fold_col)))
    y = F.col(target_col).cast("double")

    fold_tot = train.groupBy(fold_col).agg(F.count(F.lit(1)).alias("_fn"), F.sum(y).alias("_fs"))
    all_tot = fold_tot.agg(F.sum("_fn").alias("_an"), F.sum("_fs").alias("_as"))
    priors = attach_row(folds.join(fold_tot, fold_col, "left"), all_tot).select(
        fold_col,
        ((F.col("_as") - F.coalesce("_fs", F.lit(0.0))) / (F.col("_an") - F.coalesce("_fn", F.lit(0))))
        .alias("_pf") if fold_prior else (F.col("_as") / F.col("_an")).alias("_pf"))
    priors = F.broadcast(priors)

    rows_train = long_form(train, id_col, cols, extra=[fold_col, target_col], null_as_value=null_as_value)
    stats = rows_train.where(F.col("value").isNotNull()).groupBy("column", "value", fold_col).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(y).alias("_s"))
    totals = stats.groupBy("column", "value").agg(F.sum("_n").alias("_tn"), F.sum("_s").alias("_ts"))
    per_fold = (repeat_over(totals, [(f,) for f in range(k)], [(fold_col, "int")])
                .join(stats, ["column", "value", fold_col], "left")
                .join(priors, fold_col)
                .select("column", "value", fold_col,
                        formula((F.col("_tn") - F.coalesce("_n", F.lit(0))).cast("double"),
                                F.col("_ts") - F.coalesce("_s", F.lit(0.0)),
                                F.col("_pf")).alias("_enc")))

    enc_train = (rows_train.join(per_fold, ["column", "value", fold_col], "left")
                 .join(priors, fold_col)
                 .select(id_col, "column", F.coalesce("_enc", "_pf").alias(out_col)))

    test_map = per_fold.groupBy("column", "value").agg(F.avg("_enc").alias("_tenc"))
    mean_prior = priors.agg(F.avg("_pf").alias("_mp"))
    rows_test = long_form(test, id_col, cols, null_as_value=null_as_value)
    enc_test = (attach_row(rows_test.join(test_map, ["column", "value"], "left"), mean_prior)
                .select(id_col, "column", F.coalesce("_tenc", "_mp").alias(out_col)))
    return enc_train.unionByName(enc_test)


def target_encode_refit(train: DataFrame, test: DataFrame, cols: Sequence[str], s: float = 20.0, id_col: str = "id",
                        target_col: str = "target", fold_col: str = "fold") -> DataFrame:
    """Smoothed target means: by the other folds for training rows, by one map of all training rows for test rows.

    The prior is the target mean of the rows that the map was learned from. A null or
    unknown value gives the prior; ``te`` is null where there is nothing to learn from.
    """
    y = F.col(target_col).cast("double")
    rows = long_form(train, id_col, cols, extra=[fold_col, target_col])
    own = rows.where(F.col("value").isNotNull()).groupBy("column", "value", fold_col).agg(
        F.count("*").alias("_n"), F.sum(y).alias("_s"))
    known = own.groupBy("column", "value").agg(F.sum("_n").alias("_all_n"), F.sum("_s").alias("_all_s"))
    totals = train.agg(F.count("*").alias("_rows"), F.coalesce(F.sum(y), F.lit(0.0)).alias("_sum"))
    fold_sums = train.groupBy(fold_col).agg(F.count("*").alias("_fold_rows"), F.sum(y).alias("_fold_sum"))
    priors = attach_row(fold_sums, totals).select(
        fold_col, F.try_divide(F.col("_sum") - F.col("_fold_sum"), F.col("_rows") - F.col("_fold_rows")).alias("_mu"))

    def smoothed(n: Column, total: Column, prior: Column) -> Column:
        return F.coalesce((total + s * prior) / (n + s), prior)

    others = own.join(known, ["column", "value"]).select(
        "column", "value", fold_col, (F.col("_all_n") - F.col("_n")).alias("_n"), (F.col("_all_s") - F.col("_s")).alias("_s"))
    coded_train = rows.join(others, ["column", "value", fold_col], "left").join(F.broadcast(priors), fold_col).select(
        id_col, "column", smoothed(F.col("_n"), F.col("_s"), F.col("_mu")).alias("te"))
    coded_test = attach_row(long_form(test, id_col, cols).join(known, ["column", "value"], "left"), totals).select(
        id_col, "column", smoothed(F.col("_all_n"), F.col("_all_s"), F.try_divide("_sum", "_rows")).alias("te"))
    return coded_train.unionByName(coded_test)


def ordered_target_encode(train: DataFrame, test: DataFrame, col: str, n_perm: int = 3,
                          s: float = 10.0, seed: int = 42, id_col: str = "id",
                          target_col: str = "target") -> DataFrame:
    """Ordered target statistics averaged over seeded permutations.

    In permutation p, a row with c earlier rows of its value (target sum S)
    gets mu (1 - w) + w S / (c + 1), w = sigmoid(c / s). Running counts per
    value use bucketed prefix sums, so a value holding a large share of rows
    is still spread over many tasks. Test rows get the training target mean
    of their value (mu if unseen). A null is its own value.
    """
    mu = train.agg(F.avg(F.col(target_col).cast("double")).alias("_mu"))
    value = F.coalesce(F.col(col).cast("string"), F.lit(NULL_TOKEN))
    rows = (repeat_over(train.select(id_col, value.alias("value"), F.col(target_col).cast("double").alias("_y")),
                        [(p,) for p in range(n_perm)], [("_perm", "int")])
            .withColumn("_key", seeded_hash(seed, "_perm", id_col))
            .withColumn("_one", F.lit(1)))
    ranked = prefix_sums(rows, ["_perm", "value"], ["_key", id_col], ["_one", "_y"],
                         bucket=F.shiftright(F.col("_key"), 52))
    c = F.col("_one_before").cast("double")
    w = F.lit(1.0) / (F.lit(1.0) + F.exp(-c / F.lit(s)))
    enc = attach_row(ranked, mu).select(
        id_col, (F.col("_mu") * (F.lit(1.0) - w) + w * F.col("_y_before") / (c + F.lit(1.0))).alias("_e"))
    enc_train = enc.groupBy(id_col).agg(F.avg("_e").alias("enc"))
    means = train.groupBy(value.alias("value")).agg(F.avg(F.col(target_col).cast("double")).alias("_m"))
    enc_test = (attach_row(test.select(id_col, value.alias("value")).join(means, "value", "left"), mu)
                .select(id_col, F.coalesce("_m", "_mu").alias("enc")))
    return enc_train.unionByName(enc_test)


def mod_folds(df: DataFrame, k: int = 5, id_col: str = "id", fold_col: str = "fold") -> DataFrame:
    """Attach the deterministic fold ``id mod k``."""
    return df.withColumn(fold_col, F.pmod(F.col(id_col), F.lit(k)).cast("int"))


def log2_width(n: int) -> int:
    return max(1, math.floor(math.log2(max(n, 1))) + 1)
