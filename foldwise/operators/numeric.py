"""Imputation, scaling, capping, power transforms, binning and row statistics.

Statistics are fitted on training rows in one aggregation (plus one exact
quantile job when quantiles are needed) and applied as column expressions,
so the transform itself is a narrow projection that stays in whole-stage
code generation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.fanout import attach_row
from foldwise.functions.quantiles import column_quantiles, exact_quantiles


def _stats_row(df: DataFrame, aggs: list[Column]) -> DataFrame:
    return F.broadcast(df.agg(*aggs))


def impute(train: DataFrame, test: DataFrame, mean_cols: Sequence[str] = (),
           median_cols: Sequence[str] = (), mode_cols: Sequence[str] = (),
           constant_cols: Sequence[str] = (), id_col: str = "id") -> DataFrame:
    """Fill nulls with training mean, median, mode (ties to the smallest string) or ``no_<col>``."""
    cols = [*mean_cols, *median_cols, *mode_cols, *constant_cols]
    both = train.select(id_col, *cols).unionByName(test.select(id_col, *cols))
    stats = train.agg(*[F.avg(c).alias(f"_mean_{c}") for c in mean_cols]) if mean_cols else None
    out = both
    if stats is not None:
        out = attach_row(out, stats)
    if median_cols:
        med = column_quantiles(train, median_cols, [0.5])
        wide = med.groupBy().pivot("column", list(median_cols)).agg(F.first("q0"))
        out = attach_row(out, wide.select(*[F.col(c).alias(f"_med_{c}") for c in median_cols]))
    for c in mode_cols:
        mode = train.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n")) \
            .agg(F.min_by(c, F.struct((-F.col("_n")).alias("_k"), F.col(c).alias("_v"))).alias(f"_mode_{c}"))
        out = attach_row(out, mode)
    return out.select(
        id_col,
        *[F.coalesce(F.col(c), F.col(f"_mean_{c}")).alias(c) for c in mean_cols],
        *[F.coalesce(F.col(c), F.col(f"_med_{c}")).alias(c) for c in median_cols],
        *[F.coalesce(F.col(c), F.col(f"_mode_{c}")).alias(c) for c in mode_cols],
        *[F.coalesce(F.col(c), F.lit(f"no_{c}")).alias(c) for c in constant_cols])


def impute_group_median(train: DataFrame, test: DataFrame, value_col: str,
                        fine: Sequence[str], coarse: Sequence[str], id_col: str = "id") -> DataFrame:
    """Null -> median of the fine group, else of the coarse group, else the overall median."""
    fine, coarse = list(fine), list(coarse)

    def med(keys, name):
        base = train.where(F.col(value_col).isNotNull())
        for k in keys:
            base = base.where(F.col(k).isNotNull())
        return exact_quantiles(base, keys, value_col, [0.5]).select(*keys, F.col("q0").alias(name))

    overall = exact_quantiles(train, [], value_col, [0.5]).select(F.col("q0").alias("_m0"))
    both = train.select(id_col, value_col, *set(fine + coarse)).unionByName(
        test.select(id_col, value_col, *set(fine + coarse)))
    out = attach_row(both.join(med(fine, "_m2"), fine, "left").join(med(coarse, "_m1"), coarse, "left"), overall)
    return out.select(id_col, F.coalesce(value_col, "_m2", "_m1", "_m0").alias(value_col))


def derived_columns(df: DataFrame, cols: Sequence[str], id_col: str = "id") -> DataFrame:
    """ln(1 + x), squares and products of all column pairs, one row for each id and feature; null where an input is missing."""
    values = {f"{c}_log": F.when(F.col(c) > -1, F.log1p(c)) for c in cols} | {f"{c}_sq": F.col(c) * F.col(c) for c in cols}
    values |= {f"{a}_x_{b}": F.col(a) * F.col(b) for i, a in enumerate(cols) for b in cols[i + 1:]}
    return df.select(id_col, F.inline(F.array(*[F.struct(F.lit(name).alias("feature"), value.alias("value"))
                                                for name, value in values.items()])))


def scale_numeric(train: DataFrame, test: DataFrame, cols: Sequence[str], id_col: str = "id") -> DataFrame:
    """Standard (population std), min-max and robust (median, IQR) scaling fitted on train."""
    moments = train.agg(*[a for c in cols for a in (
        F.avg(c).alias(f"_mean_{c}"), F.stddev_pop(c).alias(f"_sd_{c}"),
        F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"))])
    q = column_quantiles(train, cols, [0.25, 0.5, 0.75])
    qwide = q.groupBy().pivot("column", list(cols)).agg(
        F.first("q0").alias("q1"), F.first("q1").alias("med"), F.first("q2").alias("q3"))
    both = train.select(id_col, *cols).unionByName(test.select(id_col, *cols))
    out = attach_row(attach_row(both, moments), qwide)
    exprs = []
    for c in cols:
        x = F.col(c)
        exprs += [
            F.try_divide(x - F.col(f"_mean_{c}"), F.nullif(F.col(f"_sd_{c}"), F.lit(0.0))).alias(f"{c}_std"),
            F.try_divide(x - F.col(f"_min_{c}"),
                         F.nullif(F.col(f"_max_{c}") - F.col(f"_min_{c}"), F.lit(0.0))).alias(f"{c}_mm"),
            F.try_divide(x - F.col(f"{c}_med"),
                         F.nullif(F.col(f"{c}_q3") - F.col(f"{c}_q1"), F.lit(0.0))).alias(f"{c}_rob")]
    return out.select(id_col, *exprs)


def iqr_fences(train: DataFrame, cols: Sequence[str], factor: float = 1.5) -> DataFrame:
    """One row per column: lower and upper fence from linear-interpolated quartiles."""
    q = column_quantiles(train, cols, [0.25, 0.75])
    iqr = F.col("q1") - F.col("q0")
    return q.select("column", (F.col("q0") - factor * iqr).alias("lower"),
                    (F.col("q1") + factor * iqr).alias("upper"))


def iqr_cap(train: DataFrame, test: DataFrame, cols: Sequence[str], factor: float = 1.5,
            id_col: str = "id") -> DataFrame:
    """Clip to [Q1 - f IQR, Q3 + f IQR] learned on train; nulls stay null."""
    fences = iqr_fences(train, cols, factor)
    wide = fences.groupBy().pivot("column", list(cols)).agg(
        F.first("lower").alias("lo"), F.first("upper").alias("hi"))
    both = train.select(id_col, *cols).unionByName(test.select(id_col, *cols))
    out = attach_row(both, wide)
    return out.select(id_col, *[
        F.when(F.col(c).isNull(), None)
        .otherwise(F.least(F.greatest(F.col(c), F.col(f"{c}_lo")), F.col(f"{c}_hi"))).alias(c)
        for c in cols])


def sample_skewness(col: str) -> list[Column]:
    """Aggregates giving the bias-corrected sample skewness (with ``_n_``)."""
    return [F.skewness(col).alias(f"_g1_{col}"), F.count(col).alias(f"_n_{col}")]


def corrected_skew(g1: Column, n: Column) -> Column:
    return F.when(n >= 3, g1 * F.sqrt(n * (n - 1)) / (n - 2))


def skew_log(train: DataFrame, test: DataFrame, cols: Sequence[str], threshold: float = 1.0,
             id_col: str = "id") -> DataFrame:
    """log1p of columns whose training bias-corrected skewness has |skew| >= threshold."""
    stats = train.agg(*[a for c in cols for a in sample_skewness(c)])
    skews = stats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"),
                 corrected_skew(F.col(f"_g1_{c}"), F.col(f"_n_{c}").cast("double")).alias("skew"))
        for c in cols])).alias("_s")).select("_s.column", "_s.skew")
    both = train.select(id_col, *cols).unionByName(test.select(id_col, *cols))
    long = both.select(id_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in cols
    ])).alias("_cv")).select(id_col, "_cv.column", "_cv.x")
    out = long.join(F.broadcast(skews), "column")
    transformed = F.coalesce(F.abs("skew") >= threshold, F.lit(False))
    value = F.when(~transformed, F.col("x")).when(F.col("x") > -1, F.log1p("x"))
    return out.select(id_col, "column", "skew", transformed.alias("transformed"), value.alias("value"))


def yeo_johnson_expr(x: Column, lam: float | Column) -> Column:
    lam_c = lam if isinstance(lam, Column) else F.lit(float(lam))
    pos = F.when(F.abs(lam_c) < 1e-12, F.log1p(x)).otherwise((F.pow(x + 1, lam_c) - 1) / lam_c)
    neg = F.when(F.abs(lam_c - 2) < 1e-12, -F.log1p(-x)) \
        .otherwise(-(F.pow(-x + 1, 2 - lam_c) - 1) / (2 - lam_c))
    return F.when(x >= 0, pos).otherwise(neg)


def _yj_loglik_aggs(col: str, lams: Sequence[float], tag: str) -> list[Column]:
    x = F.col(col)
    aggs = [F.count(col).alias(f"{tag}_n"),
            F.sum(F.signum(x) * F.log1p(F.abs(x))).alias(f"{tag}_sl")]
    for j, lam in enumerate(lams):
        t = yeo_johnson_expr(x, lam)
        aggs += [F.sum(t).alias(f"{tag}_s{j}"), F.sum(t * t).alias(f"{tag}_q{j}")]
    return aggs


def fit_yeo_johnson(train: DataFrame, cols: Sequence[str], lo: float = -5.0, hi: float = 5.0,
                    grid: int = 101, rounds: int = 4) -> dict[str, float]:
    """Maximum-likelihood lambda per column by successively finer grids.

    Each round scores ``grid`` candidates for every column in one aggregation
    (sums of the transform and its square give the profile log-likelihood
    ``-n/2 ln var + (lambda - 1) sum sign(x) ln(1 + |x|)``), then zooms to the
    best candidate's neighbourhood. Only the per-column lambdas reach the
    driver.
    """
    centers = {c: ((lo + hi) / 2, (hi - lo) / 2) for c in cols}
    best: dict[str, float] = {}
    for _ in range(rounds):
        cand = {c: [max(lo, min(hi, m - w + 2 * w * j / (grid - 1))) for j in range(grid)]
                for c, (m, w) in centers.items()}
        row = train.agg(*[a for i, c in enumerate(cols) for a in _yj_loglik_aggs(c, cand[c], f"c{i}")]).first()
        for i, c in enumerate(cols):
            n, sl = row[f"c{i}_n"], row[f"c{i}_sl"]
            scores = []
            for j, lam in enumerate(cand[c]):
                s, q = row[f"c{i}_s{j}"], row[f"c{i}_q{j}"]
                var = q / n - (s / n) ** 2 if n else float("nan")
                ll = -n / 2 * math.log(var) + (lam - 1) * sl if var and var > 0 else -math.inf
                scores.append((ll, -abs(lam), lam))
            best[c] = max(scores)[2]
            step = 2 * centers[c][1] / (grid - 1)
            centers[c] = (best[c], 2 * step)
    return best


def yeo_johnson(train: DataFrame, test: DataFrame, cols: Sequence[str], id_col: str = "id") -> DataFrame:
    """Yeo-Johnson with the maximum-likelihood lambda, standardised on training values."""
    lams = fit_yeo_johnson(train, cols)
    both = train.select(id_col, *cols).withColumn("_train", F.lit(True)).unionByName(
        test.select(id_col, *cols).withColumn("_train", F.lit(False)))
    long = both.select(id_col, "_train", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(lams[c]).alias("lambda"),
                 yeo_johnson_expr(F.col(c).cast("double"), lams[c]).alias("t")) for c in cols
    ])).alias("_cv")).select(id_col, "_train", "_cv.*")
    stats = long.where("_train").groupBy("column").agg(F.avg("t").alias("_m"), F.stddev_pop("t").alias("_s"))
    return long.join(F.broadcast(stats), "column").select(
        id_col, "column", "lambda",
        F.try_divide(F.col("t") - F.col("_m"), F.nullif(F.col("_s"), F.lit(0.0))).alias("value"))


def quantile_bin_round(train: DataFrame, test: DataFrame, cols: Sequence[str], q: int = 10,
                       id_col: str = "id") -> DataFrame:
    """Right-closed quantile bins on training edges (duplicates dropped) and rounded copies."""
    probs = [i / q for i in range(q + 1)]
    edges = column_quantiles(train, cols, probs, prefix="e").select(
        "column", F.array_distinct(F.array(*[F.col(f"e{i}") for i in range(q + 1)])).alias("edges"))
    both = train.select(id_col, *cols).unionByName(test.select(id_col, *cols))
    long = both.select(id_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in cols
    ])).alias("_cv")).select(id_col, "_cv.column", "_cv.x")
    out = long.join(F.broadcast(edges), "column", "left")
    x = F.col("x")
    first, last = F.element_at("edges", 1), F.element_at("edges", -1)
    below = F.size(F.filter("edges", lambda e: e < x))
    b = F.when(x.isNull() | (x < first) | (x > last), None).when(x == first, 0).otherwise(below - 1)
    return out.select(id_col, "column", b.cast("int").alias("bin"),
                      *[F.bround(x * s).alias(f"r{s}") for s in (1, 10, 100)])


def cyclic_encode(df: DataFrame, periods: dict[str, float], id_col: str = "id") -> DataFrame:
    """sin and cos of 2 pi x / period per column."""
    two_pi = 2 * math.pi
    return df.select(id_col, *[e for c, p in periods.items() for e in (
        F.sin(F.lit(two_pi) * F.col(c) / F.lit(float(p))).alias(f"{c}_sin"),
        F.cos(F.lit(two_pi) * F.col(c) / F.lit(float(p))).alias(f"{c}_cos"))])


def default_periods(train: DataFrame, cols: Sequence[str], given: dict[str, float]) -> dict[str, float]:
    """Given periods, else the training max + 1 (one small aggregate)."""
    missing = [c for c in cols if c not in given]
    out = dict(given)
    if missing:
        row = train.agg(*[F.max(c).alias(c) for c in missing]).first()
        out.update({c: float(row[c]) + 1 for c in missing})
    return {c: out[c] for c in cols}


def row_stats(df: DataFrame, cols: Sequence[str], id_col: str = "id") -> DataFrame:
    """Row-wise statistics over the non-null values of ``cols`` (array functions, no shuffle)."""
    vals = F.filter(F.array(*[F.col(c).cast("double") for c in cols]), lambda v: v.isNotNull())
    base = df.select(id_col, vals.alias("_v"))
    n = F.size("_v").cast("double")
    s1 = F.aggregate("_v", F.lit(0.0), lambda a, v: a + v)
    mean = s1 / n
    base = base.select(id_col, "_v", n.alias("_n"), s1.alias("_s1")) \
        .withColumn("_mean", F.when(F.col("_n") > 0, F.col("_s1") / F.col("_n")))
    m = F.col("_mean")
    base = base.withColumn("_m2", F.aggregate("_v", F.lit(0.0), lambda a, v: a + (v - m) * (v - m))) \
        .withColumn("_m3", F.aggregate("_v", F.lit(0.0), lambda a, v: a + (v - m) * (v - m) * (v - m))) \
        .withColumn("_m4", F.aggregate("_v", F.lit(0.0), lambda a, v: a + F.pow(v - m, 4)))
    nn = F.col("_n")
    m2, m3, m4 = F.col("_m2") / nn, F.col("_m3") / nn, F.col("_m4") / nn
    g1 = m3 / F.pow(m2, 1.5)
    g2 = m4 / (m2 * m2) - 3
    skew = F.when((nn >= 3) & (m2 > 0), g1 * F.sqrt(nn * (nn - 1)) / (nn - 2))
    kurt = F.when((nn >= 4) & (m2 > 0), ((nn + 1) * g2 + 6) * (nn - 1) / ((nn - 2) * (nn - 3)))
    srt = F.array_sort("_v")
    k = F.size("_v")
    median = F.when(k > 0, (F.element_at(srt, (F.floor((k - 1) / 2) + 1).cast("int"))
                            + F.element_at(srt, (F.ceil((k - 1) / 2) + 1).cast("int"))) / 2)
    return base.select(
        id_col, F.col("_s1").alias("row_sum"), F.array_min("_v").alias("row_min"),
        F.array_max("_v").alias("row_max"), F.col("_mean").alias("row_mean"),
        F.when(nn >= 2, F.sqrt(F.col("_m2") / (nn - 1))).alias("row_std"),
        skew.alias("row_skew"), kurt.alias("row_kurt"), median.alias("row_median"),
        (F.lit(len(cols)) - k).cast("int").alias("row_nulls"))


def safe_ratios(df: DataFrame, cols: Sequence[str], id_col: str = "id",
                clip: float = 1e6, eps: float = 1e-9) -> DataFrame:
    """a / (b + eps) for ordered pairs after clipping to +-clip; null or non-finite gives 0."""
    def clipped(c):
        return F.least(F.greatest(F.col(c).cast("double"), F.lit(-clip)), F.lit(clip))
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    items = []
    for a, b in pairs:
        r = F.try_divide(clipped(a), clipped(b) + F.lit(eps))
        ok = r.isNotNull() & ~F.isnan(r) & (F.abs(r) != F.lit(float("inf")))
        items.append(F.struct(F.lit(f"{a}_div_{b}").alias("pair"),
                              F.when(ok, r).otherwise(F.lit(0.0)).alias("value")))
    return df.select(id_col, F.explode(F.array(*items)).alias("_p")).select(id_col, "_p.pair", "_p.value")


def value_density(train: DataFrame, test: DataFrame, cols: Sequence[str], id_col: str = "id",
                  scale: float = 1e4, sigma_fac: float = 0.001, sigma_base: float = 4.0,
                  eps: float = 1e-8) -> DataFrame:
    """Counts on the grid round(scale x), their Gaussian smoothing and the count/smooth ratio.

    ``sigma = (sigma_base^2 sigma_fac L)^(1/3)`` with L the grid length. The
    smoothing is a band join of distinct grid values within 4 sigma (bucketed
    by the band width, so it never pairs values further apart), with the
    counts mirrored beyond both ends (half-sample reflection).
    """
    both = train.select(id_col, *cols).unionByName(test.select(id_col, *cols))
    long = both.select(id_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.bround(F.col(c).cast("double") * scale).cast("long").alias("g"))
        for c in cols])).alias("_cv")).select(id_col, "_cv.column", "_cv.g")
    counts = long.where(F.col("g").isNotNull()).groupBy("column", "g").agg(F.count(F.lit(1)).alias("cnt"))
    ends = counts.groupBy("column").agg(F.min("g").alias("_lo"), F.max("g").alias("_hi"))
    ends = ends.withColumn("_sigma", F.pow(F.lit(sigma_base ** 2 * sigma_fac) * (F.col("_hi") - F.col("_lo") + 1),
                                           F.lit(1.0 / 3.0))) \
        .withColumn("_w", F.floor(F.lit(4.0) * F.col("_sigma")).cast("long") + 1)
    c = counts.join(F.broadcast(ends), "column")
    # sources: the counts themselves and their mirror images beyond each end
    src = c.select("column", "g", "cnt", "_w", "_sigma").unionByName(
        c.where(F.col("g") - F.col("_lo") < F.col("_w"))
        .select("column", (2 * F.col("_lo") - 1 - F.col("g")).alias("g"), "cnt", "_w", "_sigma")).unionByName(
        c.where(F.col("_hi") - F.col("g") < F.col("_w"))
        .select("column", (2 * F.col("_hi") + 1 - F.col("g")).alias("g"), "cnt", "_w", "_sigma"))
    src = src.select("column", F.col("g").alias("h"), F.col("cnt").alias("ch"), "_w", "_sigma",
                     F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("_d")) \
        .withColumn("_b", F.floor(F.col("h") / F.col("_w")) + F.col("_d"))
    tgt = c.select("column", "g", "cnt", F.floor(F.col("g") / F.col("_w")).alias("_b"))
    band = tgt.join(src.drop("_d"), ["column", "_b"]).where(
        F.abs(F.col("h") - F.col("g")) <= F.lit(4.0) * F.col("_sigma"))
    smooth = band.groupBy("column", "g").agg(
        F.first("cnt").alias("cnt"),
        F.sum(F.col("ch") * F.exp(-F.pow(F.col("h") - F.col("g"), 2) / (2 * F.pow(F.col("_sigma"), 2))))
        .alias("smooth"))
    return long.join(smooth, ["column", "g"], "left").select(
        id_col, "column", F.col("cnt").cast("long").alias("cnt"), "smooth",
        (F.col("cnt") / (F.col("smooth") + F.lit(eps))).alias("ratio"))
