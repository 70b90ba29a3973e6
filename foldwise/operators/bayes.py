"""Naive Bayes and Gaussian discriminant analysis from fold statistics.

These models are closed-form functions of counts and moments, so they are
fitted exactly with aggregations: statistics per ``(fold, class, ...)`` are
aggregated once and each fold's model uses the totals minus its own fold.
Scoring joins the small per-fold parameter tables; nothing row-sized reaches
the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.fanout import repeat_over


def _oof(stats: DataFrame, keys: Sequence[str], value_cols: Sequence[str], k: int, fold_col: str = "fold"):
    tot = stats.groupBy(*keys).agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    return repeat_over(tot, [(f,) for f in range(k)], [(fold_col, "int")]).join(stats, [*keys, fold_col], "left").select(
        *keys, fold_col, *[(F.col(f"_t_{c}") - F.coalesce(F.col(c), F.lit(0))).alias(c) for c in value_cols])


def naive_bayes_text(docs: DataFrame, terms: DataFrame, k: int = 5, alpha: float = 1.0,
                     kind: str = "multinomial", id_col: str = "id", fold_col: str = "fold") -> DataFrame:
    """Out-of-fold P(class 1) of multinomial or Bernoulli naive Bayes on term counts.

    ``docs``: (id, fold, target) for labelled documents; ``terms``: (id, term,
    count). The vocabulary of each fold's model is the terms of its training
    documents. Class priors are the training class shares.
    """
    docs = docs.withColumn("target", F.col("target").cast("double"))
    occ = terms.join(docs, id_col)
    n_class = docs.groupBy(fold_col, "target").agg(F.count(F.lit(1)).alias("nd"))
    cls = _oof(n_class, ["target"], ["nd"], k)
    if kind == "multinomial":
        st = occ.groupBy(fold_col, "target", "term").agg(F.sum("count").alias("c"))
    else:
        st = occ.groupBy(fold_col, "target", "term").agg(F.count(F.lit(1)).alias("c"))
    per = _oof(st, ["target", "term"], ["c"], k)
    # vocabulary of a fold's model: terms with any training occurrence outside the fold
    vocab = per.groupBy(fold_col, "term").agg(F.sum("c").alias("_tc")).where(F.col("_tc") > 0)
    v_size = vocab.groupBy(fold_col).agg(F.count(F.lit(1)).alias("_V"))
    classes = [(0.0,), (1.0,)], [("target", "double")]
    # every vocabulary term gets a row for both classes (count 0 when unseen in a class)
    per = repeat_over(vocab.select(fold_col, "term"), *classes) \
        .join(per, [fold_col, "target", "term"], "left").fillna(0, ["c"])
    if kind == "multinomial":
        totals = per.groupBy(fold_col, "target").agg(F.sum("c").alias("_tot"))
        logp = per.join(totals, [fold_col, "target"]).join(F.broadcast(v_size), fold_col).select(
            fold_col, "target", "term",
            F.log((F.col("c") + alpha) / (F.col("_tot") + alpha * F.col("_V"))).alias("_lp"))
        base = cls.select(fold_col, "target", "nd")
    else:
        logp0 = per.join(cls, [fold_col, "target"]).select(
            fold_col, "target", "term",
            ((F.col("c") + alpha) / (F.col("nd") + 2 * alpha)).alias("_p"))
        logp = logp0.select(fold_col, "target", "term", (F.log("_p") - F.log(1 - F.col("_p"))).alias("_lp"))
        absent = logp0.groupBy(fold_col, "target").agg(F.sum(F.log(1 - F.col("_p"))).alias("_base"))
        base = cls.join(absent, [fold_col, "target"], "left").select(fold_col, "target", "nd", "_base")
    prior = base.join(cls.groupBy(fold_col).agg(F.sum("nd").alias("_n")), fold_col).select(
        fold_col, "target", (F.log("nd") - F.log("_n") + (F.coalesce("_base", F.lit(0.0)) if kind != "multinomial"
                                                           else F.lit(0.0))).alias("_prior"))
    doc_terms = occ.select(id_col, fold_col, "term", F.col("count").cast("double").alias("x"))
    if kind != "multinomial":
        doc_terms = doc_terms.withColumn("x", F.lit(1.0))
    ll = doc_terms.join(logp, [fold_col, "term"]).groupBy(id_col, fold_col, "target").agg(
        F.sum(F.col("x") * F.col("_lp")).alias("_ll"))
    scores = repeat_over(docs.select(id_col, fold_col), *classes).join(prior, [fold_col, "target"]) \
        .join(ll, [id_col, fold_col, "target"], "left").select(
            id_col, "target", (F.col("_prior") + F.coalesce("_ll", F.lit(0.0))).alias("_s"))
    wide = scores.groupBy(id_col).agg(F.max(F.when(F.col("target") == 1, F.col("_s"))).alias("s1"),
                                      F.max(F.when(F.col("target") == 0, F.col("_s"))).alias("s0"))
    return wide.select(id_col, (F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("s0") - F.col("s1")))).alias("pred"))


def gaussian_naive_bayes(rows: DataFrame, features: Sequence[str], k: int = 5, id_col: str = "id",
                         fold_col: str = "fold", var_smoothing: float = 1e-9) -> DataFrame:
    """Out-of-fold P(class 1) of Gaussian naive Bayes with per-class means and variances."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in features:
        aggs += [F.sum(c).alias(f"s_{c}"), F.sum(F.col(c) * F.col(c)).alias(f"q_{c}")]
    st = rows.groupBy(fold_col, F.col("target").cast("double").alias("target")).agg(*aggs)
    vals = ["n"] + [f"s_{c}" for c in features] + [f"q_{c}" for c in features]
    per = _oof(st, ["target"], vals, k)
    params = per.select(fold_col, "target", "n", *[
        x for c in features for x in ((F.col(f"s_{c}") / F.col("n")).alias(f"m_{c}"),
                                      (F.col(f"q_{c}") / F.col("n") - F.pow(F.col(f"s_{c}") / F.col("n"), 2))
                                      .alias(f"v_{c}"))])
    allvar = rows.agg(*[F.var_pop(c).alias(c) for c in features]).first()
    eps = var_smoothing * max([allvar[c] or 0.0 for c in features] + [0.0])
    tot = params.groupBy(fold_col).agg(F.sum("n").alias("_N"))
    params = params.join(tot, fold_col)
    ll = F.log(F.col("n") / F.col("_N"))
    for c in features:
        v = F.col(f"v_{c}") + F.lit(eps)
        ll = ll - 0.5 * F.log(2 * np.pi * v) - F.pow(F.col(c) - F.col(f"m_{c}"), 2) / (2 * v)
    scored = rows.select(id_col, fold_col, *features).join(F.broadcast(params), fold_col).select(
        id_col, "target", ll.alias("_s"))
    wide = scored.groupBy(id_col).agg(F.max(F.when(F.col("target") == 1, F.col("_s"))).alias("s1"),
                                      F.max(F.when(F.col("target") == 0, F.col("_s"))).alias("s0"))
    return wide.select(id_col, (F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("s0") - F.col("s1")))).alias("pred"))


def discriminant_analysis(rows: DataFrame, features: Sequence[str], k: int = 5, id_col: str = "id",
                          fold_col: str = "fold") -> DataFrame:
    """Out-of-fold posterior of class 1 under LDA (pooled covariance) and QDA (per-class covariance).

    Sums, cross-products and counts per (fold, class) come from one
    aggregation; the p x p inversions happen on those few numbers and the
    resulting parameters score rows as column expressions.
    """
    p = len(features)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(c).alias(f"s{i}") for i, c in enumerate(features)]
    aggs += [F.sum(F.col(a) * F.col(b)).alias(f"q{i}_{j}") for i, a in enumerate(features)
             for j, b in enumerate(features) if j >= i]
    stats = {(r[fold_col], int(r["target"])): r for r in
             rows.groupBy(fold_col, F.col("target").cast("int").alias("target")).agg(*aggs).collect()}
    spark = rows.sparkSession
    param_rows = []
    for f in range(k):
        mom = {}
        for c in (0, 1):
            parts = [stats[(g, c)] for g in range(k) if g != f and (g, c) in stats]
            n = sum(r["n"] for r in parts)
            s = np.array([sum(r[f"s{i}"] for r in parts) for i in range(p)])
            q = np.zeros((p, p))
            for i in range(p):
                for j in range(i, p):
                    q[i, j] = q[j, i] = sum(r[f"q{i}_{j}"] for r in parts)
            mean = s / n
            scatter = q - n * np.outer(mean, mean)
            mom[c] = (n, mean, scatter)
        n_all = mom[0][0] + mom[1][0]
        pooled = (mom[0][2] + mom[1][2]) / (n_all - 2)
        for model, covs in (("lda", {0: pooled, 1: pooled}),
                            ("qda", {c: mom[c][2] / (mom[c][0] - 1) for c in (0, 1)})):
            for c in (0, 1):
                inv = np.linalg.pinv(covs[c])
                sign, logdet = np.linalg.slogdet(covs[c])
                param_rows.append((model, f, c, [float(x) for x in mom[c][1]],
                                   [[float(x) for x in r] for r in inv],
                                   float(np.log(mom[c][0] / n_all) - 0.5 * logdet)))
    params = spark.createDataFrame(param_rows, "model string, fold int, cls int, mean array<double>, "
                                               "inv array<array<double>>, const double")
    x = F.array(*[F.col(c).cast("double") for c in features])
    base = rows.select(id_col, fold_col, x.alias("_x")).join(F.broadcast(params), fold_col)
    d = F.zip_with("_x", "mean", lambda a, b: a - b)
    quad = F.aggregate(F.zip_with(d, F.transform("inv", lambda row: F.aggregate(
        F.zip_with(row, d, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)), lambda a, b: a * b),
        F.lit(0.0), lambda s, v: s + v)
    scored = base.select("model", id_col, "cls", (F.col("const") - 0.5 * quad).alias("_s"))
    wide = scored.groupBy("model", id_col).agg(F.max(F.when(F.col("cls") == 1, F.col("_s"))).alias("s1"),
                                               F.max(F.when(F.col("cls") == 0, F.col("_s"))).alias("s0"))
    return wide.select("model", id_col, (F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("s0") - F.col("s1")))).alias("pred"))
