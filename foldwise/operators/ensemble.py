"""Post-processing of probabilities, blending, voting and ensemble selection.

Predictions arrive long, ``(experiment, dataset, id, pred)``. Per-id blends are
one ``groupBy(dataset, id)``; rank blends use running totals over per-score
counts; searches (weights, post-processing settings, greedy selection) score a
whole table of candidates in one grouped job instead of one pass per
candidate. Only candidate settings and scores reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.auc import grouped_auc
from foldwise.functions.fanout import repeat_over
from foldwise.functions.prefix import prefix_sums
from foldwise.operators.training import training_table

# (candidate id, blend weights) columns of a weight search
WEIGHT_COLS = [("cand", "int"), ("w", "array<double>")]


def adjust_probabilities(df: DataFrame, decimals: int = 4, boost: float = 0.8, shift: float = 0.02,
                         snap: float = 0.01) -> DataFrame:
    """Rounded towards 0.5, odds-boosted, tail-shifted and tail-snapped versions of ``pred``."""
    p = F.col("pred")
    scale = float(10 ** decimals)
    rounded = F.when(p > 0.5, F.floor(p * scale) / scale).when(p < 0.5, F.ceil(p * scale) / scale).otherwise(p)
    odds = F.pow(p / (F.lit(1.0) - p), boost)
    boosted = F.when((p <= 0) | (p >= 1), p).otherwise(odds / (F.lit(1.0) + odds))
    shifted = F.least(F.greatest(p, F.lit(shift)), F.lit(1 - shift))
    snapped = F.when(p < snap, F.lit(0.0)).when(p > 1 - snap, F.lit(1.0)).otherwise(p)
    return df.select("experiment", "id", rounded.alias("rounded"), boosted.alias("boosted"),
                     shifted.alias("shifted"), snapped.alias("snapped"))


def postprocess(p: Column, temperature: Column, weights: Column, thresholds: Column) -> Column:
    """Binary class probabilities (1 - p, p) -> p^(1/T) * w / threshold, renormalised (array)."""
    base = F.array(F.lit(1.0) - p, p)
    q = F.transform(base, lambda v, i: F.pow(v, F.lit(1.0) / temperature) * weights[i] / thresholds[i])
    total = F.aggregate(q, F.lit(0.0), lambda a, x: a + x)
    return F.transform(q, lambda v: F.try_divide(v, total))


def argmax_label(proba: Column) -> Column:
    return F.when(proba[1] > proba[0], 1).otherwise(0)


def rescale_to_mean_one(weights: Sequence[float]) -> list[float]:
    m = sum(weights) / len(weights)
    return [w / m for w in weights]


def apply_postprocessing(df: DataFrame, temperature: float, weights: Sequence[float],
                         thresholds: Sequence[float]) -> DataFrame:
    """Post-processed probabilities, argmax label and class indices ordered by probability."""
    w = rescale_to_mean_one(weights)
    proba = postprocess(F.col("pred"), F.lit(temperature), F.array(*[F.lit(x) for x in w]),
                        F.array(*[F.lit(float(x)) for x in thresholds]))
    out = df.select("experiment", "id", proba.alias("proba"))
    order = F.array_sort(F.transform("proba", lambda v, i: F.struct((-v).alias("nv"), i.alias("i"))))
    return out.select("experiment", "id", "proba", argmax_label(F.col("proba")).cast("int").alias("label"),
                      F.slice(F.transform(order, lambda s: s["i"]), 1, 3).cast("array<int>").alias("top"))


def postprocessing_candidates(n: int, seed: int) -> list[tuple]:
    """Seeded candidate settings: temperature, class weights (mean 1) and thresholds."""
    rng = np.random.default_rng(seed)
    out = []
    for i in range(n):
        t = float(rng.uniform(0.5, 2.0))
        w = rescale_to_mean_one([float(x) for x in rng.uniform(0.5, 2.0, size=2)])
        th = [float(x) for x in rng.uniform(0.3, 0.7, size=2)]
        out.append((i, t, w, th))
    return out


def tune_postprocessing(scored: DataFrame, n_candidates: int = 300, seed: int = 42, reg: float = 0.01,
                        metric: str = "accuracy") -> DataFrame:
    """Score all candidates in one job: accuracy of the post-processed label minus a penalty."""
    if metric in ("auc", "roc_auc", "log_loss", "logloss"):
        raise ValueError(f"metric {metric!r} is unaffected by or unsuited to post-processing")
    if metric != "accuracy":
        raise ValueError(f"unsupported metric {metric!r}")
    spark = scored.sparkSession
    entries = postprocessing_candidates(n_candidates, seed)
    cand_cols = [("candidate", "int"), ("temperature", "double"), ("weights", "array<double>"),
                 ("thresholds", "array<double>")]
    cands = spark.createDataFrame(entries, ", ".join(f"{n} {t}" for n, t in cand_cols))
    # the candidate list has a fixed, parameter-sized number of entries
    rows = repeat_over(scored.select("pred", "target"), entries, cand_cols)
    proba = postprocess(F.col("pred"), F.col("temperature"), F.col("weights"), F.col("thresholds"))
    hits = rows.select("candidate", (argmax_label(proba) == F.col("target")).cast("double").alias("_hit"))
    acc = hits.groupBy("candidate").agg(F.avg("_hit").alias("metric"))
    out = cands.join(acc, "candidate")
    pen = F.aggregate("weights", F.lit(0.0), lambda a, w: a + (w - 1) * (w - 1))
    th_mean = F.aggregate("thresholds", F.lit(0.0), lambda a, x: a + x) / F.size("thresholds")
    th_var = F.aggregate("thresholds", F.lit(0.0), lambda a, x: a + (x - th_mean) * (x - th_mean)) / F.size("thresholds")
    out = out.withColumn("objective", F.col("metric") - F.lit(reg) * (pen + th_var))
    best = out.agg(F.max_by("candidate", F.struct("objective", (-F.col("candidate")).alias("_c")))
                   .alias("_best")).first()["_best"]
    return out.select("candidate", "temperature", "weights", "thresholds", "metric", "objective",
                      (F.col("candidate") == F.lit(best).cast("int")).alias("best"))


def prior_rebalance(df: DataFrame) -> DataFrame:
    """Divide each class's probability by its total mass in the experiment and renormalise."""
    mass = df.groupBy("experiment").agg(F.sum("pred").alias("_m1"), F.sum(F.lit(1.0) - F.col("pred")).alias("_m0"))
    a = F.col("pred") / F.col("_m1")
    b = (F.lit(1.0) - F.col("pred")) / F.col("_m0")
    return df.join(F.broadcast(mass), "experiment").select(
        "experiment", "id", F.try_divide(a, F.nullif(a + b, F.lit(0.0))).alias("rebalanced"))


def prediction_arrays(current: DataFrame, experiments: Sequence[str]) -> DataFrame:
    """One row per (dataset, id) with ``preds``: the experiments' preds in a fixed order (null if missing)."""
    slots = F.create_map(*[x for i, e in enumerate(experiments) for x in (F.lit(e), F.lit(i))])
    per = current.where(F.col("experiment").isin(list(experiments))).groupBy("dataset", "id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.element_at(slots, F.col("experiment")), F.col("pred"))))
        .alias("_m"))
    preds = F.transform(F.sequence(F.lit(0), F.lit(len(experiments) - 1)), lambda i: F.element_at("_m", i))
    return per.select("dataset", "id", preds.cast("array<double>").alias("preds"))


def meta_features(current: DataFrame, experiments: Sequence[str]) -> DataFrame:
    """Per (dataset, id): preds in experiment order, row moments and within-row average ranks."""
    arr = prediction_arrays(current, experiments)
    vals = F.filter("preds", lambda x: x.isNotNull())
    n = F.size(vals)
    mean = F.aggregate(vals, F.lit(0.0), lambda a, x: a + x) / n
    std = F.sqrt(F.aggregate(vals, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean)) / n)
    ranks = F.transform("preds", lambda x: F.when(x.isNotNull(), F.size(F.filter(vals, lambda y: y < x))
                                                  + (F.size(F.filter(vals, lambda y: y == x)) + 1) / 2.0))
    return arr.select("dataset", "id", "preds", F.when(n > 0, mean).alias("p_mean"),
                      F.when(n > 0, std).alias("p_std"), F.array_min(vals).alias("p_min"),
                      F.array_max(vals).alias("p_max"), ranks.cast("array<double>").alias("ranks"))


def blend_average(current: DataFrame, weights: dict[str, float], power: float = 2.0) -> DataFrame:
    """Mean, weighted mean (over present models) and power mean of non-null preds per (dataset, id)."""
    wmap = F.create_map(*[x for e, w in weights.items() for x in (F.lit(e), F.lit(float(w)))])
    p = current.where(F.col("pred").isNotNull()).withColumn("_w", F.element_at(wmap, F.col("experiment")))
    out = p.groupBy("dataset", "id").agg(
        F.count(F.lit(1)).cast("int").alias("n_models"), F.avg("pred").alias("simple"),
        (F.sum(F.col("_w") * F.col("pred")) / F.sum("_w")).alias("weighted"),
        F.pow(F.avg(F.pow("pred", power)), 1.0 / power).alias("power"))
    return out


def average_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Average rank (1-based, ties averaged) of ``value_col`` within groups, via running totals."""
    counts = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c"))
    counts = prefix_sums(counts, list(group_cols), [value_col], ["_c"])
    ranks = counts.select(*group_cols, value_col,
                          (F.col("_c_before") + (F.col("_c") + 1) / 2.0).alias("avg_rank"))
    return df.join(ranks, [*group_cols, value_col])


def blend_rank(current: DataFrame, mix: float = 0.5) -> DataFrame:
    """Mean of per-experiment normalised ranks (rank / N), and its mix with the mean pred."""
    p = current.where(F.col("pred").isNotNull())
    ranked = average_ranks(p, ["experiment"], "pred")
    sizes = p.groupBy("experiment").agg(F.count(F.lit(1)).alias("_ne"))
    norm = ranked.join(F.broadcast(sizes), "experiment").withColumn("_nr", F.col("avg_rank") / F.col("_ne"))
    out = norm.groupBy("id").agg(F.avg("_nr").alias("rank_blend"), F.avg("pred").alias("_mp"))
    return out.select("id", "rank_blend", (F.lit(mix) * F.col("rank_blend") + F.lit(1 - mix) * F.col("_mp"))
                      .alias("mixed"))


def voting(current: DataFrame, weights: dict[str, float], threshold: float = 0.5) -> DataFrame:
    """Hard majority (ties to 0), soft and weighted soft votes per (dataset, id)."""
    wmap = F.create_map(*[x for e, w in weights.items() for x in (F.lit(e), F.lit(float(w)))])
    p = current.where(F.col("pred").isNotNull()).withColumn("_w", F.element_at(wmap, F.col("experiment")))
    agg = p.groupBy("dataset", "id").agg(
        F.count(F.lit(1)).cast("int").alias("n_models"),
        F.count_if(F.col("pred") >= threshold).cast("int").alias("votes_1"),
        F.avg("pred").alias("_m"), (F.sum(F.col("_w") * F.col("pred")) / F.sum("_w")).alias("_wm"))
    return agg.select("dataset", "id", "n_models", "votes_1",
                      F.when(F.col("votes_1") * 2 > F.col("n_models"), 1).otherwise(0).alias("hard"),
                      F.when(F.col("_m") >= threshold, 1).otherwise(0).alias("soft"),
                      F.when(F.col("_wm") >= threshold, 1).otherwise(0).alias("weighted"))


def complete_rows(scored_wide: DataFrame, experiments: Sequence[str]) -> DataFrame:
    """(id, target, preds array) keeping ids where every experiment has a pred."""
    arr = F.array(*[F.col(e) for e in experiments])
    return scored_wide.select("id", "target", arr.alias("preds")).where(
        F.forall("preds", lambda x: x.isNotNull()))


def _score_weight_table(rows: DataFrame, cands: list[tuple[int, list[float]]]) -> dict[int, float]:
    # parameter-sized candidate list
    scored = repeat_over(rows, cands, WEIGHT_COLS).select(
        "cand", "target", F.aggregate(F.zip_with("w", "preds", lambda a, b: a * b), F.lit(0.0),
                                      lambda s, v: s + v).alias("score"))
    return {r["cand"]: r["auc"] for r in grouped_auc(scored, ["cand"], "score", "target").collect()}


#: Counts that a task keeps while it bounds the AUC of many blends: at first, and at most.
FIRST_CELLS, MOST_CELLS = 1 << 19, 1 << 22
#: So few blends are scored exactly at once.
FEW_BLENDS = 2


def auc_bounds(rows: DataFrame, weights: Sequence[Sequence[float]], bins: int) -> list[tuple[float, float]]:
    """Least and greatest AUC that each weighted blend can have, from label counts in equal bins of its score.

    Pairs within a bin may be ordered either way. What is shuffled depends on the
    number of blends and bins, not on the number of rows.
    """
    low, high = rows.agg(F.min(F.array_min("preds")), F.max(F.array_max("preds"))).first()
    if low is None or not high > low:
        return [(0.0, 1.0)] * len(weights)
    source = rows.where(F.col("target").isNotNull()).select("preds", (F.col("target") == 1).cast("int").alias("label")).coalesce(
        rows.sparkSession.sparkContext.defaultParallelism)  # every task has counts of its own to shuffle

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(weights), bins, 2), np.int64)
        for batch in batches:
            if not len(batch):
                continue
            preds = batch["preds"].flatten().to_numpy().reshape(len(batch), -1).T
            labels = batch["label"].to_numpy()
            for i, own in enumerate(weights):
                score = sum(w * p for w, p in zip(own, preds))  # added up in the order of the exact score
                place = np.nan_to_num((score - low) / (high - low) * bins, nan=bins).clip(0, bins - 1).astype(np.int64)
                counts[i] += np.bincount(2 * place + labels, minlength=2 * bins).reshape(bins, 2)
        for i, own in enumerate(counts):
            used = np.flatnonzero(own.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), i)), pa.array(used), pa.array(own[used, 1]),
                                              pa.array(own[used, 0])], ["cand", "bin", "pos", "neg"])

    counts = source.mapInArrow(counted, "cand long, bin long, pos long, neg long").groupBy("cand", "bin").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    upto = F.sum("neg").over(Window.partitionBy("cand").orderBy("bin"))
    pairs = F.sum("pos").cast("double") * F.sum("neg")
    found = counts.withColumn("upto", upto).groupBy("cand").agg(
        F.try_divide(F.sum(F.col("pos") * (F.col("upto") - F.col("neg"))), pairs).alias("least"),
        F.try_divide(F.sum(F.col("pos") * F.col("upto")), pairs).alias("most"))
    bounds = {r["cand"]: (r["least"], r["most"]) for r in found.collect() if r["least"] is not None}
    return [bounds.get(i, (0.0, 1.0)) for i in range(len(weights))]


def best_blend(rows: DataFrame, weights: Sequence[Sequence[float]]) -> tuple[int, float]:
    """Place and exact AUC of the weighted blend with the greatest AUC, the first of equal ones.

    Bounds rule out blends that can't be best, ever more finely as fewer are left.
    Only the last ones are scored exactly, which shuffles every row for each of them.
    """
    places: dict[tuple, int] = {}
    for i, own in enumerate(weights):
        places.setdefault(tuple(own), i)
    alive, cells = list(places.values()), FIRST_CELLS
    while len(alive) > FEW_BLENDS:
        bounds = auc_bounds(rows, [weights[i] for i in alive], cells // len(alive))
        least = max(low for low, _ in bounds) - 1e-9
        left = [i for i, (_, most) in zip(alive, bounds) if most >= least]
        slow = 2 * len(left) > len(alive)
        alive = left
        if slow:
            if cells == MOST_CELLS:
                break
            cells = min(8 * cells, MOST_CELLS)
    scores = _score_weight_table(rows, [(i, weights[i]) for i in alive])
    best = max(scores, key=lambda i: (scores[i], -i))
    return best, scores[best]


def optimize_blend_weights(rows: DataFrame, experiments: Sequence[str], n_random: int = 500, seed: int = 42,
                           rounds: int = 3, n_local: int = 100) -> list[tuple[str, float, float]]:
    """Non-negative weights summing to 1 with the best out-of-fold AUC of the weighted blend.

    Every single experiment and ``n_random`` Dirichlet draws compete first, then
    ``rounds`` of local perturbations around the best.
    """
    rows = training_table(rows)
    k = len(experiments)
    rng = np.random.default_rng(seed)
    cands = [[1.0 if j == i else 0.0 for j in range(k)] for i in range(k)]
    cands += [list(map(float, rng.dirichlet(np.ones(k)))) for _ in range(n_random)]
    best_i, best_auc = best_blend(rows, cands)
    best_w = cands[best_i]
    step = 0.1
    for _ in range(rounds):
        local = []
        for _ in range(n_local):
            w = np.clip(np.array(best_w) + rng.normal(0, step, size=k), 0, None)
            w = w / w.sum() if w.sum() > 0 else np.ones(k) / k
            local.append(list(map(float, w)))
        i, auc = best_blend(rows, local)
        if auc > best_auc:
            best_w, best_auc = local[i], auc
        step /= 2
    return [(e, best_w[i], best_auc) for i, e in enumerate(experiments)]


def greedy_ensemble(rows: DataFrame, experiments: Sequence[str], max_steps: int = 50) -> list[tuple[int, str, float]]:
    """Forward selection with replacement by AUC of the running mean; stops without improvement.

    Each step scores every experiment added to the current selection in one
    grouped AUC job (the mean's ranking equals the sum's).
    """
    rows = rows.cache()
    k = len(experiments)
    counts = [0] * k
    history: list[tuple[int, str, float]] = []
    current = -math.inf
    for step in range(1, max_steps + 1):
        table = [(i, [float(c + (1 if j == i else 0)) for j, c in enumerate(counts)]) for i in range(k)]
        scored = repeat_over(rows, table, WEIGHT_COLS).select(
            "cand", "target", F.aggregate(F.zip_with("w", "preds", lambda a, b: a * b), F.lit(0.0),
                                          lambda s, v: s + v).alias("score"))
        res = {r["cand"]: r["auc"] for r in grouped_auc(scored, ["cand"], "score", "target").collect()}
        order = sorted(range(k), key=lambda i: (-(res.get(i) or -math.inf), experiments[i]))
        i = order[0]
        if res.get(i) is None or res[i] <= current:
            break
        counts[i] += 1
        current = res[i]
        history.append((step, experiments[i], float(res[i])))
    rows.unpersist()
    return history


def model_ablation(rows: DataFrame, experiments: Sequence[str]) -> DataFrame:
    """AUC of the mean of all models and of the mean without each model, in one grouped job."""
    k = len(experiments)
    spark = rows.sparkSession
    variants = [(-1, [1.0] * k)] + [(i, [0.0 if j == i else 1.0 for j in range(k)]) for i in range(k)]
    scored = repeat_over(rows, variants, WEIGHT_COLS).select(
        "cand", "target", F.aggregate(F.zip_with("w", "preds", lambda a, b: a * b), F.lit(0.0),
                                      lambda s, v: s + v).alias("score"))
    aucs = grouped_auc(scored, ["cand"], "score", "target")
    names = spark.createDataFrame([(i, e) for i, e in enumerate(experiments)], "cand int, experiment string")
    full = aucs.where(F.col("cand") == -1).first()["auc"]
    return names.join(aucs, "cand").select(
        "experiment", F.lit(full).cast("double").alias("full_auc"), F.col("auc").alias("auc_without"),
        (F.col("auc") >= F.col("full_auc")).alias("removable"))


def prune_correlated(aucs: dict[str, float], corr: dict[tuple[str, str], float], threshold: float = 0.98
                     ) -> list[tuple[str, float, bool, float | None]]:
    """Visit models by AUC (desc, ties by name); keep one unless it correlates above ``threshold`` with a kept one."""
    kept: list[str] = []
    out = []
    for e in sorted(aucs, key=lambda x: (-(aucs[x] if aucs[x] is not None else -1), x)):
        cs = [corr.get((e, k)) for k in kept if corr.get((e, k)) is not None]
        mx = max(cs) if cs else None
        keep = mx is None or mx <= threshold
        if keep:
            kept.append(e)
        out.append((e, aucs[e], keep, mx))
    return out


def pairwise_correlations(wide: DataFrame, experiments: Sequence[str]) -> dict[tuple[str, str], float]:
    """Pearson correlation of every pair of prediction columns over rows where both are present."""
    aggs = []
    pairs = [(a, b) for i, a in enumerate(experiments) for b in experiments[i + 1:]]
    for a, b in pairs:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
        aggs.append(F.try_divide(F.covar_pop(xa, xb), F.stddev_pop(xa) * F.stddev_pop(xb)).alias(f"{a}__{b}"))
    row = wide.agg(*aggs).first()
    out = {}
    for a, b in pairs:
        out[(a, b)] = out[(b, a)] = row[f"{a}__{b}"]
    return out
