"""Model training, selection, diagnostics and model-based feature jobs on the tabular pair."""

from __future__ import annotations

import hashlib
import json
import math
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.errors import IllegalArgumentException
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.auc import grouped_auc
from foldwise.functions.fanout import repeat_over
from foldwise.functions.hashing import seeded_hash, unit_uniform
from foldwise.functions.quantiles import column_quantiles
from foldwise.operators import bayes, selection
from foldwise.operators import training as tr
from foldwise.operators.boosting import auc_by_round, leaf_values
from foldwise.operators.encoders import mod_folds
from foldwise.operators.numeric import impute
from foldwise.operators.text import letter_tokens
from foldwise.plans.common import scored_oof, train_test
from foldwise.session import path_exists, run_dir, stable_dir
from foldwise.sources.tables import NUM_COLS, read_table


def feature_data(spark: SparkSession, data_dir: str, k: int = 5):
    """Encoded features of both tables with fold = id mod k and an assembled vector."""
    train, test = train_test(spark, data_dir)
    table, feats = tr.tabular_features(train, test)
    table = mod_folds(table, k)
    return tr.training_table(tr.assemble(table, feats)), feats


def _as_frame(preds: DataFrame) -> DataFrame:
    return preds.select(F.col("id").cast("long"), "dataset", F.col("fold").cast("int"), "pred")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest out-of-fold and fold-averaged test predictions; scores and the refit are written."""
    data, _ = feature_data(spark, data_dir)
    out = run_dir(spark, "cross_validate")
    preds, folds, pooled = tr.cross_validate(data, tr.forest(100, 8), refit_path=out + "/refit_model")
    spark.createDataFrame([(i, v) for i, v in enumerate(folds)] + [(None, pooled)], "fold int, auc double") \
        .write.parquet(out + "/fold_auc")
    return _as_frame(preds)


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    data, _ = feature_data(spark, data_dir)
    preds, _ = tr.boosted_trees_oof(data, max_rounds=5000, patience=100, depth=4)
    return preds


def tree_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single tree, 500-tree forest, forest without bootstrap and SAMME boosting of stumps."""
    data, _ = feature_data(spark, data_dir)
    parts = []
    for name, est in (("tree", tr.tree(6)), ("forest", tr.forest(500, 8)), ("extra", tr.forest(200, 8, False))):
        preds, _, _ = tr.cross_validate(data, est)
        parts.append(preds.select(F.lit(name).alias("model"), "id", "dataset", "pred"))
    ada = tr.adaboost_oof(data, rounds=20, depth=1)
    parts.append(ada.select(F.lit("adaboost").alias("model"), "id", "dataset", "pred"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def linear_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Both tables with standardised numeric and one-hot nominal features, and the features' names."""
    train, test = train_test(spark, data_dir)
    table, feats = tr.tabular_features(train, test)
    nominal = [f"nom_{i}" for i in range(5)]
    both = train.select("id", *nominal).unionByName(test.select("id", *nominal))
    levels = tr.one_hot_columns(both, nominal, train)
    numeric = [f for f in feats if not f.endswith("_freq")]
    scaled = tr.standardise(table, numeric, table.where(F.col("dataset") == "oof"))
    names = [*numeric, *levels]
    data = mod_folds(scaled.join(both.select("id", *[value.alias(name) for name, value in levels.items()]), "id"), 5)
    return tr.training_table(tr.assemble(data, names).select("id", "dataset", "fold", "target", "features")), names


def linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge, lasso, elastic-net, Huber, logistic (C = 1) and linear SVC on standardised and one-hot features."""
    data, _ = linear_features(spark, data_dir)
    n = data.where(F.col("dataset") == "oof").count()
    learners = {
        "ridge": (lambda: LinearRegression(labelCol="target", featuresCol="features", regParam=1.0 / n,
                                           elasticNetParam=0.0, standardization=False, solver="normal"), "prediction"),
        "lasso": (lambda: LinearRegression(labelCol="target", featuresCol="features", regParam=0.001,
                                           elasticNetParam=1.0, standardization=False), "prediction"),
        "elasticnet": (lambda: LinearRegression(labelCol="target", featuresCol="features", regParam=0.001,
                                                elasticNetParam=0.5, standardization=False), "prediction"),
        "huber": (lambda: LinearRegression(labelCol="target", featuresCol="features", loss="huber",
                                           regParam=0.0, standardization=False), "prediction"),
        "logistic": (tr.logistic_by_cost(1.0), "probability"),
        "svc": (tr.linear_svc(0.01), "margin"),
    }
    scorers = {"prediction": lambda d: F.col("prediction"), "probability": tr.positive_probability,
               "margin": tr.margin}
    parts = []
    for name, (make, kind) in learners.items():
        preds, _, _ = tr.cross_validate(data, make, score=scorers[kind], by_rows=name == "logistic")
        parts.append(preds.select(F.lit(name).alias("model"), "id", "dataset", F.col("pred").alias("score")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def post_terms(spark: SparkSession, data_dir: str):
    posts = read_table(spark, data_dir, "posts").where(F.col("target").isNotNull())
    docs = mod_folds(posts.select("id", "target"), 5)
    terms = posts.select("id", F.explode(letter_tokens(F.col("text"))).alias("term")) \
        .groupBy("id", "term").agg(F.count(F.lit(1)).alias("count"))
    return docs, terms


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial and Bernoulli NB on post word counts; Gaussian NB on numeric columns."""
    docs, terms = post_terms(spark, data_dir)
    multi = bayes.naive_bayes_text(docs, terms, kind="multinomial").select(F.lit("multinomial").alias("model"), "id", "pred")
    bern = bayes.naive_bayes_text(docs, terms, kind="bernoulli").select(F.lit("bernoulli").alias("model"), "id", "pred")
    train = read_table(spark, data_dir, "tab_train")
    filled = impute(train, train.limit(0), median_cols=NUM_COLS).join(train.select("id", "target"), "id")
    gauss = bayes.gaussian_naive_bayes(mod_folds(filled, 5), NUM_COLS).select(F.lit("gaussian").alias("model"), "id", "pred")
    return multi.unionByName(bern).unionByName(gauss)


def discriminant_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_table(spark, data_dir, "tab_train")
    cols = NUM_COLS[:9]
    filled = impute(train, train.limit(0), median_cols=cols).join(train.select("id", "target"), "id")
    return bayes.discriminant_analysis(mod_folds(filled, 5), cols)


def mlp_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two hidden layers of 64 units on standardised numeric and one-hot nominal features."""
    data, names = linear_features(spark, data_dir)
    preds, _, _ = tr.cross_validate(data, tr.mlp(len(names), (64, 64), seed=42, max_iter=100))
    return preds.select("id", "dataset", "pred")


def bagging(spark: SparkSession, data_dir: str, members: int = 10) -> DataFrame:
    """Mean and spread of 10 logistic members on bootstrap, column-sampled and balanced versions."""
    data, feats = feature_data(spark, data_dir)
    train = data.where(F.col("dataset") == "oof")
    test = data.where(F.col("dataset") == "test")
    kinds = ["bootstrap", "columns", "balanced"]
    rng = np.random.default_rng(42)
    parts = []
    for m in range(members):
        kind = kinds[m % 3]
        cols = feats if kind != "columns" else [feats[i] for i in sorted(rng.choice(len(feats), int(0.8 * len(feats)),
                                                                                   replace=False))]
        rows = tr.bootstrap_member(train, m, kind, seed=42)
        rows = VectorAssembler(inputCols=cols, outputCol="_f", handleInvalid="keep").transform(rows.drop("features"))
        model = LogisticRegression(labelCol="target", featuresCol="_f", weightCol="_w", maxIter=50).fit(rows)
        tp = model.transform(VectorAssembler(inputCols=cols, outputCol="_f", handleInvalid="keep")
                             .transform(test.drop("features")))
        parts.append(tp.select("id", tr.positive_probability(tp).alias("p")))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return allp.groupBy("id").agg(F.avg("p").alias("pred"), F.count(F.lit(1)).cast("int").alias("members"),
                                  F.stddev_pop("p").alias("spread"))


def _count_below(edges, x):
    return F.size(F.filter(edges, lambda e: e < x))


def per_feature_models(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """One small out-of-fold model per (value, value count) pair of each numeric column.

    Each member is a smoothed target rate over cells (quantile bin of the
    value, number of its occurrences in both tables, to within a tenth), fitted on the
    other folds for training rows and averaged over the fold maps for test
    rows; members are combined by mean and by summed logits.
    """
    from foldwise.operators.encoders import oof_encode, smoothed_mean
    train, test = train_test(spark, data_dir)
    both = train.select("id", *NUM_COLS).unionByName(test.select("id", *NUM_COLS))
    edges = train.agg(*[F.percentile_approx(c, [i / bins for i in range(1, bins)], 1000).alias(c)
                        for c in NUM_COLS]).first()
    cells = both
    for c in NUM_COLS:
        cnt = both.groupBy(c).agg(F.count(F.lit(1)).alias(f"_n_{c}"))
        cells = cells.join(cnt, c, "left")
    lit_edges = {c: F.array(*[F.lit(float(e)) for e in (edges[c] or [])]) for c in NUM_COLS}
    cells = cells.select("id", *[
        F.when(F.col(c).isNull(), F.lit(None)).otherwise(F.concat_ws(
            ":", _count_below(lit_edges[c], F.col(c)).cast("string"),
            F.floor(8 * F.log2(f"_n_{c}")).cast("string"))).alias(c) for c in NUM_COLS])
    labels = train.select("id", "target")
    tr_cells = mod_folds(cells.join(labels, "id"), 5)
    te_cells = cells.join(test.select("id"), "id")
    enc = oof_encode(tr_cells, te_cells, NUM_COLS, smoothed_mean(10.0), "score")
    prior = train.agg(F.avg(F.col("target").cast("double"))).first()[0]
    lp = math.log(prior / (1 - prior))
    clipped = F.least(F.greatest(F.col("score"), F.lit(1e-6)), F.lit(1 - 1e-6))
    agg = enc.groupBy("id").agg(F.avg("score").alias("pred_mean"),
                                F.sum(F.log(clipped / (F.lit(1.0) - clipped))).alias("_ls"))
    ds = train.select("id", F.lit("oof").alias("dataset")).unionByName(test.select("id", F.lit("test").alias("dataset")))
    return agg.join(ds, "id").select(
        "id", "dataset", "pred_mean",
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.col("_ls") - F.lit((len(NUM_COLS) - 1) * lp))))).alias("pred_logit"))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six learners ranked by cross-validated AUC with spread and fit time."""
    from pyspark.ml.classification import NaiveBayes
    data, feats = feature_data(spark, data_dir)
    learners = {
        "logistic_regression": tr.logistic(0.01), "single_tree": tr.tree(6), "random_forest": tr.forest(100, 8),
        "boosted_trees": tr.gbt(30, 4), "linear_svc": tr.linear_svc(0.01),
        "naive_bayes": lambda: NaiveBayes(labelCol="target", featuresCol="features", modelType="gaussian"),
    }
    rows = []
    train = data.where(F.col("dataset") == "oof")
    for name, make in learners.items():
        score = tr.margin if name == "linear_svc" else (lambda d: tr.positive_probability(d))
        t = time.time()
        preds, folds, _ = tr.cross_validate(data, make, score=score)
        fit_seconds = time.time() - t
        full = make().fit(train).transform(train)
        tr_auc = grouped_auc(full.select(score(full).alias("p"), "target"), [], "p", "target").first()["auc"]
        vals = [v for v in folds if v is not None]
        rows.append((name, float(tr_auc), float(np.mean(vals)), float(np.std(vals)), float(3 * np.std(vals)), fit_seconds))
    order = sorted(rows, key=lambda r: (-r[2], r[0]))
    ranked = [(*r, order.index(r) + 1) for r in rows]
    return spark.createDataFrame(ranked, "learner string, train_auc double, cv_mean double, cv_std double, "
                                         "cv_3std double, fit_seconds double, rank int")


def meta_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    from foldwise.plans.ensembling import meta_features
    from foldwise.sources.tables import EXPERIMENTS
    meta = meta_features(spark, data_dir)
    cols = [f"m_{e}" for e in EXPERIMENTS]
    labels = read_table(spark, data_dir, "tab_train").select("id", F.col("target").cast("double"))
    rows = meta.select("id", "dataset", *[F.coalesce(F.col("preds")[i], F.lit(0.5)).alias(c)
                                          for i, c in enumerate(cols)]).join(labels, "id", "left")
    rows = mod_folds(rows, 5)
    return tr.assemble(rows, cols), cols


def stacking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic meta-model on the stored models' predictions, out-of-fold, and fold-mean for test rows."""
    data, _ = meta_rows(spark, data_dir)
    preds, _, _ = tr.cross_validate(data, tr.logistic(0.001))
    return preds.select("id", "dataset", "pred")


def dual_stacking(spark: SparkSession, data_dir: str, beta: float = 0.75) -> DataFrame:
    data, _ = meta_rows(spark, data_dir)
    lin, _, _ = tr.cross_validate(data, tr.logistic(0.001))
    frs, _, _ = tr.cross_validate(data, tr.forest(100, 6))
    j = lin.select("id", "dataset", F.col("pred").alias("pred_linear")).join(
        frs.select("id", F.col("pred").alias("pred_forest")), "id")
    return j.select("id", "dataset", "pred_linear", "pred_forest",
                    (F.lit(beta) * F.col("pred_linear") + F.lit(1 - beta) * F.col("pred_forest")).alias("pred"))


def _split_counts(model, n_features: int) -> list[int]:
    import re
    counts = [0] * n_features
    for m in re.finditer(r"If \(feature (\d+) ", model.toDebugString):
        counts[int(m.group(1))] += 1
    return counts


def feature_importance(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Gain (normalised) and split-count importance of boosted trees, averaged over folds; top k."""
    data, feats = feature_data(spark, data_dir)
    train = data.where(F.col("dataset") == "oof")
    gains, splits = [], []
    for f in range(5):
        m = tr.gbt(30, 4)().fit(train.where(F.col("fold") != f))
        g = m.featureImportances.toArray()
        gains.append(g / g.sum() if g.sum() > 0 else g)
        splits.append(_split_counts(m, len(feats)))
    gains, splits = np.array(gains), np.array(splits)
    mean = gains.mean(axis=0)
    mean = mean / mean.sum() if mean.sum() > 0 else mean
    rows = [(feats[i], float(mean[i]), float(gains[:, i].std()), float(splits[:, i].mean())) for i in range(len(feats))]
    rows.sort(key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(*r, i + 1) for i, r in enumerate(rows[:k])],
                                 "feature string, gain_mean double, gain_std double, split_mean double, rank int")


def _logloss(df: DataFrame, group, p: str = "p") -> DataFrame:
    q = F.least(F.greatest(F.col(p), F.lit(1e-15)), F.lit(1 - 1e-15))
    return df.groupBy(*group).agg(F.avg(-(F.col("target") * F.log(q) + (1 - F.col("target")) * F.log(1 - q))).alias("loss"))


def permutation_importance(spark: SparkSession, data_dir: str, repeats: int = 5) -> DataFrame:
    """Validation log-loss increase when one feature column is permuted (seeded), per feature."""
    from foldwise.functions.prefix import row_ranks
    data, feats = feature_data(spark, data_dir)
    train = data.where(F.col("dataset") == "oof")
    model = tr.gbt(30, 4)().fit(train.where(F.col("fold") != 0))
    val = train.where(F.col("fold") == 0).drop("features").cache()
    base = model.transform(tr.assemble(val, feats))
    base_loss = _logloss(base.select(tr.positive_probability(base).alias("p"), "target"), []).first()["loss"]
    slots = row_ranks(val.select("id"), [], seeded_hash(0, "id"), ["id"], rank_col="slot")
    variants = repeat_over(val.select("id"), [(rep, f) for rep in range(repeats) for f in feats],
                           [("rep", "int"), ("feature", "string")])
    keyed = row_ranks(variants, ["rep", "feature"], seeded_hash(42, "rep", "feature", "id"), ["id"], rank_col="slot")
    # the value moved into a row comes from the row whose hash slot equals the row's own slot;
    # only that value travels, and rows get their other columns last
    donors = keyed.join(slots.withColumnRenamed("id", "_donor"), "slot").select("rep", "feature", "id", "_donor")
    rows = val.hint("merge")
    moved = donors.join(rows.withColumnRenamed("id", "_donor"), "_donor").select(
        "rep", "feature", "id", F.coalesce(*[F.when(F.col("feature") == f, F.col(f)) for f in feats]).alias("_value"))
    permuted = moved.join(rows, "id").select("rep", "feature", "id", "target", *[
        F.when(F.col("feature") == f, F.col("_value")).otherwise(F.col(f)).alias(f) for f in feats])
    scored = model.transform(tr.assemble(permuted, feats))
    losses = _logloss(scored.select("rep", "feature", tr.positive_probability(scored).alias("p"), "target"),
                      ["rep", "feature"])
    return losses.groupBy("feature").agg(
        F.lit(base_loss).alias("base_loss"), F.avg(F.col("loss") - base_loss).alias("mean_increase"),
        F.stddev_pop(F.col("loss") - base_loss).alias("std_increase"))


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean prediction when num_3 or num_1 is set to each of its 5% quantiles on every training row."""
    data, feats = feature_data(spark, data_dir)
    train = data.where(F.col("dataset") == "oof")
    model = tr.gbt(30, 4)().fit(train)
    raw = read_table(spark, data_dir, "tab_train")
    probs = [0.05 * k for k in range(1, 21)]
    grid_rows = []
    q = column_quantiles(raw, ["num_3", "num_1"], probs).collect()
    for r in q:
        for i in range(20):
            grid_rows.append((r["column"], i + 1, float(r[f"q{i}"])))
    # grid size is fixed by the quantile list (2 x 20 points)
    rows = repeat_over(train.drop("features"), grid_rows,
                       [("feature", "string"), ("k", "int"), ("grid_value", "double")])
    rows = rows.select("feature", "k", "grid_value", *[
        F.when(F.col("feature") == f, F.col("grid_value")).otherwise(F.col(f)).alias(f) for f in feats])
    scored = model.transform(tr.assemble(rows, feats))
    return scored.groupBy("feature", "k", "grid_value").agg(F.avg(tr.positive_probability(scored)).alias("mean_pred"))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validation AUC as nested hash samples of each fold's training part grow."""
    data, _ = feature_data(spark, data_dir)
    train = data.where(F.col("dataset") == "oof").withColumn("_u", unit_uniform(42, "id"))
    rows = []
    for frac in (0.1, 0.325, 0.55, 0.775, 1.0):
        tr_s, va_s, ns = [], [], []
        for f in range(5):
            part = train.where((F.col("fold") != f) & (F.col("_u") < frac))
            m = tr.logistic(0.01)().fit(part)
            a = m.transform(part)
            b = m.transform(train.where(F.col("fold") == f))
            tr_s.append(grouped_auc(a.select(tr.positive_probability(a).alias("p"), "target"), [], "p", "target").first()["auc"])
            va_s.append(grouped_auc(b.select(tr.positive_probability(b).alias("p"), "target"), [], "p", "target").first()["auc"])
            ns.append(part.count())
        rows.append((frac, int(round(np.mean(ns))), float(np.mean(tr_s)), float(np.std(tr_s)),
                     float(np.mean(va_s)), float(np.std(va_s))))
    return spark.createDataFrame(rows, "fraction double, n_train bigint, train_mean double, train_std double, "
                                       "valid_mean double, valid_std double")


def _principal_axes(df: DataFrame, cols, center: dict, scale: dict | None = None):
    """Covariance of (optionally scaled) centred columns from one aggregation; eigen-decomposed on the driver."""
    p = len(cols)
    def z(c):
        e = F.col(c) - F.lit(center[c])
        return e / F.lit(scale[c]) if scale else e
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 *[F.sum(z(a) * z(b)).alias(f"c{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]).first()
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] / (row["n"] - 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    return vals[order], vecs[:, order]


def pca_features(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Scores on the top principal components of the training covariance, and cumulative explained variance."""
    train, test = train_test(spark, data_dir)
    means = train.agg(*[F.avg(c).alias(c) for c in NUM_COLS]).first().asDict()
    filled = train.select("id", *[F.coalesce(F.col(c), F.lit(means[c])).alias(c) for c in NUM_COLS])
    vals, vecs = _principal_axes(filled, NUM_COLS, means)
    cum = np.cumsum(vals) / vals.sum()
    both = train.select("id", *NUM_COLS).unionByName(test.select("id", *NUM_COLS))
    cen = [F.coalesce(F.col(c), F.lit(means[c])) - F.lit(means[c]) for c in NUM_COLS]
    pcs = [sum(cen[i] * float(vecs[i, j]) for i in range(len(NUM_COLS))) for j in range(k)]
    return both.select("id", F.array(*pcs).alias("pc"),
                       F.array(*[F.lit(float(x)) for x in cum[:k]]).alias("cum_var"))


def error_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two leading principal components of misclassified rows and k-means (k = 4) clusters on them."""
    scored = scored_oof(spark, data_dir).where(F.col("experiment") == "gbt_depth6")
    mistakes = scored.where((F.col("pred") >= 0.5).cast("int") != F.col("target")).select("id")
    train = read_table(spark, data_dir, "tab_train")
    filled = impute(train, train.limit(0), median_cols=NUM_COLS)
    rows = filled.join(mistakes, "id").cache()
    stats = rows.agg(*[x for c in NUM_COLS for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
    center = {c: stats[f"m_{c}"] for c in NUM_COLS}
    scale = {c: (stats[f"s_{c}"] or 1.0) for c in NUM_COLS}
    _, vecs = _principal_axes(rows, NUM_COLS, center, scale)
    z = [(F.col(c) - F.lit(center[c])) / F.lit(scale[c]) for c in NUM_COLS]
    proj = rows.select("id", *[sum(z[i] * float(vecs[i, j]) for i in range(len(NUM_COLS))).alias(f"pc{j + 1}")
                               for j in range(2)])
    vec = VectorAssembler(inputCols=["pc1", "pc2"], outputCol="features").transform(proj)
    km = KMeans(k=4, seed=42, featuresCol="features", predictionCol="cluster").fit(vec)
    return km.transform(vec).select("id", "pc1", "pc2", F.col("cluster").cast("int"))


def category_cluster(spark: SparkSession, data_dir: str, col: str = "nom_7") -> DataFrame:
    """k-means of categories on standardised (target mean, log count); rows get their category's cluster."""
    train, test = train_test(spark, data_dir)
    cats = train.where(F.col(col).isNotNull()).groupBy(col).agg(
        F.avg(F.col("target").cast("double")).alias("ybar"), F.log1p(F.count(F.lit(1))).alias("ln_n"))
    st = cats.agg(F.avg("ybar").alias("my"), F.stddev_pop("ybar").alias("sy"), F.avg("ln_n").alias("mn"),
                  F.stddev_pop("ln_n").alias("sn"), F.count(F.lit(1)).alias("k")).first()
    z = cats.select(col, ((F.col("ybar") - st["my"]) / (st["sy"] or 1.0)).alias("a"),
                    ((F.col("ln_n") - st["mn"]) / (st["sn"] or 1.0)).alias("b"))
    vec = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(z).cache()
    k = int(min(5, st["k"]))
    best = None
    for seed in range(10):
        m = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50).fit(vec)
        cost = m.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, m)
    lookup = best[1].transform(vec).select(col, F.col("cluster").cast("int"))
    both = train.select("id", col).unionByName(test.select("id", col))
    return both.join(lookup, col, "left").select("id", F.coalesce("cluster", F.lit(-1)).cast("int").alias("cluster"))


def cluster_target_encode(spark: SparkSession, data_dir: str, col: str = "num_1", k: int = 5) -> DataFrame:
    """1-D k-means clusters of a numeric column, encoded by weight of evidence and smoothed target mean."""
    train, test = train_test(spark, data_dir)
    med = column_quantiles(train, [col], [0.5]).first()["q0"]
    filled = F.coalesce(F.col(col), F.lit(med))
    st = train.agg(F.avg(filled).alias("m"), F.stddev_pop(filled).alias("s")).first()
    z = (filled - F.lit(st["m"])) / F.lit(st["s"] or 1.0)
    tr_rows = train.select("id", F.col("target").cast("double").alias("target"), z.alias("z"))
    vec = VectorAssembler(inputCols=["z"], outputCol="features").transform(tr_rows)
    model = KMeans(k=k, seed=42, featuresCol="features", predictionCol="cluster").fit(vec)
    centres = sorted(float(c[0]) for c in model.clusterCenters())
    # nearest centre as a column expression: boundaries at the midpoints of sorted centres
    mids = [(a + b) / 2 for a, b in zip(centres, centres[1:])]
    def cluster_of(c):
        expr = F.lit(len(centres) - 1)
        for i in reversed(range(len(mids))):
            expr = F.when(c <= mids[i], F.lit(i)).otherwise(expr)
        return expr
    both = train.select("id", z.alias("z"), F.col("target").cast("double").alias("target")).unionByName(
        test.select("id", z.alias("z"), F.lit(None).cast("double").alias("target")))
    both = both.withColumn("cluster", cluster_of(F.col("z")).cast("int"))
    mu = train.agg(F.avg(F.col("target").cast("double"))).first()[0]
    stats = both.where(F.col("target").isNotNull()).groupBy("cluster").agg(
        F.sum("target").alias("pos"), F.count(F.lit(1)).alias("n"))
    tot = stats.agg(F.sum("pos").alias("P"), F.sum(F.col("n") - F.col("pos")).alias("NN")).first()
    enc = stats.select("cluster",
                       F.log(((F.col("pos") + 1e-6) / tot["P"]) / ((F.col("n") - F.col("pos") + 1e-6) / tot["NN"])).alias("woe"),
                       ((F.col("pos") + 10 * mu) / (F.col("n") + 10)).alias("te"))
    return both.join(F.broadcast(enc), "cluster", "left").select(
        "id", "cluster", F.coalesce("woe", F.lit(0.0)).alias("woe"), F.coalesce("te", F.lit(mu)).alias("te"))


def gmm_features(spark: SparkSession, data_dir: str, k: int = 5, max_iter: int = 100, tol: float = 1e-7) -> DataFrame:
    """Diagonal Gaussian mixture by EM on robust-scaled columns: posteriors, label and row log-likelihood.

    Each EM step is one aggregation of responsibility-weighted sums; only
    k x p parameters live on the driver.
    """
    train, test = train_test(spark, data_dir)
    q = {r["column"]: r for r in column_quantiles(train, NUM_COLS, [0.25, 0.5, 0.75]).collect()}
    def scaled(c):
        iqr = (q[c]["q2"] - q[c]["q0"]) or 1.0
        return (F.coalesce(F.col(c), F.lit(q[c]["q1"])) - F.lit(q[c]["q1"])) / F.lit(iqr)
    x = F.array(*[scaled(c) for c in NUM_COLS])
    tr_x = train.select(x.alias("x")).cache()
    p = len(NUM_COLS)
    rng = np.random.default_rng(42)
    init = tr_x.distinct().orderBy(unit_uniform(7, F.to_json("x")), F.to_json("x")).limit(k).collect()
    means = np.array([r["x"] for r in init])
    if len(means) < k:
        means = rng.normal(size=(k, p))
    vars_ = np.ones((k, p))
    weights = np.full(k, 1.0 / k)

    # parameters travel as array literals; constant folding makes each one a single literal, so every
    # EM step reuses the same generated code
    log_density = F.expr(
        f"transform(sequence(0, {k - 1}), j -> _lw[j] + aggregate(sequence(0, {p - 1}), CAST(0 AS DOUBLE), "
        f"(acc, i) -> acc - 0.5 * ln(2 * pi() * _v[j][i]) - pow(x[i] - _m[j][i], 2) / (2 * _v[j][i])))")

    def responsibilities(df, m, v, w):
        step = df.select("*", F.lit([[float(a) for a in r] for r in m]).alias("_m"),
                         F.lit([[float(a) for a in r] for r in v]).alias("_v"),
                         F.lit([float(np.log(a)) for a in w]).alias("_lw")).withColumn("_c", log_density)
        mx = F.array_max("_c")
        step = step.withColumn("_lse", mx + F.log(F.aggregate("_c", F.lit(0.0), lambda a, c: a + F.exp(c - mx))))
        return step.withColumn("_r", F.transform("_c", lambda c: F.exp(c - F.col("_lse"))))

    prev = -np.inf
    for _ in range(max_iter):
        rs = responsibilities(tr_x, means, vars_, weights)
        aggs = [F.avg("_lse").alias("ll")]
        for j in range(k):
            r = F.col("_r")[j]
            aggs.append(F.sum(r).alias(f"r{j}"))
            for i in range(p):
                aggs.append(F.sum(r * F.col("x")[i]).alias(f"s{j}_{i}"))
                aggs.append(F.sum(r * F.col("x")[i] * F.col("x")[i]).alias(f"q{j}_{i}"))
        row = rs.agg(*aggs).first()
        n = sum(row[f"r{j}"] for j in range(k))
        for j in range(k):
            rj = max(row[f"r{j}"], 1e-12)
            weights[j] = rj / n
            for i in range(p):
                m = row[f"s{j}_{i}"] / rj
                means[j, i] = m
                vars_[j, i] = max(row[f"q{j}_{i}"] / rj - m * m, 1e-6)
        if abs(row["ll"] - prev) < tol * max(1.0, abs(prev)):
            break
        prev = row["ll"]
    both = train.select("id", x.alias("x")).unionByName(test.select("id", x.alias("x")))
    rs = responsibilities(both, means, vars_, weights)
    out = rs.select("id", F.col("_r").alias("proba"), F.col("_lse").alias("loglik"))
    label = F.array_position(F.col("proba"), F.array_max("proba")) - 1
    return out.select("id", "proba", label.cast("int").alias("label"), "loglik")


# ----------------------------------------------------------------------------- selection jobs

def variance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.variance_filter(read_table(spark, data_dir, "tab_train"), NUM_COLS, 0.001)


def duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = train_test(spark, data_dir)
    cols = [c for c in train.columns if c not in ("id", "target")]
    both = train.select("id", *cols).unionByName(test.select("id", *cols))
    rows = selection.duplicate_columns(both, cols)
    return spark.createDataFrame(rows, "column string, duplicate_of string")


def correlation_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = selection.correlation_filter(read_table(spark, data_dir, "tab_train"), NUM_COLS, 0.95)
    return spark.createDataFrame(rows, "column string, kept boolean, max_abs_r double, partner string")


def anova_select(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    f = {r["column"]: r["f_stat"] for r in selection.anova_f(read_table(spark, data_dir, "tab_train"), NUM_COLS).collect()}
    order = sorted([c for c in NUM_COLS if f.get(c) is not None], key=lambda c: (-f[c], c))
    rows = [(c, f.get(c), (order.index(c) + 1) if c in order else None,
             (c in order and order.index(c) < k)) for c in NUM_COLS]
    return spark.createDataFrame(rows, "column string, f_stat double, rank int, selected boolean")


def _screen_table(spark, data_dir):
    data, feats = feature_data(spark, data_dir)
    return data.where(F.col("dataset") == "oof").drop("features"), feats


def single_feature_screen(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    rows, feats = _screen_table(spark, data_dir)
    aucs = {r["feature"]: r["cv_auc"] for r in selection.single_feature_auc(rows, feats).collect()}
    order = sorted(feats, key=lambda f: (-aucs[f], f))
    return spark.createDataFrame([(f, float(aucs[f]), order.index(f) + 1, order.index(f) < k) for f in feats],
                                 "feature string, cv_auc double, rank int, selected boolean")


def interaction_search(spark: SparkSession, data_dir: str, cutoff: float = 0.5, max_r: float = 0.9) -> DataFrame:
    """Products, ratios, sums and differences of numeric pairs, kept when predictive and not redundant.

    Candidates are decided in order. One is kept if it varies, its out-of-fold AUC
    exceeds ``cutoff`` and no plain column or kept candidate correlates with it by
    ``max_r`` or more. Rows where a divisor is exactly zero count as missing.
    """
    train = mod_folds(read_table(spark, data_dir, "tab_train"), 5)
    found = {}
    for i, first in enumerate(NUM_COLS):
        for second in NUM_COLS[i + 1:]:
            a, b = F.col(first), F.col(second)
            found |= {f"{first}*{second}": a * b, f"{first}/{second}": F.try_divide(a, b + 1e-5),
                      f"{second}/{first}": F.try_divide(b, a + 1e-5), f"{first}-{second}": a - b, f"{first}+{second}": a + b}
    wide = train.select("id", "target", "fold", *NUM_COLS, *[value.alias(f"c{i}") for i, value in enumerate(found.values())])
    columns = [f"c{i}" for i in range(len(found))]
    aucs = {row["feature"]: row["cv_auc"] for row in selection.single_feature_auc(wide, columns).collect()}
    r = np.abs(selection.correlations(wide, [*NUM_COLS, *columns]))
    varies = ~np.isnan(np.diag(r))
    r = np.nan_to_num(r)
    plain = len(NUM_COLS)
    rivals, rows = list(range(plain)), []
    for i, name in enumerate(found):
        auc = float(aucs.get(f"c{i}", 0.5))
        kept = bool(varies[plain + i] and auc > cutoff and r[plain + i, rivals].max() < max_r)
        if kept:
            rivals.append(plain + i)
        rows.append((name, kept, auc, float(r[plain + i, :plain].max())))
    return spark.createDataFrame(rows, "name string, kept boolean, cv_auc double, max_abs_r double")


def _importance_fit(train: DataFrame, feats, cols, seed: int, fold: int):
    sub = VectorAssembler(inputCols=cols, outputCol="_f", handleInvalid="keep").transform(
        train.where(F.col("fold") != fold).drop("features"))
    m = GBTClassifier(labelCol="target", featuresCol="_f", maxIter=20, maxDepth=4, seed=seed,
                      subsamplingRate=0.8).fit(sub)
    g = m.featureImportances.toArray()
    return g / g.sum() if g.sum() > 0 else g, m


def stability_selection(spark: SparkSession, data_dir: str, keep_ratio: float = 0.7) -> DataFrame:
    """Normalised boosted-tree importance over 5 folds x 3 seeds; stability = share of fits in the top 70%."""
    data, feats = feature_data(spark, data_dir)
    train = data.where(F.col("dataset") == "oof")
    imps = []
    for seed in (0, 1, 2):
        for f in range(5):
            g, _ = _importance_fit(train, feats, feats, seed, f)
            imps.append(g)
    imps = np.array(imps)
    top_n = int(math.ceil(keep_ratio * len(feats)))
    hits = np.zeros(len(feats))
    for g in imps:
        order = sorted(range(len(feats)), key=lambda i: (-g[i], feats[i]))
        for i in order[:top_n]:
            hits[i] += 1
    mean = imps.mean(axis=0)
    mean = mean / mean.sum() if mean.sum() > 0 else mean
    return spark.createDataFrame([(feats[i], float(mean[i]), float(hits[i] / len(imps)), bool(hits[i] / len(imps) >= 0.6))
                                  for i in range(len(feats))],
                                 "feature string, mean_importance double, stability double, kept boolean")


def iterative_elimination(spark: SparkSession, data_dir: str, drop_fraction: float = 0.2, patience: int = 3,
                          min_features: int = 10) -> DataFrame:
    """Drop the least important 20% of features per round while pooled out-of-fold AUC holds."""
    data, feats = feature_data(spark, data_dir)
    train = data.where(F.col("dataset") == "oof").drop("features").cache()
    cols = list(feats)
    rows, best, since, rnd = [], -1.0, 0, 0
    while True:
        vec = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep").transform(train)
        vec = vec.withColumn("dataset", F.lit("oof"))
        preds, _, pooled = tr.cross_validate(vec, tr.gbt(20, 4))
        m = tr.gbt(20, 4)().fit(vec)
        g = m.featureImportances.toArray()
        n_drop = max(1, int(math.floor(drop_fraction * len(cols))))
        stop = len(cols) - n_drop < min_features
        order = sorted(range(len(cols)), key=lambda i: (g[i], cols[i]))
        dropped = [cols[i] for i in order[:n_drop]] if not stop else []
        rows.append([rnd, len(cols), float(pooled), dropped])
        if pooled > best:
            best, since = pooled, 0
        else:
            since += 1
        if stop or since >= patience:
            break
        cols = [c for c in cols if c not in dropped]
        rnd += 1
    bi = max(range(len(rows)), key=lambda i: (rows[i][2], -i))
    return spark.createDataFrame([(*r, i == bi) for i, r in enumerate(rows)],
                                 "round int, n_features int, cv_auc double, dropped array<string>, best boolean")


def adversarial_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated AUC of telling training rows from test rows, with normalised importances."""
    train, test = train_test(spark, data_dir)
    table, feats = tr.tabular_features(train, test)
    table = table.withColumn("target", F.when(F.col("dataset") == "test", 1.0).otherwise(0.0)) \
        .withColumn("fold", F.pmod(seeded_hash(42, "id"), F.lit(5)).cast("int")).withColumn("dataset", F.lit("oof"))
    data = tr.assemble(table, feats)
    _, _, pooled = tr.cross_validate(data, tr.forest(100, 8))
    g = tr.forest(100, 8)().fit(data).featureImportances.toArray()
    g = g / g.sum() if g.sum() > 0 else g
    return spark.createDataFrame([(f, float(g[i]), float(pooled)) for i, f in enumerate(feats)],
                                 "feature string, importance double, cv_auc double")


#: Fits of a search that run side by side.
FITS_AT_ONCE = 8


def hyperparameter_search(spark: SparkSession, data_dir: str, n_trials: int = 100, budget_s: float = 3600.0,
                          seed: int = 42) -> DataFrame:
    """Seeded random search over boosted-tree settings with median pruning; trials persist and resume.

    Trials that differ only in their number of rounds share a model: it is fitted for
    the longest of them, and each trial takes the score after its own last round.
    ``seconds`` runs until a trial was decided, shared fits included.
    """
    data, _ = feature_data(spark, data_dir)
    train = data.where(F.col("dataset") == "oof").select("fold", "target", "features")
    rng = np.random.default_rng(seed)
    settings = [{"maxIter": int(rng.integers(5, 40)), "maxDepth": int(rng.integers(2, 6)),
                 "stepSize": float(rng.choice([0.05, 0.1, 0.2, 0.3]))} for _ in range(n_trials)]
    # trials of other data or settings don't count
    source = hashlib.sha1(json.dumps([data_dir.rstrip("/"), settings]).encode()).hexdigest()[:12]
    store, models = stable_dir(spark, "hyperparameter_search", source, f"seed={seed}"), run_dir(spark, "hyperparameter_search")
    done = {r["trial"]: r for r in spark.read.parquet(store).collect()} if path_exists(spark, store) else {}
    start = time.time()
    completed = [r["fold_scores"] for r in done.values() if r["state"] == "COMPLETE"]

    def run_together(trials: list[int]) -> list[tuple]:
        """Fold by fold, until every trial scores below the median of the trials completed before this wave."""
        began, alive, rows, scores = time.time(), trials, [], {t: [] for t in trials}

        def decide(t: int, state: str) -> None:
            rows.append((t, json.dumps(settings[t], sort_keys=True), state,
                         float(np.mean(scores[t])) if state == "COMPLETE" else None, scores[t], time.time() - began))

        for f in range(5):
            longest = max((settings[t] for t in alive), key=lambda setting: setting["maxIter"])
            try:
                model = GBTClassifier(labelCol="target", featuresCol="features", leafCol="leaves", subsamplingRate=0.8, seed=seed,
                                      **longest).fit(train.where(F.col("fold") != f))
            except IllegalArgumentException:  # a setting that can't be fitted; any other error ends the search
                for t in alive:
                    decide(t, "FAIL")
                return rows
            leaves = leaf_values(spark, model, f"{models}/trial-{alive[0]}-fold-{f}")
            curve = auc_by_round(model.transform(train.where(F.col("fold") == f)), "leaves", leaves, "fold")
            after = {row["round"]: row["auc"] for row in curve.collect()}
            for t in alive:
                auc = after.get(settings[t]["maxIter"])
                scores[t].append(0.5 if auc is None else float(auc))  # a fold with one class ranks nothing
            pruned = [t for t in alive if completed and scores[t][f] < np.median([past[f] for past in completed])]
            for t in pruned:
                decide(t, "PRUNED")
            alive = [t for t in alive if t not in pruned]
            if not alive:
                return rows
        for t in alive:
            decide(t, "COMPLETE")
        return rows

    together: dict[tuple, list[int]] = {}
    for t in range(n_trials):
        if t not in done:
            together.setdefault((settings[t]["maxDepth"], settings[t]["stepSize"]), []).append(t)
    waiting = list(together.values())
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        for at in range(0, len(waiting), FITS_AT_ONCE):
            if time.time() - start > budget_s:
                break
            wave = [row for rows in pool.map(run_together, waiting[at:at + FITS_AT_ONCE]) for row in rows]
            spark.createDataFrame(wave, "trial int, params string, state string, cv_score double, "
                                        "fold_scores array<double>, seconds double").write.mode("append").parquet(store)
            completed += [row[4] for row in wave if row[2] == "COMPLETE"]
    trials = spark.read.parquet(store).dropDuplicates(["trial"])
    best = trials.where(F.col("state") == "COMPLETE").agg(
        F.max_by("trial", F.struct("cv_score", (-F.col("trial")).alias("_t"))).alias("_b")).first()["_b"]
    return trials.select("trial", "params", "state", "cv_score", "fold_scores", "seconds",
                         F.coalesce(F.col("trial") == F.lit(best).cast("int"), F.lit(False)).alias("best"))


def successive_halving(spark: SparkSession, data_dir: str, n: int = 27, eta: int = 3, seed: int = 42) -> DataFrame:
    """Score all candidates on a small budget (boosting rounds), keep the best third, triple the budget."""
    data, _ = feature_data(spark, data_dir)
    train = data.where(F.col("dataset") == "oof").cache()
    fit_part, val_part = train.where(F.col("fold") != 0), train.where(F.col("fold") == 0)
    rng = np.random.default_rng(seed)
    cands = {i: {"maxDepth": int(rng.integers(2, 6)), "stepSize": float(rng.uniform(0.05, 0.3))} for i in range(n)}
    alive, budget, rnd, rows = list(range(n)), 2, 0, []
    while True:
        scores = {}
        for c in alive:
            m = GBTClassifier(labelCol="target", featuresCol="features", seed=seed, maxIter=budget, **cands[c]).fit(fit_part)
            v = m.transform(val_part)
            scores[c] = grouped_auc(v.select(tr.positive_probability(v).alias("p"), "target"), [], "p", "target").first()["auc"]
        keep_n = math.ceil(len(alive) / eta)
        order = sorted(alive, key=lambda c: (-scores[c], c))
        kept = set(order[:keep_n])
        rows += [(rnd, c, float(budget), float(scores[c]), c in kept) for c in alive]
        if len(alive) == 1:
            break
        alive, budget, rnd = order[:keep_n], budget * eta, rnd + 1
    return spark.createDataFrame(rows, "round int, candidate int, budget double, score double, kept boolean")


# ----------------------------------------------------------------------------- SQL checks

VARIANCE_FILTER_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", var_pop({c}) AS variance, COALESCE(var_pop({c}) > 0.001, false) AS kept FROM tab_train"
    for c in NUM_COLS)

ANOVA_SELECT_SQL = "WITH l AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS col, target, {c} AS x FROM tab_train WHERE {c} IS NOT NULL" for c in NUM_COLS) + """),
g AS (SELECT col, target, COUNT(*) AS n, AVG(x) AS m, SUM(x * x) AS ss FROM l GROUP BY col, target),
t AS (SELECT col, COUNT(*) AS nn, AVG(x) AS mm FROM l GROUP BY col),
f AS (SELECT g.col, (SUM(g.n * (g.m - t.mm) * (g.m - t.mm)) / (COUNT(*) - 1))
                    / (SUM(g.ss - g.n * g.m * g.m) / (MAX(t.nn) - COUNT(*))) AS f_stat
      FROM g JOIN t ON t.col = g.col GROUP BY g.col)
SELECT col AS "column", f_stat, CAST(ROW_NUMBER() OVER (ORDER BY f_stat DESC, col) AS INTEGER) AS rank,
       ROW_NUMBER() OVER (ORDER BY f_stat DESC, col) <= 5 AS selected FROM f
"""


# ----------------------------------------------------------------------------- neighbour-based jobs

def _scaled_numeric(train: DataFrame, rows: DataFrame) -> DataFrame:
    """Median-filled numeric columns standardised with training means and population stds."""
    med = column_quantiles(train, NUM_COLS, [0.5]).collect()
    medians = {r["column"]: r["q0"] for r in med}
    filled_train = train.select(*[F.coalesce(F.col(c), F.lit(medians[c])).alias(c) for c in NUM_COLS])
    st = filled_train.agg(*[x for c in NUM_COLS for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
    return rows.select(*[c for c in rows.columns if c not in NUM_COLS], *[
        ((F.coalesce(F.col(c), F.lit(medians[c])) - F.lit(st[f"m_{c}"])) / F.lit(st[f"s_{c}"] or 1.0)).alias(c)
        for c in NUM_COLS])


def knn_features(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Out-of-fold inverse-distance class-1 probability of the 5 nearest training rows (exact search)."""
    from foldwise.operators.neighbours import nearest_neighbours
    train, test = train_test(spark, data_dir)
    refs = _scaled_numeric(train, mod_folds(train.select("id", "target", *NUM_COLS), 5))
    queries = _scaled_numeric(train, mod_folds(train.select("id", *NUM_COLS), 5)).unionByName(
        _scaled_numeric(train, test.select("id", *NUM_COLS).withColumn("fold", F.lit(None).cast("int"))))
    nn = nearest_neighbours(queries, refs, NUM_COLS, k,
                            exclude=lambda d: (d["q_fold"] == d["r_fold"]).fillna(False))
    nn = nn.join(refs.select(F.col("id").alias("r_id"), F.col("target").alias("_y")), "r_id")
    zero = F.col("dist") == 0
    agg = nn.groupBy("q_id").agg(
        F.count_if(zero).alias("_z"), F.sum(F.when(zero & (F.col("_y") == 1), 1.0).otherwise(0.0)).alias("_z1"),
        F.sum(F.when(~zero, 1.0 / F.col("dist"))).alias("_w"),
        F.sum(F.when(~zero & (F.col("_y") == 1), 1.0 / F.col("dist")).otherwise(0.0)).alias("_w1"))
    p = F.when(F.col("_z") > 0, F.col("_z1") / F.col("_z")).otherwise(F.col("_w1") / F.col("_w"))
    return queries.select(F.col("id").alias("q_id")).join(agg, "q_id", "left").select(
        F.col("q_id").alias("id"), p.alias("knn_p1"))


def smote(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Synthetic minority rows on segments from a minority row to one of its 5 nearest minority rows."""
    from foldwise.functions.prefix import row_ranks
    from foldwise.operators.neighbours import nearest_neighbours
    train = read_table(spark, data_dir, "tab_train")
    med = {r["column"]: r["q0"] for r in column_quantiles(train, NUM_COLS, [0.5]).collect()}
    minority = train.where(F.col("target") == 1)
    raw = minority.select("id", *[F.coalesce(F.col(c), F.lit(med[c])).alias(c) for c in NUM_COLS])
    scaled = _scaled_numeric(train, minority.select("id", *NUM_COLS))
    nn = nearest_neighbours(scaled, scaled, NUM_COLS, k, exclude=lambda d: d["q_id"] == d["r_id"])
    counts = train.groupBy("target").count().collect()
    big = max(r["count"] for r in counts)
    small = minority.count()
    need = big - small
    q, rem = divmod(need, max(small, 1))
    ranked = row_ranks(raw.select("id"), [], seeded_hash(seed, "id"), ["id"])
    plan = ranked.select("id", (F.lit(q) + F.when(F.col("rank0") < rem, 1).otherwise(0)).alias("_copies")) \
        .where(F.col("_copies") > 0).select("id", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_c"))
    plan = plan.withColumn("_pick", (F.pmod(seeded_hash(f"{seed}/n", "id", "_c"), F.lit(k)) + 1).cast("int")) \
        .withColumn("step", unit_uniform(f"{seed}/s", "id", "_c"))
    chosen = plan.join(nn.select(F.col("q_id").alias("id"), F.col("r_id").alias("neighbour_id"),
                                 F.col("rank").alias("_pick")), ["id", "_pick"])
    src = raw.select("id", *[F.col(c).alias(f"s_{c}") for c in NUM_COLS])
    nbr = raw.select(F.col("id").alias("neighbour_id"), *[F.col(c).alias(f"n_{c}") for c in NUM_COLS])
    out = chosen.join(src, "id").join(nbr, "neighbour_id")
    return out.select(F.col("id").alias("source_id"), "neighbour_id", "step", *[
        (F.col(f"s_{c}") + F.col("step") * (F.col(f"n_{c}") - F.col(f"s_{c}"))).alias(c) for c in NUM_COLS],
        F.lit(1).cast("long").alias("target"))


# ----------------------------------------------------------------------------- correlated families and RFE

def reduce_correlated_groups(spark: SparkSession, data_dir: str, threshold: float = 0.95) -> DataFrame:
    """For each family of correlated numeric columns, score the members, their first principal
    component and a k-means cluster id by single-feature out-of-fold AUC, and keep the best.

    Families, components and clusters are fitted on the training rows: rows whose values are copied
    column by column from other rows (as in a partly synthetic test table) would hide the correlation."""
    raw_train = read_table(spark, data_dir, "tab_train")
    train = mod_folds(raw_train, 5)
    med = {r["column"]: r["q0"] for r in column_quantiles(train, NUM_COLS, [0.5]).collect()}
    filled = train.select("id", "target", "fold", *[F.coalesce(F.col(c), F.lit(med[c])).alias(c) for c in NUM_COLS])
    # correlation on observed pairs: imputed medians would dilute it
    r = selection.pairwise_r(raw_train, NUM_COLS)
    parent = {c: c for c in NUM_COLS}

    def find(c):
        while parent[c] != c:
            c = parent[c]
        return c
    for (a, b), v in r.items():
        if v is not None and abs(v) >= threshold:
            parent[find(a)] = find(b)
    families: dict[str, list[str]] = {}
    for c in NUM_COLS:
        families.setdefault(find(c), []).append(c)
    rows = []
    for fam_id, members in enumerate(m for m in families.values() if len(m) > 1):
        st = filled.agg(*[x for c in members for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
        center = {c: st[f"m_{c}"] for c in members}
        scale = {c: st[f"s_{c}"] or 1.0 for c in members}
        _, vecs = _principal_axes(filled, members, center, scale)
        z = [(F.col(c) - F.lit(center[c])) / F.lit(scale[c]) for c in members]
        fam = filled.withColumn("_pc", sum(z[i] * float(vecs[i, 0]) for i in range(len(members))))
        assemble = VectorAssembler(inputCols=members, outputCol="features")
        km = KMeans(k=min(5, max(2, len(members) + 1)), seed=42, featuresCol="features",
                    predictionCol="_cluster").fit(assemble.transform(filled))
        fam = km.transform(assemble.transform(fam)).drop("features") \
            .withColumn("_cluster", F.col("_cluster").cast("double"))
        cands = members + ["_pc", "_cluster"]
        aucs = {x["feature"]: x["cv_auc"] for x in selection.single_feature_auc(fam, cands).collect()}
        best = max(cands, key=lambda c: (aucs[c], c))
        names = {"_pc": f"family{fam_id}_pc1", "_cluster": f"family{fam_id}_cluster"}
        rows += [(fam_id, ",".join(members), names.get(c, c), float(aucs[c]), c == best) for c in cands]
    return spark.createDataFrame(rows, "family int, members string, candidate string, cv_auc double, kept boolean")


def rfecv_consensus(spark: SparkSession, data_dir: str, min_features: int = 10, step: float = 0.2,
                    consensus: int = 2) -> DataFrame:
    """Recursive elimination with 2-fold cross-validation under three models; a feature removed by at
    least ``consensus`` models is dropped.

    Each step fits one model per fold, scores the held-out fold and ranks features by the fold-averaged
    importance (|coefficient| times the feature's standard deviation for the linear model); the lowest
    ``step`` share is removed. A model keeps the feature set with the best pooled out-of-fold AUC."""
    data, feats = feature_data(spark, data_dir)
    rows_all = data.where(F.col("dataset") == "oof").drop("features").withColumn(
        "fold", F.pmod(F.col("id"), F.lit(2)).cast("int")).cache()
    sd_row = rows_all.agg(*[F.stddev_pop(c).alias(c) for c in feats]).first()
    sd = {c: sd_row[c] or 0.0 for c in feats}
    models = {"logistic": tr.logistic(0.01), "forest": tr.forest(50, 6), "boosted": tr.gbt(20, 3)}
    removed_by: dict[str, list[str]] = {f: [] for f in feats}
    for name, make in models.items():
        cols, history = list(feats), []
        while True:
            vec = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep").transform(rows_all)
            parts, imp = [], np.zeros(len(cols))
            for f in range(2):
                m = make().fit(vec.where(F.col("fold") != f))
                val = m.transform(vec.where(F.col("fold") == f))
                parts.append(val.select("target", tr.positive_probability(val).alias("pred")))
                imp += (np.abs(m.coefficients.toArray()) * np.array([sd[c] for c in cols])
                        if name == "logistic" else m.featureImportances.toArray())
            pooled = grouped_auc(parts[0].unionByName(parts[1]), [], "pred", "target").first()["auc"]
            history.append((list(cols), pooled))
            if len(cols) <= min_features:
                break
            n_drop = min(len(cols) - min_features, max(1, int(step * len(cols))))
            weakest = set(sorted(range(len(cols)), key=lambda i: (imp[i], cols[i]))[:n_drop])
            cols = [c for i, c in enumerate(cols) if i not in weakest]
        best_cols = max(history, key=lambda h: (h[1] or 0.0, len(h[0])))[0]
        for f in feats:
            if f not in best_cols:
                removed_by[f].append(name)
    return spark.createDataFrame([(f, len(v), ",".join(v), len(v) >= consensus) for f, v in removed_by.items()],
                                 "feature string, removals int, removed_by string, dropped boolean")
