"""Model training with Spark MLlib: feature matrices, out-of-fold fits and scoring.

A fold loop on the driver launches one distributed MLlib fit per fold on a
cached feature table; predictions of all folds are unioned lazily. The driver
only holds fitted models, fold scores and settings - never rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier, RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.fanout import attach_row
from foldwise.functions.auc import grouped_auc
from foldwise.functions.hashing import seeded_hash
from foldwise.functions.prefix import row_ranks
from foldwise.functions.quantiles import column_quantiles
from foldwise.session import cut_lineage
from foldwise.operators.encoders import ORD_1_LEVELS, ORD_2_LEVELS, letter_rank, map_levels

NUMERIC = [f"num_{i}" for i in range(10)]
NOMINAL = [f"nom_{i}" for i in range(10)]


def tabular_features(train: DataFrame, test: DataFrame, id_col: str = "id",
                     label_col: str = "target") -> tuple[DataFrame, list[str]]:
    """Encoded feature table of both tables: ``(id, dataset, target, <features>)`` and the feature names.

    Numeric columns are median-filled (training medians), binaries and
    ordered levels are coded, nominal columns get their training frequency.
    Everything is fitted on training rows only.
    """
    med = column_quantiles(train, NUMERIC, [0.5]).groupBy().pivot("column", NUMERIC).agg(F.first("q0"))
    both = train.select(id_col, F.lit("oof").alias("dataset"), F.col(label_col).cast("double").alias("target"),
                        *[c for c in train.columns if c not in (id_col, label_col)]).unionByName(
        test.select(id_col, F.lit("test").alias("dataset"), F.lit(None).cast("double").alias("target"),
                    *[c for c in test.columns if c != id_col]))
    n_train = train.count()
    freq_cols = []
    out = both
    for c in NOMINAL:
        counts = train.groupBy(c).agg((F.count(F.lit(1)) / F.lit(float(n_train))).alias(f"{c}_freq"))
        out = out.join(counts.where(F.col(c).isNotNull()), c, "left")
        freq_cols.append(f"{c}_freq")
    out = attach_row(out, med.select(*[F.col(c).alias(f"_med_{c}") for c in NUMERIC]))
    feats = {
        **{c: F.coalesce(F.col(c), F.col(f"_med_{c}")) for c in NUMERIC},
        "bin_0": F.coalesce(F.col("bin_0").cast("double"), F.lit(-1.0)),
        "bin_1": F.coalesce(F.col("bin_1").cast("double"), F.lit(-1.0)),
        "bin_2": F.coalesce(F.col("bin_2").cast("double"), F.lit(-1.0)),
        "bin_3": F.when(F.col("bin_3") == "T", 1.0).when(F.col("bin_3") == "F", 0.0).otherwise(-1.0),
        "bin_4": F.when(F.col("bin_4") == "Y", 1.0).when(F.col("bin_4") == "N", 0.0).otherwise(-1.0),
        "ord_0": F.coalesce(F.col("ord_0").cast("double"), F.lit(-1.0)),
        "ord_1": F.coalesce(map_levels("ord_1", ORD_1_LEVELS).cast("double"), F.lit(-1.0)),
        "ord_2": F.coalesce(map_levels("ord_2", ORD_2_LEVELS).cast("double"), F.lit(-1.0)),
        "ord_3": F.coalesce(letter_rank("ord_3", False).cast("double"), F.lit(-1.0)),
        "ord_4": F.coalesce(letter_rank("ord_4", True).cast("double"), F.lit(-1.0)),
        "day": F.coalesce(F.col("day").cast("double"), F.lit(-1.0)),
        "month": F.coalesce(F.col("month").cast("double"), F.lit(-1.0)),
        **{f: F.coalesce(F.col(f), F.lit(0.0)) for f in freq_cols},
    }
    table = out.select(id_col, "dataset", "target", *[e.alias(n) for n, e in feats.items()])
    return table, list(feats)


def assemble(df: DataFrame, features: Sequence[str], out_col: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out_col, handleInvalid="keep").transform(df)


def training_table(df: DataFrame, rows_each: int = 20_000, most_rows: int = 1_000_000) -> DataFrame:
    """``df`` saved for many fits, in partitions of about ``rows_each`` rows.

    Each round of a fit is a job of its own, and each of its tasks reports to the driver, so needless
    partitions cost more than they save: there are at most two for each core, unless they would
    hold more than ``most_rows`` rows.
    """
    stored = cut_lineage(df)
    rows, cores = stored.count(), df.sparkSession.sparkContext.defaultParallelism
    return cut_lineage(stored.repartition(max(1, min(rows // rows_each, max(2 * cores, rows // most_rows)))))


#: Most levels of a column that one-hot features are made for.
MOST_LEVELS = 1000


def one_hot_columns(df: DataFrame, cols: Sequence[str], fit_on: DataFrame) -> dict[str, F.Column]:
    """A 0/1 column of ``df`` for each level that a column has in ``fit_on``; nulls and other levels are 0 everywhere."""
    found = {}
    for c in cols:
        levels = sorted(row[0] for row in fit_on.select(c).where(F.col(c).isNotNull()).distinct().limit(MOST_LEVELS + 1).collect())
        if len(levels) > MOST_LEVELS:
            raise ValueError(f"column {c} has over {MOST_LEVELS} levels; encode it by frequency or target instead")
        found |= {f"{c}_is_{i}": F.coalesce((df[c] == level).cast("double"), F.lit(0.0)) for i, level in enumerate(levels)}
    return found


def standardise(df: DataFrame, features: Sequence[str], fit_on: DataFrame) -> DataFrame:
    """(x - mean) / population std with statistics from ``fit_on`` (constant columns become 0)."""
    stats = fit_on.agg(*[a for c in features for a in (F.avg(c).alias(f"_m_{c}"), F.stddev_pop(c).alias(f"_s_{c}"))])
    out = attach_row(df, stats)
    return out.select(*[c for c in df.columns if c not in features], *[
        F.coalesce(F.try_divide(F.col(c) - F.col(f"_m_{c}"), F.nullif(F.col(f"_s_{c}"), F.lit(0.0))), F.lit(0.0))
        .alias(c) for c in features])


def positive_probability(pred_df: DataFrame, col: str = "probability") -> F.Column:
    return vector_to_array(F.col(col))[1]


def fit_folds(train: DataFrame, make_estimator: Callable[..., Estimator], k: int, fold_col: str = "fold",
              by_rows: bool = False, resample: Callable[[DataFrame], DataFrame] | None = None, at_once: int | None = None) -> list:
    """One model per fold, fitted on the other folds; the fits run side by side, at most ``at_once`` of them.

    With ``by_rows``, the estimator is made for the number of rows that it is fitted on.
    ``resample`` changes the rows that a model is fitted on, for example to balance classes.
    """
    def fit(f: int):
        others = train.where(F.col(fold_col) != f)
        if resample:
            others = resample(others)
        return (make_estimator(others.count()) if by_rows else make_estimator()).fit(others)

    with ThreadPoolExecutor(at_once or k) as pool:
        return list(pool.map(fit, range(k)))


def cross_validate(data: DataFrame, make_estimator: Callable[..., Estimator], k: int = 5, id_col: str = "id",
                   fold_col: str = "fold", score: Callable[[DataFrame], F.Column] | None = None,
                   refit_path: str | None = None, by_rows: bool = False,
                   resample: Callable[[DataFrame], DataFrame] | None = None,
                   at_once: int | None = None) -> tuple[DataFrame, list[float | None], float | None]:
    """Fit one model per fold; out-of-fold and fold-averaged test predictions, fold and pooled AUC.

    ``data`` holds ``(id, dataset, fold, target, features)``; training rows
    have ``dataset = 'oof'``. With ``refit_path`` a model fitted on all
    training rows is saved there. ``resample`` applies to the rows of each fold's fit alone.
    ``at_once`` bounds the fits that run side by side, and so the memory for models with many coefficients.
    """
    score = score or (lambda d: positive_probability(d))
    data = data.cache()
    train = data.where(F.col("dataset") == "oof")
    test = data.where(F.col("dataset") == "test")
    oof_parts, test_parts = [], []
    for f, model in enumerate(fit_folds(train, make_estimator, k, fold_col, by_rows, resample, at_once)):
        val = model.transform(train.where(F.col(fold_col) == f))
        oof_parts.append(val.select(id_col, F.lit("oof").alias("dataset"), F.lit(f).cast("int").alias(fold_col),
                                    score(val).alias("pred"), "target"))
        tp = model.transform(test)
        test_parts.append(tp.select(id_col, score(tp).alias("pred")))
    oof = oof_parts[0]
    for p in oof_parts[1:]:
        oof = oof.unionByName(p)
    oof = oof.cache()
    tests = test_parts[0]
    for p in test_parts[1:]:
        tests = tests.unionByName(p)
    test_pred = tests.groupBy(id_col).agg(F.avg("pred").alias("pred")).select(
        id_col, F.lit("test").alias("dataset"), F.lit(None).cast("int").alias(fold_col), "pred",
        F.lit(None).cast("double").alias("target"))
    fold_auc = {r[fold_col]: r["auc"] for r in grouped_auc(oof, [fold_col], "pred", "target").collect()}
    pooled = grouped_auc(oof, [], "pred", "target").first()["auc"]
    if refit_path:
        (make_estimator(train.count()) if by_rows else make_estimator()).fit(train).write().overwrite().save(refit_path)
    preds = oof.unionByName(test_pred).select(id_col, "dataset", fold_col, "pred")
    return preds, [fold_auc.get(f) for f in range(k)], pooled


def gbt(max_iter: int = 50, depth: int = 5, step: float = 0.1, seed: int = 42, **kw) -> Callable[[], Estimator]:
    return lambda: GBTClassifier(labelCol="target", featuresCol="features", maxIter=max_iter, maxDepth=depth,
                                 stepSize=step, seed=seed, **kw)


def forest(trees: int = 100, depth: int = 8, bootstrap: bool = True, seed: int = 42) -> Callable[[], Estimator]:
    return lambda: RandomForestClassifier(labelCol="target", featuresCol="features", numTrees=trees,
                                          maxDepth=depth, bootstrap=bootstrap, seed=seed,
                                          featureSubsetStrategy="sqrt", maxMemoryInMB=1024)


def tree(depth: int = 6, seed: int = 42) -> Callable[[], Estimator]:
    return lambda: DecisionTreeClassifier(labelCol="target", featuresCol="features", maxDepth=depth, seed=seed)


def logistic(reg: float = 0.0, elastic: float = 0.0, max_iter: int = 100) -> Callable[[], Estimator]:
    return lambda: LogisticRegression(labelCol="target", featuresCol="features", regParam=reg,
                                      elasticNetParam=elastic, maxIter=max_iter)


def logistic_by_cost(cost: float = 1.0, max_iter: int = 200) -> Callable[[int], Estimator]:
    """L2 logistic regression that weighs the summed loss by ``cost`` against half the squared coefficients.

    MLlib takes the mean loss instead, so its penalty depends on the number of rows.
    """
    return lambda n_rows: LogisticRegression(labelCol="target", featuresCol="features", regParam=1 / (cost * max(n_rows, 1)),
                                             elasticNetParam=0.0, standardization=False, maxIter=max_iter)


def linear_svc(reg: float = 0.01) -> Callable[[], Estimator]:
    return lambda: LinearSVC(labelCol="target", featuresCol="features", regParam=reg, maxIter=100)


def mlp(n_features: int, hidden: Sequence[int] = (64, 64), seed: int = 42, max_iter: int = 100) -> Callable[[], Estimator]:
    return lambda: MultilayerPerceptronClassifier(labelCol="target", featuresCol="features",
                                                  layers=[n_features, *hidden, 2], seed=seed, maxIter=max_iter)


def margin(d: DataFrame) -> F.Column:
    """Signed margin of a linear classifier (rawPrediction of class 1)."""
    return vector_to_array(F.col("rawPrediction"))[1]


def best_round(losses: Sequence[float], patience: int) -> int:
    """1-based round with the lowest validation loss, stopping after ``patience`` rounds without improvement."""
    best, best_i, since = float("inf"), 0, 0
    for i, v in enumerate(losses):
        if v < best:
            best, best_i, since = v, i, 0
        else:
            since += 1
            if since >= patience:
                break
    return best_i + 1


def boost_until_best(train: DataFrame, valid: DataFrame, max_rounds: int, patience: int, make: Callable) -> tuple:
    """A boosted model and its best round on ``valid``.

    Rounds are doubled from 200 until ``patience`` rounds bring no improvement or ``max_rounds`` are reached.
    """
    rounds = min(200, max_rounds)
    while True:
        model = make(rounds).fit(train)
        losses = model.evaluateEachIteration(valid)
        best = best_round(losses, patience)
        if best + patience <= rounds or rounds == max_rounds:
            return model, best
        rounds = min(2 * rounds, max_rounds)


def boosted_trees_oof(data: DataFrame, k: int = 5, max_rounds: int = 5000, patience: int = 100, depth: int = 4,
                      step: float = 0.1, seed: int = 42, id_col: str = "id",
                      fold_col: str = "fold") -> tuple[DataFrame, list[int]]:
    """Per fold, boost up to ``max_rounds`` rounds and keep the best round on the fold's validation
    part (patience rule); refit on all rows at the mean best round for the test rows."""
    data = data.cache()
    train = data.where(F.col("dataset") == "oof")
    test = data.where(F.col("dataset") == "test")
    def best_fold(f: int) -> tuple:
        others, own = train.where(F.col(fold_col) != f), train.where(F.col(fold_col) == f)
        model, best = boost_until_best(others, own, max_rounds, patience, lambda n: gbt(n, depth, step, seed)())
        # the same seed gives the same first trees, so a shorter fit is the model cut at its best round
        return own, model if best == model.getNumTrees else gbt(best, depth, step, seed)().fit(others), best

    with ThreadPoolExecutor(k) as pool:
        folds = list(pool.map(best_fold, range(k)))
    parts, bests = [], [best for _, _, best in folds]
    for own, model, best in folds:
        pv = model.transform(own)
        parts.append(pv.select(id_col, F.lit("oof").alias("dataset"), positive_probability(pv).alias("pred"),
                               F.lit(best).alias("best_iteration")))
    refit_rounds = int(round(float(np.mean(bests))))
    final = gbt(refit_rounds, depth, step, seed)().fit(train)
    pt = final.transform(test)
    parts.append(pt.select(id_col, F.lit("test").alias("dataset"), positive_probability(pt).alias("pred"),
                           F.lit(refit_rounds).alias("best_iteration")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(id_col, "dataset", "pred", F.col("best_iteration").cast("int")), bests


def boost_by_weights(rows: DataFrame, rounds: int, depth: int, seed: int) -> list[tuple]:
    """SAMME boosting: shallow trees with their votes, each fitted on rows that weigh more where earlier trees failed.

    A row's weight follows from the trees so far, so it is worked out anew in each
    round and nothing but the trees has to be kept between rounds.
    """
    votes = []
    weighted = rows.select("features", "target", F.lit(1.0).alias("_w"))
    for _ in range(rounds):
        model = DecisionTreeClassifier(labelCol="target", featuresCol="features", weightCol="_w", maxDepth=depth, seed=seed,
                                       probabilityCol="", rawPredictionCol="").fit(weighted)
        scored = model.transform(weighted)
        missed = F.col("prediction") != F.col("target")
        sums = scored.agg(F.sum(F.when(missed, F.col("_w")).otherwise(0.0)), F.sum("_w")).first()
        error = max(sums[0] / sums[1], 1e-10)
        if error >= 0.5:  # no better than chance
            break
        votes.append((model, float(np.log((1 - error) / error))))
        weighted = scored.select("features", "target", (F.col("_w") * F.when(missed, (1 - error) / error).otherwise(1.0)).alias("_w"))
    return votes


def vote_share(rows: DataFrame, votes: Sequence[tuple], *keep: str) -> DataFrame:
    """``keep`` and ``pred``, the probability of class 1 from the weighted votes of the trees (1/2 without trees)."""
    total, strength = F.lit(0.0), sum(vote for _, vote in votes) or 1.0
    for i, (model, vote) in enumerate(votes):
        rows = model.copy({model.predictionCol: f"_vote_{i}"}).transform(rows)
        total = total + F.lit(vote / strength) * (2 * F.col(f"_vote_{i}") - 1)
    return rows.select(*keep, (1 / (1 + F.exp(-2 * total))).alias("pred"))


def adaboost_oof(data: DataFrame, k: int = 5, rounds: int = 20, depth: int = 1, seed: int = 42,
                 id_col: str = "id", fold_col: str = "fold") -> DataFrame:
    """Out-of-fold and fold-averaged test predictions of SAMME boosting; the folds are boosted side by side."""
    train, test = data.where(F.col("dataset") == "oof"), data.where(F.col("dataset") == "test")
    with ThreadPoolExecutor(k) as pool:
        folds = list(pool.map(lambda f: boost_by_weights(train.where(F.col(fold_col) != f), rounds, depth, seed), range(k)))
    own = [vote_share(train.where(F.col(fold_col) == f), votes, id_col, "dataset") for f, votes in enumerate(folds)]
    tests = reduce(DataFrame.unionByName, [vote_share(test, votes, id_col, "dataset") for votes in folds])
    return reduce(DataFrame.unionByName, [*own, tests.groupBy(id_col, "dataset").agg(F.avg("pred").alias("pred"))])


def bootstrap_member(df: DataFrame, member: int, kind: str, seed: int, id_col: str = "id") -> DataFrame:
    """Row weights for one bagging member: Poisson(1) bootstrap, all rows, or balanced undersample."""
    from foldwise.operators.splits import bootstrap_weight
    if kind == "bootstrap":
        return df.withColumn("_w", bootstrap_weight(f"{seed}/{member}", id_col).cast("double"))
    if kind == "balanced":
        positives = df.where(F.col("target") == 1).count()
        ranked = row_ranks(df, ["target"], seeded_hash(f"{seed}/{member}", id_col), [id_col], rank_col="_rank")
        return ranked.withColumn("_w", F.when((F.col("target") == 1) | (F.col("_rank") < positives), 1.0)
                                 .otherwise(0.0)).drop("_rank")
    return df.withColumn("_w", F.lit(1.0))
