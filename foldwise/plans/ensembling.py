"""Post-processing, blending, ensemble selection and error-analysis jobs over stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.auc import grouped_auc
from foldwise.operators import diagnostics as dg
from foldwise.operators import ensemble as en
from foldwise.plans.common import current, scored_oof
from foldwise.plans.evaluation import prediction_matrix
from foldwise.sources.tables import EXPERIMENTS, read_table

# Blend weights of the stored experiments.
BLEND_WEIGHTS = {"gbt_depth6": 3.0, "gbt_depth8_te": 3.0, "forest_500": 2.0, "logreg_ohe": 1.0,
                 "nb_counts": 1.0, "mlp_2x64": 2.0}


def _test_preds(spark, data_dir):
    return current(spark, data_dir).where((F.col("dataset") == "test") & F.col("pred").isNotNull())


def adjust_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.adjust_probabilities(current(spark, data_dir).where(F.col("dataset") == "test"))


def apply_postprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.apply_postprocessing(_test_preds(spark, data_dir), 1.5, [1.0, 2.0], [0.5, 0.4])


def tune_postprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = scored_oof(spark, data_dir).where(F.col("experiment") == "gbt_depth6")
    return en.tune_postprocessing(scored, n_candidates=300, seed=42, reg=0.01, metric="accuracy")


def prior_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.prior_rebalance(_test_preds(spark, data_dir))


def meta_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.meta_features(current(spark, data_dir), EXPERIMENTS)


def blend_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.blend_average(current(spark, data_dir), BLEND_WEIGHTS, power=2.0)


def blend_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.blend_rank(_test_preds(spark, data_dir), mix=0.5)


def voting(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.voting(current(spark, data_dir), BLEND_WEIGHTS)


def oof_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, target, preds) for training ids with a current oof pred from every experiment."""
    wide = prediction_matrix(spark, data_dir, "oof").join(
        read_table(spark, data_dir, "tab_train").select("id", "target"), "id")
    return en.complete_rows(wide, EXPERIMENTS)


def optimize_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = en.optimize_blend_weights(oof_rows(spark, data_dir), EXPERIMENTS, n_random=500, seed=42)
    return spark.createDataFrame(rows, "experiment string, weight double, blend_auc double")


def greedy_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = en.greedy_ensemble(oof_rows(spark, data_dir), EXPERIMENTS, max_steps=50)
    return spark.createDataFrame(hist, "step int, added string, auc double")


def model_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.model_ablation(oof_rows(spark, data_dir), EXPERIMENTS)


def prune_correlated_models(spark: SparkSession, data_dir: str, threshold: float = 0.98) -> DataFrame:
    scored = scored_oof(spark, data_dir)
    aucs = {r["experiment"]: r["auc"] for r in grouped_auc(scored, ["experiment"], "pred", "target").collect()}
    corr = en.pairwise_correlations(prediction_matrix(spark, data_dir, "oof"), EXPERIMENTS)
    rows = en.prune_correlated(aucs, corr, threshold)
    return spark.createDataFrame(rows, "experiment string, auc double, kept boolean, max_corr_kept double")


def class_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.class_error_summary(scored_oof(spark, data_dir))


def error_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = [f"nom_{i}" for i in range(10)] + [f"ord_{i}" for i in range(6)]
    scored = scored_oof(spark, data_dir).where(F.col("experiment") == "gbt_depth6").select("id", "pred", "target")
    rows = scored.join(read_table(spark, data_dir, "tab_train").select("id", *feats), "id")
    return dg.error_by_feature(rows, feats, k=20, min_rows=10)


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.worst_errors(scored_oof(spark, data_dir), k=50)


# ----------------------------------------------------------------------------- SQL checks

_CUR = """(SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY experiment, dataset, id ORDER BY saved_at DESC) AS rn
          FROM predictions) WHERE rn = 1)"""

_SCORED = f"""(SELECT c.experiment, c.id, c.fold, c.pred, t.target FROM {_CUR} c JOIN tab_train t ON t.id = c.id
             WHERE c.dataset = 'oof' AND c.pred IS NOT NULL)"""

ADJUST_PROBABILITIES_SQL = f"""
SELECT experiment, id,
  CASE WHEN pred > 0.5 THEN floor(pred * 10000.0) / 10000.0 WHEN pred < 0.5 THEN ceil(pred * 10000.0) / 10000.0 ELSE pred END AS rounded,
  CASE WHEN pred <= 0 OR pred >= 1 THEN pred ELSE pow(pred / (1 - pred), 0.8) / (1 + pow(pred / (1 - pred), 0.8)) END AS boosted,
  LEAST(GREATEST(pred, 0.02), 0.98) AS shifted,
  CASE WHEN pred < 0.01 THEN 0.0 WHEN pred > 0.99 THEN 1.0 ELSE pred END AS snapped
FROM {_CUR} WHERE dataset = 'test'
"""

PRIOR_REBALANCE_SQL = f"""
WITH p AS (SELECT * FROM {_CUR} WHERE dataset = 'test' AND pred IS NOT NULL),
m AS (SELECT experiment, SUM(pred) AS m1, SUM(1 - pred) AS m0 FROM p GROUP BY experiment)
SELECT p.experiment, p.id, (p.pred / m.m1) / NULLIF(p.pred / m.m1 + (1 - p.pred) / m.m0, 0) AS rebalanced
FROM p JOIN m USING (experiment)
"""

BLEND_AVERAGE_SQL = f"""
WITH p AS (SELECT c.*, w.w FROM {_CUR} c JOIN (VALUES ('gbt_depth6', 3.0), ('gbt_depth8_te', 3.0), ('forest_500', 2.0),
            ('logreg_ohe', 1.0), ('nb_counts', 1.0), ('mlp_2x64', 2.0)) w(e, w) ON w.e = c.experiment
           WHERE c.pred IS NOT NULL)
SELECT dataset, id, CAST(COUNT(*) AS INTEGER) AS n_models, AVG(pred) AS simple, SUM(w * pred) / SUM(w) AS weighted,
       sqrt(AVG(pred * pred)) AS power
FROM p GROUP BY dataset, id
"""

VOTING_SQL = f"""
WITH p AS (SELECT c.*, w.w FROM {_CUR} c JOIN (VALUES ('gbt_depth6', 3.0), ('gbt_depth8_te', 3.0), ('forest_500', 2.0),
            ('logreg_ohe', 1.0), ('nb_counts', 1.0), ('mlp_2x64', 2.0)) w(e, w) ON w.e = c.experiment
           WHERE c.pred IS NOT NULL),
a AS (SELECT dataset, id, CAST(COUNT(*) AS INTEGER) AS n_models,
             CAST(COUNT(*) FILTER (WHERE pred >= 0.5) AS INTEGER) AS votes_1, AVG(pred) AS m,
             SUM(w * pred) / SUM(w) AS wm FROM p GROUP BY dataset, id)
SELECT dataset, id, n_models, votes_1, CASE WHEN 2 * votes_1 > n_models THEN 1 ELSE 0 END AS hard,
       CASE WHEN m >= 0.5 THEN 1 ELSE 0 END AS soft, CASE WHEN wm >= 0.5 THEN 1 ELSE 0 END AS weighted FROM a
"""

BLEND_RANK_SQL = f"""
WITH p AS (SELECT * FROM {_CUR} WHERE dataset = 'test' AND pred IS NOT NULL),
r AS (SELECT id, pred, (rank() OVER (PARTITION BY experiment ORDER BY pred)
                        + (COUNT(*) OVER (PARTITION BY experiment, pred) - 1) / 2.0)
                       / COUNT(*) OVER (PARTITION BY experiment) AS nr FROM p)
SELECT id, AVG(nr) AS rank_blend, 0.5 * AVG(nr) + 0.5 * AVG(pred) AS mixed FROM r GROUP BY id
"""

WORST_ERRORS_SQL = f"""
WITH m AS (SELECT *, 1 - CASE WHEN target = 1 THEN pred ELSE 1 - pred END AS error_size FROM {_SCORED}
           WHERE (CASE WHEN pred >= 0.5 THEN 1 ELSE 0 END) <> target),
r AS (SELECT experiment, CAST(ROW_NUMBER() OVER (PARTITION BY experiment ORDER BY error_size DESC, id) AS INTEGER) AS rank,
             id, target, pred, error_size FROM m)
SELECT * FROM r WHERE rank <= 50
"""

CLASS_ERROR_SUMMARY_SQL = f"""
WITH s AS (SELECT experiment, target AS y, CASE WHEN pred >= 0.5 THEN 1 ELSE 0 END AS yhat,
                  GREATEST(pred, 1 - pred) AS conf FROM {_SCORED}),
c AS (SELECT unnest([0, 1]) AS cls),
a AS (SELECT s.experiment, c.cls, COUNT(*) FILTER (WHERE y = cls) AS support,
             COUNT(*) FILTER (WHERE y = cls AND yhat <> cls) AS errors,
             COUNT(*) FILTER (WHERE y <> cls AND yhat = cls) AS fp,
             AVG(conf) FILTER (WHERE y = cls AND yhat <> cls) AS mean_conf_errors,
             COUNT(*) FILTER (WHERE y = cls AND conf < 0.6) AS uncertain, COUNT(*) AS n
      FROM s, c GROUP BY s.experiment, c.cls)
SELECT experiment, CAST(cls AS INTEGER) AS class, support, errors, errors / NULLIF(support, 0) AS error_rate,
       errors AS fn, fp, mean_conf_errors, uncertain,
       (errors / NULLIF(support, 0)) / (support / n) AS ratio,
       COALESCE((errors / NULLIF(support, 0)) / (support / n) > 1.5, false) AS warn
FROM a
"""

META_FEATURES_SQL = f"""
WITH c AS {_CUR},
w AS (SELECT dataset, id, [""" + ", ".join(
    f"MAX(CASE WHEN experiment = '{e}' THEN pred END)" for e in EXPERIMENTS) + """] AS preds FROM c GROUP BY dataset, id),
v AS (SELECT *, list_filter(preds, lambda x: x IS NOT NULL) AS vals FROM w)
SELECT dataset, id, preds, list_avg(vals) AS p_mean, list_stddev_pop(vals) AS p_std, list_min(vals) AS p_min,
       list_max(vals) AS p_max,
       list_transform(preds, lambda x: CASE WHEN x IS NOT NULL THEN
         CAST(len(list_filter(vals, lambda y: y < x)) AS DOUBLE) + (len(list_filter(vals, lambda y: y = x)) + 1) / 2.0 END) AS ranks
FROM v
"""
