"""Scoring jobs over the stored predictions, the prediction store and the run log."""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.auc import grouped_auc
from foldwise.operators import metrics as mt
from foldwise.plans.common import current, keystrokes, scored_oof
from foldwise.session import cut_lineage, run_dir, stable_dir
from foldwise.sources import stores
from foldwise.sources.run_log import append_runs, read_run_log, start_run_log
from foldwise.sources.tables import EXPERIMENTS, read_table


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.regression_metrics(scored_oof(spark, data_dir), clip=(0.0, 1.0))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.classification_metrics(scored_oof(spark, data_dir), 0.5)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.confusion_matrix(scored_oof(spark, data_dir), 0.5)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC per experiment and fold; the ROC points are written beside it."""
    scored = scored_oof(spark, data_dir).cache()
    mt.roc_curve(scored).write.parquet(run_dir(spark, "roc_auc") + "/roc_points")
    return mt.roc_auc(scored)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.approx_roc_auc(scored_oof(spark, data_dir)).select("experiment", "n", "approx_auc")


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.log_loss(scored_oof(spark, data_dir))


def fold_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.fold_stability(scored_oof(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-F1 cutoff per experiment; the precision-recall points are written beside it."""
    points = mt.threshold_table(scored_oof(spark, data_dir)).cache()
    points.write.parquet(run_dir(spark, "best_threshold") + "/pr_points")
    return mt.best_threshold(points)


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.calibration_curve(scored_oof(spark, data_dir))


def cumulative_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.cumulative_gains(scored_oof(spark, data_dir))


GRADES = [1.0 + 0.5 * i for i in range(11)]


def map_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAP@3 of grade-class probabilities derived from each essay's final word count."""
    scores = read_table(spark, data_dir, "essay_scores")
    words = keystrokes(spark, data_dir).groupBy("id").agg(F.max("word_count").alias("_wc"))
    g = F.lit(0.5) + F.col("_wc") / F.lit(200.0)
    raw = F.array(*[F.exp(-F.abs(F.lit(c) - g)) for c in GRADES])
    total = F.aggregate(raw, F.lit(0.0), lambda a, x: a + x)
    rows = scores.join(words, "id").select(
        "id", F.col("score").alias("truth"), F.transform(raw, lambda x: x / total).alias("proba"))
    return mt.map_at_k(rows, GRADES, k=3).select("id", "true_rank", "score", "map")


def prediction_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current prediction per (experiment, dataset, id), written as a partitioned store."""
    cur = current(spark, data_dir)
    path = run_dir(spark, "prediction_store") + "/store"
    stores.write_prediction_store(cur, path)
    return spark.read.parquet(path).select("experiment", "dataset", "id", "fold", "pred", "saved_at")


def wide_predictions(current: DataFrame) -> DataFrame:
    """One row per id of one dataset's current predictions, with its fold and one column per experiment."""
    return current.groupBy("id").agg(F.min("fold").cast("int").alias("fold"), *[
        F.max(F.when(F.col("experiment") == e, F.col("pred"))).alias(e) for e in EXPERIMENTS])


def prediction_matrix(spark: SparkSession, data_dir: str, dataset: str = "oof") -> DataFrame:
    """One row per id with one prediction column per experiment."""
    return wide_predictions(current(spark, data_dir).where((F.col("dataset") == dataset) & F.col("id").isNotNull()))


def write_submission(spark: SparkSession, data_dir: str, experiment: str = "gbt_depth8_te",
                     mode: str = "label", threshold: float = 0.5) -> DataFrame:
    """Submission rows (id, target) for one experiment's test predictions, written as one CSV."""
    test_ids = read_table(spark, data_dir, "tab_test").select("id")
    preds = current(spark, data_dir).where(
        (F.col("dataset") == "test") & (F.col("experiment") == experiment)).select("id", "pred")
    value = F.when(F.col("pred") >= threshold, 1).when(F.col("pred").isNotNull(), 0) \
        if mode == "label" else F.col("pred")
    out = test_ids.join(preds, "id", "left").select(
        "id", value.cast("int" if mode == "label" else "double").alias("target"))
    stores.write_submission(out, run_dir(spark, "write_submission") + "/submission")
    return out


def experiment_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled and per-fold AUC of each experiment's current oof predictions."""
    scored = scored_oof(spark, data_dir).cache()
    pooled = grouped_auc(scored, ["experiment"], "pred", "target", "cv_score")
    per_fold = grouped_auc(scored, ["experiment", "fold"], "pred", "target")
    folds = per_fold.groupBy("experiment").agg(
        F.array_sort(F.collect_list(F.struct("fold", "auc"))).alias("_f"))
    counts = scored.groupBy("experiment").agg(F.count(F.lit(1)).alias("num_samples"))
    return (pooled.join(folds, "experiment").join(counts, "experiment")
            .select(F.col("experiment").alias("exp_name"), "cv_score",
                    F.transform("_f", lambda x: x["auc"]).alias("fold_scores"),
                    "num_samples", F.lit("auc").alias("metric")))


def log_summaries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str, str]:
    """Append the experiment summaries to the run log of these tables; the summaries, the log and their batch.

    The log begins with the runs in ``runs``. Summaries that it holds already are not appended again.
    """
    log = stable_dir(spark, "run_log", f"{crc32(data_dir.rstrip('/').encode()):08x}")
    start_run_log(read_table(spark, data_dir, "runs").distinct(), log)
    summaries = cut_lineage(experiment_summaries(spark, data_dir))
    content = F.xxhash64("exp_name", "num_samples", F.round("cv_score", 9))
    batch = f"summaries-{summaries.agg(F.sum(content.cast('decimal(38,0)'))).first()[0]}"
    append_runs(summaries.withColumn("status", F.lit("COMPLETE")), log, batch)
    return summaries, log, batch


def record_experiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled and per-fold AUC of each experiment's current oof predictions; appended to the run log."""
    return log_summaries(spark, data_dir)[0]


def append_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log after the newest experiment summaries were appended to it."""
    _, log, batch = log_summaries(spark, data_dir)
    return read_run_log(spark, log).select(
        "run_id", "exp_name", "metric", "status", "cv_score", "fold_scores", "num_samples",
        F.coalesce(F.col("batch") == batch, F.lit(False)).alias("is_new"))


def experiment_leaderboard(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top-k completed runs by cross-validation score (ties to the smaller run id)."""
    runs = read_table(spark, data_dir, "runs").dropDuplicates(["run_id"])
    done = runs.where((F.upper(F.trim("status")) == "COMPLETE") & F.col("cv_score").isNotNull())
    top = done.orderBy(F.col("cv_score").desc(), F.col("run_id").asc()).limit(k)
    n = F.size("fold_scores")
    mean = F.aggregate("fold_scores", F.lit(0.0), lambda a, x: a + x) / n
    fold_std = F.when(n > 0, F.sqrt(
        F.aggregate("fold_scores", F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean)) / n))
    learning_rate = F.expr("try_cast(get_json_object(params, '$.learning_rate') AS DOUBLE)")
    return top.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"),
        "run_id", "exp_name", "model_name", "cv_score", fold_std.alias("fold_std"),
        learning_rate.alias("learning_rate"))


def _rank_window():
    from pyspark.sql import Window
    # the window runs over at most k rows (after the top-k limit)
    return Window.orderBy(F.col("cv_score").desc(), F.col("run_id").asc())


# ----------------------------------------------------------------------------- SQL checks

CURRENT_SQL = """
SELECT experiment, dataset, id, fold, pred, saved_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY experiment, dataset, id ORDER BY saved_at DESC) AS rn
  FROM predictions) WHERE rn = 1
"""

SCORED_SQL = f"""
SELECT c.experiment, c.id, c.fold, c.pred, t.target
FROM ({CURRENT_SQL}) c JOIN tab_train t ON t.id = c.id
WHERE c.dataset = 'oof' AND c.pred IS NOT NULL
"""

REGRESSION_METRICS_SQL = f"""
WITH s AS (SELECT experiment, fold, LEAST(GREATEST(pred, 0.0), 1.0) - target AS e FROM ({SCORED_SQL}))
SELECT experiment, CAST(fold AS INTEGER) AS fold, COUNT(*) AS n, AVG(e * e) AS mse, sqrt(AVG(e * e)) AS rmse,
       AVG(abs(e)) AS mae FROM s GROUP BY experiment, fold
UNION ALL
SELECT experiment, NULL, COUNT(*), AVG(e * e), sqrt(AVG(e * e)), AVG(abs(e)) FROM s GROUP BY experiment
"""

LOG_LOSS_SQL = f"""
WITH s AS (SELECT experiment, target, pred, LEAST(GREATEST(pred, 1e-15), 1 - 1e-15) AS p FROM ({SCORED_SQL}))
SELECT experiment, COUNT(*) AS n, AVG(-(target * ln(p) + (1 - target) * ln(1 - p))) AS logloss,
       AVG((pred - target) * (pred - target)) AS brier,
       (AVG(CASE WHEN target = 0 THEN -ln(1 - p) END) + AVG(CASE WHEN target = 1 THEN -ln(p) END)) / 2 AS balanced
FROM s GROUP BY experiment
"""

ROC_AUC_SQL = f"""
WITH s AS ({SCORED_SQL}),
g AS (SELECT experiment, fold, pred, SUM(CASE WHEN target = 1 THEN 1 ELSE 0 END) AS pos,
             SUM(CASE WHEN target = 1 THEN 0 ELSE 1 END) AS neg FROM s GROUP BY experiment, fold, pred),
gp AS (SELECT experiment, NULL::INTEGER AS fold, pred, SUM(pos) AS pos, SUM(neg) AS neg FROM g GROUP BY experiment, pred),
a AS (SELECT * FROM g UNION ALL SELECT * FROM gp),
c AS (SELECT *, COALESCE(SUM(neg) OVER (PARTITION BY experiment, fold ORDER BY pred
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM a)
SELECT experiment, CAST(fold AS INTEGER) AS fold, CAST(SUM(pos) AS BIGINT) AS n_pos, CAST(SUM(neg) AS BIGINT) AS n_neg,
       CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0 THEN SUM(pos * (nb + 0.5 * neg)) / (SUM(pos) * SUM(neg)) END AS auc
FROM c GROUP BY experiment, fold
"""

CALIBRATION_CURVE_SQL = f"""
SELECT experiment, CAST(LEAST(floor(10 * pred), 9) AS INTEGER) AS bin, COUNT(*) AS rows,
       AVG(pred) AS mean_pred, AVG(CAST(target AS DOUBLE)) AS pos_rate
FROM ({SCORED_SQL}) GROUP BY ALL
"""

CONFUSION_MATRIX_SQL = f"""
WITH s AS ({SCORED_SQL}),
cells AS (SELECT e.experiment, a.a AS actual, p.p AS predicted
          FROM (SELECT DISTINCT experiment FROM s) e, (VALUES (0), (1)) a(a), (VALUES (0), (1)) p(p)),
c AS (SELECT experiment, CAST(target AS INTEGER) AS actual, CASE WHEN pred >= 0.5 THEN 1 ELSE 0 END AS predicted,
             COUNT(*) AS n FROM s GROUP BY ALL),
j AS (SELECT cells.*, CAST(COALESCE(c.n, 0) AS BIGINT) AS count FROM cells LEFT JOIN c USING (experiment, actual, predicted))
SELECT experiment, CAST(actual AS INTEGER) AS actual, CAST(predicted AS INTEGER) AS predicted, count,
       count / NULLIF(SUM(count) OVER (PARTITION BY experiment, actual), 0) AS row_share,
       count / SUM(count) OVER (PARTITION BY experiment) AS share
FROM j
"""

PREDICTION_MATRIX_SQL = f"""
WITH c AS ({CURRENT_SQL}) SELECT id, CAST(MIN(fold) AS INTEGER) AS fold, """ + ", ".join(
    f"MAX(CASE WHEN experiment = '{e}' THEN pred END) AS {e}" for e in EXPERIMENTS) + \
    " FROM c WHERE dataset = 'oof' GROUP BY id"

WRITE_SUBMISSION_SQL = f"""
WITH c AS ({CURRENT_SQL})
SELECT t.id, CAST(CASE WHEN c.pred >= 0.5 THEN 1 WHEN c.pred IS NOT NULL THEN 0 END AS INTEGER) AS target
FROM tab_test t LEFT JOIN c ON c.id = t.id AND c.dataset = 'test' AND c.experiment = 'gbt_depth8_te'
"""

EXPERIMENT_LEADERBOARD_SQL = """
WITH r AS (SELECT DISTINCT * FROM runs),
d AS (SELECT * FROM r WHERE upper(trim(status)) = 'COMPLETE' AND cv_score IS NOT NULL)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY cv_score DESC, run_id) AS INTEGER) AS rank, run_id, exp_name, model_name,
       cv_score,
       CASE WHEN len(fold_scores) > 0 THEN sqrt(list_var_pop(fold_scores)) END AS fold_std,
       TRY_CAST(json_extract_string(TRY_CAST(params AS JSON), '$.learning_rate') AS DOUBLE) AS learning_rate
FROM d ORDER BY cv_score DESC, run_id LIMIT 20
"""
