"""Metric and store jobs against SQL statements, plus hand-worked metric cases."""

from __future__ import annotations

import pytest

from foldwise.functions.auc import grouped_auc
from foldwise.plans import evaluation as plans
from foldwise.plans import splits
from tests.oracle import assert_same

CASES = [
    ("regression_metrics", plans.REGRESSION_METRICS_SQL, ["experiment", "fold"]),
    ("log_loss", plans.LOG_LOSS_SQL, ["experiment"]),
    ("roc_auc", plans.ROC_AUC_SQL, ["experiment", "fold"]),
    ("calibration_curve", plans.CALIBRATION_CURVE_SQL, ["experiment", "bin"]),
    ("confusion_matrix", plans.CONFUSION_MATRIX_SQL, ["experiment", "actual", "predicted"]),
    ("prediction_matrix", plans.PREDICTION_MATRIX_SQL, ["id"]),
    ("write_submission", plans.WRITE_SUBMISSION_SQL, ["id"]),
    ("experiment_leaderboard", plans.EXPERIMENT_LEADERBOARD_SQL, ["rank"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql, keys):
    assert_same(getattr(plans, name)(spark, sf001), sql, sf001, keys=keys)


@pytest.mark.parametrize("name,sql,keys", [
    ("drop_duplicate_rows", splits.DROP_DUPLICATE_ROWS_SQL, ["id"]),
    ("class_weights", splits.CLASS_WEIGHTS_SQL, ["id"]),
    ("time_split", splits.TIME_SPLIT_SQL, ["asset_id", "timestamp"]),
])
def test_split_jobs_match_sql(spark, sf001, name, sql, keys):
    assert_same(getattr(splits, name)(spark, sf001), sql, sf001, keys=keys)


def test_auc_worked_example(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "y int, p double")
    assert grouped_auc(df, [], "p", "y").first()["auc"] == pytest.approx(0.875)


def test_kfold_laws(spark, sf001):
    folds = splits.kfold(spark, sf001).groupBy("fold").count().collect()
    sizes = sorted(r["count"] for r in folds)
    assert len(sizes) == 5 and sizes[-1] - sizes[0] <= 1


def test_stratified_laws(spark, sf001):
    from pyspark.sql import functions as F
    folds = splits.stratified_kfold(spark, sf001)
    train = spark.read.parquet(f"{sf001}/tab_train.parquet").select("id", "target")
    counts = folds.join(train, "id").groupBy("repeat", "target", "fold").count() \
        .groupBy("repeat", "target").agg(F.max("count").alias("mx"), F.min("count").alias("mn")).collect()
    assert len(counts) == 6 and all(r["mx"] - r["mn"] <= 1 for r in counts)


def test_fold_store_reuse(spark, sf0001):
    a = {r["id"]: r["fold"] for r in splits.fold_store(spark, sf0001).collect()}
    b = {r["id"]: r["fold"] for r in splits.fold_store(spark, sf0001).collect()}
    assert a == b and len(a) == spark.read.parquet(f"{sf0001}/tab_train.parquet").count()
