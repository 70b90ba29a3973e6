"""Jobs between training and use: audit, calibration, stored feature versions and saved models."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, Imputer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators import calibration
from foldwise.operators import prediction_audit as audit
from foldwise.operators import training as tr
from foldwise.operators.encoders import mod_folds
from foldwise.operators.ensemble import prior_rebalance
from foldwise.operators.metrics import log_loss
from foldwise.operators.splits import oversample
from foldwise.plans.common import current, scored_oof, train_test
from foldwise.plans.encoding import ordinal_encode
from foldwise.plans.evaluation import CURRENT_SQL
from foldwise.plans.modelling import feature_data
from foldwise.session import cut_lineage, run_dir, stable_dir
from foldwise.sources.feature_versions import load_versions, save_labels, save_version
from foldwise.sources.tables import NUM_COLS


def calibrate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every experiment's probabilities, calibrated on the labelled rows of the other folds."""
    scored = cut_lineage(mod_folds(scored_oof(spark, data_dir)).where("target is not null"))
    preds = mod_folds(current(spark, data_dir).where("pred is not null"))
    labelled = train_test(spark, data_dir)[0].select("id")
    rows = preds.where("dataset = 'oof'").join(labelled, "id", "left_semi").unionByName(preds.where("dataset = 'test'"))
    return calibration.calibrate(scored, cut_lineage(rows)).select("experiment", "dataset", "id", "pred", "calibrated")


def prediction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faults of every experiment's predictions; the faulty rows are written beside, with their reasons."""
    train, test = train_test(spark, data_dir)
    expected = train.select(F.lit("oof").alias("dataset"), "id").unionByName(test.select(F.lit("test").alias("dataset"), "id"))
    flagged = cut_lineage(audit.flag_predictions(current(spark, data_dir), expected))
    flagged.where(F.size("reasons") > 0).write.parquet(run_dir(spark, "prediction_audit") + "/quarantine")
    return audit.audit_predictions(flagged, expected)


def feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save raw and encoded features as named versions, then load both with the labels."""
    train, test = train_test(spark, data_dir)
    store = stable_dir(spark, "feature-store")
    save_labels(train.select("id", F.lit("train").alias("dataset"), "target").unionByName(
        test.select("id", F.lit("test").alias("dataset"), F.lit(None).cast("long").alias("target"))), store)
    save_version(train.drop("target").unionByName(test), store, "raw")
    save_version(ordinal_encode(spark, data_dir), store, "encoded")
    return load_versions(spark, store, ["raw", "encoded"])


def raw_row_classifier(train: DataFrame, numeric: list[str], label_col: str = "target", buckets: int = 1 << 14) -> PipelineModel:
    """A classifier that takes raw rows: it fills numbers with medians and hashes all other columns with their values.

    Nulls and unseen categories are scored like any other value. Each numeric column needs a value in ``train``.
    """
    other = [c for c in train.columns if c not in (*numeric, "id", label_col)]
    filled = [f"{c}_filled" for c in numeric]
    return Pipeline(stages=[
        Imputer(inputCols=numeric, outputCols=filled, strategy="median"),
        FeatureHasher(inputCols=other, outputCol="hashed", categoricalCols=other, numFeatures=buckets),
        VectorAssembler(inputCols=[*filled, "hashed"], outputCol="features"),
        LogisticRegression(labelCol=label_col, regParam=0.01, maxIter=50),
    ]).fit(train)


def add_probability(rows: DataFrame, model: PipelineModel, out_col: str) -> DataFrame:
    """``rows`` with the model's probability of class 1, each row judged by itself."""
    scored = model.transform(rows)
    return scored.select(*rows.columns, tr.positive_probability(scored).alias(out_col))


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training table, save, load again and score the test table with both."""
    train, test = train_test(spark, data_dir)
    fitted = raw_row_classifier(train.where("target is not null"), NUM_COLS)
    path = run_dir(spark, "score_with_saved_model") + "/model"
    fitted.save(path)
    scored = add_probability(test, fitted, "pred_fitted")
    return add_probability(scored, PipelineModel.load(path), "pred_loaded").select("id", "pred_fitted", "pred_loaded")


def balanced_loss_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest and logistic regression on evenly many rows of both classes, averaged and rebalanced.

    The balanced log loss of each fold and of all of them is written beside.
    """
    data, _ = feature_data(spark, data_dir)

    def balanced(rows: DataFrame) -> DataFrame:
        return oversample(rows).drop("copy")

    parts = [tr.cross_validate(data, learner, resample=balanced)[0] for learner in (tr.forest(50, 6), tr.logistic(0.01))]
    means = parts[0].unionByName(parts[1]).groupBy("dataset", "id").agg(F.avg("pred").alias("pred"))
    pred = cut_lineage(prior_rebalance(means.withColumnRenamed("dataset", "experiment")))
    out = mod_folds(pred).select("id", F.col("experiment").alias("dataset"), F.when(F.col("experiment") == "oof", F.col("fold")).alias("fold"),
                                 F.col("rebalanced").alias("pred"))
    judged = out.where("dataset = 'oof'").join(data.select("id", "target"), "id")
    log_loss(judged.withColumn("experiment", F.explode(F.array(F.lit("all"), F.col("fold").cast("string"))))) \
        .withColumnRenamed("experiment", "fold").write.parquet(run_dir(spark, "balanced_loss_classifier") + "/losses")
    return out


# ----------------------------------------------------------------------------- SQL checks

PREDICTION_AUDIT_SQL = f"""
WITH c AS ({CURRENT_SQL}),
expected AS (SELECT 'oof' AS dataset, id FROM tab_train UNION SELECT 'test', id FROM tab_test),
conflicts AS (SELECT dataset, id FROM c GROUP BY dataset, id HAVING COUNT(DISTINCT COALESCE(fold, -1)) > 1),
pairs AS (SELECT e.experiment, d.dataset FROM (SELECT DISTINCT experiment FROM c) e, (SELECT DISTINCT dataset FROM expected) d),
counts AS (
  SELECT p.experiment, p.dataset,
         (SELECT COUNT(*) FROM expected e WHERE e.dataset = p.dataset) AS expected,
         (SELECT COUNT(*) FROM expected e WHERE e.dataset = p.dataset AND NOT EXISTS (
            SELECT 1 FROM c WHERE c.experiment = p.experiment AND c.dataset = e.dataset AND c.id = e.id)) AS missing,
         (SELECT COUNT(*) FROM c WHERE c.experiment = p.experiment AND c.dataset = p.dataset AND NOT EXISTS (
            SELECT 1 FROM expected e WHERE e.dataset = c.dataset AND e.id = c.id)) AS unknown,
         (SELECT COUNT(*) FROM c WHERE c.experiment = p.experiment AND c.dataset = p.dataset
            AND (pred IS NULL OR isnan(pred) OR pred < 0 OR pred > 1)) AS bad_pred,
         (SELECT COUNT(*) FROM c JOIN conflicts k ON k.dataset = c.dataset AND k.id = c.id
            WHERE c.experiment = p.experiment AND c.dataset = p.dataset) AS fold_conflicts
  FROM pairs p)
SELECT *, missing + unknown + bad_pred + fold_conflicts = 0 AS complete FROM counts
"""
