"""Audit, calibration, stored feature versions and saved models."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.operators.calibration import calibrate
from foldwise.plans import release
from foldwise.sources import feature_versions as versions
from foldwise.sources.tables import read_table
from tests.oracle import assert_same


def pooled(points: list[tuple[float, float]], x: float) -> float:
    """Isotonic fit by the highest lower mean: at a point, max over starts of the min over ends of the mean between."""
    preds = sorted({p for p, _ in points})
    groups = [[t for p, t in points if p == q] for q in preds]
    fit = [max(min(np.mean(sum(groups[a:b + 1], [])) for b in range(i, len(preds))) for a in range(i + 1)) for i in range(len(preds))]
    return float(np.interp(x, preds, fit))


def test_calibration_equals_brute_force(spark):
    draw = np.random.default_rng(3)
    rows = [("a", i % 5, float(draw.integers(0, 12)) / 12, int(draw.random() < 0.4)) for i in range(60)]
    rows += [("lone", 2, 0.2, 1), ("lone", 2, 0.4, 0)]
    scored = spark.createDataFrame(rows, "experiment string, fold int, pred double, target long")
    asked = [(e, d, i, f, p) for i, (e, d, f, p) in enumerate(
        [("a", "oof", f, p) for f in range(5) for p in (0.0, 0.3, 0.5, 1.0)] + [("a", "test", 0, 0.41), ("lone", "oof", 2, 0.2),
         ("lone", "test", 1, 0.3), ("unscored", "test", 1, 0.3)])]
    found = {r["id"]: r["calibrated"] for r in calibrate(scored, spark.createDataFrame(
        asked, "experiment string, dataset string, id long, fold int, pred double")).collect()}

    def by(experiment: str, fold: int, x: float) -> float | None:
        others = [(p, t) for e, f, p, t in rows if e == experiment and f != fold]
        return pooled(others, x) if others else None

    assert len(found) == len(asked)
    for experiment, dataset, i, fold, pred in asked:
        values = [v for f in range(5) if (dataset == "test" or f == fold) and (v := by(experiment, f, pred)) is not None]
        assert found[i] == (pytest.approx(np.mean(values)) if values else None)


def test_calibrated_predictions_cover_the_store(spark, sf0001):
    rows = release.calibrate_predictions(spark, sf0001).cache()
    assert rows.count() == rows.select("experiment", "dataset", "id").distinct().count() > 0
    assert rows.where("calibrated is null or calibrated not between 0 and 1").isEmpty()


def test_audit_matches_sql(spark, sf0001):
    assert_same(release.prediction_audit(spark, sf0001), release.PREDICTION_AUDIT_SQL, sf0001, keys=["experiment", "dataset"])


def test_audit_names_every_fault(spark):
    from foldwise.operators.prediction_audit import audit_predictions, flag_predictions

    expected = spark.createDataFrame([("oof", 1), ("oof", 2), ("test", 3)], "dataset string, id long")
    preds = spark.createDataFrame([
        ("a", "oof", 1, 0, 0.5), ("b", "oof", 1, None, 0.5), ("a", "oof", 9, 1, 1.5), ("a", "Test", 3, None, 0.5),
        ("b", "oof", 2, 1, float("nan")), ("b", "test", 3, None, 1.0)], "experiment string, dataset string, id long, fold int, pred double")
    flagged = flag_predictions(preds, expected).cache()
    reasons = {(r["experiment"], r["dataset"], r["id"]): r["reasons"] for r in flagged.collect()}
    assert reasons == {("a", "oof", 1): ["fold_conflict"], ("b", "oof", 1): ["fold_conflict"], ("a", "oof", 9): ["unknown", "bad_pred"],
                       ("a", "Test", 3): ["unknown_dataset"], ("b", "oof", 2): ["bad_pred"], ("b", "test", 3): []}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in audit_predictions(flagged, expected).collect()}
    assert found == {("a", "oof"): (2, 1, 1, 1, 1, False), ("a", "test"): (1, 1, 0, 0, 0, False),
                     ("b", "oof"): (2, 0, 0, 1, 1, False), ("b", "test"): (1, 0, 0, 0, 0, True)}


def test_feature_versions_replace_and_name_what_exists(spark, tmp_path):
    store = str(tmp_path)
    versions.save_labels(spark.createDataFrame([(1, 0), (2, None)], "id long, target long"), store)
    versions.save_version(spark.createDataFrame([(1, " A"), (2, "")], "id long, word string"), store, "raw")
    versions.save_version(spark.createDataFrame([(1, 1.0), (2, 2.0)], "id long, size double"), store, "sizes")
    versions.save_version(spark.createDataFrame([(1, None), (2, 5.0)], "id long, size double"), store, "sizes")
    os.makedirs(tmp_path / "versions" / "sizes" / "000000000009-broken")  # made up: a save that never finished
    assert sorted(map(tuple, versions.load_versions(spark, store, ["raw", "sizes"]).collect())) == [(1, 0, " A", None), (2, None, "", 5.0)]
    with pytest.raises(KeyError, match="raw, sizes"):
        versions.load_versions(spark, store, ["row"])
    with pytest.raises(ValueError):
        versions.save_version(spark.range(1), store, "../raw")


def test_feature_store_returns_what_was_saved(spark, sf0001):
    release.feature_store(spark, sf0001)
    rows = release.feature_store(spark, sf0001).cache()
    train = read_table(spark, sf0001, "tab_train")
    again = rows.where("dataset = 'train'").select(*train.columns)
    assert again.exceptAll(train).isEmpty() and train.exceptAll(again).isEmpty()
    assert rows.count() == train.count() + read_table(spark, sf0001, "tab_test").count()


def test_saved_model_scores_any_row_by_itself(spark, sf0001):
    rows = {r["id"]: r for r in release.score_with_saved_model(spark, sf0001).collect()}
    test = read_table(spark, sf0001, "tab_test")
    assert len(rows) == test.count()
    assert all(0 <= r["pred_fitted"] <= 1 and r["pred_loaded"] == pytest.approx(r["pred_fitted"], abs=1e-9) for r in rows.values())
    model = release.raw_row_classifier(read_table(spark, sf0001, "tab_train"), release.NUM_COLS)
    some = test.where("id % 7 = 0").select(*reversed(test.columns))
    for row in release.add_probability(some, model, "p").collect():
        assert row["p"] == pytest.approx(rows[row["id"]]["pred_fitted"], abs=1e-9)
    empty = test.limit(1).select("id", *[F.lit(None).cast(t).alias(c) for c, t in test.dtypes if c != "id"])
    assert 0 <= release.add_probability(empty.withColumn("nom_0", F.lit("never seen")), model, "p").first()["p"] <= 1


def test_balanced_classifier_beats_a_coin(spark, sf001):
    rows = release.balanced_loss_classifier(spark, sf001).cache()
    labels = read_table(spark, sf001, "tab_train").select("id", "target")
    judged = rows.where("dataset = 'oof'").join(labels, "id")
    losses = judged.groupBy("target").agg(F.avg(-F.log(F.when(F.col("target") == 1, F.col("pred")).otherwise(1 - F.col("pred")))).alias("x"))
    assert judged.count() == labels.count() and rows.where("pred is null").isEmpty()
    assert judged.where("fold != id % 5").isEmpty()
    assert losses.agg(F.avg("x")).first()[0] < math.log(2)
