"""Blending, post-processing and error-analysis jobs against SQL and stated laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.operators import ensemble as en
from foldwise.plans import ensembling
from tests.oracle import assert_same

CASES = [
    ("adjust_probabilities", ensembling.ADJUST_PROBABILITIES_SQL, ["experiment", "id"]),
    ("prior_rebalance", ensembling.PRIOR_REBALANCE_SQL, ["experiment", "id"]),
    ("blend_average", ensembling.BLEND_AVERAGE_SQL, ["dataset", "id"]),
    ("voting", ensembling.VOTING_SQL, ["dataset", "id"]),
    ("blend_rank", ensembling.BLEND_RANK_SQL, ["id"]),
    ("worst_errors", ensembling.WORST_ERRORS_SQL, ["experiment", "rank"]),
    ("class_error_summary", ensembling.CLASS_ERROR_SUMMARY_SQL, ["experiment", "class"]),
    ("meta_features", ensembling.META_FEATURES_SQL, ["dataset", "id"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql, keys):
    assert_same(getattr(ensembling, name)(spark, sf001), sql, sf001, keys=keys)


def test_blend_rank_worked_example(spark):
    df = spark.createDataFrame([("m", 1, 0.2), ("m", 2, 0.2), ("m", 3, 0.9)], "experiment string, id int, pred double")
    out = {r["id"]: r["rank_blend"] for r in en.blend_rank(df).collect()}
    assert out == {1: 0.5, 2: 0.5, 3: 1.0}


def test_search_laws(spark, sf001):
    w = ensembling.optimize_blend_weights(spark, sf001).collect()
    assert abs(sum(r["weight"] for r in w) - 1) < 1e-9 and all(r["weight"] >= 0 for r in w)
    g = ensembling.greedy_ensemble(spark, sf001).collect()
    aucs = [r["auc"] for r in sorted(g, key=lambda r: r["step"])]
    assert aucs == sorted(aucs)
    assert w[0]["blend_auc"] >= aucs[0] - 1e-9
    t = ensembling.tune_postprocessing(spark, sf001)
    assert t.count() == 300 and t.where("best").count() == 1
    assert ensembling.prune_correlated_models(spark, sf001).count() == 6
    assert ensembling.model_ablation(spark, sf001).count() == 6
    assert ensembling.error_by_feature(spark, sf001).groupBy("feature").agg(F.max("rank")).count() > 0
    ap = ensembling.apply_postprocessing(spark, sf001).first()
    assert abs(sum(ap["proba"]) - 1) < 1e-9


def test_tune_refuses_rank_metrics(spark, sf0001):
    from foldwise.plans.common import scored_oof
    with pytest.raises(ValueError):
        en.tune_postprocessing(scored_oof(spark, sf0001), metric="auc")


def test_best_blend_scores_few_blends_exactly(spark, monkeypatch):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(3000):
        label = int(rng.integers(2))
        rows.append((i, label, [round(float(np.clip(0.2 * label + rng.normal(0.4, s), 0, 1)), 2) for s in (0.2, 0.3, 0.4)]))
    df = spark.createDataFrame(rows, "id int, target int, preds array<double>").repartition(3)
    weights = [list(map(float, w)) for w in rng.dirichlet(np.ones(3), 60)]
    score = en._score_weight_table
    all_aucs = score(df, list(enumerate(weights)))
    scored = []
    monkeypatch.setattr(en, "_score_weight_table", lambda df, cands: scored.extend(cands) or score(df, cands))
    best, auc = en.best_blend(df, weights)
    assert (best, auc) == max(all_aucs.items(), key=lambda item: (item[1], -item[0]))
    assert len(scored) <= en.FEW_BLENDS


def test_final_blend_scores_few_blends_exactly(spark, sf001, monkeypatch):
    from foldwise.plans import workflows
    score, scored = en._score_weight_table, []
    monkeypatch.setattr(en, "_score_weight_table", lambda rows, cands: scored.extend(cands) or score(rows, cands))
    blend = workflows.final_blend_submission(spark, sf001)
    assert blend.where("target < 0 or target > 1").count() == 0
    assert len(scored) <= 100  # of 600 random and nearby blends


def test_final_blend_reads_saves_once(spark, sf0001):
    from foldwise.plans.workflows import final_blend_submission
    blend = final_blend_submission(spark, sf0001)
    assert not [f for f in blend.inputFiles() if "predictions.parquet" in f]
    assert blend.where("target between 0 and 1").count() == blend.select("id").distinct().count() > 0
