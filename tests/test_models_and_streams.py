"""Streaming jobs and model-based jobs: SQL statements where results are fixed, laws otherwise."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.plans import modelling
from foldwise.streaming import jobs
from tests.oracle import assert_same

STREAMS = [
    ("bar_stream_candles", jobs.BAR_STREAM_CANDLES_SQL, ["asset_id", "window_start"]),
    ("keystroke_stream_progress", jobs.KEYSTROKE_STREAM_PROGRESS_SQL, ["id"]),
    ("prediction_stream_upsert", jobs.PREDICTION_STREAM_UPSERT_SQL, ["experiment", "dataset", "id"]),
    ("run_stream_best", jobs.RUN_STREAM_BEST_SQL, ["family"]),
]


@pytest.mark.parametrize("name,sql,keys", STREAMS, ids=[c[0] for c in STREAMS])
def test_streams_match_sql(spark, sf001, name, sql, keys):
    assert_same(getattr(jobs, name)(spark, sf001), sql, sf001, keys=keys)


def test_stream_rerun_is_idempotent(spark, sf0001):
    first = sorted(map(tuple, jobs.run_stream_best(spark, sf0001).collect()))
    again = sorted(map(tuple, jobs.run_stream_best(spark, sf0001).collect()))
    assert first == again


@pytest.mark.parametrize("name,sql,keys", [
    ("variance_filter", modelling.VARIANCE_FILTER_SQL, ["column"]),
    ("anova_select", modelling.ANOVA_SELECT_SQL, ["column"]),
])
def test_selection_matches_sql(spark, sf001, name, sql, keys):
    assert_same(getattr(modelling, name)(spark, sf001), sql, sf001, keys=keys)


def test_pca_matches_numpy(spark, sf0001):
    out = {r["id"]: r for r in modelling.pca_features(spark, sf0001).collect()}
    train = spark.read.parquet(f"{sf0001}/tab_train.parquet").toPandas()
    x = train[[f"num_{i}" for i in range(10)]]
    x = x.fillna(x.mean())
    centred = x - x.mean()
    vals, vecs = np.linalg.eigh(np.cov(centred.to_numpy(), rowvar=False))
    top = vecs[:, np.argsort(vals)[::-1][:3]]
    scores = centred.to_numpy() @ top
    for row, sc in zip(train["id"], scores):
        got = np.array(out[row]["pc"])
        assert np.allclose(np.abs(got), np.abs(sc), rtol=1e-6, atol=1e-8)


def test_naive_bayes_and_lda_probabilities(spark, sf0001):
    nb = modelling.naive_bayes(spark, sf0001)
    assert nb.where((F.col("pred") < 0) | (F.col("pred") > 1)).count() == 0
    assert set(r["model"] for r in nb.select("model").distinct().collect()) == {"multinomial", "bernoulli", "gaussian"}
    da = modelling.discriminant_analysis(spark, sf0001)
    assert da.where(F.col("pred").isNull()).count() == 0


def test_smote_rows_on_segments(spark, sf0001):
    out = modelling.smote(spark, sf0001).collect()
    train = spark.read.parquet(f"{sf0001}/tab_train.parquet")
    counts = {r["target"]: r["count"] for r in train.groupBy("target").count().collect()}
    assert len(out) == max(counts.values()) - min(counts.values())
    assert all(0 <= r["step"] < 1 for r in out)


def test_correlated_family_keeps_one_candidate(spark, sf0001):
    rows = modelling.reduce_correlated_groups(spark, sf0001).collect()
    # num_9 is an exact linear function of num_3, so the two always share a family
    fams = {r["family"]: r["members"].split(",") for r in rows}
    assert any({"num_3", "num_9"} <= set(m) for m in fams.values())
    for fam, members in fams.items():
        cands = [r for r in rows if r["family"] == fam]
        assert len(cands) == len(members) + 2
        assert sum(r["kept"] for r in cands) == 1
        best = max(r["cv_auc"] for r in cands)
        assert [r["cv_auc"] for r in cands if r["kept"]] == [best]
