"""Model searches, boosting and feature screens against plain versions of the same results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from foldwise.operators import training as tr
from foldwise.operators.text import dictionary_replace
from foldwise.plans import modelling, texts


def test_boosting_finds_what_one_stump_cannot(spark):
    rng = np.random.default_rng(1)
    x = rng.random((600, 2))
    rows = [(i, "test" if i % 6 == 5 else "oof", i % 5, float(a + b > 1), Vectors.dense(a, b)) for i, (a, b) in enumerate(x.tolist())]
    data = spark.createDataFrame(rows, ["id", "dataset", "fold", "target", "features"])
    right = {}
    for rounds in (1, 15):
        out = tr.adaboost_oof(data, rounds=rounds).join(data.select("id", "target"), "id").collect()
        assert sorted(row["id"] for row in out) == list(range(600))
        assert all(0 <= row["pred"] <= 1 for row in out)
        right[rounds] = np.mean([(row["pred"] > 0.5) == (row["target"] == 1) for row in out])
    assert right[15] > 0.9 > right[1]


def test_logistic_penalty_is_the_summed_loss_against_half_the_squares(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(80, 2)) * [1, 5]
    y = (x[:, 0] + x[:, 1] / 5 + rng.normal(size=80) > 0).astype(float)
    rows = spark.createDataFrame([(label, Vectors.dense(*point)) for label, point in zip(y.tolist(), x.tolist())], ["target", "features"])
    model = tr.logistic_by_cost(1.0)(80).setTol(1e-10).fit(rows)
    w = model.coefficients.toArray()
    p = 1 / (1 + np.exp(-(x @ w + model.intercept)))
    assert w + x.T @ (p - y) == pytest.approx(np.zeros(2), abs=1e-3)  # the gradient at the minimum


def test_one_hot_columns_ignore_nulls_and_refuse_many_levels(spark, monkeypatch):
    rows = spark.createDataFrame([("a",), ("b",), (None,), ("new",)], "c string")
    found = tr.one_hot_columns(rows, ["c"], rows.where("c <> 'new'"))
    assert [tuple(row) for row in rows.select(*found.values()).collect()] == [(1, 0), (0, 1), (0, 0), (0, 0)]
    monkeypatch.setattr(tr, "MOST_LEVELS", 2)
    with pytest.raises(ValueError, match="over 2 levels"):
        tr.one_hot_columns(rows, ["c"], rows)


def test_words_beside_punctuation_are_replaced(spark):
    rows = spark.createDataFrame([("Teh, end (thx)!",), ("go w/ u.",), ("@usa #uk",), ("",), (None,)], "t string")
    assert [row[0] for row in rows.select(dictionary_replace(F.col("t"))).collect()] == [
        "the, end (thanks)!", "go with you.", "@usa #uk", "", None]


def test_embedding_table_follows_the_vocabulary(spark, sf0001):
    rows = texts.embedding_table(spark, sf0001).orderBy("idx").collect()
    vectors = {row["word"]: row["vec"] for row in texts.word_vectors(spark, sf0001).collect()}
    assert [row["idx"] for row in rows] == list(range(len(rows)))
    assert [row["word"] for row in rows[:2]] == ["<PAD>", "<UNK>"] and not rows[0]["known"] and not rows[1]["known"]
    assert any(row["known"] for row in rows)
    for row in rows[2:]:
        assert row["known"] == (row["word"] in vectors)
        assert row["vec"] == pytest.approx(vectors.get(row["word"], [0.0] * 50), rel=1e-6)


def test_permuted_rows_carry_one_moved_value(spark, sf0001):
    out = modelling.permutation_importance(spark, sf0001)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert " map(" not in plan  # no copy of all the values of the other row
    assert out.count() == 32
