"""Encoders against SQL statements of the same results, plus hand-worked cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from foldwise.operators import encoders as enc
from foldwise.plans import encoding as plans
from tests.oracle import assert_same

CASES = [
    ("target_encode_oof", plans.TARGET_ENCODE_OOF_SQL, ["id", "column"]),
    ("target_encode_sigmoid", plans.TARGET_ENCODE_SIGMOID_SQL, ["id", "column"]),
    ("m_estimate_encode", plans.M_ESTIMATE_ENCODE_SQL, ["id", "column"]),
    ("prior_count_encode_oof", plans.PRIOR_COUNT_ENCODE_OOF_SQL, ["id", "column"]),
    ("frequency_encode", plans.FREQUENCY_ENCODE_SQL, ["id", "column"]),
    ("count_rank_encode", plans.COUNT_RANK_ENCODE_SQL, ["id", "column"]),
    ("woe_encode", plans.WOE_ENCODE_SQL, ["id", "column"]),
    ("ordinal_encode", plans.ORDINAL_ENCODE_SQL, ["id"]),
    ("one_hot", plans.ONE_HOT_SQL, ["id", "column", "level"]),
    ("cross_features", plans.CROSS_FEATURES_SQL, ["id", "pair"]),
    ("group_aggregate_encode", plans.GROUP_AGGREGATE_ENCODE_SQL, ["id", "key_column"]),
    ("binary_encode", plans.BINARY_ENCODE_SQL, ["id", "column"]),
    ("target_encode_refit", plans.TARGET_ENCODE_REFIT_SQL, ["id", "column"]),
    ("sum_contrast", plans.SUM_CONTRAST_SQL, ["id", "column"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql, keys):
    assert_same(getattr(plans, name)(spark, sf001), sql, sf001, keys=keys)


def test_target_encode_worked_example(spark):
    train = spark.createDataFrame(
        [(1, "a", 1, 0), (2, "a", 0, 1), (3, "a", 1, 1), (4, "b", 0, 0)],
        "id long, c string, target long, fold int")
    test = spark.createDataFrame([(10, "a"), (11, "b"), (12, None)], "id long, c string")
    out = {r["id"]: r["te"] for r in enc.oof_encode(
        train, test, ["c"], enc.smoothed_mean(2.0), "te", k=2).collect()}
    assert out[1] == pytest.approx(0.5)
    assert out[2] == pytest.approx(2 / 3)
    assert out[3] == pytest.approx(2 / 3)
    assert out[4] == pytest.approx(0.5)
    assert out[10] == pytest.approx(7 / 12)
    assert out[11] == pytest.approx(5 / 12)
    assert out[12] == pytest.approx(0.5)


def test_frequency_worked_example(spark):
    train = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a"), (4, "b")], "id long, c string")
    test = spark.createDataFrame([(5, "a"), (6, "c")], "id long, c string")
    out = {r["id"]: r["freq"] for r in enc.frequency_encode(train, test, ["c"]).collect()}
    assert out[5] == pytest.approx(math.log(1.75))
    assert out[6] == 0.0


def test_binary_worked_example(spark):
    train = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z"), (4, None)], "id long, c string")
    test = spark.createDataFrame([], "id long, c string")
    out = {r["id"]: list(r["bits"]) for r in enc.binary_encode(train, test, ["c"]).collect()}
    assert out == {1: [0, 0], 2: [0, 1], 3: [1, 0], 4: [1, 1]}


def test_ordered_encoding_bounds(spark, sf0001):
    out = plans.ordered_target_encode(spark, sf0001)
    train = spark.read.parquet(f"{sf0001}/tab_train.parquet")
    n_all = train.count() + spark.read.parquet(f"{sf0001}/tab_test.parquet").count()
    rows = out.collect()
    assert len(rows) == n_all
    assert all(0.0 <= r["enc"] <= 1.0 for r in rows)


def test_feature_hashing_laws(spark, sf0001):
    out = plans.feature_hashing(spark, sf0001)
    train = spark.read.parquet(f"{sf0001}/tab_train.parquet").unionByName(
        spark.read.parquet(f"{sf0001}/tab_test.parquet"), allowMissingColumns=True)
    nn = train.select("id", sum(F.col(c).isNotNull().cast("int") for c in
                                [f"nom_{i}" for i in range(5, 10)]).alias("nn"))
    rows = out.join(nn, "id").collect()
    for r in rows:
        total = sum(abs(v) for v in r["vec"])
        assert len(r["vec"]) == 64
        assert total <= r["nn"] and (r["nn"] - total) % 2 == 0


def test_refit_map_and_priors_of_the_other_folds(spark):
    train = spark.createDataFrame([(1, "a", 1, 0), (2, "a", 0, 1), (3, "b", 1, 1)], "id long, c string, target long, fold int")
    test = spark.createDataFrame([(10, "a"), (11, "c"), (12, None)], "id long, c string")
    out = {r["id"]: r["te"] for r in enc.target_encode_refit(train, test, ["c"], s=2.0).collect()}
    assert out == pytest.approx({1: 1 / 3, 2: 1, 3: 1, 10: 7 / 12, 11: 2 / 3, 12: 2 / 3})
    one_fold = enc.target_encode_refit(train.where("fold = 0"), test, ["c"]).where("id = 1").first()
    assert one_fold["te"] is None


def test_sum_contrast_of_few_levels_nulls_and_unknown_values(spark):
    schema = "id long, c string, single string, empty string"
    train = spark.createDataFrame([(1, "a", "x", None), (2, "b", "x", None), (3, "c", None, None), (4, "a", "x", None)], schema)
    test = spark.createDataFrame([(5, "d", "y", "z"), (6, None, None, None)], schema)
    out = {(r["id"], r["column"]): r["contrast"] for r in enc.sum_contrast(train, test, ["c", "single", "empty"]).collect()}
    assert [out[i, "c"] for i in range(1, 7)] == [[1, 0], [0, 1], [-1, -1], [1, 0], [0, 0], [1, 0]]
    assert all(out[i, c] == [] for i in range(1, 7) for c in ("single", "empty"))
