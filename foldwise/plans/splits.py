"""Loading, splitting, sampling and balancing jobs."""

from __future__ import annotations

import calendar
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators import splits as sp
from foldwise.plans.common import bars, keystrokes, train_test
from foldwise.session import run_dir
from foldwise.sources import stores
from foldwise.sources.tables import NUM_COLS, read_table, schema_differences, validate_schema, SCHEMAS


def epoch(text: str) -> int:
    """Epoch seconds of a UTC 'YYYY-MM-DD HH:MM' text."""
    return calendar.timegm(time.strptime(text, "%Y-%m-%d %H:%M"))


def load_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tables as one typed table with a dataset flag; schemas checked before any row is read.

    Columns present in only one table are written to a small report table.
    """
    validate_schema(spark, data_dir, "tab_train")
    validate_schema(spark, data_dir, "tab_test")
    train, test = train_test(spark, data_dir)
    only = schema_differences(SCHEMAS["tab_train"], SCHEMAS["tab_test"])
    report = spark.createDataFrame([(x,) for x in only] or [("none",)], "difference string")
    report.coalesce(1).write.parquet(run_dir(spark, "load_dataset") + "/schema_report")
    features = [c for c in train.columns if c not in ("id", "target")]
    return (train.select("id", F.lit("train").alias("dataset"), "target", *features)
            .unionByName(test.select("id", F.lit("test").alias("dataset"),
                                     F.lit(None).cast("bigint").alias("target"), *features)))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows whose features and label repeat: keep the smallest id (nulls equal)."""
    train = read_table(spark, data_dir, "tab_train")
    rest = [c for c in train.columns if c != "id"]
    return train.groupBy(*rest).agg(F.min("id").alias("id")).select("id", *rest)


def kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.kfold(read_table(spark, data_dir, "tab_train"), k=5, seed=42)


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.stratified_kfold(read_table(spark, data_dir, "tab_train"), k=5, seeds=[42, 43, 44])


def group_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Essays dealt to five folds by event count; every event of an essay shares its fold."""
    sizes = keystrokes(spark, data_dir).groupBy("id").agg(F.count(F.lit(1)).alias("events"))
    return sp.group_kfold(sizes, "id", "events", k=5).select("id", "events", "fold")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.holdout_split(read_table(spark, data_dir, "tab_train"), test_size=0.2, seed=42)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    train = (epoch("2021-03-01 00:00"), epoch("2021-03-09 23:59"))
    test = (epoch("2021-03-10 00:00"), epoch("2021-03-14 23:59"))
    return sp.time_split(bars(spark, data_dir), "timestamp", train, test).select(
        "asset_id", "timestamp", "close", "target", "part")


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_table(spark, data_dir, "tab_train")
    return sp.stratified_sample(train, 0.1, seed=7).select(
        "id", "target", *[c for c in train.columns if c not in ("id", "target")])


def undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_table(spark, data_dir, "tab_train")
    return sp.undersample(train, seed=42).select(
        "id", "target", *[c for c in train.columns if c not in ("id", "target")])


def oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_table(spark, data_dir, "tab_train")
    out = sp.oversample(train, seed=42)
    return out.select("id", "copy", "target", *[c for c in train.columns if c not in ("id", "target")])


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.class_weights(read_table(spark, data_dir, "tab_train"))


def class_shuffle_augment(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_table(spark, data_dir, "tab_train")
    return sp.class_shuffle_augment(train, NUM_COLS, t=2, seed=42)


def fold_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folds of the training ids, reused from the fold store while the id set is unchanged."""
    train = read_table(spark, data_dir, "tab_train")
    return stores.load_or_create_folds(spark, train, name="tab_train", k=5, seed=42)


# ----------------------------------------------------------------------------- SQL checks

DROP_DUPLICATE_ROWS_SQL = """
SELECT * FROM tab_train t
WHERE NOT EXISTS (SELECT 1 FROM tab_train u WHERE u.id < t.id AND """ + " AND ".join(
    f"u.{c} IS NOT DISTINCT FROM t.{c}" for c, _ in
    [(f.name, None) for f in SCHEMAS["tab_train"].fields if f.name != "id"]) + ")"

CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT target, COUNT(*) AS n FROM tab_train GROUP BY target),
t AS (SELECT SUM(n) AS big_n, COUNT(*) AS k, SUM(CASE WHEN target = 1 THEN n END) AS pos,
             SUM(CASE WHEN target <> 1 THEN n END) AS neg FROM c)
SELECT id, tab_train.target, t.big_n / (t.k * c.n) AS weight, CAST(t.neg AS DOUBLE) / t.pos AS pos_weight
FROM tab_train JOIN c ON c.target = tab_train.target, t
"""

TIME_SPLIT_SQL = f"""
SELECT DISTINCT asset_id, timestamp, close, target,
  CASE WHEN timestamp BETWEEN {epoch("2021-03-01 00:00")} AND {epoch("2021-03-09 23:59")} THEN 'train'
       ELSE 'test' END AS part
FROM bars
WHERE timestamp BETWEEN {epoch("2021-03-01 00:00")} AND {epoch("2021-03-09 23:59")}
   OR timestamp BETWEEN {epoch("2021-03-10 00:00")} AND {epoch("2021-03-14 23:59")}
"""

GROUP_KFOLD_EVENTS_SQL = "SELECT id, COUNT(DISTINCT event_id) AS events FROM keystrokes GROUP BY id"
