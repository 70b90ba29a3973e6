"""Shared inputs of the jobs: typed tables, deduplicated logs and scored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.sources.tables import current_predictions, read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def keystrokes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keystroke log with exact repeats removed (rows equal in (id, event_id) are copies)."""
    return read_table(spark, data_dir, "keystrokes").dropDuplicates(["id", "event_id"])


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute bars with exact repeats removed (rows equal in (asset_id, timestamp) are copies)."""
    return read_table(spark, data_dir, "bars").dropDuplicates(["asset_id", "timestamp"])


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_predictions(read_table(spark, data_dir, "predictions"))


def scored_oof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current oof predictions with a non-null pred joined to the training label."""
    labels = read_table(spark, data_dir, "tab_train").select("id", "target")
    return (current(spark, data_dir).where((F.col("dataset") == "oof") & F.col("pred").isNotNull())
            .join(labels, "id", "inner")
            .select("experiment", "id", "fold", "pred", "target"))


def train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "tab_train"), read_table(spark, data_dir, "tab_test")
