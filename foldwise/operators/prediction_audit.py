"""Find missing, unknown, invalid and wrongly folded predictions before they are blended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def flag_predictions(current: DataFrame, expected: DataFrame) -> DataFrame:
    """``current`` (one row per experiment, dataset and id) with ``reasons``, the names of its faults.

    ``expected`` holds the (dataset, id) pairs that should be predicted. An id's
    rows conflict if they have more than one fold; a null fold is one of its own.
    """
    same_id = Window.partitionBy("dataset", "id")
    no_fold = F.col("fold").isNull()
    conflict = (F.min("fold").over(same_id) != F.max("fold").over(same_id)) | (F.min(no_fold).over(same_id) != F.max(no_fold).over(same_id))
    bad = F.col("pred").isNull() | F.isnan("pred") | ~F.col("pred").between(0.0, 1.0)
    other = ~F.coalesce(F.col("dataset").isin("oof", "test"), F.lit(False))
    faults = {"unknown_dataset": other, "unknown": ~other & F.col("_expected").isNull(), "bad_pred": bad, "fold_conflict": conflict}
    reasons = F.array_compact(F.array(*[F.when(fault, F.lit(name)) for name, fault in faults.items()]))
    return current.join(expected.distinct().withColumn("_expected", F.lit(True)), ["dataset", "id"], "left") \
        .withColumn("reasons", reasons).drop("_expected")


def audit_predictions(flagged: DataFrame, expected: DataFrame) -> DataFrame:
    """Counts of faults for each experiment and dataset, also where an experiment has no row of a dataset."""
    def having(reason: str) -> F.Column:
        return F.count_if(F.array_contains("reasons", reason))

    sizes = expected.distinct().groupBy("dataset").agg(F.count("id").alias("expected"))
    found = flagged.groupBy("experiment", "dataset").agg(
        F.count(F.lit(1)).alias("_rows"), having("unknown").alias("unknown"), having("bad_pred").alias("bad_pred"),
        having("fold_conflict").alias("fold_conflicts"))
    pairs = flagged.select("experiment").distinct().withColumn("dataset", F.explode(F.array(F.lit("oof"), F.lit("test"))))
    same = pairs["experiment"].eqNullSafe(found["experiment"]) & (pairs["dataset"] == found["dataset"])
    counts = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("expected", "unknown", "bad_pred", "fold_conflicts")}
    missing = counts["expected"] - (F.coalesce(F.col("_rows"), F.lit(0)) - counts["unknown"])
    table = pairs.join(found, same, "left").select(pairs["experiment"], pairs["dataset"], "_rows", "unknown", "bad_pred", "fold_conflicts") \
        .join(sizes, "dataset", "left").select(
            "experiment", "dataset", counts["expected"].alias("expected"), missing.alias("missing"), counts["unknown"].alias("unknown"),
            counts["bad_pred"].alias("bad_pred"), counts["fold_conflicts"].alias("fold_conflicts"))
    return table.withColumn("complete", F.col("missing") + F.col("unknown") + F.col("bad_pred") + F.col("fold_conflicts") == 0)
