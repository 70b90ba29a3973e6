"""Calibrate stored probabilities: a non-decreasing step from raw scores to observed rates."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FITTED_AT_ONCE = 8


def calibrate(scored: DataFrame, rows: DataFrame, k: int = 5) -> DataFrame:
    """``rows`` (experiment, dataset, id, fold, pred) with ``calibrated``, by isotonic regression on ``scored``.

    ``scored`` holds (experiment, fold, pred, target). An out-of-fold row takes
    the calibrator that never saw its fold, any other row the mean of all of
    them; a fold whose calibrator has no rows to learn from gives null. The
    driver holds the steps of each calibrator: with 0/1 targets their number
    grows more slowly than the rows do.
    """
    sizes: dict[str, dict[int, int]] = {}
    for row in scored.groupBy("experiment", "fold").count().collect():
        sizes.setdefault(row["experiment"], {})[row["fold"]] = row["count"]

    def fit(task: tuple[str, int]):
        experiment, fold = task
        others = scored.where((F.col("experiment") == experiment) & (F.col("fold") != fold))
        return IsotonicRegression(featuresCol="pred", labelCol="target", predictionCol=f"_by_{fold}").fit(others)

    tasks = [(e, f) for e, folds in sizes.items() for f in range(k) if any(n and g != f for g, n in folds.items())]
    with ThreadPoolExecutor(FITTED_AT_ONCE) as pool:
        models = dict(zip(tasks, pool.map(fit, tasks), strict=True))

    by = [F.col(f"_by_{f}") for f in range(k)]
    known = F.filter(F.array(*by), lambda x: x.isNotNull())
    mean = F.try_divide(F.aggregate(known, F.lit(0.0), lambda total, x: total + x), F.size(known))
    own = F.element_at(F.array(*by), F.col("fold") + 1)

    def apply(part: DataFrame, experiment: str | None) -> DataFrame:
        for f in range(k):
            model = models.get((experiment, f))
            part = model.transform(part) if model else part.withColumn(f"_by_{f}", F.lit(None).cast("double"))
        return part.withColumn("calibrated", F.when(F.col("dataset") == "oof", own).otherwise(mean)).drop(*[f"_by_{f}" for f in range(k)])

    unscored = rows.where(F.col("experiment").isNull() | ~F.col("experiment").isin(list(sizes)))
    return reduce(DataFrame.unionByName, [apply(rows.where(F.col("experiment") == e), e) for e in sorted(sizes)], apply(unscored, None))
