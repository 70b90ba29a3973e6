"""Results that must not lose rows, columns or groups."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from foldwise.operators import splits, text
from foldwise.plans import bars
from foldwise.plans.splits import group_kfold
from foldwise.streaming import jobs


def test_turns_equal_the_greedy_deal():
    draw = random.Random(1)
    for _ in range(300):
        k = draw.randint(1, 6)
        sizes = sorted((draw.randint(1, draw.choice([9, 200])) for _ in range(draw.randint(0, 60))), reverse=True)
        totals, dealt = [0] * k, []
        for size in sizes:
            fold = min(range(k), key=lambda f: (totals[f], f))
            totals[fold] += size
            dealt.append((size, fold))
        plan = splits.plan_turns(Counter(sizes), k)
        assert dealt == [(size, turn[i % len(turn)]) for size, low, high, turn in plan for i in range(high - low)]


def test_every_essay_has_a_fold(spark, sf0001):
    essay_ids = spark.read.parquet(f"{sf0001}/keystrokes.parquet").select("id").distinct().count()
    folds = group_kfold(spark, sf0001).collect()
    assert len(folds) == essay_ids and {row["fold"] for row in folds} <= set(range(5))


def test_stream_reads_a_folder_table_like_a_file(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/runs.parquet").repartition(3).write.parquet(f"{tmp_path}/runs.parquet")
    one, other = (sorted(map(str, jobs.run_stream_best(spark, folder).collect())) for folder in (sf0001, str(tmp_path)))
    assert one == other and one


def test_short_texts_have_no_ngrams(spark):
    table = spark.createDataFrame([(["a"],), ([],), (["a", "b", "c"],)], "t array<string>")
    assert [row[0] for row in table.select(text.ngrams(F.col("t"), 2)).collect()] == [[], [], ["a b", "b c"]]


def test_forecast_has_every_labelled_evaluation_bar(spark, sf001):
    due = (spark.read.parquet(f"{sf001}/bars.parquet").where("target is not null")
           .where(F.col("timestamp") >= bars.SPLIT_TS).select("asset_id", "timestamp").distinct())
    found = bars.bar_return_forecast(spark, sf001).select("pred").collect()
    assert len(found) == due.count() and all(row["pred"] is not None for row in found)
