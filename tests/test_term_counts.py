"""Hashed term counts and stored features of the text classifiers."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler

from foldwise.plans.workflows import Checkpoint, _term_counts, _word_counts


def test_counts_cover_words_and_pairs(spark):
    rows = spark.createDataFrame([(1, "red fox red fox"), (2, "one"), (3, ""), (4, "a b c")], "id int, text string")
    got = {r["id"]: sorted(r["word_tf"].values) for r in _word_counts(rows, "text").collect()}
    # red, fox and the pair "red fox" occur twice, "fox red" once; one-letter words don't count
    assert got == {1: [1.0, 2.0, 2.0, 2.0], 2: [1.0], 3: [], 4: []}


def test_runs_longer_than_the_text_are_left_out(spark):
    rows = spark.createDataFrame([(["a", "b", "c", "d"],), (["a"],)], "items array<string>")
    assert [sum(r["tf"].values) for r in _term_counts(rows, "items", "tf", (3, 4, 5)).collect()] == [3.0, 0.0]


def test_checkpoint_keeps_rows_and_drops_metadata(spark):
    rows = spark.createDataFrame([(1.0, 2.0), (3.0, 4.0)], "a double, b double")
    made = VectorAssembler(inputCols=["a", "b"], outputCol="x").transform(rows)
    kept = Checkpoint().transform(made)
    assert made.schema["x"].metadata and not kept.schema["x"].metadata
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, made.collect()))
