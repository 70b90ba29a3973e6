"""Text jobs against SQL statements, plus worked cases for cleaning and dictionaries."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.operators import text as tx
from foldwise.plans import texts
from tests.oracle import assert_same

CASES = [
    ("build_vocabulary", texts.BUILD_VOCABULARY_SQL, ["word"]),
    ("top_ngrams", texts.TOP_NGRAMS_SQL, ["target", "n", "rank"]),
    ("label_conflicts", texts.LABEL_CONFLICTS_SQL, ["text"]),
    ("filter_tokens", texts.FILTER_TOKENS_SQL, ["id"]),
    ("tfidf_chars", texts.TFIDF_CHARS_SQL, ["id", "term"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql, keys):
    assert_same(getattr(texts, name)(spark, sf001), sql, sf001, keys=keys)


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("o")).first()["o"]


def test_normalize_worked_example(spark):
    assert _one(spark, tx.normalize_text, "Sooooo good!!!") == "soo good"
    assert _one(spark, tx.normalize_text, "  Café   ÉTÉ  ok!! ") == "caf t ok"


def test_expand_contractions_longest_first(spark):
    assert _one(spark, tx.expand_contractions, "can't stop won't stop") == "cannot stop will not stop"
    assert _one(spark, tx.expand_contractions, "she'd've gone") == "she would have gone"


def test_strip_markup(spark):
    # comment made up for the test
    df = spark.createDataFrame([("a", "<b>Hi</b> &amp; see http://x.io/1 @bob 10.0.0.1 at 12")],
                               "id string, t string")
    parts = tx.strip_markup(F.col("t"))
    r = df.select(*[c.alias(n) for n, c in parts.items()]).first()
    assert r["num_count"] == 6 and r["url_count"] == 1
    assert "<URL>" in r["masked"] and "<USER>" in r["masked"] and "<IP>" in r["masked"]
    assert "<NUM>" in r["masked"] and "<b>" not in r["masked"] and "&amp;" not in r["masked"]


def test_spell_correct_prefers_distance_then_frequency(spark):
    tokens = spark.createDataFrame([("helo", 3), ("wrld", 1), ("zzzzzz", 1)], "token string, token_count long")
    vocab = spark.createDataFrame([("hello", 5), ("help", 9), ("world", 2)], "word string, freq long")
    out = {r["token"]: (r["correction"], r["distance"]) for r in tx.spell_correct(tokens, vocab).collect()}
    assert out["helo"] == ("help", 1)
    assert out["wrld"] == ("world", 1)
    assert out["zzzzzz"] == (None, None)


def test_word_vectors_parse(spark, sf001):
    vecs = texts.read_word_vectors(spark, sf001)
    rows = vecs.collect()
    assert len({r["word"] for r in rows}) == len(rows)
    assert all(len(r["vec"]) == 50 for r in rows)


def test_document_embedding_unit_norm(spark, sf001):
    rows = texts.document_embedding(spark, sf001).collect()
    for r in rows:
        norm = sum(x * x for x in r["vec"]) ** 0.5
        assert (r["known"] == 0 and norm == 0) or abs(norm - 1) < 1e-9


def test_tfidf_words_normalised(spark, sf001):
    w = texts.tfidf_words(spark, sf001)
    norms = w.groupBy("id").agg(F.sum(F.col("weight") ** 2).alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-9 for r in norms)


def test_text_statistics_runs(spark, sf001):
    rows = texts.text_statistics(spark, sf001).collect()
    assert rows and all(r["word_count"] >= r["unique_word_count"] for r in rows)


def test_lemmatize_and_entities_run(spark, sf0001):
    assert texts.lemmatize(spark, sf0001).count() == texts.extract_entities(spark, sf0001).count()
    assert texts.nearest_words(spark, sf0001).count() <= 25
    assert texts.nb_log_count_ratio(spark, sf0001).count() > 0
    assert texts.encode_sequences(spark, sf0001).where(F.size("ids") != 40).count() == 0


def test_hybrid_weights_learn_a_factor_for_each_dimension(spark):
    from pyspark.ml.linalg import Vectors

    from foldwise.plans.workflows import HybridWeights, _joined
    rows = [(Vectors.sparse(2, {0: 1.0}), Vectors.sparse(2, {0: 1.0, 1: float(i % 4 > 0)}), Vectors.dense([2.0 * i]), Vectors.dense([1.0]))
            for i in range(4)] + [(Vectors.sparse(2, {}), Vectors.sparse(2, {}), Vectors.dense([0.0]), Vectors.dense([1.0]))]
    data = spark.createDataFrame(rows, ["words", "chars", "stats_raw", "emb"])
    data = data.select("stats_raw", _joined("words", "chars", "stats_raw", "emb").alias("raw"))
    assert not data.schema["raw"].metadata  # a description of every dimension would fill the memory
    factors = HybridWeights(2).fit(data).getScalingVec().toArray()
    spread = np.std([0.0, 2.0, 4.0, 6.0, 0.0], ddof=1)
    assert np.allclose(factors, [np.log(6 / 5), 0.0, np.log(6 / 5), np.log(6 / 4), 1 / spread, 0.6])
