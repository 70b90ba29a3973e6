"""Text jobs over short posts, multilabel comments, word-vector lines and the lemma list."""

from __future__ import annotations

from pyspark.ml.feature import Word2Vec
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.topk import top_k
from foldwise.operators import text as tx
from foldwise.operators import vectorize as vz
from foldwise.operators.encoders import rank_strings
from foldwise.session import run_dir
from foldwise.sources.tables import LABEL_COLS, read_table

NEIGHBOUR_QUERIES = ["fire", "flood", "storm", "market", "river"]


def _posts(spark, data_dir):
    return read_table(spark, data_dir, "posts")


def word_vectors(spark: SparkSession, data_dir: str, dim: int = 50) -> DataFrame:
    vectors, _ = vz.parse_word_vectors(read_table(spark, data_dir, "vector_lines"), dim)
    return vectors


def read_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed word vectors; counts of dropped lines by reason are written beside them."""
    vectors, dropped = vz.parse_word_vectors(read_table(spark, data_dir, "vector_lines"), 50)
    dropped.write.parquet(run_dir(spark, "read_word_vectors") + "/dropped_lines")
    return vectors.select("word", "vec")


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(spark, data_dir).select("id", tx.normalize_text(F.col("text")).alias("clean"))


def strip_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = tx.strip_markup(F.col("comment_text"))
    return read_table(spark, data_dir, "user_comments").select(
        "id", parts["masked"].alias("masked"), parts["num_count"].alias("num_count"),
        parts["url_count"].alias("url_count"))


def expand_contractions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(spark, data_dir).select("id", tx.expand_contractions(F.col("text")).alias("expanded"))


def dictionary_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(spark, data_dir).select("id", tx.dictionary_replace(F.col("text")).alias("replaced"))


def filter_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = tx.filter_tokens(F.col("text"))
    return _posts(spark, data_dir).select("id", parts["kept"].alias("kept"), parts["n_kept"].alias("n_kept"))


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.lemmatize(_posts(spark, data_dir), read_table(spark, data_dir, "lemma_map"))


def spell_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown corpus tokens mapped to the nearest vector-vocabulary word (two edits at most)."""
    posts = _posts(spark, data_dir)
    tokens = posts.select(F.explode(tx.letter_tokens(F.col("text"))).alias("token")) \
        .groupBy("token").agg(F.count(F.lit(1)).alias("token_count"))
    lines = read_table(spark, data_dir, "vector_lines").where(F.trim("line") != "")
    words = lines.select(F.split("line", " ", -1)[0].alias("word")).where(F.col("word") != "").distinct()
    vocab = words.join(tokens.select(F.col("token").alias("word"), F.col("token_count").alias("freq")),
                       "word", "left").select("word", F.coalesce("freq", F.lit(0)).alias("freq"))
    return tx.spell_correct(tokens, vocab)


def extract_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = tx.extract_entities(F.col("text"))
    return _posts(spark, data_dir).select(
        "id", *[parts[n].alias(n) for n in ("hashtags", "mentions", "links", "n_hashtags", "n_mentions",
                                            "n_links")])


def text_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = tx.text_statistics(F.col("text"))
    return _posts(spark, data_dir).select("id", *[c.alias(n) for n, c in stats.items()])


def top_ngrams(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top 1- to 3-grams per class, stop words removed before counting."""
    posts = _posts(spark, data_dir).where(F.col("target").isNotNull())
    toks = tx.without_stop_words(tx.letter_tokens(F.col("text")))
    grams = posts.select("target", toks.alias("_t")).select("target", F.explode(F.array(*[
        F.struct(F.lit(n).alias("n"), tx.ngrams(F.col("_t"), n).alias("g")) for n in (1, 2, 3)])).alias("_x")) \
        .select("target", F.col("_x.n").alias("n"), F.explode("_x.g").alias("ngram"))
    counts = grams.groupBy("target", "n", "ngram").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, ["target", "n"], "count", k, tie_cols=["ngram"]).select(
        "target", F.col("n").cast("int"), "rank", "ngram", "count")


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.label_conflicts(_posts(spark, data_dir))


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return vz.build_vocabulary(_posts(spark, data_dir), max_features=20000)


def embedding_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vector of each vocabulary number, as the first layer of a text model takes it."""
    return vz.embedding_table(build_vocabulary(spark, data_dir), word_vectors(spark, data_dir))


def encode_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = _posts(spark, data_dir)
    return vz.encode_sequences(posts, vz.build_vocabulary(posts, max_features=20000), maxlen=40)


def tfidf_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return vz.tfidf(_posts(spark, data_dir), "id", vz.word_terms(F.col("text"), 2), min_df=2)


def tfidf_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    comments = read_table(spark, data_dir, "user_comments")
    return vz.tfidf(comments, "id", vz.char_terms(F.lower(F.coalesce("comment_text", F.lit(""))), (3, 4, 5)),
                    min_df=3)


def top_tfidf_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = _posts(spark, data_dir)
    weights = vz.tfidf(posts, "id", vz.word_terms(F.col("text"), 2), min_df=2)
    return vz.top_terms_by_class(weights, posts, k=25, min_weight=0.1)


def labelled_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments with all six labels, with fold = (byte-order position of id) mod 5."""
    comments = read_table(spark, data_dir, "user_comments")
    labelled = comments
    for c in LABEL_COLS:
        labelled = labelled.where(F.col(c).isNotNull())
    ranks = rank_strings(labelled.select("id"), [], "id")
    return labelled.join(ranks, "id").withColumn("fold", F.pmod(F.col("rank0"), F.lit(5)).cast("int")) \
        .drop("rank0")


def nb_log_count_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = labelled_comments(spark, data_dir)
    weights = vz.tfidf(labelled, "id", vz.word_terms(F.col("comment_text"), 2), min_df=2)
    return vz.nb_log_count_ratio(weights, labelled, LABEL_COLS)


def document_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    return vz.document_embedding(_posts(spark, data_dir), word_vectors(spark, data_dir), dim=50)


def nearest_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return vz.nearest_words(word_vectors(spark, data_dir), NEIGHBOUR_QUERIES, k=5)


def word2vec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip-gram word vectors (100 dims, window 5, min count 5) trained with MLlib on the comments."""
    comments = read_table(spark, data_dir, "user_comments").where(F.col("comment_text").isNotNull())
    sentences = comments.select(tx.letter_tokens(F.col("comment_text")).alias("tokens"))
    # partitions learn apart and add up their changes, so more of them go with as many cores
    model = Word2Vec(vectorSize=100, windowSize=5, minCount=5, seed=42, inputCol="tokens", outputCol="_v", maxIter=1,
                     numPartitions=spark.sparkContext.defaultParallelism).fit(sentences)
    counts = sentences.select(F.explode("tokens").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count"))
    from pyspark.ml.functions import vector_to_array
    return model.getVectors().select("word", vector_to_array("vector").alias("vec")) \
        .join(counts, "word").select("word", "vec", "count")


def text_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markup and entity removal, dictionaries, contractions, lemmas and stop words; written out."""
    posts = _posts(spark, data_dir)
    t = F.col("text")
    t = F.regexp_replace(t, r"<[^>]*>", " ")
    t = F.regexp_replace(t, r"&(?:[A-Za-z][A-Za-z0-9]*|#\d+);", " ")
    t = F.regexp_replace(t, tx.URL_PATTERN, " ")
    t = F.regexp_replace(t, r"@\w+", " ")
    t = tx.dictionary_replace(t)
    t = tx.expand_contractions(t)
    staged = posts.select("id", "target", tx.normalize_text(t).alias("text"))
    lemmas = tx.lemmatize(staged, read_table(spark, data_dir, "lemma_map"))
    kept = tx.filter_tokens(F.col("lemmas"), min_len=1)
    out = lemmas.join(posts.select("id", "target"), "id").select(
        "id", "target", kept["kept"].alias("clean_text"), kept["n_kept"].alias("n_tokens"))
    out.write.parquet(run_dir(spark, "text_cleaning_job") + "/clean_posts")
    return out


# ----------------------------------------------------------------------------- SQL checks

BUILD_VOCABULARY_SQL = """
WITH w AS (SELECT unnest(regexp_extract_all(lower(text), '[a-z]+')) AS word FROM posts),
c AS (SELECT word, COUNT(*) AS count FROM w GROUP BY word),
r AS (SELECT word, CAST(ROW_NUMBER() OVER (ORDER BY count DESC, CAST(word AS BLOB)) + 1 AS INTEGER) AS idx, count FROM c)
SELECT '<PAD>' AS word, 0 AS idx, NULL::BIGINT AS count UNION ALL SELECT '<UNK>', 1, NULL
UNION ALL SELECT * FROM r WHERE idx < 20002
"""

TOP_NGRAMS_SQL = """
WITH p AS (SELECT id, target, list_filter(regexp_extract_all(lower(text), '[a-z]+'),
                  lambda t: NOT list_contains([""" + ", ".join(f"'{w}'" for w in tx.STOP_WORDS) + """], t)) AS t
           FROM posts WHERE target IS NOT NULL),
g AS (SELECT target, 1 AS n, unnest(t) AS ngram FROM p
      UNION ALL SELECT target, 2, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) FROM p
      UNION ALL SELECT target, 3, unnest(list_transform(range(1, len(t) - 1),
                                  lambda i: t[i] || ' ' || t[i + 1] || ' ' || t[i + 2])) FROM p),
c AS (SELECT target, n, ngram, COUNT(*) AS count FROM g GROUP BY ALL),
r AS (SELECT target, CAST(n AS INTEGER) AS n,
             CAST(ROW_NUMBER() OVER (PARTITION BY target, n ORDER BY count DESC, CAST(ngram AS BLOB)) AS INTEGER) AS rank,
             ngram, count FROM c)
SELECT * FROM r WHERE rank <= 20
"""

LABEL_CONFLICTS_SQL = """
SELECT text, COUNT(*) AS n_rows, CAST(SUM(target) AS BIGINT) AS n_pos,
       CAST(CASE WHEN 2 * SUM(target) > COUNT(*) THEN 1 ELSE 0 END AS INTEGER) AS corrected,
       list_sort(list(id)) AS ids
FROM posts WHERE target IS NOT NULL GROUP BY text HAVING MIN(target) <> MAX(target)
"""

FILTER_TOKENS_SQL = """
WITH t AS (SELECT id, list_filter(string_split_regex(trim(lower(text)), '\\s+'),
             lambda w: regexp_full_match(w, '[a-z]+') AND length(w) > 3 AND NOT list_contains([""" + ", ".join(
    f"'{w}'" for w in tx.STOP_WORDS) + """], w)) AS k FROM posts)
SELECT id, array_to_string(k, ' ') AS kept, CAST(len(k) AS INTEGER) AS n_kept FROM t
"""

TFIDF_CHARS_SQL = """
WITH d AS (SELECT id, lower(COALESCE(comment_text, '')) AS t FROM user_comments),
n AS (SELECT COUNT(*) AS n FROM d),
g AS (SELECT id, unnest(list_transform(range(1, length(t) - 1), lambda i: substring(t, i, 3))) AS term FROM d
      UNION ALL SELECT id, unnest(list_transform(range(1, length(t) - 2), lambda i: substring(t, i, 4))) FROM d
      UNION ALL SELECT id, unnest(list_transform(range(1, length(t) - 3), lambda i: substring(t, i, 5))) FROM d),
tf AS (SELECT id, term, COUNT(*) AS tf FROM g GROUP BY ALL),
df AS (SELECT term, COUNT(*) AS df FROM tf GROUP BY term HAVING COUNT(*) >= 3),
w AS (SELECT tf.id, tf.term, (1 + ln(tf.tf)) * (ln((1 + n.n) / (1 + df.df)) + 1) AS w FROM tf JOIN df USING (term), n)
SELECT id, term, w / sqrt(SUM(w * w) OVER (PARTITION BY id)) AS weight FROM w
"""
