"""End-to-end workflows: grade model, tuned classifier, feature build, final blend and text classifiers."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, HashingTF, IDF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector, SparseVector, VectorUDT
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.auc import grouped_auc
from foldwise.operators import ensemble as en
from foldwise.operators import events as ev
from foldwise.operators import selection
from foldwise.operators import splits as sp
from foldwise.operators import text as tx
from foldwise.operators import training as tr
from foldwise.operators import vectorize as vz
from foldwise.operators.encoders import mod_folds, rank_strings
from foldwise.plans.common import current, train_test
from foldwise.plans.ensembling import oof_rows
from foldwise.plans.evaluation import wide_predictions
from foldwise.session import cut_lineage, run_dir, stable_dir
from foldwise.sources import stores
from foldwise.sources.run_log import append_runs
from foldwise.sources.tables import EXPERIMENTS, LABEL_COLS, SCHEMAS, read_table, validate_schema


def _rmse(df: DataFrame, pred: str, label: str, group=()):
    return df.groupBy(*group).agg(F.sqrt(F.avg(F.pow(F.col(pred) - F.col(label), 2))).alias("rmse"))


def essay_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-essay features from the raw log, cross-validated forest regressor, oof and unlabelled predictions.

    Writes the feature table, the predictions, a run record with fold and
    pooled RMSE and a submission (id, score).
    """
    validate_schema(spark, data_dir, "keystrokes")
    validate_schema(spark, data_dir, "essay_scores")
    log = read_table(spark, data_dir, "keystrokes").dropDuplicates(["id", "event_id"])
    grades = read_table(spark, data_dir, "essay_scores")
    out = run_dir(spark, "essay_score_model")
    feats = ev.essay_feature_table(log)
    feats.write.parquet(out + "/features")
    feats = spark.read.parquet(out + "/features")
    cols = [c for c, t in feats.dtypes if c != "id" and t in ("bigint", "double", "int")]
    table = feats.select("id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols]) \
        .join(grades, "id", "left")
    folds = sp.kfold(table.select("id"), k=5, seed=42)
    data = table.join(folds, "id").withColumn("dataset", F.when(F.col("score").isNotNull(), "oof").otherwise("test"))
    data = tr.assemble(data.withColumnRenamed("score", "target"), cols).cache()
    make = lambda: RandomForestRegressor(labelCol="target", featuresCol="features", numTrees=100, maxDepth=6,
                                         seed=42)
    preds, _, _ = tr.cross_validate(data, make, score=lambda d: F.col("prediction"))
    preds = preds.select("id", "dataset", "fold", F.least(F.greatest("pred", F.lit(0.5)), F.lit(6.0)).alias("score_pred"))
    preds.write.parquet(out + "/predictions")
    preds = spark.read.parquet(out + "/predictions")
    scored = preds.where(F.col("dataset") == "oof").join(grades, "id")
    per_fold = {r["fold"]: r["rmse"] for r in _rmse(scored, "score_pred", "score", ["fold"]).collect()}
    pooled = _rmse(scored, "score_pred", "score").first()["rmse"]
    record = spark.createDataFrame([("essay_score_model", "random_forest_regressor", "rmse", float(pooled),
                                     [per_fold.get(f) for f in range(5)])],
                                   "exp_name string, model_name string, metric string, cv_score double, "
                                   "fold_scores array<double>")
    append_runs(record.withColumn("status", F.lit("COMPLETE")), stable_dir(spark, "training_runs"))
    stores.write_submission(preds.where(F.col("dataset") == "test").select("id", F.col("score_pred").alias("score")),
                            out + "/submission")
    return preds.select("id", "dataset", F.col("fold").cast("int"), "score_pred")


def stratified_fold_store(spark: SparkSession, train: DataFrame, name: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Stratified folds saved under the fold store and reused while the id set is unchanged."""
    base = stable_dir(spark, "fold_store", name, f"stratified_k={k}_seed={seed}")
    cur = stores.latest_version(spark, base)
    if cur is not None:
        saved = spark.read.parquet(cur)
        if stores.fold_table_matches(saved, train, k):
            return saved.select("id", "fold")
    folds = sp.stratified_kfold(train, k=k, seeds=[seed]).select("id", "fold")
    target = stores._new_version(base)
    folds.write.parquet(target)
    return spark.read.parquet(target)


def tabular_tune_and_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified folds, a ten-setting boosted-tree search by mean fold AUC, refit per fold, records written."""
    train, test = train_test(spark, data_dir)
    out = run_dir(spark, "tabular_tune_and_record")
    folds = stratified_fold_store(spark, train, "tab_train")
    table, feats = tr.tabular_features(train, test)
    data = table.join(folds, "id", "left")
    data = tr.assemble(data, feats).cache()
    grid = [{"maxIter": it, "maxDepth": d} for it in (10, 25) for d in (2, 3, 4, 5, 6)]

    def run_trial(i: int) -> tuple:
        _, scores, _ = tr.cross_validate(data, lambda: GBTClassifier(
            labelCol="target", featuresCol="features", seed=42, stepSize=0.1, **grid[i]))
        return i, json.dumps(grid[i]), float(np.mean(scores)), [float(s) for s in scores]

    with ThreadPoolExecutor(len(grid)) as pool:
        trials = list(pool.map(run_trial, range(len(grid))))
    spark.createDataFrame(trials, "trial int, params string, cv_score double, fold_scores array<double>") \
        .write.parquet(out + "/trials")
    best = max(trials, key=lambda t: (t[2], -t[0]))
    params = json.loads(best[1])
    preds, fold_scores, pooled = tr.cross_validate(
        data, lambda: GBTClassifier(labelCol="target", featuresCol="features", seed=42, stepSize=0.1, **params))
    store_rows = preds.select(F.lit("tuned_gbt").alias("experiment"), "dataset", "id", "fold", "pred",
                              F.current_timestamp().alias("saved_at"))
    stores.write_prediction_store(store_rows, out + "/prediction_store")
    record = spark.createDataFrame([("tuned_gbt", "gbt", "auc", float(pooled), [float(s) for s in fold_scores],
                                     best[1])],
                                   "exp_name string, model_name string, metric string, cv_score double, "
                                   "fold_scores array<double>, params string")
    append_runs(record.withColumn("status", F.lit("COMPLETE")), stable_dir(spark, "training_runs"))
    stores.write_submission(preds.where(F.col("dataset") == "test").select("id", F.col("pred").alias("target")),
                            out + "/submission")
    return preds.select("id", "dataset", "fold", "pred")


def categorical_feature_build(spark: SparkSession, data_dir: str, keep: int = 25) -> DataFrame:
    """Encoded feature version: encoders and numeric features glued by id, constant and duplicate
    columns dropped, the top features by boosted-tree importance kept, and written."""
    from foldwise.operators import encoders as enc
    train, test = train_test(spark, data_dir)
    table, feats = tr.tabular_features(train, test)
    te = enc.oof_encode(enc.mod_folds(train, 5), test, [f"nom_{i}" for i in range(5, 10)],
                        enc.smoothed_mean(20.0), "te")
    te_wide = te.groupBy("id").pivot("column", [f"nom_{i}" for i in range(5, 10)]).agg(F.first("te"))
    te_cols = [f"nom_{i}_te" for i in range(5, 10)]
    te_wide = te_wide.select("id", *[F.col(f"nom_{i}").alias(f"nom_{i}_te") for i in range(5, 10)])
    glued = table.join(te_wide, "id", "left")
    cols = feats + te_cols
    var = {r["column"]: r["kept"] for r in selection.variance_filter(
        glued.where(F.col("dataset") == "oof"), cols, 0.001).collect()}
    cols = [c for c in cols if var[c]]
    dups = {c for c, _ in selection.duplicate_columns(glued, cols)}
    cols = [c for c in cols if c not in dups]
    trn = tr.assemble(glued.where(F.col("dataset") == "oof"), cols)
    g = GBTClassifier(labelCol="target", featuresCol="features", maxIter=30, maxDepth=4, seed=42).fit(trn) \
        .featureImportances.toArray()
    chosen = [c for _, c in sorted(zip(-g, cols))][:keep]
    out = glued.select("id", "dataset", "target", *chosen)
    path = run_dir(spark, "categorical_feature_build") + "/features"
    out.write.parquet(path)
    return spark.read.parquet(path)


def final_blend_submission(spark: SparkSession, data_dir: str, threshold: float = 0.98) -> DataFrame:
    """Rank stored models by oof AUC, prune near-duplicates by test correlation, blend with optimised weights.

    The log of saves is merged into the store once; later steps read one wide row per id made from that.
    """
    out = run_dir(spark, "final_blend_submission")
    stores.write_prediction_store(current(spark, data_dir), out + "/prediction_store")
    cur = spark.read.schema(SCHEMAS["predictions"]).parquet(out + "/prediction_store")
    labels = read_table(spark, data_dir, "tab_train").select("id", "target")
    oof = cut_lineage(wide_predictions(cur.where(F.col("dataset") == "oof")).join(labels, "id"))
    test = cut_lineage(wide_predictions(cur.where(F.col("dataset") == "test")))
    scored = oof.select("target", F.inline(F.array(*[
        F.struct(F.lit(e).alias("experiment"), F.col(e).alias("pred")) for e in EXPERIMENTS])))
    aucs = {r["experiment"]: r["auc"] for r in grouped_auc(scored, ["experiment"], "pred", "target").collect()}
    corr = en.pairwise_correlations(test.where(F.col("id").isNotNull()), EXPERIMENTS)
    kept = [e for e, _, k, _ in en.prune_correlated(aucs, corr, threshold) if k]
    weights = en.optimize_blend_weights(en.complete_rows(oof, kept), kept, n_random=300, seed=42)
    spark.createDataFrame([(e, w) for e, w, _ in weights], "experiment string, weight double") \
        .write.parquet(out + "/kept_models")

    def total(value) -> F.Column:
        """Sum of ``value(weight, pred)`` over the kept experiments that have a prediction."""
        return sum((F.when(F.col(e).isNotNull(), value(F.lit(float(w)), F.col(e))).otherwise(0.0) for e, w, _ in weights), F.lit(0.0))

    weight, count = total(lambda w, p: w), total(lambda w, p: F.lit(1.0))
    sub = test.where(count > 0).select("id", F.when(weight > 0, total(lambda w, p: w * p) / weight).otherwise(
        total(lambda w, p: p) / count).alias("target"))
    stores.write_submission(sub, out + "/submission")
    return sub


# ----------------------------------------------------------------------------- text classifiers

def _term_counts(data: DataFrame, words: str, out_col: str, lengths: tuple[int, ...], features: int = 1 << 18) -> DataFrame:
    """Add hashed counts of all runs of ``lengths`` items of the array ``words``."""
    runs = [NGram(n=n, inputCol=words, outputCol=f"_run{n}") for n in lengths]
    joined = PipelineModel(stages=runs).transform(data).withColumn("_terms", F.concat(*(f"_run{n}" for n in lengths)))
    return HashingTF(inputCol="_terms", outputCol=out_col, numFeatures=features).transform(joined).drop(
        "_terms", *(f"_run{n}" for n in lengths))


def _word_counts(data: DataFrame, text: str, features: int = 1 << 18) -> DataFrame:
    """Add ``word_tf``: hashed counts of words and word pairs."""
    words = RegexTokenizer(inputCol=text, outputCol="_words", pattern=r"\W+", minTokenLength=2).transform(data)
    return _term_counts(words, "_words", "word_tf", (1, 2), features).drop("_words")


class Checkpoint(Transformer):
    """Stores the rows, so that a learner's iterations don't carry the fitted feature stages before it.

    Column metadata goes too: an assembled vector describes each of its dimensions there, and every task would read that.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return cut_lineage(dataset.select(*(F.col(c).alias(c, metadata={}) for c in dataset.columns)))


def _text_cv(data: DataFrame, stages, features_col: str, k: int = 5, at_once: int | None = None):
    """Feature stages and logistic regression fitted per fold on counted terms; oof and fold-mean test preds."""
    make = lambda: Pipeline(stages=[*stages, Checkpoint(), LogisticRegression(labelCol="target", featuresCol=features_col,
                                                                               regParam=0.01, maxIter=100)])
    return tr.cross_validate(data, make, k, at_once=at_once)


def _posts_data(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = read_table(spark, data_dir, "posts")
    clean = tx.normalize_text(tx.expand_contractions(F.coalesce("text", F.lit(""))))
    return mod_folds(posts.select("id", F.col("target").cast("double").alias("target"), "text",
                                  clean.alias("clean")), 5).withColumn(
        "dataset", F.when(F.col("target").isNotNull(), "oof").otherwise("test"))


def disaster_post_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned posts -> word TF-IDF -> logistic regression, cross-validated; cleaned text and submission written."""
    out = run_dir(spark, "disaster_post_classifier")
    data = _posts_data(spark, data_dir)
    data.select("id", "clean").write.parquet(out + "/clean_posts")
    counted = _word_counts(data, "clean").select("id", "dataset", "fold", "target", "word_tf")
    preds, folds, pooled = _text_cv(counted, [IDF(inputCol="word_tf", outputCol="tfidf", minDocFreq=2)], "tfidf")
    res = preds.select("id", "dataset", "fold", "pred", F.when(F.col("pred") >= 0.5, 1).otherwise(0).alias("label"))
    stores.write_submission(res.where(F.col("dataset") == "test").select("id", F.col("label").alias("target")),
                            out + "/submission")
    return res


@F.udf(VectorUDT())
def _joined(*parts):
    """One sparse vector from several, without the description of each dimension that an assembled vector carries."""
    starts = np.cumsum([0, *map(len, parts)])
    sparse = [(p.indices, p.values) if isinstance(p, SparseVector) else (np.arange(len(p)), p.toArray()) for p in parts]
    return SparseVector(int(starts[-1]), np.concatenate([at + start for (at, _), start in zip(sparse, starts)]),
                        np.concatenate([values for _, values in sparse]))


class HybridWeights(Estimator):
    """Learns a factor for each dimension of ``raw``: TF-IDF for words and characters, 1 / deviation for statistics, 0.6 for word vectors.

    ``raw`` joins ``terms`` word counts, as many character counts, the statistics ``stats_raw`` and the word vector.
    Means are not taken off, as the intercept of a linear classifier does that.
    """

    def __init__(self, terms: int):
        super().__init__()
        self.terms = terms

    def _fit(self, dataset: DataFrame) -> Transformer:
        counted = IDF(inputCol="raw", outputCol="_weighed", minDocFreq=2).fit(dataset)
        factors = counted.idf.toArray().copy()
        factors[self.terms:2 * self.terms][np.array(counted.docFreq[self.terms:2 * self.terms]) < 3] = 0.0
        spread = dataset.select(Summarizer.std(F.col("stats_raw"))).first()[0].toArray()
        factors[2 * self.terms:] = 0.6
        factors[2 * self.terms:2 * self.terms + len(spread)] = np.divide(1.0, spread, out=np.zeros(len(spread)), where=spread > 0)
        return ElementwiseProduct(scalingVec=DenseVector(factors), inputCol="raw", outputCol="hybrid")


def hybrid_text_classifier(spark: SparkSession, data_dir: str, terms: int = 1 << 18) -> DataFrame:
    """Word and character TF-IDF, standardised text statistics and 0.6 x mean word vector, one classifier."""
    from foldwise.plans.texts import word_vectors
    data = _posts_data(spark, data_dir)
    stats = tx.text_statistics(F.col("text"))
    numeric = [n for n in stats if n != "spam_flag"]
    emb = vz.document_embedding(data.select("id", "text"), word_vectors(spark, data_dir), dim=50)
    data = data.select("*", *[stats[n].cast("double").alias(n) for n in numeric]) \
        .join(emb.select("id", array_to_vector("vec").alias("emb")), "id") \
        .withColumn("_chars", F.split(F.lower("text"), ""))
    counted = _term_counts(_word_counts(data, "clean", terms), "_chars", "char_tf", (3, 4, 5), terms)
    counted = Checkpoint().transform(tr.assemble(counted, numeric, "stats_raw").select(
        "id", "dataset", "fold", "target", "stats_raw", _joined("word_tf", "char_tf", "stats_raw", "emb").alias("raw")))
    preds, _, _ = _text_cv(counted, [HybridWeights(terms)], "hybrid", at_once=2)
    return preds.select("id", "dataset", "pred")


def toxic_comment_classifier(spark: SparkSession, data_dir: str, n_features: int = 1 << 16) -> DataFrame:
    """Per label: word and character TF-IDF scaled by the label's NB log-count ratio from the training
    folds, then logistic regression; per-label fold AUC and a six-column submission are written."""
    comments = read_table(spark, data_dir, "user_comments")
    labelled = F.lit(True)
    for c in LABEL_COLS:
        labelled = labelled & F.col(c).isNotNull()
    base = comments.select("id", F.lower(F.coalesce("comment_text", F.lit(""))).alias("text"),
                           *LABEL_COLS, labelled.alias("_lab"))
    ranks = rank_strings(base.where("_lab").select("id"), [], "id")
    base = base.join(ranks, "id", "left").withColumn(
        "fold", F.when(F.col("_lab"), F.pmod(F.col("rank0"), F.lit(5))).cast("int")) \
        .withColumn("dataset", F.when(F.col("_lab"), "oof").otherwise("test")).withColumn("chars", F.split("text", ""))
    feats = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tok", pattern=r"\W+", minTokenLength=2),
        HashingTF(inputCol="tok", outputCol="wtf", numFeatures=n_features),
        NGram(n=3, inputCol="chars", outputCol="c3"),
        HashingTF(inputCol="c3", outputCol="ctf", numFeatures=n_features),
        VectorAssembler(inputCols=["wtf", "ctf"], outputCol="tf"),
        IDF(inputCol="tf", outputCol="x", minDocFreq=2),
    ]).fit(base.where("_lab")).transform(base).select("id", "fold", "dataset", *LABEL_COLS, "x")
    feats = Checkpoint().transform(feats).cache()
    out = run_dir(spark, "toxic_comment_classifier")
    per_label, auc_rows = {}, []
    for label in LABEL_COLS:
        y = F.col(label).cast("double")
        oof_parts, test_parts = [], []
        for f in range(5):
            trn = feats.where((F.col("dataset") == "oof") & (F.col("fold") != f)).withColumn("target", y)
            sums = {int(r["target"]): r["s"] for r in trn.groupBy("target").agg(
                Summarizer.sum(F.col("x")).alias("s"), F.count(F.lit(1)).alias("n")).collect()}
            counts = {int(r["target"]): r["count"] for r in trn.groupBy("target").count().collect()}
            s1 = sums.get(1, DenseVector(np.zeros(2 * n_features))).toArray()
            s0 = sums.get(0, DenseVector(np.zeros(2 * n_features))).toArray()
            r = np.log(((s1 + 1) / (counts.get(1, 0) + 1)) / ((s0 + 1) / (counts.get(0, 0) + 1)))
            scale = ElementwiseProduct(scalingVec=DenseVector(r), inputCol="x", outputCol="features")
            model = LogisticRegression(labelCol="target", featuresCol="features", regParam=0.01, maxIter=50) \
                .fit(scale.transform(trn))
            val = scale.transform(feats.where((F.col("dataset") == "oof") & (F.col("fold") == f)).withColumn("target", y))
            pv = model.transform(val)
            oof_parts.append(pv.select("id", "fold", "target", tr.positive_probability(pv).alias("pred")))
            pt = model.transform(scale.transform(feats.where(F.col("dataset") == "test")))
            test_parts.append(pt.select("id", tr.positive_probability(pt).alias("pred")))
        oof = oof_parts[0]
        for p in oof_parts[1:]:
            oof = oof.unionByName(p)
        tests = test_parts[0]
        for p in test_parts[1:]:
            tests = tests.unionByName(p)
        oof = oof.cache()
        for row in grouped_auc(oof, ["fold"], "pred", "target").collect():
            auc_rows.append((label, row["fold"], row["auc"]))
        auc_rows.append((label, None, grouped_auc(oof, [], "pred", "target").first()["auc"]))
        per_label[label] = oof.select("id", F.lit("oof").alias("dataset"), F.col("pred").alias(label)).unionByName(
            tests.groupBy("id").agg(F.avg("pred").alias(label)).select("id", F.lit("test").alias("dataset"), label))
    aucs = spark.createDataFrame(auc_rows, "label string, fold int, auc double")
    pooled = [r[2] for r in auc_rows if r[1] is None and r[2] is not None]
    aucs.unionByName(spark.createDataFrame([("mean", None, float(np.mean(pooled)) if pooled else None)],
                                           "label string, fold int, auc double")).write.parquet(out + "/label_auc")
    res = per_label[LABEL_COLS[0]]
    for label in LABEL_COLS[1:]:
        res = res.join(per_label[label], ["id", "dataset"])
    res = res.select("id", "dataset", *LABEL_COLS)
    stores.write_submission(res.where(F.col("dataset") == "test").drop("dataset"), out + "/submission")
    return res
