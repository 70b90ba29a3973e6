"""Typed readers for the modelling tables.

Each table has an explicit schema. ``read_table`` checks the Parquet footer
schema against it before any row is read (a missing column or a changed type
fails the job), then scans with the declared schema so Catalyst can prune
columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, D, S, I, TS = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TAB_FEATURES = (
    [(f"bin_{i}", L) for i in range(3)] + [("bin_3", S), ("bin_4", S)]
    + [(f"nom_{i}", S) for i in range(10)]
    + [("ord_0", L)] + [(f"ord_{i}", S) for i in range(1, 6)]
    + [("day", L), ("month", L)] + [(f"num_{i}", D) for i in range(10)]
)

SCHEMAS: dict[str, T.StructType] = {
    "keystrokes": _schema(
        ("id", S), ("event_id", L), ("down_time", L), ("up_time", L), ("action_time", L),
        ("activity", S), ("down_event", S), ("up_event", S), ("text_change", S),
        ("cursor_position", L), ("word_count", L)),
    "essay_scores": _schema(("id", S), ("score", D)),
    "bars": _schema(
        ("timestamp", L), ("asset_id", L), ("count", D), ("open", D), ("high", D), ("low", D),
        ("close", D), ("volume", D), ("vwap", D), ("target", D)),
    "assets": _schema(("asset_id", L), ("asset_name", S), ("weight", D)),
    "tab_train": _schema(("id", L), *TAB_FEATURES, ("target", L)),
    "tab_test": _schema(("id", L), *TAB_FEATURES),
    "posts": _schema(("id", L), ("keyword", S), ("location", S), ("text", S), ("target", L)),
    "user_comments": _schema(
        ("id", S), ("comment_text", S), ("toxic", L), ("severe_toxic", L), ("obscene", L),
        ("threat", L), ("insult", L), ("identity_hate", L)),
    "predictions": _schema(
        ("experiment", S), ("dataset", S), ("id", L), ("fold", I), ("pred", D), ("saved_at", TS)),
    "runs": _schema(
        ("run_id", L), ("exp_name", S), ("model_name", S), ("started_at", TS), ("status", S),
        ("metric", S), ("cv_score", D), ("fold_scores", T.ArrayType(D)), ("train_time_sec", D),
        ("best_iteration", L), ("num_samples", L), ("num_features", L), ("params", S)),
    "vector_lines": _schema(("line", S)),
    "lemma_map": _schema(("word", S), ("lemma", S)),
}

NUM_COLS = [f"num_{i}" for i in range(10)]
NOM_COLS = [f"nom_{i}" for i in range(10)]
HIGH_CARD_NOMS = [f"nom_{i}" for i in range(5, 10)]
LABEL_COLS = ["toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate"]
EXPERIMENTS = ["gbt_depth6", "gbt_depth8_te", "forest_500", "logreg_ohe", "nb_counts", "mlp_2x64"]


class SchemaMismatch(ValueError):
    """The stored table does not have the declared columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _normalise(dt: T.DataType) -> str:
    # Parquet timestamps with and without time zone both serve as instants here.
    s = dt.simpleString()
    return "timestamp" if s in ("timestamp", "timestamp_ntz") else s


def schema_differences(stored: T.StructType, expected: T.StructType) -> list[str]:
    """Human-readable differences between a stored and a declared schema."""
    have = {f.name: _normalise(f.dataType) for f in stored.fields}
    want = {f.name: _normalise(f.dataType) for f in expected.fields}
    issues = [f"missing column {n}" for n in want if n not in have]
    issues += [f"unexpected column {n}" for n in have if n not in want]
    issues += [f"column {n} is {have[n]}, expected {t}" for n, t in want.items()
               if n in have and have[n] != t]
    return issues


def validate_schema(spark: SparkSession, root: str, name: str) -> None:
    """Compare the footer schema with the declared one; raise on any difference."""
    stored = spark.read.parquet(table_path(root, name)).schema
    issues = schema_differences(stored, SCHEMAS[name])
    if issues:
        raise SchemaMismatch(f"{name}: " + "; ".join(issues))


def read_table(spark: SparkSession, root: str, name: str, validate: bool = True) -> DataFrame:
    """Read one table with its declared schema."""
    if name not in SCHEMAS:
        return spark.read.parquet(table_path(root, name))
    if validate:
        validate_schema(spark, root, name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def current_predictions(predictions: DataFrame) -> DataFrame:
    """One row per (experiment, dataset, id): the latest save wins, repeats count once.

    Rows equal in (experiment, dataset, id, saved_at) are copies, so the
    arg-max is well defined; a winning row with a null pred keeps the null.
    """
    return predictions.groupBy("experiment", "dataset", "id").agg(
        F.max_by(F.struct("fold", "pred"), "saved_at").alias("_w"),
        F.max("saved_at").alias("saved_at")
    ).select("experiment", "dataset", "id", F.col("_w.fold").alias("fold"),
             F.col("_w.pred").alias("pred"), "saved_at")


def scored_oof(spark: SparkSession, root: str) -> DataFrame:
    """Current out-of-fold predictions with a non-null pred, joined to the training label."""
    preds = current_predictions(read_table(spark, root, "predictions"))
    labels = read_table(spark, root, "tab_train").select("id", "target")
    return (preds.where((F.col("dataset") == "oof") & F.col("pred").isNotNull())
            .join(labels, "id", "inner")
            .select("experiment", "id", "fold", "pred", "target"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows count once."""
    return df.dropDuplicates()
