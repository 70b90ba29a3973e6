"""Structured Streaming jobs over the modelling tables.

Each job reads its table as a file stream, processes the available data in
micro-batches (``foreachBatch``) with a checkpoint in the shared output
folder, and keeps an append-only log of batches. Results are recomputed from
the log, so they do not depend on arrival order or on how the stream is cut
into batches, and a replayed batch after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.session import is_folder
from foldwise.sources.tables import SCHEMAS, table_path
from foldwise.streaming.logs import append_batch, job_dirs, latest_by, read_log, read_touched, run_available


def _stream(spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 256 << 20) -> DataFrame:
    """New files of a table: the parts of its folder, or name*.parquet beside the other tables.

    A batch takes files up to ``batch_bytes``, at least one, so that many small files don't make many batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", batch_bytes)
    if is_folder(spark, table_path(data_dir, name)):
        return reader.parquet(table_path(data_dir, name))
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(data_dir.rstrip("/"))


def candles_from_bars(bars: DataFrame, width: int = 300) -> DataFrame:
    """Candle per (asset, window): open of the earliest bar, close of the latest, extremes, volume, bars."""
    w = bars.withColumn("window_start", F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(width)))
    return w.groupBy("asset_id", "window_start").agg(
        F.min_by("open", "timestamp").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "timestamp").alias("close"), F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"))


def bar_stream_candles(spark: SparkSession, data_dir: str, width: int = 300) -> DataFrame:
    """Five-minute candles per asset, maintained from a stream of bars (late and repeated bars absorbed).

    Each batch appends its distinct bars to the bar log; candles of the
    windows it touches are recomputed from the batches that hold bars of them and appended to
    the candle log, whose latest entry per (asset, window) is the current candle.
    """
    checkpoint, logs = job_dirs(spark, "bar_stream_candles", table_path(data_dir, "bars"))
    schema = "asset_id bigint, window_start bigint, open double, high double, low double, close double, " \
             "volume double, bars bigint, version bigint"
    window = {"window_start": F.col("timestamp") - F.pmod("timestamp", F.lit(width))}

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.dropDuplicates(["asset_id", "timestamp"]), logs + "/bars", batch_id)
        states = read_log(spark, logs + "/candles", schema)
        seen = read_touched(spark, logs + "/bars", SCHEMAS["bars"], batch_id, states, ["asset_id", "timestamp"],
                            ["asset_id", "window_start"], window)
        append_batch(candles_from_bars(seen, width).withColumn("version", F.lit(batch_id)), logs + "/candles", batch_id)

    run_available(_stream(spark, data_dir, "bars"), checkpoint, handle)
    return latest_by(read_log(spark, logs + "/candles", schema), ["asset_id", "window_start"], "version").select(
        "asset_id", "window_start", "open", "high", "low", "close", "volume", F.col("bars").cast("long"))


def essay_progress(events: DataFrame, pause_ms: int = 2000) -> DataFrame:
    """Per essay: distinct events, last event id, its word count, long pauses and typing span.

    Events are reduced in stretches of 4,096 event ids, so that a long essay is spread over
    many tasks; what is left to compare are the ends of neighbouring stretches.
    """
    stretch, essay = Window.partitionBy("id", "_stretch").orderBy("event_id"), Window.partitionBy("id").orderBy("_stretch")
    stretches = events.withColumn("_stretch", F.shiftright(F.col("event_id").cast("long"), 12)) \
        .withColumn("_up_before", F.lag("up_time").over(stretch)).groupBy("id", "_stretch").agg(
        F.count(F.lit(1)).alias("events"), F.max("event_id").alias("last_event_id"),
        F.max_by("word_count", "event_id").alias("words"),
        F.count_if(F.col("down_time") - F.col("_up_before") > pause_ms).alias("long_pauses"),
        F.min("down_time").alias("_start"), F.max("up_time").alias("_end"),
        F.min_by("down_time", "event_id").alias("_first_down"), F.max_by("up_time", "event_id").alias("_last_up"))
    pause_between = F.col("_first_down") - F.lag("_last_up").over(essay) > pause_ms
    return stretches.withColumn("_between", pause_between).groupBy("id").agg(
        F.sum("events").alias("events"), F.max("last_event_id").alias("last_event_id"),
        F.max_by("words", "last_event_id").alias("words"),
        (F.sum("long_pauses") + F.count_if("_between")).alias("long_pauses"),
        (F.max("_end") - F.min("_start")).alias("typing_ms"))


def keystroke_stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-essay progress from a stream of keystroke events (late and repeated events absorbed).

    The progress of the essays in a batch is worked out anew from the batches that hold events of them.
    """
    checkpoint, logs = job_dirs(spark, "keystroke_stream_progress", table_path(data_dir, "keystrokes"))
    out_schema = "id string, events bigint, last_event_id bigint, words bigint, long_pauses bigint, " \
                 "typing_ms bigint, version bigint"

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.dropDuplicates(["id", "event_id"]), logs + "/events", batch_id)
        states = read_log(spark, logs + "/progress", out_schema)
        seen = read_touched(spark, logs + "/events", SCHEMAS["keystrokes"], batch_id, states, ["id", "event_id"], ["id"])
        append_batch(essay_progress(seen).withColumn("version", F.lit(batch_id)), logs + "/progress", batch_id)

    run_available(_stream(spark, data_dir, "keystrokes"), checkpoint, handle)
    return latest_by(read_log(spark, logs + "/progress", out_schema), ["id"], "version").select(
        "id", F.col("events").cast("long"), "last_event_id", "words", F.col("long_pauses").cast("long"), "typing_ms")


def prediction_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed prediction saves into the store: the greatest saved_at wins per key."""
    checkpoint, logs = job_dirs(spark, "prediction_stream_upsert", table_path(data_dir, "predictions"))
    schema = SCHEMAS["predictions"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        best = latest_by(batch.dropDuplicates(), ["experiment", "dataset", "id"], "saved_at")
        append_batch(best, logs + "/saves", batch_id)

    run_available(_stream(spark, data_dir, "predictions"), checkpoint, handle)
    return latest_by(read_log(spark, logs + "/saves", schema), ["experiment", "dataset", "id"], "saved_at").select(
        "experiment", "dataset", "id", "fold", "pred", "saved_at")


def run_stream_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment family, completed runs and the best completed run so far, from a stream of run records."""
    checkpoint, logs = job_dirs(spark, "run_stream_best", table_path(data_dir, "runs"))
    schema = SCHEMAS["runs"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.dropDuplicates(["run_id"]), logs + "/runs", batch_id)

    run_available(_stream(spark, data_dir, "runs"), checkpoint, handle)
    runs = read_log(spark, logs + "/runs", schema).dropDuplicates(["run_id"])
    done = runs.where((F.upper(F.trim("status")) == "COMPLETE") & F.col("cv_score").isNotNull()).withColumn(
        "family", F.regexp_replace("exp_name", "_trial_[0-9]+$", ""))
    best = done.groupBy("family").agg(
        F.count(F.lit(1)).alias("completed"),
        F.max_by(F.struct("run_id", "cv_score", "started_at"),
                 F.struct("cv_score", (-F.unix_micros("started_at")).alias("_t"), (-F.col("run_id")).alias("_r")))
        .alias("_b"))
    return best.select("family", F.col("completed").cast("long"), F.col("_b.run_id").alias("best_run_id"),
                       F.col("_b.cv_score").alias("best_score"), F.col("_b.started_at").alias("best_started_at"))


# ----------------------------------------------------------------------------- SQL checks

BAR_STREAM_CANDLES_SQL = """
WITH b AS (SELECT DISTINCT * FROM bars), w AS (SELECT *, timestamp - timestamp % 300 AS window_start FROM b)
SELECT asset_id, window_start, arg_min(open, timestamp) AS open, MAX(high) AS high, MIN(low) AS low,
       arg_max(close, timestamp) AS close, SUM(volume) AS volume, COUNT(*) AS bars
FROM w GROUP BY asset_id, window_start
"""

KEYSTROKE_STREAM_PROGRESS_SQL = """
WITH l AS (SELECT *, LAG(up_time) OVER (PARTITION BY id ORDER BY event_id) AS prev_up FROM (SELECT DISTINCT * FROM keystrokes))
SELECT id, COUNT(*) AS events, MAX(event_id) AS last_event_id, arg_max(word_count, event_id) AS words,
       COUNT(*) FILTER (WHERE down_time - prev_up > 2000) AS long_pauses, MAX(up_time) - MIN(down_time) AS typing_ms
FROM l GROUP BY id
"""

PREDICTION_STREAM_UPSERT_SQL = """
SELECT experiment, dataset, id, fold, pred, saved_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY experiment, dataset, id ORDER BY saved_at DESC) AS rn
  FROM predictions) WHERE rn = 1
"""

RUN_STREAM_BEST_SQL = """
WITH r AS (SELECT DISTINCT * FROM runs),
d AS (SELECT *, regexp_replace(exp_name, '_trial_[0-9]+$', '') AS family FROM r
      WHERE upper(trim(status)) = 'COMPLETE' AND cv_score IS NOT NULL),
o AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY family ORDER BY cv_score DESC, started_at, run_id) AS rn,
             COUNT(*) OVER (PARTITION BY family) AS completed FROM d)
SELECT family, completed, run_id AS best_run_id, cv_score AS best_score, started_at AS best_started_at FROM o WHERE rn = 1
"""
