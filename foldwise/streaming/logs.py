"""Append-only batch logs for streaming upserts.

Each micro-batch is written once under ``<log>/batch=<id>``; a replayed batch
(after a restart) finds its folder complete and is skipped, so replays never
double count. Readers reduce the log to the current state per key. Nothing is
deleted or overwritten, which keeps restarts and executor loss safe.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.session import list_dirs, path_exists, stable_dir


def job_dirs(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    """(checkpoint folder, log root) for a streaming job reading ``source``; stable across restarts."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    base = stable_dir(spark, "streams", job, tag)
    return base + "/checkpoint", base + "/logs"


def _complete_attempts(spark: SparkSession, log: str, batches: Collection[int] | None = None) -> list[str]:
    """One complete attempt folder per batch (the first in name order), of all batches or the given ones."""
    out = []
    for b in list_dirs(spark, log) if batches is None else [f"batch={i}" for i in sorted(batches)]:
        if not b.startswith("batch="):
            continue
        done = [a for a in list_dirs(spark, f"{log}/{b}") if path_exists(spark, f"{log}/{b}/{a}/_SUCCESS")]
        if done:
            out.append(f"{log}/{b}/{sorted(done)[0]}")
    return out


def append_batch(df: DataFrame, log: str, batch_id: int) -> bool:
    """Write one batch into the log unless a complete copy is already there; True when written.

    Every attempt writes its own folder, so an attempt cut short by a failure
    is simply ignored by readers and never has to be removed.
    """
    spark = df.sparkSession
    batch = f"{log}/batch={batch_id}"
    if any(path_exists(spark, f"{batch}/{a}/_SUCCESS") for a in list_dirs(spark, batch)):
        return False
    df.write.parquet(f"{batch}/attempt={uuid.uuid4().hex}")
    return True


def read_log(spark: SparkSession, log: str, schema, batches: Collection[int] | None = None) -> DataFrame:
    """The complete batches of a log, all or the given ones (empty with ``schema`` when none)."""
    paths = _complete_attempts(spark, log, batches) if path_exists(spark, log) else []
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_touched(spark: SparkSession, log: str, schema, batch_id: int, states: DataFrame, row_keys: Sequence[str],
                 keys: Sequence[str], derived: Mapping[str, Column] | None = None) -> DataFrame:
    """All distinct rows so far of the ``keys`` that a batch holds; rows with a null key are left out.

    ``states`` has ``keys`` and ``version``, the number of each batch that held rows of
    them, so only batches that share a key with this one are read. ``derived``
    gives keys that are no columns of the log.
    """
    def rows(batches: Collection[int]) -> DataFrame:
        return read_log(spark, log, schema, batches).withColumns(dict(derived or {})).dropna(subset=list(keys))

    own = rows([batch_id])
    touched = own.select(*keys).distinct()
    shared = states.where(F.col("version") < batch_id).join(touched, list(keys), "left_semi").select("version").distinct()
    earlier = [row["version"] for row in shared.collect()]  # one number for each batch
    if not earlier:
        return own
    return rows([*earlier, batch_id]).join(touched, list(keys), "left_semi").dropDuplicates(list(row_keys))


def run_available(stream: DataFrame, checkpoint: str, handle) -> None:
    """Process everything available now in micro-batches through ``handle(batch_df, batch_id)``."""
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def latest_by(df: DataFrame, keys, order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``."""
    cols = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*cols), order_col).alias("_r")).select(*keys, "_r.*")
