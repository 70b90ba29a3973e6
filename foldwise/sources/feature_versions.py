"""Named versions of feature tables, with one label table for all of them.

Each save of a version gets a numbered folder of its own, and the last complete
one is current. So readers never see half a version, a failed save changes
nothing, and an earlier save stays on disk until somebody clears it away.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from foldwise.session import list_dirs, path_exists


def _current(spark: SparkSession, folder: str) -> str | None:
    complete = [name for name in list_dirs(spark, folder) if path_exists(spark, f"{folder}/{name}/_SUCCESS")]
    return f"{folder}/{complete[-1]}" if complete else None


def _save(rows: DataFrame, folder: str) -> None:
    saves = list_dirs(rows.sparkSession, folder)
    number = 1 + int(saves[-1].split("-")[0]) if saves else 0
    rows.write.parquet(f"{folder}/{number:012d}-{uuid.uuid4().hex}")


def save_labels(labels: DataFrame, store: str) -> None:
    """Save ``labels``, one row per id, for all versions."""
    _save(labels, f"{store}/labels")


def save_version(features: DataFrame, store: str, name: str) -> None:
    """Save ``features``, one row per id, as version ``name``; it replaces an earlier one as a whole."""
    if not re.fullmatch(r"\w[\w.-]*", name):
        raise ValueError(f"{name!r} is no name for a version: use letters, digits, '_', '.' and '-'")
    _save(features, f"{store}/versions/{name}")


def list_versions(spark: SparkSession, store: str) -> list[str]:
    return [name for name in list_dirs(spark, f"{store}/versions") if _current(spark, f"{store}/versions/{name}")]


def load_versions(spark: SparkSession, store: str, names: Sequence[str], id_col: str = "id") -> DataFrame:
    """Labels and the features of all named versions, joined by id. Versions that share a column can't be joined."""
    known = list_versions(spark, store)
    if unknown := [name for name in names if name not in known]:
        raise KeyError(f"no version {', '.join(unknown)}; there are: {', '.join(known) or 'none'}")
    labels = _current(spark, f"{store}/labels")
    if labels is None:
        raise FileNotFoundError(f"no labels are saved in {store}")
    table = spark.read.parquet(labels)
    for name in names:
        features = spark.read.parquet(_current(spark, f"{store}/versions/{name}"))
        if shared := set(table.columns) & set(features.columns) - {id_col}:
            raise ValueError(f"version {name} repeats the columns {', '.join(sorted(shared))}")
        table = table.join(features, id_col)
    return table
