"""Readers for CSV files that are messy or differ from one another."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from foldwise.functions.prefix import prefix_sums
from foldwise.session import cut_lineage, list_names

ID_NAMES = ("id", "passengerid")


def read_records(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """The records of the CSV files at ``path``: ``file``, ``record`` (from 1, the header) and ``line``.

    A line break ends a record if an even number of quotes stands before it in the
    file. Quotes are counted in parts of the file first and added up, so many tasks
    read one large file.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.decode(F.col("value").cast("binary"), encoding).alias("line"))
    lines = cut_lineage(lines)  # fixes the order of lines
    quotes = lines.select("file", "block", "at", (F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))).alias("quotes"))
    order = ["block", "at"]
    begun = prefix_sums(quotes, ["file"], order, ["quotes"], bucket=F.col("block")).select(
        "file", *order, (F.col("quotes_before") % 2 == 0).cast("long").alias("begins"))
    numbered = prefix_sums(begun, ["file"], order, ["begins"], bucket=F.col("block")).select(
        "file", *order, (F.col("begins_before") + F.col("begins")).alias("record"))
    parts = lines.join(numbered, ["file", *order]).groupBy("file", "record").agg(
        F.array_sort(F.collect_list(F.struct(*order, "line"))).alias("lines"))  # the lines of one record
    return parts.select("file", "record", F.regexp_replace(F.array_join("lines.line", "\n"), "\r$", "").alias("line"))


def read_csv_lenient(spark: SparkSession, path: str, fields: Sequence[str], names: Mapping[str, str],
                     encoding: str = "ISO-8859-1") -> DataFrame:
    """Records with exactly the ``fields`` of the header, of which those in ``names`` are kept under a new name.

    Records with more or fewer fields are skipped. Texts come back as they were
    written: white space, backslashes and line breaks stay, and an empty field is
    an empty text. Doubled quotes stand for one. Equal records stay separate rows.
    """
    places = [f"_{i}" for i in range(len(fields))]
    schema = ", ".join(f"{place} string" for place in places) + ", _bad string"
    # an unquoted empty field counts as null in Spark, so null gets a mark that no file holds
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_bad", "escape": '"', "nullValue": "\x00null",
               "multiLine": "true", "lineSep": "\n", "maxCharsPerColumn": "-1"}
    read = read_records(spark, path, encoding).where("record > 1").select(F.from_csv("line", schema, options).alias("_row"), "line")
    good = read.where("_row._bad is null")
    return good.select(*(F.coalesce(F.col(f"_row.{places[list(fields).index(old)]}"), F.lit("")).alias(new)
                         for old, new in names.items()))


def prediction_columns(found: DataFrame, name: str) -> tuple[str, str]:
    """The id column (by its name, else the first) and the only other numeric one."""
    id_col = next((c for c in found.columns if c.lower() in ID_NAMES), found.columns[0])
    numeric = [field.name for field in found.schema if isinstance(field.dataType, NumericType) and field.name != id_col]
    if len(numeric) != 1:
        raise ValueError(f"{name}: {len(numeric)} prediction columns {numeric}, expected one")
    return id_col, numeric[0]


def read_prediction_files(spark: SparkSession, folder: str) -> DataFrame:
    """All prediction files of a folder by id: ``id`` and one column for each ``<name>.csv`` (a file or a folder of parts).

    Headers may differ in names and order. A file without a single prediction
    column stops the job and is named. Where a file repeats an id, the larger
    prediction counts.
    """
    parts, names = [], [name for name in list_names(spark, folder) if name.endswith(".csv")]
    for name in names:
        found = spark.read.options(header=True, inferSchema=True).csv(f"{folder}/{name}")
        id_col, value = prediction_columns(found, name)
        parts.append(found.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.lit(name.removesuffix(".csv")).alias("file"),
                                  F.col(f"`{value}`").cast("double").alias("pred")))
    if not parts:
        raise ValueError(f"{folder}: no prediction files")
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionAll(part)
    return rows.where("id is not null").groupBy("id").pivot("file", [name.removesuffix(".csv") for name in names]).agg(F.max("pred"))
