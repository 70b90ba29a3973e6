"""Prepares a corpus for training: filters and cleans documents, then packs them into sequences.

Each stage works on all that the stage before it kept. ``run`` writes what a stage
returns to the shared folder and reads it back as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.common import stored, tokenizer_file
from foldwise.llm.decontamination import find_leaks
from foldwise.llm.line_dedup import dedup_lines, row_key
from foldwise.llm.packing import pack_documents
from foldwise.llm.quality_rules import quality_verdicts
from foldwise.llm.simhash import near_duplicates


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep; rows with equal ids are judged one by one."""
    return quality_verdicts(docs, with_row=True).where("kept").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one holds; one that loses all its words goes."""
    own = {name: f"_own_{name}" for name in docs.columns if name.lower() in ("n_lines", "n_dropped")}
    cleaned = dedup_lines(docs.withColumnsRenamed(own))
    left = cleaned.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    left = left.drop("n_lines", "n_dropped").withColumnsRenamed({new: name for name, new in own.items()})
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def with_key(docs: DataFrame) -> DataFrame:
    """Add ``_key``: the id (nulls last) and the identity of a row, so that rows that share an id stay apart."""
    return docs.withColumn("_key", F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", row_key().alias("row")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; of repeated rows one stays."""
    keyed = with_key(docs)
    groups = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"), shingle=4, most=4)
    first = groups.where("doc_id = component_id").select(F.col("doc_id.row").alias("_row")).distinct()
    kept = keyed.withColumn("_row", F.col("_key.row")).join(first, "_row")
    nth = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
    return kept.withColumn("_nth", nth).where("_nth = 1").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the test set in ``benchmark``."""
    keyed = with_key(docs)
    leaks = find_leaks(keyed.select(F.col("_key").alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaks = leaks.select(F.col("doc_id.row").alias("_row")).distinct()
    return keyed.withColumn("_row", F.col("_key.row")).join(leaks.hint("shuffle_hash"), "_row", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in sequences of at most 1,024 tokens, one row for each piece."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), end_id=0, length=1024)


STAGES = [
    ("quality_rules", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in the folder ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
