"""Jobs that apply each training-data operator to the whole ``documents`` table of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.common import tokenizer_file


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def span_digest(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_report(found: DataFrame, spans: str, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the base ``kinds``, the SHA-256 of their spans, and all spans."""
    def of(*wanted: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*wanted))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(span_digest(of(*kinds)), 256).alias("base_sha256"),
                        span_digest(F.col(spans)).alias("spans"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    from foldwise.llm.personal_data import learn_and_find

    return span_report(learn_and_find(documents(spark, sf_dir)), "spans", ("email", "ip", "card", "phone"))


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and all spans."""
    from foldwise.llm.secret_scan import find_secrets

    return span_report(find_secrets(documents(spark, sf_dir)), "findings", ("assign", "access", "hex"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Subword tokens of every document, and whether they pass 4,096."""
    from foldwise.llm.token_counts import count_tokens

    return count_tokens(documents(spark, sf_dir), tokenizer_file("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens, one row for each piece."""
    from foldwise.llm.packing import pack_documents

    packed = pack_documents(documents(spark, sf_dir), tokenizer_file("byte_bpe_50k.tiktoken"), end_id=0, length=1024)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents written to token-id files in order of their id and read back: place, length and checksum."""
    from foldwise.llm.plane_files import read_token_files, write_token_files

    return read_token_files(write_token_files(documents(spark, sf_dir), tokenizer_file("byte_bpe_50k.tiktoken"), end_id=2))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    from foldwise.llm.quality_rules import quality_verdicts

    return quality_verdicts(documents(spark, sf_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one holds: counts and the SHA-256 of what is left."""
    from foldwise.llm.line_dedup import dedup_lines

    return dedup_lines(documents(spark, sf_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    from foldwise.llm.simhash import near_duplicates as grouped

    return grouped(documents(spark, sf_dir), shingle=4, most=4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score of every document by a language model that learned from nine tenths of them."""
    from foldwise.llm.language_model import score, train

    docs = documents(spark, sf_dir)
    remainder = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10, F.lit(1))
    model = train(docs.where(remainder != 0))
    return score(docs, model).select(
        "doc_id", (remainder == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of the test set in ``benchmark``, exact or edited, with their score."""
    from foldwise.llm.decontamination import find_leaks

    return find_leaks(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability of every document to be toxic, learned from three quarters of the labelled ones."""
    from foldwise.llm.toxicity import fit_toxicity, score_toxicity

    docs, labels = documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    # texts are always dealt to their labels, so that the work grows evenly whatever the number of labels
    labels = labels.select("doc_id", "toxic").hint("shuffle_hash")
    model = fit_toxicity(docs.select("doc_id", "text").where(~held_out).join(labels, "doc_id"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of two to four words in each language."""
    from foldwise.llm.phrases import mine_phrases

    return mine_phrases(documents(spark, sf_dir))
