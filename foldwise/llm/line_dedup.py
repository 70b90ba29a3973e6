"""Exact deduplication of lines across documents.

Lines travel as hashes, never as text. Their hashes are range-partitioned and
sorted by document and position, so the first document that holds a line comes
first and every later line of the group can be marked as the rows stream by. A
line that very many documents share is first settled within slices of the
documents; only the first of each slice goes on to the second pass. What comes
back for each document is a compressed bitmap of the lines that it keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.common import LOWER, UPPER, WHITE, let, stored

#: Groups of documents in which a frequent line is settled first.
SLICES = 1024


def row_key() -> Column:
    """Identity of a row: repeated rows share it, rows that only share their id don't."""
    return F.xxhash64("doc_id", "text", F.col("text").isNull())


def line_key(line: Column) -> Column:
    """A line without white space at its ends, with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE)), UPPER, LOWER)


def line_bitmaps(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """``row`` (see ``row_key``) and ``keep`` for each row of ``docs`` that loses lines.

    Keys of at least ``least_chars`` code points that two or more documents hold
    stay only in the smallest ``doc_id`` (null counts as the largest; rows with
    equal ids are one document). ``keep`` lists (word, bits) by word: bit ``i`` of
    ``word`` is 0 where line ``64 * word + i`` goes. Words with all lines kept are
    left out.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = (docs.select("doc_id", row_key().alias("row"), F.posexplode(F.split(text, "\n", -1)).alias("at", "line"))
             .withColumn("key", line_key(F.col("line"))).where(F.length("key") >= least_chars)
             .select("doc_id", "row", "at", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"),
                     F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).alias("slice")))

    def later(rows: DataFrame, *key: str) -> DataFrame:
        """Mark the lines that an earlier document of their group holds."""
        spread = rows.repartitionByRange(*(c for c in key if c != "check"))
        order = Window.partitionBy(*key).orderBy(F.col("doc_id").asc_nulls_last(), "row", "at")
        return spread.withColumn("later", ~F.first("doc_id").over(order).eqNullSafe(F.col("doc_id")))

    first = later(stored(lines, "line-hashes"), "hash", "check", "slice")
    second = later(first.where("not later").drop("later"), "hash", "check")
    gone = first.where("later").select("row", "at").unionAll(second.where("later").select("row", "at"))
    words = gone.groupBy("row", F.expr("at div 64").cast("int").alias("word")).agg(
        F.bitwise_not(F.bit_or(F.expr("shiftleft(1L, at % 64)"))).alias("bits"))
    return words.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def keep_lines(lines: Column, keep: Column) -> Column:
    """The lines that the compressed bitmap ``keep`` leaves."""
    def spelled_out(words: Column) -> Column:
        before = F.concat(F.array(F.lit(-1)), F.transform(words, lambda x: x["word"]))
        return F.flatten(F.zip_with(words, F.slice(before, F.lit(1), F.size(words)), lambda x, last: F.concat(
            F.array_repeat(F.lit(-1).cast("long"), x["word"] - last - 1), F.array(x["bits"]))))

    return let(let(keep, spelled_out), lambda words: F.filter(lines, lambda _, i: F.getbit(
        F.coalesce(F.get(words, F.floor(i / 64).cast("int")), F.lit(-1).cast("long")), i % 64) == 1))


def dedup_lines(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """``docs`` without repeated lines, with ``n_lines`` (before) and ``n_dropped``.

    All columns and rows stay, repeated rows too. A null text counts as one empty
    line and stays null.
    """
    bitmaps = line_bitmaps(docs, least_chars).select(F.col("row").alias("_row"), F.col("keep").alias("_keep"))
    joined = docs.withColumn("_row", row_key()).join(bitmaps.hint("shuffle_hash"), "_row", "left")
    lines = F.split(F.coalesce(F.col("text"), F.lit("")), "\n", -1)
    left = F.when(F.col("_keep").isNotNull(), keep_lines(lines, F.col("_keep")))
    joined = joined.withColumn("_left", left).withColumn("n_lines", F.size(lines).cast("long"))
    return joined.withColumns({
        "n_dropped": F.coalesce(F.col("n_lines") - F.size("_left"), F.lit(0)).cast("long"),
        "text": F.when(F.col("_left").isNull(), F.col("text")).otherwise(F.array_join("_left", "\n")),
    }).drop("_row", "_keep", "_left")
