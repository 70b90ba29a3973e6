"""Phrases whose words stand together more often than their parts would suggest.

Texts are cut by prefix-free parsing: where a word of certain content stands, one
chunk ends and the next begins, so that equal passages fall into equal chunks
wherever they stand. Each chunk runs a few words into the next one, and a phrase
belongs to the chunk that holds its first word. Phrases are then counted once in
each distinct chunk, times the chunk's frequency. Longer phrases are counted only
where both their shorter parts are frequent; a bit filter of bounded size tells
where that may be so, and the exact count follows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.topk import first_k
from foldwise.llm.bit_filters import bit_filter, chained, maybe_held
from foldwise.llm.common import stored

BREAKS = re.compile(rb"[.,;:!?\n-\r]")
MOST_KNOWN = 400_000
#: One word in so many begins a chunk.
CHUNK_WORDS = 16
#: Chunks counted together.
MOST_CHUNKS = 50_000


class ChunkStarts(dict):
    """Whether a word begins a chunk, remembered for a bounded number of words."""

    def __missing__(self, word: bytes) -> bool:
        if len(self) > MOST_KNOWN:
            self.clear()
        found = self[word] = crc32(word) % CHUNK_WORDS == 0
        return found


def parse(docs: DataFrame, overlap: int) -> DataFrame:
    """The distinct chunks of all texts: ``lang``, ``own`` (words that are not overlap), ``chunk`` and ``times``."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = ChunkStarts()
        for batch in batches:
            for at in range(0, len(batch), 1_000):
                rows, own, chunks = [], [], []
                for row, text in enumerate(batch["text"].slice(at, 1_000).to_pylist(), at):
                    for piece in BREAKS.split(text.lower()):  # of bytes: A-Z only
                        words = piece.split()
                        first = 0
                        for i, begins in enumerate(map(starts.__getitem__, words)):
                            if begins and i:
                                rows.append(row)
                                own.append(i - first)
                                chunks.append(b" ".join(words[first:i + overlap]))
                                first = i
                        if words:
                            rows.append(row)
                            own.append(len(words) - first)
                            chunks.append(b" ".join(words[first:]))
                yield pa.RecordBatch.from_arrays(
                    [batch["lang"].take(pa.array(rows, pa.int64())), pa.array(own, pa.int32()), pa.array(chunks, pa.binary())],
                    ["lang", "own", "chunk"])

    texts = docs.select(F.coalesce(F.col("lang"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    chunks = texts.mapInArrow(cut, "lang string, own int, chunk binary")
    return chunks.groupBy("lang", "own", "chunk").agg(F.count("*").alias("times"))


def blocks(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches joined into tables of about ``rows`` rows."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def word_hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


def count_phrases(chunks: DataFrame, n: int, held: np.ndarray | None) -> DataFrame:
    """``lang``, ``phrase`` and ``f`` (occurrences) of phrases of ``n`` words whose shorter parts the filter ``held`` may hold."""
    shared = chunks.sparkSession.sparkContext.broadcast(held)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, MOST_CHUNKS):
            lists = pc.split_pattern(block["chunk"].combine_chunks().cast(pa.large_binary()), b" ")
            offsets = lists.offsets.to_numpy()
            words = lists.flatten().dictionary_encode()
            langs = block["lang"].combine_chunks().dictionary_encode()
            word, lengths = words.indices.to_numpy().astype(np.int64), np.diff(offsets)
            place = np.arange(len(word)) - np.repeat(offsets[:-1] - offsets[0], lengths)
            at = np.flatnonzero((place < np.repeat(block["own"].to_numpy(), lengths)) & (place + n <= np.repeat(lengths, lengths)))
            lang = np.repeat(langs.indices.to_numpy().astype(np.int64), lengths)
            if n > 1:
                parts = chained(word_hashes(words.dictionary)[word], n - 1) ^ word_hashes(langs.dictionary)[lang[:len(word) - n + 2]]
                frequent = np.zeros(len(parts), bool)
                frequent[maybe_held(shared.value, parts)] = True
                at = at[frequent[at] & frequent[at + 1]]
            key = lang[at]
            for k in range(n):
                if k > 1:  # keep the numbers small
                    key = np.unique(key, return_inverse=True)[1]
                key = key * len(words.dictionary) + word[at + k]
            _, first, back = np.unique(key, return_index=True, return_inverse=True)
            times = np.repeat(block["times"].to_numpy(), lengths)[at]
            f = np.zeros(len(first), np.int64)
            np.add.at(f, back, times)
            at = at[first]
            phrase = [words.dictionary.take(pa.array(word[at + k])) for k in range(n)]
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(lang[at])),
                 pc.binary_join_element_wise(*phrase, pa.scalar(b" ", pa.large_binary())).cast(pa.binary()), pa.array(f)],
                ["lang", "phrase", "f"])

    return chunks.mapInArrow(counted, "lang string, phrase binary, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def phrase_filter(phrases: DataFrame) -> np.ndarray:
    """A bit filter of frequent phrases (``lang``, ``phrase``)."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                words = pc.split_pattern(batch["phrase"], b" ")
                n = len(words.flatten()) // len(batch)
                whole = chained(word_hashes(words.flatten()), n)[::n] ^ word_hashes(batch["lang"])
                yield pa.RecordBatch.from_arrays([pa.array(whole.view(np.int64))], ["hash"])

    return bit_filter(phrases.select("lang", "phrase").mapInArrow(hashed, "hash long"), phrases.count(), bits_each=16)


def mine_phrases(docs: DataFrame, longest: int = 4, least: int = 30, share: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, by how firmly their words belong together.

    A phrase counts if it occurs ``least`` times or more; no punctuation or line
    break stands inside it. Its score is ``floor(2000000 * a / (l + r))``, from its
    occurrences ``a`` and those of its two parts at the weakest cut. A phrase goes
    if a longer one holds it in at least ``share`` percent of its occurrences. Returns
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``. A null language is ``und``, a null text has no words;
    repeated rows count each time.
    """
    chunks = stored(parse(docs, longest - 1), "chunks")
    levels, held = [], None
    for n in range(1, longest + 1):
        frequent = stored(count_phrases(chunks, n, held).where(F.col("f") >= least), f"phrases-{n}")
        levels.append(frequent.select("lang", F.col("phrase").cast("string").alias("phrase"), "f", F.lit(n).alias("size")))
        if n < longest:
            held = phrase_filter(frequent)
    known = reduce(DataFrame.unionAll, levels)
    phrases = known.where("size > 1")

    def words(first: str, size: str) -> str:
        return f"array_join(slice(split(phrase, ' '), {first}, {size}), ' ')"

    cuts = phrases.select("*", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).withColumns(
        {"first": F.expr(words("1", "k")), "rest": F.expr(words("k + 1", "size - k"))})
    cuts = (cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
            .join(known.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
            .withColumn("score", F.expr("(2000000 * cast(f as decimal(28, 0))) div (l + r)")))
    scored = cuts.groupBy("lang", "phrase", F.col("f").alias("a")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inside = (phrases.where("size > 2").select("*", F.explode(F.expr("sequence(2, size - 1)")).alias("k"))
              .select("*", F.explode(F.expr("sequence(1, size - k + 1)")).alias("at"))
              .groupBy("lang", F.expr(words("at", "k")).alias("phrase")).agg(F.max("f").alias("longer")))
    whole = scored.join(inside, ["lang", "phrase"], "left").where(
        f"longer is null or 100 * cast(longer as decimal(28, 0)) < {share} * cast(a as decimal(28, 0))")
    ranked = first_k(whole.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), "lang",
                     [F.col("score").desc(), F.col("a").desc(), "phrase"], top)
    n_words = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    return ranked.join(n_words, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
