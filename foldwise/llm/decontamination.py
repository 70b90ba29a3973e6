"""Training passages that repeat or rework the items of a test set.

Word n-grams of the test items are seeds. A bit filter of bounded size picks the
places in the corpus where a seed may stand; only the passages around them leave
the scan. Equal passages are judged once, however many documents hold them.
Passages and items meet by a join on their seeds. An alignment that reaches the
limit leaves a certain number of an item's seeds whole, so pairs that share fewer
go unaligned, and none is lost by it however its edits are spread: items have seeds
so short that at least one is always left. Smith-Waterman alignment of words scores
the other pairs, so edited copies count in proportion to what is left of the item.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.bit_filters import bit_filter, chained, maybe_held
from foldwise.llm.common import stored, texts

WORDS = re.compile(r"\w+")
MOST_KNOWN = 400_000
#: Words in a seed, where an item is long enough for so many.
LONGEST_SEED = 3


class Words(dict):
    """Hashes of words, remembered for a bounded number of them."""

    def __missing__(self, word: str) -> int:
        from xxhash import xxh64_intdigest

        if len(self) > MOST_KNOWN:
            self.clear()
        found = self[word] = xxh64_intdigest(word.encode("utf-8", "replace"))
        return found

    def hashes(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def seed_rule(n_words: int, least: float) -> tuple[int, int]:
    """Words in the seeds of an item of ``n_words``, and how many seeds any copy that reaches ``least`` keeps.

    A copy with ``m`` matching words and ``e`` edits scores ``m - e``. Its edits cut
    the matching words into ``e + 1`` stretches at most, each of which lacks
    ``n - 1`` seeds of ``n`` words. The number left is smallest for the most edits.
    """
    edits = n_words - math.ceil(least * n_words - 1e-9)
    for n in range(LONGEST_SEED, 1, -1):
        if (kept := n_words - (n - 1) * (edits + 1)) >= 1:
            return n, kept
    return 1, 1


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment of two word sequences (1 a match, -1 an edit), and where it ends in the passage."""
    steps = np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        entered = np.maximum(row - 1, 0)
        entered[1:] = np.maximum(entered[1:], row[:-1] + np.where(passage == word, 1, -1))
        row = np.maximum.accumulate(entered + steps) - steps  # words of the passage that the item lacks
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax())
    return best, end


def find_seeds(items: DataFrame, least: float) -> DataFrame:
    """``seed``, ``item_id``, ``n_words``, ``size`` (words in the seed) and ``kept`` for each distinct seed of each item.

    A copy of the item that reaches ``least`` shares ``kept`` of its distinct seeds or more.
    """

    def seeded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Words()
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                words = WORDS.findall(text.lower())
                if len(words) > 1:
                    size, kept = seed_rule(len(words), least)
                    seeds = chained(known.hashes(words), size)
                    distinct = np.unique(seeds).view(np.int64).tolist()
                    kept = max(1, kept - (len(seeds) - len(distinct)))
                    rows += [(seed, item, len(words), size, kept) for seed in distinct]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)],
                                                 ["seed", "item_id", "n_words", "size", "kept"])

    source = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).where("item_id is not null")
    kind = source.schema["item_id"].dataType.simpleString()
    return source.mapInArrow(seeded, f"seed long, item_id {kind}, n_words long, size long, kept long").distinct()


def find_passages(docs: DataFrame, held: np.ndarray, sizes: list[int], margin: int) -> DataFrame:
    """``doc_id``, ``start`` (in words), ``words`` and ``seeds`` of each passage where the filter has seeds of these sizes.

    Places at most ``margin`` words apart share a passage, which reaches as far to both sides.
    """
    shared = docs.sparkSession.sparkContext.broadcast(held)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, table = Words(), shared.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                words = WORDS.findall(text.as_py().lower())
                hashes = known.hashes(words)
                ngrams = [chained(hashes, size) for size in sizes]
                hits = [maybe_held(table, x) for x in ngrams]
                at = np.concatenate([np.empty(0, np.int64), *hits])
                if len(at):
                    order = np.argsort(at)
                    at, seeds = at[order], np.concatenate([x[hit] for x, hit in zip(ngrams, hits, strict=True)])[order]
                    cuts = np.flatnonzero(np.diff(at) > margin) + 1
                    for run, own in zip(np.split(at, cuts), np.split(seeds, cuts), strict=True):
                        start = max(0, int(run[0]) - margin)
                        rows.append((doc_id, start, " ".join(words[start:int(run[-1]) + LONGEST_SEED + margin]),
                                     np.unique(own).view(np.int64)))
            if rows:
                doc_ids, starts, passages, seeds = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, batch["doc_id"].type), pa.array(starts, pa.int64()), pa.array(passages),
                     pa.array(seeds, pa.list_(pa.int64()))], ["doc_id", "start", "words", "seeds"])

    source = texts(docs)
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(scan, f"doc_id {kind}, start long, words string, seeds array<long>")


def find_leaks(docs: DataFrame, items: DataFrame, least: float = 0.6) -> DataFrame:
    """Documents that hold an item of ``items`` (``item_id``, ``text``): ``doc_id``, ``item_id``, ``score``, ``word_end``.

    ``score`` is the alignment score as a share of the item's words, 1 for an
    exact copy; pairs below ``least`` are left out. ``word_end`` is the number of
    words up to the end of the copy. One row for each document and item; repeated
    rows of a document count once. Null ids of documents are kept. Items without id
    or of fewer than two words match nothing: a single word is no passage.
    """
    seeds = stored(find_seeds(items, least), "seeds")
    n_seeds, longest, sizes = seeds.agg(F.count("*"), F.coalesce(F.max("n_words"), F.lit(0)), F.collect_set("size")).first()
    margin = math.ceil((2 - least) * longest)  # a copy that reaches the limit is no longer than that
    passages = find_passages(docs, bit_filter(seeds.select("seed"), n_seeds), sorted(sizes), margin)
    passages = stored(passages.withColumn("passage", F.xxhash64("words")), "passages")

    proposals = (passages.select("passage", F.explode("seeds").alias("seed")).distinct()
                 .join(seeds.select("seed", "item_id", "kept"), "seed").groupBy("passage", "item_id")
                 .agg(F.count("*").alias("shared"), F.max("kept").alias("kept")).where("shared >= kept").select("passage", "item_id"))
    wanted = (proposals.join(passages.select("passage", "words").dropDuplicates(["passage"]), "passage")
              .join(items.select("item_id", F.col("text").alias("item")).dropDuplicates(["item_id"]), "item_id"))

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Words()
        for batch in batches:
            kept, scores, ends, read = [], [], [], {}
            last, words = None, None
            for i, (item, passage) in enumerate(zip(batch["item"].to_pylist(), batch["words"].to_pylist(), strict=True)):
                if item not in read:
                    read[item] = known.hashes(WORDS.findall(item.lower()))
                if passage != last:
                    last, words = passage, known.hashes(passage.split(" "))
                item_words = read[item]
                if np.isin(item_words, words).sum() / len(item_words) < least:
                    continue
                best, end = align(item_words, words)
                if best / len(item_words) >= least:
                    kept.append(i)
                    scores.append(best / len(item_words))
                    ends.append(end)
            yield pa.RecordBatch.from_arrays(
                [batch["passage"].take(pa.array(kept, pa.int64())), batch["item_id"].take(pa.array(kept, pa.int64())),
                 pa.array(scores, pa.float64()), pa.array(ends, pa.int64())], ["passage", "item_id", "score", "end"])

    item_kind = wanted.schema["item_id"].dataType.simpleString()
    found = wanted.select("passage", "item_id", "words", "item").mapInArrow(
        scored, f"passage long, item_id {item_kind}, score double, end long")
    best = F.max(F.struct("score", (F.col("start") + F.col("end")).alias("word_end")))
    return passages.select("passage", "doc_id", "start").join(found, "passage").groupBy("doc_id", "item_id").agg(
        best.alias("best")).select("doc_id", "item_id", "best.*")
