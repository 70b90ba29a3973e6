"""Toxic passages, and how likely each text is to be toxic as a whole.

A word's weight is the log-odds that labelled toxic rather than other texts hold
it. Its Dirichlet prior is what is known of the word's beginning, so inflected
and rare forms lean on their stem. The maximum-scoring segments of a text are its
toxic passages: one linear scan finds them all. Extreme-value statistics of the
segments in texts labelled clean tell how surprising the passages of a text are,
given its length, and a logistic curve turns that into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.common import stored, texts

WORDS = re.compile(r"[^\W_]+")
#: Lengths of the beginnings that are counted; a word's end is a letter of its own.
SHORTEST, LONGEST, END = 2, 8, "$"
#: A beginning counts if it makes up such a share of the words, which bounds the table of weights.
LEAST_SHARE = 5e-6
#: Weight of the prior in words, and the least log-odds of a toxic word; every other word scores -1.
PRIOR, LEAST_ODDS = 10.0, 1.0
MOST_KNOWN = 400_000


class ToxicityModel(NamedTuple):
    """``weights`` of beginnings of words, and the calibration.

    Clean texts hold ``rate`` segments for each word, whose scores fall off with
    ``decay``. The probability is the logistic function of ``intercept + slope * surprise``.
    """

    weights: dict[str, float]
    rate: float
    decay: float
    slope: float
    intercept: float


class WordScores(dict):
    """Score of each word by its longest known beginning, remembered for a bounded number of words."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) > MOST_KNOWN:
            self.clear()
        whole = (word + END)[:LONGEST]
        weight = next((self.weights[whole[:k]] for k in range(len(whole), SHORTEST - 1, -1) if whole[:k] in self.weights), 0.0)
        found = self[word] = weight if weight > LEAST_ODDS else -1.0
        return found


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal segments of a sequence of scores: first place, end and sum of each.

    No part of a segment has a larger sum, and none can grow without losing that.
    Each segment knows the last one before it that begins with a smaller running
    total, which keeps the scan linear.
    """
    total, found = np.append(0, np.cumsum(scores)), []  # before, after, first, end, link
    for at in np.flatnonzero(scores > 0).tolist():
        before, after, first, link = total[at], total[at + 1], at, len(found) - 1
        while True:
            while link >= 0 and found[link][0] >= before:
                link = found[link][4]
            if link < 0 or found[link][1] >= after:
                break
            before, _, first, _, further = found[link]
            del found[link:]
            link = further
        found.append((before, after, first, at + 1, link))
    return [(first, end, float(after - before)) for before, after, first, end, _ in found]


def surprise(scores: list[float], n_words: int, rate: float, decay: float) -> float:
    """How unlikely a clean text of ``n_words`` holds such segments, as log10, for the most telling number of them."""
    most = 0.0
    for r, score in enumerate(sorted(scores, reverse=True), 1):
        expected = max(n_words * rate * math.exp(-decay * (score - LEAST_ODDS)), 1e-300)
        if expected < r:  # the chance of r or more where so many are expected
            most = max(most, expected - r * math.log(expected) + math.lgamma(r + 1))
    return most / math.log(10)


def count_beginnings(labelled: DataFrame) -> DataFrame:
    """``start`` of words with ``toxic`` and ``clean``, the numbers of words of texts of each label that begin so."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                counts[label].update({(word + END)[:LONGEST] for word in WORDS.findall(text.lower())})
            if max(map(len, counts)) > MOST_KNOWN:
                yield from rows(*counts)
                counts = Counter(), Counter()
        yield from rows(*counts)

    def rows(clean: Counter, toxic: Counter) -> Iterator[pa.RecordBatch]:
        starts = [*clean.keys() | toxic.keys()]
        yield pa.RecordBatch.from_arrays([pa.array(starts, pa.string()), pa.array([toxic[x] for x in starts], pa.int64()),
                                          pa.array([clean[x] for x in starts], pa.int64())], ["start", "toxic", "clean"])

    longest = labelled.select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic")).mapInArrow(
        counted, "start string, toxic long, clean long").groupBy("start").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    shorter = F.explode(F.expr(f"transform(sequence({SHORTEST}, length(start)), k -> left(start, k))"))
    return longest.select(shorter.alias("start"), "toxic", "clean").groupBy("start").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def log_odds(counts: pa.Table) -> dict[str, float]:
    """Weights from counted beginnings; those that change nothing about their own beginning are left out."""
    rows = sorted(zip(*(counts[name].to_pylist() for name in ("start", "toxic", "clean")), strict=True), key=lambda row: len(row[0]))
    words = [[row[k] for row in rows if len(row[0]) == SHORTEST] for k in (1, 2)]
    total = sum(words[0]) + sum(words[1]) + 2
    usual = ((sum(words[0]) + 1) / total, (sum(words[1]) + 1) / total)
    shares, weights = {}, {}  # of toxic and of clean texts: next to 1, a share no longer tells the other
    for start, *seen in rows:
        before = shares.get(start[:-1], usual)
        share = shares[start] = tuple((n + PRIOR * x) / (sum(seen) + PRIOR) for n, x in zip(seen, before, strict=True))
        odds, odds_before = (math.log(x / y * usual[1] / usual[0]) for x, y in (share, before))
        if max(odds, odds_before) > LEAST_ODDS:
            weights[start] = odds
    return weights


def find_toxic_passages(docs: DataFrame, weights: dict[str, float], *keep: str) -> DataFrame:
    """``doc_id`` and columns to ``keep`` with ``n_words`` and ``passages`` (``first`` word, ``end``, ``score``) of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    passage = pa.struct([("first", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordScores(shared.value)
        for batch in batches:
            n_words, found = [], []
            for text in batch["text"]:
                words = WORDS.findall(text.as_py().lower())
                scores = np.fromiter(map(known.__getitem__, words), float, len(words))
                n_words.append(len(words))
                found.append([dict(zip(passage.names, x, strict=True)) for x in segments(scores)])
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in ("doc_id", *keep)), pa.array(n_words, pa.int64()),
                                              pa.array(found, pa.list_(passage))], ["doc_id", *keep, "n_words", "passages"])

    source = docs.select("doc_id", *keep, F.coalesce("text", F.lit("")).alias("text"))
    kinds = "".join(f"{name} {source.schema[name].dataType.simpleString()}, " for name in ("doc_id", *keep))
    return source.mapInArrow(scan, f"{kinds}n_words long, passages array<struct<first: long, end: long, score: double>>")


def with_surprise(found: DataFrame, rate: float, decay: float) -> DataFrame:
    """Add ``surprise`` to texts with their passages."""

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = batch["passages"].to_pylist()
            values = [surprise([x["score"] for x in own], n, rate, decay)
                      for own, n in zip(passages, batch["n_words"].to_pylist(), strict=True)]
            yield batch.append_column("surprise", pa.array(values, pa.float64()))

    fields = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in found.schema)
    return found.mapInArrow(judged, f"{fields}, surprise double")


def logistic_curve(x: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic regression, lightly drawn towards a flat curve at one half."""
    columns, beta = np.stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(beta @ columns, -30, 30)))
        slope = columns @ (weights * (labels - chance)) - 0.1 * beta
        step = np.linalg.solve((columns * weights * chance * (1 - chance)) @ columns.T + 0.1 * np.eye(2), slope)
        beta = beta + step / max(1, np.abs(step).max())
    return float(beta[0]), float(beta[1])


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` (0 or 1; other labels are left out); no other column is read.

    Weights come from two thirds of the texts, the calibration from the others;
    equal texts are on the same side. Without labelled texts every probability is one half.
    """
    known = labelled.where("toxic in (0, 1)").withColumn("text", F.coalesce("text", F.lit("")))
    held_back = F.pmod(F.xxhash64("text"), F.lit(3)) == 0
    counts = stored(count_beginnings(known.where(~held_back)), "word-beginnings")
    n_words = counts.where(F.length("start") == SHORTEST).agg(F.sum(F.col("toxic") + F.col("clean"))).first()[0] or 0
    weights = log_odds(counts.where(F.col("toxic") + F.col("clean") >= LEAST_SHARE * n_words).toArrow())

    found = stored(find_toxic_passages(known.where(held_back).withColumn("doc_id", F.lit(0)), weights, "toxic"), "toxic-passages")
    words, chance, excess = found.where("toxic = 0").agg(
        F.sum("n_words"), F.sum(F.size("passages")),
        F.sum(F.expr(f"aggregate(passages, 0D, (sum, x) -> sum + x.score - {LEAST_ODDS})"))).first()
    rate, decay = ((chance or 0) + 1) / ((words or 0) + 1), ((chance or 0) + 1) / ((excess or 0.0) + 1)
    seen = with_surprise(found, rate, decay).groupBy("toxic", F.round(F.log1p("surprise"), 2).alias("x")).count().toArrow()
    slope, intercept = logistic_curve(*(seen[name].to_numpy().astype(float) for name in ("x", "toxic", "count")))
    return ToxicityModel(weights, rate, decay, slope, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``n_words``, ``passages``, ``surprise`` and ``score`` (probability to be toxic) of every whole text.

    A null text counts as an empty one; repeated rows and null ids stay.
    """
    judged = with_surprise(find_toxic_passages(texts(docs), model.weights), model.rate, model.decay)
    return judged.withColumn("score", 1 / (1 + F.exp(-(F.log1p("surprise") * model.slope + model.intercept))))
