"""Stretches of a text that repeat with a period, such as a sentence copied over and over.

The words of a text get names for ever longer factors: a name for each word, then
one for each factor of 2, 4, 8, ... words, put together from the names of its
halves. Where a factor of B words comes back after q words, B/2 < q <= B, the
text repeats with period q there, and q is the smallest period. Such places
follow one another without a gap along a whole run, so each stretch of them is
one run, found once. A factor that stands only once can't be part of a longer
repetition and is given up, which leaves little to name after the first words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts named together.
MOST_TEXTS = 1_000
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def word_names(texts: list[list[bytes]]) -> np.ndarray:
    """A number for each word of all texts: equal for equal words of the same text only."""
    n_words, parts = sum(map(len, texts)), []
    numbers = defaultdict(count().__next__)
    for i, words in enumerate(texts):
        parts.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) + i * n_words)
    return np.concatenate(parts) if parts else np.empty(0, np.int64)


def find_runs(names: np.ndarray, least: int, repeats: int) -> np.ndarray:
    """``start``, ``length`` and ``period`` of each run in a sequence, one per row, in order of start and period.

    A run has its smallest period, is as long as it can be, and holds at least
    ``least`` places and ``repeats`` periods (3 or more: shorter ones can escape the factors).
    """
    found, at, size = [np.empty((0, 3), np.int64)], np.arange(len(names)), 1
    while len(at):
        if names.max() >= 2**62 // len(at):
            names = np.unique(names, return_inverse=True)[1]
        keys = np.sort(names * len(at) + np.arange(len(at)))  # much faster than to sort places by name
        ordered = keys // len(at)
        order, again = keys - ordered * len(at), np.diff(ordered) == 0
        gap = np.zeros(len(at), np.int64)  # to the next place of the same factor, 0 where there is none
        gap[order[:-1][again]] = np.diff(at[order])[again]

        here = np.flatnonzero((gap > size // 2) & (gap <= size))
        breaks = np.flatnonzero((np.diff(at[here]) != 1) | (np.diff(gap[here]) != 0)) + 1
        first, last = here[np.append(0, breaks)[:len(here)]], here[np.append(breaks, len(here))[:len(here)] - 1]
        period = gap[first]
        length = at[last] - at[first] + period + size
        kept = length >= np.maximum(least, repeats * period)
        found.append(np.stack([at[first], length, period], axis=1)[kept])

        # factors of twice the size, from two that stand more than once
        common = np.zeros(len(at), bool)
        common[order[:-1][again]] = common[order[1:][again]] = True
        number = np.empty(len(at), np.int64)
        number[order] = np.cumsum(np.append(0, ~again)[:len(at)])
        at, number = at[common], number[common]
        follower = np.searchsorted(at, at + size)
        whole = np.append(at, -1)[follower] == at + size
        names = number[whole] * (number.max(initial=0) + 1) + number[follower[whole]]
        at, size = at[whole], 2 * size
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, least: int = 24, repeats: int = 3) -> DataFrame:
    """Find the repeated runs of every text and keep one period of each.

    Words are what ASCII white space separates. Returns for each row ``doc_id``,
    ``n_words``, ``runs`` (``start``, ``length`` and ``period`` in words, by start
    and period), ``strongest`` (the run with the most repetitions, of equal ones the first;
    null without runs) and ``text``, the words left, joined by spaces. A word goes
    if it stands after the first period of any run. A null text counts as an empty
    one; repeated rows and null ids stay.
    """
    def collapsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, MOST_TEXTS) for b in batches for at in range(0, len(b), MOST_TEXTS)):
            texts = [text.split() for text in batch["text"].to_pylist()]
            starts = np.cumsum([0, *map(len, texts)])
            runs = find_runs(word_names(texts), least, repeats)
            cuts = np.searchsorted(runs[:, 0], starts)
            listed, strongest = [], []
            for i in range(len(texts)):
                own = (runs[cuts[i]:cuts[i + 1]] - [starts[i], 0, 0]).tolist()
                listed.append([dict(zip(RUN.names, run, strict=True)) for run in own])
                strongest.append(max(listed[-1], key=lambda run: Fraction(run["length"], run["period"]), default=None))
                if own:
                    change = np.zeros(len(texts[i]) + 1, np.int64)
                    for start, length, period in own:
                        change[start + period] += 1
                        change[start + length] -= 1
                    texts[i] = [texts[i][k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(starts)), pa.array(listed, pa.list_(RUN)), pa.array(strongest, RUN),
                 pa.array(map(b" ".join, texts), pa.binary())], ["doc_id", "n_words", "runs", "strongest", "text"])

    kind, run = docs.schema["doc_id"].dataType.simpleString(), "struct<start: long, length: long, period: long>"
    found = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")).mapInArrow(
        collapsed, f"doc_id {kind}, n_words long, runs array<{run}>, strongest {run}, text binary")
    return found.withColumn("text", F.col("text").cast("string"))
