"""Interpolated modified Kneser-Ney bigram model, counted in Spark and memory-mapped for scoring.

Words are known by a 64-bit hash. The vocabulary is a sorted array of hashes in
range-partitioned files; a word's number is its place there, and a bigram is the
number ``context * (vocabulary + 1) + word`` in sorted files of its own. Counts
travel as compressed sorted arrays that each block of documents has summed first.
A frequent context is split by the word that follows. Workers map the files and
search them with sorted queries, so they hold none of the model in memory of
their own.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.common import shared_folder, stored
from foldwise.llm.shared_files import filesystem, map_arrays, write_arrays

#: White space is never a word, so it can stand for the end of a text.
END = b"\n"
MOST_KNOWN = 400_000
#: Texts scored at a time.
MOST_SCORED = 2_000


class WordHashes(dict):
    """64-bit hash of each word, remembered for a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest

        if len(self) > MOST_KNOWN:
            self.clear()
        found = self[word] = xxh64_intdigest(word)
        return found

    def tokens(self, block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all tokens of a block of texts, each closed by the end token, and where texts start."""
        texts = []
        for text in block:
            words = (text.as_py() or b"").lower().split()  # of bytes: A-Z and ASCII white space only
            words.append(END)
            texts.append(np.fromiter(map(self.__getitem__, words), np.uint64, len(words)))
        starts = np.cumsum([0, *map(len, texts)])[:-1]
        return np.concatenate(texts), starts


def pack(keys: np.ndarray, *columns: np.ndarray) -> bytes:
    """Sorted ``keys`` and columns beside them as compressed byte planes."""
    from zstandard import ZstdCompressor

    steps = np.diff(keys.astype(np.uint64), prepend=np.uint64(0))
    planes = [np.ascontiguousarray(c.astype(np.uint64).view(np.uint8).reshape(-1, 8).T) for c in (steps, *columns)]
    return ZstdCompressor(level=1).compress(np.stack(planes).tobytes())


def unpack(data: bytes, columns: int) -> np.ndarray:
    """Keys and ``columns`` columns, one per row of the result."""
    from zstandard import ZstdDecompressor

    planes = np.frombuffer(ZstdDecompressor().decompress(data), np.uint8).reshape(columns + 1, 8, -1)
    values = planes.transpose(0, 2, 1).copy().view(np.uint64)[..., 0]  # a copy even of one key, to be written to
    values[0] = np.cumsum(values[0], dtype=np.uint64)
    return values


def summed(blocks: list[np.ndarray]) -> np.ndarray:
    """The blocks' distinct keys in order, with the sums of their columns."""
    values = np.concatenate(blocks, axis=1)
    values = values[:, np.argsort(values[0], kind="stable")]
    first = np.flatnonzero(np.diff(values[0], prepend=~values[0, :1]))
    return np.vstack([values[0, first], np.add.reduceat(values[1:], first, axis=1)])


def merged(parts: DataFrame, columns: int, finish: Callable[[int, np.ndarray], Iterator[dict]], schema: str) -> DataFrame:
    """Sum the packed arrays (``part``, ``data``) of each part and hand them to ``finish``."""

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, blocks = None, []
        rows = chain.from_iterable(zip(b["part"].to_pylist(), b["data"], strict=True) for b in batches)
        for part, data in chain(rows, [(None, None)]):
            if part != now or len(blocks) == 16:  # sum as blocks come, so that repeated keys don't pile up
                blocks = [summed(blocks)] if blocks else []
            if part != now:
                if blocks:
                    yield pa.RecordBatch.from_pylist(list(finish(now, blocks[0])), to_arrow(schema))
                now, blocks = part, []
            if data is not None:
                blocks.append(unpack(data.as_py(), columns))

    return parts.repartition("part").sortWithinPartitions("part").mapInArrow(merge, schema)


def to_arrow(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])


class Shards(NamedTuple):
    """Sorted arrays in files: ``bounds`` are the first keys of all files but the first."""

    bounds: np.ndarray
    files: list[tuple[str, int, int]]
    kinds: tuple[str, ...]

    def open(self) -> list[list[np.ndarray]]:
        return [map_arrays(path, length, *self.kinds) for path, length, _ in self.files]

    def find(self, opened: list[list[np.ndarray]], keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """For sorted ``keys``: the place among all keys (-1: not there), and the columns (0: not there)."""
        places = np.full(len(keys), -1, np.int64)
        columns = [np.zeros(len(keys), kind) for kind in self.kinds[1:]]
        cuts = np.searchsorted(keys, self.bounds).tolist()
        for (stored_keys, *stored_columns), (_, length, before), a, b in zip(
                opened, self.files, [0, *cuts], [*cuts, len(keys)], strict=True):
            if a == b or not length:
                continue
            at = np.minimum(np.searchsorted(stored_keys, keys[a:b]), length - 1)
            hit = np.flatnonzero(stored_keys[at] == keys[a:b])
            places[a + hit] = before + at[hit]
            for column, known in zip(columns, stored_columns, strict=True):
                column[a + hit] = known[at[hit]]
        return places, columns


def shards(rows: list, bounds: np.ndarray, kinds: tuple[str, ...]) -> Shards:
    """Files by part (a part without rows has none) with the number of keys before each."""
    by_part, files, before = {row["part"]: row for row in rows}, [], 0
    for part in range(len(bounds) + 1):
        path, length = (by_part[part]["path"], by_part[part]["n"]) if part in by_part else ("", 0)
        files.append((path, length, before))
        before += length
    return Shards(bounds, files, kinds)


def in_parts(keys: np.ndarray, bounds: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Sorted keys and their columns, packed for each part that they fall into."""
    cuts = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
    for part, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
        if a < b:
            yield part, pack(keys[a:b], *(c[a:b] for c in columns))


def batch_of(rows: Iterable[tuple[int, bytes]]) -> pa.RecordBatch:
    parts, data = [*zip(*rows, strict=True)] or ((), ())
    return pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array(data, pa.binary())], ["part", "data"])


def discounts(n: list[int]) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and more, from the numbers of keys counted 1 to 4 times."""
    if min(n) == 0:  # too little text to estimate them
        return np.array([0.0, 0.5, 0.75, 0.9])
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3))])


def counted(values: np.ndarray) -> list[int]:
    """How many values are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(values, 5).astype(np.int64), minlength=6)[1:5].tolist()


class BigramModel(NamedTuple):
    """Where the model's files are, and its totals.

    ``words`` has each word's hash, count, number of different words before it and
    back-off weight; ``bigrams`` has keys and counts. ``spare`` is what the word
    discounts take, to be shared by all words and one unknown word.
    """

    words: Shards
    bigrams: Shards
    n_tokens: int
    n_words: int
    n_bigrams: int
    n_texts: int
    start_weight: float
    bigram_discounts: np.ndarray
    word_discounts: np.ndarray
    spare: float


def train(docs: DataFrame, folder: str | None = None) -> BigramModel:
    """Count ``text`` of all ``docs`` and write the model's files to a shared folder.

    The driver holds a few numbers for each file. A null or empty text counts as
    an end token alone; repeated rows count each time.
    """
    spark = docs.sparkSession
    folder = folder or shared_folder(spark, "language-model")
    store, inner = filesystem(folder)
    store.create_dir(inner, recursive=True)
    blocks = docs.select(F.col("text").cast("binary").alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hash_bounds = np.array([2**64 * i // parts for i in range(1, parts)], np.uint64)

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            if len(batch):
                distinct, counts = np.unique(hashes.tokens(batch["text"])[0], return_counts=True)
                yield batch_of(in_parts(distinct, hash_bounds, counts))

    def save_words(part: int, values: np.ndarray) -> Iterator[dict]:
        path = f"{folder}/{uuid.uuid4().hex}"
        write_arrays(path, values[0], values[1])
        often = np.argsort(values[1])[-64:][::-1]
        yield {"part": part, "path": path, "n": values.shape[1], "total": int(values[1].sum()),
               "often": often.tolist(), "counts": values[1][often].tolist()}

    rows = stored(merged(blocks.mapInArrow(count_words, "part long, data binary"), 1, save_words,
                         "part long, path string, n long, total long, often array<long>, counts array<long>"), "words").collect()
    words = shards(rows, hash_bounds, ("u8", "u8"))
    n_words, n_tokens = sum(row["n"] for row in rows), sum(row["total"] for row in rows)
    width, start = n_words + 1, n_words  # the start of a text is a context with a number of its own

    # parts of equal numbers of contexts; a context with more tokens than a part should have is split by the next word
    cuts = {width * i // parts * width for i in range(1, parts)}
    n_texts = docs.count()
    frequent = [(words.files[row["part"]][2] + i, n) for row in rows for i, n in zip(row["often"], row["counts"], strict=True)]
    for word, n in [*frequent, (start, n_texts)]:
        if (pieces := n * parts // max(1, n_tokens)) >= 1:
            cuts |= {word * width + width * i // (pieces + 1) for i in range(pieces + 2)}
    bounds = np.array(sorted(c for c in cuts if 0 < c < width * width), np.uint64)

    def count_bigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, opened = WordHashes(), words.open()
        for batch in batches:
            if len(batch):
                tokens, starts = hashes.tokens(batch["text"])
                distinct, back = np.unique(tokens, return_inverse=True)
                keys, counts = np.unique(bigram_keys(words.find(opened, distinct)[0][back], starts, n_words), return_counts=True)
                yield batch_of(in_parts(keys, bounds, counts))

    word_bounds = np.array([before for _, _, before in words.files[1:]], np.uint64)

    def save_bigrams(part: int, values: np.ndarray) -> Iterator[dict]:
        path = f"{folder}/{uuid.uuid4().hex}"
        write_arrays(path, values[0], values[1].astype(np.uint32))
        context, word = np.divmod(values[0], np.uint64(width))
        one = np.ones(len(word), np.uint64)
        zero = np.zeros_like(one)
        ranks = [values[1] == 1, values[1] == 2, values[1] >= 3]
        sides = summed([np.stack([word, one, zero, zero, zero]), np.stack([context, zero, *(r.astype(np.uint64) for r in ranks)])])
        yield {"part": part, "path": path, "n": values.shape[1], "seen": counted(values[1]), "data": None}
        for to, data in in_parts(sides[0], word_bounds, *sides[1:]):
            yield {"part": to, "path": None, "n": None, "seen": None, "data": data}

    both = stored(merged(blocks.mapInArrow(count_bigrams, "part long, data binary"), 1, save_bigrams,
                         "part long, path string, n long, seen array<long>, data binary"), "bigrams")
    rows = both.where("path is not null").select("part", "path", "n", "seen").collect()
    bigrams = shards(rows, bounds, ("u8", "u4"))
    less = discounts([sum(row["seen"][k] for row in rows) for k in range(4)])

    def save_sides(part: int, values: np.ndarray) -> Iterator[dict]:
        hashes, counts = map_arrays(words.files[part][0], words.files[part][1], "u8", "u8")
        before, length = words.files[part][2], len(hashes)
        sides = np.zeros((4, length + 1))  # the start of a text comes after the last word
        sides[:, values[0].astype(np.int64) - before] = values[1:]
        weight = less[1:] @ sides[1:]
        path = f"{folder}/{uuid.uuid4().hex}"
        write_arrays(path, hashes, counts, sides[0, :length].astype(np.uint32), (weight[:length] / np.maximum(counts, 1)).astype(np.float32))
        yield {"part": part, "path": path, "n": length, "seen": counted(sides[0, :length]), "start": int(1e6 * weight[length])}

    rows = stored(merged(both.where("data is not null").select("part", "data"), 4, save_sides,
                         "part long, path string, n long, seen array<long>, start long"), "word-sides").collect()
    seen = [sum(row["seen"][k] for row in rows) for k in range(4)]
    taken = discounts(seen)
    return BigramModel(
        words=shards(rows, hash_bounds, ("u8", "u8", "u4", "f4")), bigrams=bigrams, n_tokens=n_tokens, n_words=n_words,
        n_bigrams=sum(n for _, n, _ in bigrams.files), n_texts=n_texts,
        start_weight=sum(row["start"] for row in rows) / 1e6 / max(1, n_texts), bigram_discounts=less, word_discounts=taken,
        spare=float(taken[1:] @ [seen[0], seen[1], n_words - seen[0] - seen[1]]))


def bigram_keys(places: np.ndarray, starts: np.ndarray, n_words: int) -> np.ndarray:
    """Key of each token with the one before it; the first of a text follows the start."""
    context = np.roll(places, 1)
    context[starts] = n_words
    return context.astype(np.uint64) * np.uint64(n_words + 1) + places.astype(np.uint64)


def score(docs: DataFrame, model: BigramModel) -> DataFrame:
    """Log10 probability of each whole text of ``docs``: ``score``, and ``base_score`` from smoothed word counts.

    Adds ``n_tokens`` (with the end) and ``n_known`` (seen in training). A null
    text is scored as an empty one; repeated rows and null ids stay.
    """
    n_tokens, n_words, spare = model.n_tokens, model.n_words, model.spare or 1.0  # an empty model knows no word

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, words, bigrams = WordHashes(), model.words.open(), model.bigrams.open()
        less, taken = model.bigram_discounts, model.word_discounts
        for batch in (b.slice(at, MOST_SCORED) for b in batches for at in range(0, len(b), MOST_SCORED)):
            tokens, starts = hashes.tokens(batch["text"])
            distinct, back = np.unique(tokens, return_inverse=True)
            places, (counts, befores, weights) = model.words.find(words, distinct)
            befores = befores.astype(float)
            # numbers of different words before, interpolated with an equal share for every word and an unknown one
            lower = np.maximum(befores - taken[np.minimum(befores, 3).astype(int)], 0) + spare / (n_words + 1)
            lower /= max(1, model.n_bigrams)
            base = np.log10((counts + 0.1) / (n_tokens + 0.1 * (n_words + 1)))

            before = np.roll(back, 1)
            own, context_count, weight = lower[back], counts[before].astype(float), weights[before].astype(float)
            context_count[starts], weight[starts] = model.n_texts, model.start_weight
            weight[context_count == 0] = 1.0
            known = places[back] >= 0
            asked = np.flatnonzero(known & (context_count > 0))
            context = places[before]
            context[starts] = n_words
            keys = context[asked].astype(np.uint64) * np.uint64(n_words + 1) + places[back][asked].astype(np.uint64)
            queries, spread = np.unique(keys, return_inverse=True)
            seen = model.bigrams.find(bigrams, queries)[1][0].astype(float)
            seen = np.maximum(seen - less[np.minimum(seen, 3).astype(int)], 0)[spread]
            chance = weight * own
            chance[asked] += seen / context_count[asked]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(starts, append=len(tokens))),
                 pa.array(np.add.reduceat(known.astype(np.int64), starts)),
                 pa.array(np.add.reduceat(base[back], starts)), pa.array(np.add.reduceat(np.log10(chance), starts))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        scored, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
