"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Equal fingerprints are one node. Two fingerprints within ``most`` bits agree on
at least ``blocks - most`` of any ``blocks`` blocks of bits, so every such
combination of blocks is a key under which each link is met. Under a key, a table
holds each fingerprint's Hamming distances to fixed reference fingerprints. By the
triangle inequality a pair can be discarded when any of these distances differs
by more than ``most``; the rest is verified bit by bit. A task returns a spanning
tree of the links it finds, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.common import stored
from foldwise.llm.components import components

SEED, BITS = 42, 64
#: Reference fingerprints of the distance table.
PIVOTS = np.random.default_rng(11).integers(0, 2**64, 12, np.uint64)
#: Fingerprints that one task compares with each other at most, twice over; larger groups are tiled.
TILE = 4096


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the XXH64 of each run of ``shingle`` words, repeats included; 0 without words."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    if len(words) <= shingle:
        hashes = [xxh64_intdigest(b" ".join(words), SEED)]
    else:
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = [0, *(ends[:-shingle] + 1).tolist()]
        hashes = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1:].tolist(), strict=True)]
    counts, size = np.zeros(BITS, np.int64), 1 << 16
    for at in range(0, len(hashes), size):
        part = np.array(hashes[at:at + size], ">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed long) of each whole text; a null text has no words."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py() or b"", shingle) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    source = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return source.mapInArrow(hashed, f"doc_id {kind}, fingerprint long")


def tie(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (each item's smallest linked item) after linking ``a`` with ``b``."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def linked(group: np.ndarray, prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within ``most`` bits inside each run of equal ``group``, as a spanning tree: item and its smallest."""
    n = len(prints)
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    ends = np.append(np.flatnonzero(group[1:] != group[:-1]) + 1, n)
    last = ends[np.searchsorted(ends, np.arange(n), "right")]
    labels, at, step = np.arange(n), np.arange(n), 1
    while len(at := at[at + step < last[at]]):
        near = at[labels[at] != labels[at + step]]
        for pivot in range(len(PIVOTS)):
            near = near[np.abs(table[near, pivot] - table[near + step, pivot]) <= most]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= most]
        labels = tie(labels, near, near + step)
        step += 1
    moved = np.flatnonzero(labels != np.arange(n))
    return prints[moved], prints[labels[moved]]


def near_links(nodes: DataFrame, most: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``most`` bits of each other."""
    count = nodes.count()
    blocks = next(b for b in range(most + 1, BITS) if b == 2 * most + 2
                  or comb(b, most) * count / 2 ** (BITS * (b - most) / b) <= 4)  # few chance meetings at any size
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum(2**BITS - 1 >> BITS - (b - a) << a for a, b in kept)
             for kept in combinations(list(zip(edges, edges[1:], strict=False)), blocks - most)]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    keyed = nodes.select("fingerprint", F.explode(F.array(*(
        F.struct(F.lit(i).alias("which"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
        for i, mask in enumerate(signed)))).alias("key")).select("fingerprint", "key.*")
    large = stored(keyed.groupBy("which", "bits").count().where(F.col("count") > TILE)
                   .withColumn("tiles", F.ceil(F.col("count") / TILE)).drop("count"), "large-keys")
    # each pair of tiles meets once; a key below the limit has one tile
    tile = F.pmod(F.xxhash64("fingerprint"), F.coalesce("tiles", F.lit(1)))
    tiled = (keyed.join(large, ["which", "bits"], "left").withColumn("tile", tile)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("tiles", F.lit(1)) - 1)))
             .select("fingerprint", F.xxhash64("which", "bits", F.least("tile", "other"), F.greatest("tile", "other"))
                     .alias("group")))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in chain(batches, [None]):
            if batch is not None:
                group = np.concatenate([group, batch["group"].to_numpy()])
                prints = np.concatenate([prints, batch["fingerprint"].to_numpy().view(np.uint64)])
            whole = len(group) if batch is None else int(np.searchsorted(group, group[-1])) if len(group) else 0
            if whole:
                a, b = linked(group[:whole], prints[:whole], most)
                group, prints = group[whole:], prints[whole:]
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return tiled.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, most: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``most`` bits;
    ``component_id`` is the smallest ``doc_id`` reached over any number of links.
    Texts without words share the fingerprint 0. Repeated rows stay; null ids are
    ignored in the minimum, and a component of such rows alone has a null id.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = components(near_links(nodes, most)).withColumnRenamed("node", "fingerprint")
    rooted = nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(rooted.join(least, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
