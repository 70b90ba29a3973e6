"""Bit filters of bounded size that tell, for most hashes, that they are not in a set."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Places tested for each hash, and most bits in all (64 MB).
PROBES, MOST_BITS = 4, 2**29
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


def chained(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for each ``n`` hashes in a row."""
    total = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for k in range(n):
        total = (total ^ hashes[k:len(hashes) - n + 1 + k]) * ODD[0]
        total ^= total >> np.uint64(29)
    return total


def probe(hashes: np.ndarray, odd: np.uint64, bits: int) -> np.ndarray:
    """One place of each hash in a filter of ``bits`` (a power of two)."""
    return ((hashes * odd) >> np.uint64(65 - bits.bit_length())).astype(np.int64)


def bit_filter(hashes: DataFrame, n_hashes: int, bits_each: int = 64) -> np.ndarray:
    """Bytes of a filter that holds the only column of ``hashes`` (long); its size is bounded, whatever their number."""
    bits = min(MOST_BITS, max(2**16, 1 << (bits_each * n_hashes - 1).bit_length()))

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.unique(np.concatenate([probe(batch[0].to_numpy().view(np.uint64), odd, bits) for odd in ODD[:PROBES]]))
            yield pa.RecordBatch.from_arrays([pa.array(places)], ["place"])

    bytes_set = (hashes.mapInArrow(placed, "place long").groupBy(F.expr("place div 8").alias("byte"))
                 .agg(F.bit_or(F.expr("shiftleft(1, cast(place % 8 as int))")).alias("bits")))
    held = np.zeros(bits // 8, np.uint8)
    found = bytes_set.toArrow()
    held[found["byte"].to_numpy()] = found["bits"].to_numpy().astype(np.uint8)
    return held


def maybe_held(held: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of the ``hashes`` that the filter may hold; no held one is missed."""
    at = np.arange(len(hashes))
    for odd in ODD[:PROBES]:
        place = probe(hashes[at], odd, 8 * len(held))
        at = at[held[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1]
    return at
