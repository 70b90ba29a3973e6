"""Packing token sequences to a fixed length by shortest-pack-first over the histogram of lengths.

Documents are cut at every full length; what is left of each is packed with
others. Only the histogram of lengths (at most one count for each length) is
planned on the driver: lengths are placed from the longest down, each into the
shortest pack with room for it, as whole groups of equal packs. The plan goes
back to the pieces as ranges of ranks within their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.common import stored, texts
from foldwise.llm.token_ids import TokenEncoder

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def cut_documents(docs: DataFrame, rank_file: str, end_id: int, length: int, with_ids: bool = False) -> DataFrame:
    """Encode whole texts, close each with ``end_id`` and cut it at every ``length`` ids.

    Every row gives at least one piece (an empty or null text holds only
    ``end_id``). ``with_ids`` adds the ids of each piece.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TokenEncoder(rank_file)
        for batch in batches:
            rows: list[tuple] = []
            pieces: list[np.ndarray] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encode(text.as_py(), end_id)
                for start in range(0, len(ids), length):
                    piece = ids[start:start + length]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
                    if with_ids:
                        pieces.append(piece)
            if rows:
                columns = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                if with_ids:
                    columns, names = [*columns, pa.array(pieces, pa.list_(pa.int32()))], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return texts(docs).mapInArrow(cut, PIECE + (", ids array<int>" if with_ids else ""))


def plan_packs(histogram: dict[int, int], length: int) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns and how often each is used, for ``histogram`` (count by piece length)."""
    room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        while left:
            free = max(room, default=0)
            if free < size:  # no pack has room: open new ones, filled with this length as far as it goes
                many = min(length // size, left)
                packs = left // many
                room.setdefault(length - many * size, []).append(((size,) * many, packs))
                left -= many * packs
                continue
            pattern, packs = room[free].pop()
            many = min(free // size, left)
            used = min(packs, left // many)
            if used < packs:
                room[free].append((pattern, packs - used))
            if not room[free]:
                del room[free]
            room.setdefault(free - many * size, []).append((pattern + (size,) * many, used))
            left -= many * used
    return [pack for free in sorted(room) for pack in room[free]]


def pack_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (gapless from 0 in each sequence) to ``pieces``.

    ``pieces`` must come from files, as it is read three times. Pieces of one
    length are ranked in hashed parts, so a frequent length is spread over tasks.
    """
    spark = pieces.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(parts)))
    counts = pieces.groupBy("length", "part").count()
    histogram = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    ranges, next_rank, next_sequence = [], dict.fromkeys(histogram, 0), 0
    for pattern, packs in plan_packs(histogram, length):
        offset = 0
        for size in pattern:
            ranges.append((size, next_rank[size], next_rank[size] + packs, next_sequence - next_rank[size], offset))
            next_rank[size] += packs
            offset += size
        next_sequence += packs
    places = spark.createDataFrame(ranges, "length long, low long, high long, shift long, offset long")

    before = counts.select("length", "part", (F.sum("count").over(Window.partitionBy("length").orderBy("part"))
                                              - F.col("count")).alias("before"))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32", "doc_tokens")
    ranked = (pieces.withColumn("rank", F.row_number().over(order)).join(before, ["length", "part"])
              .withColumn("rank", F.col("before") + F.col("rank") - 1))
    # a plan has a few ranges for each length, so it always fits a broadcast
    found = ranked.join(F.broadcast(places), "length").where("rank >= low and rank < high")
    return (found.withColumn("sequence_id", F.col("rank") + F.col("shift"))
            .drop("part", "before", "rank", "low", "high", "shift"))


def pack_documents(docs: DataFrame, rank_file: str, end_id: int = 0, length: int = 1024,
                   with_ids: bool = False) -> DataFrame:
    """Cut and pack whole ``docs``: one row for each piece, with its sequence and its place there."""
    return pack_pieces(stored(cut_documents(docs, rank_file, end_id, length, with_ids), "pieces"), length)
