"""Token-id files: fixed-size blocks of ids, split into byte planes and compressed plane by plane.

The bytes of equal weight of all ids in a block stand together. High bytes vary
little, so their planes nearly vanish under zstandard.

Layout of a file:

* the compressed planes of each block, lowest byte first;
* the compressed document table: ids (8 bytes each), a byte that marks null ids, lengths (8 bytes each);
* the chunk index: the end of each plane as an unsigned 64-bit number;
* six such numbers: documents, token ids, blocks, ids in a block, start of the document table, start of the index.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.common import shared_folder, stored, texts
from foldwise.llm.shared_files import filesystem
from foldwise.llm.token_ids import TokenEncoder

PLANES, FOOTER = 4, 6
BLOCK_IDS = 65_536


class PlaneWriter:
    """Appends documents to a file; holds one block of ids at a time."""

    def __init__(self, sink, block_ids: int = BLOCK_IDS):
        from zstandard import ZstdCompressor

        self.sink, self.block_ids, self.pack = sink, block_ids, ZstdCompressor(level=3).compress
        self.waiting: list[np.ndarray] = []
        self.held = self.total = self.position = 0
        self.ends: list[int] = []
        self.doc_ids: list[int | None] = []
        self.lengths: list[int] = []

    def _write(self, data: bytes) -> None:
        self.sink.write(data)
        self.position += len(data)

    def _flush(self, everything: bool = False) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0, "<u4")
        whole = len(ids) if everything else len(ids) // self.block_ids * self.block_ids
        for at in range(0, whole, self.block_ids):
            block = ids[at:min(at + self.block_ids, whole)].astype("<u4", copy=False)
            for plane in np.ascontiguousarray(block.view(np.uint8).reshape(-1, PLANES).T):
                self._write(self.pack(plane.tobytes()))
                self.ends.append(self.position)
        self.waiting = [ids[whole:]]
        self.held = len(ids) - whole

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids))
        self.waiting.append(ids)
        self.held += len(ids)
        self.total += len(ids)
        if self.held >= self.block_ids:
            self._flush()

    def close(self) -> None:
        self._flush(everything=True)
        table = self.position
        known = np.array([x or 0 for x in self.doc_ids], "<i8")
        null = np.array([x is None for x in self.doc_ids], np.uint8)
        self._write(self.pack(known.tobytes() + null.tobytes() + np.array(self.lengths, "<i8").tobytes()))
        index = self.position
        self._write(np.array([*self.ends, len(self.doc_ids), self.total, len(self.ends) // PLANES,
                              self.block_ids, table, index], "<u8").tobytes())
        self.sink.close()


class PlaneReader:
    """Reads documents, or any block of ids, from a file."""

    def __init__(self, source):
        from zstandard import ZstdDecompressor

        self.source, self.unpack = source, ZstdDecompressor().decompress
        size = source.size()
        n_docs, self.total, self.blocks, self.block_ids, table, index = (
            int(x) for x in np.frombuffer(self._read(size - 8 * FOOTER, size), "<u8"))
        self.ends = np.frombuffer(self._read(index, size - 8 * FOOTER), "<u8").astype(np.int64)
        documents = self.unpack(self._read(table, index))
        null = np.frombuffer(documents, np.uint8, n_docs, 8 * n_docs)
        self.doc_ids = [None if gone else x for x, gone in
                        zip(np.frombuffer(documents, "<i8", n_docs).tolist(), null, strict=True)]
        self.lengths = np.frombuffer(documents, "<i8", n_docs, 9 * n_docs).tolist()

    def _read(self, start: int, end: int) -> bytes:
        self.source.seek(int(start))
        return self.source.read(int(end - start))

    def block(self, number: int) -> np.ndarray:
        """Ids of one block, read through the chunk index alone."""
        ends = self.ends[PLANES * number:PLANES * (number + 1)]
        begin = self.ends[PLANES * number - 1] if number else 0
        data = self._read(begin, ends[-1])
        cuts = [0, *(int(x - begin) for x in ends)]
        planes = [np.frombuffer(self.unpack(data[a:b]), np.uint8) for a, b in zip(cuts, cuts[1:], strict=False)]
        return np.ascontiguousarray(np.stack(planes, axis=1)).view("<u4").ravel()

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document's id, the ids before it in the file, and its ids."""
        held, number, start = np.empty(0, "<u4"), 0, 0
        for doc_id, length in zip(self.doc_ids, self.lengths, strict=True):
            parts = [held]
            have = len(held)
            while have < length:
                parts.append(self.block(number))
                have += len(parts[-1])
                number += 1
            held = np.concatenate(parts) if len(parts) > 1 else held
            yield doc_id, start, held[:length]
            held, start = held[length:], start + length


def write_token_files(docs: DataFrame, rank_file: str, end_id: int) -> DataFrame:
    """Encode ``docs`` into token-id files, ascending by ``doc_id`` within and across files.

    Null ids come first; rows with equal ids follow each other in the order of a
    hash of their text. A text is encoded whole and closed by ``end_id``. Files
    lie in the shared folder; a task that is run again writes a new file, and
    only files of finished tasks are listed. Returns ``part`` (the order of the
    files), ``path`` and ``n_ids``, one row for each file.
    """
    folder = shared_folder(docs.sparkSession, "token-ids")
    store, inner = filesystem(folder)
    store.create_dir(inner, recursive=True)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer, path = None, None, f"{folder}/{uuid.uuid4().hex}.ids"
        for batch in batches:
            if writer is None:
                store, inner = filesystem(path)
                encode, writer = TokenEncoder(rank_file), PlaneWriter(store.open_output_stream(inner))
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                writer.add(doc_id, encode(text.as_py(), end_id))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([TaskContext.get().partitionId()], pa.int64()), "path": [path],
                 "n_ids": pa.array([writer.total], pa.int64())})

    ordered = (texts(docs).repartitionByRange("doc_id")
               .withColumn("tie", F.xxhash64("text")).sortWithinPartitions("doc_id", "tie").drop("tie"))
    return stored(ordered.mapInArrow(write, "part long, path string, n_ids long"), "token-id-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of each document in ``files``, in any order.

    ``start`` counts the ids of all documents before it. One row for each file
    passes the driver, where the totals of the files are summed.
    """
    spark = files.sparkSession
    starts, before = [], 0
    for part in files.orderBy("part").collect():
        starts.append((part["path"], before))
        before += part["n_ids"]
    listed = spark.createDataFrame(starts, "path string, before long").repartition(max(1, len(starts)))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, inner = filesystem(row["path"])
                with store.open_input_file(inner) as source:
                    rows = [(doc_id, row["before"] + start, len(ids), zlib.crc32(ids.tobytes()))
                            for doc_id, start, ids in PlaneReader(source).documents()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return listed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
