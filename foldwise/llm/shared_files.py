"""Files in a folder that all workers share, read in place or memory-mapped."""

from __future__ import annotations

import os
import tempfile
from urllib.parse import unquote, urlparse

import numpy as np
from pyarrow.fs import FileSystem, LocalFileSystem


def filesystem(path: str) -> tuple[FileSystem, str]:
    """The store that holds ``path`` (a URI or a plain path) and the path in it."""
    if urlparse(path).scheme in ("", "file"):
        return LocalFileSystem(), unquote(urlparse(path).path)
    return FileSystem.from_uri(path)


def write_arrays(path: str, *arrays: np.ndarray) -> None:
    """Write arrays one after the other."""
    store, inner = filesystem(path)
    with store.open_output_stream(inner) as sink:
        for array in arrays:
            sink.write(np.ascontiguousarray(array).view(np.uint8).data)


def map_arrays(path: str, length: int, *kinds: str) -> list[np.ndarray]:
    """Memory-map the arrays of ``length`` items that ``write_arrays`` wrote.

    A mounted folder is mapped in place. From any other store the file is copied
    first; the copy has no name any more once it is mapped, so nothing stays behind.
    """
    if not length:
        return [np.empty(0, kind) for kind in kinds]
    store, inner = filesystem(path)
    copy = None
    if not isinstance(store, LocalFileSystem):
        handle, copy = tempfile.mkstemp()
        with store.open_input_stream(inner) as source, os.fdopen(handle, "wb") as sink:
            while part := source.read(1 << 24):
                sink.write(part)
    data = np.memmap(copy or inner, np.uint8, "r")
    if copy:
        os.unlink(copy)
    arrays, at = [], 0
    for kind in kinds:
        size = length * np.dtype(kind).itemsize
        arrays.append(data[at:at + size].view(kind))
        at += size
    return arrays
