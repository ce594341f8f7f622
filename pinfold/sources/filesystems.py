"""File system access and size-based batching for Python workers on the executors."""

import hashlib
import os
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target batch size for transferring file contents between Spark and Python. A worker holds
# several copies of a batch during conversion, and an executor runs up to two workers per core.
TRANSFER_BYTES = 2 << 20


def arrow_filesystem(qualified: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to a PyArrow file system and path."""
    scheme, _, path = qualified.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    arrow_scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(f"{arrow_scheme}:{quote(path, safe='/:@')}")


def open_seekable(qualified: str) -> BinaryIO:
    """Open a file of any size for random-access reads."""
    filesystem, path = arrow_filesystem(qualified)
    return filesystem.open_input_file(path)


def stream_hash(stream: BinaryIO) -> str:
    """Return the SHA-256 hex digest of a stream's remaining bytes, reading in chunks."""
    digest = hashlib.sha256()
    while chunk := stream.read(1 << 20):
        digest.update(chunk)
    return digest.hexdigest()


def list_folder_entries(filesystem: fs.FileSystem, path: str) -> Iterator[fs.FileInfo]:
    """Yield a directory's entries. Local paths use ``os.scandir`` because Arrow lists eagerly."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(path) as entries:
            yield from (filesystem.get_file_info(entry.path) for entry in entries)
    else:
        yield from filesystem.get_file_info(fs.FileSelector(path))


def batch_by_size(
    items: Iterable, size_fn: Callable[..., int], max_size: int
) -> Iterator[list]:
    """Batch consecutive items up to ``max_size`` in total. An oversized item gets its own batch."""
    batch, batch_size = [], 0
    for item in items:
        if batch and batch_size + size_fn(item) > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += size_fn(item)
    if batch:
        yield batch
