"""Unpack archives on the executors, since Spark has no reader for files inside archives."""

import codecs
import gzip
import io
import sys
import tarfile
import zipfile
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from pinfold.schemas import MAX_VALUE_BYTES, ON_DISK, UNREAD
from pinfold.sources.filesystems import (
    TRANSFER_BYTES,
    arrow_filesystem,
    batch_by_size,
    open_seekable,
    stream_hash,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_READ_BYTES = 1 << 20
# Unread archives up to this size are fetched in one request; larger ones are streamed.
_FETCH_BYTES = 16 << 20
# Archives with more text than this are split into one row per member.
_BATCH_BYTES = 32 << 20

Entry = tuple[str, Callable[[], BinaryIO]]

_ENTRY = StructType().add("entry_name", "string").add("text", "string")
_UNPACKED = (
    StructType()
    .add("part", "integer")
    .add("entries", ArrayType(_ENTRY))
    .add("error", "string")
    .add("oversized", "string")
)


@dataclass(frozen=True)
class Extractor:
    """A reader for archives whose path ends in ``suffix``.

    ``entries`` takes an archive as a seekable stream and yields, in archive order, each
    entry's name and a function that opens it. It raises if the archive is corrupt.
    """

    name: str
    suffix: str
    entries: Callable[[BinaryIO], Iterator[Entry]]


def _iter_zip_entries(content: BinaryIO) -> Iterator[Entry]:
    with zipfile.ZipFile(content) as archive:
        for entry in archive.infolist():
            yield entry.filename, partial(archive.open, entry)


def _iter_tgz_entries(content: BinaryIO) -> Iterator[Entry]:
    with gzip.open(content) as stream:
        with tarfile.open(fileobj=stream, mode="r|") as archive:
            for entry in archive:
                if entry.isfile():
                    yield entry.name, partial(archive.extractfile, entry)
        # The checksum is in the gzip trailer, so read to the end to detect a truncated file.
        stream.seek(0, io.SEEK_END)


ZIP = Extractor("zip", ".zip", _iter_zip_entries)
TGZ = Extractor("tgz", ".tgz", _iter_tgz_entries)
DEFAULT_EXTRACTORS = (ZIP,)


def unpack_archives(
    files: DataFrame,
    names: Sequence[str],
    extractors: Sequence[Extractor] = DEFAULT_EXTRACTORS,
    only: Column | bool = True,
) -> DataFrame:
    """Replace each file's ``content`` with the text of the first entry ending in each name.

    Adds ``extractor`` (the first that matches ``path``, else null), ``entries`` (one per name,
    null where none matches) and ``error``. If the file could not be opened, ``entries`` itself is
    null. Each archive is opened once and only the requested entries are decompressed.

    An archive with a large amount of text is split into one row per name. Each row holds only that
    entry's text, with the name's index in ``part`` (null for unsplit archives). ``oversized`` names
    a member too large for a Spark value; this is not corruption, but also leaves ``entries`` null.
    Files that do not satisfy ``only`` get a null extractor.

    Files that are still ``unread`` are read here and also get their content ``hash``. Any that
    were removed from their folder after being listed are skipped.
    """
    extractors_by_name = {extractor.name: extractor for extractor in extractors}
    if len(extractors_by_name) != len(extractors):
        raise ValueError("extractors must have distinct names")
    extractor_name = coalesce(
        *[when(col("path").endswith(e.suffix), e.name) for e in extractors]
    )
    with_extractor = files.withColumn("extractor", when(lit(only), extractor_name))
    is_unread = UNREAD in files.columns
    unpacked_schema = (
        StructType([*_UNPACKED]).add("hash", "string") if is_unread else _UNPACKED
    )
    arrow_schema = to_arrow_schema(unpacked_schema)
    content_cols = [
        name for name in ("content", ON_DISK, UNREAD) if name in files.columns
    ]

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = (
            partial(_read_and_extract, cache(arrow_filesystem))
            if is_unread
            else _unpack_batch
        )
        for batch in batches:
            passthrough = batch.drop_columns(content_cols)
            unpacked = unpack(batch, extractors_by_name, names)
            for chunk in batch_by_size(
                unpacked, lambda item: _text_bytes(item[1]), TRANSFER_BYTES
            ):
                row_indices, rows = map(list, zip(*chunk))
                extracted = pa.RecordBatch.from_pylist(rows, arrow_schema)
                columns = passthrough.take(row_indices).columns + extracted.columns
                yield pa.record_batch(
                    columns, names=passthrough.schema.names + extracted.schema.names
                )

    schema = StructType(
        with_extractor.drop(*content_cols).schema.fields + unpacked_schema.fields
    )
    return with_extractor.mapInArrow(unpack_batches, schema)


class _ErrorTrackingFile(io.RawIOBase):
    """A file wrapper that records storage errors to distinguish them from archive corruption."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self.stream, self.failure = stream, None

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self.stream.seek(offset, whence)

    def readinto(self, buffer) -> int:
        try:
            return self.stream.readinto(buffer)
        except OSError as error:
            self.failure = error
            raise


def _unpack_batch(
    batch: pa.RecordBatch, extractors: dict[str, Extractor], names: Sequence[str]
) -> Iterator[tuple[int, dict]]:
    """Yield each file's output rows, paired with the file's row index in the batch."""
    for row_index, extractor_name in enumerate(batch["extractor"].to_pylist()):
        content = batch["content"][row_index]
        if extractor_name is None:
            row = {}
        elif content.is_valid or ON_DISK not in batch.schema.names:
            row = _extract_file(
                extractors[extractor_name], io.BytesIO(content.as_py()), names
            )
        else:
            with open_seekable(batch[ON_DISK][row_index]["location"].as_py()) as stream:
                row = _extract_from_stream(extractors[extractor_name], stream, names)
        yield from ((row_index, part) for part in _split_row_by_entry(row))


def _read_and_extract(
    filesystem_of: Callable[[str], tuple[fs.FileSystem, str]],
    batch: pa.RecordBatch,
    extractors: dict[str, Extractor],
    names: Sequence[str],
) -> Iterator[tuple[int, dict]]:
    """Like ``_unpack_batch``, but for unread files. Each row also includes its file's ``hash``."""
    for row_index, extractor_name in enumerate(batch["extractor"].to_pylist()):
        unread = batch[UNREAD][row_index].as_py()
        filesystem, root = filesystem_of(unread["folder"])
        try:
            stream = filesystem.open_input_file(f"{root}/{unread['name']}")
        except FileNotFoundError:
            continue
        with stream:
            is_small = stream.size() <= _FETCH_BYTES
            content = io.BytesIO(stream.read()) if is_small else stream
            digest = stream_hash(content)
            content.seek(0)
            extract = _extract_file if is_small else _extract_from_stream
            row = (
                {}
                if extractor_name is None
                else extract(extractors[extractor_name], content, names)
            )
        yield from (
            (row_index, {**part, "hash": digest}) for part in _split_row_by_entry(row)
        )


def _extract_from_stream(
    extractor: Extractor, stream: pa.NativeFile, names: Sequence[str]
) -> dict:
    row = _extract_file(extractor, tracked_file := _ErrorTrackingFile(stream), names)
    if tracked_file.failure:
        raise tracked_file.failure
    return row


def _extract_file(
    extractor: Extractor, content: BinaryIO, names: Sequence[str]
) -> dict:
    """Return one file's ``entries`` with their text as valid UTF-8, or the failure reason."""
    found = {}
    try:
        for entry_name, open_entry in extractor.entries(content):
            matches = [
                name
                for name in names
                if name not in found and entry_name.endswith(name)
            ]
            if matches:
                with open_entry() as stream:
                    text = _read_text(stream)
                if text is None:
                    return {"oversized": matches[0]}
                found.update(
                    dict.fromkeys(matches, {"entry_name": entry_name, "text": text})
                )
    except (MemoryError, RecursionError):
        raise
    except Exception as error:
        # Codecs raise many unrelated exception types for corrupt data.
        return {"error": ascii(error)}
    return {"entries": [found.get(name) for name in names]}


def _read_text(stream: BinaryIO) -> bytearray | None:
    text = bytearray()
    chunks = iter(partial(stream.read, _READ_BYTES), b"")
    for decoded in codecs.iterdecode(chunks, "utf-8", "replace"):
        text += decoded.encode()
        if len(text) > MAX_VALUE_BYTES:
            return None
    return text


def _text_bytes(row: dict) -> int:
    return sum(len(entry["text"] or b"") for entry in row.get("entries", ()) if entry)


def _split_row_by_entry(row: dict) -> Iterator[dict]:
    if _text_bytes(row) <= _BATCH_BYTES:
        yield row
        return
    placeholders = [entry and {**entry, "text": None} for entry in row["entries"]]
    for part, entry in enumerate(row["entries"]):
        yield {
            "part": part,
            "entries": [*placeholders[:part], entry, *placeholders[part + 1 :]],
        }
