"""Raw file I/O for the archive inbox and manually extracted exports.

Every file has a number (its processing order), a parent (an archive's owner, or an extracted
file's archive) and a path. These can be encoded in the file name as
``<number>~<parent>~<percent-encoded path>``. Otherwise the number is the modification time, the
parent is the top-level directory name (0 if non-numeric), and the path is the relative file path.

Files are listed and read on the executors. Spark's built-in file source would collect the entire
listing in one process, skip empty files and names starting with ``_`` or ``.``, and fail at 2 GiB.
"""

import re
import sys
from collections.abc import Iterator
from functools import partial, reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    make_valid_utf8,
    regexp_extract,
    replace,
    struct,
    try_url_decode,
    unix_millis,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, TimestampType

from pinfold.schemas import (
    ARCHIVE_FILES,
    LONG,
    MAX_VALUE_BYTES,
    MEMBER_FILES,
    ON_DISK,
    TEXT,
    UNREAD,
    TableSpec,
)
from pinfold.session import small_batches
from pinfold.sources.filesystems import (
    TRANSFER_BYTES,
    arrow_filesystem,
    batch_by_size,
    list_folder_entries,
    stream_hash,
)
from pinfold.sources.storage import Folder, checkpoint

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One row per file; ``name`` is the path relative to the listed directory.
LISTING = TableSpec(
    "listing", {"name": TEXT, "modified": TimestampType(), "length": LONG}, key=["name"]
)

_LABELLED_NAME = r"(?:\A|/)(-?[0-9]+)~(-?[0-9]+)~([^/]*)\z"
_NUMBERED_FOLDER = r"\A([0-9]+)/"
# Encoded names that are too long for a single file name are split across subdirectories.
_NAME_PIECE, _NAME_BREAK = r".{1,200}", "~/~"
_FOLDER_AND_NAME = r"(?:(?<=/)[^/]+/)?(?:[^/]*~/(?=~))*[^/]+$"
# Matches in-progress writes and Hadoop marker and checksum files.
_NOT_DATA = r"\.writing-[0-9]+|.*\._COPYING_|_SUCCESS|\..*\.crc|.*_\$folder\$"

# Maximum directories per listing task; the rest are deferred to other tasks.
_FOLDERS_PER_TASK = 256
# Maximum entries per record batch emitted by a listing task.
_ENTRIES_PER_BATCH = 2048
# Target bytes per read task, and the estimated cost in bytes of opening a file.
_TASK_BYTES, _OPENING_BYTES = 64 << 20, 8 << 10
# Larger archives stay on disk instead of being inlined; only their lists are read downstream.
_BATCH_BYTES = 16 << 20


def read_inbox(spark: SparkSession, location: str, deferred: bool = False) -> DataFrame:
    """Read a directory recursively into the ``archive_files`` schema, plus ``on_disk``.

    If ``location`` is a single file, its containing directory is used as the top-level directory.
    For ``deferred``, see ``read_archives``.
    """
    folder, listing_df = list_files(spark, location)
    return read_archives(folder, _spread_over_tasks(listing_df), deferred)


def read_archives(
    folder: str, listing_df: DataFrame, deferred: bool = False
) -> DataFrame:
    """Read the files in a batch or streaming listing of a fully qualified directory.

    Large files have null ``content``; ``on_disk`` holds their location and content hash instead.

    Set ``deferred`` if the next step opens the files. An ``unread`` column then replaces those two
    columns, and the Python worker that opens the files also reads and hashes them, one at a time.
    Otherwise each task needs a second worker, and the bytes pass through Spark between the two.
    """
    if deferred:
        file_ref = struct(lit(folder.rstrip("/")).alias("folder"), "name")
        df = listing_df.select(*_path_columns(), "modified", file_ref).toDF(
            *ARCHIVE_FILES.columns
        )
        return df.withColumnRenamed("content", UNREAD)
    return _read_listed_files(folder, listing_df, _BATCH_BYTES).toDF(
        *ARCHIVE_FILES.columns, ON_DISK
    )


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read a directory of text files recursively into the ``member_files`` schema."""
    folder, listing_df = list_files(spark, location)
    text = make_valid_utf8(col("content").cast("string"))
    files_df = _read_listed_files(
        folder, _spread_over_tasks(listing_df), MAX_VALUE_BYTES
    )
    return files_df.select("number", "parent", "path", text).toDF(*MEMBER_FILES.columns)


def write_inbox(files: DataFrame, folder: str) -> None:
    """Write ``archive_files`` rows as files readable by ``read_inbox``."""
    _write_files(files.select("file_id", "owner_id", "path", "content"), folder)


def write_documents(documents_df: DataFrame, folder: str) -> None:
    """Write ``member_files`` rows with non-null content as files readable by ``read_documents``."""
    content = col("content").cast("binary")
    non_null_df = documents_df.where(content.isNotNull())
    _write_files(
        non_null_df.select("member_id", "archive_id", "file_name", content), folder
    )


def list_files(spark: SparkSession, location: str) -> tuple[str, DataFrame]:
    """Return the fully qualified base directory and a checkpointed ``LISTING`` of its files.

    If ``location`` is a file, the listing contains only that file.
    """
    folder = Folder(spark, location).qualified()
    start_path = ""
    if Folder(spark, location).is_file():
        start_path = re.search(
            _FOLDER_AND_NAME, re.sub(r"^\w+:(//[^/]*)?", "", folder)
        )[0]
        folder = folder.removesuffix(start_path)
    list_dirs = partial(_list_recursive, folder, to_arrow_schema(LISTING.schema))
    listing_dfs = []
    pending_df = spark.range(1, numPartitions=1).select(lit(start_path).alias("name"))
    while True:
        entries_df = checkpoint(pending_df.mapInArrow(list_dirs, LISTING.schema))
        listing_dfs.append(entries_df.where(col("length").isNotNull()))
        pending_df = entries_df.where(col("length").isNull()).select("name")
        if not (num_pending := pending_df.count()):
            return folder, reduce(DataFrame.union, listing_dfs)
        pending_df = pending_df.repartition(
            4 * num_pending // _FOLDERS_PER_TASK + 1, "name"
        )


def sort_listing(listing_df: DataFrame) -> DataFrame:
    """Sort a file listing into processing order."""
    sequence_number, _, path = _path_columns()
    return listing_df.orderBy(sequence_number, path)


def _spread_over_tasks(listing_df: DataFrame) -> DataFrame:
    """Repartition a listing to limit bytes per task, using all cores for large inputs."""
    file_cost = least("length", lit(_TASK_BYTES)) + _OPENING_BYTES
    cost = listing_df.agg(F.sum(file_cost)).first()[0] or 0
    cores = listing_df.sparkSession.sparkContext.defaultParallelism
    return listing_df.repartition(
        max(cost // _TASK_BYTES, min(cores - 1, cost >> 20)) + 1, "name"
    )


def _list_recursive(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the given paths recursively. Deferred directories have a null ``length``."""
    names = (name for batch in batches for name in batch["name"].to_pylist())
    for chunk in batch_by_size(_walk(folder, names), lambda _: 1, _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _walk(folder: str, names: Iterator[str]) -> Iterator[dict]:
    filesystem, root = arrow_filesystem(folder)
    root = root.rstrip("/") + "/"
    stack = [(filesystem.get_file_info(root + name) for name in names)]
    num_dirs = 0
    while stack:
        for entry in stack.pop():
            name, is_dir = (
                entry.path.removeprefix(root),
                entry.type == fs.FileType.Directory,
            )
            if is_dir and num_dirs < _FOLDERS_PER_TASK:
                stack.append(list_folder_entries(filesystem, entry.path))
                num_dirs += 1
            elif is_dir:
                yield {"name": name}
            elif entry.is_file and not re.fullmatch(_NOT_DATA, entry.base_name):
                yield {"name": name, "modified": entry.mtime, "length": entry.size}


def _read_listed_files(
    folder: str, listing_df: DataFrame, max_inline_bytes: int
) -> DataFrame:
    on_disk_type = StructType().add("location", TEXT).add("hash", TEXT)
    schema = LISTING.schema.add("content", "binary").add(ON_DISK, on_disk_type)
    arrow_schema = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (row for batch in batches for row in batch.to_pylist())
        files = _with_content(folder.rstrip("/"), entries, max_inline_bytes)
        for chunk in batch_by_size(
            files, lambda row: row["length"] + _OPENING_BYTES, TRANSFER_BYTES
        ):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return listing_df.mapInArrow(read, schema).select(
        *_path_columns(), "modified", "content", ON_DISK
    )


def _with_content(
    folder: str, entries: Iterator[dict], max_inline_bytes: int
) -> Iterator[dict]:
    """Read the listed files, skipping any that were removed after listing."""
    filesystem, root = arrow_filesystem(folder)
    for row in entries:
        try:
            stream = filesystem.open_input_file(f"{root}/{row['name']}")
        except FileNotFoundError:
            continue
        with stream:
            if stream.size() <= max_inline_bytes:
                yield {**row, "content": stream.read()}
            else:
                yield {**row, ON_DISK: (f"{folder}/{row['name']}", stream_hash(stream))}


def _path_columns() -> list[Column]:
    """Build the ``number``, ``parent`` and ``path`` column expressions for a file listing."""
    full_name = replace("name", lit(_NAME_BREAK))
    number, parent, path = (
        regexp_extract(full_name, _LABELLED_NAME, i) for i in (1, 2, 3)
    )
    top_dir = regexp_extract("name", _NUMBERED_FOLDER, 1)
    return [
        coalesce(number.try_cast("long"), unix_millis("modified")).alias("number"),
        coalesce(parent.try_cast("long"), top_dir.try_cast("long"), lit(0)).alias(
            "parent"
        ),
        coalesce(when(number != "", try_url_decode(path)), "name").alias("path"),
    ]


def _write_files(rows: DataFrame, location: str) -> None:
    """Write one file per (number, parent, path, content) row from the executors."""
    folder = Folder(rows.sparkSession, location)
    folder.make()
    qualified_path = folder.qualified()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = arrow_filesystem(qualified_path)
        # Listings skip this name, so readers never see a partial file, even after a task failure.
        temp_path = f"{root}/.writing-{TaskContext.get().taskAttemptId()}"
        for batch in batches:
            for number, parent, path, content in zip(*batch.columns):
                encoded_path = quote(path.as_py(), safe="").replace("_", "%5F")
                segments = re.findall(_NAME_PIECE, f"{number}~{parent}~{encoded_path}")
                target_path = f"{root}/{_NAME_BREAK.join(segments)}"
                if len(segments) > 1:
                    filesystem.create_dir(target_path.rpartition("/")[0])
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, target_path)
            yield pa.record_batch({"files": [len(batch)]})

    with small_batches(rows.sparkSession):
        rows.mapInArrow(write, "files bigint").write.format("noop").mode(
            "append"
        ).save()
