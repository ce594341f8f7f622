"""Pass the output of each micro-batch to a handler that writes tables.

Spark commits a batch first: to a Parquet outbox for a stream of rows, or to the state store for an
aggregation. The handler is then called with the batch and its ID, and a receipt marker records that
it returned. After a restart, batches without a receipt are reprocessed with the same ID, so a
handler with idempotent writes has exactly-once semantics. This replaces ``foreachBatch`` and avoids
the callback port that it opens in the Python process.
"""

import json
import threading
from collections.abc import Callable, Iterable
from itertools import count, takewhile
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from pinfold.schemas import TableSpec
from pinfold.session import configured
from pinfold.sources.storage import Folder
from pinfold.sources.tables import empty_frame, read_parts

BatchHandler = Callable[[DataFrame, str], object]

_CHECKPOINT = "checkpoint"
_OUTBOX = "outbox"
_RECEIPTS = "receipts"
_POLL_SECONDS = 10
_PLAIN_BUFFERS = frozenset({"min", "max", "count", "sum"})
# Disable file sink log compaction so that each manifest lists only the files of its own batch.
_SEPARATE_MANIFESTS = {"spark.sql.streaming.fileSink.log.compactInterval": 2**31 - 1}
_STARTING = threading.Lock()


def read_feed(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in ``folder`` as a stream, using the schema of ``spec``."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    # By default the file source skips files that are a week older than the newest file.
    reader = spark.readStream.schema(spec.schema).options(
        maxFileAge="36500d", **rate_limit
    )
    return reader.parquet(folder)


def for_each_batch(
    stream_df: DataFrame, progress_dir: Folder, handler: BatchHandler
) -> None:
    """Process all available input, calling ``handler`` with each batch and its Spark batch ID."""
    spark = stream_df.sparkSession
    outbox = progress_dir / _OUTBOX
    manifests = outbox / "_spark_metadata"

    def get_pending_batches(last_id: int) -> Iterable[int]:
        return takewhile(
            lambda batch_id: (manifests / str(batch_id)).exists(), count(last_id + 1)
        )

    def process_batch(batch_id: int) -> None:
        _, *entries = (manifests / str(batch_id)).read_text().splitlines()
        files = [Folder(spark, unquote(json.loads(entry)["path"])) for entry in entries]
        handler(read_parts(spark, files, stream_df.schema), str(batch_id))

    writer = stream_df.writeStream.format("parquet").option("path", outbox.location)
    with _STARTING, configured(spark, _SEPARATE_MANIFESTS):
        query = _start_query(writer, progress_dir)
    _process_committed_batches(query, progress_dir, get_pending_batches, process_batch)


def for_each_update(
    agg_df: DataFrame, progress_dir: Folder, handler: BatchHandler | None = None
) -> None:
    """Aggregate all available input, calling ``handler`` with the groups each batch updated.

    There is no watermark, so late rows are never dropped. Only aggregates whose buffer equals their
    result are supported: ``min``, ``max``, ``count`` and the ``sum`` of integers.
    """

    def process_batch(batch_id: int) -> None:
        if handler is None:
            return
        if batch_id == 0 or (progress_dir / _RECEIPTS / str(batch_id - 1)).exists():
            batch_range = {"changeStartBatchId": batch_id, "changeEndBatchId": batch_id}
            handler(
                read_aggregation_state(
                    agg_df, progress_dir, readChangeFeed=True, **batch_range
                ),
                str(batch_id),
            )
        else:
            # Spark has purged batches that the handler never saw, so any group may have changed.
            handler(
                read_aggregation_state(agg_df, progress_dir, batchId=batch_id),
                str(batch_id),
            )

    def get_pending_batches(last_id: int) -> list[int]:
        return sorted(
            batch_id
            for batch_id in _committed_batches(progress_dir)
            if batch_id > last_id
        )

    writer = agg_df.writeStream.format("noop").outputMode("update")
    _process_committed_batches(
        _start_query(writer, progress_dir),
        progress_dir,
        get_pending_batches,
        process_batch,
    )


def read_aggregation_state(
    agg_df: DataFrame, progress_dir: Folder, **options: bool | int
) -> DataFrame:
    """Read the current result of a streaming aggregation from its state store."""
    if not _committed_batches(progress_dir):
        return empty_frame(progress_dir.spark, agg_df.schema)
    reader = progress_dir.spark.read.format("statestore").options(**options)
    state_df = reader.load((progress_dir / _CHECKPOINT).location)
    fields = agg_df.schema.toNullable().fields
    num_keys = len(state_df.schema["key"].dataType)
    buffer_schema = state_df.schema["value"].dataType
    key_schema = StructType(fields[:num_keys])
    value_schema = StructType(fields[num_keys:])
    if len(buffer_schema) != len(value_schema) or not _PLAIN_BUFFERS.issuperset(
        buffer_schema.names
    ):
        raise ValueError(
            f"the state holds {buffer_schema.names} instead of the results {value_schema.names}"
        )
    renamed_df = state_df.select(
        col("key").cast(key_schema), col("value").cast(value_schema)
    )
    return renamed_df.select("key.*", "value.*")


def _committed_batches(progress_dir: Folder) -> list[int]:
    commits = (progress_dir / _CHECKPOINT / "commits").children()
    return [int(commit.name) for commit in commits if commit.name.isdigit()]


def _start_query(writer: DataStreamWriter, progress_dir: Folder) -> StreamingQuery:
    checkpoint = (progress_dir / _CHECKPOINT).location
    return writer.trigger(availableNow=True).start(checkpointLocation=checkpoint)


def _process_committed_batches(
    query: StreamingQuery,
    progress_dir: Folder,
    get_pending_batches: Callable[[int], Iterable[int]],
    process_batch: Callable[[int], None],
) -> None:
    """Process, in order, the batches committed after the last batch that has a receipt."""
    try:
        receipts, finished = progress_dir / _RECEIPTS, False
        last_processed_id = max(
            (int(receipt.name) for receipt in receipts.children()), default=-1
        )
        while not finished:
            finished = query.awaitTermination(_POLL_SECONDS)
            for batch_id in get_pending_batches(last_processed_id):
                process_batch(batch_id)
                (receipts / str(batch_id)).make()
                last_processed_id = batch_id
    finally:
        query.stop()
    if last_processed_id != max(_committed_batches(progress_dir), default=-1):
        raise RuntimeError(
            f"the receipts in {progress_dir.location} do not match its checkpoint"
        )
