"""Streaming jobs that maintain views incrementally. Aggregates are independent of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)
from pyspark.sql.types import StructType

from pinfold.functions.times import MILLIS_PER_HOUR, utc_date
from pinfold.operators.extraction import identify
from pinfold.operators.keyed import count_by, prefilter_by_keys
from pinfold.operators.promotion import (
    DEFAULT_PROMOTION,
    PromotionSettings,
    select_best_rows,
    filter_located,
    resolve_records,
)
from pinfold.operators.reports import ARCHIVE_PLACE_KEY, find_multi_list_places
from pinfold.schemas import ARCHIVE_FILES, HISTORY, LONG, STAGED, TEXT, VALID
from pinfold.sources.storage import checkpoint
from pinfold.sources.tables import Table, Warehouse
from pinfold.streaming.batches import (
    for_each_batch,
    for_each_update,
    read_feed,
    read_aggregation_state,
)

LATE_AFTER_HOURS = 168


def record_updates(warehouse: Warehouse) -> Table:
    """Return the changelog of each place's best record per ``batch``, including unlocated ones."""
    return warehouse.derived("record_updates", VALID.schema.add("batch", LONG))


def promote_places(
    warehouse: Warehouse,
    feed: str,
    files_per_batch: int | None = None,
    settings: PromotionSettings = DEFAULT_PROMOTION,
) -> DataFrame:
    """Merge new history rows from ``feed`` into the best records and return the located ones.

    State is bounded at two rows per place, regardless of the size of its history.
    """
    progress_dir = warehouse.progress("promote_places")
    lookup_df = warehouse.lookup.read()

    def build_records(best_df: DataFrame) -> DataFrame:
        return resolve_records(best_df, lookup_df, settings).select(*VALID.columns)

    def write_records(updated_df: DataFrame, batch_id: str) -> None:
        records_df = build_records(updated_df).withColumn(
            "batch", lit(batch_id).cast("long")
        )
        record_updates(warehouse).append(records_df, batch_id)

    best_df = select_best_rows(
        read_feed(warehouse.spark, feed, HISTORY, files_per_batch), settings
    )
    for_each_update(best_df, progress_dir, write_records)
    return filter_located(
        build_records(read_aggregation_state(best_df, progress_dir)), settings
    )


def multi_list_updates(warehouse: Warehouse) -> Table:
    """Return the changelog of places that appear on multiple lists in one archive.

    A place gets a row for each batch that adds it to another list.
    """
    schema = StructType([STAGED.schema[name] for name in ARCHIVE_PLACE_KEY])
    return warehouse.derived(
        "multi_list_updates", schema.add("occurrence_count", LONG).add("types", TEXT)
    )


def multi_list(
    warehouse: Warehouse, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Process new staged rows from ``feed`` and return the places that are on multiple lists.

    Each batch is compared with the stored sightings for the same archives, and only changed places
    are written. Duplicate rows are counted once.
    """
    key_cols = [*ARCHIVE_PLACE_KEY, "type"]
    stream_df = (
        read_feed(warehouse.spark, feed, STAGED, files_per_batch)
        .select(*key_cols)
        .dropna()
    )
    sightings = warehouse.derived("sightings", stream_df.schema)
    updates = multi_list_updates(warehouse)

    def write_updates(batch_df: DataFrame, batch_id: str) -> None:
        existing_df = prefilter_by_keys(sightings.read(), batch_df, ["archive_id"])
        new_df = checkpoint(batch_df.subtract(existing_df))
        places_df = find_multi_list_places(existing_df.union(new_df))
        # Write the sightings last: once they are stored, retrying the batch is a no-op.
        updates.append(places_df.join(new_df, ARCHIVE_PLACE_KEY, "left_semi"), batch_id)
        sightings.append(new_df.orderBy("archive_id"), batch_id)

    for_each_batch(stream_df, warehouse.progress("multi_list"), write_updates)
    latest = F.max(struct("occurrence_count", "types")).alias("latest")
    return (
        updates.read()
        .groupBy(*ARCHIVE_PLACE_KEY)
        .agg(latest)
        .select(*ARCHIVE_PLACE_KEY, "latest.*")
    )


def monitor_inbox(
    warehouse: Warehouse, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Process new ``archive_files`` rows from ``feed`` and write the daily metrics.

    State holds one row per content hash and day, because a file that is reported late may turn out
    to be the earliest arrival of its content.
    """
    progress_dir = warehouse.progress("monitor_inbox")
    files_df = identify(
        read_feed(warehouse.spark, feed, ARCHIVE_FILES, files_per_batch)
    )
    deadline = timestamp_millis(col("created_at") + LATE_AFTER_HOURS * MILLIS_PER_HOUR)
    metrics = {
        "files": lit(1),
        "total_bytes": length("content"),
        "undated_files": col("created_at").isNull().cast("int"),
        "late_files": when(col("arrived_at") > deadline, 1).otherwise(0),
    }
    arrival_date = utc_date(unix_millis("arrived_at")).alias("arrival_date")
    arrivals_df = files_df.groupBy("hash", arrival_date).agg(
        *[F.sum(metric).alias(name) for name, metric in metrics.items()]
    )
    for_each_update(arrivals_df, progress_dir)
    daily_df = _aggregate_by_day(
        read_aggregation_state(arrivals_df, progress_dir), list(metrics)
    )
    return warehouse.derived("inbox_days").replace(daily_df)


def _aggregate_by_day(arrivals_df: DataFrame, metric_cols: list[str]) -> DataFrame:
    first_arrivals_df = arrivals_df.groupBy("hash").agg(
        F.min("arrival_date").alias("arrival_date")
    )
    duplicate_count = col("files") - coalesce("new_contents", lit(0))
    return (
        arrivals_df.groupBy("arrival_date")
        .agg(*[F.sum(name).alias(name) for name in metric_cols])
        .join(
            count_by(first_arrivals_df, "arrival_date", "new_contents"),
            "arrival_date",
            "left",
        )
        .select("arrival_date", *metric_cols, duplicate_count.alias("repeated_files"))
    )
