"""Streaming jobs that append to the warehouse tables.

Input is deduplicated against the target tables, so duplicates are dropped no matter how late they
arrive, and no state store is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pinfold.operators import extraction, loading
from pinfold.operators.extraction import DEFAULT_EXTRACTION, ExtractionSettings
from pinfold.operators.keyed import prefilter_by_keys
from pinfold.operators.promotion import (
    DEFAULT_PROMOTION,
    PromotionSettings,
    promote_newly_located,
)
from pinfold.plans.contenders import read_compacted_history
from pinfold.plans.elt import ingest
from pinfold.plans.load import REJECTED_PLACES
from pinfold.schemas import COORDINATE_ENTRIES, LONG, LOOKUP, STAGED, VALID
from pinfold.session import run_concurrently, shuffle_partitions, small_batches
from pinfold.sources.files import LISTING, sort_listing, list_files, read_archives
from pinfold.sources.storage import checkpoint
from pinfold.sources.tables import Table, Warehouse
from pinfold.streaming.batches import for_each_batch, read_feed
from pinfold.streaming.replay import write_feed


def load_archives(
    warehouse: Warehouse,
    inbox: str,
    files_per_batch: int | None = None,
    settings: ExtractionSettings = DEFAULT_EXTRACTION,
) -> None:
    """Register and load new archives from ``inbox``. Publishing is a separate step.

    The executors list the inbox, and new file names are appended to a feed in file order. The
    stream reads that feed, so it picks up every file, including empty ones, regardless of name.
    """
    spark = warehouse.spark
    progress_dir = warehouse.progress("load_archives")
    arrivals_dir = progress_dir / "arrivals"
    arrivals_dir.make()
    folder, listing_df = list_files(spark, inbox)
    num_partitions = shuffle_partitions(spark)
    arrivals_df = read_feed(spark, arrivals_dir.location, LISTING).repartition(
        num_partitions, "name"
    )
    parts_df = extraction.inspect_parts(
        read_archives(folder, arrivals_df, deferred=True), settings
    )

    def load_batch(batch_df: DataFrame, _: str) -> None:
        ingest(warehouse, extraction.propagate_file_status(batch_df))

    while True:
        seen_df = spark.read.schema(LISTING.schema).parquet(arrivals_dir.location)
        new_df = listing_df.join(seen_df, LISTING.key, "left_anti")
        new_df = checkpoint(
            sort_listing(new_df).limit(files_per_batch) if files_per_batch else new_df
        )
        if num_new_files := new_df.count():
            write_feed(new_df, arrivals_dir.location)
        with small_batches(spark):
            for_each_batch(parts_df, progress_dir, load_batch)
        if not files_per_batch or num_new_files < files_per_batch:
            return


def load_places(
    warehouse: Warehouse, feed: str, files_per_batch: int | None = None
) -> None:
    """Append new staged places from ``feed`` to the history table.

    An archive's rows may span batches, so invalid rows are quarantined individually. Each appended
    row keeps its ``seq`` so that it can be traced back to the feed.
    """

    def load_batch(batch_df: DataFrame, batch_id: str) -> None:
        is_invalid = col("reason").isNotNull()
        valid_df = batch_df.where(~is_invalid).drop("reason")
        history = warehouse.history
        run_concurrently(
            warehouse.spark,
            lambda: history.append(loading.get_new_places(valid_df, history.read())),
            lambda: warehouse.quarantined(REJECTED_PLACES).append(
                batch_df.where(is_invalid), batch_id
            ),
        )

    staged_df = read_feed(warehouse.spark, feed, STAGED, files_per_batch)
    validated_df = loading.with_rejection_reason(staged_df, warehouse.archives.read())
    for_each_batch(validated_df, warehouse.progress("load_places"), load_batch)


def released_places(warehouse: Warehouse) -> Table:
    """Return the table of places promoted by ``locate_places``, each with its entry's ``seq``."""
    return warehouse.derived("released_places", VALID.schema.add("seq", LONG))


def locate_places(
    warehouse: Warehouse,
    feed: str,
    files_per_batch: int | None = None,
    settings: PromotionSettings = DEFAULT_PROMOTION,
) -> None:
    """Append new entries from ``feed`` to the lookup table and promote the newly located places."""

    def locate_batch(batch_df: DataFrame, batch_id: str) -> None:
        existing_df = prefilter_by_keys(warehouse.lookup.read(), batch_df, LOOKUP.key)
        new_df = loading.get_new_rows(batch_df, existing_df, LOOKUP)
        # On a retry this returns the originally written rows, so the same places are promoted.
        appended_df = warehouse.lookup.append(new_df, batch_id)
        candidates_df = read_compacted_history(warehouse, appended_df, "cid", settings)
        released_places(warehouse).append(
            promote_newly_located(candidates_df, appended_df, settings), batch_id
        )

    entries_df = read_feed(warehouse.spark, feed, COORDINATE_ENTRIES, files_per_batch)
    for_each_batch(entries_df, warehouse.progress("locate_places"), locate_batch)
