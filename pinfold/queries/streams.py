"""Queries that replay a stored table through a streaming job, restarting it between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pinfold.plans.publish import publish
from pinfold.queries.inputs import read_file_table
from pinfold.schemas import ARCHIVE_FILES, COORDINATE_ENTRIES, HISTORY, STAGED, VALID
from pinfold.sources.files import write_inbox
from pinfold.sources.tables import Warehouse, read_table
from pinfold.streaming import loads, views
from pinfold.streaming.replay import replay


def stream_ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream archives through the inbox and return the inserted history rows with archive hashes."""
    warehouse = Warehouse.trial(spark, data_dir)
    files = read_file_table(spark, data_dir, ARCHIVE_FILES)
    replay(
        files, "file_id", partial(loads.load_archives, warehouse), deliver=write_inbox
    )
    publish(warehouse)
    hashes = warehouse.archives.read().select(col("id").alias("archive_id"), "hash")
    inserted = warehouse.history.read_added().join(hashes, "archive_id")
    return inserted.select("hash", *VALID.columns, "created_at")


def stream_load_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged places and return the rows inserted into the history."""
    warehouse = Warehouse.trial(spark, data_dir)
    replay(
        read_table(spark, data_dir, STAGED),
        "seq",
        partial(loads.load_places, warehouse),
    )
    return warehouse.history.read_added(STAGED.schema)


def stream_locate_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the coordinate entries and return the places whose missing coordinates they fill."""
    warehouse = Warehouse.trial(spark, data_dir)
    entries = read_table(spark, data_dir, COORDINATE_ENTRIES)
    replay(entries, "seq", partial(loads.locate_places, warehouse))
    return loads.released_places(warehouse).read()


def stream_promote_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full history and return the final best records."""
    run_stream = partial(views.promote_places, Warehouse.trial(spark, data_dir))
    return replay(read_table(spark, data_dir, HISTORY), "archive_id", run_stream)


def stream_multi_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged rows and return the places on multiple lists within an archive."""
    run_stream = partial(views.multi_list, Warehouse.trial(spark))
    return replay(read_table(spark, data_dir, STAGED), "seq", run_stream)


def stream_inbox_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, bytes, undated file names, late exports and duplicate files per arrival date."""
    run_stream = partial(views.monitor_inbox, Warehouse.trial(spark))
    return replay(read_table(spark, data_dir, ARCHIVE_FILES), "file_id", run_stream)
