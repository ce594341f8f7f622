"""A Python worker holds only a few archives at a time, regardless of how many its task has."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pinfold.operators import extraction
from pinfold.operators.extractors import TGZ, ZIP
from pinfold.plans import elt, extract
from pinfold.queries.archives import elt_debug_listing
from pinfold.schemas import ARCHIVE_FILES
from pinfold.session import configured, small_batches
from pinfold.sources import files
from pinfold.sources.csv_lists import read_lists
from pinfold.sources.filesystems import TRANSFER_BYTES
from pinfold.streaming import loads
from tests.exports import (
    ARRIVED,
    SAVED_FILE,
    takeout_file_name,
    feature,
    geojson,
    list_csv,
    members,
    build_tar,
    build_zip,
)
from tests.helpers import assert_same_rows, make_df, write_tables

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
NUMBERS, ARCHIVE_BYTES = range(1, 25), 300_000
# A batch can exceed the limit because Spark includes the row that crosses it.
MAX_EXPECTED_BATCH_BYTES = TRANSFER_BYTES + 2 * ARCHIVE_BYTES


def make_padded_saved_list(cid: int) -> str:
    return geojson(feature(cid)).ljust(ARCHIVE_BYTES)


@pytest.fixture
def archives(spark) -> DataFrame:
    """Build synthetic archives that span several Arrow batches in a single partition."""
    entries = {
        n: members(make_padded_saved_list(n), wishlist=list_csv((100 + n, "")))
        for n in NUMBERS
    }
    rows = [
        (n, 8, takeout_file_name(n), ARRIVED, build_zip(entries[n])) for n in NUMBERS
    ]
    return make_df(spark, ARCHIVE_FILES, rows).coalesce(1)


@pytest.fixture
def largest_batch(spark, tmp_path, monkeypatch) -> Iterator[Callable[[], int]]:
    """Track the largest Arrow batch to or from Python, in bytes, under a high session limit."""
    log_path = tmp_path / "batch_sizes"
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def log_batch_sizes(batches):
        for batch in batches:
            with log_path.open("a") as stream:
                stream.write(f"{batch.nbytes}\n")
            yield batch

    def map_and_log(df, func, schema):
        return map_in_arrow(
            df, lambda batches: log_batch_sizes(func(log_batch_sizes(batches))), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_and_log)
    with configured(spark, {BATCH_BYTES_CONFIG_KEY: 64 << 20}):
        yield lambda: max(map(int, log_path.read_text().split()))


@pytest.fixture
def most_workers(spark, tmp_path, monkeypatch) -> Callable[[], int]:
    """Track the maximum number of Python workers used by a single task."""
    log_path = tmp_path / "tasks_of_workers"
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def map_and_log(df, func, schema):
        def log_task_attempt(batches):
            with log_path.open("a") as stream:
                stream.write(f"{TaskContext.get().taskAttemptId()}\n")
            return func(batches)

        return map_in_arrow(df, log_task_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_and_log)
    return lambda: max(Counter(log_path.read_text().split()).values())


@pytest.fixture
def inbox(archives, largest_batch, tmp_path, monkeypatch) -> str:
    """Write the archives to an inbox that is read by a single task."""
    monkeypatch.setattr(
        files, "_spread_over_tasks", lambda listing_df: listing_df.coalesce(1)
    )
    files.write_inbox(archives, str(tmp_path / "inbox"))
    return str(tmp_path / "inbox")


@pytest.mark.parametrize("job", [elt.run, loads.load_archives])
def test_inbox_load_uses_small_batches(warehouse, inbox, largest_batch, job):
    job(warehouse, inbox)
    expected = [(str(cid),) for n in NUMBERS for cid in (n, 100 + n)]
    assert_same_rows(warehouse.history.read().select("cid"), expected)
    assert largest_batch() < MAX_EXPECTED_BATCH_BYTES


@pytest.mark.parametrize("job", [elt.run, loads.load_archives])
def test_inbox_load_uses_one_python_worker_per_task(
    warehouse, inbox, most_workers, job
):
    job(warehouse, inbox)
    expected = [(str(cid),) for n in NUMBERS for cid in (n, 100 + n)]
    assert_same_rows(warehouse.history.read().select("cid"), expected)
    assert most_workers() == 1


def test_batch_limit_is_restored_after_last_overlapping_job_ends(spark):
    original_limit = spark.conf.get(BATCH_BYTES_CONFIG_KEY, None)
    with ExitStack() as second_job:
        with small_batches(spark):
            second_job.enter_context(small_batches(spark))
        assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == str(TRANSFER_BYTES)
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) == original_limit


def test_initial_run_exports_all_places_using_small_batches(
    warehouse, inbox, largest_batch
):
    output_path = (warehouse.root / "export").location
    elt.run(warehouse, inbox, export_to=output_path)
    exported_df = read_lists(warehouse.spark, output_path).select("list_name", "cid")
    assert_same_rows(exported_df, [("saved", str(n)) for n in NUMBERS])
    assert largest_batch() < MAX_EXPECTED_BATCH_BYTES


def test_member_extraction_uses_small_batches(warehouse, archives, largest_batch):
    members_df = extract.extract_members(warehouse, archives, [SAVED_FILE])
    assert_same_rows(
        members_df.select("file_id", "content"),
        [(n, make_padded_saved_list(n)) for n in NUMBERS],
    )
    assert largest_batch() < MAX_EXPECTED_BATCH_BYTES


def test_custom_extractor_uses_small_batches(warehouse, archives, largest_batch):
    tgz_rows = [
        (
            -n,
            8,
            takeout_file_name(n, ".tgz"),
            ARRIVED,
            build_tar(members(make_padded_saved_list(n))),
        )
        for n in NUMBERS
    ]
    mixed_df = archives.union(
        make_df(warehouse.spark, ARCHIVE_FILES, tgz_rows)
    ).coalesce(1)
    settings = extraction.ExtractionSettings(extractors=[ZIP, TGZ])
    counts_df = extraction.count_member_records(
        extract.screen_archives(warehouse, mixed_df, settings)
    )
    saved_df = counts_df.where("type = 'saved'").select(
        "file_id", "extractor", "distinct_places"
    )
    assert_same_rows(
        saved_df, [row for n in NUMBERS for row in [(n, "zip", 1), (-n, "tgz", 1)]]
    )
    assert largest_batch() < MAX_EXPECTED_BATCH_BYTES


def test_incomplete_place_listing_uses_small_batches(warehouse, inbox, largest_batch):
    inspected_df = extraction.inspect_archives(files.read_inbox(warehouse.spark, inbox))
    for listing_df in elt.write_listings(warehouse, inspected_df):
        assert_same_rows(
            listing_df.select("file_id", "cid"), [(n, str(100 + n)) for n in NUMBERS]
        )
    assert largest_batch() < MAX_EXPECTED_BATCH_BYTES


def test_incomplete_place_listing_uses_one_python_worker_per_task(
    spark, tmp_path, most_workers
):
    entries = {
        n: members(geojson(feature(n)), wishlist=list_csv((100 + n, "")))
        for n in NUMBERS
    }
    rows = [
        (n, 8, takeout_file_name(n), ARRIVED, build_zip(entries[n])) for n in NUMBERS
    ]
    listing_df = elt_debug_listing(
        spark, write_tables(tmp_path / "tables", {"archive_files": rows})
    )
    problems = ["no_name", "no_coordinates"]
    expected = [(n, str(100 + n), problem) for n in NUMBERS for problem in problems]
    assert_same_rows(listing_df.select("file_id", "cid", "problem"), expected)
    assert most_workers() == 1
