"""Tests for the streaming jobs across micro-batch boundaries, restarts and failures."""

import os
import random
from datetime import UTC, datetime
from itertools import chain
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pinfold.plans.extract import FAULTY_ARCHIVES
from pinfold.plans.load import REJECTED_PLACES
from pinfold.queries import streams_sql
from pinfold.schemas import (
    ARCHIVE_FILES,
    ARCHIVES,
    COORDINATE_ENTRIES,
    HISTORY,
    STAGED,
    TableSpec,
)
from pinfold.session import configured
from pinfold.streaming import loads, views
from pinfold.streaming.batches import (
    for_each_batch,
    for_each_update,
    read_feed,
    read_aggregation_state,
)
from tests.awkward import generate_edge_case_tables
from tests.exports import (
    takeout_file_name,
    feature,
    geojson,
    write_files_in_order,
    members,
    build_zip,
)
from tests.helpers import (
    NAN,
    SimulatedJobFailure,
    make_arrow_table,
    assert_same_rows,
    make_df,
    run_duckdb_sql,
    fail_before_write,
    as_tuples,
    write_tables,
)


@pytest.fixture
def feed(tmp_path) -> str:
    (tmp_path / "feed").mkdir()
    return str(tmp_path / "feed")


def append_feed_file(feed_dir: str, spec: TableSpec, *rows: tuple) -> None:
    """Add a Parquet file to the feed with a later modification time than the existing files."""
    file_number = len(os.listdir(feed_dir)) + 1
    path = Path(feed_dir, f"{file_number}.parquet")
    pq.write_table(make_arrow_table(spec, rows), path)
    os.utime(path, (file_number, file_number))


def test_archives_load_exactly_once_after_failure_regardless_of_file_age(
    warehouse, tmp_path
):
    first_zip, second_zip = (
        build_zip(members(geojson(feature(cid)))) for cid in (1, 2)
    )
    inbox = write_files_in_order(
        tmp_path / "inbox",
        {takeout_file_name(2): first_zip, takeout_file_name(3): b"no archive"},
    )
    os.utime(Path(inbox, takeout_file_name(3)))
    with fail_before_write(warehouse.history), pytest.raises(SimulatedJobFailure):
        loads.load_archives(warehouse, inbox)

    write_files_in_order(
        tmp_path / "inbox",
        {
            takeout_file_name(1): second_zip,
            takeout_file_name(4): first_zip,
            takeout_file_name(5): b"",
        },
    )
    loads.load_archives(warehouse, inbox)
    assert_same_rows(
        warehouse.history.read().select("cid", "archive_id"), [("1", 1), ("2", 3)]
    )
    assert_same_rows(
        warehouse.archives.read().select("path"),
        [(takeout_file_name(n),) for n in (2, 3, 1, 5)],
    )
    faulty_df = warehouse.quarantined(FAULTY_ARCHIVES).read().select("path", "status")
    assert_same_rows(
        faulty_df,
        [(takeout_file_name(3), "unreadable"), (takeout_file_name(5), "unreadable")],
    )


def test_rows_are_loaded_and_quarantined_exactly_once_after_failure(
    spark, warehouse, feed
):
    warehouse.archives.append(make_df(spark, ARCHIVES, [(1, 8, "path", "hash", 5)]))

    def make_staged_row(seq: int, cid: str | None) -> tuple:
        return (seq, 8, cid, "saved", f"Row {seq}", NAN, 0.0, 5, 1)

    append_feed_file(
        feed,
        STAGED,
        make_staged_row(2, "a"),
        make_staged_row(1, "a"),
        make_staged_row(3, None),
    )
    append_feed_file(feed, STAGED, make_staged_row(4, "a"), make_staged_row(5, "b"))
    with fail_before_write(warehouse.history), pytest.raises(SimulatedJobFailure):
        loads.load_places(warehouse, feed, files_per_batch=1)
    for _ in range(2):
        loads.load_places(warehouse, feed, files_per_batch=1)

    loaded_df = warehouse.history.read().select("cid", "name", "latitude", "longitude")
    assert_same_rows(loaded_df, [("a", "Row 1", None, 0.0), ("b", "Row 5", None, 0.0)])
    rejected_df = warehouse.quarantined(REJECTED_PLACES).read()
    assert as_tuples(rejected_df.select("seq", "reason")) == [(3, "missing_value")]


def test_processed_batch_is_not_read_again(warehouse, feed):
    progress = warehouse.progress("entries")
    batches = []
    for seq in (1, 2):
        append_feed_file(feed, COORDINATE_ENTRIES, (seq, "a", 1.0, 2.0))
        entries_df = read_feed(warehouse.spark, feed, COORDINATE_ENTRIES).select("seq")
        for_each_batch(
            entries_df,
            progress,
            lambda batch_df, _: batches.append(as_tuples(batch_df)),
        )
        for processed_file in Path(progress.location).glob("outbox/*.parquet"):
            processed_file.unlink()
    assert batches == [[(1,)], [(2,)]]


def test_place_is_released_exactly_once_after_failure(spark, warehouse, feed):
    history_rows = [
        (8, "a", "saved", "Half", 7.0, None, 5, 1),
        (9, "a", "saved", "Whole", 1.0, 1.0, 5, 2),
    ]
    warehouse.history.append(make_df(spark, HISTORY, history_rows))
    append_feed_file(feed, COORDINATE_ENTRIES, (1, "a", NAN, 1.0), (2, "a", 20.0, 10.0))
    with fail_before_write(loads.released_places(warehouse)), pytest.raises(
        SimulatedJobFailure
    ):
        loads.locate_places(warehouse, feed)
    append_feed_file(feed, COORDINATE_ENTRIES, (3, "a", 30.0, 30.0))
    loads.locate_places(warehouse, feed)
    released_df = loads.released_places(warehouse).read()
    assert as_tuples(released_df) == [(8, "a", "saved", "Half", 7.0, 20.0, 2)]
    assert as_tuples(warehouse.lookup.read()) == [("a", 20.0, 10.0)]


def test_each_batch_writes_only_affected_records(warehouse, feed):
    append_feed_file(
        feed,
        HISTORY,
        (8, "a", "favourite", "New", None, None, 9, 1),
        (8, "b", "saved", "Other", 3.0, 4.0, 9, 1),
    )
    append_feed_file(feed, HISTORY, (8, "a", "saved", "Old", 1.0, 2.0, 1, 2))
    views.promote_places(warehouse, feed, files_per_batch=1)
    append_feed_file(feed, HISTORY, (8, "a", "wishlist", "Newest", None, None, 10, 3))
    promoted_df = views.promote_places(warehouse, feed)

    expected = [
        (8, "a", "wishlist", "Newest", 1.0, 2.0),
        (8, "b", "saved", "Other", 3.0, 4.0),
    ]
    assert_same_rows(promoted_df, expected)
    updates_df = (
        views.record_updates(warehouse).read().select("batch", "name", "latitude")
    )
    expected = [
        (0, "New", None),
        (0, "Other", 3.0),
        (1, "New", 1.0),
        (2, "Newest", 1.0),
    ]
    assert_same_rows(updates_df, expected)


def test_late_file_with_earlier_arrival_time_updates_duplicate_counts(warehouse, feed):
    def ingest_and_count_duplicates(day: int) -> list[tuple]:
        arrived_at = datetime(2025, 3, day, 23, tzinfo=UTC)
        append_feed_file(
            feed,
            ARCHIVE_FILES,
            (day, 8, takeout_file_name(1), arrived_at, b"same bytes"),
        )
        views.monitor_inbox(warehouse, feed)
        daily_df = warehouse.derived("inbox_days").read()
        return sorted(
            as_tuples(daily_df.selectExpr("day(arrival_date)", "repeated_files"))
        )

    assert ingest_and_count_duplicates(5) == [(5, 0)]
    assert ingest_and_count_duplicates(2) == [(2, 0), (5, 1)]


def test_no_update_is_lost_when_sink_lags_beyond_state_retention(
    spark, warehouse, feed
):
    for cid in "abcd":
        append_feed_file(feed, HISTORY, (8, cid, "saved", "Spot", 1.0, 2.0, 9, 1))
    counts_df = (
        read_feed(spark, feed, HISTORY, files_per_batch=1).groupBy("cid").count()
    )
    progress = warehouse.progress("counts")
    batches = []
    with configured(spark, {"spark.sql.streaming.minBatchesToRetain": 1}):
        noop_writer = (
            counts_df.writeStream.format("noop")
            .outputMode("update")
            .trigger(availableNow=True)
        )
        noop_writer.start(
            checkpointLocation=(progress / "checkpoint").location
        ).awaitTermination()
    for_each_update(
        counts_df, progress, lambda batch_df, _: batches.append(as_tuples(batch_df))
    )
    assert len(batches) < 4
    assert_same_rows(chain(*batches), [(cid, 1) for cid in "abcd"])


@pytest.mark.parametrize(
    "view", [views.promote_places, views.multi_list, views.monitor_inbox]
)
def test_empty_feed_returns_no_rows(warehouse, feed, view):
    assert view(warehouse, feed).isEmpty()


def test_batch_ids_are_sequential(warehouse, feed):
    for seq in range(12):
        append_feed_file(feed, COORDINATE_ENTRIES, (seq, "a", 1.0, 2.0))
    entries_df = read_feed(warehouse.spark, feed, COORDINATE_ENTRIES, 1)
    batches = []
    progress = warehouse.progress("odd name %41")
    for_each_batch(
        entries_df,
        progress,
        lambda batch_df, batch_id: batches.append((batch_id, batch_df.first().seq)),
    )
    assert batches == [(str(seq), seq) for seq in range(12)]


def test_read_aggregation_state_rejects_intermediate_buffers(warehouse, feed):
    append_feed_file(feed, COORDINATE_ENTRIES, (1, "a", 1.0, 2.0))
    means_df = (
        read_feed(warehouse.spark, feed, COORDINATE_ENTRIES)
        .groupBy("cid")
        .avg("latitude")
    )
    for_each_update(means_df, warehouse.progress("means"))
    with pytest.raises(ValueError, match="instead of the results"):
        read_aggregation_state(means_df, warehouse.progress("means"))


def test_multi_list_writes_only_places_added_to_another_list(warehouse, feed):
    def make_staged_row(cid: str, list_type: str) -> tuple:
        return (1, 8, cid, list_type, None, None, None, 5, 1)

    append_feed_file(
        feed,
        STAGED,
        make_staged_row("a", "saved"),
        make_staged_row("a", "wishlist"),
        make_staged_row("b", "saved"),
    )
    with fail_before_write(warehouse.derived("sightings")), pytest.raises(
        SimulatedJobFailure
    ):
        views.multi_list(warehouse, feed)
    append_feed_file(
        feed, STAGED, make_staged_row("a", "saved"), make_staged_row("b", "favourite")
    )
    expected = [("a", "saved,wishlist"), ("b", "favourite,saved")]
    assert_same_rows(views.multi_list(warehouse, feed).select("cid", "types"), expected)
    assert_same_rows(
        views.multi_list_updates(warehouse).read().select("cid", "types"), expected
    )


@pytest.mark.parametrize(
    ("view", "spec", "statement"),
    [
        (views.promote_places, HISTORY, streams_sql.STREAM_PROMOTE_PLACES),
        (views.multi_list, STAGED, streams_sql.STREAM_MULTI_LIST),
        (views.monitor_inbox, ARCHIVE_FILES, streams_sql.STREAM_INBOX_MONITOR),
    ],
    ids=["promote_places", "multi_list", "monitor_inbox"],
)
def test_view_matches_reference_sql_for_out_of_order_input(
    warehouse, feed, tmp_path, view, spec, statement
):
    rows = generate_edge_case_tables(seed=2)[spec.name]
    shuffled_rows = random.Random(0).sample(rows, len(rows))
    for start in range(3):
        append_feed_file(feed, spec, *shuffled_rows[start::3])
    expected = run_duckdb_sql(
        write_tables(tmp_path / "tables", {spec.name: rows}), statement
    )
    assert_same_rows(view(warehouse, feed, files_per_batch=1), expected)
