"""Inbox ingestion handles every data file, regardless of its name or size."""

import hashlib
import os
from pathlib import Path

import pytest

from pinfold.operators import extraction, extractors
from pinfold.plans import elt, extract
from pinfold.schemas import ARCHIVE_FILES
from pinfold.sources import files
from pinfold.sources.files import read_inbox, write_inbox
from pinfold.streaming import loads
from tests.exports import (
    ARRIVED,
    FAVOURITE_FILE,
    SAVED_FILE,
    WISHLIST_FILE,
    takeout_file_name,
    feature,
    geojson,
    write_files_in_order,
    list_csv,
    members,
    edge_case_archive_files,
    build_zip,
)
from tests.helpers import assert_same_rows, make_df, as_tuples


def holding(cid: int) -> bytes:
    return build_zip(members(geojson(feature(cid))))


def test_skips_only_marker_and_in_progress_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "_FOLDERS_PER_TASK", 3)
    names = ["8/_old/a.zip", "8/_a.zip", ".hidden/.a.zip", "a b%20:*[x].zip"]
    names += [f"{owner_id}/deep/er/still/a.zip" for owner_id in range(4)]
    markers = ["_SUCCESS", "8/.a.zip.crc", ".writing-7", "8/b.zip._COPYING_"]
    inbox = write_files_in_order(
        tmp_path / "in box%41", dict.fromkeys(names + markers, b"")
    )
    assert_same_rows(
        read_inbox(spark, inbox).select("path", "content"), [(n, b"") for n in names]
    )
    with pytest.raises(FileNotFoundError):
        read_inbox(spark, str(tmp_path / "nowhere"))


def test_files_over_2_gib_are_loaded_or_quarantined(warehouse, tmp_path):
    names = [
        f"8/_old/{takeout_file_name(1)}",
        f"8/{takeout_file_name(2)}",
        f"8/{takeout_file_name(3)}",
    ]
    inbox = write_files_in_order(
        tmp_path / "inbox", dict(zip(names, [holding(1), b"", b""]))
    )
    # Both files are sparse. ZIP allows arbitrary leading bytes, so the second is a valid archive.
    for name in names[1:]:
        os.truncate(Path(inbox, name), (2 << 30) + 1)
    with Path(inbox, names[2]).open("ab") as stream:
        stream.write(holding(3))

    assert_same_rows(elt.run(warehouse, inbox).select("cid"), [("1",), ("3",)])
    quarantined_df = warehouse.quarantined(extract.FAULTY_ARCHIVES).read()
    assert as_tuples(quarantined_df.select("path", "status")) == [
        (names[1], "unreadable")
    ]


def test_file_over_batch_limit_is_hashed_from_disk(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "_BATCH_BYTES", 10)
    inbox_df = read_inbox(
        spark, write_files_in_order(tmp_path, {takeout_file_name(1): holding(1)})
    )
    identified_df = extraction.identify(inbox_df).select("content", "hash")
    assert as_tuples(identified_df) == [(None, hashlib.sha256(holding(1)).hexdigest())]


@pytest.mark.parametrize("limit", [10, 1 << 20])
def test_deferred_inspection_matches_in_memory_inspection(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(extractors, "_FETCH_BYTES", limit)
    monkeypatch.setattr(extractors, "_BATCH_BYTES", limit)
    archives_df = make_df(spark, ARCHIVE_FILES, edge_case_archive_files())
    write_inbox(archives_df, str(tmp_path))
    columns = [
        "file_id",
        "owner_id",
        "path",
        "hash",
        "created_at",
        "part",
        "status",
        "member",
    ]
    deferred_df, expected_df = (
        extraction.inspect_parts(source_df).selectExpr(
            *columns, "to_json(lists) AS lists"
        )
        for source_df in (read_inbox(spark, str(tmp_path), deferred=True), archives_df)
    )
    assert_same_rows(deferred_df, expected_df)


def test_skips_deferred_file_deleted_after_listing(spark, tmp_path):
    inbox = write_files_in_order(
        tmp_path, {takeout_file_name(day): holding(day) for day in (1, 2)}
    )
    listing_df = read_inbox(spark, inbox, deferred=True)
    Path(inbox, takeout_file_name(1)).unlink()
    opened_df = extraction.open_archives(listing_df, [SAVED_FILE]).select(
        "path", "hash", "status"
    )
    assert as_tuples(opened_df) == [
        (takeout_file_name(2), hashlib.sha256(holding(2)).hexdigest(), "ok")
    ]


def test_single_archive_run_ignores_sibling_files(warehouse, tmp_path):
    inbox = write_files_in_order(
        tmp_path / "inbox",
        {f"8/{takeout_file_name(day)}": holding(day) for day in (1, 2)},
    )
    valid_df = elt.run(warehouse, f"{inbox}/8/{takeout_file_name(2)}")
    assert as_tuples(valid_df.select("owner_id", "cid")) == [(8, "2")]
    assert as_tuples(warehouse.archives.read().select("path")) == [
        (f"8/{takeout_file_name(2)}",)
    ]


def test_single_file_read_preserves_path_split_across_directories(spark, tmp_path):
    row = (5, 8, "é" * 200 + takeout_file_name(1), ARRIVED, b"bytes")
    write_inbox(make_df(spark, ARCHIVE_FILES, [row]), str(tmp_path))
    [written_path] = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert [
        actual[:3] for actual in as_tuples(read_inbox(spark, str(written_path)))
    ] == [row[:3]]


@pytest.mark.parametrize("files_per_batch", [None, 2])
def test_stream_assigns_ids_in_file_order_including_empty_file(
    warehouse, tmp_path, files_per_batch
):
    contents = {
        f"_old/{takeout_file_name(3)}": holding(1),
        takeout_file_name(2): b"",
        takeout_file_name(1): holding(3),
    }
    loads.load_archives(
        warehouse, write_files_in_order(tmp_path / "inbox", contents), files_per_batch
    )
    assert_same_rows(
        warehouse.archives.read().select("id", "path"), enumerate(contents, 1)
    )
    assert_same_rows(
        warehouse.history.read().select("cid", "archive_id"), [("1", 1), ("3", 3)]
    )


@pytest.fixture
def divided(spark, monkeypatch):
    """Build a valid, a malformed and an incomplete archive, each too large for a single row."""
    monkeypatch.setattr(extractors, "_BATCH_BYTES", 1)
    saved = geojson(feature(1))
    wishlist = list_csv((2, "x" * 3_000_000))
    archives = [
        members(saved, wishlist=wishlist),
        members(saved, '"', '"'),
        members(None, '"'),
    ]
    rows = [
        (file_id, 8, takeout_file_name(1), ARRIVED, build_zip(entries))
        for file_id, entries in enumerate(archives)
    ]
    return make_df(spark, ARCHIVE_FILES, rows)


def test_multi_row_archive_yields_all_places_or_none(divided):
    expected_failures = [
        (1, "malformed_member", FAVOURITE_FILE),
        (2, "missing_member", SAVED_FILE),
    ]
    inspected_df = extraction.inspect_archives(divided)
    places_df = extraction.extracted_places(inspected_df).selectExpr(
        "file_id", "cid", "length(name)"
    )
    assert_same_rows(places_df, [(0, "1", 4), (0, "2", 3_000_000)])
    failed_df = extraction.get_failed_files(inspected_df)
    assert_same_rows(failed_df.select("file_id", "status", "member"), expected_failures)
    statuses_df = extraction.get_file_statuses(extraction.inspect_parts(divided)).drop(
        "created_at"
    )
    assert_same_rows(statuses_df, [(0, "ok", None), *expected_failures])


def test_multi_row_archive_yields_each_member_once(warehouse, divided):
    members_df = extract.extract_members(warehouse, divided).where("file_id = 2")
    expected = [(SAVED_FILE, None), (FAVOURITE_FILE, '"'), (WISHLIST_FILE, list_csv())]
    assert_same_rows(members_df.select("requested_name", "content"), expected)


def test_member_exceeding_spark_value_limit_is_reported_as_oversized(
    divided, monkeypatch
):
    monkeypatch.setattr(extractors, "MAX_VALUE_BYTES", 1_000_000)
    statuses_df = extraction.get_file_statuses(extraction.inspect_parts(divided)).where(
        "file_id = 0"
    )
    assert as_tuples(statuses_df.select("status", "member")) == [
        ("oversized_member", WISHLIST_FILE)
    ]
