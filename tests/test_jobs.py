"""End-to-end tests for batch job output and idempotency, using real files and tables."""

from pathlib import Path

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, pandas_udf, transform

from pinfold.operators import extraction, keyed
from pinfold.operators.converters import Converter, place_record
from pinfold.operators.extraction import ExtractionSettings
from pinfold.operators.extractors import ZIP, Extractor
from pinfold.plans import elt, extract, load, maintain, publish
from pinfold.plans.analyze import analyze
from pinfold.schemas import (
    ARCHIVE_FILES,
    ARCHIVES,
    COORDINATE_ENTRIES,
    HISTORY,
    MANUAL,
    STAGED,
    VALID,
)
from pinfold.session import configured
from pinfold.sources.files import read_documents, read_inbox
from pinfold.sources.storage import Folder
from pinfold.sources.tables import Table
from tests.exports import (
    ARRIVED,
    takeout_file_name,
    exported_at,
    feature,
    geojson,
    write_files_in_order,
    list_csv,
    members,
    build_zip,
)
from tests.helpers import (
    NAN,
    SimulatedJobFailure,
    assert_same_rows,
    make_df,
    fail_before_write,
    as_tuples,
)

FIRST_ARCHIVE = build_zip(members(geojson(feature(1, "Old"), feature(2, None), None)))
SECOND_ARCHIVE = build_zip(
    members(favourite=list_csv((1, "New"), (1, "Repeat"), (3, "Nowhere")))
)
EXPECTED_PUBLISHED_ROWS = [(8, "1", "favourite", "New", 10.0, 20.0)]
EXPECTED_LOADED_ROWS = [
    (8, "1", "favourite", "New", None, None, exported_at(2), 1),
    (8, "3", "favourite", "Nowhere", None, None, exported_at(2), 1),
    (8, "1", "saved", "Old", 10.0, 20.0, exported_at(1), 2),
    (8, "2", "saved", None, 10.0, 20.0, exported_at(1), 2),
]


@pytest.fixture
def inbox(tmp_path) -> str:
    """Write an export, a late-arriving older one, a duplicate, an undated file and an empty file."""
    files = {
        f"8/{takeout_file_name(2)}": SECOND_ARCHIVE,
        f"8/late arrivals/{takeout_file_name(1)}": FIRST_ARCHIVE,
        f"9/{takeout_file_name(9)}": FIRST_ARCHIVE,
        "notes.zip": SECOND_ARCHIVE,
        takeout_file_name(5): b"",
    }
    return write_files_in_order(tmp_path / takeout_file_name(20, " inbox"), files)


def assert_finished(warehouse) -> None:
    assert_same_rows(warehouse.valid.read(), EXPECTED_PUBLISHED_ROWS)
    assert_same_rows(warehouse.history.read(), EXPECTED_LOADED_ROWS)
    registered_df = warehouse.archives.read().select("id", "owner_id", "created_at")
    expected = [(1, 8, exported_at(2)), (2, 8, exported_at(1)), (3, 0, exported_at(5))]
    assert_same_rows(registered_df, expected)
    quarantined_df = (
        warehouse.quarantined(extract.FAULTY_ARCHIVES).read().select("path", "status")
    )
    assert_same_rows(
        quarantined_df, [("notes.zip", "undated"), (takeout_file_name(5), "unreadable")]
    )
    incomplete_df = warehouse.quarantined(publish.INCOMPLETE_RECORDS).read()
    assert_same_rows(incomplete_df, [(8, "2", "saved", None, 10.0, 20.0)])


def test_run_populates_tables_and_is_idempotent(warehouse, inbox):
    counts = {"parsed": 9, "accepted": 7, "nameless": 2, "unlocated": 3}
    for inserted in (4, 0):
        elt.run(warehouse, inbox)
        assert_finished(warehouse)
        metrics = warehouse.report("elt").read().first().asDict()
        assert metrics == {**counts, "inserted": inserted, "skipped": 7 - inserted}


def test_run_reports_member_counts_and_optionally_lists_incomplete_places(
    warehouse, inbox
):
    elt.run(warehouse, inbox)
    report_df = warehouse.report(elt.MEMBERS).read().where("objects IS DISTINCT FROM 0")
    counts_df = report_df.drop("path", "member", "owner_id").distinct()
    valid_counts = [
        (1000, 3, 3, 0, 3, 2, 1),
        (2000, 3, 2, 1, 0, 2, 0),
        (3000, 3, 2, 1, 0, 0, 2),
    ]
    expected = [(file_id, "ok", *counts) for file_id, *counts in valid_counts]
    expected += [(4000, "undated", *[None] * 6), (5000, "unreadable", *[None] * 6)]
    assert_same_rows(counts_df, expected)
    assert not warehouse.report(elt.NAMELESS).exists()

    elt.run(warehouse, inbox, list_incomplete=True)
    no_name_df, no_coords_df = (
        warehouse.report(name).read() for name in (elt.NAMELESS, elt.UNLOCATED)
    )
    assert_same_rows(no_name_df.select("file_id", "cid"), [(2000, "2"), (3000, "2")])
    assert_same_rows(no_coords_df.select("name"), [("New",), ("Repeat",), ("Nowhere",)])


@pytest.mark.parametrize("table", ["history", "valid"])
def test_resume_completes_failed_run(warehouse, inbox, table):
    with fail_before_write(getattr(warehouse, table)), pytest.raises(
        SimulatedJobFailure
    ):
        elt.run(warehouse, inbox)
    outcomes_df = elt.resume(warehouse, read_inbox(warehouse.spark, inbox))
    valid_outcome = (0, 2, "repaired") if table == "history" else (2, 0, "complete")
    assert_same_rows(
        outcomes_df, [(1, *valid_outcome), (2, *valid_outcome), (3, 0, 0, "failed")]
    )
    assert_same_rows(warehouse.valid.read(), EXPECTED_PUBLISHED_ROWS)
    assert_same_rows(warehouse.history.read(), EXPECTED_LOADED_ROWS)


def test_run_produces_same_tables_with_broadcast_disabled(
    warehouse, inbox, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_ROWS", 0)
    with configured(warehouse.spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for _ in range(2):
            elt.run(warehouse, inbox)
    assert_finished(warehouse)


def test_out_of_memory_task_is_retried_without_quarantining_file(warehouse, inbox):
    def fail_on_first_attempt(content):
        if TaskContext.get().attemptNumber() == 0:
            raise MemoryError
        return ZIP.entries(content)

    flaky_extractor = Extractor("zip", ".zip", fail_on_first_attempt)
    elt.run(warehouse, inbox, ExtractionSettings(extractors=[flaky_extractor]))
    assert_finished(warehouse)


def test_members_url_marker_and_converters_are_configurable(spark):
    @pandas_udf("array<string>")
    def split_lines(texts: pd.Series) -> pd.Series:
        return texts.str.split()

    def parse_cid_lines(text):
        return transform(
            split_lines(text), lambda line: place_record(line, lit("Listed"))
        )

    settings = ExtractionSettings(
        members=["Want to go.json", "Saved Places.txt"],
        url_marker="://atlas.test/?id=",
        converters=[Converter("lines", ".txt", parse_cid_lines)],
    )
    wishlist_json = geojson(feature(1), feature(2)).replace(
        "maps.example.com/?cid=2", "atlas.test/?id=2"
    )
    content = build_zip({"Want to go.json": wishlist_json, "Saved Places.txt": "3\n4"})
    files_df = make_df(
        spark, ARCHIVE_FILES, [(1, 1, takeout_file_name(1), ARRIVED, content)]
    )
    places_df = extraction.extracted_places(
        extraction.inspect_archives(files_df, settings)
    )
    expected = [("2", "wishlist"), ("3", "saved"), ("4", "saved")]
    assert_same_rows(places_df.select("cid", "type"), expected)


@pytest.mark.parametrize("names", [[], ["Weekend.csv"], ["Want to go.kml"]])
def test_settings_reject_empty_or_unsupported_members(names):
    with pytest.raises(ValueError):
        ExtractionSettings(members=names)


def test_highly_compressed_archive_is_fully_extracted(spark):
    large_csv = list_csv(*[(cid, "x" * 100_000) for cid in range(400)])
    contents = [SECOND_ARCHIVE, build_zip(members(wishlist=large_csv)), SECOND_ARCHIVE]
    rows = [
        (file_id, 1, takeout_file_name(1), ARRIVED, content)
        for file_id, content in enumerate(contents)
    ]
    inspected_df = extraction.inspect_archives(
        make_df(spark, ARCHIVE_FILES, rows).coalesce(1)
    )
    counts_df = extraction.extracted_places(inspected_df).groupBy("file_id").count()
    assert_same_rows(counts_df, [(0, 3), (1, 400), (2, 3)])


def test_invalid_documents_are_quarantined_with_reason(spark, warehouse, tmp_path):
    warehouse.archives.append(make_df(spark, ARCHIVES, [(4, 8, "path", "hash", 100)]))
    csv_bytes = list_csv((1, "Bad ? byte")).encode().replace(b"? ", b"\xff ")
    reasons = {
        "4/Want to go.json": "malformed",
        "4/Want to go.kml": "unsupported",
        "4/Weekend.csv": "unknown_list",
        "5/Want to go.csv": "unregistered_archive",
    }
    folder = write_files_in_order(
        tmp_path / "unpacked", dict.fromkeys(["4/Want to go.csv", *reasons], csv_bytes)
    )
    inserted_df = extract.load_documents(warehouse, read_documents(spark, folder))
    assert as_tuples(inserted_df) == [
        (8, "1", "wishlist", "Bad \ufffd byte", None, None, 100, 4)
    ]
    quarantined_df = warehouse.quarantined(extract.FAULTY_DOCUMENTS).read()
    assert_same_rows(quarantined_df.select("file_name", "status"), reasons.items())


@pytest.fixture
def staged(spark, warehouse):
    warehouse.archives.append(
        make_df(spark, ARCHIVES, [(n, 8, "path", f"h{n}", 5) for n in (1, 2)])
    )
    rows = [
        (1, 8, "a", "saved", "First", 1.0, 2.0, 5, 1),
        (2, 8, "a", "saved", "Second", NAN, NAN, 5, 1),
        (3, 8, "b", "saved", "Beside a faulty row", 1.0, 2.0, 5, 2),
        (4, 8, None, "saved", "No id", 1.0, 2.0, 5, 2),
        (5, 8, "c", "saved", "Unknown archive", 1.0, 2.0, 5, 3),
        (6, 8, "d", "saved", "No archive", 1.0, 2.0, 5, None),
    ]
    return make_df(spark, STAGED, rows)


def test_invalid_row_rejects_its_archive_and_load_is_idempotent(warehouse, staged):
    assert [load.load_places(warehouse, staged).count() for _ in range(2)] == [1, 0]
    rejected_df = (
        warehouse.quarantined(load.REJECTED_PLACES).read().select("seq", "reason")
    )
    missing_value_rows = [(seq, "missing_value") for seq in (3, 4, 6)]
    assert_same_rows(rejected_df, [*missing_value_rows, (5, "unregistered_archive")])
    expected_counts = [
        (1, 2, 0, 2, 0),
        (2, 2, 0, 0, 2),
        (3, 1, 0, 0, 1),
        (None, 1, 0, 0, 1),
    ]
    assert_same_rows(warehouse.report("load_places").read(), expected_counts)


def test_incremental_promotion_recovers_from_failure(warehouse, staged):
    with fail_before_write(warehouse.valid), pytest.raises(SimulatedJobFailure):
        load.load_and_publish(warehouse, staged)
    load.load_and_publish(warehouse, staged)
    assert as_tuples(warehouse.valid.read()) == [(8, "a", "saved", "First", 1.0, 2.0)]
    assert warehouse.history.read().count() == 1


def test_incomplete_coordinate_entry_does_not_block_valid_entries(spark, warehouse):
    rows = [
        (1, "a", NAN, 1.0),
        (2, "a", 2.0, 0.0),
        (2, "a", 2.0, 0.0),
        (3, "a", 3.0, 3.0),
    ]
    load.load_coordinates(warehouse, make_df(spark, COORDINATE_ENTRIES, rows))
    assert as_tuples(warehouse.lookup.read()) == [("a", 2.0, 0.0)]
    assert_same_rows(warehouse.quarantined(load.REJECTED_COORDINATES).read(), rows[:1])
    assert as_tuples(warehouse.report("load_coordinates").read()) == [(4, 1, 2, 1)]


def test_manual_place_is_added_to_lookup_and_preserved_by_promotion(spark, warehouse):
    rows = [
        (seq, 8, "m", "saved", name, 1.0, 2.0)
        for seq, name in enumerate([None, "Kept", "Late"])
    ]
    load.insert_manual_places(warehouse, make_df(spark, MANUAL, rows))
    assert as_tuples(publish.publish(warehouse)) == [rows[1][1:]]
    assert as_tuples(warehouse.lookup.read()) == [("m", 2.0, 1.0)]
    rejected_df = (
        warehouse.quarantined(load.REJECTED_MANUAL_PLACES)
        .read()
        .select("seq", "outcome")
    )
    assert_same_rows(rejected_df, [(0, "missing_value"), (2, "duplicate_key")])


def test_publish_per_owner_rolls_back_only_failed_owner(spark, warehouse):
    existing_rows = [(owner, "a", "saved", "Stored", 9.0, 9.0) for owner in (1, 2)]
    updates = [(1, "a", "New"), (1, "b", None), (2, "a", "New")]
    history_rows = [
        (owner, cid, "saved", name, 1.0, 2.0, 5, owner) for owner, cid, name in updates
    ]
    warehouse.valid.replace(make_df(spark, VALID, existing_rows))
    warehouse.history.append(make_df(spark, HISTORY, history_rows))
    publish.publish_per_owner(warehouse)
    assert_same_rows(warehouse.valid.read(), [existing_rows[0], history_rows[2][:6]])
    assert as_tuples(warehouse.quarantined(publish.INCOMPLETE_RECORDS).read()) == [
        history_rows[1][:6]
    ]


def test_repair_lookup_axes_is_idempotent(spark, warehouse):
    warehouse.history.append(
        make_df(spark, HISTORY, [(1, "a", "saved", "A", 1.0, 2.0, 5, 1)])
    )
    load.load_coordinates(
        warehouse, make_df(spark, COORDINATE_ENTRIES, [(1, "a", 1.0, 2.0)])
    )
    for repaired in (True, False):
        assert as_tuples(maintain.repair_lookup_axes(warehouse)) == [
            ("a", 2.0, 1.0, repaired)
        ]


def test_analyze_writes_human_readable_reports(spark, warehouse, tmp_path):
    rows = [
        (8, "a", list_type, None, 0.0, 2.5, 5, archive_id)
        for archive_id in range(40, 0, -1)
        for list_type in ("saved", "wishlist")
    ]
    warehouse.history.append(make_df(spark, HISTORY, rows))
    assert as_tuples(analyze(warehouse, str(tmp_path))) == [(8, 80, 40)]
    unpromoted_df = Table(Folder(spark, str(tmp_path / "unpromoted"))).read()
    formatted_df = unpromoted_df.select("name", "latitude", "longitude").distinct()
    assert as_tuples(formatted_df) == [("n/a", "n/a", "2.5")]
    part_files = sorted(Path(tmp_path, "multi_list").glob("*/*.parquet"))
    assert [
        line for path in part_files for line in pd.read_parquet(path)["line_no"]
    ] == [*range(1, 41)]
    assert not warehouse.valid.exists()
