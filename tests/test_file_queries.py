"""Archive extraction and document parsing queries match a file-by-file reference implementation."""

from collections import Counter, defaultdict

import pytest

from pinfold.queries.promotions_sql import UPSERT_VALID_PLACES
from pinfold.queries.quality_sql import EXPORT_LISTS_CSV
from pinfold.schemas import ARCHIVE_FILES, ARCHIVES, HISTORY, MEMBER_FILES, VALID
from tests import brute_force as brute
from tests.exports import edge_case_archive_files, edge_case_member_files
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    run_duckdb_sql,
    running_queries,
    read_stored_rows,
    as_tuples,
    write_tables,
)


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.01")
    files = edge_case_archive_files()
    hashes = [brute.content_hash({"content": files[index][-1]}) for index in (1, 5, 12)]
    tables = {
        "archive_files": files,
        "member_files": edge_case_member_files(),
        "archives": [
            (n, 40 + n, "first seen", digest, n) for n, digest in enumerate(hashes, 1)
        ],
        "extracted_places": [
            (41, "1", "saved", "spot", None, None, 1, 1),
            (42, "3", "saved", " Spot\t", 1.0, 2.0, 2, 2),
            (42, "30", "saved", "Shorts", 1.0, 2.0, 2, 2),
            (50, "3", "saved", "SPOT", 1.0, 2.0, 2, 0),
        ],
        "scraped_coordinates": [("5", 2.0, 1.0)],
        "valid_places": [(41, "1", "wishlist", "Former list", 1.0, 2.0)],
    }
    return write_tables(tmp_path_factory.mktemp("odd"), tables)


def query_of(test: pytest.Function) -> str:
    return test.originalname.removeprefix("test_")


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    with running_queries(spark, data_dir, map(query_of, selected_tests)) as futures:
        yield futures


@pytest.fixture
def result(request, results):
    """Return the result of the query that the test is named after."""
    return results[query_of(request.node)].result()


@pytest.fixture(scope="module")
def files(data_dir) -> list[dict]:
    return read_stored_rows(data_dir, ARCHIVE_FILES)


@pytest.fixture(scope="module")
def members(data_dir) -> list[dict]:
    return read_stored_rows(data_dir, MEMBER_FILES)


@pytest.fixture(scope="module")
def registry(data_dir) -> dict[int, dict]:
    return {row["id"]: row for row in read_stored_rows(data_dir, ARCHIVES)}


@pytest.fixture(scope="module")
def history(data_dir) -> list[dict]:
    return read_stored_rows(data_dir, HISTORY)


@pytest.fixture(scope="module")
def ingested(files, registry, history) -> list[tuple]:
    return brute.ingest(files, list(registry.values()), history)


@pytest.fixture(scope="module")
def rejected(members) -> list[tuple[dict, brute.Record]]:
    return [
        (member, record)
        for member in members
        for record in brute.parse_records(member["file_name"], member["content"]) or []
        if record.cid is None
    ]


def filter_by_suffix(members: list[dict], suffix: str) -> list[tuple[int, str]]:
    return [
        (m["member_id"], m["content"])
        for m in members
        if m["file_name"].endswith(suffix)
    ]


def test_validate_archives(result, files):
    expected = [
        (f["file_id"], *brute.assess(f)[:2], brute.parse_export_time(f["path"]))
        for f in files
    ]
    assert_same_rows(result, expected)


def test_zip_member_extract(result, files):
    expected = []
    for file in files:
        if (
            file["path"].endswith(".zip")
            and (entries := brute.read_list_entries(file)) is not None
        ):
            for requested_name in brute.LISTS:
                name, text = entries.get(requested_name, (None, None))
                content = text and text.removeprefix(brute.BOM)
                expected.append((file["file_id"], requested_name, name, content))
    assert_same_rows(result, expected)


def test_extract_places(result, files):
    expected = [
        (
            f["file_id"],
            record_no,
            f["owner_id"],
            cid,
            list_type,
            *values,
            brute.parse_export_time(f["path"]),
        )
        for f in files
        for list_type, records in brute.assess(f).lists
        for record_no, cid, *values, _ in records
    ]
    assert_same_rows(result, expected)


def test_custom_extractor(result, files):
    expected = [
        (
            file["file_id"],
            list_type,
            file["path"][-3:],
            len(records),
            len({r.cid for r in records}),
        )
        for file in files
        for list_type, records in brute.assess(file, (".zip", ".tgz")).lists
    ]
    assert any(row[2] == "tgz" for row in expected)
    assert_same_rows(result, expected)


def test_elt_run(result, data_dir, history, ingested):
    rows = [tuple(row.values()) for row in history] + [row[1:] for row in ingested]
    expected = run_duckdb_sql(
        data_dir, UPSERT_VALID_PLACES, extracted_places=make_arrow_table(HISTORY, rows)
    )
    assert_same_rows(result, expected)


def test_elt_run_report(result, files, ingested):
    remaining_inserts = Counter((row[0], row[3]) for row in ingested)
    expected = []
    for file in sorted(files, key=lambda file: file["file_id"]):
        status = brute.assess(file).status
        for member, list_type in brute.LISTS.items():
            counts = [None] * 6
            if status == "ok":
                records = brute.parse_records(
                    member, brute.read_list_entries(file)[member][1]
                )
                places = brute.accepted(records)
                inserted = remaining_inserts.pop(
                    (brute.content_hash(file), list_type), 0
                )
                missing_names = sum(not place.name for place in places)
                missing_coordinates = sum(
                    not (place.latitude and place.longitude) for place in places
                )
                counts = [len(records), len(places), missing_names, missing_coordinates]
                counts += [inserted, len(places) - inserted]
            expected.append(
                (file["file_id"], member, file["owner_id"], status, *counts)
            )
    assert_same_rows(result, expected)


def test_elt_debug_listing(result, files):
    expected = []
    for file in files:
        for list_type, records in brute.assess(file).lists:
            for record_no, cid, name, *coordinates, _ in records:
                search_coordinates = None if None in coordinates else tuple(coordinates)
                problems = [("no_name", search_coordinates)] * (not name)
                problems += [("no_coordinates", None)] * (not all(coordinates))
                place = (
                    file["owner_id"],
                    cid,
                    name,
                    f"https://maps.example.com/?cid={cid}",
                )
                expected += [
                    (file["file_id"], list_type, record_no, p, *place, point)
                    for p, point in problems
                ]
    actual = [
        (*row, url and tuple(map(float, url.partition("&query=")[2].split(","))))
        for *row, url in as_tuples(result)
    ]
    assert_same_rows(actual, expected)


def test_elt_first_run_to_csv(result, data_dir, files):
    history = make_arrow_table(
        HISTORY, [row[1:] for row in brute.ingest(files, [], [])]
    )
    initial_tables = {
        "extracted_places": history,
        "valid_places": make_arrow_table(VALID, []),
    }
    valid_places = run_duckdb_sql(data_dir, UPSERT_VALID_PLACES, **initial_tables)
    expected = run_duckdb_sql(data_dir, EXPORT_LISTS_CSV, valid_places=valid_places)
    assert_same_rows(result, expected)


def test_elt_resume(result, files, registry, history, ingested):
    statuses_by_hash = defaultdict(set)
    for file in files:
        statuses_by_hash[brute.content_hash(file)].add(brute.assess(file).status)
    existing_counts = Counter(row["archive_id"] for row in history)
    inserted_counts = Counter(row[-1] for row in ingested)
    expected = []
    for archive_id, archive in registry.items():
        if statuses := statuses_by_hash.get(archive["hash"]):
            outcome = (
                "failed"
                if "ok" not in statuses
                else "repaired" if inserted_counts[archive_id] else "complete"
            )
            expected.append(
                (
                    archive_id,
                    existing_counts[archive_id],
                    inserted_counts[archive_id],
                    outcome,
                )
            )
    assert_same_rows(result, expected)


def test_stream_ingest_archives(result, ingested):
    expected = [row[:-1] for row in ingested]
    assert_same_rows(result, expected)


def test_geojson_places(result, members):
    expected = [
        (member_id, *record[:5])
        for member_id, text in filter_by_suffix(members, ".json")
        for record in brute.accepted(brute.geojson_list(text))
    ]
    assert_same_rows(result, expected)


def test_csv_records(result, members):
    expected = [
        (member_id, record_no, *map(row.get, ["Title", "Note", "URL", "Comment"]))
        for member_id, text in filter_by_suffix(members, ".csv")
        for record_no, row in enumerate(brute.csv_table(text) or [], 1)
    ]
    assert_same_rows(result, expected)


def test_csv_places(result, members):
    expected = [
        (member_id, *record[:3])
        for member_id, text in filter_by_suffix(members, ".csv")
        for record in brute.accepted(brute.csv_list(text))
    ]
    assert_same_rows(result, expected)


def test_custom_converter(result, members):
    converters = [
        ("pins", ".pins.csv", brute.pins_list),
        ("geojson", ".json", brute.geojson_list),
        ("csv", ".csv", brute.csv_list),
    ]
    parsed_members = {}
    for name, suffix, parse in converters:
        for member_id, text in filter_by_suffix(members, suffix):
            parsed_members.setdefault(member_id, (name, brute.accepted(parse(text))))
    expected = [
        (member_id, record.number, name, *record[1:5])
        for member_id, (name, records) in parsed_members.items()
        for record in records
    ]
    assert_same_rows(result, expected)


def test_convert_member_files(result, members, registry):
    expected = {}
    for member in sorted(members, key=lambda member: member["member_id"]):
        list_type = brute.list_of(member["file_name"])
        archive = registry.get(member["archive_id"])
        records = brute.parse_records(member["file_name"], member["content"])
        for _, cid, *values, _ in (
            brute.accepted(records) if list_type and archive else []
        ):
            row = (
                archive["owner_id"],
                cid,
                list_type,
                *values,
                archive["created_at"],
                archive["id"],
            )
            expected.setdefault((archive["id"], cid, list_type), row)
    assert_same_rows(result, expected.values())


def test_source_validity_counts(result, members):
    expected = []
    for member_id, archive_id, name, text in (member.values() for member in members):
        file_format = next(
            (ext for ext in ("json", "csv") if name.endswith(f".{ext}")), None
        )
        list_type = brute.list_of(name)
        records = brute.parse_records(name, text)
        if records is None:
            outcome = ("malformed" if file_format else "unsupported", None, None)
        else:
            outcome = (
                "ok" if list_type else "unknown_list",
                len(records),
                len(brute.accepted(records)),
            )
        expected.append((member_id, archive_id, file_format, list_type, *outcome))
    assert_same_rows(result, expected)


def test_rejected_records(result, rejected):
    expected = [
        (member["member_id"], r.number, r.name, r.url, "no_id" if r.url else "no_url")
        for member, r in rejected
    ]
    assert_same_rows(result, expected)


def test_match_rejected_records(result, rejected, registry, history):
    owners_by_name_and_cid = defaultdict(lambda: defaultdict(set))
    for row in history:
        owners_by_name_and_cid[brute.normalize_name(row["name"])][row["cid"]].add(
            row["owner_id"]
        )
    owners_by_name_and_cid.pop("", None)
    expected = []
    for member, record in rejected:
        owner_id = registry.get(member["archive_id"], {}).get("owner_id")
        candidates = owners_by_name_and_cid[brute.normalize_name(record.name)].items()
        if ranking := [
            (owner_id not in owners, -len(owners), cid) for cid, owners in candidates
        ]:
            is_cross_owner, _, cid = min(ranking)
            expected.append(
                (
                    member["member_id"],
                    record.number,
                    cid,
                    len(ranking),
                    not is_cross_owner,
                )
            )
    assert expected
    assert_same_rows(result, expected)


def test_near_match_rejected_names(result, rejected, history):
    cids_by_name = defaultdict(set)
    for row in history:
        cids_by_name[brute.normalize_name(row["name"])].add(row["cid"])
    expected = [
        (unmatched_name, name, len(cids), min(cids))
        for unmatched_name in {
            brute.normalize_name(record.name) for _, record in rejected
        }
        - set(cids_by_name)
        for name, cids in cids_by_name.items()
        if min(len(unmatched_name), len(name)) >= 5
        and brute.is_one_edit_apart(unmatched_name, name)
    ]
    assert expected
    assert_same_rows(result, expected)
