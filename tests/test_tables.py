"""Tests for versioned tables, shared storage and the CSV export."""

import csv
import random
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from pinfold.schemas import ARCHIVE_FILES, LOOKUP, VALID
from pinfold.sources.csv_lists import read_lists, write_lists
from pinfold.sources.files import read_inbox, write_inbox
from pinfold.sources.storage import Folder
from pinfold.sources.tables import Warehouse
from tests.exports import edge_case_archive_files
from tests.helpers import assert_same_rows, make_df, as_tuples, write_tables


def make_lookup_df(spark, cid: str):
    return make_df(spark, LOOKUP, [(cid, 1.0, 2.0)])


def collect_sorted_cids(df) -> list[str]:
    return sorted(cid for (cid,) in as_tuples(df.select("cid")))


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    assert warehouse.valid.read().dtypes == make_df(warehouse.spark, VALID).dtypes
    assert warehouse.valid.read().isEmpty()


def test_append_preserves_seed_data_and_replace_overwrites_it(spark, tmp_path):
    seed = write_tables(tmp_path / "seed", {LOOKUP.name: [("seed", 1.0, 2.0)]})
    table = Warehouse(spark, str(tmp_path / "root"), seed).lookup
    table.append(make_lookup_df(spark, "a"))
    snapshot_df = table.read()
    table.replace(snapshot_df.where("cid = 'a'"))
    table.append(make_lookup_df(spark, "b"))
    assert (collect_sorted_cids(snapshot_df), collect_sorted_cids(table.read())) == (
        ["a", "seed"],
        ["a", "b"],
    )
    assert collect_sorted_cids(table.read_added()) == ["b"]
    assert [Path(location).name for location in table.superseded()] == [
        "00000001-added"
    ]


def test_table_supports_external_location(spark, tmp_path):
    external_locations = {LOOKUP.name: str(tmp_path / "shared")}
    Warehouse(spark, str(tmp_path / "one"), locations=external_locations).lookup.append(
        make_lookup_df(spark, "a")
    )
    assert collect_sorted_cids(
        Warehouse(
            spark, str(tmp_path / "two"), locations=external_locations
        ).lookup.read()
    ) == ["a"]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.lookup
    table.replace(make_lookup_df(spark, "old"))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("cid", raise_error("stop").cast("string"))
        )
    assert collect_sorted_cids(table.read()) == ["old"]
    table.append(make_lookup_df(spark, "new"))
    assert collect_sorted_cids(table.read()) == ["new", "old"]


def test_read_ignores_uncommitted_files(spark, warehouse):
    warehouse.lookup.append(make_lookup_df(spark, "lost"))
    next(Path(warehouse.lookup.folder.location).glob("*/_SUCCESS")).unlink()
    warehouse.lookup.append(make_lookup_df(spark, "kept"))
    assert collect_sorted_cids(warehouse.lookup.read()) == ["kept"]


def test_append_is_idempotent_per_batch_id(spark, warehouse):
    warehouse.lookup.append(make_lookup_df(spark, "first"), batch="11")
    assert collect_sorted_cids(
        warehouse.lookup.append(make_lookup_df(spark, "retry"), batch="11")
    ) == ["first"]
    warehouse.lookup.append(make_lookup_df(spark, "other"), batch="1")
    assert collect_sorted_cids(warehouse.lookup.read()) == ["first", "other"]


def test_quarantining_again_adds_only_new_rows(spark, warehouse):
    warehouse.quarantine("rows", make_lookup_df(spark, "a"))
    warehouse.quarantine(
        "rows", make_lookup_df(spark, "a").union(make_lookup_df(spark, "b"))
    )
    assert collect_sorted_cids(warehouse.quarantined("rows").read()) == ["a", "b"]


def test_scratch_folder_is_created_on_shared_storage(spark):
    scratch = Folder.scratch(spark)
    shared_root = spark.sparkContext.getCheckpointDir().rpartition("/")[0]
    assert scratch.exists() and scratch.qualified().startswith(shared_root)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext = mock.Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Folder.scratch(mock_spark)


def test_write_inbox_is_idempotent_on_task_retry(spark, tmp_path):
    files_df = make_df(spark, ARCHIVE_FILES, edge_case_archive_files())
    for _ in range(2):
        write_inbox(files_df, str(tmp_path))
    actual_df = read_inbox(spark, str(tmp_path)).select(*files_df.columns)
    assert_same_rows(actual_df.drop("arrived_at"), files_df.drop("arrived_at"))


def test_csv_export_round_trips_arbitrary_names(spark, tmp_path):
    rng = random.Random(0)
    tokens = [*"\",\\\n\r\t #'a\x00\ufeff 🌿", "\r\n", '""', "NULL", "\\N"]
    names = ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(3000)] + [
        "x" * 99_999
    ]
    rows = [
        (n, name, "saved", name, rng.random() * 1e-5, -n / 7)
        for n, name in enumerate(names)
    ]
    export_dir = write_lists(make_df(spark, VALID, rows), str(tmp_path))

    expected = [
        (cid, lat, lon, name, owner_id) for owner_id, cid, _, name, lat, lon in rows
    ]
    assert_same_rows(read_lists(spark, str(tmp_path)).drop("list_name"), expected)
    parsed_rows = []
    for part_path in Path(export_dir, "saved").glob("*.csv"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file, strict=True)
        assert header == ["cid", "lat", "lon", "name", "owner_id"]
        parsed_rows += [
            (cid, float(lat), float(lon), name, int(owner_id))
            for cid, lat, lon, name, owner_id in records
        ]
    assert_same_rows(parsed_rows, expected)


def test_export_overwrites_previous_export(spark, tmp_path):
    old_rows = [
        (n, "old", list_type, "A", 1.0, 2.0)
        for n in range(9)
        for list_type in ("wishlist", "favourite")
    ]
    write_lists(make_df(spark, VALID, old_rows).repartition(3), str(tmp_path))
    unrelated_files = [tmp_path / "notes.txt", tmp_path / "saved" / "notes.txt"]
    for path in unrelated_files:
        path.write_text("mine")
    new_rows = [
        (1, "new", "favourite", "B", 1.0, 2.0),
        (1, "new", "Saved", "B", 1.0, 2.0),
    ]
    write_lists(make_df(spark, VALID, new_rows), str(tmp_path))

    assert as_tuples(read_lists(spark, str(tmp_path))) == [
        ("favourites", "new", 1.0, 2.0, "B", 1)
    ]
    lines_by_path = {
        path: path.read_text().splitlines() for path in tmp_path.rglob("*.csv")
    }
    assert {lines[0] for lines in lines_by_path.values()} == {
        "cid,lat,lon,name,owner_id"
    }
    data_lines = [
        (path.parent, line)
        for path, lines in lines_by_path.items()
        for line in lines[1:]
    ]
    assert data_lines == [(tmp_path / "favourites", "new,1.0,2.0,B,1")]
    expected_dirs = {"favourites", "saved", "wishlist"}
    assert {path.parent.name for path in lines_by_path} == expected_dirs
    assert {path.name for path in tmp_path.iterdir()} == {*expected_dirs, "notes.txt"}
    assert [path.read_text() for path in unrelated_files] == ["mine", "mine"]


def test_failed_export_preserves_previous_export(spark, tmp_path):
    valid_df = make_df(spark, VALID, [(1, "old", "saved", "A", 1.0, 2.0)]).repartition(
        1
    )
    write_lists(valid_df, str(tmp_path))
    with pytest.raises(PySparkException):
        write_lists(
            valid_df.withColumn("name", raise_error("stop").cast("string")),
            str(tmp_path),
        )
    assert collect_sorted_cids(read_lists(spark, str(tmp_path))) == ["old"]
