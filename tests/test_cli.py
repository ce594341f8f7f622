"""End-to-end CLI tests against a small warehouse."""

import os

import pyarrow.parquet as pq
import pytest

from pinfold import cli
from pinfold.schemas import COORDINATE_ENTRIES, MANUAL, STAGED, TableSpec
from pinfold.sources.csv_lists import read_lists
from tests.exports import (
    takeout_file_name,
    feature,
    geojson,
    write_files_in_order,
    list_csv,
    members,
    build_tar,
    build_zip,
)
from tests.helpers import make_arrow_table, assert_same_rows


@pytest.fixture
def pinfold(spark, capsys):
    def run_cli(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_end_to_end_from_ingestion_to_export(spark, pinfold, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    export_dir = tmp_path / "lists"

    def write_batch(name: str, spec: TableSpec, row: tuple):
        (tmp_path / name).mkdir()
        pq.write_table(make_arrow_table(spec, [row]), tmp_path / name / "rows.parquet")
        return tmp_path / name

    def read_export():
        return read_lists(spark, str(export_dir)).select(
            "list_name", "cid", "name", "lat"
        )

    initial_members = members(
        geojson(feature(1, "Saved")), wishlist=list_csv((2, "Unlocated"))
    )
    inbox = write_files_in_order(
        tmp_path / "inbox", {f"8/{takeout_file_name(1)}": build_zip(initial_members)}
    )
    assert "inserted" in pinfold("run", warehouse_dir, inbox, "--export-to", export_dir)
    assert_same_rows(read_export(), [("saved", "1", "Saved", 10.0)])
    assert "Unlocated" in pinfold("query", "coordinate_worklist", warehouse_dir)
    assert "unpromoted" in pinfold("analyze", warehouse_dir, tmp_path / "reports")

    tgz_files = {
        f"8/{takeout_file_name(2, '.tgz')}": build_tar(
            members(favourite=list_csv((1, "Loved")))
        )
    }
    pinfold(
        "catch-up",
        warehouse_dir,
        write_files_in_order(tmp_path / "inbox", tgz_files),
        "--tgz",
    )
    pins_files = {"1/Want to go.pins.csv": b"cid,lat,lon,name\n3,3.0,1.0,Pinned\n"}
    pinfold(
        "load-unpacked",
        warehouse_dir,
        write_files_in_order(tmp_path / "unpacked", pins_files),
        "--pins",
    )
    pinfold(
        "load-coordinates",
        warehouse_dir,
        write_batch("entries", COORDINATE_ENTRIES, (1, "2", 1.0, 2.0)),
    )
    pinfold(
        "insert-manual",
        warehouse_dir,
        write_batch("manual", MANUAL, (1, 8, "4", "saved", "Typed", 4.0, 1.0)),
    )
    staged_dir = write_batch(
        "staged", STAGED, (1, 8, "5", "saved", "Staged", 5.0, 1.0, 9, 1)
    )
    pinfold("load-places", warehouse_dir, staged_dir)
    feed_dir = write_batch(
        "feed", STAGED, (1, 8, "6", "saved", "Streamed", 6.0, 1.0, 9, 1)
    )
    pinfold("stream", warehouse_dir, feed_dir, "load_places")
    assert "committed" in pinfold("publish", warehouse_dir, "--per-owner")
    assert "Loved" in pinfold("derive", warehouse_dir, "place_versions")

    superseded_paths = pinfold("consolidate", warehouse_dir).splitlines()
    assert superseded_paths and all(map(os.path.exists, superseded_paths))
    pinfold("export", warehouse_dir, export_dir)
    expected = [
        ("saved", "1", "Saved", 10.0),
        ("favourites", "1", "Loved", 10.0),
        ("wishlist", "2", "Unlocated", 2.0),
        ("wishlist", "3", "Pinned", 3.0),
        ("saved", "4", "Typed", 4.0),
        ("saved", "5", "Staged", 5.0),
        ("saved", "6", "Streamed", 6.0),
    ]
    assert_same_rows(read_export(), expected)


def test_query_raises_on_missing_warehouse_directory(pinfold, tmp_path):
    with pytest.raises(FileNotFoundError):
        pinfold("query", "promote_places", tmp_path / "nowhere")
