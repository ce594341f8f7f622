"""Incremental batches process only the affected data and match the result of a full promotion."""

from pathlib import Path

import pytest

from pinfold.operators.promotion import promote
from pinfold.plans import load, maintain
from pinfold.plans.contenders import read_compacted_history
from pinfold.schemas import ARCHIVES, HISTORY, STAGED, VALID
from pinfold.sources.tables import read_table
from tests.helpers import (
    SimulatedJobFailure,
    assert_same_rows,
    make_df,
    fail_before_write,
    as_tuples,
)

OWNERS = range(40)


def make_history_row(owner_id: int, created_at: int) -> tuple:
    return (
        owner_id,
        f"{owner_id}",
        "saved",
        f"At {created_at}",
        1.0,
        2.0,
        created_at,
        100 * created_at + owner_id,
    )


def list_parquet_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


@pytest.fixture
def stocked(spark, warehouse):
    archive_rows = [
        (100 * created_at + n, n, "", f"{n} {created_at}", created_at)
        for n in OWNERS
        for created_at in range(9)
    ]
    warehouse.archives.append(make_df(spark, ARCHIVES, archive_rows))
    history_rows = [
        make_history_row(owner_id, created_at)
        for owner_id in OWNERS
        for created_at in range(1, 5)
    ]
    warehouse.history.append(make_df(spark, HISTORY, history_rows))
    warehouse.valid.replace(
        make_df(
            spark, VALID, [make_history_row(owner_id, 4)[:6] for owner_id in OWNERS]
        )
    )
    return warehouse


def test_incremental_batch_writes_only_affected_rows(spark, stocked):
    def publish(owner_id: int, created_at: int) -> list[tuple]:
        staged_df = make_df(
            spark, STAGED, [(1, *make_history_row(owner_id, created_at))]
        )
        return as_tuples(
            load.load_and_publish(stocked, staged_df).select("name", "changed")
        )

    assert publish(3, 6) == [("At 6", True)]
    compacted_files_before = list_parquet_files(f"{stocked.root.location}/derived")
    assert publish(3, 5) == [("At 6", False)]
    assert (
        len(
            list_parquet_files(f"{stocked.root.location}/derived")
            - compacted_files_before
        )
        == 1
    )
    assert spark.read.parquet(stocked.valid.parts()[0].location).count() == 1

    with fail_before_write(stocked.history), pytest.raises(SimulatedJobFailure):
        publish(3, 7)
    assert publish(3, 7) == [("At 7", True)]
    expected_df = promote(stocked.history.read(), stocked.lookup.read())
    assert_same_rows(read_table(spark, stocked.root.location, VALID), expected_df)


@pytest.mark.parametrize("key", ["owner_id", "cid"])
def test_incremental_batch_does_not_rescan_history(spark, stocked, key):
    batch_df = make_df(spark, HISTORY, [make_history_row(3, 8)])
    read_compacted_history(stocked, batch_df, key)
    # Corrupt the existing files so that any further scan of them fails.
    for path in list_parquet_files(stocked.history.folder.location):
        path.write_bytes(b"no Parquet")
    stocked.history.append(batch_df)
    compacted_df = read_compacted_history(stocked, batch_df, key)
    assert (
        len(compacted_df.inputFiles()) == 1 and compacted_df.count() < len(OWNERS) / 2
    )
    assert as_tuples(compacted_df.where("owner_id = 3")) == as_tuples(batch_df)


def test_compacted_history_is_rebuilt_after_history_overwrite(spark, stocked):
    batch_df = make_df(spark, HISTORY, [make_history_row(3, 0)])
    read_compacted_history(stocked, batch_df, "owner_id")
    stocked.history.replace(batch_df)
    assert as_tuples(
        read_compacted_history(stocked, batch_df, "owner_id")
    ) == as_tuples(batch_df)


def test_merge_split_places_recovers_from_failure_and_is_idempotent(spark, warehouse):
    names = {
        "12": "Old",
        "012": "Beside the clean id",
        "12&hl": "Loses",
        "12 ": "New",
        "x1": "Odd",
    }
    history_rows = [
        (8, cid, "saved", name, 1.0, 2.0, created_at, created_at)
        for (cid, name), created_at in zip(names.items(), (1, 1, 2, 2, 2))
    ]
    warehouse.history.append(make_df(spark, HISTORY, history_rows))
    warehouse.valid.append(make_df(spark, VALID, [row[:6] for row in history_rows[:2]]))
    with fail_before_write(warehouse.history), pytest.raises(SimulatedJobFailure):
        maintain.merge_split_places(warehouse)
    for _ in range(2):
        merged_df = maintain.merge_split_places(warehouse)
        assert as_tuples(merged_df) == [(8, "12", "saved", "New", 1.0, 2.0)]
    history_df = warehouse.history.read().select("cid", "name")
    assert_same_rows(history_df, [("12", "Old"), ("12", "New"), ("x1", "Odd")])
    assert_same_rows(
        warehouse.quarantined("merged_extracted_places").read(), history_rows[1:3]
    )
    assert_same_rows(
        warehouse.quarantined("merged_valid_places").read(), [history_rows[1][:6]]
    )
