"""Test that membership intervals shuffle the history once and do not depend on partitioning."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from pinfold import session
from pinfold.operators import timeline
from pinfold.operators.ordered import LARGE_GROUP_SETTING
from pinfold.queries import trends, trends_sql
from pinfold.schemas import HISTORY
from pinfold.session import configured
from tests.helpers import assert_same_rows, make_df, run_duckdb_sql, write_tables


def make_history_row(owner, cid, created_at, list_type="saved", archive_id=0) -> tuple:
    return (owner, cid, list_type, None, None, None, created_at, archive_id)


def make_edge_case_rows() -> list[tuple]:
    """Generate rows with null keys, extreme timestamps, tied archive timestamps and duplicates."""
    choice = random.Random(0).choice
    owners = [8] * 12 + [None, -1, 0, 1]
    timestamps = [None, -(2**63), 2**63 - 1, *range(9)]
    cids = [None, "", "1", "2"]
    list_types = [None, "saved", "Saved"]
    rows = [
        make_history_row(
            *map(choice, (owners, cids, timestamps, list_types, [None, 1, 2]))
        )
        for _ in range(400)
    ]
    return rows + rows[::7]


def test_history_is_shuffled_once_without_broadcast(spark, capsys):
    rows = [make_history_row(8, "1", created_at) for created_at in (1, 2, 4)] + [
        make_history_row(8, "2", 3)
    ]
    intervals_df = timeline.compute_membership_intervals(make_df(spark, HISTORY, rows))
    intervals_df.explain()
    plan = capsys.readouterr().out
    # One Exchange shuffles the history; the other is needed to number the snapshots.
    assert plan.count("Exchange") == 2 and "Join" not in plan
    expected = [("1", 1, 2, 2, 3), ("1", 4, 4, 1, None), ("2", 3, 3, 1, 4)]
    assert_same_rows(intervals_df.drop("owner_id", "type"), expected)


@pytest.mark.parametrize(
    "task_rows, large_group", [(20_000, 20_000), (400, 20_000), (400, 1)]
)
def test_edge_cases_match_sql_across_skew_thresholds(
    spark, tmp_path, monkeypatch, task_rows, large_group
):
    monkeypatch.setattr(session, "_MAX_TASK_ROWS", task_rows, raising=False)
    data_dir = write_tables(tmp_path, {HISTORY.name: make_edge_case_rows()})
    with configured(spark, {LARGE_GROUP_SETTING: large_group}):
        intervals_df = trends.list_membership_spells(spark, data_dir)
    assert_same_rows(
        intervals_df, run_duckdb_sql(data_dir, trends_sql.LIST_MEMBERSHIP_SPELLS)
    )


def test_empty_history_returns_no_intervals(spark):
    assert timeline.compute_membership_intervals(make_df(spark, HISTORY)).isEmpty()


@pytest.mark.parametrize("owners, places", [(1, 2000), (2000, 5)])
def test_partition_size_is_bounded_for_long_history_or_skewed_owner(
    spark, monkeypatch, owners, places
):
    monkeypatch.setattr(session, "_MAX_TASK_ROWS", 500, raising=False)
    rows = [
        make_history_row(owner, str(cid), 1)
        for owner in range(owners)
        for cid in range(places)
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        intervals_df = timeline.compute_membership_intervals(
            make_df(spark, HISTORY, rows)
        )
        partition_sizes_df = intervals_df.groupBy(spark_partition_id()).count()
        total_rows, max_partition_rows = partition_sizes_df.agg(
            F.sum("count"), F.max("count")
        ).first()
    assert total_rows == len(rows) and max_partition_rows < 1000
