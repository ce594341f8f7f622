"""Test that the multi-list report uses one shuffle and is unchanged if a large archive needs two."""

from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from pinfold import session
from pinfold.operators import ordered, reports
from pinfold.queries import quality, quality_sql
from pinfold.schemas import HISTORY
from pinfold.session import configured
from tests.helpers import (
    assert_same_rows,
    make_df,
    run_duckdb_sql,
    as_tuples,
    write_tables,
)

# Synthetic rows covering every combination of null and non-null keys, plus some duplicates.
EDGE_CASE_ROWS = [
    (owner, cid, list_type, name, None, None, 0, archive_id)
    for owner in (None, 8)
    for cid in (None, "", "1")
    for list_type, name in [(None, "B"), ("saved", None), ("wishlist", cid)]
    for archive_id in (None, -1, 2, 3)
]
EDGE_CASE_ROWS += [
    *EDGE_CASE_ROWS[::5],
    (9, "2", "saved", "On one list", None, None, 0, 2),
]


def make_two_list_history(spark, num_archives: int, num_places: int):
    rows = [
        (8, str(cid), list_type, None, None, None, 0, archive_id)
        for archive_id in range(num_archives)
        for cid in range(num_places)
        for list_type in ("saved", "wishlist")
    ]
    return make_df(spark, HISTORY, rows)


def test_report_groups_and_sorts_in_single_shuffle(spark, capsys):
    with mock.patch.object(
        ordered, "checkpoint", wraps=ordered.checkpoint
    ) as checkpoint_spy:
        assert (
            reports.build_multi_list_report(make_two_list_history(spark, 20, 5)).count()
            == 100
        )
    checkpoint_spy.call_args.args[0].explain()
    assert capsys.readouterr().out.partition("Initial Plan")[0].count("Exchange") == 1


@pytest.mark.parametrize("archives, places", [(100, 5), (1000, 5), (1, 2000)])
def test_partition_size_is_bounded_for_long_history_or_large_archive(
    spark, monkeypatch, archives, places
):
    monkeypatch.setattr(session, "_MAX_TASK_ROWS", 500, raising=False)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        report_df = reports.build_multi_list_report(
            make_two_list_history(spark, archives, places)
        )
    assert as_tuples(report_df.select("line_no")) == [
        (n + 1,) for n in range(archives * places)
    ]
    assert (
        report_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 500
    )


@pytest.mark.parametrize(
    "rows, task_rows", [(EDGE_CASE_ROWS, 30), (EDGE_CASE_ROWS, 5), ([], 30)]
)
def test_report_matches_sql_for_null_keys_duplicates_and_empty_input(
    spark, tmp_path, monkeypatch, rows, task_rows
):
    monkeypatch.setattr(session, "_MAX_TASK_ROWS", task_rows, raising=False)
    data_dir = write_tables(tmp_path, {HISTORY.name: rows})
    # Spark sorts nulls first, DuckDB last.
    sql = f"SET default_null_order = 'nulls_first'; {quality_sql.MULTI_LIST_REPORT}"
    assert_same_rows(
        quality.multi_list_report(spark, data_dir), run_duckdb_sql(data_dir, sql)
    )
