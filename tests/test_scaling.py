"""Test that optimisations for large and skewed tables are applied and do not change results."""

import random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from pinfold.operators import audits, keyed, ordered
from pinfold.operators.ordered import LARGE_GROUP_SETTING, OrderedGroups
from pinfold.queries import archives, documents, loads, promotions, trends
from pinfold.schemas import HISTORY, LISTED_PLACE, PLACE
from pinfold.session import configured
from tests.awkward import generate_edge_case_tables
from tests.helpers import assert_same_rows, make_df, as_tuples

ROW_COUNT = 30_000


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame where a third of the rows share a hot key and a sixth have a null key."""
    key = when(col("id") % 3 == 0, "hot").when(
        col("id") % 6 != 1, F.hex(col("id") % 997)
    )
    label = when(col("id") % 7 != 0, concat(lit('"é\\'), F.hash("id") % 50))
    columns = {"key": key, "label": label, "value": xxhash64("id")}
    return spark.range(ROW_COUNT, numPartitions=16).withColumns(columns)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("partitions", [8, 2000])
def test_scans_over_split_groups_match_window_functions(spark, skewed, partitions):
    with configured(
        spark, {LARGE_GROUP_SETTING: 50, "spark.sql.shuffle.partitions": partitions}
    ):
        groups = OrderedGroups.of(skewed, ["key"], ["label", "id"])
    scanned = groups.scan(
        number=ordered.row_number(),
        low=ordered.running_min("value"),
        high=ordered.running_max("value"),
        before=ordered.previous_value("value"),
        after=ordered.next_value("value"),
    )
    window = Window.partitionBy("key").orderBy("label", "id")
    functions = [row_number(), *[f("value") for f in (F.min, F.max, lag, lead)]]
    assert_same_rows(
        scanned.to_frame(), skewed.select("*", *[f.over(window) for f in functions])
    )
    slice_sizes_df = groups.rows.groupBy(
        *set(groups.rows.columns) - {"id", "label", "value"}
    ).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < ROW_COUNT / 30


@pytest.mark.parametrize("group", [PLACE, LISTED_PLACE])
def test_edge_case_history_triggers_group_splitting(spark, group):
    history_df = make_df(
        spark, HISTORY, generate_edge_case_tables(seed=1)[HISTORY.name]
    )
    with configured(spark, {LARGE_GROUP_SETTING: 1}):
        assert (
            OrderedGroups.of(history_df, group, ["archive_id", "type"]).in_cut_group
            is not None
        )


def test_row_numbers_are_sequential_across_partitions(spark, skewed):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = ordered.number_rows(skewed, [desc("id")], "line")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert as_tuples(numbered_df.select("line", "id")) == [
        (n, ROW_COUNT - n) for n in range(1, ROW_COUNT + 1)
    ]


def test_join_summary_uses_skew_join_for_hot_key(spark, skewed, plan_of):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    }
    with configured(spark, skew_join_conf):
        joined_df = keyed.join_summary(
            skewed, skewed.groupBy("key").count(), "key", "left"
        )
        assert len(joined_df.collect()) == ROW_COUNT
        assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("limit", [0, 1000])
def test_prefilter_broadcasts_only_small_key_sets_and_keeps_all_matches(
    spark, plan_of, monkeypatch, limit
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_ROWS", limit)
    filter_keys = random.Random(0).sample(range(100, 900), 20)
    df = spark.range(1000)
    filtered_df = keyed.prefilter_by_keys(
        df, df.where(col("id").isin(filter_keys)), ["id"]
    )
    expected_keys = (
        filter_keys if limit else range(min(filter_keys), max(filter_keys) + 1)
    )
    assert_same_rows(filtered_df, [(key,) for key in expected_keys])
    assert ("Broadcast" in plan_of(filtered_df)) == bool(limit)


@pytest.fixture
def sample_plan(spark, data_root, plan_of):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        yield lambda query: plan_of(query(spark, str(data_root / "sf0.001")))


def test_promotion_scans_history_once_and_partially_aggregates_before_shuffle(
    sample_plan,
):
    plan = sample_plan(promotions.promote_places)
    assert (
        plan.count("extracted_places") == plan.count("Exchange hashpartitioning") == 1
    )
    assert "partial_min" in plan and "Window" not in plan


def test_documents_are_parsed_once_without_python_udfs(sample_plan):
    plan = sample_plan(documents.rejected_records)
    assert plan.count("member_files") == 1 and plan.count("(?s:.++)") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_archives_are_opened_once(sample_plan):
    assert sample_plan(archives.validate_archives).count("MapInArrow") == 1


def test_top_places_applies_partial_limit_before_shuffle(sample_plan):
    assert "row_number(), 100, Partial" in sample_plan(trends.top_places_per_list)


def test_scan_uses_predicate_pushdown_and_column_pruning(sample_plan):
    plan = sample_plan(loads.places_without_name)
    assert (
        "PushedFilters: [Or(IsNull(name),EqualTo(name,))]" in plan
        and "created_at" not in plan
    )


@pytest.mark.parametrize("places", [2000, 10_000])
def test_truncated_export_audit_bounds_partition_size_for_single_owner(
    spark, plan_of, monkeypatch, places
):
    monkeypatch.setattr(audits, "_TASK_ROWS", 500, raising=False)
    sizes = {1: places, 2: places // 4, 3: places}
    rows = [
        (8, str(cid), "saved", None, None, None, archive_id, archive_id)
        for archive_id, size in sizes.items()
        for cid in range(size)
    ]
    history_df = make_df(spark, HISTORY, rows)
    truncated_df = audits.find_truncated_exports(history_df)
    plan_after_explode = plan_of(truncated_df).partition("Generate")[0]
    assert plan_after_explode.count("Exchange") == 1
    assert_same_rows(
        truncated_df, [(8, 2, "saved", sizes[2], places, places, places - sizes[2])]
    )
    partition_sizes_df = (
        audits._with_adjacent_archives(history_df).groupBy(spark_partition_id()).count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 1000
