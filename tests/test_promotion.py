"""Test the promotion rules, using one synthetic place per rule."""

import pytest
from pyspark.sql.functions import col

from pinfold.operators import explanations, promotion, reports
from pinfold.operators.promotion import PromotionSettings
from pinfold.schemas import HISTORY, LOOKUP, VALID
from tests.awkward import generate_edge_case_tables
from tests.helpers import NAN, assert_same_rows, make_df, as_tuples

OLD, NEW = 1_000, 2_000

# cid, type, name, latitude, longitude, created_at
ROWS = [
    ("name and position from two rows", "saved", "Short", 45.0, 9.0, NEW),
    ("name and position from two rows", "favourite", "Long", None, None, NEW),
    ("priority breaks a tie", "saved", "A", 52.0, 13.0, NEW),
    ("priority breaks a tie", "wishlist", "A", None, None, NEW),
    ("lookup fills in", "saved", "B", None, None, NEW),
    ("lookup fills in", "wishlist", "B", None, None, NEW),
    ("any list locates", "saved", "C", None, None, NEW),
    ("any list locates", "wishlist", "C", 51.0, 12.0, NEW),
    ("lookup never overrides", "saved", "D", 50.0, 11.0, NEW),
    ("lookup never overrides", "wishlist", "D", None, None, NEW),
    ("recency beats priority", "favourite", "E", 5.0, 9.0, OLD),
    ("recency beats priority", "saved", "E", 4.0, 8.0, NEW),
]


@pytest.fixture
def history(spark):
    return make_df(spark, HISTORY, [(1, *row, 1) for row in ROWS])


@pytest.fixture
def lookup(spark):
    rows = [("lookup fills in", 36.0, 14.0), ("lookup never overrides", 1.0, 3.0)]
    return make_df(spark, LOOKUP, rows)


def test_promote_with_default_settings(history, lookup):
    expected = [
        (1, "name and position from two rows", "favourite", "Long", 45.0, 9.0),
        (1, "priority breaks a tie", "wishlist", "A", 52.0, 13.0),
        (1, "lookup fills in", "wishlist", "B", 14.0, 36.0),
        (1, "any list locates", "wishlist", "C", 51.0, 12.0),
        (1, "lookup never overrides", "wishlist", "D", 50.0, 11.0),
        (1, "recency beats priority", "saved", "E", 4.0, 8.0),
    ]
    assert_same_rows(promotion.promote(history, lookup), expected)


def test_promote_with_custom_priority_and_no_lookup_axis_swap(history, lookup):
    expected = [
        (1, "name and position from two rows", "favourite", "Long", 45.0, 9.0),
        (1, "priority breaks a tie", "saved", "A", 52.0, 13.0),
        (1, "lookup fills in", "saved", "B", 36.0, 14.0),
        (1, "any list locates", "saved", "C", 51.0, 12.0),
        (1, "lookup never overrides", "saved", "D", 50.0, 11.0),
        (1, "recency beats priority", "saved", "E", 4.0, 8.0),
    ]
    settings = PromotionSettings(["favourite", "saved"], swap_lookup_axes=False)
    assert_same_rows(promotion.promote(history, lookup, settings), expected)


def test_superseded_list_types_are_reported_as_unpromoted(history, lookup):
    unpromoted_df = reports.get_unpromoted_rows(
        history, promotion.promote(history, lookup)
    )
    assert_same_rows(
        unpromoted_df.groupBy("type").count(), [("saved", 5), ("favourite", 1)]
    )


def test_promote_with_missing_zero_and_partial_coordinates(spark):
    rows = [
        (1, "nan", "saved", "Old", 1.0, 2.0, OLD, 2),
        (1, "nan", "wishlist", "New", NAN, NAN, NEW, 1),
        (1, "zero", "saved", "", 0.0, 0.0, NEW, 1),
        (1, "half", "saved", None, 10.0, None, NEW, 1),
        (2, "nan", "saved", "Another owner", None, None, NEW, 3),
    ]
    expected = [
        (1, "nan", "wishlist", "New", 1.0, 2.0),
        (1, "zero", "saved", "", 0.0, 0.0),
        (1, "half", "saved", None, 10.0, 1.0),
    ]
    lookup_df = make_df(spark, LOOKUP, [("half", 1.0, 2.0)])
    assert_same_rows(
        promotion.promote(make_df(spark, HISTORY, rows), lookup_df), expected
    )


@pytest.fixture(scope="module")
def awkward(spark):
    tables = generate_edge_case_tables(seed=2)
    return [
        make_df(spark, spec, tables[spec.name]) for spec in (HISTORY, LOOKUP, VALID)
    ]


def test_compaction_preserves_promotion_result_after_appending_archives(awkward):
    history_df, lookup_df, _ = awkward
    in_first_batch = col("archive_id") < 80
    compacted_df = promotion.compact(history_df.where(in_first_batch)).select(
        *HISTORY.columns
    )
    combined_df = compacted_df.unionByName(
        history_df.where(~in_first_batch)
    ).repartition(5)
    assert_same_rows(
        promotion.promote(combined_df, lookup_df),
        promotion.promote(history_df, lookup_df),
    )


def test_changeset_contains_only_rejected_records_after_upsert(awkward):
    history_df, lookup_df, valid_df = awkward
    promoted_df = promotion.promote(history_df, lookup_df)
    merged_df = promotion.upsert(valid_df, promoted_df.where("name IS NOT NULL"))
    actions_df = (
        explanations.build_changeset(promoted_df, merged_df).select("action").distinct()
    )
    assert as_tuples(actions_df) == [("refuse",)]
