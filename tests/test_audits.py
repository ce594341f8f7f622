"""Test audits against the jobs whose changes they predict and against hand-written rows."""

from pinfold.operators.audits import find_truncated_exports
from pinfold.plans import load, publish
from pinfold.queries import loads
from pinfold.schemas import HISTORY, LISTED_PLACE, MANUAL, VALID
from pinfold.sources.tables import Warehouse, read_table
from tests.helpers import assert_same_rows, make_df, as_tuples, write_tables


def test_overwritten_places_audit_matches_rows_changed_by_publish(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    warehouse = Warehouse.trial(spark, data_dir)
    load.insert_manual_places(warehouse, read_table(spark, data_dir, MANUAL))
    inserted_df = warehouse.valid.read_added()
    published_df = publish.publish(warehouse)
    changed_df = published_df.join(inserted_df, LISTED_PLACE, "left_semi").subtract(
        inserted_df
    )
    predicted_df = loads.overwritten_manual_places(spark, data_dir).drop(
        "seq", "differs_in"
    )
    assert as_tuples(changed_df)
    assert_same_rows(predicted_df, changed_df.select(*VALID.columns))


def test_overruled_places_excludes_rejected_archives(spark, tmp_path):
    staged_rows = [
        (10 * archive_id + position, 8, "a", "saved", name, 1.0, 2.0, 5, archive_id)
        for archive_id in (1, 2, 3)
        for position, name in enumerate(["First", "Second"])
    ]
    staged_rows.append((29, 8, None, "saved", "No id", 1.0, 2.0, 5, 2))
    archives = [
        (archive_id, 8, "path", f"hash{archive_id}", 5) for archive_id in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path, {"staged_places": staged_rows, "archives": archives}
    )
    assert as_tuples(loads.overruled_places(spark, data_dir)) == [
        (11, "a", "saved", 1, 10, "name")
    ]


def test_flags_export_as_truncated_when_missing_places_reappear(spark):
    snapshots_by_owner = {
        1: ["abcdefgh", "a", "stuvwxyz"],
        2: ["abcd", "ab", "abcd"],
        3: ["abcde", "abc", "abcde"],
        4: ["a", "", "a"],
        5: ["ab", "xyz", "ab"],
    }
    rows = [
        (owner, cid, kind, None, None, None, time, 10 * owner - time)
        for owner, snapshots in snapshots_by_owner.items()
        for time, cids in enumerate(snapshots)
        for kind, cid in [("saved", "always"), *(("wishlist", cid) for cid in cids)]
    ]
    truncated_df = find_truncated_exports(make_df(spark, HISTORY, rows))
    counts_by_owner = {2: (2, 4, 4, 2), 4: (0, 1, 1, 1), 5: (3, 2, 2, 2)}
    expected = [
        (owner, 10 * owner - 1, "wishlist", *counts)
        for owner, counts in counts_by_owner.items()
    ]
    assert_same_rows(truncated_df, expected)
