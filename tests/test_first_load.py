"""An initial load clusters rows by owner and stores the same rows as any other load."""

from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, lit

from pinfold.operators import extraction, loading
from pinfold.plans import elt
from pinfold.schemas import ARCHIVE_FILES, ARCHIVES, HISTORY, STAGED
from pinfold.session import configured, shuffle_partitions
from tests.exports import ARRIVED, takeout_file_name, list_csv, members, build_zip
from tests.helpers import NAN, assert_same_rows, make_df

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def make_inspected_archives(spark, exports: list[tuple[int, range]]):
    """Build and inspect one synthetic archive per (owner ID, favourite cids) pair."""
    rows = []
    for file_id, (owner_id, cids) in enumerate(exports):
        favourites = list_csv(*[(cid, f"Export {file_id}") for cid in cids])
        rows.append(
            (
                file_id,
                owner_id,
                takeout_file_name(1),
                ARRIVED,
                build_zip(members(favourite=favourites)),
            )
        )
    return extraction.inspect_archives(make_df(spark, ARCHIVE_FILES, rows))


def test_initial_load_clusters_output_files_by_owner(spark, warehouse):
    owner_ids = range(40)
    inspected_df = make_inspected_archives(
        spark, [(owner_id, range(1, 11)) for owner_id in owner_ids] * 3
    )
    with configured(spark, NO_COALESCE_CONFIG):
        inserted_df = elt.ingest(warehouse, inspected_df)
    assert inserted_df.count() == len(owner_ids) * 10 * 3
    owner_file_count = (
        inserted_df.select("owner_id", input_file_name()).distinct().count()
    )
    assert owner_file_count < len(owner_ids) + shuffle_partitions(spark)


def test_initial_load_avoids_skew_from_large_duplicated_archive(spark, warehouse):
    archive_df = make_inspected_archives(spark, [(8, range(1, 2001))])
    with configured(spark, NO_COALESCE_CONFIG):
        inserted_df = elt.ingest(
            warehouse, archive_df.withColumn("file_id", lit(5)).union(archive_df)
        )
    assert_same_rows(inserted_df.groupBy("file_id").count(), [(0, 2000)])
    assert (
        inserted_df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0]
        < 400
    )


def test_deduplicates_across_owners_sharing_an_archive_id(spark, warehouse):
    inspected_df = make_inspected_archives(spark, [(8, range(1, 3)), (9, range(2, 4))])
    registry_rows = [
        (1, file.owner_id, file.path, file.hash, 0) for file in inspected_df.collect()
    ]
    warehouse.archives.append(make_df(spark, ARCHIVES, registry_rows))
    inserted_df = elt.ingest(warehouse, inspected_df)
    assert_same_rows(
        inserted_df.select("owner_id", "cid"), [(8, "1"), (8, "2"), (9, "3")]
    )


def test_owner_partitioning_preserves_results_for_duplicate_incomplete_or_empty_input(
    spark,
):
    first_row = (1, 8, "1", "saved", None, NAN, 0.0, 100, 1)
    rows = [
        (2, 8, "1", "saved", "Later", 1.0, 2.0, 100, 1),
        first_row,
        first_row,
        (3, 8, None, "saved", "No cid", 1.0, 2.0, 100, 1),
        (4, None, "1", "saved", "No owner", 1.0, 2.0, 100, 2),
        (5, 9, "", "", "", None, None, 100, 3),
    ]
    accepted_rows = [(1, 8, "1", "saved", None, None, 0.0, 100, 1), rows[-1]]
    for batch, expected in [(rows, accepted_rows), ([], [])]:
        staged_df = make_df(spark, STAGED, batch)
        history_df = make_df(spark, HISTORY)
        for by_owner in (False, True):
            assert_same_rows(
                loading.get_new_places(staged_df, history_df, by_owner=by_owner),
                expected,
            )
