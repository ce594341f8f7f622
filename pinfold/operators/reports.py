"""Data quality reports on missing values, duplicates and unpublished records."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    sort_array,
    when,
)

from pinfold.functions.geo import has_nonzero_coordinates, nan_or_zero_to_null
from pinfold.functions.text import DEFAULT_LINKS, Links, display_name, is_blank
from pinfold.operators.converters import OK, record_counts
from pinfold.operators.extraction import get_failed_files, get_member_lists
from pinfold.operators.keyed import count_by
from pinfold.operators.ordered import OrderedGroups, number_rows, row_number
from pinfold.operators.registry import FILE_ORDER
from pinfold.schemas import AXES, LISTED_PLACE
from pinfold.session import task_rows
from pinfold.sources.storage import checkpoint

ARCHIVE_PLACE_KEY = ["owner_id", "archive_id", "cid"]
MEMBER_KEY = [*FILE_ORDER, "member_no"]


def get_unpromoted_rows(history: DataFrame, valid: DataFrame) -> DataFrame:
    """Return the history rows whose place is not published under the same list."""
    return history.join(valid, LISTED_PLACE, "left_anti")


def build_unpromoted_report(
    history: DataFrame, valid: DataFrame, links: Links = DEFAULT_LINKS
) -> DataFrame:
    """Report unpromoted rows with a URL and display name. NaN and zero coordinates become null."""
    return get_unpromoted_rows(history, valid).select(
        "owner_id",
        "archive_id",
        links.place_url(),
        "type",
        display_name("name").alias("name"),
        *[nan_or_zero_to_null(axis).alias(axis) for axis in AXES],
    )


def find_multi_list_places(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Find places with multiple rows in one archive, with their row count and list types."""
    types = array_join(sort_array(collect_list("type")), ",")
    return (
        df.groupBy(*ARCHIVE_PLACE_KEY)
        .agg(count("*").alias("occurrence_count"), types.alias("types"), *aggregates)
        .where(col("occurrence_count") > 1)
    )


def build_multi_list_report(
    history: DataFrame, links: Links = DEFAULT_LINKS
) -> DataFrame:
    """Build a numbered report of places on multiple lists, by archive then descending list count.

    A single range partitioning by archive serves both the aggregation and the sort. They use
    separate shuffles only if an archive is too large for one task.
    """
    archive_sizes = count_by(history, "archive_id", "rows")
    total_rows, max_archive_rows = (
        archive_sizes.agg(F.sum("rows"), F.max("rows")).fillna(0).first()
    )
    rows_per_task = task_rows(history.sparkSession, total_rows)
    name = F.min("name").alias("name")
    if max_archive_rows <= rows_per_task:
        partitioned = history.repartitionByRange(
            total_rows // rows_per_task + 1, "archive_id"
        )
        places = find_multi_list_places(partitioned, name)
    else:
        # Checkpoint because the sort reads its input twice, first to sample the range boundaries.
        places = checkpoint(find_multi_list_places(history, name))
    formatted = places.withColumn("name", display_name("name"))
    order = ["archive_id", desc("occurrence_count"), "cid", "owner_id"]
    return number_rows(formatted, order, "line_no").select(
        "line_no",
        "owner_id",
        "archive_id",
        "occurrence_count",
        links.place_url(),
        "name",
        "types",
    )


def count_report_lines(
    history: DataFrame, unpromoted: DataFrame, multi_list: DataFrame
) -> DataFrame:
    """Count each owner's lines in the unpromoted and multi-list reports."""
    return (
        history.select("owner_id")
        .distinct()
        .join(count_by(unpromoted, "owner_id", "unpromoted"), "owner_id", "left")
        .join(count_by(multi_list, "owner_id", "saved_many_times"), "owner_id", "left")
        .fillna(0)
    )


def number_places_by_name(valid: DataFrame) -> DataFrame:
    """Number each owner's places in name order, as ``line_no``."""
    ordered = OrderedGroups.of(valid, ["owner_id"], ["name", "cid", "type"])
    return ordered.scan(line_no=row_number()).to_frame()


def profile_completeness(places: DataFrame) -> DataFrame:
    """Count each archive's rows and those with no name or usable position, including duplicates."""
    return places.groupBy("archive_id").agg(
        count("*").alias("extracted"),
        count_if(is_blank("name")).alias("without_name"),
        count_if(~has_nonzero_coordinates()).alias("without_coordinates"),
    )


def build_member_report(
    inspected_files: DataFrame, new_rows: DataFrame, members: Sequence[str]
) -> DataFrame:
    """Report record counts per file and archive member, from parsing to insertion into the history.

    ``new_rows`` holds the appended rows with their ``MEMBER_KEY``. Failed files have null counts.
    """
    valid_records = F.filter("records", lambda record: record["cid"].isNotNull())

    def count_matching(predicate: Callable[[Column], Column]) -> Column:
        return array_size(F.filter(valid_records, predicate)).cast("long")

    def is_missing_coordinates(record: Column) -> Column:
        return (
            nan_or_zero_to_null(record["latitude"]).isNull()
            | nan_or_zero_to_null(record["longitude"]).isNull()
        )

    parsed = get_member_lists(inspected_files).select(
        *MEMBER_KEY,
        col("file_name").alias("member"),
        "owner_id",
        "status",
        *record_counts(),
        count_matching(lambda record: is_blank(record["name"])).alias("without_name"),
        count_matching(is_missing_coordinates).alias("without_coordinates"),
    )
    loaded = (
        parsed.join(count_by(new_rows, MEMBER_KEY, "inserted"), MEMBER_KEY, "left")
        .fillna(0, ["inserted"])
        .withColumn("skipped", col("valid_objects") - col("inserted"))
    )
    failed = get_failed_files(inspected_files).withColumn(
        "member", explode(lit(list(members)))
    )
    return loaded.drop("member_no").unionByName(
        failed.drop("error"), allowMissingColumns=True
    )


def summarize_run(report: DataFrame) -> DataFrame:
    """Aggregate the output of ``build_member_report`` into a single row of totals."""
    totals = {
        "parsed": "objects",
        "accepted": "valid_objects",
        "nameless": "without_name",
        "unlocated": "without_coordinates",
        "inserted": "inserted",
        "skipped": "skipped",
    }
    return report.agg(
        *[F.sum(column).alias(name) for name, column in totals.items()]
    ).fillna(0)


def summarize_resume(
    statuses: DataFrame, history: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Report each archive's existing and added row counts and outcome, given its file statuses."""
    outcome = (
        when(~col("readable"), "failed")
        .when(col("rows_added") == 0, "complete")
        .otherwise("repaired")
    )
    return (
        statuses.groupBy("archive_id")
        .agg(bool_or(col("status") == OK).alias("readable"))
        .join(count_by(history, "archive_id", "rows_before"), "archive_id", "left")
        .join(count_by(new_rows, "archive_id", "rows_added"), "archive_id", "left")
        .fillna(0)
        .select("archive_id", "rows_before", "rows_added", outcome.alias("outcome"))
    )


def without_name(
    places: DataFrame,
    links: Links = DEFAULT_LINKS,
    lineage_cols: Sequence[str] = ("seq",),
) -> DataFrame:
    """Return rows with no name, with ``lineage_cols`` and URLs to find them by id or position."""
    unnamed = places.where(col("name").isNull() | (col("name") == ""))
    return unnamed.select(
        *lineage_cols, *LISTED_PLACE, "name", links.place_url(), links.search_url()
    )


def without_coordinates(
    places: DataFrame,
    links: Links = DEFAULT_LINKS,
    lineage_cols: Sequence[str] = ("seq",),
) -> DataFrame:
    """Return rows with no usable coordinates, with ``lineage_cols`` and a URL to look them up."""
    return places.where(~has_nonzero_coordinates()).select(
        *lineage_cols, *LISTED_PLACE, "name", links.place_url()
    )
