"""Coordinate quality checks: missing lookup entries, unused entries and suspect positions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, every, struct, when

from pinfold.functions.geo import (
    distance_m,
    is_in_range,
    has_coordinates,
    is_near,
    has_valid_coordinates,
)
from pinfold.functions.lists import FAVOURITE, SAVED, WISHLIST
from pinfold.functions.text import DEFAULT_LINKS, Links
from pinfold.operators.explanations import get_latest_export_times
from pinfold.operators.keyed import descending_key, first_by
from pinfold.operators.promotion import DEFAULT_PROMOTION
from pinfold.schemas import AXES, LISTED_PLACE, PLACE

FAR_M = 1_000.0


def _ever_located() -> Column:
    return bool_or(has_coordinates()).alias("ever_located")


def _latest_valid_position() -> Column:
    newest_first = [descending_key("created_at"), descending_key("archive_id"), "type"]
    return first_by(newest_first, *AXES, where=has_valid_coordinates()).alias("seen")


def _get_latest_positions(history: DataFrame, key: list[str]) -> DataFrame:
    """Return the latest valid exported position for each key, as ``seen``."""
    return (
        history.where(has_valid_coordinates())
        .groupBy(*key)
        .agg(_latest_valid_position())
    )


def _matches_exported_position(swapped: bool) -> Column:
    latitude, longitude = reversed(AXES) if swapped else AXES
    return is_near(latitude, "seen.latitude") & is_near(longitude, "seen.longitude")


def coordinate_worklist(
    history: DataFrame, lookup: DataFrame, links: Links = DEFAULT_LINKS
) -> DataFrame:
    """Return the cids that need manual geocoding, with the number of owners affected by each."""
    unlocated_places = (
        history.groupBy(*PLACE)
        .agg(_ever_located(), F.min("created_at").alias("since"))
        .where(~col("ever_located"))
    )
    missing_cids = (
        unlocated_places.groupBy("cid")
        .agg(count("*").alias("waiting_owners"), F.min("since").alias("waiting_since"))
        .join(lookup, "cid", "left_anti")
    )
    most_common_names = (
        history.where(~has_coordinates() & (col("name") != ""))
        .select(*PLACE, "name")
        .distinct()
        .join(unlocated_places, PLACE, "left_semi")
        .groupBy("cid", "name")
        .agg(count("*").alias("owners"))
        .groupBy("cid")
        .agg(first_by([descending_key("owners"), "name"])["name"].alias("name"))
    )
    return missing_cids.join(most_common_names, "cid", "left").select(
        "cid", links.place_url(), "name", "waiting_owners", "waiting_since"
    )


def find_shared_coordinate_candidates(
    history: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Return the most common position among other owners for cids an owner cannot yet locate."""
    position_counts = (
        history.groupBy(*PLACE)
        .agg(_ever_located(), _latest_valid_position())
        .groupBy("cid", "seen.latitude", "seen.longitude")
        .agg(count("seen").alias("votes"), every("ever_located").alias("all_located"))
    )
    most_common_position = first_by([descending_key("votes"), *AXES], "votes")
    return (
        position_counts.groupBy("cid")
        .agg(
            most_common_position.alias("best"),
            F.sum("votes").alias("voters"),
            every("all_located").alias("all_located"),
        )
        .where(~col("all_located") & (col("voters") > 0))
        .join(lookup, "cid", "left_anti")
        .select("cid", "best.latitude", "best.longitude", "best.votes", "voters")
    )


def count_lookup_usage(lookup: DataFrame, history: DataFrame) -> DataFrame:
    """For each lookup row, count the owners who have its place and those who depend on the row."""
    usage = (
        history.groupBy(*PLACE)
        .agg(_ever_located())
        .groupBy("cid")
        .agg(
            count("*").alias("owners"),
            count_if(~col("ever_located")).alias("dependent_owners"),
        )
    )
    status = (
        when(col("owners") == 0, "unreferenced")
        .when(col("dependent_owners") == 0, "redundant")
        .otherwise("needed")
    )
    return (
        lookup.select("cid")
        .join(usage, "cid", "left")
        .fillna(0)
        .withColumn("status", status)
    )


def audit_lookup_axes(lookup: DataFrame, history: DataFrame) -> DataFrame:
    """Check whether each lookup row matches the exports with its axes swapped or as stored."""
    swapped = _matches_exported_position(swapped=True)
    unswapped = _matches_exported_position(swapped=False)
    match_status = (
        when(col("seen").isNull(), "no_evidence")
        .when(swapped & unswapped, "either")
        .when(swapped, "swapped")
        .when(unswapped, "straight")
        .otherwise("neither")
    )
    exported_axes = [col(f"seen.{axis}").alias(f"seen_{axis}") for axis in AXES]
    joined = lookup.join(_get_latest_positions(history, ["cid"]), "cid", "left")
    return joined.select(*lookup.columns, *exported_axes, match_status.alias("verdict"))


def with_swapped_axes(lookup: DataFrame, history: DataFrame) -> DataFrame:
    """Swap the axes of lookup rows that only match unswapped, and flag them as ``repaired``.

    This makes them consistent with the rest of the lookup, which is stored with swapped axes.
    """
    needs_swap = col("verdict") == "straight"
    axes = [
        when(needs_swap, col(other_axis)).otherwise(col(axis)).alias(axis)
        for axis, other_axis in zip(AXES, reversed(AXES))
    ]
    return audit_lookup_axes(lookup, history).select(
        "cid", *axes, needs_swap.alias("repaired")
    )


def suspect_positions(
    valid: DataFrame, history: DataFrame, far_m: float = FAR_M
) -> DataFrame:
    """Find published positions that are out of range, zero, swapped or far from those exported."""
    distance = when(has_valid_coordinates(), distance_m(struct(*AXES), col("seen")))
    is_far = col("distance_m") > far_m
    reason = (
        when(~is_in_range(), "out_of_range")
        .when(~has_valid_coordinates(), "zero")
        .when(is_far & _matches_exported_position(swapped=True), "flipped")
        .when(is_far, "far")
    )
    return (
        valid.join(_get_latest_positions(history, PLACE), PLACE, "left")
        .withColumn("distance_m", distance)
        .select(*LISTED_PLACE, reason.alias("reason"), "distance_m")
        .dropna(subset=["reason"])
    )


def find_saved_list_gaps(history: DataFrame) -> DataFrame:
    """Find current favourite and wishlist places that are missing from the saved list.

    Such places are exported without coordinates.
    """
    is_fav_or_wishlist = col("type").isin(FAVOURITE, WISHLIST)
    latest_entry = first_by(
        DEFAULT_PROMOTION.winner_order(), "name", "created_at", where=is_fav_or_wishlist
    )
    saved_at = F.max(when(col("type") == SAVED, col("created_at")))
    return (
        history.groupBy(*PLACE)
        .agg(latest_entry.alias("mark"), saved_at.alias("saved_at"), _ever_located())
        .withColumn("newest_at", col("mark.created_at"))
        .where(~col("newest_at").eqNullSafe(col("saved_at")))
        .join(get_latest_export_times(history), ["owner_id", "newest_at"], "left_semi")
        .select(*PLACE, "mark.type", "mark.name", "ever_located")
    )
