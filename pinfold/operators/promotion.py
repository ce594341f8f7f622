"""Promotion: consolidate the history of each place into a single best record.

The record is built from two rows. The *winner* is the latest row and provides the list type and
name. The *position row* is the latest row with both coordinates, since usually only the saved list
exports them. Any coordinate that is still missing is filled from the coordinate lookup.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    every,
    explode,
    inline_outer,
    lit,
    struct,
    when,
)

from pinfold.functions.geo import has_coordinates, nan_to_null
from pinfold.functions.lists import LIST_PRIORITY, list_priority
from pinfold.functions.times import start_of_day
from pinfold.operators.keyed import descending_key, first_by, prefilter_by_keys
from pinfold.operators.ordered import OrderedGroups, row_number
from pinfold.schemas import AXES, HISTORY, LISTED_PLACE, PLACE, VALID


@dataclass(frozen=True)
class PromotionSettings:
    """Configuration options for promotion.

    Attributes:
        priority: List types from highest to lowest priority, used to break timestamp ties.
        swap_lookup_axes: Whether the lookup's ``latitude`` and ``longitude`` are swapped.
        located_only: Whether to drop places whose final record is missing either coordinate.
    """

    priority: Sequence[str] = LIST_PRIORITY
    swap_lookup_axes: bool = True
    located_only: bool = True

    def winner_order(self) -> list[Column]:
        """Return ascending sort keys that put a place's winner first."""
        return [
            descending_key("created_at"),
            self._rank(),
            descending_key("archive_id"),
            col("type"),
        ]

    def position_order(self) -> list[Column]:
        """Return ascending sort keys that put a place's position row first."""
        recency = [descending_key("created_at"), descending_key("archive_id")]
        return [
            (~has_coordinates()).alias("unlocated"),
            *recency,
            self._rank(),
            col("type"),
        ]

    def _rank(self) -> Column:
        return list_priority(col("type"), self.priority).alias("priority")


DEFAULT_PROMOTION = PromotionSettings()


def with_candidate_structs(
    history: DataFrame, settings: PromotionSettings = DEFAULT_PROMOTION
) -> DataFrame:
    """Add ``winner`` and ``position`` candidate structs to each row; the minimum is the best.

    Each struct holds the row's sort keys followed by the values it would contribute, so candidates
    can be reduced with ``min`` in any grouping: before a shuffle, over a window or across batches.
    """
    axes = [nan_to_null(axis).alias(axis) for axis in AXES]
    return history.withColumns(
        {
            "winner": struct(*settings.winner_order(), "name"),
            "position": struct(*settings.position_order(), *axes),
        }
    )


def best_candidate_aggregates() -> list[Column]:
    """Return the aggregates that select the best ``winner`` and ``position`` candidates."""
    return [F.min(name).alias(name) for name in ("winner", "position")]


def select_best_rows(
    history: DataFrame, settings: PromotionSettings = DEFAULT_PROMOTION
) -> DataFrame:
    """Select the ``winner`` and ``position`` of each place in one scan and one shuffle."""
    return (
        with_candidate_structs(history, settings)
        .groupBy(*PLACE)
        .agg(*best_candidate_aggregates())
    )


def _fallback_axes(settings: PromotionSettings) -> list[Column]:
    sources = reversed(AXES) if settings.swap_lookup_axes else AXES
    return [
        nan_to_null(source).alias(f"fallback_{axis}")
        for axis, source in zip(AXES, sources)
    ]


def with_fallback_coordinates(
    df: DataFrame, lookup: DataFrame, settings: PromotionSettings = DEFAULT_PROMOTION
) -> DataFrame:
    """Add each cid's lookup position as ``fallback_latitude`` and ``fallback_longitude``.

    The lookup grows with the data, so Spark decides whether to broadcast it based on size. Without
    a broadcast, both sides come directly from a shuffle, so AQE can split skewed cids.
    """
    return df.join(lookup.select("cid", *_fallback_axes(settings)), "cid", "left")


def record_columns(winner: str = "winner", position: str = "position") -> list[Column]:
    """Build type, name, latitude and longitude from the candidate structs and lookup fallback."""
    axes = [
        coalesce(f"{position}.{axis}", f"fallback_{axis}").alias(axis) for axis in AXES
    ]
    return [col(f"{winner}.type"), col(f"{winner}.name"), *axes]


def resolve_records(
    best: DataFrame, lookup: DataFrame, settings: PromotionSettings = DEFAULT_PROMOTION
) -> DataFrame:
    """Add the record columns resolved from ``winner``, ``position`` and the lookup."""
    return with_fallback_coordinates(best, lookup, settings).select(
        *best.columns, *record_columns()
    )


def filter_located(
    records: DataFrame, settings: PromotionSettings = DEFAULT_PROMOTION
) -> DataFrame:
    """Drop records with a missing coordinate if ``settings.located_only`` is set."""
    return records.dropna(subset=AXES) if settings.located_only else records


def promote(
    history: DataFrame,
    lookup: DataFrame,
    settings: PromotionSettings = DEFAULT_PROMOTION,
) -> DataFrame:
    """Return the best record for each owner and place. The name may be null."""
    records = resolve_records(select_best_rows(history, settings), lookup, settings)
    return filter_located(records.select(*VALID.columns), settings)


def promote_as_of(
    history: DataFrame,
    lookup: DataFrame,
    dates: Sequence[date],
    settings: PromotionSettings = DEFAULT_PROMOTION,
) -> DataFrame:
    """Return the best records as of 00:00 UTC on each date, scanning the history once."""

    def snapshot_as_of(day: date) -> Column:
        is_earlier = col("created_at") < start_of_day(day)
        aggregates = [
            F.min(when(is_earlier, col(name))).alias(name)
            for name in ("winner", "position")
        ]
        return struct(lit(day.isoformat()).cast("date").alias("as_of"), *aggregates)

    filtered_history = history.where(col("created_at") < start_of_day(max(dates)))
    best = (
        with_candidate_structs(filtered_history, settings)
        .groupBy(*PLACE)
        .agg(array(*map(snapshot_as_of, sorted(set(dates)))).alias("states"))
        .select(*PLACE, inline_outer("states"))
        .where(col("winner").isNotNull())
    )
    return filter_located(
        resolve_records(best, lookup, settings).select("as_of", *VALID.columns),
        settings,
    )


def promote_affected_places(
    history: DataFrame,
    new_rows: DataFrame,
    lookup: DataFrame,
    settings: PromotionSettings = DEFAULT_PROMOTION,
) -> DataFrame:
    """Return the best records for the places in ``new_rows``, using those rows and ``history``.

    ``changed`` indicates whether the record differs from the result for ``history`` alone.
    """
    existing = prefilter_by_keys(history, new_rows, PLACE).withColumn(
        "is_stored", lit(True)
    )
    combined = existing.unionByName(
        new_rows.select(*HISTORY.columns, lit(False).alias("is_stored"))
    )
    existing_aggregates = [
        F.min(when(col("is_stored"), col(name))).alias(f"stored_{name}")
        for name in ("winner", "position")
    ]
    affected_places = (
        with_candidate_structs(combined, settings)
        .groupBy(*PLACE)
        .agg(
            *best_candidate_aggregates(),
            *existing_aggregates,
            every("is_stored").alias("untouched"),
        )
        .where(~col("untouched"))
    )
    current = record_columns()
    previous = record_columns("stored_winner", "stored_position")
    records = with_fallback_coordinates(affected_places, lookup, settings).select(
        *PLACE, *current, (struct(*current) != struct(*previous)).alias("changed")
    )
    return filter_located(records, settings)


def promote_newly_located(
    history: DataFrame,
    entries: DataFrame,
    settings: PromotionSettings = DEFAULT_PROMOTION,
) -> DataFrame:
    """Return records for places located only by the new lookup ``entries``, with their ``seq``."""
    best = select_best_rows(prefilter_by_keys(history, entries, ["cid"]), settings)
    fallback = entries.select("cid", "seq", *_fallback_axes(settings))
    located = best.where(col("position.unlocated")).join(fallback, "cid")
    return located.select(*PLACE, *record_columns(), "seq")


def upsert(valid: DataFrame, records: DataFrame) -> DataFrame:
    """Return ``valid`` with ``records`` upserted, keyed by place and list."""
    unmatched = valid.join(records, LISTED_PLACE, "left_anti")
    return unmatched.unionByName(records.select(*VALID.columns))


def rank_rows(
    history: DataFrame, settings: PromotionSettings = DEFAULT_PROMOTION
) -> DataFrame:
    """Add ``type_rank`` and ``coordinates_rank`` within each place; rank 1 is promoted."""
    by_list = OrderedGroups.of(history, PLACE, settings.winner_order())
    ranked = by_list.scan(type_rank=row_number()).to_frame()
    by_position = OrderedGroups.of(
        ranked, PLACE, settings.position_order(), sample_from=history
    )
    return by_position.scan(coordinates_rank=row_number()).to_frame()


def compact(
    history: DataFrame, settings: PromotionSettings = DEFAULT_PROMOTION
) -> DataFrame:
    """Keep each place's winner and position row, the only rows later promotions can use."""
    row = struct(*[name for name in HISTORY.columns if name not in PLACE]).alias("row")
    best = history.groupBy(*PLACE).agg(
        first_by(settings.winner_order(), row)["row"].alias("winner"),
        first_by(settings.position_order(), row)["row"].alias("position"),
    )
    compacted = best.withColumn(
        "row", explode(array_distinct(array("winner", "position")))
    )
    return compacted.select(
        *PLACE,
        "row.*",
        (col("row") == col("winner")).alias("is_winner"),
        (col("row") == col("position")).alias("is_position_row"),
    )
