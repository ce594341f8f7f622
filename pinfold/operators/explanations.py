"""Report the lineage of promoted records and how they differ from the published table."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, count, struct, when

from pinfold.functions.geo import has_coordinates
from pinfold.operators.keyed import first_by, join_summary
from pinfold.operators.promotion import (
    DEFAULT_PROMOTION,
    PromotionSettings,
    with_candidate_structs,
    best_candidate_aggregates,
    promote,
    resolve_records,
)
from pinfold.schemas import AXES, LISTED_PLACE, PLACE, VALID


def build_lineage(
    history: DataFrame,
    lookup: DataFrame,
    settings: PromotionSettings = DEFAULT_PROMOTION,
) -> DataFrame:
    """Return the source archive of each place's list and name, and the source of its position."""
    best_candidates = (
        with_candidate_structs(history, settings)
        .groupBy(*PLACE)
        .agg(count("*").alias("history_rows"), *best_candidate_aggregates())
    )
    has_history_coordinate = coalesce(
        "position.latitude", "position.longitude"
    ).isNotNull()
    source = (
        when(~col("position.unlocated"), "history")
        .when(~has_coordinates(), "none")
        .when(has_history_coordinate, "mixed")
        .otherwise("lookup")
    )
    uses_history_position = has_coordinates() & has_history_coordinate
    position_archive_id = bitwise_not("position.archive_id_descending")
    return resolve_records(best_candidates, lookup, settings).select(
        *PLACE,
        "history_rows",
        "type",
        bitwise_not("winner.archive_id_descending").alias("winner_archive_id"),
        source.alias("position_source"),
        when(uses_history_position, position_archive_id).alias("position_archive_id"),
        when(uses_history_position, col("position.type")).alias("position_type"),
    )


def build_changeset(records: DataFrame, valid: DataFrame) -> DataFrame:
    """Return the rows that publishing the promoted ``records`` would insert, update or reject."""
    value_cols = ["name", *AXES]
    old_value_cols = [f"old_{name}" for name in value_cols]
    existing = valid.withColumnsRenamed(dict(zip(value_cols, old_value_cols)))
    action = (
        when(col("name").isNull(), "refuse")
        .when(col("old_name").isNull(), "insert")
        .when(struct(*value_cols) != struct(*old_value_cols), "update")
    )
    return (
        records.join(existing, LISTED_PLACE, "left")
        .select(*VALID.columns, action.alias("action"), *old_value_cols)
        .where(col("action").isNotNull())
    )


def explain_unpromoted(
    history: DataFrame,
    lookup: DataFrame,
    valid: DataFrame,
    settings: PromotionSettings = DEFAULT_PROMOTION,
) -> DataFrame:
    """Return each (place, list) pair in the history but not in ``valid``, with the reason."""
    missing = (
        history.groupBy(*LISTED_PLACE)
        .agg(count("*").alias("history_rows"))
        .join(valid, LISTED_PLACE, "left_anti")
    )
    records = promote(history, lookup, replace(settings, located_only=False))
    reason = (
        when(~has_coordinates(), "unlocated")
        .when(col("winner_type") != col("type"), "lost_list")
        .when(col("name").isNull(), "nameless")
        .otherwise("pending")
    )
    return missing.join(records.withColumnRenamed("type", "winner_type"), PLACE).select(
        *LISTED_PLACE, "history_rows", reason.alias("reason")
    )


def get_latest_export_times(history: DataFrame) -> DataFrame:
    """Return the latest ``created_at`` for each owner, as ``newest_at``."""
    return history.groupBy("owner_id").agg(F.max("created_at").alias("newest_at"))


def find_stale_rows(
    valid: DataFrame,
    history: DataFrame,
    settings: PromotionSettings = DEFAULT_PROMOTION,
) -> DataFrame:
    """Return stale published rows, which remain only because promotion never deletes."""
    winners = (
        history.groupBy(*PLACE)
        .agg(first_by(settings.winner_order(), "created_at").alias("winner"))
        .select(
            *PLACE,
            col("winner.type").alias("winner_type"),
            col("winner.created_at").alias("last_seen_at"),
        )
    )
    reason = (
        when(col("winner_type").isNull(), "no_history")
        .when(col("last_seen_at") < col("newest_at"), "removed")
        .when(col("winner_type") != col("type"), "changed_list")
    )
    with_winners = valid.join(winners, PLACE, "left")
    return (
        join_summary(with_winners, get_latest_export_times(history), "owner_id", "left")
        .select(*LISTED_PLACE, reason.alias("reason"), "winner_type", "last_seen_at")
        .where(col("reason").isNotNull())
    )
