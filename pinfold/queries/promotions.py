"""Queries that consolidate the history into best records, or explain the outcome."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pinfold.functions.lists import FAVOURITE, SAVED
from pinfold.operators import explanations, promotion
from pinfold.operators.promotion import PromotionSettings
from pinfold.plans import derive, load, maintain, publish
from pinfold.queries.inputs import read_tables
from pinfold.schemas import HISTORY, LISTED_PLACE, LOOKUP, STAGED, VALID
from pinfold.sources.tables import Warehouse, read_table

YEAR_STARTS = (date(2023, 1, 1), date(2024, 1, 1), date(2025, 1, 1))


def promote_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best record per owner and place, excluding places without coordinates."""
    return promotion.promote(*read_tables(spark, data_dir, HISTORY, LOOKUP))


def promote_with_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote with saved ranked above wishlist, lookup axes unswapped and no places dropped."""
    settings = PromotionSettings(
        (FAVOURITE, SAVED), swap_lookup_axes=False, located_only=False
    )
    return promotion.promote(*read_tables(spark, data_dir, HISTORY, LOOKUP), settings)


def promote_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best records as of the start of 2023, 2024 and 2025."""
    return promotion.promote_as_of(
        *read_tables(spark, data_dir, HISTORY, LOOKUP), YEAR_STARTS
    )


def upsert_valid_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the best records into ``valid_places`` and return the table."""
    return publish.publish(Warehouse.trial(spark, data_dir))


def promote_atomic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote atomically per owner and return the outcomes; any null name rolls back that owner."""
    return publish.publish_per_owner(Warehouse.trial(spark, data_dir))


def promote_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best records of places with new staged rows, flagging those that changed."""
    warehouse = Warehouse.trial(spark, data_dir)
    return load.load_and_publish(warehouse, read_table(spark, data_dir, STAGED))


def merge_split_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair malformed ids, merge the duplicate places they caused and return ``valid_places``."""
    return maintain.merge_split_places(Warehouse.trial(spark, data_dir))


def promote_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild ``valid_places`` as if promotion had run after every archive."""
    return derive.replayed_places(Warehouse.trial(spark, data_dir))


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new history table with only the rows that promotion can still use."""
    return derive.compact_history(Warehouse.trial(spark, data_dir))


def place_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history row's ranks for selecting the list type and the coordinates."""
    ranked = promotion.rank_rows(read_table(spark, data_dir, HISTORY))
    return ranked.select(*LISTED_PLACE, "archive_id", "type_rank", "coordinates_rank")


def promotion_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage of each place's list type, name and coordinates."""
    return explanations.build_lineage(*read_tables(spark, data_dir, HISTORY, LOOKUP))


def promotion_changeset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that the next promotion would insert, update or reject."""
    valid = read_table(spark, data_dir, VALID)
    return explanations.build_changeset(promote_places(spark, data_dir), valid)


def unpromoted_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reason for each place and list type in the history but not in ``valid_places``."""
    return explanations.explain_unpromoted(
        *read_tables(spark, data_dir, HISTORY, LOOKUP, VALID)
    )


def stale_valid_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published rows whose place was removed, moved to another list or has no history."""
    return explanations.find_stale_rows(*read_tables(spark, data_dir, VALID, HISTORY))
