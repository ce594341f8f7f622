"""Queries on list changes over time, list sizes and place popularity."""

from pyspark.sql import DataFrame, SparkSession

from pinfold.operators import audits, statistics, timeline
from pinfold.plans import derive
from pinfold.schemas import HISTORY, VALID
from pinfold.sources.tables import Warehouse, read_table


def archive_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between each owner's consecutive archives."""
    return timeline.diff_archives(read_table(spark, data_dir, HISTORY))


def short_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find truncated lists, which lose half their places in one archive and regain them in the next."""
    return audits.find_truncated_exports(read_table(spark, data_dir, HISTORY))


def list_membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the membership intervals for each place and list."""
    return timeline.compute_membership_intervals(read_table(spark, data_dir, HISTORY))


def list_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and duration of place transitions between lists."""
    return timeline.list_transitions(read_table(spark, data_dir, HISTORY))


def place_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of each place's best record over time, with a validity interval per version."""
    return derive.place_versions(Warehouse.trial(spark, data_dir))


def top_places_per_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 places by owner count for each exported list."""
    return statistics.get_top_places(read_table(spark, data_dir, VALID))


def approx_distinct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct place and owner counts per list, by month and overall."""
    return statistics.distinct_places(read_table(spark, data_dir, HISTORY))


def approx_list_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate list size quantiles as a baseline for detecting truncated or oversized exports."""
    return statistics.estimate_list_size_quantiles(read_table(spark, data_dir, HISTORY))


def frequent_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the place ids that account for at least 0.1% of history rows."""
    return statistics.find_frequent_places(read_table(spark, data_dir, HISTORY))
