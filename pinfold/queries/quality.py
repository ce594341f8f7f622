"""Queries for reports, exports and data quality checks on coordinates and ids."""

from pyspark.sql import DataFrame, SparkSession

from pinfold.operators import duplicates, matching, neighbours, positions, reports
from pinfold.plans import maintain
from pinfold.plans.analyze import analyze
from pinfold.plans.export import export_lists
from pinfold.queries.inputs import read_tables
from pinfold.schemas import AXES, HISTORY, LOOKUP, VALID
from pinfold.sources.csv_lists import read_lists
from pinfold.sources.storage import Folder
from pinfold.sources.tables import Warehouse, read_table


def analyze_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis and return row counts per owner for the two reports it writes."""
    warehouse = Warehouse.trial(spark, data_dir)
    return analyze(warehouse, (warehouse.root / "analysis").location)


def unpromoted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows whose place and list type are missing from ``valid_places``."""
    return reports.build_unpromoted_report(
        *read_tables(spark, data_dir, HISTORY, VALID)
    )


def multi_list_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places that appear on multiple lists within an archive, with line numbers."""
    return reports.build_multi_list_report(read_table(spark, data_dir, HISTORY))


def valid_places_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's published places, numbered in name order."""
    return reports.number_places_by_name(read_table(spark, data_dir, VALID)).select(
        *VALID.columns, "line_no"
    )


def export_lists_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``valid_places`` to the three CSV lists and read them back."""
    output_dir = Folder.scratch(spark).location
    export_lists(Warehouse.trial(spark, data_dir), output_dir)
    return read_lists(spark, output_dir)


def coordinate_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the place ids that need a manual coordinate lookup, with affected owner counts."""
    return positions.coordinate_worklist(*read_tables(spark, data_dir, HISTORY, LOOKUP))


def shared_coordinate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest coordinates from other owners' exports for places that have none."""
    return positions.find_shared_coordinate_candidates(
        *read_tables(spark, data_dir, HISTORY, LOOKUP)
    )


def lookup_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which lookup rows promotion still needs."""
    return positions.count_lookup_usage(*read_tables(spark, data_dir, LOOKUP, HISTORY))


def lookup_axis_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which lookup rows were entered with unswapped axes, which promotion would flip."""
    return positions.audit_lookup_axes(
        *read_tables(spark, data_dir, LOOKUP, HISTORY)
    ).drop(*AXES)


def repair_lookup_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap the axes of lookup rows that were entered unswapped and return the lookup."""
    return maintain.repair_lookup_axes(Warehouse.trial(spark, data_dir))


def suspect_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published coordinates that are out of range, zero, flipped or far from the history's."""
    return positions.suspect_positions(*read_tables(spark, data_dir, VALID, HISTORY))


def saved_list_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find favourites and wishlist entries that are missing from their owner's saved list."""
    return positions.find_saved_list_gaps(read_table(spark, data_dir, HISTORY))


def malformed_cids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed place ids produced by URL parsing, with their repaired values."""
    return matching.find_malformed_cids(read_table(spark, data_dir, HISTORY))


def duplicate_place_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the published place ids that refer to the same venue."""
    return duplicates.find_duplicate_clusters(read_table(spark, data_dir, VALID))


def nearby_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each published place among its owner's places."""
    return neighbours.find_nearest_places(read_table(spark, data_dir, VALID))
