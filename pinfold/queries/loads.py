"""Queries that load and validate pending batches."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pinfold.operators import audits, constraints, loading, reports
from pinfold.operators.keyed import prefilter_by_keys
from pinfold.plans import load
from pinfold.queries.inputs import read_tables
from pinfold.schemas import (
    ARCHIVES,
    COORDINATE_ENTRIES,
    HISTORY,
    LISTED_PLACE,
    LOOKUP,
    MANUAL,
    STAGED,
    VALID,
    TableSpec,
)
from pinfold.sources.tables import Warehouse, read_table


def _union_with_new_flag(stored: DataFrame, inserted: DataFrame) -> DataFrame:
    existing = stored.withColumn("is_new", lit(False))
    return existing.unionByName(inserted.withColumn("is_new", lit(True)))


def load_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged places and return the history, with inserted rows flagged ``is_new``."""
    warehouse = Warehouse.trial(spark, data_dir)
    existing = warehouse.history.read()
    return _union_with_new_flag(
        existing, load.load_places(warehouse, read_table(spark, data_dir, STAGED))
    )


def load_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the coordinate entries and return the lookup, with inserted rows flagged ``is_new``."""
    warehouse = Warehouse.trial(spark, data_dir)
    existing = warehouse.lookup.read()
    entries = read_table(spark, data_dir, COORDINATE_ENTRIES)
    return _union_with_new_flag(existing, load.load_coordinates(warehouse, entries))


def insert_manual_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each manual place is inserted or rejected, and whether it adds a lookup row."""
    warehouse = Warehouse.trial(spark, data_dir)
    outcomes = load.insert_manual_places(warehouse, read_table(spark, data_dir, MANUAL))
    return outcomes.select("seq", *LISTED_PLACE, "outcome", "lookup_added")


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows per archive that a load would insert, skip or reject."""
    staged, history, archives = read_tables(spark, data_dir, STAGED, HISTORY, ARCHIVES)
    validation_results = loading.validate_staged_archives(staged, archives)
    return loading.count_load_outcomes(
        validation_results, loading.get_new_places(staged, history)
    )


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every target table constraint that rows in the three pending batches would violate."""

    def check_batch(
        batch: TableSpec, target: TableSpec, archives: DataFrame | None = None
    ) -> DataFrame:
        incoming, existing = read_tables(spark, data_dir, batch, target)
        violations = constraints.find_violations(incoming, existing, target, archives)
        return violations.select(lit(batch.name).alias("batch"), "seq", "rule")

    batch_violations = [
        check_batch(STAGED, HISTORY, read_table(spark, data_dir, ARCHIVES)),
        check_batch(COORDINATE_ENTRIES, LOOKUP),
        check_batch(MANUAL, VALID),
    ]
    return reduce(DataFrame.unionByName, batch_violations)


def overruled_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows of valid archives skipped for conflicting with an existing or earlier row."""
    staged, history, archives = read_tables(spark, data_dir, STAGED, HISTORY, ARCHIVES)
    accepted = loading.get_accepted_rows(
        staged, loading.validate_staged_archives(staged, archives)
    )
    return audits.find_skipped_conflicts(
        accepted, prefilter_by_keys(history, staged, ["archive_id"]), HISTORY
    )


def overruled_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries, such as corrections, skipped because their cid already has other coordinates."""
    return audits.find_skipped_conflicts(
        *read_tables(spark, data_dir, COORDINATE_ENTRIES, LOOKUP), LOOKUP
    )


def overwritten_manual_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manual places that would be inserted and then overwritten by the next promotion."""
    return audits.find_overwritten_entries(
        *read_tables(spark, data_dir, MANUAL, VALID, HISTORY, LOOKUP)
    )


def completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows per archive, and those missing a name or usable coordinates."""
    return reports.profile_completeness(read_table(spark, data_dir, STAGED))


def places_without_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows missing a name, with URLs for looking up the place."""
    return reports.without_name(read_table(spark, data_dir, STAGED)).drop("name")


def places_without_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows missing usable coordinates, with a URL for looking them up."""
    return reports.without_coordinates(read_table(spark, data_dir, STAGED))
