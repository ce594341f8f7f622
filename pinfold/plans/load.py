"""Jobs that load staged batches: extracted places, coordinates and curated places."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pinfold.operators import loading
from pinfold.operators.constraints import is_incomplete
from pinfold.operators.keyed import prefilter_by_keys
from pinfold.operators.promotion import (
    DEFAULT_PROMOTION,
    PromotionSettings,
    promote_affected_places,
)
from pinfold.plans.contenders import read_compacted_history
from pinfold.plans.publish import publish_records_incrementally
from pinfold.schemas import HISTORY, LOOKUP, VALID
from pinfold.session import run_concurrently
from pinfold.sources.storage import checkpoint
from pinfold.sources.tables import Warehouse

# Quarantine table names.
REJECTED_PLACES = "staged_places"
REJECTED_COORDINATES = "coordinate_entries"
REJECTED_MANUAL_PLACES = "manual_places"


def _validate_staged_places(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Quarantine rejected rows, report counts, and return accepted rows not yet in the history."""
    validation_results = checkpoint(
        loading.validate_staged_archives(staged, warehouse.archives.read())
    )
    new_rows = loading.get_new_places(
        staged, warehouse.history.read(), origins=validation_results
    )
    accepted, _ = run_concurrently(
        warehouse.spark,
        lambda: checkpoint(loading.get_accepted_rows(new_rows, validation_results)),
        lambda: warehouse.quarantine(
            REJECTED_PLACES, loading.get_rejected_rows(staged, validation_results)
        ),
    )
    warehouse.report("load_places").replace(
        loading.count_load_outcomes(validation_results, accepted)
    )
    return accepted.select(*HISTORY.columns)


def load_places(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Append a batch to the history and return the rows added.

    Each archive loads atomically: if any row is invalid, all of its rows are quarantined.
    """
    return warehouse.history.append(_validate_staged_places(warehouse, staged))


def load_and_publish(
    warehouse: Warehouse,
    staged: DataFrame,
    settings: PromotionSettings = DEFAULT_PROMOTION,
) -> DataFrame:
    """Load a batch, publish only the places with new rows, and return their records.

    This reads the compacted history of the batch's owners and writes only the records it returns.
    """
    new_rows = _validate_staged_places(warehouse, staged)
    history, lookup = run_concurrently(
        warehouse.spark,
        lambda: read_compacted_history(warehouse, new_rows, "owner_id", settings),
        lambda: prefilter_by_keys(warehouse.lookup.read(), new_rows, ["cid"]),
    )
    records = checkpoint(promote_affected_places(history, new_rows, lookup, settings))
    # Write the history last: once it contains the rows, a rerun finds nothing to publish.
    publish_records_incrementally(warehouse, records)
    warehouse.history.append(new_rows)
    return records


def load_coordinates(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    """Append new entries to the lookup unchanged, and return the rows added."""
    new_rows = loading.get_new_rows(entries, warehouse.lookup.read(), LOOKUP)
    added, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.lookup.append(new_rows.select(*LOOKUP.columns)),
        lambda: warehouse.quarantine(
            REJECTED_COORDINATES, entries.where(is_incomplete(LOOKUP))
        ),
    )
    warehouse.report("load_coordinates").replace(
        loading.count_entry_outcomes(entries, added, LOOKUP)
    )
    return added


def insert_manual_places(
    warehouse: Warehouse,
    manual_places: DataFrame,
    settings: PromotionSettings = DEFAULT_PROMOTION,
) -> DataFrame:
    """Append curated places to ``valid_places`` and return the outcome of every entry.

    Each new cid also gets a lookup row, so the place keeps coordinates if it appears in an export.
    """
    inserted = checkpoint(
        loading.get_new_rows(manual_places, warehouse.valid.read(), VALID)
    )
    new_lookup_rows = checkpoint(
        loading.build_missing_lookup_rows(
            inserted, warehouse.lookup.read(), settings.swap_lookup_axes
        )
    )
    outcomes = loading.classify_manual_entries(manual_places, inserted, new_lookup_rows)
    rejected = outcomes.where(col("outcome") != loading.INSERTED).drop("lookup_added")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.lookup.append(new_lookup_rows.select(*LOOKUP.columns)),
        lambda: warehouse.quarantine(REJECTED_MANUAL_PLACES, rejected),
    )
    # Write the places last: once they are stored, a rerun rejects them and adds no lookup rows.
    warehouse.valid.append(inserted.select(*VALID.columns))
    return outcomes
