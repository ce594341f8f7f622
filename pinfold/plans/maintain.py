"""Occasional maintenance jobs for the warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pinfold.operators.keyed import join_summary, prefilter_by_keys
from pinfold.operators.matching import merge_repaired, get_repairable_rows
from pinfold.operators.positions import with_swapped_axes
from pinfold.operators.promotion import DEFAULT_PROMOTION, PromotionSettings, promote
from pinfold.plans.publish import publish_records
from pinfold.schemas import HISTORY, LOOKUP, PLACE, VALID, TableSpec
from pinfold.session import run_concurrently
from pinfold.sources.storage import checkpoint
from pinfold.sources.tables import Table, Warehouse


def repair_lookup_axes(warehouse: Warehouse) -> DataFrame:
    """Swap the axes of lookup rows that, according to the exports, were entered unswapped.

    Returns the updated lookup, with the changed rows flagged ``repaired``. Those rows are also
    written to the ``repair_lookup_axes`` report.
    """
    lookup = checkpoint(
        with_swapped_axes(warehouse.lookup.read(), warehouse.history.read())
    )
    warehouse.report("repair_lookup_axes").replace(lookup.where(col("repaired")))
    warehouse.lookup.replace(lookup.select(*LOOKUP.columns))
    return lookup


def merge_split_places(
    warehouse: Warehouse, settings: PromotionSettings = DEFAULT_PROMOTION
) -> DataFrame:
    """Repair corrupted ids in the history and ``valid_places``, and return the latter as written.

    Places whose history changes are republished. Rows dropped because of a key conflict go to the
    quarantine tables ``merged_extracted_places`` and ``merged_valid_places``.
    """

    def repair_ids(table: Table, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
        repairable = checkpoint(get_repairable_rows(table.read()))
        repaired, duplicates = merge_repaired(table.read(), repairable, spec)
        warehouse.quarantine(f"merged_{spec.name}", duplicates)
        return repaired, repairable

    (history, repairable), (valid, _) = run_concurrently(
        warehouse.spark,
        lambda: repair_ids(warehouse.history, HISTORY),
        lambda: repair_ids(warehouse.valid, VALID),
    )
    affected_keys = repairable.select(*PLACE).distinct()
    records = promote(
        prefilter_by_keys(history, affected_keys, PLACE),
        warehouse.lookup.read(),
        settings,
    )
    affected_records = checkpoint(join_summary(records, affected_keys, PLACE))
    # Write the history last: once it is repaired, a rerun finds nothing to publish.
    published = publish_records(warehouse, affected_records, stored=valid)
    warehouse.history.replace(history)
    return published


def consolidate(warehouse: Warehouse) -> list[str]:
    """Rewrite each table as a single version, and return the superseded folders.

    The history is clustered by archive, so that a load can skip the files of other archives.
    """
    sort_orders = [
        (warehouse.archives, ["id"]),
        (warehouse.history, ["archive_id", "cid", "type"]),
        (warehouse.valid, ["type", "owner_id", "cid"]),
        (warehouse.lookup, ["cid"]),
    ]
    for table, order_by in sort_orders:
        table.replace(table.read().orderBy(*order_by))
    return [location for table, _ in sort_orders for location in table.superseded()]
