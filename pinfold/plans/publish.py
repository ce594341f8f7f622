"""Jobs that bring ``valid_places`` up to date with the history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from pinfold.operators.constraints import is_incomplete
from pinfold.operators.keyed import count_by
from pinfold.operators.promotion import (
    DEFAULT_PROMOTION,
    PromotionSettings,
    promote,
    upsert,
)
from pinfold.schemas import VALID
from pinfold.session import run_concurrently
from pinfold.sources.storage import checkpoint
from pinfold.sources.tables import Warehouse

# Quarantine table name.
INCOMPLETE_RECORDS = "incomplete_records"


def publish_records(
    warehouse: Warehouse, records: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Upsert checkpointed records into ``valid_places`` and return the updated table.

    Records missing a required value, usually the name, are quarantined instead. If provided,
    ``stored`` is used as the upsert target instead of the table's current rows.
    """
    records = records.select(*VALID.columns)
    stored = warehouse.valid.read() if stored is None else stored
    merged = upsert(stored, records.where(~is_incomplete(VALID)))
    published, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.valid.replace(merged),
        lambda: warehouse.quarantine(
            INCOMPLETE_RECORDS, records.where(is_incomplete(VALID))
        ),
    )
    return published


def publish_records_incrementally(warehouse: Warehouse, records: DataFrame) -> None:
    """Upsert a small batch like ``publish_records``, without rewriting the whole table."""
    records = records.select(*VALID.columns)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.valid.amend(records.where(~is_incomplete(VALID))),
        lambda: warehouse.quarantine(
            INCOMPLETE_RECORDS, records.where(is_incomplete(VALID))
        ),
    )


def publish(
    warehouse: Warehouse, settings: PromotionSettings = DEFAULT_PROMOTION
) -> DataFrame:
    """Promote the full history into ``valid_places`` without deleting existing rows."""
    records = promote(warehouse.history.read(), warehouse.lookup.read(), settings)
    return publish_records(warehouse, checkpoint(records))


def publish_per_owner(
    warehouse: Warehouse, settings: PromotionSettings = DEFAULT_PROMOTION
) -> DataFrame:
    """Promote each owner as one transaction, and return every owner's outcome.

    A single incomplete record leaves all of its owner's published rows unchanged. The records
    that caused a rollback are quarantined.
    """
    records = checkpoint(
        promote(warehouse.history.read(), warehouse.lookup.read(), settings)
    )
    incomplete_records = records.where(is_incomplete(VALID))
    owner_counts = checkpoint(
        records.groupBy("owner_id").agg(
            count("*").alias("located"),
            count_if(is_incomplete(VALID)).alias("nameless"),
        )
    )
    is_rolled_back = col("nameless") > 0
    committed = records.join(
        owner_counts.where(is_rolled_back), "owner_id", "left_anti"
    )
    merged = upsert(warehouse.valid.read(), committed)
    published, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.valid.replace(merged),
        lambda: warehouse.quarantine(INCOMPLETE_RECORDS, incomplete_records),
    )
    outcome = when(is_rolled_back, "rolled_back").otherwise("committed")
    return (
        warehouse.history.read()
        .select("owner_id")
        .distinct()
        .join(owner_counts, "owner_id", "left")
        .join(count_by(published, "owner_id", "rows_after"), "owner_id", "full")
        .fillna(0)
        .select(
            "owner_id", "located", "nameless", outcome.alias("outcome"), "rows_after"
        )
    )
