"""Select the new rows in a batch. Only the first row per key is kept, so loads are idempotent."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from pinfold.functions.geo import nan_to_null
from pinfold.operators.constraints import is_incomplete
from pinfold.operators.keyed import count_by, deduplicate_by_key, prefilter_by_keys
from pinfold.operators.registry import with_registered_flag
from pinfold.schemas import AXES, HISTORY, LISTED_PLACE, LOOKUP, VALID, TableSpec

MISSING_VALUE = "missing_value"
UNREGISTERED_ARCHIVE = "unregistered_archive"
DUPLICATE_KEY = "duplicate_key"
INSERTED = "inserted"


def get_new_rows(
    batch: DataFrame,
    existing: DataFrame,
    spec: TableSpec,
    order: Sequence[str] = ("seq",),
) -> DataFrame:
    """Return the first complete row for each key that is not already in ``existing``."""
    deduplicated = deduplicate_by_key(
        batch.where(~is_incomplete(spec)), spec.key, order
    )
    return deduplicated.join(existing, spec.key, "left_anti").select(*batch.columns)


def get_new_places(
    places: DataFrame,
    history: DataFrame,
    order: Sequence[str] = ("seq",),
    origins: DataFrame | None = None,
    by_owner: bool = False,
) -> DataFrame:
    """Return a batch's new history rows, with NaN coordinates converted to null.

    Only existing rows from the batch's archives are shuffled for the join. ``origins`` can provide
    a smaller DataFrame that contains all of those archive ids.

    With ``by_owner``, the batch is range-partitioned by owner to colocate the rows of a place or
    archive for downstream aggregations; a large owner spans several partitions. Each archive must
    then have a single owner, and joining with existing rows costs a second shuffle.
    """
    existing = prefilter_by_keys(
        history, places if origins is None else origins, ["archive_id"]
    )
    spec = HISTORY
    if by_owner:
        places = places.repartitionByRange("owner_id", *HISTORY.key)
        # Add the owner to the key to deduplicate within each partition, without another shuffle.
        spec = replace(HISTORY, key=[*HISTORY.key, "owner_id"])
    new_rows = get_new_rows(places, existing, spec, order)
    return new_rows.withColumns({axis: nan_to_null(axis) for axis in AXES})


def _rejection_reason(incomplete: Column) -> Column:
    reason = when(incomplete, MISSING_VALUE).when(
        ~col("registered"), UNREGISTERED_ARCHIVE
    )
    return reason.alias("reason")


def with_rejection_reason(staged: DataFrame, archives: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each staged row; null if the row can be loaded."""
    flagged = with_registered_flag(staged, archives)
    return flagged.select(*staged.columns, _rejection_reason(is_incomplete(HISTORY)))


def validate_staged_archives(staged: DataFrame, archives: DataFrame) -> DataFrame:
    """Return each staged archive's ``received`` row count and rejection ``reason``, if any."""
    archive_stats = staged.groupBy("archive_id").agg(
        count("*").alias("received"),
        bool_or(is_incomplete(HISTORY)).alias("incomplete"),
    )
    flagged = with_registered_flag(archive_stats, archives)
    return flagged.select(
        "archive_id", "received", _rejection_reason(col("incomplete"))
    )


def get_accepted_rows(staged: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return the staged rows from archives that passed validation."""
    return staged.join(
        validation_results.where(col("reason").isNull()), "archive_id", "left_semi"
    )


def get_rejected_rows(staged: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return the staged rows from archives that failed validation, with the ``reason``."""
    rejected = validation_results.where(col("reason").isNotNull()).select(
        col("archive_id").alias("rejected_id"), "reason"
    )
    same_archive = col("archive_id").eqNullSafe(col("rejected_id"))
    return staged.join(rejected, same_archive).drop("rejected_id")


def count_load_outcomes(
    validation_results: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Count the received, inserted, skipped and rejected rows for each archive."""
    new_key_counts = count_by(new_rows, "archive_id", "new_keys")
    is_accepted = col("reason").isNull()
    inserted = when(is_accepted, coalesce("new_keys", lit(0))).otherwise(0)
    rejected = when(is_accepted, 0).otherwise(col("received"))
    return validation_results.join(new_key_counts, "archive_id", "left").select(
        "archive_id",
        "received",
        inserted.alias("inserted"),
        (col("received") - inserted - rejected).alias("skipped"),
        rejected.alias("rejected"),
    )


def count_entry_outcomes(
    batch: DataFrame, new_rows: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return one row of received, inserted, skipped and rejected counts, validating per entry."""
    inserted = new_rows.agg(count("*")).scalar()
    totals = batch.agg(
        count("*").alias("received"), count_if(is_incomplete(spec)).alias("rejected")
    ).withColumn("inserted", inserted)
    skipped = col("received") - col("inserted") - col("rejected")
    return totals.select("received", "inserted", skipped.alias("skipped"), "rejected")


def build_missing_lookup_rows(
    inserted: DataFrame, lookup: DataFrame, swap_axes: bool
) -> DataFrame:
    """Build lookup rows for the inserted manual places whose cid is not in the lookup table."""
    source_cols = reversed(AXES) if swap_axes else AXES
    coordinates = [col(source).alias(axis) for axis, source in zip(AXES, source_cols)]
    return get_new_rows(inserted.select("seq", "cid", *coordinates), lookup, LOOKUP)


def classify_manual_entries(
    manual: DataFrame, inserted: DataFrame, new_lookup_rows: DataFrame
) -> DataFrame:
    """Return each distinct manual entry with its ``outcome`` and whether it added a lookup row."""

    def flag_rows(df: DataFrame, flag_name: str) -> DataFrame:
        return df.select("seq", lit(True).alias(flag_name))

    outcome = (
        when(is_incomplete(VALID), MISSING_VALUE)
        .when(col("is_inserted"), INSERTED)
        .otherwise(DUPLICATE_KEY)
    )
    return (
        manual.distinct()
        .join(flag_rows(inserted, "is_inserted"), "seq", "left")
        .join(flag_rows(new_lookup_rows, "lookup_added"), "seq", "left")
        .select(
            "seq",
            *LISTED_PLACE,
            "name",
            *AXES,
            outcome.alias("outcome"),
            "lookup_added"
        )
        .fillna(False, ["lookup_added"])
    )
