"""Audit loading and promotion for silently skipped rows, overwrites and truncated exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    concat_ws,
    count,
    count_if,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from pinfold.functions.geo import nan_to_null
from pinfold.operators.constraints import is_incomplete
from pinfold.operators.keyed import deduplicate_by_key, join_summary, prefilter_by_keys
from pinfold.operators.loading import build_missing_lookup_rows, get_new_rows
from pinfold.operators.ordered import OrderedGroups, next_value, previous_value
from pinfold.operators.promotion import DEFAULT_PROMOTION, PromotionSettings, promote
from pinfold.schemas import AXES, LISTED_PLACE, LOOKUP, PLACE, VALID, TableSpec
from pinfold.session import shuffle_partitions
from pinfold.sources.storage import checkpoint

# Approximate limit on history rows per task. Each shard holds only a fraction of a task's rows.
_TASK_ROWS, _SHARDS_PER_TASK = 200_000, 16


def _find_differing_rows(rows: DataFrame, columns: list[str], other: str) -> DataFrame:
    """Return rows that differ from the ``other`` struct, listing the columns in ``differs_in``."""
    diffs = [when(~col(name).eqNullSafe(col(other)[name]), name) for name in columns]
    return rows.withColumn("differs_in", concat_ws(",", *diffs)).where(
        col("differs_in") != ""
    )


def find_skipped_conflicts(
    batch: DataFrame, stored: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return complete rows that a load skips even though they differ from the retained row.

    ``kept_seq`` identifies the earlier batch row retained, or is null if the key is already stored.
    """
    value_columns = [name for name in spec.columns if name not in spec.key]
    nan_as_null = {axis: nan_to_null(axis) for axis in AXES}
    incoming = batch.where(~is_incomplete(spec)).withColumns(nan_as_null).distinct()
    # Stored rows take precedence because their ``seq`` is null, and nulls sort first.
    combined = incoming.unionByName(
        stored.withColumns(nan_as_null), allowMissingColumns=True
    )
    retained = deduplicate_by_key(combined, spec.key, ["seq"]).select(
        *spec.key, col("seq").alias("kept_seq"), struct(*value_columns).alias("kept")
    )
    diffs = _find_differing_rows(
        join_summary(incoming, retained, spec.key), value_columns, "kept"
    )
    return diffs.select("seq", *spec.key, "kept_seq", "differs_in")


def find_overwritten_entries(
    manual: DataFrame,
    valid: DataFrame,
    history: DataFrame,
    lookup: DataFrame,
    settings: PromotionSettings = DEFAULT_PROMOTION,
) -> DataFrame:
    """Return the manual places that would be inserted and then overwritten by the next promotion.

    The simulated promotion includes the lookup rows that the insert would add for those places.
    """
    inserted = checkpoint(get_new_rows(manual, valid, VALID))
    new_lookup_rows = build_missing_lookup_rows(
        inserted, lookup, settings.swap_lookup_axes
    )
    updated_lookup = lookup.union(new_lookup_rows.select(*LOOKUP.columns))
    records = promote(
        prefilter_by_keys(history, inserted, PLACE), updated_lookup, settings
    )
    value_columns = ["name", *AXES]
    named_records = records.where(col("name").isNotNull())
    promoted = named_records.select(
        *LISTED_PLACE, struct(*value_columns).alias("promoted")
    )
    new_values = [col("promoted")[name].alias(f"new_{name}") for name in value_columns]
    diffs = _find_differing_rows(
        inserted.join(promoted, LISTED_PLACE), value_columns, "promoted"
    )
    return diffs.select("seq", *LISTED_PLACE, "differs_in", *new_values)


def _with_adjacent_archives(history: DataFrame) -> DataFrame:
    """Return listed places with ``archive_id`` and the owner's ``previous_id`` and ``next_id``.

    Rows are repartitioned by owner and ``shard`` to bound task size. Each listed place maps to one
    shard, and an owner's shard count scales with their row count so large owners do not cause skew.
    """
    archives = checkpoint(
        history.groupBy("owner_id", "archive_id").agg(
            F.min("created_at").alias("exported_at"), count("*").alias("rows")
        )
    )
    adjacent_ids = (
        OrderedGroups.of(archives, ["owner_id"], ["exported_at", "archive_id"])
        .scan(
            previous_id=previous_value("archive_id"), next_id=next_value("archive_id")
        )
        .to_frame()
    )
    total_rows = archives.agg(F.sum("rows")).first()[0] or 1
    num_tasks = max(
        total_rows // _TASK_ROWS + 1, shuffle_partitions(history.sparkSession)
    )
    num_shards = ceil(F.sum("rows") / total_rows * num_tasks * _SHARDS_PER_TASK).alias(
        "shards"
    )
    summary = join_summary(
        adjacent_ids, archives.groupBy("owner_id").agg(num_shards), "owner_id"
    )
    shard = pmod(xxhash64("cid", "type"), "shards").alias("shard")
    return (
        join_summary(history, summary, ["owner_id", "archive_id"])
        .select(*LISTED_PLACE, "archive_id", "previous_id", "next_id", shard)
        .repartition(num_tasks, "owner_id", "shard")
    )


def find_truncated_exports(history: DataFrame, min_fraction: float = 0.5) -> DataFrame:
    """Return lists that look truncated: places missing from one archive reappear in the next.

    ``places_back`` counts the cids that are on the list in the owner's previous and next archive
    but not in this one. A list is reported if this reaches ``min_fraction`` of ``places_before``.
    """
    # Each row counts towards its own archive, the next archive and the previous archive.
    roles = {
        "places": "archive_id",
        "places_before": "next_id",
        "places_after": "previous_id",
    }
    presence_flags = [
        bool_or(col("role") == role).alias(name) for role, name in enumerate(roles)
    ]
    reappeared = col("places_before") & ~col("places") & col("places_after")
    counts = [count_if(name).alias(name) for name in roles]
    exploded_roles = posexplode(array(*roles.values())).alias("role", "viewer")
    return (
        _with_adjacent_archives(history)
        .select(*LISTED_PLACE, "shard", exploded_roles)
        .where(col("viewer").isNotNull())
        # Include the shard in the grouping key to avoid shuffling the exploded rows.
        .groupBy(*LISTED_PLACE, "shard", col("viewer").alias("archive_id"))
        .agg(*presence_flags)
        .groupBy("owner_id", "archive_id", "type")
        .agg(*counts, count_if(reappeared).alias("places_back"))
        .where(col("places_back") > 0)
        .where(col("places_back") >= min_fraction * col("places_before"))
    )
