"""Bucketed, compacted history, so that a batch reads only the buckets containing its keys.

Only a place's winner and position row can ever be promoted, regardless of later rows. They are
stored here, bucketed by a key column. Each version holds the buckets affected by new history rows,
and a bucket is read from the latest committed version that contains it.
"""

import hashlib
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from pinfold.operators.promotion import DEFAULT_PROMOTION, PromotionSettings, compact
from pinfold.schemas import HISTORY
from pinfold.sources.storage import Folder
from pinfold.sources.tables import Table, Warehouse, batch_name, read_parts

# The bucket count is fixed on first use, at one bucket per _BUCKET_BYTES of history.
_BUCKET_BYTES = 256 << 20
_MIN_BUCKETS = 8
_MAX_BUCKETS = 1 << 16
_BUCKET = "bucket"


def read_compacted_history(
    warehouse: Warehouse,
    batch: DataFrame,
    key: str,
    settings: PromotionSettings = DEFAULT_PROMOTION,
) -> DataFrame:
    """Read the compacted history for the buckets containing the ``key`` values in ``batch``.

    For those places, promoting these rows gives the same result as promoting the full history.
    ``key`` is ``owner_id`` or ``cid``. The first call compacts the full history. Later calls are
    incremental, until the history is rewritten or the list priority changes.
    """
    spark = warehouse.spark
    parts = warehouse.history.parts()
    if not parts:
        return warehouse.history.read()
    fingerprint = hashlib.sha256(
        repr((parts[-1].qualified(), *settings.priority)).encode()
    )
    table = warehouse.derived(
        f"contenders_by_{key}/{fingerprint.hexdigest()[:16]}", HISTORY.schema
    )
    if table.exists():
        num_merged_parts, num_buckets = map(
            int, batch_name(table.parts()[0]).split("-parts-in-")
        )
    else:
        total_bytes = sum(part.size() for part in parts)
        num_merged_parts = 0
        num_buckets = min(max(total_bytes // _BUCKET_BYTES, _MIN_BUCKETS), _MAX_BUCKETS)
    bucket_expr = pmod(xxhash64(key), lit(num_buckets))

    if new_parts := parts[: len(parts) - num_merged_parts]:
        rows = read_parts(spark, new_parts, HISTORY.schema)
        if num_merged_parts:
            rows = rows.union(
                _read_buckets(table, _collect_bucket_ids(rows, bucket_expr))
            )
        compacted = compact(rows, settings).select(
            *HISTORY.columns, bucket_expr.alias(_BUCKET)
        )
        version_name = f"{len(parts)}-parts-in-{num_buckets}"
        table.append(
            compacted.hint("rebalance", _BUCKET), version_name, partition_by=[_BUCKET]
        )
    return _read_buckets(table, _collect_bucket_ids(batch, bucket_expr))


def _collect_bucket_ids(df: DataFrame, bucket_expr: Column) -> list[int]:
    return [bucket_id for (bucket_id,) in df.select(bucket_expr).distinct().collect()]


def _read_buckets(table: Table, bucket_ids: Collection[int]) -> DataFrame:
    latest_parts: dict[str, Folder] = {}
    partition_names = {f"{_BUCKET}={bucket_id}" for bucket_id in bucket_ids}
    for version in table.parts():
        if partition_names <= latest_parts.keys():
            break
        latest_parts = {
            part.name: part
            for part in version.children()
            if part.name in partition_names
        } | latest_parts
    return read_parts(table.folder.spark, list(latest_parts.values()), HISTORY.schema)
