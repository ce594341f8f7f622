"""Aggregation and join helpers for potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    col,
    count,
    struct,
    when,
    xxhash64,
)

# Only narrow, fixed-width rows are broadcast, so the row count bounds the broadcast size.
MAX_BROADCAST_ROWS = 1_000_000


def descending_key(number: str) -> Column:
    """Return a descending sort key for an integer column. Bitwise NOT avoids negation overflow."""
    return bitwise_not(number).alias(f"{number}_descending")


def first_by(
    order: Sequence[Column | str], *values: Column | str, where: Column | None = None
) -> Column:
    """Aggregate each group to a struct of the ``order`` and ``values`` fields of its first row.

    Unlike ranking with a window, this partially aggregates each group before the shuffle.
    """
    row = struct(*order, *values)
    return F.min(row if where is None else when(where, row))


def deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row per ``key`` according to ``order``, preserving all columns."""
    value_cols = [name for name in rows.columns if name not in (*key, *order)]
    first_rows = rows.groupBy(*key).agg(first_by(order, *value_cols).alias("first"))
    return first_rows.select(
        *[name if name in key else f"first.{name}" for name in rows.columns]
    )


def count_by(rows: DataFrame, key: str | list[str], name: str) -> DataFrame:
    """Count the rows per key, aliasing the count as ``name``."""
    return rows.groupBy(key).agg(count("*").alias(name))


def is_unique(rows: DataFrame, key: str) -> bool:
    """Return whether ``key`` is unique across all rows."""
    return count_by(rows, key, "rows").where(col("rows") > 1).isEmpty()


def join_summary(
    rows: DataFrame, summary: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate that has one row per key.

    Adaptive query execution splits skewed partitions only if both sides of the join come directly
    from a shuffle. An aggregate on the join key does not, so it is rebalanced first.
    """
    return rows.join(summary.hint("rebalance"), key, how)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Hint a broadcast join for a narrow, checkpointed DataFrame if it is small, else a merge join.

    Either hint avoids broadcasting the other side, whose size Spark underestimates if it has arrays.
    """
    return rows.hint("broadcast" if rows.count() <= MAX_BROADCAST_ROWS else "merge")


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter a large table at scan time, before it is joined with a batch on ``key``.

    Keeps every row that shares a key with the batch, but may include false positives. A range
    filter on the first key column lets the scan skip whole row groups. The key hashes are broadcast
    if there are few enough of them; otherwise the downstream join does all of the matching.
    """
    keys = batch.select(*key).dropna().distinct()
    key_count, min_key, max_key = keys.agg(
        count("*"), F.min(key[0]), F.max(key[0])
    ).first()
    in_range = table.where(col(key[0]).between(min_key, max_key))
    if key_count > MAX_BROADCAST_ROWS:
        return in_range
    key_hash = xxhash64(*key)
    batch_hashes = broadcast(keys.select(key_hash.alias("key_digest")))
    return in_range.join(batch_hashes, key_hash == col("key_digest"), "left_semi")
