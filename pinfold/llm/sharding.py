"""Assign documents to shards with jump consistent hashing.

See Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). The shard depends
only on the key and the number of shards. Adding a shard moves rows only into the new shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, xxhash64

from pinfold.llm.frames import (
    hash_row,
    with_exclusive_running_total,
    get_unused_column_name,
)

# The multiplier of the published algorithm's linear congruential generator.
_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map unsigned 64-bit keys to shards in about ln(num_shards) vectorised iterations."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices, state = np.arange(len(keys)), keys
    while len(active_indices):
        state = state * _MULTIPLIER + 1
        next_shards = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((state >> 33) + 1)
        )
        in_range = next_shards < num_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = next_shards[in_range]
    return shard_ids


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard for a key. Null is treated as a regular key.

    Keys are hashed as strings, so widening an id column's type does not change the shard.
    """
    if not 0 < num_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    def jump_hash_batch(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    # Make the column non-nullable so that a join's null filter does not evaluate the UDF again.
    return coalesce(
        arrow_udf(jump_hash_batch, "int")(xxhash64(key.cast("string"))), lit(0)
    )


def assign_shards(
    documents: DataFrame, num_shards: int, key_column: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by row hash, giving each shard a reproducible pseudorandom order. Rows with
    the same key, including null, share a shard but get distinct slots. Existing ``shard`` and
    ``slot`` columns are replaced. Empty input produces empty output.
    """
    shard_column = get_unused_column_name(documents, "new_shard")
    hash_column = get_unused_column_name(documents, "draw")
    sharded_df = documents.withColumn(
        shard_column, shard_for_key(col(key_column), num_shards)
    ).drop("shard", "slot")
    hashed_df = sharded_df.withColumn(hash_column, hash_row(sharded_df))
    indexed_df = with_exclusive_running_total(
        hashed_df, shard_column, hash_column, lit(1), "slot"
    )
    return indexed_df.withColumn("shard", col(shard_column)).drop(
        shard_column, hash_column
    )


def find_moved_rows(
    documents: DataFrame,
    num_shards: int,
    new_num_shards: int,
    key_column: str = "doc_id",
) -> DataFrame:
    """Return the rows that move when resharding, with their ``shard`` and ``new_shard``."""
    key = col(key_column)
    shard_columns = {
        "shard": shard_for_key(key, num_shards),
        "new_shard": shard_for_key(key, new_num_shards),
    }
    return documents.withColumns(shard_columns).where(col("shard") != col("new_shard"))


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write ``assign_shards`` output to a new directory as ``shard=<n>`` Parquet partitions.

    Each file contains consecutive slots in order. Large shards are written by multiple tasks.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)
