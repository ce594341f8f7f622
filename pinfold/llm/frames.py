"""Spark helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import NumericType

from pinfold.llm.ragged import iter_chunk_slices
from pinfold.operators.keyed import broadcast_if_small
from pinfold.session import shuffle_partitions
from pinfold.sources.storage import checkpoint

# Bytes of text converted to arrays at a time. A longer text gets its own chunk.
CHUNK_BYTES = 1 << 20

_NARROW_ROWS_PER_TASK = 250_000


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def chunk_texts(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slice a batch into chunks of up to ``max_bytes`` bytes, never splitting a text."""
    return iter_chunk_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def map_text_chunks(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to size-bounded chunks of sanitized text in an Arrow UDF."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in chunk_texts(texts, chunk_bytes)]
        )

    return arrow_udf(apply_in_chunks, result_type)(sanitize_text(text))


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def hash_row(df: DataFrame) -> Column:
    """Hash all columns except those containing maps or variants, which Spark cannot hash."""
    hashable_columns = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return xxhash64(*[f"`{name.replace('`', '``')}`" for name in hashable_columns])


def estimate_task_count(row_count: int) -> int:
    """Estimate the tasks needed for ``row_count`` narrow rows (a few numeric columns each)."""
    return row_count // _NARROW_ROWS_PER_TASK + 1


def checkpoint_narrow_rows(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame of a few numeric columns and coalesce it based on its row count."""
    checkpointed_df = checkpoint(df)
    return checkpointed_df.coalesce(estimate_task_count(checkpointed_df.count()))


def filter_by_ids(
    df: DataFrame, id_column: str, ids_df: DataFrame, keep: bool
) -> DataFrame:
    """Keep or drop rows whose id is in the single-column ``ids_df``. Null ids never match.

    ``df`` is not shuffled if the ids are numeric and few enough to broadcast.
    """
    lookup_df = checkpoint_narrow_rows(
        ids_df.toDF(get_unused_column_name(df, "listed"))
    )
    if isinstance(lookup_df.schema[0].dataType, NumericType):
        lookup_df = broadcast_if_small(lookup_df)
    join_condition = col(id_column) == col(lookup_df.columns[0])
    return df.join(lookup_df, join_condition, "left_semi" if keep else "left_anti")


def with_exclusive_running_total(
    df: DataFrame, group_key: str, sort_key: str, amount: Column, output_column: str
) -> DataFrame:
    """Add ``output_column``, the sum of ``amount`` over each group's preceding rows.

    Rows are ordered by ``sort_key``, which must be a 64-bit hash. ``group_key`` must be non-null.
    The hash's leading bits split each group into evenly sized buckets that are summed separately,
    so no group has to fit in a single task.
    """
    bucket_key = get_unused_column_name(df, "piece")
    offset_column = get_unused_column_name(df, "carried")
    bucket_bits = (4 * shuffle_partitions(df.sparkSession)).bit_length()
    bucketed_df = df.withColumn(bucket_key, shiftright(sort_key, 64 - bucket_bits))

    def sum_preceding(value: Column, partition_by: list[str], order_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    totals_df = bucketed_df.groupBy(group_key, bucket_key).agg(
        F.sum(amount).alias(offset_column)
    )
    offsets_df = totals_df.withColumn(
        offset_column, sum_preceding(col(offset_column), [group_key], bucket_key)
    )
    return (
        bucketed_df.withColumn(
            output_column, sum_preceding(amount, [group_key, bucket_key], sort_key)
        )
        .join(offsets_df.hint("merge"), [group_key, bucket_key])
        .withColumn(output_column, col(output_column) + col(offset_column))
        .drop(bucket_key, offset_column)
    )
