"""Window functions for skewed groups that may be too large for one task.

A window processes each group in a single task, and a shared account or a popular place can make up
a third of a table. This module detects such groups by sampling and splits them into ordered slices.
The window runs per slice, and one summary row per slice propagates its result across slice
boundaries. Sampling only affects partitioning: results are exact for any choice of split points.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from pinfold.functions.binding import let
from pinfold.session import shuffle_partitions
from pinfold.sources.storage import checkpoint

# A group is large if it fills half a shuffle partition and has at least this many rows.
LARGE_GROUP_SETTING = "spark.pinfold.largeGroupRows"
_DEFAULT_LARGE_GROUP_ROWS = 20_000

# These limits bound the sample, split points and broadcast summaries regardless of table size.
_MAX_LARGE_GROUPS = 4096
_SAMPLES_PER_LARGE_GROUP = 128
_SLICES_PER_LARGE_GROUP = 8

_GROUP = "_group"
_SLICE = "_slice"
_CARRIED = "_carried"


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into four steps so it can be evaluated per slice.

    Attributes:
        within: Evaluates the function over one slice.
        summary: Aggregates a slice, given its sort key.
        carry: Computes the value carried into a slice from the other slices' summaries.
        combine: Merges the carried value into each row's slice-local result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def row_number() -> Scan:
    """Return a scan for the 1-based row number within each group."""
    return Scan(
        within=lambda rows: F.row_number().over(rows).cast("long"),
        summary=lambda key: count("*"),
        carry=lambda sizes, window: F.sum(sizes).over(_cumulative_window(window, -1)),
        combine=lambda local, offset: local + coalesce(offset, lit(0)),
    )


def _running_scan(value: Column | str, aggregate: Callable, combine: Callable) -> Scan:
    return Scan(
        within=lambda rows: aggregate(value).over(_cumulative_window(rows, 0)),
        summary=lambda key: aggregate(value),
        carry=lambda summaries, window: aggregate(summaries).over(
            _cumulative_window(window, -1)
        ),
        combine=combine,
    )


def running_min(value: Column | str) -> Scan:
    """Return a scan for the minimum value up to and including the current row."""
    return _running_scan(value, F.min, least)


def running_max(value: Column | str) -> Scan:
    """Return a scan for the maximum value up to and including the current row."""
    return _running_scan(value, F.max, greatest)


def _offset_scan(
    value: Column | str, offset_fn: Callable, boundary_agg: Callable
) -> Scan:
    return Scan(
        within=lambda rows: offset_fn(value).over(rows),
        summary=lambda key: boundary_agg(value, key),
        carry=lambda boundary_values, window: offset_fn(boundary_values).over(window),
        combine=coalesce,
    )


def previous_value(value: Column | str) -> Scan:
    """Return a ``lag`` scan, which is null for a group's first row. ``value`` must not be null."""
    return _offset_scan(value, lag, max_by)


def next_value(value: Column | str) -> Scan:
    """Return a ``lead`` scan, which is null for a group's last row. ``value`` must not be null."""
    return _offset_scan(value, lead, min_by)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows, sorted ascending with no ties within a group. Chained scans share one shuffle.

    ``in_cut_group`` is a predicate matching the rows of split groups, or None if none was split.
    """

    rows: DataFrame
    group: Sequence[str]
    order: Sequence[Column | str]
    in_cut_group: Column | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        group: Sequence[str],
        order: Sequence[Column | str],
        sample_from: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Detect large groups and split them into slices.

        This counts and samples ``rows``. If they are expensive to compute, pass their source
        table as ``sample_from``.
        """
        group_hash = xxhash64(*group)
        key = struct(group_hash.alias("group"), struct(*order).alias("order"))
        sample_source = rows if sample_from is None else sample_from
        keys = sample_source.select(key.alias("key")).select("key.*")
        split_points = _sample_split_points(keys)
        if not split_points:
            return cls(rows, group, order)
        is_split = group_hash.isin({point.group for point in split_points})
        slice_index = _slice_index(
            key, keys.schema, [point.as_json for point in split_points]
        )
        sliced = rows.withColumn(_SLICE, coalesce(when(is_split, slice_index), lit(0)))
        return cls(sliced, group, order, is_split)

    @property
    def _partition(self) -> list[str]:
        return [*self.group] if self.in_cut_group is None else [*self.group, _SLICE]

    def slice_window(self) -> WindowSpec:
        """Return the ordered window over ``rows``, partitioned by group and, if split, by slice."""
        return Window.partitionBy(*self._partition).orderBy(*self.order)

    def scan(self, **scans: Scan) -> "OrderedGroups":
        """Add one column per scan."""
        window = self.slice_window()
        rows = self.rows.withColumns(
            {name: scan.within(window) for name, scan in scans.items()}
        )
        if self.in_cut_group is None:
            return replace(self, rows=rows)
        # Use a struct as the join key so that the join is null-safe.
        keyed = rows.withColumn(_GROUP, struct(*self.group))
        joined = keyed.join(broadcast(self._carried(scans)), [_GROUP, _SLICE], "left")
        combined = {
            name: scan.combine(col(name), col(_CARRIED)[name])
            for name, scan in scans.items()
        }
        return replace(self, rows=joined.withColumns(combined).select(*rows.columns))

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows; subsequent scans see only those that match."""
        return replace(self, rows=self.rows.where(condition))

    def derive(self, add_columns: Callable[[DataFrame], DataFrame]) -> "OrderedGroups":
        """Add columns for later scans, computed after repartitioning so they are not shuffled."""
        return replace(self, rows=add_columns(self.rows.repartition(*self._partition)))

    def to_frame(self) -> DataFrame:
        """Return the rows as a DataFrame, including the columns added by scans."""
        return self.rows.drop(_SLICE)

    def _carried(self, scans: dict[str, Scan]) -> DataFrame:
        """Return one row of carried values per slice of a split group.

        The row count is at most twice the number of split points.
        """
        key = struct(*self.order)
        summaries = (
            self.rows.where(self.in_cut_group)
            .groupBy(*self._partition)
            .agg(*[scan.summary(key).alias(name) for name, scan in scans.items()])
        )
        window = Window.partitionBy(*self.group).orderBy(_SLICE)
        carried = [
            scan.carry(col(name), window).alias(name) for name, scan in scans.items()
        ]
        group = struct(*self.group).alias(_GROUP)
        return summaries.select(group, _SLICE, struct(*carried).alias(_CARRIED))


def _sample_split_points(keys: DataFrame) -> list[Row]:
    """Sample split points for large groups, each with its ``group`` and full key (``as_json``).

    The sampling rate decreases as the table grows, so the number of split points is bounded.
    """
    spark = keys.sparkSession
    min_rows = int(spark.conf.get(LARGE_GROUP_SETTING, str(_DEFAULT_LARGE_GROUP_ROWS)))
    total_rows = keys.count()
    threshold = max(
        min_rows, total_rows // min(2 * shuffle_partitions(spark), _MAX_LARGE_GROUPS)
    )
    if total_rows < threshold:
        return []
    sample_size = min(_SAMPLES_PER_LARGE_GROUP, threshold)
    step = max(1, sample_size // _SLICES_PER_LARGE_GROUP)
    group_window = Window.partitionBy("group")
    return (
        keys.sample(fraction=sample_size / threshold, seed=0)
        .withColumn("position", F.row_number().over(group_window.orderBy("order")))
        .withColumn("sampled", count("*").over(group_window))
        .where((col("sampled") >= sample_size) & (col("position") % step == 0))
        .select("group", to_json(struct("group", "order")).alias("as_json"))
        .collect()
    )


def _slice_index(key: Column, key_type: StructType, json_splits: list[str]) -> Column:
    """Count the split points at or below ``key`` by binary search over a constant array."""
    splits = sort_array(
        from_json(lit(f"[{','.join(json_splits)}]"), ArrayType(key_type))
    )
    strides = lit([1 << bit for bit in reversed(range(len(json_splits).bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            next_index = index + stride
            return when(get(splits, next_index - 1) <= target, next_index).otherwise(
                index
            )

        return F.aggregate(strides, lit(0), advance)

    return let(key, binary_search)


def number_rows(rows: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Sort a table globally and add consecutive row numbers from 1. The result stays sorted.

    Each sorted partition numbers its own rows; only per-partition statistics are collected.
    """
    id_columns = {
        "_partition": spark_partition_id(),
        name: monotonically_increasing_id(),
    }
    sorted_rows = checkpoint(rows.orderBy(*order).withColumns(id_columns))
    stats = sorted(
        sorted_rows.groupBy("_partition").agg(F.min(name), count("*")).collect()
    )
    offsets = [0] * (stats[-1][0] + 1 if stats else 1)
    next_number = 1
    for partition, first_id, size in stats:
        offsets[partition] = next_number - first_id
        next_number += size
    offset = from_json(lit(str(offsets)), "array<bigint>")[col("_partition")]
    return sorted_rows.withColumn(name, col(name) + offset).drop("_partition")
