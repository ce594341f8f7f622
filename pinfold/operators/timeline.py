"""Change tracking over the history: how lists and records differ between consecutive exports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    inline,
    max_by,
    struct,
    when,
)

from pinfold.functions.geo import has_coordinates, nan_to_null
from pinfold.functions.lists import list_priority
from pinfold.functions.times import MILLIS_PER_DAY
from pinfold.operators.keyed import count_by
from pinfold.operators.ordered import (
    OrderedGroups,
    next_value,
    previous_value,
    row_number,
    running_max,
    running_min,
)
from pinfold.operators.promotion import (
    DEFAULT_PROMOTION,
    PromotionSettings,
    with_candidate_structs,
    resolve_records,
)
from pinfold.schemas import AXES, LISTED_PLACE, PLACE
from pinfold.session import task_rows
from pinfold.sources.storage import checkpoint

_SNAPSHOT_KEY = ["owner_id", "created_at"]
# Tasks stay balanced if each has several owners. The skewed-owner list is capped at any table size.
_OWNERS_PER_TASK, _MAX_LARGE_OWNERS = 8, 4096


def _is_distinct_from(left: str, right: str) -> Column:
    return ~col(left).eqNullSafe(col(right))


def _get_adjacent_archives(history: DataFrame) -> DataFrame:
    """Return each archive's ``exported_at``, with ``previous_id`` and ``next_id`` per owner."""
    archives = checkpoint(
        history.groupBy("owner_id", "archive_id").agg(
            F.min("created_at").alias("exported_at")
        )
    )
    return (
        OrderedGroups.of(archives, ["owner_id"], ["exported_at", "archive_id"])
        .scan(
            previous_id=previous_value("archive_id"), next_id=next_value("archive_id")
        )
        .to_frame()
    )


def diff_archives(history: DataFrame) -> DataFrame:
    """Return the places added, removed, renamed or moved between an owner's consecutive archives.

    To avoid a self-join, each row is compared with the adjacent rows for the same place and list.
    It is an addition if the preceding row is not from the owner's previous archive, and it is
    followed by a removal if the following row is not from the owner's next archive.
    """
    position = struct(*[nan_to_null(axis).alias(axis) for axis in AXES]).alias(
        "position"
    )
    state = struct("archive_id", "name", position)
    observations = (
        OrderedGroups.of(
            history.join(_get_adjacent_archives(history), ["owner_id", "archive_id"]),
            LISTED_PLACE,
            ["exported_at", "archive_id"],
            sample_from=history.withColumnRenamed("created_at", "exported_at"),
        )
        .derive(lambda df: df.withColumn("now", state))
        .scan(before=previous_value("now"), seen_next_in=next_value("archive_id"))
        .to_frame()
    )
    renamed = _is_distinct_from("before.name", "now.name")
    moved = _is_distinct_from("before.position", "now.position")
    change_from_previous = (
        when(_is_distinct_from("before.archive_id", "previous_id"), "added")
        .when(renamed & moved, "renamed_and_moved")
        .when(renamed, "renamed")
        .when(moved, "moved")
    )
    change_in_next = when(_is_distinct_from("seen_next_in", "next_id"), "removed")

    def build_comparison(later_id: str, earlier_id: str, change: Column) -> Column:
        ids = [
            col(later_id).alias("archive_id"),
            col(earlier_id).alias("previous_archive_id"),
        ]
        return struct(*ids, "cid", "type", change.alias("change"))

    comparisons = array(
        build_comparison("archive_id", "previous_id", change_from_previous),
        build_comparison("next_id", "archive_id", change_in_next),
    )
    changes = observations.select("owner_id", inline(comparisons))
    return changes.dropna(subset=["previous_archive_id", "change"])


def compute_membership_intervals(history: DataFrame) -> DataFrame:
    """Return the intervals of an owner's consecutive snapshots in which a place was on a list.

    A single shuffle by owner co-locates each row with its snapshot and the other rows of its place.
    Only skewed owners, too large to share a task, are shuffled twice: by snapshot, then by place.
    """
    dated_history = history.dropna(subset=_SNAPSHOT_KEY)
    snapshot_counts = checkpoint(count_by(dated_history, _SNAPSHOT_KEY, "rows"))
    snapshots = (
        OrderedGroups.of(snapshot_counts.drop("rows"), ["owner_id"], ["created_at"])
        .scan(snapshot_no=row_number(), next_at=next_value("created_at"))
        .to_frame()
    )
    num_partitions, skewed_owners = _plan_owner_partitions(snapshot_counts)
    is_skewed = col("owner_id").isin(skewed_owners)
    numbered = _number_snapshots_by_owner(
        dated_history.where(~is_skewed), snapshots.where(~is_skewed), num_partitions
    )
    intervals = _collapse_to_intervals(
        OrderedGroups(numbered, LISTED_PLACE, ["created_at"])
    )
    if not skewed_owners:
        return intervals
    skewed_rows = dated_history.where(is_skewed).join(snapshots, _SNAPSHOT_KEY)
    order_by = ["created_at", "archive_id"]
    return intervals.union(
        _collapse_to_intervals(
            OrderedGroups.of(skewed_rows, LISTED_PLACE, order_by, sample_from=history)
        )
    )


def _plan_owner_partitions(snapshot_counts: DataFrame) -> tuple[int, list[int]]:
    """Return the partition count and the skewed owner ids, based on ``rows`` per snapshot."""
    total_rows = snapshot_counts.agg(F.sum("rows")).first()[0] or 0
    rows_per_task = task_rows(snapshot_counts.sparkSession, total_rows)
    skew_threshold = max(
        rows_per_task // _OWNERS_PER_TASK, total_rows // _MAX_LARGE_OWNERS
    )
    owner_counts = snapshot_counts.groupBy("owner_id").agg(F.sum("rows").alias("rows"))
    skewed_owners = owner_counts.where(col("rows") > skew_threshold).collect()
    return total_rows // rows_per_task + 1, [owner.owner_id for owner in skewed_owners]


def _number_snapshots_by_owner(
    history: DataFrame, snapshots: DataFrame, num_partitions: int
) -> DataFrame:
    """Add ``snapshot_no`` and ``next_at`` to each history row, partitioned by owner.

    A join would also partition by time, so the snapshots are unioned in and read through a window.
    """
    observations = history.select(*LISTED_PLACE, "created_at")
    window = Window.partitionBy(*_SNAPSHOT_KEY)
    return (
        observations.unionByName(snapshots, allowMissingColumns=True)
        .repartition(num_partitions, "owner_id")
        .withColumn("is_sighting", col("snapshot_no").isNull())
        .withColumns(
            {name: F.max(name).over(window) for name in ("snapshot_no", "next_at")}
        )
        .where(col("is_sighting"))
    )


def _collapse_to_intervals(observations: OrderedGroups) -> DataFrame:
    """Return one row per interval, built from its last observation. Equal timestamps count once."""
    snapshot_no = col("snapshot_no")
    created_at = col("created_at")
    is_interval_start = ~col("previous_no").eqNullSafe(snapshot_no - 1)
    interval_ends = (
        observations.scan(previous_no=previous_value(snapshot_no))
        .where(_is_distinct_from("previous_no", "snapshot_no"))
        .scan(
            first_no=running_max(when(is_interval_start, snapshot_no)),
            first_seen_at=running_max(when(is_interval_start, created_at)),
            seen_next_at=next_value(created_at),
        )
        .where(col("next_at").isNull() | _is_distinct_from("seen_next_at", "next_at"))
        .to_frame()
    )
    return interval_ends.select(
        *LISTED_PLACE,
        "first_seen_at",
        created_at.alias("last_seen_at"),
        (snapshot_no - col("first_no") + 1).alias("snapshots"),
        col("next_at").alias("gone_at"),
    )


def find_list_transitions(
    history: DataFrame, settings: PromotionSettings = DEFAULT_PROMOTION
) -> DataFrame:
    """Return each change of a place's top-priority list, with the time spent on the prior list."""
    rank = list_priority(col("type"), settings.priority).alias("priority")
    # Keep the top-priority row per timestamp, then only the timestamps at which the list changes.
    run_starts = (
        OrderedGroups.of(history, PLACE, ["created_at", rank, "type", "archive_id"])
        .scan(previous_at=previous_value("created_at"))
        .where(_is_distinct_from("previous_at", "created_at"))
        .scan(from_type=previous_value("type"))
        .where(_is_distinct_from("from_type", "type"))
        .scan(since=previous_value("created_at"))
        .to_frame()
    )
    return run_starts.where(col("since").isNotNull()).select(
        *PLACE,
        "from_type",
        col("type").alias("to_type"),
        col("created_at").alias("moved_at"),
        ((col("created_at") - col("since")) / MILLIS_PER_DAY).alias("wait_days"),
    )


def list_transitions(
    history: DataFrame, settings: PromotionSettings = DEFAULT_PROMOTION
) -> DataFrame:
    """Aggregate transition count, distinct owners and mean wait by source and target list."""
    return (
        find_list_transitions(history, settings)
        .groupBy("from_type", "to_type")
        .agg(
            count("*").alias("transitions"),
            count_distinct("owner_id").alias("owners"),
            avg("wait_days").alias("mean_wait_days"),
        )
    )


def place_versions(
    history: DataFrame, settings: PromotionSettings = DEFAULT_PROMOTION
) -> DataFrame:
    """Return each place's best record as SCD Type 2 rows with ``valid_from`` and ``valid_to``."""
    has_position = ~col("position.unlocated")
    axes = [when(has_position, col(f"position.{axis}")).alias(axis) for axis in AXES]
    record = struct("winner.type", "winner.name", *axes)
    # Keep the final state per timestamp, then only the timestamps at which the state changes.
    versions = (
        OrderedGroups.of(history, PLACE, ["created_at", "archive_id", "type"])
        .derive(lambda df: with_candidate_structs(df, settings))
        .scan(
            winner=running_min("winner"),
            position=running_min("position"),
            next_at=next_value("created_at"),
        )
        .where(_is_distinct_from("next_at", "created_at"))
        .derive(lambda df: df.withColumn("record", record))
        .scan(previous_record=previous_value("record"))
        .where(_is_distinct_from("previous_record", "record"))
        .scan(valid_to=next_value("created_at"))
        .to_frame()
    )
    return versions.select(
        *PLACE, "record.*", col("created_at").alias("valid_from"), "valid_to"
    )


def replay_promotions(
    history: DataFrame,
    lookup: DataFrame,
    settings: PromotionSettings = DEFAULT_PROMOTION,
) -> DataFrame:
    """Rebuild the published table as if promotion had run after every archive.

    A running minimum gives each place's best rows after each of its archives, so this takes a
    single pass regardless of the number of archives.
    """
    archive_states = (
        OrderedGroups.of(history, PLACE, ["archive_id", "type"])
        .derive(lambda df: with_candidate_structs(df, settings))
        .scan(
            winner=running_min("winner"),
            position=running_min("position"),
            next_id=next_value("archive_id"),
        )
        .to_frame()
        .where(
            _is_distinct_from("next_id", "archive_id") & col("winner.name").isNotNull()
        )
    )
    # States with the same null axes either all resolve to coordinates or all fail to, for any
    # lookup. Pre-aggregate each group to its first id and last state before the lookup join.
    axis_null_flags = [col(f"position.{axis}").isNull() for axis in AXES]
    grouped_states = (
        archive_states.groupBy(*PLACE, "winner.type", *axis_null_flags)
        .agg(
            F.min("archive_id").alias("first_id"),
            F.max(struct("archive_id", "winner", "position")).alias("last"),
        )
        .select(*PLACE, "first_id", "last.*")
    )
    # Repartition to avoid skew: the final aggregation would keep a hot cid's owners in one task.
    return (
        resolve_records(grouped_states, lookup, settings)
        .where(has_coordinates())
        .repartition(*PLACE)
        .groupBy(*LISTED_PLACE)
        .agg(
            max_by(struct("name", *AXES), "archive_id").alias("last"),
            F.min("first_id").alias("first_archive_id"),
        )
        .select(*LISTED_PLACE, "last.*", "first_archive_id")
    )
