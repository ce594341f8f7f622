"""The archive registry, which identifies archives by content hash rather than by file name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, timestamp_millis, when

from pinfold.functions.lists import FAVOURITE, SAVED, WISHLIST
from pinfold.operators.keyed import deduplicate_by_key, join_summary
from pinfold.operators.ordered import OrderedGroups, number_rows, running_max
from pinfold.schemas import ARCHIVES
from pinfold.sources.storage import checkpoint

FILE_ORDER = ["file_id", "path"]


def build_new_archive_rows(files: DataFrame, archives: DataFrame) -> DataFrame:
    """Build registry rows for files that have a timestamp and an unregistered hash.

    New ids continue from the highest existing id. If several files share a hash, the first one
    provides the owner, path and timestamp.
    """
    dated_files = files.where(col("created_at").isNotNull())
    candidates = dated_files.select(*FILE_ORDER, "hash", "owner_id", "created_at")
    new_files = deduplicate_by_key(candidates, ["hash"], FILE_ORDER).join(
        archives, "hash", "left_anti"
    )
    max_id = archives.agg(coalesce(F.max("id"), lit(0))).scalar()
    numbered = number_rows(new_files, [*FILE_ORDER, "hash"], "new_no")
    return numbered.withColumn("id", max_id + col("new_no")).select(*ARCHIVES.columns)


def with_archive_metadata(
    df: DataFrame, archives: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Add the registered archive id, owner and timestamp, joining on ``hash`` or ``archive_id``."""
    metadata_cols = [
        name for name in ("archive_id", "owner_id", "created_at") if name != join_key
    ]
    metadata = archives.withColumnRenamed("id", "archive_id").select(
        join_key, *metadata_cols
    )
    return df.drop(*metadata_cols).join(metadata, join_key, how)


def with_registered_flag(df: DataFrame, archives: DataFrame) -> DataFrame:
    """Add a ``registered`` flag indicating whether each row's ``archive_id`` is in the registry."""
    ids = archives.select(col("id").alias("archive_id"), lit(True).alias("registered"))
    return df.join(ids, "archive_id", "left").fillna(False, ["registered"])


def classify_files(files: DataFrame, archives: DataFrame) -> DataFrame:
    """Classify each file by content hash as ``known``, ``new`` or a ``copy`` of a new file."""
    hashes = checkpoint(files.select("file_id", "hash"))
    first_file_ids = hashes.groupBy("hash").agg(F.min("file_id").alias("first_file_id"))
    status = (
        when(col("id").isNotNull(), "known")
        .when(col("first_file_id") != col("file_id"), "copy")
        .otherwise("new")
    )
    return join_summary(
        hashes, first_file_ids.join(archives, "hash", "left"), "hash"
    ).select(
        "file_id",
        "hash",
        "first_file_id",
        col("id").alias("archive_id"),
        col("path").alias("first_path"),
        timestamp_millis("created_at").alias("exported_at"),
        status.alias("status"),
    )


def build_ledger(archives: DataFrame, history: DataFrame) -> DataFrame:
    """Count each archive's history rows per list, and flag registered and late-arriving ones."""
    late_flags = (
        OrderedGroups.of(archives, ["owner_id"], ["id"])
        .scan(newest_so_far=running_max("created_at"))
        .to_frame()
        .select(
            col("id").alias("archive_id"),
            (col("newest_so_far") > col("created_at")).alias("is_late"),
        )
    )
    list_types = [SAVED, FAVOURITE, WISHLIST]
    conditions = {
        f"{list_type}_rows": col("type") == list_type for list_type in list_types
    }
    conditions["other_rows"] = ~col("type").isin(list_types)
    counts = history.groupBy("archive_id").agg(
        *[count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    is_registered = col("is_late").isNotNull().alias("registered")
    return (
        late_flags.join(counts, "archive_id", "full")
        .select("archive_id", is_registered, *conditions, "is_late")
        .fillna(0, list(conditions))
    )
