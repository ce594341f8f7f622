"""Extract place rows from archive files.

Each file stays in one row until it is validated, so extraction is all-or-nothing per file without
a shuffle, and the same code works for batch and streaming. Only archives with a large amount of
text are split into one row per member, and only those rows are regrouped to get the file status.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    inline_outer,
    lit,
    struct,
    when,
    zip_with,
)

from pinfold.functions.identifiers import CID_URL_MARKER, content_hash
from pinfold.functions.lists import LIST_MEMBERS, LIST_TITLES
from pinfold.functions.text import strip_bom
from pinfold.functions.times import export_time
from pinfold.operators.converters import (
    LIST_CSV,
    OK,
    UNSUPPORTED,
    Converter,
    get_accepted_records,
    geojson_converter,
    record_counts,
)
from pinfold.operators.extractors import DEFAULT_EXTRACTORS, Extractor, unpack_archives
from pinfold.operators.keyed import first_by
from pinfold.schemas import ON_DISK, UNREAD
from pinfold.session import small_batches
from pinfold.sources.storage import checkpoint

# Archive statuses, in addition to "ok" and "unsupported".
UNDATED = "undated"
UNREADABLE = "unreadable"
OVERSIZED_MEMBER = "oversized_member"
MISSING_MEMBER = "missing_member"
MALFORMED_MEMBER = "malformed_member"


@dataclass(frozen=True)
class ExtractionSettings:
    """Settings for which archive members to read and how to parse them.

    Attributes:
        members: The file names required in every archive. Each must contain a list title.
        url_marker: The substring that identifies a GeoJSON feature's URL as a place URL.
        extractors: The archive formats, tried in order.
        converters: Additional file formats, tried in order before GeoJSON and CSV.
    """

    members: Sequence[str] = LIST_MEMBERS
    url_marker: str = CID_URL_MARKER
    extractors: Sequence[Extractor] = DEFAULT_EXTRACTORS
    converters: Sequence[Converter] = ()

    def __post_init__(self) -> None:
        if not self.members:
            raise ValueError("name at least one member")
        for member in self.members:
            self.list_of(member)
            self.converter_of(member)

    def all_converters(self) -> list[Converter]:
        """Return the custom converters, followed by the built-in ones."""
        return [*self.converters, geojson_converter(self.url_marker), LIST_CSV]

    def converter_of(self, member: str) -> Converter:
        """Return the first converter whose suffix matches the member name."""
        for converter in self.all_converters():
            if member.endswith(converter.suffix):
                return converter
        raise ValueError(f"no converter reads {member!r}")

    @staticmethod
    def list_of(member: str) -> str:
        """Return the list type for a member name."""
        for title, list_type in LIST_TITLES.items():
            if title in member:
                return list_type
        raise ValueError(
            f"{member!r} contains none of the list titles {list(LIST_TITLES)}"
        )


DEFAULT_EXTRACTION = ExtractionSettings()


def identify(files: DataFrame) -> DataFrame:
    """Add each file's content ``hash`` and the ``created_at`` parsed from its path, if any.

    Files that are still ``unread`` get their ``hash`` only when they are opened.
    """
    if UNREAD in files.columns:
        return files.withColumn("created_at", export_time("path"))
    precomputed_hash = [col(ON_DISK)["hash"]] if ON_DISK in files.columns else []
    digest = coalesce(*precomputed_hash, content_hash("content"))
    return files.withColumns({"hash": digest, "created_at": export_time("path")})


def _open_error_status() -> Column:
    return (
        when(col("extractor").isNull(), UNSUPPORTED)
        .when(col("oversized").isNotNull(), OVERSIZED_MEMBER)
        .when(col("entries").isNull(), UNREADABLE)
    )


def _is_member_in_part(member_no: Column | int) -> Column:
    return col("part").isNull() | (col("part") == member_no)


def open_archives(
    files: DataFrame,
    names: Sequence[str],
    extractors: Sequence[Extractor] = DEFAULT_EXTRACTORS,
) -> DataFrame:
    """Return each file with a ``status`` and, if ``ok``, the text of the requested ``members``."""

    def build_member(name: Column, entry: Column) -> Column:
        return struct(
            name.alias("requested_name"),
            entry["entry_name"].alias("entry_name"),
            strip_bom(entry["text"]).alias("content"),
        )

    members = zip_with(lit(list(names)), "entries", build_member)
    new_cols = {
        "members": F.filter(
            members, lambda _, member_no: _is_member_in_part(member_no)
        ),
        "status": coalesce(_open_error_status(), lit(OK)),
        "member": col("oversized"),
    }
    return (
        unpack_archives(files, names, extractors).withColumns(new_cols).drop("entries")
    )


def inspect_parts(
    files: DataFrame, settings: ExtractionSettings = DEFAULT_EXTRACTION
) -> DataFrame:
    """Identify, unpack and parse each file in a single pass. Undated files are not unpacked.

    Replaces ``content`` with ``hash``, ``created_at``, ``extractor``, ``status``, the ``member``
    or ``error`` that caused a failure, and ``lists`` (the records of each member, null unless the
    status is ``ok``). For a split file, each row's status covers only its own ``part``.
    """

    def parse_member(index: int, name: str) -> Column:
        records = settings.converter_of(name).records(col("entries")[index]["text"])
        return struct(
            lit(index).alias("member_no"),
            lit(name).alias("file_name"),
            lit(settings.list_of(name)).alias("type"),
            records.alias("records"),
        )

    def find_first_member(predicate: Callable[[int], Column]) -> Column:
        members = enumerate(settings.members)
        return coalesce(*[when(predicate(index), name) for index, name in members])

    missing = find_first_member(lambda i: col("entries")[i].isNull())
    malformed = find_first_member(
        lambda i: col("lists.records")[i].isNull() & _is_member_in_part(i)
    )
    is_dated = col("created_at").isNotNull()
    status = col("status")
    status_expr = coalesce(
        when(~is_dated, UNDATED),
        _open_error_status(),
        when(missing.isNotNull(), MISSING_MEMBER).when(
            malformed.isNotNull(), MALFORMED_MEMBER
        ),
        lit(OK),
    )
    failed_member = when(status == MISSING_MEMBER, missing).when(
        status == MALFORMED_MEMBER, malformed
    )
    lists = F.filter("lists", lambda member: _is_member_in_part(member["member_no"]))
    result_cols = {
        "member": coalesce(failed_member, "oversized"),
        "lists": when(status == OK, lists),
    }
    return (
        unpack_archives(
            identify(files), settings.members, settings.extractors, only=is_dated
        )
        .withColumn(
            "lists",
            array(*[parse_member(*member) for member in enumerate(settings.members)]),
        )
        .withColumn("status", status_expr)
        .withColumns(result_cols)
        .drop("entries", "oversized")
    )


def _first_error() -> Column:
    return first_by([(col("status") == OK).alias("is_ok"), "part"], "status", "member")


def get_file_statuses(parts: DataFrame) -> DataFrame:
    """Return each file's ``status``, failed ``member`` and ``created_at``."""
    statuses = parts.groupBy("file_id", "path", "created_at").agg(
        _first_error().alias("verdict")
    )
    return statuses.select("file_id", "verdict.status", "verdict.member", "created_at")


def propagate_file_status(parts: DataFrame) -> DataFrame:
    """Propagate a file's first error status to all its parts. Pass a checkpoint or a table."""
    is_split = col("part").isNotNull()
    if not parts.where(is_split & (col("status") != OK)).count():
        return parts
    first_error = _first_error().over(Window.partitionBy("file_id", "path", "hash"))
    updated_parts = (
        parts.where(is_split)
        .withColumns({"status": first_error["status"], "member": first_error["member"]})
        .withColumn("lists", when(col("status") == OK, col("lists")))
    )
    return parts.where(~is_split).union(checkpoint(updated_parts))


def inspect_archives(
    files: DataFrame, settings: ExtractionSettings = DEFAULT_EXTRACTION
) -> DataFrame:
    """Return the checkpointed output of ``inspect_parts`` with file-level statuses applied."""
    with small_batches(files.sparkSession):
        return propagate_file_status(checkpoint(inspect_parts(files, settings)))


def deduplicate_by_file(inspected: DataFrame) -> DataFrame:
    """Keep the first row of each file, for when only file-level columns are needed."""
    return inspected.where(_is_member_in_part(0))


def get_failed_files(inspected: DataFrame) -> DataFrame:
    """Return the files that failed extraction, with the reason."""
    failed = deduplicate_by_file(inspected).where(col("status") != OK)
    return failed.select("file_id", "owner_id", "path", "status", "member", "error")


def undated_files(identified: DataFrame) -> DataFrame:
    """Return the files with no export time, using the same schema as ``get_failed_files``."""
    null_string = lit(None).cast("string")
    status_cols = {
        "part": lit(0),
        "status": lit(UNDATED),
        "member": null_string,
        "error": null_string,
    }
    return get_failed_files(
        identified.where(col("created_at").isNull()).withColumns(status_cols)
    )


def get_member_lists(inspected: DataFrame) -> DataFrame:
    """Return one row per member of each valid file, with its ``type`` and ``records``."""
    lists = inspected.select("*", inline_outer("lists")).drop("lists")
    return lists.where(col("type").isNotNull())


def count_member_records(inspected: DataFrame) -> DataFrame:
    """Count the parsed records, accepted records and distinct places in each member."""
    place_count = array_size(array_distinct(array_compact("records.cid"))).cast("long")
    counts = [*record_counts(), place_count.alias("distinct_places")]
    return get_member_lists(inspected).select(
        "file_id", "extractor", "file_name", "type", *counts
    )


def extracted_places(inspected: DataFrame) -> DataFrame:
    """Return one row per accepted record of each valid file."""
    return get_accepted_records(get_member_lists(inspected))
