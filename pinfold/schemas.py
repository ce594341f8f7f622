"""Table schemas, unique keys and not-null constraints."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LONG = LongType()
TEXT = StringType()
DOUBLE = DoubleType()

# A cid is a global identifier; a place is one owner's record of that cid.
PLACE = ["owner_id", "cid"]
LISTED_PLACE = ["owner_id", "cid", "type"]
AXES = ["latitude", "longitude"]


@dataclass(frozen=True)
class TableSpec:
    """A table's column types, unique key and nullable columns.

    Parquet does not enforce unique or not-null constraints, so the load operators do.
    """

    name: str
    types: dict[str, DataType]
    key: list[str]
    optional: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def required(self) -> list[str]:
        """The columns that must be non-null in stored rows."""
        return [name for name in self.types if name not in self.optional]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.types.items()]
        )

    def waiting_batch(self, name: str) -> "TableSpec":
        """Return this table's staging spec: unvalidated rows, with input order in ``seq``."""
        return TableSpec(
            name, {"seq": LONG, **self.types}, key=[], optional=tuple(self.types)
        )


_POSITION = {"latitude": DOUBLE, "longitude": DOUBLE}
_RECORD = {"owner_id": LONG, "cid": TEXT, "type": TEXT, "name": TEXT, **_POSITION}

ARCHIVES = TableSpec(
    "archives",
    {"id": LONG, "owner_id": LONG, "path": TEXT, "hash": TEXT, "created_at": LONG},
    key=["hash"],
)
HISTORY = TableSpec(
    "extracted_places",
    {**_RECORD, "created_at": LONG, "archive_id": LONG},
    key=["cid", "type", "archive_id"],
    optional=("name", *AXES),
)
VALID = TableSpec("valid_places", _RECORD, key=LISTED_PLACE)
LOOKUP = TableSpec("scraped_coordinates", {"cid": TEXT, **_POSITION}, key=["cid"])

STAGED = HISTORY.waiting_batch("staged_places")
COORDINATE_ENTRIES = LOOKUP.waiting_batch("coordinate_entries")
MANUAL = VALID.waiting_batch("manual_places")

ARCHIVE_FILES = TableSpec(
    "archive_files",
    {
        "file_id": LONG,
        "owner_id": LONG,
        "path": TEXT,
        "arrived_at": TimestampType(),
        "content": BinaryType(),
    },
    key=["file_id"],
)
MEMBER_FILES = TableSpec(
    "member_files",
    {"member_id": LONG, "archive_id": LONG, "file_name": TEXT, "content": TEXT},
    key=["member_id"],
    optional=("content",),
)

# Extra column holding the location and hash of an archive file too large for ``content``.
ON_DISK = "on_disk"
# Replaces ``content`` in deferred reads; holds the archive file's directory and name.
UNREAD = "unread"
# Spark values and rows must be under 2 GiB. Leave headroom for the row's other columns.
MAX_VALUE_BYTES = (2 << 30) - (1 << 20)
