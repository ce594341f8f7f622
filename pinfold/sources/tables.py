"""Versioned Parquet tables that remain readable if a job is interrupted.

Every write goes to a new version directory, and only those with Spark's ``_SUCCESS`` marker are
read. Writes are therefore atomic, a job can read the table it is overwriting, and nothing is ever
deleted. Concurrent writes to the same table are not supported.
"""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from pinfold.operators.keyed import deduplicate_by_key
from pinfold.schemas import ARCHIVES, HISTORY, LOOKUP, VALID, TableSpec
from pinfold.sources.storage import Folder

MAIN_TABLES = (ARCHIVES, HISTORY, VALID, LOOKUP)

_VERSION_NAME = re.compile(
    r"(?P<number>[0-9]{8})(?:-(?P<kind>[a-z]+)(?:-(?P<batch>.+))?)?"
)
_WHOLE = "whole"
_ADDED = "added"
_AMENDED = "amended"


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so it can eliminate joins with it."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).where(lit(False))


def _list_versions(folder: Folder) -> list[Folder]:
    """List version directories, newest first, including uncommitted ones."""
    return [
        child
        for child in reversed(folder.children())
        if _VERSION_NAME.fullmatch(child.name)
    ]


def _parse_version_field(version: Folder, field: str) -> str | None:
    return _VERSION_NAME.fullmatch(version.name)[field]


def batch_name(version: Folder) -> str | None:
    """Return the batch name a version was appended with, if any."""
    return _parse_version_field(version, "batch")


def read_parts(
    spark: SparkSession, paths: list[Folder], schema: StructType | None
) -> DataFrame:
    """Read Parquet data from ``paths``, which may be empty if ``schema`` is given."""
    if not paths:
        return empty_frame(spark, schema)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*[path.location for path in paths])


def _next_version(folder: Folder, *labels: str) -> Folder:
    """Return the directory path for the next version number."""
    latest = max(
        (
            int(_parse_version_field(version, "number"))
            for version in _list_versions(folder)
        ),
        default=0,
    )
    return folder / "-".join([f"{latest + 1:08d}", *labels])


@dataclass(frozen=True)
class Table:
    """A versioned table made up of its latest full snapshot and subsequent incremental writes.

    ``seed`` is read-only Parquet data used as the base until the first snapshot is written.
    A table with a ``schema`` reads as empty before its first write, and one with a ``key`` supports
    upserts via ``amend``.
    """

    folder: Folder
    schema: StructType | None = None
    seed: Sequence[Folder] = ()
    key: Sequence[str] = ()

    def parts(self) -> list[Folder]:
        """Return the Parquet paths that make up the table's current state."""
        versions = self._live_versions()
        has_snapshot = any(
            _parse_version_field(version, "kind") == _WHOLE for version in versions
        )
        return versions if has_snapshot else [*versions, *self.seed]

    def exists(self) -> bool:
        """Return whether the table has seed data or a committed write."""
        return bool(self.parts())

    def read(self) -> DataFrame:
        """Read the table's current state. Later writes do not affect the returned DataFrame."""
        paths = self.parts()
        upsert_paths = [path for path in paths if path.name.endswith(f"-{_AMENDED}")]
        base_df = self._scan(
            [path for path in paths if path not in upsert_paths], self.schema
        )
        if not upsert_paths:
            return base_df
        ranked_dfs = [
            self._scan([path], self.schema).withColumn("_age", lit(recency_rank))
            for recency_rank, path in enumerate(upsert_paths)
        ]
        upserts_df = reduce(DataFrame.union, ranked_dfs)
        latest_df = deduplicate_by_key(upserts_df, self.key, ["_age"]).drop("_age")
        return latest_df.unionByName(
            base_df.join(upserts_df, list(self.key), "left_anti")
        )

    def read_added(self, schema: StructType | None = None) -> DataFrame:
        """Read only the rows appended since the latest full snapshot, or since the seed."""
        appends = [
            version
            for version in self._live_versions()
            if _parse_version_field(version, "kind") == _ADDED
        ]
        return self._scan(appends, schema or self.schema)

    def append(
        self,
        rows: DataFrame,
        batch: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append rows and return the written data. Appending a named ``batch`` is idempotent."""
        if batch is None:
            return self._write(rows, [_ADDED], partition_by)
        for version in _list_versions(self.folder):
            if (
                _parse_version_field(version, "batch") == batch
                and version.is_complete()
            ):
                return self._scan([version], rows.schema)
        return self._write(rows, [_ADDED, batch], partition_by)

    def amend(self, rows: DataFrame) -> DataFrame:
        """Upsert rows by key without rewriting existing data.

        Upserts are merged on read until the next ``replace``.
        """
        if not self.key:
            raise ValueError("only a table with a key can be amended")
        return self._write(rows, [_AMENDED])

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with a full snapshot of ``rows`` and return the written data."""
        return self._write(rows, [_WHOLE])

    def superseded(self) -> list[str]:
        """Return the paths of obsolete versions, for cleanup under a retention policy."""
        live_versions = self._live_versions()
        latest_name = live_versions[0].name if live_versions else ""
        older = [
            version
            for version in _list_versions(self.folder)
            if version.name < latest_name
        ]
        return [version.location for version in older if version not in live_versions]

    def _live_versions(self) -> list[Folder]:
        live_versions = []
        for version in filter(Folder.is_complete, _list_versions(self.folder)):
            live_versions.append(version)
            if _parse_version_field(version, "kind") == _WHOLE:
                break
        return live_versions

    def _write(
        self, rows: DataFrame, labels: Sequence[str], partition_by: Sequence[str] = ()
    ) -> DataFrame:
        version = _next_version(self.folder, *labels)
        rows.write.parquet(version.location, partitionBy=list(partition_by) or None)
        # Spark normally writes the _SUCCESS marker, but the cluster config may disable it.
        version.mark_complete()
        return self._scan([version], rows.schema)

    def _scan(self, paths: list[Folder], schema: StructType | None) -> DataFrame:
        if not paths and schema is None:
            raise FileNotFoundError(
                f"nothing has been written to {self.folder.location}"
            )
        return read_parts(self.folder.spark, paths, schema)


def find_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> Table:
    """Locate a table in ``data_dir``, which holds plain ``<table>.parquet`` data or is a warehouse.

    A table missing from the directory reads as empty.
    """
    root = Folder(spark, data_dir)
    parquet_path = root / f"{spec.name}.parquet"
    seed = [parquet_path] if parquet_path.exists() else []
    if not seed and not root.exists():
        raise FileNotFoundError(data_dir)
    return Table(root / spec.name, spec.schema, seed, spec.key)


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table from ``data_dir`` using the schema in ``spec``."""
    return find_table(spark, data_dir, spec).read()


class Warehouse:
    """A deployment's four main tables, along with its quarantine tables and run reports.

    Each table is stored at ``<root>/<table name>`` unless ``locations`` overrides its path.
    If ``seed_dir`` is set, it provides read-only initial data for the ``seeded`` tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed_dir: str | None = None,
        seeded: Collection[TableSpec] = MAIN_TABLES,
        locations: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root)

        def build_table(spec: TableSpec) -> Table:
            location = (locations or {}).get(spec.name)
            folder = Folder(spark, location) if location else self.root / spec.name
            seed = (
                find_table(spark, seed_dir, spec).parts()
                if seed_dir and spec in seeded
                else ()
            )
            return Table(folder, spec.schema, seed, spec.key)

        self.archives = build_table(ARCHIVES)
        self.history = build_table(HISTORY)
        self.valid = build_table(VALID)
        self.lookup = build_table(LOOKUP)

    @classmethod
    def trial(
        cls,
        spark: SparkSession,
        seed_dir: str | None = None,
        seeded: Collection[TableSpec] = MAIN_TABLES,
    ) -> "Warehouse":
        """Create a temporary warehouse for running a job without modifying its source tables."""
        return cls(spark, Folder.scratch(spark).location, seed_dir, seeded)

    def derived(self, name: str, schema: StructType | None = None) -> Table:
        """Return a table derived from the four main tables."""
        return Table(self.root / "derived" / name, schema)

    def report(self, name: str) -> Table:
        """Return a job's table of reported counts, with one version per run."""
        return Table(self.root / "reports" / name)

    def progress(self, stream_name: str) -> Folder:
        """Return the checkpoint directory for a streaming job."""
        return self.root / "progress" / stream_name

    def quarantined(self, name: str) -> Table:
        """Return the quarantine table for one category of rejected files or rows."""
        return Table(self.root / "quarantine" / name)

    def quarantine(self, name: str, rows: DataFrame) -> None:
        """Quarantine rows for manual review, skipping any that an earlier run quarantined."""
        table = self.quarantined(name)
        table.append(rows.exceptAll(table.read()) if table.exists() else rows)
