"""Test helpers for building small tables and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pinfold import schemas
from pinfold.queries.catalog import all_queries
from pinfold.schemas import TableSpec
from pinfold.sources.tables import Table

NAN = float("nan")
ALL_TABLES = [spec for spec in vars(schemas).values() if isinstance(spec, TableSpec)]


def make_arrow_table(spec: TableSpec, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(spec.columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spec.schema))


def make_df(
    spark: SparkSession, spec: TableSpec, rows: Iterable[tuple] = ()
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.schema)


def write_tables(folder: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write every table to ``folder`` as Parquet. Tables missing from ``tables`` are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for spec in ALL_TABLES:
        table = make_arrow_table(spec, tables.get(spec.name, ()))
        pq.write_table(table, folder / f"{spec.name}.parquet")
    return str(folder)


def read_stored_rows(data_dir: str, spec: TableSpec) -> list[dict]:
    return pq.read_table(f"{data_dir}/{spec.name}.parquet").to_pylist()


def run_duckdb_sql(data_dir: str, sql: str, **overrides: pa.Table) -> pa.Table:
    """Run DuckDB SQL against the tables in ``data_dir``, with optional table overrides."""
    with duckdb.connect() as connection:
        for spec in ALL_TABLES:
            if spec.name in overrides:
                connection.register(spec.name, overrides[spec.name])
            else:
                path = f"{data_dir}/{spec.name}.parquet"
                connection.execute(f"CREATE VIEW {spec.name} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


@contextmanager
def running_queries(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> Iterator[dict[str, Future]]:
    """Run queries concurrently, since a single query leaves most cores idle on small tables."""

    def run_query(name: str) -> pa.Table:
        return all_queries()[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in dict.fromkeys(names)}
        pool.shutdown(cancel_futures=True)


def as_tuples(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return [tuple(row) for row in result]


def _normalize_value(value, digits: int | None):
    if isinstance(value, float):
        return (
            "NaN"
            if math.isnan(value)
            else float(f"{value:.{digits}g}") if digits else value
        )
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def assert_same_rows(actual, expected, digits: int | None = None) -> None:
    """Compare rows as multisets, optionally rounding floats to ``digits`` significant digits."""
    actual_counts, expected_counts = (
        Counter(
            tuple(_normalize_value(value, digits) for value in row)
            for row in as_tuples(rows)
        )
        for rows in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {extra[:3]}; "
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


def fail_before_write(table: Table):
    """Return a context manager that fails a job just before it writes to ``table``."""
    original_write = Table._write

    def write_or_fail(self, *args):
        if self.folder == table.folder:
            raise SimulatedJobFailure
        return original_write(self, *args)

    return mock.patch.object(Table, "_write", write_or_fail)
