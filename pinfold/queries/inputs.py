"""Table readers shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from pinfold.schemas import TableSpec
from pinfold.sources.tables import find_table, read_table

_ROW_GROUP_BYTES = 128 << 20


def read_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, spec) for spec in specs]


def read_file_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table of file contents, partitioned across all cores.

    Parsing is expensive relative to the stored size. The table is repartitioned only if it is
    too small to provide one row group per core.
    """
    table = find_table(spark, data_dir, spec)
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        sum(part.size() for part in table.parts()) < parallelism * _ROW_GROUP_BYTES
    )
    return (
        table.read().repartition(parallelism, *spec.key) if is_small else table.read()
    )
