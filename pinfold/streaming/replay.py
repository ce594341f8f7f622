"""Replay a stored table through a streaming job, for a backfill or a test run."""

from collections.abc import Callable
from itertools import pairwise
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pinfold.sources.storage import Folder

Result = TypeVar("Result")

_QUANTILE_ERROR = 0.01


def write_feed(rows: DataFrame, folder: str) -> None:
    """Append rows to a feed folder as new Parquet files."""
    rows.write.mode("append").parquet(folder)


def split_into_batches(
    rows: DataFrame, order_col: str, num_batches: int
) -> list[DataFrame]:
    """Split all rows into ``num_batches`` similarly sized ranges of the integer ``order_col``."""
    probabilities = [i / num_batches for i in range(1, num_batches)]
    bounds = [
        int(bound)
        for bound in rows.approxQuantile(order_col, probabilities, _QUANTILE_ERROR)
    ]
    sort_key = col(order_col)
    predicates = [lit(False), *[sort_key <= bound for bound in bounds], lit(True)]
    return [
        rows.where(current & ~previous) for previous, current in pairwise(predicates)
    ]


def replay(
    rows: DataFrame,
    order_col: str,
    run_job: Callable[[str], Result],
    deliver: Callable[[DataFrame, str], None] = write_feed,
    num_batches: int = 3,
) -> Result:
    """Write the rows to a new folder in ``num_batches`` batches, restarting the job after each.

    ``run_job`` is called with the folder path, and the result of its last call is returned.
    """
    folder = Folder.scratch(rows.sparkSession).location
    for batch_df in split_into_batches(rows, order_col, num_batches):
        deliver(batch_df, folder)
        result = run_job(folder)
    return result
