"""The analysis job, which builds reports without modifying the warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pinfold.functions.text import DEFAULT_LINKS, Links, format_display_number
from pinfold.operators.reports import (
    count_report_lines,
    build_multi_list_report,
    build_unpromoted_report,
)
from pinfold.schemas import AXES
from pinfold.session import run_concurrently
from pinfold.sources.storage import Folder
from pinfold.sources.tables import Table, Warehouse


def analyze(
    warehouse: Warehouse, report_folder: str, links: Links = DEFAULT_LINKS
) -> DataFrame:
    """Write the ``unpromoted`` and ``multi_list`` reports, and return each owner's line counts."""
    history = warehouse.history.read()
    valid = warehouse.valid.read()
    report_root = Folder(warehouse.spark, report_folder)
    unpromoted = build_unpromoted_report(history, valid, links).withColumns(
        {axis: format_display_number(col(axis)) for axis in AXES}
    )
    reports = run_concurrently(
        warehouse.spark,
        lambda: Table(report_root / "unpromoted").replace(unpromoted),
        lambda: Table(report_root / "multi_list").replace(
            build_multi_list_report(history, links)
        ),
    )
    return count_report_lines(history, *reports)
