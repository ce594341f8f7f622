"""The end-to-end pipeline: register archives, load their places and publish the best records.

Each step adds only the rows missing from its table, so the pipeline is idempotent and a run
interrupted after any write can be completed by rerunning it.
"""

from pyspark.sql import DataFrame

from pinfold.functions.text import DEFAULT_LINKS, Links
from pinfold.operators import extraction, reports
from pinfold.operators.extraction import DEFAULT_EXTRACTION, ExtractionSettings
from pinfold.operators.keyed import broadcast_if_small, is_unique, prefilter_by_keys
from pinfold.operators.loading import get_new_places
from pinfold.operators.promotion import DEFAULT_PROMOTION, PromotionSettings
from pinfold.operators.registry import build_new_archive_rows, with_archive_metadata
from pinfold.plans.export import export_lists
from pinfold.plans.extract import FAULTY_ARCHIVES
from pinfold.plans.publish import publish
from pinfold.schemas import HISTORY
from pinfold.session import run_concurrently, small_batches
from pinfold.sources.files import read_inbox
from pinfold.sources.storage import checkpoint, checkpoint_to_parquet
from pinfold.sources.tables import Warehouse

# Report names: run totals, per-member counts, and the two optional listings.
TOTALS, MEMBERS = "elt", "elt_members"
NAMELESS = "elt_nameless"
UNLOCATED = "elt_unlocated"

_RECORD_ORDER = [*reports.MEMBER_KEY, "record_no"]


def register(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Register files without unpacking them, and return the archives added.

    A file with no export time in its path is quarantined instead.
    """
    file_metadata = checkpoint(extraction.identify(files).drop("content"))
    added, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.archives.append(
            build_new_archive_rows(file_metadata, warehouse.archives.read())
        ),
        lambda: warehouse.quarantine(
            FAULTY_ARCHIVES, extraction.undated_files(file_metadata)
        ),
    )
    return added


def _get_registered_archives(archives: DataFrame, files: DataFrame) -> DataFrame:
    """Return the archive id, owner and export time for each registered hash in ``files``."""
    return checkpoint(
        with_archive_metadata(files.select("hash").distinct(), archives, "hash")
    )


def _load(
    warehouse: Warehouse, inspected: DataFrame, registered: DataFrame
) -> DataFrame:
    """Append new rows from the ``registered`` archives to the history, and return them.

    Each row is stored with its source file and member. An initial load has no existing rows to
    deduplicate against, so it can cluster rows by owner for promotion and reporting.
    """
    enriched = with_archive_metadata(inspected, broadcast_if_small(registered), "hash")
    places = extraction.extracted_places(enriched).select(
        *_RECORD_ORDER, *HISTORY.columns
    )
    cluster_by_owner = not warehouse.history.exists() and is_unique(
        registered, "archive_id"
    )
    new_rows = get_new_places(
        places, warehouse.history.read(), _RECORD_ORDER, registered, cluster_by_owner
    )
    return warehouse.history.append(
        new_rows.select(*HISTORY.columns, *reports.MEMBER_KEY)
    )


def register_and_quarantine(warehouse: Warehouse, inspected: DataFrame) -> None:
    """Register inspected files with an export time, valid or not, and quarantine failed files."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.archives.append(
            build_new_archive_rows(inspected, warehouse.archives.read())
        ),
        lambda: warehouse.quarantine(
            FAULTY_ARCHIVES, extraction.get_failed_files(inspected)
        ),
    )


def ingest(warehouse: Warehouse, inspected: DataFrame) -> DataFrame:
    """Register inspected files, quarantine failures, load the places and return the rows added.

    ``inspected`` is read several times, so pass a checkpoint or a table.
    """
    register_and_quarantine(warehouse, inspected)
    return _load(
        warehouse,
        inspected,
        _get_registered_archives(warehouse.archives.read(), inspected),
    )


def write_listings(
    warehouse: Warehouse, inspected: DataFrame, links: Links = DEFAULT_LINKS
) -> list[DataFrame]:
    """Write and return the reports of extracted places with missing names or coordinates."""
    places = extraction.extracted_places(inspected)
    lineage_cols = ["file_id", "path", "record_no"]
    missing_name = reports.without_name(places, links, lineage_cols)
    missing_coordinates = reports.without_coordinates(places, links, lineage_cols)
    return run_concurrently(
        warehouse.spark,
        lambda: warehouse.report(NAMELESS).replace(missing_name),
        lambda: warehouse.report(UNLOCATED).replace(missing_coordinates),
    )


def run(
    warehouse: Warehouse,
    inbox: str,
    extracting: ExtractionSettings = DEFAULT_EXTRACTION,
    promoting: PromotionSettings = DEFAULT_PROMOTION,
    export_to: str | None = None,
    list_incomplete: bool = False,
    links: Links = DEFAULT_LINKS,
) -> DataFrame:
    """Run the pipeline on ``inbox``, a folder or a single archive, and return ``valid_places``.

    The run writes the ``TOTALS`` and ``MEMBERS`` reports. With ``list_incomplete`` it also writes
    the ``NAMELESS`` and ``UNLOCATED`` listings of extracted places, and with ``export_to`` it
    exports the CSV lists.
    """
    files = read_inbox(warehouse.spark, inbox, deferred=True)
    with small_batches(warehouse.spark):
        inspected = extraction.propagate_file_status(
            checkpoint_to_parquet(extraction.inspect_parts(files, extracting))
        )
    added = ingest(warehouse, inspected)

    def write_reports() -> None:
        counts = reports.build_member_report(inspected, added, extracting.members)
        member_report = warehouse.report(MEMBERS).replace(counts)
        warehouse.report(TOTALS).replace(reports.summarize_run(member_report))
        if list_incomplete:
            write_listings(warehouse, inspected, links)

    valid, _ = run_concurrently(
        warehouse.spark, lambda: publish(warehouse, promoting), write_reports
    )
    if export_to is not None:
        export_lists(warehouse, export_to)
    return valid


def resume(
    warehouse: Warehouse,
    files: DataFrame,
    extracting: ExtractionSettings = DEFAULT_EXTRACTION,
    promoting: PromotionSettings = DEFAULT_PROMOTION,
) -> DataFrame:
    """Finish loading the registered archives in ``files``, and summarize the rows added to each.

    Unregistered files are skipped and the registry is not modified.
    """
    history = warehouse.history.read()
    # Hashing is far cheaper than parsing, so prefilter to registered files before unpacking.
    hashes = checkpoint(extraction.identify(files).select("file_id", "hash"))
    registered = _get_registered_archives(warehouse.archives.read(), hashes)
    candidate_files = prefilter_by_keys(
        files, hashes.join(registered, "hash"), ["file_id"]
    )
    parts = extraction.inspect_parts(candidate_files, extracting)
    with small_batches(warehouse.spark):
        inspected = extraction.propagate_file_status(
            checkpoint_to_parquet(parts.join(registered, "hash", "left_semi"))
        )
    added, _ = run_concurrently(
        warehouse.spark,
        lambda: _load(warehouse, inspected, registered),
        lambda: warehouse.quarantine(
            FAULTY_ARCHIVES, extraction.get_failed_files(inspected)
        ),
    )
    publish(warehouse, promoting)
    statuses = with_archive_metadata(
        inspected.select("hash", "status").distinct(), registered, "hash"
    )
    return reports.summarize_resume(statuses, history, added)
