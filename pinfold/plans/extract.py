"""Jobs that extract places from files and quarantine invalid files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, when

from pinfold.functions.lists import LIST_MEMBERS
from pinfold.operators import converters, extraction
from pinfold.operators.converters import DEFAULT_CONVERTERS, OK, Converter
from pinfold.operators.extraction import DEFAULT_EXTRACTION, ExtractionSettings
from pinfold.operators.loading import UNREGISTERED_ARCHIVE, get_new_places
from pinfold.operators.registry import with_archive_metadata
from pinfold.schemas import HISTORY
from pinfold.session import run_concurrently, small_batches
from pinfold.sources.storage import checkpoint
from pinfold.sources.tables import Warehouse

# Quarantine table names.
FAULTY_ARCHIVES = "archive_files"
FAULTY_DOCUMENTS = "member_files"


def extract_members(
    warehouse: Warehouse, files: DataFrame, member_names: Sequence[str] = LIST_MEMBERS
) -> DataFrame:
    """Return the text of the named members of each archive. Unreadable files are quarantined."""
    with small_batches(files.sparkSession):
        unpacked = checkpoint(extraction.open_archives(files, member_names))
    warehouse.quarantine(FAULTY_ARCHIVES, extraction.get_failed_files(unpacked))
    return unpacked.select("file_id", inline("members"))


def screen_archives(
    warehouse: Warehouse,
    files: DataFrame,
    settings: ExtractionSettings = DEFAULT_EXTRACTION,
) -> DataFrame:
    """Inspect archives once, quarantine invalid ones and report record counts for the rest."""
    inspected = extraction.inspect_archives(files, settings)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.quarantine(
            FAULTY_ARCHIVES, extraction.get_failed_files(inspected)
        ),
        lambda: warehouse.report("members").replace(
            extraction.count_member_records(inspected)
        ),
    )
    return inspected


def _quarantine_unusable(warehouse: Warehouse, converted: DataFrame) -> DataFrame:
    converted = checkpoint(converted)
    invalid = converted.where(col("status") != OK)
    warehouse.quarantine(
        FAULTY_DOCUMENTS,
        invalid.select("member_id", "archive_id", "file_name", "status"),
    )
    return converted.where(col("status") == OK)


def validate_documents(
    warehouse: Warehouse,
    documents: DataFrame,
    readers: Sequence[Converter] = DEFAULT_CONVERTERS,
) -> DataFrame:
    """Convert documents once, quarantining any that are malformed or have no matching converter."""
    return _quarantine_unusable(
        warehouse, converters.convert_documents(documents, readers)
    )


def load_documents(
    warehouse: Warehouse,
    documents: DataFrame,
    readers: Sequence[Converter] = DEFAULT_CONVERTERS,
) -> DataFrame:
    """Append the places from unpacked exports to the history, and return the rows added.

    Each document is validated independently and inherits its registered archive's owner and time.
    """
    typed_documents = converters.with_list_type(
        converters.convert_documents(documents, readers)
    )
    is_unregistered = (col("status") == OK) & col("created_at").isNull()
    enriched = with_archive_metadata(
        typed_documents, warehouse.archives.read(), "archive_id", "left"
    ).withColumn(
        "status", when(is_unregistered, UNREGISTERED_ARCHIVE).otherwise(col("status"))
    )
    order_by = ["member_id", "file_name", "record_no"]
    valid_documents = _quarantine_unusable(warehouse, enriched)
    places = converters.get_accepted_records(valid_documents).select(
        *order_by, *HISTORY.columns
    )
    new_rows = get_new_places(
        places, warehouse.history.read(), order_by, origins=valid_documents
    )
    return warehouse.history.append(new_rows.select(*HISTORY.columns))
