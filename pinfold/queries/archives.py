"""Queries on the inbox of archive files, from individual steps to the full pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pinfold.operators import extraction, registry
from pinfold.operators.extraction import ExtractionSettings
from pinfold.operators.extractors import TGZ, ZIP
from pinfold.plans import elt, extract
from pinfold.queries.inputs import read_file_table, read_tables
from pinfold.schemas import ARCHIVE_FILES, ARCHIVES, HISTORY, LOOKUP, VALID
from pinfold.sources.csv_lists import read_lists
from pinfold.sources.files import read_inbox, write_inbox
from pinfold.sources.tables import Warehouse, read_table


def _read_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_file_table(spark, data_dir, ARCHIVE_FILES)


def _restore_inbox(warehouse: Warehouse, data_dir: str) -> str:
    inbox = (warehouse.root / "inbox").location
    write_inbox(_read_archive_files(warehouse.spark, data_dir), inbox)
    return inbox


def elt_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``valid_places`` after a full run on the inbox, starting from the stored tables."""
    warehouse = Warehouse.trial(spark, data_dir)
    return elt.run(warehouse, _restore_inbox(warehouse, data_dir))


def elt_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a full run's parsed, accepted, inserted and skipped counts per file and member."""
    warehouse = Warehouse.trial(spark, data_dir)
    elt.run(warehouse, _restore_inbox(warehouse, data_dir))
    return warehouse.report(elt.MEMBERS).read().drop("path")


def elt_debug_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extracted places missing a name or usable coordinates, with map links."""
    warehouse = Warehouse.trial(spark)
    files = read_inbox(spark, _restore_inbox(warehouse, data_dir), deferred=True)
    inspected = extraction.inspect_archives(files)
    missing_name, missing_coordinates = elt.write_listings(warehouse, inspected)
    incomplete_places = missing_name.withColumn("problem", lit("no_name")).unionByName(
        missing_coordinates.withColumn("problem", lit("no_coordinates")),
        allowMissingColumns=True,
    )
    record_cols = ["file_id", "type", "record_no", "problem", "owner_id", "cid", "name"]
    return incomplete_places.select(*record_cols, "place_url", "search_url")


def elt_first_run_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported CSV rows after an initial run on a warehouse with only the lookup."""
    warehouse = Warehouse.trial(spark, data_dir, seeded=[LOOKUP])
    output_folder = (warehouse.root / "export").location
    elt.run(warehouse, _restore_inbox(warehouse, data_dir), export_to=output_folder)
    return read_lists(spark, output_folder)


def elt_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows a resumed run adds to each registered archive still in the inbox."""
    return elt.resume(
        Warehouse.trial(spark, data_dir), _read_archive_files(spark, data_dir)
    )


def register_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry after registering the inbox, with new archives flagged ``is_new``."""
    warehouse = Warehouse.trial(spark, data_dir)
    existing = warehouse.archives.read().withColumn("is_new", lit(False))
    added = elt.register(warehouse, read_table(spark, data_dir, ARCHIVE_FILES))
    return existing.unionByName(added.withColumn("is_new", lit(True)))


def known_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each inbox file as already registered, new, or a duplicate of a new file."""
    files, archives = read_tables(spark, data_dir, ARCHIVE_FILES, ARCHIVES)
    return registry.classify_files(extraction.identify(files), archives)


def archive_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the registry and history to find empty, partial, late or unregistered archives."""
    return registry.build_ledger(*read_tables(spark, data_dir, ARCHIVES, HISTORY))


def validate_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inbox file's validation status, including the reason for any failure."""
    return extraction.get_file_statuses(
        extraction.inspect_parts(_read_archive_files(spark, data_dir))
    )


def zip_member_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of the three list files in each ZIP archive."""
    return extract.extract_members(
        Warehouse.trial(spark), _read_archive_files(spark, data_dir)
    )


def extract_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places in each valid archive, before deduplication."""
    inspected = extract.screen_archives(
        Warehouse.trial(spark), _read_archive_files(spark, data_dir)
    )
    places = extraction.extracted_places(inspected)
    return places.select("file_id", "record_no", *VALID.columns, "created_at")


def custom_extractor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the places per archive and list, with the gzipped tar extractor enabled."""
    settings = ExtractionSettings(extractors=[ZIP, TGZ])
    inspected = extract.screen_archives(
        Warehouse.trial(spark), _read_archive_files(spark, data_dir), settings
    )
    return extraction.count_member_records(inspected).select(
        "file_id",
        "type",
        "extractor",
        col("valid_objects").alias("places"),
        "distinct_places",
    )
