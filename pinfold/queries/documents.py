"""Queries on the list files from manually unpacked exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index, when

from pinfold.operators import converters, matching
from pinfold.operators.converters import DEFAULT_CONVERTERS, Converter
from pinfold.operators.registry import with_archive_metadata
from pinfold.plans import extract
from pinfold.queries.inputs import read_file_table, read_tables
from pinfold.schemas import ARCHIVES, AXES, HISTORY, MEMBER_FILES
from pinfold.sources.files import read_documents, write_documents
from pinfold.sources.tables import Warehouse, read_table

_RECORD = ["member_id", "record_no"]


def _read_member_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_file_table(spark, data_dir, MEMBER_FILES)


def _read_format(spark: SparkSession, data_dir: str, converter: Converter) -> DataFrame:
    documents = _read_member_files(spark, data_dir).where(
        col("file_name").endswith(converter.suffix)
    )
    return extract.validate_documents(Warehouse.trial(spark), documents, [converter])


def _get_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return converters.get_rejected_records(
        converters.convert_documents(_read_member_files(spark, data_dir))
    )


def geojson_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GeoJSON features that have a place id."""
    converted = _read_format(spark, data_dir, converters.GEOJSON)
    return converters.get_accepted_records(converted).select(
        *_RECORD, "cid", "name", *AXES
    )


def csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all CSV list records, including the notes and comments dropped during loading."""
    converted = _read_format(spark, data_dir, converters.LIST_CSV_FIELDS)
    return converters.explode_records(converted).select(
        *_RECORD, *converters.LIST_CSV_COLUMNS
    )


def csv_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV records that have a place id, with ids in the decimal form GeoJSON uses."""
    converted = _read_format(spark, data_dir, converters.LIST_CSV)
    return converters.get_accepted_records(converted).select(*_RECORD, "cid", "name")


def custom_converter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract places from all files, preferring the ``.pins.csv`` converter over the built-in ones."""
    all_converters = [converters.PINS_CSV, *DEFAULT_CONVERTERS]
    documents = _read_member_files(spark, data_dir)
    converted = extract.validate_documents(
        Warehouse.trial(spark), documents, all_converters
    )
    places = converters.get_accepted_records(converted)
    return places.select(*_RECORD, "converter", "cid", "name", *AXES)


def convert_member_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history from the unpacked files only, writing them to a folder and reading them back."""
    warehouse = Warehouse.trial(spark, data_dir, seeded=[ARCHIVES])
    documents = _read_member_files(spark, data_dir)
    folder = (warehouse.root / "unpacked").location
    write_documents(documents, folder)
    # Unreadable files have no content to write, but must still be quarantined.
    unreadable = read_table(spark, data_dir, MEMBER_FILES).where(
        col("content").isNull()
    )
    return extract.load_documents(
        warehouse, read_documents(spark, folder).unionByName(unreadable)
    )


def source_validity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's format, list type, status, and parsed and accepted record counts."""
    converted = converters.with_list_type(
        converters.convert_documents(_read_member_files(spark, data_dir))
    )
    suffix = when(col("converter").isNotNull(), substring_index("file_name", ".", -1))
    return converted.select(
        "member_id",
        "archive_id",
        suffix.alias("format"),
        "type",
        "status",
        *converters.record_counts(),
    )


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records rejected during extraction because they have no place id."""
    return _get_rejected_records(spark, data_dir).select(
        *_RECORD, "name", "url", "reason"
    )


def match_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a place id for each rejected record whose name matches a known place."""
    archives, history = read_tables(spark, data_dir, ARCHIVES, HISTORY)
    records = with_archive_metadata(
        _get_rejected_records(spark, data_dir), archives, "archive_id", "left"
    )
    matches = matching.match_by_name(
        records.select(*_RECORD, "owner_id", "name"), history
    )
    return matches.select(*_RECORD, "cid", "candidates", "is_own")


def near_match_rejected_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find known names at an edit distance of one from the name of a rejected record."""
    pairs = matching.find_near_matches(
        _get_rejected_records(spark, data_dir), read_table(spark, data_dir, HISTORY)
    )
    return pairs.select("lost_name", "known_name", "candidates", "cid")
