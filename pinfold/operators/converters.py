"""Parse the contents of list files into place records."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    exists,
    get,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
)

from pinfold.functions.binding import let
from pinfold.functions.documents import csv_rows
from pinfold.functions.geojson import parse_geojson_features
from pinfold.functions.identifiers import (
    CID_URL_MARKER,
    cid_from_hex_url,
    cid_from_query_url,
)
from pinfold.functions.lists import list_type

# Document conversion statuses.
OK = "ok"
UNSUPPORTED = "unsupported"
MALFORMED = "malformed"
UNKNOWN_LIST = "unknown_list"

# Mappings from field name to header name for the two CSV formats.
LIST_CSV_COLUMNS = {
    "title": "Title",
    "note": "Note",
    "url": "URL",
    "comment": "Comment",
}
PINS_CSV_COLUMNS = {"cid": "cid", "latitude": "lat", "longitude": "lon", "name": "name"}

_DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


@dataclass(frozen=True)
class Converter:
    """A parser for files whose name ends in ``suffix``.

    ``records`` maps a column of whole documents to arrays of ``place_record``, one per record
    in file order, or to null where a document is null or malformed. It can be any column
    function, including a pandas UDF.
    """

    name: str
    suffix: str
    records: Callable[[Column], Column]


def place_record(
    cid: Column,
    name: Column,
    url: Column | None = None,
    latitude: Column | None = None,
    longitude: Column | None = None,
) -> Column:
    """Build a place record struct. A null ``cid`` (no known place) marks it as rejected."""
    return struct(
        cid.alias("cid"),
        name.alias("name"),
        lit(url).cast("string").alias("url"),
        lit(latitude).cast("double").alias("latitude"),
        lit(longitude).cast("double").alias("longitude"),
    )


def geojson_records(text: Column, url_marker: str = CID_URL_MARKER) -> Column:
    """Parse GeoJSON features into records. Return null if any accepted feature is not a point."""

    def is_malformed(feature: Column) -> Column:
        url = feature["url"]
        return feature["point"].isNull() & url.isNotNull() & url.contains(url_marker)

    def to_record(feature: Column) -> Column:
        url, point = feature["url"], feature["point"]
        cid = cid_from_query_url(url, url_marker)
        return place_record(cid, feature["name"], url, get(point, 1), get(point, 0))

    return let(
        parse_geojson_features(text),
        lambda features: when(
            ~exists(features, is_malformed), transform(features, to_record)
        ),
    )


def list_csv_records(text: Column) -> Column:
    """Parse an exported CSV list into records, which have a URL but no coordinates."""
    rows = csv_rows(
        text, {field: LIST_CSV_COLUMNS[field] for field in ("title", "url")}
    )
    return transform(
        rows,
        lambda row: place_record(
            cid_from_hex_url(row["url"]), row["title"], row["url"]
        ),
    )


def pins_csv_records(text: Column) -> Column:
    """Parse a ``cid,lat,lon,name`` file (the CSV export format) into records."""

    def parse_double(field: Column) -> Column:
        return when(field.rlike(_DECIMAL_NUMBER), field.cast("double"))

    def to_record(row: Column) -> Column:
        cid = when(row["cid"] != "", row["cid"])
        coordinates = {
            axis: parse_double(row[axis]) for axis in ("latitude", "longitude")
        }
        return place_record(cid, row["name"], **coordinates)

    return transform(csv_rows(text, PINS_CSV_COLUMNS), to_record)


def geojson_converter(url_marker: str = CID_URL_MARKER) -> Converter:
    """Create a GeoJSON converter that accepts features whose URL contains ``url_marker``."""
    return Converter(
        "geojson", ".json", partial(geojson_records, url_marker=url_marker)
    )


GEOJSON = geojson_converter()
LIST_CSV = Converter("csv", ".csv", list_csv_records)
PINS_CSV = Converter("pins", ".pins.csv", pins_csv_records)
DEFAULT_CONVERTERS = (GEOJSON, LIST_CSV)

# Returns raw CSV list fields instead of place records, so it cannot be mixed with other converters.
LIST_CSV_FIELDS = Converter("csv", ".csv", partial(csv_rows, columns=LIST_CSV_COLUMNS))


def convert_documents(
    documents: DataFrame, converters: Sequence[Converter] = DEFAULT_CONVERTERS
) -> DataFrame:
    """Replace each document's ``content`` with its ``converter``, ``records`` and ``status``.

    Uses the first converter whose suffix matches ``file_name``. Does not shuffle.
    """
    if len({converter.name for converter in converters}) != len(converters):
        raise ValueError("converters must have distinct names")
    file_name = col("file_name")
    converter_name = col("converter")
    first_match = coalesce(
        *[when(file_name.endswith(c.suffix), c.name) for c in converters]
    )
    records = coalesce(
        *[c.records(when(converter_name == c.name, col("content"))) for c in converters]
    )
    status = (
        when(converter_name.isNull(), UNSUPPORTED)
        .when(col("records").isNull(), MALFORMED)
        .otherwise(OK)
    )
    return (
        documents.withColumn("converter", first_match)
        .withColumn("records", records)
        .drop("content")
        .withColumn("status", status)
    )


def with_list_type(converted: DataFrame) -> DataFrame:
    """Derive ``type`` from the file name; ``ok`` documents without one become ``unknown_list``."""
    is_unknown_list = (col("status") == OK) & col("type").isNull()
    return converted.withColumn("type", list_type(col("file_name"))).withColumn(
        "status", when(is_unknown_list, UNKNOWN_LIST).otherwise(col("status"))
    )


def record_counts() -> list[Column]:
    """Return columns that count each row's total and accepted ``records``."""
    records = col("records")
    return [
        array_size(records).cast("long").alias("objects"),
        array_size(array_compact(records["cid"])).cast("long").alias("valid_objects"),
    ]


def explode_records(converted: DataFrame) -> DataFrame:
    """Explode ``records`` into one row per element, with a 1-based ``record_no``."""
    other_columns = [name for name in converted.columns if name != "records"]
    # The outer variant keeps Spark from parsing again just to filter out empty arrays.
    return (
        converted.select(
            *other_columns, posexplode_outer("records").alias("offset", "record")
        )
        .where(col("offset").isNotNull())
        .select(*other_columns, (col("offset") + 1).alias("record_no"), "record.*")
    )


def get_accepted_records(converted: DataFrame) -> DataFrame:
    """Return the records that have a place id."""
    return explode_records(converted).where(col("cid").isNotNull())


def get_rejected_records(converted: DataFrame) -> DataFrame:
    """Return the records without a place id, with a ``reason``: no URL, or no id in the URL."""
    reason = when(col("url") != "", "no_id").otherwise("no_url")
    return (
        explode_records(converted)
        .where(col("cid").isNull())
        .withColumn("reason", reason)
    )
