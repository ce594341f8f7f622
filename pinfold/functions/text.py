"""Normalize and format names and links for matching and display."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    regexp_replace,
    substr,
    substring,
    trim,
    when,
)

from pinfold.functions.geo import nan_to_null

# Placeholder for missing values and maximum name length in reports.
NOT_AVAILABLE = "n/a"
DISPLAY_WIDTH = 30


def strip_bom(text: Column) -> Column:
    """Remove the leading byte-order mark, if present."""
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


def is_blank(text: Column | str) -> Column:
    """Check whether text is null or empty. Whitespace-only text is not blank."""
    return coalesce(text, lit("")) == ""


def fold_name(name: Column | str) -> Column:
    """Lowercase a name, then collapse and trim its whitespace. Accents are preserved."""
    return trim(regexp_replace(lower(name), r"[ \t\r\n]+", " "))


def display_name(name: Column | str) -> Column:
    """Truncate a name for reports, using ``NOT_AVAILABLE`` if it is blank."""
    return when(is_blank(name), NOT_AVAILABLE).otherwise(
        substring(name, 1, DISPLAY_WIDTH)
    )


def format_display_number(number: Column) -> Column:
    """Format a number for reports, using ``NOT_AVAILABLE`` if it is null."""
    return coalesce(number.cast("string"), lit(NOT_AVAILABLE))


@dataclass(frozen=True)
class Links:
    """URL builder for the map service that reports link to."""

    place_prefix: str = "https://maps.example.com/?cid="
    search_prefix: str = "https://www.example.com/maps/search/?api=1&query="

    def place_url(self, cid: str = "cid") -> Column:
        """Build the URL of a place; null if the id is null."""
        return concat(lit(self.place_prefix), cid).alias("place_url")

    def search_url(
        self, latitude: str = "latitude", longitude: str = "longitude"
    ) -> Column:
        """Build a coordinate search URL; null if either coordinate is missing."""
        lat_text, lon_text = (
            nan_to_null(coordinate).cast("string")
            for coordinate in (latitude, longitude)
        )
        return concat(lit(self.search_prefix), lat_text, lit(","), lon_text).alias(
            "search_url"
        )


DEFAULT_LINKS = Links()
