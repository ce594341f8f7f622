"""Archive hashes and place ids.

A place id (``cid``) is a decimal string. Many ids exceed 64 bits, so they are never cast to numbers.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    get,
    lit,
    nullif,
    octet_length,
    reflect,
    regexp_extract,
    regexp_extract_all,
    sha2,
    substring_index,
    transform,
    when,
)

# The two URL formats that contain a place id: a query parameter and a trailing pair of hex numbers.
CID_URL_MARKER = "://maps.example.com/?cid="
HEX_PAIR_PATTERN = r"0x[0-9a-f]+:0x([0-9a-f]+)\z"

_HEX_DIGITS_IN_64_BITS = 16


def content_hash(content: Column | str) -> Column:
    """Return the lowercase hex SHA-256 that identifies an archive regardless of its file name."""
    return sha2(content, 256)


def cid_from_query_url(url: Column, marker: str = CID_URL_MARKER) -> Column:
    """Extract the text between a URL's first and second ``=``; null if it lacks ``marker``."""
    url_prefix = substring_index(url, "=", 2)
    return when(url.contains(marker), substring_index(url_prefix, "=", -1))


def cid_from_hex_url(url: Column) -> Column:
    """Extract the second number of a trailing hex pair like ``0x1a:0xff`` as decimal, else null.

    Spark treats the JVM reflection call as nondeterministic, so select the id before using it as
    a join or grouping key.
    """
    matches = regexp_extract_all(url, lit(HEX_PAIR_PATTERN), 1)
    return get(transform(matches, _hex_to_decimal), 0)


def _hex_to_decimal(digits: Column) -> Column:
    # ``conv`` is limited to 64 bits; the rare longer ids fall back to the JVM's BigInteger.
    big_integer = reflect(
        lit("org.apache.commons.lang3.math.NumberUtils"),
        lit("createBigInteger"),
        concat(lit("0x"), digits),
    )
    fits_in_64_bits = octet_length(digits) <= _HEX_DIGITS_IN_64_BITS
    return when(fits_in_64_bits, conv(digits, 16, 10)).otherwise(big_integer)


def is_well_formed_cid(cid: Column) -> Column:
    """Check that an id is a decimal number without leading zeros."""
    return cid.rlike(r"\A(?:0|[1-9][0-9]*+)\z")


def repaired_cid(cid: Column) -> Column:
    """Extract the leading number of a malformed id (``12&hl`` gives ``12``), else null."""
    return nullif(regexp_extract(cid, r"\A0*([0-9]+)", 1), lit(""))
