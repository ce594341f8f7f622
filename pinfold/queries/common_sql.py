"""DuckDB SQL fragments shared by multiple queries."""


def is_nan(column: str) -> str:
    """Build a NaN check without ``isnan``, which DuckDB may skip when Parquet statistics omit NaN."""
    return f"({column}::VARCHAR LIKE '%nan')"


PRIORITY = "CASE type WHEN 'favourite' THEN 1 WHEN 'wishlist' THEN 2 WHEN 'saved' THEN 3 ELSE 4 END"
PLACE_URL = "'https://maps.example.com/?cid=' || cid"
IS_LOCATED = f"coalesce(NOT {is_nan('latitude')} AND NOT {is_nan('longitude')}, false)"
HAS_USABLE_POSITION = f"({IS_LOCATED} AND latitude <> 0 AND longitude <> 0)"
HAS_VALID_POSITION = (
    f"({HAS_USABLE_POSITION} AND abs(latitude) <= 90 AND abs(longitude) <= 180)"
)
NEWEST_FIRST = "created_at DESC, archive_id DESC, type"
NORMALIZED_NAME = r"trim(regexp_replace(lower(name), '[ \t\r\n]+', ' ', 'g'), ' ')"
EXPORTED_AT = """try_strptime(
    regexp_extract(path, 'takeout-([0-9]{8}T[0-9]{6})Z', 1), '%Y%m%dT%H%M%S')"""


def with_nan_as_null(table: str) -> str:
    """Build a subquery that replaces NaN coordinates in ``table`` with null."""
    return f"""(
    SELECT * REPLACE (
        if({is_nan("latitude")}, NULL, latitude) AS latitude,
        if({is_nan("longitude")}, NULL, longitude) AS longitude)
    FROM {table})"""


def ranked_history(
    history: str = "extracted_places", priority: str = PRIORITY, group: str = ""
) -> str:
    """Build a subquery adding type and coordinate ranks, partitioned by ``group``, owner and cid."""
    return f"""(
    SELECT *,
        row_number() OVER (PARTITION BY {group} owner_id, cid
            ORDER BY created_at DESC, {priority}, archive_id DESC, type) AS type_rank,
        row_number() OVER (PARTITION BY {group} owner_id, cid
            ORDER BY {IS_LOCATED} DESC, created_at DESC, archive_id DESC, {priority}, type
        ) AS coordinates_rank
    FROM {history})"""


def best_records(
    history: str = "extracted_places",
    lookup: str = "scraped_coordinates",
    priority: str = PRIORITY,
    swap: bool = True,
    group: str = "",
) -> str:
    """Build a subquery for the top-ranked record of each place, with resolved coordinates.

    The ``source`` column holds the history row ranked first for coordinates.
    """
    latitude, longitude = (
        ("longitude", "latitude") if swap else ("latitude", "longitude")
    )
    ranked = ranked_history(with_nan_as_null(history), priority, group)
    return f"""(
    SELECT w.* REPLACE (
            coalesce(p.latitude, l.{latitude}) AS latitude,
            coalesce(p.longitude, l.{longitude}) AS longitude),
        p AS source
    FROM (FROM {ranked} WHERE type_rank = 1) w
    JOIN (FROM {ranked} WHERE coordinates_rank = 1) p USING ({group} owner_id, cid)
    LEFT JOIN {with_nan_as_null(lookup)} l ON l.cid = w.cid)"""


def distance_m(left: str, right: str) -> str:
    """Build an expression for the haversine distance in metres between two table aliases."""
    return f"""2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians({right}.latitude - {left}.latitude) / 2), 2)
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
        * pow(sin(radians({right}.longitude - {left}.longitude) / 2), 2))))"""


IS_INVALID_STAGED_ROW = """(cid IS NULL OR type IS NULL OR created_at IS NULL OR archive_id IS NULL
    OR archive_id NOT IN (SELECT id FROM archives))"""


def new_places(staged: str) -> str:
    """Build a subquery for the first ``staged`` row of each key not already in the history."""
    return f"""(
    SELECT * FROM {with_nan_as_null(staged)} ANTI JOIN extracted_places USING (cid, type, archive_id)
    QUALIFY row_number() OVER (PARTITION BY cid, type, archive_id ORDER BY seq) = 1)"""


VALID_ARCHIVE_IDS = f"""(
    SELECT archive_id FROM staged_places GROUP BY 1 HAVING NOT bool_or({IS_INVALID_STAGED_ROW}))"""

LOADED_PLACES = new_places(
    f"(FROM staged_places WHERE archive_id IN {VALID_ARCHIVE_IDS})"
)

LOADED_COORDINATES = f"""(
    SELECT * FROM coordinate_entries ANTI JOIN scraped_coordinates USING (cid)
    WHERE cid IS NOT NULL AND {IS_LOCATED}
    QUALIFY row_number() OVER (PARTITION BY cid ORDER BY seq) = 1)"""
