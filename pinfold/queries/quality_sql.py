"""DuckDB SQL for reports, exports and data quality checks on coordinates and ids."""

from pinfold.queries.common_sql import (
    NORMALIZED_NAME,
    IS_LOCATED,
    NEWEST_FIRST,
    PLACE_URL,
    PRIORITY,
    HAS_VALID_POSITION,
    distance_m,
    with_nan_as_null,
)

_PLACE_OWNERS = f"""(
    SELECT owner_id, cid, bool_or({IS_LOCATED}) AS ever_located FROM extracted_places GROUP BY ALL)"""


def _latest_valid_position_sql(key: str) -> str:
    return f"""(
    SELECT {key}, latitude, longitude FROM extracted_places WHERE {HAS_VALID_POSITION}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {NEWEST_FIRST}) = 1)"""


UNPROMOTED_REPORT = f"""
SELECT owner_id, archive_id, {PLACE_URL} AS place_url, type,
    coalesce(nullif(left(name, 30), ''), 'n/a') AS name,
    nullif(latitude, 0) AS latitude, nullif(longitude, 0) AS longitude
FROM {with_nan_as_null("extracted_places")} ANTI JOIN valid_places USING (owner_id, cid, type)
"""

MULTI_LIST_REPORT = f"""
SELECT row_number() OVER (ORDER BY archive_id, count(*) DESC, cid, owner_id) AS line_no,
    owner_id, archive_id, count(*) AS occurrence_count, {PLACE_URL} AS place_url,
    coalesce(nullif(left(min(name), 30), ''), 'n/a') AS name,
    string_agg(type, ',' ORDER BY type) AS types
FROM extracted_places GROUP BY owner_id, archive_id, cid HAVING count(*) > 1
"""

ANALYZE_RUN = f"""
SELECT owner_id,
    (SELECT count(*) FROM ({UNPROMOTED_REPORT}) r WHERE r.owner_id = o.owner_id) AS unpromoted,
    (SELECT count(*) FROM ({MULTI_LIST_REPORT}) r WHERE r.owner_id = o.owner_id) AS saved_many_times
FROM (SELECT DISTINCT owner_id FROM extracted_places) o
"""

VALID_PLACES_BY_NAME = """
SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY name, cid, type) AS line_no
FROM valid_places
"""

EXPORT_LISTS_CSV = """
SELECT if(type = 'favourite', 'favourites', type) AS list_name, cid,
    latitude AS lat, longitude AS lon, name, owner_id
FROM valid_places WHERE type IN ('favourite', 'saved', 'wishlist')
"""

COORDINATE_WORKLIST = f"""
WITH waiting AS (
    FROM extracted_places JOIN {_PLACE_OWNERS} USING (owner_id, cid)
    ANTI JOIN scraped_coordinates USING (cid) WHERE NOT ever_located
), usual AS (
    SELECT cid, name FROM waiting WHERE name <> '' GROUP BY cid, name
    QUALIFY row_number() OVER (PARTITION BY cid ORDER BY count(DISTINCT owner_id) DESC, name) = 1
)
SELECT cid, {PLACE_URL} AS place_url, usual.name,
    count(DISTINCT owner_id) AS waiting_owners, min(created_at) AS waiting_since
FROM waiting LEFT JOIN usual USING (cid) GROUP BY cid, usual.name
"""

SHARED_COORDINATE_CANDIDATES = f"""
SELECT cid, latitude, longitude, count(*) AS votes,
    (sum(count(*)) OVER (PARTITION BY cid))::BIGINT AS voters
FROM {_latest_valid_position_sql("owner_id, cid")} ANTI JOIN scraped_coordinates USING (cid)
WHERE cid IN (SELECT cid FROM {_PLACE_OWNERS} WHERE NOT ever_located)
GROUP BY cid, latitude, longitude
QUALIFY row_number() OVER (PARTITION BY cid ORDER BY votes DESC, latitude, longitude) = 1
"""

LOOKUP_USAGE = f"""
SELECT cid, count(owner_id) AS owners, count(*) FILTER (NOT ever_located) AS dependent_owners,
    CASE WHEN owners = 0 THEN 'unreferenced' WHEN dependent_owners = 0 THEN 'redundant'
        ELSE 'needed' END AS status
FROM scraped_coordinates LEFT JOIN {_PLACE_OWNERS} USING (cid) GROUP BY cid
"""

LOOKUP_AXIS_AUDIT = f"""
SELECT cid, seen_latitude, seen_longitude,
    CASE WHEN seen_latitude IS NULL THEN 'no_evidence' WHEN swapped AND straight THEN 'either'
        WHEN swapped THEN 'swapped' WHEN straight THEN 'straight' ELSE 'neither' END AS verdict
FROM (
    SELECT cid, s.latitude AS seen_latitude, s.longitude AS seen_longitude,
        abs(l.longitude - s.latitude) <= 0.01 AND abs(l.latitude - s.longitude) <= 0.01 AS swapped,
        abs(l.latitude - s.latitude) <= 0.01 AND abs(l.longitude - s.longitude) <= 0.01 AS straight
    FROM scraped_coordinates l LEFT JOIN {_latest_valid_position_sql("cid")} s USING (cid)
)
"""

REPAIR_LOOKUP_AXES = f"""
SELECT cid, if(verdict = 'straight', l.longitude, l.latitude) AS latitude,
    if(verdict = 'straight', l.latitude, l.longitude) AS longitude, verdict = 'straight' AS repaired
FROM scraped_coordinates l JOIN ({LOOKUP_AXIS_AUDIT}) USING (cid)
"""

SUSPECT_POSITIONS = f"""
SELECT owner_id, cid, type,
    if(abs(latitude) <= 90 AND abs(longitude) <= 180, 'zero', 'out_of_range') AS reason,
    NULL::DOUBLE AS distance_m
FROM valid_places WHERE NOT {HAS_VALID_POSITION}
UNION ALL
SELECT owner_id, cid, type,
    if(abs(v.longitude - s.latitude) <= 0.01 AND abs(v.latitude - s.longitude) <= 0.01,
        'flipped', 'far'),
    {distance_m("v", "s")} AS distance_m
FROM (FROM valid_places WHERE {HAS_VALID_POSITION}) v
JOIN {_latest_valid_position_sql("owner_id, cid")} s USING (owner_id, cid)
WHERE distance_m > 1000
"""

SAVED_LIST_GAPS = f"""
WITH current_rows AS (
    FROM extracted_places QUALIFY created_at = max(created_at) OVER (PARTITION BY owner_id)
)
SELECT owner_id, cid, type, name, ever_located
FROM current_rows JOIN {_PLACE_OWNERS} USING (owner_id, cid)
ANTI JOIN (FROM current_rows WHERE type = 'saved') USING (owner_id, cid)
WHERE type IN ('favourite', 'wishlist')
QUALIFY row_number() OVER (PARTITION BY owner_id, cid ORDER BY type, archive_id DESC) = 1
"""

MALFORMED_CIDS = """
WITH spoiled AS (
    SELECT owner_id, cid, count(*) AS history_rows, regexp_extract(cid, '^[0-9]*') AS digits
    FROM extracted_places WHERE NOT regexp_full_match(cid, '0|[1-9][0-9]*') GROUP BY owner_id, cid
), repaired AS (
    SELECT owner_id, cid, history_rows,
        if(digits = '', NULL, coalesce(nullif(ltrim(digits, '0'), ''), '0')) AS repaired_cid
    FROM spoiled
)
SELECT *, EXISTS (FROM extracted_places h WHERE h.owner_id = r.owner_id AND h.cid = r.repaired_cid)
    AS splits_place
FROM repaired r
"""

DUPLICATE_PLACE_CLUSTERS = f"""
WITH RECURSIVE points AS (
    SELECT DISTINCT cid, {NORMALIZED_NAME} AS folded, latitude, longitude
    FROM valid_places WHERE {HAS_VALID_POSITION} AND cid <> '' AND folded <> ''
), links AS (
    SELECT DISTINCT a.cid, b.cid AS other FROM points a JOIN points b USING (folded)
    WHERE {distance_m("a", "b")} <= 100
), reached(cid, other) AS (
    SELECT DISTINCT cid, cid FROM valid_places
    UNION
    SELECT reached.cid, links.other FROM reached JOIN links ON links.cid = reached.other
)
SELECT cid, min(other) AS cluster_cid, count(*) AS cluster_size FROM reached GROUP BY cid
"""

NEARBY_PLACES = f"""
WITH places AS (
    FROM valid_places WHERE {HAS_VALID_POSITION}
    QUALIFY row_number() OVER (PARTITION BY owner_id, cid ORDER BY {PRIORITY}, type) = 1
), pairs AS (
    SELECT owner_id, a.cid, b.cid AS neighbour_cid, b.type AS neighbour_type,
        {distance_m("a", "b")} AS distance_m
    FROM places a JOIN places b USING (owner_id) WHERE a.cid <> b.cid
)
SELECT owner_id, cid,
    (row_number() OVER (PARTITION BY owner_id, cid ORDER BY round(distance_m), neighbour_cid))::INT
        AS neighbour_no,
    neighbour_cid, neighbour_type, distance_m
FROM pairs QUALIFY neighbour_no <= 5
"""
