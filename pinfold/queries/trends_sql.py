"""DuckDB SQL for the exact trend and popularity queries."""

from pinfold.queries.common_sql import (
    IS_LOCATED,
    PRIORITY,
    best_records,
    with_nan_as_null,
)

ARCHIVE_DIFF = f"""
WITH history AS {with_nan_as_null("extracted_places")}, pairs AS (
    SELECT owner_id, archive_id AS later_id,
        lag(archive_id) OVER (PARTITION BY owner_id ORDER BY min(created_at), archive_id)
            AS earlier_id
    FROM history GROUP BY owner_id, archive_id QUALIFY earlier_id IS NOT NULL
), later AS (FROM pairs JOIN history USING (owner_id) WHERE archive_id = later_id
), earlier AS (FROM pairs JOIN history USING (owner_id) WHERE archive_id = earlier_id
), compared AS (
    SELECT owner_id, later_id, earlier_id, cid, type,
        e.archive_id IS NULL AS added, l.archive_id IS NULL AS removed,
        e.name IS DISTINCT FROM l.name AS renamed,
        e.latitude IS DISTINCT FROM l.latitude OR e.longitude IS DISTINCT FROM l.longitude AS moved
    FROM later l FULL JOIN earlier e USING (owner_id, later_id, earlier_id, cid, type)
)
SELECT owner_id, later_id AS archive_id, earlier_id AS previous_archive_id, cid, type,
    CASE WHEN added THEN 'added' WHEN removed THEN 'removed'
        WHEN renamed AND moved THEN 'renamed_and_moved'
        WHEN renamed THEN 'renamed' WHEN moved THEN 'moved' END AS change
FROM compared WHERE change IS NOT NULL
"""

SHORT_EXPORTS = """
WITH sequence AS (
    SELECT owner_id, archive_id,
        lag(archive_id) OVER in_time AS previous_id, lead(archive_id) OVER in_time AS next_id
    FROM extracted_places GROUP BY owner_id, archive_id
    WINDOW in_time AS (PARTITION BY owner_id ORDER BY min(created_at), archive_id)
), lists AS (
    SELECT owner_id, archive_id, type, list(cid) AS cids FROM extracted_places GROUP BY ALL
)
SELECT s.owner_id, s.archive_id, b.type, len(coalesce(n.cids, [])) AS places,
    len(b.cids) AS places_before, len(a.cids) AS places_after,
    len(list_intersect(b.cids, a.cids))
        - len(list_intersect(list_intersect(b.cids, a.cids), coalesce(n.cids, []))) AS places_back
FROM sequence s
JOIN lists b ON b.owner_id = s.owner_id AND b.archive_id = s.previous_id
JOIN lists a ON a.owner_id = s.owner_id AND a.archive_id = s.next_id AND a.type = b.type
LEFT JOIN lists n ON n.owner_id = s.owner_id AND n.archive_id = s.archive_id AND n.type = b.type
WHERE 2 * places_back >= places_before
"""

LIST_MEMBERSHIP_SPELLS = """
WITH snapshots AS (
    SELECT owner_id, created_at, row_number() OVER in_time AS snapshot_no,
        lead(created_at) OVER in_time AS next_at
    FROM (SELECT DISTINCT owner_id, created_at FROM extracted_places)
    WINDOW in_time AS (PARTITION BY owner_id ORDER BY created_at)
), sightings AS (
    SELECT *,
        snapshot_no - row_number() OVER (PARTITION BY owner_id, cid, type ORDER BY created_at)
            AS spell
    FROM (SELECT DISTINCT owner_id, cid, type, created_at FROM extracted_places)
    JOIN snapshots USING (owner_id, created_at)
)
SELECT owner_id, cid, type, min(created_at) AS first_seen_at, max(created_at) AS last_seen_at,
    count(*) AS snapshots, last(next_at ORDER BY created_at) AS gone_at
FROM sightings GROUP BY owner_id, cid, type, spell
"""

LIST_TRANSITIONS = f"""
WITH states AS (
    SELECT owner_id, cid, created_at, first(type ORDER BY {PRIORITY}, type) AS type
    FROM extracted_places GROUP BY owner_id, cid, created_at
), run_starts AS (
    FROM states
    QUALIFY type IS DISTINCT FROM lag(type) OVER (PARTITION BY owner_id, cid ORDER BY created_at)
), moves AS (
    SELECT owner_id, lag(type) OVER in_time AS from_type, type AS to_type,
        (created_at - lag(created_at) OVER in_time) / 86400000 AS wait_days
    FROM run_starts WINDOW in_time AS (PARTITION BY owner_id, cid ORDER BY created_at)
)
SELECT from_type, to_type, count(*) AS transitions, count(DISTINCT owner_id) AS owners,
    avg(wait_days) AS mean_wait_days
FROM moves WHERE from_type IS NOT NULL GROUP BY from_type, to_type
"""

PLACE_VERSIONS = f"""
WITH so_far AS (
    SELECT valid_from, h.*
    FROM (SELECT DISTINCT owner_id, cid, created_at AS valid_from FROM extracted_places) t
    JOIN extracted_places h
        ON h.owner_id = t.owner_id AND h.cid = t.cid AND created_at <= valid_from
), records AS (
    SELECT owner_id, cid, valid_from, {{
        type: type, name: name,
        latitude: if({IS_LOCATED}, latitude, NULL), longitude: if({IS_LOCATED}, longitude, NULL)
    }} AS record
    FROM {best_records("so_far", "(FROM scraped_coordinates LIMIT 0)", group="valid_from,")}
), versions AS (
    FROM records
    QUALIFY record IS DISTINCT FROM
        lag(record) OVER (PARTITION BY owner_id, cid ORDER BY valid_from)
)
SELECT owner_id, cid, record.*, valid_from,
    lead(valid_from) OVER (PARTITION BY owner_id, cid ORDER BY valid_from) AS valid_to
FROM versions
"""

TOP_PLACES_PER_LIST = """
WITH usual AS (
    SELECT type, cid, name FROM valid_places WHERE name <> '' GROUP BY type, cid, name
    QUALIFY row_number() OVER (PARTITION BY type, cid ORDER BY count(*) DESC, name) = 1
)
SELECT type, (row_number() OVER (PARTITION BY type ORDER BY count(*) DESC, cid))::INT AS place_rank,
    cid, usual.name, count(*) AS owners
FROM valid_places LEFT JOIN usual USING (type, cid)
WHERE type IN ('favourite', 'wishlist', 'saved')
GROUP BY type, cid, usual.name QUALIFY place_rank <= 100
"""
