"""DuckDB SQL for the final results of the streaming queries, regardless of batch boundaries."""

from pinfold.queries.common_sql import (
    EXPORTED_AT,
    IS_INVALID_STAGED_ROW,
    LOADED_COORDINATES,
    best_records,
    new_places,
)

STREAM_LOAD_PLACES = f"""
SELECT * FROM {new_places(f"(FROM staged_places WHERE NOT {IS_INVALID_STAGED_ROW})")}
"""

STREAM_LOCATE_PLACES = f"""
WITH entries AS {LOADED_COORDINATES}
SELECT owner_id, cid, type, name, r.latitude, r.longitude, seq
FROM {best_records(lookup="entries")} r JOIN entries USING (cid)
WHERE source.latitude IS NULL OR source.longitude IS NULL
"""

STREAM_PROMOTE_PLACES = f"""
SELECT owner_id, cid, type, name, latitude, longitude FROM {best_records()}
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

STREAM_MULTI_LIST = """
SELECT owner_id, archive_id, cid, count(DISTINCT type) AS occurrence_count,
    string_agg(DISTINCT type, ',' ORDER BY type) AS types
FROM staged_places WHERE cid IS NOT NULL AND archive_id IS NOT NULL
GROUP BY owner_id, archive_id, cid HAVING occurrence_count > 1
"""

STREAM_INBOX_MONITOR = f"""
WITH files AS (
    SELECT make_timestamp(epoch_us(arrived_at)) AS arrived, {EXPORTED_AT} AS exported,
        octet_length(content) AS bytes,
        row_number() OVER (PARTITION BY sha256(content) ORDER BY arrived_at) AS arrival_no
    FROM archive_files
)
SELECT arrived::DATE AS arrival_date, count(*) AS files, sum(bytes)::BIGINT AS total_bytes,
    count(*) FILTER (exported IS NULL) AS undated_files,
    count(*) FILTER (arrived > exported + INTERVAL 168 HOUR) AS late_files,
    count(*) FILTER (arrival_no > 1) AS repeated_files
FROM files GROUP BY arrival_date
"""
