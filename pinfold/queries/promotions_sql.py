"""DuckDB SQL for the promotion queries, using window functions where Spark uses aggregations."""

from pinfold.queries.common_sql import (
    LOADED_PLACES,
    IS_LOCATED,
    best_records,
    ranked_history,
)

_RECORD_COLUMNS = "owner_id, cid, type, name, latitude, longitude"

PROMOTE_PLACES = f"SELECT {_RECORD_COLUMNS} FROM {best_records()} WHERE {IS_LOCATED}"

_SAVED_SECOND_PRIORITY = (
    "CASE type WHEN 'favourite' THEN 1 WHEN 'saved' THEN 2 ELSE 3 END"
)

PROMOTE_WITH_SETTINGS = f"SELECT {_RECORD_COLUMNS} FROM {best_records(priority=_SAVED_SECOND_PRIORITY, swap=False)}"

PROMOTE_AS_OF = f"""
WITH earlier AS (
    FROM extracted_places
    JOIN (VALUES (DATE '2023-01-01'), (DATE '2024-01-01'), (DATE '2025-01-01')) days(as_of)
        ON created_at < epoch_ms(as_of::TIMESTAMP)
)
SELECT as_of, {_RECORD_COLUMNS} FROM {best_records("earlier", group="as_of,")} WHERE {IS_LOCATED}
"""

UPSERT_VALID_PLACES = f"""
WITH named AS ({PROMOTE_PLACES} AND name IS NOT NULL)
SELECT * FROM valid_places ANTI JOIN named USING (owner_id, cid, type)
UNION ALL
SELECT * FROM named
"""

PROMOTE_ATOMIC = f"""
WITH records AS ({PROMOTE_PLACES}
), owners AS (
    SELECT owner_id, count(cid) AS located, count(cid) FILTER (name IS NULL) AS nameless
    FROM (SELECT owner_id FROM extracted_places UNION SELECT owner_id FROM valid_places)
    LEFT JOIN records USING (owner_id) GROUP BY owner_id
), written AS (
    SELECT owner_id, cid, type FROM valid_places
    UNION
    SELECT owner_id, cid, type FROM records JOIN owners USING (owner_id) WHERE nameless = 0
)
SELECT owner_id, located, nameless, if(nameless = 0, 'committed', 'rolled_back') AS outcome,
    count(cid) AS rows_after
FROM owners LEFT JOIN written USING (owner_id) GROUP BY owner_id, located, nameless
"""

PROMOTE_INCREMENTAL = f"""
WITH added AS (SELECT * EXCLUDE (seq) FROM {LOADED_PLACES}
), history AS (FROM extracted_places UNION ALL FROM added
), touched AS (
    SELECT {_RECORD_COLUMNS} FROM {best_records("history")} SEMI JOIN added USING (owner_id, cid)
    WHERE {IS_LOCATED}
)
SELECT *, true AS changed FROM (FROM touched EXCEPT {PROMOTE_PLACES})
UNION ALL
SELECT *, false FROM (FROM touched INTERSECT {PROMOTE_PLACES})
"""

PROMOTE_REPLAY = f"""
WITH so_far AS (
    SELECT step, h.*
    FROM (SELECT DISTINCT owner_id, cid, archive_id AS step FROM extracted_places) s
    JOIN extracted_places h ON h.owner_id = s.owner_id AND h.cid = s.cid AND h.archive_id <= step
)
SELECT {_RECORD_COLUMNS}, min(step) OVER (PARTITION BY owner_id, cid, type) AS first_archive_id
FROM {best_records("so_far", group="step,")}
WHERE {IS_LOCATED} AND name IS NOT NULL
QUALIFY step = max(step) OVER (PARTITION BY owner_id, cid, type)
"""

COMPACT_HISTORY = f"""
SELECT {_RECORD_COLUMNS}, created_at, archive_id,
    type_rank = 1 AS is_winner, coordinates_rank = 1 AS is_position_row
FROM {ranked_history()} WHERE type_rank = 1 OR coordinates_rank = 1
"""

PLACE_RANKS = f"SELECT owner_id, cid, type, archive_id, type_rank, coordinates_rank FROM {ranked_history()}"

PROMOTION_LINEAGE = f"""
SELECT owner_id, cid, history_rows, type, archive_id AS winner_archive_id,
    CASE WHEN source.latitude IS NOT NULL AND source.longitude IS NOT NULL THEN 'history'
        WHEN NOT {IS_LOCATED} THEN 'none'
        WHEN source.latitude IS NOT NULL OR source.longitude IS NOT NULL THEN 'mixed'
        ELSE 'lookup' END AS position_source,
    if(position_source IN ('history', 'mixed'), source.archive_id, NULL) AS position_archive_id,
    if(position_source IN ('history', 'mixed'), source.type, NULL) AS position_type
FROM {best_records()}
JOIN (SELECT owner_id, cid, count(*) AS history_rows FROM extracted_places GROUP BY ALL)
    USING (owner_id, cid)
"""

PROMOTION_CHANGESET = f"""
SELECT r.*,
    CASE WHEN r.name IS NULL THEN 'refuse'
        WHEN v.cid IS NULL THEN 'insert'
        WHEN r.name <> v.name OR r.latitude <> v.latitude OR r.longitude <> v.longitude
            THEN 'update'
    END AS action,
    v.name AS old_name, v.latitude AS old_latitude, v.longitude AS old_longitude
FROM ({PROMOTE_PLACES}) r LEFT JOIN valid_places v USING (owner_id, cid, type)
WHERE action IS NOT NULL
"""

UNPROMOTED_REASONS = f"""
SELECT owner_id, cid, m.type, history_rows,
    CASE WHEN NOT {IS_LOCATED} THEN 'unlocated'
        WHEN r.type <> m.type THEN 'lost_list'
        WHEN name IS NULL THEN 'nameless'
        ELSE 'pending' END AS reason
FROM (
    SELECT owner_id, cid, type, count(*) AS history_rows
    FROM extracted_places ANTI JOIN valid_places USING (owner_id, cid, type) GROUP BY ALL
) m JOIN {best_records()} r USING (owner_id, cid)
"""

STALE_VALID_PLACES = f"""
SELECT owner_id, cid, v.type,
    CASE WHEN w.type IS NULL THEN 'no_history'
        WHEN created_at < newest_at THEN 'removed'
        WHEN w.type <> v.type THEN 'changed_list' END AS reason,
    w.type AS winner_type, created_at AS last_seen_at
FROM valid_places v
LEFT JOIN (
    SELECT *, max(created_at) OVER (PARTITION BY owner_id) AS newest_at
    FROM {ranked_history()} WHERE type_rank = 1
) w USING (owner_id, cid)
WHERE reason IS NOT NULL
"""

_CLEAN_CID = "coalesce(nullif(regexp_extract(cid, '^0*([0-9]+)', 1), ''), cid)"


def _with_clean_cids(table: str, other_key_columns: str) -> str:
    return f"""(
    SELECT * EXCLUDE (old_cid)
    FROM (SELECT * REPLACE ({_CLEAN_CID} AS cid), cid AS old_cid FROM {table})
    QUALIFY row_number() OVER (PARTITION BY cid, {other_key_columns} ORDER BY old_cid <> cid, old_cid) = 1
    )"""


MERGE_SPLIT_PLACES = f"""
WITH history AS {_with_clean_cids("extracted_places", "type, archive_id")},
touched AS (
    SELECT owner_id, clean AS cid
    FROM (SELECT *, {_CLEAN_CID} AS clean FROM extracted_places) WHERE cid <> clean
), named AS (
    SELECT {_RECORD_COLUMNS} FROM {best_records("history")} SEMI JOIN touched USING (owner_id, cid)
    WHERE {IS_LOCATED} AND name IS NOT NULL
)
SELECT * FROM {_with_clean_cids("valid_places", "owner_id, type")}
ANTI JOIN named USING (owner_id, cid, type)
UNION ALL
SELECT * FROM named
"""
