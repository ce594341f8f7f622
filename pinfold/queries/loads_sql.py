"""DuckDB SQL for the queries that load and validate pending batches."""

from pinfold.queries.common_sql import (
    VALID_ARCHIVE_IDS,
    IS_INVALID_STAGED_ROW,
    LOADED_COORDINATES,
    LOADED_PLACES,
    IS_LOCATED,
    PLACE_URL,
    HAS_USABLE_POSITION,
    best_records,
    is_nan,
    with_nan_as_null,
)
from pinfold.schemas import AXES

LOAD_PLACES = f"""
SELECT *, false AS is_new FROM extracted_places
UNION ALL
SELECT * EXCLUDE (seq), true FROM {LOADED_PLACES}
"""

LOAD_COORDINATES = f"""
SELECT *, false AS is_new FROM scraped_coordinates
UNION ALL
SELECT * EXCLUDE (seq), true FROM {LOADED_COORDINATES}
"""

INSERT_MANUAL_PLACES = f"""
WITH entries AS (
    SELECT DISTINCT *, cid IS NOT NULL AND type IS NOT NULL AND name IS NOT NULL AND {IS_LOCATED}
        AS complete
    FROM manual_places
), inserted AS (
    SELECT min(seq) AS seq, cid FROM entries ANTI JOIN valid_places USING (owner_id, cid, type)
    WHERE complete GROUP BY owner_id, cid, type
)
SELECT seq, owner_id, cid, type,
    CASE WHEN NOT complete THEN 'missing_value'
        WHEN seq IN (SELECT seq FROM inserted) THEN 'inserted'
        ELSE 'duplicate_key' END AS outcome,
    seq IN (SELECT min(seq) FROM inserted ANTI JOIN scraped_coordinates USING (cid) GROUP BY cid)
        AS lookup_added
FROM entries
"""

LOAD_COUNTS = f"""
WITH batches AS (
    SELECT archive_id, count(*) AS received,
        if(bool_or({IS_INVALID_STAGED_ROW}), count(*), 0) AS rejected
    FROM staged_places GROUP BY archive_id
), added AS (
    SELECT archive_id, count(*) AS n FROM {LOADED_PLACES} GROUP BY archive_id
)
SELECT archive_id, received, coalesce(n, 0) AS inserted,
    received - coalesce(n, 0) - rejected AS skipped, rejected
FROM batches LEFT JOIN added USING (archive_id)
"""


def _violations_sql(
    batch: str, target: str, key: list[str], required_columns: list[str]
) -> str:
    join_condition = " AND ".join(f"o.{column} = b.{column}" for column in key)
    rules = {
        f"not_null:{column}": (
            f"{is_nan(column)} IS NOT FALSE" if column in AXES else f"{column} IS NULL"
        )
        for column in required_columns
    }
    rules["unique"] = f"""EXISTS (FROM {target} o WHERE {join_condition})
        OR EXISTS (FROM {batch} o WHERE {join_condition} AND o.seq < b.seq)"""
    return "\nUNION\n".join(
        f"SELECT '{batch}' AS batch, seq, '{rule}' AS rule FROM {batch} b WHERE {is_violated}"
        for rule, is_violated in rules.items()
    )


_STAGED_KEY = ["cid", "type", "archive_id"]
_MANUAL_KEY = ["owner_id", "cid", "type"]

CONSTRAINT_CHECK = f"""
{_violations_sql("staged_places", "extracted_places", _STAGED_KEY, [*_STAGED_KEY, "created_at"])}
UNION
{_violations_sql("coordinate_entries", "scraped_coordinates", ["cid"], ["cid", *AXES])}
UNION
{_violations_sql("manual_places", "valid_places", _MANUAL_KEY, ["cid", "type", "name", *AXES])}
UNION
SELECT 'staged_places', seq, 'foreign_key' FROM staged_places
WHERE archive_id IS NOT NULL AND archive_id NOT IN (SELECT id FROM archives)
"""


def _differs_in(columns: list[str]) -> str:
    diff_exprs = ", ".join(
        f"if(a.{column} IS DISTINCT FROM b.{column}, '{column}', NULL)"
        for column in columns
    )
    return f"concat_ws(',', {diff_exprs}) AS differs_in"


def _conflicting_rows_sql(
    batch: str, target: str, key: str, values: list[str], complete: str
) -> str:
    return f"""
    WITH offered AS (SELECT DISTINCT * FROM {with_nan_as_null(batch)} WHERE {complete}
    ), kept AS (
        SELECT NULL::BIGINT AS seq, * FROM {with_nan_as_null(target)}
        UNION ALL
        SELECT * FROM offered ANTI JOIN {target} USING ({key})
        QUALIFY seq = min(seq) OVER (PARTITION BY {key})
    )
    SELECT a.seq, {key}, b.seq AS kept_seq, {_differs_in(values)}
    FROM offered a JOIN kept b USING ({key}) WHERE differs_in <> ''
    """


OVERRULED_PLACES = _conflicting_rows_sql(
    "staged_places",
    "extracted_places",
    key="cid, type, archive_id",
    values=["owner_id", "name", *AXES, "created_at"],
    complete=f"archive_id IN {VALID_ARCHIVE_IDS}",
)

OVERRULED_COORDINATES = _conflicting_rows_sql(
    "coordinate_entries",
    "scraped_coordinates",
    key="cid",
    values=AXES,
    complete=IS_LOCATED,
)

_LOOKUP_WITH_MANUAL_PLACES = f"""(
    FROM scraped_coordinates
    UNION
    SELECT cid, longitude, latitude FROM manual_places
    WHERE seq IN (SELECT seq FROM ({INSERT_MANUAL_PLACES}) WHERE lookup_added))"""

OVERWRITTEN_MANUAL_PLACES = f"""
SELECT DISTINCT seq, owner_id, cid, type, {_differs_in(["name", *AXES])},
    b.name AS new_name, b.latitude AS new_latitude, b.longitude AS new_longitude
FROM manual_places a
JOIN (FROM {best_records(lookup=_LOOKUP_WITH_MANUAL_PLACES)} WHERE {IS_LOCATED} AND name IS NOT NULL) b
    USING (owner_id, cid, type)
WHERE differs_in <> ''
    AND seq IN (SELECT seq FROM ({INSERT_MANUAL_PLACES}) WHERE outcome = 'inserted')
"""

COMPLETENESS_PROFILE = f"""
SELECT archive_id, count(*) AS extracted,
    count(*) FILTER (coalesce(name, '') = '') AS without_name,
    count(*) FILTER (NOT {HAS_USABLE_POSITION}) AS without_coordinates
FROM staged_places GROUP BY archive_id
"""

PLACES_WITHOUT_COORDINATES = f"""
SELECT seq, owner_id, cid, type, name, {PLACE_URL} AS place_url
FROM staged_places WHERE NOT {HAS_USABLE_POSITION}
"""
