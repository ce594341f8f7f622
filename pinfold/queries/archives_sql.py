"""DuckDB SQL equivalents of the archive queries that do not require unpacking."""

from pinfold.queries.common_sql import EXPORTED_AT

REGISTER_ARCHIVES = f"""
WITH dated AS (
    SELECT file_id, owner_id, path, sha256(content) AS hash, epoch_ms({EXPORTED_AT}) AS created_at
    FROM archive_files WHERE created_at IS NOT NULL
), unknown AS (
    SELECT * FROM dated ANTI JOIN archives USING (hash)
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY file_id) = 1
)
SELECT *, false AS is_new FROM archives
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM archives) + row_number() OVER (ORDER BY file_id),
    owner_id, path, hash, created_at, true
FROM unknown
"""

KNOWN_ARCHIVES = """
SELECT file_id, hash, first_file_id, id AS archive_id, path AS first_path,
    make_timestamp(created_at * 1000) AS exported_at,
    CASE WHEN id IS NOT NULL THEN 'known' WHEN first_file_id <> file_id THEN 'copy' ELSE 'new' END
        AS status
FROM (
    SELECT file_id, sha256(content) AS hash,
        min(file_id) OVER (PARTITION BY sha256(content)) AS first_file_id
    FROM archive_files
) LEFT JOIN archives USING (hash)
"""

ARCHIVE_LEDGER = """
WITH registry AS (
    SELECT id AS archive_id, EXISTS (
        FROM archives b
        WHERE b.owner_id = a.owner_id AND b.id < a.id AND b.created_at > a.created_at
    ) AS is_late
    FROM archives a
)
SELECT archive_id, is_late IS NOT NULL AS registered,
    count(*) FILTER (type = 'saved') AS saved_rows,
    count(*) FILTER (type = 'favourite') AS favourite_rows,
    count(*) FILTER (type = 'wishlist') AS wishlist_rows,
    count(*) FILTER (type NOT IN ('saved', 'favourite', 'wishlist')) AS other_rows,
    is_late
FROM registry FULL JOIN extracted_places USING (archive_id)
GROUP BY archive_id, is_late
"""
