"""DuckDB versions of the corpus queries expressible in SQL. Shingles are compared as strings."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+')"""
_ALPHANUMERIC_WORDS_SQL = r"regexp_extract_all(lower(text), '[\p{L}\p{N}]+')"


def _build_shingles_sql(table: str, key_columns: str, width: str) -> str:
    return f"""(
    SELECT DISTINCT {key_columns}, array_to_string(words[start : start + {width} - 1], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, len(words) - {width} + 2)) AS start FROM {table})
    WHERE len(words) > 0)"""


JACCARD_DUPLICATES = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), shingles AS {_build_shingles_sql("texts", "doc_id", "least(len(words), 5)")},
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared s JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * s.n >= 80 * (a.n + b.n - s.n)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id
FROM reachable JOIN sizes USING (doc_id) GROUP BY ALL
"""

BENCHMARK_LEAKS = f"""
WITH items AS (SELECT DISTINCT item_id, text, {_ALPHANUMERIC_WORDS_SQL} AS words FROM benchmark
), sought AS (
    SELECT *, count(*) OVER (PARTITION BY item_id, text) AS item_shingles
    FROM {_build_shingles_sql("items", "item_id, text", "least(len(words), 5)")}
), texts AS (
    SELECT doc_id, width, {_ALPHANUMERIC_WORDS_SQL} AS words
    FROM documents, (SELECT DISTINCT least(len(words), 5) AS width FROM items WHERE len(words) > 0)
)
SELECT DISTINCT doc_id, item_id, count(*) AS shared_shingles, item_shingles,
    count(*) / item_shingles AS containment
FROM {_build_shingles_sql("texts", "doc_id", "width")} JOIN sought USING (shingle)
GROUP BY doc_id, item_id, text, item_shingles HAVING containment >= 0.8
"""
