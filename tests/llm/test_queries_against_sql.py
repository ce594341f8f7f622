import duckdb
import pyarrow as pa
import pytest

from pinfold.llm import queries, queries_sql
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.jaccard_duplicates, queries_sql.JACCARD_DUPLICATES),
        (queries.minhash_duplicates, queries_sql.JACCARD_DUPLICATES),
        (queries.benchmark_leaks, queries_sql.BENCHMARK_LEAKS),
    ],
    ids=["jaccard_duplicates", "minhash_duplicates", "benchmark_leaks"],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
        expected = pa.table(conn.sql(statement))
    actual = query(spark, corpus_dir).toArrow()
    assert actual.column_names == expected.column_names and actual.num_rows > 0
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
