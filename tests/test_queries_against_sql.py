"""Test that each query with reference DuckDB SQL returns the same schema and rows as that SQL."""

import importlib
import importlib.util

import pyarrow as pa
import pytest

from pinfold.operators.ordered import LARGE_GROUP_SETTING
from pinfold.queries.catalog import all_queries
from pinfold.session import configured
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    assert_same_rows,
    run_duckdb_sql,
    running_queries,
    write_tables,
)

# Comparison precision for queries that use floating-point arithmetic; all others must match exactly.
COMPUTED_DIGITS = {"list_transitions": 10, "suspect_positions": 8, "nearby_places": 8}


def get_query_sql(name: str) -> str | None:
    module_name = f"{all_queries()[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


QUERIES_WITH_SQL = [name for name in all_queries() if get_query_sql(name)]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, spark, data_root, tmp_path_factory):
    """Yield the path to the sample tables, or to edge-case tables with group splitting forced."""
    if request.param == "sample":
        yield str(data_root / "sf0.01")
    else:
        with configured(spark, {LARGE_GROUP_SETTING: 1}):
            yield write_tables(
                tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
            )


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with running_queries(spark, data_dir, query_names) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(data_dir, results, name):
    expected = run_duckdb_sql(data_dir, get_query_sql(name))
    actual = results[name].result()
    assert actual.column_names == expected.column_names
    for dtype, expected_dtype in zip(actual.schema.types, expected.schema.types):
        assert dtype == expected_dtype or (
            pa.types.is_timestamp(dtype) and pa.types.is_timestamp(expected_dtype)
        )
    assert actual.num_rows > 0
    assert_same_rows(actual, expected, COMPUTED_DIGITS.get(name))
