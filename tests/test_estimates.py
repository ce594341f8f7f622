"""Results that may vary, such as estimates and number formats, stay within their stated bounds."""

from collections import Counter, defaultdict
from datetime import UTC, datetime
from math import isnan

import pytest

from pinfold.queries import loads, trends
from pinfold.schemas import HISTORY, STAGED
from tests.awkward import generate_edge_case_tables
from tests.helpers import assert_same_rows, read_stored_rows, as_tuples, write_tables


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.1")
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=3)
    )


@pytest.fixture(scope="module")
def history(data_dir) -> list[dict]:
    return read_stored_rows(data_dir, HISTORY)


def test_distinct_counts_are_within_five_percent(spark, data_dir, history):
    groups = defaultdict(list)
    for row in history:
        month = f"{datetime.fromtimestamp(row['created_at'] / 1000, UTC):%Y-%m}"
        groups[row["type"], month].append(row)
        groups[row["type"], "all"].append(row)
    estimates = as_tuples(trends.approx_distinct_places(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in estimates], [(*key, len(g)) for key, g in groups.items()]
    )
    for list_type, month, _, place_count, owner_count in estimates:
        for estimate, column in ((place_count, "cid"), (owner_count, "owner_id")):
            exact_count = len({row[column] for row in groups[list_type, month]})
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_list_size_quantile_rank_error_is_within_half_a_percent(
    spark, data_dir, history
):
    sizes = defaultdict(list)
    for (list_type, _), size in Counter(
        (row["type"], row["archive_id"]) for row in history
    ).items():
        sizes[list_type].append(size)
    quantiles = as_tuples(trends.approx_list_size_quantiles(spark, data_dir))
    expected = [
        (list_type, pct, len(sizes[list_type]))
        for list_type in sizes
        for pct in (1, 25, 50, 75, 90, 99)
    ]
    assert_same_rows([row[:3] for row in quantiles], expected)
    for list_type, pct, list_count, size in quantiles:
        ranks = [
            rank
            for rank, other in enumerate(sorted(sizes[list_type]), 1)
            if other == size
        ]
        assert any(
            abs(rank - pct * list_count / 100) <= 0.005 * list_count + 1
            for rank in ranks
        )


def test_frequent_places_include_heavy_hitters_and_exclude_rare_places(
    spark, data_dir, history
):
    exact_counts = Counter(row["cid"] for row in history)
    total = len(history)
    estimates = as_tuples(trends.frequent_places(spark, data_dir))
    assert {cid for cid, count in exact_counts.items() if count >= 0.001 * total} <= {
        r[0] for r in estimates
    }
    for cid, estimate, total_rows in estimates:
        assert total_rows == total and exact_counts[cid] >= 0.0005 * total
        assert abs(estimate - exact_counts[cid]) <= 0.0005 * total


def test_search_urls_round_trip_coordinates(spark, data_dir):
    prefix = "https://www.example.com/maps/search/?api=1&query="
    actual = [
        (*row, url and tuple(map(float, url.removeprefix(prefix).split(","))))
        for *row, url in as_tuples(loads.places_without_name(spark, data_dir))
    ]
    expected = []
    for row in read_stored_rows(data_dir, STAGED):
        seq, owner_id, cid, list_type, name, *coordinates, _, _ = row.values()
        has_coordinates = all(
            value is not None and not isnan(value) for value in coordinates
        )
        url = None if cid is None else f"https://maps.example.com/?cid={cid}"
        if not name:
            expected.append(
                (
                    seq,
                    owner_id,
                    cid,
                    list_type,
                    url,
                    tuple(coordinates) if has_coordinates else None,
                )
            )
    assert_same_rows(actual, expected)
