"""Test connected components, venue clusters and near matches against brute-force references."""

import itertools
import math
import random

import pytest

from pinfold.operators.components import connected_components
from pinfold.operators.duplicates import find_duplicate_clusters, build_venue_links
from pinfold.operators.matching import find_near_matches
from pinfold.operators.neighbours import find_nearest_places
from pinfold.operators.ordered import LARGE_GROUP_SETTING
from pinfold.schemas import HISTORY, VALID
from pinfold.session import configured
from tests.brute_force import is_one_edit_apart
from tests.helpers import assert_same_rows, make_df, as_tuples

DEGREES_PER_METRE = math.degrees(1 / 6_371_000)


def brute_force_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {
        node: (min(component), len(component)) for node, component in components.items()
    }


def metres_between(point_a: tuple, point_b: tuple) -> float:
    def to_unit_vector(latitude: float, longitude: float) -> tuple:
        lat = math.radians(latitude)
        lon = math.radians(longitude)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_000
        * math.asin(
            min(1, math.dist(to_unit_vector(*point_a), to_unit_vector(*point_b)) / 2)
        )
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        *itertools.pairwise(range(300)),
        *itertools.pairwise(rng.sample(range(300, 600), 300)),
    ]
    edges += [(999, leaf) for leaf in range(600, 1000)]
    edges += [
        (rng.randrange(1000, 1500), rng.randrange(1000, 1500)) for _ in range(300)
    ]
    components = brute_force_components(range(1500), edges)
    expected = [(node, root) for node, (root, _) in components.items() if node != root]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )


def test_duplicate_clusters_near_distance_threshold_pole_and_antimeridian(spark):
    rng = random.Random(0)
    points = []
    for latitude, longitude, lon_scale in [
        (0.5, 7.0, 1),
        (60.0, 180.0, 2),
        (89.998, 0.0, 9000),
    ]:
        for _ in range(45):
            north_m, east_m = rng.uniform(-900, 200), rng.uniform(-600, 600)
            for _ in range(rng.choice([1, 2, 6])):
                dlat, dlon = (
                    DEGREES_PER_METRE * (metres + rng.uniform(-15, 15))
                    for metres in (north_m, east_m)
                )
                points.append(
                    (latitude + dlat, (longitude + dlon * lon_scale + 180) % 360 - 180)
                )
    rows = [
        (
            owner,
            str(rng.randrange(2000)),
            "saved",
            rng.choice(["Kiosk", " KIOSK", "Stall"]),
            *point,
        )
        for owner, point in enumerate(points)
    ]
    edges = [
        (a[1], b[1])
        for a, b in itertools.combinations(rows, 2)
        if a[3].strip().lower() == b[3].strip().lower()
        and metres_between(a[4:], b[4:]) <= 100
    ]
    expected = brute_force_components({row[1] for row in rows}, edges)
    clusters_df = find_duplicate_clusters(make_df(spark, VALID, rows))
    assert_same_rows(
        clusters_df, [(cid, *cluster) for cid, cluster in expected.items()]
    )


@pytest.mark.parametrize(("gap_m", "clusters"), [(99.9, 1), (100.1, 2)])
def test_dense_clusters_are_compared_without_emitting_all_pairs(spark, gap_m, clusters):
    cluster_size = 2000
    rows = []
    for side, index in itertools.product((0, 1), range(cluster_size)):
        along_m, across_m = index * 0.02, side * gap_m
        north_m = 0.6 * along_m + 0.8 * across_m
        east_m = 0.8 * along_m - 0.6 * across_m
        point = (0.01 + north_m * DEGREES_PER_METRE, 1 + east_m * DEGREES_PER_METRE)
        rows.append((1, f"{side}-{index}", "saved", "Kiosk", *point))
    edges = as_tuples(build_venue_links(make_df(spark, VALID, rows)))
    assert len(edges) < 3 * cluster_size
    representatives = {dst for _, dst in edges}
    representative_edges = [edge for edge in edges if edge[0] in representatives]
    assert (
        len(set(brute_force_components(representatives, representative_edges).values()))
        == clusters
    )


def test_finds_all_names_at_edit_distance_one(spark):
    rng = random.Random(0)
    names = {"".join(rng.choices("ab🌿", k=rng.randrange(4, 8))) for _ in range(700)}
    known_names = set(rng.sample(sorted(names), 300))
    known_names |= {"ab" * 1000, "b" * 200_000}
    names |= {"ab" * 500 + "b" + "ab" * 500, "a" * 200_000}
    history_df = make_df(
        spark,
        HISTORY,
        [(1, name, "saved", name, None, None, 1, 1) for name in known_names],
    )
    records_df = spark.createDataFrame(
        [(name.upper(),) for name in names] + [(None,)], "name string"
    )
    expected = [
        (unmatched_name, name)
        for unmatched_name, name in itertools.product(names - known_names, known_names)
        if min(len(unmatched_name), len(name)) >= 5
        and is_one_edit_apart(unmatched_name, name)
    ]
    assert_same_rows(
        find_near_matches(records_df, history_df).select("lost_name", "known_name"),
        expected,
    )


def test_finds_edits_at_any_position_in_very_long_names(spark):
    name = "".join(random.Random(0).choices("abcé", k=40_000))
    repetitive_name = "z" * 40_000
    variants = [name[1:], name + "x", name[:8000] + "x" + name[8000:]]
    variants.append(name[:31_337] + "x" + name[31_338:])
    expected = [
        *((variant, name) for variant in variants),
        (repetitive_name[1:], repetitive_name),
    ]
    rows = [
        (1, "1", "saved", known_name, None, None, 1, 1)
        for known_name in (name, repetitive_name)
    ]
    names = [(variant,) for variant, _ in expected] + [(name[2:],), ("x" + name[:-1],)]
    matches_df = find_near_matches(
        spark.createDataFrame(names, "name string"), make_df(spark, HISTORY, rows)
    )
    assert_same_rows(matches_df.select("lost_name", "known_name"), expected)


def test_nearest_neighbours_in_dense_clusters_at_pole_and_across_antimeridian(spark):
    rng = random.Random(0)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    points += [
        (90 - rng.random() * 50 * DEGREES_PER_METRE, rng.uniform(-180, 180))
        for _ in range(100)
    ]
    points += [
        (5.0, (rng.uniform(-1, 1) * 300 * DEGREES_PER_METRE) % 360 - 180)
        for _ in range(100)
    ]
    points += [(7 + rng.random() * 3 * DEGREES_PER_METRE, 7.0) for _ in range(100)] + [
        (7.0, 7.0)
    ] * 100
    rows = [(1, str(rng.random()), "saved", "", *point) for point in points]
    rows += [(2, "a", "saved", "", 1.0, 1.0), (2, "b", "saved", "", -1.0, -179.0)]
    expected = []
    for row in rows:
        candidates = [
            other for other in rows if other[0] == row[0] and other is not row
        ]
        ranked = sorted(
            (round(metres_between(row[4:], other[4:])), other[1])
            for other in candidates
        )
        expected += [
            (*row[:2], rank, cid) for rank, (_, cid) in enumerate(ranked[:5], 1)
        ]
    with configured(spark, {LARGE_GROUP_SETTING: 100}):
        neighbours_df = find_nearest_places(
            make_df(spark, VALID, [*rows, (3, "alone", "saved", "", 1.0, 1.0)])
        )
    assert_same_rows(
        neighbours_df.select("owner_id", "cid", "neighbour_no", "neighbour_cid"),
        expected,
    )
