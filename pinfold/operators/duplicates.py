"""Cluster duplicate place ids: those with the same normalized name and nearby coordinates.

Points are bucketed into a 3D grid fine enough that any two points in one cube are within the match
radius. It then remains to check whether each pair of neighbouring cubes has a matching pair of
points. Their bounding boxes nearly always resolve this; otherwise both cubes are subdivided until
they do. This avoids pairwise point comparisons, however many rows share a name and location.
"""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    sqrt,
    struct,
)

from pinfold.functions.geo import EARTH_RADIUS_M, has_valid_coordinates, unit_vector
from pinfold.functions.text import fold_name
from pinfold.operators.components import connected_components
from pinfold.operators.keyed import join_summary
from pinfold.sources.storage import checkpoint

SAME_VENUE_RADIUS_M = 100.0

_XYZ = ("x", "y", "z")
_LINK_COLUMNS = ["leader", "other_leader"]

# Distances are in units of one cube side. The radius is between a cube's diagonal and two sides.
_SCALED_RADIUS = 1.75
_ROUNDING_TOLERANCE = 1e-9
_MAX_CUBE_OFFSET = 2
_CUBES_PER_BLOCK = 16
_DIVISIONS = 4


def find_duplicate_clusters(
    valid: DataFrame, radius_m: float = SAME_VENUE_RADIUS_M
) -> DataFrame:
    """Return each cid with the smallest cid in its cluster and the cluster size.

    Two cids are linked if they have rows with the same normalized name and valid coordinates
    within ``radius_m``. A cluster is a connected component of the resulting graph.
    """
    roots = connected_components(build_venue_links(valid, radius_m)).withColumnRenamed(
        "node", "cid"
    )
    sizes = roots.groupBy(col("root").alias("cluster_cid")).agg(
        count("*").alias("others")
    )
    return (
        valid.select("cid")
        .distinct()
        .join(roots, "cid", "left")
        .withColumn("cluster_cid", coalesce("root", "cid"))
        .transform(join_summary, sizes, "cluster_cid", "left")
        .select(
            "cid", "cluster_cid", (coalesce("others", lit(0)) + 1).alias("cluster_size")
        )
    )


def build_venue_links(
    valid: DataFrame, radius_m: float = SAME_VENUE_RADIUS_M
) -> DataFrame:
    """Build a sparse edge list of cids with the same connected components as the full graph.

    Each cid is linked to its cube's leader (the smallest cid), and leaders of matching cubes are
    linked to each other, giving only a few edges per point.
    """
    points = checkpoint(_project_points(valid, radius_m))
    cubes = checkpoint(
        points.groupBy(_cube_key(1)).agg(_bounding_box(), F.min("cid").alias("leader"))
    )
    links = [
        points.select("cid", _cube_key(1)).join(cubes, "cube").select("cid", "leader")
    ]

    pairs = _find_neighbouring_cubes(cubes)
    resolution = 1
    while True:
        candidates = checkpoint(_classify_cube_pairs(pairs))
        linked = candidates.where(col("linked")).select(*_LINK_COLUMNS).distinct()
        links.append(linked)
        unresolved = candidates.where(~col("linked")).join(
            linked, _LINK_COLUMNS, "left_anti"
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.union, links)
        pairs = _subdivide_cube_pairs(unresolved, points, resolution)
        resolution *= _DIVISIONS


def _project_points(valid: DataFrame, radius_m: float) -> DataFrame:
    chord = 2 * math.sin(radius_m / EARTH_RADIUS_M / 2)
    scaled = [
        (axis * (_SCALED_RADIUS / chord)).alias(name)
        for axis, name in zip(unit_vector(), _XYZ)
    ]
    return (
        valid.where(has_valid_coordinates() & (col("cid") != ""))
        .select("cid", fold_name("name").alias("name"), *scaled)
        .where(col("name") != "")
        .distinct()
    )


def _cube_key(resolution: int) -> Column:
    indices = [floor(col(axis) * resolution).alias(axis) for axis in _XYZ]
    return struct("name", *indices).alias("cube")


def _bounding_box() -> Column:
    """Aggregate a cube's points into ``low`` and ``high`` bounds and a representative ``point``."""
    low, high = (
        struct(*[agg_fn(axis).alias(axis) for axis in _XYZ])
        for agg_fn in (F.min, F.max)
    )
    point = F.min(struct(*_XYZ))
    return struct(low.alias("low"), high.alias("high"), point.alias("point")).alias(
        "box"
    )


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*[f"other_{name}" for name in df.columns])


def _find_neighbouring_cubes(cubes: DataFrame) -> DataFrame:
    """Find pairs of nearby cubes with a self-join on name and fixed-size grid block."""

    def block_index(cube_index: Column) -> Column:
        return floor(cube_index / _CUBES_PER_BLOCK)

    left, right = cubes, _add_other_prefix(cubes)
    condition = col("leader") < col("other_leader")
    for axis in _XYZ:
        index = col(f"cube.{axis}")
        other_index = col(f"other_cube.{axis}")
        blocks = sequence(
            block_index(other_index - _MAX_CUBE_OFFSET),
            block_index(other_index + _MAX_CUBE_OFFSET),
        )
        left = left.withColumn(axis, block_index(index))
        right = right.withColumn(axis, explode(blocks))
        condition &= F.abs(index - other_index) <= _MAX_CUBE_OFFSET
    return (
        left.withColumn("name", col("cube.name"))
        .join(right.withColumn("name", col("other_cube.name")), ["name", *_XYZ])
        .where(condition)
    )


def _classify_cube_pairs(pairs: DataFrame) -> DataFrame:
    """Drop pairs whose bounding boxes are too far apart and flag confirmed matches as ``linked``."""

    def norm(component: Callable[[str], Column]) -> Column:
        return sqrt(sum(F.pow(component(axis), 2) for axis in _XYZ))

    def offset(corner: str, other_corner: str, axis: str) -> Column:
        return col(f"box.{corner}.{axis}") - col(f"other_box.{other_corner}.{axis}")

    min_distance = norm(
        lambda axis: greatest(
            offset("low", "high", axis), -offset("high", "low", axis), lit(0)
        )
    )
    point_distance = norm(lambda axis: offset("point", "point", axis))
    linked = (point_distance <= _SCALED_RADIUS + _ROUNDING_TOLERANCE).alias("linked")
    return pairs.where(min_distance <= _SCALED_RADIUS).select(
        *_LINK_COLUMNS, "cube", "other_cube", linked
    )


def _subdivide_cube_pairs(
    unresolved: DataFrame, points: DataFrame, resolution: int
) -> DataFrame:
    """Replace each pair of cubes with all pairs of their non-empty subcubes."""
    pairs = unresolved.select(*_LINK_COLUMNS, "cube", "other_cube").toDF(
        *_LINK_COLUMNS, "whole", "other_whole"
    )
    parents = pairs.select(
        explode(array("whole", "other_whole")).alias("whole")
    ).distinct()
    subcubes = checkpoint(
        points.groupBy(
            _cube_key(resolution).alias("whole"), _cube_key(resolution * _DIVISIONS)
        )
        .agg(_bounding_box())
        .join(parents, "whole", "left_semi")
    )
    return pairs.join(subcubes, "whole").join(
        _add_other_prefix(subcubes), "other_whole"
    )
