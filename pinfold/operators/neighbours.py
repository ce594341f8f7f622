"""K-nearest-neighbour search over each owner's places, without comparing all pairs.

Places with identical coordinates are grouped into one *location*. Adjacent locations on a Z-order
curve give an upper bound on each location's search radius, and a grid join with cells sized to that
radius finds all candidates within it. The curve and grid use 3D Cartesian coordinates, so there is
no discontinuity at the antimeridian or the poles.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    conv,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
)

from pinfold.functions.geo import (
    EARTH_RADIUS_M,
    distance_m,
    has_valid_coordinates,
    unit_vector,
)
from pinfold.functions.lists import list_priority
from pinfold.operators.keyed import deduplicate_by_key, join_summary
from pinfold.operators.ordered import OrderedGroups
from pinfold.schemas import AXES, LISTED_PLACE, PLACE
from pinfold.sources.storage import checkpoint

_LOCATION_KEY = ["owner_id", *AXES]
# The Earth fits in a bounding cube with edges of 2**24 metres.
_WORLD_BITS = 24


def find_nearest_places(valid: DataFrame, count: int = 5) -> DataFrame:
    """Return each place's ``count`` nearest neighbours with the same owner, at any distance.

    Only places with valid coordinates are considered. A place on several lists uses the coordinates
    from its highest-priority list. Neighbours are ranked by distance in whole metres, then by cid.
    """
    priority = list_priority(col("type")).alias("priority")
    listed_places = valid.where(has_valid_coordinates()).select(
        *LISTED_PLACE, *AXES, priority
    )
    places = checkpoint(deduplicate_by_key(listed_places, PLACE, ["priority", "type"]))
    # Places at one location share a candidate list. Keep one extra, as each excludes itself.
    num_candidates = count + 1
    locations = checkpoint(
        _top_n_per_key(places, _LOCATION_KEY, ["cid", "type"], num_candidates)
    )
    nearest = _top_n_per_key(
        _join_within_radius(checkpoint(_with_search_radius(locations, num_candidates))),
        _LOCATION_KEY,
        ["whole_metres", "neighbour_cid", "neighbour_type", "distance_m"],
        num_candidates,
    )
    neighbours = F.filter(
        "firsts", lambda candidate: candidate["neighbour_cid"] != col("cid")
    )
    ranked_neighbours = posexplode(F.slice(neighbours, 1, count)).alias(
        "offset", "other"
    )
    return (
        join_summary(places, nearest, _LOCATION_KEY)
        .select(*PLACE, ranked_neighbours)
        .select(*PLACE, (col("offset") + 1).alias("neighbour_no"), "other.*")
        .drop("whole_metres")
    )


def _top_n_per_key(
    df: DataFrame, key: list[str], order: list[str], n: int
) -> DataFrame:
    """Collect the ``order`` columns of each key's top ``n`` rows into ``firsts``.

    Each task retains at most ``n`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    top_n = df.withColumn("number", row_number).where(col("number") <= n)
    return top_n.groupBy(*key).agg(
        sort_array(collect_list(struct(*order))).alias("firsts")
    )


def _cartesian_coordinates() -> list[Column]:
    """Return x, y and z in metres, measured from a corner of the bounding cube."""
    return [(axis + 1) * EARTH_RADIUS_M for axis in unit_vector()]


def _z_order() -> list[Column]:
    """Return Z-order sort keys that interleave the bits of x, y and z at millimetre scale."""

    def interleave_bits(shift: int) -> Column:
        chunks = [
            shiftright(floor(axis * 256), shift).bitwiseAND(0xFFFF)
            for axis in _cartesian_coordinates()
        ]
        # Parsing binary digits as octal spaces them three bits apart.
        x, y, z = (conv(F.bin(chunk), 8, 10).cast("long") for chunk in chunks)
        return (4 * x + 2 * y + z).alias(f"bits_from_{shift}")

    return [interleave_bits(16), interleave_bits(0)]


def _with_search_radius(locations: DataFrame, k: int) -> DataFrame:
    """Add a search ``radius`` covering ``k`` places plus ties, and the matching grid ``level``."""
    origin = struct(*AXES, size("firsts").alias("places"))
    z_ordered = OrderedGroups.of(locations, ["owner_id"], [*_z_order(), *AXES])
    adjacent = collect_list(origin).over(z_ordered.slice_window().rowsBetween(-k, k))
    distances = transform(
        "beside", lambda other: array_repeat(distance_m(origin, other), other["places"])
    )
    kth_distance = get(sort_array(flatten(distances)), k - 1)
    radius = coalesce(floor(kth_distance + 0.5) + 0.501, lit(4 * EARTH_RADIUS_M))
    level = least(ceil(log2(2 * col("radius"))), lit(_WORLD_BITS)).cast("int")
    return (
        z_ordered.rows.withColumn("beside", adjacent)
        .select(*locations.columns, radius.alias("radius"))
        .withColumn("level", level)
    )


def _join_within_radius(locations: DataFrame) -> DataFrame:
    """Join each location to the top places of every location in its radius, including itself."""

    def cell_index(metres: Column) -> Column:
        clamped = least(greatest(floor(metres), lit(0)), lit(2**_WORLD_BITS - 1))
        return floor(clamped / F.pow(lit(2), "level"))

    levels = locations.groupBy("owner_id").agg(collect_set("level").alias("levels"))
    candidates = (
        join_summary(locations.drop("level"), levels, "owner_id")
        .withColumn("level", explode("levels"))
        .withColumns(
            {
                name: cell_index(axis)
                for name, axis in zip("xyz", _cartesian_coordinates())
            }
        )
        .select("owner_id", "level", *"xyz", struct(*AXES).alias("there"), "firsts")
    )
    queries = locations.drop("firsts")
    radius = col("radius")
    for name, axis in zip("xyz", _cartesian_coordinates()):
        overlapping_cells = sequence(
            cell_index(axis - radius), cell_index(axis + radius)
        )
        queries = queries.withColumn(name, explode(overlapping_cells))
    # Force a sort-merge join: Spark estimates sizes before the explodes and would pick a broadcast.
    return (
        queries.join(candidates.hint("merge"), ["owner_id", "level", *"xyz"])
        .withColumn("distance_m", distance_m(struct(*AXES), col("there")))
        .where(col("distance_m") <= radius)
        .select(
            *_LOCATION_KEY,
            "distance_m",
            inline("firsts").alias("neighbour_cid", "neighbour_type"),
        )
        .withColumn("whole_metres", floor(col("distance_m") + 0.5))
    )
