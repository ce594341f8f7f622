"""Compute the connected components of a graph given as a DataFrame of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from pinfold.operators.keyed import join_summary
from pinfold.sources.storage import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column ``edges`` to the smallest node in its component.

    That smallest node, the ``root``, has no row of its own. Alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    which shorten long paths geometrically. Neighbours are aggregated to their minimum and never
    collected, so there is no limit on node degree.
    """
    endpoints = edges.columns
    links = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    links = checkpoint(links.where(col("node") != col("root")).distinct())
    while not _is_star_forest(links):
        links = checkpoint(_small_star(_large_star(links)))
    return links


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(links).withColumnRenamed("node", "root")
    joined = join_summary(links, min_neighbours, "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to the smallest of them."""
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        join_summary(links, _find_min_neighbours(links), "node")
        .select(new_node.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that links to a smaller node has degree one."""
    endpoints = links.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("links"), F.min("side").alias("side")
    )
    return degrees.where((col("side") == 0) & (col("links") > 1)).isEmpty()
