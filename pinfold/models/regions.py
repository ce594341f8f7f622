"""Cluster places into geographic regions, for splitting large lists into map layers."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from pinfold.functions.geo import has_valid_coordinates, unit_vector
from pinfold.schemas import AXES
from pinfold.sources.storage import checkpoint

_MAX_ITERATIONS = 100
# In cosine distance: training converges once no centre moves by more than about a metre.
_TOLERANCE = 1e-14


def assign_regions(
    places: DataFrame, num_regions: int = 16, seed: int = 0
) -> DataFrame:
    """Add a ``region`` and its centre to each place with valid coordinates; drop the others.

    Uses spherical k-means. Duplicate coordinates are aggregated into one weighted training point.
    """
    features = array_to_vector(array(*unit_vector())).alias("features")
    located = places.where(has_valid_coordinates())
    points = checkpoint(located.groupBy(*AXES).count().select(features, "count"))
    if points.isEmpty():
        assigned, centres = located.withColumn("region", lit(0)), [(1.0, 0.0, 0.0)]
    else:
        model = KMeans(
            k=num_regions,
            distanceMeasure="cosine",
            weightCol="count",
            predictionCol="region",
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
            seed=seed,
        ).fit(points)
        assigned, centres = (
            model.transform(located.select("*", features)),
            model.clusterCenters(),
        )
    latitudes = [math.degrees(math.atan2(z, math.hypot(x, y))) for x, y, z in centres]
    longitudes = [math.degrees(math.atan2(y, x)) for x, y, _ in centres]
    region = col("region")
    return assigned.select(
        *places.columns,
        region,
        lit(latitudes)[region].alias("centre_latitude"),
        lit(longitudes)[region].alias("centre_longitude"),
    )
