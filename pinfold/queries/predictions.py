"""Queries that train a model and apply it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pinfold.functions.times import start_of_day
from pinfold.models import conversion, recommendations, regions
from pinfold.schemas import AXES, HISTORY, VALID
from pinfold.sources.tables import read_table

CONVERSION_CUTOFF = date(2024, 1, 1)
RECOMMENDATION_CUTOFF = date(2025, 1, 1)


def wishlist_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the wishlist entries that were open at the start of 2024.

    Each row has the predicted probability of becoming a favourite and the actual outcome.
    """
    history = read_table(spark, data_dir, HISTORY)
    scores = conversion.score_wishes(history, CONVERSION_CUTOFF)
    return conversion.with_outcome(scores, history, start_of_day(CONVERSION_CUTOFF))


def recommend_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new places per owner as of the start of 2025, flagging those later saved."""
    history = read_table(spark, data_dir, HISTORY)
    recommended = recommendations.recommend(history, RECOMMENDATION_CUTOFF)
    return recommendations.with_hits(recommended, history, RECOMMENDATION_CUTOFF)


def place_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the published places with valid coordinates into sixteen regions."""
    return regions.assign_regions(read_table(spark, data_dir, VALID)).drop(
        "name", *AXES
    )
