"""Recommend places using communities of places that owners save together.

A place with coordinates belongs to the community of its map area. Any other place is assigned to
the community it co-occurs with most. The score is the owner's affinity (the share of their places
in the community) times the place's popularity (its share of the community's saves). A global
community contains every place, so owners with niche preferences still get recommendations.

If an owner has k places in a community, their top n new ones are among its k + n most saved. This
gives the exact top recommendations without a pairwise comparison of owners or places.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from pinfold.functions.geo import has_valid_coordinates
from pinfold.functions.times import start_of_day
from pinfold.operators.keyed import count_by, descending_key, first_by, join_summary
from pinfold.operators.ordered import OrderedGroups, row_number
from pinfold.schemas import AXES, PLACE
from pinfold.session import shuffle_partitions
from pinfold.sources.storage import checkpoint

AREA_DEGREES = 0.25

_GLOBAL_COMMUNITY = 0
# Keeps a place from looking popular just because its community is tiny.
_PRIOR_SAVES = 20
_RANKS_PER_ROW = 4096


def recommend(history: DataFrame, cutoff: date, count: int = 10) -> DataFrame:
    """Recommend each owner ``count`` places that only other owners had saved before ``cutoff``."""
    area = xxhash64(*[floor(col(axis) / AREA_DEGREES) for axis in AXES])
    owner_places = checkpoint(
        history.where(col("created_at") < start_of_day(cutoff))
        .groupBy(*PLACE)
        .agg(F.min(when(has_valid_coordinates(), area)).alias("area"))
    )
    communities = explode(array_compact(array("community", lit(_GLOBAL_COMMUNITY))))
    saves = checkpoint(
        join_summary(
            owner_places, _assign_communities(owner_places), "cid", "left"
        ).select(*PLACE, communities.alias("community"))
    )
    rank_window = Window.partitionBy("owner_id").orderBy(desc("score"), "cid")
    return (
        _generate_candidates(saves, count)
        .groupBy(*PLACE)
        .agg(F.max("score").alias("score"))
        .join(owner_places, PLACE, "left_anti")
        .select(
            "owner_id", F.row_number().over(rank_window).alias("suggestion_no"), "cid"
        )
        .where(col("suggestion_no") <= count)
    )


def with_hits(suggestions: DataFrame, history: DataFrame, cutoff: date) -> DataFrame:
    """Add ``is_hit``: whether the place is in the owner's history at or after ``cutoff``."""
    holdout = (
        history.where(col("created_at") >= start_of_day(cutoff))
        .select(*PLACE)
        .distinct()
    )
    joined = suggestions.join(holdout.withColumn("is_hit", lit(True)), PLACE, "left")
    return joined.fillna(False, ["is_hit"]).select(*suggestions.columns, "is_hit")


def _assign_communities(owner_places: DataFrame) -> DataFrame:
    """Assign each cid to a community by a plurality vote of the owners who saved it.

    Each owner votes for the area of their coordinates for the place. Owners without coordinates
    vote for their most frequent area, and decide the result only when no owner has coordinates.
    """
    home_areas = (
        owner_places.dropna(subset=["area"])
        .groupBy("owner_id", "area")
        .count()
        .groupBy("owner_id")
        .agg(first_by([descending_key("count"), "area"])["area"].alias("home_area"))
    )
    top_voted = first_by(
        [descending_key("sightings"), descending_key("votes"), "community"]
    )
    return (
        join_summary(owner_places, home_areas, "owner_id")
        .groupBy("cid", coalesce("area", "home_area").alias("community"))
        .agg(F.count("area").alias("sightings"), F.count("*").alias("votes"))
        .groupBy("cid")
        .agg(top_voted["community"].alias("community"))
    )


def _generate_candidates(saves: DataFrame, count: int) -> DataFrame:
    """Return scored candidates that include each owner's top ``count`` new places."""
    popularity = checkpoint(count_by(saves, ["community", "cid"], "holders"))
    rankings = OrderedGroups.of(
        popularity, ["community"], [descending_key("holders"), "cid"]
    )
    totals = popularity.groupBy("community").agg(
        F.sum("holders").alias("saves"), F.count("*").alias("places")
    )
    affinities = count_by(saves, ["owner_id", "community"], "held")
    max_rank = least(col("held") + count, col("places"))
    last_rank = least(col("first_rank") + _RANKS_PER_ROW - 1, max_rank)
    score = col("held") * (col("holders") / (col("saves") + _PRIOR_SAVES))
    # Explode the ranks in two steps to spread very large owners across tasks and avoid skew.
    # Spark cannot estimate the exploded row count, so force a sort-merge join over a broadcast.
    return (
        join_summary(affinities, totals, "community")
        .withColumn(
            "first_rank", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW)))
        )
        .repartition(
            shuffle_partitions(saves.sparkSession),
            "owner_id",
            "community",
            "first_rank",
        )
        .withColumn("rank", explode(sequence("first_rank", last_rank)))
        .join(
            rankings.scan(rank=row_number()).to_frame().hint("merge"),
            ["community", "rank"],
        )
        .select(*PLACE, score.alias("score"))
    )
