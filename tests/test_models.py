"""Test the ML models for holdout accuracy, data leakage and edge-case inputs."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from pinfold.functions.times import start_of_day
from pinfold.models import conversion, recommendations, regions
from pinfold.queries import predictions
from pinfold.schemas import HISTORY, VALID
from pinfold.sources.tables import read_table
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    NAN,
    assert_same_rows,
    make_df,
    run_duckdb_sql,
    read_stored_rows,
    as_tuples,
    write_tables,
)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.1")
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=4)
    )


def test_conversion_scores_rank_future_favourites_higher(spark, data_dir):
    cutoff = start_of_day(predictions.CONVERSION_CUTOFF)
    labels_sql = f"""
        SELECT owner_id, cid, bool_or(type = 'favourite') FROM extracted_places GROUP BY ALL
        HAVING bool_or(type = 'wishlist' AND created_at < {cutoff})
            AND NOT bool_or(type = 'favourite' AND created_at < {cutoff})"""
    scored = predictions.wishlist_conversion_model(spark, data_dir).toArrow()
    assert_same_rows(scored.drop_columns("score"), run_duckdb_sql(data_dir, labels_sql))

    scores = scored["score"].to_pandas()
    labels = scored["became_favourite"].to_pandas()
    assert scores.between(0, 1).all()
    positives = labels.sum()
    negatives = (~labels).sum()
    if min(positives, negatives) >= 500:
        roc_auc = (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives
        assert roc_auc >= 0.65


def test_post_cutoff_rows_do_not_leak_into_scores_or_recommendations(spark, data_root):
    cutoff = date(2024, 6, 1)
    history_df = read_table(spark, str(data_root / "sf0.01"), HISTORY)
    is_holdout = col("created_at") >= start_of_day(cutoff)
    overrides = {"type": "favourite", "cid": "1", "name": "Bakery", "latitude": 1.0}
    modified_df = history_df.withColumns(
        {
            name: when(is_holdout, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )
    for model in (conversion.score_wishes, recommendations.recommend):
        assert_same_rows(model(modified_df, cutoff), model(history_df, cutoff))


def test_scores_wishlist_items_without_training_data(spark):
    before_cutoff = start_of_day(date(2024, 1, 1)) - 1
    history_df = make_df(
        spark, HISTORY, [(1, "a", "wishlist", None, None, None, before_cutoff, 1)]
    )
    [(_, _, score)] = as_tuples(conversion.score_wishes(history_df, date(2024, 1, 1)))
    assert 0 < score < 1


def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    spark, data_dir
):
    seen_by_owner, holdout = defaultdict(set), set()
    for row in read_stored_rows(data_dir, HISTORY):
        if row["created_at"] < start_of_day(predictions.RECOMMENDATION_CUTOFF):
            seen_by_owner[row["owner_id"]].add(row["cid"])
        else:
            holdout.add((row["owner_id"], row["cid"]))
    owner_counts = Counter(cid for cids in seen_by_owner.values() for cid in cids)
    popularity_ranking = sorted(owner_counts, key=lambda cid: (-owner_counts[cid], cid))

    recommended, hits = defaultdict(list), 0
    for owner, rank, cid, is_hit in sorted(
        as_tuples(predictions.recommend_places(spark, data_dir))
    ):
        recommended[owner].append(cid)
        hits += is_hit
        assert rank == len(recommended[owner]) and is_hit == ((owner, cid) in holdout)
        assert (
            owner in seen_by_owner
            and cid in owner_counts
            and cid not in seen_by_owner[owner]
        )

    baseline_hits = 0
    for owner, cids in seen_by_owner.items():
        baseline = [
            cid for cid in popularity_ranking[: len(cids) + 10] if cid not in cids
        ][:10]
        assert len(set(recommended[owner])) == len(recommended[owner]) == len(baseline)
        baseline_hits += sum((owner, cid) in holdout for cid in baseline)
    if len(seen_by_owner) >= 500:
        assert hits > 1.5 * baseline_hits


def to_unit_vectors(latitudes, longitudes) -> np.ndarray:
    lat = np.radians(latitudes)
    lon = np.radians(longitudes)
    return np.c_[np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]


def test_regions_are_compact_converged_and_assigned_by_nearest_centroid(
    spark, data_dir
):
    regions_pdf = predictions.place_regions(spark, data_dir).toPandas()
    published_rows = map(dict.values, read_stored_rows(data_dir, VALID))
    coordinates = {
        (owner, cid, list_type): (latitude, longitude)
        for owner, cid, list_type, _, latitude, longitude in published_rows
        if 0 < abs(latitude) <= 90 and 0 < abs(longitude) <= 180
    }
    keys = list(zip(regions_pdf.owner_id, regions_pdf.cid, regions_pdf.type))
    assert (
        sorted(keys) == sorted(coordinates) and regions_pdf.region.between(0, 15).all()
    )
    assert (
        len(regions_pdf[["region", "centre_latitude"]].drop_duplicates())
        == regions_pdf.region.nunique()
    )

    points = to_unit_vectors(*zip(*[coordinates[key] for key in keys]))
    centroids = to_unit_vectors(
        regions_pdf.centre_latitude, regions_pdf.centre_longitude
    )
    max_similarity = (points @ np.unique(centroids, axis=0).T).max(axis=1)
    assert (points * centroids).sum(axis=1) == pytest.approx(max_similarity, abs=1e-12)
    cost = ((points - centroids) ** 2).sum()
    assert cost <= 0.15 * ((points - points.mean(axis=0)) ** 2).sum()
    clusters = [
        points[regions_pdf.region == region] for region in regions_pdf.region.unique()
    ]
    recentred_cost = sum(
        2 * (len(cluster) - np.linalg.norm(cluster.sum(axis=0))) for cluster in clusters
    )
    assert recentred_cost >= 0.95 * cost - 1e-12


@pytest.mark.parametrize("longitudes", [[NAN], [5.0, 5.0], [180.0, -180.0]])
def test_single_location_yields_at_most_one_region(spark, longitudes):
    rows = [
        (owner, "a", "saved", "A", 10.0, longitude)
        for owner, longitude in enumerate(longitudes)
    ]
    assignments = as_tuples(
        regions.assign_regions(make_df(spark, VALID, rows)).select("region")
    )
    assert len(assignments) == 2 * (len(rows) - 1) and len(set(assignments)) <= 1
