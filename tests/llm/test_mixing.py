from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from pinfold.llm import balancing, mixing, queries
from pinfold.llm.mixing import MixSettings
from tests.helpers import assert_same_rows, as_tuples
from tests.llm.samples import (
    documents,
    tokenize_on_whitespace,
    generate_text,
    with_clashing_columns,
)

CELLS_SCHEMA = "group long, features array<double>, size long"
TARGETS_SCHEMA = "group long, target double"


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    """Compute reference targets, capping each at 3x its source size and redistributing the excess."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining, total_weight = sum(sizes.values()) - sum(capped.values()), sum(
            map(weights.get, uncapped)
        )
        targets = {
            source: remaining * weights[source] / total_weight for source in uncapped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_weights_follow_code_point_order_and_excess_is_redistributed(spark):
    sizes = {"": 1, "Z": 400, "a": 9000, "é": 0, "￿": 700, "😀": 300, None: 5000}
    sources_df = spark.createDataFrame(
        reversed(sizes.items()), "source string, source_size long"
    )
    targets_df = mixing.with_capped_targets(
        mixing.assign_round_robin_weights(sources_df, (5, 2, 1))
    )
    expected = compute_expected_targets(sizes, dict(zip(sizes, [5, 2, 1] * 3)))
    assert dict(as_tuples(targets_df.select("source", "target"))) == pytest.approx(
        expected
    )


def test_sampling_rates_satisfy_constraints_and_are_capped_exponential_tilts(spark):
    rng = np.random.default_rng(0)
    groups = rng.integers(3, size=300)
    sizes = rng.integers(1, 100, 300)
    features = rng.normal(size=(300, 2)) - [0.4, -0.2]
    cells_df = spark.createDataFrame(
        zip(groups.tolist(), features.tolist(), sizes.tolist()), CELLS_SCHEMA
    )
    target_sizes = np.bincount(groups, sizes) * [0.2, 1.0, 2.2]
    targets_df = spark.createDataFrame(enumerate(target_sizes.tolist()), TARGETS_SCHEMA)
    balanced = balancing.solve_sampling_rates(
        cells_df.coalesce(1).cache(), targets_df, 2, 3, 1e-5
    ).collect()
    groups, features, sizes, rates = map(np.array, zip(*balanced))

    assert np.bincount(groups, sizes * rates) == pytest.approx(target_sizes, rel=1e-5)
    assert np.average(features, axis=0, weights=sizes * rates) == pytest.approx(
        [0, 0], abs=1e-5
    )
    design_matrix = np.column_stack([np.eye(3)[groups], features])
    is_uncapped = rates < 3
    tilt = (
        design_matrix
        @ np.linalg.lstsq(design_matrix[is_uncapped], np.log(rates[is_uncapped]))[0]
    )
    assert not is_uncapped.all() and rates == pytest.approx(np.minimum(np.exp(tilt), 3))


def test_infeasible_constraints_raise_error(spark, monkeypatch):
    monkeypatch.setattr(balancing, "_MAX_ITERATIONS", 3)
    cells_df = (
        spark.createDataFrame([(0, [1.0], 5), (0, [2.0], 5)], CELLS_SCHEMA)
        .coalesce(1)
        .cache()
    )
    with pytest.raises(ValueError, match="cannot be met"):
        balancing.solve_sampling_rates(
            cells_df, spark.createDataFrame([(0, 10.0)], TARGETS_SCHEMA), 1, 3, 1e-6
        )


def test_mix_satisfies_mean_score_constraint(spark):
    scored_df = spark.range(20_000).select(
        col("id").alias("doc_id"),
        (col("id") % 2).alias("source"),
        (col("id") / 20_000).alias("score"),
    )
    targets_df = spark.createDataFrame(
        [(0, 4000.0), (1, 12_000.0)], "source long, target double"
    )
    settings = MixSettings(means=[(col("score"), 0.65)], tolerance=1e-3)
    mix_pdf = mixing.mix_documents(scored_df, targets_df, lit(1), settings).toPandas()
    assert dict(mix_pdf["source"].value_counts()) == pytest.approx(
        {0: 4000, 1: 12_000}, rel=0.04
    )
    assert mix_pdf["score"].mean() == pytest.approx(0.65, abs=0.01)


def test_mixing_handles_edge_case_rows(spark):
    rows = [(doc_id, "w " * 10, None, None) for doc_id in range(100)]
    rows += [
        (None, "no id", None, "full"),
        (200, generate_text(0, 300_000), None, "full"),
    ]
    rows += [(201, "twice", None, "full")] * 2
    rows += [(202, None, None, "full"), (203, "", None, "void")]
    rows += [(204, "unlisted", None, "other"), (205, "unwanted", None, "zero")]
    docs_df = with_clashing_columns(documents(spark, rows))
    target_rows = [
        (None, 1370.0),
        ("full", 1e9),
        ("zero", 0.0),
        ("void", None),
        ("absent", 5.0),
    ]
    targets_df = spark.createDataFrame(target_rows, "source string, target double")
    mix_df = mixing.mix_documents(docs_df, targets_df, mixing.word_count("text"))
    assert mix_df.dtypes == docs_df.dtypes
    copies = Counter(doc_id for (doc_id,) in as_tuples(mix_df.select("doc_id")))
    assert Counter(copies.pop(doc_id) for doc_id in range(100)) == {1: 63, 2: 37}
    assert copies == {None: 3, 200: 3, 201: 6, 202: 3}


def test_source_mix_query_meets_targets_within_half_a_document(
    spark, corpus_dir, corpus_rows
):
    mix_df = queries.source_mix(spark, corpus_dir)
    mix_pdf = mix_df.toPandas()
    sizes = {
        doc_id: len(tokenize_on_whitespace(row["text"]))
        for doc_id, row in corpus_rows.items()
    }
    assert dict(zip(mix_pdf["doc_id"], mix_pdf["size"])) == sizes and len(
        mix_pdf
    ) == len(sizes)
    assert mix_pdf["copies"].between(0, 3).all()
    totals = mix_pdf.groupby("source")["size"].sum().to_dict()
    targets = compute_expected_targets(
        totals, dict(zip(sorted(totals), [5, 2, 1] * len(totals)))
    )
    for source, rows in mix_pdf.groupby("source"):
        assert set(rows["source_size"]) == {totals[source]}
        assert rows["target"].to_numpy() == pytest.approx(targets[source])
        assert abs(rows["taken"].sum() - targets[source]) <= rows["size"].max() / 2 + 1
    assert_same_rows(queries.source_mix(spark, corpus_dir), mix_df)
