"""Tests for the language identification and quality classifiers."""

import zlib
from dataclasses import fields

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when, xxhash64

from pinfold.llm import queries
from pinfold.llm.language import (
    ByteNetwork,
    LanguageSettings,
    identify_language,
    filter_known_languages,
    train_language_model,
)
from pinfold.llm.quality import QualitySettings, quality_score, train_quality_model
from pinfold.llm.sampling import sample_balanced_classes
from tests.helpers import assert_same_rows
from tests.llm.samples import (
    SYLLABLES,
    documents,
    evaluate,
    generate_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(seed: int, num_words: int) -> str:
    return generate_text(seed, num_words).upper().replace(" ", "!! ")


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    label = when(col("id") < 50, "rare").otherwise("common")
    df = spark.range(30_000).select(label.alias("label"), xxhash64("id").alias("draw"))
    sample_df = sample_balanced_classes(df, 600)
    class_counts = dict(sample_df.groupBy("label").count().collect())
    assert class_counts["rare"] == 50 and 220 < class_counts["common"] < 380
    assert_same_rows(
        sample_balanced_classes(df.union(df).repartition(5), 600), sample_df
    )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [(256, 3), (6, 5), (5,), (5, 4), (4,)]
    network = ByteNetwork(*[rng.normal(size=shape) / 2 for shape in shapes])
    windows = rng.integers(256, size=(7, 12), dtype=np.uint8)
    classes = rng.integers(4, size=7)

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(7), classes]).mean()

    gradients = network.gradients(windows, classes)
    for field in fields(network):
        weights = getattr(network, field.name)
        base_loss = compute_loss()
        delta = rng.normal(size=weights.shape) * 1e-7
        weights += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradients[field.name] * delta).sum(), rel=1e-3
        )


def test_language_id_handles_edge_cases_mixed_languages_and_long_texts(spark):
    rows = [
        (None, generate_text(n, 40, lang), lang)
        for lang in SYLLABLES
        for n in range(30)
    ] * 2
    rows += [(1, None, "xx"), (2, "12 34", "xx"), (3, "unlabelled", None)]
    training_df = with_clashing_columns(documents(spark, rows))
    model = train_language_model(training_df, LanguageSettings(steps=300))
    assert model.languages == ("de", "en", "fr", "ru")

    mostly_french = (
        f"{generate_text(99, 50_000, 'de')} {generate_text(99, 90_000, 'fr')}"
    )
    texts = [
        None,
        "",
        "1 + 2 — 3 😀",
        generate_text(99, 4, "ru").upper(),
        mostly_french,
    ]
    texts.append(f"{generate_text(99, 12)} {'0123456789 ' * 500}")
    texts += ["xqjw pbdf kvxo jjbq wpfd " * 9, "これは日本語で書かれた文章です。" * 9]
    predictions = evaluate(spark, texts, identify_language("text", model))
    assert [row.language for row in predictions[:6]] == [
        "und",
        "und",
        "und",
        "ru",
        "fr",
        "en",
    ]
    assert [row.score for row in predictions] == pytest.approx(
        [0, 0, 0, 1, 0.6, 1, 0, 0], abs=0.1
    )
    assert {row.language for row in predictions[6:]} <= set(model.languages)
    docs_df = with_clashing_columns(documents(spark, enumerate(texts)))
    assert_same_rows(
        filter_known_languages(docs_df, model), docs_df.where("doc_id IN (3, 4, 5)")
    )


def test_language_is_undetermined_without_training_data(spark):
    model = train_language_model(documents(spark, []))
    predictions = evaluate(spark, ["words", "123"], identify_language("text", model))
    assert [tuple(row) for row in predictions] == [("und", 1.0, 1.0), ("und", 0.0, 0.0)]


def test_quality_score_handles_edge_cases_and_long_texts(spark):
    rows = [
        (n, generate_text(n, 50) if n % 3 else generate_low_quality_text(n, 50))
        for n in range(90)
    ] * 2
    rows += [(90, None), (91, ""), (92, "unlabelled"), (None, "no id")]
    labels = [(n, int(n % 3 > 0)) for n in range(92)] * 2 + [
        (92, None),
        (None, 1),
        (999, 0),
    ]
    model = train_quality_model(
        with_clashing_columns(documents(spark, rows)),
        with_clashing_columns(spark.createDataFrame(labels, LABELS_SCHEMA)),
        QualitySettings(steps=2000),
    )
    texts = [
        None,
        "",
        " ",
        generate_text(99, 200_000),
        f"{generate_text(99, 2000)} {generate_low_quality_text(99, 200_000)}",
    ]
    null_score, *blank_scores, clean_score, noisy_score = evaluate(
        spark, texts, quality_score("text", model)
    )
    assert 0 < null_score < 1 and blank_scores == [null_score, null_score]
    assert clean_score > 0.9 and noisy_score < 0.1


def test_quality_score_is_one_half_without_labels(spark):
    model = train_quality_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert evaluate(spark, ["words", None], quality_score("text", model)) == [0.5, 0.5]
    assert evaluate(spark, [], quality_score("text", model)) == []


def test_language_model_is_accurate_on_held_out_data(spark, corpus_dir, corpus_rows):
    predictions = queries.document_languages(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(corpus_rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    is_correct = [
        row.lang_pred == corpus_rows[row.doc_id]["lang"]
        for row in predictions
        if row.held_out
    ]
    assert np.mean(is_correct) > 0.97


def test_quality_model_is_accurate_on_held_out_data(spark, data_root):
    scores = queries.quality_scores(spark, str(data_root / "sf0.1")).toPandas()
    labels = pd.read_parquet(data_root / "sf0.1" / "labels.parquet")
    positive_rates = (
        scores[scores["held_out"]].merge(labels).groupby("quality")["predicted"].mean()
    )
    assert positive_rates[1] > 0.98 and positive_rates[0] < 0.05


@pytest.mark.parametrize(
    ("query", "table", "column", "folds", "held_out"),
    [
        (queries.document_languages, "documents", "lang", 3, 1),
        (queries.quality_scores, "labels", "quality", 5, 0),
        (queries.toxicity_scores, "labels", "toxic", 5, 0),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, data_root, tmp_path, query, table, column, folds, held_out
):
    original_dir = data_root / "sf0.001"
    for name in ("documents", "labels"):
        pdf = pd.read_parquet(original_dir / f"{name}.parquet")
        if name == table:
            is_held_out = [
                zlib.crc32(b"%d" % doc_id) % folds == held_out
                for doc_id in pdf["doc_id"]
            ]
            pdf.loc[is_held_out, column] = pdf[column].value_counts().idxmin()
        pdf.to_parquet(tmp_path / f"{name}.parquet")
    assert_same_rows(query(spark, str(tmp_path)), query(spark, str(original_dir)))
