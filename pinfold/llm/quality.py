"""A fastText-style quality classifier using learned subword embeddings.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Words, bigrams
and within-word character n-grams are hashed to embeddings, mean-pooled and fed to a softmax layer.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from pinfold.llm.frames import map_text_chunks
from pinfold.llm.ragged import Ragged
from pinfold.llm.sampling import (
    sample_excerpt,
    sample_labelled_documents,
    bottom_k_sample,
)
from pinfold.llm.words import GOLDEN_RATIO_64, Words, split_long_text

_CHUNK_BYTES = 256 << 10


@dataclass(frozen=True)
class QualitySettings:
    """Model and training hyperparameters. Character n-grams have lengths 3 to ``longest_ngram``.

    Training reads one excerpt of ``excerpt_chars`` characters from each of at most
    ``max_documents`` labelled documents.
    """

    bucket_bits: int = 18
    vector_size: int = 8
    longest_ngram: int = 4
    max_documents: int = 5000
    excerpt_chars: int = 1000
    steps: int = 20_000
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """An embedding per hash bucket and a softmax layer over labels 0 and 1."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    settings: QualitySettings


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train the model with stochastic gradient descent on a bounded sample of labelled documents.

    Null ids, null labels and texts without words are ignored, and duplicate rows count once.
    With no training examples, the model scores every text 0.5.
    """
    labelled = sample_labelled_documents(
        documents, labels, label_column, settings.max_documents, id_column, text_column
    )
    excerpts = labelled.withColumn(
        "text", sample_excerpt(col("text"), settings.excerpt_chars)
    )
    sample = bottom_k_sample(excerpts, settings.max_documents).collect()
    examples = [(*_build_feature_bag(row.text, settings), row.label) for row in sample]
    return _fit([example for example in examples if len(example[0])], settings)


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Return the probability of label 1 for the full text. Null or blank text uses the bias."""
    # The logits are linear in the mean embedding, so executors need only one scalar per bucket.
    margins = model.vectors @ (model.output[:, 1] - model.output[:, 0])
    bias = float(model.bias[1] - model.bias[0])
    return map_text_chunks(
        text,
        partial(_score_texts, margins, bias, model.settings),
        "double",
        _CHUNK_BYTES,
    )


def _extract_features(texts: pa.Array, settings: QualitySettings) -> Iterator[Ragged]:
    """Yield the hash buckets of each text's features, one feature type at a time."""

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes * GOLDEN_RATIO_64 >> (64 - settings.bucket_bits)).view(np.int64)

    words = Words.between_spaces(texts).hashes()
    yield words.holding(to_buckets(words.values))
    # Hashing bigrams by difference maps all repeated-word pairs to one feature, which generalises.
    bigrams = words.holding(to_buckets(np.roll(words.values, -1) - words.values))
    yield bigrams.heads(np.maximum(words.lengths - 1, 0))

    padded_texts = pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    characters = Ragged.of_code_points(padded_texts)
    code_points = np.maximum(characters.values, ord(" "))
    in_word = code_points != ord(" ")
    ngrams = code_points[:-1].astype(np.uint64) * GOLDEN_RATIO_64 + code_points[1:]
    within_one_word = np.ones(len(ngrams), bool)
    for length in range(3, settings.longest_ngram + 1):
        ngrams = ngrams[:-1] * GOLDEN_RATIO_64 + code_points[length - 1 :]
        within_one_word = within_one_word[:-1] & in_word[length - 2 : -1]
        starts = np.flatnonzero(within_one_word)
        yield Ragged(
            to_buckets(ngrams[starts]), np.searchsorted(starts, characters.offsets)
        )


def _score_texts(
    margins: np.ndarray, bias: float, settings: QualitySettings, texts: pa.Array
) -> pa.Array:
    margin_sums = np.zeros(len(texts))
    feature_counts = np.zeros(len(texts))
    for chunk in split_long_text(texts, _CHUNK_BYTES):
        for buckets in _extract_features(chunk, settings):
            margin_sums += buckets.holding(
                margins[buckets.values].astype(float)
            ).reduce(np.add)
            feature_counts += buckets.lengths
    return pa.array(
        (1 + np.tanh((margin_sums / np.maximum(feature_counts, 1) + bias) / 2)) / 2
    )


def _build_feature_bag(
    text: str, settings: QualitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct feature buckets and their relative frequencies."""
    features = np.concatenate(
        [group.values for group in _extract_features(pa.array([text]), settings)]
    )
    buckets, counts = np.unique(features, return_counts=True)
    return buckets.astype(np.int32), (counts / max(len(features), 1)).astype(np.float32)


def _fit(
    examples: list[tuple[np.ndarray, np.ndarray, int]], settings: QualitySettings
) -> QualityModel:
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((1 << settings.bucket_bits, settings.vector_size), np.float32)
    weights = rng.normal(size=(settings.vector_size, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    order = np.resize(rng.permutation(len(examples)), settings.steps if examples else 0)
    for step, example_index in enumerate(order):
        buckets, freqs, label = examples[example_index]
        active_embeddings = embeddings.take(buckets, axis=0)
        mean_embedding = freqs @ active_embeddings
        logits = mean_embedding @ weights + bias
        exp_logits = np.exp(logits - logits.max())
        grad = exp_logits / exp_logits.sum()
        grad[label] -= 1
        grad *= settings.learning_rate * (1 - step / settings.steps)
        # Scale the update so that the change in the mean embedding is independent of feature count.
        embeddings[buckets] = active_embeddings - np.outer(
            freqs / (freqs @ freqs), weights @ grad
        )
        weights -= np.outer(mean_embedding, grad)
        bias -= grad
    return QualityModel(embeddings, weights, bias, settings)
