"""Language identification with a small byte-level convolutional network.

A text's words are split into fixed-length windows. Filters of several widths are convolved over
each window's byte embeddings, then max-pooled and fed to a softmax. Window predictions are
weighted by letter count. An extra "other" class is trained on text with randomly substituted
letters, so gibberish and unknown scripts score low for every known language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from pinfold.llm.frames import CHUNK_BYTES, map_text_chunks, sanitize_text
from pinfold.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from pinfold.llm.sampling import sample_balanced_classes, sample_excerpt
from pinfold.llm.words import LETTER, classify_bytes, split_long_text

UNDETERMINED = "und"

# This byte never occurs in valid UTF-8.
_PADDING = 0xFF
_WINDOWS_PER_BATCH = 32
_OTHER_TEXT_SHARE = 0.1


@dataclass(frozen=True)
class LanguageSettings:
    """Network architecture and training hyperparameters.

    Training uses one excerpt of ``excerpt_chars`` characters from each of at most
    ``max_documents`` distinct texts, balanced across languages.
    """

    window_bytes: int = 128
    filter_widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    embedding_size: int = 8
    max_documents: int = 8000
    excerpt_chars: int = 768
    steps: int = 800
    batch_windows: int = 64
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class ByteNetwork:
    """Learned weights. Each column of ``filters`` is one filter, zero-padded beyond its width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        _, _, activations = self._convolve(windows)
        return self._classify(activations.max(axis=0))[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, keyed by weight name."""
        spans, patches, activations = self._convolve(windows)
        max_idx = activations.argmax(axis=0)
        window_idx = np.arange(len(windows))
        pooled, grad_logits = self._classify(activations.max(axis=0))
        grad_logits[window_idx, labels] -= 1
        grad_logits /= len(windows)
        # Max pooling propagates a filter's gradient only to the position of its largest activation.
        grad_pooled = (grad_logits @ self.output.T) * (pooled > 0)
        grad_patches = grad_pooled[:, :, None] * self.filters.T
        grad_embedding = np.zeros_like(self.embedding)
        argmax_bytes = spans[max_idx, window_idx[:, None]].ravel()
        np.add.at(
            grad_embedding, argmax_bytes, grad_patches.reshape(len(argmax_bytes), -1)
        )
        return {
            "embedding": grad_embedding,
            "filters": np.einsum(
                "wfi,wf->if", patches[max_idx, window_idx[:, None]], grad_pooled
            ),
            "filter_bias": grad_pooled.sum(axis=0),
            "output": pooled.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return byte spans, their embeddings and filter activations, by position and window."""
        width = len(self.filters) // self.embedding.shape[1]
        padded = np.full(
            (windows.shape[1] + width - 1, len(windows)), _PADDING, np.intp
        )
        padded[: windows.shape[1]] = windows.T
        spans = sliding_window_view(padded, width, axis=0)
        patches = self.embedding.take(spans, axis=0).reshape(*spans.shape[:2], -1)
        activations = patches.reshape(-1, len(self.filters)) @ self.filters
        return spans, patches, activations.reshape(*spans.shape[:2], -1)

    def _classify(self, max_activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(max_activations + self.filter_bias, 0)
        logits = pooled @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one class per language and a final class for all other text."""

    languages: tuple[str, ...]
    network: ByteNetwork
    window_bytes: int

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``language``, ``score`` and ``known_share``."""
        scores = sum(map(self._tally, split_long_text(texts, CHUNK_BYTES)))
        letter_counts = scores.sum(axis=1)
        known_scores = scores[:, :-1]
        predictions = np.where(
            letter_counts > 0, known_scores.argmax(axis=1), len(self.languages)
        )
        names = pa.array([*self.languages, UNDETERMINED]).take(predictions)
        probabilities = (
            known_scores / np.where(letter_counts > 0, letter_counts, 1)[:, None]
        )
        fields = [names, probabilities.max(axis=1), probabilities.sum(axis=1)]
        return pa.StructArray.from_arrays(fields, ["language", "score", "known_share"])

    def _tally(self, texts: pa.Array) -> np.ndarray:
        """Sum window probabilities per text and class, weighted by each window's letter count."""
        text_bytes = _extract_letter_bytes(texts)
        window_size = self.window_bytes
        window_offsets = lengths_to_offsets(-(-text_bytes.lengths // window_size))
        positions = concat_ranges(window_offsets[:-1] * window_size, text_bytes.lengths)
        windows = np.full((window_offsets[-1], window_size), _PADDING, np.uint8)
        windows.ravel()[positions] = text_bytes.values

        scores = np.empty((len(windows), len(self.languages) + 1))
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            scores[batch] = self.network.probabilities(windows[batch])
        scores *= np.count_nonzero(_is_letter(windows), axis=1)[:, None]
        return Ragged(scores, window_offsets).reduce(np.add)


def train_language_model(
    documents: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train a language classifier on a bounded sample of the documents.

    Rows with a null language or no letters are ignored, and texts are deduplicated. If no rows
    remain, the model's only language is ``und``.
    """
    text = sanitize_text(text_column)
    labelled_df = documents.where(
        col(language_column).isNotNull() & text.rlike(r"\p{L}")
    ).select(
        col(language_column).cast("string").alias("label"),
        sample_excerpt(text, settings.excerpt_chars).alias("text"),
        xxhash64(text_column).alias("draw"),
    )
    sample = sample_balanced_classes(labelled_df, settings.max_documents).collect()
    names = [row.label for row in sample] or [UNDETERMINED]
    languages, labels = np.unique(np.array(names, object), return_inverse=True)
    excerpts = _extract_letter_bytes(
        pa.array([row.text for row in sample], pa.string())
    )
    network = _fit(excerpts, labels, settings)
    return LanguageModel(tuple(languages), network, settings.window_bytes)


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct with the full text's predicted ``language`` and its probability, ``score``.

    ``known_share`` is the total probability of all the model's languages. A text that is null or
    has no letters returns ``und`` with zero scores. Ties go to the first language by name.
    """
    result_type = "struct<language: string, score: double, known_share: double>"
    return map_text_chunks(text, model.identify, result_type)


def filter_known_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_share: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose ``known_share`` exceeds ``min_share``, unchanged.

    Texts that mix known languages are kept. Texts with no letters are always dropped.
    """
    return documents.where(
        identify_language(text_column, model)["known_share"] > min_share
    )


def _extract_letter_bytes(texts: pa.Array) -> Ragged:
    """Return lowercased letter bytes, collapsing the non-letters after each word to one space."""
    text_bytes = Ragged.of_bytes(pc.utf8_lower(texts))
    is_letter = classify_bytes(text_bytes.values) == LETTER
    follows_letter = np.concatenate([[False], is_letter])
    follows_letter[text_bytes.starts] = False
    normalized = text_bytes.holding(np.where(is_letter, text_bytes.values, ord(" ")))
    return normalized.where(is_letter | follows_letter[:-1])


def _is_letter(windows: np.ndarray) -> np.ndarray:
    return (windows != ord(" ")) & (windows != _PADDING)


def _fit(
    excerpts: Ragged, labels: np.ndarray, settings: LanguageSettings
) -> ByteNetwork:
    """Train with Adam on random windows, sampling all languages with equal probability."""
    rng = np.random.default_rng(settings.seed)
    class_sizes = np.bincount(labels)
    other_label = len(class_sizes)
    fan_in = (
        np.repeat(settings.filter_widths, settings.filters_per_width)
        * settings.embedding_size
    )
    filter_mask = np.arange(fan_in.max())[:, None] < fan_in
    initial_weights = {
        "embedding": rng.normal(size=(256, settings.embedding_size)) / 2,
        "filters": rng.normal(size=filter_mask.shape) * filter_mask / np.sqrt(fan_in),
        "filter_bias": np.zeros(len(fan_in)),
        "output": rng.normal(size=(len(fan_in), other_label + 1)) / len(fan_in),
        "output_bias": np.zeros(other_label + 1),
    }
    weights = {
        name: values.astype(np.float32) for name, values in initial_weights.items()
    }
    network = ByteNetwork(**weights)
    if not len(excerpts):
        network.output_bias[other_label] = -np.inf
        return network

    sample_probs = 1 / (class_sizes[labels] * len(class_sizes))
    batches = rng.choice(
        len(labels), (settings.steps, settings.batch_windows), p=sample_probs
    )
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step, batch in enumerate(batches, 1):
        windows = _sample_windows(excerpts, batch, settings.window_bytes, rng)
        is_other = rng.random(len(batch)) < _OTHER_TEXT_SHARE
        windows[is_other] = _randomize_letters(windows[is_other], rng)
        gradients = network.gradients(
            windows, np.where(is_other, other_label, labels[batch])
        )
        gradients["filters"] *= filter_mask
        step_size = settings.learning_rate * (1 - (step - 1) / settings.steps)
        step_size *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for name, gradient in gradients.items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-7)
            )
    return network


def _sample_windows(
    excerpts: Ragged, indices: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample one window per selected excerpt. Most are partly padded, to mimic short texts."""
    excerpt_lengths = excerpts.lengths[indices]
    lengths = np.minimum(
        np.ceil(size * 16 ** -rng.random(len(indices))).astype(int), excerpt_lengths
    )
    starts = excerpts.starts[indices] + rng.integers(excerpt_lengths - lengths + 1)
    windows = np.full((len(indices), size), _PADDING, np.uint8)
    windows[np.arange(size) < lengths[:, None]] = excerpts.values[
        concat_ranges(starts, lengths)
    ]
    return windows


def _randomize_letters(windows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Map each window's letters to random bytes from either a-z or the non-ASCII range."""
    byte_ranges = np.array([[ord("a"), ord("z") + 1], [0x80, 0xF0]])
    low, high = byte_ranges[rng.integers(2, size=len(windows))].T
    substitutions = rng.integers(low, high, (256, len(windows))).T
    return np.where(
        _is_letter(windows), np.take_along_axis(substitutions, windows, axis=1), windows
    )
