"""MinHash signatures of word shingles, and near-duplicate detection with LSH banding.

Based on Broder, "On the Resemblance and Containment of Documents" (1997): under a random
permutation, the probability that two sets have the same minimum equals their Jaccard similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, length, lit, sequence, size, substring

from pinfold.functions.binding import let
from pinfold.llm.corpus import SetChunks, ShingledCorpus, hash_sets
from pinfold.llm.frames import map_text_chunks
from pinfold.llm.linking import SIGNATURE_SETS_SCHEMA, Threshold, cluster_similar_sets
from pinfold.llm.ragged import Ragged, iter_chunk_slices, mix64
from pinfold.llm.words import GOLDEN_RATIO_64, build_shingle_sets
from pinfold.operators.keyed import join_summary
from pinfold.sources.storage import checkpoint

_VALUE_BYTES = 4
_CHUNK_TOKENS = 1 << 17


@dataclass(frozen=True)
class MinHash:
    """MinHash whose permutations are multiply-add-shift universal hashes derived from ``seed``."""

    permutations: int = 128
    shingle_words: int = 5
    seed: int = 0

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Return one row of 32-bit MinHash values per set, with all bits set for an empty set."""
        base_hashes = mix64(
            np.arange(1, 2 * self.permutations + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        multipliers, increments = mix64(base_hashes + self.seed).reshape(2, -1)
        is_nonempty = sets.lengths > 0
        starts = sets.starts[is_nonempty]
        permuted = np.empty_like(sets.values)
        minima = np.full((self.permutations, len(sets)), 2**32 - 1, np.uint32)
        for row, multiplier, increment in zip(minima, multipliers | 1, increments):
            np.multiply(sets.values, multiplier, out=permuted)
            permuted += increment
            row[is_nonempty] = np.minimum.reduceat(permuted, starts) >> 32
        return minima.T

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Return each text's signature as big-endian bytes."""
        signatures = self.signatures(
            build_shingle_sets(texts, self.shingle_words)
        ).astype(">u4")
        return pa.array([row.tobytes() for row in signatures], pa.binary())

    def band_keys(self, sets: Ragged, band_size: int) -> Ragged:
        """Return each set's LSH keys, one per band of ``band_size`` consecutive MinHash values."""
        num_bands = self.permutations // band_size
        minima = self.signatures(sets)[:, : num_bands * band_size].reshape(
            len(sets), num_bands, band_size
        )
        keys = np.tile(
            np.arange(num_bands, dtype=np.uint64) * GOLDEN_RATIO_64, (len(sets), 1)
        )
        for i in range(band_size):
            keys = mix64(keys + minima[:, :, i])
        return Ragged.of_lengths(keys.ravel(), np.full(len(sets), num_bands))


def minhash_signature(text: Column | str, minhash: MinHash = MinHash()) -> Column:
    """Compute the binary MinHash signature of the full text, four bytes per permutation.

    Differences in whitespace and ASCII case are ignored. A text shorter than a shingle is treated
    as a single shingle. Null and blank texts get a signature with all bits set.
    """
    return map_text_chunks(text, minhash.fingerprints, "binary")


def estimate_jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of matching values in two signatures."""

    def compute_match_ratio(pair: Column) -> Column:
        positions = sequence(lit(1), length(pair[0]), lit(_VALUE_BYTES))

        def matches_at(pos: Column) -> Column:
            return substring(pair[0], pos, _VALUE_BYTES) == substring(
                pair[1], pos, _VALUE_BYTES
            )

        return size(F.filter(positions, matches_at)) / size(positions)

    return let(array(left, right), compute_match_ratio)


def minhash_components(
    documents: DataFrame,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
    band_size: int = 6,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents that share an LSH band and have Jaccard similarity >= ``threshold``.

    Similarity is verified exactly, so there are no false positives. With the defaults, the false
    negative rate is 1 in 600 for a pair at 0.8 and 1 in 8 million for a pair at 0.9. See
    ``jaccard_components`` for the output schema and edge case handling.
    """
    if not 0 < band_size <= minhash.permutations:
        raise ValueError("a band must hold between one and all of the permutations")
    min_similarity = Threshold.of(threshold)
    corpus = ShingledCorpus.of(documents, minhash.shingle_words, id_column, text_column)
    band_keys_df = corpus.map_sets(
        partial(_compute_band_keys, minhash, band_size), "digest long, keys array<long>"
    )
    bands_df = checkpoint(band_keys_df).select("digest", explode("keys").alias("key"))
    buckets_df = bands_df.groupBy("key").agg(
        (F.min("digest") != F.max("digest")).alias("differ")
    )
    candidates_df = (
        join_summary(bands_df, buckets_df.where("differ"), "key")
        .select("digest")
        .distinct()
    )
    sets_df = corpus.sets_of(
        corpus.representatives().join(candidates_df, "digest").select("id")
    )
    signatures_df = sets_df.mapInArrow(
        partial(_compute_signatures, minhash, band_size, min_similarity),
        SIGNATURE_SETS_SCHEMA,
    )
    return corpus.membership(
        cluster_similar_sets(signatures_df, min_similarity), id_column
    )


def _compute_band_keys(
    minhash: MinHash, band_size: int, parts: SetChunks
) -> Iterator[pa.RecordBatch]:
    for _, sets in parts:
        keys = minhash.band_keys(sets, band_size).to_lists()
        yield pa.record_batch({"digest": hash_sets(sets), "keys": keys}).filter(
            sets.lengths > 0
        )


def _compute_signatures(
    minhash: MinHash,
    band_size: int,
    threshold: Threshold,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_chunk_slices(batch["size"].to_numpy(), _CHUNK_TOKENS):
            sets = Ragged.of_lists(batch["tokens"][rows])
            keys = minhash.band_keys(
                sets.holding(sets.values.view(np.uint64)), band_size
            )
            size_bounds = keys.spread(
                threshold.largest_partner(sets.lengths, sets.lengths)
            )
            keyed_batch = batch[rows].append_column("keys", keys.to_lists())
            yield keyed_batch.append_column(
                "reaches", keys.holding(size_bounds).to_lists()
            )
