"""Prefix filtering to prune sets that cannot match any other, before counting token frequencies.

With tokens in hash order, if up to ``slack`` of a set's tokens may be unmatched, its first ``n``
shared tokens fall within its first ``slack + n``. Each set emits this extended prefix and is kept
only if enough of it appears in other sets' prefixes. This prunes most of a corpus.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pinfold.llm.corpus import SetChunks, ShingledCorpus, hash_sets
from pinfold.llm.linking import Threshold
from pinfold.llm.ragged import Ragged, find_run_offsets, mix64
from pinfold.session import shuffle_partitions

# Each prefix is extended by the set size divided by this value.
_PREFIX_EXTENSION = 5
# Tokens per map-side aggregation batch, and the approximate number of tokens per bucket.
_BATCH_TOKENS = 1 << 20

# Tokens are shuffled as packed arrays and truncated to 32 bits, which can only add false positives.
_PACKED_DTYPES = {"tokens": np.uint32, "owners": np.int64, "shared": np.bool_}
_PACKED_SCHEMA = "bucket int, tokens binary, owners binary, shared binary"


def find_candidate_ids(corpus: ShingledCorpus, threshold: Threshold) -> DataFrame:
    """Return a superset of the ids of representatives that match a different set."""
    sets = corpus.representatives()
    similarity = threshold.numerator / threshold.denominator
    estimated_tokens = (sets.agg(F.sum("size")).first()[0] or 0) * min(
        1, 1 - similarity + 1 / _PREFIX_EXTENSION
    )
    partitions = shuffle_partitions(sets.sparkSession)
    buckets = max(partitions, round(estimated_tokens / _BATCH_TOKENS))
    match_counts = (
        corpus.map_sets(
            partial(_emit_prefix_tokens, threshold, buckets), _PACKED_SCHEMA
        )
        .repartitionById(partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_count_matches, "digest long, matches long")
        .groupBy("digest")
        .agg(F.sum("matches").alias("matches"))
    )
    has_min_overlap = (
        col("matches") * (_PREFIX_EXTENSION * threshold.denominator)
        >= col("size") * threshold.numerator
    )
    return sets.join(match_counts, "digest").where(has_min_overlap).select("id")


def _emit_prefix_tokens(
    threshold: Threshold, buckets: int, chunks: SetChunks
) -> Iterator[pa.RecordBatch]:
    tokens, set_digests, seen = [], [], set()
    for _, sets in chunks:
        sizes, digests = sets.lengths, hash_sets(sets)
        prefix_lengths = np.minimum(
            sizes, sizes - threshold.least_overlap(sizes) - sizes // -_PREFIX_EXTENSION
        )
        for row, digest in enumerate(digests.tolist()):
            if digest in seen:
                prefix_lengths[row] = 0
            seen.add(digest)
        tokens.append(sets.heads(prefix_lengths).values)
        set_digests.append(np.repeat(digests, prefix_lengths))
        if sum(map(len, tokens)) >= _BATCH_TOKENS:
            yield _pack_by_bucket(
                np.concatenate(tokens), np.concatenate(set_digests), buckets
            )
            tokens, set_digests, seen = [], [], set()
    if tokens:
        yield _pack_by_bucket(
            np.concatenate(tokens), np.concatenate(set_digests), buckets
        )


def _pack_by_bucket(
    tokens: np.ndarray, set_digests: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Pack tokens into one row per bucket.

    Only one occurrence of a token goes to that token's bucket. The rest are already known to be
    shared and are salted across buckets, so that frequent tokens do not cause skew.
    """
    order = np.argsort(tokens)
    tokens = tokens[order]
    set_digests = set_digests[order]
    duplicates = np.flatnonzero(tokens[1:] == tokens[:-1]) + 1
    is_shared = np.zeros(len(tokens), bool)
    is_shared[duplicates] = is_shared[duplicates - 1] = True
    tokens[duplicates] = mix64(
        tokens[duplicates] ^ set_digests[duplicates].view(np.uint64)
    )

    bucket_ids = (tokens >> 32) % buckets
    # Also sort by set digest, because runs of the same digest compress well.
    order = np.argsort(bucket_ids << 32 | set_digests.view(np.uint64) >> 32)
    offsets = find_run_offsets(bucket_ids[order])
    packed = {"bucket": bucket_ids[order[offsets[:-1]]].astype(np.int32)}
    for (name, dtype), values in zip(
        _PACKED_DTYPES.items(), (tokens, set_digests, is_shared)
    ):
        items = values[order].astype(dtype)
        as_bytes = Ragged(items.view(np.uint8), offsets * items.itemsize)
        packed[name] = as_bytes.to_binary().cast(pa.binary())
    return pa.record_batch(packed)


def _count_matches(bucket: pa.Table) -> pa.Table:
    """Count each set's tokens in this bucket that also appear in a different set's prefix."""
    tokens, set_digests, is_shared = (
        np.frombuffer(b"".join(bucket[name].to_pylist()), dtype)
        for name, dtype in _PACKED_DTYPES.items()
    )
    order = np.argsort(tokens)
    postings = Ragged(set_digests[order], find_run_offsets(tokens[order]))
    in_multiple_sets = postings.reduce(np.minimum) != postings.reduce(np.maximum)
    is_match = postings.spread(
        in_multiple_sets | postings.holding(is_shared[order]).reduce(np.logical_or)
    )
    digests, match_counts = np.unique(postings.values[is_match], return_counts=True)
    return pa.table({"digest": digests, "matches": match_counts})
