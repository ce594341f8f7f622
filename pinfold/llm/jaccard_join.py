"""Exact Jaccard self-join on word shingles, using prefix filtering with token combinations.

Based on Wang et al., "Local Similarity Search for Unstructured Text" (2016). With tokens sorted by
ascending frequency, any two similar sets overlap within a short prefix. Rare tokens are indexed
individually. Frequent tokens would produce too many candidates, so the prefix is extended until
two or three must be shared, and those combinations are indexed. All candidates are then verified.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, explode_outer, lit

from pinfold.llm.corpus import ShingledCorpus
from pinfold.llm.linking import (
    SIGNATURE_SETS_SCHEMA,
    Threshold,
    count_similar_sets,
    cluster_similar_sets,
)
from pinfold.llm.overlap_screen import find_candidate_ids
from pinfold.llm.ragged import (
    Ragged,
    iter_chunk_slices,
    concat_ranges,
    find_run_offsets,
    mix64,
)
from pinfold.operators.keyed import count_by, join_summary

# Tokens in up to 16 sets are indexed individually, in up to 4096 as pairs, and the rest as triples.
DEFAULT_CLASS_LIMITS = (16, 4096)

# Combinations are formed within hash groups of a frequency class. Using one group per this many
# tokens of required overlap keeps the number of combinations linear in the set size.
_TOKENS_PER_GROUP = 4
_CHUNK_TOKENS = 1 << 18


def jaccard_components(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    class_limits: Sequence[int] = DEFAULT_CLASS_LIMITS,
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = False,
) -> DataFrame:
    """Find connected components of documents whose shingle Jaccard similarity meets ``threshold``.

    Returns one row per integer id with ``n_shingles``, ``component_id`` (the smallest id in the
    component) and ``n_rows``. The threshold is inclusive. A text with fewer than ``shingle_words``
    words is a single shingle; null and blank texts never match. Rows with a duplicate id count as
    one document using their largest set, rows with a null id are dropped, and other columns are
    not read. ``class_limits`` must be ascending and affects performance but not the result.

    ``count_links`` adds ``n_links``, the number of other documents each one matches. This requires
    verifying every candidate pair of distinct sets, even those already in the same component.
    """
    min_similarity = Threshold.of(threshold)
    corpus = ShingledCorpus.of(documents, shingle_words, id_column, text_column)
    shared_tokens_df = _find_shared_tokens(
        corpus.sets_of(find_candidate_ids(corpus, min_similarity)), min_similarity
    )
    signatures_df = shared_tokens_df.mapInArrow(
        partial(_compute_signatures, min_similarity, tuple(class_limits)),
        SIGNATURE_SETS_SCHEMA,
    )
    membership_df = corpus.membership(
        cluster_similar_sets(signatures_df, min_similarity), id_column
    )
    if not count_links:
        return membership_df
    copy_counts_df = count_by(corpus.profile, "representative", "copies").toDF(
        "id", "copies"
    )
    match_counts_df = count_similar_sets(
        signatures_df.join(copy_counts_df, "id"), min_similarity
    )
    n_links = (coalesce("partners", lit(0)) + col("copies") - 1).alias("n_links")
    set_counts_df = copy_counts_df.join(
        match_counts_df, "id", "left"
    ).withColumnRenamed("id", "representative")
    doc_counts_df = join_summary(corpus.profile, set_counts_df, "representative")
    return membership_df.join(
        doc_counts_df.select(col("id").alias(id_column), n_links), id_column
    )


def _find_shared_tokens(sets_df: DataFrame, threshold: Threshold) -> DataFrame:
    """Return shared tokens and their frequencies for sets with enough overlap to match."""
    postings_df = sets_df.select("id", "size", explode_outer("tokens").alias("token"))
    frequencies_df = count_by(postings_df, "token", "frequency").where(
        col("frequency") > 1
    )
    shared_count = F.size("tokens").cast("long")
    return (
        join_summary(postings_df.hint("merge"), frequencies_df, "token")
        .groupBy("id", "size")
        .agg(
            collect_list("token").alias("tokens"),
            collect_list("frequency").alias("counts"),
        )
        .where(threshold.is_met(shared_count, shared_count + col("size")))
    )


def _compute_signatures(
    threshold: Threshold,
    class_limits: tuple[int, ...],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_chunk_slices(
            batch["tokens"].value_lengths().to_numpy(), _CHUNK_TOKENS
        ):
            chunk = batch[rows]
            tokens = Ragged.of_lists(chunk["tokens"])
            frequencies = Ragged.of_lists(chunk["counts"]).values
            order = np.lexsort((tokens.values, frequencies, tokens.row_numbers()))
            widths = 1 + np.searchsorted(class_limits, frequencies[order])
            sorted_tokens = tokens.holding(tokens.values[order].view(np.uint64))
            signatures = compute_prefix_signatures(
                sorted_tokens, widths, chunk["size"].to_numpy(), threshold
            )
            list_arrays = [ragged.to_lists() for ragged in (sorted_tokens, *signatures)]
            yield pa.record_batch(
                [chunk["id"], chunk["size"], *list_arrays],
                ["id", "size", "tokens", "keys", "reaches"],
            )


def compute_prefix_signatures(
    tokens: Ragged, widths: np.ndarray, sizes: np.ndarray, threshold: Threshold
) -> tuple[Ragged, Ragged]:
    """Return each set's prefix signatures and the largest set size each signature can match.

    Any two matching sets share at least one signature within its size bound.

    ``tokens`` holds each set in a global token order, omitting leading tokens unique to that set.
    ``widths`` gives the combination size used to index each token. Two sets must split the
    frequency classes into the same groups, so grouping uses the smaller set's size, rounded down
    to a power of two. A set emits signatures for each such level at which it could have a match.
    """
    min_overlaps = threshold.least_overlap(sizes)
    max_level, min_level = (
        np.frexp(size)[1].astype(np.int64) - 1 for size in (sizes, min_overlaps)
    )
    set_ids, level_results = tokens.row_numbers(), []
    for level_offset in range(int((max_level - min_level).max()) + 1):
        level = np.maximum(max_level - level_offset, min_level)
        # Each group uses width - 1 tokens before adding coverage; the total must fit the budget.
        token_budget = (threshold.least_overlap(1 << level) - 1)[set_ids]
        num_groups = token_budget // np.maximum(
            _TOKENS_PER_GROUP, (widths - 1) << (widths - 1)
        )
        last_idx, keys, max_overlaps = _enumerate_prefix_combinations(
            tokens, widths, num_groups, min_overlaps
        )
        level_results.append((set_ids[last_idx], keys, max_overlaps))

    set_ids, keys, max_overlaps = map(np.concatenate, zip(*level_results))
    order = np.lexsort((-max_overlaps, keys, set_ids))
    unique_idx = order[
        np.union1d(find_run_offsets(keys[order]), find_run_offsets(set_ids[order]))[:-1]
    ]
    signatures = Ragged(
        keys[unique_idx],
        np.searchsorted(set_ids[unique_idx], np.arange(len(tokens) + 1)),
    )
    size_bounds = threshold.largest_partner(
        sizes[set_ids[unique_idx]], max_overlaps[unique_idx]
    )
    return signatures, signatures.holding(size_bounds)


def _enumerate_prefix_combinations(
    tokens: Ragged, widths: np.ndarray, num_groups: np.ndarray, min_overlaps: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the last token index, hash and maximum overlap of each prefix combination.

    A token adds to the *coverage* if it completes a combination. A set that shares none of the
    combinations so far is missing at least that many tokens, which bounds the overlap and
    determines where the prefix ends.
    """
    widths = np.where(num_groups > 0, widths, 1)
    num_groups = np.where(widths > 1, num_groups, 1)
    class_keys = tokens.row_numbers() * (widths.max() + 1) + widths
    group_keys = (
        class_keys * num_groups.max() + tokens.values.view(np.int64) % num_groups
    )
    group_order = np.argsort(group_keys, kind="stable")
    rank_in_group = concat_ranges(0, np.diff(find_run_offsets(group_keys[group_order])))
    inverse_order = np.argsort(group_order)

    adds_coverage = rank_in_group[inverse_order] >= widths - 1
    coverage = np.cumsum(adds_coverage) - adds_coverage
    max_overlaps = tokens.spread(tokens.lengths + coverage[tokens.starts]) - coverage
    last_idx = np.flatnonzero(
        adds_coverage & (max_overlaps >= tokens.spread(min_overlaps))
    )

    keys = tokens.values[last_idx]
    positions = inverse_order[last_idx]
    combinations = []
    for width in range(1, int(widths.max()) + 1):
        is_complete = widths[last_idx] == width
        combinations.append((last_idx[is_complete], keys[is_complete]))
        num_choices = np.where(is_complete, 0, rank_in_group[positions])
        last_idx = np.repeat(last_idx, num_choices)
        positions = concat_ranges(positions - num_choices, num_choices)
        keys = (
            np.repeat(mix64(keys), num_choices) + tokens.values[group_order[positions]]
        )
    last_idx, keys = map(np.concatenate, zip(*combinations))
    return last_idx, keys, max_overlaps[last_idx]
