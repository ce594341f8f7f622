"""Cluster sets that share a signature and meet a Jaccard threshold, without enumerating pairs.

A signature can occur in a third of all sets, so candidate pairs are never materialized as rows:

1. Each set is verified against a few *pivots*, the most central sets that share its signatures.
   This connects most of a near-duplicate cluster at a cost linear in its size.
2. The remaining pairs are verified exactly. Sets are partitioned into *blocks* of bounded size.
   When two blocks contain sets that share a signature but are not yet connected, those sets are
   assigned to a *tile*. A task verifies one tile at a time and emits only the edges that merge
   two clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_zip,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    shiftleft,
    when,
    xxhash64,
)

from pinfold.llm.frames import filter_by_ids, checkpoint_narrow_rows
from pinfold.llm.ragged import Ragged
from pinfold.operators.components import connected_components
from pinfold.operators.keyed import join_summary
from pinfold.sources.storage import checkpoint

# ``tokens`` may omit tokens that occur in no other set. A signature's ``reach`` is the size of the
# largest matching set that must be found through that signature.
SIGNATURE_SETS_SCHEMA = (
    "id long, size long, tokens array<long>, keys array<long>, reaches array<long>"
)

# Approximate number of tokens per block. Each set counts as at least 1/1024 of a block.
BLOCK_TOKENS_SETTING = "spark.pinfold.blockTokens"
_DEFAULT_BLOCK_TOKENS = 1 << 19
_SETS_PER_BLOCK = 1024

_MAX_PIVOTS_PER_SET = 3


@dataclass(frozen=True)
class Threshold:
    """A Jaccard threshold stored as a fraction, so that comparisons at the boundary are exact."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        """Convert a similarity in (0, 1] to a fraction in lowest terms."""
        if not 0 < similarity <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        return cls(
            *Fraction(similarity).limit_denominator(1_000_000).as_integer_ratio()
        )

    def is_met(self, overlap, size_sum):
        """Return whether two sets meet the threshold. Accepts columns or arrays."""
        return overlap * self.denominator >= (size_sum - overlap) * self.numerator

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for a match, which is also the minimum matching set size."""
        return -(-size * self.numerator // self.denominator)

    def largest_partner(self, size: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set that shares at most ``overlap`` tokens."""
        return overlap * self.denominator // self.numerator + overlap - size


def cluster_similar_sets(signature_sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Map each set id (``node``) to the minimum id in its component (``root``), if they differ.

    The input follows ``SIGNATURE_SETS_SCHEMA``. Two sets are linked if they share a signature and
    meet the threshold.
    """
    sets = checkpoint(signature_sets)
    postings = checkpoint_narrow_rows(_build_shared_postings(sets))
    candidates = checkpoint_narrow_rows(_choose_pivots(postings))
    components = connected_components(
        _verify_pivot_candidates(candidates, sets, threshold)
    )
    blocks = checkpoint_narrow_rows(_assign_blocks(candidates, components))

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _find_label_merges(tile, threshold)

    tiles = _group_by_tile(_assign_tiles(postings, blocks), sets)
    merged = connected_components(tiles.applyInArrow(verify_tile, "a long, b long"))
    relabelled = components.join(merged.toDF("root", "new_root"), "root", "left")
    return relabelled.select("node", coalesce("new_root", "root").alias("root")).union(
        merged
    )


def count_similar_sets(signature_sets: DataFrame, threshold: Threshold) -> DataFrame:
    """For each ``id`` with links, sum the ``copies`` of its linked sets as ``partners``.

    No pair can be skipped here, so the cost is quadratic in the size of a near-duplicate cluster.
    The work is distributed across tiles, which return only partial sums.
    """
    sets = checkpoint(signature_sets)
    postings = checkpoint_narrow_rows(_build_shared_postings(sets))
    empty_components = sets.select("id", "id").limit(0)
    blocks = checkpoint_narrow_rows(
        _assign_blocks(_choose_pivots(postings), empty_components)
    )

    def count_neighbors(tile: pa.Table) -> pa.Table:
        copies = tile["copies"].to_numpy()
        neighbor_counts = np.zeros(len(tile), np.int64)
        for row, neighbors in _find_tile_links(
            tile, tile["label"].to_numpy(), threshold
        ):
            neighbor_counts[row] += copies[neighbors].sum()
            neighbor_counts[neighbors] += copies[row]
        return pa.table({"id": tile["id"], "partners": neighbor_counts})

    tile_counts = _group_by_tile(_assign_tiles(postings, blocks), sets).applyInArrow(
        count_neighbors, "id long, partners long"
    )
    return tile_counts.groupBy("id").agg(F.sum("partners").alias("partners"))


def _build_shared_postings(sets: DataFrame) -> DataFrame:
    """Return one row per set and signature, for signatures shared by multiple sets.

    ``holders`` counts those sets, and ``pivot`` is the one with the highest reach-to-size ratio.
    """
    signatures = inline(arrays_zip("keys", "reaches")).alias("key", "reach")
    postings = sets.select("id", "size", signatures)
    centrality = shiftleft(floor(col("reach") * 1024 / col("size")), 32) + F.hash("id")
    key_stats = postings.groupBy("key").agg(
        max_by("id", centrality).alias("pivot"), count("*").alias("holders")
    )
    return join_summary(postings, key_stats.where(col("holders") > 1), "key")


def _choose_pivots(postings: DataFrame) -> DataFrame:
    """Return the pivots of each set's most frequent signatures, with their rank as ``choice``."""
    by_set = postings.select("id", "size", "pivot", "holders").repartition("id")
    votes = by_set.groupBy("id", "size", "pivot").agg(F.sum("holders").alias("votes"))
    rank = row_number().over(Window.partitionBy("id").orderBy(desc("votes"), "pivot"))
    return votes.withColumn("choice", rank).where(col("choice") <= _MAX_PIVOTS_PER_SET)


def _verify_pivot_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: Threshold
) -> DataFrame:
    tokens = sets.select("id", "size", "tokens")
    overlap = F.size(array_intersect("tokens", "pivot_tokens")).cast("long")
    return (
        candidates.where(col("id") != col("pivot"))
        .select("id", "pivot")
        .join(tokens, "id")
        .join(tokens.toDF("pivot", "pivot_size", "pivot_tokens"), "pivot")
        .where(threshold.is_met(overlap, col("size") + col("pivot_size")))
        .select("id", "pivot")
    )


def _assign_blocks(candidates: DataFrame, components: DataFrame) -> DataFrame:
    """Assign each set its current cluster ``label`` and a block, keyed by ``family`` and ``piece``.

    Sets whose top pivots are in the same cluster form two families: cluster members, which need no
    further comparison with each other, and non-members.
    """
    spark = candidates.sparkSession
    block_tokens = int(spark.conf.get(BLOCK_TOKENS_SETTING, str(_DEFAULT_BLOCK_TOKENS)))
    label = coalesce("root", "id")
    pivot_label = coalesce("pivot_root", "pivot")
    labelled = (
        candidates.where(col("choice") == 1)
        .join(components.toDF("id", "root"), "id", "left")
        .join(components.toDF("pivot", "pivot_root"), "pivot", "left")
        .select(
            "id",
            "size",
            label.alias("label"),
            xxhash64(pivot_label, label == pivot_label),
        )
        .toDF("id", "size", "label", "family")
    )
    labelled = checkpoint_narrow_rows(labelled)
    block_fraction = greatest(col("size") / block_tokens, lit(1 / _SETS_PER_BLOCK))
    block_counts = labelled.groupBy("family").agg(
        ceil(F.sum(block_fraction)).alias("pieces")
    )
    block_index = coalesce(pmod(xxhash64("id"), "pieces"), lit(0)).alias("piece")
    with_counts = join_summary(
        labelled, block_counts.where(col("pieces") > 1), "family", "left"
    )
    return with_counts.select("id", "label", "family", block_index)


def _assign_tiles(postings: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assign each set to its tiles and flag whether it is in each tile's ``first`` block.

    Families are matched before individual blocks, which avoids comparing a set with every block of
    a large cluster that it already belongs to.
    """
    with_blocks = postings.select("key", "id", "size", "reach").join(blocks, "id")
    key_status = with_blocks.groupBy("key").agg(
        (F.min("label") != F.max("label")).alias("is_open")
    )
    unresolved = checkpoint_narrow_rows(
        join_summary(with_blocks, key_status.where("is_open").select("key"), "key")
    )

    def summarize_by(*cols: str) -> DataFrame:
        return unresolved.groupBy(
            "key", *[col(name).alias(f"host_{name}") for name in cols]
        ).agg(
            when(F.min("label") == F.max("label"), F.min("label")).alias("only_label"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        )

    is_candidate = (
        ~col("label").eqNullSafe(col("only_label"))
        & (col("least_size") <= col("reach"))
        & (col("size") <= col("most_reach"))
    )
    family_matches = join_summary(unresolved, summarize_by("family"), "key").where(
        is_candidate
    )
    block_matches = join_summary(
        family_matches.select(*unresolved.columns, "host_family"),
        summarize_by("family", "piece"),
        ["key", "host_family"],
    )
    block = array("family", "piece")
    other_block = array("host_family", "host_piece")
    return (
        block_matches.where(is_candidate)
        .select("id", "label", *_build_tile_columns(block, other_block))
        .distinct()
    )


def _build_tile_columns(block: Column, other_block: Column) -> list[Column]:
    tile_key = concat(least(block, other_block), greatest(block, other_block))
    return [
        tile_key.alias("tile"),
        (block <= other_block).alias("first"),
        (block >= other_block).alias("second"),
    ]


def _group_by_tile(assignments: DataFrame, sets: DataFrame) -> GroupedData:
    """Group sets by tile. Most sets have no tile and are filtered out before the shuffle."""
    assignments = checkpoint_narrow_rows(assignments)
    assigned_sets = filter_by_ids(
        sets.drop("reaches"), "id", assignments.select("id"), keep=True
    )
    return assignments.join(assigned_sets, "id").groupBy("tile")


def _find_label_merges(tile: pa.Table, threshold: Threshold) -> pa.Table:
    """Return the label pairs linked within a tile, merging eagerly to skip redundant checks."""
    labels = tile["label"].to_numpy().copy()
    edges = []
    for row, neighbors in _find_tile_links(tile, labels, threshold):
        for label in np.unique(labels[neighbors]):
            edges.append((labels[row], label))
            labels[labels == label] = labels[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])


def _find_tile_links(
    tile: pa.Table, labels: np.ndarray, threshold: Threshold
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each first-block row with its matching second-block rows that have another label."""
    sizes = tile["size"].to_numpy()
    is_pending = tile["second"].to_numpy().copy()
    key_bitsets, token_bitsets = (
        _build_bitsets(Ragged.of_lists(tile[name].combine_chunks()))
        for name in ("keys", "tokens")
    )
    for row in np.flatnonzero(tile["first"].to_numpy()):
        is_pending[row] = False
        candidates = np.flatnonzero(is_pending & (labels != labels[row]))
        candidates = candidates[_count_overlaps(key_bitsets, row, candidates) > 0]
        overlaps = _count_overlaps(token_bitsets, row, candidates)
        yield row, candidates[
            threshold.is_met(overlaps, sizes[row] + sizes[candidates])
        ]


def _build_bitsets(sets: Ragged) -> np.ndarray:
    """Encode each set as a column of 64-bit words, with a bit per value that occurs more than once.

    Bits are ordered by value frequency, so each set's bits are concentrated in few words.
    """
    _, first_indices, inverse_indices, counts = np.unique_all(sets.values)
    bit_positions = np.argsort(np.lexsort((first_indices, -counts)))
    bits = sets.holding(bit_positions[inverse_indices]).where(
        counts[inverse_indices] > 1
    )
    bitsets = np.zeros((np.count_nonzero(counts > 1) // 64 + 1, len(sets)), np.uint64)
    masks = np.uint64(1) << (bits.values & 63).astype(np.uint64)
    np.bitwise_or.at(bitsets, (bits.values >> 6, bits.row_numbers()), masks)
    return bitsets


def _count_overlaps(
    bitsets: np.ndarray, row: int, candidates: np.ndarray
) -> np.ndarray:
    words = bitsets[np.flatnonzero(bitsets[:, row])]
    return np.bitwise_count(words.take(candidates, axis=1) & words[:, [row]]).sum(
        axis=0, dtype=np.int64
    )
