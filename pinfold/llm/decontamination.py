"""Detect short benchmark items in long documents using size-partitioned MinHash.

Based on Zhu et al., "LSH Ensemble" (2016). MinHash estimates Jaccard similarity, which is low
between a short item and a long document that contains it. Items are therefore partitioned by size,
and for each partition the documents are split into windows of a similar size. The size bounds
convert the containment threshold into an item-window collision probability, which determines the
number of permutations. Every candidate is verified against the full document.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, octet_length, xxhash64
from pyspark.sql.types import StructType

from pinfold.llm.frames import (
    filter_by_ids,
    sanitize_text,
    chunk_texts,
    with_exclusive_running_total,
)
from pinfold.llm.ragged import (
    Ragged,
    iter_chunk_slices,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from pinfold.llm.words import GOLDEN_RATIO_64, Words, hash_shingles
from pinfold.sources.storage import checkpoint

_CHUNK_BYTES = 512 << 10
# Candidates are expanded and verified in chunks of this many values.
_VALUES_PER_STEP = 1 << 20


@dataclass(frozen=True)
class ContainmentSettings:
    """Settings for the containment search.

    An item matches if a document contains at least ``min_containment`` of its distinct shingles.
    The false negative rate is at most ``miss_chance`` for an item exactly at the threshold, and
    far lower for a fully contained item. Items are indexed and broadcast in blocks of
    ``block_bytes`` of text, and the documents are scanned once per block.
    """

    min_containment: float = 0.8
    shingle_words: int = 5
    miss_chance: float = 1e-6
    block_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if not (0 < self.min_containment <= 1 and 0 < self.miss_chance < 1):
            raise ValueError("min_containment and miss_chance must be shares above 0")

    @property
    def permutations(self) -> int:
        """Number of permutations needed to keep the false negative rate within ``miss_chance``.

        If a window no larger than the item contains the item's minimum-hash shingle, that shingle
        is also the window's minimum with probability at least 1/2.
        """
        return math.ceil(
            math.log(self.miss_chance) / math.log(1 - self.min_containment / 2)
        )


@dataclass(frozen=True)
class _Partition:
    """Inverted index from MinHash value to items with ``window`` to ``2 * window`` shingles."""

    window: int
    minima: np.ndarray
    items: np.ndarray
    is_filed: np.ndarray

    @classmethod
    def of(cls, window: int, items: np.ndarray, signatures: np.ndarray) -> "_Partition":
        order = np.argsort(signatures, axis=None)
        minima = signatures.ravel()[order]
        # A bitmap on the low bits rejects most lookups without a binary search.
        bitmap = np.zeros(1 << min(24, (64 * len(minima)).bit_length()), bool)
        bitmap[minima & (len(bitmap) - 1)] = True
        return cls(window, minima, items[order % len(items)].astype(np.int32), bitmap)

    def collisions(
        self, sets: Ragged, permutations: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the document indices and window MinHash values that pass the bitmap prefilter."""
        window_counts = -(-sets.lengths // self.window)
        doc_indices = np.repeat(np.arange(len(sets)), window_counts)
        starts = (
            sets.starts[doc_indices] + concat_ranges(0, window_counts) * self.window
        )
        positions = np.minimum(
            starts + np.arange(self.window)[:, None], sets.offsets[doc_indices + 1] - 1
        )
        packed_pairs = []
        for permuted in _permute_hashes(sets.values[positions], permutations):
            minima = permuted.min(axis=0)
            hits = np.flatnonzero(self.is_filed.take(minima & (len(self.is_filed) - 1)))
            packed_pairs.append(doc_indices[hits] << 32 | minima[hits])
        unique_pairs = np.unique(np.concatenate(packed_pairs))
        return unique_pairs >> 32, unique_pairs.astype(np.uint32)

    def candidates(
        self, sets: Ragged, permutations: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index and candidate items of each document with a MinHash collision."""
        doc_indices, minima = self.collisions(sets, permutations)
        starts = np.searchsorted(self.minima, minima)
        lengths = np.searchsorted(self.minima, minima, "right") - starts
        for doc_idx in np.unique(doc_indices[lengths > 0]):
            doc_slice = slice(*np.searchsorted(doc_indices, [doc_idx, doc_idx + 1]))
            yield doc_idx, np.unique(
                self.items[concat_ranges(starts[doc_slice], lengths[doc_slice])]
            )


@dataclass(frozen=True)
class _ItemIndex:
    """Index over a block of items with the same number of words per shingle."""

    ids: pa.Array
    sets: Ragged
    shingle_words: int
    partitions: list[_Partition]

    @classmethod
    def of(
        cls, ids: pa.Array, words: Ragged, shingle_words: int, permutations: int
    ) -> "_ItemIndex":
        sets = hash_shingles(words, shingle_words).distinct()
        permuted = _permute_hashes(sets.values, permutations)
        signatures = np.array(
            [sets.holding(values).reduce(np.minimum) for values in permuted]
        )
        window_sizes = 1 << (np.frexp(sets.lengths)[1] - 1)
        partitions = []
        for window_size in np.unique(window_sizes):
            items = np.flatnonzero(window_sizes == window_size)
            partitions.append(
                _Partition.of(int(window_size), items, signatures[:, items])
            )
        return cls(ids, sets, shingle_words, partitions)

    def search(self, words: Ragged, permutations: int) -> Iterator[tuple]:
        """Yield (document index, candidate items, shared shingle counts, item sizes) tuples."""
        sets = hash_shingles(words, self.shingle_words).distinct()
        for partition in self.partitions:
            for doc_idx, items in partition.candidates(sets, permutations):
                doc_hashes = sets.values[
                    sets.offsets[doc_idx] : sets.offsets[doc_idx + 1]
                ]
                sizes = self.sets.offsets[items + 1] - self.sets.offsets[items]
                for chunk in iter_chunk_slices(sizes, _VALUES_PER_STEP):
                    item_hashes = self.sets.values[
                        concat_ranges(self.sets.offsets[items[chunk]], sizes[chunk])
                    ]
                    is_shared = (
                        doc_hashes.take(
                            np.searchsorted(doc_hashes, item_hashes), mode="clip"
                        )
                        == item_hashes
                    )
                    shared_flags = Ragged.of_lengths(
                        is_shared.astype(np.int64), sizes[chunk]
                    )
                    yield doc_idx, items[chunk], shared_flags.reduce(np.add), sizes[
                        chunk
                    ]


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
    id_column: str = "doc_id",
    item_id_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row for each (document, item) pair where the document contains the item.

    The columns are ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and their ratio
    ``containment``. The ``min_containment`` threshold is inclusive. Words are alphanumeric runs,
    so matching ignores case, whitespace and punctuation. An item shorter than a shingle must
    appear in full. Null texts and texts without words never match, null ids are passed through,
    duplicate rows are reported once, and other columns are not read.
    """
    texts_df = documents.select(id_column, sanitize_text(text_column)).toDF(
        "doc_id", "text"
    )
    items_df = items.select(item_id_column, sanitize_text(text_column)).toDF(
        "item_id", "text"
    )
    blocks = _split_into_blocks(items_df, settings)
    match_dfs = [
        checkpoint(_search_block(texts_df, block, settings)) for block in blocks
    ]
    containment = col("shared_shingles") / col("item_shingles")
    return (
        reduce(DataFrame.union, match_dfs)
        .distinct()
        .withColumn("containment", containment)
    )


def drop_contaminated(
    documents: DataFrame, contamination: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Drop rows whose id was reported by ``find_contamination``, leaving the rest unchanged.

    Rows with a null id are indistinguishable, so all are dropped if any of them is contaminated.
    """
    contaminated_ids = contamination.select("doc_id").distinct()
    clean_df = filter_by_ids(documents, id_column, contaminated_ids, keep=False)
    if contaminated_ids.where(col("doc_id").isNull()).isEmpty():
        return clean_df
    return clean_df.where(col(id_column).isNotNull())


def _split_into_blocks(
    items_df: DataFrame, settings: ContainmentSettings
) -> list[DataFrame]:
    """Deduplicate items and split them into blocks at most one item over ``block_bytes``."""
    # Every item has a fixed signature overhead, regardless of its text length.
    item_bytes = octet_length("text") + 8 * settings.permutations
    items_df = checkpoint(items_df.distinct())
    num_blocks = (
        items_df.agg(F.sum(item_bytes)).first()[0] or 0
    ) // settings.block_bytes + 1
    if num_blocks == 1:
        return [items_df]
    hashed_df = items_df.withColumns(
        {"all": lit(0), "draw": xxhash64(*items_df.columns)}
    )
    totals_df = checkpoint(
        with_exclusive_running_total(hashed_df, "all", "draw", item_bytes, "before")
    )
    block_id = floor(col("before") / settings.block_bytes)
    return [
        totals_df.where(block_id == i).select(*items_df.columns)
        for i in range(num_blocks)
    ]


def _permute_hashes(hashes: np.ndarray, permutations: int) -> Iterator[np.ndarray]:
    """Yield the hashes' low 32 bits under each affine permutation, reusing one output buffer."""
    coefficients = mix64(
        np.arange(1, 2 * permutations + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    )
    values = hashes.astype(np.uint32)
    permuted = np.empty_like(values)
    for multiplier, increment in coefficients.astype(np.uint32).reshape(-1, 2):
        np.multiply(values, multiplier | 1, out=permuted)
        permuted += increment
        yield permuted


def _build_block_indexes(
    block: pa.Table, settings: ContainmentSettings
) -> list[_ItemIndex]:
    """Build one index for items at least a shingle long, and one per shorter word count."""
    if not len(block):
        return []
    ids, texts = (column.combine_chunks() for column in block.columns)
    chunks = [Words.alphanumeric(texts[rows]).hashes() for rows in chunk_texts(texts)]
    lengths = np.concatenate([chunk.lengths for chunk in chunks])
    hashes = np.concatenate([chunk.values for chunk in chunks])
    widths = np.minimum(lengths, settings.shingle_words)
    indexes = []
    for width in np.unique(widths[widths > 0]).tolist():
        mask = widths == width
        words = Ragged(
            hashes[np.repeat(mask, lengths)], lengths_to_offsets(lengths[mask])
        )
        indexes.append(
            _ItemIndex.of(ids.filter(mask), words, width, settings.permutations)
        )
    return indexes


def _search_block(
    texts_df: DataFrame, block: DataFrame, settings: ContainmentSettings
) -> DataFrame:
    # The indexes are captured in the function's closure, which Spark broadcasts.
    indexes = _build_block_indexes(block.toArrow(), settings)
    schema = StructType(
        [texts_df.schema["doc_id"], block.schema["item_id"]]
    ).toNullable()
    column_names = (
        schema.add("shared_shingles", "long").add("item_shingles", "long").names
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_texts(batch["text"], _CHUNK_BYTES):
                for columns in _find_matches(batch[rows], indexes, settings):
                    yield pa.record_batch(columns, column_names)

    return texts_df.mapInArrow(search_batches, schema)


def _find_matches(
    documents: pa.RecordBatch, indexes: list[_ItemIndex], settings: ContainmentSettings
) -> Iterator[list]:
    words = Words.alphanumeric(documents["text"]).hashes()
    for index in indexes:
        for doc_idx, items, shared_counts, sizes in index.search(
            words, settings.permutations
        ):
            is_match = shared_counts / sizes >= settings.min_containment
            if is_match.any():
                item_ids = index.ids.take(items[is_match])
                doc_ids = documents["doc_id"].take(np.full(len(item_ids), doc_idx))
                yield [doc_ids, item_ids, shared_counts[is_match], sizes[is_match]]
