"""Represent a corpus as shingle sets, with one representative document per distinct set.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, max_by, min_by, struct

from pinfold.llm.frames import (
    filter_by_ids,
    checkpoint_narrow_rows,
    hash_row,
    sanitize_text,
    chunk_texts,
)
from pinfold.llm.ragged import Ragged, mix64
from pinfold.llm.words import build_shingle_sets
from pinfold.operators.keyed import join_summary

SetChunks = Iterator[tuple[pa.Array, Ragged]]
SetFunction = Callable[[SetChunks], Iterator[pa.RecordBatch]]

_PROFILE_SCHEMA = "id long, size long, digest long, check long"


def hash_sets(sets: Ragged) -> np.ndarray:
    """Compute a 64-bit hash of each set."""
    return sets.reduce(np.add).view(np.int64)


@dataclass(frozen=True)
class ShingledCorpus:
    """The ``id`` and ``text`` of each document, with a compact profile of its shingle set.

    The profile has one row per ``id``: its row count (``rows``), its set's ``size`` and
    ``digest``, and its ``representative``, the smallest id with the same non-empty set.
    """

    texts: DataFrame
    profile: DataFrame
    width: int

    @classmethod
    def of(
        cls, documents: DataFrame, width: int, id_column: str, text_column: str
    ) -> "ShingledCorpus":
        """Profile the documents with a non-null id, using the largest set for duplicate ids."""
        texts = documents.where(col(id_column).isNotNull()).select(
            col(id_column).cast("long").alias("id"), col(text_column).alias("text")
        )
        largest_set = F.max(struct("size", "digest", "check")).alias("set")
        row_profiles = _map_shingle_sets(texts, width, _profile_sets, _PROFILE_SCHEMA)
        sets = checkpoint_narrow_rows(
            row_profiles.groupBy("id").agg(largest_set, count("*").alias("rows"))
        )
        duplicate_sets = (
            sets.where(col("set.size") > 0)
            .groupBy("set")
            .agg(F.min("id").alias("first"), count("*").alias("copies"))
            .where(col("copies") > 1)
        )
        profile = join_summary(sets, duplicate_sets, "set", "left").select(
            "id",
            "rows",
            "set.size",
            "set.digest",
            coalesce("first", "id").alias("representative"),
        )
        return cls(texts, checkpoint_narrow_rows(profile), width)

    def representatives(self) -> DataFrame:
        """Return the profile of one document per distinct non-empty set."""
        return self.profile.where(
            (col("id") == col("representative")) & (col("size") > 0)
        )

    def map_sets(self, func: SetFunction, schema: str) -> DataFrame:
        """Scan all texts, applying ``func`` to each partition's chunks of ids and shingle sets."""
        return _map_shingle_sets(self.texts, self.width, func, schema)

    def sets_of(self, ids: DataFrame) -> DataFrame:
        """Return the ``id``, ``size`` and shingle hashes (``tokens``) of the given documents."""
        texts = filter_by_ids(self.texts, "id", ids, keep=True)
        sets = _map_shingle_sets(
            texts,
            self.width,
            _profile_sets_with_tokens,
            f"{_PROFILE_SCHEMA}, tokens array<long>",
        )
        largest_set = max_by("tokens", struct("size", "digest", "check")).alias(
            "tokens"
        )
        # Derive the size after aggregating so that all consumers of these sets reuse one shuffle.
        size = F.size("tokens").cast("long").alias("size")
        return sets.groupBy("id").agg(largest_set).select("id", size, "tokens")

    def membership(self, components: DataFrame, id_column: str) -> DataFrame:
        """Propagate the representatives' components (``node`` to ``root``) to all documents."""
        roots = components.withColumnRenamed("node", "representative")
        return self.profile.join(roots, "representative", "left").select(
            col("id").alias(id_column),
            col("size").alias("n_shingles"),
            coalesce("root", "representative").alias("component_id"),
            col("rows").alias("n_rows"),
        )


def deduplicate_by_component(
    documents: DataFrame, membership: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return the row with the smallest id in each component and all null-id rows, unchanged.

    If several rows share that id, a row hash breaks the tie.
    """
    is_root = col(id_column) == col("component_id")
    has_duplicates = col("n_rows") > 1
    duplicates = checkpoint_narrow_rows(membership.where(~is_root | has_duplicates))
    unique_docs = filter_by_ids(
        documents, id_column, duplicates.select(id_column), keep=False
    )
    duplicate_root_ids = duplicates.where(is_root).select(id_column)
    if duplicate_root_ids.isEmpty():
        return unique_docs
    duplicate_root_docs = filter_by_ids(
        documents, id_column, duplicate_root_ids, keep=True
    )
    selected_row = min_by(struct("*"), hash_row(documents)).alias("row")
    return unique_docs.union(
        duplicate_root_docs.groupBy(col(id_column).alias("id"))
        .agg(selected_row)
        .select("row.*")
    )


def _map_shingle_sets(
    texts: DataFrame, width: int, func: SetFunction, schema: str
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows] for batch in batches for rows in chunk_texts(batch["text"])
        )
        return func(
            (chunk["id"], build_shingle_sets(chunk["text"], width)) for chunk in chunks
        )

    return texts.withColumn("text", sanitize_text("text")).mapInArrow(
        process_partition, schema
    )


def _build_profile_columns(ids: pa.Array, sets: Ragged) -> dict:
    secondary_hash = hash_sets(sets.holding(mix64(sets.values)))
    return {
        "id": ids,
        "size": sets.lengths,
        "digest": hash_sets(sets),
        "check": secondary_hash,
    }


def _profile_sets(chunks: SetChunks) -> Iterator[pa.RecordBatch]:
    for ids, sets in chunks:
        yield pa.record_batch(_build_profile_columns(ids, sets))


def _profile_sets_with_tokens(chunks: SetChunks) -> Iterator[pa.RecordBatch]:
    for ids, sets in chunks:
        yield pa.record_batch(
            {**_build_profile_columns(ids, sets), "tokens": sets.to_lists()}
        )
