"""Deterministic, size-bounded training samples, independent of row order and partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    crc32,
    greatest,
    length,
    lit,
    pmod,
    substr,
    when,
    xxhash64,
)

from pinfold.llm.frames import sanitize_text

MAX_CLASSES = 1024


def assign_fold(id_column: Column | str, num_folds: int) -> Column:
    """Assign a fold for holdout splits: the CRC-32 of the id as a string, modulo ``num_folds``."""
    column = col(id_column) if isinstance(id_column, str) else id_column
    return crc32(column.cast("string").cast("binary")) % num_folds


def sample_excerpt(text: Column, max_chars: int) -> Column:
    """Return a substring of up to ``max_chars`` characters, at an offset set by the text's hash."""
    num_offsets = greatest(length(text) - max_chars, lit(0)) + 1
    return substr(
        text, (pmod(xxhash64(lit(max_chars), text), num_offsets) + 1), lit(max_chars)
    )


def _is_in_sample_fraction(fraction: Column | float) -> Column:
    """Check whether ``draw`` falls in the lowest ``fraction`` of the 64-bit hash range."""
    return col("draw") / 2.0**64 + 0.5 <= fraction


def bottom_k_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return the first ``max_rows`` distinct rows, ordered by ``draw`` and ``label``."""
    return df.distinct().orderBy("draw", "label").limit(max_rows)


def sample_balanced_classes(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, stratified evenly by ``label``.

    ``draw`` is the 64-bit hash used for sampling. Rows are filtered during the scan, so only
    about ``max_rows`` of them are shuffled.
    """
    class_sizes = (
        df.groupBy("label").agg(approx_count_distinct("draw")).take(MAX_CLASSES + 1)
    )
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(f"a classifier can have at most {MAX_CLASSES} classes")
    fractions = [
        when(col("label") == label, max_rows / len(class_sizes) / size)
        for label, size in class_sizes
    ]
    return bottom_k_sample(
        df.where(_is_in_sample_fraction(coalesce(*fractions, lit(0.0)))), max_rows
    )


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    id_column: str,
    text: Column | str,
) -> DataFrame:
    """Sample up to ``max_rows`` labels and return ``label``, ``text`` and the text hash ``draw``.

    Labels other than 0 and 1 are ignored. Labels are sampled first and broadcast, so the
    documents are scanned once and not shuffled.
    """
    valid_labels = labels.select(
        col(id_column).alias("id"),
        col(label_column).cast("int").alias("label"),
        xxhash64(id_column).alias("draw"),
    ).where(col("id").isNotNull() & col("label").isin(0, 1))
    num_ids = valid_labels.agg(approx_count_distinct("draw")).first()[0]
    sampled_labels = bottom_k_sample(
        valid_labels.where(_is_in_sample_fraction(max_rows / max(num_ids, 1))), max_rows
    ).drop("draw")
    texts = documents.select(
        col(id_column).alias("id"), sanitize_text(text).alias("text")
    )
    labelled_texts = texts.join(broadcast(sampled_labels), "id")
    return labelled_texts.select("label", "text", xxhash64("text").alias("draw"))
