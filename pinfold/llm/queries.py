"""Table-level queries built on the corpus operators, as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet`` (doc_id, text, lang, source), ``labels.parquet``
(doc_id, quality, toxic) and ``benchmark.parquet`` (item_id, text).
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    inline_outer,
    length,
    lit,
    octet_length,
)

from pinfold.llm import mixing
from pinfold.llm.decontamination import find_contamination
from pinfold.llm.fingerprints import minhash_components
from pinfold.llm.frames import checkpoint_narrow_rows
from pinfold.llm.jaccard_join import jaccard_components
from pinfold.llm.language import identify_language, train_language_model
from pinfold.llm.licenses import find_licenses
from pinfold.llm.quality import quality_score, train_quality_model
from pinfold.llm.sampling import assign_fold
from pinfold.llm.sharding import assign_shards, shard_for_key
from pinfold.llm.tokens import BytePairEncoding, token_count
from pinfold.llm.toxicity import assess_toxicity
from pinfold.llm.toxicity_training import train_toxicity_model

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 40
VOCABULARY_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using MinHash LSH with verified candidate pairs."""
    return minhash_components(read_corpus_table(spark, data_dir)).drop("n_rows")


def jaccard_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using all pairs with Jaccard similarity of at least 0.8."""
    return jaccard_components(read_corpus_table(spark, data_dir)).drop("n_rows")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license text or notice, with a null row for documents that have none."""
    documents = read_corpus_table(spark, data_dir)
    findings = documents.select("doc_id", inline_outer(find_licenses("text")))
    return findings.withColumn("differences", array_join("differences", "; "))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and its containment score."""
    benchmark_items = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark_items)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, using round-robin source weights 5, 2 and 1."""
    word_count = mixing.word_count("text").alias("size")
    doc_sizes = checkpoint_narrow_rows(
        read_corpus_table(spark, data_dir).select("doc_id", "source", word_count)
    )
    source_sizes = mixing.compute_source_sizes(doc_sizes, col("size"))
    targets = mixing.with_capped_targets(
        mixing.assign_round_robin_weights(source_sizes, SOURCE_WEIGHTS)
    )
    copy_counts = mixing.with_copy_counts(doc_sizes, targets, col("size"))
    renamed_targets = targets.withColumnRenamed("source", "target_source")
    sampled_words = (col("size") * col("copies")).alias("taken")
    return copy_counts.join(
        renamed_targets, col("source").eqNullSafe(col("target_source"))
    ).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with one of five folds held out, then score every document."""
    documents, labels = _read_training_data(spark, data_dir)
    model = train_quality_model(documents, labels)
    return _predict_labels(documents, quality_score("text", model), cutoff=0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with one of five folds held out, then score every document."""
    documents, labels = _read_training_data(spark, data_dir)
    model = train_toxicity_model(documents, labels)
    return _predict_labels(
        documents, assess_toxicity("text", model)["score"], cutoff=0.5
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with one of three folds held out."""
    documents = read_corpus_table(spark, data_dir)
    is_held_out = assign_fold("doc_id", 3) == 1
    prediction = identify_language(
        "text", train_language_model(documents.where(~is_held_out))
    )
    return documents.select(
        "doc_id",
        is_held_out.alias("held_out"),
        prediction["language"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 40 shards, and its shard after scaling to 41.

    ``size`` is the stored record size: the text length in bytes plus a 16-byte header.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("long") + 16).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    new_shard = shard_for_key(col("doc_id"), SHARDS + 1).alias("grown_shard")
    return assign_shards(checkpoint_narrow_rows(records), SHARDS).select(
        *records.columns, lit("key").alias("law"), "shard", "slot", new_shard
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a 512-token context.

    ``tokenizer_dir`` contains the vocabulary. It defaults to ``TOKENIZER_DIR`` in the environment.
    """
    vocab_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    encoding = BytePairEncoding.from_file(vocab_dir / VOCABULARY_FILE)
    counts = read_corpus_table(spark, data_dir).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        token_count("text", encoding).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def _label_is_held_out() -> Column:
    return assign_fold("doc_id", 5) == 0


def _read_training_data(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    labels = read_corpus_table(spark, data_dir, "labels")
    return read_corpus_table(spark, data_dir), labels.where(~_label_is_held_out())


def _predict_labels(documents: DataFrame, score: Column, cutoff: float) -> DataFrame:
    is_held_out = _label_is_held_out().alias("held_out")
    scores = documents.select("doc_id", is_held_out, score.alias("score"))
    return scores.withColumn("predicted", (col("score") >= cutoff).cast("int"))
