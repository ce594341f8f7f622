"""Five-stage pipeline that turns raw documents into training shards.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the
corpus tables. All stages but the last preserve the input schema, and empty input gives empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from pinfold.llm import mixing
from pinfold.llm.corpus import deduplicate_by_component
from pinfold.llm.decontamination import drop_contaminated, find_contamination
from pinfold.llm.jaccard_join import jaccard_components
from pinfold.llm.language import filter_known_languages, train_language_model
from pinfold.llm.queries import SHARDS, SOURCE_WEIGHTS, read_corpus_table
from pinfold.llm.sharding import assign_shards, write_shards
from pinfold.session import build_session
from pinfold.sources.storage import checkpoint_to_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the ``lang`` labels and drop texts in unknown languages.

    Gibberish, null texts and texts without letters are dropped. Unlabelled rows are classified by
    their text like any other row. If no row has a label, all texts containing a letter are kept.
    """
    return filter_known_languages(docs, train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (five-word shingles, Jaccard threshold 0.8).

    Rows that share an id are deduplicated. Rows with a null id or no words are all kept.
    """
    return deduplicate_by_component(docs, jaccard_components(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows for ids that contain a ``benchmark`` item. Null and empty texts are kept."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, find_contamination(docs, benchmark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows so that word counts per source follow the round-robin weights 5, 2 and 1.

    A row is sampled at most three times, and copies keep their id. A null source sorts last, and a
    null text counts as zero words.
    """
    word_count = mixing.word_count("text")
    sources = mixing.assign_round_robin_weights(
        mixing.compute_source_sizes(docs, word_count), SOURCE_WEIGHTS
    )
    return mixing.mix_documents(docs, mixing.with_capped_targets(sources), word_count)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Rows with the same id, including null, share a shard."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, checkpointing each result to Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write one folder per shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.tables), args.output)


if __name__ == "__main__":
    main()
