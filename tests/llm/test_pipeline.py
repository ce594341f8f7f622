from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pinfold.sources.storage import checkpoint_to_parquet
from tests.helpers import as_tuples
from tests.llm.samples import (
    brute_force_components,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_decontamination import brute_force_matches
from tests.llm.test_sharding import assert_contiguous_slots


@pytest.fixture(scope="module")
def items(corpus_dir) -> list[tuple]:
    return as_tuples(pq.read_table(f"{corpus_dir}/benchmark.parquet"))


def test_each_stage_handles_edge_case_rows_and_preserves_columns(
    spark, corpus_dir, items
):
    rows = [
        (n, generate_text(n, 50, lang), lang, None)
        for n, lang in enumerate(["en", "de"] * 20)
    ]
    rows += [(40, None, "en", "a"), (41, "", None, "a"), (42, "1 2 3", "en", "a")]
    rows += [rows[0], (43, rows[1][1], None, "a"), (44, f"{generate_text(2, 50)} x")]
    rows += [
        (45, f"{generate_text(45, 300)} {items[0][1]}"),
        (46, generate_text(46, 100_000), "en", "a"),
    ]
    rows.append((None, generate_text(47, 50), "en", "a"))
    input_df = checkpoint_to_parquet(with_clashing_columns(documents(spark, rows)))
    id_counts = {}
    docs_df = input_df
    for stage_name, run_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = checkpoint_to_parquet(run_stage(spark, docs_df, corpus_dir))
        id_counts[stage_name] = Counter(
            doc_id for (doc_id,) in as_tuples(docs_df.select("doc_id"))
        )

    clean_ids = [*range(40), 46, None]
    assert id_counts["language_id"] == Counter([*clean_ids, 0, 43, 44, 45])
    assert id_counts["near_duplicates"] == Counter([*clean_ids, 45])
    assert id_counts["decontamination"] == Counter(clean_ids)
    assert [id_counts["mixing"][doc_id] for doc_id in (*range(40), 46)] == [3] * 40 + [
        1
    ]
    assert id_counts["sharding"] == id_counts["mixing"]
    assert docs_df.drop("shard", "slot").subtract(input_df).isEmpty()


def test_empty_input_returns_no_rows(spark, corpus_dir):
    for _, run_stage in corpus_pipeline.STAGES:
        assert run_stage(spark, documents(spark, []), corpus_dir).collect() == []


def test_pipeline_output_is_deduplicated_and_decontaminated(
    spark, corpus_dir, corpus_texts, items
):
    sharded_pdf = corpus_pipeline.run(spark, corpus_dir).toPandas()
    assert_contiguous_slots(sharded_pdf)
    assert 1 < sharded_pdf["doc_id"].value_counts().max() <= 3
    canonical_ids = {
        component_id for _, _, component_id in brute_force_components(corpus_texts)
    }
    contaminated_ids = {
        doc_id for doc_id, *_ in brute_force_matches(corpus_texts.items(), items)
    }
    assert set(sharded_pdf["doc_id"]) <= canonical_ids - contaminated_ids
    expected_word_count = sum(
        len(corpus_texts[doc_id].split()) for doc_id in canonical_ids - contaminated_ids
    )
    assert sum(len(text.split()) for text in sharded_pdf["text"]) == pytest.approx(
        expected_word_count, rel=0.03
    )
    assert list(sharded_pdf["text"]) == [
        corpus_texts[doc_id] for doc_id in sharded_pdf["doc_id"]
    ]
