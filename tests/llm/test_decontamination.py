import random

import pytest

from pinfold.llm.decontamination import (
    ContainmentSettings,
    drop_contaminated,
    find_contamination,
)
from tests.helpers import assert_same_rows
from tests.llm.samples import (
    documents,
    apply_random_edits,
    tokenize_alphanumeric,
    generate_words,
    shingle_set,
    generate_text,
    with_clashing_columns,
)


def benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def brute_force_matches(texts, items, min_containment: float = 0.8) -> set[tuple]:
    matches = set()
    tokenized_items = [
        (item_id, tokenize_alphanumeric(text)) for item_id, text in items
    ]
    for doc_id, text in texts:
        widths = {min(len(words), 5) for _, words in tokenized_items if words}
        doc_shingles = set().union(
            *[shingle_set(tokenize_alphanumeric(text), width) for width in widths]
        )
        for item_id, words in tokenized_items:
            item_shingles = shingle_set(words)
            if (
                item_shingles
                and len(item_shingles & doc_shingles) / len(item_shingles)
                >= min_containment
            ):
                matches.add(
                    (
                        doc_id,
                        item_id,
                        len(item_shingles & doc_shingles),
                        len(item_shingles),
                        len(item_shingles & doc_shingles) / len(item_shingles),
                    )
                )
    return matches


@pytest.mark.parametrize(
    "settings",
    [
        ContainmentSettings(),
        ContainmentSettings(min_containment=0.3, block_bytes=20_000),
    ],
)
def test_contamination_matches_brute_force_for_exact_edited_and_split_items(
    spark, settings
):
    rng = random.Random(0)
    items = [
        generate_words(f"item {size}", size)
        for size in [*range(1, 40), 68, 69, 130, 700]
    ]
    texts = []
    for seed, words in enumerate(items * 3):
        midpoint, filler = len(words) // 2, generate_text(
            seed, rng.choice([0, 30, 2000])
        )
        variants = [
            apply_random_edits(words, rng.randint(0, 2), seed),
            " ".join(words[:midpoint]),
        ]
        variants.append(" ".join([*words[: midpoint + 4], filler, *words[midpoint:]]))
        texts += [
            f"{filler} {variant} {generate_text(-seed, 9)}" for variant in variants
        ]
    item_rows = list(enumerate(map(" ".join, items)))
    docs_df = documents(spark, enumerate(texts))
    matches_df = find_contamination(docs_df, benchmark(spark, item_rows), settings)
    assert_same_rows(
        matches_df,
        brute_force_matches(enumerate(texts), item_rows, settings.min_containment),
    )


def test_decontamination_handles_edge_case_rows(spark):
    words = generate_words("question", 24, "de")
    item = " ".join(words).replace("ß", "s")
    long_text = generate_text(0, 400_000)
    items = [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "?!")]
    rows = [
        (1, f"{long_text} {item}"),
        (2, long_text),
        (3, None),
        (4, ""),
        (None, item),
        (None, "clean"),
    ]
    rows += [(5, f"“{item.upper().replace(' ', ' — ')}”")] * 2
    rows += [(6, " ".join(item.split()[:20])), (7, " ".join(item.split()[:19]))]
    docs_df = with_clashing_columns(documents(spark, rows))
    matches_df = find_contamination(docs_df, benchmark(spark, items))
    containment_by_doc = {1: 1.0, None: 1.0, 5: 1.0, 6: 0.8}
    expected = [
        (doc_id, item_id, score)
        for doc_id, score in containment_by_doc.items()
        for item_id in (1, None)
    ]
    assert_same_rows(matches_df.select("doc_id", "item_id", "containment"), expected)
    assert_same_rows(
        drop_contaminated(docs_df, matches_df), docs_df.where("doc_id IN (2, 3, 4, 7)")
    )


def test_empty_documents_or_benchmark_returns_no_rows(spark):
    rows = [(1, "one two three four five")]
    assert find_contamination(documents(spark, []), benchmark(spark, rows)).isEmpty()
    assert find_contamination(documents(spark, rows), benchmark(spark, [])).isEmpty()
