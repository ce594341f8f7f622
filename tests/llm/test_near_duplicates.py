import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from pinfold.llm.corpus import deduplicate_by_component
from pinfold.llm.fingerprints import (
    MinHash,
    minhash_signature,
    estimate_jaccard_similarity,
    minhash_components,
)
from pinfold.llm.jaccard_join import jaccard_components, compute_prefix_signatures
from pinfold.llm.linking import BLOCK_TOKENS_SETTING, Threshold
from pinfold.llm.ragged import Ragged
from pinfold.session import configured
from tests.helpers import assert_same_rows
from tests.llm.samples import (
    brute_force_components,
    documents,
    apply_random_edits,
    evaluate,
    tokenize_on_whitespace,
    generate_words,
    shingle_set,
    generate_text,
    with_clashing_columns,
)


def make_edge_case_corpus() -> dict[int, str | None]:
    """Build a corpus of near-duplicate edge cases.

    Covers clusters above and below the similarity threshold, a transitive chain,
    shared passages and a tiny vocabulary.
    """
    rng = random.Random(0)
    chain_words = generate_words("chain", 400)
    boundary_words = generate_words("exact", 54)
    texts = [None, "", " \n", "one two", "ONE\ttwo", "one two three", "É", "é"]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:44]),
        " ".join(boundary_words[11:]),
    ]
    texts += [
        apply_random_edits(generate_words("hot", 90), rng.randint(0, 4), seed)
        for seed in range(250)
    ]
    texts += [
        apply_random_edits(generate_words("no centre", 120), 2, seed)
        for seed in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 320, 7)]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(seed, seed % 25)}"
        for seed in range(120)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(3, 70))) for _ in range(250)]
    texts += [
        apply_random_edits(generate_words(seed // 3, 20 + seed // 3), seed % 3, seed)
        for seed in range(300)
    ]
    return dict(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))


def compute_signatures(
    token_sets: list[list[int]], widths: np.ndarray, threshold: Threshold
) -> list[dict]:
    """Return a dict per set mapping each prefix signature to its maximum candidate set size.

    Token IDs also serve as the global token ordering.
    """
    token_ids = np.concatenate(token_sets)
    sizes = np.array([len(token_set) for token_set in token_sets])
    hashes = np.random.default_rng(0).integers(2**64, size=len(widths), dtype=np.uint64)
    tokens = Ragged.of_lengths(hashes[token_ids], sizes)
    keys, size_bounds = compute_prefix_signatures(
        tokens, widths[token_ids], sizes, threshold
    )
    rows = zip(keys.to_lists().to_pylist(), size_bounds.to_lists().to_pylist())
    return [dict(zip(*row)) for row in rows]


@pytest.mark.parametrize("similarity", [0.3, 0.5, 0.8, 0.95, 1.0])
@pytest.mark.parametrize(
    "class_sizes", [(3, 20, 57), (0, 80, 0), (0, 0, 80), (2, 4, 10, 64)]
)
def test_similar_sets_share_a_signature_within_size_bounds(similarity, class_sizes):
    rng, threshold, token_sets = random.Random(1), Threshold.of(similarity), []
    for size in (1, 2, 4, 8, 16, 17, 30, 34, 62, 70):
        base = set(rng.sample(range(80), size))
        variants = [
            base ^ set(rng.sample(range(80), n % (size // 4 + 2))) for n in range(20)
        ]
        token_sets += filter(None, variants)
    widths = np.repeat(np.arange(1, len(class_sizes) + 1), class_sizes)
    sets_with_signatures = zip(
        token_sets,
        compute_signatures(
            [sorted(tokens) for tokens in token_sets], widths, threshold
        ),
    )
    for (left, left_sigs), (right, right_sigs) in combinations(sets_with_signatures, 2):
        if threshold.is_met(len(left & right), len(left) + len(right)):
            shared_keys = left_sigs.keys() & right_sigs.keys()
            assert any(
                left_sigs[key] >= len(right) and right_sigs[key] >= len(left)
                for key in shared_keys
            )


def test_frequent_tokens_are_indexed_only_in_combinations():
    token_sets = [list(range(100)), [0, *range(100, 199)]]
    threshold = Threshold.of(0.8)
    for width, is_candidate in ((1, True), (2, False), (3, False)):
        left_sigs, right_sigs = compute_signatures(
            token_sets, np.full(200, width), threshold
        )
        assert bool(left_sigs.keys() & right_sigs.keys()) == is_candidate


@pytest.mark.parametrize("size", [1000, 33_000, 130_000])
def test_signature_count_scales_linearly_with_set_size(size):
    [signatures] = compute_signatures(
        [list(range(size))], np.full(size, 3), Threshold.of(0.8)
    )
    assert len(signatures) < 4 * size


@pytest.mark.parametrize(
    ("percent", "width", "class_limits", "block_tokens"),
    [(80, 5, (16, 4096), 1 << 19), (80, 5, (2, 40), 3000), (55, 3, (1, 100), 1500)],
)
def test_jaccard_join_matches_brute_force(
    spark, percent, width, class_limits, block_tokens
):
    texts = make_edge_case_corpus()
    docs_df = documents(spark, texts.items())
    with configured(spark, {BLOCK_TOKENS_SETTING: block_tokens}):
        components_df = jaccard_components(
            docs_df, percent / 100, width, class_limits
        ).drop("n_rows")
    assert_same_rows(components_df, brute_force_components(texts, percent, width))


def test_count_links_option_counts_all_similar_pairs(spark):
    texts = make_edge_case_corpus()
    shingles_by_doc = {
        doc_id: shingle_set(tokenize_on_whitespace(text))
        for doc_id, text in texts.items()
    }
    expected = dict.fromkeys(shingles_by_doc, 0)
    for (left_id, left), (right_id, right) in combinations(shingles_by_doc.items(), 2):
        if left and 9 * len(left & right) >= 4 * (len(left) + len(right)):
            expected[left_id] += 1
            expected[right_id] += 1
    with configured(spark, {BLOCK_TOKENS_SETTING: 3000}):
        components_df = jaccard_components(
            documents(spark, texts.items()), count_links=True
        )
    assert_same_rows(components_df.select("doc_id", "n_links"), expected.items())


def test_minhash_with_small_lsh_bands_matches_brute_force(spark):
    texts = make_edge_case_corpus()
    components_df = minhash_components(
        documents(spark, texts.items()), band_size=2
    ).drop("n_rows")
    assert_same_rows(components_df, brute_force_components(texts))


@pytest.mark.parametrize("components", [jaccard_components, minhash_components])
def test_deduplication_handles_edge_case_rows(spark, components):
    long_doc_words = generate_words("long", 300_000)
    text = generate_text(1, 30)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (3, "short"),
        (3, generate_text(2, 9)),
        (None, text),
    ]
    rows += [
        (4, None),
        (5, None),
        (6, " ".join(long_doc_words)),
        (7, apply_random_edits(long_doc_words, 500, 0)),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    components_df = components(docs_df)
    summary = {
        row.doc_id: (row.component_id, row.n_rows) for row in components_df.collect()
    }
    assert summary == {
        1: (1, 2),
        2: (1, 1),
        3: (3, 2),
        4: (4, 1),
        5: (5, 1),
        6: (6, 1),
        7: (6, 1),
    }
    assert components_df.where("doc_id = 3").first().n_shingles == 5
    deduplicated_df = deduplicate_by_component(docs_df, components_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(1,), (3,), (None,), (4,), (5,), (6,)]
    )


@pytest.mark.parametrize("components", [jaccard_components, minhash_components])
def test_empty_input_returns_no_rows(spark, components):
    assert components(documents(spark, [])).collect() == []


def test_minhash_signatures_are_deterministic_and_cover_full_text(spark):
    long_text = generate_text(0, 200_000)
    texts = [
        None,
        "",
        " ",
        "a b",
        "A\nb",
        "b a",
        long_text,
        long_text,
        f"{long_text} {generate_text(1, 50_000)}",
    ]
    signatures = evaluate(spark, texts, minhash_signature("text"))
    assert signatures[0] == signatures[1] == signatures[2] == b"\xff" * 512
    assert signatures[3] == signatures[4] != signatures[5]
    assert signatures[6] == signatures[7] != signatures[8]
    assert evaluate(spark, ["a b"], minhash_signature("text", MinHash(seed=1))) != [
        signatures[3]
    ]
    assert evaluate(spark, [], minhash_signature("text")) == []


def test_minhash_estimate_approximates_jaccard_similarity(spark):
    words = generate_words(0, 1000)
    texts = [" ".join(words[start : start + 500]) for start in range(0, 501, 25)]
    shingle_sets = [shingle_set(tokenize_on_whitespace(text)) for text in texts]
    minhash = MinHash(permutations=1024)
    signatures_df = documents(spark, enumerate(texts)).withColumns(
        {
            "own": minhash_signature("text", minhash),
            "first": minhash_signature(lit(texts[0]), minhash),
        }
    )
    _, estimates = zip(
        *sorted(
            signatures_df.select(
                "doc_id", estimate_jaccard_similarity("own", "first")
            ).collect()
        )
    )
    exact = [
        len(shingles & shingle_sets[0]) / len(shingles | shingle_sets[0])
        for shingles in shingle_sets
    ]
    assert estimates == pytest.approx(exact, abs=0.06)
    assert (estimates[0], estimates[-1]) == (1, 0)
