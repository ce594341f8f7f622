"""Tests for toxicity detection. All insults are synthetic test data and target no real person."""

from functools import cache

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pinfold.llm import queries
from pinfold.llm.fuzzy_lexicon import TermTrie
from pinfold.llm.toxicity import Term, ToxicityModel, assess_toxicity
from pinfold.llm.toxicity_training import train_toxicity_model
from tests.llm.samples import documents, evaluate, generate_text, with_clashing_columns

LABELS_SCHEMA = "doc_id long, toxic int"


@cache
def edit_distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one) + len(other)
    costs = [edit_distance(one[1:], other), edit_distance(one, other[1:])]
    costs.append(edit_distance(one[1:], other[1:]) - (one[0] == other[0]))
    if len(one) > 1 and one[:2] == other[1::-1]:
        costs.append(edit_distance(one[2:], other[2:]))
    return 1 + min(costs)


def get_toxicity_flags(
    spark, texts: list[str | None], model: ToxicityModel = ToxicityModel()
) -> list[bool]:
    return evaluate(spark, texts, assess_toxicity("text", model)["score"] >= 0.5)


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("abé😀", min_size=1, max_size=7), st.integers(0, 3), max_size=8
    ),
    st.lists(st.text("abé😀z", max_size=9), max_size=20),
)
def test_fuzzy_trie_lookup_matches_brute_force(terms, words):
    term_ids, distances = TermTrie.of(terms).nearest(pa.array(words, pa.string()))
    for word, term_id, distance in zip(words, term_ids, distances):
        candidates = [(edit_distance(word, term), i) for i, term in enumerate(terms)]
        matches = [
            pair
            for pair, max_edits in zip(candidates, terms.values())
            if pair[0] <= max_edits
        ]
        assert (distance, term_id) == min(matches) if matches else term_id == -1


def test_detects_misspelled_terms(spark):
    toxic = [
        "You idiot.",
        "you IDOIT",
        "what an id1ot",
        "you st*pid cow",
        "a morron, that one",
    ]
    clean = [
        "the scam of the century",
        "a Mormon idiom",
        "you lower the pitch of the batch",
    ]
    assert get_toxicity_flags(spark, toxic + clean) == [True] * len(toxic) + [
        False
    ] * len(clean)


def test_context_distinguishes_quotation_from_abuse(spark):
    abuse = [
        'Read the "manual", you idiot, and then the "notes".',
        "You're an idiot and you can't deny it.",
        "They said nothing at all for a long while. Well then, you idiot.",
    ]
    quotation = [
        'The sign read "go home, you idiot" in red.',
        "Is “moron” ever acceptable?",
        "They called the referee a moron.",
        "You are not stupid.",
    ]
    assert get_toxicity_flags(spark, abuse + quotation) == [True] * len(abuse) + [
        False
    ] * len(quotation)


def test_context_window_does_not_cross_document_boundaries(spark):
    assert (
        get_toxicity_flags(spark, ['they said "', "idiot", '" and left'] * 30)
        == [False, True, False] * 30
    )


def test_mentions_report_evidence_and_ties_prefer_stronger_term(spark):
    model = ToxicityModel(
        {"grelp": Term(1, 0.2), "grolp": Term(1, 0.9), "gralp": Term(0, 0)}
    )
    [result] = evaluate(
        spark, ["Grulp, gralp and grelp"], assess_toxicity("text", model)
    )
    mentions = [
        (mention.term, mention.spelling, mention.evidence)
        for mention in result.mentions
    ]
    assert mentions == [("grolp", "grulp", 0.9), ("grelp", "grelp", 1.0)]


def test_lookup_prefers_exact_match_then_longest_stem(spark):
    model = ToxicityModel(
        {"grölp-": Term(1, 0), "grölpen-": Term(0, 0), "grölpa": Term(0, 0)}
    )
    texts = [
        "Grölpisch",
        "grölpé",
        "grölpende",
        "grölpa",
        "grölpwasserturm",
        "ungrölpig",
    ]
    assert get_toxicity_flags(spark, texts, model) == [True] * 2 + [False] * 4


def test_weak_stem_match_does_not_override_fuzzy_match(spark):
    model = ToxicityModel({"grelpish": Term(1, 0.9), "gre-": Term(0.1, 0)})
    assert get_toxicity_flags(spark, ["grelpsih", "green"], model) == [True, False]


def test_toxicity_detection_handles_edge_cases_and_long_texts(spark):
    long_text = generate_text(0, 300_000, "de")
    texts = [None, "", "x" * 100_000, long_text, f"{long_text} idiot", "idiot " * 5000]
    assert get_toxicity_flags(spark, texts) == [False] * 4 + [True] * 2
    assert get_toxicity_flags(spark, ["idiot"], ToxicityModel({})) == [False]
    assert get_toxicity_flags(spark, []) == []


def test_training_learns_terms_without_flagging_cooccurring_or_similar_clean_words(
    spark,
):
    toxic = [
        f"{generate_text(n, 30)} {['grelpish', 'snarfy'][n % 2]}" for n in range(80)
    ]
    toxic += [f"bystander grelpish snarfy {n}" for n in range(10)]
    clean = [f"{generate_text(-n, 30)} {'snarky' * (n % 2)}" for n in range(1, 300)] + [
        None,
        "",
    ]
    rows = [*enumerate(toxic + clean), (None, "snarfy"), (0, toxic[0]), (-1, "snarfy")]
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))
    ]
    model = train_toxicity_model(
        with_clashing_columns(documents(spark, rows)),
        spark.createDataFrame([*labels, (0, 1), (None, 0), (-1, None)], LABELS_SCHEMA),
    )
    texts = [
        "snarfy",
        "you grelpsih",
        "you moron",
        "so snarky",
        "a bystander",
        'the word "snarfy"',
    ]
    assert get_toxicity_flags(spark, texts, model) == [True] * 3 + [False] * 3


def test_training_learns_stem_from_single_occurrence_inflections(spark):
    suffixes = [vowel + consonant for vowel in "aeiou" for consonant in "nrst"]
    toxic = [
        f"{generate_text(n, 30)} grölp{suffix}" for n, suffix in enumerate(suffixes)
    ]
    clean = [f"{generate_text(-n, 30)} {'grölen' * (n % 2)}" for n in range(1, 200)]
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))
    ]
    docs_df = documents(spark, enumerate(toxic + clean))
    model = train_toxicity_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert get_toxicity_flags(
        spark, ["so grölpig", "so grölen", "so grölig"], model
    ) == [True, False, False]


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 0), (1, 1)]])
def test_uninformative_labels_leave_lexicon_unchanged(spark, labels):
    docs_df = documents(spark, enumerate(["one", "two"]))
    model = train_toxicity_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert model.lexicon == ToxicityModel().lexicon


def test_toxicity_model_is_accurate_on_held_out_data(spark, data_root):
    scores = queries.toxicity_scores(spark, str(data_root / "sf0.1")).toPandas()
    labels = pd.read_parquet(data_root / "sf0.1" / "labels.parquet")
    positive_rates = (
        scores[scores["held_out"]].merge(labels).groupby("toxic")["predicted"].mean()
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
