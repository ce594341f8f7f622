import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pinfold.llm.ragged import Ragged, iter_chunk_slices
from pinfold.llm.words import Words, build_shingle_sets
from tests.llm.samples import tokenize_alphanumeric, tokenize_on_whitespace, shingle_set

TEXT_FRAGMENTS = [
    "a",
    "B",
    "b",
    "É",
    "é",
    " ",
    "\t",
    "\n",
    "\x00",
    "\xa0",
    "—",
    "7",
    "漢",
    "abcdefgh",
    "*",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), min_size=1
)


def ragged_to_lists(ragged: Ragged) -> list[list]:
    return [part.tolist() for part in np.split(ragged.values, ragged.offsets[1:-1])]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_sets_preserve_size_and_overlap(texts, width):
    hashed = ragged_to_lists(
        build_shingle_sets(pa.array(["sliced off", *texts])[1:], width)
    )
    unhashed = [shingle_set(tokenize_on_whitespace(text), width) for text in texts]
    assert [len(row) for row in hashed] == [len(row) for row in unhashed]
    assert len(set().union(*hashed)) == len(set().union(*unhashed))
    assert all(row == sorted(row) for row in hashed)


@settings(deadline=None)
@given(TEXTS)
def test_alphanumeric_tokenization_is_unicode_aware(texts):
    words = Words.alphanumeric(pa.array(texts))
    tokens = np.array(words.spellings(slice(None)).to_pylist(), object)
    assert ragged_to_lists(Ragged(tokens, words.offsets)) == [
        tokenize_alphanumeric(text) for text in texts
    ]


def test_long_word_hash_depends_on_every_byte():
    words = ["a" * i + "b" + "a" * (99 - i) for i in range(100)] + ["a" * 99, "a" * 100]
    assert len(set(Words.between_spaces(pa.array(words)).hashes().values)) == len(words)


def test_joiner_character_merges_words_only_within_a_document():
    words = Words.alphanumeric(pa.array(["a*b c**d e*", "f", "*g"]), b"*")
    assert words.spellings(slice(None)).to_pylist() == ["a*b", "c", "d", "e", "f", "g"]


def test_chunks_cover_all_rows_and_isolate_oversized_row():
    slices = list(iter_chunk_slices(np.array([3, 0, 4, 20, 0, 1]), 8))
    assert slices == [slice(0, 3), slice(3, 4), slice(4, 6)]
