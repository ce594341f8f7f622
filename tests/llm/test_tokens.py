import os
import random
import string
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex
from tokenizers import Tokenizer

from pinfold.llm import queries
from pinfold.llm.tokens import BytePairEncoding, token_count
from pinfold.llm.words import split_long_text
from tests.llm.samples import evaluate

TEXT_FRAGMENTS = [
    *"aastrevmld'''  \n\t.,-019éß漢😀\x00\x1c\x85\xa0 ́²Ⅷ",
    *["<|endoftext|>", "<|end", "oftext|>", "'re", "'ll", "'S", " the", "aaaa", "\r\n"],
]


@pytest.fixture(scope="module")
def vocabulary() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / queries.VOCABULARY_FILE


@pytest.fixture(scope="module")
def encoding(vocabulary) -> BytePairEncoding:
    return BytePairEncoding.from_file(vocabulary)


@pytest.fixture(scope="module")
def library_counts(vocabulary):
    tokenizer = Tokenizer.from_file(str(vocabulary))
    return lambda texts: [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_token_counts_match_tokenizers_library(encoding, library_counts, texts):
    assert encoding.count(pa.array(texts)).to_pylist() == library_counts(texts)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=20).map("".join),
    st.integers(1, 9),
)
def test_splitting_long_text_preserves_token_count(
    encoding, library_counts, text, limit
):
    chunks = list(split_long_text(pa.array([text]), limit))
    assert "".join(chunk[0].as_py() for chunk in chunks) == text
    assert [
        sum(encoding.count(chunk)[0].as_py() for chunk in chunks)
    ] == library_counts([text])


def test_character_classes_match_tokenizers_library(encoding, library_counts):
    characters = [
        chr(code_point)
        for code_point in range(0x32400)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "'s  ".join(characters[start : start + 200])
        for start in range(0, len(characters), 200)
    ]
    assert encoding.count(pa.array(texts)).to_pylist() == library_counts(texts)


def test_token_count_handles_edge_cases_and_long_texts(spark, encoding, library_counts):
    long_word = "".join(random.Random(1).choices(string.ascii_lowercase, k=200_000))
    texts = [
        None,
        "",
        " ",
        "same",
        "same",
        "a" * 300_001,
        long_word,
        "so long. " * 400_000,
    ]
    expected = library_counts([text or "" for text in texts])
    assert evaluate(spark, texts, token_count("text", encoding)) == expected
    assert evaluate(spark, [], token_count("text", encoding)) == []


def test_invalid_utf8_bytes_count_as_replacement_characters(
    spark, encoding, library_counts
):
    # Intentionally invalid UTF-8.
    invalid_text = unhex(lit("61FF62")).cast("string")
    assert evaluate(spark, [""], token_count(invalid_text, encoding)) == library_counts(
        ["a�b"]
    )


def test_rejects_non_byte_level_vocabulary(vocabulary):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoding.from_file(vocabulary.with_name("word_bpe_49k.json"))


def test_token_counts_query_covers_every_document(
    spark, corpus_dir, corpus_texts, library_counts
):
    counts = library_counts(corpus_texts.values())
    assert sorted(queries.token_counts(spark, corpus_dir).collect()) == sorted(
        (doc_id, len(text.encode()), count, count > 512)
        for (doc_id, text), count in zip(corpus_texts.items(), counts)
    )
