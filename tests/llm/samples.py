"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "en": "th he in er an ing ed ly wh sh".split(),
    "de": "sch ung keit ein ü ß tz ver ge lich".split(),
    "fr": "eau é è ment oi que ç aux ai ier".split(),
    "ru": "ст но ов пр ен ра ко ли ть ия".split(),
}

# Column names that the operators use for intermediate and output columns.
CLASHING_NAMES = """
id size label draw cell group features piece carried listed row score copies copies_plan new_shard
tokens key rate target component_id n_rows item_id
""".split()


def generate_words(seed, num_words: int, lang: str = "en") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed, num_words: int, lang: str = "en") -> str:
    return " ".join(generate_words(seed, num_words, lang))


def apply_random_edits(words: list[str], num_edits: int, seed) -> str:
    rng, edited = random.Random(seed), list(words)
    for _ in range(num_edits):
        i = rng.randrange(len(edited))
        edited[i : i + 1] = rng.choice(
            [[], ["x"], [edited[i], "y"], generate_words(rng.random(), 1)]
        )
    return " ".join(edited)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples of ID, text and, optionally, language and source."""
    return spark.createDataFrame(
        [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    ).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("theirs") for name in [*CLASHING_NAMES, "a.b"]})


def evaluate(spark: SparkSession, texts: list[str | None], column) -> list:
    """Evaluate a column expression on each text and return the values in input order."""
    df = with_clashing_columns(documents(spark, enumerate(texts)))
    return [value for _, value in sorted(df.select("doc_id", column).collect())]


def tokenize_on_whitespace(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingle_set(words: list, shingle_size: int = 5) -> set[tuple]:
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return {tuple(words[start : start + shingle_size]) for start in starts}


def brute_force_components(
    texts: dict[int, str | None], threshold_pct: int = 80, shingle_size: int = 5
) -> list:
    """Return each document's ID, shingle count and the smallest ID in its connected component.

    Two documents are linked if their Jaccard similarity is at least ``threshold_pct`` percent.
    """
    shingles = {
        doc_id: shingle_set(tokenize_on_whitespace(text), shingle_size)
        for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(
        [doc_id for doc_id in shingles if shingles[doc_id]], 2
    ):
        if components[left] is not components[right]:
            overlap = len(shingles[left] & shingles[right])
            if 100 * overlap >= threshold_pct * (
                len(shingles[left]) + len(shingles[right]) - overlap
            ):
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id])) for doc_id in shingles
    ]
