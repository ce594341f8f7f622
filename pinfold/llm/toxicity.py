"""Score toxicity using fuzzy lexicon matching and context cues.

Each mention of a term adds evidence: the term's strength, multiplied by a factor for each cue in
its context window. Quotation, reported speech and negation reduce the evidence, while second-person
targeting increases it. The score is ``1 - exp(-evidence)``, a noisy OR over the mentions.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from pinfold.llm.frames import sanitize_text, chunk_texts
from pinfold.llm.fuzzy_lexicon import TermTrie
from pinfold.llm.words import Words

# Common English insults, used as defaults before training on labelled data.
SEED_TERMS = """
asshole bastard bitch cretin dimwit dumbass idiot imbecile jackass loser moron scum scumbag stupid
""".split()

# Benign English words and names at edit distance 1 from a seed term.
LOOK_ALIKES = """
aitch batch birch boron botch bustard butch closer cretan ditch fitch hitch idiom itch laser loner
looser lose loses lover lower mitch moon moran mormon morn moro morton myron pitch poser witch
""".split()

# Default evidence multiplier for each cue, before training on labelled data.
CUE_FACTORS = {"quoted": 0.15, "reported": 0.3, "denied": 0.3, "aimed": 2.0}

# Symbols used to obfuscate a letter within a word.
MASKING_SYMBOLS = b"*@$!#"

# A term ending in this marker is a stem, which matches when followed by any short suffix.
STEM_MARK = "-"
ENDING_CHARS = range(1, 7)

_OPEN_QUOTE = re.compile(
    r"""(?<![\w.,!?])(?:["'`](?!\s)|[“„‘«])(?:[^"'`“”’»]|\b['’]\b)*\Z"""
)
_CLOSING_QUOTE = re.compile(r"""["'`“”’»](?!\w)""")
_REPORTING = re.compile(
    r"\b(?:said|says|wrote|called|calling|quoted?|word|term|slur|insult"
    r"|sagte|nannte|wort|dit|traité|mot|dijo|llamó|palabra)\b"
)
_DENIAL = re.compile(
    r"(?:\b(?:not|never|nicht|keine?|jamais|nunca)|n['’]t)(?:\s+\w+){0,2}\s+\Z"
)
_SECOND_PERSON = re.compile(r"\b(?:you|your|yourself|dich|bist|toi|vous|eres|tú)\b")

_CONTEXT_WORDS, _MAX_CONTEXT_BYTES = 6, 160
_WORD_CACHE_BITS = 21
_ASSESSMENT_SCHEMA = (
    "struct<score: double, mentions: array<"
    "struct<term: string, spelling: string, cues: int, evidence: double>>>"
)


@dataclass(frozen=True)
class Term:
    """Evidence weights for exact and fuzzy matches of a lexicon term."""

    strength: float = 1.0
    misspelled_strength: float = 0.75


def _build_seed_lexicon() -> dict[str, Term]:
    return dict.fromkeys(SEED_TERMS, Term()) | dict.fromkeys(
        LOOK_ALIKES, Term(0.0, 0.0)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A lowercase lexicon, cue factors, and the background evidence for a text with no matches.

    Exact matches take precedence, so a zero-strength entry prevents a benign word from matching
    a similar toxic term. Other words use their longest stem match, such as ``idiot-``, or their
    fuzzy match, whichever is stronger.
    """

    lexicon: Mapping[str, Term] = field(default_factory=_build_seed_lexicon)
    cue_factors: Mapping[str, float] = field(default_factory=lambda: dict(CUE_FACTORS))
    background: float = 0.01


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance, which is lower for short terms to limit false hits."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


def assess_toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return a struct of the full text's ``score``, from 0 to 1, and ``mentions`` in text order.

    Each mention has a ``term``, ``spelling``, ``evidence`` and a ``cues`` bitmask with one bit per
    entry in ``CUE_FACTORS``. Null or empty text has no mentions and is scored on background
    evidence alone. A misspelling equidistant from two terms matches the stronger one.
    """

    def assess_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _ToxicityScorer(model)
        for texts in batches:
            yield pa.concat_arrays(
                [scorer.assess(texts[chunk]) for chunk in chunk_texts(texts)]
            )

    return arrow_udf(assess_batches, _ASSESSMENT_SCHEMA)(sanitize_text(text))


def compute_context_factors(cues: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Return the product of the active cues' factors for each bitmask."""
    return np.where(cues[:, None] >> np.arange(len(factors)) & 1, factors, 1.0).prod(
        axis=1
    )


class _ToxicityScorer:
    """Per-task scorer with a term trie and a fixed-size cache of word lookups.

    A lookup yields a match code, cached in ``known_readings``: twice the term index, plus one for
    a fuzzy match, or -1 for no match.
    """

    def __init__(self, model: ToxicityModel) -> None:
        lexicon = sorted(
            model.lexicon.items(), key=lambda e: (-e[1].misspelled_strength, e[0])
        )
        self.terms = pa.array([word for word, _ in lexicon], pa.string())
        self.trie = TermTrie.of(
            {
                word: allowed_edits(word)
                for word, term in lexicon
                if term.misspelled_strength > 0
            }
        )
        strength_pairs = [
            (term.strength, term.misspelled_strength) for _, term in lexicon
        ]
        self.strengths = np.append(strength_pairs, 0.0)
        self.factors = np.array([model.cue_factors[cue] for cue in CUE_FACTORS])
        self.background = model.background
        self.known_hashes = np.zeros(1 << _WORD_CACHE_BITS, np.uint64)
        self.known_readings = np.full(1 << _WORD_CACHE_BITS, -1, np.int32)

    def assess(self, texts: pa.Array) -> pa.StructArray:
        words = Words.alphanumeric(texts, MASKING_SYMBOLS)
        match_codes = self._readings(words)
        match_indices = np.flatnonzero(match_codes >= 0)
        text_indices = words.text_numbers(match_indices)
        cues = _detect_cues(words, match_indices)
        evidence = self.strengths[match_codes[match_indices]] * compute_context_factors(
            cues, self.factors
        )
        scores = -np.expm1(
            -self.background - np.bincount(text_indices, evidence, len(texts))
        )
        spellings = words.spellings(match_indices).cast(pa.string())
        mentions = pa.StructArray.from_arrays(
            [
                self.terms.take(match_codes[match_indices] // 2),
                spellings,
                cues,
                evidence,
            ],
            ["term", "spelling", "cues", "evidence"],
        )
        offsets = np.searchsorted(match_indices, words.offsets).astype(np.int32)
        mentions_by_text = pa.ListArray.from_arrays(offsets, mentions)
        return pa.StructArray.from_arrays(
            [scores, mentions_by_text], ["score", "mentions"]
        )

    def _readings(self, words: Words) -> np.ndarray:
        hashes = words.hashes().values
        slots = (hashes >> (64 - _WORD_CACHE_BITS)).view(np.int64)
        match_codes = self.known_readings[slots]
        cache_misses = np.flatnonzero(self.known_hashes[slots] != hashes)
        _, first_indices, inverse_indices = np.unique(
            hashes[cache_misses], return_index=True, return_inverse=True
        )
        unique_misses = cache_misses[first_indices]
        new_codes = self._look_up(words.spellings(unique_misses))
        match_codes[cache_misses] = new_codes[inverse_indices]
        self.known_hashes[slots[unique_misses]] = hashes[unique_misses]
        is_cached = self.known_hashes[slots[unique_misses]] == hashes[unique_misses]
        self.known_readings[slots[unique_misses[is_cached]]] = new_codes[is_cached]
        return match_codes

    def _look_up(self, spellings: pa.Array) -> np.ndarray:
        words = spellings.cast(pa.string())
        prefixes = (
            pc.utf8_slice_codeunits(words, 0, -suffix_length)
            for suffix_length in ENDING_CHARS
        )
        stems = (
            pc.binary_join_element_wise(prefix, STEM_MARK, "") for prefix in prefixes
        )
        longest_stem_indices = pc.coalesce(
            *[pc.index_in(stem, self.terms) for stem in stems]
        )
        stem_codes = 2 * longest_stem_indices.fill_null(-1).to_numpy()
        fuzzy_codes = 2 * self.trie.nearest(spellings)[0] + 1
        prefer_stem = self.strengths[stem_codes.clip(-1)] > self.strengths[fuzzy_codes]
        exact_indices = pc.index_in(words, self.terms).fill_null(-1).to_numpy()
        match_codes = np.select(
            [exact_indices >= 0, prefer_stem],
            [2 * exact_indices, stem_codes],
            fuzzy_codes,
        )
        return np.where(self.strengths[match_codes] > 0, match_codes, -1)


def _detect_cues(words: Words, word_indices: np.ndarray) -> np.ndarray:
    """Return the cue bitmask for each selected word. Context windows stop at text boundaries."""
    text_indices = words.text_numbers(word_indices)
    starts = words.starts[word_indices]
    ends = words.ends[word_indices]
    outer_left = word_indices - _CONTEXT_WORDS - 1
    outer_right = word_indices + _CONTEXT_WORDS + 1
    window_starts = np.where(
        outer_left >= words.offsets[text_indices],
        words.ends.take(outer_left, mode="clip"),
        words.text.offsets[text_indices],
    ).clip(min=starts - _MAX_CONTEXT_BYTES)
    window_ends = np.where(
        outer_right < words.offsets[text_indices + 1],
        words.starts.take(outer_right, mode="clip"),
        words.text.offsets[text_indices + 1],
    ).clip(max=ends + _MAX_CONTEXT_BYTES)

    def decode_span(start: int, stop: int) -> str:
        return words.text.values[start:stop].tobytes().decode(errors="ignore")

    bitmasks = map(
        _detect_window_cues,
        map(decode_span, window_starts, starts),
        map(decode_span, ends, window_ends),
    )
    return np.fromiter(bitmasks, np.int32)


def _detect_window_cues(before: str, after: str) -> int:
    cue_matches = {
        "quoted": _OPEN_QUOTE.search(before) and _CLOSING_QUOTE.search(after),
        "reported": _REPORTING.search(before),
        "denied": _DENIAL.search(before),
    }
    cue_matches["aimed"] = not any(cue_matches.values()) and _SECOND_PERSON.search(
        f"{before} {after}"
    )
    return sum(1 << bit for bit, cue in enumerate(CUE_FACTORS) if cue_matches[cue])
