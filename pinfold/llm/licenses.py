"""Detect license texts and notices using conditional compression.

A block of text compresses much better when the compression dictionary contains the same license.
Each candidate block is compressed with each template as a raw Zstandard dictionary. Templates are
ranked by bytes saved, and the top matches are verified against the block with a word-level diff.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from difflib import Match, SequenceMatcher
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from pinfold.llm.frames import sanitize_text, chunk_texts
from pinfold.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from pinfold.llm.ragged import Ragged, find_run_offsets
from pinfold.llm.words import Words, hash_shingles

# Words that reverse a permission or obligation when added or removed.
DECISIVE_WORDS = frozenset(
    "not no non nor neither never without except unless only must prohibited forbidden".split()
)

# A candidate block is a sequence of three-word template shingles with only short gaps between them.
_PHRASE_WORDS, _MAX_GAP_WORDS = 3, 40
# Templates shorter than this must match exactly, because every word is significant.
_NOTICE_WORDS = 20
_MAX_TOP_MATCHES = 8
_COMPRESSION_LEVEL = 6
_BLOCK_CACHE_SIZE = 4096

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "saved_bytes": pa.int64(),
            "wording": pa.string(),
            "differences": pa.list_(pa.string()),
        }
    )
)

Block = tuple[str, ...]


def find_licenses(
    text: Column | str,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    tolerance: float = 0.2,
) -> Column:
    """Return an array of all licenses in the text, in order; empty for null or empty text.

    Each struct contains the ``license``, its zero-based ``start`` and ``end`` code point offsets,
    ``saved_bytes``, and the ``differences`` from the template as ``-missing words`` and ``+added
    words``. ``tolerance`` is the fraction of a long template's words that may differ. ``wording``
    is ``exact``, ``variant``, or ``altered``; the last means a decisive word or a version differs
    and needs manual review. Overlapping matches resolve to the template with the highest word
    agreement, with ties broken by template order.
    """
    tokenized_templates = _tokenize_texts([template.text for template in templates])
    if not tokenized_templates or min(map(len, tokenized_templates)) < _PHRASE_WORDS:
        raise ValueError(
            f"there must be templates, each of {_PHRASE_WORDS} words at least"
        )
    names = [template.license for template in templates]

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _LicenseScanner(names, tokenized_templates, tolerance)
        for texts in batches:
            yield pa.concat_arrays(
                [scanner.scan(texts[rows]) for rows in chunk_texts(texts)]
            )

    return arrow_udf(scan, from_arrow_type(_FINDINGS_TYPE))(sanitize_text(text))


@dataclass(frozen=True)
class _Finding:
    """A verified template match covering the word range ``[first, stop)``."""

    template: int
    first: int
    stop: int
    agreement: int
    saved_bytes: int
    changes: list[tuple[Block, Block]]

    def shifted(self, offset: int) -> "_Finding":
        return replace(self, first=self.first + offset, stop=self.stop + offset)

    def wording(self) -> str:
        for missing, added in self.changes:
            if DECISIVE_WORDS & (set(missing) ^ set(added)) or any(
                map(str.isdigit, missing)
            ):
                return "altered"
        return "variant" if self.changes else "exact"

    def differences(self) -> list[str]:
        diff_entries = (pair for change in self.changes for pair in zip("-+", change))
        return [sign + " ".join(words) for sign, words in diff_entries if words]


class _LicenseScanner:
    """Per-task scanner that holds the template compressors and an LRU cache of block results."""

    def __init__(
        self, names: list[str], templates: list[Block], tolerance: float
    ) -> None:
        self.names = names
        self.wordings = templates
        self.tolerance = tolerance
        encoded = [_encode(words) for words in templates]
        word_hashes = Words.alphanumeric(pa.array(encoded, pa.string())).hashes()
        self.phrases = np.unique(hash_shingles(word_hashes, _PHRASE_WORDS).values)
        self.spelled_phrases = {
            words[i : i + _PHRASE_WORDS]
            for words in templates
            for i in range(len(words))
        }
        self.may_be_phrase = np.zeros(1 << 18, bool)
        self.may_be_phrase[self.phrases >> 46] = True
        self.plain = zstandard.ZstdCompressor(_COMPRESSION_LEVEL)
        self.primed = [_build_dictionary_compressor(template) for template in encoded]
        self.full_savings = [
            max(
                len(self.plain.compress(template)) - len(compressor.compress(template)),
                1,
            )
            for template, compressor in zip(encoded, self.primed)
        ]
        self.longest_match = int(max(map(len, templates)) * (1 + tolerance)) + 1
        self.best_finding = lru_cache(_BLOCK_CACHE_SIZE)(self._best_finding)

    def scan(self, texts: pa.Array) -> pa.Array:
        words = Words.alphanumeric(texts)
        continuation_offsets = np.flatnonzero(words.text.values & 0xC0 == 0x80)
        results = [[] for _ in range(len(texts))]
        for row, block_start, block_stop in self._candidate_blocks(words.hashes()):
            for finding in self._findings_in(words, block_start, block_stop):
                offsets = [words.starts[finding.first], words.ends[finding.stop - 1]]
                offsets = np.array([words.text.offsets[row], *offsets])
                row_start, start, end = offsets - np.searchsorted(
                    continuation_offsets, offsets
                )
                details = (
                    finding.saved_bytes,
                    finding.wording(),
                    finding.differences(),
                )
                name = self.names[finding.template]
                results[row].append(
                    (name, start - row_start, end - row_start, *details)
                )
        return pa.array(results, _FINDINGS_TYPE)

    def _candidate_blocks(self, word_hashes: Ragged) -> Iterator[tuple[int, int, int]]:
        """Return the row index and the start and stop word offsets of each candidate block."""
        shingles = hash_shingles(word_hashes, _PHRASE_WORDS)
        candidates = np.flatnonzero(
            self.may_be_phrase[(shingles.values >> 46).view(np.int64)]
        )
        matches = candidates[np.isin(shingles.values[candidates], self.phrases)]
        rows = np.searchsorted(shingles.offsets, matches, "right") - 1
        starts = matches - shingles.offsets[rows] + word_hashes.offsets[rows]
        is_boundary = (np.diff(starts, prepend=0) > _MAX_GAP_WORDS) | (
            np.diff(rows, prepend=0) > 0
        )
        bounds = find_run_offsets(np.cumsum(is_boundary))
        return zip(
            rows[bounds[:-1]],
            starts[bounds[:-1]],
            starts[bounds[1:] - 1] + _PHRASE_WORDS,
        )

    def _findings_in(self, words: Words, start: int, stop: int) -> Iterator[_Finding]:
        """Scan a block in overlapping windows to keep the cost linear in its length."""
        while start < stop:
            window_end = min(stop, start + 2 * self.longest_match)
            stride = window_end - start if window_end == stop else self.longest_match
            window = tuple(words.spellings(slice(start, window_end)).to_pylist())
            findings = [
                finding
                for finding in self._all_findings(window)
                if finding.first < stride
            ]
            yield from (finding.shifted(start) for finding in findings)
            start += max([stride, *(finding.stop for finding in findings)])

    def _all_findings(self, block: Block) -> list[_Finding]:
        """Take the best match, then search both sides of it. Split and retry unmatched spans."""
        findings, pending_spans = [], [(0, len(block))]
        while pending_spans:
            start, stop = pending_spans.pop()
            if stop - start >= _PHRASE_WORDS and (
                best := self.best_finding(block[start:stop])
            ):
                findings.append(best.shifted(start))
                pending_spans += [
                    (start, start + best.first),
                    (start + best.stop, stop),
                ]
            else:
                pending_spans += set(self._gapless_spans(block, start, stop)) - {
                    (start, stop)
                }
        return sorted(findings, key=lambda finding: finding.first)

    def _gapless_spans(
        self, block: Block, start: int, stop: int
    ) -> Iterator[tuple[int, int]]:
        """Yield runs of template shingles, since a wide block can mask a short notice's savings."""

        def is_template_shingle(offset: int) -> bool:
            return block[offset : offset + _PHRASE_WORDS] in self.spelled_phrases

        for is_match, run in groupby(
            range(start, stop - _PHRASE_WORDS + 1), is_template_shingle
        ):
            if is_match:
                starts = list(run)
                yield starts[0], starts[-1] + _PHRASE_WORDS

    def _best_finding(self, block: Block) -> _Finding | None:
        savings = self._savings(_encode(block))
        # Weight bytes saved by template coverage so that length alone does not favor a template.
        ranking = np.argsort(-(savings**2) / self.full_savings, kind="stable")
        top_indices = [
            int(index) for index in ranking[:_MAX_TOP_MATCHES] if savings[index] > 0
        ]
        findings = [
            self._confirm(index, block, int(savings[index])) for index in top_indices
        ]
        return max(
            filter(None, findings),
            key=lambda f: (f.agreement, -f.template),
            default=None,
        )

    def _savings(self, block: bytes) -> np.ndarray:
        sizes = np.array(
            [len(compressor.compress(block)) for compressor in self.primed]
        )
        return (len(self.plain.compress(block)) - sizes).clip(min=0)

    def _confirm(
        self, template_index: int, block: Block, saved_bytes: int
    ) -> _Finding | None:
        template = self.wordings[template_index]
        max_edits = (
            int(self.tolerance * len(template)) if len(template) >= _NOTICE_WORDS else 0
        )
        if len(block) < len(template) - max_edits:
            return None
        matcher = SequenceMatcher(None, template, block, autojunk=False)
        runs = _select_densest_runs(matcher.get_matching_blocks()[:-1])
        if not runs:
            return None
        start = runs[0].b
        stop = runs[-1].b + runs[-1].size
        padded_runs = [Match(0, start, 0), *runs, Match(len(template), stop, 0)]
        gaps = [
            (
                template[left.a + left.size : right.a],
                block[left.b + left.size : right.b],
            )
            for left, right in zip(padded_runs, padded_runs[1:])
        ]
        edits = sum(max(map(len, gap)) for gap in gaps)
        if edits > max_edits:
            return None
        score = sum(run.size for run in runs) - edits
        return _Finding(
            template_index, start, stop, score, saved_bytes, list(filter(any, gaps))
        )


def _tokenize_texts(texts: list[str]) -> list[Block]:
    words = Words.alphanumeric(pa.array(texts, pa.string()))
    tokens = words.spellings(slice(None)).to_pylist()
    return [
        tuple(tokens[start:stop])
        for start, stop in zip(words.offsets, words.offsets[1:])
    ]


def _encode(words: Block) -> bytes:
    # Pad the input because Zstandard does not search for matches in its last bytes.
    return f" {' '.join(words)} ".encode() + bytes(32)


def _build_dictionary_compressor(template: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(template, zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary)


def _select_densest_runs(runs: list[Match]) -> list[Match]:
    """Return the consecutive runs that maximize matched words minus a penalty for block gaps."""
    best_slice = slice(0)
    best_score = 0
    start = 0
    score = 0
    for index, run in enumerate(runs):
        if index:
            score -= (run.b - runs[index - 1].b - runs[index - 1].size) / 2
        if score <= 0:
            start, score = index, 0
        score += run.size
        if score > best_score:
            best_slice = slice(start, index + 1)
            best_score = score
    return runs[best_slice]
