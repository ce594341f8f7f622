"""Tokenise batches of texts and hash their words and shingles."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pinfold.llm.ragged import Ragged, concat_ranges, mix64

LETTER, NUMBER, SPACE, OTHER = range(4)

# An odd number with evenly distributed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15

# The four high bytes are the UTF-8 lead bytes of all non-ASCII whitespace characters.
_SPACE_BEFORE_WORD = re.compile(rb" [^\s\xc2\xe1-\xe3]")
_WORDS_PER_BATCH = 1 << 18

_ASCII_CLASSES = bytes(
    (
        LETTER
        if byte.isalpha()
        else NUMBER if byte.isdigit() else SPACE if byte.isspace() else OTHER
    )
    for byte in (bytes([code]) for code in range(256))
)


def split_long_text(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Split a single-text batch into chunks of about ``chunk_bytes``; yield other batches as is.

    Splits occur only at a space before a word, so per-word results can be summed across chunks.
    """
    if len(texts) != 1:
        yield texts
        return
    data, start = Ragged.of_bytes(texts).values, 0
    while True:
        boundary = _SPACE_BEFORE_WORD.search(data, start + chunk_bytes)
        chunk = data[start : boundary.start() if boundary else None]
        yield Ragged.of_lengths(chunk, [len(chunk)]).to_strings()
        if not boundary:
            return
        start = boundary.start()


def classify_bytes(encoded: np.ndarray) -> np.ndarray:
    """For each byte of valid UTF-8, return the Unicode class of the character it belongs to."""
    classes = np.frombuffer(bytearray(encoded).translate(_ASCII_CLASSES), np.uint8)
    non_ascii = np.flatnonzero(encoded >= 0x80)
    if len(non_ascii):
        char_starts = np.flatnonzero(encoded[non_ascii] >= 0xC0)
        chars = Ragged(encoded[non_ascii], np.append(char_starts, len(non_ascii)))
        checks = (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
        masks = [
            check(chars.to_strings()).to_numpy(zero_copy_only=False) for check in checks
        ]
        classes[non_ascii] = chars.spread(
            np.select(masks, [LETTER, NUMBER, SPACE], OTHER)
        )
    return classes


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``text.values[starts[i]:ends[i]]``; ``offsets`` groups the words by text."""

    text: Ragged
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenise on ASCII whitespace."""
        text = Ragged.of_bytes(texts)
        data = text.values
        return cls._of_runs(text, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))

    @classmethod
    def alphanumeric(cls, texts: pa.Array, joiners: bytes = b"") -> "Words":
        """Tokenise into lowercase alphanumeric runs, merging runs split by one ``joiners`` byte."""
        text = Ragged.of_bytes(pc.utf8_lower(texts))
        in_word = classify_bytes(text.values) <= NUMBER
        if joiners:
            gaps = np.flatnonzero(in_word[:-2] & ~in_word[1:-1] & in_word[2:]) + 1
            gaps = gaps[np.isin(text.values[gaps], list(joiners))]
            in_word[gaps] = ~np.isin(gaps, text.offsets) & ~np.isin(
                gaps + 1, text.offsets
            )
        return cls._of_runs(text, in_word)

    @classmethod
    def _of_runs(cls, text: Ragged, in_word: np.ndarray) -> "Words":
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(text, starts, ends, np.searchsorted(starts, text.offsets))

    def text_numbers(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each selected word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def spellings(self, word_indices: np.ndarray | slice) -> pa.Array:
        """Return the selected words as strings."""
        starts = self.starts[word_indices]
        lengths = self.ends[word_indices] - starts
        return Ragged.of_lengths(
            self.text.values[concat_ranges(starts, lengths)], lengths
        ).to_strings()

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each whole word, grouped by text. Reads eight bytes at a time."""
        padded = np.concatenate([self.text.values, np.zeros(8, np.uint8)])
        byte_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        hashes = np.empty(len(self.starts), np.uint64)
        for batch_start in range(0, len(hashes), _WORDS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WORDS_PER_BATCH)
            hashes[batch] = _hash_spans(
                byte_windows, self.starts[batch], self.ends[batch]
            )
        return Ragged(hashes, self.offsets)


def _hash_spans(
    byte_windows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    def hash_blocks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        remaining = bytes_left.view(np.uint64)
        span_bytes = byte_windows[positions] << (64 - 8 * np.minimum(remaining, 8))
        return mix64(span_bytes + remaining * GOLDEN_RATIO_64)

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    offsets = Ragged.of_lengths(8 * concat_ranges(1, extra_blocks), extra_blocks)
    positions = offsets.spread(starts[long_spans]) + offsets.values
    hashes[long_spans] += offsets.holding(
        hash_blocks(positions, offsets.spread(ends[long_spans]) - positions)
    ).reduce(np.add)
    return hashes


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash each sliding window of ``width`` word hashes, in text order.

    A text with fewer words produces one shingle, and a text without words produces none.
    """
    padding = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    pad_indices = np.append(
        np.repeat(words.offsets[1:], padding), np.repeat(words.offsets[-1], width - 1)
    )
    padded = np.insert(words.values, pad_indices, 0)
    windows = Ragged.of_lengths(
        np.zeros(len(padded) - width + 1, np.uint64), words.lengths + padding
    )
    state = windows.values
    for shift in range(width):
        state *= GOLDEN_RATIO_64
        state += padded[shift : shift + len(state)]
    shingles = windows.heads(np.maximum(windows.lengths - width + 1, 0))
    return shingles.holding(mix64(shingles.values))


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return sorted, distinct shingle hashes per text. Splits on whitespace, ignores ASCII case."""
    return hash_shingles(
        Words.between_spaces(pc.ascii_lower(texts)).hashes(), width
    ).distinct()
