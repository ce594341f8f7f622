"""Count byte-level BPE tokens with merges vectorised across a batch of pre-tokens.

The distinct pre-tokens of a batch are stored in one ragged array of symbols. Each pass merges the
lowest-ranked pair in every pre-token. Once no mergeable pair is left, its length is its token count.
"""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from pinfold.llm.frames import map_text_chunks
from pinfold.llm.ragged import Ragged, concat_ranges
from pinfold.llm.words import SPACE, classify_bytes, split_long_text

# Suffixes that the byte-level pre-tokenizer regex keeps attached to their apostrophe.
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# Each distinct pre-token is merged once per chunk, so larger chunks gain more from deduplication.
_CHUNK_BYTES = 3 << 20


@dataclass(frozen=True)
class BytePairEncoding:
    """BPE merge rules stored as arrays. Symbols 0 to 255 are the raw bytes.

    ``pairs`` holds the mergeable pairs as sorted keys, ``ranks`` the rank of each pair, and
    ``merged`` the output symbol for each rank. ``joinable`` marks byte pairs that a token can span.
    """

    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    joinable: np.ndarray
    special_tokens: tuple[bytes, ...]

    @classmethod
    def from_file(cls, path: str | Path) -> "BytePairEncoding":
        """Read a byte-level BPE in the JSON format of the ``tokenizers`` library."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        symbol_ids = {char: byte for byte, char in enumerate(_build_byte_alphabet())}
        raw_merges = config["model"]["merges"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in raw_merges
        ]
        joinable = np.zeros((256, 256), bool)
        for left, right in merges:
            symbol_ids.setdefault(left + right, len(symbol_ids))
            joinable[symbol_ids[left[-1]], symbol_ids[right[0]]] = True
        keys = np.array(
            [symbol_ids[left] << 32 | symbol_ids[right] for left, right in merges],
            np.int64,
        )
        merged = np.array(
            [symbol_ids[left + right] for left, right in merges], np.int32
        )
        # Append a maximal sentinel key so that lookups need no bounds check.
        keys = np.append(keys, np.iinfo(np.int64).max)
        ranks = np.argsort(keys, kind="stable").astype(np.int32)
        special_tokens = tuple(
            token["content"].encode() for token in config["added_tokens"]
        )
        return cls(keys[ranks], ranks, merged, joinable, special_tokens)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        can_split = not any(b" " in token for token in self.special_tokens)
        chunks = split_long_text(texts, _CHUNK_BYTES) if can_split else [texts]
        return pa.array(sum(map(self._count, chunks)))

    def _count(self, texts: pa.Array) -> np.ndarray:
        text_bytes = Ragged.of_bytes(texts)
        special_starts, special_lengths = _find_special_tokens(
            text_bytes, self.special_tokens
        )
        segment_offsets = np.concatenate(
            [text_bytes.offsets, special_starts, special_starts + special_lengths]
        )
        split_mask = _find_pre_token_boundaries(text_bytes.values, segment_offsets)
        # Also split wherever no merge can cross, since shorter sequences need fewer passes.
        byte_pairs = (
            text_bytes.values[:-1].astype(np.uint16) << 8 | text_bytes.values[1:]
        )
        split_mask[1:-1] |= ~self.joinable.ravel()[byte_pairs]
        split_mask[concat_ranges(special_starts + 1, special_lengths - 1)] = False

        pieces = Ragged(text_bytes.values, np.flatnonzero(split_mask))
        encoded = pieces.to_binary().dictionary_encode()
        distinct_pieces = Ragged.of_bytes(encoded.dictionary.view(pa.large_string()))
        counts = self._surviving_symbols(distinct_pieces)[encoded.indices.to_numpy()]
        counts[np.searchsorted(pieces.offsets, special_starts)] = 1
        counts_by_text = Ragged(
            counts, np.searchsorted(pieces.offsets, text_bytes.offsets)
        )
        return counts_by_text.reduce(np.add)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the number of merges if the pair is not mergeable."""
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, keys)
        return np.where(
            self.pairs[indices] == keys, self.ranks[indices], len(self.merged)
        )

    def _surviving_symbols(self, sequences: Ragged) -> np.ndarray:
        """Return the token count of each non-empty byte sequence after applying all merges."""
        unmergeable_rank = len(self.merged)
        end_rank = len(self.merged) + 1
        counts = sequences.lengths
        active_indices = np.arange(len(sequences))
        symbols = sequences.values.astype(np.int32)
        # ranks[i] is the rank of the pair that starts at symbol i.
        ranks = self._rank(symbols, np.roll(symbols, -1))
        ranks[sequences.offsets[1:] - 1] = end_rank
        while len(active_indices):
            sequence_ranks = Ragged.of_lengths(ranks, counts[active_indices])
            min_ranks = np.minimum.reduceat(ranks, sequence_ranks.starts)
            target_ranks = sequence_ranks.spread(min_ranks)
            keep_mask = target_ranks < unmergeable_rank
            merge_indices = _drop_overlapping_pairs(
                np.flatnonzero((ranks == target_ranks) & keep_mask)
            )
            counts[active_indices] -= np.diff(
                np.searchsorted(merge_indices, sequence_ranks.offsets)
            )
            active_indices = active_indices[min_ranks < unmergeable_rank]

            symbols[merge_indices], ranks[merge_indices] = (
                self.merged[ranks[merge_indices]],
                ranks[merge_indices + 1],
            )
            keep_mask[merge_indices + 1] = False
            is_stale = np.zeros(len(ranks), bool)
            is_stale[merge_indices] = is_stale[merge_indices - 1] = True
            keep_indices = np.flatnonzero(keep_mask)
            symbols = symbols[keep_indices]
            ranks = ranks[keep_indices]
            stale_indices = np.flatnonzero(is_stale[keep_indices] & (ranks != end_rank))
            ranks[stale_indices] = self._rank(
                symbols[stale_indices], symbols[stale_indices + 1]
            )
        return counts


def token_count(text: Column | str, encoding: BytePairEncoding) -> Column:
    """Return the token count of the full text as a long, or 0 for null or empty text.

    No BOS or EOS token is added. A special token that appears in the text counts as one token.
    """
    return map_text_chunks(text, encoding.count, "long", _CHUNK_BYTES)


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise a substitute from U+0100 up."""
    substitutes = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in characters
    ]


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")


def _find_occurrences(
    data: np.ndarray, pattern: bytes, starts: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Filter the first-byte matches in ``starts`` to full ``pattern`` matches within one text."""
    for offset, byte in enumerate(pattern[1:], 1):
        starts = starts[~is_boundary[starts + offset]]
        starts = starts[data[starts + offset] == byte]
    return starts


def _find_special_tokens(
    text_bytes: Ragged, tokens: tuple[bytes, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of special tokens, using leftmost-longest matching."""
    is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
    is_boundary[text_bytes.offsets] = True
    max_length_by_start = {}
    for token in sorted(tokens, key=len):
        starts = _find_occurrences(
            text_bytes.values,
            token,
            np.flatnonzero(text_bytes.values == token[0]),
            is_boundary,
        )
        max_length_by_start.update(dict.fromkeys(starts.tolist(), len(token)))
    matches, previous_end = [], 0
    for start, length in sorted(max_length_by_start.items()):
        if start >= previous_end:
            matches.append((start, length))
            previous_end = start + length
    return tuple(np.array(matches, np.int64).reshape(-1, 2).T)


def _find_pre_token_boundaries(
    data: np.ndarray, segment_offsets: np.ndarray
) -> np.ndarray:
    """Mark pre-token starts and the end of the data. ``segment_offsets`` delimits the texts.

    A pre-token is a contraction, or a run of letters, numbers, whitespace or other characters.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[segment_offsets] = True
    classes = classify_bytes(data)
    split_mask = is_boundary.copy()
    split_mask[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run. If it is a space, it prefixes the next run.
    last_whitespace = np.flatnonzero(
        (classes == SPACE) & split_mask[1:] & ~is_boundary[1:]
    )
    split_mask[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation_byte
    split_mask[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & split_mask[:-1])
    for contraction in CONTRACTIONS:
        starts = _find_occurrences(data, contraction, apostrophes, is_boundary)
        split_mask[starts + 1], split_mask[starts + len(contraction)] = False, True
    return split_mask


def _drop_overlapping_pairs(indices: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in ``aaaa``, by keeping every other one from the left."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(indices, prepend=-2) > 1, indices, 0)
    )
    return indices[(indices - run_start) & 1 == 0]
