"""Find the nearest lexicon term by intersecting Levenshtein automata with a trie.

Based on Schulz and Mihov, "Fast String Correction with Levenshtein Automata" (2002). Each word has
an automaton that accepts all strings within a small edit distance. The automata for a batch of
words traverse the trie breadth-first, pruning a branch as soon as they have no active states.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pinfold.llm.ragged import Ragged, concat_ranges

# Automaton states with the same edit count are packed into one 64-bit integer.
MAX_WORD_CHARS = 62

_MAX_SEARCH_STATES = 1 << 19


@dataclass(frozen=True)
class TermTrie:
    """A trie with nodes numbered breadth-first, so each node's children are contiguous.

    Each node stores its ``letter`` as an index into ``alphabet`` and the ``term`` that ends there
    (or -1). For the terms in its subtree, it also stores the maximum edit distance
    (``most_edits``) and the ``shortest`` and ``longest`` word lengths that can match.
    """

    alphabet: np.ndarray
    child_offsets: np.ndarray
    letter: np.ndarray
    term: np.ndarray
    most_edits: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray
    allowed_edits: np.ndarray

    @classmethod
    def of(cls, terms: Mapping[str, int]) -> "TermTrie":
        """Build a trie from terms and their maximum edit distances. Term ids follow input order."""
        if any(
            not term or len(term) + edits > MAX_WORD_CHARS
            for term, edits in terms.items()
        ):
            raise ValueError(
                f"a term and its edits must make 1 to {MAX_WORD_CHARS} characters"
            )
        unique_prefixes = {
            term[:end] for term in terms for end in range(1, len(term) + 1)
        }
        prefixes = [
            "",
            *sorted(unique_prefixes, key=lambda prefix: (len(prefix), prefix)),
        ]
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = [nodes[prefix[:-1]] for prefix in prefixes[1:]]
        child_offsets = 1 + np.searchsorted(parents, np.arange(len(nodes) + 1))
        code_points = [0, *(ord(prefix[-1]) for prefix in prefixes[1:])]
        alphabet, letters = np.unique(code_points, return_inverse=True)

        term_ids = np.full(len(nodes), -1)
        shortest = np.full(len(nodes), MAX_WORD_CHARS)
        max_edits, longest = np.zeros((2, len(nodes)), np.int64)
        for term_id, (term, edits) in enumerate(terms.items()):
            path = [nodes[term[:end]] for end in range(len(term) + 1)]
            term_ids[path[-1]] = term_id
            np.maximum.at(max_edits, path, edits)
            np.minimum.at(shortest, path, len(term) - edits)
            np.maximum.at(longest, path, len(term) + edits)
        allowed_edits = np.array(list(terms.values()), np.int64)
        return cls(
            alphabet,
            child_offsets,
            letters,
            term_ids,
            max_edits,
            shortest,
            longest,
            allowed_edits,
        )

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's nearest term id (-1 if none matches) and edit distance.

        A term only matches within its allowed edits. An edit is an insertion, deletion,
        substitution or adjacent transposition. Ties go to the lowest term id.
        """
        encoded = Ragged.of_code_points(words)
        num_terms = max(len(self.allowed_edits), 1)
        lengths = encoded.lengths
        sentinel = (self.most_edits[0] + 1) * num_terms
        best = np.full(len(words), sentinel)
        candidates = np.flatnonzero(
            (lengths >= self.shortest[0]) & (lengths <= self.longest[0])
        )
        batch_size = max(_MAX_SEARCH_STATES // max(num_terms, len(self.alphabet)), 1)
        for start in range(0, len(candidates), batch_size):
            batch = candidates[start : start + batch_size]
            code_points = encoded.values[
                concat_ranges(encoded.offsets[batch], lengths[batch])
            ]
            for word_ids, term_ids, distances in self._walk(
                Ragged.of_lengths(code_points, lengths[batch])
            ):
                np.minimum.at(best, batch[word_ids], distances * num_terms + term_ids)
        return np.where(best < sentinel, best % num_terms, -1), best // num_terms

    def _letter_masks(self, words: Ragged) -> np.ndarray:
        """Return, per word and letter, a bitmask of the states reachable without an edit."""
        letters = np.searchsorted(self.alphabet, words.values)
        in_alphabet = self.alphabet.take(letters, mode="clip") == words.values
        bits = np.uint64(1) << concat_ranges(1, words.lengths)[in_alphabet].view(
            np.uint64
        )
        masks = np.zeros(len(words) * len(self.alphabet), np.uint64)
        np.add.at(
            masks,
            (words.row_numbers() * len(self.alphabet) + letters)[in_alphabet],
            bits,
        )
        return masks.reshape(len(words), -1)

    def _walk(self, words: Ragged):
        """Yield the matching word ids, term ids and edit distances at each trie level.

        Bit ``i`` of ``states[e]`` is set if the path is within ``e`` edits of the word's first
        ``i`` characters. ``swaps`` holds the states with a pending transposition.
        """
        masks = self._letter_masks(words)
        lengths = words.lengths
        accept_masks = np.uint64(1) << lengths.view(np.uint64)
        word_ids = np.arange(len(words))
        nodes = np.zeros(len(words), np.int64)
        initial_states = (2 << np.arange(self.most_edits[0] + 1, dtype=np.uint64)) - 1
        states = np.repeat(initial_states[:, None], len(words), axis=1)
        swaps = np.zeros_like(states[1:])
        while len(word_ids):
            child_counts = self.child_offsets[nodes + 1] - self.child_offsets[nodes]
            parents = np.repeat(np.arange(len(word_ids)), child_counts)
            nodes = concat_ranges(self.child_offsets[nodes], child_counts)
            length = lengths[word_ids][parents]
            in_range = np.flatnonzero(
                (length >= self.shortest[nodes]) & (length <= self.longest[nodes])
            )
            parents = parents[in_range]
            nodes = nodes[in_range]
            word_ids = word_ids[parents]
            prev_states = states.take(parents, axis=1)
            match_masks = masks[word_ids, self.letter[nodes]]

            states = (prev_states << 1) & match_masks
            states[1:] |= (
                prev_states[:-1]
                | prev_states[:-1] << 1
                | swaps.take(parents, 1) & match_masks << 1
            )
            for edits in range(1, len(states)):
                states[edits] |= states[edits - 1] << 1
            swaps = (prev_states[:-1] << 2) & match_masks

            terminals = np.flatnonzero(self.term[nodes] >= 0)
            term_ids = self.term[nodes[terminals]]
            distances = np.count_nonzero(
                states[:, terminals] & accept_masks[word_ids[terminals]] == 0, axis=0
            )
            is_match = distances <= self.allowed_edits[term_ids]
            yield word_ids[terminals[is_match]], term_ids[is_match], distances[is_match]

            active = np.flatnonzero(
                states[self.most_edits[nodes], np.arange(len(nodes))]
            )
            word_ids, nodes = word_ids[active], nodes[active]
            states = states.take(active, axis=1)
            swaps = swaps.take(active, axis=1)
