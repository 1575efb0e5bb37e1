"""Fuzzy-match words against a lexicon by traversing its trie with Levenshtein automata.

Each word's automaton has one state per (characters consumed, edits used) pair, stored as one bitmask per edit count;
see Wu and Manber, "Fast Text Searching Allowing Errors" (1992). The traversal is breadth-first and vectorized across
a batch of words. A branch is pruned once none of its terms can match.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martkeeper.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    get_text_buffers,
)

MAX_EDITS = 2
MAX_TERM_LETTERS = 40
# Longer words cannot match any term, so inputs can be truncated to fit the state bitmasks in 64 bits.
_MAX_INPUT_LETTERS = MAX_TERM_LETTERS + MAX_EDITS + 1
_WORDS_PER_BATCH = 2048


class FuzzyTrie:
    """A trie of distinct ``terms``, each with its own maximum edit distance (insertions, deletions, substitutions)."""

    def __init__(self, terms: Sequence[str], max_distances: Sequence[int]):
        if not all(0 < len(term) <= MAX_TERM_LETTERS for term in terms):
            raise ValueError(f"a term must have 1 to {MAX_TERM_LETTERS} letters")
        # Number nodes in breadth-first order so that each node's children are contiguous.
        prefixes = {
            "",
            *(term[:end] for term in terms for end in range(1, len(term) + 1)),
        }
        nodes = {
            prefix: node_id
            for node_id, prefix in enumerate(
                sorted(prefixes, key=lambda p: (len(p), p))
            )
        }
        parents = [nodes[prefix[:-1]] if prefix else -1 for prefix in nodes]
        self._children = np.searchsorted(parents, np.arange(len(nodes) + 1))
        self._alphabet, self._letters = np.unique(
            [ord(prefix[-1:] or "\0") for prefix in nodes], return_inverse=True
        )

        self._tolerances = np.array(max_distances)
        # Per node: the index of the term ending there (or -1), and the largest edit distance allowed in its subtree.
        self._terms = np.full(len(nodes), -1)
        self._budgets = np.zeros(len(nodes), np.int64)
        for term_id, term in enumerate(terms):
            path = [nodes[term[:end]] for end in range(len(term) + 1)]
            self._terms[path[-1]] = term_id
            self._budgets[path] = np.maximum(
                self._budgets[path], max_distances[term_id]
            )

    def matches(self, words: pa.Array) -> np.ndarray:
        """Return a (3, num_matches) array of word indices, term indices and edit distances."""
        results = [np.empty((3, 0), np.int64)]
        for start in range(0, len(words), _WORDS_PER_BATCH):
            for word_ids, term_ids, distances in self._walk(
                words[start : start + _WORDS_PER_BATCH]
            ):
                results.append(np.stack([start + word_ids, term_ids, distances]))
        return np.concatenate(results, axis=1)

    def _walk(self, words: pa.Array) -> Iterator[tuple]:
        lengths, char_masks = self._letter_bits(
            pc.utf8_slice_codeunits(words, 0, _MAX_INPUT_LETTERS)
        )
        word_ids = np.arange(len(words))
        node_ids = np.zeros(len(words), np.int64)
        states = np.repeat(
            (2 << np.arange(MAX_EDITS + 1))[:, None] - 1, len(words), axis=1
        )
        while len(word_ids):
            fanout = self._children[node_ids + 1] - self._children[node_ids]
            word_ids = np.repeat(word_ids, fanout)
            node_ids = concat_ranges(self._children[node_ids], fanout)
            prev_states = np.repeat(states, fanout, axis=1)
            states = prev_states << 1 & char_masks.take(
                word_ids * len(self._alphabet) + self._letters[node_ids]
            )
            for edits in range(1, MAX_EDITS + 1):
                states[edits] |= (
                    prev_states[edits - 1]
                    | (prev_states[edits - 1] | states[edits - 1]) << 1
                )
            active = np.flatnonzero(
                states.take(
                    self._budgets[node_ids] * len(word_ids) + np.arange(len(word_ids))
                )
            )
            word_ids = word_ids[active]
            node_ids = node_ids[active]
            states = states.take(active, axis=1)

            terminal = np.flatnonzero(self._terms[node_ids] >= 0)
            term_ids = self._terms[node_ids[terminal]]
            accepted = states[:, terminal] >> lengths[word_ids[terminal]] & 1
            distances = MAX_EDITS + 1 - accepted.sum(axis=0)
            is_match = distances <= self._tolerances[term_ids]
            yield word_ids[terminal[is_match]], term_ids[is_match], distances[is_match]

    def _letter_bits(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word lengths and a bitmask of 1-based positions for each (word, alphabet character) pair."""
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        code_points = np.frombuffer(
            get_text_buffers(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_ids = np.searchsorted(self._alphabet, code_points, "right") - 1
        in_alphabet = self._alphabet[char_ids] == code_points
        flat_indices = (
            offsets_to_segment_ids(lengths_to_offsets(lengths)) * len(self._alphabet)
            + char_ids
        )
        char_masks = np.zeros(len(words) * len(self._alphabet), np.int64)
        np.add.at(
            char_masks,
            flat_indices[in_alphabet],
            1 << concat_ranges(1, lengths)[in_alphabet],
        )
        return lengths, char_masks
