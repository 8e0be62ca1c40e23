"""A gap-weighted subsequence kernel between sentences and landmark words.

Two words are similar if they share short character subsequences, including the surrounding
spaces. A gap only reduces a subsequence's weight, so the similarity is robust to character
insertions and deletions. The kernel of two sentences is the sum over their word pairs.

Only subsequences that occur in a landmark contribute. They are stored in a trie whose traversal is
vectorized over text positions, so the cost per character is independent of the landmark count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staylift.llm.arrays import to_byte_buffer, sizes_to_offsets, chunk_by_bytes

# Text positions per trie traversal batch, sized to keep their states in the CPU cache.
_POSITIONS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel parameters: subsequence `length`, up to `max_gaps` gaps, and a `decay` per gap."""

    length: int = 5
    max_gaps: int = 2
    decay: float = 0.9

    def norms(self, word_lengths: np.ndarray) -> np.ndarray:
        """Return the norm for each word length, assuming no repeated subsequences."""
        squared_norms = sum(
            math.comb(gaps + self.length - 2, gaps)
            * self.decay ** (2 * gaps)
            * np.maximum(word_lengths - self.length - gaps + 1, 0)
            for gaps in range(self.max_gaps + 1)
        )
        return np.sqrt(np.maximum(squared_norms, 1))


class _PaddedCharacters(NamedTuple):
    """Code points for a batch of sentences, with each word padded by a space on both sides."""

    points: np.ndarray
    word_starts: np.ndarray
    sentence_of_word: np.ndarray

    @classmethod
    def of(cls, sentences: pa.Array) -> _PaddedCharacters:
        word_lists = pc.split_pattern(sentences.cast(pa.string()), " ")
        words = pc.binary_join_element_wise(" ", word_lists.flatten(), " ", "")
        code_points = np.frombuffer(
            str(to_byte_buffer(words)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        sentence_ids = pc.list_parent_indices(word_lists).to_numpy()
        return cls(
            code_points,
            sizes_to_offsets(pc.utf8_length(words).to_numpy()),
            sentence_ids,
        )


class Landmarks:
    """Landmark words that form the basis of a Nyström kernel approximation."""

    def __init__(self, words: list[str], kernel: SubsequenceKernel) -> None:
        self.words, self._kernel = words, kernel
        chars = _PaddedCharacters.of(pa.array(words, pa.string()))
        alphabet = np.unique(chars.points)
        self._symbols = np.zeros(alphabet.max() + 2, np.int32)
        self._symbols[alphabet] = np.arange(len(alphabet)) + 1
        self._base = len(alphabet) + 1

        # An identity transition encodes each subsequence as an integer, one digit per character.
        landmark_ids, codes, weights = self._subsequences(
            chars, lambda level, codes: codes
        )
        self._trie = []
        prev_prefixes = np.zeros(1, np.int64)
        for level in range(kernel.length):
            prefixes = np.unique(codes // self._base ** (kernel.length - 1 - level))
            parents = np.searchsorted(prev_prefixes, prefixes // self._base) + (
                level > 0
            )
            transitions = np.zeros((len(prev_prefixes) + 1) * self._base, np.int64)
            transitions[parents * self._base + prefixes % self._base] = (
                np.arange(len(prefixes)) + 1
            )
            self._trie.append(transitions)
            prev_prefixes = prefixes

        # Build an inverted index from subsequence id (1-based) to the landmarks that contain it.
        entries = (np.searchsorted(prev_prefixes, codes) + 1) * len(
            words
        ) + landmark_ids
        entries, inverse = np.unique(entries, return_inverse=True)
        self._features, self._owners = np.divmod(entries, len(words))
        self._weights = np.bincount(inverse, weights)
        self._first_owner = sizes_to_offsets(
            np.bincount(self._features, minlength=len(prev_prefixes) + 1)
        )

    def kernel_rows(self, sentences: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with one row per sentence and one column per landmark."""
        rows, num_landmarks = [], len(self.words)
        for chunk in chunk_by_bytes(sentences, _POSITIONS_PER_BATCH):
            sentence_ids, features, weights = self._subsequences(
                _PaddedCharacters.of(chunk), self._descend
            )
            offsets = self._first_owner[features]
            counts = self._first_owner[features + 1] - offsets
            entries = np.arange(counts.sum()) + np.repeat(
                offsets - sizes_to_offsets(counts)[:-1], counts
            )
            flat_indices = (
                np.repeat(sentence_ids * num_landmarks, counts) + self._owners[entries]
            )
            terms = np.repeat(weights, counts) * self._weights[entries]
            rows.append(
                np.bincount(flat_indices, terms, len(chunk) * num_landmarks).astype(
                    np.float32
                )
            )
        return np.concatenate([np.empty(0, np.float32), *rows]).reshape(
            -1, num_landmarks
        )

    def whitening(self) -> np.ndarray:
        """Return the map from kernel rows to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel_rows(pa.array(self.words)).astype(np.float64)
        )
        is_significant = eigenvalues > 1e-4
        return (
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
        ).astype(np.float32)

    def expansion(self, sentences: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Compute `kernel_rows(sentences) @ coefficients` using precomputed trie leaf scores."""
        terms = self._weights * coefficients[self._owners]
        leaf_scores = np.bincount(self._features, terms, 1).astype(np.float32)
        tables = [*self._trie[:-1], leaf_scores[self._trie[-1]]]
        chars = _PaddedCharacters.of(sentences)
        position_scores = np.zeros(len(chars.points), np.float32)
        for positions, weights, values in self._walk(
            chars, lambda level, indices: tables[level].take(indices)
        ):
            position_scores[positions] += weights * values
        starts = chars.word_starts
        word_scores = np.add.reduceat(
            position_scores, starts[:-1]
        ) / self._kernel.norms(np.diff(starts))
        return np.bincount(chars.sentence_of_word, word_scores, len(sentences))

    def _descend(self, level: int, indices: np.ndarray) -> np.ndarray:
        return self._trie[level].take(indices)

    def _subsequences(
        self, chars: _PaddedCharacters, transition: Callable
    ) -> tuple[np.ndarray, ...]:
        """Return the sentence index, final state and weight of each subsequence in the trie."""
        word_lengths = np.diff(chars.word_starts)
        position_to_word = np.repeat(np.arange(len(word_lengths)), word_lengths)
        matches = []
        for positions, weights, states in self._walk(chars, transition):
            matched = np.flatnonzero((states > 0) & (weights > 0))
            matches.append(
                (
                    position_to_word[positions][matched],
                    states[matched],
                    weights[matched],
                )
            )
        word_ids, states, weights = map(np.concatenate, zip(*matches))
        return (
            chars.sentence_of_word[word_ids],
            states,
            weights / self._kernel.norms(word_lengths)[word_ids],
        )

    def _walk(self, chars: _PaddedCharacters, transition: Callable) -> Iterator[tuple]:
        """Yield the positions, weights and final states for each batch and gap pattern.

        The weight is 0 where the subsequence would run past the end of its word.
        """
        kernel, starts = self._kernel, chars.word_starts
        max_span = kernel.length + kernel.max_gaps
        remaining_chars = np.full(len(chars.points), max_span, np.int8)
        for distance in range(max_span - 1, 0, -1):
            remaining_chars[np.maximum(starts[1:] - distance, starts[:-1])] = distance

        def extend_prefixes(
            states: np.ndarray, level: int, gaps_used: int
        ) -> Iterator[tuple]:
            if level == kernel.length:
                yield positions, weights[gaps_used], states
                return
            state_offsets = states * self._base
            for gaps in range(gaps_used, kernel.max_gaps + 1):
                next_symbols = symbols[level + gaps :][: len(states)]
                yield from extend_prefixes(
                    transition(level, state_offsets + next_symbols), level + 1, gaps
                )

        for batch_start in range(0, len(remaining_chars), _POSITIONS_PER_BATCH):
            positions = slice(
                batch_start,
                min(batch_start + _POSITIONS_PER_BATCH, len(remaining_chars)),
            )
            code_points = np.pad(
                chars.points[batch_start : positions.stop + max_span], (0, max_span)
            )
            symbols = self._symbols.take(code_points, mode="clip").astype(np.int64)
            weights = [
                (remaining_chars[positions] >= kernel.length + gaps)
                * np.float32(kernel.decay**gaps)
                for gaps in range(kernel.max_gaps + 1)
            ]
            yield from extend_prefixes(
                transition(0, symbols[: positions.stop - batch_start]), 1, 0
            )
