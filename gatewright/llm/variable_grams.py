"""Decompose words into variable-length grams, based on Li, Wang and Yang, "VGRAM" (2007).

A gram starts at every position of a word and is extended while it appears in a dictionary of frequent grams, which
keeps posting lists short. Words are treated as circular strings (rings), with a boundary marker between the last and
first characters. Grams can wrap around, so the gram starting just after an edit is unaffected regardless of its
length. A word therefore always shares a gram with words one edit away, which avoids falling back to a full scan.

The index and dictionary are partitioned by word length, which is included in each gram's hash.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gatewright.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    expand_spans,
)
from gatewright.llm.hash_filter import BloomFilter
from gatewright.llm.texts import Texts, decode_code_points

MIN_GRAM_LENGTH = 3
BOUNDARY_MARKER = "\0"
GOLDEN_MOD_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


def iter_gram_lengths() -> Iterator[int]:
    """Yield gram lengths 3, 5, 7, 9, 12, 16, ... The step size grows so that very long words need few iterations."""
    length = MIN_GRAM_LENGTH
    while True:
        yield length
        length += max(2, length // 3)


class GramDecomposition(NamedTuple):
    """The gram at each ring position, hashed for the index of words that are ``extra`` (0 or 1) characters longer.

    ``extra`` is 0 for a substitution and 1 for an insertion. An insertion just before a gram does not affect it.
    """

    rings: "Rings"
    extra: int
    grams: np.ndarray
    lengths: np.ndarray

    def signatures(self) -> np.ndarray:
        """Return a bitmask of each word's grams. A bit missing from another word's mask implies a missing gram."""
        bits = np.uint64(1) << (self.grams >> np.uint64(58))
        return np.bitwise_or.reduceat(bits, self.rings.offsets[:-1])

    def most_affected(self) -> np.ndarray:
        """Return the maximum number of grams that a single edit can invalidate in each word."""
        rings = self.rings
        num_bins = 2 * len(self.grams) + 1
        start_counts = np.bincount(rings.at + self.extra, minlength=num_bins)
        coverage = np.cumsum(
            start_counts - np.bincount(rings.at + self.lengths, minlength=num_bins)
        )
        circular_coverage = (
            coverage[rings.at] + coverage[rings.at + rings.sizes[rings.word]]
        )
        return np.maximum.reduceat(circular_coverage, rings.offsets[:-1])

    def unbreakable(self) -> np.ndarray:
        """Return the positions of a small set of grams per word, such that no single edit invalidates all of them.

        A gram is unaffected by edits in the uncovered gap before it. Grams are selected so that their gaps tile the
        word, working backwards from the last character.
        """
        rings, selected = self.rings, []
        word_ids = np.arange(len(rings.sizes))
        remaining = rings.sizes - 1 + self.extra
        while len(word_ids):
            selected.append(rings.offsets[word_ids] + remaining - self.extra)
            remaining = remaining - (
                rings.sizes[word_ids] - self.lengths[selected[-1]] + self.extra
            )
            word_ids = word_ids[remaining > 0]
            remaining = remaining[remaining > 0]
        return np.concatenate(selected)


class Rings:
    """A batch of words represented as circular strings.

    ``sizes`` is each word's length plus one for the boundary marker. Positions are numbered across the whole batch.
    """

    def __init__(self, words: pa.Array) -> None:
        words = words.cast(pa.string())
        self.sizes = pc.utf8_length(words).to_numpy().astype(np.int64) + 1
        self.offsets, self.word = lengths_to_offsets(
            self.sizes
        ), lengths_to_segment_ids(self.sizes)
        # Repeat each ring twice so that every gram is contiguous and its hash is a difference of two prefix sums.
        self.at = expand_spans(2 * self.offsets[:-1], self.sizes)
        code_points = decode_code_points(
            Texts.of(
                pc.binary_join_element_wise(words, words, "", BOUNDARY_MARKER)
            ).data
        )
        self._sums = np.cumulative_sum(
            code_points * np.cumprod(np.full(len(code_points), GOLDEN_GAMMA)),
            include_initial=True,
        )
        self._unshift = np.cumprod(np.full(len(code_points), GOLDEN_MOD_INVERSE))[
            self.at
        ]

    def extensible_grams(self) -> np.ndarray:
        """Return a hash for each occurrence of a gram that can be extended. The frequent ones form the dictionary."""
        word_lengths = self.sizes[self.word] - 1
        grams = []
        for length in iter_gram_lengths():
            positions = np.flatnonzero(length < word_lengths)
            grams.append(self._hashes(positions, length, word_lengths[positions]))
            if not len(positions):
                return np.concatenate(grams)

    def decompose(self, dictionary: BloomFilter, extra: int) -> GramDecomposition:
        """Find the shortest gram at each position that is infrequent among words ``extra`` characters longer."""
        word_lengths = self.sizes[self.word] - 1 + extra
        grams = np.zeros(len(word_lengths), np.uint64)
        gram_lengths = np.zeros_like(word_lengths)
        active = np.arange(len(word_lengths))
        for length in iter_gram_lengths():
            gram_lengths[active] = np.minimum(length, word_lengths[active])
            grams[active] = self._hashes(
                active, gram_lengths[active], word_lengths[active]
            )
            active = active[
                (length < word_lengths[active]) & dictionary.may_hold(grams[active])
            ]
            if not len(active):
                return GramDecomposition(self, extra, grams, gram_lengths)

    def _hashes(
        self,
        positions: np.ndarray,
        gram_lengths: np.ndarray | int,
        word_lengths: np.ndarray,
    ) -> np.ndarray:
        content_hashes = (
            self._sums[self.at[positions] + gram_lengths]
            - self._sums[self.at[positions]]
        ) * self._unshift[positions]
        return mix64(
            content_hashes
            + mix64(((word_lengths << 32) | gram_lengths).view(np.uint64))
        )
