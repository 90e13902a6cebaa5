"""Word shingle sets, and blocking keys that similar sets are guaranteed to share.

Two sets that meet a Jaccard threshold differ in a bounded number of shingles. If shingles are hashed into more
partitions than that, some partitions are identical in both sets (Arasu et al., "Efficient Exact Set-Similarity Joins",
2006). Each key is the hash of a partition's contents. It covers several shingles from across the text, so common
phrases and shared passages rarely give unrelated documents the same key.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gatewright.llm.arrays import (
    GOLDEN_GAMMA,
    distinct_per_segment,
    mix64,
    lengths_to_offsets,
    expand_spans,
)
from gatewright.llm.texts import Texts, find_words, is_ascii_space, hash_word_ngrams

# A set gets one spare key per this many required keys, so that its most frequent keys can be skipped.
NEEDED_PER_SPARE = 6
# The low bits of a key store its scale: log2 of the number of partitions its set was split into.
SCALE_MASK = 63


@dataclass(frozen=True)
class Shingling:
    """Shingles of ``words`` words, compared at the Jaccard similarity ``threshold``."""

    words: int
    threshold: Fraction

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need one word or more, and a threshold above 0 and at most 1."
            )

    def sets(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes and their offsets. Short texts are padded to one shingle."""
        texts = Texts.of(pc.ascii_lower(column))
        words = find_words(texts, ~is_ascii_space(texts.data))
        counts = np.diff(words.offsets)
        padding = np.where(counts > 0, np.maximum(self.words - counts, 0), 0)
        padded = np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0)
        ngrams = hash_word_ngrams(
            words._replace(hashes=padded, offsets=lengths_to_offsets(counts + padding)),
            self.words,
        )
        shingles, _, offsets = distinct_per_segment(*ngrams)
        return shingles, offsets

    def spare_keys(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many keys each set can skip. It shares more than this many at one scale with any similar set."""
        return self._needed(self._smallest_partner(sizes)) // NEEDED_PER_SPARE

    def keys(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's blocking keys and their offsets. Two sets match at the scale of the smaller one."""
        sizes = np.diff(offsets)
        scale = self._scale(sizes)
        min_scale = self._scale(self._smallest_partner(sizes))
        key_chunks = [np.zeros(0, np.uint64)]
        set_id_chunks = [np.zeros(0, int)]
        while len(active := np.flatnonzero((scale >= min_scale) & (sizes > 0))):
            num_keys = np.minimum(self._wanted(sizes[active]), 1 << scale[active])
            key_chunks.append(
                _select_prefix_keys(
                    shingles[expand_spans(offsets[active], sizes[active])],
                    sizes[active],
                    scale[active],
                    num_keys,
                )
            )
            set_id_chunks.append(np.repeat(active, num_keys))
            scale = scale - 1
        set_ids = np.concatenate(set_id_chunks)
        keys_by_set = np.concatenate(key_chunks)[np.argsort(set_ids, kind="stable")]
        return keys_by_set, lengths_to_offsets(
            np.bincount(set_ids, minlength=len(sizes))
        )

    def _smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def _needed(self, sizes: np.ndarray) -> np.ndarray:
        """Return the required key count: one more than the maximum symmetric difference with a similar set."""
        return (
            sizes
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
            + 1
        )

    def _wanted(self, sizes: np.ndarray) -> np.ndarray:
        return self._needed(sizes) + self._needed(sizes) // NEEDED_PER_SPARE

    def _scale(self, sizes: np.ndarray) -> np.ndarray:
        return np.frexp(self._wanted(sizes) - 1)[1].astype(np.int64)


def _select_prefix_keys(
    shingles: np.ndarray, sizes: np.ndarray, scale: np.ndarray, num_keys: np.ndarray
) -> np.ndarray:
    """Return the keys of the ``num_keys`` largest partitions of each set.

    Partitions are ranked by content alone, so this is a prefix filter over a global order and misses no pairs.
    """
    num_partitions = 1 << scale
    offsets = lengths_to_offsets(num_partitions)
    partition_ids = np.repeat(offsets[:-1], sizes) + (
        shingles.view(np.int64) & np.repeat(num_partitions - 1, sizes)
    )
    hash_sums = (expand_spans(1, num_partitions)).astype(np.uint64) * GOLDEN_GAMMA
    np.add.at(hash_sums, partition_ids, shingles)
    keys = (mix64(hash_sums) & ~np.uint64(SCALE_MASK)) | np.repeat(
        scale, num_partitions
    ).astype(np.uint64)
    size_rank = 15 - np.minimum(np.bincount(partition_ids, minlength=offsets[-1]), 15)
    # Store the size rank in the top four bits so that the largest partitions sort first.
    keys = (keys & np.uint64(2**60 - 1)) | (
        size_rank.astype(np.uint64) << np.uint64(60)
    )
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        keys[start:end].sort()
    return keys[expand_spans(offsets[:-1], num_keys)]
