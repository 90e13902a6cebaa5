"""Random hyperplane LSH, based on Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002).

Each bit records which side of a random hyperplane a vector lies on. Two vectors differ in a bit with probability
angle / pi. Each hash table uses its own slice of the bits as its key. The first 256 bits form the vector's sketch,
which is replicated to every table. Its width is fixed, so shuffle size per vector grows only with the table count.
"""

import math
from dataclasses import dataclass, field

import numpy as np

MIN_KEY_BITS, MAX_KEY_BITS = 8, 48
SKETCH_BYTES = 32
SKETCH_BITS = 8 * SKETCH_BYTES
# Sketches match up to this many standard deviations above the expected Hamming distance at the threshold.
SKETCH_DEVIATIONS = 5
# Shuffling a sketch to one more table costs about as much as this many sketch comparisons.
COMPARISONS_PER_ENTRY = 256
ANGLE_BINS = 720
PRODUCTS_PER_STEP = 1 << 21

IndexPairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SignHashing:
    """LSH with ``tables`` hash tables and ``key_bits``-bit keys, for pairs with cosine similarity >= ``threshold``."""

    threshold: float
    key_bits: int
    tables: int
    seed: int
    _planes: dict[int, np.ndarray] = field(
        default_factory=dict, compare=False, repr=False
    )

    @classmethod
    def for_recall(
        cls,
        rows: int,
        threshold: float,
        recall: float,
        seed: int,
        cosines: np.ndarray = np.zeros(1),
    ) -> "SignHashing":
        """Choose the cheapest configuration that reaches ``recall`` for ``rows`` vectors, given sample ``cosines``.

        Longer keys reduce false positives per bucket but need more tables to maintain recall. Vectors that share a
        common direction, as most embeddings do, need longer keys than uniformly distributed ones.
        """
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1.")
        key_bits = np.arange(MIN_KEY_BITS, MAX_KEY_BITS + 1)
        num_tables = np.ceil(
            math.log1p(-recall)
            / np.log1p(-(_collision_probability(threshold) ** key_bits))
        )
        pair_counts, bin_edges = np.histogram(
            _collision_probability(cosines[cosines < threshold]), ANGLE_BINS, (0, 1)
        )
        false_positives = (
            rows
            * (bin_edges[:-1] ** key_bits[:, None])
            @ pair_counts
            / max(len(cosines), 1)
        )
        best_idx = np.argmin(num_tables * (COMPARISONS_PER_ENTRY + false_positives))
        return cls(threshold, int(key_bits[best_idx]), int(num_tables[best_idx]), seed)

    def keys_and_sketches(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's key in every table, and its sketch as packed bytes."""
        planes = self._planes_for(vectors.shape[1])
        keys, sketches = [], []
        for chunk in np.array_split(
            vectors, 1 + len(vectors) * planes.shape[1] // PRODUCTS_PER_STEP
        ):
            sign_bits = chunk @ planes > 0
            keys.append(self._keys(sign_bits, self.tables))
            sketches.append(np.packbits(sign_bits[:, :SKETCH_BITS], axis=1))
        return np.concatenate(keys), np.concatenate(sketches)

    def close_pairs(
        self, sketches: np.ndarray, is_right: np.ndarray, table: int
    ) -> IndexPairs:
        """Return a tile's row pairs with similar sketches, excluding those whose sketches collide in an earlier table."""
        mean_distance = SKETCH_BITS * (1 - _collision_probability(self.threshold))
        max_distance = mean_distance + SKETCH_DEVIATIONS * (
            math.sqrt(mean_distance * _collision_probability(self.threshold)) + 1
        )
        sign_bits = np.unpackbits(sketches, axis=1)
        signs = sign_bits.astype(np.float32) * 2 - 1
        left = np.flatnonzero(~is_right)
        right = np.flatnonzero(is_right) if is_right.any() else left
        is_close = signs[left] @ signs[right].T >= SKETCH_BITS - 2 * max_distance
        left_idx, right_idx = np.nonzero(
            is_close if is_right.any() else np.triu(is_close, 1)
        )
        return _filter_non_colliding_pairs(
            self._keys(sign_bits, min(table, self._sketched_tables)),
            left[left_idx],
            right[right_idx],
        )

    def first_meetings(
        self,
        vectors: np.ndarray,
        left_idx: np.ndarray,
        right_idx: np.ndarray,
        table: int,
    ) -> IndexPairs:
        """Drop the ``close_pairs`` that collide in any earlier table, recomputing keys not covered by the sketch."""
        if table <= self._sketched_tables or not len(left_idx):
            return left_idx, right_idx
        return _filter_non_colliding_pairs(
            self.keys_and_sketches(vectors)[0][:, self._sketched_tables : table],
            left_idx,
            right_idx,
        )

    @property
    def _sketched_tables(self) -> int:
        return SKETCH_BITS // self.key_bits

    def _keys(self, sign_bits: np.ndarray, num_tables: int) -> np.ndarray:
        bits_by_table = sign_bits[:, : num_tables * self.key_bits].reshape(
            len(sign_bits), num_tables, self.key_bits
        )
        return bits_by_table @ (1 << np.arange(self.key_bits))

    def _planes_for(self, dim: int) -> np.ndarray:
        """Return the random hyperplanes for dimension ``dim``. Only the most recent dimension is cached."""
        if dim not in self._planes:
            self._planes.clear()
            shape = dim, max(self.tables * self.key_bits, SKETCH_BITS)
            self._planes[dim] = np.random.default_rng(self.seed).standard_normal(shape)
        return self._planes[dim]


def _collision_probability(cosines: np.ndarray | float) -> np.ndarray:
    """Return the probability that two vectors lie on the same side of a random hyperplane."""
    return 1 - np.arccos(np.clip(cosines, -1, 1)) / math.pi


def _filter_non_colliding_pairs(
    keys: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> IndexPairs:
    """Return the pairs whose ``keys`` differ in every table."""
    for table_keys in keys.T:
        if not len(left_idx):
            break
        keys_differ = table_keys[left_idx] != table_keys[right_idx]
        left_idx = left_idx[keys_differ]
        right_idx = right_idx[keys_differ]
    return left_idx, right_idx
