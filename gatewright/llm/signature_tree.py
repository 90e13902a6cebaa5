"""Exact Jaccard similarity join within a bounded group of sets, using dual traversal of signature trees.

Each leaf stores one set as a token bitmap. Each internal node stores the OR of its descendants' bitmaps and the range
of their set sizes. The overlap of two nodes' bitmaps is an upper bound for any pair of sets below them, so entire
subtree pairs can be pruned. At the leaves, the bound equals the exact overlap.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from gatewright.llm.arrays import merge_labels, lengths_to_segment_ids

FANOUT = 4
# Maximum number of node pairs processed and bitmap words read in one traversal step.
STEP_PAIRS = 1024
STEP_WORDS = 1 << 18


class Level(NamedTuple):
    """The nodes at one height of a tree."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "Level":
        starts = np.arange(0, len(self.bitmaps), FANOUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
        )


class SignatureTree:
    """A tree of the given height over the selected ``rows`` of the bitmaps, with leaves sorted by set size."""

    def __init__(
        self, rows: np.ndarray, bitmaps: np.ndarray, sizes: np.ndarray, height: int
    ) -> None:
        self.rows = rows[np.argsort(sizes[rows], kind="stable")]
        self.levels = [Level(bitmaps[self.rows], sizes[self.rows], sizes[self.rows])]
        for _ in range(height):
            self.levels.append(self.levels[-1].parents())

    def sole_labels(self, labels: np.ndarray, height: int) -> np.ndarray:
        """Return the label shared by all leaves of each node at ``height``, or -1 if their labels differ."""
        leaf_labels = labels[self.rows]
        starts = np.arange(0, len(self.rows), FANOUT**height)
        min_labels = np.minimum.reduceat(leaf_labels, starts)
        return np.where(
            min_labels == np.maximum.reduceat(leaf_labels, starts), min_labels, -1
        )


def label_connected_components(
    tokens: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
    is_right: np.ndarray | None = None,
) -> np.ndarray:
    """Label each set with the lowest set index in its connected component.

    ``tokens`` concatenates the distinct tokens of each set. Sets flagged by ``is_right`` are compared with the rest;
    if none are flagged, this is a self-join. Node pairs whose sets are already connected are skipped, so a cluster of
    near duplicates does not require an all-pairs comparison.
    """
    labels = np.arange(len(sizes))
    for left_idx, right_idx in _find_similar_pairs(
        tokens, sizes, threshold, is_right, labels
    ):
        labels[:] = merge_labels(labels, left_idx, right_idx)
    return labels


def count_similar_sets(
    tokens: np.ndarray,
    sizes: np.ndarray,
    copies: np.ndarray,
    threshold: Fraction,
    is_right: np.ndarray | None = None,
) -> np.ndarray:
    """For each set, sum the ``copies`` of its similar sets. Sets are compared as in ``label_connected_components``."""
    counts = np.zeros(len(sizes), np.int64)
    for left_idx, right_idx in _find_similar_pairs(
        tokens, sizes, threshold, is_right, np.arange(len(sizes))
    ):
        np.add.at(counts, left_idx, copies[right_idx])
        np.add.at(counts, right_idx, copies[left_idx])
    return counts


def _find_similar_pairs(
    tokens: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
    is_right: np.ndarray | None,
    labels: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of similar sets with different ``labels``. The caller may merge labels between batches."""
    bitmaps = _build_shared_token_bitmaps(tokens, sizes)
    is_right = np.zeros(len(sizes), bool) if is_right is None else is_right
    is_bipartite = bool(is_right.any())
    height = 0
    while FANOUT**height < max(is_right.sum(), (~is_right).sum()):
        height += 1
    left = SignatureTree(np.flatnonzero(~is_right), bitmaps, sizes, height)
    right = (
        SignatureTree(np.flatnonzero(is_right), bitmaps, sizes, height)
        if is_bipartite
        else left
    )

    step = min(STEP_PAIRS, max(STEP_WORDS // bitmaps.shape[1], 1))
    stack = [(height, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        height, left_idx, right_idx = stack.pop()
        left_labels = left.sole_labels(labels, height)[left_idx]
        unmerged = (left_labels < 0) | (
            left_labels != right.sole_labels(labels, height)[right_idx]
        )
        left_idx, right_idx = left_idx[unmerged], right_idx[unmerged]
        is_candidate = _may_link(
            left.levels[height], left_idx, right.levels[height], right_idx, threshold
        )
        left_idx, right_idx = left_idx[is_candidate], right_idx[is_candidate]
        if height == 0:
            yield left.rows[left_idx], right.rows[right_idx]
            continue
        left_child, right_child = np.divmod(np.arange(FANOUT**2), FANOUT)
        left_idx, right_idx = (left_idx[:, None] * FANOUT + left_child).ravel(), (
            right_idx[:, None] * FANOUT + right_child
        ).ravel()
        in_bounds = (left_idx < len(left.levels[height - 1].bitmaps)) & (
            right_idx < len(right.levels[height - 1].bitmaps)
        )
        should_visit = in_bounds & (is_bipartite | (left_idx <= right_idx))
        left_idx, right_idx = left_idx[should_visit], right_idx[should_visit]
        stack += [
            (height - 1, left_idx[i : i + step], right_idx[i : i + step])
            for i in range(0, len(left_idx), step)
        ]


def _may_link(
    left: Level, ours: np.ndarray, right: Level, theirs: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether each node pair's Jaccard upper bound (maximum overlap over minimum union) meets the threshold."""
    shared = np.bitwise_count(left.bitmaps[ours] & right.bitmaps[theirs]).sum(
        axis=1, dtype=np.int64
    )
    overlap = np.minimum(shared, np.minimum(left.largest[ours], right.largest[theirs]))
    union = (
        np.maximum(left.smallest[ours], overlap)
        + np.maximum(right.smallest[theirs], overlap)
        - overlap
    )
    return overlap * threshold.denominator >= union * threshold.numerator


def _build_shared_token_bitmaps(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build bitmaps with one bit per token found in at least two sets. Other tokens cannot add to any overlap."""
    _, token_ids, set_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = set_counts > 1
    mask = is_shared[token_ids]
    word, bit = np.divmod((np.cumsum(is_shared) - 1)[token_ids[mask]], 64)
    width = int(is_shared.sum()) // 64 + 1
    bitmaps = np.zeros(len(sizes) * width, np.uint64)
    np.add.at(
        bitmaps,
        lengths_to_segment_ids(sizes)[mask] * width + word,
        np.uint64(1) << bit.astype(np.uint64),
    )
    return bitmaps.reshape(len(sizes), width)
