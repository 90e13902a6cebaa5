"""Batched Smith-Waterman local alignment of word sequences."""

from typing import NamedTuple

import numpy as np

from gatewright.llm.arrays import GOLDEN_GAMMA, lengths_to_segment_ids, segment_sums
from gatewright.llm.texts import Words, hash_word_ngrams

MATCH, MISMATCH, GAP = 2, -1, -1
# Maximum number of cells in one scoring matrix row, summed over all pairs in a batch.
MAX_ROW_CELLS = 1 << 17
# Each cell packs its score into the high bits and its alignment's start index in the passage into these low bits.
START_BITS = 32


class Alignments(NamedTuple):
    """The best score for each pair, with the aligned passage span as word offsets ``start`` to ``end``."""

    score: np.ndarray
    start: np.ndarray
    end: np.ndarray


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> Alignments:
    """Align each item with its passage, batching pairs of similar length to minimize padding."""
    results = np.zeros((3, len(items)), np.int64)
    length_buckets: dict[tuple[int, int], list[int]] = {}
    for pair_idx, (item, passage) in enumerate(zip(items, passages)):
        length_buckets.setdefault(
            (len(item).bit_length(), len(passage).bit_length()), []
        ).append(pair_idx)
    for (_, width_bits), pair_indices in length_buckets.items():
        batch_size = max(MAX_ROW_CELLS >> width_bits, 1)
        for batch in (
            pair_indices[i : i + batch_size]
            for i in range(0, len(pair_indices), batch_size)
        ):
            results[:, batch] = _align_padded(
                _pad([items[i] for i in batch], 0),
                _pad([passages[i] for i in batch], -1),
            )
    return Alignments(*results)


def score_upper_bound(items: Words, passages: Words) -> np.ndarray:
    """Return an upper bound on the alignment score of each item and its passage.

    Matching words form runs, and each break between runs incurs a penalty. A run has one more word than it has
    bigrams, so the number of runs is at least the number of matching words minus the number of matching bigrams.
    """

    def count_ngram_matches(n: int) -> np.ndarray:
        (queries, offsets), (targets, target_offsets) = hash_word_ngrams(
            items, n
        ), hash_word_ngrams(passages, n)
        queries = (
            queries
            + lengths_to_segment_ids(np.diff(offsets)).astype(np.uint64) * GOLDEN_GAMMA
        )
        targets = np.sort(
            targets
            + lengths_to_segment_ids(np.diff(target_offsets)).astype(np.uint64)
            * GOLDEN_GAMMA
        )
        return segment_sums(
            np.append(targets, GOLDEN_GAMMA)[np.searchsorted(targets, queries)]
            == queries,
            offsets,
            np.int64,
        )

    word_matches = count_ngram_matches(1)
    bigram_matches = count_ngram_matches(2)
    return MATCH * word_matches + max(MISMATCH, GAP) * np.maximum(
        word_matches - bigram_matches - 1, 0
    )


def _pad(sequences: list[np.ndarray], pad_value: int) -> np.ndarray:
    padded = np.full((len(sequences), max(map(len, sequences))), pad_value, np.int64)
    for row, sequence in zip(padded, sequences):
        row[: len(sequence)] = sequence
    return padded


def _align_padded(items: np.ndarray, passages: np.ndarray) -> Alignments:
    """Fill the scoring matrices row by row. With a linear gap penalty, horizontal gaps reduce to a running maximum."""
    match, mismatch, gap = (
        np.int64(weight) << START_BITS for weight in (MATCH, MISMATCH, GAP)
    )
    pair_idx = np.arange(len(items))
    col_idx = np.arange(passages.shape[1] + 1)
    gap_penalties = col_idx * gap
    prev_row = np.tile(col_idx, (len(items), 1))
    best = np.zeros(len(items), np.int64)
    best_end = np.zeros(len(items), np.int64)
    for word in items.T:
        row = np.maximum(prev_row + gap, col_idx)
        np.maximum(
            row[:, 1:],
            prev_row[:, :-1] + np.where(passages == word[:, None], match, mismatch),
            out=row[:, 1:],
        )
        prev_row = np.maximum.accumulate(row - gap_penalties, axis=1) + gap_penalties
        end = prev_row.argmax(axis=1)
        improved = prev_row[pair_idx, end] >> START_BITS > best >> START_BITS
        best = np.where(improved, prev_row[pair_idx, end], best)
        best_end = np.where(improved, end, best_end)
    return Alignments(best >> START_BITS, best & ((1 << START_BITS) - 1), best_end)
