"""A Bloom filter over 64-bit hashes, built with Spark and queried inside tasks."""

from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.llm.frames import broadcast_object

# Maximum filter size in 64-bit words (32 MB). Overfilling the filter only raises the false positive rate.
MAX_WORDS = 1 << 22
# The six hash bits at each of these offsets select one bit within a word. The higher bits select the word.
BIT_SHIFTS = (0, 6, 12, 18)
WORD_SHIFT = 24


class BloomFilter(NamedTuple):
    words: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. There are no false negatives, and false positives are deterministic."""
        hashes = hashes.view(np.int64)
        words = self.words[(hashes >> WORD_SHIFT) & (len(self.words) - 1)]
        maybe_present = ((words >> (hashes & 63)) & 1).astype(bool)
        candidates = np.flatnonzero(maybe_present)
        hashes, words = hashes[candidates], words[candidates]
        maybe_present[candidates] = (
            np.bitwise_and.reduce(
                [words >> ((hashes >> shift) & 63) for shift in BIT_SHIFTS]
            )
            & 1
        )
        return maybe_present


def broadcast_bloom_filter(rows: DataFrame, column: str) -> Broadcast:
    """Build and broadcast a ``BloomFilter`` from a column of uniformly distributed hashes, sized to their count."""
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))"
        for shift in BIT_SHIFTS
    )
    word_index = F.shiftright(column, WORD_SHIFT).bitwiseAND(MAX_WORDS - 1).cast("int")
    nonzero_words = (
        rows.groupBy(word_index.alias("word"))
        .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    words = np.zeros(min(1 << nonzero_words.num_rows.bit_length(), MAX_WORDS), np.int64)
    np.bitwise_or.at(
        words,
        nonzero_words["word"].to_numpy() & (len(words) - 1),
        nonzero_words["bits"].to_numpy(),
    )
    return broadcast_object(rows.sparkSession, BloomFilter(words))
