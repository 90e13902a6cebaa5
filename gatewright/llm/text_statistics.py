"""Language-agnostic document statistics that distinguish prose from spam, listings and noise."""

import numpy as np
import pyarrow as pa

from gatewright.llm.arrays import distinct_per_segment, segment_sums
from gatewright.llm.texts import (
    CAPITAL,
    DIGIT,
    LETTER,
    SPACE,
    SYMBOL,
    Texts,
    classify_bytes,
    find_words,
    is_utf8_start_byte,
    hash_word_ngrams,
)

STATISTIC_NAMES = (
    "characters",
    "words",
    "lines",
    "letter_share",
    "capital_share",
    "digit_share",
    "symbol_share",
    "space_share",
    "bytes_per_character",
    "mean_word_length",
    "word_length_spread",
    "short_word_share",
    "long_word_share",
    "lettered_word_share",
    "sentence_end_share",
    "comma_share",
    "distinct_word_share",
    "word_concentration",
    "repeated_trigram_share",
    "words_per_line",
    "repeated_line_share",
    "finished_line_share",
)
# The characters that end a sentence.
SENTENCE_END_BYTES = list(b'.!?"')


def compute_text_statistics(column: pa.Array) -> np.ndarray:
    """Return one row of statistics per text, in ``STATISTIC_NAMES`` order.

    Ratios with a zero denominator are 0, so a null or empty text yields all zeros.
    """
    texts = Texts.of(column)
    byte_classes = classify_bytes(texts.data)
    stats = (
        _compute_character_stats(texts, byte_classes)
        | _compute_word_stats(texts, byte_classes)
        | _compute_line_stats(texts)
    )
    stats["words_per_line"] = _safe_ratio(stats["words"], stats["lines"])
    return np.stack([stats[name] for name in STATISTIC_NAMES], axis=1).astype(
        np.float32
    )


def _compute_character_stats(
    texts: Texts, byte_classes: np.ndarray
) -> dict[str, np.ndarray]:
    is_start = is_utf8_start_byte(texts.data)

    def count(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), texts.offsets))

    characters = np.diff(texts.offsets) - count(~is_start)
    capitals, digits, symbols, spaces = (
        count(is_start & (byte_classes == kind))
        for kind in (CAPITAL, DIGIT, SYMBOL, SPACE)
    )
    letters = characters - digits - symbols - spaces
    return {
        "characters": characters,
        "letter_share": _safe_ratio(letters, characters),
        "capital_share": _safe_ratio(capitals, letters),
        "digit_share": _safe_ratio(digits, characters),
        "symbol_share": _safe_ratio(symbols, characters),
        "space_share": _safe_ratio(spaces, characters),
        "bytes_per_character": _safe_ratio(np.diff(texts.offsets), characters),
    }


def _compute_word_stats(
    texts: Texts, byte_classes: np.ndarray
) -> dict[str, np.ndarray]:
    words = find_words(texts, byte_classes != SPACE)
    num_words = np.diff(words.offsets)
    lengths = words.ends - words.starts
    last_bytes = texts.data[words.ends - 1]

    def mean(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(segment_sums(values, words.offsets, np.int64), num_words)

    _, freqs, distinct_offsets = distinct_per_segment(words.hashes, words.offsets)
    return {
        "words": num_words,
        "mean_word_length": mean(lengths),
        "word_length_spread": np.sqrt(
            np.maximum(mean(lengths**2) - mean(lengths) ** 2, 0)
        ),
        "short_word_share": mean(lengths <= 3),
        "long_word_share": mean(lengths >= 20),
        "lettered_word_share": mean(byte_classes[words.starts] >= LETTER),
        "sentence_end_share": mean(np.isin(last_bytes, SENTENCE_END_BYTES)),
        "comma_share": mean(last_bytes == ord(",")),
        "distinct_word_share": _safe_ratio(np.diff(distinct_offsets), num_words),
        "word_concentration": _safe_ratio(
            segment_sums(freqs * (freqs - 1), distinct_offsets),
            num_words * (num_words - 1),
        ),
        "repeated_trigram_share": _duplicate_ratio(*hash_word_ngrams(words, 3)),
    }


def _compute_line_stats(texts: Texts) -> dict[str, np.ndarray]:
    lines = find_words(texts, (texts.data != ord("\n")) & (texts.data != ord("\r")))
    num_punctuated = segment_sums(
        np.isin(texts.data[lines.ends - 1], SENTENCE_END_BYTES), lines.offsets, np.int64
    )
    return {
        "lines": np.diff(lines.offsets),
        "repeated_line_share": _duplicate_ratio(lines.hashes, lines.offsets),
        "finished_line_share": _safe_ratio(num_punctuated, np.diff(lines.offsets)),
    }


def _duplicate_ratio(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    num_distinct = np.diff(distinct_per_segment(hashes, offsets)[2])
    return _safe_ratio(np.diff(offsets) - num_distinct, np.diff(offsets))


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
