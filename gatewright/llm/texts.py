"""Store texts in a contiguous UTF-8 buffer and compute 64-bit hashes of their words and n-grams."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gatewright.llm.arrays import (
    GOLDEN_GAMMA,
    bounded_slices,
    mix64,
    lengths_to_offsets,
    segment_sums,
    expand_spans,
)

# Intermediate arrays are several times larger than the input, so cap how much text a task processes at once.
MAX_SLICE_BYTES = 1 << 19
MAX_SLICE_ROWS = 4096

# Character classes. Values >= DIGIT are word characters.
SYMBOL, SPACE, DIGIT, LETTER, CAPITAL = range(5)


class Texts(NamedTuple):
    """A batch of UTF-8 texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from an Arrow string column, treating nulls as empty strings."""
        column = column.fill_null("").cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)


class Words(NamedTuple):
    """Byte spans and hashes of the words in a batch, with offsets that group them by text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def iter_text_slices(
    column: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive, size-bounded row slices of a string column. Individual texts are never split."""
    return bounded_slices(
        lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy()),
        max_bytes,
        MAX_SLICE_ROWS,
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches to bound the size of the ``text`` column in each batch."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def decode_code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point, based on its Unicode properties."""
    characters = code_points.view("<U1")
    is_letter = np.strings.isalpha(characters)
    conditions = [
        is_letter & np.strings.isupper(characters),
        is_letter,
        np.strings.isalnum(characters),
    ]
    conditions.append(np.strings.isspace(characters))
    return np.select(conditions, [CAPITAL, LETTER, DIGIT, SPACE], SYMBOL).astype(
        np.uint8
    )


ASCII_CLASSES = classify_code_points(np.arange(128, dtype="<u4")).tobytes() + bytes(128)


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the UTF-8 character it belongs to."""
    classes = np.frombuffer(bytearray(data).translate(ASCII_CLASSES), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    utf8_bytes = data[non_ascii]
    classes[non_ascii] = classify_code_points(decode_code_points(utf8_bytes))[
        np.cumsum(is_utf8_start_byte(utf8_bytes)) - 1
    ]
    return classes


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_words(texts: Texts, word_mask: np.ndarray) -> Words:
    """Find and hash the maximal runs of bytes selected by ``word_mask``, without crossing text boundaries."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return Words(
        starts,
        ends,
        _hash_spans(texts.data, starts, ends - starts),
        np.searchsorted(starts, texts.offsets),
    )


def hash_texts(texts: Texts) -> np.ndarray:
    """Return one hash per text. All texts must be non-empty."""
    return _hash_spans(texts.data, texts.offsets[:-1], np.diff(texts.offsets))


def hash_word_ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word n-gram hashes in order, along with their per-text offsets."""
    rolling_hashes = words.hashes
    for shift in range(1, n):
        rolling_hashes = mix64(rolling_hashes[:-1]) + words.hashes[shift:]
    counts = np.maximum(np.diff(words.offsets) - n + 1, 0)
    return mix64(
        rolling_hashes[expand_spans(words.offsets[:-1], counts)]
    ), lengths_to_offsets(counts)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash non-empty spans in 8-byte blocks. Most words fit in the first block."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def load_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return uint64_view[positions] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        ).astype(np.uint64)

    hashes = (
        mix64(load_blocks(starts, lengths)) + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    offsets = 8 * expand_spans(1, tail_counts)
    tail_blocks = load_blocks(
        np.repeat(starts[long_spans], tail_counts) + offsets,
        np.repeat(lengths[long_spans], tail_counts) - offsets,
    )
    hashes[long_spans] += segment_sums(
        mix64(mix64(tail_blocks) + offsets.astype(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(tail_counts),
    )
    return hashes
