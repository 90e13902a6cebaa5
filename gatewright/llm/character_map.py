"""SentencePiece normalization character map (e.g. NFKC), applied as a deterministic byte-level transducer.

Model files store it as a double-array trie of the sequences to rewrite, followed by their replacements.
"""

import numpy as np

from gatewright.llm.arrays import lengths_to_offsets, expand_spans
from gatewright.llm.texts import Texts, is_utf8_start_byte

# Bit masks for a trie unit's input label, final-state flag and final-state output.
LABEL = 0x800000FF
FINAL = 0x100
OUTPUT = 0x7FFFFFFF


class CharacterMap:
    def __init__(self, serialized: bytes) -> None:
        trie_bytes = int.from_bytes(serialized[:4], "little")
        self._units = np.frombuffer(serialized, "<u4", trie_bytes // 4, 4).astype(
            np.int64
        )
        self._replacements = np.frombuffer(serialized, np.uint8, offset=4 + trie_bytes)
        self._replacement_ends = np.flatnonzero(self._replacements == 0)

    def rewrite(self, texts: Texts) -> Texts:
        """Normalize texts by replacing the longest match at each position, from left to right."""
        match_lengths, output_offsets = self._longest_matches(texts)
        match_end = 0
        for start in np.flatnonzero(match_lengths > 1).tolist():
            if start >= match_end:
                match_end = start + match_lengths[start]
                match_lengths[start + 1 : match_end] = -1
        matched = np.flatnonzero(match_lengths > 0)
        # Each byte emits a replacement, itself, or nothing if an earlier match consumed it.
        span_starts = len(self._replacements) + np.arange(len(match_lengths))
        span_lengths = (match_lengths == 0).astype(np.int64)
        ends = self._replacement_ends[
            np.searchsorted(self._replacement_ends, output_offsets[matched])
        ]
        span_starts[matched], span_lengths[matched] = (
            output_offsets[matched],
            ends - output_offsets[matched],
        )
        data = np.concatenate([self._replacements, texts.data])[
            expand_spans(span_starts, span_lengths)
        ]
        return Texts(data, lengths_to_offsets(span_lengths)[texts.offsets])

    def _longest_matches(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and replacement offset of the longest match starting at each byte."""
        match_lengths, output_offsets = np.zeros((2, len(texts.data)), np.int64)
        text_ends = np.repeat(texts.offsets[1:], np.diff(texts.offsets))
        start = np.flatnonzero(is_utf8_start_byte(texts.data))
        length = 0
        children = self._children(np.zeros(len(start), np.int64))
        while len(start):
            state = children ^ texts.data[start + length]
            has_transition = self._units[state] & LABEL == texts.data[start + length]
            start = start[has_transition]
            state = state[has_transition]
            length = length + 1
            children = self._children(state)
            is_final = self._units[state] & FINAL > 0
            match_lengths[start[is_final]], output_offsets[start[is_final]] = (
                length,
                self._units[children[is_final]] & OUTPUT,
            )
            in_bounds = start + length < text_ends[start]
            start = start[in_bounds]
            children = children[in_bounds]
        return match_lengths, output_offsets

    def _children(self, state: np.ndarray) -> np.ndarray:
        """Return each state's base index, which gives the next state when XORed with an input byte."""
        unit = self._units[state]
        return state ^ ((unit >> 10) << ((unit & 0x200) >> 6))
