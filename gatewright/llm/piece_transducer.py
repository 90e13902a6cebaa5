"""A SentencePiece model implemented as a cascade of weighted finite-state transducers, vectorized over inputs.

    input bytes  ∘  normaliser  ∘  (pieces ∪ byte fallback)*  ∘  merge order

The encoding is the shortest path in the tropical semiring, where weights are summed along a path and minimized.
In a unigram model, a piece's weight is its negative log probability. BPE scores are merge ranks, which cannot be
meaningfully summed, so the last transducer supplies the weights instead: it assigns infinite weight to adjacent
pieces that BPE merging would not leave intact. Exactly one path has finite weight, and it is the BPE encoding
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from gatewright.llm.arrays import (
    bounded_slices,
    run_offsets,
    segment_sums,
    expand_spans,
)
from gatewright.llm.character_map import CharacterMap
from gatewright.llm.chunk_cache import ChunkCache
from gatewright.llm.piece_model import BPE, BYTE, NORMAL, UNKNOWN, PieceModel
from gatewright.llm.texts import Texts, is_utf8_start_byte

SPACE_MARK = "▁"
UNKNOWN_SURFACE = " ⁇ "
# In a unigram model, an unknown character scores this much lower than the rarest piece.
UNKNOWN_PENALTY = 10.0
# Output label of a byte-fallback arc, which encodes one character as bytes.
FALLBACK = -1
# Input bytes per lattice. Limits memory use, since a lattice needs over 100 bytes per input byte.
LATTICE_BYTES = 1 << 18


class Arcs(NamedTuple):
    """Arcs of a lattice whose states are byte positions."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray


class PieceTrie:
    """A byte-level trie of the vocabulary, used as a transducer that emits a piece id on returning to the root."""

    def __init__(self, vocab: dict[str, int]) -> None:
        transitions: dict[int, int] = {}
        outputs: dict[int, int] = {}
        self.joins_bytes = np.zeros(1 << 16, bool)
        for piece, piece_id in vocab.items():
            state, data = 0, piece.encode()
            for byte in data:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            outputs[state] = piece_id
            self.joins_bytes[
                [first << 8 | second for first, second in zip(data, data[1:])]
            ] = True
        self._transitions = pd.Index(list(transitions), dtype=np.int64)
        self._outputs = np.array(
            [outputs.get(state, FALLBACK) for state in range(len(transitions) + 1)]
        )

    def compose(self, inputs: Texts) -> Arcs:
        """Return an arc for every piece match in the inputs, plus a fallback arc per out-of-vocabulary character."""
        start = np.flatnonzero(is_utf8_start_byte(inputs.data))
        char_arcs = Arcs(
            start, np.append(start[1:], len(inputs.data)), np.full(len(start), FALLBACK)
        )
        text_end = np.repeat(inputs.offsets[1:], np.diff(inputs.offsets))
        matches = []
        state = np.zeros(len(start), np.int64)
        length = 0
        while len(start):
            state = (
                self._transitions.get_indexer(state << 8 | inputs.data[start + length])
                + 1
            )
            length += 1
            is_final = self._outputs[state] != FALLBACK
            matches.append(
                Arcs(
                    start[is_final],
                    start[is_final] + length,
                    self._outputs[state[is_final]],
                )
            )
            active = (state > 0) & (start + length < text_end[start])
            start, state = start[active], state[active]
        shortest_end = np.zeros(len(inputs.data), np.int64)
        for arcs in reversed(matches):
            shortest_end[arcs.start] = arcs.end
        is_unknown = shortest_end[char_arcs.start] != char_arcs.end
        matches.append(Arcs(*[column[is_unknown] for column in char_arcs]))
        return Arcs(*map(np.concatenate, zip(*matches)))


class BpeAcceptor:
    """An acceptor for valid BPE encodings. Its state is the previous piece, and its arcs are computed on demand.

    Each piece is compiled to its merge history: the score of each merge that builds it, with the leftmost and rightmost
    symbols before that merge. A piece may follow another unless the symbols at their boundary would merge first.
    """

    def __init__(self, vocab: dict[str, int], scores: list[float]) -> None:
        symbols = dict(vocab)
        for symbol_id, character in enumerate(
            sorted(set("".join(vocab)) - symbols.keys()), len(scores)
        ):
            symbols[character] = symbol_id
        piece_scores = {piece: scores[piece_id] for piece, piece_id in vocab.items()}
        merges = {
            symbols[piece[:split]] << 32 | symbols[piece[split:]]: score
            for piece, score in piece_scores.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        self._merges = pd.Index(list(merges), dtype=np.int64)
        self._merge_scores = np.array([*merges.values(), -np.inf])

        self.reachable = np.zeros(len(scores), bool)
        self._first_step = np.zeros(len(scores), np.int64)
        steps = []
        for piece, piece_id in vocab.items():
            self._first_step[piece_id], parts = len(steps), list(piece)
            while True:
                pair_scores = [
                    piece_scores.get(left + right, -np.inf)
                    for left, right in zip(parts, parts[1:])
                ]
                best_score = max(pair_scores, default=-np.inf)
                steps.append((best_score, symbols[parts[0]], symbols[parts[-1]]))
                if best_score == -np.inf:
                    break
                pos = pair_scores.index(best_score)
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            self.reachable[piece_id] = len(parts) == 1
        self._next_score, self._left_end, self._right_end = map(np.array, zip(*steps))

    def weights(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return 0 where the right piece may follow the left one, else infinity. Fallback characters never merge."""
        weights = np.zeros(len(left_ids))
        in_vocab = np.flatnonzero((left_ids != FALLBACK) & (right_ids != FALLBACK))
        codes, pairs = pd.factorize(left_ids[in_vocab] << 32 | right_ids[in_vocab])
        weights[in_vocab[self._would_merge(pairs >> 32, pairs & 0xFFFFFFFF)[codes]]] = (
            np.inf
        )
        return weights

    def _would_merge(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Detect cross-boundary merges by replaying both histories in score order. Ties go to the leftmost merge."""
        merged = np.zeros(len(left_ids), bool)
        pair = np.arange(len(left_ids))
        left = self._first_step[left_ids]
        right = self._first_step[right_ids]
        while len(pair):
            cross_score = self._merge_scores[
                self._merges.get_indexer(
                    self._right_end[left] << 32 | self._left_end[right]
                )
            ]
            left_score = self._next_score[left]
            right_score = self._next_score[right]
            should_merge = (cross_score > left_score) & (cross_score >= right_score)
            merged[pair[should_merge]] = True
            active = ~should_merge & (np.maximum(left_score, right_score) > -np.inf)
            left_first = left_score >= right_score
            pair = pair[active]
            left = (left + left_first)[active]
            right = (right + ~left_first)[active]
        return merged


class PieceTransducer:
    """Encodes texts with the compiled transducer cascade and decodes ids with its inverse."""

    def __init__(self, model: PieceModel) -> None:
        # The transducers use a plain space in place of the model's space marker.
        pieces = [piece.replace(SPACE_MARK, " ") for piece in model.pieces]
        vocab = {
            pieces[piece_id]: piece_id
            for piece_id, kind in enumerate(model.kinds)
            if kind == NORMAL
        }
        self._character_map = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        self._dummy_prefix = model.add_dummy_prefix
        self._squeeze_spaces = model.remove_extra_whitespaces
        self._lexicon = PieceTrie(vocab)
        self._merge_order = (
            BpeAcceptor(vocab, model.scores) if model.algorithm == BPE else None
        )
        if self._merge_order:
            self._weights = np.append(
                np.where(self._merge_order.reachable, 1.0, np.inf), 1.0
            )
        else:
            min_score = min(model.scores[piece_id] for piece_id in vocab.values())
            self._weights = -np.array([*model.scores, min_score - UNKNOWN_PENALTY])

        byte_to_id = {
            int(model.pieces[i][1:-1], 16): i
            for i, kind in enumerate(model.kinds)
            if kind == BYTE
        }
        self._byte_pieces = np.array([byte_to_id[byte] for byte in range(256)])
        surfaces = [
            {NORMAL: text, UNKNOWN: UNKNOWN_SURFACE}.get(kind, "").encode()
            for text, kind in zip(pieces, model.kinds)
        ]
        for byte, piece_id in byte_to_id.items():
            surfaces[piece_id] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._opens_word = np.array(
            [piece.startswith(SPACE_MARK) for piece in model.pieces]
        )
        self._cache = ChunkCache(self._encode_chunks)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts, returning the flattened piece ids and per-text offsets.

        Every path passes through the positions that no piece spans, so the chunks between them are solved separately.
        """
        texts = Texts.of(self._normalise(column))
        is_chunk_start = is_utf8_start_byte(texts.data)
        is_chunk_start[1:] &= ~self._lexicon.joins_bytes[
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        ]
        return self._cache.encode(texts, is_chunk_start)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        """Decode each id sequence to text. Invalid UTF-8 becomes U+FFFD, and an out-of-range id raises an error."""
        surfaces = Texts.of(self._surfaces.take(ids))
        starts = surfaces.offsets[offsets[:-1]]
        ends = surfaces.offsets[offsets[1:]]
        if self._dummy_prefix or self._squeeze_spaces:
            non_empty = starts < ends
            first_visible = (
                np.searchsorted(surfaces.offsets, starts[non_empty], "right") - 1
            )
            starts[non_empty] += self._opens_word[ids[first_visible]]
        data = surfaces.data.tobytes()
        return pa.array(
            [
                data[start:end].decode(errors="replace")
                for start, end in zip(starts, ends)
            ],
            pa.string(),
        )

    def _normalise(self, column: pa.Array) -> pa.Array:
        """Normalise the texts. The normaliser is deterministic and unweighted, so composition is a plain rewrite."""
        original = column = column.fill_null("")
        if self._character_map:
            column = (
                self._character_map.rewrite(Texts.of(column))
                .to_arrow()
                .cast(pa.large_string())
            )
        if self._squeeze_spaces:
            collapsed = pc.replace_substring_regex(
                pc.utf8_ltrim(column, " "), "  +", " "
            )
            column = pc.utf8_rtrim(collapsed, " " + SPACE_MARK)
        column = pc.replace_substring(column, SPACE_MARK, " ")
        if self._dummy_prefix:
            is_empty = pc.equal(column if self._squeeze_spaces else original, "")
            column = pc.if_else(
                is_empty, column, pc.utf8_replace_slice(column, 0, 0, " ")
            )
        return column

    def _encode_chunks(self, chunks: pa.LargeBinaryArray) -> tuple[np.ndarray, ...]:
        slices = bounded_slices(Texts.of(chunks).offsets, LATTICE_BYTES, len(chunks))
        return tuple(
            map(
                np.concatenate,
                zip(
                    *[
                        self._shortest_paths(chunks[chunk_slice])
                        for chunk_slice in slices
                    ]
                ),
            )
        )

    def _shortest_paths(
        self, chunks: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the shortest paths of all chunks at once by relaxing arcs in order of end position.

        Each prefix has a unique BPE encoding, so only one acceptor state is reachable at each position.
        """
        inputs = Texts.of(chunks)
        arcs = self._lexicon.compose(inputs)
        position = expand_spans(0, np.diff(inputs.offsets))
        depth = position[arcs.end - 1].astype(np.min_scalar_type(position.max()))
        by_depth = np.argsort(depth, kind="stable")
        # States are indexed by the last byte consumed. The extra slot is the start state shared by all chunks.
        source = np.where(position[arcs.start] == 0, -1, arcs.start - 1)[by_depth]
        target = arcs.end[by_depth] - 1
        piece_ids = arcs.piece[by_depth]
        distance = np.append(np.full(len(position), np.inf), 0.0)
        last_piece = np.full(len(distance), FALLBACK)
        backpointers = np.full(len(distance), len(distance))
        bounds = run_offsets(depth[by_depth]).tolist()
        for step in map(slice, bounds, bounds[1:]):
            weight = distance[source[step]] + self._weights[piece_ids[step]]
            if self._merge_order:
                weight += self._merge_order.weights(
                    last_piece[source[step]], piece_ids[step]
                )
            np.minimum.at(distance, target[step], weight)
            best = step.start + np.flatnonzero(weight == distance[target[step]])
            np.minimum.at(backpointers, target[best], source[best])
            longest = best[source[best] == backpointers[target[best]]]
            last_piece[target[longest]] = piece_ids[longest]
        return self._read_back(inputs, last_piece, backpointers)

    def _read_back(
        self, inputs: Texts, last_piece: np.ndarray, backpointers: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Backtrack the best paths, returning their ids (with fallback arcs expanded to bytes) and per-path counts."""
        on_path = np.zeros(len(inputs.data), bool)
        states = inputs.offsets[1:] - 1
        while len(states):
            on_path[states] = True
            states = backpointers[states]
            states = states[states >= 0]
        states = np.flatnonzero(on_path)
        byte_labels = np.repeat(last_piece[states], np.diff(states, prepend=-1))
        emit_mask = on_path | (byte_labels == FALLBACK)
        ids = np.where(
            byte_labels == FALLBACK, self._byte_pieces[inputs.data], byte_labels
        )
        return ids[emit_mask], segment_sums(emit_mask, inputs.offsets, np.int64)
