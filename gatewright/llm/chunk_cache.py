"""Encode texts in chunks, caching the results to avoid re-encoding duplicate chunks."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gatewright.llm.arrays import lengths_to_offsets, expand_spans
from gatewright.llm.texts import Texts

# Larger batches have fewer distinct chunks per byte.
ENCODE_BYTES = 3 << 19
CACHED_CHUNKS = 1 << 19


class ChunkCache:
    """Cache for ``encode_chunks``, which returns the concatenated token IDs and the token count of each chunk."""

    def __init__(
        self,
        encode_chunks: Callable[[pa.LargeBinaryArray], tuple[np.ndarray, np.ndarray]],
    ) -> None:
        self._encode_chunks = encode_chunks
        self._chunks = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, np.int32)
        self._offsets = np.zeros(1, np.int64)

    def encode(
        self, texts: Texts, is_chunk_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and per-text offsets. Splitting at ``is_chunk_start`` must not change the encoding."""
        is_boundary = np.append(is_chunk_start, True)
        is_boundary[texts.offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = Texts(texts.data, chunk_offsets).to_arrow().dictionary_encode()
        entries = self._entries(chunks.dictionary)
        starts = self._offsets[entries]
        counts = self._offsets[entries + 1] - self._offsets[entries]
        dict_indices = chunks.indices.to_numpy()
        ids = self._ids[expand_spans(starts[dict_indices], counts[dict_indices])]
        return (
            ids,
            lengths_to_offsets(counts[dict_indices])[
                np.searchsorted(chunk_offsets, texts.offsets)
            ],
        )

    def _entries(self, distinct_chunks: pa.LargeBinaryArray) -> np.ndarray:
        if len(self._chunks) > CACHED_CHUNKS or len(self._ids) > 8 * CACHED_CHUNKS:
            self._keep_first(len(self._chunks) // 2)
        positions = (
            pc.index_in(self._chunks, value_set=distinct_chunks)
            .fill_null(-1)
            .to_numpy()
        )
        entries = np.full(len(distinct_chunks), -1)
        entries[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = np.flatnonzero(entries < 0)
        if len(misses):
            entries[misses] = len(self._chunks) + np.arange(len(misses))
            ids, counts = self._encode_chunks(distinct_chunks.take(misses))
            self._chunks = pa.concat_arrays(
                [self._chunks, distinct_chunks.take(misses)]
            )
            self._offsets = np.concatenate(
                [self._offsets, len(self._ids) + np.cumsum(counts)]
            )
            self._ids = np.concatenate([self._ids, ids.astype(np.int32)])
        return entries

    def _keep_first(self, count: int) -> None:
        """Evict all but the oldest ``count`` entries, since frequent chunks tend to be cached first."""
        self._chunks, self._offsets = self._chunks[:count], self._offsets[: count + 1]
        self._ids = self._ids[: self._offsets[-1]]
