"""Elias-Fano encoding: store ``n`` sorted integers up to ``u`` in about ``2 + log2(u / n)`` bits each, with random access.

The low bits of each value are bit-packed. The high bits are unary-coded: value ``i`` sets bit ``high + i``.
Decoding uses ``select``, which finds the ``i``-th set bit by scanning from a sampled position.
"""

import struct
from dataclasses import dataclass

import numpy as np

# Sampling interval of the select index, in set bits. Each sample is a 32-bit position, adding 1/8 bit per value.
SELECT_STRIDE = 256
# Value count, first value, width of the low part in bits, and size of the high part in bytes.
HEADER = "<IqBI"


@dataclass(frozen=True)
class EliasFano:
    """A compressed, non-empty, non-decreasing sequence of signed 64-bit integers."""

    count: int
    first: int
    low_width: int
    low_bits: np.ndarray
    high_bits: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        if not 0 < len(values) < 1 << 30 or (values[1:] < values[:-1]).any():
            raise ValueError("Expected between 1 and 2**30 numbers in ascending order.")
        offsets = (values - values[0]).view(np.uint64)
        width = max((int(offsets[-1]) // len(values)).bit_length() - 1, 0)
        offset_bytes = offsets.astype("<u8").view(np.uint8).reshape(-1, 8)
        low = np.unpackbits(offset_bytes, axis=1, count=width, bitorder="little")
        set_bits = (offsets >> np.uint64(width)).astype(np.int64) + np.arange(
            len(values)
        )
        high = np.zeros(set_bits[-1] + 1, np.uint8)
        high[set_bits] = 1
        packed = np.packbits(low, bitorder="little"), np.packbits(
            high, bitorder="little"
        )
        return cls(
            len(values),
            int(values[0]),
            width,
            *packed,
            set_bits[::SELECT_STRIDE].astype("<u4")
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        count, first, width, high_size = struct.unpack_from(HEADER, data)
        low_size = -(-count * width // 8)
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(HEADER))
        low, high, samples = np.split(body, [low_size, low_size + high_size])
        return cls(count, first, width, low, high, samples.view("<u4"))

    def to_bytes(self) -> bytes:
        header = struct.pack(
            HEADER, self.count, self.first, self.low_width, len(self.high_bits)
        )
        return b"".join(
            [
                header,
                self.low_bits.tobytes(),
                self.high_bits.tobytes(),
                self.samples.tobytes(),
            ]
        )

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices ``[start, stop)``, reading only the bits between the nearest samples."""
        start_sample, skip = divmod(start, SELECT_STRIDE)
        stop_sample = -(-stop // SELECT_STRIDE)
        from_bit = int(self.samples[start_sample])
        to_bit = (
            int(self.samples[stop_sample])
            if stop_sample < len(self.samples)
            else 8 * len(self.high_bits)
        )
        set_bits = (
            from_bit
            + np.flatnonzero(_bits(self.high_bits, from_bit, to_bit))[
                skip : skip + stop - start
            ]
        )
        high = (set_bits - np.arange(start, stop)).astype(np.uint64) << np.uint64(
            self.low_width
        )
        low = _bits(
            self.low_bits, start * self.low_width, stop * self.low_width
        ).reshape(stop - start, self.low_width)
        bit_weights = np.uint64(1) << np.arange(self.low_width, dtype=np.uint64)
        return (high | low @ bit_weights).view(np.int64) + self.first

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self.count:
            raise IndexError(index)
        return int(self.select(index, index + 1)[0])


def _bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
