"""Elias-Fano encoding: ``n`` sorted integers below ``u`` in about ``2 + log2(u/n)`` bits each."""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_HEADER = struct.Struct("<qIIB")
_BLOCK_BYTES = 32


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of signed 64-bit integers, stored as offsets from ``first``.

    The lowest ``low_bits`` bits of each offset are bit-packed in ``lows``. The high bits of offset
    ``i`` equal the position of the ``i``-th set bit in ``highs``, minus ``i``. To select that bit
    without a full scan, ``ranks`` stores the number of set bits before each 256-bit block.
    """

    first: int
    count: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    ranks: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing sequence."""
        values = np.asarray(values, np.int64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("The values must not decrease.")
        offsets = (values - values[0]).view(np.uint64)
        low_bits = max((int(offsets[-1]) // len(values)).bit_length() - 1, 0)
        bits = np.unpackbits(offsets.astype("<u8").view(np.uint8), bitorder="little")
        lows = np.packbits(bits.reshape(-1, 64)[:, :low_bits], bitorder="little")

        set_positions = (offsets >> np.uint64(low_bits)).astype(np.int64) + np.arange(
            len(values)
        )
        block_starts = np.arange(0, set_positions[-1] + 1, 8 * _BLOCK_BYTES)
        unary = np.zeros(len(block_starts) * 8 * _BLOCK_BYTES, bool)
        unary[set_positions] = True
        highs = np.packbits(unary, bitorder="little")
        ranks = np.searchsorted(set_positions, block_starts).astype("<u4")
        return cls(int(values[0]), len(values), low_bits, lows, highs, ranks)

    @classmethod
    def read(cls, stream: BinaryIO) -> "EliasFano":
        """Deserialise the output of ``to_bytes``, leaving the stream positioned just after it."""
        first, count, n_blocks, low_bits = _HEADER.unpack(stream.read(_HEADER.size))
        lows = np.frombuffer(stream.read((count * low_bits + 7) // 8), np.uint8)
        highs = np.frombuffer(stream.read(n_blocks * _BLOCK_BYTES), np.uint8)
        ranks = np.frombuffer(stream.read(n_blocks * 4), "<u4")
        return cls(first, count, low_bits, lows, highs, ranks)

    def to_bytes(self) -> bytes:
        """Serialise as a little-endian header followed by ``lows``, ``highs`` and ``ranks``."""
        header = _HEADER.pack(self.first, self.count, len(self.ranks), self.low_bits)
        return (
            header + self.lows.tobytes() + self.highs.tobytes() + self.ranks.tobytes()
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at ``indices``, each from one ``highs`` block and its own low bits."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"There are {self.count} values.")
        blocks = np.searchsorted(self.ranks, indices, side="right") - 1
        bits = np.unpackbits(
            self.highs.reshape(-1, _BLOCK_BYTES)[blocks], 1, bitorder="little"
        )
        exceeds_rank = (
            bits.cumsum(axis=1, dtype=np.int16)
            > (indices - self.ranks[blocks])[:, None]
        )
        high = blocks * 8 * _BLOCK_BYTES + exceeds_rank.argmax(axis=1) - indices

        positions = indices[:, None] * self.low_bits + np.arange(self.low_bits)
        low = (self.lows[positions >> 3] >> (positions & 7) & 1) @ (
            1 << np.arange(self.low_bits)
        )
        return (high << self.low_bits | low) + self.first

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.select([index])[0])
