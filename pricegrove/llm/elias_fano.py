"""Elias-Fano coding of non-decreasing integers, with a select index for random access.

``n`` values up to ``u`` take at most ``2 + ceil(log2(u / n))`` bits each, and the index an eighth of a bit more.
The low bits of each value are stored as they are. For the high bits, value ``i`` sets bit ``high + i`` of a bit
vector, so finding the ``i``-th set bit ("select") gives them back.
"""

import struct
from dataclasses import dataclass

import numpy as np

SELECT_STEP = 256

# Number of values, number of low bits per value, size of the high bit vector in bytes.
_HEADER_FORMAT = "<IBI"


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence. ``samples`` holds the position of every ``SELECT_STEP``-th set bit of ``highs``."""

    count: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, "<u8")
        if not 0 < len(values) <= 1 << 30 or np.any(values[1:] < values[:-1]):
            raise ValueError("Expected 1 to 2^30 values in non-decreasing order.")
        low_bits = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        lows = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8),
            axis=1,
            count=low_bits,
            bitorder="little",
        )
        positions = (values >> low_bits).astype(np.int64) + np.arange(len(values))
        highs = np.zeros(positions[-1] + 1, bool)
        highs[positions] = True
        packed = (np.packbits(bits, bitorder="little") for bits in (lows, highs))
        return cls(
            len(values), low_bits, *packed, positions[::SELECT_STEP].astype("<u4")
        )

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER_FORMAT, self.count, self.low_bits, len(self.highs))
        return (
            header + self.lows.tobytes() + self.highs.tobytes() + self.samples.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes, start: int = 0) -> tuple["EliasFano", int]:
        """Deserialize the sequence at offset ``start`` without decoding it, and return it with its end offset."""
        count, low_bits, high_bytes = struct.unpack_from(_HEADER_FORMAT, data, start)
        arrays = []
        offset = start + struct.calcsize(_HEADER_FORMAT)
        for dtype, length in (
            ("u1", -(-count * low_bits // 8)),
            ("u1", high_bytes),
            ("<u4", -(-count // SELECT_STEP)),
        ):
            arrays.append(np.frombuffer(data, dtype, length, offset))
            offset += arrays[-1].nbytes
        return cls(count, low_bits, *arrays), offset

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.between(index, index + 1)[0])

    def between(self, start: int, end: int) -> np.ndarray:
        """Return the values at indices ``[start, end)``, decoding only between the nearest enclosing samples."""
        if not 0 <= start < end <= self.count:
            raise IndexError(f"[{start}, {end}) is not within {self.count} values.")
        highs = (self._select(start, end) - np.arange(start, end)).astype(np.uint64)
        lows = np.zeros((end - start, 64), np.uint8)
        unpacked_lows = _unpack_bit_range(
            self.lows, start * self.low_bits, end * self.low_bits
        )
        lows[:, : self.low_bits] = unpacked_lows.reshape(end - start, self.low_bits)
        return highs << self.low_bits | np.packbits(lows, bitorder="little").view("<u8")

    def _select(self, start: int, end: int) -> np.ndarray:
        start_sample = start // SELECT_STEP
        end_sample = -(-end // SELECT_STEP)
        start_bit = int(self.samples[start_sample])
        end_bit = (
            int(self.samples[end_sample])
            if end_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        positions = start_bit + np.flatnonzero(
            _unpack_bit_range(self.highs, start_bit, end_bit)
        )
        return positions[
            start - start_sample * SELECT_STEP : end - start_sample * SELECT_STEP
        ]


def _unpack_bit_range(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
