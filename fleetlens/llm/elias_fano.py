"""Elias-Fano sequences: non-decreasing integers in about two bits plus their low bits each.

The high parts are written in unary into one bit string, the low parts side by side into another.  The place of
every ``SAMPLE``-th one bit is kept, so any range of values is read without touching the rest.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLE = 512
#: Values whose low bits are packed at a time; a multiple of eight, so that each step ends on a whole byte.
STEP = 1 << 16
HEADER = struct.Struct("<QQQQ")


def encode(values: np.ndarray) -> bytes:
    """Bytes of a sequence of non-decreasing unsigned 64-bit ``values``."""
    values = np.asarray(values, np.uint64)
    count = len(values)
    if not count:
        return HEADER.pack(0, 0, 0, 0)
    low_bits = max(0, (int(values[-1]) // count).bit_length() - 1)
    places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
    ones = np.zeros(int(places[-1]) + 1, np.uint8)
    ones[places] = 1
    high = np.packbits(ones, bitorder="little").tobytes()
    shifts = np.arange(low_bits, dtype=np.uint64)
    low = b"".join(
        np.packbits((values[i : i + STEP, None] >> shifts & np.uint64(1)).astype(np.uint8), bitorder="little").tobytes()
        for i in range(0, count, STEP)
    )
    return HEADER.pack(count, low_bits, len(high), len(low)) + places[::SAMPLE].astype("<u4").tobytes() + high + low


class Sequence:
    """Read access to an encoded sequence that starts at ``offset`` of ``data``."""

    def __init__(self, data: bytes, offset: int = 0):
        self.count, self.low_bits, high, low = HEADER.unpack_from(data, offset)
        offset += HEADER.size
        self.samples = np.frombuffer(data, "<u4", -(-self.count // SAMPLE), offset)
        offset += self.samples.nbytes
        self.high = np.frombuffer(data, np.uint8, high, offset)
        self.low = np.frombuffer(data, np.uint8, low, offset + high)
        self.end = offset + high + low

    def select(self, first: int, last: int) -> np.ndarray:
        """Values number ``first`` up to, but without, ``last``."""
        last = min(last, self.count)
        if first >= last:
            return np.zeros(0, np.uint64)
        sample, after = first // SAMPLE, (last - 1) // SAMPLE + 1
        start = int(self.samples[sample]) // 8
        stop = int(self.samples[after]) // 8 + 1 if after < len(self.samples) else len(self.high)
        places = np.flatnonzero(np.unpackbits(self.high[start:stop], bitorder="little")) + start * 8
        # ones of the first byte may belong to earlier values
        skip = int(np.searchsorted(places, int(self.samples[sample]))) + first - sample * SAMPLE
        ranks = np.arange(first, last)
        out = (places[skip : skip + last - first] - ranks).astype(np.uint64) << np.uint64(self.low_bits)
        if self.low_bits:
            begin = first * self.low_bits
            bits = np.unpackbits(self.low[begin // 8 : -(-last * self.low_bits // 8)], bitorder="little")
            bits = bits[begin % 8 :][: (last - first) * self.low_bits].reshape(-1, self.low_bits)
            out |= (bits.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return out
