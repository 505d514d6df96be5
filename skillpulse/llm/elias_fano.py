"""Elias-Fano coding of non-decreasing integer sequences, with select.

A value is split into low bits, stored as they are, and a high part, stored in
unary: about two bits a value plus the low bits, whatever the size of the
values.  The position of every 256th value in the unary part is kept as well,
so one value is found without decoding the others.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER = struct.Struct("<QB")  # number of values, low bits of each
_SAMPLE = 256


def encode(values: np.ndarray) -> bytes:
    """Encode non-negative, non-decreasing integers."""
    values = np.asarray(values, dtype=np.uint64)
    n = len(values)
    if not n:
        return _HEADER.pack(0, 0)
    low_bits = max(0, (int(values[-1]) // n).bit_length() - 1)
    low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    unary = np.zeros(ones[-1] + 1, np.uint8)
    unary[ones] = 1
    pack = lambda bits: np.packbits(bits, bitorder="little").tobytes()
    return b"".join([
        _HEADER.pack(n, low_bits), ones[::_SAMPLE].astype("<u4").tobytes(), pack(low.astype(np.uint8).ravel()), pack(unary)
    ])


class Sequence:
    """Read access to an encoded sequence."""

    def __init__(self, encoded: bytes):
        self.n, self.low_bits = _HEADER.unpack_from(encoded)
        n_samples, low_bytes = -(-self.n // _SAMPLE), -(-self.n * self.low_bits // 8)
        raw = np.frombuffer(encoded, np.uint8, offset=_HEADER.size)
        self._samples = raw[: 4 * n_samples].view("<u4")
        self._low = raw[4 * n_samples : 4 * n_samples + low_bytes]
        self._unary = raw[4 * n_samples + low_bytes :]

    def __len__(self) -> int:
        return self.n

    def select(self, i: int) -> int:
        """The i-th value, from 0."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at = int(self._samples[i // _SAMPLE])
        missing, byte = i % _SAMPLE, at // 8
        bits = np.unpackbits(self._unary[byte : byte + 64], bitorder="little")
        bits[: at % 8] = 0
        while (found := int(bits.sum())) <= missing:
            missing, byte = missing - found, byte + 64
            bits = np.unpackbits(self._unary[byte : byte + 64], bitorder="little")
        high = byte * 8 + int(np.flatnonzero(bits)[missing]) - i
        first = i * self.low_bits
        window = int.from_bytes(self._low[first // 8 : (first + self.low_bits + 7) // 8].tobytes(), "little")
        return high << self.low_bits | window >> first % 8 & (1 << self.low_bits) - 1

    def decode(self) -> np.ndarray:
        """All values."""
        if not self.n:
            return np.zeros(0, np.uint64)
        high = np.flatnonzero(np.unpackbits(self._unary, bitorder="little"))[: self.n] - np.arange(self.n)
        values = high.astype(np.uint64) << np.uint64(self.low_bits)
        if self.low_bits:
            bits = np.unpackbits(self._low, bitorder="little", count=self.n * self.low_bits).reshape(self.n, -1)
            values |= bits.astype(np.uint64) @ (np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64))
        return values
