"""Hashes of words, n-grams and byte runs for whole batches of texts.

Works on the UTF-8 bytes that Arrow hands to a task, with NumPy over all texts
of a batch at once, so no Python string is made.  Long batches are handled in
pieces of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18
BATCH_BYTES = 8 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def byte_symbols(fold_case: bool = True) -> np.ndarray:
    """A random 64-bit number for every byte value; A-Z share those of a-z if ``fold_case``."""
    symbols = np.random.default_rng(20_01).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    if fold_case:
        symbols[65:91] = symbols[97:123]
    return symbols


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range (the splitmix64 finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def small_batches(batches: Iterator[pa.RecordBatch], max_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text, or one text where that is longer."""
    for batch in batches:
        n = max(1, min(batch.num_rows, batch.num_rows * max_bytes // max(1, batch.column("text").nbytes)))
        for low in range(0, batch.num_rows, n):
            yield batch.slice(low, n)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts of an Arrow column and the offsets that bound each; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)])) for base in (_BASE, _BASE_INVERSE))


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """64-bit hash of every byte run ``data[start:end]``; ``ends`` may have several rows."""
    size = PIECE_BYTES
    while size < len(data):
        size *= 2  # few sizes, so the tables of powers are reused
    power, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(symbols[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def _pieces(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray):
    """Bounds of pieces of about ``PIECE_BYTES`` that no word crosses."""
    low = 0
    while low < len(data):
        high = min(low + PIECE_BYTES, len(data))
        while high < len(data):
            found = np.flatnonzero(separators[data[low:high]])
            if len(found):
                high = low + int(found[-1]) + 1
                break
            high = min(low + 2 * (high - low), len(data))  # one word longer than the piece
        yield low, high
        low = high


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE, fold_case: bool = True, heads: tuple[int, ...] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text, in order, and the number of words of each text.

    Words are runs of bytes that are not ``separators``; they end with their
    text.  With ``heads``, the hashes get a row for whole words and one for the
    first so many bytes of each word.
    """
    symbols = byte_symbols(fold_case)
    hashes, starts_all = [], []
    for low, high in _pieces(data, offsets, separators):
        inside = np.zeros(high - low + 2, bool)
        inside[1:-1] = ~separators[data[low:high]]
        begins = inside[1:-1] & ~inside[:-2]
        cuts = offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, high)] - low
        begins[cuts] = inside[1:-1][cuts]
        starts = np.flatnonzero(begins)
        # A word ends where the next one begins or at the first separator after its start.
        stops = inside[:-1] & ~inside[1:]
        stops[cuts] = inside[cuts]  # inside[] is shifted by one, so this is the byte before the cut
        ends = np.flatnonzero(stops)
        if heads:
            ends = np.stack([ends, *[np.minimum(ends, starts + n) for n in heads]])
        hashes.append(run_hashes(data[low:high], starts, ends, symbols))
        starts_all.append(starts + low)
    if not hashes:
        return np.zeros((len(heads) + 1, 0) if heads else 0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    return np.concatenate(hashes, axis=-1), np.diff(np.searchsorted(np.concatenate(starts_all), offsets))
