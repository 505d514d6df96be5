"""Byte-level BPE encoding of whole batches that encodes each distinct word once.

The tokenizer splits text into words before it merges bytes, and it always
splits where white space follows other characters.  Text cut at those places
therefore gives the same ids piece by piece, and pieces repeat a lot.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from .text_hash import PIECE_BYTES, WHITE_SPACE, byte_symbols, run_hashes, text_bytes

MEMO_PIECES = 3_000_000  # pieces whose ids a worker keeps; beyond that it starts afresh


class BatchEncoder:
    """Encodes Arrow text columns with a byte-level BPE file of the tokenizers library."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self.dtype = np.dtype("<u2" if self.vocabulary <= 1 << 16 else "<u4")
        # Every character of a token's name stands for one byte of text.
        self._token_bytes = np.array([len(self._tokenizer.id_to_token(i) or "") for i in range(self.vocabulary)])
        self._symbols = byte_symbols(fold_case=False)
        self._forget()

    def _forget(self) -> None:
        self._keys, self._first, self._count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, self.dtype)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the number of ids of each text."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, self.dtype), np.zeros(len(offsets) - 1, np.int64)
        starts = self._piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        keys = np.concatenate([
            run_hashes(data[starts[a] : ends[b - 1]], starts[a:b] - starts[a], ends[a:b] - starts[a], self._symbols)
            for a, b in _spans(starts, ends)
        ])
        known, sample, which = np.unique(keys, return_index=True, return_inverse=True)
        if len(self._keys) + len(known) > MEMO_PIECES:
            self._forget()
        new = ~np.isin(known, self._keys, assume_unique=True)
        if new.any():
            self._learn(data, starts[sample[new]], ends[sample[new]], known[new])
        at = np.searchsorted(self._keys, known)[which]
        counts = self._count[at]
        before = np.concatenate([[0], np.cumsum(counts)])
        ids = self._ids[np.repeat(self._first[at] - before[:-1], counts) + np.arange(before[-1])]
        return ids, np.diff(before[np.searchsorted(starts, offsets)])

    @staticmethod
    def _piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        white = WHITE_SPACE[data]
        begins = white.copy()
        begins[1:] &= ~white[:-1]
        begins &= ~_after_wide_space(data, np.arange(len(data)), begins)
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        return np.flatnonzero(begins)

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> None:
        """Encode new pieces, many in one text where that can't change their ids."""
        white = WHITE_SPACE[data]
        # White space at a piece's open end would join that of its neighbour.
        alone = white[ends - 1] | _after_wide_space(data, ends, np.ones(len(ends), bool))
        alone |= np.isin(data[starts], (0xC2, 0xE1, 0xE2, 0xE3))
        first, count = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        pool, size = [self._ids], len(self._ids)

        def add(ids: np.ndarray) -> int:
            nonlocal size
            pool.append(ids)
            size += len(ids)
            return size - len(ids)

        for i in np.flatnonzero(alone).tolist():
            ids = self._plain(data[starts[i] : ends[i]])
            first[i], count[i] = add(ids), len(ids)
        joined = np.flatnonzero(~alone)
        # The first word of a text gets a line feed, a token of its own, to keep it apart from the piece before.
        fed = (~white[starts[joined]]).astype(np.int64)
        lengths = ends[joined] - starts[joined] + fed
        stops = np.cumsum(lengths)
        for a, b in _spans(stops - lengths, stops):
            some, length = joined[a:b], lengths[a:b]
            begin = np.cumsum(length) - length
            source = np.repeat(starts[some] - fed[a:b] - begin, length) + np.arange(length.sum())
            text = data[source]
            text[begin[fed[a:b] == 1]] = ord("\n")
            ids = self._plain(text)
            token_ends = np.cumsum(self._token_bytes[ids])
            low, high = np.searchsorted(token_ends, begin, side="right"), np.searchsorted(token_ends, begin + length, side="right")
            first[some] = add(ids) + low + fed[a:b]
            count[some] = high - low - fed[a:b]
        self._ids = np.concatenate(pool)
        at = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, at, keys)
        self._first, self._count = np.insert(self._first, at, first), np.insert(self._count, at, count)

    def _plain(self, text: np.ndarray) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text.tobytes().decode("utf-8", "replace")], add_special_tokens=False)[0].ids, self.dtype)


def _after_wide_space(data: np.ndarray, at: np.ndarray, where: np.ndarray) -> np.ndarray:
    """Whether the character before a position may be white space outside ASCII.

    True for U+0085 and U+00A0 and for every three-byte character that begins
    with a byte that such white space has: text isn't cut there, which is
    never wrong.
    """
    result = np.zeros(len(at), bool)
    some = np.flatnonzero(where & (at >= 2))
    some = some[data[at[some] - 1] >= 0x80]
    p = at[some]
    two = (data[p - 2] == 0xC2) & np.isin(data[p - 1], (0x85, 0xA0))
    three = (p >= 3) & np.isin(data[np.maximum(p - 3, 0)], (0xE1, 0xE2, 0xE3))
    result[some] = two | three
    return result


def _spans(starts: np.ndarray, ends: np.ndarray):
    """Runs [a, b) of consecutive pieces of about ``PIECE_BYTES`` together."""
    a = 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + PIECE_BYTES, side="right")))
        yield a, b
        a = b


@lru_cache(maxsize=2)
def batch_encoder(path: str) -> BatchEncoder:
    """This worker's encoder for a tokenizer file; it keeps what it has learned from task to task."""
    return BatchEncoder(path)
