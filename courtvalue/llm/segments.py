"""Whole Arrow text columns as byte arrays: words, their hashes and per-word results.

The text operators need something for every word of every document (a hash, token
ids, class scores). Natural text repeats its words, so the work is done once per
distinct word of a slice and spread back over the positions with array gathers.
All functions keep a few arrays of one slice in memory, never a whole partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer document is a slice of its own.
SLICE_BYTES = 2_000_000

WHITESPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

#: ASCII bytes that are neither letters nor digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_U = np.uint64
_MULTIPLIER = 0x9E3779B97F4A7C15


def _byte_values() -> np.ndarray:
    with np.errstate(over="ignore"):
        return mix(np.arange(1, 257, dtype=_U) * _U(_MULTIPLIER)) | _U(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result (a bijection)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


BYTE_VALUES = _byte_values()
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]

_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64, kept and enlarged as needed."""
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=_U)
        steps[0] = 1
        have = _powers[name] = np.cumprod(steps, dtype=_U)
    return have[:n]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """64-bit hash of every span [start, end) of ``data``, from one running sum over the bytes."""
    total = np.zeros(len(data) + 1, dtype=_U)
    np.cumsum(values[data] * _power("up", _MULTIPLIER, len(data)), out=total[1:])
    inverse = pow(_MULTIPLIER, -1, 1 << 64)
    sums = (total[end] - total[start]) * _power("down", inverse, len(data) + 1)[start]
    return mix(sums + (end - start).astype(_U))


@dataclass
class Slice:
    """Some whole documents: rows [first, last) of a batch, their bytes and where each begins."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def words(self, breaks: np.ndarray = WHITESPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of each word between ``breaks``; the first word of each document."""
        inside = ~breaks[self.data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        start = np.flatnonzero(opens)
        return start, np.flatnonzero(closes) + 1, np.searchsorted(start, self.offsets)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into slices of about ``limit`` bytes; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, len(column))
        yield Slice(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, one position of each, and each position's index among them."""
    order = np.argsort(keys)
    ranked = keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = ranked[1:] != ranked[:-1]
    index = np.empty(len(keys), dtype=np.int64)
    index[order] = np.cumsum(new) - 1
    return ranked[new], order[new], index


def counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with how often each occurs (or the sum of its counts)."""
    if counts is None:
        ranked = np.sort(keys)
    else:
        order = np.argsort(keys)
        ranked = keys[order]
    at = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(keys) else np.zeros(0, np.int64)
    if counts is None:
        return ranked[at], np.diff(np.append(at, len(keys)))
    return ranked[at], np.add.reduceat(counts[order], at) if len(keys) else counts


def gather(flat: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The runs flat[start : start + length], one after the other."""
    total = int(length.sum())
    shift = np.repeat(start - (np.cumsum(length) - length), length)
    return flat[shift + np.arange(total)]


class WordMemo:
    """Results of distinct words, kept from slice to slice of one task.

    ``compute`` takes a list of words (bytes) and returns the length of each word's
    result and all results one after the other. The memo starts anew when it holds
    more than ``most`` words, so its memory is bounded whatever the partition holds.
    """

    def __init__(self, compute: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], most: int = 1_000_000):
        self.compute, self.most = compute, most
        self.keys = np.zeros(0, dtype=_U)
        self.start = self.length = np.zeros(0, dtype=np.int64)
        self.flat: np.ndarray | None = None

    def find(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word: where its result starts in ``self.flat``, and its length."""
        keys, at, index = distinct(span_hashes(data, start, end))
        if len(self.keys) > self.most:
            self.keys, self.start, self.length, self.flat = self.keys[:0], self.start[:0], self.length[:0], None
        place = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), dtype=bool)
        inside = place < len(self.keys)
        known[inside] = self.keys[place[inside]] == keys[inside]
        if self.flat is None or not known.all():
            raw, new = data.tobytes(), at[~known]
            length, flat = self.compute([raw[a:b] for a, b in zip(start[new].tolist(), end[new].tolist(), strict=True)])
            used = 0 if self.flat is None else len(self.flat)
            begin = used + np.cumsum(length) - length
            self.flat = flat if self.flat is None else np.concatenate([self.flat, flat])
            merged = np.concatenate([self.keys, keys[~known]])
            order = np.argsort(merged)
            self.keys = merged[order]
            self.start = np.concatenate([self.start, begin])[order]
            self.length = np.concatenate([self.length, length])[order]
            place = np.searchsorted(self.keys, keys)
        return self.start[place][index], self.length[place][index]
