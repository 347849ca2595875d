"""Sets of word shingles of whole texts, as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np

from courtvalue.llm.segments import LOWER_VALUES, Slice, mix, span_hashes

WORDS = 5


def shingle_hashes(part: Slice, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words in order, and where each document's begin.

    A-Z count as a-z. A document with fewer words has its whole sequence as one shingle, one
    without words has none.
    """
    start, end, first = part.words()
    if not len(start):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(first), dtype=np.int64)
    hashes = span_hashes(part.data, start, end, LOWER_VALUES)
    n_words = np.diff(first)
    size = np.where(n_words >= words, n_words - words + 1, np.minimum(n_words, 1))
    bounds = np.concatenate([[0], np.cumsum(size)])
    at = np.repeat(first[:-1] - bounds[:-1], size) + np.arange(bounds[-1])
    left = np.repeat(first[1:], size) - at
    found = np.zeros(len(at), dtype=np.uint64)
    for k in range(words):
        inside = left > k
        found = mix(found + np.uint64(k + 1)) if k else found
        found[inside] += hashes[at[inside] + k]
    return mix(found), bounds


def shingle_sets(part: Slice, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each document, sorted, and where each document's begin."""
    found, bounds = shingle_hashes(part, words)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        own = np.sort(found[a:b])
        if len(own) > 1:
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        sets.append(own)
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return np.concatenate(sets) if sets else found, bounds
