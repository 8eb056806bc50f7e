"""Hashed word shingles of many texts at once."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
_BASE = 0x9E3779B97F4A7C15 | 1
_FACTORS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                     0x8EBC6AF09C88C6E3, 0x589965CC75374CC3, 0x1D8E4E27C47D124F], dtype=np.uint64)
_powers: list[np.ndarray] = []


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: near values become far ones."""
    x = (x ^ (x >> np.uint64(32))) * _FACTORS[0]
    x = (x ^ (x >> np.uint64(29))) * _FACTORS[1]
    return x ^ (x >> np.uint64(32))


def _tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for at least ``n`` positions."""
    if not _powers or len(_powers[0]) < n:
        size = 1 << max(18, n.bit_length())
        _powers[:] = [np.cumprod(np.array([1] + [b] * size, dtype=np.uint64), dtype=np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64))]
    return _powers


def substring_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``raw[start:end]`` for each pair, alike wherever the bytes lie."""
    powers, inverse = _tables(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers[:len(raw)], dtype=np.uint64, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def shingle_hashes(texts: list[str], width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of ``texts`` in turn, and how many each text has.

    Words are separated by white space and compared in lower case.  A text of
    fewer than ``width`` words is one shingle; one without words has none.
    """
    split = [t.lower().split() for t in texts]
    n_words = np.array([len(w) for w in split], dtype=np.int64)
    raw = np.frombuffer(" ".join([" ".join(w) for w in split if w] + [""]).encode("utf-8", "replace"), np.uint8)
    if not len(raw):
        return np.zeros(0, np.uint64), n_words
    ends = np.flatnonzero(raw == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    words = substring_hashes(raw, starts, ends)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    hashes = np.zeros(len(words), np.uint64)
    last = np.repeat(np.cumsum(n_words), n_words)  # where each word's text ends
    at = np.arange(len(words))
    for k in range(width):
        hashes += np.where(at + k < last, padded[k:k + len(words)] * _FACTORS[k], np.uint64(0))
    counts = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    first = np.repeat(np.cumsum(n_words) - n_words, n_words)
    return mixed(hashes[at - first < np.repeat(counts, n_words)]), counts
