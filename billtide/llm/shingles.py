"""Hashes of words and of runs of words, computed with numpy over whole texts."""

from __future__ import annotations

import numpy as np
import xxhash

ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(ODD), -1, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One 64-bit hash for every run of ``length`` consecutive words, in order.

    A polynomial over the word hashes, taken from running sums, so a long run
    costs no more than a short one.
    """
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    powers = np.full(len(hashes), ODD)
    powers[0] = 1
    powers = np.cumprod(powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    back = np.full(len(hashes) - length + 1, _INVERSE)
    back[0] = 1
    return mixed((sums[length:] - sums[:-length]) * np.cumprod(back))


def shingle_set(words: list[bytes], length: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles.

    A text with fewer words than a shingle has its whole sequence as the only
    one; a text without words has none.
    """
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < length:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))], np.uint64)
    return np.unique(run_hashes(word_hashes(words), length))
