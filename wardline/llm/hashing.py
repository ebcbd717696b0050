"""Vectorized 64-bit hashing of words and word n-grams for a batch of texts."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# Odd multipliers of the SplitMix64 generator.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the `len(texts) + 1` offsets delimiting the texts.

    Words are split on ASCII whitespace.
    """
    hashes = [
        np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64) for text in texts
    ]
    return np.concatenate([np.empty(0, np.uint64), *hashes]), np.cumsum(
        [0, *map(len, hashes)]
    )


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash each ordered pair, mixing non-linearly to avoid systematic collisions."""
    mixed = left * _SPREAD
    mixed += right
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX
    return mixed


def extend_window_hashes(hashes: np.ndarray, extra_words: int) -> np.ndarray:
    """Extend window hashes by `extra_words` words. Input windows must be at least that long."""
    return combine_hashes(hashes[:-extra_words], hashes[extra_words:])


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Return the hash of every full sliding window of `length` words."""
    if length == 1:
        return words
    return extend_window_hashes(window_hashes(words, length - length // 2), length // 2)
