"""64-bit hashes of words and word windows, deterministic across machines."""

from collections.abc import Sequence

import numpy as np
import xxhash

from gistmill.functions.hashing import GOLDEN_GAMMA, mix64


def split_words(text: str) -> list[bytes]:
    """Split text on ASCII whitespace into UTF-8 encoded words."""
    return text.encode().split()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return one hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` words. Shorter inputs return an empty array."""
    n_windows = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + n_windows]
    return mix64(hashes)


def hash_shingles(text: str, width: int) -> np.ndarray:
    """Hash the lowercased word shingles of a text.

    A text with fewer than ``width`` words, including an empty one, produces a single shingle.
    """
    word_hashes = hash_words(split_words(text.lower()))
    return hash_windows(word_hashes, min(width, len(word_hashes)))


def scaled_sketch(text: str, width: int, limit: int) -> np.ndarray:
    """Return the distinct 63-bit shingle hashes that are at most ``limit``, in ascending order."""
    hashes = (hash_shingles(text, width) >> 1).view(np.int64)
    return np.unique(hashes[hashes <= limit])
