"""Surface-level counts and ratios for a single text."""

import math
import string
from typing import NamedTuple

import numpy as np

from gistmill.llm.kernels.hashing import hash_windows, hash_words, split_words

REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"
# Byte classes whose relative frequencies are used as features.
_BYTE_CLASSES = {
    "upper": string.ascii_uppercase.encode(),
    "lower": string.ascii_lowercase.encode(),
    "vowel": b"aeiouAEIOU",
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "symbol": SYMBOLS.encode(),
    "stop": b".",
    "pause": b",;:",
    "shout": b"!?",
    "punctuation": string.punctuation.encode(),
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [
        [byte in byte_class for byte in range(256)]
        for byte_class in _BYTE_CLASSES.values()
    ],
    float,
)

FEATURES = (
    "log_words",
    "mean_word_length",
    "word_length_spread",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "word_entropy",
    "stutter_share",
    "distinct_pair_share",
    "repeated_word_share",
    "words_per_line",
    "repeated_line_share",
    "closed_line_share",
    "byte_entropy",
    *(f"{class_name}_share" for class_name in _BYTE_CLASSES),
)


class TextCounts(NamedTuple):
    """Counts used by the basic quality rules."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def _nonblank_lines(data: bytes) -> list[bytes]:
    return [line for line in data.split(b"\n") if line.strip()]


def _count_repeated_words(word_hashes: np.ndarray) -> int:
    """Count the words covered by duplicate windows, including their first occurrences."""
    window_hashes = hash_windows(word_hashes, REPEAT_WINDOW)
    sorted_hashes = np.sort(window_hashes)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicates):
        return 0
    starts = np.flatnonzero(np.isin(window_hashes, duplicates))
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())


def _entropy(counts: np.ndarray) -> float:
    probabilities = counts[counts > 0] / counts.sum()
    return float(-(probabilities * np.log2(probabilities)).sum())


def count_text(text: str, word_hashes: np.ndarray) -> TextCounts:
    """Compute ``TextCounts`` from a text and its word hashes."""
    lines = _nonblank_lines(text.encode())
    return TextCounts(
        n_words=len(word_hashes),
        word_chars=len(text) - sum(map(text.count, string.whitespace)),
        n_symbols=sum(map(text.count, SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(word_hashes),
    )


def describe(text: str) -> np.ndarray:
    """Return a text's feature vector in ``FEATURES`` order, or all zeros if it has no words."""
    words = split_words(text)
    if not words:
        return np.zeros(len(FEATURES), np.float32)
    data = text.encode()
    n_words = len(words)
    hashes = hash_words(words)
    lengths = np.fromiter(map(len, words), float, n_words)
    word_counts = np.unique(hashes, return_counts=True)[1]
    bigrams = np.sort(hash_windows(hashes, 2))
    byte_counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = _nonblank_lines(data)
    features = [
        math.log(n_words),
        lengths.mean(),
        lengths.std(),
        np.count_nonzero(lengths <= 3) / n_words,
        len(word_counts) / n_words,
        word_counts.max() / n_words,
        _entropy(word_counts) / math.log2(n_words + 1),
        np.count_nonzero(hashes[1:] == hashes[:-1]) / n_words,
        (np.count_nonzero(bigrams[1:] != bigrams[:-1]) + 1) / max(len(bigrams), 1),
        _count_repeated_words(hashes) / n_words,
        n_words / len(lines),
        1 - len(set(lines)) / len(lines),
        sum(line.rstrip().endswith((b".", b"!", b"?", b'"')) for line in lines)
        / len(lines),
        _entropy(byte_counts),
        *(_BYTE_CLASS_MATRIX @ byte_counts / len(data)),
    ]
    return np.array(features, np.float32)


def dominant_word(text: str, min_bytes: int) -> int | None:
    """Return the hash of the most frequent lowercased word of at least ``min_bytes`` bytes.

    Ties are broken by the smallest hash.
    """
    words = [word for word in split_words(text.lower()) if len(word) >= min_bytes]
    if not words:
        return None
    hashes, counts = np.unique(hash_words(words).view(np.int64), return_counts=True)
    return int(hashes[counts.argmax()])
