"""Count hashed word n-grams per partition and use them to score individual texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from gistmill.llm.kernels.batches import iter_texts
from gistmill.llm.kernels.hashing import hash_windows, hash_words, split_words
from gistmill.llm.kernels.text_statistics import count_text


def ngram_buckets(
    word_hashes: np.ndarray, max_words: int, n_buckets: int
) -> np.ndarray:
    """Return the hash bucket of every n-gram of 1 to ``max_words`` words."""
    ngram_hashes = np.concatenate(
        [hash_windows(word_hashes, n) for n in range(1, max_words + 1)]
    )
    return (ngram_hashes % np.uint64(n_buckets)).astype(np.int64)


def count_buckets(
    batches: Iterator[pa.RecordBatch], max_words: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition's n-gram counts into ``(bucket, n)`` rows."""
    counts = np.zeros(n_buckets, np.int64)
    for batch in batches:
        for text in iter_texts(batch["text"]):
            np.add.at(
                counts,
                ngram_buckets(hash_words(split_words(text)), max_words, n_buckets),
                1,
            )
    used_buckets = np.flatnonzero(counts)
    yield pa.record_batch(
        {"bucket": used_buckets.astype(np.int32), "n": counts[used_buckets]}
    )


def judge_text(text: str, log_ratios: np.ndarray, max_words: int) -> tuple:
    """Return a text's counts followed by its mean n-gram log ratio (0 if it has no words)."""
    word_hashes = hash_words(split_words(text))
    ratios = log_ratios[ngram_buckets(word_hashes, max_words, len(log_ratios))]
    return *count_text(text, word_hashes), ratios.sum(dtype=float) / max(len(ratios), 1)
