"""Adapters between Arrow batches and plain functions."""

from collections import Counter
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext

SLICE_ROWS = 256


def iter_texts(column: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """Yield each value as a string. Nulls become empty, and invalid UTF-8 becomes U+FFFD."""
    for value in column:
        yield str(value.as_buffer(), "utf-8", "replace") if value.is_valid else ""


def make_text_mapper(func: Callable[[str], Any], result_type: pa.DataType) -> Callable:
    """Build an Arrow UDF body that applies ``func`` to each text."""

    def apply(column: pa.Array) -> pa.Array:
        chunks = (
            column.slice(offset, SLICE_ROWS)
            for offset in range(0, len(column) or 1, SLICE_ROWS)
        )
        return pa.concat_arrays(
            [
                pa.array(list(map(func, iter_texts(chunk))), result_type)
                for chunk in chunks
            ]
        )

    return apply


def bind_settings(func: Callable, **settings: Any) -> Callable:
    """Bind ``settings`` to ``func`` and return a single-argument callable.

    Spark infers the UDF variant from the signature, so the bound parameters must not appear in it.
    """
    return lambda data: func(data, **settings)


class DuplicateSalter:
    """Generate salts that spread out duplicate rows within a task. First occurrences get 0.

    A retried task assigns the same salts to identical rows, regardless of input order.
    """

    def __init__(self) -> None:
        self._task = TaskContext.get().partitionId()
        self._seen: Counter[int] = Counter()

    def next(self, *row: Any) -> int:
        """Return the salt for the next occurrence of ``row``."""
        key = xxhash.xxh3_64_intdigest(repr(row).encode())
        n_seen = self._seen[key]
        self._seen[key] += 1
        return n_seen and self._task << 32 | n_seen


def repeat_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each repeat's zero-based offset."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]
