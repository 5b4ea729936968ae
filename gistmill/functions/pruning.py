"""Prune rows that cannot be in their group's top k before Spark sorts them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from gistmill.functions.shipping import register_module_by_value

register_module_by_value(__name__)


def contenders(
    batches: Iterator[pa.RecordBatch], group: str, score: str, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's top ``k`` rows per group, including ties, comparing scores as float32."""
    for batch in batches:
        groups = np.asarray(batch[group])
        scores = np.asarray(batch[score]).astype(np.float32)
        order = np.lexsort((-scores, groups))
        groups, scores = groups[order], scores[order]
        cutoff_indices = np.minimum(
            groups.searchsorted(groups) + (k - 1), np.arange(len(batch))
        )
        yield batch.take(order[~(scores < scores[cutoff_indices])])
