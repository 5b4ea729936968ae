"""Per-task kernels for near-duplicate clustering: compute signatures and verify candidate pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from gistmill.functions.hashing import derive_hashes
from gistmill.llm.kernels.batches import SLICE_ROWS, repeat_indices, iter_texts
from gistmill.llm.kernels.darts import band_keys
from gistmill.llm.kernels.hashing import hash_shingles

# Tolerance added to bounds so that rounding errors never prune a valid link.
EPSILON = 1e-9
_BITMAP_BITS_PER_SHINGLE = 4
_POSTING_DTYPE = np.dtype(
    [("shingle", "<u8"), ("class_id", "<i8"), ("node", "<i8"), ("share", "<f8")]
)


def max_difference_ratio(threshold: float) -> float:
    """Return the maximum ratio of symmetric difference to summed size for linked shingle sets."""
    return (1 - threshold) / (1 + threshold) + EPSILON


def buckets_of(text: str, width: int, n_bands: int, band_size: int) -> np.ndarray:
    """Return the LSH bucket keys of a text, one per band."""
    return band_keys(hash_shingles(text, width), n_bands, band_size)


def _hash_shingle_occurrences(text: str, width: int) -> np.ndarray:
    """Give each shingle occurrence a distinct hash, so that set Jaccard equals weighted Jaccard."""
    shingles, counts = np.unique(hash_shingles(text, width), return_counts=True)
    shingle_indices, occurrence_indices = repeat_indices(counts)
    return derive_hashes(shingles[shingle_indices], occurrence_indices)


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return intersection_size / (len(left) + len(right) - intersection_size)


def _parity_bitmaps(shingle_sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Build one bitmap per set by toggling a bit for each element.

    The Hamming distance of two bitmaps is a lower bound on their sets' symmetric difference size.
    """
    n_words = int(sizes.mean()) * _BITMAP_BITS_PER_SHINGLE // 64 + 1
    hashes = np.concatenate(shingle_sets)
    word_indices = ((hashes >> 6) % np.uint64(n_words)).astype(np.int64)
    bitmaps = np.zeros(len(shingle_sets) * n_words, np.uint64)
    np.bitwise_xor.at(
        bitmaps,
        repeat_indices(sizes)[0] * n_words + word_indices,
        np.uint64(1) << (hashes & 63),
    )
    return bitmaps.reshape(len(shingle_sets), n_words)


def link_tile(tile: pa.Table, width: int, threshold: float) -> pa.Table:
    """Link the classes of texts in a tile that share a bucket and meet the Jaccard threshold.

    Texts with ``side`` 0 are compared with all others, and texts with side 1 or 2 only with other
    sides. Already connected pairs are skipped, so there are fewer links than texts.
    """
    class_ids = tile["class_id"].to_numpy().copy()
    sides = tile["side"].to_numpy()
    buckets = (
        tile["buckets"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    shingle_sets = [
        _hash_shingle_occurrences(text, width) for text in iter_texts(tile["text"])
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    bitmaps = _parity_bitmaps(shingle_sets, sizes)
    max_diffs = max_difference_ratio(threshold) * sizes

    links = []
    for i in range(1, len(tile)):
        is_comparable = (sides[:i] != sides[i]) | (sides[i] == 0)
        candidates = np.flatnonzero(is_comparable & (class_ids[:i] != class_ids[i]))
        candidates = candidates[(buckets[candidates] == buckets[i]).any(axis=1)]
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
            axis=1
        )
        for j in candidates[hamming_distances <= max_diffs[candidates] + max_diffs[i]]:
            min_id, max_id = sorted((class_ids[i], class_ids[j]))
            if (
                min_id != max_id
                and _jaccard(shingle_sets[i], shingle_sets[j]) >= threshold
            ):
                links.append((max_id, min_id))
                class_ids[class_ids == max_id] = min_id
    edges = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"node": edges[:, 0], "root": edges[:, 1]})


def _compact_postings(postings: np.ndarray) -> np.ndarray:
    """Collapse each shingle's postings into one with share 0, unless it is exclusive to a class."""
    postings = postings[np.argsort(postings["shingle"])]
    _, starts, counts = np.unique(
        postings["shingle"], return_index=True, return_counts=True
    )
    is_other_class = postings["class_id"] != np.repeat(
        postings["class_id"][starts], counts
    )
    is_common = np.logical_or.reduceat(
        is_other_class | (postings["share"] == 0), starts
    )
    common_postings = postings[starts[is_common]]
    common_postings["share"] = 0
    return np.concatenate([postings[np.repeat(~is_common, counts)], common_postings])


def deal_holdings(
    batches: Iterator[pa.RecordBatch], width: int, n_piles: int
) -> Iterator[pa.RecordBatch]:
    """Build shingle postings and hash-partition them by shingle into ``(pile, holdings)`` rows.

    Texts that aren't ``measured`` only mark their shingles as not exclusive to any other class.
    """
    for batch in batches:
        for offset in range(0, len(batch), SLICE_ROWS):
            chunk = batch.slice(offset, SLICE_ROWS)
            shingle_sets = [
                _hash_shingle_occurrences(text, width)
                for text in iter_texts(chunk["text"])
            ]
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            doc_columns = (
                chunk["class_id"],
                chunk["node"],
                np.asarray(chunk["measured"]) / sizes,
            )
            columns = [
                np.concatenate(shingle_sets),
                *(np.repeat(column, sizes) for column in doc_columns),
            ]
            postings = _compact_postings(np.rec.fromarrays(columns, _POSTING_DTYPE))
            partition_ids = (postings["shingle"] % np.uint64(n_piles)).astype(np.int64)
            unique_ids, counts = np.unique(partition_ids, return_counts=True)
            partitions = np.split(
                postings[np.argsort(partition_ids)], np.cumsum(counts)[:-1]
            )
            yield pa.record_batch(
                {
                    "pile": unique_ids,
                    "holdings": [part.tobytes() for part in partitions],
                }
            )


def own_shares(pile: pa.Table) -> pa.Table:
    """Aggregate a partition of postings into ``(node, share)`` rows.

    ``share`` is the fraction of a text's shingles that are in this partition and in no other class.
    """
    postings = _compact_postings(
        np.frombuffer(b"".join(pile["holdings"].to_pylist()), _POSTING_DTYPE)
    )
    nodes, node_indices = np.unique(postings["node"], return_inverse=True)
    return pa.table(
        {"node": nodes, "share": np.bincount(node_indices, postings["share"])}
    )
