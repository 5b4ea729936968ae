"""Pack a shard's token chunks into id matrices using best-fit decreasing with a segment tree."""

import io
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash

from gistmill.llm.kernels.batches import SLICE_ROWS, DuplicateSalter
from gistmill.llm.kernels.bulk_tokens import encode_documents
from gistmill.llm.kernels.tokens import Tokenizer

CHUNK_SCHEMA = pa.schema(
    {"doc_id": "int64", "token_start": "int64", "ids": "binary", "salt": "int64"}
)


class CapacitySegmentTree:
    """A segment tree over remaining bin capacities that finds the best fit in O(log capacity).

    Leaf ``r`` stores ``r`` while some bin has exactly that much free space, and each internal node
    stores the maximum of its children. Tree size depends only on capacity, not the number of bins.
    """

    def __init__(self, capacity: int) -> None:
        self._n_leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._n_leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def _refresh(self, free_space: int) -> None:
        node = self._n_leaves + free_space
        self._largest[node] = free_space if self._bins[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )

    def add(self, bin_id: int, free_space: int) -> None:
        """Register a bin with ``free_space`` remaining."""
        self._bins[free_space].append(bin_id)
        self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit ``(bin_id, free_space)`` for a positive ``length``, if any bin fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._n_leaves
        bin_id = self._bins[free_space].pop()
        self._refresh(free_space)
        return bin_id, free_space


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Return each bin's items as indices into ``lengths``. Equal lengths keep their input order."""
    tree = CapacitySegmentTree(capacity)
    bins: list[list[int]] = []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_id, free_space = tree.take_tightest(lengths[item]) or (len(bins), capacity)
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(item)
        tree.add(bin_id, free_space - lengths[item])
    return bins


def cut_documents(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, length: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and split them into chunks of at most ``length`` tokens."""
    salter = DuplicateSalter()
    for batch in batches:
        encoded = zip(
            batch["doc_id"].to_pylist(), encode_documents(batch["text"], tokenizer)
        )
        for documents in batched(encoded, SLICE_ROWS):
            chunks = []
            for doc_id, ids in documents:
                salt = salter.next(doc_id, xxhash.xxh3_64_intdigest(ids))
                for start in range(0, len(ids), length):
                    chunks.append(
                        (doc_id, start, ids[start : start + length].tobytes(), salt)
                    )
            yield pa.record_batch(list(zip(*chunks)), schema=CHUNK_SCHEMA)


def _to_npy_bytes(matrix: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, matrix)
    return buffer.getvalue()


def _build_matrix_record(
    rows: list[list[dict]], length: int, dtype: np.dtype, padding: int
) -> dict:
    input_ids = np.full(len(rows) * length, padding, dtype)
    cu_seqlens, doc_ids, token_starts = [0], [], []
    for row_number, chunks in enumerate(rows, 1):
        for chunk in chunks:
            ids = np.frombuffer(chunk["ids"], dtype)
            input_ids[cu_seqlens[-1] : cu_seqlens[-1] + len(ids)] = ids
            cu_seqlens.append(cu_seqlens[-1] + len(ids))
            doc_ids.append(chunk["doc_id"])
            token_starts.append(chunk["token_start"])
        if cu_seqlens[-1] < row_number * length:
            cu_seqlens.append(row_number * length)
            doc_ids.append(None)
            token_starts.append(None)
    positions = np.arange(len(input_ids)) - np.repeat(
        cu_seqlens[:-1], np.diff(cu_seqlens)
    )
    return {
        "n_sequences": len(rows),
        "n_tokens": int((input_ids != padding).sum()),
        "input_ids": _to_npy_bytes(input_ids.reshape(-1, length)),
        "position_ids": _to_npy_bytes(
            positions.reshape(-1, length).astype(np.min_scalar_type(length))
        ),
        "cu_seqlens": cu_seqlens,
        "doc_ids": doc_ids,
        "token_starts": token_starts,
    }


def pack_shard(
    shard: pa.Table,
    length: int,
    n_rows: int,
    dtype: np.dtype,
    padding: int,
    schema: pa.Schema,
) -> pa.Table:
    """Pack a shard's chunks into matrices of up to ``n_rows`` by ``length`` token ids."""
    shard_id = shard["shard"][0].as_py()
    chunks = shard.sort_by(
        [(name, "ascending") for name in CHUNK_SCHEMA.names]
    ).to_pylist()
    bins = best_fit_decreasing(
        [len(chunk["ids"]) // dtype.itemsize for chunk in chunks], length
    )
    # Bins are ordered by decreasing chunk length, so assign them round-robin to give every matrix
    # a similar length distribution.
    n_matrices = -(-len(bins) // n_rows)
    matrices = []
    for matrix_id in range(n_matrices):
        rows = [
            [chunks[item] for item in items] for items in bins[matrix_id::n_matrices]
        ]
        record = _build_matrix_record(rows, length, dtype, padding)
        matrices.append({"shard": shard_id, "matrix": matrix_id, **record})
    return pa.Table.from_pylist(matrices, schema)
