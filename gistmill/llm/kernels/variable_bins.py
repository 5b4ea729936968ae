"""Pack a shard's chunks into variable-sized bins using best-fit decreasing."""

import bisect
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa

from gistmill.llm.kernels.batches import DuplicateSalter

SEQUENCES_PER_SHARD = 2**24


def pack_bins(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack descending ``lengths`` and return each item's bin and offset, and each bin's capacity.

    Each item goes into the best-fitting open bin. If none fits, a new bin is opened with the lowest
    cost per token, counting only the remaining tokens it can hold. Finally, each bin is resized to
    the cheapest size that fits its contents. Cost ties are broken by the smaller size.
    """
    sizes = sorted(costs)
    remaining_tokens = sum(lengths)
    open_bins: list[tuple[int, int]] = []
    bin_ids, offsets, loads = [], [], []
    for length in lengths:
        index = bisect.bisect_left(open_bins, (length, 0))
        if index < len(open_bins):
            free_space, bin_id = open_bins.pop(index)
        else:
            valid_sizes = sizes[bisect.bisect_left(sizes, length) :]
            free_space = min(
                valid_sizes, key=lambda size: costs[size] / min(size, remaining_tokens)
            )
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += length
        remaining_tokens -= length
        if free_space > length:
            bisect.insort(open_bins, (free_space - length, bin_id))
    capacities = [
        min(sizes[bisect.bisect_left(sizes, load) :], key=costs.get) for load in loads
    ]
    return bin_ids, offsets, capacities


def add_salts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a ``salt`` column to chunks so that heavily duplicated rows don't skew one shard."""
    salter = DuplicateSalter()
    for batch in batches:
        salts = map(salter.next, *(column.to_pylist() for column in batch.columns))
        yield batch.append_column("salt", pa.array(salts, pa.int64()))


def pack_shard(pieces: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    """Assign each chunk in a shard a sequence id, that sequence's capacity and an offset in it."""
    sort_keys = [
        ("n_tokens", "descending"),
        ("doc_id", "ascending"),
        ("token_start", "ascending"),
    ]
    pieces = pieces.sort_by(sort_keys)
    bin_ids, offsets, capacities = pack_bins(pieces["n_tokens"].to_pylist(), costs)
    base_id = pieces["shard"][0].as_py() * SEQUENCES_PER_SHARD
    return (
        pieces.select(["doc_id", "token_start", "n_tokens"])
        .append_column(
            "sequence_id",
            pa.array([base_id + bin_id for bin_id in bin_ids], pa.int64()),
        )
        .append_column(
            "capacity", pa.array([capacities[bin_id] for bin_id in bin_ids], pa.int32())
        )
        .append_column("offset", pa.array(offsets, pa.int32()))
    )
