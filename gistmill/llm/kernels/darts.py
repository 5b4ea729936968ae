"""DartMinHash: weighted MinHash in time linear in set size plus signature size (Christiani, 2020).

Each element seeds a unit-rate Poisson process of points ("darts") in the weight-rank plane. A dart
hits a weighted set if it lies below its element's weight. Each dart is hashed to one signature
coordinate, and the signature keeps the minimum-rank hit per coordinate. Two signatures match at a
coordinate with probability equal to the weighted Jaccard similarity of their sets.
"""

import math

import numpy as np

from gistmill.functions.hashing import derive_hashes, mix64
from gistmill.llm.kernels.batches import repeat_indices

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])
# Number of darts in a cell, indexed by the top 16 bits of the cell's hash.
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


def _to_unit_interval(hashes: np.ndarray) -> np.ndarray:
    """Map the upper 32 bits of each hash to a float in [0, 1)."""
    return (hashes >> 32).view(np.int64) * 2.0**-32


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, max_rank: float
) -> tuple[np.ndarray, ...]:
    """Return the hashes and ranks of the darts that hit the set with a rank below ``max_rank``.

    Both axes are partitioned into intervals that double in size. Each resulting region is divided
    into unit-area cells, so only cells that can contain a hit are evaluated.
    """
    element_idx, weight_level = repeat_indices(
        np.ceil(np.log2(1 + weights)).astype(np.int64)
    )
    rank_level = np.arange(math.ceil(math.log2(1 + max_rank)))[:, None]
    n_columns = 1 << rank_level
    n_rows = 1 << weight_level
    region_hashes = derive_hashes(
        elements[element_idx], 64 * weight_level + rank_level
    ).ravel()
    cell_height = n_columns / n_rows
    weight_limit = (weights[element_idx] - (n_rows - 1)) * cell_height
    rank_limit = (max_rank - (n_columns - 1)) / cell_height
    n_active_columns = np.minimum(np.ceil(weight_limit), n_columns).ravel()
    n_active_rows = np.minimum(np.ceil(rank_limit), n_rows).ravel()

    region_idx, cell_offset = repeat_indices(
        (n_active_columns * n_active_rows).astype(np.int64)
    )
    row = np.floor(cell_offset / n_active_columns[region_idx])
    column = cell_offset - row * n_active_columns[region_idx]
    cell_hashes = derive_hashes(
        region_hashes[region_idx], row.astype(np.int64) << 32 | column.astype(np.int64)
    )
    cell_idx, dart_offset = repeat_indices(
        _POISSON_LOOKUP[(cell_hashes >> 48).view(np.int64)].astype(np.int64)
    )
    darts = derive_hashes(cell_hashes[cell_idx], dart_offset)
    region_idx = region_idx[cell_idx]

    rank_offsets = np.repeat(n_columns - 1.0, len(element_idx))
    ranks = (
        rank_offsets[region_idx]
        + (row[cell_idx] + _to_unit_interval(darts << 32))
        * cell_height.ravel()[region_idx]
    )
    is_hit = (
        column[cell_idx] + _to_unit_interval(darts) < weight_limit.ravel()[region_idx]
    ) & (ranks < max_rank)
    hit_idx = np.flatnonzero(is_hit)
    return darts[hit_idx], ranks[hit_idx]


def minhash_signature(
    elements: np.ndarray, weights: np.ndarray, size: int
) -> np.ndarray:
    """Return the minimum-rank dart for each of the ``size`` signature coordinates.

    ``elements`` must be a non-empty array of distinct hashes, and ``weights`` must be positive. The
    rank limit doubles until every coordinate is hit, so its initial value doesn't affect the result.
    """
    max_rank = size * (math.log(size) + 2) / weights.sum()
    while True:
        darts, ranks = _generate_darts(elements, weights, max_rank)
        coordinates = (_to_unit_interval(mix64(darts)) * size).astype(np.int64)
        min_ranks = np.full(size, np.inf)
        np.minimum.at(min_ranks, coordinates, ranks)
        min_idx = np.flatnonzero(ranks == min_ranks[coordinates])
        if np.isfinite(min_ranks).all():
            signature = np.empty(size, np.uint64)
            signature[coordinates[min_idx]] = darts[min_idx]
            return signature
        max_rank *= 2


def band_keys(shingles: np.ndarray, n_bands: int, band_size: int) -> np.ndarray:
    """Return one LSH bucket key per band of the shingles' frequency-weighted MinHash signature."""
    elements, counts = np.unique(shingles, return_counts=True)
    signature = minhash_signature(elements, counts, n_bands * band_size)
    return signature.reshape(n_bands, band_size).sum(axis=1).view(np.int64)
