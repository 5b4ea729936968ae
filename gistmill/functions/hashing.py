"""Deterministic, platform-independent hashing for arrays of unsigned 64-bit integers."""

import numpy as np

from gistmill.functions.shipping import register_module_by_value

register_module_by_value(__name__)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def derive_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Derive an independent hash from each pair of base hash and non-negative integer salt."""
    return mix64(hashes + salts.astype(np.uint64) * GOLDEN_GAMMA)
