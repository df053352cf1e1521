"""HyperMinHash sketches (Yu and Weber, 2017): MinHash with each minimum stored as a compact float.

A hash's top bits select a bucket. A 16-bit register encodes the bucket's smallest remainder as its
leading zero count plus one, followed by the ten bits after the leading one. Empty buckets are 0.
"""

import math
from dataclasses import dataclass

import numpy as np

from stockflow.llm.arrays import GOLDEN_RATIO_64, mix64, find_run_starts

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# A candidate pair is pruned if its estimate is more than this many standard errors below the threshold.
_MAX_STANDARD_ERRORS = 5
_LEVELS = 2.0 ** -np.arange(1, 33)


def build_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of registers for each sorted set of 64-bit hashes."""
    num_sets = len(offsets) - 1
    register_indices = np.repeat(np.arange(num_sets) * BUCKETS, np.diff(offsets)) + (
        hashes >> (64 - BUCKET_BITS)
    ).view(np.int64)
    min_indices = find_run_starts(register_indices)
    remainders = ((hashes[min_indices] << BUCKET_BITS) >> 11) | 1
    fractions, exponents = np.frexp(remainders / 2.0**53)
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(num_sets * BUCKETS, np.uint16)
    registers[register_indices[min_indices]] = (
        (1 - exponents) << MANTISSA_BITS
    ) | mantissas
    return registers.reshape(num_sets, BUCKETS)


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes."""
    rate = size / BUCKETS
    other_rates = other_sizes / BUCKETS
    total_rates = (rate + other_rates)[:, None]
    # Minima are approximately exponential; a collision requires the same leading zero count and the same mantissa.
    collision_factor = (
        (np.exp(-total_rates * _LEVELS) - np.exp(-2 * total_rates * _LEVELS))
        / total_rates
        @ _LEVELS
        / (1 << MANTISSA_BITS)
    )
    return BUCKETS * rate * other_rates * collision_factor


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate the collision-corrected Jaccard similarity between one non-empty set and each of the others."""
    matches = np.count_nonzero(
        (other_registers == registers) & (registers != 0), axis=1
    )
    return np.maximum(
        matches - expected_collisions(size, other_sizes), 0
    ) / np.count_nonzero(other_registers | registers, axis=1)


def jaccard_estimate_lower_bound(registers: np.ndarray, threshold: float) -> float:
    """Return the lowest plausible Jaccard estimate for a set whose true similarity to this one meets the threshold."""
    num_filled = np.count_nonzero(registers)
    return (
        threshold
        - _MAX_STANDARD_ERRORS * math.sqrt(threshold * (1 - threshold) / num_filled)
        - 2 / num_filled
    )


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme: groups registers so that similar sets match on at least one band with high probability."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(cls, threshold: float, miss_rate: float) -> "Banding":
        """Return the most selective banding whose false negative rate at the threshold is at most ``miss_rate``."""
        for rows in range(32, 0, -1):
            for bands in range(1, BUCKETS // rows + 1):
                if (1 - threshold**rows) ** bands <= miss_rate:
                    return cls(bands, rows)
        raise ValueError(
            f"{BUCKETS} registers cannot find similarities as low as {threshold}"
        )

    def keys(self, registers: np.ndarray) -> np.ndarray:
        """Compute one 64-bit key per band for each row of registers."""
        banded = _densify(registers)[:, : self.bands * self.rows].reshape(
            -1, self.bands, self.rows
        )
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for row in range(self.rows):
            keys = mix64(keys * np.uint64(GOLDEN_RATIO_64) + banded[:, :, row])
        return keys.view(np.int64)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its probe sequence (Shrivastava, 2017)."""
    dense = registers.copy()
    for row in dense:
        empty_buckets = np.flatnonzero(row == 0)
        if 0 < len(empty_buckets) < BUCKETS:
            row[empty_buckets] = row[
                _PROBE_ORDER[
                    _PROBE_RANKS[row != 0].min(axis=0)[empty_buckets], empty_buckets
                ]
            ]
    return dense


# Column b is the probe sequence for bucket b; the ranks are its inverse permutation.
_PROBE_ORDER = (
    mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64))
    .reshape(BUCKETS, BUCKETS)
    .argsort(axis=0)
    .astype(np.uint8)
)
_PROBE_RANKS = _PROBE_ORDER.argsort(axis=0).astype(np.uint8)
