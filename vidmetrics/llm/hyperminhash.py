"""HyperMinHash sketches of sets of 64-bit hashes (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

The first byte of a hash selects one of 256 buckets. Each bucket's 16-bit register encodes its minimum hash as
the leading-zero count and the ten bits after the first set bit. Zero marks an empty bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from vidmetrics.llm.arrays import (
    hash_pairs,
    mix64,
    lengths_to_segment_ids,
    run_start_mask,
)

NUM_BUCKETS = 256
MANTISSA_BITS = 10
# Probability that LSH banding misses a pair whose similarity is exactly at the threshold.
FALSE_NEGATIVE_RATE = 2e-7
# A pair is pruned only if its estimated similarity is this many standard errors below the threshold.
STANDARD_ERRORS = 6

_FRACTION_BITS = 52


def compute_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row of registers for each sorted array of hashes."""
    hashes = np.concatenate(sets)
    rows = lengths_to_segment_ids(np.array([len(hash_set) for hash_set in sets]))
    buckets = (hashes >> np.uint64(56)).astype(int)
    is_bucket_min = run_start_mask(rows, buckets)
    fractions = np.maximum(
        (hashes[is_bucket_min] << np.uint64(8)) >> np.uint64(64 - _FRACTION_BITS), 1
    )
    significands, exponents = np.frexp(fractions / 2.0**_FRACTION_BITS)
    mantissas = ((2 * significands - 1) * 2**MANTISSA_BITS).astype(int)
    registers = np.zeros((len(sets), NUM_BUCKETS), np.uint16)
    registers[rows[is_bucket_min], buckets[is_bucket_min]] = (
        1 - exponents
    ) << MANTISSA_BITS | mantissas
    return registers


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions from mantissa truncation for disjoint sets of these sizes."""
    rate = size / NUM_BUCKETS
    other_rates = other_sizes[:, None] / NUM_BUCKETS
    lower_bounds = 2.0 ** -np.arange(1, 33)
    tail_probs = np.exp(-(rate + other_rates) * lower_bounds)
    collision_probs = (
        lower_bounds
        / 2**MANTISSA_BITS
        * rate
        * other_rates
        / (rate + other_rates)
        * (tail_probs - tail_probs**2)
    )
    return NUM_BUCKETS * collision_probs.sum(axis=1)


def estimate_similarity(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return collision-corrected Jaccard estimates of one set against others, and each pair's occupied bucket count."""
    num_matching = np.count_nonzero(
        (other_registers == registers) & (registers != 0), axis=1
    )
    num_occupied = np.count_nonzero(other_registers | registers, axis=1)
    return (
        num_matching - expected_collisions(size, other_sizes)
    ) / num_occupied, num_occupied


def may_reach_threshold(
    threshold: float, estimates: np.ndarray, num_occupied: np.ndarray
) -> np.ndarray:
    """Return whether each pair's true similarity could reach `threshold`, allowing for estimation error."""
    return (
        estimates
        >= threshold
        - STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / num_occupied)
        - 1 / num_occupied
    )


@dataclass(frozen=True)
class Banding:
    """LSH banding with `width` registers per band. Candidate pairs must share at least `least_shared` bands."""

    width: int
    least_shared: int

    @classmethod
    def for_threshold(cls, threshold: float) -> Banding:
        """Return the most selective banding that stays within `FALSE_NEGATIVE_RATE`."""
        for width in (4, 2, 1):
            num_bands, match_prob = NUM_BUCKETS // width, threshold**width
            binomial_cdf = accumulate(
                math.comb(num_bands, n)
                * match_prob**n
                * (1 - match_prob) ** (num_bands - n)
                for n in range(num_bands)
            )
            if min_shared_bands := sum(
                prob <= FALSE_NEGATIVE_RATE for prob in binomial_cdf
            ):
                return cls(width, min_shared_bands)
        raise ValueError(
            f"Sketches of {NUM_BUCKETS} registers cannot find pairs with a similarity of {threshold}."
        )

    def keys(self, registers: np.ndarray) -> np.ndarray:
        """Return an LSH key for each band of each sketch. A key modulo `NUM_BUCKETS` is its band index."""
        bands = _densify(registers).reshape(len(registers), -1, self.width)
        keys = mix64(bands[:, :, 0])
        for position in range(1, self.width):
            keys = hash_pairs(keys, bands[:, :, position])
        return (keys * np.uint64(NUM_BUCKETS)).view(np.int64) + np.arange(
            bands.shape[1]
        )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first occupied bucket in its own fixed probe sequence.

    Without densification, all small sets would collide on their empty bands. Each value is tagged with its source bucket.
    """
    tagged_registers = (
        registers.astype(np.uint32) | np.arange(NUM_BUCKETS, dtype=np.uint32) << 16
    )
    probe_order = (
        mix64(np.arange(NUM_BUCKETS**2))
        .reshape(NUM_BUCKETS, NUM_BUCKETS)
        .argsort(axis=0)
    )
    rows, buckets = np.nonzero(registers == 0)
    for source_buckets in probe_order:
        if not len(rows):
            break
        found = registers[rows, source_buckets[buckets]] != 0
        tagged_registers[rows[found], buckets[found]] = tagged_registers[
            rows[found], source_buckets[buckets[found]]
        ]
        rows, buckets = rows[~found], buckets[~found]
    return tagged_registers
