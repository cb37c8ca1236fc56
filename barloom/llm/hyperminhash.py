"""HyperMinHash sketches of sets of 64-bit hashes (Yu and Weber, 2017).

The top bits of a hash select its bucket. Each bucket stores its minimum hash in a 16-bit
floating-point register: 6 bits for the leading zero count plus one, and the 10 bits after the
leading one as the mantissa. A register value of 0 marks an empty bucket.
"""

import numpy as np

from barloom.llm.batches import run_start_mask
from barloom.llm.words import Ragged, mix64

BUCKET_BITS = 8
N_BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10

# Number of hash bits that a double can represent exactly.
_VALUE_BITS = 53


def compute_registers(hash_sets: Ragged) -> np.ndarray:
    """Return one row of registers per set. Each set's hashes must be sorted in ascending order."""
    set_ids = hash_sets.owners()
    buckets = hash_sets.values >> (64 - BUCKET_BITS)
    is_bucket_min = run_start_mask(set_ids, buckets)
    min_values = (hash_sets.values[is_bucket_min] << BUCKET_BITS) >> (64 - _VALUE_BITS)
    fractions, n_bits = np.frexp(np.maximum(min_values, 1).astype(float))
    mantissas = ((2 * fractions - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros((len(hash_sets.offsets) - 1, N_BUCKETS), "<u2")
    ranks = _VALUE_BITS - n_bits + 1
    registers[set_ids[is_bucket_min], buckets[is_bucket_min]] = (
        ranks << MANTISSA_BITS | mantissas
    )
    return registers


def densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its own fixed random probe order.

    The probability that two sets match in any given bucket then equals their Jaccard similarity,
    however small the sets are (Shrivastava, 2017).
    """
    random_keys = mix64(np.arange(1, N_BUCKETS**2 + 1, dtype=np.uint64))
    probe_order = random_keys.reshape(N_BUCKETS, N_BUCKETS).argsort(axis=0)
    densified = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for source_buckets in probe_order:
        if not len(rows):
            break
        fill_values = densified[rows, buckets] = registers[
            rows, source_buckets[buckets]
        ]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return densified


def compute_band_keys(
    registers: np.ndarray, n_bands: int, band_size: int
) -> np.ndarray:
    """Return a 64-bit LSH key for each band of consecutive registers in each sketch."""
    bands = densify(registers)[:, : n_bands * band_size].reshape(-1, n_bands, band_size)
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for offset in range(band_size):
        keys = mix64(keys + bands[:, :, offset])
    return keys.view(np.int64)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's collision-corrected Jaccard estimate and the number of buckets used."""
    n_matches = ((left == right) & (left != 0)).sum(axis=1)
    n_filled = np.maximum(((left | right) != 0).sum(axis=1), 1)
    n_collisions = expected_collisions(left_sizes, right_sizes)
    return np.maximum(n_matches - n_collisions, 0) / n_filled, n_filled


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers for two disjoint sets of the given sizes.

    A bucket's minimum is approximately exponentially distributed. Between consecutive powers of
    two, the probability that two minima quantize to the same value is the step width times the
    overlap of their densities.
    """
    a, b = (
        np.maximum(sizes, 1)[:, None] / N_BUCKETS for sizes in (left_sizes, right_sizes)
    )
    lower_bounds = 0.5 ** np.arange(1, _VALUE_BITS + 1)
    overlaps = (
        a
        * b
        / (a + b)
        * (np.exp(-(a + b) * lower_bounds) - np.exp(-(a + b) * 2 * lower_bounds))
    )
    return N_BUCKETS * (overlaps * lower_bounds / 2**MANTISSA_BITS).sum(axis=1)
