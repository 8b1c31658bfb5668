"""Vectorised BagMinHash signatures (Ertl, KDD 2018) for batches of weighted sets."""

import numpy as np

from hailstone.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_parent_indices,
    concat_ranges,
)


def weighted_minhash_signatures(
    bag_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    n_bags: int,
    n_hashes: int,
) -> np.ndarray:
    """Compute a signature of `n_hashes` values per bag. Two signatures match in each column
    independently, with probability equal to the weighted Jaccard similarity of their bags.

    Bag `bag_ids[i]` contains the 64-bit `elements[i]` with positive integer weight `weights[i]`.
    Each unit of an element's weight generates points from its own independent Poisson process.
    Each point is assigned to a random column, and each column keeps its minimum arrival time.

    Instead of being simulated individually, units are grouped into levels (0, 1], (1, 2], (2, 4],
    (4, 8] and so on. Each level is one process at the sum of its units' rates, whose points are
    assigned to units by random bisection, so the cost is logarithmic in the weight. A process stops
    once it passes the maximum of its bag's signature, usually after one point in a large bag.
    """
    level_counts = np.frexp(weights - 1)[1] + 1
    element_idx = counts_to_parent_indices(level_counts)
    lower_bounds = (np.uint64(1) << concat_ranges(0, level_counts).view(np.uint64)) >> 1
    seeds = mix64(mix64(elements)[element_idx] + lower_bounds)
    rates = np.maximum(lower_bounds, 1)
    residual_weights = weights[element_idx].astype(np.uint64) - lower_bounds
    bag_ids = bag_ids[element_idx]

    signatures = np.full((n_bags, n_hashes), np.inf)
    last_arrivals = np.zeros(len(seeds))
    n_drawn = 0
    while len(seeds):
        # All processes use the same batch sizes, so identical points round identically in all bags.
        batch_size = max(1, n_drawn // 2)
        counters = np.arange(n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64)
        random_bits = mix64(seeds + counters[:, None] * GOLDEN_GAMMA)
        wait_times = -np.log(((random_bits >> 12).view(np.int64) + 0.5) * 2.0**-52)
        arrivals = last_arrivals + wait_times.cumsum(axis=0) / rates
        point_hashes = mix64(random_bits)
        is_accepted = point_hashes & (rates - 1) < residual_weights
        flat_idx = bag_ids * n_hashes + ((point_hashes >> 32) * n_hashes >> 32).view(
            np.int64
        )
        np.minimum.at(signatures.ravel(), flat_idx[is_accepted], arrivals[is_accepted])

        active = np.flatnonzero(arrivals[-1] < signatures.max(axis=1)[bag_ids])
        seeds = seeds[active]
        rates = rates[active]
        residual_weights = residual_weights[active]
        bag_ids = bag_ids[active]
        last_arrivals = arrivals[-1, active]
        n_drawn = n_drawn + batch_size
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each of a signature's `n_bands` equal LSH bands to a 64-bit key, salted by band."""
    bands = signatures.view(np.uint64).reshape(len(signatures), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for row in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)
