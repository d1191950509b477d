"""Query planning for Hamming distance search over 64-bit fingerprints, using the general pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1, so that the thresholds sum to
distance - m + 1. Two fingerprints within the distance are then within the threshold in at least one partition (Qin et
al., 2018). This holds for any such allocation, so each fingerprint can use the one that yields the fewest candidates,
skipping partitions where its bits are common and raising thresholds where they are rare. Estimates affect only the
cost of a search, never its result.

Fingerprints and bit masks are signed 64-bit integers, as in Spark.
"""

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np

from songpost.llm.shingles import mix64

FINGERPRINT_BITS = 64

# A probe is a binary search, which costs as much as verifying this many candidates.
PROBE_COST = 8

# Thresholds that need more probes than this are never chosen, which bounds the size of the flip mask table.
MAX_PROBES = 2**16

# Bit j of a key's histogram cell is the parity of the key's bits under the j-th of these random masks.
PARITY_SETS = mix64(np.arange(1, 17, dtype=np.uint64)).view(np.int64).tolist()
NUM_CELLS = 2 ** len(PARITY_SETS)

_SINGLE_BITS = np.int64(1) << np.arange(FINGERPRINT_BITS)


def bit_agreement(fingerprints: np.ndarray) -> np.ndarray:
    """For each pair of bits, count the fingerprints in which they match minus those in which they differ."""
    signs = np.where(fingerprints[:, None] & _SINGLE_BITS, 1.0, -1.0)
    return np.einsum("fi,fj->ij", signs, signs).astype(np.int64)


def partition_bits(agreement: np.ndarray, n_partitions: int) -> list[int]:
    """Greedily group the most correlated bits into evenly sized partitions and return their masks.

    A cluster of similar fingerprints then produces hot keys in only a few partitions, which its members can skip.
    """
    affinity = np.square(agreement, dtype=float)
    unassigned = list(range(FINGERPRINT_BITS))
    masks = []
    np.fill_diagonal(affinity, 0)
    for width in _partition_widths(n_partitions):
        members = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(members) < width:
            members.append(
                unassigned.pop(
                    affinity[np.ix_(unassigned, members)].sum(axis=1).argmax()
                )
            )
        masks.append(int(np.bitwise_or.reduce(_SINGLE_BITS[members])))
    return masks


def partition_count(distance: int) -> int:
    """Return the fewest partitions (at least two) for which evenly allocated thresholds do not exceed 2.

    Fewer partitions give wider keys, which have fewer chance collisions.
    """
    return max(2, math.ceil((distance + 1) / 3))


def select_least_correlated_bits(agreement: np.ndarray, mask: int, n_bits: int) -> int:
    """Return a mask of the partition's `n_bits` least correlated bits, which split the fingerprints best."""
    sorted_bits = _SINGLE_BITS[
        np.argsort(np.square(agreement, dtype=float).sum(axis=1), kind="stable")
    ]
    return int(np.bitwise_or.reduce(sorted_bits[sorted_bits & mask != 0][:n_bits]))


def optimize_thresholds(costs: np.ndarray, distance: int) -> np.ndarray:
    """Return the minimum-cost thresholds by partition and query, given `costs[partition, threshold + 1, query]`.

    Uses dynamic programming over a budget of distance + 1 units. `min_costs[s]` is the lowest cost of allocating s
    units to the partitions processed so far, where a partition with k units has the threshold k - 1.
    """
    budget = distance + 1
    queries = np.arange(costs.shape[2])
    min_costs, choices = costs[0], []
    for partition_costs in costs[1:]:
        options = [
            partition_costs[: total + 1] + min_costs[total::-1]
            for total in range(budget + 1)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining = np.full(len(queries), budget)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, queries])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def flips(mask: int, threshold: int) -> np.ndarray:
    """Return every submask of `mask` with at most `threshold` bits set."""
    bits = _split_mask(mask).tolist()
    return np.array(
        [
            sum(subset)
            for size in range(threshold + 1)
            for subset in combinations(bits, size)
        ],
        np.int64,
    )


class CostModel:
    """Estimates the candidate count for any fingerprint, partition and threshold from a fixed-size histogram.

    The histogram counts keys per cell. The cell hash is linear in the bits, so flipping a given bit of a key always
    flips the same bits of its cell, and the counts within each distance can be summed from the cells alone. Any excess
    over a uniform distribution is attributed to a cluster around the key.
    """

    def __init__(self, masks: Sequence[int], histograms: np.ndarray, distance: int):
        self.masks, self._distance = masks, distance
        self._costs = [
            self._tabulate(mask, histogram)
            for mask, histogram in zip(masks, histograms)
        ]

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the minimum-cost thresholds by partition and fingerprint."""
        costs = [
            table[:, keys_to_cells(fingerprints & mask)]
            for mask, table in zip(self.masks, self._costs)
        ]
        return optimize_thresholds(np.array(costs), self._distance)

    def _tabulate(self, mask: int, histogram: np.ndarray) -> np.ndarray:
        bits = _split_mask(mask)
        cells = np.arange(NUM_CELLS)
        excess = np.zeros((self._distance + 2, NUM_CELLS))
        excess[1] = histogram - histogram.mean()
        for flip_mask in keys_to_cells(bits):
            excess[2:] += excess[1:-1, cells ^ flip_mask]
        uniform_costs = _estimate_uniform_costs(
            len(bits), int(histogram.sum()), self._distance
        )
        return (uniform_costs[:, None] + np.maximum(excess.cumsum(axis=0), 0)).astype(
            np.float32
        )


def keys_to_cells(keys: np.ndarray) -> np.ndarray:
    parities = (
        np.bitwise_count((keys & mask).view(np.uint64)) & 1 for mask in PARITY_SETS
    )
    return sum(
        parity.astype(np.int64) << position for position, parity in enumerate(parities)
    )


def _estimate_uniform_costs(
    width: int, n_fingerprints: int, distance: int
) -> np.ndarray:
    """Estimate the cost of each threshold from -1 to `distance`, assuming uniformly distributed `width`-bit keys."""
    probes = np.cumsum([0.0, *(math.comb(width, size) for size in range(distance + 1))])
    return np.where(
        probes <= MAX_PROBES, probes * (PROBE_COST + n_fingerprints / 2**width), np.inf
    )


def _partition_widths(n_partitions: int) -> list[int]:
    return [(FINGERPRINT_BITS + index) // n_partitions for index in range(n_partitions)]


def _split_mask(mask: int) -> np.ndarray:
    return _SINGLE_BITS[_SINGLE_BITS & mask != 0]
