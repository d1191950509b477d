"""One-permutation MinHash with optimal densification (Shrivastava, 2017) and LSH banding. Runs inside tasks."""

import math

import numpy as np

from songpost.llm.shingles import mix64

# Minimum per-band collision probability for a pair at the threshold. Longer bands would be more selective, but would
# fall below it.
_BAND_MATCH_PROBABILITY = 0.25
_MAX_BAND_BINS = 16
_EMPTY_BIN = np.iinfo(np.uint64).max


class BandedMinHash:
    """MinHash LSH where sets with Jaccard `similarity` share a bucket with probability >= 1 - `false_negative_rate`."""

    def __init__(self, similarity: float, false_negative_rate: float):
        valid_sizes = (
            bins
            for bins in range(1, _MAX_BAND_BINS + 1)
            if similarity**bins >= _BAND_MATCH_PROBABILITY
        )
        bins_per_band = max(valid_sizes, default=1)
        band_miss_prob = 1 - similarity**bins_per_band
        self.bands = (
            math.ceil(math.log(false_negative_rate, band_miss_prob))
            if band_miss_prob
            else 1
        )
        self.bins = self.bands * bins_per_band

        # Each bin probes itself first, then the other bins in its own random order.
        random_keys = mix64(np.arange(1, self.bins**2 + 1, dtype=np.uint64)).reshape(
            self.bins, self.bins
        )
        self._multipliers = random_keys.diagonal() | 1
        np.fill_diagonal(random_keys, 0)
        self._probed = np.argsort(random_keys, axis=0).astype(np.uint16)
        self._attempt = np.argsort(self._probed, axis=0).astype(np.uint16)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum hash per bin, filling each empty bin from the first non-empty bin it probes."""
        hashes = shingles.view(np.uint64)
        minima = np.full(self.bins, _EMPTY_BIN, np.uint64)
        np.minimum.at(
            minima, ((hashes >> 32) * self.bins >> 32).view(np.int64), hashes >> 1
        )
        first_hit = self._attempt[minima != _EMPTY_BIN].min(axis=0)
        return minima[self._probed[first_hit, np.arange(self.bins)]]

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one band-specific bucket key per band. An empty set has no buckets."""
        if not len(shingles):
            return shingles
        return (
            (self.signature(shingles) * self._multipliers)
            .reshape(self.bands, -1)
            .sum(axis=1)
            .view(np.int64)
        )
