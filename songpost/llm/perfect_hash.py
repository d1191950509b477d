"""A table of counts behind a minimal perfect hash, after Limasset et al. (2017). Built and probed inside tasks.

Keys are 128-bit digests, as rows of two unsigned integers. Each level is a bit array in which the keys that are
alone in their slot set a bit; the others try the next level. The rank of a key's bit is its place in the arrays.
"""

from collections.abc import Iterable

import numpy as np

from songpost.llm.shingles import mix64

# About 3.3 bits per key over all levels, and 1.6 probes to find a key.
_SLOTS_PER_KEY = 2


def digests_to_keys(digests: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), ">u8").astype(np.uint64).reshape(-1, 2)


class PerfectHash:
    """Maps n distinct keys onto 0 to n - 1. Any other key gets one of these places too, or -1."""

    def __init__(self, level_slots: list[int], bits: bytes):
        self.level_slots, self.bits = level_slots, bits
        self._words = np.frombuffer(bits, "<u8")
        ones = np.bitwise_count(self._words)
        self._ones_before = np.cumsum(ones, dtype=np.int64) - ones

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        levels = []
        while len(keys):
            size = -(-len(keys) * _SLOTS_PER_KEY // 64) * 64
            slots = _hash_to_slots(keys, len(levels), size).view(np.int64)
            levels.append(np.bincount(slots, minlength=size) == 1)
            keys = keys[~levels[-1][slots]]
        bits = b"".join(
            np.packbits(level, bitorder="little").tobytes() for level in levels
        )
        return cls([len(level) for level in levels], bits)

    def places(self, keys: np.ndarray) -> np.ndarray:
        places = np.full(len(keys), -1)
        waiting = np.arange(len(keys))
        start = 0
        for level, size in enumerate(self.level_slots):
            word_no, bit = np.divmod(
                _hash_to_slots(keys[waiting], level, size) + start, 64
            )
            up_to_bit = self._words[word_no] << (63 - bit)
            found = up_to_bit >= 2**63
            places[waiting[found]] = (
                self._ones_before[word_no] + np.bitwise_count(up_to_bit) - 1
            )[found]
            waiting, start = waiting[~found], start + size
        return places


class CountTable:
    """A count for each of a fixed set of keys. The 64-bit fingerprints tell all other keys from them."""

    def __init__(self, encoded: bytes | memoryview):
        """Use the arrays where they lie, so that of a mapped file only the probed pages are read."""
        keys, levels = np.frombuffer(encoded, "<i8", 2).tolist()
        level_slots = np.frombuffer(encoded, "<i8", levels, 16).tolist()
        bits_start = 8 * (2 + levels)
        bits_end = bits_start + sum(level_slots) // 8
        self._hash = PerfectHash(level_slots, encoded[bits_start:bits_end])
        self._fingerprints = np.frombuffer(encoded, "<u8", keys, bits_end)
        self.count_bytes = (len(encoded) - bits_end) // keys - 8
        self._counts = np.frombuffer(
            encoded, f"<u{self.count_bytes}", keys, bits_end + 8 * keys
        )

    @staticmethod
    def encode(keys: np.ndarray, counts: np.ndarray) -> bytes:
        """A table of one or more distinct keys: sizes, bits, fingerprints, and counts as wide as the largest needs."""
        perfect = PerfectHash.of(keys)
        order = np.argsort(perfect.places(keys))
        sizes = np.array(
            [len(keys), len(perfect.level_slots), *perfect.level_slots], "<i8"
        )
        narrow = counts[order].astype(
            np.min_scalar_type(counts.max()).newbyteorder("<")
        )
        return b"".join([sizes, perfect.bits, keys[order, 1].astype("<u8"), narrow])

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Each key's count, or 0 if the table lacks it."""
        places = self._hash.places(keys)
        return np.where(
            (places >= 0) & (self._fingerprints[places] == keys[:, 1]),
            self._counts[places],
            0,
        )


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return mix64(keys[:, 0] ^ mix64(keys[:, 1] + level)) % size
