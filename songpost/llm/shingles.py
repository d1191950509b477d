"""Compute 64-bit hashes of words and word shingles for a batch of texts on an executor.

Texts are split into words on ASCII whitespace, and A to Z are lowercased.
"""

from collections.abc import Sequence

import numpy as np
import xxhash

_NORMALIZATION_TABLE = bytes(
    32 if bytes([byte]).isspace() else byte for byte in range(256)
).lower()
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * byte_count) - 1 for byte_count in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of the unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than `np.unique` on short arrays."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


class WordBatch:
    """A tokenized batch of texts, stored as flat arrays of word `hashes` and `lengths` with word `counts` per text."""

    def __init__(self, texts: Sequence[bytes]):
        normalized = b" ".join([b"", *texts, b" " * 8]).translate(_NORMALIZATION_TABLE)
        is_word_byte = np.frombuffer(normalized, np.uint8) != 32
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - starts
        self.counts = np.diff(
            np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))
        )
        self.hashes = _hash_spans(normalized, starts, self.lengths)

    def shingles(self, width: int) -> list[np.ndarray]:
        """Return the signed hashes of each text's `width`-word shingles, in order.

        A text with fewer than `width` words produces one shingle, and a text without words produces none.
        """
        padding = np.where(self.counts > 0, np.maximum(width - self.counts, 0), 0)
        word_hashes = np.insert(
            self.hashes, np.repeat(np.cumsum(self.counts), padding), 0
        )
        shingle_hashes = word_hashes.copy()
        for offset in range(1, width):
            shingle_hashes *= 0x9E3779B97F4A7C15
            shingle_hashes[:-offset] += word_hashes[offset:]
        shingle_hashes = mix64(shingle_hashes).view(np.int64)
        padded_counts = self.counts + padding
        starts = np.cumsum(padded_counts) - padded_counts
        ends = starts + np.maximum(padded_counts - width + 1, 0)
        return [
            shingle_hashes[start:end]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]


def shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    return [distinct(hashes) for hashes in WordBatch(texts).shingles(width)]


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans in vectorized eight-byte steps. The rare spans longer than 32 bytes are hashed individually."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for offset in (8, 16, 24):
        chunks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
        )
        hashes[pending] = mix64(mix64(hashes[pending]) ^ chunks)
        pending = pending[lengths[pending] > offset + 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes
