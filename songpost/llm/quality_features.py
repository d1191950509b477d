"""Text features for quality scoring: shape statistics, hashed words and byte trigrams. Computed on executors."""

import string
from collections.abc import Iterator

import numpy as np

from songpost.llm.shingles import WordBatch, distinct

_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)], float
)
_SHAPE_FEATURE_COUNT = 2 * len(_BYTE_CLASSES) + 8

_HASH_BITS = 10
_NUM_HASH_BUCKETS = 2**_HASH_BITS
FEATURE_COUNT = _SHAPE_FEATURE_COUNT + 2 * _NUM_HASH_BUCKETS

# L2 norm of each hashed vector. A small norm requires large weights, so regularization favours the shape features.
_HASHED_FEATURE_NORM = 0.25
_BYTES_AT_ONCE = 2**20


def extract_text_features(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Yield one feature vector per text, with values in [0, 1]. A text without words yields all zeros.

    Shape features come first, followed by hashed word and byte trigram features. Each hashed feature is the scaled
    square root of its bucket's relative frequency.
    """
    words = WordBatch(texts)
    end_offsets = np.cumsum(words.counts).tolist()
    for text, word_count, end, word_trigrams in zip(
        texts, words.counts.tolist(), end_offsets, words.shingles(3)
    ):
        if not word_count:
            yield np.zeros(FEATURE_COUNT, np.float32)
            continue
        word_hashes = words.hashes[end - word_count : end]
        bucket_counts = np.bincount(
            (word_hashes >> 64 - _HASH_BITS).view(np.int64), minlength=_NUM_HASH_BUCKETS
        )
        shape_features = _extract_shape_features(
            text, words.lengths[end - word_count : end], word_hashes, word_trigrams
        )
        yield np.concatenate(
            [
                *shape_features,
                _sqrt_normalize(bucket_counts),
                _sqrt_normalize(_count_byte_trigrams(text)),
            ],
            dtype=np.float32,
        )


def strength_range(weights: np.ndarray) -> float:
    """Return an upper bound on the difference between the weighted feature sums of any two texts."""
    hashed_norms = np.linalg.norm(
        weights[_SHAPE_FEATURE_COUNT:].reshape(2, _NUM_HASH_BUCKETS), axis=1
    )
    return float(
        np.abs(weights[:_SHAPE_FEATURE_COUNT]).sum()
        + 2 * _HASHED_FEATURE_NORM * hashed_norms.sum()
    )


def _extract_shape_features(
    text: bytes,
    word_lengths: np.ndarray,
    word_hashes: np.ndarray,
    word_trigrams: np.ndarray,
) -> tuple:
    """Return byte class frequencies, their square roots, and word count, word length and repetition statistics."""
    word_count = len(word_hashes)
    sorted_hashes = np.sort(word_hashes)
    class_freqs = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ _BYTE_CLASS_MATRIX
        / len(text)
    )
    term_counts = np.diff(
        np.concatenate(
            (
                [-1],
                np.flatnonzero(sorted_hashes[1:] != sorted_hashes[:-1]),
                [word_count - 1],
            )
        )
    )
    lines = [line for line in text.split(b"\n") if line]
    text_stats = (
        word_count / (word_count + 10),
        word_count / (word_count + 300),
        word_count / word_lengths.sum(),
        np.count_nonzero(word_lengths <= 3) / word_count,
        1 - len(term_counts) / word_count,
        (term_counts.max() - 1) / word_count,
        1 - len(distinct(word_trigrams)) / len(word_trigrams),
        1 - len(set(lines)) / len(lines),
    )
    return class_freqs, np.sqrt(class_freqs), text_stats


def _count_byte_trigrams(text: bytes) -> np.ndarray:
    padded = np.frombuffer(b" %b " % text.lower(), np.uint8)
    counts = 0
    for start in range(0, len(padded) - 2, _BYTES_AT_ONCE):
        chunk = padded[start : start + _BYTES_AT_ONCE + 2].astype(np.uint32)
        trigrams = chunk[:-2] << 16 | chunk[1:-1] << 8 | chunk[2:]
        counts += np.bincount(
            trigrams * 0x9E3779B1 >> 32 - _HASH_BITS, minlength=_NUM_HASH_BUCKETS
        )
    return counts


def _sqrt_normalize(counts: np.ndarray) -> np.ndarray:
    return np.sqrt(
        counts.astype(np.float32) * np.float32(_HASHED_FEATURE_NORM**2 / counts.sum())
    )
