"""Simple-8b codec (Anh and Moffat, 2010) for packing unsigned integers into 64-bit words. Runs on executors.

The top four bits of a word select how many values are packed into the other 60, starting at the least significant
bit. A value wider than 60 bits is followed by an escape word that stores only its high bits. Words never cross a
boundary between blocks of `BLOCK_SIZE` values, so any range of blocks can be decoded independently. Encoding and
decoding are both vectorized.
"""

import numpy as np

BLOCK_SIZE = 1024

# Values per word and bits per value, indexed by selector. Selector 0 marks an escape word, and 1 a run of zeros.
SELECTOR_COUNTS = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_WIDTHS = (4, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_ESCAPE, _SINGLE = 0, 15


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values` and return the packed words and the word offset of each block."""
    best_selectors = _densest_selectors(values)
    starts = _word_starts(best_selectors)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << 60
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        width = SELECTOR_WIDTHS[selector]
        packed = words[word_indices]
        value_offsets = starts[word_indices]
        for slot in range(SELECTOR_COUNTS[selector]):
            packed |= (
                values[slot:][value_offsets].astype(np.uint64) & (2**width - 1)
            ) << (slot * width)
        words[word_indices] = packed

    single_indices = np.flatnonzero(selectors == _SINGLE)
    high_bits = values[starts[single_indices]].astype(np.uint64) >> 60
    overflow_indices = single_indices[high_bits > 0]
    block_starts = np.searchsorted(starts, np.arange(0, len(values), BLOCK_SIZE))
    words = np.insert(words, overflow_indices + 1, high_bits[high_bits > 0])
    return words, block_starts + np.searchsorted(overflow_indices, block_starts)


def decode(words: np.ndarray, dtype: np.dtype | str = np.uint64) -> np.ndarray:
    selectors = (words >> 60).astype(np.uint8)
    counts = SELECTOR_COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    values = np.empty(counts.sum(), dtype)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        width = SELECTOR_WIDTHS[selector]
        packed = words[word_indices]
        value_offsets = starts[word_indices]
        for slot in range(SELECTOR_COUNTS[selector]):
            values[slot:][value_offsets] = (packed >> (slot * width)) & (2**width - 1)
    escape_indices = np.flatnonzero(selectors == _ESCAPE)
    values[starts[escape_indices] - 1] |= (words[escape_indices] << 60).astype(dtype)
    return values


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each position, the selector that packs the most values into a word starting there."""
    # Bitwise OR over a sliding window of `window_size` values. All bits are set if the window overruns its block.
    window_bits, window_size = values.copy(), 1
    selectors = np.full(len(values), _SINGLE, np.uint8)
    for selector in range(_SINGLE - 1, _ESCAPE, -1):
        while window_size < SELECTOR_COUNTS[selector]:
            window_bits[:-window_size] |= values[window_size:]
            window_bits[BLOCK_SIZE - window_size :: BLOCK_SIZE] = window_bits[
                -window_size:
            ] = np.iinfo(values.dtype).max
            window_size += 1
        fits = window_bits < 2 ** SELECTOR_WIDTHS[selector]
        if not fits.any():
            break
        selectors -= fits
    return selectors


def _word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the index of the first value in each word, scanning all blocks in lockstep."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_SIZE)
    while len(positions):
        is_start[positions] = True
        positions = positions + SELECTOR_COUNTS[selectors[positions]]
        positions = positions[
            (positions & (BLOCK_SIZE - 1) != 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)
