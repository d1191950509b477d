"""Compressed bitmaps of the documents in which a pair of token ids is linked. Built and read inside tasks.

A block has up to 64 words of 64 documents. A bitmap keeps only its words that are not zero, and one more, `occupied`,
says which those are. Plane 0 of a pair has the documents that link it at all. Plane k has those in which bit k - 1 of
the number of further links is set, so a pair that a document links once costs a single bit.
"""

import numpy as np
import pyarrow as pa

from songpost.llm.arrays import reduce_by_key, run_starts
from songpost.llm.token_groups import ID_BITS, TokenGroups

COLUMNS = "a_id int, b_id int, plane tinyint, occupied long, words array<long>"

BLOCK_DOCUMENTS = 64 * 64

# A block of long texts is closed early, so that it always fits a task.
BLOCK_WORDS = 2**20

_WORDS_AT_ONCE = 2**14


class BitmapBlockBuilder:
    """Gathers the bitmaps of a run of documents.

    A bit's key is its A id and B id, followed by six bits each for its plane, its word and its place in the word.
    """

    def __init__(self, number: int):
        self.number, self.documents = number, 0
        self._parts: list[tuple[np.ndarray, np.ndarray]] = []

    def has_room(self, documents: int) -> bool:
        words = sum(len(keys) for keys, _ in self._parts)
        return self.documents + documents <= BLOCK_DOCUMENTS and words < BLOCK_WORDS

    def add(self, groups: TokenGroups) -> np.ndarray:
        """Set the bits of some more documents, and return their places in the block."""
        keys, links = groups.link_counts(self.documents, number_bits=18)
        self._parts.append(_words(keys))
        further, plane = links - 1, 1
        while len(more := np.flatnonzero(further)):
            keys, further = keys[more], further[more]
            self._parts.append(_words(keys[further & 1 == 1] | plane << 12))
            further, plane = further >> 1, plane + 1
        self.documents += len(groups)
        return np.arange(self.documents - len(groups), self.documents)

    def bitmaps(self) -> dict[str, np.ndarray | pa.Array]:
        """The `COLUMNS` of a row per pair and plane, in which the words of all additions are merged by OR."""
        keys, words = reduce_by_key(np.bitwise_or, self._parts)
        rows, occupied = _words(keys)
        return {
            "a_id": rows >> ID_BITS + 6,
            "b_id": rows >> 6 & 2**ID_BITS - 1,
            "plane": rows & 63,
            "occupied": occupied,
            "words": pa.ListArray.from_arrays(
                np.r_[run_starts(keys >> 6), len(keys)], words
            ),
        }


def pair_keys(rows: pa.Table) -> np.ndarray:
    return rows["a_id"].to_numpy().astype(np.int64) << ID_BITS | rows["b_id"].to_numpy()


def sum_over_links(bitmaps: pa.Table, values: np.ndarray) -> np.ndarray:
    """For `values[measure, row of a block's bitmaps]`, each measure's sum over the links of each place in the block."""
    rows, word_places = np.divmod(_find_set_bits(bitmaps["occupied"].to_numpy()), 64)
    words = bitmaps["words"].combine_chunks().flatten().to_numpy()
    weighted = values << np.maximum(bitmaps["plane"].to_numpy() - 1, 0)
    sums = np.zeros((len(values), BLOCK_DOCUMENTS), np.int64)
    for start in range(0, len(words), _WORDS_AT_ONCE):
        bits = _find_set_bits(words[start : start + _WORDS_AT_ONCE])
        word = (bits >> 6) + start
        places = word_places[word] << 6 | bits & 63
        owners = rows[word]
        for total, weights in zip(sums, weighted):
            np.add.at(total, places, weights[owners])
    return sums


def _words(bit_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack ascending numbers of bits into the numbers and the contents of their words."""
    word_keys = bit_keys >> 6
    starts = run_starts(word_keys)
    return word_keys[starts], np.bitwise_or.reduceat(1 << (bit_keys & 63), starts)


def _find_set_bits(words: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(words.astype("<i8").view(np.uint8), bitorder="little").view(bool)
    )
