"""Encode texts with the tokenizers library, tokenizing each distinct word only once. Runs on executors.

Most tokenizers never merge across word boundaries, so a text's ids are the concatenation of its words' ids. This is
checked for each tokenizer, and those that fail the check fall back to encoding whole texts.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from songpost.llm.batches import BATCH_BYTES, slice_by_bytes

CACHE_BYTES = 64 * 2**20
_PIECE_WORDS = 2**15
_RUN_WORDS = 64

# The library uses on the order of a hundred bytes of memory per input byte.
_LIBRARY_BYTES = 2**15

# Non-ASCII characters that some tokenizers treat as whitespace, as UTF-8 bytes packed into integers.
_WIDE_BLANKS = [
    int.from_bytes(chr(code).encode())
    for code in (
        0x85,
        0xA0,
        0x1680,
        0x180E,
        *range(0x2000, 0x200C),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
        0xFEFF,
    )
]
# Packed the same way: Chinese and Japanese clause-ending punctuation, and the inclusive ranges of hiragana, katakana
# and common ideographs.
_CLAUSE_MARKS = [int.from_bytes(mark.encode()) for mark in "、。！，：；？"]
_UNSPACED_LETTERS = [
    [int.from_bytes(letter.encode()) for letter in bounds]
    for bounds in ("ぁん", "ァン", "一龥")
]

_TEST_TEXT = (
    "It's 1,024 Birds,  i.e. (a) FLOCK!?\n\n\tCafé ÉTÉ; don't stop... e.g.\r\nИ птицы: 鳥、鳥だ。 \xa0 end. "
).encode()


class WordEncoder(ABC):
    """Encodes texts using a word cache, provided `cuttable` is set and per-word ids match whole-text ids."""

    def __init__(self, cuttable: bool):
        self._words: list[pa.Array] = []
        self._ids: list[pa.ListArray] = []
        self.by_words = cuttable and self._words_add_up(fold=False)
        self._folds = self.by_words and self._words_add_up(fold=True)

    def encode(
        self, texts: list[bytes]
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each batch's slice of the texts, its concatenated ids and the end offset of each text's ids.

        The words of all texts are looked up together, but the large arrays are materialized one batch at a time.
        """
        batches = list(slice_by_bytes(texts, BATCH_BYTES))
        if not (self.by_words and any(texts)):
            for batch in batches:
                ids = self._ask_library(texts[batch])
                yield batch, ids.values.to_numpy(), ids.offsets.to_numpy()[1:]
            return
        words, text_ends = zip(
            *(_split(texts[batch], self._folds) for batch in batches)
        )
        dict_encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
        distinct_word_ids = self._ids_of(dict_encoded.dictionary)
        start = 0
        for batch, ends in zip(batches, text_ends):
            ids = distinct_word_ids.take(dict_encoded.indices[start : start + ends[-1]])
            yield batch, ids.values.to_numpy(), ids.offsets.to_numpy()[ends]
            start += ends[-1]

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Look up the ids of distinct words, caching misses in new chunks. A full cache is cleared first."""
        if sum(chunk.nbytes for chunk in (*self._words, *self._ids)) > CACHE_BYTES:
            self._words, self._ids = [], []
        word_indices = (
            pc.index_in(pa.chunked_array(self._words, pa.binary()), words)
            .fill_null(-1)
            .to_numpy()
        )
        hit_masks = np.split(
            word_indices >= 0,
            np.cumsum([len(chunk) for chunk in self._words], dtype=int),
        )
        id_chunks = [ids.filter(mask) for ids, mask in zip(self._ids, hit_masks)]
        hits = word_indices[word_indices >= 0]
        misses = np.delete(np.arange(len(words)), hits)
        is_lowercase = np.asarray(
            pc.match_substring_regex(
                words.take(misses).view(pa.string()), r"^ \p{Ll}+$"
            ),
            bool,
        )
        for indices, can_concat in (
            (misses[is_lowercase], True),
            (misses[~is_lowercase], False),
        ):
            for start in range(0, len(indices), _PIECE_WORDS):
                new_words = words.take(indices[start : start + _PIECE_WORDS])
                id_chunks.append(
                    self._ask_in_runs(new_words)
                    if can_concat
                    else self._ask_library(new_words.to_pylist())
                )
                self._words.append(new_words)
                self._ids.append(id_chunks[-1])
        return pa.concat_arrays(id_chunks).take(
            np.argsort(
                np.concatenate([hits, misses[is_lowercase], misses[~is_lowercase]])
            )
        )

    def _ask_in_runs(self, words: pa.Array) -> pa.ListArray:
        """Encode alphabetic words in concatenated runs to reduce per-text overhead, then split the ids by word."""
        bounds = np.r_[0 : len(words) : _RUN_WORDS, len(words)]
        ids = self._ask_library(
            pc.binary_join(pa.ListArray.from_arrays(bounds, words), b"").to_pylist()
        ).values
        ends = self._word_ends(ids.to_numpy(), words)
        if len(ends) != len(words):
            return self._ask_library(words.to_pylist())
        return pa.ListArray.from_arrays(np.r_[0, ends], ids)

    def _words_add_up(self, fold: bool) -> bool:
        words, _ = _split([_TEST_TEXT], fold)
        return (
            self._ask_library(words.to_pylist()).values
            == self._ask_library([_TEST_TEXT]).values
        )

    @abstractmethod
    def _ask_library(self, texts: list[bytes]) -> pa.ListArray:
        """Return each text's ids as unsigned 32-bit integers."""

    @abstractmethod
    def _word_ends(self, ids: np.ndarray, words: pa.Array) -> np.ndarray:
        """Return the end offset of each word in `ids`, where it can be determined."""


class Encoder(WordEncoder):
    """Encodes with a single tokenizer. Special tokens are treated as plain text, so documents cannot inject an EOS."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = load_plain_tokenizer(tokenizer_json)
        self._ends_word = _word_end_table(self._tokenizer)
        super().__init__(cuttable=not has_matchable_added_tokens(self._tokenizer))

    def _ask_library(self, texts: list[bytes]) -> pa.ListArray:
        return library_ids(partial(tokenizer_ids, self._tokenizer), texts)

    def _ask_in_runs(self, words: pa.Array) -> pa.ListArray:
        return (
            self._ask_library(words.to_pylist())
            if self._ends_word is None
            else super()._ask_in_runs(words)
        )

    def _word_ends(self, ids: np.ndarray, words: pa.Array) -> np.ndarray:
        return np.flatnonzero(self._ends_word[ids]) + 1


def load_plain_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer that does not truncate or pad, and treats special token strings as plain text."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return tokenizer


def has_matchable_added_tokens(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer has non-special added tokens, which are matched in text and may span words."""
    return any(
        not token.special for token in tokenizer.get_added_tokens_decoder().values()
    )


def tokenizer_ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def library_ids(
    encode: Callable[[list[str]], list[list[int]]], texts: list[bytes]
) -> pa.ListArray:
    """Return each text's ids, calling `encode` on small batches."""
    batches = (
        [text.decode(errors="replace") for text in texts[batch]]
        for batch in slice_by_bytes(texts, _LIBRARY_BYTES)
    )
    return pa.array(chain.from_iterable(map(encode, batches)), pa.list_(pa.uint32()))


def any_spans_word_boundary(tokens: list[bytes]) -> bool:
    """Return whether any token spans a word boundary, as defined by `_split`."""
    return len(_split(tokens, fold=False)[0]) > sum(map(bool, tokens))


def _word_end_table(tokenizer: Tokenizer) -> np.ndarray | None:
    """Build a boolean lookup table of the ids that end a word, or return `None` if there is no end-of-word suffix."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not suffix:
        return None
    vocabulary = tokenizer.get_vocab()
    table = np.zeros(max(vocabulary.values()) + 1, bool)
    table[
        [token_id for token, token_id in vocabulary.items() if token.endswith(suffix)]
    ] = True
    return table


def _split(texts: list[bytes], fold: bool) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words that keep their leading whitespace, and return them with cumulative word counts per text.

    Texts are split only where the bytes alone identify a word boundary: before a space or line feed that follows a
    visible character of any script, before a period or comma that follows an ASCII letter, and at the offsets from
    `_find_cjk_clause_boundaries`. With `fold`, line feeds become spaces and A to Z are lowercased unless a combining
    accent follows. This is only valid for a tokenizer that ignores both differences.
    """
    padded = np.frombuffer(bytearray(b"".join([b"   ", *texts, b"  "])), np.uint8)
    data, prev_byte = padded[3:], padded[2:-1]
    is_whitespace = (data == 32) | (data == 10)
    follows_letter = (prev_byte | 32) - ord("a") < 26
    is_boundary = (
        is_whitespace & (prev_byte > 32) & (prev_byte != 127)
        | ((data == 44) | (data == 46)) & follows_letter
    )
    multibyte_ends = np.flatnonzero(is_boundary & (prev_byte >= 128))
    last_bytes = (
        padded[multibyte_ends].astype(np.int32) << 16
        | padded[multibyte_ends + 1].astype(np.int32) << 8
        | padded[multibyte_ends + 2]
    )
    is_boundary[
        multibyte_ends[
            np.isin(last_bytes, _WIDE_BLANKS)
            | np.isin(last_bytes & 0xFFFF, _WIDE_BLANKS)
        ]
    ] = False
    text_bounds = np.cumsum([0, *map(len, texts)])
    is_boundary[text_bounds] = is_boundary[
        _find_cjk_clause_boundaries(padded, text_bounds)
    ] = True
    offsets = np.flatnonzero(is_boundary[: text_bounds[-1] + 1]).astype(np.int32)
    if fold:
        data[data == 10] = 32
        data[:-1][(data[:-1] - ord("A") < 26) & (data[1:] < 0xCC)] += 32
    words = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return words, np.searchsorted(offsets, text_bounds[1:].astype(np.int32))


def _find_cjk_clause_boundaries(
    padded: np.ndarray, text_bounds: np.ndarray
) -> np.ndarray:
    """Find CJK punctuation that follows a letter in the same text. Offsets exclude the three leading padding bytes."""

    def read_packed_chars(starts: np.ndarray) -> np.ndarray:
        return (
            padded[starts].astype(np.int32) << 16
            | padded[starts + 1].astype(np.int32) << 8
            | padded[starts + 2]
        )

    offsets = np.flatnonzero((padded[3:] == 0xE3) | (padded[3:] == 0xEF))
    offsets = offsets[np.isin(read_packed_chars(offsets + 3), _CLAUSE_MARKS)]
    prev_char = read_packed_chars(offsets)
    is_letter = np.any(
        [
            (first <= prev_char) & (prev_char <= last)
            for first, last in _UNSPACED_LETTERS
        ],
        axis=0,
    )
    in_same_text = np.searchsorted(
        text_bounds, offsets - 3, "right"
    ) == np.searchsorted(text_bounds, offsets + 2, "right")
    return offsets[is_letter & (prev_char & 0xC0C0 == 0x8080) & in_same_text]
