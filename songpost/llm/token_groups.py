"""Align the tokens of two tokenizers into groups that cover the same byte span. Runs on executors.

Tokenizer A is a byte-level tokenizer from the tokenizers library, and B is a SentencePiece model. A group ends at
every token boundary they share. A text's groups are packed into one array of symbols: each group's A ids followed by
its B ids, with a role tag in the two lowest bits. Both tokenizers split at word boundaries, so each distinct word is
aligned only once.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from songpost.llm import tokenizing
from songpost.llm.arrays import slice_by_cost, concat_ranges, reduce_by_key, run_starts

ID_BITS = 22

_A, _LAST_A, _B, _LAST_B = range(4)
_SEPARATORS = ",|,;"

# Appending this protobuf to a model disables `normalizer_spec.add_dummy_prefix`, as words include their leading space.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"

# Marks a text or word whose tokens do not decode back to the original bytes.
_MISMATCH_SENTINEL = 2**32 - 1

# Groups with more links than this, such as a long run of one letter, are counted from their distinct ids.
_MAX_LISTED_LINKS = 2**10
_LINKS_PER_BATCH = 2**19


class TokenGroups:
    """The aligned token groups of a batch of texts, stored in one flat array."""

    def __init__(self, symbols: np.ndarray, ends: np.ndarray):
        lengths = np.diff(ends, prepend=0)
        if len(
            mismatched := np.searchsorted(
                ends, np.flatnonzero(symbols == _MISMATCH_SENTINEL), "right"
            )
        ):
            is_valid = ~np.isin(np.arange(len(ends)), mismatched)
            symbols = symbols[np.repeat(is_valid, lengths)]
            lengths = lengths * is_valid
        self.symbols = symbols
        self.bounds = np.r_[0, np.cumsum(lengths)]
        roles = symbols & 3
        self._a_ends = np.flatnonzero(roles == _LAST_A) + 1
        b_ends = np.flatnonzero(roles == _LAST_B) + 1
        self._a_sizes, self._b_sizes = (
            self._a_ends - np.r_[0, b_ends][:-1],
            b_ends - self._a_ends,
        )
        self._group_bounds = np.searchsorted(b_ends, self.bounds, "right")

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def totals(self) -> dict[str, np.ndarray]:
        """Return the token, group and link counts for each text."""

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.diff(np.r_[0, np.cumsum(values)][self._group_bounds])

        return {
            "n_a": sum_per_text(self._a_sizes),
            "n_b": sum_per_text(self._b_sizes),
            "n_groups": np.diff(self._group_bounds),
            "n_links": sum_per_text(self._a_sizes * self._b_sizes),
        }

    def link_counts(
        self, first_text_number: int, number_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, bit-packed (A id, B id, text number) keys and the link count for each key."""
        ids = (self.symbols >> 2).astype(np.int64)
        links_per_group = self._a_sizes * self._b_sizes
        text_numbers = np.repeat(
            np.arange(len(self)) + first_text_number, np.diff(self._group_bounds)
        )

        def count_by_enumeration(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            a_ends = self._a_ends[groups]
            a_sizes = self._a_sizes[groups]
            fanout = np.repeat(self._b_sizes[groups], a_sizes)
            a_ids = ids[concat_ranges(a_ends - a_sizes, a_sizes)]
            b_ids = ids[concat_ranges(np.repeat(a_ends, a_sizes), fanout)]
            a_keys = a_ids << ID_BITS + number_bits | np.repeat(
                text_numbers[groups], a_sizes
            )
            keys = np.sort(np.repeat(a_keys, fanout) | b_ids << number_bits)
            starts = run_starts(keys)
            return keys[starts], np.diff(starts, append=len(keys))

        def count_by_outer_product(group: int) -> tuple[np.ndarray, np.ndarray]:
            a_end = self._a_ends[group]
            a_ids, a_counts = np.unique(
                ids[a_end - self._a_sizes[group] : a_end], return_counts=True
            )
            b_ids, b_counts = np.unique(
                ids[a_end : a_end + self._b_sizes[group]], return_counts=True
            )
            keys = (a_ids[:, None] << ID_BITS | b_ids) << number_bits | text_numbers[
                group
            ]
            return keys.ravel(), np.outer(a_counts, b_counts).ravel()

        small = np.flatnonzero(links_per_group <= _MAX_LISTED_LINKS)
        large = np.flatnonzero(links_per_group > _MAX_LISTED_LINKS)
        partial_counts = [
            count_by_enumeration(small[batch])
            for batch in slice_by_cost(links_per_group[small], _LINKS_PER_BATCH)
        ] or [count_by_enumeration(small)]
        return reduce_by_key(
            np.add, [*partial_counts, *map(count_by_outer_product, large)]
        )


class Aligner(tokenizing.WordEncoder):
    """Aligns two tokenizers. Both receive the text with a leading space and treat special tokens as plain text."""

    def __init__(self, tokenizer_json: str, sentencepiece_model: bytes):
        tokenizer = tokenizing.load_plain_tokenizer(tokenizer_json)
        processor = SentencePieceProcessor(
            model_proto=sentencepiece_model + _NO_DUMMY_PREFIX
        )
        a_tokens = _byte_level_tokens(tokenizer.get_vocab())
        b_tokens = _piece_tokens(processor)
        vocab_size = max(len(a_tokens), len(b_tokens))
        if vocab_size > 2**ID_BITS:
            raise ValueError(f"a vocabulary may have {2**ID_BITS} ids at most")
        self._encoders = partial(tokenizing.tokenizer_ids, tokenizer), partial(
            processor.encode, num_threads=1
        )
        self._tokens = pa.array(a_tokens), pa.array(b_tokens)
        self._lengths = [pc.binary_length(tokens).to_numpy() for tokens in self._tokens]
        self._written = pa.array(
            [
                f"{token_id}{separator}"
                for token_id in range(vocab_size)
                for separator in _SEPARATORS
            ]
        )
        super().__init__(
            cuttable=not (
                tokenizing.has_matchable_added_tokens(tokenizer)
                or tokenizing.any_spans_word_boundary(b_tokens)
            )
        )

    def align(self, texts: list[bytes]) -> Iterator[tuple[slice, TokenGroups]]:
        """Yield the slice and token groups of each batch. Texts that are empty or do not round-trip have no groups."""
        for batch, symbols, ends in self.encode(
            [text and b" " + text for text in texts]
        ):
            yield batch, TokenGroups(symbols, ends)

    def written(self, groups: TokenGroups) -> pa.Array:
        """Serialize each text's groups in the form `a1,a2|b1;a3|b2,b3`."""
        _, offsets, data = self._written.take(groups.symbols).buffers()
        bounds = np.frombuffer(offsets, np.int32, len(groups.symbols) + 1)[
            groups.bounds
        ]
        # Split each text's trailing separator into its own element so that it can be dropped.
        split_offsets = np.r_[
            np.column_stack(
                [bounds[:-1], np.maximum(bounds[1:] - 1, bounds[:-1])]
            ).ravel(),
            bounds[-1:],
        ]
        strings = pa.Array.from_buffers(
            pa.string(),
            len(split_offsets) - 1,
            [None, pa.py_buffer(split_offsets), data],
        )
        return strings.take(np.arange(0, len(strings), 2))

    def _ask_library(self, texts: list[bytes]) -> pa.ListArray:
        encodings, round_trips = [
            tokenizing.library_ids(encode, texts) for encode in self._encoders
        ], np.ones(len(texts), bool)
        for ids, tokens in zip(encodings, self._tokens):
            decoded = pc.binary_join(
                pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.values)), b""
            )
            round_trips &= np.asarray(
                pc.equal(decoded, pa.array(texts, pa.binary())), bool
            )
        symbols = self._interleaved(
            *(ids.filter(round_trips).flatten().to_numpy() for ids in encodings)
        )
        lengths = sum(ids.value_lengths().to_numpy() for ids in encodings) * round_trips
        symbols = np.insert(
            symbols, np.cumsum(lengths)[~round_trips], _MISMATCH_SENTINEL
        )
        return pa.ListArray.from_arrays(
            np.r_[0, np.cumsum(lengths + ~round_trips)], symbols
        )

    def _interleaved(self, a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
        """Interleave two id sequences that decode to the same bytes into one array of symbols."""
        a_ends = np.cumsum(self._lengths[0][a_ids])
        b_ends = np.cumsum(self._lengths[1][b_ids])
        a_is_last = np.isin(a_ends, b_ends, kind="table")
        b_is_last = np.isin(b_ends, a_ends, kind="table")
        group_ids = np.r_[
            np.cumsum(a_is_last) - a_is_last, np.cumsum(b_is_last) - b_is_last
        ]
        return np.r_[a_ids << 2 | _A | a_is_last, b_ids << 2 | _B | b_is_last][
            np.argsort(group_ids, kind="stable")
        ]

    def _word_ends(self, ids: np.ndarray, words: pa.Array) -> np.ndarray:
        b_indices = np.flatnonzero((ids & 3 >= _B) & (ids != _MISMATCH_SENTINEL).all())
        byte_ends = np.cumsum(self._lengths[1][ids[b_indices] >> 2])
        is_word_end = np.isin(
            byte_ends, np.cumsum(pc.binary_length(words).to_numpy()), kind="table"
        )
        return b_indices[is_word_end & (ids[b_indices] & 3 == _LAST_B)] + 1


def _byte_level_tokens(vocabulary: dict[str, int]) -> list[bytes]:
    """Return the bytes of each token id. The vocabulary stores visible bytes as is and the rest as U+0100 and up."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    byte_decoder = {256 + index: byte for index, byte in enumerate(remapped_bytes)}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        tokens[token_id] = token.translate(byte_decoder).encode(
            "latin-1", errors="replace"
        )
    return tokens


def _piece_tokens(processor: SentencePieceProcessor) -> list[bytes]:
    def piece_to_bytes(token_id: int, piece: str) -> bytes:
        return (
            bytes([int(piece[1:-1], 16)])
            if processor.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    return [
        piece_to_bytes(*entry)
        for entry in enumerate(processor.id_to_piece(list(range(len(processor)))))
    ]
