import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from songpost.llm.batches import slice_by_bytes
from songpost.llm.minhash import BandedMinHash
from songpost.llm.shingles import shingle_sets
from tests.llm.corpus import word_shingles

TEXT_FRAGMENTS = st.sampled_from(
    [
        "a",
        "A",
        "b",
        "\x00",
        "é",
        "É",
        " ",
        "\n",
        "\x0b",
        "\x1c",
        "\xa0",
        "x" * 7,
        "y" * 30,
    ]
)
TEXTS = st.lists(st.lists(TEXT_FRAGMENTS, max_size=30).map("".join), max_size=6)


@given(TEXTS, st.integers(1, 5))
def test_hashing_preserves_shingle_overlap(texts, width):
    hashed_sets = [
        set(hashes.tolist())
        for hashes in shingle_sets([text.encode() for text in texts], width)
    ]
    raw_sets = [word_shingles(text, width) for text in texts]
    assert [[len(a & b) for a in hashed_sets] for b in hashed_sets] == [
        [len(a & b) for a in raw_sets] for b in raw_sets
    ]


def test_slices_cover_all_texts_and_end_once_byte_limit_is_reached():
    assert list(slice_by_bytes([b"ab", b"", b"cdefg", b"hij", b""], 3)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]
    assert not list(slice_by_bytes([], 3))


def overlapping_sets(
    rng: np.random.Generator, num_shared: int, num_exclusive: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = rng.integers(-(2**63), 2**63, num_shared + 2 * num_exclusive)
    return hashes[: num_shared + num_exclusive], hashes[num_exclusive:]


@pytest.mark.parametrize(
    ("common", "own"), [(0, 1), (2, 1), (16, 2), (300, 150), (8000, 1000)]
)
def test_signature_agreement_estimates_jaccard_regardless_of_empty_bins(common, own):
    minhash = BandedMinHash(0.8, 1e-5)
    rng = np.random.default_rng(0)
    pairs = (overlapping_sets(rng, common, own) for _ in range(100))
    agreement = np.mean(
        [minhash.signature(a) == minhash.signature(b) for a, b in pairs]
    )
    assert agreement == pytest.approx(common / (common + 2 * own), abs=0.015)


@pytest.mark.parametrize(
    ("common", "own", "expected"),
    [(8, 1, 1000), (800, 100, 1000), (0, 1, 0), (20, 500, 0)],
)
def test_sets_at_threshold_share_a_bucket_and_dissimilar_sets_do_not(
    common, own, expected
):
    minhash = BandedMinHash(0.8, 1e-5)
    rng = np.random.default_rng(0)
    pairs = (overlapping_sets(rng, common, own) for _ in range(1000))
    assert (
        sum((minhash.buckets(a) == minhash.buckets(b)).any() for a, b in pairs)
        == expected
    )
