"""Hierarchical language identification: predict the language family, then the language within it.

The family is chosen by one-vs-rest linear support vector machines (SVMs). Within that family, a one-vs-one SVM is
trained for each pair of languages, and the language with the most votes is predicted.
Features are hashed byte n-grams (n = 2 to 4) of the lowercased words of the full text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    lit,
    when,
    xxhash64,
)

from songpost.llm.batches import make_text_udf
from songpost.llm.tables import configure_session, pack, unpack

UNDETERMINED = "und"

# Related languages by ISO 639-1 and 639-3 code. Any unlisted language forms its own family.
LANGUAGE_FAMILIES = {
    "baltic": "lt lit lv lav lvs".split(),
    "celtic": "br bre cy cym ga gle gd gla".split(),
    "finnic": "et est ekk fi fin".split(),
    "germanic": "af afr da dan de deu en eng fo fao fy fry is isl lb ltz nb nob nl nld nn nno no nor sv swe".split(),
    "indo-aryan": "bn ben gu guj hi hin mr mar ne nep npi pa pan ur urd".split(),
    "malayo-polynesian": "id ind jv jav ms msa zsm su sun tl tgl".split(),
    "romance": "ca cat es spa fr fra gl glg it ita oc oci pt por ro ron".split(),
    "slavic": "be bel bg bul bs bos cs ces hr hrv mk mkd pl pol ru rus sk slk sl slv sr srp uk ukr".split(),
    "turkic": "az aze azj kk kaz ky kir tk tuk tr tur tt tat uz uzb uzn".split(),
}

_FEATURE_BITS = 14
_LETTERS_ONLY = bytes(
    byte if byte >= 128 or bytes([byte]).isalpha() else 32 for byte in range(256)
)
# Log-odds that a text lying exactly on an SVM's margin is classified correctly.
_LOG_ODDS_AT_MARGIN = 4.0
_MAX_EPOCHS, _TOLERANCE = 30, 0.02

Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Family:
    """One-vs-one classifier for the languages of a family.

    Each row of `duels` is a pair of indices into `languages` and has a column in `weights`. A positive margin is a
    vote for the first language of the pair.
    """

    languages: list[str]
    duels: np.ndarray
    weights: np.ndarray

    def predict(self, indices: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """Return the language with the most votes and its lowest pairwise probability. Break ties by total margin."""
        if len(self.languages) == 1:
            return self.languages[0], 1.0
        margins = np.zeros((len(self.languages),) * 2)
        margins[self.duels[:, 0], self.duels[:, 1]] = values @ self.weights[indices]
        margins -= margins.T.copy()
        best_idx = np.lexsort((-margins.sum(axis=1), -(margins > 0).sum(axis=1)))[0]
        margins[best_idx, best_idx] = np.inf
        return self.languages[best_idx], 1 / (
            1 + np.exp(-_LOG_ODDS_AT_MARGIN * margins[best_idx].min())
        )


@dataclass(frozen=True)
class LanguageModel:
    """Hierarchical language classifier. `weights` has a one-vs-rest column for each entry in `families`."""

    families: list[Family]
    weights: np.ndarray

    def predict(self, text: bytes) -> tuple[str, float]:
        if not text or not self.families:
            return UNDETERMINED, 0.0
        indices, values = _extract_features(text)
        margins = (values @ self.weights[indices]).astype(float)
        language, probability = self.families[margins.argmax()].predict(indices, values)
        return (
            language,
            probability
            / np.exp(_LOG_ODDS_AT_MARGIN / 2 * (margins - margins.max())).sum(),
        )


def train_language_model(
    labelled: DataFrame,
    *,
    sample_size: int = 4000,
    cost: float = 1.0,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    max_languages: int = 500,
) -> LanguageModel:
    """Fit the SVMs on at most `sample_size` distinct texts, sampled evenly across the values of `lang`.

    Rows with a null `lang` or no letters are ignored. A higher `cost` (the SVM's C) fits the sample more closely.
    A label such as `pt-BR` or `dan_Latn` belongs to the family of its primary subtag. More than `max_languages` labels
    raise a ValueError, since each SVM takes 64 kB in every task; increase the limit together with `sample_size`.
    """
    configure_session(labelled)
    examples = _sample_features(
        labelled.select("lang", "text").dropna(), sample_size, max_languages
    )
    family_by_lang = {
        language: name for name, languages in families.items() for language in languages
    }
    langs_by_family: dict[str, list[str]] = {}
    for language in sorted(examples):
        code = language.lower().replace("_", "-").partition("-")[0]
        langs_by_family.setdefault(
            family_by_lang.get(language) or family_by_lang.get(code, code), []
        ).append(language)

    def fit_classifiers(
        label_splits: list[tuple[Sequence[str], Sequence[str]]],
    ) -> np.ndarray:
        weights = np.zeros((2**_FEATURE_BITS, len(label_splits)), np.float32)
        for column, split in enumerate(label_splits):
            weights[:, column] = fit_svm(
                *([e for label in labels for e in examples[label]] for labels in split),
                cost,
            )
        return weights

    def fit_family(languages: list[str]) -> Family:
        pairs = list(combinations(range(len(languages)), 2))
        return Family(
            languages,
            np.array(pairs),
            fit_classifiers([([languages[a]], [languages[b]]) for a, b in pairs]),
        )

    one_vs_rest = [
        (members, sorted(set(examples) - set(members)))
        for members in langs_by_family.values()
    ]
    return LanguageModel(
        [fit_family(members) for members in langs_by_family.values()],
        fit_classifiers(one_vs_rest),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a confidence `score` from 0 to 1, using only `text` and without a shuffle.

    The result is `und` with score 0 if the text is null or has no letters, or if the model had no training data.
    Texts are never truncated. Ties between families or languages are broken by label order.
    """
    configure_session(docs)
    predict_udf = make_text_udf(
        lambda texts: [model.predict(text) for text in texts],
        "lang_pred string, score double",
    )
    packed = pack(docs, prediction=predict_udf(when(_has_letter("text"), col("text"))))
    return unpack(packed.select("row", "prediction.*"), "lang_pred", "score")


def fit_svm(
    positive: list[Features], negative: list[Features], cost: float
) -> np.ndarray:
    """Minimise the squared hinge loss over unit vectors using dual coordinate descent (Hsieh et al., 2008)."""
    examples = [*positive, *((indices, -values) for indices, values in negative)]
    weights = np.zeros(2**_FEATURE_BITS)
    duals = [0.0] * len(examples)
    ridge = 1 / (2 * cost)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(examples)).tolist():
            indices, values = examples[i]
            step = max(
                -duals[i],
                (1 - weights[indices] @ values - ridge * duals[i]) / (1 + ridge),
            )
            if step:
                duals[i] += step
                weights[indices] += step * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights


def _has_letter(text: str) -> Column:
    return col(text).rlike(r"\p{L}")


def _extract_features(text: bytes) -> Features:
    """Return a sparse unit vector: the hashed n-gram indices and the square roots of their relative frequencies."""
    words = (
        text.decode(errors="replace").lower().encode().translate(_LETTERS_ONLY).split()
    )
    ngrams = byte_values = np.frombuffer(
        b" ".join([b"", *words, b" "]), np.uint8
    ).astype(np.uint32)
    counts = np.zeros(2**_FEATURE_BITS, np.int64)
    for length in (2, 3, 4):
        ngrams = ngrams[:-1] << 8 | byte_values[length - 1 :]
        np.add.at(counts, ngrams * 0x9E3779B1 >> (32 - _FEATURE_BITS), 1)
    indices = np.flatnonzero(counts > 0)
    counts = counts[indices]
    return indices.astype(np.int16), np.sqrt(counts / counts.sum(), dtype=np.float32)


def _sample_features(
    labelled: DataFrame, sample_size: int, max_languages: int
) -> dict[str, list[Features]]:
    """Return sampled features by language. Sampling is by text hash, so partitioning and duplicates have no effect."""
    labelled = labelled.filter(_has_letter("text"))
    counts = dict(
        labelled.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    if not counts:
        return {}
    count_by_lang = create_map(
        *(lit(value) for entry in counts.items() for value in entry)
    )
    # Approximate rank of the text in a random ordering of its language. Sample the lowest ranks of every language.
    rank = (xxhash64("text") / 2.0**64 + 0.5) * count_by_lang[col("lang")]
    sampled_df = labelled.filter(rank < sample_size / len(counts)).distinct()
    features_udf = make_text_udf(
        lambda texts: list(map(_extract_features, texts)),
        "cells array<short>, values array<float>",
    )
    features_df = sampled_df.select(
        rank.alias("place"), "lang", features_udf("text").alias("features")
    )
    sample = (
        features_df.orderBy("place", "lang")
        .limit(sample_size)
        .select("lang", "features.*")
        .toArrow()
    )
    examples: dict[str, list[Features]] = {}
    for language, indices, values in zip(*sample.columns):
        examples.setdefault(language.as_py(), []).append(
            (indices.values.to_numpy(), values.values.to_numpy())
        )
    return examples
