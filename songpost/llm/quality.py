"""A document quality filter trained on pairwise preferences.

In the Bradley-Terry model, the probability that one document is preferred to another is the logistic function of
their difference in strength. Strength is a weighted sum of features of the whole text, so the weights are fitted by
minimising the logistic loss on feature differences. Strengths only define a ranking; a quantile over the whole corpus
sets the cutoff between accepted and rejected documents.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    exp,
    floor,
    lit,
    xxhash64,
)

from songpost.llm.batches import make_text_udf
from songpost.llm.quality_features import (
    FEATURE_COUNT,
    strength_range,
    extract_text_features,
)
from songpost.llm.tables import broadcast_if_small, configure_session, pack, unpack
from songpost.operators.relational import join_lookup
from songpost.session import checkpoint

# Number of equal-width bins over the possible strength range. Quantiles are accurate to one bin.
STRENGTH_STEPS = 2**16

_DOCUMENTS_PER_FETCH = 2000
_MAX_CG_ITERATIONS = 50
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Ranker:
    weights: np.ndarray

    def strength(self, text: Column | str) -> Column:
        """Compute the strength of `text`; higher is better. Null texts and texts without words have strength 0."""
        weights = self.weights
        return make_text_udf(
            lambda texts: [
                (row * weights).sum() for row in extract_text_features(texts)
            ],
            "double",
        )(text)

    @property
    def step(self) -> float:
        return max(strength_range(self.weights), 1.0) / STRENGTH_STEPS


@dataclass(frozen=True)
class Ranking:
    """The `strengths` of all rows in a `corpus`, the cutoff (`cut`) and the fraction below it (`rejected_share`)."""

    ranker: Ranker
    corpus: DataFrame
    strengths: DataFrame
    cut: float
    rejected_share: float

    def scores(self, pass_score: float = 0.5) -> DataFrame:
        """Return `doc_id`, `score` and `accepted` for each row.

        Scores increase with strength from 0 to 1 and equal `pass_score` at the cutoff.
        """
        log_odds = col("strength") - self.cut + math.log(pass_score / (1 - pass_score))
        scored = self.strengths.select(
            "doc_id", (1 / (1 + exp(-log_odds))).alias("score")
        )
        return scored.withColumn("accepted", col("score") >= pass_score)

    def kept(self) -> DataFrame:
        """Return the corpus rows at or above the cutoff, without rescoring any text."""
        keys = _row_key()
        rejected = checkpoint(
            self.strengths.filter(col("strength") < self.cut).select(*keys).distinct()
        )
        return unpack(
            join_lookup(
                pack(self.corpus, **keys),
                broadcast_if_small(rejected),
                list(keys),
                "left_anti",
            )
        )

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Filter any DataFrame to the rows at or above the cutoff, scoring its texts directly instead of joining."""
        return unpack(
            pack(docs, strength=self.ranker.strength("text")).filter(
                col("strength") >= self.cut
            )
        )


def preferences_from_labels(
    labels: DataFrame, *, sample_size: int = 8000, pairs_per_doc: int = 16
) -> DataFrame:
    """Build (`better_id`, `worse_id`) pairs from documents with `quality` 1 and 0 respectively.

    Samples at most `sample_size` labelled documents, up to half from each class. Each is paired with at least
    `pairs_per_doc` documents of the other class, if that many exist. Null labels are ignored, and multiple labels
    for one id are resolved by majority vote.
    """
    majority = _get_majority_labels(labels)
    good_ids, bad_ids = (
        majority.filter(condition)
        .orderBy(xxhash64("doc_id"))
        .limit(sample_size // 2)
        .toArrow()["doc_id"]
        .to_numpy()
        for condition in ("good", "NOT good")
    )
    index, offset = np.indices(
        (
            max(len(good_ids), len(bad_ids)),
            min(pairs_per_doc, len(good_ids), len(bad_ids)),
        )
    ).reshape(2, -1)
    pairs = {
        "better_id": good_ids.take(index, mode="wrap"),
        "worse_id": bad_ids.take(index + offset, mode="wrap"),
    }
    return labels.sparkSession.createDataFrame(pa.table(pairs))


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    *,
    max_pairs: int = 100_000,
    max_documents: int = 8000,
    penalty: float = 0.1,
) -> Ranker:
    """Fit a ranker with an L2 `penalty` on at most `max_pairs` preferences covering at most `max_documents` documents.

    Each sampled document uses 8 kB of driver memory. Pairs that reference an id missing from `docs` are ignored, and
    only one text is used per id. With no pairs, all documents get the same strength.
    """
    spark = configure_session(docs)
    id_cols = ("better_id", "worse_id")
    pairs = (
        preferences.select(*id_cols)
        .dropna()
        .orderBy(xxhash64(*id_cols))
        .limit(max_pairs)
        .collect()
    )
    sampled_ids: set[int] = set()
    for pair in pairs:
        if len(sampled_ids) + len(set(pair) - sampled_ids) <= max_documents:
            sampled_ids.update(pair)
    ids_df = broadcast(
        spark.createDataFrame(pa.table({"doc_id": pa.array(sampled_ids, pa.int64())}))
    )
    training_docs = docs.select("doc_id", "text").join(ids_df, "doc_id", "left_semi")
    features = make_text_udf(
        lambda texts: [row.tobytes() for row in extract_text_features(texts)], "binary"
    )("text")
    texts = training_docs.groupBy("doc_id").agg(F.max("text").alias("text"))
    sample = texts.repartition(len(sampled_ids) // _DOCUMENTS_PER_FETCH + 1).select(
        "doc_id", features
    )

    row_index = {doc_id: index for index, doc_id in enumerate(sorted(sampled_ids))}
    found_ids = set()
    matrix = np.zeros((len(row_index), FEATURE_COUNT), np.float32)
    for doc_id, row in sample.toLocalIterator(prefetchPartitions=True):
        matrix[row_index[doc_id]] = np.frombuffer(row, np.float32)
        found_ids.add(doc_id)
    indices = np.array(
        [
            (row_index[a], row_index[b])
            for a, b in pairs
            if a in found_ids and b in found_ids
        ],
        np.int64,
    )
    return Ranker(fit_bradley_terry(matrix, *indices.reshape(-1, 2).T, penalty))


def fit_bradley_terry(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the logistic loss on `features[winners] - features[losers]` with the truncated Newton method.

    Differences are computed on strengths, so feature memory scales with the number of documents rather than pairs.
    """

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        strengths = (features @ weights.astype(features.dtype)).astype(float)
        return strengths[winners] - strengths[losers]

    def sum_feature_diffs(pair_weights: np.ndarray) -> np.ndarray:
        net = np.bincount(winners, pair_weights, len(features)) - np.bincount(
            losers, pair_weights, len(features)
        )
        return net.astype(features.dtype) @ features

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -compute_margins(weights)).sum()
            + penalty / 2 * weights @ weights
        )

    def compute_newton_step(weights: np.ndarray) -> np.ndarray:
        error_prob = np.exp(-np.logaddexp(0, compute_margins(weights)))
        curvature = error_prob * (1 - error_prob)
        gradient = penalty * weights - sum_feature_diffs(error_prob)
        return _conjugate_gradients(
            lambda v: sum_feature_diffs(curvature * compute_margins(v)) + penalty * v,
            gradient,
        )

    weights = np.zeros(features.shape[1])
    while True:
        prev_loss = compute_loss(weights)
        step = compute_newton_step(weights)
        while (new_loss := compute_loss(weights - step)) > prev_loss:
            step /= 2
        weights -= step
        if prev_loss - new_loss <= _TOLERANCE * prev_loss:
            return weights


def rank_corpus(
    docs: DataFrame,
    ranker: Ranker,
    *,
    reject_share: float | None = None,
    labels: DataFrame | None = None,
) -> Ranking:
    """Score all documents and set the cutoff at the `reject_share` quantile of their strengths.

    If `labels` is given instead, use the share that misclassifies the fewest labels, or 0 if either class is missing.
    Documents of equal strength are never split, and are accepted if the quantile falls among them.
    """
    if (reject_share is None) == (labels is None):
        raise ValueError("give either reject_share or labels")
    configure_session(docs)
    key_cols = (column.alias(name) for name, column in _row_key().items())
    strengths = checkpoint(
        docs.select("doc_id", *key_cols, ranker.strength("text").alias("strength"))
    )
    if labels is None:
        histogram = _StrengthDistribution(
            strengths.withColumn("good", lit(None).cast("boolean")), ranker.step
        )
    else:
        histogram = _StrengthDistribution(
            join_lookup(strengths, _get_majority_labels(labels), ["doc_id"]),
            ranker.step,
        )
        reject_share = histogram.share_that_fits_labels()
    return Ranking(ranker, docs, strengths, *histogram.quantile(reject_share))


def rank_by_labels(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Fit both the ranker and the rejection rate from the `labels` of documents in `docs`."""
    labels = checkpoint(
        labels.select("doc_id", "quality").join(
            docs.select("doc_id").distinct(), "doc_id", "semi"
        )
    )
    return rank_corpus(
        docs, fit_ranker(docs, preferences_from_labels(labels)), labels=labels
    )


def _row_key() -> dict[str, Column]:
    """Return a composite join key that distinguishes texts with a duplicate or null id."""
    return {"id_hash": xxhash64("doc_id"), "text_hash": xxhash64("text")}


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve `A @ x = rhs` for a positive definite matrix A, where `matvec(v)` computes `A @ v`."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_MAX_CG_ITERATIONS):
        if (residual_norm_sq := residual @ residual) <= 0.01 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / residual_norm_sq * direction
    return solution


def _get_majority_labels(labels: DataFrame) -> DataFrame:
    means = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("quality").alias("mean"))
    )
    return means.filter("mean != 0.5").select(
        "doc_id", (col("mean") > 0.5).alias("good")
    )


class _StrengthDistribution:
    """A cumulative histogram of strengths, with a candidate cutoff between each pair of adjacent non-empty bins."""

    def __init__(self, strengths: DataFrame, bin_width: float):
        bins = strengths.groupBy(floor(col("strength") / bin_width).alias("step"))
        counts = (
            bins.agg(count("*"), count_if("good"), count_if(~col("good")))
            .toArrow()
            .sort_by("step")
        )
        midpoints = (counts["step"].to_numpy() + 0.5) * bin_width
        padded = np.concatenate(
            [[midpoints.min(initial=0) - 1], midpoints, [midpoints.max(initial=0) + 1]]
        )
        self._cuts = (padded[:-1] + padded[1:]) / 2
        self._gaps = np.diff(padded)
        cumulative_rows, self._good, self._bad = (
            np.cumsum([0, *column.to_pylist()]) for column in counts.columns[1:]
        )
        self._shares = cumulative_rows / max(cumulative_rows[-1], 1)

    def quantile(self, fraction: float) -> tuple[float, float]:
        """Return the highest cutoff with at most `fraction` of the rows below it, and the actual fraction below it."""
        index = max(np.searchsorted(self._shares, fraction, "right") - 1, 0)
        return float(self._cuts[index]), float(self._shares[index])

    def share_that_fits_labels(self) -> float:
        """Return the rejection rate that misclassifies the fewest labels, breaking ties by the widest cutoff margin."""
        if not (self._good[-1] and self._bad[-1]):
            return 0.0
        errors = self._good + self._bad[-1] - self._bad
        return float(self._shares[np.lexsort((-self._gaps, errors))[0]])
