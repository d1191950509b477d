"""Train a classifier on detection scores to predict the service's certainty grade for ungraded detections."""

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    rint,
    when,
)

from songpost.functions.times import utc_date
from songpost.models.holdout import is_held_out
from songpost.operators.relational import deduplicate_latest
from songpost.schemas import DETECTION_KEY, CERTAINTY_GRADES, SCORE_COLUMNS
from songpost.session import cached

# Lower than any valid score, so that the tree can split missing scores into their own branch.
_MISSING_VALUE = -1.0

# Fallback prediction when there are no graded detections to train on.
_DEFAULT_GRADE = "uncertain"


def build_examples(detections: DataFrame) -> DataFrame:
    """Return the latest version of each detection with its `row_role`: `training`, `held_out` or `unlabelled`."""
    is_labelled = col("certainty").isin(*CERTAINTY_GRADES)
    role = when(is_labelled & is_held_out(utc_date("detected_at")), "held_out").when(
        is_labelled, "training"
    )
    scores = (coalesce(name, lit(_MISSING_VALUE)).alias(name) for name in SCORE_COLUMNS)
    latest = deduplicate_latest(detections, DETECTION_KEY, ["ingested_at"])
    return latest.select(
        *DETECTION_KEY,
        role.otherwise("unlabelled").alias("row_role"),
        "certainty",
        *scores
    )


def _feature_vector() -> Column:
    return array_to_vector(array(*SCORE_COLUMNS)).alias(
        "features", metadata={"ml_attr": {"num_attrs": len(SCORE_COLUMNS)}}
    )


def fit(
    examples: DataFrame, resolution: float
) -> DecisionTreeClassificationModel | None:
    """Fit a decision tree, since grades are thresholds on the scores. Return `None` if there are no training rows.

    All training rows are aggregated into bins of width `resolution`. The tree trains on the count-weighted bins,
    whose number does not grow with the history, instead of scanning every detection once per tree level.
    """
    if resolution:
        examples = examples.withColumns(
            {name: rint(col(name) / resolution) * resolution for name in SCORE_COLUMNS}
        )
    label = (array_position(lit(list(CERTAINTY_GRADES)), col("certainty")) - 1).cast(
        "double"
    )
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(CERTAINTY_GRADES)}}
    bin_counts = (
        examples.filter("row_role = 'training'")
        .groupBy("certainty", *SCORE_COLUMNS)
        .count()
    )
    tree = DecisionTreeClassifier(
        weightCol="count", maxBins=128, seed=0, probabilityCol="", rawPredictionCol=""
    )
    with cached(
        bin_counts.select(
            _feature_vector(), label.alias("label", metadata=label_metadata), "count"
        )
    ) as training:
        return None if training.isEmpty() else tree.fit(training)


def predict(
    model: DecisionTreeClassificationModel | None, examples: DataFrame
) -> DataFrame:
    """Return the `predicted_certainty` of every detection outside the training set."""
    rows = examples.filter("row_role != 'training'")
    grade = lit(_DEFAULT_GRADE)
    if model is not None:
        rows = model.transform(rows.select("*", _feature_vector()))
        grade = get(lit(list(CERTAINTY_GRADES)), col("prediction").cast("int"))
    return rows.select(
        *DETECTION_KEY, "row_role", "certainty", grade.alias("predicted_certainty")
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute the held-out `accuracy` and the majority-class `baseline_accuracy`."""
    per_grade = (
        predictions.filter("row_role = 'held_out'")
        .groupBy("certainty")
        .agg(
            count("*").alias("rows"),
            count_if(expr("predicted_certainty = certainty")).alias("right"),
        )
    )
    return per_grade.agg(
        F.sum("rows").alias("held_out_rows"),
        (F.sum("right") / F.sum("rows")).alias("accuracy"),
        (F.max("rows") / F.sum("rows")).alias("baseline_accuracy"),
    )
