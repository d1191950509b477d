"""Train the models and publish each one with its results."""

import logging

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession

from songpost.models import certainty, daily_activity, presence, rhythms
from songpost.operators.stations import local_tally
from songpost.session import cached, resolve_output_folder
from songpost.sources.inputs import InputTables
from songpost.sources.versions import Release, publish, read_published

log = logging.getLogger(__name__)


def _save_and_reload_model(model: Model | None, release: Release) -> Model | None:
    """Save and reload the model so that scoring uses the published artifact."""
    if model is None:
        return None
    model.save(release.path("model"))
    return type(model).load(release.path("model"))


def _write_evaluation(evaluation: DataFrame, release: Release) -> None:
    log.info(
        "on held-out days: %s", release.write("evaluation", evaluation).first().asDict()
    )


def activity_weather_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model of daily detection counts on weather and season; return predictions for the held-out days."""
    inputs = InputTables(spark, input_dir)
    with (
        cached(
            daily_activity.examples(inputs["sensor_readings"], inputs["detections"])
        ) as examples,
        cached(daily_activity.with_features(examples)) as daily_features,
        publish(
            spark, f"{resolve_output_folder(spark, output_dir)}/activity_model"
        ) as release,
    ):
        model = _save_and_reload_model(daily_activity.fit(daily_features), release)
        predictions = release.write(
            "predictions", daily_activity.predict(model, daily_features)
        )
        _write_evaluation(daily_activity.evaluate(predictions), release)
    return predictions


def certainty_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    resolution: float = 0.01,
) -> DataFrame:
    """Train a certainty classifier on detection scores; predict a grade for each held-out or unlabelled detection.

    Training rounds scores to multiples of `resolution` (0 disables rounding). Prediction uses the raw scores.
    """
    with (
        cached(
            certainty.build_examples(InputTables(spark, input_dir)["detections"])
        ) as examples,
        publish(
            spark, f"{resolve_output_folder(spark, output_dir)}/certainty_model"
        ) as release,
    ):
        model = _save_and_reload_model(certainty.fit(examples, resolution), release)
        predictions = release.write("predictions", certainty.predict(model, examples))
        _write_evaluation(certainty.evaluate(predictions), release)
    return predictions


def activity_profile_clusters(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    clusters: int = 4,
) -> DataFrame:
    """Cluster species by their hourly activity in local time, and publish each cluster's mean profile."""
    inputs = InputTables(spark, input_dir)
    with (
        cached(
            rhythms.build_hourly_profiles(
                local_tally(inputs["detections"], inputs["station_overviews"])
            )
        ) as profiles,
        publish(
            spark, f"{resolve_output_folder(spark, output_dir)}/rhythm_clusters"
        ) as release,
    ):
        clustered_profiles = rhythms.cluster_profiles(profiles, clusters)
        centroids = release.write(
            "mean_profiles", rhythms.mean_profiles(clustered_profiles)
        )
        return release.write(
            "species", rhythms.compute_centroid_distances(clustered_profiles, centroids)
        )


def seasonal_presence_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    min_level: float = 0.05,
) -> DataFrame:
    """Train on all detections and predict weekly species probabilities for stations without a snapshot.

    The output uses the snapshot schema, so `operators.seasons` can build the same heatmap from it. It covers species
    detected at the station, plus those detected in at least a `min_level` fraction of its region's monitored weeks.
    Use `predict_presence_probabilities` to score other station-species pairs with the published model.
    """
    inputs = InputTables(spark, input_dir)
    with (
        cached(presence.sightings(inputs["detections"])) as sightings,
        publish(
            spark, f"{resolve_output_folder(spark, output_dir)}/presence_model"
        ) as release,
    ):
        stations = release.write(
            "stations", presence.stations(inputs["station_overviews"], sightings)
        )
        model = release.write_all(
            records=lambda: presence.records(sightings),
            seasons=lambda: presence.seasons(stations, sightings),
            regional_levels=lambda: presence.regional_levels(stations, sightings),
            names=lambda: presence.names(inputs["detections"]),
        )
        stations_with_snapshot = (
            inputs["species_probabilities"].select("station_id").distinct()
        )
        stations_to_score = stations.join(
            stations_with_snapshot, "station_id", "left_anti"
        )
        pairs = presence.build_candidate_pairs(
            stations_to_score, model["records"], model["regional_levels"], min_level
        )
        return release.write(
            "probabilities", presence.predict(pairs, stations, **model)
        )


def predict_presence_probabilities(pairs: DataFrame, output_dir: str) -> DataFrame:
    """Predict weekly probabilities for (`station_id`, `species_id`) pairs using the model published in `output_dir`."""
    model_tables = ("stations", "records", "seasons", "regional_levels", "names")
    path = f"{output_dir}/presence_model"
    return presence.predict(
        pairs,
        **{
            name: read_published(pairs.sparkSession, path, name)
            for name in model_tables
        },
    )
