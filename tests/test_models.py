"""Validate models against their optimality conditions, or against a baseline on held-out data."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from songpost.jobs import models
from songpost.models import daily_activity, poisson
from songpost.plans.activity_sql import LOCAL_HOURS
from songpost.plans.environment import count_trend_fit
from songpost.plans.shared_sql import DETECTION_DATE, LATEST_DETECTIONS, SENSOR_DAYS
from songpost.schemas import CERTAINTY_GRADES
from songpost.sources.versions import read_published
from tests.builders import ago, at, detection, reading, records, values, write_inputs
from tests.compare import assert_tables_equal, run_sql

DAILY_COUNTS_SQL = f"""
SELECT station_id, activity_date, avg_temp_f, count(detection_id) AS detection_count
FROM ({SENSOR_DAYS})
LEFT JOIN (SELECT *, {DETECTION_DATE} AS activity_date FROM detections) USING (station_id, activity_date)
GROUP BY ALL
"""


def read_rows(input_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{table}.parquet").to_pylist()


@pytest.mark.parametrize("slope", [0.0, 0.03, -4.0, 9.0])
def test_poisson_fit_recovers_exact_coefficients(slope):
    x = np.array([59.0, 60.0, 60.5, 61.0])
    assert poisson.fit(x, np.exp(2 + slope * (x - 60))) == pytest.approx(
        (2 - 60 * slope, slope), abs=1e-8
    )


def test_count_trend_fit_maximises_likelihood(spark, tables):
    stations = run_sql(
        f"""
        SELECT station_id, list(avg_temp_f) AS x, list(detection_count) AS y FROM ({DAILY_COUNTS_SQL}) GROUP BY 1
        HAVING count(*) > 2
           AND max(avg_temp_f) FILTER (detection_count > 0) - min(avg_temp_f) FILTER (detection_count > 0) > 1
        ORDER BY 1
        """,
        tables,
    ).to_pylist()
    fits = count_trend_fit(spark, tables)
    assert stations
    for station, (*counts, intercept, slope) in zip(
        stations, values(fits, *fits.columns), strict=True
    ):
        x = np.array(station["x"])
        y = np.array(station["y"])
        assert counts == [station["station_id"], len(y), y.sum()]
        design = np.stack([np.ones_like(x), x])
        fitted = np.exp(intercept + slope * x)
        newton_step = np.linalg.solve(design * fitted @ design.T, design @ (y - fitted))
        assert np.abs(newton_step).max() < 1e-8


def test_assigns_each_species_to_nearest_of_four_centroids(
    spark, tables, out, settings
):
    hours = run_sql(
        f"SELECT species_id, local_hour FROM ({LOCAL_HOURS})", tables
    ).to_pandas()
    counts = (
        hours.value_counts()
        .unstack(fill_value=0)
        .reindex(columns=range(24), fill_value=0)
    )
    counts = counts[counts.sum(axis=1) >= 20].sort_index()
    profiles = counts.to_numpy() / counts.to_numpy().sum(axis=1, keepdims=True)

    result = models.activity_profile_clusters(spark, tables, out)
    ids, totals, clusters, distances = map(
        np.array, zip(*values(result, *result.columns))
    )
    assert list(ids) == list(counts.index) and list(totals) == list(counts.sum(axis=1))
    centroids = np.array(
        [profiles[clusters == cluster_no].mean(axis=0) for cluster_no in range(4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(centroid_distances.min(axis=1))
    published = values(
        read_published(spark, f"{out}/rhythm_clusters", "mean_profiles"),
        "cluster_no",
        "mean_profile",
    )
    assert np.array([centroid for _, centroid in published]) == pytest.approx(centroids)

    settings({"spark.sql.shuffle.partitions": "3"})
    assert_tables_equal(models.activity_profile_clusters(spark, tables), result)


@pytest.mark.parametrize("rhythms", [1, 2, 4])
def test_cluster_count_is_limited_by_distinct_profiles(spark, tmp_path, rhythms):
    rows = [
        detection(str(species), ago(hours=species % rhythms))
        for species in range(5)
        for _ in range(20)
    ]
    clusters = models.activity_profile_clusters(
        spark, write_inputs(tmp_path, detections=rows)
    )
    assert set(values(clusters, "cluster_no", "distance")) == {
        (cluster_no, 0) for cluster_no in range(rhythms)
    }


def test_activity_model_beats_station_mean_on_held_out_days(
    spark, tables, sample_tables, tmp_path, out
):
    predictions = models.activity_weather_model(spark, tables, out)
    expected_sql = f"""
    WITH days AS (SELECT *, if(day(activity_date) % 5 = 0, NULL, detection_count) AS known FROM ({DAILY_COUNTS_SQL}))
    SELECT station_id, activity_date, detection_count,
           coalesce(avg(known) OVER (PARTITION BY station_id), avg(known) OVER ()) AS baseline
    FROM days QUALIFY known IS NULL
    """
    assert_tables_equal(predictions.drop("predicted"), run_sql(expected_sql, tables))

    actual, baseline, predicted = map(
        np.array, zip(*values(predictions, "detection_count", "baseline", "predicted"))
    )
    errors = {
        "model_error": ((predicted - actual) ** 2).sum(),
        "baseline_error": ((baseline - actual) ** 2).sum(),
    }
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    # Weather in odd_tables is random, so it has no predictive signal.
    assert (
        tables != sample_tables
        or errors["model_error"] <= 0.95 * errors["baseline_error"]
    )
    (metrics,) = records(read_published(spark, f"{out}/activity_model", "evaluation"))
    assert metrics == pytest.approx({"held_out_days": len(actual), **errors})

    training_rows = [
        row for row in read_rows(tables, "detections") if row["detected_at"].day % 5
    ]
    train_only_dir = write_inputs(
        tmp_path,
        detections=training_rows,
        sensor_readings=read_rows(tables, "sensor_readings"),
    )
    train_only_predictions = models.activity_weather_model(spark, train_only_dir)
    assert_tables_equal(
        train_only_predictions.drop("detection_count"),
        predictions.drop("detection_count"),
    )


def test_activity_model_is_robust_to_duplicate_spike(spark, sample_tables, tmp_path):
    peak_sql = f"FROM ({DAILY_COUNTS_SQL}) WHERE day(activity_date) % 5 > 0 ORDER BY detection_count DESC, 1, 2 LIMIT 1"
    (day,) = run_sql(peak_sql, sample_tables).to_pylist()
    duplicate = detection(
        time=at(f"{day['activity_date']}T06:00"), station_id=day["station_id"]
    )
    detections = read_rows(sample_tables, "detections")
    readings = read_rows(sample_tables, "sensor_readings")
    input_dir = write_inputs(
        tmp_path,
        detections=detections + [duplicate] * (len(detections) // 2),
        sensor_readings=readings,
    )

    errors = daily_activity.evaluate(
        models.activity_weather_model(spark, input_dir)
    ).first()
    assert errors.model_error <= 0.95 * errors.baseline_error


def test_activity_model_handles_single_training_day_and_unseen_station(spark, tmp_path):
    training_time = at("2025-05-09T12:00")
    held_out_time = at("2025-05-10T12:00")
    readings = [
        reading(training_time),
        reading(held_out_time, 1e300),
        reading(held_out_time, station_id=2),
    ]
    input_dir = write_inputs(
        tmp_path,
        sensor_readings=readings,
        detections=[detection(time=training_time)] * 3,
    )
    predictions = models.activity_weather_model(spark, input_dir)
    assert (
        values(predictions, "baseline", "predicted")
        == [(3, pytest.approx(3, rel=0.05))] * 2
    )


def test_certainty_model_classifies_held_out_and_unlabelled_rows(
    spark, tables, sample_tables, out
):
    predictions = models.certainty_model(spark, tables, out)
    expected_sql = f"""
    SELECT station_id, detection_id, if(certainty IN {CERTAINTY_GRADES}, 'held_out', 'unlabelled') AS row_role, certainty
    FROM ({LATEST_DETECTIONS}) WHERE row_role = 'unlabelled' OR day({DETECTION_DATE}) % 5 = 0
    """
    assert_tables_equal(
        predictions.drop("predicted_certainty"), run_sql(expected_sql, tables)
    )
    assert set(values(predictions, "predicted_certainty")) <= set(CERTAINTY_GRADES)

    held_out = predictions.where("row_role = 'held_out'")
    actual, predicted = map(
        np.array, zip(*values(held_out, "certainty", "predicted_certainty"))
    )
    accuracy = (actual == predicted).mean()
    baseline = max((actual == grade).mean() for grade in CERTAINTY_GRADES)
    (metrics,) = records(read_published(spark, f"{out}/certainty_model", "evaluation"))
    assert metrics == pytest.approx(
        {
            "held_out_rows": len(actual),
            "accuracy": accuracy,
            "baseline_accuracy": baseline,
        }
    )
    # Grades in odd_tables are random, so the model cannot learn to predict them.
    assert tables != sample_tables or accuracy >= baseline + 0.25


def test_certainty_model_finds_decision_boundary_at_requested_resolution(
    spark, tmp_path
):
    grades = {0.5004: "unlikely", 0.5016: "uncertain"}
    rows = [
        detection(time=ago(days=1), score=score, certainty=grade)
        for score, grade in grades.items()
    ]
    rows += [
        detection(detection_id=str(score), score=score) for score in (0.5008, 0.5012)
    ]
    predictions = models.certainty_model(
        spark, write_inputs(tmp_path, detections=rows), resolution=0
    )
    predicted_grades = values(predictions, "detection_id", "predicted_certainty")
    assert predicted_grades == [("0.5008", "unlikely"), ("0.5012", "uncertain")]


def test_presence_model_scores_unseen_station_species_pairs(spark, tmp_path, out):
    rows = [
        detection("common", ago(weeks=week), station_id=station)
        for week in range(30)
        for station in (1, 2)
    ]
    job_output = models.seasonal_presence_model(
        spark, write_inputs(tmp_path, detections=[*rows, detection("rare")]), out
    )
    assert job_output.where("station_id = 2 AND species_id = 'rare'").isEmpty()

    pairs = [(1, "common"), (1, "rare"), (99, "rare"), (2, "rare"), (2, "unheard")]
    predictions = models.predict_presence_probabilities(
        spark.createDataFrame(pairs, "station_id long, species_id string"), out
    )
    means = (
        predictions.toArrow()
        .to_pandas()
        .groupby(["station_id", "species_id"])
        .probability.mean()
    )
    assert predictions.count() == 52 * len(pairs) and means[pairs[-1]] == 0
    assert all(
        means[more_likely] > means[less_likely]
        for more_likely, less_likely in zip(pairs, pairs[1:])
    )
    assert_tables_equal(
        *(df.where("station_id = 1") for df in (predictions, job_output))
    )


def test_presence_model_beats_station_frequency_baseline_on_held_out_weeks(
    spark, sample_tables, tmp_path
):
    detections = pq.read_table(f"{sample_tables}/detections.parquet")
    pdf = detections.select(["station_id", "species_id", "detected_at"]).to_pandas()
    pdf = pdf.assign(
        year=pdf.detected_at.dt.year,
        week_no=((pdf.detected_at.dt.dayofyear - 1) // 7).clip(upper=51),
    )
    is_held_out = pdf.week_no % 5 == 2
    pq.write_table(
        detections.filter((~is_held_out).to_list()), tmp_path / "detections.parquet"
    )
    input_dir = write_inputs(
        tmp_path, station_overviews=read_rows(sample_tables, "station_overviews")
    )
    predictions = models.seasonal_presence_model(spark, input_dir).toArrow().to_pandas()

    pair_key = ["station_id", "species_id"]
    week_key = ["station_id", "year", "week_no"]
    train, test = (
        pdf[mask].dropna()[[*week_key, "species_id"]].drop_duplicates()
        for mask in (~is_held_out, is_held_out)
    )
    baseline = (
        train.groupby(pair_key).size()
        / train[week_key].drop_duplicates().groupby("station_id").size()
    )
    test_weeks = test[week_key].drop_duplicates()

    def squared_error(probabilities) -> float:
        scored = (
            test_weeks.merge(probabilities)
            .merge(test.assign(heard=1), how="outer")
            .fillna({"probability": 0, "heard": 0})
        )
        return ((scored.probability - scored.heard) ** 2).sum()

    assert squared_error(predictions) < 0.97 * squared_error(
        baseline.rename("probability").reset_index()
    )
