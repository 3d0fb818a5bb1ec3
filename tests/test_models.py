"""Check model accuracy on held-out data and guard against data leakage."""

import json
import math
import random
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import functions as F

from airwarden.models import faults, forecasts, imputation, zones
from airwarden.models.unusual_days import rank_anomalous_days
from airwarden.plans import learning
from airwarden.sources.archive import Archive
from airwarden.sources.files import materialize
from airwarden.tables.adaptive_limits import AdaptiveLimits
from tests.awkward import make_edge_case_tables
from tests.support import (
    START_SECONDS,
    assert_same_rows,
    at,
    make_dataframe,
    message,
    reading,
    collect_sorted_rows,
    write_archive,
)

HOUR = 3600


@pytest.fixture
def sample(spark, test_data):
    return Archive(spark, str(test_data / "sf0.01"))


def compute_roc_auc(labeled_scores):
    positives, negatives = (
        np.array([score for label, score in labeled_scores if label is target])
        for target in (True, False)
    )
    assert min(len(positives), len(negatives)) >= 30
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def perturb_future_readings(readings, cutoff):
    """Add 9 degrees to the temperature of readings at or after ``cutoff``."""
    return readings.withColumn(
        "temperature",
        F.col("temperature") + F.when(F.col("event_ts") >= cutoff, 9).otherwise(0),
    )


def test_classifier_detects_faults_without_holdout_label_leakage(
    spark, test_data, tmp_path
):
    archive = Archive(spark, str(test_data / "sf0.1"))
    scored = learning.faulty_sensor_classifier(spark, archive.folder, str(tmp_path))
    assert (
        compute_roc_auc(
            collect_sorted_rows(scored.where("held_out"), "label", "fault_score")
        )
        >= 0.75
    )
    assert faults.compute_holdout_auc(scored) >= 0.75

    features = materialize(
        faults.extract_fault_features(*archive.tables("readings", "sensors"))
    )
    flipped_labels = archive.read("inspections").withColumn(
        "faulty", F.col("faulty") != (F.col("sensor_id") % 4 == 0)
    )
    saved_model = RandomForestClassificationModel.load(str(tmp_path / "model"))
    for model in (
        saved_model,
        faults.train(faults.with_labels(features, flipped_labels)),
    ):
        rescored = collect_sorted_rows(
            faults.score(model, features), "sensor_id", "fault_score"
        )
        assert_same_rows(
            rescored, collect_sorted_rows(scored, "sensor_id", "fault_score")
        )


def test_latest_label_is_used_and_single_class_training_gives_neutral_scores(spark):
    sensors = make_dataframe(
        spark, "sensors", [(sensor, 1, 0, None, None) for sensor in (1, 2, 4)]
    )
    inspections = [
        (1, 1, at(0), False),
        (2, 1, at(0), True),
        (3, 1, at(9), None),
        (4, 4, at(0), False),
    ]
    features = faults.extract_fault_features(
        make_dataframe(spark, "readings", [reading(1, 1, 0)]), sensors
    )
    examples = faults.with_labels(
        features, make_dataframe(spark, "inspections", inspections)
    )
    scored = faults.score(faults.train(examples), examples)
    assert collect_sorted_rows(
        scored, "sensor_id", "label", "held_out", "fault_score"
    ) == [
        (1, True, False, 0.5),
        (2, None, False, 0.5),
        (4, False, True, 0.5),
    ]


def test_forecasts_beat_last_value_baseline_without_target_leakage(sample):
    readings, sensors = sample.tables("readings", "sensors")
    results = collect_sorted_rows(forecasts.forecast_temperatures(readings, sensors))
    eval_rows = [row[2:] for row in results if row[3] is not None]
    assert len(eval_rows) >= 300
    assert fmean(
        abs(forecast - actual) for _, actual, forecast in eval_rows
    ) <= 0.95 * fmean(abs(previous - actual) for previous, actual, _ in eval_rows)
    noon = sorted({row[1] for row in results})[12]
    perturbed_results = collect_sorted_rows(
        forecasts.forecast_temperatures(
            perturb_future_readings(readings, noon), sensors
        )
    )
    assert [row[4] for row in perturbed_results if row[1] <= noon] == [
        row[4] for row in results if row[1] <= noon
    ]


@pytest.mark.parametrize(
    ("query", "column", "low", "high"),
    [
        (learning.faulty_sensor_classifier, "fault_score", 0, 1),
        (learning.temperature_forecast, "forecast", -(2**32), 2**32),
        (learning.breach_early_warning, "risk", 0, 1),
        (learning.humidity_imputation, "estimate", 0, 100),
        (learning.climate_zones, "zone_no", 1, 4),
    ],
)
def test_predictions_are_in_range_on_edge_case_data(
    spark, as_if_huge, tmp_path, query, column, low, high
):
    """Keep only two arrival days so that the last day has readings to predict."""
    tables = make_edge_case_tables()
    tables["readings"] = [row for row in tables["readings"] if row[-1] < at(48 * HOUR)]
    values = collect_sorted_rows(query(spark, write_archive(tmp_path, tables)), column)
    assert values and all(low <= value <= high for (value,) in values)


@pytest.mark.parametrize(
    "temperatures", [(30, 31), (30, 31, 45), (30, 30, 45, 45, 20, 20)]
)
def test_forecasts_handle_small_training_sets(spark, temperatures):
    rows = [
        reading(hour, 1, hour * HOUR, value, None)
        for hour, value in enumerate(temperatures)
    ]
    readings = make_dataframe(
        spark, "readings", [*rows, reading(99, 1, 30 * HOUR, 35, None)]
    )
    sensors = make_dataframe(spark, "sensors", [(1, 7, 0, None, None)])
    ((forecast,),) = collect_sorted_rows(
        forecasts.forecast_temperatures(readings, sensors), "forecast"
    )
    ((risk,),) = collect_sorted_rows(forecasts.breach_risks(readings), "risk")
    assert 15 <= forecast <= 55 and 0 <= risk <= 1


def test_forecast_falls_back_to_last_value_without_earlier_days(spark):
    rows = [
        reading(1, 1, 0, 30),
        reading(2, 1, 5, 34),
        reading(3, 1, HOUR, 36),
        reading(4, 1, 23 * HOUR, 31),
    ]
    sensors = make_dataframe(spark, "sensors", [(1, 7, 0, None, None)])
    result = forecasts.forecast_temperatures(
        make_dataframe(spark, "readings", rows), sensors
    )
    assert collect_sorted_rows(result) == [
        (7, at(HOUR), 30, 36, 30),
        (7, at(2 * HOUR), 36, None, 36),
    ]


def test_breach_risks_meet_auc_threshold_without_future_leakage(sample):
    readings = sample.read("readings")
    results = collect_sorted_rows(forecasts.breach_risks(readings))
    assert compute_roc_auc([row[2:] for row in results]) >= 0.75
    noon = sorted({row[1] for row in results})[12]
    perturbed_results = collect_sorted_rows(
        forecasts.breach_risks(perturb_future_readings(readings, noon))
    )
    assert_same_rows(
        *(
            [(*row[:2], row[3]) for row in rows if row[1] < noon]
            for rows in (perturbed_results, results)
        )
    )


def test_imputation_beats_sensor_mean_without_leaking_masked_values(sample):
    readings = sample.read("readings")
    results = collect_sorted_rows(imputation.impute_humidity(readings, hide_every=20))
    masked_rows = [row[2:] for row in results if row[2] is not None]
    assert len(masked_rows) >= 500
    assert fmean(
        abs(estimate - actual) for actual, _, estimate in masked_rows
    ) <= 0.6 * fmean(abs(baseline - actual) for actual, baseline, _ in masked_rows)
    perturbed_readings = readings.withColumn(
        "humidity",
        F.when(F.col("reading_id") % 20 != 0, F.col("humidity")).otherwise(5),
    )
    estimates = collect_sorted_rows(
        imputation.impute_humidity(perturbed_readings, hide_every=20),
        "reading_id",
        "estimate",
    )
    assert estimates == [(row[0], row[4]) for row in results]


def test_imputation_skips_error_values_and_falls_back_to_global_mean(spark, as_if_huge):
    rows = [
        reading(n, 1, time, 35, value)
        for n, time, value in [(1, 0, 40), (2, 10, None), (3, 20, 255), (4, 40, 65)]
    ]
    rows += [
        reading(5, 2, 0, 35, None),
        *(reading(reading_id, 1, 50, 35, None) for reading_id in range(6, 60)),
        rows[0],
    ]
    results = collect_sorted_rows(
        imputation.impute_humidity(make_dataframe(spark, "readings", rows)),
        "reading_id",
        "baseline",
        "estimate",
    )
    assert results == [
        (2, 120, 46.25),
        (5, 120, 100),
        *((reading_id, 120, 65) for reading_id in range(6, 60)),
    ]


def assert_zones_converged(rows):
    points = np.array([row[1:3] for row in rows], dtype=float)
    centroids = sorted({row[3:] for row in rows})
    assert [zone for zone, _, _ in centroids] == list(
        range(1, min(4, len(np.unique(points, axis=0))) + 1)
    )
    assert centroids == sorted(centroids, key=lambda centroid: centroid[:0:-1])
    assignments = np.array([row[3] - 1 for row in rows])
    for zone, *centroid in centroids:
        assert points[assignments == zone - 1].mean(axis=0) == pytest.approx(centroid)
    squared_distances = ((points[:, None] - np.array(centroids)[:, 1:]) ** 2).sum(
        axis=2
    )
    assert squared_distances[np.arange(len(rows)), assignments] == pytest.approx(
        squared_distances.min(axis=1)
    )
    by_humidity = points[np.argsort(points[:, 1], kind="stable")]
    quartile_ids = 4 * np.arange(len(rows)) // len(rows)
    quartiles = [
        by_humidity[quartile_ids == quartile_id] for quartile_id in set(quartile_ids)
    ]
    assert (
        squared_distances.min(axis=1).sum()
        <= sum(((group - group.mean(axis=0)) ** 2).sum() for group in quartiles) + 1e-9
    )


def test_zones_converge_on_sample_data(sample):
    assert_zones_converged(
        collect_sorted_rows(zones.cluster_climate_zones(sample.read("readings")))
    )


@pytest.mark.parametrize(
    "points",
    [
        [(30, 50)] * 5,
        [(30, 50), (31, 50)],
        [(30, 50)] * 40 + [(31, 50), (30, 52), (-999, 255)],
    ],
)
def test_zones_converge_with_few_distinct_points(spark, as_if_huge, points):
    readings = make_dataframe(
        spark,
        "readings",
        [reading(n, n, None, *point) for n, point in enumerate(points)],
    )
    assert_zones_converged(collect_sorted_rows(zones.cluster_climate_zones(readings)))


def simulate_daily_cycle(hour, rng):
    return round(32 + 4 * math.sin(2 * math.pi * hour / 24) + rng.gauss(0, 0.5))


def test_inverted_daily_cycle_ranks_as_most_anomalous(spark):
    rng, rows = random.Random(3), []
    for sensor in range(16):
        for hour in range(6 * 24):
            temperature = simulate_daily_cycle(
                hour + 12 * (sensor // 2 == 5 and hour // 24 == 3), rng
            )
            temperature += 15 * (sensor // 2 == 6 and hour // 24 == 1)
            rows.append(reading(len(rows), sensor, hour * HOUR, temperature))
    sensors = make_dataframe(
        spark, "sensors", [(sensor, sensor // 2, 0, None, None) for sensor in range(16)]
    )
    ranked = collect_sorted_rows(
        rank_anomalous_days(make_dataframe(spark, "readings", rows), sensors),
        "rank",
        "building_id",
        "event_date",
    )
    assert ranked[0] == (1, 5, at(72 * HOUR).date())
    assert len(ranked) == 8 * 6 - 1


def test_adaptive_limits_track_seasonality_and_drift_but_flag_spike(spark, tmp_path):
    rng, spike_hour = random.Random(4), 4 * 24 + 18
    limits = AdaptiveLimits(spark, str(tmp_path))
    for day in range(5):
        rows = []
        for hour in range(24 * day, 24 * day + 24):
            temperature = (
                simulate_daily_cycle(hour, rng) + hour / 60 + 7 * (hour == spike_hour)
            )
            payload = {
                "id": 1,
                "timestamp": START_SECONDS + hour * HOUR,
                "temperature": temperature,
                "humidity": 50,
            }
            rows.append(message(hour, json.dumps(payload), sent=hour * HOUR))
        limits.apply(
            limits.readings_of(make_dataframe(spark, "sensor_messages", rows * 2)), day
        )
    ((event_ts, metric, measure),) = collect_sorted_rows(
        limits.read(), "event_ts", "metric", "measure"
    )
    assert (event_ts, metric) == (at(spike_hour * HOUR), "temperature")
    assert measure < 40
