"""Check queries that cannot be expressed in SQL against brute-force Python implementations."""

import itertools
import math
import random
from collections import defaultdict
from fractions import Fraction
from statistics import fmean

import numpy as np
import pytest

from airwarden.analytics import baselines, notifications, signals
from airwarden.operators.graphs import connected_components
from airwarden.plans import breaches as breach_queries
from airwarden.plans import sensors as sensor_queries
from airwarden.session import overridden
from tests.support import (
    assert_same_rows,
    make_dataframe,
    reading,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(params=["awkward and cut", "sample"])
def archive(request, awkward_archive, test_data):
    if request.param == "sample":
        return str(test_data / "sf0.001")
    request.getfixturevalue("as_if_huge")
    return awkward_archive


def find_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return list(
        {id(members): members for members in component_by_node.values()}.values()
    )


def test_incident_clusters_match_brute_force(spark, archive):
    sql = """
        SELECT DISTINCT reading_id, building_id, event_ts, floor_no, sensor_id
        FROM readings JOIN sensors USING (sensor_id)
        WHERE (temperature > 40 OR humidity < 20 OR humidity > 80)
            AND event_ts IS NOT NULL AND building_id IS NOT NULL AND floor_no IS NOT NULL"""
    breaches = collect_sorted_rows(run_sql(archive, sql))
    edges = [
        (a, b)
        for a, b in itertools.combinations(breaches, 2)
        if a[1] == b[1]
        and abs((a[2] - b[2]).total_seconds()) <= 1200
        and abs(a[3] - b[3]) <= 1
    ]
    expected = []
    for members in find_connected_components(breaches, edges):
        ids, buildings, times, floors, sensors = zip(*members, strict=True)
        bounds = min(times), max(times), min(floors), max(floors)
        expected.append((min(ids), buildings[0], *bounds, len(ids), len(set(sensors))))
    assert_same_rows(
        collect_sorted_rows(breach_queries.incident_clusters(spark, archive)), expected
    )


def test_connected_components_on_long_chain_with_shuffled_node_ids(spark, as_if_huge):
    node_ids = random.Random(1).sample(range(10_000), 700)
    edges = [
        (0, position, a, b)
        for position, (a, b) in enumerate(itertools.pairwise(node_ids))
        if position != 400
    ]
    result = connected_components(
        spark.createDataFrame(edges, "region long, position long, a long, b long")
    )
    components = find_connected_components(node_ids, [edge[2:] for edge in edges])
    assert collect_sorted_rows(result) == sorted(
        (node, min(members)) for members in components for node in members
    )


def sigma_clip(values):
    retained, iterations = values, 0
    while True:
        mean = Fraction(sum(retained), len(retained))
        variance = sum((value - mean) ** 2 for value in retained) / len(retained)
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(retained):
            return (
                float(mean),
                math.sqrt(variance),
                min(retained),
                max(retained),
                len(retained),
                len(values) - len(retained),
                iterations,
            )
        retained, iterations = inliers, iterations + 1


def test_clipped_baselines_match_brute_force(spark, archive):
    values = defaultdict(list)
    distinct_readings = run_sql(
        archive,
        "SELECT DISTINCT reading_id, sensor_id, temperature, humidity FROM readings",
    )
    for _, sensor, *measures in collect_sorted_rows(distinct_readings):
        for metric, value in zip(("temperature", "humidity"), measures, strict=True):
            if sensor is not None and value is not None:
                values[sensor, metric].append(value)
    expected = [(*key, *sigma_clip(series)) for key, series in values.items()]
    assert_same_rows(
        collect_sorted_rows(sensor_queries.clipped_baselines(spark, archive)), expected
    )


def test_clipping_keeps_values_at_exactly_three_sigma_and_has_no_iteration_limit(
    spark, as_if_huge
):
    series = {
        1: [0] * 9 + [10],
        2: [0] * 10 + [10],
        3: [0] * 30 + [5**power for power in range(13)],
    }
    series[4] = [*range(60), 900, -90_000, 2**31 - 1]
    pairs = [(sensor, value) for sensor, values in series.items() for value in values]
    readings = make_dataframe(
        spark,
        "readings",
        [reading(n, sensor, 0, value, None) for n, (sensor, value) in enumerate(pairs)],
    )
    expected = [
        (sensor, "temperature", *sigma_clip(values))
        for sensor, values in series.items()
    ]
    assert [row[-1] for row in expected] == [0, 1, 13, 3]
    assert_same_rows(
        collect_sorted_rows(baselines.clipped_baselines(readings)), expected
    )


def test_sensor_offsets_match_regularized_least_squares(spark, archive):
    sql = """
        SELECT building_id, sensor_id, date_trunc('hour', event_ts) AS hour_start, avg(temperature) AS mean
        FROM (SELECT DISTINCT * FROM readings) JOIN sensors USING (sensor_id)
        WHERE building_id IS NOT NULL AND event_ts IS NOT NULL AND temperature IS NOT NULL GROUP BY 1, 2, 3
        QUALIFY count(*) OVER (PARTITION BY building_id, hour_start) >= 2"""
    expected = []
    for building, rows in itertools.groupby(
        collect_sorted_rows(run_sql(archive, sql)), key=lambda row: row[0]
    ):
        _, sensors, hours, means = zip(*rows, strict=True)
        (ids, sensor_idx), (_, hour_idx) = np.unique(
            sensors, return_inverse=True
        ), np.unique(hours, return_inverse=True)
        design_matrix = np.hstack(
            [np.eye(len(ids))[sensor_idx], np.eye(hour_idx.max() + 1)[hour_idx]]
        )
        penalty = np.eye(len(ids), design_matrix.shape[1])
        solution, *_ = np.linalg.lstsq(
            np.vstack([design_matrix, penalty]),
            np.append(means, np.zeros(len(ids))),
            rcond=None,
        )
        for index, offset in enumerate(solution[: len(ids)].tolist()):
            sensor_means = np.array(means)[sensor_idx == index].tolist()
            expected.append(
                (
                    int(ids[index]),
                    building,
                    len(sensor_means),
                    fmean(sensor_means),
                    offset,
                    fmean(sensor_means) - offset,
                )
            )
    assert_same_rows(
        collect_sorted_rows(sensor_queries.sensor_offset_calibration(spark, archive)),
        expected,
        tolerance=1e-6,
    )


@pytest.mark.parametrize(
    ("spacing", "slice_rows"), [(1, 16), (45, 16), (700, 16), (20, 200)]
)
def test_cooldown_applies_across_slice_boundaries(spark, spacing, slice_rows):
    rng = random.Random(spacing)
    times = list(itertools.accumulate(rng.randint(0, 2 * spacing) for _ in range(1500)))
    expected = []
    for reading_id, time in enumerate(times):
        if expected and time < times[expected[-1][0]] + 600:
            expected[-1][1] += 1
        else:
            expected.append([reading_id, 0])
    readings = make_dataframe(
        spark,
        "readings",
        [reading(reading_id, 1, time, 45) for reading_id, time in enumerate(times)],
    )
    with overridden(spark, {"spark.airwarden.sliceRows": str(slice_rows)}):
        result = notifications.throttled_notifications(readings)
    assert_same_rows(
        collect_sorted_rows(result, "reading_id", "suppressed_count"), expected
    )


def test_exponential_smoothing_carries_state_across_slices(spark, as_if_huge):
    temperatures = random.Random(2).choices(range(20, 60), k=400)
    readings = make_dataframe(
        spark,
        "readings",
        [reading(n, 1, n, value) for n, value in enumerate(temperatures)],
    )
    levels = itertools.accumulate(
        map(float, temperatures), lambda level, value: level + 0.01 * (value - level)
    )
    smoothed = signals.smoothed_temperatures(readings, weight=0.01)
    assert_same_rows(
        collect_sorted_rows(smoothed, "reading_id", "smoothed"), enumerate(levels)
    )
