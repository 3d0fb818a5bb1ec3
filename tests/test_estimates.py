"""Approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from airwarden.analytics.feed_health import chatty_sensors
from airwarden.plans import climate, sensors
from airwarden.tables.activity import SensorActivity
from tests.support import at, collect_sorted_rows, run_sql


@pytest.fixture(params=["awkward", "sample"])
def archive(request, awkward_archive, test_data):
    return awkward_archive if request.param == "awkward" else str(test_data / "sf0.01")


def assert_quantiles(values, estimates, probabilities, error):
    for estimate, probability in zip(estimates, probabilities, strict=True):
        lower_rank = bisect_left(values, estimate)
        upper_rank = bisect_right(values, estimate)
        assert (
            lower_rank < upper_rank
            and lower_rank <= (probability + error) * len(values)
            and upper_rank >= (probability - error) * len(values)
        )


def test_approx_quantiles_are_within_rank_error(spark, archive):
    sql = """
        SELECT building_id, event_ts::DATE AS event_date, metric, list(value ORDER BY value)
        FROM (UNPIVOT readings ON temperature, humidity INTO NAME metric VALUE value) JOIN sensors USING (sensor_id)
        WHERE building_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL"""
    results = collect_sorted_rows(climate.approx_measure_quantiles(spark, archive))
    for (*key, values), result in zip(
        collect_sorted_rows(run_sql(archive, sql)), results, strict=True
    ):
        assert result[:4] == (*key, len(values))
        assert_quantiles(values, result[4:], (0.05, 0.5, 0.95), error=0.01)


def test_active_sensor_counts_are_exact_at_low_cardinality(spark, archive):
    sql = """
        SELECT grain, date_trunc(grain, event_ts), count(*), count(DISTINCT sensor_id),
            count(DISTINCT sensor_id) FILTER (temperature > 40 OR humidity < 20 OR humidity > 80)
        FROM readings, (VALUES ('hour'), ('day')) AS grains(grain)
        WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL"""
    assert collect_sorted_rows(
        sensors.approx_active_sensors(spark, archive)
    ) == collect_sorted_rows(run_sql(archive, sql))


def test_high_cardinality_estimates_are_unaffected_by_duplicates_and_row_order(
    spark, tmp_path
):
    readings = spark.range(300_000).select(
        F.col("id").alias("sensor_id"),
        F.timestamp_seconds(F.col("id") % 2 * 3600).alias("event_ts"),
        (F.col("id") % 5 + 37).alias("temperature"),
        F.lit(50).alias("humidity"),
    )
    estimates = []
    for name, df in {
        "once": readings,
        "twice": readings.union(readings).repartition(3),
    }.items():
        activity = SensorActivity(spark, str(tmp_path / name))
        activity.apply(df, 0)
        estimates.append(
            collect_sorted_rows(
                activity.read(),
                "grain",
                "period_start",
                "active_sensors",
                "breaching_sensors",
            )
        )
    assert estimates[0] == estimates[1]
    assert estimates[0][0][2:] == pytest.approx((300_000, 60_000), rel=0.03)


def test_chatty_sensors_finds_heavy_hitters(spark):
    sensor_ids = [1] * 70_000 + [2] * 820 + [3] * 590 + list(range(10, 128_600))
    payload = F.format_string('{"id": %d}', "sensor").cast("binary").alias("msg_value")
    results = collect_sorted_rows(
        chatty_sensors(
            spark.createDataFrame(zip(sensor_ids), "sensor long")
            .repartition(7)
            .select(payload)
        )
    )
    counts = Counter(sensor_ids)
    assert [sensor for sensor, _, _ in results] == [1, 2]
    for sensor, estimate, total in results:
        assert (
            total == len(sensor_ids) and abs(estimate - counts[sensor]) <= total / 1000
        )
