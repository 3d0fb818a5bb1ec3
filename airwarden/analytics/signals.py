"""Per-sensor time series analysis: resampling, smoothing, and detection of spikes and stuck values."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airwarden.functions import clock
from airwarden.operators.readings import TIME_ORDER, select_non_null_readings
from airwarden.operators.recurrences import (
    STATE,
    Recurrence,
    linear_scan,
    scan_partitions,
    with_state,
)
from airwarden.operators.runs import runs
from airwarden.operators.sequences import SLICE, Sequences, after, before
from airwarden.operators.tasks import materialize_if_large
from airwarden.settings import METRICS, DEFAULT_LIMITS, Limits


def stuck_spells(
    readings: DataFrame, least_readings: int = 6, least_seconds: int = 6 * 3600
) -> DataFrame:
    """Find long runs in which a sensor reports the same temperature and humidity, ignoring incomplete readings."""
    series = Sequences.of(
        select_non_null_readings(readings, *METRICS),
        ["sensor_id"],
        TIME_ORDER,
        distinct=True,
    )
    meets_min_duration = (
        clock.micros_between("first.event_ts", "last.event_ts")
        >= least_seconds * clock.SECOND
    )
    stuck_runs = runs(series, METRICS, least_readings).where(meets_min_duration)
    return stuck_runs.select(
        F.col("first.reading_id").alias("first_reading_id"),
        "sensor_id",
        F.col("first.event_ts").alias("started_at"),
        F.col("last.event_ts").alias("ended_at"),
        *METRICS,
        F.col("length").alias("reading_count"),
        F.col("next").isNull().alias("ongoing"),
    )


def resampled_temperatures(
    readings: DataFrame, step_seconds: int = 1800, max_gap_seconds: int = 9000
) -> DataFrame:
    """Resample each sensor's temperature to a regular grid, interpolating short gaps and never extrapolating.

    Only the first and last reading in each grid interval are needed, so the rest are dropped before the shuffle.
    When readings share a timestamp, the one with the highest ``reading_id`` is used.
    """
    step_micros = step_seconds * clock.SECOND
    event_micros = F.unix_micros("event_ts").alias("at")
    endpoints = (
        select_non_null_readings(readings, "temperature")
        .groupBy(
            "sensor_id", clock.period_index("event_ts", step_micros).alias("period")
        )
        .agg(
            F.min(
                F.struct(event_micros, F.bitwise_not("reading_id"), "temperature")
            ).alias("right"),
            F.max(F.struct(event_micros, "reading_id", "temperature")).alias("last"),
        )
    )
    gaps = endpoints.withColumn(
        "left", F.lag("last").over(Window.partitionBy("sensor_id").orderBy("period"))
    )
    gap_micros = F.col("right.at") - F.col("left.at")
    is_short_gap = gap_micros <= max_gap_seconds * clock.SECOND
    first_point = F.when(
        is_short_gap, clock.floor_divide(F.col("left.at"), step_micros) + 1
    ).otherwise(F.col("period"))
    grid_micros = F.col("point") * step_micros
    is_observed = grid_micros == F.col("right.at")
    left, right = (
        F.col(f"{side}.temperature").cast("double") for side in ("left", "right")
    )
    interpolated = left + (right - left) * (grid_micros - F.col("left.at")) / gap_micros
    return (
        gaps.withColumn("point", F.explode(F.sequence(first_point, F.col("period"))))
        .where(is_observed | is_short_gap)
        .select(
            "sensor_id",
            F.timestamp_micros(grid_micros).alias("grid_ts"),
            F.when(is_observed, right).otherwise(interpolated).alias("temperature"),
            F.when(is_observed, "observed").otherwise("interpolated").alias("origin"),
            F.when(is_observed, 0).otherwise(gap_micros).alias("gap_micros"),
        )
    )


def rapid_rises(
    readings: DataFrame, min_rise: int = 5, lookback_seconds: int = 300
) -> DataFrame:
    """Find readings at least ``min_rise`` above their sensor's minimum temperature in the lookback window.

    A sliding minimum scans the whole window for every row. Instead, time is bucketed into lookback-sized blocks, so
    each window is a prefix of the reading's block plus a suffix of the previous one. A copy of each reading is shifted
    one block later, making both parts running minima: over the preceding originals and over the following copies.
    """
    if min_rise < 1:
        raise ValueError("the rise must be at least 1")
    lookback_micros = lookback_seconds * clock.SECOND
    temperature = F.col("temperature").cast("bigint")
    is_copy = F.col("is_echo")
    ts_micros = F.unix_micros("event_ts") + F.when(is_copy, lookback_micros).otherwise(
        0
    )
    events = (
        select_non_null_readings(readings, "temperature")
        .withColumn("is_echo", F.explode(F.lit([False, True])))
        .withColumns(
            {
                "at": ts_micros,
                "block": clock.floor_divide(ts_micros, lookback_micros),
                "coolness": -temperature,
            }
        )
    )
    # Break timestamp ties by descending temperature so simultaneous readings never count as a rise over each other.
    blocks = Sequences.of(
        events,
        ["sensor_id", "block"],
        ["at", "is_echo", "coolness", "reading_id"],
        distinct=True,
    )
    min_key = F.struct("temperature", (-F.unix_micros("event_ts")).alias("minus_at"))
    minima = blocks.scan(
        own=before(F.min, F.when(~is_copy, min_key)),
        echoed=after(F.min, F.when(is_copy, min_key)),
    )
    lookback_min = F.least("own", "echoed")
    rises = minima.rows.where(~is_copy).select(
        "reading_id",
        "sensor_id",
        "event_ts",
        "temperature",
        lookback_min["temperature"].alias("low_temperature"),
        F.timestamp_micros(-lookback_min["minus_at"]).alias("low_ts"),
        (temperature - lookback_min["temperature"]).alias("rise"),
    )
    return materialize_if_large(
        rises.where(F.col("rise") >= min_rise), blocks.row_count
    )


def smoothed_temperatures(
    readings: DataFrame, weight: float = 0.25, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute each sensor's exponentially weighted moving average (EWMA) and flag upward crossings of the hot limit.

    The recurrence is linear, so three summary values determine a slice's final state for any initial state.
    """

    def scan_ewma(
        is_start: np.ndarray, initial_states: np.ndarray, temperatures: np.ndarray
    ) -> np.ndarray:
        return linear_scan(
            is_start, initial_states, 1 - weight, weight * temperatures, temperatures
        )

    def scan_slice_summaries(
        is_start: np.ndarray, initial_states: np.ndarray, *summary: np.ndarray
    ) -> np.ndarray:
        first_value, weighted_sum, length = summary
        decay = (1 - weight) ** length
        return linear_scan(
            is_start,
            initial_states,
            decay,
            weighted_sum,
            decay * first_value + weighted_sum,
        )

    previous = F.col(STATE)
    temperature = F.col("temperature").cast("double")
    smoothed = F.coalesce(previous + weight * (temperature - previous), temperature)
    recurrence = Recurrence(scan_ewma, ["temperature"], "double")

    def compute_initial_states(slices: Sequences) -> DataFrame:
        rows_after = (
            F.row_number().over(
                Window.partitionBy(*slices.partition).orderBy(
                    *map(F.desc, slices.order)
                )
            )
            - 1
        )
        weighted = slices.rows.withColumn(
            "share", weight * F.pow(1 - weight, rows_after) * temperature
        )
        summaries = weighted.groupBy(*slices.partition).agg(
            F.min_by("temperature", slices.place).alias("first"),
            F.sum("share").alias("added"),
            F.count("*").alias("length"),
        )
        slice_recurrence = Recurrence(
            scan_slice_summaries, ["first", "added", "length"], "double"
        )
        return scan_partitions(
            summaries, slices.keys, [SLICE], slice_recurrence
        ).select(*slices.partition, STATE)

    def exceeds_limit(value: Column) -> Column:
        return F.when(value > limits.hot, F.round(value, 6) > limits.hot).otherwise(
            False
        )

    series = Sequences.of(
        select_non_null_readings(readings, "temperature"),
        ["sensor_id"],
        TIME_ORDER,
        distinct=True,
    )
    crossed = exceeds_limit(smoothed) & ~exceeds_limit(previous)
    return with_state(series, recurrence, compute_initial_states).select(
        "reading_id",
        "sensor_id",
        "event_ts",
        "temperature",
        smoothed.alias("smoothed"),
        crossed.alias("crossed"),
    )
