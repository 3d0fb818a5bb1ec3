"""Means over sliding event-time windows, for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airwarden.functions import clock
from airwarden.functions.measures import (
    SUM_COLUMNS,
    sum_columns,
    means_from_sums,
    metric_sums_and_counts,
)
from airwarden.operators.readings import join_readings_to_buildings
from airwarden.settings import METRICS, DEFAULT_WINDOWING, Windowing


def sliding_window(windowing: Windowing = DEFAULT_WINDOWING) -> Column:
    """Return the half-open windows containing ``event_ts``, aligned to multiples of the slide since the epoch."""
    return F.window(
        "event_ts", f"{windowing.size} seconds", f"{windowing.slide} seconds"
    )


def with_watermark(
    readings: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Add a watermark so that a window's state is evicted once event time passes its end plus the delay."""
    return readings.where(clock.is_since_epoch("event_ts")).withWatermark(
        "event_ts", f"{windowing.delay} seconds"
    )


def is_future_event(
    max_seconds_ahead: float | None, arrival_col: str = "broker_ts"
) -> Column:
    """Check whether ``event_ts`` is over ``max_seconds_ahead`` after the arrival time. False if either is missing."""
    if max_seconds_ahead is None:
        return F.lit(False)
    return F.coalesce(
        clock.micros_between(arrival_col, "event_ts")
        > round(max_seconds_ahead * clock.SECOND),
        F.lit(False),
    )


def compute_window_means(
    readings: DataFrame,
    windowing: Windowing = DEFAULT_WINDOWING,
    group_by: Sequence[Column | str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``reading_count``, ``t_avg``, ``h_avg`` and the underlying sums for each non-empty window.

    Aggregates across all sensors unless ``group_by`` is given; ``also`` adds extra aggregates. With map-side
    aggregation, even a hot window shuffles only one row per task.
    """
    sums = readings.groupBy(*group_by, sliding_window(windowing)).agg(
        F.count("*").alias("reading_count"), *metric_sums_and_counts(), *also
    )
    bounds = {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    return sums.withColumns({**bounds, **means_from_sums()}).drop("window")


def last_window_ended_by(timestamp: Column | str, windowing: Windowing) -> Column:
    """Return the index (start time in slides since the epoch) of the last window ending at or before ``timestamp``."""
    return clock.period_index(
        clock.add_micros(timestamp, -windowing.size * clock.SECOND),
        windowing.slide * clock.SECOND,
    )


def window_index_range(windowing: Windowing) -> tuple[Column, Column]:
    """Return the indices of the first and last windows containing ``event_ts``."""
    return last_window_ended_by("event_ts", windowing) + 1, clock.period_index(
        "event_ts", windowing.slide * clock.SECOND
    )


def window_starts(windowing: Windowing) -> Column:
    """Return the start times of the windows containing ``event_ts``, in ascending order."""
    slide = windowing.slide * clock.SECOND
    first, last = window_index_range(windowing)
    return F.transform(
        F.sequence(first, last), lambda index: F.timestamp_micros(index * slide)
    )


def aggregate_building_panes(
    readings: DataFrame, sensors: DataFrame, pane_micros: int
) -> DataFrame:
    """Sum deduplicated readings per building and pane (tumbling window). ``event_ts`` is the pane's start."""
    return (
        join_readings_to_buildings(readings, sensors, *METRICS)
        .groupBy(
            "building_id", clock.period_start("event_ts", pane_micros).alias("event_ts")
        )
        .agg(*metric_sums_and_counts())
    )


def compute_building_window_means(
    readings: DataFrame, sensors: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Compute window means per building from deduplicated readings. A building's windows are spread across tasks."""
    return compute_window_means(
        join_readings_to_buildings(readings, sensors, *METRICS),
        windowing,
        ["building_id"],
    )


def compute_building_timelines(
    readings: DataFrame, sensors: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Compute window means partitioned by building, so that ordering a building's windows needs no further shuffle.

    Skew is bounded because a building has at most one row per slide: about a million per year.
    """
    start = F.timestamp_micros(F.col("window_no") * (windowing.slide * clock.SECOND))
    bounds = {
        "window_start": start,
        "window_end": clock.add_micros(start, windowing.size * clock.SECOND),
    }
    return (
        aggregate_building_panes(readings, sensors, windowing.pane * clock.SECOND)
        .repartition("building_id")
        # Unlike ``F.window``, an explode preserves the output partitioning by building.
        .withColumn("window_no", F.explode(F.sequence(*window_index_range(windowing))))
        .groupBy("building_id", "window_no")
        .agg(*sum_columns(*SUM_COLUMNS))
        .withColumns({**bounds, **means_from_sums()})
    )
