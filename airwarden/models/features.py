"""Shared model helpers: the train/test split, plausibility checks and feature vectors."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airwarden.functions import clock

# Exclusive bounds on plausible indoor measurements. Sensors report values outside them to signal an error.
PLAUSIBLE_RANGES = {"temperature": (-40, 100), "humidity": (0, 100)}


def null_if_implausible(metric: str) -> Column:
    low, high = PLAUSIBLE_RANGES[metric]
    return F.when((F.col(metric) > low) & (F.col(metric) < high), F.col(metric))


def clamp(value: Column, low: float | Column, high: float | Column) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return (
        F.when(value < low, F.lit(low)).when(value > high, F.lit(high)).otherwise(value)
    )


def event_hour() -> Column:
    return clock.period_index("event_ts", clock.HOUR).alias("hour")


def hour_start() -> Column:
    return F.timestamp_micros(F.col("hour") * clock.HOUR).alias("hour_start")


def hour_of_day_flags() -> list[Column]:
    return [F.expr(f"pmod(hour, 24) = {hour}") for hour in range(24)]


def first_hour_of_last_day(readings: DataFrame) -> int:
    """Return the start of the latest UTC arrival day, in hours since the epoch. Models are tested on that day."""
    (day,) = readings.agg(clock.period_index(F.max("received_ts"), clock.DAY)).first()
    return 24 * (day or 0)


def feature_vector(features: Sequence[Column], missing: float = 0.0) -> Column:
    return array_to_vector(
        F.array(
            *(
                F.coalesce(feature.cast("double"), F.lit(missing))
                for feature in features
            )
        )
    )
