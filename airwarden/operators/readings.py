"""Shared preprocessing: deduplicate readings and join them to their buildings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airwarden.functions import clock
from airwarden.functions.measures import all_not_null
from airwarden.operators.joins import join_lookup

# Sort key for the readings of a single sensor.
TIME_ORDER = ("event_ts", "reading_id")


def deduplicate_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Select ``reading_id`` and ``columns`` without duplicates. Map-side deduplication keeps the shuffle small."""
    return readings.select("reading_id", *columns).distinct()


def select_timed_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from readings with a non-null ``sensor_id`` and ``event_ts``. Duplicates are kept."""
    return readings.where(all_not_null("sensor_id", "event_ts")).select(
        "reading_id", "sensor_id", "event_ts", *columns
    )


def select_non_null_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Like ``select_timed_readings``, but also drop rows with a null in any of ``columns``."""
    return select_timed_readings(readings, *columns).where(all_not_null(*columns))


def in_buildings(
    rows: DataFrame, sensors: DataFrame, *details: str, skew_of: DataFrame | None = None
) -> DataFrame:
    """Join ``building_id`` and the ``details`` columns from ``sensors``, dropping rows whose sensor lacks any of them.

    Pass the source readings as ``skew_of`` unless ``rows`` is already aggregated per sensor.
    """
    lookup_df = sensors.select("sensor_id", "building_id", *details).where(
        all_not_null("building_id", *details)
    )
    return join_lookup(rows, lookup_df, "sensor_id", skew_of=skew_of)


def join_readings_to_buildings(
    readings: DataFrame, sensors: DataFrame, *columns: str
) -> DataFrame:
    """Select ``columns`` from timestamped readings, deduplicate them and add ``building_id``."""
    return in_buildings(
        select_timed_readings(readings, *columns).distinct(), sensors, skew_of=readings
    )


def compute_hourly_temperatures(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute the ``mean`` temperature per sensor and ``hour`` since the epoch, and add ``building_id``."""
    temperatures = select_non_null_readings(readings, "temperature").distinct()
    hourly = temperatures.groupBy(
        "sensor_id", clock.period_index("event_ts", clock.HOUR).alias("hour")
    )
    return in_buildings(hourly.agg(F.avg("temperature").alias("mean")), sensors)
