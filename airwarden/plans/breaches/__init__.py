"""Queries for readings that breach a threshold or deviate from their sensor's baseline."""

from pyspark.sql import DataFrame, SparkSession

from airwarden.analytics import baselines, breaches, notifications, signals
from airwarden.sources.archive import Archive
from airwarden.sources.files import new_scratch_path
from airwarden.streaming import replay
from airwarden.tables.alarms import OverheatingAlarms


def sustained_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive threshold breaches per sensor, with their peak and recovery."""
    return breaches.sustained_breaches(Archive(spark, data_dir).read("readings"))


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle per-reading alerts to one per sensor and metric every ten minutes."""
    return notifications.throttled_notifications(
        Archive(spark, data_dir).read("readings")
    )


def alarm_hysteresis_stream(
    spark: SparkSession,
    data_dir: str,
    work: str | None = None,
    live: DataFrame | None = None,
) -> DataFrame:
    """Maintain a streaming overheating alarm per sensor, raised above 40 and cleared only at 38."""
    archive = Archive(spark, data_dir)
    work = work or new_scratch_path(spark, "alarms")
    alarms = OverheatingAlarms(spark, work)
    columns = archive.read("readings").drop("humidity").columns
    replay.drain_to_sink(
        alarms.apply,
        live,
        archive,
        "readings",
        work,
        replay.batch_by_arrival_order(),
        *columns
    )
    return alarms.read()


def top_breaching_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sensors by breach count per building and day, to prioritize maintenance."""
    return breaches.worst_sensors(
        *Archive(spark, data_dir).tables("readings", "sensors")
    )


def time_beyond_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute breach duration per sensor and day, time-weighted so that bursts of readings do not dominate."""
    return breaches.time_beyond_limits(Archive(spark, data_dir).read("readings"))


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster breaches that are close in time and on neighbouring floors into incidents."""
    return breaches.incidents(*Archive(spark, data_dir).tables("readings", "sensors"))


def rapid_temperature_rise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature rises of five degrees or more within five minutes, even below the threshold."""
    return signals.rapid_rises(Archive(spark, data_dir).read("readings"))


def rolling_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values more than three standard deviations from their sensor's rolling 24-hour baseline."""
    return baselines.rolling_anomalies(Archive(spark, data_dir).read("readings"))


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's exponentially smoothed temperature and flag where it exceeds the threshold."""
    return signals.smoothed_temperatures(Archive(spark, data_dir).read("readings"))
