"""Pipelines that monitor sensor health."""

from pyspark.sql import DataFrame, SparkSession

from airwarden.analytics import (
    baselines,
    calibration,
    feed_health,
    peers,
    signals,
    timeliness,
)
from airwarden.sources.archive import Archive
from airwarden.sources.files import read_parquet_folder, new_scratch_path
from airwarden.streaming import replay
from airwarden.streaming.jobs import to_folder, to_batch_sink
from airwarden.tables.activity import SensorActivity
from airwarden.tables.alarms import Silences
from airwarden.tables.readings import SensorStates


def sensor_state_stream(
    spark: SparkSession,
    data_dir: str,
    work: str | None = None,
    live: DataFrame | None = None,
) -> DataFrame:
    """Maintain a table of each sensor's latest values and whether they breach a threshold."""
    work = work or new_scratch_path(spark, "sensor-states")
    states = SensorStates(spark, f"{work}/states")
    replay.drain_to_sink(
        states.apply,
        live,
        Archive(spark, data_dir),
        "readings",
        work,
        replay.batch_by_arrival_order(),
    )
    return states.read()


def sensor_silence_stream(
    spark: SparkSession,
    data_dir: str,
    work: str | None = None,
    live: DataFrame | None = None,
) -> DataFrame:
    """Detect sensors that sent no data for three hours, which alert rules miss because their windows are empty."""
    archive = Archive(spark, data_dir)
    work = work or new_scratch_path(spark, "silences")
    silences = Silences(spark, f"{work}/silences")
    replay.drain_to_sink(
        silences.apply,
        live,
        archive,
        "readings",
        work,
        replay.batch_by_arrival_order(),
        "sensor_id",
        "received_ts",
    )
    return silences.read()


def sensor_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensor clock skew, which puts readings in the wrong windows and distorts the watermark."""
    return timeliness.clock_skew(Archive(spark, data_dir).read("readings"))


def sensor_register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sensor registry with the readings to find reporting, never-seen and unregistered sensors."""
    return feed_health.register_audit(
        *Archive(spark, data_dir).tables("sensors", "readings")
    )


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of six hours or more in which a sensor repeated the same values."""
    return signals.stuck_spells(Archive(spark, data_dir).read("readings"))


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's baseline level and spread, excluding error values and outliers."""
    return baselines.clipped_baselines(Archive(spark, data_dir).read("readings"))


def peer_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's daily deviation from the other sensors in its building, to detect drift."""
    return peers.peer_deviation(*Archive(spark, data_dir).tables("readings", "sensors"))


def sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between a building's sensors, to find those that are redundant or no longer track peers."""
    return peers.correlations(*Archive(spark, data_dir).tables("readings", "sensors"))


def sensor_offset_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's constant temperature offset relative to its building."""
    return calibration.sensor_offsets(
        *Archive(spark, data_dir).tables("readings", "sensors")
    )


def approx_active_sensors(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Estimate distinct counts of reporting and breaching sensors per hour and day, from stored hourly sketches."""
    work = work or new_scratch_path(spark, "activity")
    activity = SensorActivity(spark, f"{work}/sketches")
    to_batch_sink(
        Archive(spark, data_dir).stream("readings", work),
        activity.apply,
        f"{work}/progress",
    ).drain()
    return activity.read()
