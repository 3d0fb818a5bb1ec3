"""Queries that maintain the cleaned readings archive and compute climate summaries."""

from pyspark.sql import DataFrame, SparkSession

from airwarden.analytics import climate, signals
from airwarden.sources.archive import Archive
from airwarden.sources.files import new_scratch_path
from airwarden.streaming import replay
from airwarden.streaming.jobs import BatchSink
from airwarden.tables.readings import CorrectedReadings, HourlySummaries
from airwarden.tables.retention import RetainedReadings


def readings_corrections_merge(
    spark: SparkSession,
    data_dir: str,
    work: str | None = None,
    live: DataFrame | None = None,
) -> DataFrame:
    """Upsert daily batches by sensor and timestamp, so that resent readings correct earlier ones."""
    work = work or new_scratch_path(spark, "corrected-readings")
    corrected = CorrectedReadings(spark, work)
    _process_daily_batches(corrected.apply, live, Archive(spark, data_dir), work)
    return corrected.read()


def hourly_rollup_merge(
    spark: SparkSession,
    data_dir: str,
    work: str | None = None,
    live: DataFrame | None = None,
) -> DataFrame:
    """Merge daily batches into an hourly rollup per sensor, so that late-arriving readings update past hours."""
    work = work or new_scratch_path(spark, "hourly-summaries")
    summaries = HourlySummaries(spark, f"{work}/summaries")
    _process_daily_batches(summaries.apply, live, Archive(spark, data_dir), work)
    return summaries.read()


def archive_retention(
    spark: SparkSession,
    data_dir: str,
    work: str | None = None,
    days: int = 2,
    live: DataFrame | None = None,
) -> DataFrame:
    """Archive daily batches, replacing expired readings with daily summaries but retaining breaches as evidence."""
    work = work or new_scratch_path(spark, "retained-readings")
    retained = RetainedReadings(spark, work, days)
    _process_daily_batches(retained.apply, live, Archive(spark, data_dir), work)
    return retained.read()


def _process_daily_batches(
    sink: BatchSink, live: DataFrame | None, archive: Archive, work: str
) -> None:
    replay.drain_to_sink(
        sink,
        live,
        archive,
        "readings",
        work,
        replay.batch_by_arrival_day(distinct=True),
    )


def climate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily temperature, humidity and breach statistics per floor, per building and overall."""
    return climate.daily_rollup(*Archive(spark, data_dir).tables("readings", "sensors"))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles per building, to expose extremes that averages hide."""
    return climate.daily_quantiles(
        *Archive(spark, data_dir).tables("readings", "sensors")
    )


def resample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's temperature to 30-minute intervals, filling short gaps and leaving outages empty."""
    return signals.resampled_temperatures(Archive(spark, data_dir).read("readings"))
