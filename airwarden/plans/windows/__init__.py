"""Batch, streaming and diagnostic pipelines for window means and window alerts over typed readings."""

from collections.abc import Iterator
from datetime import date, datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airwarden import alerts
from airwarden.analytics import window_reports
from airwarden.functions import clock
from airwarden.operators.order_statistics import exact_quantiles
from airwarden.operators.windows import compute_window_means
from airwarden.settings import METRICS, Windowing
from airwarden.sources.archive import Archive
from airwarden.sources.batches import Journal
from airwarden.sources.channels import Channel, FolderChannel, Offsets
from airwarden.sources.files import read_parquet_folder, new_scratch_path
from airwarden.streaming import replay
from airwarden.streaming.jobs import to_console, to_folder, to_table
from airwarden.tables.handover import HandoverWindows
from airwarden.tables.window_alerts import AlertHistory, CurrentAlerts

_MEANS_SCHEMA = (
    "window_start timestamp, reading_count bigint, t_avg double, h_avg double"
)
_TEN_MINUTES = Windowing(size=600, slide=300)


def window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean temperature and humidity across all sensors in sliding one-minute windows."""
    means = compute_window_means(Archive(spark, data_dir).read("readings"))
    return means.select("window_start", "window_end", "reading_count", "t_avg", "h_avg")


def window_rule_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every rule against every one-minute window, to explain why an alert did or did not fire."""
    readings, rules = Archive(spark, data_dir).tables("readings", "alert_rules")
    return window_reports.rule_matrix(readings, rules, Windowing(size=60, slide=60))


def window_alerts_backfill(
    spark: SparkSession,
    data_dir: str,
    work: str | None = None,
    windowing: Windowing = _TEN_MINUTES,
    day: date | None = None,
) -> DataFrame:
    """Backfill the window alert table from the archive, either in full or for a single ``day``."""
    readings, rules = Archive(spark, data_dir).tables("readings", "alert_rules")
    history = AlertHistory(
        spark, work or new_scratch_path(spark, "alert-history"), windowing
    )
    if day is None:
        history.rebuild(readings, rules)
    else:
        history.rebuild_day(readings, rules, day)
    return history.read()


def _replay_arrival_quartiles(archive: Archive, work: str) -> Iterator[DataFrame]:
    """Yield the readings stream with a ``run_no`` column, once per arrival-time quartile of the new readings."""
    arrival_micros = F.unix_micros("received_ts")

    def assign_quartiles(readings: DataFrame) -> DataFrame:
        quartiles = exact_quantiles(
            readings, arrival_micros, [Fraction(quartile, 4) for quartile in (1, 2, 3)]
        )
        return readings.withColumn(
            replay.LOAD, replay.bucket_index(arrival_micros, quartiles)
        )

    columns = replay.INTAKE, replay.LOAD, "event_ts", *METRICS
    for readings in replay.Replay(
        archive, "readings", work, replay.BatchingStrategy(assign_quartiles), *columns
    ).load_by_load():
        yield readings.withColumn(
            "run_no", (4 * F.col(replay.INTAKE) + F.col(replay.LOAD) + 1).cast("int")
        )


def current_alerts_upsert(
    spark: SparkSession,
    data_dir: str,
    work: str | None = None,
    live: DataFrame | None = None,
) -> DataFrame:
    """Maintain the current window alerts, updating or retracting them as late readings arrive."""
    archive = Archive(spark, data_dir)
    work = work or new_scratch_path(spark, "current-alerts")
    alerts_table = CurrentAlerts(spark, f"{work}/alerts", archive.read("alert_rules"))
    columns = ("event_ts", *METRICS)
    with replay.open_stream(
        live, archive, "readings", work, replay.batch_by_arrival_order(), *columns
    ) as readings:
        alerts_table.job(readings, f"{work}/progress").drain()
    return alerts_table.read()


def window_alerts_console(
    spark: SparkSession,
    data_dir: str,
    work: str | None = None,
    channel: Channel | None = None,
    cap: int | None = None,
) -> DataFrame:
    """Print every window alert update while processing the backlog, six hours of data per micro-batch.

    When reading from a ``channel``, ``cap`` limits the batch size instead.
    """
    archive = Archive(spark, data_dir)
    work = work or new_scratch_path(spark, "console")
    with replay.open_message_stream(
        channel, archive, work, replay.batch_by_quarter_day(), cap
    ) as messages:
        alert_stream = alerts.window_alerts(messages, archive.read("alert_rules"))
        journal = Journal(spark, f"{work}/printed", alert_stream.schema)
        to_console(alert_stream, f"{work}/progress", "update", journal).drain(
            flush=False
        )
    return journal.by_batch().select(
        "batch_no", "window_start", "t_avg", "h_avg", "code", "message"
    )


def window_alerts_handover(
    spark: SparkSession,
    data_dir: str,
    work: str | None = None,
    at: datetime | Offsets | None = None,
    channel: Channel | None = None,
    cap: int | None = None,
) -> DataFrame:
    """Backfill window alerts from the topics' history up to a cutover point, then stream from there.

    The cutover ``at`` is a timestamp or offsets and defaults to the last midnight. If given, ``channel`` replaces the
    archived messages as the source, and its settings control read parallelism.
    """
    archive = Archive(spark, data_dir)
    work = work or new_scratch_path(spark, "handover")
    if channel is None:
        archive.require_same_file("sensor_messages", work)
        channel = FolderChannel(spark, archive.path("sensor_messages"))
    windows = HandoverWindows(spark, work, archive.read("alert_rules"))
    windows.hand_over(channel, at, cap).drain()
    return windows.read()


def sensor_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the window rules per sensor, so that pooled means do not mask a breach in a single room."""
    return window_reports.sensor_alerts(
        *Archive(spark, data_dir).tables("readings", "alert_rules")
    )


def building_alerts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window alerts per building, using its rules as of the end of each window."""
    return window_reports.building_alerts(
        *Archive(spark, data_dir).tables("readings", "sensors", "rule_changes")
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each building's overlapping window alerts into episodes with start and end times."""
    return window_reports.alert_episodes(
        *Archive(spark, data_dir).tables("readings", "sensors", "alert_rules")
    )


def masked_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's threshold breaches that the pooled window rules missed."""
    return window_reports.masked_breaches(
        *Archive(spark, data_dir).tables("readings", "alert_rules")
    )


def window_alert_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sensors that contributed the highest and lowest values to each pooled window alert."""
    return window_reports.alert_sources(
        *Archive(spark, data_dir).tables("readings", "alert_rules")
    )


def provisional_alerts_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify alerts from a window's running means as confirmed or false positives, based on its final means."""
    return window_reports.provisional_alerts(
        *Archive(spark, data_dir).tables("readings", "alert_rules")
    )
