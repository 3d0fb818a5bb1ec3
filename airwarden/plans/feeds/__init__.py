"""Pipelines that consume and audit the raw reading topics and the published alert topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airwarden.analytics import feed_health, timeliness, window_reports
from airwarden.functions import wire
from airwarden.sources.archive import Archive
from airwarden.sources.batches import Journal
from airwarden.sources.channels import Channel
from airwarden.sources.files import read_parquet_folder, new_scratch_path
from airwarden.streaming import replay
from airwarden.streaming.escalation import join_alert_streams
from airwarden.streaming.jobs import to_folder, to_batch_sink, to_table
from airwarden.tables.alert_feeds import LatestWindowAlerts, ThresholdAlertLog
from airwarden.tables.messages import DeduplicatedMessages, IngestedReadings


def envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw messages to text with their broker metadata, for inspection and export."""
    return wire.decode_envelopes(Archive(spark, data_dir).read("sensor_messages"))


def topic_replay_capped(
    spark: SparkSession,
    data_dir: str,
    work: str | None = None,
    cap: int | None = None,
    channel: Channel | None = None,
) -> DataFrame:
    """Replay the topics from their earliest offsets in micro-batches limited to ``cap`` messages.

    ``cap`` defaults to an eighth of the log and is enforced by the source's rate limit within a single query. Without
    a ``channel``, archived messages are first written as log segment files, so a file limit acts as a message limit.
    """
    archive = Archive(spark, data_dir)
    work = work or new_scratch_path(spark, "capped-replay")
    if cap is None:
        message_log = channel.read() if channel else archive.read("sensor_messages")
        cap = replay.default_batch_size(
            message_log.select(*wire.MESSAGE_POSITION_COLUMNS).distinct()
        )
    with replay.open_message_stream(
        channel, archive, work, replay.batch_log_by_max_rows(cap), cap
    ) as messages:
        delivered = messages.select(
            *wire.MESSAGE_POSITION_COLUMNS,
            "broker_ts",
            F.length("msg_value").alias("value_bytes"),
        )
        journal = Journal(spark, f"{work}/delivered", delivered.schema)
        to_table(delivered, journal, f"{work}/progress").drain()
    return journal.by_batch()


def readings_ingest(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Decode the raw stream into a typed table and quarantine invalid messages."""
    return _ingest_readings(
        spark, data_dir, work or new_scratch_path(spark, "ingest")
    ).read()


def quarantine_redrive(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Reparse quarantined messages leniently and move those with a usable measurement into the readings table."""
    readings_table = _ingest_readings(
        spark, data_dir, work or new_scratch_path(spark, "redrive")
    )
    readings_table.redrive()
    return readings_table.rejected()


def _ingest_readings(spark: SparkSession, data_dir: str, work: str) -> IngestedReadings:
    readings_table = IngestedReadings(spark, work)
    messages = Archive(spark, data_dir).stream("sensor_messages", work)
    to_batch_sink(messages, readings_table.apply, f"{work}/progress").drain()
    return readings_table


def message_dedup_stream(
    spark: SparkSession,
    data_dir: str,
    work: str | None = None,
    channel: Channel | None = None,
) -> DataFrame:
    """Deduplicate the readings stream, since retries and redeliveries would bias means and duplicate alerts."""
    work = work or new_scratch_path(spark, "dedup")
    dedup_table = DeduplicatedMessages(spark, f"{work}/messages")
    with replay.open_message_stream(
        channel, Archive(spark, data_dir), work, replay.batch_by_offset()
    ) as messages:
        dedup_table.job(messages, f"{work}/progress").drain()
    return dedup_table.read()


def payload_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages and fields that would silently decode to null, per topic and hour."""
    return feed_health.payload_quality(Archive(spark, data_dir).read("sensor_messages"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost messages in all archived topics from gaps in each partition's offsets."""
    archive = Archive(spark, data_dir)
    return feed_health.offset_gaps(
        {name: archive.read(name) for name in ("sensor_messages", "alert_messages")}
    )


def topic_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each readings topic's daily volume, peak minute and partition skew, for sizing batches and partitions."""
    return feed_health.topic_load(Archive(spark, data_dir).read("sensor_messages"))


def retry_alert_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find window alerts caused or suppressed by retries and redeliveries, to assess the value of deduplication."""
    archive = Archive(spark, data_dir)
    return window_reports.alerts_changed_by_retries(
        archive.read("sensor_messages"), archive.read("alert_rules")
    )


def approx_chatty_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter sensors whose volume on the raw topics dominates the pooled means."""
    return feed_health.chatty_sensors(Archive(spark, data_dir).read("sensor_messages"))


def threshold_alerts_ingest(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Consume the temperature and humidity alert topics into one table, deduplicating repeated alerts."""
    work = work or new_scratch_path(spark, "threshold-alert-log")
    alerts = ThresholdAlertLog(spark, work)
    alerts.job(
        Archive(spark, data_dir).stream("alert_messages", work), f"{work}/progress"
    ).drain()
    return alerts.read()


def window_alerts_latest(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Consume the window-alert topics, keeping only the latest revision of each alert."""
    work = work or new_scratch_path(spark, "latest-window-alerts")
    alerts = LatestWindowAlerts(spark, work)
    messages = Archive(spark, data_dir).stream("alert_messages", work)
    to_batch_sink(messages, alerts.apply, f"{work}/progress").drain()
    return alerts.read()


def alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the event-to-detection latency of threshold alerts, per alert topic and day."""
    return timeliness.alert_latency(Archive(spark, data_dir).read("alert_messages"))


def joint_alerts_stream(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Join the temperature and humidity alert streams by key, to escalate readings that breached both thresholds."""
    archive = Archive(spark, data_dir)
    work = work or new_scratch_path(spark, "joint-alerts")
    pairs = join_alert_streams(
        archive.stream("alert_messages", work), archive.stream("alert_messages", work)
    )
    to_folder(pairs, f"{work}/pairs", f"{work}/progress").with_large_state().drain()
    return read_parquet_folder(spark, f"{work}/pairs", pairs.schema)
