"""Core alerting pipelines: publishing readings, and raising window and threshold alerts from raw messages."""

from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airwarden import alerts
from airwarden.functions import wire
from airwarden.operators.order_statistics import exact_quantiles
from airwarden.settings import METRICS, TopicNames
from airwarden.sources.archive import Archive
from airwarden.sources.batches import Batch, Journal
from airwarden.sources.channels import KafkaConfig, Channel, FolderChannel
from airwarden.sources.files import new_scratch_path
from airwarden.sources.rule_files import (
    validate_rule_lines,
    read_rule_lines,
    read_rules,
    restore_drop_folder,
)
from airwarden.streaming import replay, system
from airwarden.streaming.jobs import catch_up, to_channel, to_table

_PREFIX = "archive"
_TOPICS = TopicNames.with_prefix(_PREFIX)
_CORRECTIONS_TOPIC = f"{_PREFIX}_window_corrections"
# The default trigger interval is one minute. An archive has no new data to wait for, so trigger almost immediately.
_BACKLOG_INTERVAL = "100 milliseconds"


def window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window alerts from an archived topic in one batch, using the same code as the streaming job."""
    archive = Archive(spark, data_dir)
    return alerts.window_alerts(
        archive.read("sensor_messages"), archive.read("alert_rules")
    ).drop("run_time")


def window_alerts_stream(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Run the main job: alert when a sliding one-minute mean of the raw stream falls within a rule's range."""
    archive = Archive(spark, data_dir)
    work = work or new_scratch_path(spark, "window-alerts")
    alerts_df = alerts.window_alerts(
        archive.stream("sensor_messages", work), archive.read("alert_rules")
    )
    journal = Journal(spark, f"{work}/alerts", alerts_df.schema)
    to_table(alerts_df, journal, f"{work}/progress", "update").drain(flush=False)
    return journal.read()


def _batch_by_arrival_quartile(messages: DataFrame) -> DataFrame:
    arrival_micros = F.unix_micros("broker_ts")
    boundaries = exact_quantiles(
        messages, arrival_micros, [Fraction(quartile, 4) for quartile in (1, 2, 3)]
    )
    return messages.withColumn(
        replay.LOAD, replay.bucket_index(arrival_micros, boundaries)
    )


def window_alerts_publish(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Publish each closed window's alerts once, as keyed JSON messages."""
    archive = Archive(spark, data_dir)
    work = work or new_scratch_path(spark, "window-alert-messages")
    output = FolderChannel(spark, f"{work}/topics")
    messages = archive.stream("sensor_messages", work)
    rules = archive.read("alert_rules")
    job = system.window_alert_job(
        messages, rules, output, _TOPICS.window_alerts, f"{work}/progress"
    )
    catch_up(job.start(_BACKLOG_INTERVAL))
    published = wire.decode_as_text(wire.decode_window_alerts(output.read()))
    return published.select(
        "msg_key", "msg_value", "window_start", "t_avg", "h_avg", "code", "message"
    )


def tenant_window_alerts(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Process all tenants in one stream, with separate window means and an alert topic per tenant."""
    archive = Archive(spark, data_dir)
    work = work or new_scratch_path(spark, "tenant-alerts")
    output = FolderChannel(spark, f"{work}/topics")
    messages = archive.stream("sensor_messages", work)
    rules = archive.read("alert_rules")
    system.tenant_alert_job(messages, rules, output, f"{work}/progress").drain()
    return wire.decode_window_alerts(output.read()).select(
        "topic", "window_start", "t_avg", "h_avg", "code", "message"
    )


def threshold_alerts_route(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Route each threshold breach to its metric's alert topic, preserving the reading's message key."""
    archive = Archive(spark, data_dir)
    work = work or new_scratch_path(spark, "threshold-alerts")
    output = FolderChannel(spark, f"{work}/topics")
    alerts_df = alerts.threshold_alerts(archive.stream("sensor_messages", work))
    to_channel(alerts_df, output, f"{work}/progress").drain()
    routed = wire.decode_as_text(
        wire.decode_threshold_alerts(output.read())
    ).withColumnRenamed("topic", "alert_topic")
    return routed.select(
        "alert_topic", "msg_key", "msg_value", "incident_timestamp", "measure"
    )


def fractional_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find threshold breaches in feeds with fractional measurements, which the integer schema would miss."""
    breaches = alerts.find_threshold_breaches(
        Archive(spark, data_dir).read("sensor_messages"), fractional=True
    )
    return breaches.select(
        *wire.MESSAGE_POSITION_COLUMNS, "sensor_id", "metric", "measure"
    )


def readings_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a table of readings in the sensors' wire format, and return the decoded messages."""
    output = FolderChannel(spark, new_scratch_path(spark, "published-readings"))
    system.publish_readings(
        Archive(spark, data_dir).read("readings"), output, _TOPICS.readings
    )
    published = wire.decode_as_text(
        wire.decode_readings(output.read(), "sensor_id", "exact_ts", *METRICS)
    )
    readings = published.withColumnRenamed("exact_ts", "event_ts")
    return readings.select(
        "topic", "msg_key", "msg_value", "sensor_id", "event_ts", *METRICS
    )


def compact_messages_publish(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Republish the readings stream with only temperature and humidity, preserving the message keys."""
    archive = Archive(spark, data_dir)
    work = work or new_scratch_path(spark, "compact-messages")
    output = FolderChannel(spark, f"{work}/topics")
    messages = archive.stream("sensor_messages", work)
    system.compact_job(
        messages, output, f"{_PREFIX}_compact", f"{work}/progress"
    ).drain()
    return wire.decode_as_text(output.read()).select("msg_key", "msg_value")


def publish_and_alert(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Publish the archived readings, run both alert jobs on that topic, and return daily totals."""
    archive = Archive(spark, data_dir)
    work = work or new_scratch_path(spark, "system")
    alert_system = system.AlertSystem.in_folder(
        spark, f"{work}/topics", _TOPICS, f"{work}/progress"
    )
    alert_system.publish(archive.stream("readings", work))
    alert_system.alert_on_backlog(archive.read("alert_rules"))
    return alert_system.daily_totals()


def fractional_alert_system(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Run both alert jobs on the raw topics with fractional measurements enabled, and report alerts per day."""
    archive = Archive(spark, data_dir)
    work = work or new_scratch_path(spark, "fractional-system")
    alert_system = replace(
        _build_replay_system(archive, _TOPICS, work), fractional=True
    )
    alert_system.alert_on_backlog(archive.read("alert_rules"))
    return alert_system.daily_alerts()


def _build_replay_system(
    archive: Archive, topics: TopicNames, work: str
) -> system.AlertSystem:
    archive.require_same_file("sensor_messages", work)
    alert_system = system.AlertSystem.in_folder(
        archive.spark, f"{work}/topics", topics, f"{work}/progress"
    )
    return alert_system.reading(path=archive.path("sensor_messages"))


def live_broker_alerting(
    spark: SparkSession,
    data_dir: str,
    work: str | None = None,
    broker: KafkaConfig | None = None,
    topics: TopicNames = _TOPICS,
) -> DataFrame:
    """Run both alert jobs on a processing-time trigger until they catch up, and return the published messages.

    With a ``broker``, the jobs read and write the given Kafka topics. Otherwise, they read the archived messages and
    write alerts to file-backed topics.
    """
    archive = Archive(spark, data_dir)
    work = work or new_scratch_path(spark, "live")
    if broker:
        alert_system = system.AlertSystem.on_broker(
            spark, broker, topics, f"{work}/progress"
        )
    else:
        alert_system = _build_replay_system(archive, topics, work)
    catch_up(
        *alert_system.start_alerting(archive.read("alert_rules"), _BACKLOG_INTERVAL)
    )
    published = alert_system.threshold_alerts.read().unionByName(
        alert_system.window_alerts.read()
    )
    return wire.decode_as_text(published).select("topic", "msg_key", "msg_value")
