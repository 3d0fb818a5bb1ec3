"""End-to-end alerting pipeline for one tenant: the readings topic, both alert jobs and their output topics."""

import posixpath
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airwarden import alerts
from airwarden.functions import clock, wire
from airwarden.session import overridden
from airwarden.settings import (
    DEFAULT_LIMITS,
    DEFAULT_WINDOWING,
    WINDOW_ALERT_SUFFIX,
    Limits,
    TopicNames,
    Windowing,
)
from airwarden.sources.batches import Batch
from airwarden.sources.channels import KafkaConfig, Channel, FolderChannel, KafkaChannel
from airwarden.streaming.guard import GuardedWindows
from airwarden.streaming.jobs import (
    BatchSink,
    Job,
    drain_concurrently,
    print_batch,
    to_channel,
)
from airwarden.tables.alert_changes import AlertChanges, standing_alerts
from airwarden.tables.backlog import BacklogWindows
from airwarden.tables.corrections import CorrectionTopic, LateRepairs, corrected_alerts

_TOTALS = ("published", "temperature_alerts", "humidity_alerts", "window_alerts")
_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def _use_concurrent_file_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Let each task write to several topics' files at once instead of buffering and sorting all its messages.

    A file sink reads this setting on every batch, so the context must stay open for the lifetime of the stream.
    """
    return overridden(
        spark, {_MAX_FILE_WRITERS_KEY: spark.conf.get(_MAX_FILE_WRITERS_KEY, "4")}
    )


def publish_readings(
    readings: DataFrame, channel: Channel, topic: str, progress: str | None = None
) -> None:
    """Publish a table or a stream's backlog in the sensor wire format. Streams need a ``progress`` checkpoint path."""
    messages = wire.encode_readings(readings, topic)
    with _use_concurrent_file_writers(readings.sparkSession):
        if not readings.isStreaming:
            channel.write(messages)
        elif progress is None:
            raise ValueError("publishing a stream needs a progress folder")
        else:
            to_channel(messages, channel, progress).drain()


def compact_job(
    messages: DataFrame, channel: Channel, topic: str, progress: str
) -> Job:
    """Build a job that republishes readings with only their measurements."""
    readings = wire.decode_readings(messages, "temperature", "humidity")
    return to_channel(wire.encode_compact(readings, topic), channel, progress)


def window_alert_job(
    messages: DataFrame,
    rules: DataFrame,
    channel: Channel,
    topic: str,
    progress: str,
    windowing: Windowing = DEFAULT_WINDOWING,
    *,
    provisional: bool = False,
) -> Job:
    """Build a job that publishes a window's alerts when it closes, or on every update if ``provisional`` is set."""
    alert_messages = wire.encode_window_alerts(
        alerts.window_alerts(messages, rules, windowing), topic
    )
    return to_channel(
        alert_messages, channel, progress, "update" if provisional else "append"
    )


def make_alert_sink(rules: DataFrame, channel: Channel, topic: str) -> BatchSink:
    """Create a sink that publishes alerts for window means, using a snapshot of the current rules."""
    bands = alerts.snapshot_rule_bands(rules)
    started_at = datetime.now(UTC)

    def publish_alerts(means: DataFrame, batch: Batch) -> None:
        channel.publish(
            wire.encode_window_alerts(
                alerts.build_window_alerts(means, bands, started_at), topic
            ),
            batch,
        )

    return publish_alerts


def tenant_alert_job(
    messages: DataFrame,
    rules: DataFrame,
    channel: Channel,
    progress: str,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> Job:
    """Build a multi-tenant job that averages each readings topic separately and routes alerts to per-tenant topics.

    All tenants share one watermark. Event times are capped at the arrival time so that one tenant's clock skew
    cannot close other tenants' windows early.
    """
    alerts_df = alerts.window_alerts(
        messages, rules, windowing, by=["topic"], future_clocks=False
    )
    return to_channel(
        wire.encode_window_alerts(
            alerts_df, wire.tenant_topic_with_suffix(WINDOW_ALERT_SUFFIX)
        ),
        channel,
        progress,
    )


@dataclass(frozen=True)
class AlertSystem:
    """A tenant's alert jobs. Each checkpoints to its own subdirectory of ``progress`` and can restart independently."""

    topics: TopicNames
    readings: Channel
    threshold_alerts: Channel
    window_alerts: Channel
    progress: str
    limits: Limits = DEFAULT_LIMITS
    windowing: Windowing = DEFAULT_WINDOWING
    fractional: bool = False
    """Whether threshold alerts accept any JSON number rather than only integers."""
    max_ahead: float | None = None
    """Readings with an event time more than this many seconds after their arrival do not advance the watermark."""
    correction_topic: str | None = None
    """Topic for late-data corrections to alerts that are published only once."""

    @classmethod
    def on_broker(
        cls,
        spark: SparkSession,
        broker: KafkaConfig,
        topics: TopicNames,
        progress: str,
        connector: str = "kafka",
    ) -> "AlertSystem":
        subscriptions = (
            [topics.readings],
            [topics.temperature_alerts, topics.humidity_alerts],
            [topics.window_alerts],
        )
        return cls(
            topics,
            *(
                KafkaChannel(spark, broker, sub, connector=connector)
                for sub in subscriptions
            ),
            progress,
        )

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, topics: TopicNames, progress: str
    ) -> "AlertSystem":
        names = ("readings", "threshold_alerts", "window_alerts")
        channels = [
            FolderChannel(spark, posixpath.join(folder, name)) for name in names
        ]
        return cls(topics, *channels, progress)

    def reading(self, **overrides: object) -> "AlertSystem":
        """Return a copy with the given readings channel settings overridden, such as the ``start`` position."""
        return replace(self, readings=replace(self.readings, **overrides))

    def publish(self, readings: DataFrame) -> None:
        publish_readings(
            readings, self.readings, self.topics.readings, self._progress_of("publish")
        )

    def alert_on_backlog(
        self, rules: DataFrame, max_per_batch: int | None = None
    ) -> None:
        """Run both jobs concurrently over the topic's current backlog, also alerting on windows that are still open.

        No reading is treated as late. Alerts are updated and retracted as readings arrive, so the final alerts do not
        depend on the batch size, how the readings were split across runs, or the rules used by previous runs.
        """
        output = self.window_alerts, self.topics.window_alerts
        changes = AlertChanges(
            self._progress_of("windows"), rules, *output, self.windowing, per_rule=True
        )
        window_job = changes.job(
            self.readings.stream(max_per_batch), self._progress_of("window_changes")
        )
        with _use_concurrent_file_writers(rules.sparkSession):
            drain_concurrently(self._threshold_job(max_per_batch), window_job)
        changes.adopt_rules()

    def catch_up(
        self, rules: DataFrame, max_per_batch: int | None = None
    ) -> BacklogWindows:
        """Like ``alert_on_backlog``, but alert only once per window, when it is closed at the end of a backlog."""
        output = self.window_alerts, self.topics.window_alerts
        settings = (
            self.windowing,
            self.max_ahead,
            self._corrections(rules) if self.correction_topic else None,
        )
        windows = BacklogWindows(
            self._progress_of("backlog_windows"), rules, *output, *settings
        )
        window_job = windows.job(
            self.readings.stream(max_per_batch), self._progress_of("backlog")
        )
        drain_concurrently(self._threshold_job(max_per_batch), window_job)
        windows.deliver()
        return windows

    def start_alerting(
        self,
        rules: DataFrame,
        every: str,
        max_per_batch: int | None = None,
        *,
        backlog_first: bool = False,
    ) -> list[StreamingQuery]:
        """Start both jobs as independent queries that run until stopped. Each window alerts once, after it closes.

        Future-dated and late readings are stored by ``guard("live")``. With ``backlog_first``, the window job first
        drains the current backlog without closing any window, so none of it is treated as late. If
        ``correction_topic`` is set, a third query corrects the alerts for readings that still arrive late.
        """
        guard = self.guard("live", max_per_batch)
        checkpoint_dir = self._progress_of("final_window_alerts")
        alert_sink = guard.recording(
            make_alert_sink(rules, self.window_alerts, self.topics.window_alerts)
        )
        queries = [self._threshold_job(max_per_batch).start(every)]
        try:
            if backlog_first:
                guard.job(
                    alert_sink, checkpoint_dir, "append", hold_windows=True
                ).drain(flush=False)
            queries.append(guard.job(alert_sink, checkpoint_dir, "append").start(every))
            if self.correction_topic:
                queries.append(self.repair_job(rules).start(every))
        except BaseException:
            for query in queries:
                query.stop()
            raise
        return queries

    def repair_job(self, rules: DataFrame) -> Job:
        """Build a job that corrects alerts for the late readings ``start_alerting`` stored in this or earlier runs."""
        repairs = LateRepairs(
            self._progress_of("repaired_windows"),
            self.guard("live"),
            self._corrections(rules),
        )
        return repairs.job(self._progress_of("repairs"))

    def correction_channel(self) -> Channel:
        """Return the corrections channel: a topic on the window alerts' broker, or a sibling directory."""
        if self.correction_topic is None:
            raise ValueError("corrections need a topic")
        if self.window_alerts.path:
            return replace(
                self.window_alerts, path=f"{self.window_alerts.path}_corrections"
            )
        return replace(self.window_alerts, topics=[self.correction_topic])

    def corrected_alerts(self) -> DataFrame:
        """Return the alerts from ``catch_up`` or ``start_alerting`` with their corrections applied."""
        return corrected_alerts(
            self.window_alerts.read(), self.correction_channel().read()
        )

    def watch(self, rules: DataFrame, max_per_batch: int | None = None) -> None:
        """Print the alerts updated by each batch of the backlog. ``guard("console")`` stores the excluded readings."""
        bands = alerts.snapshot_rule_bands(rules)
        started_at = datetime.now(UTC)

        def print_alerts(means: DataFrame, batch: Batch) -> None:
            print_batch(alerts.build_window_alerts(means, bands, started_at), batch)

        self.guard("console", max_per_batch).job(
            print_alerts, self._progress_of("console")
        ).drain()

    def guard(self, job_name: str, max_per_batch: int | None = None) -> GuardedWindows:
        messages = self.readings.stream(max_per_batch)
        folder = self._progress_of(f"{job_name}_guard")
        return GuardedWindows.of_messages(
            messages, folder, self.windowing, self.max_ahead
        )

    def daily_alerts(self) -> DataFrame:
        """Aggregate the alert topics into alert counts and min/max measurements per ``kind`` and UTC event date."""
        breaches = wire.decode_threshold_alerts(
            self.threshold_alerts.read(), fractional=self.fractional
        )
        incident_date = clock.utc_date(clock.event_time(F.col("incident_timestamp")))
        measure = F.col("measure").cast("double")
        per_reading = breaches.groupBy(
            F.col("metric").alias("kind"), incident_date.alias("event_date")
        ).agg(
            F.count("*").alias("alert_count"),
            F.count_if(measure != F.rint(measure)).alias("fractional_count"),
            F.min(measure).alias("min_measure"),
            F.max(measure).alias("max_measure"),
        )
        per_window = standing_alerts(self.window_alerts.read()).groupBy(
            F.lit("window").alias("kind"),
            clock.utc_date("window_start").alias("event_date"),
        )
        return per_reading.unionByName(
            per_window.agg(F.count("*").alias("alert_count")), allowMissingColumns=True
        )

    def daily_totals(self) -> DataFrame:
        """Count the messages and alerts currently in the topics per UTC event date."""
        readings = wire.decode_readings(self.readings.read(), "event_ts")
        published_counts = readings.groupBy(
            F.lit("published"), clock.utc_date("event_ts")
        ).count()
        alert_counts = self.daily_alerts().select(
            F.concat("kind", F.lit("_alerts")), "event_date", "alert_count"
        )
        counts = published_counts.union(alert_counts).toDF(
            "total", "event_date", "count"
        )
        return counts.groupBy("event_date").agg(
            *(
                F.sum(
                    F.when(F.col("total") == name, F.col("count")).otherwise(0)
                ).alias(name)
                for name in _TOTALS
            )
        )

    def _corrections(self, rules: DataFrame) -> CorrectionTopic:
        return CorrectionTopic(rules, self.correction_channel(), self.correction_topic)

    def _threshold_job(self, max_per_batch: int | None) -> Job:
        alert_messages = alerts.threshold_alerts(
            self.readings.stream(max_per_batch), self.limits, fractional=self.fractional
        )
        return to_channel(
            alert_messages, self.threshold_alerts, self._progress_of("threshold_alerts")
        )

    def _progress_of(self, job_name: str) -> str:
        return posixpath.join(self.progress, job_name)
