"""Tables built from the alert topics, which have at-least-once delivery and re-emit alerts after a restart."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airwarden.functions import clock, wire
from airwarden.functions.measures import all_not_null
from airwarden.settings import WINDOW_ALERT_SUFFIX
from airwarden.sources.batches import Batch, Journal, Load
from airwarden.sources.files import Scratch
from airwarden.sources.table import Table
from airwarden.streaming.jobs import Job, to_batch_sink
from airwarden.tables.loading import DeliveryLedger
from airwarden.tables.messages import QUARANTINE_SCHEMA, with_reason


class ThresholdAlertLog:
    """One row per temperature or humidity alert, holding its earliest detection and its delivery count.

    Alerts are deduplicated by topic and message key. Each message with a null key is a separate alert.
    The table is partitioned by send date, and only partitions containing a repeated alert are rewritten.
    """

    _KEY = ("tenant", "metric", "msg_key")
    SCHEMA = (
        "tenant string, metric string, partition_id int, msg_offset bigint, detected_at double, "
        "incident_timestamp double, measure int, deliveries bigint, msg_key binary, sent_date date"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = Table(
            spark, f"{folder}/alerts", self.SCHEMA, partition_by="sent_date"
        )
        self.quarantine = Journal(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
        self._ledger = DeliveryLedger(spark, f"{folder}/ledger")

    def job(self, messages: DataFrame, checkpoint_dir: str) -> Job:
        """Build the streaming job. Its state tracks each key's send dates, so a batch reads only those partitions."""
        keyed = messages.where(
            all_not_null("msg_key") & ~F.col("topic").endswith(WINDOW_ALERT_SUFFIX)
        )
        sent_dates = F.collect_set(clock.utc_date("broker_ts")).alias("days")
        partition_index = (
            keyed.groupBy(F.xxhash64("topic", "msg_key")).agg(sent_dates).select("days")
        )

        def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
            with Scratch() as scratch:
                materialized = scratch.materialize(batch_df)
                partitions = self.table.partitions_of(
                    materialized.select(F.explode("days").alias("sent_date"))
                )
                self.apply(
                    materialized.where("days IS NULL").drop("days"),
                    batch,
                    within=partitions,
                )

        combined = partition_index.unionByName(messages, allowMissingColumns=True)
        return to_batch_sink(
            combined, upsert_batch, checkpoint_dir, "update"
        ).with_large_state()

    def apply(
        self, messages: DataFrame, load: Load, within: Collection[str] | None = None
    ) -> None:
        """Upsert valid alerts and quarantine the rest. ``within`` optionally limits the date partitions searched."""
        if self._ledger.holds(load):
            return
        reason = (
            F.when(~F.col("is_object"), "not a JSON object")
            .when(F.col("detected_at").isNull(), "no detection time")
            .when(F.col("measure").isNull(), "no measure")
        )
        validated = with_reason(
            wire.decode_threshold_alerts(messages), reason, "msg_value"
        )
        with self._ledger.first_deliveries(messages, validated, load) as new_messages:
            valid = new_messages.where(F.col("reason").isNull()).withColumn(
                "deliveries", F.lit(1)
            )
            self.table.upsert(
                valid.select(*self.table.schema.names),
                self._KEY,
                self._first_detections,
                load,
                within,
            )
            self.quarantine.append(
                new_messages.where(F.col("reason").isNotNull()), load
            )

    def read(self) -> DataFrame:
        return self.table.read().drop("msg_key", "sent_date")

    def _first_detections(self, deliveries: DataFrame) -> DataFrame:
        def fallback_key(name: str) -> Column:
            return F.when(F.col("msg_key").isNull(), F.col(name)).alias(
                f"keyless_{name}"
            )

        detection = F.struct(
            "detected_at",
            "partition_id",
            "msg_offset",
            "incident_timestamp",
            "measure",
            "sent_date",
        )
        aggregated = deliveries.groupBy(
            *self._KEY, fallback_key("partition_id"), fallback_key("msg_offset")
        ).agg(F.min(detection).alias("first"), F.sum("deliveries").alias("deliveries"))
        return aggregated.select("*", "first.*").hint("rebalance", "sent_date")


class LatestWindowAlerts:
    """The latest revision of each window alert, keyed by topic, window and code."""

    _KEY = ("topic", "window_start", "window_end", "code")
    SCHEMA = (
        "topic string, window_start timestamp, window_end timestamp, code string, t_avg double, h_avg double, "
        "message string, first_sent timestamp, last_sent timestamp, revisions bigint, "
        "partition_id int, msg_offset bigint, window_date date"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = Table(
            spark, f"{folder}/alerts", self.SCHEMA, partition_by="window_date"
        )
        self._ledger = DeliveryLedger(spark, f"{folder}/ledger")

    def apply(self, messages: DataFrame, load: Load) -> None:
        if self._ledger.holds(load):
            return
        decoded = wire.decode_window_alerts(
            messages.where(F.col("topic").endswith(WINDOW_ALERT_SUFFIX))
        )
        valid = decoded.where(all_not_null(*self._KEY)).drop(
            "msg_key", "msg_value", "ts_type", "run_time"
        )
        revision_cols = {
            "first_sent": F.col("broker_ts"),
            "last_sent": F.col("broker_ts"),
            "revisions": F.lit(1),
            "window_date": clock.utc_date("window_start"),
        }
        with self._ledger.first_deliveries(messages, valid, load) as new_alerts:
            self.table.merge(
                new_alerts.withColumns(revision_cols).select(*self.table.schema.names),
                self._latest,
                load,
            )

    def read(self) -> DataFrame:
        return self.table.read().drop("partition_id", "msg_offset", "window_date")

    def _latest(self, revisions: DataFrame) -> DataFrame:
        merged = revisions.groupBy("window_date", *self._KEY).agg(
            F.max(
                F.struct(
                    "last_sent",
                    "partition_id",
                    "msg_offset",
                    "t_avg",
                    "h_avg",
                    "message",
                )
            ).alias("latest"),
            F.min("first_sent").alias("first_sent"),
            F.sum("revisions").alias("revisions"),
        )
        return merged.select("*", "latest.*")
