"""Tables built from the raw readings topics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airwarden.functions import clock, wire
from airwarden.settings import METRICS
from airwarden.sources.batches import Batch, Journal, Load
from airwarden.sources.table import Table
from airwarden.streaming.jobs import Job, force_evaluation, to_batch_sink
from airwarden.tables.loading import POSITION_SCHEMA, DeliveryLedger, cached

QUARANTINE_SCHEMA = f"{POSITION_SCHEMA}, broker_ts timestamp, msg_key binary, msg_value binary, reason string"


def with_reason(messages: DataFrame, reason: Column, *raw_cols: str) -> DataFrame:
    """Add a rejection reason column, and null out ``raw_cols`` on valid rows to keep them small."""
    validated = messages.withColumn("reason", reason)
    return validated.withColumns(
        {name: F.when(F.col("reason").isNotNull(), F.col(name)) for name in raw_cols}
    )


class IngestedReadings:
    """Typed readings partitioned by event date, plus a quarantine table. Each distinct message goes to exactly one.

    Ingestion parses strictly. ``redrive`` reprocesses quarantined messages with lenient parsing.
    """

    SCHEMA = (
        f"{POSITION_SCHEMA}, recovered boolean, sensor_id bigint, event_ts timestamp, time_source string, "
        "temperature double, humidity double, event_date date"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = Table(
            spark, f"{folder}/readings", self.SCHEMA, partition_by="event_date"
        )
        self.quarantine = Table(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
        self._ledger = DeliveryLedger(spark, f"{folder}/ledger")

    def apply(self, messages: DataFrame, load: Load) -> None:
        if self._ledger.holds(load):
            return
        reason = (
            F.when(~F.col("is_object"), "not a JSON object")
            .when(F.col("event_ts").isNull(), "no event time")
            .when(F.coalesce(*METRICS).isNull(), "no measure")
        )
        decoded = wire.decode_readings(messages, "sensor_id", "event_ts", *METRICS)
        validated = with_reason(decoded, reason, "msg_key", "msg_value").drop(
            "is_object", "epoch_seconds", "ts_type"
        )
        with self._ledger.first_deliveries(messages, validated, load) as new_messages:
            valid = new_messages.where(F.col("reason").isNull()).withColumn(
                "time_source", F.lit("seconds")
            )
            self.table.append(self._as_stored(valid, recovered=False), load)
            self.quarantine.append(
                new_messages.where(F.col("reason").isNotNull()), load
            )
        self.table.compact()

    def redrive(self) -> None:
        """Move quarantined messages with a recoverable metric into the table; the rest keep their rejection reason.

        Readings are upserted by topic, partition and offset before they are removed from quarantine, so retrying after
        a failure between the two writes creates no duplicates.
        """
        has_measure = F.coalesce(*METRICS).isNotNull()
        with cached(wire.decode_readings_lenient(self.quarantine.read())) as reparsed:
            recovered = self._as_stored(reparsed.where(has_measure), recovered=True)
            if not recovered.isEmpty():
                self.table.upsert(
                    recovered,
                    ["event_date", *wire.MESSAGE_POSITION_COLUMNS],
                    lambda df: df.distinct(),
                )
                self.quarantine.replace(reparsed.where(~has_measure))

    def read(self) -> DataFrame:
        """Return the readings that passed strict validation, with metrics as integers."""
        valid = self.table.read().where(~F.col("recovered"))
        return valid.select(
            *wire.MESSAGE_POSITION_COLUMNS,
            "sensor_id",
            "event_ts",
            *(F.col(name).cast("int") for name in METRICS),
        )

    def rejected(self) -> DataFrame:
        """Return each rejected message: its reading if ``recovered``, otherwise its topic, partition and offset."""
        recovered = self.table.read().where("recovered").drop("event_date")
        quarantined = self.quarantine.read().select(
            *wire.MESSAGE_POSITION_COLUMNS, F.lit(False).alias("recovered")
        )
        return recovered.unionByName(quarantined, allowMissingColumns=True)

    def _as_stored(self, readings: DataFrame, recovered: bool) -> DataFrame:
        flagged = readings.withColumns(
            {"recovered": F.lit(recovered), "event_date": clock.utc_date("event_ts")}
        )
        return flagged.select(*self.table.schema.names)


class DeduplicatedMessages:
    """Messages deduplicated across producer retries and replays. Each partition must arrive in offset order.

    Duplicates share a topic, partition, key and value, and the one with the lowest offset is kept. Messages with a null
    key must also share an offset. Duplicates can arrive arbitrarily far apart, so the streaming state counts deliveries
    per SHA-256 fingerprint, and a message is new if all its deliveries are in the current batch. Each batch looks up
    only its own fingerprints, and payloads are never stored in state.
    """

    SCHEMA = f"{POSITION_SCHEMA}, broker_ts timestamp, msg_key binary, msg_value binary"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._kept = Journal(spark, path, self.SCHEMA)

    def job(self, messages: DataFrame, checkpoint_dir: str) -> Job:
        content = F.struct(
            "msg_offset", "topic", "partition_id", "broker_ts", "msg_key", "msg_value"
        )
        deliveries = messages.select(
            _fingerprint().alias("fingerprint"), content.alias("content")
        )
        delivery_counts = deliveries.groupBy("fingerprint").agg(
            F.count("*").alias("so_far")
        )
        combined = delivery_counts.unionByName(deliveries, allowMissingColumns=True)
        return to_batch_sink(
            combined, self._keep_new, checkpoint_dir, "update"
        ).with_large_state()

    def read(self) -> DataFrame:
        return self._kept.read()

    def _keep_new(self, batch_df: DataFrame, batch: Batch) -> None:
        if self._kept.holds(batch):
            force_evaluation(batch_df)
            return
        is_new = (F.count("content") == F.max("so_far")).alias("is_new")
        deduplicated = batch_df.groupBy("fingerprint").agg(
            F.min("content").alias("earliest"), is_new
        )
        self._kept.append(deduplicated.where("is_new").select("earliest.*"), batch)


def _fingerprint() -> Column:
    keyless_offset = F.when(F.col("msg_key").isNull(), F.col("msg_offset"))
    # Including the lengths makes the key/value boundary unambiguous and distinguishes null from empty.
    header = F.to_json(
        F.struct(
            "topic",
            "partition_id",
            keyless_offset,
            F.length("msg_key"),
            F.length("msg_value"),
        )
    )
    parts = [
        header.cast("binary"),
        *(F.coalesce(name, F.lit(b"")) for name in ("msg_key", "msg_value")),
    ]
    return F.unhex(F.sha2(F.concat(*parts), 256))
