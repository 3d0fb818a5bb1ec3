"""Sources and sinks for keyed messages, backed by Kafka topics or a directory that emulates them.

Both implementations read messages in the archive schema and write DataFrames with ``topic``, ``msg_key`` and
``msg_value`` columns, so jobs can use them interchangeably.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Literal, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airwarden.sources.archive import MESSAGE_SCHEMA, stream_parquet
from airwarden.sources.batches import Batch, claim_output, draft_in
from airwarden.sources.files import Location

# Kafka JAAS login module for each family of username/password SASL mechanisms.
_LOGIN_MODULES = {
    "PLAIN": "org.apache.kafka.common.security.plain.PlainLoginModule",
    "SCRAM": "org.apache.kafka.common.security.scram.ScramLoginModule",
}
# Sentinel offsets recognized by the Kafka connector.
_EARLIEST, _LATEST = -2, -1

Offsets = Mapping[str, Mapping[int, int]]
"""Boundary offsets by topic and partition: inclusive as a start, exclusive as an end.

An omitted partition lies entirely after the boundary.
"""


def offsets_from_json(text: str) -> Offsets:
    """Parse offsets in the JSON format of Spark's Kafka connector: ``{"topic": {"0": 120, "1": 87}}``."""
    return {
        topic: {int(partition): int(offset) for partition, offset in offsets.items()}
        for topic, offsets in json.loads(text).items()
    }


class Channel(Protocol):
    path: str | None
    """The message directory, or None for Kafka."""

    def read(self, before: Offsets | None = None) -> DataFrame:
        """Read all messages, or only those before the given offsets, ignoring the streaming start position."""

    def stream(self, max_per_batch: int | None = None) -> DataFrame:
        """Stream from the start position. ``max_per_batch`` limits offsets for Kafka and files for a directory."""

    def starting_at(self, start: Offsets) -> "Channel":
        """Return a channel whose new streams receive exactly the messages that ``read(start)`` excludes."""

    def write(self, messages: DataFrame) -> None:
        """Write a static DataFrame of messages."""

    def publish(self, messages: DataFrame, batch: Batch, amendment: int = 0) -> None:
        """Publish a micro-batch. Replays are idempotent for a directory but produce duplicates in Kafka.

        The ``amendment`` number distinguishes additional writes made between this batch and the next.
        """

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return an append-mode writer for a stream of messages."""


@dataclass(frozen=True)
class KafkaConfig:
    """Kafka connection settings. The password is excluded from ``repr``."""

    servers: Sequence[str]
    security_protocol: str = "PLAINTEXT"
    sasl_mechanism: str = "PLAIN"
    username: str | None = None
    password: str | None = field(default=None, repr=False)

    def options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": ",".join(self.servers),
            "kafka.security.protocol": self.security_protocol,
        }
        if self.security_protocol.startswith("SASL"):
            options["kafka.sasl.mechanism"] = self.sasl_mechanism
            options["kafka.sasl.jaas.config"] = self._login()
        return options

    def _login(self) -> str:
        module = _LOGIN_MODULES.get(self.sasl_mechanism.split("-")[0])
        if module is None:
            raise ValueError(f"unsupported SASL mechanism {self.sasl_mechanism}")
        if self.username is None or self.password is None:
            raise ValueError(
                f"{self.security_protocol} needs a user name and a password"
            )
        return f"{module} required username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)};"


def _quote_jaas_value(text: str) -> str:
    escapes = {"\\": "\\\\", '"': '\\"', "\n": "\\n", "\r": "\\r"}
    return '"' + text.translate(str.maketrans(escapes)) + '"'


def from_kafka_columns(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        "topic",
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("timestampType").alias("ts_type"),
    )


def to_kafka_columns(messages: DataFrame) -> DataFrame:
    return messages.select(
        "topic", F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


def _filter_by_offsets(
    messages: DataFrame, boundary: Offsets, *, before: bool
) -> DataFrame:
    """Keep messages on one side of the offset boundary, which has one row per partition and is safe to broadcast."""
    offset_rows = [
        {"topic": topic, "partition_id": partition, "cut": offset}
        for topic, offsets in boundary.items()
        for partition, offset in offsets.items()
    ]
    if not offset_rows:
        return messages.limit(0) if before else messages
    offsets_df = F.broadcast(
        messages.sparkSession.createDataFrame(pa.Table.from_pylist(offset_rows))
    )
    offset = F.coalesce(
        "msg_offset", F.raise_error("offsets were given, but these messages have none")
    )
    is_before = F.coalesce(offset < F.col("cut"), F.lit(False))
    return (
        messages.join(offsets_df, ["topic", "partition_id"], "left")
        .where(is_before == before)
        .select(*messages.columns)
    )


@dataclass(frozen=True)
class KafkaChannel:
    """Reads the given topics and writes each message to the topic in its row, with at-least-once delivery.

    Requires Spark's Kafka connector, which can only seek when given an offset for every partition, including empty
    ones that cannot be discovered by reading. Without the partition counts in ``partitions``, the channel therefore
    scans the full history and filters by offset.
    """

    spark: SparkSession
    broker: KafkaConfig
    topics: Sequence[str]
    start: Literal["earliest", "latest"] | Offsets = "earliest"
    """Starting offsets for a stream that has no checkpoint yet."""
    partitions: int | Mapping[str, int] | None = None
    source_options: Mapping[str, str] = field(default_factory=dict)
    """Extra connector options applied to all reads, such as ``minPartitions``."""
    connector: str = "kafka"
    path = None

    def batch_options(self, before: Offsets | None = None) -> dict[str, str]:
        return {
            **self._source("earliest"),
            "endingOffsets": self._seek(before, _LATEST) or "latest",
        }

    def stream_options(self, max_per_batch: int | None = None) -> dict[str, str]:
        start = (
            self.start
            if isinstance(self.start, str)
            else self._seek(self.start, _EARLIEST) or "earliest"
        )
        rate_limit = (
            {}
            if max_per_batch is None
            else {"maxOffsetsPerTrigger": str(max_per_batch)}
        )
        return {**self._source(start), **rate_limit}

    def read(self, before: Offsets | None = None) -> DataFrame:
        reader = self.spark.read.format(self.connector).options(
            **self.batch_options(before)
        )
        messages = from_kafka_columns(reader.load())
        return (
            messages
            if before is None
            else _filter_by_offsets(messages, before, before=True)
        )

    def stream(self, max_per_batch: int | None = None) -> DataFrame:
        reader = self.spark.readStream.format(self.connector).options(
            **self.stream_options(max_per_batch)
        )
        messages = from_kafka_columns(reader.load())
        can_seek = isinstance(self.start, str) or self.partitions
        return (
            messages
            if can_seek
            else _filter_by_offsets(messages, self.start, before=False)
        )

    def starting_at(self, start: Offsets) -> "KafkaChannel":
        return replace(self, start=start)

    def write(self, messages: DataFrame) -> None:
        to_kafka_columns(messages).write.format(self.connector).options(
            **self.broker.options()
        ).mode("append").save()

    def publish(self, messages: DataFrame, batch: Batch, amendment: int = 0) -> None:
        self.write(messages)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            to_kafka_columns(messages)
            .writeStream.format(self.connector)
            .options(**self.broker.options())
        )

    def _source(self, start: str) -> dict[str, str]:
        subscription = {"subscribe": ",".join(self.topics), "startingOffsets": start}
        return {**self.broker.options(), **self.source_options, **subscription}

    def _seek(self, boundary: Offsets | None, default_offset: int) -> str | None:
        """Return offset JSON covering every partition, or None if the boundary or partition counts are missing."""
        if boundary is None or not self.partitions:
            return None
        counts = (
            dict.fromkeys(self.topics, self.partitions)
            if isinstance(self.partitions, int)
            else self.partitions
        )
        defaults = {
            topic: dict.fromkeys(range(counts[topic]), default_offset)
            for topic in self.topics
        }
        return json.dumps(
            {
                topic: {**offsets, **boundary.get(topic, {})}
                for topic, offsets in defaults.items()
            }
        )


@dataclass(frozen=True)
class FolderChannel:
    """Stores messages as Parquet files, with one subdirectory per topic. Supports a single producer.

    Only Kafka assigns partitions and offsets. Messages captured from Kafka can be filtered by offset; messages
    written by this channel have no offsets, so filtering them raises an error.
    """

    spark: SparkSession
    path: str
    start: Offsets = field(default_factory=dict)

    def read(self, before: Offsets | None = None) -> DataFrame:
        self._prepare()
        messages = (
            self.spark.read.schema(MESSAGE_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(self.path)
        )
        return (
            messages
            if before is None
            else _filter_by_offsets(messages, before, before=True)
        )

    def stream(self, max_per_batch: int | None = None) -> DataFrame:
        self._prepare()
        rate_limit = (
            {} if max_per_batch is None else {"maxFilesPerTrigger": max_per_batch}
        )
        messages = stream_parquet(
            self.spark,
            self.path,
            MESSAGE_SCHEMA,
            recursiveFileLookup="true",
            **rate_limit,
        )
        return _filter_by_offsets(messages, self.start, before=False)

    def starting_at(self, start: Offsets) -> "FolderChannel":
        return replace(self, start=start)

    def write(self, messages: DataFrame) -> None:
        self._require_no_file_sink()
        self._stored(messages).write.mode("append").partitionBy("sent_to").parquet(
            self.path
        )

    def publish(self, messages: DataFrame, batch: Batch, amendment: int = 0) -> None:
        """Publish a batch atomically per topic. A replay adds only the topics that an interrupted run missed."""
        self._require_no_file_sink()
        root = Location(self.spark, self.path)
        claim_output(root, batch.stream)
        batch_name = (
            f"batch-{batch.number}-amendment-{amendment}"
            if amendment
            else f"batch-{batch.number}"
        )
        with draft_in(root) as staging_dir:
            self._stored(messages).write.partitionBy("sent_to").parquet(
                staging_dir.path
            )
            for topic_dir in staging_dir.find("sent_to=*"):
                target_dir = root / f"{topic_dir}/{batch_name}"
                if not target_dir.exists():
                    (root / topic_dir).make_folder()
                    (staging_dir / topic_dir).move_to(target_dir)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        if self._has("sent_to=*") and not self._has("_spark_metadata"):
            raise ValueError(
                f"{self.path} holds another producer's messages, which an appending stream would hide"
            )
        return (
            self._stored(messages)
            .writeStream.format("parquet")
            .partitionBy("sent_to")
            .option("path", self.path)
        )

    def _require_no_file_sink(self) -> None:
        if self._has("_spark_metadata"):
            raise ValueError(
                f"{self.path} belongs to an appending stream, whose readers would not see these messages"
            )

    def _has(self, pattern: str) -> bool:
        return bool(Location(self.spark, self.path).find(pattern))

    def _prepare(self) -> None:
        location = Location(self.spark, self.path)
        if not location.exists():
            location.make_folder()

    @staticmethod
    def _stored(messages: DataFrame) -> DataFrame:
        broker_ts = F.current_timestamp().alias("broker_ts")
        return messages.select(
            "msg_key", "msg_value", "topic", broker_ts, F.col("topic").alias("sent_to")
        )
