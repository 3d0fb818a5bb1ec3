"""A fake data source with the Kafka connector's schema and options, for testing without a broker.

It rejects the options that the connector's guide documents as invalid. ``kafka.bootstrap.servers`` is a directory with
one log file per partition and ``*.sent`` files for produced messages. The data source runs in Spark's Python workers,
so its classes are defined inside a function to be pickled by value.
"""

import json
import time
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import datasource


def create_fake_kafka_source() -> type[datasource.DataSource]:
    earliest, latest = -2, -1

    class Log:
        def __init__(self, options, is_stream):
            self.options = options
            reserved_options = {
                "auto.offset.reset",
                "enable.auto.commit",
                "key.deserializer",
                "value.deserializer",
            }
            if any(f"kafka.{name}" in options for name in reserved_options):
                raise ValueError("a consumer setting is not supported")
            if (
                sum(
                    name in options
                    for name in ("subscribe", "subscribePattern", "assign")
                )
                != 1
            ):
                raise ValueError("exactly one way to subscribe must be given")
            if int(options.get("minPartitions", 1)) <= 0:
                raise ValueError("minPartitions must be positive")
            if is_stream and "endingOffsets" in options:
                raise ValueError("ending offset not valid in streaming queries")
            self.start = self._offsets(
                "startingOffsets", "latest" if is_stream else "earliest"
            )
            self.end = self._offsets("endingOffsets", "latest")
            if not is_stream and latest in self.start.values():
                raise ValueError("starting offset can't be latest for batch queries")
            if earliest in self.end.values():
                raise ValueError("ending offset can't be earliest for batch queries")

        def partitions(self):
            directory = Path(self.options["kafka.bootstrap.servers"])
            logs = {}
            sent_messages = [
                message
                for file in sorted(directory.glob("*.sent"))
                for message in json.loads(file.read_text())
            ]
            for topic in self.options["subscribe"].split(","):
                logs[f"{topic}-0"] = []
                logs |= {
                    file.stem: json.loads(file.read_text())
                    for file in directory.glob(f"{topic}-*.log")
                }
                logs[f"{topic}-0"] += [
                    (key, json.dumps(value), time.time())
                    for target_topic, key, value in sent_messages
                    if target_topic == topic
                ]
            return logs

        def resolved(self, offsets):
            sentinel_offsets = {
                name: {earliest: 0, latest: len(log)}
                for name, log in self.partitions().items()
            }
            return {
                name: sentinel_offsets[name].get(offset, offset)
                for name, offset in offsets.items()
            }

        def between(self, start, end):
            for name, log in self.partitions().items():
                topic, _, partition = name.rpartition("-")
                for offset in range(start[name], end[name]):
                    key, value, epoch_seconds = log[offset]
                    timestamp = datetime.fromtimestamp(epoch_seconds, UTC)
                    yield key.encode(), value.encode(), topic, int(
                        partition
                    ), offset, timestamp, 0

        def _offsets(self, option, default):
            offset_spec = self.options.get(option, default)
            if offset_spec in ("earliest", "latest"):
                return dict.fromkeys(
                    self.partitions(), earliest if offset_spec == "earliest" else latest
                )
            offsets = {
                f"{topic}-{partition}": offset
                for topic, topic_offsets in json.loads(offset_spec).items()
                for partition, offset in topic_offsets.items()
            }
            if offsets.keys() != self.partitions().keys():
                raise ValueError(
                    f"if {option} contains specific offsets, you must specify all partitions"
                )
            return offsets

    class Reader(datasource.DataSourceReader):
        def __init__(self, options):
            self.log = Log(options, is_stream=False)

        def read(self, partition):
            yield from self.log.between(
                self.log.resolved(self.log.start), self.log.resolved(self.log.end)
            )

    class StreamReader(datasource.SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.log = Log(options, is_stream=True)

        def initialOffset(self):
            return self.log.resolved(self.log.start)

        def read(self, start):
            remaining = int(self.log.options.get("maxOffsetsPerTrigger", 2**31))
            end = {}
            for name, log in sorted(self.log.partitions().items()):
                end[name] = min(len(log), start[name] + remaining)
                remaining -= end[name] - start[name]
            return self.readBetweenOffsets(start, end), {
                name: end[name] for name in start
            }

        def readBetweenOffsets(self, start, end):
            return iter(list(self.log.between(start, end)))

    class ProducerMixin:
        def __init__(self, options):
            self.folder = options["kafka.bootstrap.servers"]

        def write(self, rows):
            messages = [
                (row.topic, row.key.decode(), json.loads(row.value)) for row in rows
            ]
            temp_path = Path(self.folder, f"{time.time_ns()}-{uuid.uuid4()}.draft")
            temp_path.write_text(json.dumps(messages))
            temp_path.rename(temp_path.with_suffix(".sent"))
            return datasource.WriterCommitMessage()

    class Writer(ProducerMixin, datasource.DataSourceWriter):
        pass

    class StreamWriter(ProducerMixin, datasource.DataSourceStreamWriter):
        pass

    class StandIn(datasource.DataSource):
        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
                "timestampType int"
            )

        def reader(self, schema):
            return Reader(self.options)

        def simpleStreamReader(self, schema):
            return StreamReader(self.options)

        def writer(self, schema, overwrite):
            return Writer(self.options)

        def streamWriter(self, schema, overwrite):
            return StreamWriter(self.options)

    return StandIn


def write_partition_log(
    directory: Path,
    partition: int,
    messages: Sequence[tuple],
    topic: str = "site_building_sensors",
) -> None:
    """Overwrite a partition's log, starting at offset 0, with messages given in the archive's schema."""
    entries = [
        (key.decode(), value.decode(), sent_at.timestamp())
        for key, value, *_, sent_at, _ in messages
    ]
    (directory / f"{topic}-{partition}.log").write_text(json.dumps(entries))


def read_sent_messages(directory: Path) -> list[list]:
    """Return the topic, key and value of each sent message, sorted by topic and then by send order."""
    messages = [
        message
        for file in sorted(directory.glob("*.sent"))
        for message in json.loads(file.read_text())
    ]
    return sorted(messages, key=lambda message: message[0])
