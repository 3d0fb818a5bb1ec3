"""Configure and run streaming queries: sinks, checkpoints and triggers."""

import sys
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airwarden.operators.tasks import build_task_settings
from airwarden.session import overridden
from airwarden.sources.batches import Batch, Journal, claim_output
from airwarden.sources.channels import Channel
from airwarden.sources.files import Location, Scratch
from airwarden.sources.table import Table
from airwarden.streaming.progress import read_stream_id

BatchSink = Callable[[DataFrame, Batch], None]

DEFAULT_INTERVAL = "1 minute"

_STREAM_SETTINGS = {
    # Merge session windows within each partition, so high-volume sensors shuffle sessions rather than raw rows.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Spark's default: the previous batch's watermark determines lateness. Required by ``read_late_event_watermark_ms``.
    "spark.sql.streaming.statefulOperator.allowMultiple": "true",
}
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Each loaded state store has its own buffers, so with many partitions keep only those of running tasks loaded.
_MANY_STORES_SETTINGS = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


@dataclass(frozen=True)
class Job:
    """A configured streaming query. Each run restores offsets, watermark and state from the ``progress`` checkpoint."""

    spark: SparkSession
    writer: DataStreamWriter
    progress: str
    file_sink: str | None = None
    """Output path of Spark's file sink, if used. With a new checkpoint, the sink would skip batch IDs it has seen."""
    has_large_state: bool = False

    def with_large_state(self) -> "Job":
        """Use RocksDB for per-sensor or per-message state that exceeds the heap, unless the session sets a provider."""
        return replace(self, has_large_state=True)

    def start(self, every: str = DEFAULT_INTERVAL) -> StreamingQuery:
        """Trigger a micro-batch at a fixed interval until the query is stopped."""
        return self._launch({"processingTime": every}, flush=True)

    def start_backlog(self, *, flush: bool = True) -> StreamingQuery:
        """Process all currently available data, then stop.

        With ``flush``, a final no-data micro-batch applies the latest watermark, emitting the windows it closes
        and evicting their state.
        """
        return self._launch({"availableNow": True}, flush)

    def drain(self, *, flush: bool = True) -> StreamingQuery:
        """Like ``start_backlog``, but block until the query terminates."""
        query = self.start_backlog(flush=flush)
        query.awaitTermination()
        return query

    def drain_in_small_tasks(self, row_count: int) -> StreamingQuery:
        """Run ``drain`` with scans and state sized for ``row_count``. The first run fixes the state partition count."""
        settings = build_task_settings(self.spark, row_count)
        with overridden(
            self.spark, {**settings, **_MANY_STORES_SETTINGS} if settings else {}
        ):
            return self.drain()

    def _launch(self, trigger: Mapping[str, str | bool], flush: bool) -> StreamingQuery:
        settings = {
            **_STREAM_SETTINGS,
            **self._state_settings(),
            "spark.sql.streaming.noDataMicroBatches.enabled": str(flush).lower(),
        }
        self._claim_file_sink()
        with overridden(self.spark, settings):
            query = (
                self.writer.option("checkpointLocation", self.progress)
                .trigger(**trigger)
                .start()
            )
        self._claim_file_sink()
        return query

    def _claim_file_sink(self) -> None:
        if self.file_sink:
            claim_output(
                Location(self.spark, self.file_sink),
                read_stream_id(self.spark, self.progress),
            )

    def _state_settings(self) -> dict[str, str]:
        defaults = _LARGE_STATE_SETTINGS if self.has_large_state else {}
        return {
            name: self.spark.conf.get(name, value) for name, value in defaults.items()
        }


def print_rows(rows: DataFrame) -> None:
    """Print every row as an untruncated JSON line, fetching one partition at a time."""
    json_col = F.to_json(
        F.struct("*"), {"timeZone": "UTC", "ignoreNullFields": "false"}
    )
    for (line,) in rows.select(json_col).toLocalIterator():
        print(line)
    sys.stdout.flush()


def print_batch(rows: DataFrame, batch: Batch) -> None:
    print(f"Batch {batch.number}")
    print_rows(rows)


def to_console(
    rows: DataFrame,
    progress: str,
    output_mode: str = "append",
    journal: Journal | None = None,
) -> Job:
    """Print each micro-batch's ID and rows before it is committed, optionally appending the rows to ``journal``."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with Scratch() as scratch:
            materialized_df = scratch.materialize(batch_df)
            print_batch(materialized_df, batch)
            if journal:
                journal.append(materialized_df, batch)

    return to_batch_sink(rows, process_batch, progress, output_mode)


def to_folder(rows: DataFrame, path: str, progress: str) -> Job:
    """Append each row exactly once to a Parquet directory."""
    return Job(
        rows.sparkSession,
        rows.writeStream.format("parquet").option("path", path),
        progress,
        path,
    )


def to_channel(
    messages: DataFrame, channel: Channel, progress: str, output_mode: str = "append"
) -> Job:
    """Publish each micro-batch: exactly once to a directory, at least once to Kafka."""
    if output_mode != "append":
        return to_batch_sink(messages, channel.publish, progress, output_mode)
    return Job(messages.sparkSession, channel.writer(messages), progress, channel.path)


def to_batch_sink(
    rows: DataFrame, sink: BatchSink, progress: str, output_mode: str = "append"
) -> Job:
    """Call ``sink`` with each micro-batch and its identifier. The last batch may be replayed after a restart."""
    spark = rows.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink(batch_df, Batch(read_stream_id(spark, progress), batch_id))

    return Job(
        spark,
        rows.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        progress,
    )


def to_table(
    rows: DataFrame, table: Journal | Table, progress: str, output_mode: str = "append"
) -> Job:
    """Append each micro-batch exactly once to a journal or table. Unlike Spark's file sink, supports update mode."""

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        if table.holds(batch):
            force_evaluation(batch_df)
        else:
            table.append(batch_df, batch)

    return to_batch_sink(rows, append_batch, progress, output_mode)


@contextmanager
def stopping(*queries: StreamingQuery) -> Iterator[None]:
    """Stop the queries when the block ends, whether or not one of them has failed."""
    try:
        yield
    finally:
        for query in queries:
            query.stop()


def drain_concurrently(*jobs: Job) -> None:
    """Process the jobs' backlogs concurrently. If one cannot start or fails, the others are stopped."""
    with ExitStack() as stack:
        queries = []
        for job in jobs:
            queries.append(job.start_backlog())
            stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()


def catch_up(*queries: StreamingQuery) -> None:
    """Wait for running queries to process all available data, then stop them."""
    with stopping(*queries):
        for query in queries:
            query.processAllAvailable()


def force_evaluation(batch_df: DataFrame) -> None:
    """Write to the no-op sink. A replayed micro-batch must be fully evaluated for Spark to commit its state."""
    batch_df.write.format("noop").mode("append").save()
