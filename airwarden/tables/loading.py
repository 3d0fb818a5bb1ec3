"""Shared helpers for incremental table loads: DataFrame caching and deduplication of redelivered messages."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airwarden.functions import clock
from airwarden.functions.wire import MESSAGE_POSITION_COLUMNS
from airwarden.sources.batches import Load
from airwarden.sources.table import Table

POSITION_SCHEMA = "topic string, partition_id int, msg_offset bigint"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across several writes, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class DeliveryLedger:
    """Tracks the topic, partition and offset of every processed message.

    Redeliveries keep the original broker timestamp, so a batch is checked only against entries in its own time range.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{POSITION_SCHEMA}, broker_micros bigint, sent_date date"
        self._table = Table(spark, path, schema, partition_by="sent_date")

    def holds(self, load: Load) -> bool:
        return self._table.holds(load)

    @contextmanager
    def first_deliveries(
        self, raw: DataFrame, decoded: DataFrame, load: Load
    ) -> Iterator[DataFrame]:
        """Yield the distinct decoded messages that have not been processed yet.

        They are recorded only after the ``with`` block succeeds, so a failed load can be retried. The batch's time
        range is read from the ``raw`` messages to avoid parsing them twice.
        """
        time_cols = {
            "sent_date": clock.utc_date("broker_ts"),
            "broker_micros": F.unix_micros("broker_ts"),
        }
        unseen = decoded.distinct().withColumns(time_cols)
        if not self._table.is_empty():
            unseen = unseen.join(
                self._around(raw.withColumns(time_cols)),
                list(MESSAGE_POSITION_COLUMNS),
                "left_anti",
            )
        with cached(unseen):
            yield unseen
            self._table.append(unseen, load)
        self._table.compact()

    def _around(self, messages: DataFrame) -> DataFrame:
        """Read the ledger entries in the messages' time range, pruning other date partitions and row groups."""
        dates = F.collect_set(F.col("sent_date").cast("string"))
        dates, min_micros, max_micros = messages.agg(
            dates, F.min("broker_micros"), F.max("broker_micros")
        ).first()
        return self._table.read(dates).where(
            F.col("broker_micros").between(min_micros, max_micros)
        )
