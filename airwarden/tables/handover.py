"""Batch-to-streaming cutover for topics with a long history: backfill up to saved offsets, then stream from them."""

import json
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airwarden import alerts
from airwarden.functions import clock
from airwarden.functions.measures import (
    SUM_COLUMNS,
    sum_columns,
    all_not_null,
    means_from_sums,
)
from airwarden.operators.bands import match_windows
from airwarden.operators.windows import compute_window_means
from airwarden.settings import DEFAULT_WINDOWING, Windowing
from airwarden.sources.batches import Load
from airwarden.sources.channels import Channel, Offsets, offsets_from_json
from airwarden.sources.files import Location
from airwarden.sources.table import Table
from airwarden.streaming.jobs import Job, to_batch_sink
from airwarden.tables.loading import cached

_SIDES = ("backfilled", "streamed")


class HandoverWindows:
    """Window aggregates across all sensors, with alert counts.

    Sums are stored, so both the backfill and the stream can update a window and no reading is dropped as late.
    """

    SCHEMA = (
        "window_start timestamp, backfilled bigint, streamed bigint, t_sum bigint, t_count bigint, h_sum bigint, "
        "h_count bigint, alert_count bigint, window_date date"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: DataFrame,
        windowing: Windowing = DEFAULT_WINDOWING,
    ) -> None:
        self.table = Table(
            spark, f"{folder}/windows", self.SCHEMA, partition_by="window_date"
        )
        self._start_offsets = Location(spark, f"{folder}/start_offsets.json")
        self._progress = f"{folder}/progress"
        self._bands = alerts.snapshot_rule_bands(rules)
        self._windowing = windowing

    def hand_over(
        self,
        channel: Channel,
        cutover: datetime | Offsets | None = None,
        max_per_batch: int | None = None,
    ) -> Job:
        """Run the backfill if not already done and return the streaming job, which resumes from its own checkpoint.

        ``cutover`` is either the starting offsets or a timestamp, by default the last UTC midnight in the history.
        With a timestamp, each partition starts at its first message that arrived at or after that time. Partitions
        without an offset, such as empty ones, are streamed from the beginning. The first run saves the offsets and
        later runs reuse them.
        """
        if not self._start_offsets.exists():
            offsets = (
                cutover
                if isinstance(cutover, Mapping)
                else _first_offsets(channel.read(), cutover)
            )
            self._start_offsets.write_text(json.dumps(offsets))
        if not self.table.holds("backfill"):
            self._add(
                alerts.decode_timestamped_metrics(
                    channel.read(before=self.start_offsets())
                ),
                "backfilled",
                "backfill",
            )
        stream = alerts.decode_timestamped_metrics(
            channel.starting_at(self.start_offsets()).stream(max_per_batch)
        )
        return to_batch_sink(
            stream,
            lambda readings, batch: self._add(readings, "streamed", batch),
            self._progress,
        )

    def start_offsets(self) -> Offsets:
        return offsets_from_json(self._start_offsets.read_text())

    def read(self) -> DataFrame:
        windows = self.table.read().withColumns(means_from_sums())
        return windows.select("window_start", *_SIDES, "t_avg", "h_avg", "alert_count")

    def _add(self, readings: DataFrame, count_col: str, load: Load) -> None:
        windows = compute_window_means(readings, self._windowing)
        counts = {
            name: F.col("reading_count") if name == count_col else F.lit(0)
            for name in (*_SIDES, "alert_count")
        }
        dated = windows.withColumns(
            {**counts, "window_date": clock.utc_date("window_start")}
        )
        with cached(dated.select(*self.table.schema.names)) as partial_sums:
            self.table.merge(partial_sums, self._completed, load)

    def _completed(self, partial_sums: DataFrame) -> DataFrame:
        windows = partial_sums.groupBy("window_date", "window_start").agg(
            *sum_columns(*_SIDES, *SUM_COLUMNS)
        )
        matches = match_windows(windows.withColumns(means_from_sums()), self._bands)
        alert_counts = matches.groupBy("window_start").agg(
            F.count("*").alias("alert_count")
        )
        return windows.join(alert_counts, "window_start", "left").fillna(
            {"alert_count": 0}
        )


def _first_offsets(history: DataFrame, cutover: datetime | None) -> Offsets:
    if cutover is None:
        (midnight,) = history.agg(
            F.unix_micros(clock.period_start(F.max("broker_ts"), clock.DAY))
        ).first()
    cutover_ts = (
        F.timestamp_micros(F.lit(midnight).cast("bigint"))
        if cutover is None
        else F.lit(cutover)
    )
    start_offset = F.min(F.when(F.col("broker_ts") >= cutover_ts, F.col("msg_offset")))
    partitions = history.where(all_not_null("msg_offset")).groupBy(
        "topic", "partition_id"
    )
    offsets: dict[str, dict[int, int]] = {}
    for topic, partition, offset in partitions.agg(
        F.coalesce(start_offset, F.max("msg_offset") + 1)
    ).collect():
        offsets.setdefault(topic, {})[partition] = offset
    return offsets
