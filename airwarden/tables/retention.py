"""Retention for the readings archive: old readings are rolled up into daily summaries unless they breach a limit."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airwarden.functions import clock
from airwarden.functions.measures import (
    SUM_COLUMNS,
    sum_columns,
    is_any_breach,
    means_from_sums,
)
from airwarden.settings import METRICS, DEFAULT_LIMITS, Limits
from airwarden.sources.archive import SCHEMAS
from airwarden.sources.batches import Load
from airwarden.sources.table import Table
from airwarden.tables.loading import cached


class RetainedReadings:
    """Individual readings (tier ``raw``) and per-sensor rollups (tier ``summary``), partitioned by reading date.

    A reading expires once its date is at least ``days`` before the latest arrival date, even if it has just arrived.
    A null event time falls back to the arrival time. Both tiers share a table, so one commit replaces readings with
    their summary. Replaced files are deleted if this run wrote them, otherwise listed in ``table.retired_folders()``.
    """

    SCHEMA = (
        f"{SCHEMAS['readings']}, tier string, reading_count bigint, "
        "t_sum bigint, t_count bigint, h_sum bigint, h_count bigint, reading_date date"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        days: int = 2,
        limits: Limits = DEFAULT_LIMITS,
    ) -> None:
        self.table = Table(
            spark, f"{folder}/readings", self.SCHEMA, partition_by="reading_date"
        )
        self._horizon = Table(spark, f"{folder}/horizon", "expired_through date")
        self._retention = timedelta(days=days)
        self._limits = limits

    def apply(self, readings: DataFrame, load: Load) -> None:
        """Add new readings and roll up expired ones, rewriting only partitions that gain rows or have just expired.

        Duplicates of a reading must be in the same load, which holds when loads are split by arrival time.
        The retention cutoff is committed last, so a load can be retried.
        """
        if self._horizon.holds(load):
            return
        with cached(self._as_raw(readings.distinct())) as incoming:
            (latest_arrival,) = incoming.agg(
                F.max(clock.utc_date("received_ts"))
            ).first()
            if latest_arrival is None:
                return
            previous_cutoff = self._expired_through()
            cutoff = max(previous_cutoff, latest_arrival - self._retention)
            expiring = {
                day
                for day in self.table.partitions()
                if previous_cutoff < date.fromisoformat(day) <= cutoff
            }
            affected = expiring.union(self.table.partitions_of(incoming))
            self.table.replace(
                self._expired(self.table.read(affected).unionByName(incoming), cutoff),
                load,
                affected,
            )
        self._horizon.replace(
            self.table.spark.range(1).select(F.lit(cutoff).alias("expired_through")),
            load,
        )
        self.table.purge()

    def read(self) -> DataFrame:
        df = self.table.read().withColumns(means_from_sums())
        return df.select(
            "tier",
            "reading_date",
            "sensor_id",
            "reading_id",
            "reading_count",
            "t_avg",
            "h_avg",
        )

    def _expired_through(self) -> date:
        return (
            date.min
            if self._horizon.is_empty()
            else self._horizon.read().first().expired_through
        )

    @staticmethod
    def _as_raw(readings: DataFrame) -> DataFrame:
        columns = {
            "tier": F.lit("raw"),
            "reading_count": F.lit(1),
            "reading_date": clock.utc_date(F.coalesce("event_ts", "received_ts")),
        }
        for metric in METRICS:
            columns[f"{metric[0]}_sum"] = F.col(metric)
            columns[f"{metric[0]}_count"] = F.col(metric).isNotNull().cast("int")
        return readings.withColumns(columns)

    def _expired(self, df: DataFrame, cutoff: date) -> DataFrame:
        """Roll up expired readings together with existing summaries, leaving other rows unchanged."""
        is_expired = (F.col("reading_date") <= cutoff) & ~is_any_breach(self._limits)
        should_roll_up = is_expired | (F.col("tier") == "summary")
        summaries = (
            df.where(should_roll_up)
            .groupBy("reading_date", "sensor_id")
            .agg(*sum_columns("reading_count", *SUM_COLUMNS))
            .withColumn("tier", F.lit("summary"))
        )
        return df.where(~should_roll_up).unionByName(
            summaries, allowMissingColumns=True
        )
