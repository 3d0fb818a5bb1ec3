"""Tables built from typed readings: the corrected archive, hourly summaries and each sensor's latest state."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airwarden.functions import clock
from airwarden.functions.measures import (
    SUM_COLUMNS,
    sum_columns,
    is_any_breach,
    means_from_sums,
)
from airwarden.operators.readings import select_timed_readings
from airwarden.settings import METRICS, DEFAULT_LIMITS, Limits
from airwarden.sources.archive import SCHEMAS
from airwarden.sources.batches import Journal, Load
from airwarden.sources.table import Table


class CorrectedReadings:
    """One reading per sensor and event time. The last version received overwrites all values, even with nulls."""

    _KEY = ("event_date", "sensor_id", "event_ts")
    SCHEMA = (
        "sensor_id bigint, event_ts timestamp, reading_id bigint, received_ts timestamp, temperature int, "
        "humidity int, version_count bigint, corrected boolean, event_date date"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = Table(
            spark, f"{folder}/readings", self.SCHEMA, partition_by="event_date"
        )
        self.quarantine = Journal(
            spark, f"{folder}/quarantine", f"{SCHEMAS['readings']}, reason string"
        )

    def apply(self, readings: DataFrame, load: Load) -> None:
        """Upsert valid readings and quarantine the rest.

        Duplicates of a reading must be in the same load, which holds when loads are split by arrival time.
        """
        reason = (
            F.when(F.col("sensor_id").isNull(), "no sensor")
            .when(F.col("event_ts").isNull(), "no event time")
            .when(F.coalesce(*METRICS).isNull(), "no measure")
        )
        self.quarantine.append(
            readings.where(reason.isNotNull()).distinct().withColumn("reason", reason),
            load,
        )
        versions = readings.where(reason.isNull()).withColumns(
            {
                "version_count": F.lit(1),
                "corrected": F.lit(False),
                "event_date": clock.utc_date("event_ts"),
            }
        )
        self.table.upsert(versions, self._KEY, self._latest_versions, load)

    def read(self) -> DataFrame:
        return self.table.read().drop("event_date")

    def _latest_versions(self, versions: DataFrame) -> DataFrame:
        def has_changed(metric: str) -> Column:
            return (F.min(metric) < F.max(metric)) | F.count(metric).between(
                1, F.count("*") - 1
            )

        is_corrected = (
            F.max("corrected") | has_changed("temperature") | has_changed("humidity")
        )
        # Defer deduplication until here to avoid shuffling the load every time its keys are looked up.
        deduplicated = versions.distinct()
        merged = deduplicated.groupBy(*self._KEY).agg(
            F.max(F.struct("received_ts", "reading_id", *METRICS)).alias("winner"),
            F.sum("version_count").alias("version_count"),
            F.coalesce(is_corrected, F.lit(False)).alias("corrected"),
        )
        return merged.select("*", "winner.*")


class HourlySummaries:
    """Count, mean, min and max per sensor and hour. Sums are stored, so late readings can be merged incrementally."""

    SCHEMA = (
        "sensor_id bigint, hour_start timestamp, reading_count bigint, breach_count bigint, "
        "t_sum bigint, t_count bigint, t_min int, t_max int, h_sum bigint, h_count bigint, h_min int, h_max int, "
        "event_date date"
    )

    def __init__(
        self, spark: SparkSession, path: str, limits: Limits = DEFAULT_LIMITS
    ) -> None:
        self.table = Table(spark, path, self.SCHEMA, partition_by="event_date")
        self.limits = limits

    def apply(self, readings: DataFrame, load: Load) -> None:
        """Merge readings into the hourly aggregates.

        Duplicates of a reading must be in the same load, which holds when loads are split by arrival time.
        """
        summary_cols = {
            "hour_start": clock.period_start("event_ts", clock.HOUR),
            "event_date": clock.utc_date("event_ts"),
            "reading_count": F.lit(1),
            "breach_count": is_any_breach(self.limits).cast("int"),
        }
        for metric in METRICS:
            summary_cols |= {
                f"{metric[0]}_{stat}": F.col(metric) for stat in ("sum", "min", "max")
            }
            summary_cols[f"{metric[0]}_count"] = F.col(metric).isNotNull().cast("int")
        partial_summaries = (
            select_timed_readings(readings, *METRICS)
            .distinct()
            .withColumns(summary_cols)
        )
        self.table.merge(
            partial_summaries.select(*self.table.schema.names), self._added_up, load
        )

    def read(self) -> DataFrame:
        stat_cols = [
            f"{prefix}_{stat}" for prefix in "th" for stat in ("avg", "min", "max")
        ]
        summaries = self.table.read().withColumns(means_from_sums())
        return summaries.select(
            "sensor_id", "hour_start", "reading_count", *stat_cols, "breach_count"
        )

    @staticmethod
    def _added_up(summaries: DataFrame) -> DataFrame:
        return summaries.groupBy("event_date", "sensor_id", "hour_start").agg(
            *sum_columns("reading_count", "breach_count", *SUM_COLUMNS),
            *(F.min(name).alias(name) for name in ("t_min", "h_min")),
            *(F.max(name).alias(name) for name in ("t_max", "h_max")),
        )


class SensorStates:
    """The latest non-null value per sensor and metric, by event time. Unaffected by arrival order or duplicates."""

    _LATEST = "struct<event_ts timestamp, reading_id bigint, value int>"
    SCHEMA = f"sensor_id bigint, last_event_ts timestamp, temperature {_LATEST}, humidity {_LATEST}"

    def __init__(
        self, spark: SparkSession, path: str, limits: Limits = DEFAULT_LIMITS
    ) -> None:
        self.table = Table(spark, path, self.SCHEMA)
        self.limits = limits

    def apply(self, readings: DataFrame, load: Load) -> None:
        def to_timestamped_value(metric: str) -> Column:
            value = F.struct("event_ts", "reading_id", F.col(metric).alias("value"))
            return F.when(F.col(metric).isNotNull(), value).alias(metric)

        def get_latest_states(states: DataFrame) -> DataFrame:
            return states.groupBy("sensor_id").agg(
                *(F.max(name).alias(name) for name in ("last_event_ts", *METRICS))
            )

        timed = select_timed_readings(readings, *METRICS)
        states = timed.select(
            "sensor_id",
            F.col("event_ts").alias("last_event_ts"),
            *map(to_timestamped_value, METRICS),
        )
        self.table.merge(states, get_latest_states, load)

    def read(self) -> DataFrame:
        latest_cols = [
            column
            for metric in METRICS
            for column in (
                F.col(f"{metric}.value").alias(metric),
                F.col(f"{metric}.event_ts").alias(f"{metric}_ts"),
            )
        ]
        states = self.table.read().select("sensor_id", "last_event_ts", *latest_cols)
        return states.withColumn("in_breach", is_any_breach(self.limits))
