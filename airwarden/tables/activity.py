"""Hourly distinct sensor counts, stored as bounded-size sketches that can be merged into longer periods."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airwarden.functions import clock
from airwarden.functions.measures import is_any_breach, all_not_null
from airwarden.settings import DEFAULT_LIMITS, Limits
from airwarden.sources.batches import Journal, Load

# A sketch retains the 2^14 smallest hashes: counts are exact up to that many sensors, and within about 1% beyond.
_SKETCH_BITS = 14
_SKETCHES = ("active", "breaching")


class SensorActivity:
    """Counts distinct sensors with Theta sketches, so duplicates and row order do not affect the estimates."""

    SCHEMA = "hour_start timestamp, row_count bigint, active binary, breaching binary"

    def __init__(
        self, spark: SparkSession, path: str, limits: Limits = DEFAULT_LIMITS
    ) -> None:
        self.table = Journal(spark, path, self.SCHEMA)
        self.limits = limits

    def apply(self, readings: DataFrame, load: Load) -> None:
        valid_readings = readings.where(all_not_null("sensor_id", "event_ts"))
        hourly_sketches = valid_readings.groupBy(
            clock.period_start("event_ts", clock.HOUR).alias("hour_start")
        ).agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg("sensor_id", _SKETCH_BITS).alias("active"),
            F.theta_sketch_agg(
                F.when(is_any_breach(self.limits), F.col("sensor_id")), _SKETCH_BITS
            ).alias("breaching"),
        )
        self.table.append(hourly_sketches, load)

    def read(self) -> DataFrame:
        """Return estimates per hour and per UTC day, computed only from the stored sketches."""

        def build_period(grain: str, length: int) -> Column:
            return F.struct(
                F.lit(grain).alias("grain"),
                clock.period_start("hour_start", length).alias("period_start"),
            )

        def estimate_distinct(sketch_column: str) -> Column:
            merged_sketch = F.theta_union_agg(sketch_column, _SKETCH_BITS)
            return (
                F.theta_sketch_estimate(merged_sketch)
                .cast("bigint")
                .alias(f"{sketch_column}_sensors")
            )

        periods = self.table.read().select(
            "*",
            F.inline(
                F.array(
                    build_period("hour", clock.HOUR), build_period("day", clock.DAY)
                )
            ),
        )
        by_period = periods.groupBy("grain", "period_start")
        return by_period.agg(
            F.sum("row_count").alias("row_count"), *map(estimate_distinct, _SKETCHES)
        )
