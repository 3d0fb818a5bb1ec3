"""Daily temperature and humidity aggregates for the estate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airwarden.functions import clock
from airwarden.functions.measures import (
    SUM_COLUMNS,
    sum_columns,
    is_any_breach,
    all_not_null,
    means_from_sums,
    metric_sums_and_counts,
    unpivot_metrics,
)
from airwarden.operators.joins import join_lookup
from airwarden.operators.readings import (
    in_buildings,
    select_timed_readings,
    deduplicate_readings,
)
from airwarden.settings import METRICS, DEFAULT_LIMITS, Limits


def daily_rollup(
    readings: DataFrame, sensors: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Roll up daily statistics by floor, building and estate. Unknown floors and buildings form their own groups.

    Each sensor belongs to one floor, so pre-aggregating by sensor and day gives exact sensor counts at every level
    without a distinct count.
    """
    dated_readings = readings.where(all_not_null("event_ts")).withColumn(
        "event_date", clock.utc_date("event_ts")
    )
    sensor_days = (
        deduplicate_readings(dated_readings, "sensor_id", "event_date", *METRICS)
        .groupBy("sensor_id", "event_date")
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if(is_any_breach(limits)).alias("breach_count"),
            F.max("temperature").alias("t_max"),
            *metric_sums_and_counts(),
        )
    )
    with_location = join_lookup(
        sensor_days,
        sensors.select("sensor_id", "building_id", "floor_no"),
        "sensor_id",
        "left",
    )
    floor_key = ["event_date", "building_id", "floor_no"]
    level = F.when(F.grouping("building_id") == 1, "estate").when(
        F.grouping("floor_no") == 1, "building"
    )
    totals = with_location.groupingSets(
        [floor_key, floor_key[:2], floor_key[:1]], *floor_key
    ).agg(
        level.otherwise("floor").alias("level"),
        F.count("sensor_id").alias("sensor_count"),
        F.max("t_max").alias("t_max"),
        *sum_columns("reading_count", "breach_count", *SUM_COLUMNS),
    )
    stat_columns = [
        "reading_count",
        "sensor_count",
        "t_avg",
        "h_avg",
        "t_max",
        "breach_count",
    ]
    return totals.withColumns(means_from_sums()).select(
        "event_date", "level", "building_id", "floor_no", *stat_columns
    )


def daily_quantiles(
    readings: DataFrame, sensors: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles per building, day and metric using bounded-size sketches."""
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    accuracy = round(1 / rank_error)
    daily_stats = (
        in_buildings(
            select_timed_readings(readings, *METRICS), sensors, skew_of=readings
        )
        .groupBy("building_id", clock.utc_date("event_ts").alias("event_date"))
        .agg(
            *(F.count(metric).alias(f"{metric}_count") for metric in METRICS),
            *(
                F.percentile_approx(
                    metric, list(probabilities.values()), accuracy
                ).alias(metric)
                for metric in METRICS
            ),
        )
    )
    metrics = unpivot_metrics(
        daily_stats,
        value_count=[f"{metric}_count" for metric in METRICS],
        quantiles=METRICS,
    )
    quantiles = [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(probabilities)
    ]
    non_empty_metrics = metrics.where(F.col("value_count") > 0)
    return non_empty_metrics.select(
        "building_id", "event_date", "metric", "value_count", *quantiles
    )
