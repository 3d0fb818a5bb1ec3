"""Threshold breach analytics: durations, incident clustering and sensor rankings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airwarden.functions import clock
from airwarden.functions.measures import (
    breach_kind,
    breaches,
    is_any_breach,
    all_not_null,
    unpivot_metrics,
)
from airwarden.operators.graphs import connected_components
from airwarden.operators.joins import join_lookup
from airwarden.operators.readings import TIME_ORDER, in_buildings, select_timed_readings
from airwarden.operators.runs import runs
from airwarden.operators.sequences import Sequences, after
from airwarden.operators.tasks import materialize_if_large
from airwarden.settings import METRICS, DEFAULT_LIMITS, Limits
from airwarden.sources.files import materialize


def sustained_breaches(
    readings: DataFrame, least_readings: int = 3, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Find each sensor's runs of consecutive ``hot``, ``dry`` or ``wet`` readings, with peak and recovery time."""
    kinds = [breach_kind(metric, limits) for metric in METRICS]
    timelines = Sequences.of(
        select_timed_readings(readings, *METRICS),
        ["sensor_id"],
        TIME_ORDER,
        distinct=True,
    )
    series = timelines.split_by(
        "metric",
        unpivot_metrics(timelines.rows, value=METRICS, kind=kinds).where(
            all_not_null("value")
        ),
    )
    is_breach = F.col("kind").isNotNull()
    return runs(
        series,
        ["kind"],
        least_readings,
        is_breach,
        lowest=(F.min, "value"),
        highest=(F.max, "value"),
    ).select(
        "kind",
        F.col("first.reading_id").alias("first_reading_id"),
        "sensor_id",
        F.col("first.event_ts").alias("started_at"),
        F.col("last.event_ts").alias("ended_at"),
        F.col("length").alias("reading_count"),
        F.when(F.col("kind") == "dry", F.col("lowest"))
        .otherwise(F.col("highest"))
        .alias("peak"),
        F.col("next.event_ts").alias("recovered_at"),
    )


def worst_sensors(
    readings: DataFrame,
    sensors: DataFrame,
    top_n: int = 3,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return the top N sensors by breach count per building and day, with their share of the total."""
    daily_counts = (
        select_timed_readings(readings, *METRICS)
        .distinct()
        .groupBy("sensor_id", clock.utc_date("event_ts").alias("event_date"))
        .agg(
            F.count_if(is_any_breach(limits)).alias("breach_count"),
            F.count("*").alias("reading_count"),
        )
    )
    breach_counts = materialize(
        in_buildings(daily_counts.where(F.col("breach_count") > 0), sensors)
    )
    building_day_key = ["building_id", "event_date"]
    # Aggregate the totals separately so Spark can apply the top-N limit in each task before the shuffle.
    rank_window = Window.partitionBy(*building_day_key).orderBy(
        F.desc("breach_count"), "sensor_id"
    )
    top_sensors = breach_counts.withColumn(
        "place", F.row_number().over(rank_window)
    ).where(F.col("place") <= top_n)
    totals = breach_counts.groupBy(*building_day_key).agg(
        F.sum("breach_count").alias("total")
    )
    share = (F.col("breach_count") / F.col("total")).alias("building_share")
    return top_sensors.join(totals, building_day_key).select(
        *building_day_key, "place", "sensor_id", "breach_count", "reading_count", share
    )


def time_beyond_limits(
    readings: DataFrame,
    max_fill_seconds: int = 90 * 60,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute time covered, time in breach and the time-weighted mean per sensor, metric and UTC day.

    Each value is forward-filled until the sensor's next value for that metric, for at most ``max_fill_seconds``.
    """
    timeline = (
        select_timed_readings(readings, *METRICS)
        .withColumn("at", F.unix_micros("event_ts"))
        .drop("event_ts")
    )
    with_next_ts = Sequences.of(
        timeline, ["sensor_id"], ["at", "reading_id"], distinct=True
    ).scan(
        **{
            f"next_{metric}": after(
                F.min, F.when(F.col(metric).isNotNull(), F.col("at"))
            )
            for metric in METRICS
        }
    )
    intervals = unpivot_metrics(
        with_next_ts.rows,
        value=METRICS,
        next_at=[f"next_{metric}" for metric in METRICS],
        in_breach=[breaches(metric, limits) for metric in METRICS],
    ).where(F.col("value").isNotNull() & (F.col("next_at") > F.col("at")))
    interval_end = F.least("next_at", F.col("at") + max_fill_seconds * clock.SECOND)
    days = F.sequence(
        clock.floor_divide(F.col("at"), clock.DAY),
        clock.floor_divide(interval_end - 1, clock.DAY),
    )
    day_start = F.col("day") * clock.DAY
    duration = F.least(interval_end, day_start + clock.DAY) - F.greatest(
        "at", day_start
    )
    totals = (
        intervals.withColumn("day", F.explode(days))
        .groupBy(
            "sensor_id",
            "metric",
            F.date_from_unix_date(F.col("day").cast("int")).alias("event_date"),
        )
        .agg(
            F.sum(duration).alias("covered_micros"),
            F.sum(F.when(F.col("in_breach"), duration).otherwise(0)).alias(
                "breach_micros"
            ),
            (F.sum(duration * F.col("value").cast("double")) / F.sum(duration)).alias(
                "weighted_mean"
            ),
        )
    )
    return materialize_if_large(totals, with_next_ts.row_count)


def incidents(
    readings: DataFrame,
    sensors: DataFrame,
    max_gap_seconds: int = 20 * 60,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Cluster each building's breaches into incidents, linking those at most one floor and ``max_gap_seconds`` apart.

    To avoid a pairwise join, breaches are grouped into cells by floor and time bucket. Buckets are as wide as the
    maximum gap, so all breaches in a cell are linked. Adjacent cells share an edge if their closest breaches are
    linked, and incidents are the connected components of this graph.
    """
    max_gap_micros = max_gap_seconds * clock.SECOND
    cell_key = ["building_id", "floor_no", "period"]
    breach_readings = (
        select_timed_readings(readings, *METRICS)
        .where(is_any_breach(limits))
        .drop(*METRICS)
        .distinct()
    )
    sensor_buckets = breach_readings.groupBy(
        "sensor_id", clock.period_index("event_ts", max_gap_micros).alias("period")
    ).agg(
        F.min("reading_id").alias("least_id"),
        F.min("event_ts").alias("started_at"),
        F.max("event_ts").alias("ended_at"),
        F.count("*").alias("breach_count"),
    )
    sensor_buckets = materialize(in_buildings(sensor_buckets, sensors, "floor_no"))
    time_bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    cells = sensor_buckets.groupBy(*cell_key).agg(
        F.min("least_id").alias("node"), *time_bounds
    )

    components = connected_components(_build_cell_edges(cells, max_gap_micros))
    cell_to_incident = cells.join(components, "node").select(
        *cell_key, F.col("component").alias("incident_id")
    )
    return (
        join_lookup(
            sensor_buckets,
            materialize(cell_to_incident),
            cell_key,
            skew_of=sensor_buckets,
        )
        .groupBy("incident_id", "building_id")
        .agg(
            *time_bounds,
            F.min("floor_no").alias("low_floor"),
            F.max("floor_no").alias("high_floor"),
            F.sum("breach_count").alias("breach_count"),
            F.count_distinct("sensor_id").alias("sensor_count"),
        )
    )


def _build_cell_edges(cells: DataFrame, max_gap_micros: int) -> DataFrame:
    """Build edges between adjacent cells that are at most ``max_gap_micros`` apart.

    Each cell is compared with itself, the next bucket on its floor and the three nearest buckets on the floor above.
    """

    def neighbour_key(floor_offset: int, period_offset: int) -> Column:
        floor_no = F.col("floor_no").cast("bigint") + floor_offset
        return F.struct(
            floor_no.alias("floor_no"),
            (F.col("period") + period_offset).alias("period"),
        )

    cell = F.struct("node", "started_at", "ended_at")
    offsets = [(0, 0), (0, 1), (1, -1), (1, 0), (1, 1)]
    sources = cells.select(
        "building_id",
        cell.alias("a"),
        F.inline(F.array(*(neighbour_key(*offset) for offset in offsets))),
    )
    targets = cells.select("building_id", "floor_no", "period", cell.alias("b"))
    gap_micros = clock.micros_between(
        F.least("a.ended_at", "b.ended_at"), F.greatest("a.started_at", "b.started_at")
    )
    return (
        sources.join(targets, ["building_id", "floor_no", "period"])
        .where(gap_micros <= max_gap_micros)
        .select(
            F.col("building_id").alias("region"),
            F.col("period").alias("position"),
            F.col("a.node").alias("a"),
            F.col("b.node").alias("b"),
        )
    )
