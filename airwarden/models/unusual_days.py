"""Anomaly detection for days on which a building deviated from its baseline without breaching a limit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airwarden.functions import clock
from airwarden.functions.measures import is_any_breach, all_not_null
from airwarden.models.features import event_hour, hour_start, null_if_implausible
from airwarden.operators.joins import join_lookup
from airwarden.operators.readings import in_buildings, select_timed_readings
from airwarden.operators.sequences import Sequences
from airwarden.settings import METRICS, DEFAULT_LIMITS, Limits
from airwarden.sources.files import materialize

_SIGNALS = ("temperature", "humidity", "disagreement")
# Sensors report integers, so no signal has a finer resolution than this.
_MIN_SCALE = 0.25
_MIN_BUILDINGS_FOR_WEATHER = 5


def rank_anomalous_days(
    readings: DataFrame,
    sensors: DataFrame,
    min_days: int = 3,
    min_hours: int = 12,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Rank building-days without a limit breach by anomaly score, highest first.

    Each building has three hourly signals: mean temperature, mean humidity and the standard deviation of temperature
    across its sensors. The baseline is each signal's median by hour of day. The median deviation across buildings in
    an hour is attributed to weather and subtracted. Residuals are scaled by the building's median absolute residual,
    and a day's ``score`` is their root mean square. The ``peak`` columns describe the day's largest scaled residual.

    Days with any breach are excluded, since the threshold job reports them. Rank and score are null for days with
    fewer than ``min_hours`` hours that have a baseline built from at least ``min_days`` days.
    """
    hourly = materialize(
        select_timed_readings(readings, *METRICS)
        .distinct()
        .groupBy("sensor_id", event_hour())
        .agg(
            *(F.avg(null_if_implausible(metric)).alias(metric) for metric in METRICS),
            F.max(is_any_breach(limits)).alias("caught"),
        )
        .transform(in_buildings, sensors)
        .groupBy("building_id", "hour")
        .agg(
            *(F.avg(metric).alias(metric) for metric in METRICS),
            F.stddev("temperature").alias("disagreement"),
            F.max("caught").alias("caught"),
        )
    )
    day_keys = ["building_id", clock.utc_date(hour_start()).alias("event_date")]
    breach_free_days = (
        hourly.groupBy(*day_keys)
        .agg(F.max("caught").alias("caught"))
        .where("NOT caught")
        .drop("caught")
    )
    baseline_window = Window.partitionBy(
        "building_id", "signal", F.pmod("hour", F.lit(24))
    )
    deviations = materialize(
        hourly.unpivot(["building_id", "hour"], list(_SIGNALS), "signal", "value")
        .where(all_not_null("value"))
        .withColumns(
            {
                "usual": F.median("value").over(baseline_window),
                "days": F.count("*").over(baseline_window),
            }
        )
        .where(F.col("days") >= min_days)
        .withColumn("departure", F.col("value") - F.col("usual"))
    )
    weather = (
        deviations.groupBy("hour", "signal")
        .agg(
            F.percentile_approx("departure", 0.5).alias("weather"),
            F.count("*").alias("buildings"),
        )
        .where(F.col("buildings") >= _MIN_BUILDINGS_FOR_WEATHER)
    )
    residual = F.col("departure") - F.coalesce("weather", F.lit(0.0))
    scale = F.greatest(
        F.median(F.abs(residual)).over(Window.partitionBy("building_id", "signal")),
        F.lit(_MIN_SCALE),
    )
    scaled_residual = F.col("surprise")
    daily_scores = (
        join_lookup(
            deviations,
            materialize(weather),
            ["hour", "signal"],
            "left",
            skew_of=deviations,
        )
        .withColumn("surprise", F.abs(residual) / scale)
        .groupBy(*day_keys)
        .agg(
            F.count_distinct("hour").alias("hour_count"),
            F.round(F.sqrt(F.avg(scaled_residual * scaled_residual)), 6).alias("score"),
            F.max(
                F.struct(scaled_residual, hour_start(), "signal", "value", "usual")
            ).alias("peak"),
        )
        .where(F.col("hour_count") >= min_hours)
        .join(breach_free_days, ["building_id", "event_date"])
        .withColumn("ordinariness", -F.col("score"))
    )
    ranked = Sequences.of(
        materialize(daily_scores), [], ["ordinariness", "building_id", "event_date"]
    ).ranked()
    peak_columns = (
        F.col(f"peak.{name}").alias(f"peak_{name}")
        for name in ("hour_start", "signal", "value", "usual")
    )
    scored = breach_free_days.join(ranked.rows, ["building_id", "event_date"], "left")
    return scored.select(
        "rank", "building_id", "event_date", "hour_count", "score", *peak_columns
    )
