"""Per-sensor baselines and anomaly detection. All outlier tests use exact arithmetic."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airwarden.functions import clock
from airwarden.functions.measures import all_not_null, unpivot_metrics
from airwarden.functions.moments import Moments, to_exact_decimal
from airwarden.operators.joins import join_lookup
from airwarden.operators.readings import select_timed_readings, deduplicate_readings
from airwarden.operators.sequences import Sequences, before
from airwarden.operators.tasks import materialize_if_large
from airwarden.settings import METRICS
from airwarden.sources.files import Scratch, materialize

_SERIES_KEY = ["sensor_id", "metric"]


def rolling_anomalies(
    readings: DataFrame,
    lookback_seconds: int = 24 * 3600,
    min_samples: int = 12,
    z_threshold: int = 3,
) -> DataFrame:
    """Find values that are outliers relative to their sensor's mean over the preceding lookback window.

    Each reading expands into three events: it is scored at its timestamp, added to the baseline immediately after,
    and removed one lookback later. The baseline is a running sum over these events, so its cost does not grow with
    the number of readings in the window.
    """
    sign = F.col("sign")
    event_micros = F.unix_micros("event_ts") + F.when(
        sign < 0, lookback_seconds * clock.SECOND
    ).otherwise(0)
    events = (
        select_timed_readings(readings, *METRICS)
        .withColumn("sign", F.explode(F.lit([0, 1, -1])))
        .withColumns({"at": event_micros, "is_update": sign != 0})
        .drop("event_ts")
    )
    running_sums = {}
    for metric in METRICS:
        value = F.col(metric).cast("bigint")
        running_sums[f"{metric}_count"] = before(F.sum, F.when(value.isNotNull(), sign))
        running_sums[f"{metric}_total"] = before(F.sum, sign * value)
        running_sums[f"{metric}_squares"] = before(
            F.sum, to_exact_decimal(sign * value * value)
        )
    timeline = Sequences.of(
        events, ["sensor_id"], ["at", "is_update", "reading_id"], distinct=True
    ).scan(**running_sums)
    moment_columns = {
        stat: [f"{metric}_{stat}" for metric in METRICS]
        for stat in ("count", "total", "squares")
    }
    observations = unpivot_metrics(
        timeline.rows.where(sign == 0), measure=METRICS, **moment_columns
    )
    baseline = Moments(*map(F.col, moment_columns))
    measure = F.col("measure")
    is_anomaly = (
        (baseline.count >= min_samples)
        & baseline.is_outlier(measure, z_threshold)
        & baseline.varies
    )
    anomalies = observations.where(is_anomaly).select(
        "reading_id",
        "metric",
        "sensor_id",
        F.timestamp_micros("at").alias("event_ts"),
        measure,
        baseline.count.alias("baseline_count"),
        baseline.mean.alias("baseline_mean"),
        baseline.deviation.alias("baseline_sd"),
        baseline.z_score(measure).alias("z_score"),
    )
    return materialize_if_large(anomalies, timeline.row_count)


def clipped_baselines(readings: DataFrame, z_threshold: int = 3) -> DataFrame:
    """Compute the mean and standard deviation per sensor and metric, sigma clipping until no outliers remain.

    Each iteration runs one aggregation and one join on a histogram of the values. A series converges and drops out
    once neither its minimum nor its maximum is an outlier, so later iterations process little data.
    """
    values = unpivot_metrics(
        deduplicate_readings(
            readings.where(all_not_null("sensor_id")), "sensor_id", *METRICS
        ),
        value=METRICS,
    )
    histogram = (
        values.where(all_not_null("value"))
        .groupBy(*_SERIES_KEY, "value")
        .agg(F.count("*").alias("times"))
    )
    moments = Moments(F.col("kept_count"), F.col("total"), F.col("squares"))
    iterations = []
    has_outliers = moments.is_outlier(
        F.col("kept_min"), z_threshold
    ) | moments.is_outlier(F.col("kept_max"), z_threshold)
    with Scratch() as histogram_scratch, Scratch() as stats_scratch:
        while True:
            histogram = histogram_scratch.advance(histogram)
            iterations.append(
                stats_scratch.materialize(
                    _compute_histogram_stats(histogram).withColumn(
                        "rounds", F.lit(len(iterations))
                    )
                )
            )
            unconverged = iterations[-1].where(has_outliers)
            if unconverged.isEmpty():
                break
            with_stats = join_lookup(
                histogram, unconverged, _SERIES_KEY, skew_of=histogram
            )
            histogram = with_stats.where(
                ~moments.is_outlier(F.col("value"), z_threshold)
            ).select(*histogram.columns)
        latest_stats = F.max_by(
            F.struct(*iterations[0].drop(*_SERIES_KEY).columns), "rounds"
        ).alias("last")
        series = (
            functools.reduce(DataFrame.union, iterations)
            .groupBy(*_SERIES_KEY)
            .agg(latest_stats, F.max("kept_count").alias("all"))
        )
        converged = materialize(series.select(*_SERIES_KEY, "last.*", "all"))
    return converged.select(
        *_SERIES_KEY,
        moments.mean.alias("baseline_mean"),
        moments.deviation.alias("baseline_sd"),
        "kept_min",
        "kept_max",
        "kept_count",
        (F.col("all") - F.col("kept_count")).alias("removed_count"),
        "rounds",
    )


def _compute_histogram_stats(histogram: DataFrame) -> DataFrame:
    value, frequency = F.col("value"), F.col("times")
    return histogram.groupBy(*_SERIES_KEY).agg(
        F.sum(frequency).alias("kept_count"),
        F.sum(to_exact_decimal(frequency) * to_exact_decimal(value)).alias("total"),
        F.sum(
            to_exact_decimal(frequency) * to_exact_decimal(value.cast("bigint") * value)
        ).alias("squares"),
        F.min(value).alias("kept_min"),
        F.max(value).alias("kept_max"),
    )
