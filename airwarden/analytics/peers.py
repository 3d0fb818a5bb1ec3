"""Compare hourly mean temperatures between sensors in the same building."""

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airwarden.functions import clock
from airwarden.operators.joins import join_lookup
from airwarden.operators.readings import compute_hourly_temperatures
from airwarden.operators.sequences import Sequences, at_quantile, overall
from airwarden.session import get_tuning_setting
from airwarden.sources.files import materialize

_SENSORS_PER_BLOCK = 128


def peer_deviation(
    readings: DataFrame, sensors: DataFrame, min_sensors: int = 3
) -> DataFrame:
    """Summarise the deviation of hourly means from the building's hourly median, per sensor and day."""
    hourly_means = materialize(compute_hourly_temperatures(readings, sensors))
    with_median = (
        Sequences.of(hourly_means, ["building_id", "hour"], ["mean", "sensor_id"])
        .ranked()
        .where(F.col("length") >= min_sensors)
        .scan(median=overall(F.max, at_quantile("mean", Fraction(1, 2))))
    )
    deviation = F.col("mean") - F.col("median")
    event_date = clock.utc_date(F.timestamp_micros(F.col("hour") * clock.HOUR)).alias(
        "event_date"
    )
    return with_median.rows.groupBy("sensor_id", event_date, "building_id").agg(
        F.count("*").alias("hour_count"),
        F.avg(F.abs(deviation)).alias("mean_abs_gap"),
        F.max(F.abs(deviation)).alias("max_abs_gap"),
        F.count_if(deviation > 0).alias("hours_above"),
        F.count_if(deviation < 0).alias("hours_below"),
    )


def correlations(
    readings: DataFrame, sensors: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Compute correlation and mean absolute difference for a building's sensor pairs sharing at least ``min_hours``.

    The output is quadratic in the number of sensors per building. To distribute the work, sensors are hashed into
    blocks and each task compares two blocks as matrices, which avoids generating a row per pair and hour.
    """
    series = materialize(
        compute_hourly_temperatures(readings, sensors)
        .groupBy("building_id", "sensor_id")
        .agg(F.collect_list(F.struct("hour", "mean")).alias("series"))
        .where(F.size("series") >= min_hours)
        .select(
            "building_id",
            "sensor_id",
            F.col("series.hour").alias("hours"),
            F.col("series.mean").alias("means"),
        )
    )
    block_size = get_tuning_setting(
        readings.sparkSession, "sensorsPerBlock", _SENSORS_PER_BLOCK
    )
    sensor_counts = (
        series.groupBy("building_id")
        .agg(F.count("*").alias("sensors"))
        .where(F.col("sensors") > 1)
    )
    num_blocks = F.ceil(F.col("sensors") / block_size)
    tiles = (
        join_lookup(series, sensor_counts, "building_id", skew_of=series)
        .withColumn("block", F.pmod(F.xxhash64("sensor_id"), num_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .groupBy(
            "building_id",
            F.least("block", "other").alias("first"),
            F.greatest("block", "other").alias("second"),
        )
    )
    schema = (
        "sensor_a bigint, sensor_b bigint, building_id bigint, shared_hours bigint, correlation double, "
        "mean_abs_difference double"
    )

    def correlate_tile(tile: pd.DataFrame) -> pd.DataFrame:
        return _correlate_blocks(tile, min_hours)

    return tiles.applyInPandas(correlate_tile, schema)


def _correlate_blocks(tile: pd.DataFrame, min_hours: int) -> pd.DataFrame:
    """Compute pairwise statistics for a matrix tile: within one block on the diagonal, otherwise between two."""
    tile = tile.sort_values("sensor_id")
    ids, block, other_block = (
        tile[name].to_numpy() for name in ("sensor_id", "block", "other")
    )
    hours, hour_idx = np.unique(
        np.concatenate(tile["hours"].to_numpy()), return_inverse=True
    )
    means = np.full((len(tile), len(hours)), np.nan)
    means[np.repeat(np.arange(len(tile)), tile["hours"].map(len)), hour_idx] = (
        np.concatenate(tile["means"].to_numpy())
    )
    has_value = ~np.isnan(means)
    shared_hours = (has_value.astype(float) @ has_value.T).astype(np.int64)
    a, b = np.nonzero(
        np.triu(shared_hours >= min_hours, 1) & (other_block[:, None] == block[None, :])
    )

    correlation = np.empty(len(a))
    mean_abs_diff = np.empty(len(a))
    for start in range(0, len(a), _SENSORS_PER_BLOCK):
        chunk = slice(start, start + _SENSORS_PER_BLOCK)
        shared_mask = has_value[a[chunk]] & has_value[b[chunk]]
        x, y = (np.where(shared_mask, means[side[chunk]], np.nan) for side in (a, b))
        has_variance = (np.nanmin(x, axis=1) < np.nanmax(x, axis=1)) & (
            np.nanmin(y, axis=1) < np.nanmax(y, axis=1)
        )
        mean_abs_diff[chunk] = np.nanmean(np.abs(x - y), axis=1)
        x, y = (values - np.nanmean(values, axis=1, keepdims=True) for values in (x, y))
        scale = np.sqrt(np.nansum(x * x, axis=1) * np.nansum(y * y, axis=1))
        correlation[chunk] = np.clip(
            np.nansum(x * y, axis=1) / np.where(has_variance, scale, np.nan), -1, 1
        )
    return pd.DataFrame(
        {
            "sensor_a": ids[a],
            "sensor_b": ids[b],
            "building_id": tile["building_id"].iloc[0],
            "shared_hours": shared_hours[a, b],
            "correlation": correlation,
            "mean_abs_difference": mean_abs_diff,
        }
    )
