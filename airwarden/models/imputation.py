"""Imputation of missing humidity values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airwarden.models.features import clamp, null_if_implausible
from airwarden.operators.readings import select_timed_readings
from airwarden.operators.sequences import Sequences, after, before, overall
from airwarden.operators.tasks import materialize_with_task_sizing

_DEFAULT_HUMIDITY = 50.0


def impute_humidity(readings: DataFrame, hide_every: int | None = None) -> DataFrame:
    """Impute missing humidity by linear interpolation between the sensor's nearest plausible values in time.

    ``baseline`` is the sensor's mean, or else the global mean, and is the fallback for sensors with no plausible value.
    ``hide_every`` masks readings whose ID is a multiple of it, so estimates can be validated against ``true_humidity``.
    """
    is_masked = F.col("reading_id") % hide_every == 0 if hide_every else F.lit(False)
    time_series = select_timed_readings(readings, "humidity").select(
        "reading_id",
        "sensor_id",
        F.unix_micros("event_ts").alias("at"),
        F.when(is_masked, F.col("humidity")).alias("true_humidity"),
        F.when(~is_masked, F.col("humidity")).alias("humidity"),
    )
    humidity = F.col("humidity")
    valid_point = F.when(
        null_if_implausible("humidity").isNotNull(),
        F.struct("at", "reading_id", "humidity"),
    )
    with_neighbours = Sequences.of(
        time_series, ["sensor_id"], ["at", "reading_id"], distinct=True
    ).scan(
        earlier=before(F.max, valid_point),
        later=after(F.min, valid_point),
        total=overall(F.sum, humidity),
        values=overall(F.sum, humidity.isNotNull().cast("int")),
        least_id=overall(F.min, "reading_id"),
    )
    # Keep one row per sensor in addition to the gaps, so the global mean needs no second pass over the readings.
    is_representative = F.col("reading_id") == F.col("least_id")
    filtered = with_neighbours.rows.where(humidity.isNull() | is_representative)
    filtered = materialize_with_task_sizing(filtered, with_neighbours.row_count)
    global_mean = (
        filtered.where(is_representative)
        .agg(F.try_divide(F.sum("total"), F.sum("values")))
        .scalar()
    )
    baseline = F.coalesce(
        F.try_divide("total", "values"), global_mean, F.lit(_DEFAULT_HUMIDITY)
    )

    weight = F.try_divide(
        F.col("at") - F.col("earlier.at"), F.col("later.at") - F.col("earlier.at")
    )
    interpolated = (
        F.col("earlier.humidity")
        + (F.col("later.humidity") - F.col("earlier.humidity")) * weight
    )
    estimate = F.coalesce(
        interpolated,
        "earlier.humidity",
        "later.humidity",
        clamp(F.col("baseline"), 0.0, 100.0),
    )
    gaps = filtered.where(humidity.isNull()).withColumn("baseline", baseline)
    return gaps.select(
        "reading_id",
        "sensor_id",
        "true_humidity",
        "baseline",
        estimate.alias("estimate"),
    )
