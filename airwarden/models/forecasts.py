"""One-hour-ahead forecasts of building temperature and sensor breach risk.

Both models train on the hours before the last arrival day and predict that day. Features use only past data.
"""

import math

from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airwarden.functions.measures import is_any_breach, all_not_null
from airwarden.models.features import (
    clamp,
    event_hour,
    feature_vector,
    first_hour_of_last_day,
    hour_of_day_flags,
    hour_start,
)
from airwarden.operators.readings import (
    join_readings_to_buildings,
    select_timed_readings,
)
from airwarden.settings import METRICS, DEFAULT_LIMITS, Limits
from airwarden.sources.files import materialize

# Larger changes, in degrees, come from sensor faults and are clipped so that they do not distort the fit.
_MAX_NORMAL_CHANGE = 8
_ERROR_DEVIATION_THRESHOLD = 25
# Scale of the exponential decay of breach risk with distance from each limit, in the metric's own unit.
_DECAY_SCALES = {"hot": 2.0, "dry": 5.0, "wet": 5.0}


def _next_hour_value(value_col: str, window: WindowSpec) -> Column:
    return F.when(
        F.lead("hour").over(window) == F.col("hour") + 1, F.lead(value_col).over(window)
    )


def forecast_temperatures(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Forecast each building's hourly median temperature from the previous hour's median.

    A linear model learns the typical change at each hour of the day and the rate of reversion to the building's
    baseline. If the training labels have no variance, the forecast is the previous value.
    """
    test_start = first_hour_of_last_day(readings)
    hourly = (
        join_readings_to_buildings(
            readings.where(all_not_null("temperature")), sensors, "temperature"
        )
        .groupBy("building_id", event_hour())
        .agg(
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY temperature)")
            .cast("int")
            .alias("value")
        )
    )
    building_window = Window.partitionBy("building_id")
    transitions = hourly.select(
        "building_id",
        (F.col("hour") + 1).alias("next_hour"),
        F.col("value").alias("previous_value"),
        _next_hour_value("value", building_window.orderBy("hour")).alias(
            "actual_value"
        ),
        F.median(F.when(F.col("hour") < test_start, F.col("value")))
        .over(building_window)
        .alias("level"),
    )
    transitions = materialize(transitions.withColumnRenamed("next_hour", "hour"))

    def clip_change(change: Column) -> Column:
        return clamp(change, -_MAX_NORMAL_CHANGE, _MAX_NORMAL_CHANGE)

    previous = F.col("previous_value").cast("double")
    deviation = previous - F.col("level")
    examples = transitions.withColumns(
        {
            "features": feature_vector([clip_change(deviation), *hour_of_day_flags()]),
            "change": clip_change(F.col("actual_value") - previous),
        }
    )
    training = examples.where(
        (F.col("hour") < test_start) & F.col("change").isNotNull()
    )
    test = examples.where(F.col("hour").between(test_start, test_start + 23))
    min_change, max_change = training.agg(F.min("change"), F.max("change")).first()
    if min_change == max_change:
        forecasts = test.withColumn("forecast", previous)
    else:
        model = LinearRegression(
            labelCol="change", solver="normal", regParam=1e-3, fitIntercept=False
        ).fit(training)
        # Medians are integers, so rounding to the nearest degree minimizes the absolute error.
        predicted = F.when(
            F.abs(deviation) > _ERROR_DEVIATION_THRESHOLD, F.col("level")
        ).otherwise(previous + F.col("prediction"))
        forecasts = model.transform(test).withColumn("forecast", F.round(predicted))
    return forecasts.select(
        "building_id", hour_start(), "previous_value", "actual_value", "forecast"
    )


def breach_risks(readings: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Predict the probability of a breach in the next hour, for each sensor and hour without a breach.

    A logistic regression uses proximity to each limit, time of day and the sensor's breaches in the last 24 hours.
    Hourly aggregates use only min and max, so readings do not need to be deduplicated.
    """
    test_start = first_hour_of_last_day(readings)
    hourly = (
        select_timed_readings(readings, *METRICS)
        .groupBy("sensor_id", event_hour())
        .agg(
            (limits.hot - F.max("temperature").cast("double")).alias("hot"),
            (F.min("humidity").cast("double") - limits.dry).alias("dry"),
            (limits.wet - F.max("humidity").cast("double")).alias("wet"),
            F.max(is_any_breach(limits)).alias("breached"),
        )
    )
    sensor_window = Window.partitionBy("sensor_id").orderBy("hour")

    def rolling_breach_rate(start: int, end: int) -> Column:
        return F.avg(F.col("breached").cast("int")).over(
            sensor_window.rangeBetween(start, end)
        )

    lag_features = {
        "last_day": rolling_breach_rate(-24, -1),
        "last_hour": rolling_breach_rate(-1, -1),
        "this_time_yesterday": rolling_breach_rate(-24, -22),
    }
    within_limits = hourly.withColumns(
        {**lag_features, "breached_next": _next_hour_value("breached", sensor_window)}
    ).where("NOT breached")

    angle = F.pmod("hour", F.lit(24)) * (2 * math.pi / 24)
    fourier_terms = [
        F.lit(1.0),
        F.sin(angle),
        F.cos(angle),
        F.sin(2 * angle),
        F.cos(2 * angle),
    ]
    proximities = [
        F.exp(-F.col(limit_name) / scale) for limit_name, scale in _DECAY_SCALES.items()
    ]
    features = [
        *(proximity * term for proximity in proximities for term in fourier_terms),
        *(F.sqrt(proximity) for proximity in proximities),
        *map(F.col, lag_features),
    ]
    examples = materialize(within_limits).withColumns(
        {
            "features": feature_vector(features),
            "label": F.col("breached_next").cast("double"),
        }
    )
    training = examples.where(
        (F.col("hour") + 1 < test_start) & F.col("label").isNotNull()
    )
    test = examples.where(F.col("hour").between(test_start, test_start + 23))
    (breach_rate,) = training.agg(F.avg("label")).first()
    if breach_rate in (None, 0, 1):
        risks = test.withColumn(
            "risk", F.coalesce(F.greatest(*proximities), F.lit(0.0))
        )
    else:
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=1e-4, predictionCol="risk", tol=1e-4
        )
        training = training.select("features", "label").persist()
        try:
            risks = estimator.fit(training).transform(test)
        finally:
            training.unpersist()
    return risks.select("sensor_id", hour_start(), "breached_next", "risk")
