"""Sensor fault classification, using technicians' inspection results as labels."""

import math
import uuid

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airwarden.functions import clock
from airwarden.functions.measures import all_not_null
from airwarden.models.features import (
    clamp,
    event_hour,
    feature_vector,
    null_if_implausible,
)
from airwarden.operators.joins import join_lookup
from airwarden.operators.readings import select_timed_readings
from airwarden.settings import METRICS
from airwarden.sources.files import Location, materialize

FAULT_FEATURES = (
    "temperature_missing",
    "humidity_missing",
    "error_share",
    "bad_clock_share",
    "stuck_share",
    "temperature_jitter",
    "humidity_jitter",
    "temperature_drift",
    "humidity_drift",
    "distance_from_peers",
    "active_hours",
    "installed_day",
)

_HOLD_OUT_EVERY = 4
_EXAMPLES_PER_TASK = 200_000
# A clock reset dates readings to 1970, which would flatten every trend. Such readings use their arrival time instead.
_MAX_CLOCK_SKEW = 30 * clock.DAY


def extract_fault_features(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return one feature row per registered sensor, covering missing values, stuck values, jitter and drift."""
    has_bad_clock = (
        F.abs(clock.micros_between("event_ts", "received_ts")) >= _MAX_CLOCK_SKEW
    )
    clock_columns = {
        "event_ts": F.when(has_bad_clock, F.col("received_ts")).otherwise(
            F.col("event_ts")
        ),
        "bad_clock": has_bad_clock.cast("int"),
    }
    is_error = [
        F.col(metric).isNotNull() & null_if_implausible(metric).isNull()
        for metric in METRICS
    ]
    hourly = (
        select_timed_readings(
            readings.withColumns(clock_columns), *METRICS, "bad_clock"
        )
        .distinct()
        .groupBy("sensor_id", event_hour())
        .agg(
            *(F.avg(null_if_implausible(metric)).alias(metric) for metric in METRICS),
            *(
                F.avg(F.col(metric).isNull().cast("int")).alias(f"{metric}_missing")
                for metric in METRICS
            ),
            F.avg((is_error[0] | is_error[1]).cast("int")).alias("error_share"),
            F.avg("bad_clock").alias("bad_clock_share"),
        )
    )
    sensor_window = Window.partitionBy("sensor_id").orderBy("hour")
    deltas = {
        f"{metric}_step": F.col(metric) - F.lag(metric).over(sensor_window)
        for metric in METRICS
    }
    sensor_buildings = sensors.select("sensor_id", "building_id")
    enriched = materialize(
        join_lookup(hourly.withColumns(deltas), sensor_buildings, "sensor_id")
    )
    mean_exprs = [F.avg(metric).alias(f"{metric}_around") for metric in METRICS]
    building_means = materialize(
        enriched.groupBy("building_id", "hour").agg(*mean_exprs)
    )

    def deviation(metric: str) -> Column:
        return F.col(metric) - F.col(f"{metric}_around")

    sensor_features = (
        join_lookup(
            enriched, building_means, ["building_id", "hour"], "left", skew_of=enriched
        )
        .groupBy("sensor_id")
        .agg(
            *(
                F.avg(name).alias(name)
                for name in ("temperature_missing", "humidity_missing", "error_share")
            ),
            F.avg("bad_clock_share").alias("bad_clock_share"),
            F.avg(
                ((F.col("temperature_step") == 0) & (F.col("humidity_step") == 0)).cast(
                    "int"
                )
            ).alias("stuck_share"),
            *(
                F.avg(clamp(F.abs(f"{metric}_step"), 0, 20)).alias(f"{metric}_jitter")
                for metric in METRICS
            ),
            *(
                F.abs(F.regr_slope(deviation(metric), F.col("hour") / 24)).alias(
                    f"{metric}_drift"
                )
                for metric in METRICS
            ),
            F.abs(F.avg(deviation("temperature"))).alias("distance_from_peers"),
            F.count("*").alias("active_hours"),
        )
    )
    install_dates = sensors.select(
        "sensor_id", F.unix_date("installed_on").alias("installed_day")
    )
    # Round away floating-point noise from summation order, so the same data always produces the same trees.
    rounded = (F.round(name, 5).alias(name) for name in FAULT_FEATURES)
    return install_dates.join(sensor_features, "sensor_id", "left").select(
        "sensor_id", *rounded
    )


def with_labels(sensors: DataFrame, inspections: DataFrame) -> DataFrame:
    """Add the latest inspection result as ``label``, and a ``held_out`` flag for sensors excluded from training."""
    latest_label = F.max_by("faulty", F.struct("inspected_ts", "inspection_id")).alias(
        "label"
    )
    labels = (
        inspections.where(all_not_null("faulty")).groupBy("sensor_id").agg(latest_label)
    )
    return sensors.join(labels, "sensor_id", "left").withColumn(
        "held_out", F.col("sensor_id") % _HOLD_OUT_EVERY == 0
    )


def train(examples: DataFrame) -> RandomForestClassificationModel | None:
    """Fit a random forest on labelled sensors outside the holdout set. Return ``None`` if either class is missing."""
    training = examples.where(F.col("label").isNotNull() & ~F.col("held_out"))
    row_count, class_count = training.agg(
        F.count("*"), F.count_distinct("label")
    ).first()
    if class_count < 2:
        return None
    # The forest samples by row position, so partitioning and row order must depend only on the data.
    partitioned = training.repartition(
        math.ceil(row_count / _EXAMPLES_PER_TASK), "sensor_id"
    ).sortWithinPartitions("sensor_id")
    classifier = RandomForestClassifier(
        numTrees=60, maxDepth=6, minInstancesPerNode=2, seed=1
    )
    return classifier.fit(
        _with_features(partitioned).select("features", F.col("label").cast("double"))
    )


def load_or_train_model(
    path: str, examples: DataFrame
) -> RandomForestClassificationModel | None:
    """Load the model at ``path`` if it exists; otherwise train one and save it there atomically."""
    model_location = Location(examples.sparkSession, path)
    if model_location.exists():
        return RandomForestClassificationModel.load(path)
    model = train(examples)
    if model is not None:
        staging_location = Location(
            examples.sparkSession, f"{path}-draft-{uuid.uuid4().hex}"
        )
        model.save(staging_location.path)
        staging_location.move_to(model_location)
    return model


def score(
    model: RandomForestClassificationModel | None, sensors: DataFrame
) -> DataFrame:
    """Add ``fault_score`` to sensor feature rows. Without a model, every sensor scores 0.5."""
    if model is None:
        return sensors.withColumn("fault_score", F.lit(0.5))
    scored = model.transform(_with_features(sensors))
    return scored.select(
        *sensors.columns, vector_to_array("probability")[1].alias("fault_score")
    )


def compute_holdout_auc(scored: DataFrame) -> float | None:
    """Return the ROC AUC on the holdout set, or ``None`` if either class is missing from it."""
    holdout = scored.where(F.col("held_out") & F.col("label").isNotNull())
    if holdout.select("label").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="fault_score")
    return evaluator.evaluate(
        holdout.select("fault_score", F.col("label").cast("double"))
    )


def _with_features(sensors: DataFrame) -> DataFrame:
    return sensors.withColumn(
        "features",
        feature_vector([F.col(name) for name in FAULT_FEATURES], missing=-1.0),
    )
