"""Machine learning pipelines that find patterns in the archive that static rules cannot capture."""

import logging

from pyspark.sql import DataFrame, SparkSession

from airwarden.models import faults, forecasts, imputation, unusual_days, zones
from airwarden.sources.archive import Archive
from airwarden.sources.files import materialize, new_scratch_path
from airwarden.streaming.jobs import to_batch_sink
from airwarden.tables.adaptive_limits import AdaptiveLimits

log = logging.getLogger(__name__)


def faulty_sensor_classifier(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Train a fault classifier on inspection labels, save the model and score all registered sensors.

    If the work directory already contains a saved model, it scores the current readings without retraining.
    """
    readings, sensors, inspections = Archive(spark, data_dir).tables(
        "readings", "sensors", "inspections"
    )
    examples = materialize(
        faults.with_labels(
            faults.extract_fault_features(readings, sensors), inspections
        )
    )
    model_path = f"{work or new_scratch_path(spark, 'faults')}/model"
    scored = faults.score(faults.load_or_train_model(model_path, examples), examples)
    log.warning(
        "fault model in %s; held-out ROC area: %s",
        model_path,
        faults.compute_holdout_auc(scored),
    )
    return scored.select("sensor_id", "label", "held_out", "fault_score")


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each building's temperature one hour ahead to anticipate heat alerts."""
    return forecasts.forecast_temperatures(
        *Archive(spark, data_dir).tables("readings", "sensors")
    )


def breach_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the risk that a sensor currently within its thresholds will breach one in the next hour."""
    return forecasts.breach_risks(Archive(spark, data_dir).read("readings"))


def humidity_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing humidity values, which cannot trigger alerts, holding out one reading in 20 for validation."""
    return imputation.impute_humidity(
        Archive(spark, data_dir).read("readings"), hide_every=20
    )


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sensors into four zones by typical temperature and humidity, so that each zone can share rules."""
    return zones.cluster_climate_zones(Archive(spark, data_dir).read("readings"))


def unusual_pattern_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank building-days that stayed within the thresholds by their deviation from the building's typical day."""
    return unusual_days.rank_anomalous_days(
        *Archive(spark, data_dir).tables("readings", "sensors")
    )


def self_tuning_limits_stream(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Alert on adaptive thresholds learned from the stream, which track each sensor's daily cycle and slow drift."""
    work = work or new_scratch_path(spark, "adaptive-limits")
    limits = AdaptiveLimits(spark, work)
    readings = limits.readings_of(
        Archive(spark, data_dir).stream("sensor_messages", work)
    )
    to_batch_sink(readings, limits.apply, f"{work}/progress").drain()
    return limits.read()
