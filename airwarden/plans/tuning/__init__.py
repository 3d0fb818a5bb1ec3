"""Backtests and reports for tuning rules, thresholds, window sizes and the watermark delay."""

from pyspark.sql import DataFrame, SparkSession

from airwarden.analytics import timeliness, tuning
from airwarden.sources.archive import Archive
from airwarden.sources.batches import Batch, Journal
from airwarden.sources.files import new_scratch_path
from airwarden.streaming import replay


def rules_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each rule would have fired on the archive, including rules that never fire."""
    return tuning.backtest_rules(
        *Archive(spark, data_dir).tables("readings", "sensors", "alert_rules")
    )


def rule_edit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the window alerts added and removed per building between a rule's first and current versions."""
    return tuning.edit_impact(
        *Archive(spark, data_dir).tables("readings", "sensors", "rule_changes")
    )


def suggest_rule_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest bounds for new rules from each building's normal historical range."""
    return tuning.suggest_bounds(
        *Archive(spark, data_dir).tables("readings", "sensors")
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts and affected sensors for each candidate threshold near the defaults."""
    return tuning.sweep_limits(Archive(spark, data_dir).read("readings"))


def window_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per code for window sizes from one minute to one hour."""
    return tuning.sweep_window_sizes(
        *Archive(spark, data_dir).tables("readings", "sensors", "alert_rules")
    )


def late_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late readings that a 10-second watermark would silently drop, so that their windows can be backfilled."""
    return timeliness.late_readings(Archive(spark, data_dir).read("readings"))


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the readings and windows that would be lost with each candidate watermark delay."""
    return timeliness.sweep_delays(Archive(spark, data_dir).read("readings"))
