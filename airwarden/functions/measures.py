"""Threshold checks, unpivots and aggregations for the temperature and humidity metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airwarden.settings import METRICS, DEFAULT_LIMITS, Limits


def all_not_null(*names: str) -> Column:
    """Return whether all named columns are non-null. Unlike ``dropna``, this is pushed down to Parquet scans."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in names))


def breach_kind(metric: str, limits: Limits = DEFAULT_LIMITS) -> Column:
    """Classify a threshold breach as ``hot``, ``dry`` or ``wet``, or return null if there is none."""
    value = F.col(metric)
    if metric == "temperature":
        return F.when(value > limits.hot, "hot")
    return F.when(value < limits.dry, "dry").when(value > limits.wet, "wet")


def breaches(metric: str, limits: Limits = DEFAULT_LIMITS) -> Column:
    """Return whether the metric is outside its limits. Null values evaluate to false."""
    value = F.col(metric)
    out_of_range = (
        value > limits.hot
        if metric == "temperature"
        else (value < limits.dry) | (value > limits.wet)
    )
    return value.isNotNull() & out_of_range


def is_any_breach(limits: Limits = DEFAULT_LIMITS) -> Column:
    return breaches("temperature", limits) | breaches("humidity", limits)


def unpivot_metrics(rows: DataFrame, **columns: Sequence[Column | str]) -> DataFrame:
    """Unpivot each input row into two rows, one per ``metric``.

    Each keyword argument maps a new column name to its (temperature, humidity) pair of values.
    """

    def build_struct(index: int, metric: str) -> Column:
        values = {name: pair[index] for name, pair in columns.items()}
        fields = [
            (F.col(value) if isinstance(value, str) else value).alias(name)
            for name, value in values.items()
        ]
        return F.struct(F.lit(metric).alias("metric"), *fields)

    return rows.select(
        "*",
        F.inline(
            F.array(
                *(build_struct(index, metric) for index, metric in enumerate(METRICS))
            )
        ),
    )


def unpivot_breaches(readings: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Return one row per reading and out-of-range metric, with the metric's value in ``measure``."""
    breach_values = [
        F.when(breaches(metric, limits), F.col(metric)) for metric in METRICS
    ]
    return unpivot_metrics(
        readings.where(is_any_breach(limits)), measure=breach_values
    ).where(F.col("measure").isNotNull())


def metric_sums_and_counts() -> list[Column]:
    """Return the sum and count aggregates for each metric's mean. Unlike means, these can be re-aggregated."""
    return [
        F.sum("temperature").alias("t_sum"),
        F.count("temperature").alias("t_count"),
        F.sum("humidity").alias("h_sum"),
        F.count("humidity").alias("h_count"),
    ]


SUM_COLUMNS = ("t_sum", "t_count", "h_sum", "h_count")


def sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def means_from_sums() -> dict[str, Column]:
    return {
        "t_avg": F.try_divide("t_sum", "t_count"),
        "h_avg": F.try_divide("h_sum", "h_count"),
    }
