"""Partition sizing that keeps the number of rows per task constant as the input grows.

A session uses a fixed number of shuffle partitions, and adaptive query execution only coalesces them. The data that
each task sorts or aggregates therefore grows with the input, unless the task count scales with the row count.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from airwarden.session import overridden, get_parallelism, get_tuning_setting
from airwarden.sources.files import materialize

_TASK_ROWS = 250_000
# Underestimates a compressed narrow row, so that only partitions far below the target task size are coalesced.
_SHUFFLED_ROW_BYTES = 4
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def get_rows_per_task(spark: SparkSession) -> int:
    return get_tuning_setting(spark, "taskRows", _TASK_ROWS)


def estimate_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the number of tasks needed for ``row_count`` rows, or ``None`` if the session's settings suffice."""
    task_count = math.ceil(row_count / get_rows_per_task(spark))
    return (
        task_count
        if task_count
        > min(get_parallelism(spark), int(spark.conf.get(_SHUFFLE_PARTITIONS)))
        else None
    )


def build_task_settings(spark: SparkSession, row_count: int) -> dict[str, str]:
    """Build Spark config overrides that size scans and shuffles for ``row_count`` rows. Empty for small inputs."""
    task_count = estimate_task_count(spark, row_count)
    if not task_count:
        return {}
    partition_count = str(max(task_count, int(spark.conf.get(_SHUFFLE_PARTITIONS))))
    target_partition_bytes = str(get_rows_per_task(spark) * _SHUFFLED_ROW_BYTES)
    return {
        "spark.sql.files.minPartitionNum": str(task_count),
        _SHUFFLE_PARTITIONS: partition_count,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": partition_count,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": target_partition_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": target_partition_bytes,
    }


def materialize_with_task_sizing(df: DataFrame, row_count: int) -> DataFrame:
    """Materialize ``df`` with scans and shuffles sized for its ``row_count`` input rows."""
    with overridden(df.sparkSession, build_task_settings(df.sparkSession, row_count)):
        return materialize(df)


def materialize_if_large(df: DataFrame, row_count: int) -> DataFrame:
    """Materialize ``df`` with task sizing if its input is large; otherwise leave it lazy.

    Intended for results that are much smaller than their input and are read once. Unlike a repartition, this allows
    map-side aggregation before the shuffle.
    """
    return (
        materialize_with_task_sizing(df, row_count)
        if estimate_task_count(df.sparkSession, row_count)
        else df
    )
