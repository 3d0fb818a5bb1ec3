"""Task count scales with row count, keeping task size bounded and results unchanged."""

import re
from collections.abc import Callable, Iterator
from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from airwarden.analytics.breaches import sustained_breaches
from airwarden.analytics.signals import stuck_spells
from airwarden.operators.sequences import SLICE, Sequences
from airwarden.plans import breaches, learning, sensors, tuning, windows
from airwarden.plans.catalog import get_sql_definition
from airwarden.session import overridden
from airwarden.sources.archive import Archive
from airwarden.sources.table import Table
from tests.support import (
    HOUR,
    append_archive_files,
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    reading,
    collect_sorted_rows,
)

# Twice the session's shuffle partitions. The fixture targets more tasks because some readings are filtered out.
MIN_TASKS = 8


@pytest.fixture
def tiny_tasks(spark, awkward_archive) -> Iterator[None]:
    reading_count = Archive(spark, awkward_archive).read("readings").count()
    settings = {
        "spark.airwarden.taskRows": str(reading_count // 12),
        "spark.airwarden.sliceRows": "16",
    }
    with overridden(spark, settings):
        yield


def run_and_capture_first_plan(
    run_query: Callable[[], DataFrame],
) -> tuple[DataFrame, str]:
    """Return the query result and the plan of its first Parquet write, or the result's plan if nothing is written."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_executed_plan(writer._df.select("*")))
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        result_df = run_query()
    return result_df, plans[0] if plans else get_executed_plan(result_df)


def get_shuffle_partition_counts(plan: str, shuffle_origin: str = "") -> list[int]:
    return [
        int(count)
        for count in re.findall(
            rf"Exchange hashpartitioning\(.*, (\d+)\), {shuffle_origin}", plan
        )
    ]


@pytest.mark.parametrize(
    "query",
    [
        breaches.sustained_breaches,
        sensors.stuck_sensors,
        windows.alert_episodes,
        breaches.rolling_anomalies,
        tuning.suggest_rule_bounds,
        breaches.rapid_temperature_rise,
        windows.window_alert_sources,
        breaches.time_beyond_limits,
        tuning.window_size_sweep,
    ],
)
def test_shuffle_partitions_scale_with_reading_count(
    spark, awkward_archive, tiny_tasks, query
):
    original_conf = spark.conf.getAll
    result_df, plan = run_and_capture_first_plan(lambda: query(spark, awkward_archive))
    assert min(get_shuffle_partition_counts(plan)) >= MIN_TASKS
    assert spark.conf.getAll == original_conf
    assert_matches_sql(result_df, awkward_archive, get_sql_definition(query))


@pytest.mark.parametrize("sensor_count", [8, 24])
@pytest.mark.parametrize(
    ("spells_of", "level"),
    [(stuck_spells, "temperature"), (sustained_breaches, "peak")],
)
def test_run_detection_uses_small_scan_tasks_without_skew(
    spark, tmp_path, spells_of, level, sensor_count
):
    """Each sensor has one file sized to fill a task. The temperature encodes the ID of the partition that read it."""
    for sensor_id in range(sensor_count):
        rows = [
            reading(10 * sensor_id + hour, sensor_id, hour * HOUR) for hour in range(10)
        ]
        archive = append_archive_files(tmp_path, str(sensor_id), {"readings": rows})
    readings_df = (
        Archive(spark, archive)
        .read("readings")
        .withColumn("temperature", 50 + F.spark_partition_id())
    )
    with overridden(
        spark,
        {"spark.airwarden.taskRows": "10", "spark.sql.files.minPartitionNum": "2"},
    ):
        runs = collect_sorted_rows(spells_of(readings_df), level, "reading_count")
    assert runs == [(50 + partition_id, 10) for partition_id in range(sensor_count)]


@pytest.mark.parametrize("query", [sensors.stuck_sensors, breaches.sustained_breaches])
def test_run_detection_matches_sql_in_small_tasks_without_skew(
    spark, awkward_archive, tiny_tasks, query
):
    with overridden(spark, {"spark.airwarden.sliceRows": "1000000"}):
        assert_matches_sql(
            query(spark, awkward_archive), awkward_archive, get_sql_definition(query)
        )


def get_max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("count", [100_000, 400_000])
def test_sequence_partition_size_stays_bounded_as_input_grows(spark, count):
    df = spark.range(count).selectExpr("if(id % 3 = 0, 0, id div 100) AS key", "id")
    with overridden(spark, {"spark.airwarden.taskRows": "8000"}):
        sequences = Sequences.of(df, ["key"], ["id"], distinct=True, least_slice_rows=1)
        assert (
            sequences.rows.groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
            < 4000
        )
        assert get_max_partition_rows(sequences.rows) < 20_000


def test_slicing_is_deterministic(spark):
    df = spark.range(20_000).selectExpr("0 AS key", "id")
    with overridden(spark, {"spark.airwarden.sliceRows": "2000"}):
        first, second = (
            collect_sorted_rows(
                Sequences.of(df, ["key"], ["id"]).rows.groupBy(SLICE).count()
            )
            for _ in range(2)
        )
    assert len(first) > 1 and first == second


def test_ranking_uses_small_tasks_without_deduplication(spark):
    df = spark.range(100_000).selectExpr("id div 100 AS key", "id")
    with overridden(spark, {"spark.airwarden.taskRows": "8000"}):
        ranked_df = Sequences.of(df, ["key"], ["id"]).ranked().rows
        assert get_max_partition_rows(ranked_df.where("rank = id % 100 + 1")) < 20_000
        assert len(get_shuffle_partition_counts(get_executed_plan(ranked_df))) == 1


def test_humidity_imputation_is_independent_of_task_count(
    spark, awkward_archive, request
):
    expected = collect_sorted_rows(learning.humidity_imputation(spark, awkward_archive))
    request.getfixturevalue("tiny_tasks")
    result_df, plan = run_and_capture_first_plan(
        lambda: learning.humidity_imputation(spark, awkward_archive)
    )
    assert min(get_shuffle_partition_counts(plan)) >= MIN_TASKS
    assert_same_rows(collect_sorted_rows(result_df), expected)


@pytest.mark.parametrize("broadcast_rows", [1, 10, 1000])
def test_upsert_merges_only_existing_rows_with_matching_keys(
    spark, tmp_path, broadcast_rows
):
    schema = "day int, key long, value long"
    merge_input_counts = []
    existing_rows = [(day, key, 1) for day in (1, 2, 3) for key in range(100)] + [
        (4, 0, 1),
        (1, None, 1),
    ]
    incoming_rows = [
        (1, 7, 1),
        (1, None, 1),
        (2, 100, 1),
        *((4, key, 1) for key in range(50)),
    ]
    table = Table(spark, str(tmp_path), schema, partition_by="day")
    table.append(spark.createDataFrame(existing_rows, schema))

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy("day", "key").agg(F.sum("value").alias("value"))

    def record_count_and_sum(df: DataFrame) -> DataFrame:
        merge_input_counts.append(df.count())
        return sum_by_key(df)

    with overridden(spark, {"spark.airwarden.broadcastRows": str(broadcast_rows)}):
        table.upsert(
            spark.createDataFrame(incoming_rows, schema),
            ["day", "key"],
            record_count_and_sum,
            "load",
        )
    assert merge_input_counts == [len(incoming_rows) + 3]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        sum_by_key(spark.createDataFrame(existing_rows + incoming_rows, schema))
    )
    assert [folder.split("/")[-2] for folder in table.retired_folders()] == [
        "day=1",
        "day=4",
    ]


def test_temperature_smoothing_scales_task_count(spark, awkward_archive, tiny_tasks):
    """Only the slice summaries (one row per slice) use the session's default shuffle partition count."""
    result_df = breaches.smoothed_temperature(spark, awkward_archive)
    assert (
        min(get_shuffle_partition_counts(get_executed_plan(result_df), "REPARTITION"))
        >= MIN_TASKS
    )
    assert_matches_sql(
        result_df, awkward_archive, get_sql_definition(breaches.smoothed_temperature)
    )
