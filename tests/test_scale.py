"""Scalability tests for jobs running on large, skewed data."""

import math
from fractions import Fraction
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from airwarden.operators.joins import join_lookup
from airwarden.operators.order_statistics import exact_quantiles
from airwarden.operators.sequences import SLICE, Sequences, after, before, overall
from airwarden.plans import alerting, breaches, sensors, tuning, windows
from airwarden.session import overridden
from airwarden.sources import files
from tests.support import get_executed_plan, collect_sorted_rows


@pytest.mark.parametrize("time", ["id", "0", "if(id % 100 = 0, -id, id % 2)"])
def test_hot_key_is_split_into_small_slices_regardless_of_time_distribution(
    spark, time
):
    key_expr = "if(id % 3 = 0, 0, id % 5000) AS key"
    df = spark.range(90_000).selectExpr(
        key_expr, f"timestamp_micros({time}) AS time", "id"
    )
    with overridden(spark, {"spark.airwarden.sliceRows": "1000"}):
        sequences = Sequences.of(df, ["key"], ["time", "id"])
    assert len(sequences.cut_key_hashes) == 1
    assert (
        sequences.rows.groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
        < 2000
    )


def test_exact_ranking_scales_to_tens_of_thousands_of_slices(spark):
    df = spark.range(200_000).selectExpr(
        "id % 2 AS key", "timestamp_micros(id div 8) AS time", "id"
    )
    with overridden(spark, {"spark.airwarden.sliceRows": "4"}):
        ranked_df = (
            Sequences.of(df, ["key"], ["time", "id"], distinct=True).ranked().rows
        )
    assert ranked_df.agg(
        F.max(SLICE), F.count_if(F.expr("rank = id div 2 + 1"))
    ).first() == (49_998, 200_000)


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(spark, as_if_huge):
    df = spark.range(900).selectExpr("id % 3 AS key", "if(id % 3 = 0, 0, id) AS place")
    sequences = Sequences.of(df, ["key"], ["place"], distinct=True)
    assert "REPARTITION" not in get_executed_plan(sequences.rows)
    assert sequences.rows.count() == 601


def test_window_aggregates_span_slices_and_ignore_nulls(spark, as_if_huge):
    values = [number if number % 50 == 3 else None for number in range(200)]
    df = spark.createDataFrame(
        [("a", *pair) for pair in enumerate(values)], "key string, place int, value int"
    )
    sequences = Sequences.of(df, ["key"], ["place"])
    aggregated = sequences.scan(
        total=before(F.sum, "value"),
        next=after(F.min, "value"),
        top=overall(F.max, "value"),
    )
    assert sequences.is_cut
    assert collect_sorted_rows(aggregated.rows, "place", "total", "next", "top") == [
        (
            index,
            sum(filter(None, values[:index])) or None,
            min(filter(None, values[index + 1 :]), default=None),
            153,
        )
        for index in range(200)
    ]


def test_exact_quantiles_across_full_int64_range(spark):
    numbers = sorted(
        [
            -(2**63),
            2**63 - 1,
            *[7] * 300,
            *range(-250, 250),
            *(3**power for power in range(39)),
        ]
    )
    probabilities = [Fraction(step, 21) for step in range(1, 22)] + [
        Fraction(1, len(numbers))
    ]
    quantiles = exact_quantiles(
        spark.createDataFrame(zip(numbers), "number long"),
        F.col("number"),
        probabilities,
    )
    assert quantiles == [
        numbers[math.ceil(probability * len(numbers)) - 1]
        for probability in probabilities
    ]


def test_short_sequences_use_one_shuffle_including_deduplication(
    spark, awkward_archive
):
    assert (
        get_executed_plan(sensors.stuck_sensors(spark, awkward_archive)).count(
            "Exchange"
        )
        == 1
    )


@pytest.mark.parametrize("query", [windows.alert_episodes, tuning.suggest_rule_bounds])
def test_no_shuffle_after_panes_are_partitioned_by_building(
    spark, awkward_archive, query
):
    """The three shuffles deduplicate rows, aggregate the panes and partition them by building."""
    assert (
        get_executed_plan(query(spark, awkward_archive)).count(
            "Exchange hashpartitioning"
        )
        == 3
    )


def test_large_lookup_is_broadcast_only_for_hot_keys(spark):
    df = spark.range(60_000).selectExpr("if(id % 3 = 0, 7, nullif(id, 1)) AS key")
    lookup_df = spark.range(30_000).selectExpr("id AS key", "-id AS value")
    with overridden(
        spark,
        {
            "spark.airwarden.broadcastRows": "100",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = join_lookup(df, lookup_df, "key", "left", skew_of=df)
        assert (
            get_executed_plan(joined_df).count("BroadcastHashJoin")
            == get_executed_plan(joined_df).count("SortMergeJoin")
            == 1
        )
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            df.join(lookup_df, "key", "left")
        )


@pytest.mark.parametrize(
    "query",
    [
        alerting.window_alerts,
        windows.sensor_window_alerts,
        windows.building_alerts_as_of,
        breaches.rolling_anomalies,
        tuning.rules_backtest,
        tuning.watermark_delay_sweep,
        tuning.window_size_sweep,
    ],
)
def test_plans_use_only_equi_joins_and_no_python_udfs(spark, awkward_archive, query):
    plan = get_executed_plan(query(spark, awkward_archive))
    assert not [
        operator
        for operator in ("Cartesian", "NestedLoop", "Python", "Arrow", "Pandas")
        if operator in plan
    ]


def test_scan_prunes_columns_and_pushes_down_filters(spark, awkward_archive):
    plan = get_executed_plan(windows.window_averages(spark, awkward_archive))
    assert "ReadSchema: struct<event_ts:timestamp,temperature:int,humidity:int>" in plan
    assert "PushedFilters: [IsNotNull(event_ts)]" in plan


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "step"
        )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    file_path, *_ = files.materialize(spark.range(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path
