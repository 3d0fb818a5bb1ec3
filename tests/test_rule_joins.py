"""Band joins and window-rule cross joins: exact results, and balanced partitions when broadcasting is disabled."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from airwarden.operators.bands import BandIndex, match_bands
from airwarden.operators.joins import cross_join_rules
from airwarden.plans import windows
from airwarden.session import overridden, get_parallelism
from tests.support import get_executed_plan, collect_sorted_rows

BANDS_SCHEMA = "rule int, metric string, low double, high double"
NO_BROADCAST_CONF = {
    "spark.airwarden.broadcastRows": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def compute_partition_skew(df):
    """Return the largest partition's row count relative to an even split across the session's parallelism."""
    counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) * get_parallelism(df.sparkSession) / sum(counts)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize(
    "settings",
    [{}, {**NO_BROADCAST_CONF, "spark.airwarden.bandCuts": "6"}],
    ids=["small", "large"],
)
def test_band_join_matches_brute_force(spark, settings, how):
    rng, infinity = random.Random(0), float("inf")
    bounds = [
        -infinity,
        -1e300,
        -0.0,
        0.0,
        5e-324,
        1e9,
        infinity,
        *(n / 4 for n in range(140, 170)),
    ]
    bands = [
        (n, rng.choice(["temperature", "humidity"]), *sorted(rng.sample(bounds, 2)))
        for n in range(60)
    ]
    bands = [band for band in bands if band[2] < band[3]]
    values = itertools.product(
        ["temperature", "humidity", "other", None], [None, 37.1, -5.0, *bounds]
    )
    values = [(n, *pair) for n, pair in enumerate(values)]
    matched = [
        (n, rule)
        for n, metric, value in values
        for rule, band_metric, low, high in bands
        if metric == band_metric and value is not None and low < value < high
    ]
    with overridden(spark, settings):
        values_df = spark.createDataFrame(values, "n int, metric string, value double")
        actual = collect_sorted_rows(
            match_bands(
                values_df, spark.createDataFrame(bands, BANDS_SCHEMA), "value", how
            ).drop("metric", "value")
        )
    unmatched = [(n, None) for n, *_ in values if n not in dict(matched)]
    expected = {
        "inner": matched,
        "left": matched + unmatched,
        "left_semi": list(zip(dict(matched))),
    }
    assert actual == sorted(expected[how])


def test_band_index_cells_adapt_to_rule_distribution(spark):
    narrow_bands_df = spark.range(10_000).selectExpr(
        "'temperature' AS metric", "5e3 + id / 1e4 AS low", "low + 1e-4 AS high"
    )
    cell_counts_df = BandIndex(narrow_bands_df)._listed.groupBy("_band_cell").count()
    assert cell_counts_df.agg(F.max("count")).first()[0] < 100


def test_band_join_balances_skewed_values_without_broadcast(spark):
    values_df = spark.range(40_000).selectExpr(
        "id", "'humidity' AS metric", "if(id % 10 = 0, id % 97, 50.5D) AS value"
    )
    bands_df = spark.range(100).selectExpr(
        "'humidity' AS metric", "double(id) AS low", "id + 5D AS high"
    )
    with overridden(spark, NO_BROADCAST_CONF):
        joined_df = match_bands(values_df, bands_df, "value")
        assert (
            "Broadcast" not in get_executed_plan(joined_df)
            and compute_partition_skew(joined_df) < 2
        )


def test_cross_join_with_few_rules_uses_broadcast_nested_loop(spark, awkward_archive):
    plan = get_executed_plan(windows.window_rule_matrix(spark, awkward_archive))
    assert (
        "BroadcastNestedLoopJoin" in plan
        and plan.count("Join") == plan.count("Exchange hashpartitioning") == 1
    )


def test_cross_join_with_many_rules_emits_each_pair_once_in_balanced_partitions(spark):
    with overridden(spark, NO_BROADCAST_CONF):
        pairs_df = cross_join_rules(
            spark.range(300).toDF("window"),
            spark.range(400).selectExpr("id % 390 AS rule"),
        )
        assert "NestedLoop" not in get_executed_plan(
            pairs_df
        ) and "Cartesian" not in get_executed_plan(pairs_df)
        assert compute_partition_skew(pairs_df) < 2
        assert collect_sorted_rows(pairs_df) == sorted(
            (window, rule % 390) for window in range(300) for rule in range(400)
        )
