"""What-if analyses on archived data for tuning rules, limits and window sizes."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airwarden.analytics.rules import RULE_KEY
from airwarden.functions import clock
from airwarden.functions.measures import (
    SUM_COLUMNS,
    sum_columns,
    all_not_null,
    means_from_sums,
)
from airwarden.operators.bands import (
    match_bands,
    match_windows,
    unpivot_metric_means,
    explode_rule_bands,
    within,
)
from airwarden.operators.joins import join_rules
from airwarden.operators.readings import deduplicate_readings
from airwarden.operators.sequences import at_quantile
from airwarden.operators.tasks import materialize_if_large
from airwarden.operators.windows import (
    aggregate_building_panes,
    compute_building_timelines,
    compute_building_window_means,
)
from airwarden.settings import BOUNDS, METRICS, DEFAULT_WINDOWING, Windowing

CANDIDATE_LIMITS = {"hot": range(35, 46), "dry": range(15, 26), "wet": range(75, 86)}
CANDIDATE_WINDOW_SECONDS = (60, 300, 900, 3600)


def backtest_rules(
    readings: DataFrame,
    sensors: DataFrame,
    rules: DataFrame,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> DataFrame:
    """Report how often, in how many buildings and when each rule would have fired on per-building windows."""
    # Rule IDs can be null or duplicated, so use the bounds as the join key: equal bounds match the same windows.
    keyed_rules = rules.withColumn("bounds", F.to_json(F.array(*BOUNDS)))
    bands = explode_rule_bands(keyed_rules, "bounds").distinct()
    count_columns = [f"{metric}_windows" for metric in METRICS]
    match_stats = (
        match_windows(
            compute_building_window_means(readings, sensors, windowing), bands
        )
        .groupBy("bounds", "building_id")
        .agg(
            *(
                F.count_if(F.col("metric") == metric).alias(f"{metric}_windows")
                for metric in METRICS
            ),
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
        )
        .groupBy("bounds")
        .agg(
            *sum_columns(*count_columns),
            F.count("*").alias("building_count"),
            F.min("first_window").alias("first_window"),
            F.max("last_window").alias("last_window"),
        )
    )
    report = keyed_rules.join(match_stats, "bounds", "left").fillna(
        0, [*count_columns, "building_count"]
    )
    return report.select(
        "rule_id",
        "code",
        *count_columns,
        "building_count",
        "first_window",
        "last_window",
    )


def edit_impact(
    readings: DataFrame,
    sensors: DataFrame,
    rule_changes: DataFrame,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> DataFrame:
    """For each building rule, count the windows matched by only its first version, only its latest, or both."""
    version = F.struct("changed_ts", "change_id", "is_deleted", *BOUNDS)
    rules = rule_changes.groupBy(*RULE_KEY).agg(
        F.min(F.when(~F.col("is_deleted"), version)).alias("old"),
        F.max(version).alias("new"),
    )
    rules = rules.where(F.col("old").isNotNull())

    def matches_version(name: str) -> Column:
        temperature_match, humidity_match = (
            within(
                F.col(f"{metric[0]}_avg"),
                F.col(f"{name}.{metric}_min"),
                F.col(f"{name}.{metric}_max"),
            )
            for metric in METRICS
        )
        return (temperature_match | humidity_match) & ~F.col(f"{name}.is_deleted")

    old = matches_version("old")
    new = matches_version("new")
    outcomes = {
        "kept_windows": old & new,
        "lost_windows": old & ~new,
        "gained_windows": new & ~old,
    }
    counts = (
        join_rules(
            compute_building_window_means(readings, sensors, windowing),
            rules,
            "building_id",
        )
        .groupBy(*RULE_KEY)
        .agg(*(F.count_if(outcome).alias(name) for name, outcome in outcomes.items()))
    )
    return (
        rules.select(*RULE_KEY, "new.is_deleted")
        .join(counts, list(RULE_KEY), "left")
        .fillna(0, list(outcomes))
    )


def sweep_limits(
    readings: DataFrame, candidates: Mapping[str, Sequence[int]] = CANDIDATE_LIMITS
) -> DataFrame:
    """Count the alerts and affected sensors for each candidate ``hot``, ``dry`` or ``wet`` limit.

    All candidates are aggregated as separate columns in a single pass, which avoids exploding the rows.
    """
    comparisons = {
        "hot": ("temperature", ">"),
        "dry": ("humidity", "<"),
        "wet": ("humidity", ">"),
    }
    thresholds = [
        (kind, int(limit), *comparisons[kind])
        for kind, limits in candidates.items()
        for limit in limits
    ]
    per_sensor = (
        deduplicate_readings(readings, "sensor_id", *METRICS)
        .groupBy("sensor_id")
        .agg(
            *(F.count(metric).alias(metric) for metric in METRICS),
            *(
                F.expr(f"count_if({metric} {operator} {limit}) AS alerts_{index}")
                for index, (_, limit, metric, operator) in enumerate(thresholds)
            ),
        )
    )
    structs_sql = ", ".join(
        f"struct('{kind}' AS kind, {limit} AS limit_value, coalesce(sum(alerts_{index}), 0) AS alert_count, "
        f"count_if(alerts_{index} > 0 AND sensor_id IS NOT NULL) AS sensor_count, "
        f"try_divide(sum(alerts_{index}), sum({metric})) AS alert_share)"
        for index, (kind, limit, metric, _) in enumerate(thresholds)
    )
    return per_sensor.agg(F.expr(f"array({structs_sql})").alias("rows")).select(
        F.inline("rows")
    )


def sweep_window_sizes(
    readings: DataFrame,
    sensors: DataFrame,
    rules: DataFrame,
    sizes: Sequence[int] = CANDIDATE_WINDOW_SECONDS,
) -> DataFrame:
    """Count alerting building windows per window size and code, using a slide of half the window size.

    Readings are pre-aggregated once into panes shared by all sizes, which are then rolled up into windows.
    """
    panes = aggregate_building_panes(
        readings, sensors, math.gcd(*(size * clock.SECOND // 2 for size in sizes))
    )
    exploded_sizes = F.explode(F.lit(list(sizes))).alias("window_seconds")
    slide_micros = F.col("window_seconds").cast("bigint") * (clock.SECOND // 2)
    last_window = clock.floor_divide(F.unix_micros("event_ts"), slide_micros)
    window_key = ["window_seconds", "building_id", "window_no"]
    windows = (
        panes.select("*", exploded_sizes)
        .withColumn("window_no", F.explode(F.array(last_window - 1, last_window)))
        .groupBy(*window_key)
        .agg(*sum_columns(*SUM_COLUMNS))
        .withColumns(means_from_sums())
    )

    rules_with_code = rules.where(all_not_null("code"))
    # The third row is a sentinel that matches no band, so the same pass also counts each window once under a null code.
    means = F.expr(
        "stack(3, 'temperature', t_avg, 'humidity', h_avg, 'none', 0D) AS (metric, mean_value)"
    )
    counts = (
        match_bands(
            windows.select(*window_key, means),
            explode_rule_bands(rules_with_code, "code"),
            "mean_value",
            "left",
        )
        .groupBy("window_seconds", "code", "building_id")
        .agg(F.count_distinct("window_no").alias("alert_windows"))
    )
    totals = (
        counts.union(
            rules_with_code.select(exploded_sizes, "code", F.lit(None), F.lit(0))
        )
        .groupBy("window_seconds", "code")
        .agg(
            *sum_columns("alert_windows"),
            F.count("building_id").alias("building_count"),
        )
    )
    totals = materialize_if_large(totals, readings.count())
    window_count = (
        F.max("alert_windows")
        .over(Window.partitionBy("window_seconds"))
        .alias("window_count")
    )
    return totals.select(
        "window_seconds", "code", window_count, "alert_windows", "building_count"
    ).where(all_not_null("code"))


def suggest_bounds(
    readings: DataFrame,
    sensors: DataFrame,
    tail_fraction: Fraction = Fraction(1, 100),
    min_windows: int = 100,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> DataFrame:
    """Suggest a normal range per building and metric from exact quantiles of its window means, trimming both tails.

    A building has at most one window per slide, so the sort is bounded by the time range rather than the data volume.
    """
    means = unpivot_metric_means(
        compute_building_timelines(readings, sensors, windowing)
    ).where(all_not_null("mean_value"))
    window_spec = Window.partitionBy("building_id", "metric")
    value = F.col("mean_value")
    ranked = means.select(
        "building_id",
        "metric",
        value,
        F.row_number().over(window_spec.orderBy(value)).cast("bigint").alias("rank"),
        F.count("*").over(window_spec).alias("length"),
    ).where(F.col("length") >= min_windows)
    quantiles = {
        "low_bound": tail_fraction,
        "median_value": Fraction(1, 2),
        "high_bound": 1 - tail_fraction,
    }
    with_bounds = ranked.withColumns(
        {
            name: F.max(at_quantile("mean_value", quantile)).over(window_spec)
            for name, quantile in quantiles.items()
        }
    )
    bands = with_bounds.groupBy("building_id", "metric").agg(
        F.count("*").alias("window_count"),
        *(F.max(name).alias(name) for name in quantiles),
        F.count_if((value < F.col("low_bound")) | (value > F.col("high_bound"))).alias(
            "windows_outside"
        ),
    )
    return materialize_if_large(bands, readings.count())
