"""Per-sensor and per-building window alerts, and diagnostic reports for alerts pooled across all sensors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airwarden.analytics.rules import rule_history
from airwarden.functions import clock, wire
from airwarden.functions.measures import (
    SUM_COLUMNS,
    sum_columns,
    unpivot_breaches,
    all_not_null,
    means_from_sums,
    unpivot_metrics,
)
from airwarden.operators.bands import (
    is_inside,
    explode_band_cells,
    match_bands,
    match_windows,
    unpivot_metrics_to_cells,
    explode_rule_bands,
    with_numeric_bounds,
    within_band,
)
from airwarden.operators.joins import join_lookup, cross_join_rules
from airwarden.operators.readings import select_timed_readings
from airwarden.operators.tasks import materialize_if_large
from airwarden.operators.windows import (
    compute_building_timelines,
    compute_building_window_means,
    last_window_ended_by,
    compute_window_means,
)
from airwarden.settings import (
    METRICS,
    DEFAULT_LIMITS,
    DEFAULT_WINDOWING,
    Limits,
    Windowing,
)
from airwarden.sources.files import materialize


def rule_matrix(
    readings: DataFrame, rules: DataFrame, windowing: Windowing
) -> DataFrame:
    """Cross join pooled windows with rules and flag temperature and humidity band matches.

    The result has one row per window and rule, but the window count is bounded by the time range, not the data volume.
    """
    return cross_join_rules(
        compute_window_means(readings, windowing),
        with_numeric_bounds(rules.drop("message")),
    ).select(
        "window_start",
        "t_avg",
        "h_avg",
        "rule_id",
        "code",
        within_band(F.col("t_avg"), "temperature").alias("temperature_match"),
        within_band(F.col("h_avg"), "humidity").alias("humidity_match"),
    )


def sensor_alerts(
    readings: DataFrame, rules: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Evaluate the rules against per-sensor window means."""
    windows = compute_window_means(
        select_timed_readings(readings, *METRICS).distinct(), windowing, ["sensor_id"]
    )
    alerts = match_windows(windows, explode_rule_bands(rules, "code"))
    return alerts.select(
        "sensor_id", "window_start", "metric", "mean_value", "value_count", "code"
    )


def building_alerts(
    readings: DataFrame,
    sensors: DataFrame,
    rule_changes: DataFrame,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> DataFrame:
    """Compute each building's window alerts using its rule versions in effect just before each window ended.

    This point-in-time join is binned by day and value cell: a version's bands are expanded to the bins they cover in
    which the building has means. A window is therefore compared only with rules in effect that day and close to its
    mean, and each join key holds at most one day of windows, regardless of the building's size.
    """
    means = compute_building_window_means(readings, sensors, windowing)
    windows = materialize(means.select("building_id", "window_start", "t_avg", "h_avg"))
    window_end = clock.add_micros("window_start", windowing.size * clock.SECOND)
    binned_means = unpivot_metrics_to_cells(
        windows.withColumn("day", clock.period_index(window_end, clock.DAY)),
        "mean_value",
        "t_avg",
        "h_avg",
    )
    join_keys = ["building_id", "metric", "cell"]

    is_current = F.col("valid_to").isNull()
    covers_window_end = last_window_ended_by(
        "valid_from", windowing
    ) < last_window_ended_by("valid_to", windowing)
    versions = rule_history(rule_changes).where(is_current | covers_window_end)
    bands = (
        explode_band_cells(
            explode_rule_bands(
                versions,
                "building_id",
                "rule_no",
                "change_id",
                "code",
                "valid_from",
                "valid_to",
            )
        )
        .join(binned_means.select(*join_keys, "day").distinct(), join_keys)
        .where(clock.period_index("valid_from", clock.DAY) <= F.col("day"))
        .where(is_current | (F.col("day") <= clock.period_index("valid_to", clock.DAY)))
    )
    is_effective = (F.col("valid_from") < window_end) & (
        is_current | (window_end <= F.col("valid_to"))
    )
    alerts = binned_means.join(bands, [*join_keys, "day"]).where(
        is_effective & is_inside("mean_value")
    )
    return alerts.select(
        "building_id",
        "window_start",
        "rule_no",
        "metric",
        "mean_value",
        "change_id",
        "code",
    )


def alert_episodes(
    readings: DataFrame,
    sensors: DataFrame,
    rules: DataFrame,
    gap_seconds: int = 30 * 60,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> DataFrame:
    """Sessionize alerting windows per building and code, merging those that start at most ``gap_seconds`` apart."""
    bands = explode_rule_bands(rules.where(all_not_null("code")), "code")
    alerts = match_windows(
        compute_building_timelines(readings, sensors, windowing), bands
    )
    window_spec = Window.partitionBy("building_id", "code").orderBy("window_start")
    micros_since_previous = clock.micros_between(
        F.lag("window_start").over(window_spec), "window_start"
    )
    is_new_episode = F.when(F.col("step") <= gap_seconds * clock.SECOND, 0).otherwise(1)
    episodes = (
        alerts.withColumn("step", micros_since_previous)
        .where(~F.col("step").eqNullSafe(0))
        .withColumn(
            "episode_no",
            F.sum(is_new_episode).over(
                window_spec.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("building_id", "code", "episode_no")
    )
    summaries = episodes.agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.count("*").alias("window_count"),
    )
    return materialize_if_large(summaries.drop("episode_no"), readings.count())


def masked_breaches(
    readings: DataFrame,
    rules: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> DataFrame:
    """Count, per sensor and metric, the limit breaches for which no enclosing pooled window raised an alert."""
    pane_micros = windowing.pane * clock.SECOND
    alerting_windows = match_windows(
        compute_window_means(readings, windowing),
        explode_rule_bands(rules),
        "left_semi",
    )
    panes = F.sequence(
        clock.period_index("window_start", pane_micros),
        clock.period_index("window_end", pane_micros) - 1,
    )
    alerting_panes = alerting_windows.select(
        F.explode(panes).alias("pane"), "metric"
    ).groupBy("pane")
    alerting_panes = materialize(
        alerting_panes.agg(F.collect_set("metric").alias("reported"))
    )
    breaches = unpivot_breaches(select_timed_readings(readings, *METRICS), limits)
    breaches = breaches.withColumn("pane", clock.period_index("event_ts", pane_micros))
    joined = join_lookup(breaches, alerting_panes, "pane", "left", skew_of=breaches)
    is_masked = ~F.array_contains("reported", F.col("metric")).eqNullSafe(True)
    return joined.groupBy("sensor_id", "metric").agg(
        F.count("*").alias("breach_count"),
        F.count_if(is_masked).alias("masked_count"),
        F.min(F.when(is_masked, F.col("event_ts"))).alias("first_masked"),
    )


def alert_sources(
    readings: DataFrame, rules: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Find the sensors with the highest and lowest mean for each alerting pooled window and metric."""
    aggregates = []
    for prefix in "th":
        mean = F.col(f"{prefix}_avg")
        is_valid = F.col("sensor_id").isNotNull() & mean.isNotNull()
        aggregates += [
            F.count_if(is_valid).alias(f"{prefix}_sensors"),
            F.min(
                F.when(is_valid, F.struct(-mean, "sensor_id", mean.alias("mean")))
            ).alias(f"{prefix}_high"),
            F.min(F.when(is_valid, F.struct(mean.alias("mean"), "sensor_id"))).alias(
                f"{prefix}_low"
            ),
        ]
    pooled_windows = (
        compute_window_means(readings, windowing, ["sensor_id"])
        .groupBy("window_start")
        .agg(*sum_columns(*SUM_COLUMNS), *aggregates)
        .withColumns(means_from_sums())
    )
    metrics = unpivot_metrics(
        materialize_if_large(pooled_windows, readings.count()),
        mean_value=["t_avg", "h_avg"],
        sensor_count=["t_sensors", "h_sensors"],
        highest=["t_high", "h_high"],
        lowest=["t_low", "h_low"],
    )
    return match_bands(
        metrics, explode_rule_bands(rules), "mean_value", "left_semi"
    ).select(
        "window_start",
        "metric",
        "mean_value",
        "sensor_count",
        F.col("highest.sensor_id").alias("high_sensor"),
        F.col("highest.mean").alias("high_mean"),
        F.col("lowest.sensor_id").alias("low_sensor"),
        F.col("lowest.mean").alias("low_mean"),
    )


def alerts_changed_by_retries(
    messages: DataFrame, rules: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Find each tenant's window alerts that were ``caused`` or ``hidden`` by duplicate messages.

    Messages are duplicates if they share a partition, key and reading. Those with a null key must also share an offset.
    """
    readings = wire.decode_readings(messages, "event_ts", *METRICS).where(
        all_not_null("event_ts")
    )
    keyless_offset = F.when(F.col("msg_key").isNull(), F.col("msg_offset"))
    grouped = readings.groupBy(
        "topic",
        "partition_id",
        "msg_key",
        keyless_offset,
        "epoch_seconds",
        "event_ts",
        *METRICS,
    )
    send_count = F.col("count")
    raw_means = [
        (
            F.sum(send_count * F.col(metric))
            / F.sum(F.when(all_not_null(metric), send_count))
        ).alias(f"{metric}_as_sent")
        for metric in METRICS
    ]
    windows = compute_window_means(
        grouped.count(), windowing, ["topic"], also=raw_means
    )
    means = unpivot_metrics(
        windows,
        clean_mean=["t_avg", "h_avg"],
        sent_mean=[f"{metric}_as_sent" for metric in METRICS],
    )
    changed_means = means.where(F.col("sent_mean") != F.col("clean_mean")).select(
        "*",
        F.expr(
            "stack(2, 'caused', sent_mean, 'hidden', clean_mean) AS (effect, value)"
        ),
    )
    alerts = match_bands(
        changed_means,
        explode_rule_bands(rules.where(all_not_null("code")), "code"),
        "value",
    )
    alert_key = ["topic", "window_start", "metric", "code", "sent_mean", "clean_mean"]
    effects = alerts.groupBy(*alert_key).agg(
        F.min("effect").alias("effect"), F.max("effect").alias("other")
    )
    return effects.where(F.col("effect") == F.col("other")).drop("other")


def provisional_alerts(
    readings: DataFrame, rules: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Replay pooled windows by arrival minute, reporting each code raised and whether the last revision confirms it."""
    arrivals = compute_window_means(
        readings,
        windowing,
        [clock.period_start("received_ts", clock.MINUTE).alias("minute")],
    )
    window_spec = Window.partitionBy("window_start")
    ordered_spec = window_spec.orderBy("minute")
    revisions = arrivals.select(
        "window_start",
        "minute",
        *(F.sum(name).over(ordered_spec).alias(name) for name in SUM_COLUMNS),
        F.count("*").over(window_spec).alias("all_revisions"),
        F.lead("minute").over(ordered_spec).isNull().alias("is_last"),
    )
    alerts = match_windows(
        revisions.withColumns(means_from_sums()),
        explode_rule_bands(rules.where(all_not_null("code")), "code"),
    )
    return alerts.groupBy("window_start", "code").agg(
        F.min("minute").alias("first_raised"),
        F.count_distinct("minute").alias("raising_revisions"),
        F.max("all_revisions").alias("all_revisions"),
        F.max("is_last").alias("confirmed"),
    )
