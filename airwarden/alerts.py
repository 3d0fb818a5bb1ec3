"""Window and threshold alert pipelines. Each accepts a batch or streaming DataFrame and returns the same kind."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airwarden.functions import wire
from airwarden.functions.clock import SECOND, period_start
from airwarden.functions.measures import unpivot_breaches
from airwarden.operators.bands import BandIndex, match_windows, explode_rule_bands
from airwarden.operators.windows import with_watermark, compute_window_means
from airwarden.settings import (
    METRICS,
    DEFAULT_LIMITS,
    DEFAULT_WINDOWING,
    Limits,
    Windowing,
)
from airwarden.sources.files import materialize

WINDOW_ALERT_COLUMNS = (
    "window_start",
    "window_end",
    "t_avg",
    "h_avg",
    "code",
    "message",
    "run_time",
)


def window_alerts(
    messages: DataFrame,
    rules: DataFrame,
    windowing: Windowing = DEFAULT_WINDOWING,
    run_time: datetime | None = None,
    by: Sequence[str] = (),
    *,
    future_clocks: bool = True,
) -> DataFrame:
    """Return an alert for each window, rule and metric whose mean across sensors falls within the rule's band.

    ``by`` lists additional message columns to group by, such as the topic. Every alert includes the run's start time.
    Streaming queries use a snapshot of the rules taken at that time. If ``future_clocks`` is false, event timestamps
    are capped at the broker arrival time.
    """
    bands = (
        snapshot_rule_bands(rules)
        if messages.isStreaming
        else explode_rule_bands(rules, "code", "message")
    )
    return build_window_alerts(
        compute_message_window_means(
            messages, windowing, by, future_clocks=future_clocks
        ),
        bands,
        run_time,
        by,
    )


def snapshot_rule_bands(rules: DataFrame) -> BandIndex:
    """Snapshot the current rule bands for reuse across all micro-batches."""
    return BandIndex(materialize(explode_rule_bands(rules, "code", "message")))


def decode_timestamped_metrics(messages: DataFrame, *columns: str) -> DataFrame:
    """Decode raw messages, keeping only the event time, metrics and ``columns``.

    Spark does not prune columns for a batch sink.
    """
    return wire.decode_readings(messages, "event_ts", *METRICS).select(
        *columns, "event_ts", *METRICS
    )


def compute_message_window_means(
    messages: DataFrame,
    windowing: Windowing = DEFAULT_WINDOWING,
    by: Sequence[str] = (),
    *,
    future_clocks: bool = True,
) -> DataFrame:
    """Compute window means from raw messages, applying a watermark to streaming input."""
    readings = wire.decode_readings(messages, "event_ts", *METRICS)
    if not future_clocks:
        arrival_ts = period_start("broker_ts", SECOND)
        readings = readings.withColumn(
            "event_ts",
            F.when(F.col("event_ts") > arrival_ts, arrival_ts).otherwise(
                F.col("event_ts")
            ),
        )
    return compute_window_means(
        with_watermark(readings, windowing) if messages.isStreaming else readings,
        windowing,
        by,
    )


def build_window_alerts(
    means: DataFrame,
    bands: DataFrame | BandIndex,
    run_time: datetime | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    run_time_col = format_run_time(run_time or datetime.now(UTC))
    return (
        match_windows(means, bands)
        .withColumn("run_time", run_time_col)
        .select(*by, *WINDOW_ALERT_COLUMNS)
    )


def format_run_time(run_time: datetime) -> Column:
    return F.lit(run_time.strftime("%Y-%m-%d %H:%M:%S.%f"))


def find_threshold_breaches(
    messages: DataFrame, limits: Limits = DEFAULT_LIMITS, *, fractional: bool = False
) -> DataFrame:
    """Return one row per message and breached metric, with ``sensor_id``, ``epoch_seconds`` and ``measure``."""
    readings = wire.decode_readings(
        messages, "sensor_id", "epoch_seconds", *METRICS, fractional=fractional
    )
    return unpivot_breaches(readings, limits)


def threshold_alerts(
    messages: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    clock: Column | None = None,
    *,
    fractional: bool = False,
) -> DataFrame:
    """Build one message per threshold breach for the tenant's alert topic. Stateless and requires no shuffle.

    ``clock`` is the detection timestamp and defaults to the batch start time.
    """
    readings = wire.decode_readings(
        messages, "epoch_seconds", *METRICS, fractional=fractional
    )
    detected_at = F.current_timestamp() if clock is None else clock
    return wire.encode_threshold_alerts(unpivot_breaches(readings, limits), detected_at)
