"""Timeliness reports: late data dropped by the watermark, sensor clock skew, and alert latency."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airwarden.functions import clock, wire
from airwarden.functions.measures import all_not_null
from airwarden.operators.joins import join_lookup
from airwarden.operators.readings import select_timed_readings, deduplicate_readings
from airwarden.operators.sequences import Sequences, at_quantile, before
from airwarden.operators.windows import last_window_ended_by, window_index_range
from airwarden.settings import DEFAULT_WINDOWING, Windowing
from airwarden.sources.files import materialize

CANDIDATE_DELAY_SECONDS = (0, 10, 30, 60, 300, 3600, 86400)


def _with_arrival_minute(readings: DataFrame) -> DataFrame:
    return readings.where(all_not_null("event_ts")).withColumn(
        "minute", clock.period_index("received_ts", clock.MINUTE)
    )


def _high_water_marks(arrivals: DataFrame) -> DataFrame:
    """Return a stream's high-water mark at each arrival ``minute``: the maximum event time of all earlier minutes."""
    minutes = materialize(
        arrivals.groupBy("minute").agg(F.max("event_ts").alias("newest"))
    )
    high_water_marks = Sequences.of(minutes, [], ["minute"]).scan(
        high_water=before(F.max, "newest")
    )
    return high_water_marks.rows.select("minute", "high_water")


def _last_closed_window(windowing: Windowing, delay_seconds: Column) -> Column:
    return last_window_ended_by(
        clock.add_micros("high_water", -delay_seconds.cast("bigint") * clock.SECOND),
        windowing,
    )


def late_readings(
    readings: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Return the readings that a stream with one-minute micro-batches would drop from at least one window."""
    arrivals = _with_arrival_minute(readings)
    first_window, last_window = window_index_range(windowing)
    last_closed = _last_closed_window(windowing, F.lit(windowing.delay))
    late = join_lookup(
        arrivals, _high_water_marks(arrivals), "minute", skew_of=arrivals
    ).where(last_closed >= first_window)
    return deduplicate_readings(
        late, "sensor_id", "event_ts", "high_water"
    ).withColumns(
        {
            "windows_missed": (
                F.least(last_closed, last_window) - first_window + 1
            ).cast("int"),
            "behind_micros": clock.micros_between("event_ts", "high_water"),
        }
    )


def sweep_delays(
    readings: DataFrame,
    delays: Sequence[int] = CANDIDATE_DELAY_SECONDS,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> DataFrame:
    """Count the dropped readings and affected windows for each candidate watermark delay.

    Readings with the same pane and arrival minute have the same outcome, so they are evaluated as a group.
    """
    arrivals = _with_arrival_minute(readings)
    pane_counts = (
        deduplicate_readings(arrivals, "event_ts", "minute")
        .groupBy(
            "minute",
            clock.period_start("event_ts", windowing.pane * clock.SECOND).alias(
                "event_ts"
            ),
        )
        .agg(F.count("*").alias("readings"))
    )
    exploded_delays = F.explode(F.lit(list(delays))).alias("delay_seconds")
    first_window, last_window = window_index_range(windowing)
    last_closed = _last_closed_window(windowing, F.col("delay_seconds"))
    window_no = F.col("window_no")

    def count_readings_if(condition: Column) -> Column:
        """Count matching readings, using only each group's first window to avoid double counting."""
        return F.sum(F.when((window_no == first_window) & condition, F.col("readings")))

    window_counts = (
        pane_counts.join(_high_water_marks(arrivals), "minute")
        .select("*", exploded_delays)
        .withColumn("window_no", F.explode(F.sequence(first_window, last_window)))
        .groupBy("delay_seconds", "window_no")
        .agg(
            count_readings_if(
                last_closed.isNull() | (last_closed < first_window)
            ).alias("on_time"),
            count_readings_if(
                (last_closed >= first_window) & (last_closed < last_window)
            ).alias("partly_dropped"),
            count_readings_if(last_closed >= last_window).alias("fully_dropped"),
            F.max((last_closed >= window_no).cast("int")).alias("windows_affected"),
        )
    )
    count_columns = ("on_time", "partly_dropped", "fully_dropped", "windows_affected")
    return (
        window_counts.unionByName(
            readings.sparkSession.range(1).select(exploded_delays),
            allowMissingColumns=True,
        )
        .groupBy("delay_seconds")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns))
    )


def clock_skew(readings: DataFrame, tolerance_seconds: int = 2) -> DataFrame:
    """Summarize each sensor's arrival lag and classify its clock as ``ahead``, ``behind`` or ``ok``.

    Transport delay can only increase lag, so a clock is ahead when its median lag is negative, but behind only when
    even its minimum lag is positive. In both cases the magnitude must exceed the tolerance.
    """
    lag = clock.micros_between("event_ts", "received_ts").alias("lag")
    lags = select_timed_readings(readings, "received_ts").select(
        "sensor_id", lag, "reading_id"
    )
    ranked = Sequences.of(
        lags, ["sensor_id"], ["lag", "reading_id"], distinct=True
    ).ranked()
    summary = ranked.rows.groupBy("sensor_id").agg(
        F.count("*").alias("reading_count"),
        F.min("lag").alias("min_lag_micros"),
        F.max(at_quantile("lag", Fraction(1, 2))).alias("median_lag_micros"),
        F.max("lag").alias("max_lag_micros"),
        F.count_if(F.col("lag") < 0).alias("future_count"),
    )
    tolerance = tolerance_seconds * clock.SECOND
    state = F.when(F.col("median_lag_micros") < -tolerance, "ahead").when(
        F.col("min_lag_micros") > tolerance, "behind"
    )
    return summary.withColumn("clock_state", state.otherwise("ok"))


def alert_latency(alert_messages: DataFrame) -> DataFrame:
    """Compute exact percentiles of incident-to-detection latency in seconds, per alert topic and day."""
    latency = (F.col("detected_at") - F.col("incident_timestamp")).alias("latency")
    alerts = wire.decode_threshold_alerts(alert_messages).select(
        *wire.MESSAGE_POSITION_COLUMNS,
        clock.utc_date("broker_ts").alias("sent_date"),
        latency
    )
    latencies = materialize(alerts.where(F.col("latency").isNotNull()))
    per_day = Sequences.of(
        latencies,
        ["topic", "sent_date"],
        ["latency", "partition_id", "msg_offset"],
        distinct=True,
    )
    return (
        per_day.ranked()
        .rows.groupBy("topic", "sent_date")
        .agg(
            F.count("*").alias("alert_count"),
            F.max(at_quantile("latency", Fraction(50, 100))).alias("p50_seconds"),
            F.max(at_quantile("latency", Fraction(95, 100))).alias("p95_seconds"),
            F.max("latency").alias("max_seconds"),
            F.count_if(F.col("latency") > 60).alias("over_a_minute"),
        )
    )
