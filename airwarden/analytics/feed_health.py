"""Data quality audits of topics and the sensor registry: bad payloads, offset gaps, unlisted sensors and volume."""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airwarden.functions import clock, wire
from airwarden.functions.measures import sum_columns, all_not_null
from airwarden.operators.sequences import Sequences, before
from airwarden.settings import METRICS

_SKETCH_SHARDS = 256


def payload_quality(messages: DataFrame) -> DataFrame:
    """Count the messages and fields that decode to null, per topic and arrival hour."""

    def is_missing(field: str) -> Column:
        return F.col("is_object") & F.col(field).isNull()

    checks = {
        "null_keys": F.col("msg_key").isNull(),
        "bad_payloads": ~F.col("is_object"),
        "bad_times": is_missing("event_ts"),
        "bad_temperatures": is_missing("temperature"),
        "bad_humidities": is_missing("humidity"),
        "no_sensor": is_missing("sensor_id"),
    }
    # Evaluate the checks before deduplicating, so only flags are shuffled rather than payloads.
    flagged = wire.decode_readings(messages, "sensor_id", "event_ts", *METRICS).select(
        *wire.MESSAGE_POSITION_COLUMNS,
        clock.period_start("broker_ts", clock.HOUR).alias("hour_start"),
        F.length("msg_value").alias("bytes"),
        *(check.alias(name) for name, check in checks.items()),
    )
    return (
        flagged.distinct()
        .groupBy("topic", "hour_start")
        .agg(
            F.count("*").alias("message_count"),
            *(F.count_if(name).alias(name) for name in checks),
            F.max("bytes").alias("max_bytes"),
        )
    )


def offset_gaps(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Find missing offset ranges per topic partition in each of the named message tables."""
    tagged_logs = (
        log.select(
            F.lit(name).alias("source_table"),
            *wire.MESSAGE_POSITION_COLUMNS,
            "broker_ts",
        )
        for name, log in logs.items()
    )
    partition_key = ["source_table", "topic", "partition_id"]
    offsets = Sequences.of(
        reduce(lambda a, b: a.unionByName(b), tagged_logs),
        partition_key,
        ["msg_offset"],
        distinct=True,
    )
    with_previous = offsets.scan(
        lower=before(F.max, F.struct("msg_offset", "broker_ts"))
    ).rows
    first_missing = F.col("lower.msg_offset") + 1
    return with_previous.where(first_missing < F.col("msg_offset")).select(
        *partition_key,
        first_missing.alias("first_missing"),
        (F.col("msg_offset") - 1).alias("last_missing"),
        (F.col("msg_offset") - first_missing).alias("missing_count"),
        F.col("lower.broker_ts").alias("before_ts"),
        F.col("broker_ts").alias("after_ts"),
    )


def topic_load(messages: DataFrame) -> DataFrame:
    """Compute message volume, peak minute and partition skew per topic and UTC day.

    The peak minute's message count is the smallest per-batch limit at which a job on a one-minute trigger never lags.
    """
    sizes = messages.select(
        *wire.MESSAGE_POSITION_COLUMNS,
        "broker_ts",
        F.length("msg_value").alias("bytes"),
    ).distinct()
    minute = clock.period_start("broker_ts", clock.MINUTE).alias("minute")
    minute_totals = sizes.groupBy(
        "topic", clock.utc_date("broker_ts").alias("sent_date"), minute, "partition_id"
    ).agg(
        F.count("*").alias("messages"),
        F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes"),
    )
    day_key = ["topic", "sent_date"]
    totals = minute_totals.groupingSets(
        [[*day_key, "minute"], [*day_key, "partition_id"]],
        *day_key,
        "minute",
        "partition_id",
    ).agg(*sum_columns("messages", "bytes"))
    partition_messages = F.when(all_not_null("partition_id"), F.col("messages"))
    peak = F.min(
        F.when(
            all_not_null("minute"), F.struct(-F.col("messages"), "minute", "messages")
        )
    )
    return totals.groupBy(*day_key).agg(
        F.sum(partition_messages).alias("message_count"),
        F.sum(F.when(all_not_null("partition_id"), F.col("bytes"))).alias(
            "payload_bytes"
        ),
        peak["minute"].alias("peak_minute"),
        peak["messages"].alias("peak_messages"),
        F.count("partition_id").alias("partition_count"),
        (F.max(partition_messages) / F.sum(partition_messages)).alias(
            "busiest_partition_share"
        ),
    )


def register_audit(sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Classify every registered or reporting sensor as ``active``, ``silent`` or ``unlisted``."""
    is_complete = (
        F.col("event_ts").isNotNull()
        & F.col("temperature").isNotNull()
        & F.col("humidity").isNotNull()
    )
    reading_stats = (
        readings.where(all_not_null("sensor_id"))
        .select(
            "reading_id", "sensor_id", "received_ts", is_complete.alias("is_complete")
        )
        .distinct()
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if("is_complete").alias("complete_count"),
            F.min("received_ts").alias("first_received"),
            F.max("received_ts").alias("last_received"),
        )
    )
    registry = sensors.select(
        "sensor_id", "building_id", F.lit(True).alias("is_listed")
    )
    status = F.when(F.col("is_listed").isNull(), "unlisted").when(
        F.col("reading_count").isNull(), "silent"
    )
    audit = registry.join(reading_stats, "sensor_id", "full").select(
        "sensor_id",
        status.otherwise("active").alias("status"),
        "building_id",
        *reading_stats.columns[1:],
    )
    return audit.fillna(0, ["reading_count", "complete_count"])


def chatty_sensors(
    messages: DataFrame, min_share: float = 0.0035, max_error: float = 0.0004
) -> DataFrame:
    """Find heavy hitters: sensors whose estimated share of all messages is at least ``min_share``.

    Counts are overestimated by at most ``max_error`` times the total. Frequent-items sketches are built per task and
    merged in two stages, which avoids shuffling by sensor.
    """
    max_items_tracked = math.ceil(3.5 / max_error)
    readings = wire.decode_readings(messages, "sensor_id").where(
        all_not_null("sensor_id")
    )
    shards = readings.groupBy(
        (F.spark_partition_id() % _SKETCH_SHARDS).alias("shard")
    ).agg(
        F.expr(f"approx_top_k_accumulate(sensor_id, {max_items_tracked})").alias(
            "sketch"
        ),
        F.count("*").alias("messages"),
    )
    # Group by a constant: a global aggregate would make empty partitions emit a sketch, which fails.
    merged = shards.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("messages").alias("total_messages"),
    )
    top_k = F.expr(
        f"approx_top_k_estimate(sketch, {math.ceil(1 / (min_share - max_error))})"
    )
    return (
        merged.select(F.inline(top_k), "total_messages")
        .where(F.col("count") >= min_share * F.col("total_messages"))
        .select(
            F.col("item").alias("sensor_id"),
            F.col("count").alias("estimated_messages"),
            "total_messages",
        )
    )
