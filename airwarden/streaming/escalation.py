"""Join the temperature and humidity alert streams to find readings that breached both thresholds."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airwarden.functions import clock, wire
from airwarden.functions.measures import all_not_null
from airwarden.settings import HUMIDITY_ALERT_SUFFIX, TEMPERATURE_ALERT_SUFFIX


def join_alert_streams(
    temperature_messages: DataFrame,
    humidity_messages: DataFrame,
    tolerance_seconds: int = 60,
    delay_seconds: int = 600,
) -> DataFrame:
    """Join temperature and humidity alerts on tenant and key, with broker timestamps within ``tolerance_seconds``.

    A message is evicted from state once the other stream passes it by the tolerance plus the watermark delay. The join
    key includes a time bucket, so a key reused all day neither skews one task nor causes all-pairs comparisons.
    """
    tolerance_us = tolerance_seconds * clock.SECOND
    temperature_df = _alerts(
        temperature_messages, TEMPERATURE_ALERT_SUFFIX, "t", delay_seconds
    )
    humidity_df = _alerts(humidity_messages, HUMIDITY_ALERT_SUFFIX, "h", delay_seconds)
    candidate_buckets = F.sequence(
        *(
            clock.period_index(clock.add_micros("h_sent", delta), 2 * tolerance_us)
            for delta in (-tolerance_us, tolerance_us)
        )
    )
    tolerance = F.expr(f"INTERVAL {int(tolerance_seconds)} SECONDS")
    joined_df = temperature_df.withColumn(
        "t_period", clock.period_index("t_sent", 2 * tolerance_us)
    ).join(
        humidity_df.withColumn("h_period", F.explode(candidate_buckets)),
        [
            *(
                F.col(f"t_{name}") == F.col(f"h_{name}")
                for name in ("tenant", "key", "period")
            ),
            F.col("h_clock") >= F.col("t_clock") - tolerance,
            F.col("h_clock") <= F.col("t_clock") + tolerance,
            F.abs(clock.micros_between("t_sent", "h_sent")) <= tolerance_us,
        ],
    )
    return joined_df.select(
        F.col("t_tenant").alias("tenant"),
        "t_partition",
        "t_offset",
        "h_partition",
        "h_offset",
        F.col("t_measure").alias("temperature"),
        F.col("h_measure").alias("humidity"),
        F.greatest("t_sent", "h_sent").alias("matched_at"),
    )


def _alerts(
    messages: DataFrame, topic_suffix: str, prefix: str, delay_seconds: int
) -> DataFrame:
    """Decode, filter and deduplicate one side of the join, adding ``prefix`` to its column names."""
    decoded_df = wire.decode_threshold_alerts(
        messages.where(F.col("topic").endswith(topic_suffix))
    )
    columns = {
        "tenant": F.col("tenant"),
        "key": F.col("msg_key"),
        "partition": F.col("partition_id"),
        "offset": F.col("msg_offset"),
        "measure": F.col("measure"),
        "sent": F.col("broker_ts"),
        # The watermark starts at the epoch and would otherwise drop messages that have no broker timestamp.
        "clock": F.greatest("broker_ts", F.timestamp_seconds(F.lit(1))),
    }
    valid_df = decoded_df.where(all_not_null("msg_key", "measure"))
    alerts_df = valid_df.select(
        *(column.alias(f"{prefix}_{name}") for name, column in columns.items())
    )
    return (
        alerts_df.mapInArrow(_deduplicate_map_side, alerts_df.schema)
        .withWatermark(f"{prefix}_clock", f"{delay_seconds} seconds")
        .dropDuplicates(
            [f"{prefix}_{name}" for name in ("tenant", "partition", "offset", "clock")]
        )
    )


def _deduplicate_map_side(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch. Streaming deduplication has no map-side step, so duplicates could skew one task."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
