"""Read streaming checkpoint metadata, which survives restarts, unlike query progress reports."""

import json

from pyspark.sql import SparkSession

from airwarden.sources.files import Location


def read_stream_id(spark: SparkSession, checkpoint_dir: str) -> str | None:
    """Return the query ID stored in the checkpoint, or None if the query has never started."""
    metadata = Location(spark, checkpoint_dir) / "metadata"
    return json.loads(metadata.read_text())["id"] if metadata.exists() else None


def read_late_event_watermark_ms(
    spark: SparkSession, checkpoint_dir: str, batch_id: int
) -> int:
    """Return the previous batch's watermark. This batch's rows are dropped from windows ending at or before it."""
    if batch_id == 0:
        return 0
    _version, metadata, *_offsets = (
        (Location(spark, checkpoint_dir) / f"offsets/{batch_id - 1}")
        .read_text()
        .splitlines()
    )
    return json.loads(metadata)["batchWatermarkMs"]
