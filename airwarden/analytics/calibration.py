"""Estimate each sensor's constant temperature offset relative to its building.

Sensors report in different hours, so a simple difference of means does not give the offset. Per building, the hourly
means are fitted as ``level[hour] + offset[sensor]`` by least squares, with a ridge (L2) penalty on the offsets to make
the solution unique.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airwarden.operators.joins import join_lookup
from airwarden.operators.readings import compute_hourly_temperatures
from airwarden.operators.sequences import Sequences, overall
from airwarden.sources.files import Scratch, materialize

_TOLERANCE = 1e-7
_BUILDING_HOUR_KEY = ["building_id", "hour"]


def sensor_offsets(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute offsets and calibrated means from the hours in which at least two of a building's sensors report.

    Uses a matrix-free conjugate gradient solver. Each iteration makes one pass over the hourly means of unconverged
    buildings, so a building's data does not have to fit in a single task.
    """
    building_hours = Sequences.of(
        materialize(compute_hourly_temperatures(readings, sensors)),
        ["building_id", "hour"],
        ["sensor_id"],
    )
    shared_hours = building_hours.scan(sensors=overall(F.sum, F.lit(1))).where(
        F.col("sensors") >= 2
    )
    hourly_means = materialize(
        shared_hours.rows.select("building_id", "hour", "sensor_id", "mean")
    )
    offsets = (
        join_lookup(
            hourly_means,
            _solve_hourly_levels(hourly_means),
            _BUILDING_HOUR_KEY,
            skew_of=hourly_means,
        )
        .groupBy("sensor_id", "building_id")
        .agg(
            F.count("*").alias("hour_count"),
            F.avg("mean").alias("raw_mean"),
            (F.sum(F.col("mean") - F.col("level")) / (F.count("*") + 1)).alias(
                "sensor_offset"
            ),
        )
    )
    return offsets.withColumn(
        "calibrated_mean", F.col("raw_mean") - F.col("sensor_offset")
    )


def _solve_hourly_levels(hourly_means: DataFrame) -> DataFrame:
    """Solve for the hourly levels by preconditioned conjugate gradients, with the offsets eliminated.

    The solver state has one row per building and hour. The system matrix is bounded below by ``diag(floor)``, so the
    sum of ``residual^2 / floor`` bounds the squared error of the offsets.
    """
    residual = F.col("residual")
    direction = F.col("direction")
    diagonal = F.col("diagonal")
    damping = 1 / (F.count("*").over(Window.partitionBy("sensor_id")) + 1)

    def subtract_sensor_offset(column: str) -> Column:
        return (
            F.col(column)
            - F.sum(column).over(Window.partitionBy("sensor_id")) * damping
        )

    def sum_by_building(value: Column) -> Column:
        return F.sum(value).over(Window.partitionBy("building_id"))

    with Scratch() as scratch:
        grouped = hourly_means.withColumns(
            {"load": subtract_sensor_offset("mean"), "damping": damping}
        ).groupBy(*_BUILDING_HOUR_KEY)
        state = grouped.agg(
            F.sum("load").alias("residual"),
            F.sum("damping").alias("floor"),
            F.sum(1 - F.col("damping")).alias("diagonal"),
        ).withColumns({"level": F.lit(0.0), "direction": residual / diagonal})
        while True:
            state = scratch.advance(
                state.withColumn(
                    "is_open",
                    sum_by_building(residual**2 / F.col("floor")) > _TOLERANCE**2,
                )
            )
            unconverged = state.where("is_open")
            if unconverged.isEmpty():
                return materialize(state.select(*_BUILDING_HOUR_KEY, "level"))
            matvec = (
                join_lookup(
                    hourly_means,
                    unconverged.select(*_BUILDING_HOUR_KEY, "direction"),
                    _BUILDING_HOUR_KEY,
                    skew_of=hourly_means,
                )
                .withColumn("effect", subtract_sensor_offset("direction"))
                .groupBy(*_BUILDING_HOUR_KEY)
                .agg(F.sum("effect").alias("effect"))
            )
            energy, step, effect = F.col("energy"), F.col("step"), F.col("effect")
            next_state = (
                unconverged.join(matvec, _BUILDING_HOUR_KEY)
                .withColumn("energy", sum_by_building(residual**2 / diagonal))
                .withColumn("step", energy / sum_by_building(direction * effect))
                .withColumns(
                    {
                        "level": F.col("level") + step * direction,
                        "residual": residual - step * effect,
                    }
                )
                .withColumn(
                    "direction",
                    residual / diagonal
                    + sum_by_building(residual**2 / diagonal) / energy * direction,
                )
            )
            state = next_state.select(*state.columns).union(
                state.where(~F.col("is_open"))
            )
