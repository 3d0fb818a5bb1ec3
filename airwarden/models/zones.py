"""Climate zones: sensors clustered by median temperature and humidity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airwarden.functions import clock
from airwarden.functions.measures import all_not_null
from airwarden.operators.readings import deduplicate_readings
from airwarden.operators.sequences import Sequences
from airwarden.settings import METRICS
from airwarden.sources.files import materialize

Centroid = tuple[float, float]

_ZONE_FIELDS = ("zone_no", "t_centre", "h_centre")


def cluster_climate_zones(readings: DataFrame, num_zones: int = 4) -> DataFrame:
    """Return each sensor's medians and k-means zone. Zones are numbered by ascending humidity.

    Centroids are initialized from equal-sized humidity bins and only improve from there, so results are deterministic.
    """
    medians = [
        F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {metric})")
        .cast("int")
        .alias(f"{metric[0]}_median")
        for metric in METRICS
    ]
    complete_readings = deduplicate_readings(
        readings.where(all_not_null("sensor_id", *METRICS)), "sensor_id", *METRICS
    )
    points = materialize(complete_readings.groupBy("sensor_id").agg(*medians))
    ranked = Sequences.of(points, [], ["h_median", "sensor_id"]).ranked().rows
    quantile_bin = clock.floor_divide((F.col("rank") - 1) * num_zones, F.col("length"))
    initial_centroids = _compute_centroids(
        ranked.withColumn("sensors", F.lit(1)), quantile_bin
    )

    # Medians are integers, so there are few distinct points regardless of the number of sensors.
    weighted_points = (
        points.groupBy("t_median", "h_median")
        .agg(F.count("*").alias("sensors"))
        .persist()
    )
    try:
        centroids = _run_kmeans(weighted_points, initial_centroids, num_zones)
    finally:
        weighted_points.unpersist()
    zone = _nearest(centroids or [(0.0, 0.0)])
    return points.select(
        "sensor_id",
        "t_median",
        "h_median",
        *(zone[name].alias(name) for name in _ZONE_FIELDS),
    )


def _run_kmeans(
    points: DataFrame, centroids: list[Centroid], num_zones: int
) -> list[Centroid]:
    """Run Lloyd's algorithm. An empty cluster is reseeded at the point furthest from its nearest centroid."""
    while centroids:
        new_centroids = _compute_centroids(points, _nearest(centroids)["zone_no"])
        if len(new_centroids) < num_zones:
            furthest = F.max(
                F.struct(_nearest(new_centroids)["distance"], "t_median", "h_median")
            )
            distance, temperature, humidity = points.agg(furthest).first()[0]
            if distance > 0:
                new_centroids = _sort_centroids(
                    [*new_centroids, (float(temperature), float(humidity))]
                )
        if new_centroids == centroids:
            break
        centroids = new_centroids
    return centroids


def _compute_centroids(points: DataFrame, zone: Column) -> list[Centroid]:
    means = [
        F.expr(f"sum(bigint({name}) * sensors) / sum(sensors)")
        for name in ("t_median", "h_median")
    ]
    return _sort_centroids(
        [(t, h) for _, t, h in points.groupBy(zone).agg(*means).collect()]
    )


def _sort_centroids(centroids: list[Centroid]) -> list[Centroid]:
    return sorted(centroids, key=lambda centroid: (centroid[1], centroid[0]))


def _nearest(centroids: list[Centroid]) -> Column:
    """Return the nearest centroid's ``distance``, ``zone_no`` and coordinates. Ties go to the lower zone number."""
    candidates_sql = ", ".join(
        f"struct(hypot(t_median - {t!r}D, h_median - {h!r}D) AS distance, {zone_no} AS zone_no, "
        f"{t!r}D AS t_centre, {h!r}D AS h_centre)"
        for zone_no, (t, h) in enumerate(centroids, start=1)
    )
    return F.expr(f"array_min(array({candidates_sql}))")
