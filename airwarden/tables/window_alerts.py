"""Tables of alerts on window means across all sensors, recomputed by day or updated as readings arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airwarden.functions import clock
from airwarden.functions.measures import all_not_null
from airwarden.operators.bands import BandIndex, match_windows, explode_rule_bands
from airwarden.operators.windows import compute_window_means
from airwarden.settings import DEFAULT_WINDOWING, Windowing
from airwarden.sources.batches import Load
from airwarden.sources.files import materialize
from airwarden.sources.table import Table
from airwarden.streaming.jobs import Job, force_evaluation, to_batch_sink
from airwarden.tables.loading import cached


class AlertHistory:
    """Window alerts over the full archive, including late readings, partitioned by the window's UTC start date."""

    SCHEMA = (
        "alert_date date, window_start timestamp, window_end timestamp, metric string, t_avg double, h_avg double, "
        "code string, message string"
    )

    def __init__(
        self, spark: SparkSession, path: str, windowing: Windowing = DEFAULT_WINDOWING
    ) -> None:
        self.table = Table(spark, path, self.SCHEMA, partition_by="alert_date")
        self.windowing = windowing

    def rebuild(self, readings: DataFrame, rules: DataFrame) -> None:
        self.table.replace(self._alerts(readings, rules))

    def rebuild_day(self, readings: DataFrame, rules: DataFrame, day: date) -> None:
        """Overwrite one day's partition, even if the result is empty. Its last windows need next-day readings."""
        midnight = (day - date(1970, 1, 1)).days * clock.DAY
        start = midnight
        end = midnight + clock.DAY + self.windowing.size * clock.SECOND
        ts = F.col("event_ts")
        in_range = readings.where(
            (ts >= F.timestamp_micros(F.lit(start)))
            & (ts < F.timestamp_micros(F.lit(end)))
        )
        alerts = self._alerts(in_range, rules).where(F.col("alert_date") == day)
        self.table.replace(alerts, partitions=[day.isoformat()])

    def read(self) -> DataFrame:
        return self.table.read()

    def _alerts(self, readings: DataFrame, rules: DataFrame) -> DataFrame:
        alerts = match_windows(
            compute_window_means(readings, self.windowing),
            explode_rule_bands(rules, "code", "message"),
        )
        return alerts.withColumn("alert_date", clock.utc_date("window_start"))


class CurrentAlerts:
    """Currently active alerts, one per window, metric and code. Late readings can update or retract them."""

    SCHEMA = "window_start timestamp, metric string, code string, mean_value double, value_count bigint, alert_date date"

    def __init__(self, spark: SparkSession, path: str, rules: DataFrame) -> None:
        self.table = Table(spark, path, self.SCHEMA, partition_by="alert_date")
        self._bands = BandIndex(
            materialize(explode_rule_bands(rules.where(all_not_null("code")), "code"))
        )

    def job(
        self,
        readings: DataFrame,
        checkpoint_dir: str,
        windowing: Windowing = DEFAULT_WINDOWING,
    ) -> Job:
        """Build the streaming job.

        There is no watermark, so state is never evicted. It grows by one small row per slide, regardless of volume.
        """
        return to_batch_sink(
            compute_window_means(readings, windowing),
            self.apply,
            checkpoint_dir,
            "update",
        )

    def apply(self, updated_windows: DataFrame, load: Load) -> None:
        """Replace all alerts for the given windows with those triggered by their updated means."""
        if self.table.holds(load):
            force_evaluation(updated_windows)
            return
        with cached(
            updated_windows.withColumn("alert_date", clock.utc_date("window_start"))
        ) as updates:
            partitions = self.table.partitions_of(updates)
            new_alerts = (
                match_windows(updates, self._bands)
                .select(*self.table.schema.names)
                .distinct()
            )
            unchanged = self.table.read(partitions).join(
                updates, "window_start", "left_anti"
            )
            self.table.replace(unchanged.unionByName(new_alerts), load, partitions)

    def read(self) -> DataFrame:
        return self.table.read().drop("alert_date")
