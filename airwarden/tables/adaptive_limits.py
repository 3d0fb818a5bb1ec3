"""Adaptive alert limits learned from each sensor's history."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from airwarden.functions import clock, wire
from airwarden.functions.measures import sum_columns, all_not_null, unpivot_metrics
from airwarden.models.features import null_if_implausible
from airwarden.operators.joins import join_lookup
from airwarden.settings import METRICS
from airwarden.sources.batches import Journal, Load
from airwarden.sources.files import Scratch
from airwarden.sources.table import Table
from airwarden.tables.loading import POSITION_SCHEMA

_SERIES_KEYS = ("sensor_id", "metric")
# Weighted sums for fitting y = level + a * c + b * s, where c and s are the cosine and sine of the time of day.
_SUMS = ("w", "c", "s", "y", "cc", "cs", "ss", "cy", "sy", "yy")
_DAILY_PHASE_SQL = (
    f"pmod(unix_micros(event_ts), {clock.DAY}) * {2 * math.pi / clock.DAY!r}D"
)
# Ridge penalty that shrinks the daily cycle until a sensor has been observed at all times of day.
_CYCLE_PENALTY = 0.01
# Minimum distance between a limit and the expected value, however low a sensor's variance is.
_MIN_MARGIN = {"temperature": 3.0, "humidity": 8.0}
# Weights are relative to the start of an era of this many half-lives, so that long time gaps cannot overflow them.
# Data older than the previous era has decayed below double precision.
_ERA_HALF_LIVES = 64


class AdaptiveLimits:
    """Checks each arrival hour against limits fitted on the preceding hours, both within and across loads.

    A sensor's expected value is a level plus a daily sinusoid, fitted by exponentially weighted least squares so that
    it tracks slow drift. Implausible values are checked but excluded from the fit. The fit needs only ten sums per
    sensor and metric, which are additive across tasks, hours and loads.
    """

    SCHEMA = (
        f"{POSITION_SCHEMA}, sensor_id bigint, event_ts timestamp, metric string, measure double, expected double, "
        "low_limit double, high_limit double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        num_stddevs: float = 4,
        half_life_hours: float = 72,
        warm_up_hours: float = 16,
    ) -> None:
        self.table = Journal(spark, f"{folder}/alerts", self.SCHEMA)
        sums_schema = ", ".join(f"{name} double" for name in _SUMS)
        key_schema = "sensor_id bigint, metric string, hour bigint, is_open boolean"
        self._learned = Table(
            spark, f"{folder}/sums", f"{key_schema}, n bigint, {sums_schema}"
        )
        self.deviations = num_stddevs
        self.half_life_hours = half_life_hours
        self.warm_up_hours = warm_up_hours

    @staticmethod
    def readings_of(messages: DataFrame) -> DataFrame:
        """Decode a table or stream of raw messages into the input for ``apply``."""
        decoded = wire.decode_readings(
            messages, "sensor_id", "event_ts", *METRICS, fractional=True
        )
        readings = decoded.select(
            *wire.MESSAGE_POSITION_COLUMNS,
            "broker_ts",
            "sensor_id",
            "event_ts",
            *METRICS,
        )
        return readings.where(all_not_null("sensor_id", "event_ts"))

    def apply(self, readings: DataFrame, load: Load) -> None:
        """Append alerts and update the model. Loads must be in arrival order; their boundaries do not affect alerts.

        An outlier arrival time, years in the past or future, gets its own hour and affects no other hour's limits.
        """
        if self._learned.holds(load):
            return
        with Scratch() as scratch:
            measures = scratch.materialize(self._measures(readings))
            new_sums = self._hourly_sums(measures).withColumn("fed_hour", F.col("hour"))
            by_hour = (
                self._learned.read()
                .unionByName(new_sums, allowMissingColumns=True)
                .groupBy(*_SERIES_KEYS, "hour", "is_open")
            )
            hourly_sums = scratch.materialize(
                by_hour.agg(
                    *sum_columns("n", *_SUMS), F.max("fed_hour").alias("fed_hour")
                )
            )
            fits = scratch.materialize(self._fits(hourly_sums))
            scored = self._with_limits(
                join_lookup(measures, fits, [*_SERIES_KEYS, "hour"], skew_of=measures)
            )
            self.table.append(
                scored.where("measure < low_limit OR measure > high_limit"), load
            )
            self._learned.replace(self._compacted(hourly_sums), load)

    def read(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _measures(readings: DataFrame) -> DataFrame:
        """Deduplicate readings, unpivot them to one row per measurement and add the model features."""
        measures = unpivot_metrics(
            readings.distinct(),
            measure=METRICS,
            y=[null_if_implausible(metric).cast("double") for metric in METRICS],
            least_margin=[F.lit(_MIN_MARGIN[metric]) for metric in METRICS],
        )
        features = measures.where(all_not_null("measure")).selectExpr(
            "*", f"cos({_DAILY_PHASE_SQL}) AS c", f"sin({_DAILY_PHASE_SQL}) AS s"
        )
        return features.drop(*METRICS).withColumn(
            "hour", clock.period_index("broker_ts", clock.HOUR)
        )

    @staticmethod
    def _hourly_sums(measures: DataFrame) -> DataFrame:
        """Compute unweighted sums over each arrival hour's ``n`` plausible values. Later loads may add to them."""
        sum_exprs = (
            F.expr(f"sum(if(y IS NULL, 0D, {' * '.join(name)})) AS {name}")
            for name in _SUMS
        )
        by_hour = measures.withColumns(
            {"w": F.lit(1.0), "is_open": F.lit(True)}
        ).groupBy(*_SERIES_KEYS, "hour", "is_open")
        return by_hour.agg(F.count("y").alias("n"), *sum_exprs)

    def _weight(self, as_of_hour: Column) -> Column:
        """Return a row's decay weight at ``as_of_hour``, normalized by reading count so that hours count equally."""
        return F.pow(
            0.5, (as_of_hour - F.col("hour")) / self.half_life_hours
        ) / F.greatest("n", F.lit(1))

    def _fits(self, hourly_sums: DataFrame) -> DataFrame:
        """Fit ``level``, coefficients ``a`` and ``b``, and ``deviation`` for each hour past warm-up on prior hours."""
        era_hours = math.ceil(_ERA_HALF_LIVES * self.half_life_hours)
        with_era = hourly_sums.withColumn(
            "era", F.col("hour") - F.pmod("hour", F.lit(era_hours))
        )
        current_era = (
            Window.partitionBy(*_SERIES_KEYS, "era")
            .orderBy("hour")
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        previous_era = (
            Window.partitionBy(*_SERIES_KEYS)
            .orderBy("era")
            .rangeBetween(-era_hours, -1)
        )
        decay = F.pow(0.5, (F.col("hour") - F.col("era")) / self.half_life_hours)

        def weighted_sum(name: str, window: WindowSpec) -> Column:
            return F.coalesce(
                F.sum(F.col(name) * self._weight(F.col("era"))).over(window), F.lit(0.0)
            )

        era_decay = 0.5 ** (era_hours / self.half_life_hours)
        prior_sums = {
            name: (
                weighted_sum(name, previous_era) * era_decay
                + weighted_sum(name, current_era)
            )
            * decay
            for name in _SUMS
        }
        covariances = [
            f"({name} - {name[0]} * {name[1]} / w) / w AS {name}"
            for name in _SUMS
            if len(name) == 2
        ]
        cc = f"(cc + {_CYCLE_PENALTY})"
        ss = f"(ss + {_CYCLE_PENALTY})"
        return (
            with_era.withColumns(prior_sums)
            .where(F.col("is_open") & (F.col("w") >= self.warm_up_hours))
            .selectExpr(
                *_SERIES_KEYS,
                "hour",
                "c / w AS c",
                "s / w AS s",
                "y / w AS y",
                *covariances,
            )
            .selectExpr(
                "*",
                f"(cy * {ss} - sy * cs) / ({cc} * {ss} - cs * cs) AS a",
                f"(sy * {cc} - cy * cs) / ({cc} * {ss} - cs * cs) AS b",
            )
            .selectExpr(
                *_SERIES_KEYS,
                "hour",
                "y - a * c - b * s AS level",
                "a",
                "b",
                "sqrt(greatest(yy - a * cy - b * sy, 0)) AS deviation",
            )
        )

    def _with_limits(self, fitted: DataFrame) -> DataFrame:
        expected = "level + a * c + b * s"
        margin = f"greatest({self.deviations} * deviation, least_margin)"
        return fitted.selectExpr(
            "*",
            f"{expected} AS expected",
            f"{expected} - {margin} AS low_limit",
            f"{expected} + {margin} AS high_limit",
        )

    def _compacted(self, hourly_sums: DataFrame) -> DataFrame:
        """Compact all but the latest hours into one row of decayed sums per sensor and metric.

        This load's last hour may be an outlier, so the preceding hour also stays open for more readings.
        """
        series_window = Window.partitionBy(*_SERIES_KEYS)
        hour = F.col("hour")

        def max_hour_before(bound_column: str) -> Column:
            return F.max(F.when(hour < F.col(bound_column), hour)).over(series_window)

        with_cutoff = (
            hourly_sums.withColumn("newest", F.max("fed_hour").over(series_window))
            .withColumn("previous", max_hour_before("newest"))
            .withColumn("through", max_hour_before("previous"))
        )
        should_compact = F.coalesce(hour <= F.col("through"), F.lit(False))
        decayed_sums = (
            F.sum(F.col(name) * self._weight(F.col("through"))).alias(name)
            for name in _SUMS
        )
        compacted = (
            with_cutoff.where(should_compact)
            .groupBy(*_SERIES_KEYS, F.col("through").alias("hour"))
            .agg(*decayed_sums)
        )
        compacted = compacted.withColumns({"is_open": F.lit(False), "n": F.lit(1)})
        return (
            with_cutoff.where(~should_compact)
            .select(*compacted.columns)
            .unionByName(compacted)
        )
