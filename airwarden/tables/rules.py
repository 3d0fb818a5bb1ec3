"""Tables of rules and the readings that match them."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airwarden.analytics.rules import current_rules, latest_changes
from airwarden.functions import clock
from airwarden.operators.bands import (
    is_inside,
    explode_band_cells,
    unpivot_metrics_to_cells,
    explode_rule_bands,
)
from airwarden.operators.joins import join_lookup
from airwarden.operators.readings import in_buildings, deduplicate_readings
from airwarden.settings import BOUNDS, METRICS
from airwarden.sources.archive import SCHEMAS
from airwarden.sources.batches import Journal, Load
from airwarden.sources.files import Scratch
from airwarden.sources.rule_files import validate_rule_lines
from airwarden.sources.table import Table
from airwarden.tables.loading import cached


class LoadedRules:
    """A typed table of the valid lines in rule files. Invalid lines are quarantined with a rejection reason."""

    SCHEMA = (
        "file_name string, rule_id int, humidity_min double, humidity_max double, temperature_min double, "
        "temperature_max double, code string, message string"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = Journal(spark, f"{folder}/rules", self.SCHEMA)
        self.quarantine = Journal(
            spark,
            f"{folder}/quarantine",
            "file_name string, line string, reason string",
        )

    def apply(self, lines: DataFrame, load: Load) -> None:
        with cached(validate_rule_lines(lines)) as validated:
            self.quarantine.append(validated.where(F.col("reason").isNotNull()), load)
            self.table.append(validated.where(F.col("reason").isNull()), load)

    def read(self) -> DataFrame:
        return self.table.read()


class BuildingRules:
    """Current rules per building. Deletes are kept as tombstones, so an out-of-order change cannot restore a rule."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(spark, path, SCHEMAS["rule_changes"])

    def apply(self, changes: DataFrame, load: Load) -> None:
        self.table.merge(changes, latest_changes, load)

    def read(self) -> DataFrame:
        active_rules = self.table.read().where(~F.col("is_deleted"))
        return active_rules.select(
            "building_id",
            "rule_no",
            "change_id",
            "changed_ts",
            *BOUNDS,
            "code",
            "message",
        )


class RuleMatches:
    """Individual readings that fall within a rule band for their building, as of the UTC midnight before arrival.

    ``read_changes`` is called for every load, so a running stream picks up rule updates. Existing matches never change.
    """

    SCHEMA = (
        "reading_id bigint, rule_no int, metric string, batch_date date, building_id bigint, measure int, "
        "change_id bigint, code string"
    )

    def __init__(
        self, path: str, sensors: DataFrame, read_changes: Callable[[], DataFrame]
    ) -> None:
        self.table = Journal(sensors.sparkSession, path, self.SCHEMA)
        self._sensors = sensors
        self._read_changes = read_changes

    def apply(self, readings: DataFrame, load: Load) -> None:
        """Match readings against the rules for their arrival date and append the results.

        Duplicates of a reading must be in the same load, which holds when loads are split by arrival time.
        """
        if self.table.holds(load):
            return
        dated = readings.withColumn("batch_date", clock.utc_date("received_ts"))
        changes = self._read_changes()
        matches = readings.sparkSession.createDataFrame([], self.table.schema).limit(0)
        with Scratch() as scratch:
            for (day,) in dated.select("batch_date").distinct().collect():
                bands = scratch.materialize(_bands_at_midnight(changes, day))
                matches = matches.unionByName(
                    self._matches(dated.where(F.col("batch_date") == day), bands)
                )
            self.table.append(matches, load)

    def read(self) -> DataFrame:
        return self.table.read()

    def _matches(self, readings: DataFrame, bands: DataFrame) -> DataFrame:
        """Range join readings to bands, comparing each value only with its building's bands that overlap its cell."""
        deduplicated = deduplicate_readings(
            readings, "sensor_id", "batch_date", *METRICS
        )
        enriched = in_buildings(deduplicated, self._sensors, skew_of=readings)
        measures = unpivot_metrics_to_cells(enriched, "measure", *METRICS)
        candidates = join_lookup(
            measures,
            explode_band_cells(bands),
            ["building_id", "metric", "cell"],
            skew_of=enriched,
        )
        return candidates.where(is_inside("measure")).select(*self.table.schema.names)


def _bands_at_midnight(changes: DataFrame, day: date) -> DataFrame:
    midnight = F.timestamp_micros(F.unix_date(F.lit(day)).cast("bigint") * clock.DAY)
    rules = current_rules(
        changes.drop("message").where(F.col("changed_ts") <= midnight)
    )
    return explode_rule_bands(rules, "building_id", "rule_no", "change_id", "code")
