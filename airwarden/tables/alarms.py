"""Per-sensor alarms whose state persists across loads. Loads must be applied in arrival order.

State is stored in tables because a per-key stateful function would process all of a high-volume sensor's readings in
a single task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airwarden.functions import clock
from airwarden.functions.measures import all_not_null
from airwarden.operators.readings import select_non_null_readings
from airwarden.operators.sequences import Sequences, before
from airwarden.settings import DEFAULT_LIMITS
from airwarden.sources.batches import Journal, Load
from airwarden.sources.table import Table
from airwarden.tables.loading import cached


class OverheatingAlarms:
    """Temperature alarms with hysteresis: raised above one threshold and cleared at a lower one to avoid flapping.

    A reading is skipped as stale unless its event time is later than that of all the sensor's earlier arrivals.
    """

    SCHEMA = "sensor_id bigint, alarm_no int, transition string, reading_id bigint, event_ts timestamp, temperature int"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        raise_above: float = DEFAULT_LIMITS.hot,
        clear_at: float = 38,
    ) -> None:
        if clear_at > raise_above:
            raise ValueError(
                "an alarm cannot clear above the temperature that raises it"
            )
        self.table = Journal(spark, f"{folder}/transitions", self.SCHEMA)
        self._state = Table(
            spark,
            f"{folder}/state",
            "sensor_id bigint, event_ts timestamp, transitions bigint",
        )
        self.raise_above = raise_above
        self.clear_at = clear_at

    def apply(self, readings: DataFrame, load: Load) -> None:
        if self._state.holds(load):
            return
        valid_readings = select_non_null_readings(
            readings, "received_ts", "temperature"
        )
        state = self._state.read()
        with cached(self._transitions(valid_readings, state)) as transitions:
            self.table.append(transitions, load)
            new_state = (
                state.union(valid_readings.select("sensor_id", "event_ts", F.lit(0)))
                .union(transitions.select(*state.columns))
                .groupBy("sensor_id")
                .agg(
                    F.max("event_ts").alias("event_ts"),
                    F.max("transitions").alias("transitions"),
                )
            )
            self._state.replace(new_state, load)

    def read(self) -> DataFrame:
        return self.table.read()

    def _transitions(self, readings: DataFrame, state: DataFrame) -> DataFrame:
        """Compute alarm transitions. Each sensor's state is added as a row with a null arrival time, so it sorts first.

        Transitions alternate, so their running count gives both the on/off state and the alarm number.
        """
        temperature = F.col("temperature")
        target_state = F.when(temperature > self.raise_above, True).when(
            temperature <= self.clear_at, False
        )
        arrivals = readings.withColumn("is_on", target_state).unionByName(
            state.withColumn("is_on", F.col("transitions") % 2 == 1),
            allowMissingColumns=True,
        )
        is_state_row = F.col("transitions").isNotNull()
        is_in_order = F.coalesce(F.col("event_ts") > F.col("newest"), F.lit(True))
        candidates = (
            Sequences.of(
                arrivals, ["sensor_id"], ["received_ts", "reading_id"], distinct=True
            )
            .scan(newest=before(F.max, "event_ts"))
            .where(is_in_order & F.col("is_on").isNotNull())
        )
        # A reading with the same target state as the previous one in its slice cannot be a transition.
        is_unchanged = F.col("is_on").eqNullSafe(F.lag("is_on").over(candidates.window))
        transitions = (
            candidates.with_rows(candidates.rows.withColumn("repeats", is_unchanged))
            .where(~F.col("repeats"))
            .settled()
            .scan(previous=before(F.max, F.struct("event_ts", "is_on")))
            .where(
                is_state_row
                | (F.col("is_on") != F.coalesce("previous.is_on", F.lit(False)))
            )
            .scan(earlier=before(F.sum, F.coalesce("transitions", F.lit(1))))
            .where(~is_state_row)
        )
        return transitions.rows.withColumn(
            "transitions", F.coalesce("earlier", F.lit(0)) + 1
        ).select(
            "sensor_id",
            F.ceil(F.col("transitions") / 2).cast("int").alias("alarm_no"),
            F.when(F.col("is_on"), "raised").otherwise("cleared").alias("transition"),
            "reading_id",
            "event_ts",
            "temperature",
            "transitions",
        )


class Silences:
    """Tracks gaps in a sensor's readings that exceed a timeout.

    The current time is the latest arrival across all sensors, so a gap is reported before its sensor resumes sending.
    """

    SCHEMA = "sensor_id bigint, last_seen timestamp, resumed_at timestamp, is_overdue boolean, stage string"

    def __init__(
        self, spark: SparkSession, path: str, timeout_seconds: int = 3 * 3600
    ) -> None:
        self.table = Table(spark, path, self.SCHEMA, partition_by="stage")
        self.patience = timeout_seconds * clock.SECOND

    def apply(self, readings: DataFrame, load: Load) -> None:
        """Append the gaps that have ended and overwrite each sensor's single ``waiting`` row."""
        last_arrivals = self.table.read(["waiting"]).select(
            "sensor_id", F.col("last_seen").alias("received_ts")
        )
        arrivals = (
            readings.select("sensor_id", "received_ts")
            .where(all_not_null("sensor_id"))
            .unionByName(last_arrivals)
        )
        # No gap within a timeout-length period can exceed the timeout, so only its first and last arrivals matter.
        periods = arrivals.groupBy(
            "sensor_id", clock.period_index("received_ts", self.patience)
        ).agg(
            F.min("received_ts").alias("first_seen"),
            F.max("received_ts").alias("last_seen"),
        )
        max_received_ts = arrivals.agg(F.max("received_ts")).scalar()
        resumed_at = F.lead("first_seen").over(
            Window.partitionBy("sensor_id").orderBy("first_seen")
        )
        is_waiting = F.col("resumed_at").isNull()
        gaps = periods.withColumn("resumed_at", resumed_at).withColumns(
            {
                "is_overdue": clock.micros_between(
                    "last_seen", F.coalesce("resumed_at", max_received_ts)
                )
                > self.patience,
                "stage": F.when(is_waiting, "waiting").otherwise("ended"),
            }
        )
        self.table.replace(
            gaps.where(is_waiting | F.col("is_overdue")), load, ["waiting"]
        )

    def read(self) -> DataFrame:
        due_at = clock.add_micros("last_seen", self.patience).alias("due_at")
        return (
            self.table.read()
            .where("is_overdue")
            .select("sensor_id", "last_seen", due_at, "resumed_at")
        )
