"""The telemetry archive: a directory with one Parquet file or subdirectory per table."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airwarden.sources.files import Location

MESSAGE_SCHEMA = (
    "msg_key binary, msg_value binary, topic string, partition_id int, msg_offset bigint, "
    "broker_ts timestamp, ts_type int"
)
RULE_SCHEMA = (
    "rule_id string, humidity_min string, humidity_max string, temperature_min string, temperature_max string, "
    "code string, message string"
)
SCHEMAS = {
    "sensor_messages": MESSAGE_SCHEMA,
    "alert_messages": MESSAGE_SCHEMA,
    "readings": (
        "reading_id bigint, sensor_id bigint, event_ts timestamp, temperature int, humidity int, received_ts timestamp"
    ),
    "alert_rules": RULE_SCHEMA,
    "rule_files": "file_name string, modified_ts timestamp, body string",
    "rule_changes": (
        "change_id bigint, building_id bigint, rule_no int, changed_ts timestamp, is_deleted boolean, "
        "humidity_min int, humidity_max int, temperature_min int, temperature_max int, code string, message string"
    ),
    "sensors": "sensor_id bigint, building_id bigint, floor_no int, model string, installed_on date",
    "inspections": "inspection_id bigint, sensor_id bigint, inspected_ts timestamp, faulty boolean",
}

# By default the file source ignores files over a week older than the newest one, which can skip copied files.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str, **options: str | int
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if Location(spark, path).is_file():
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(schema)
        .options(**UNLIMITED_FILE_AGE_OPTIONS, **options)
        .parquet(path)
    )


@dataclass(frozen=True)
class Archive:
    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return posixpath.join(str(self.folder), f"{table}.parquet")

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def tables(self, *names: str) -> list[DataFrame]:
        return [self.read(name) for name in names]

    def stream(self, table: str, work: str | None = None) -> DataFrame:
        """Stream the table, starting with all existing data and picking up new files added to its directory."""
        if work:
            self.require_same_file(table, work)
        return stream_parquet(self.spark, self.path(table), SCHEMAS[table])

    def require_same_file(self, table: str, work: str) -> None:
        """Raise if the table is a single file that was rewritten since a job first streamed it into ``work``.

        A stream reads each file once, so it would overlook the new rows.
        """
        source = Location(self.spark, self.path(table))
        version_file = Location(self.spark, work) / f"_{table}.version"
        if not source.is_file():
            return
        if not version_file.exists():
            version_file.write_text(source.version())
        elif version_file.read_text() != source.version():
            raise ValueError(
                f"{source.path} was rewritten: add rows as new files in a folder, or use a new work folder"
            )
