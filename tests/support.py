"""Test helpers for building small archives and comparing actual and expected results."""

import json
import math
import os
import time
from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airwarden.sources.archive import SCHEMAS

START = datetime(2024, 1, 1, tzinfo=UTC)
START_SECONDS = int(START.timestamp())
HOUR, DAY, YEAR = 3_600, 86_400, 31_557_600

# A typical rule set: one open interval each for dry, wet, cold and hot air.
DEFAULT_RULES = [
    ("1", "0", "40", "-999", "-999", "101", "It's too dry"),
    ("2", "60", "100", "-999", "-999", "102", "It's too wet"),
    ("3", "-999", "-999", "-300", "30", "103", "It's too cold"),
    ("4", "-999", "-999", "40", "300", "104", "It's too hot"),
]


def at(seconds: float | None) -> datetime | None:
    return None if seconds is None else START + timedelta(seconds=seconds)


def seconds_since_start(timestamp: datetime) -> float:
    return (timestamp - START).total_seconds()


def reading(
    reading_id, sensor_id, seconds, temperature=35, humidity=50, received=None
) -> tuple:
    return (
        reading_id,
        sensor_id,
        at(seconds),
        temperature,
        humidity,
        at(seconds or 0 if received is None else received),
    )


def message(
    offset, value, key=b'"key"', topic="site_building_sensors", partition=0, sent=0
) -> tuple:
    return (
        key,
        value.encode() if isinstance(value, str) else value,
        topic,
        partition,
        offset,
        at(sent),
        0,
    )


def make_sensor_message(
    offset, seconds, temperature=45, topic="site_building_sensors", arrival=None
) -> tuple:
    """Build a message containing a sensor reading. The arrival time defaults to the reading's event time."""
    payload = {
        "id": 1,
        "timestamp": START_SECONDS + seconds,
        "temperature": temperature,
        "humidity": 50,
    }
    return message(
        offset,
        json.dumps(payload),
        topic=topic,
        sent=seconds if arrival is None else arrival,
    )


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame with the schema of the given archive table."""
    return spark.createDataFrame(
        make_arrow_table(rows, SCHEMAS[table_name]), SCHEMAS[table_name]
    )


def write_archive(directory: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write an archive with the given rows, leaving all other tables empty, and return its path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


def append_archive_files(
    directory: Path,
    file_stem: str,
    tables: Mapping[str, Iterable[Sequence]],
    age_days: int = 0,
) -> str:
    """Add one Parquet file to each table directory in an archive."""
    for table_name, schema in SCHEMAS.items():
        path = directory / f"{table_name}.parquet" / f"{file_stem}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(tables.get(table_name, []), schema), path)
        os.utime(path, (time.time() - age_days * DAY,) * 2)
    return str(directory)


def append_topic_files(directory: Path, *batches: Iterable[Sequence]) -> None:
    """Add one file per batch of captured messages, with modification times set so a stream reads them in order."""
    directory.mkdir(parents=True, exist_ok=True)
    for file_index, messages in enumerate(
        batches, len(list(directory.glob("*.parquet")))
    ):
        temp_path = directory / "_draft"
        pq.write_table(
            make_arrow_table(messages, SCHEMAS["sensor_messages"]), temp_path
        )
        os.utime(temp_path, (START_SECONDS + file_index,) * 2)
        temp_path.rename(directory / f"{file_index}.parquet")


def fail_after(target_class: type, method: str) -> AbstractContextManager:
    """Return a context manager that patches a method to raise after it completes, simulating a process crash."""
    original = getattr(target_class, method)

    def call_then_raise(*args, **kwargs):
        original(*args, **kwargs)
        raise InterruptedError(f"stopped after {method}")

    return mock.patch.object(target_class, method, call_then_raise)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC regardless of the system time zone."""
    table = _cast_timestamps_to_utc(
        result if isinstance(result, pa.Table) else result.toArrow()
    )
    return sort_rows(
        zip(
            *(table[name].to_pylist() for name in columns or table.column_names),
            strict=True,
        )
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def value_sort_key(value: object) -> tuple:
        return (
            (True, 0)
            if value is None
            else (False, round(value, 6) if isinstance(value, float) else value)
        )

    def row_sort_key(row: tuple) -> list[tuple]:
        return [value_sort_key(row[index]) for index in floats_last_order]

    rows = [tuple(row) for row in rows]
    columns = list(zip(*rows, strict=True))
    floats_last_order = sorted(
        range(len(columns)),
        key=lambda index: any(isinstance(value, float) for value in columns[index]),
    )
    return sorted(rows, key=row_sort_key)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the result matches the query's rows and types, comparing only the columns the query returns."""
    expected = _cast_timestamps_to_utc(run_sql(data_dir, query))
    actual = _cast_timestamps_to_utc(result.toArrow())
    assert [
        name for name in actual.column_names if name in expected.column_names
    ] == expected.column_names
    assert actual.select(expected.column_names).schema.types == expected.schema.types
    assert_same_rows(
        collect_sorted_rows(actual, *expected.column_names),
        collect_sorted_rows(expected),
    )


def _cast_timestamps_to_utc(table: pa.Table) -> pa.Table:
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        (field.name, utc_type if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))
