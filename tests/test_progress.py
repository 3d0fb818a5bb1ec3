"""Each sink is tied to one stream's checkpoint, and a replay reads only new files without retaining copies."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from airwarden.plans import breaches, climate, rules, sensors, windows
from airwarden.sources import table
from airwarden.sources.archive import Archive
from airwarden.sources.batches import Batch, Journal, CheckpointMismatchError
from airwarden.sources.channels import FolderChannel
from airwarden.streaming import replay
from airwarden.streaming.jobs import to_channel, to_folder, to_table
from airwarden.tables.messages import IngestedReadings
from airwarden.tables.retention import RetainedReadings
from tests.support import (
    DAY,
    DEFAULT_RULES,
    append_archive_files,
    append_topic_files,
    at,
    make_dataframe,
    reading,
    collect_sorted_rows,
    make_sensor_message,
    fail_after,
)

SINKS = {
    "table": lambda df, path, checkpoint: to_table(
        df, table.Table(df.sparkSession, path, df.schema), checkpoint
    ),
    "journal": lambda df, path, checkpoint: to_table(
        df, Journal(df.sparkSession, path, df.schema), checkpoint
    ),
    "folder": to_folder,
    "channel": lambda df, path, checkpoint: to_channel(
        df, FolderChannel(df.sparkSession, path), checkpoint
    ),
}


@pytest.mark.parametrize("sink", SINKS)
def test_new_checkpoint_raises_instead_of_skipping_batches(spark, tmp_path, sink):
    def run_stream(checkpoint):
        messages = FolderChannel(spark, str(tmp_path / "topic")).stream()
        return SINKS[sink](
            messages, str(tmp_path / "out"), str(tmp_path / checkpoint)
        ).drain()

    append_topic_files(tmp_path / "topic", [make_sensor_message(0, 0)])
    run_stream("first")
    append_topic_files(tmp_path / "topic", [make_sensor_message(1, 0)])
    with pytest.raises(
        (CheckpointMismatchError, StreamingQueryException),
        match="other or later progress",
    ):
        run_stream("second")
    assert run_stream("first").lastProgress.numInputRows == 1


@pytest.mark.parametrize("kind", [table.Table, Journal])
def test_only_latest_batch_can_be_retried(spark, tmp_path, kind):
    for batch_id in (0, 1, 1):
        kind(spark, str(tmp_path), "id bigint").append(
            spark.range(batch_id, batch_id + 1), Batch("stream", batch_id)
        )
    output = kind(spark, str(tmp_path), "id bigint")
    assert collect_sorted_rows(output.read(), "id") == [(0,), (1,)]
    with pytest.raises(CheckpointMismatchError):
        output.append(spark.range(1), Batch("stream", 0))


def test_commit_file_size_does_not_grow_with_batch_count(spark, tmp_path):
    for batch_id in range(4):
        table.Table(spark, str(tmp_path), "id bigint").replace(
            spark.range(1), Batch("stream", batch_id)
        )
    first_size, *other_sizes = (
        commit.stat().st_size for commit in tmp_path.glob("_commits/*.json")
    )
    assert other_sizes == [first_size] * 3


def test_journal_deduplicates_named_loads_then_rejects_stream_batches(spark, tmp_path):
    journal = Journal(spark, str(tmp_path), "id int")
    for load_id in (0, "2024/01/01 10:00", 0):
        journal.append(spark.range(1), load_id)
    assert collect_sorted_rows(journal.read()) == [(0,), (0,)]
    with pytest.raises(CheckpointMismatchError):
        journal.append(spark.range(1), Batch("stream", 0))


def test_fragmented_partition_is_compacted_once_appends_move_to_another_day(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table, "_MOST_FOLDERS", 1)
    ingested = IngestedReadings(spark, str(tmp_path))
    retired_counts = []
    for batch_id, seconds in enumerate([0, 1, DAY, 1]):
        ingested.apply(
            make_dataframe(
                spark, "sensor_messages", [make_sensor_message(seconds, seconds)]
            ),
            Batch("stream", batch_id),
        )
        retired_counts.append(len(ingested.table.retired_folders()))
    assert retired_counts == [0, 0, 2, 2] and collect_sorted_rows(
        ingested.read(), "msg_offset"
    ) == [(0,), (1,), (DAY,)]


def test_loads_with_uneven_file_counts_replay_as_batches_of_one_query_across_restart(
    spark, tmp_path
):
    def append_readings(name, *days):
        append_archive_files(
            tmp_path / "archive",
            name,
            {"readings": [reading(ord(name), 1, day * DAY) for day in days]},
        )

    archive = Archive(spark, str(tmp_path / "archive"))
    work_dir = str(tmp_path / "work")
    journal = Journal(spark, str(tmp_path / "out"), "received_ts timestamp")
    for name, days in [("a", [0, 1, 9, 10]), ("b", [1, 10]), ("c", [1])]:
        append_readings(name, *days)
    with fail_after(Journal, "append"), pytest.raises(StreamingQueryException):
        replay.drain_to_sink(
            journal.append,
            None,
            archive,
            "readings",
            work_dir,
            replay.batch_by_arrival_day(),
        )
    for name in "defg":
        append_readings(name, 2, 3)
    replay_source = replay.Replay(
        archive, "readings", work_dir, replay.batch_by_arrival_day()
    )
    with replay_source as readings:
        query = to_table(readings, journal, f"{work_dir}/progress").drain()
    assert [batch.numInputRows for batch in query.recentProgress] == [1, 3, 1, 2, 4, 4]
    days = collect_sorted_rows(journal.by_batch().distinct(), "batch_no", "received_ts")
    assert days == [
        (batch_id, at(day * DAY)) for batch_id, day in enumerate([0, 1, 9, 10, 2, 3])
    ]
    (leftover_dir,) = replay_source.leftovers()
    assert all(
        str(file).startswith(leftover_dir)
        for file in (tmp_path / "work/progress/replay").rglob("*.parquet")
    )


def test_rerun_skips_already_processed_files(spark, tmp_path):
    data_dir = append_archive_files(
        tmp_path / "archive", "first", {"readings": [reading(1, 1, 0)]}
    )
    work_dir = str(tmp_path / "work")
    sensors.sensor_state_stream(spark, data_dir, work_dir)
    # Corrupt the processed file so that reading it again would fail.
    (tmp_path / "archive/readings.parquet/first.parquet").write_text("not Parquet")
    append_archive_files(
        tmp_path / "archive", "second", {"readings": [reading(2, 2, 0)]}
    )
    assert sensors.sensor_state_stream(spark, data_dir, work_dir).count() == 2


def test_expired_readings_remain_only_in_folders_marked_for_cleanup(spark, tmp_path):
    work_dir = tmp_path / "work"
    for day in range(4):
        # Each day's file also contains a duplicate of the first reading.
        tables = {"readings": [reading(day, 1, day * DAY), reading(0, 1, 0)]}
        result = climate.archive_retention(
            spark,
            append_archive_files(tmp_path / "archive", str(day), tables),
            str(work_dir),
        )
    retired_dirs = tuple(RetainedReadings(spark, str(work_dir)).table.retired_folders())
    arrow_tables = (
        pq.ParquetFile(file).read()
        for file in work_dir.rglob("*.parquet")
        if not str(file).startswith(retired_dirs)
    )
    assert {
        n
        for arrow_table in arrow_tables
        for n in arrow_table.to_pydict().get("reading_id", [])
    } == {None, 2, 3}
    assert result.agg(F.sum("reading_count")).first()[0] == 4


@pytest.mark.parametrize(
    "query, source",
    [
        (windows.current_alerts_upsert, "readings"),
        (breaches.alarm_hysteresis_stream, "readings"),
        (climate.archive_retention, "readings"),
        (rules.building_rules_merge, "rule_changes"),
    ],
)
def test_query_accepts_live_stream_without_staging_replay_files(
    spark, tmp_path, query, source
):
    tables = {
        "readings": [reading(n, 1, 100 * n, 45, received=500) for n in range(3)],
        "sensors": [(1, 1, 0, None, None)],
        "rule_changes": [(1, 1, 1, at(0), False, 0, 40, None, None, "101", "dry")],
        "alert_rules": DEFAULT_RULES,
    }
    data_dir = append_archive_files(tmp_path / "archive", "all", tables)
    live_results = collect_sorted_rows(
        query(
            spark,
            data_dir,
            str(tmp_path / "work"),
            live=Archive(spark, data_dir).stream(source),
        )
    )
    assert live_results and live_results == collect_sorted_rows(query(spark, data_dir))
    assert not (tmp_path / "work/progress/replay").exists()
