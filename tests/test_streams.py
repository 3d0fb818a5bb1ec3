"""Streaming queries across multiple micro-batches: updates, late data, restarts and sinks."""

import json

import pytest
from pyspark.sql import functions as F

from airwarden import alerts
from airwarden.plans import feeds
from airwarden.sources import rule_files
from airwarden.sources.archive import Archive
from airwarden.sources.channels import FolderChannel
from airwarden.sources.table import Table
from airwarden.streaming import system
from airwarden.streaming.escalation import join_alert_streams
from airwarden.streaming.jobs import to_console, to_folder, to_batch_sink, to_table
from airwarden.streaming.replay import (
    LOAD,
    BatchingStrategy,
    Replay,
    batch_by_arrival_day,
)
from airwarden.tables.alarms import Silences
from tests.support import (
    DEFAULT_RULES,
    START_SECONDS,
    at,
    make_dataframe,
    message,
    reading,
    collect_sorted_rows,
    write_archive,
)

# One reading per batch, as (event time in seconds, temperature).
BATCHES = [(5, 45), (200, 42), (10, 25), (15, 45), (170, 44)]


def split_by_column(column):
    return BatchingStrategy(lambda df: df.withColumn(LOAD, F.col(column)))


def make_replay(spark, work_dir, table_name, rows, batching):
    if not (work_dir / "archive").exists():
        write_archive(work_dir / "archive", {table_name: rows})
    return Replay(
        Archive(spark, str(work_dir / "archive")), table_name, str(work_dir), batching
    )


def make_readings_replay(spark, work_dir, readings):
    rows = [
        reading(reading_id, 1, seconds, temperature)
        for reading_id, (seconds, temperature) in enumerate(readings)
    ]
    return make_replay(spark, work_dir, "readings", rows, split_by_column("reading_id"))


def send_readings(spark, channel, *readings):
    payloads = (
        {
            "timestamp": START_SECONDS + seconds,
            "temperature": temperature,
            "humidity": 50,
        }
        for seconds, temperature in readings
    )
    channel.write(
        make_dataframe(
            spark,
            "sensor_messages",
            [message(0, json.dumps(payload)) for payload in payloads],
        )
    )


@pytest.fixture
def topic(spark, tmp_path):
    return FolderChannel(spark, str(tmp_path / "readings"))


@pytest.fixture
def rules(spark):
    return make_dataframe(spark, "alert_rules", DEFAULT_RULES)


def test_window_alerts_use_one_state_operator_and_initial_rules_snapshot(
    spark, tmp_path, topic
):
    rule_file = tmp_path / "rules.csv"
    rule_file.write_text("header\n1,,,40,300,104,hot\n")
    alerts_df = alerts.window_alerts(
        topic.stream(), rule_files.read_rules(spark, str(rule_file))
    )
    table = Table(spark, str(tmp_path / "out"), alerts_df.schema)
    job = to_table(alerts_df, table, str(tmp_path / "progress"), "update")
    rule_file.write_text("header\n1,,,40,300,999,hot\n")
    send_readings(spark, topic, (5, 45))
    assert len(job.drain().lastProgress.stateOperators) == 1
    job.drain()
    assert collect_sorted_rows(table.read(), "code") == [("104",), ("104",)]


def test_console_sink_prints_every_alert_in_batch_once(
    spark, tmp_path, topic, rules, capsys
):
    send_readings(spark, topic, *((60 * minute, 45) for minute in range(14)))
    job = to_console(
        alerts.window_alerts(topic.stream(), rules),
        str(tmp_path / "progress"),
        "update",
    )
    job.drain(flush=False)
    header, *lines = capsys.readouterr().out.splitlines()
    assert header == "Batch 0" and len(lines) == 28
    assert {(alert["t_avg"], alert["message"]) for alert in map(json.loads, lines)} == {
        (45, "It's too hot")
    }
    job.drain(flush=False)
    assert capsys.readouterr().out == ""


def test_window_is_published_once_and_only_after_it_closes(
    spark, tmp_path, topic, rules
):
    output = FolderChannel(spark, str(tmp_path / "out"))
    job = system.window_alert_job(
        topic.stream(), rules, output, "site_window_alert", str(tmp_path / "progress")
    )
    query = job.start(every="100 milliseconds")
    try:
        for seconds, expected_count in [(5, 0), (39, 0), (40, 1)]:
            send_readings(spark, topic, (seconds, 45))
            query.processAllAvailable()
            assert output.read().count() == expected_count
    finally:
        query.stop()
    job.drain()
    assert output.read().count() == 1


def test_folder_channel_rejects_mixing_batch_and_streaming_writers(
    spark, tmp_path, topic
):
    send_readings(spark, topic, (5, 45))
    output = FolderChannel(spark, str(tmp_path / "out"))
    system.compact_job(
        topic.stream(), output, "compact", str(tmp_path / "progress")
    ).drain()
    with pytest.raises(ValueError, match="would not see"):
        output.write(topic.read())
    with pytest.raises(ValueError, match="would hide"):
        topic.writer(output.stream())


def test_each_rule_file_is_processed_once_in_its_own_batch_oldest_first(
    spark, tmp_path
):
    drop_dir = str(tmp_path / "drop")
    rule_ids_by_batch = []
    files = [
        (f"{name}.csv", at(day * 86400), f"header\n{day},1,2,3,4,5,text")
        for day, name in enumerate("cab")
    ]

    def record_rule_ids(batch_df, _):
        rule_ids_by_batch.append([row.rule_id for row in batch_df.collect()])

    rule_files.restore_drop_folder(
        make_dataframe(spark, "rule_files", files[::-1]), drop_dir
    )
    job = to_batch_sink(
        rule_files.cast_rules_to_integers(
            rule_files.stream_rule_lines(spark, drop_dir)
        ),
        record_rule_ids,
        str(tmp_path / "progress"),
    )
    job.drain()
    rule_files.restore_drop_folder(
        make_dataframe(spark, "rule_files", [("old.csv", at(-9e6), "header\n9")]),
        drop_dir,
    )
    job.drain()
    assert rule_ids_by_batch == [[0], [1], [2], [9]]


def test_capped_replay_respects_batch_limit_and_preserves_partition_order(
    spark, awkward_archive, as_if_huge
):
    replayed_df = feeds.topic_replay_capped(spark, awkward_archive, cap=70)
    rows = collect_sorted_rows(
        replayed_df, "topic", "partition_id", "msg_offset", "batch_no"
    )
    batch_ids = [batch_id for *_, batch_id in rows]
    assert set(batch_ids) == set(range(-(-len(rows) // 70)))
    assert max(map(batch_ids.count, set(batch_ids))) <= 70
    assert all(
        a[3] <= b[3] for a, b in zip(rows, rows[1:], strict=False) if a[:2] == b[:2]
    )


def test_stream_join_matches_alerts_across_batches_and_evicts_expired_state(
    spark, tmp_path
):
    def make_alert(offset, metric, sent):
        return message(
            offset, json.dumps({metric: 90}), topic=f"site_{metric}_alert", sent=sent
        )

    rows = [
        make_alert(0, "temperature", 0),
        make_alert(1, "humidity", 60),
        make_alert(1, "humidity", 60),
    ]
    rows += [
        make_alert(2, "humidity", 60.001),
        make_alert(3, "temperature", 9000),
        make_alert(3, "humidity", 9100),
    ]
    replay = make_replay(
        spark, tmp_path, "alert_messages", rows, split_by_column("msg_offset")
    )
    with replay as messages_df:
        pairs_df = join_alert_streams(messages_df, replay.stream())
        query = to_folder(
            pairs_df, str(tmp_path / "pairs"), str(tmp_path / "progress")
        ).drain()
    output_df = spark.read.parquet(str(tmp_path / "pairs"))
    assert collect_sorted_rows(output_df, "t_offset", "h_offset", "matched_at") == [
        (0, 1, at(60))
    ]
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [
        3,
        1,
        1,
    ]


def test_silence_is_reported_before_sensor_resumes(spark, tmp_path):
    day = 86400
    readings = [reading(0, 1, 0), reading(1, 2, day), reading(2, 1, 2 * day)]
    silences = Silences(spark, str(tmp_path / "silences"))
    snapshots = []
    for stream_df in make_replay(
        spark, tmp_path, "readings", readings, batch_by_arrival_day()
    ).load_by_load():
        to_batch_sink(stream_df, silences.apply, str(tmp_path / "progress")).drain()
        snapshots.append(
            collect_sorted_rows(silences.read(), "sensor_id", "last_seen", "resumed_at")
        )
    assert snapshots == [
        [],
        [(1, at(0), None)],
        [(1, at(0), at(2 * day)), (2, at(day), None)],
    ]


def test_starting_stream_does_not_modify_session_conf(spark, tmp_path, awkward_archive):
    original_conf = spark.conf.getAll
    sensors_df = Archive(spark, awkward_archive).stream("sensors")
    to_folder(sensors_df, str(tmp_path / "out"), str(tmp_path / "progress")).drain()
    assert spark.conf.getAll == original_conf
