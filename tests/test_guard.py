"""Clock skew and late readings on real streams: alerting continues and every affected reading is accounted for."""

from dataclasses import replace

import pytest

from airwarden import cli
from airwarden.functions import wire
from airwarden.settings import TopicNames
from airwarden.streaming.jobs import catch_up, stopping
from airwarden.streaming.system import AlertSystem
from airwarden.tables.adaptive_limits import AdaptiveLimits
from tests.support import (
    DEFAULT_RULES,
    HOUR,
    START_SECONDS,
    YEAR,
    append_topic_files,
    assert_same_rows,
    at,
    make_dataframe,
    message,
    collect_sorted_rows,
    seconds_since_start,
    make_sensor_message,
)


@pytest.fixture
def system(spark, tmp_path):
    base_system = AlertSystem.in_folder(
        spark, str(tmp_path), TopicNames.with_prefix("site"), str(tmp_path / "progress")
    )
    return replace(base_system, max_ahead=5)


def start(system, spark, **settings):
    return system.start_alerting(
        make_dataframe(spark, "alert_rules", DEFAULT_RULES),
        "100 milliseconds",
        1,
        **settings,
    )


def get_alert_window_starts(system):
    published = wire.decode_window_alerts(system.window_alerts.read())
    return [
        seconds_since_start(window_start)
        for (window_start,) in collect_sorted_rows(published, "window_start")
    ]


@pytest.mark.parametrize("max_ahead, expected", [(5, [90, 120]), (None, [])])
def test_max_ahead_prevents_future_dated_reading_from_blocking_alerts(
    spark, tmp_path, system, max_ahead, expected
):
    batches = (
        [make_sensor_message(0, 75 * YEAR, 35, arrival=0)],
        [make_sensor_message(1, 5, 35)],
        [make_sensor_message(2, 125)],
        [make_sensor_message(3, 300, 35)],
    )
    append_topic_files(tmp_path / "readings", *batches)
    catch_up(*start(replace(system, max_ahead=max_ahead), spark))
    assert get_alert_window_starts(system) == expected
    quarantined = collect_sorted_rows(
        system.guard("live").set_aside.read(), "msg_offset", "reason"
    )
    assert quarantined == ([(0, "ahead")] if max_ahead else [(2, "late"), (3, "late")])


def test_all_late_readings_are_quarantined_and_state_stays_small(
    spark, tmp_path, system
):
    late_messages = [make_sensor_message(2 + n, 5) for n in range(1_000)]
    append_topic_files(
        tmp_path / "readings",
        [make_sensor_message(0, 1_000)],
        [make_sensor_message(1, 2_000)],
        [*late_messages, message(1_002, "no reading")],
    )
    _, window_query = queries = start(system, spark)
    catch_up(*queries)
    guard = system.guard("live")
    quarantined = collect_sorted_rows(
        guard.set_aside.by_batch(), "msg_offset", "reason", "batch_no"
    )
    assert quarantined == [(2 + n, "late", 2) for n in range(1_000)]
    assert collect_sorted_rows(guard.missed_per_window()) == [
        (at(-30), 0, 1_000),
        (at(0), 0, 1_000),
    ]
    assert collect_sorted_rows(guard.counts.by_batch().where("batch_no = 2")) == [
        (1_000, 0, 1_000, 1_000, 2)
    ]
    assert [
        state.numRowsTotal for state in window_query.lastProgress.stateOperators
    ] == [2]


def test_backlog_first_does_not_mark_backlog_as_late(spark, tmp_path, system):
    append_topic_files(
        tmp_path / "readings",
        [make_sensor_message(0, 1_000, 35)],
        [make_sensor_message(1, 2_000, 35)],
        [make_sensor_message(2, 5)],
    )
    _, window_query = queries = start(system, spark, backlog_first=True)
    with stopping(*queries):
        assert get_alert_window_starts(system) == []
        append_topic_files(tmp_path / "readings", [make_sensor_message(3, 2_001, 35)])
        window_query.processAllAvailable()
    assert (
        get_alert_window_starts(system) == [-30, 0]
        and system.guard("live").set_aside.read().isEmpty()
    )


def test_watch_with_max_ahead_prints_alerts_after_future_dated_reading(
    spark, tmp_path, capsys
):
    append_topic_files(
        tmp_path / "readings",
        [make_sensor_message(0, 75 * YEAR, arrival=0)],
        [make_sensor_message(1, 5, 35)],
        [make_sensor_message(2, 125)],
    )
    (tmp_path / "rules.csv").write_text("header\n4,-999,-999,40,300,104,too hot\n")
    path_args = f"--rules {tmp_path}/rules.csv --output {tmp_path} --progress {tmp_path}/progress"
    cli.main(f"watch {path_args} --prefix site --max-per-batch 1 --max-ahead 5".split())
    stdout = capsys.readouterr().out
    assert (
        stdout.count("too hot") == stdout.partition("Batch 2")[2].count("too hot") == 2
    )


@pytest.mark.parametrize("size", [100, 20])
def test_extreme_broker_timestamps_do_not_affect_other_adaptive_alerts(
    spark, tmp_path, size
):
    def collect_adaptive_alerts(name, rows):
        limits = AdaptiveLimits(spark, str(tmp_path / name))
        for batch_start in range(0, len(rows), size):
            limits.apply(
                limits.readings_of(
                    make_dataframe(
                        spark, "sensor_messages", rows[batch_start : batch_start + size]
                    )
                ),
                batch_start,
            )
        return collect_sorted_rows(
            limits.read().where("msg_offset < 100"),
            "msg_offset",
            "expected",
            "high_limit",
        )

    rows = [
        make_sensor_message(n, n * HOUR // 2, 39 if n in (41, 55) else 30 + n % 2)
        for n in range(58)
    ]
    skewed_rows = [
        make_sensor_message(100, HOUR, 30, arrival=-START_SECONDS),
        make_sensor_message(101, HOUR, 30, arrival=10 * YEAR),
    ]
    expected = collect_adaptive_alerts("plain", rows)
    assert [row[0] for row in expected] == [41, 55]
    assert_same_rows(
        collect_adaptive_alerts(
            "wrong",
            [*rows[:35], skewed_rows[1], *rows[35:50], skewed_rows[0], *rows[50:]],
        ),
        expected,
        1e-6,
    )
