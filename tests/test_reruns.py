"""Reruns process newly arrived data, and results do not depend on batch boundaries."""

import pyarrow.parquet as pq
import pytest

from airwarden import cli
from airwarden.functions import wire
from airwarden.models import faults
from airwarden.models.unusual_days import rank_anomalous_days
from airwarden.plans import alerting, climate, feeds, learning, rules, sensors, windows
from airwarden.settings import TopicNames
from airwarden.sources import rule_files, table
from airwarden.sources.archive import SCHEMAS
from airwarden.streaming.system import AlertSystem
from airwarden.tables.adaptive_limits import AdaptiveLimits
from tests.support import (
    DAY,
    DEFAULT_RULES,
    HOUR,
    append_archive_files,
    make_arrow_table,
    assert_same_rows,
    at,
    make_dataframe,
    message,
    reading,
    collect_sorted_rows,
    make_sensor_message,
)

FIRST_LOAD = {
    "readings": [reading(1, 1, 0, 45), reading(2, 2, DAY, 45)],
    "sensor_messages": [make_sensor_message(0, 0), make_sensor_message(1, DAY)],
    "rule_files": [("a.csv", at(0), "header\n1,0,40,,,101,dry")],
    "rule_changes": [(1, 1, 1, at(0), False, 0, 40, None, None, "101", "dry")],
    "alert_rules": DEFAULT_RULES,
}
# Remaining rows for the last day of FIRST_LOAD, plus a new day.
SECOND_LOAD = {
    "readings": [reading(3, 2, DAY + 100, 30), reading(4, 3, 2 * DAY, 45)],
    "sensor_messages": [
        make_sensor_message(2, DAY + 100, 40.5),
        make_sensor_message(3, 2 * DAY),
    ],
    "rule_files": [("b.csv", at(-9 * DAY), "header\n2,60,100,,,102,wet")],
    "rule_changes": [(2, 1, 2, at(DAY), False, 60, 100, None, None, "102", "wet")],
}


@pytest.mark.parametrize(
    "query, varying",
    [
        (sensors.sensor_state_stream, ()),
        (sensors.approx_active_sensors, ()),
        (climate.hourly_rollup_merge, ()),
        (climate.readings_corrections_merge, ()),
        (rules.rules_csv_load, ()),
        (rules.building_rules_merge, ()),
        (feeds.message_dedup_stream, ()),
        (feeds.readings_ingest, ()),
        (feeds.topic_replay_capped, ("batch_no",)),
        (windows.window_alerts_console, ("batch_no",)),
        (windows.window_alerts_handover, ("backfilled", "streamed")),
        (alerting.fractional_alert_system, ()),
        (alerting.publish_and_alert, ()),
    ],
)
def test_rerun_after_adding_backdated_file_matches_fresh_run(
    spark, tmp_path, query, varying
):
    data_dir = append_archive_files(tmp_path / "archive", "first", FIRST_LOAD)
    work_dir = str(tmp_path / "work")
    before = collect_sorted_rows(query(spark, data_dir, work_dir).drop(*varying))
    append_archive_files(tmp_path / "archive", "second", SECOND_LOAD, age_days=9)
    after = collect_sorted_rows(query(spark, data_dir, work_dir).drop(*varying))
    assert after != before
    assert_same_rows(after, collect_sorted_rows(query(spark, data_dir).drop(*varying)))


@pytest.mark.parametrize(
    "query", [sensors.sensor_state_stream, sensors.approx_active_sensors]
)
def test_replay_and_stream_reject_rewritten_single_file_source(spark, tmp_path, query):
    def write_readings(rows):
        pq.write_table(
            make_arrow_table(rows, SCHEMAS["readings"]), tmp_path / "readings.parquet"
        )

    write_readings(FIRST_LOAD["readings"])
    query(spark, str(tmp_path), str(tmp_path / "work"))
    write_readings(FIRST_LOAD["readings"] + SECOND_LOAD["readings"])
    with pytest.raises(ValueError, match="was rewritten"):
        query(spark, str(tmp_path), str(tmp_path / "work"))


@pytest.mark.parametrize("cap", [1, None])
def test_daily_totals_do_not_depend_on_batch_size(spark, tmp_path, cap):
    system = AlertSystem.in_folder(
        spark,
        str(tmp_path / "topics"),
        TopicNames.with_prefix("site"),
        str(tmp_path / "p"),
    )
    for reading_id, temperature in enumerate([45, 45, 10]):
        system.publish(
            make_dataframe(
                spark,
                "readings",
                [reading(reading_id, 1, 60 + reading_id, temperature, 70)],
            )
        )
    system.alert_on_backlog(make_dataframe(spark, "alert_rules", DEFAULT_RULES), cap)
    # In both windows, the final means (33 degrees, 70%) trigger the humidity rule but no longer the temperature rule.
    assert collect_sorted_rows(system.daily_totals()) == [(at(0).date(), 3, 2, 0, 2)]


def test_adaptive_limits_detect_spike_right_after_warm_up_regardless_of_batch_size(
    spark, tmp_path
):
    rows = [
        make_sensor_message(n, n * HOUR // 2, 39 if n in (41, 90) else 30 + n % 2)
        for n in range(96)
    ]
    results = []
    for batch_size in (96, 25):
        limits = AdaptiveLimits(spark, str(tmp_path / str(batch_size)))
        for start in range(0, len(rows), batch_size):
            limits.apply(
                limits.readings_of(
                    make_dataframe(
                        spark, "sensor_messages", rows[start : start + batch_size]
                    )
                ),
                start,
            )
        results.append(
            collect_sorted_rows(limits.read(), "msg_offset", "expected", "high_limit")
        )
    assert [row[0] for row in results[0]] == [41, 90]
    assert_same_rows(*results, tolerance=1e-6)


def test_tenant_clock_skew_does_not_affect_other_tenants_alerts(spark, tmp_path):
    other_topic = "other_building_sensors"
    work_dir = str(tmp_path / "work")
    batches = [
        [make_sensor_message(0, HOUR, arrival=0)],
        [make_sensor_message(1, 1, 35)],
        [make_sensor_message(0, 5, topic=other_topic)],
        [make_sensor_message(1, 200, 35, other_topic)],
    ]
    for batch_id, batch in enumerate(batches):
        tables = {
            "sensor_messages": batch,
            "alert_rules": [] if batch_id else DEFAULT_RULES,
        }
        alerts_df = alerting.tenant_window_alerts(
            spark,
            append_archive_files(tmp_path / "archive", str(batch_id), tables),
            work_dir,
        )
    assert alerts_df.where("topic = 'other_window_alert'").count() == 2


def test_saved_fault_model_scores_without_retraining(
    spark, test_data, tmp_path, monkeypatch
):
    expected = collect_sorted_rows(
        learning.faulty_sensor_classifier(
            spark, str(test_data / "sf0.01"), str(tmp_path)
        )
    )
    monkeypatch.delattr(faults, "train")
    assert_same_rows(
        collect_sorted_rows(
            learning.faulty_sensor_classifier(
                spark, str(test_data / "sf0.01"), str(tmp_path)
            )
        ),
        expected,
    )


def test_anomaly_ranking_excludes_day_with_breach_and_leaves_sparse_day_unscored(spark):
    rows = [reading(hour, 1, hour * HOUR) for hour in range(4 * 24 + 2)] + [
        reading(999, 1, DAY + 5, 41)
    ]
    ranked_df = rank_anomalous_days(
        make_dataframe(spark, "readings", rows),
        make_dataframe(spark, "sensors", [(1, 1, 0, None, None)]),
    )
    assert [
        (day.day, score)
        for day, score in collect_sorted_rows(ranked_df, "event_date", "score")
    ] == [(1, 0), (3, 0), (4, 0), (5, None)]


def test_whitespace_line_is_quarantined_and_forged_sentinel_is_rejected(
    spark, tmp_path
):
    (tmp_path / "rules.csv").write_text("header\n   \n\n1,0,40,,,101,dry\n")
    lines_df = rule_files.validate_rule_lines(
        rule_files.read_rule_lines(spark, str(tmp_path / "rules.csv"))
    )
    assert collect_sorted_rows(lines_df, "rule_id", "reason") == [
        (1, None),
        (None, "not seven fields"),
    ]
    # Crafted to mimic the end-of-payload sentinel.
    forged_message = message(0, '{"temperature":41},{"__end_of_payload__":true}] junk')
    assert collect_sorted_rows(
        wire.decode_readings(
            make_dataframe(spark, "sensor_messages", [forged_message]), "temperature"
        ),
        "temperature",
    ) == [(None,)]


def test_table_opens_from_latest_commit(spark, tmp_path):
    for load_id in range(3):
        table.Table(spark, str(tmp_path), "id bigint").append(
            spark.range(load_id, load_id + 1), load_id
        )
    # Corrupt the earlier commits to verify that only the latest one is read.
    for commit_path in sorted(tmp_path.glob("_commits/*.json"))[:-1]:
        commit_path.write_text("")
    reopened = table.Table(spark, str(tmp_path), "id bigint")
    assert collect_sorted_rows(reopened.read()) == [
        (0,),
        (1,),
        (2,),
    ] and reopened.holds(0)


def test_source_options_propagate_to_broker_and_jobs(spark):
    arguments = "live --rules r --prefix site --progress p --servers a:1 --fractional --min-partitions 16 --max-ahead 5"
    system = cli._build_system(
        spark,
        cli._build_parser().parse_args(
            [*arguments.split(), "--starting-offsets", "latest"]
        ),
    )
    options = system.readings.stream_options()
    assert (
        options["minPartitions"],
        options["startingOffsets"],
        system.fractional,
    ) == ("16", "latest", True)
    assert system.max_ahead == 5
