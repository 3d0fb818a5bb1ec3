"""Corrected alerts converge to the result over all readings, regardless of batch size limits and restarts."""

from dataclasses import replace

import pytest
from airwarden.functions import wire
from airwarden.settings import TopicNames
from airwarden.streaming.jobs import catch_up
from airwarden.streaming.system import AlertSystem
from tests.support import (
    DEFAULT_RULES,
    YEAR,
    append_topic_files,
    at,
    make_dataframe,
    collect_sorted_rows,
    make_sensor_message,
)

# The first two files close all early windows. The third lowers one window pair's average, raises another's and populates an empty pair.
ON_TIME_BATCHES = [
    make_sensor_message(0, 5, 45),
    make_sensor_message(1, 125, 45),
    make_sensor_message(2, 1_000, 35),
], [make_sensor_message(3, 2_000, 35)]
LATE_MESSAGES = [
    make_sensor_message(4, 6, 25),
    make_sensor_message(5, 126, 49),
    make_sensor_message(6, 245, 20),
    make_sensor_message(7, 75 * YEAR, arrival=0),
]


def expand_to_sliding_windows(*rows):
    return [(at(start - shift), *rest) for start, *rest in rows for shift in (30, 0)]


EXPECTED_CORRECTIONS = expand_to_sliding_windows(
    (0, "104", "withdrawn", 35), (120, "104", "revised", 47), (240, "103", "raised", 20)
)
EXPECTED_ACTIVE_ALERTS = expand_to_sliding_windows((120, "104", 47), (240, "103", 20))


@pytest.fixture
def system(spark, tmp_path):
    base_system = AlertSystem.in_folder(
        spark, str(tmp_path), TopicNames.with_prefix("site"), str(tmp_path / "progress")
    )
    return replace(base_system, max_ahead=5, correction_topic="site_corrections")


@pytest.fixture
def rules(spark):
    return make_dataframe(spark, "alert_rules", DEFAULT_RULES)


def read_corrections(system):
    published = wire.decode_alert_changes(system.correction_channel().read())
    return collect_sorted_rows(published, "window_start", "code", "action", "t_avg")


def collect_alert_rows(alerts):
    return collect_sorted_rows(alerts, "window_start", "code", "t_avg")


def test_rate_limited_stream_emits_corrections_and_can_reraise_withdrawn_alert(
    tmp_path, system, rules
):
    append_topic_files(tmp_path / "readings", *ON_TIME_BATCHES, LATE_MESSAGES)
    catch_up(*system.start_alerting(rules, "100 milliseconds", 1))
    assert (
        read_corrections(system) == EXPECTED_CORRECTIONS
        and collect_alert_rows(system.corrected_alerts()) == EXPECTED_ACTIVE_ALERTS
    )
    append_topic_files(tmp_path / "readings", [make_sensor_message(8, 7, 56)])
    catch_up(*system.start_alerting(rules, "100 milliseconds", 1))
    assert collect_alert_rows(system.corrected_alerts()) == [
        *expand_to_sliding_windows((0, "104", 42)),
        *EXPECTED_ACTIVE_ALERTS,
    ]
    assert system.correction_channel().read().select(
        "msg_key"
    ).distinct().count() == len(EXPECTED_CORRECTIONS)
