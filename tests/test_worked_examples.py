"""Hand-computed boundary cases that catch bugs a query and its SQL definition could share."""

import json
from datetime import date

import pytest

from airwarden.plans import breaches, feeds, rules, windows
from tests.support import (
    DEFAULT_RULES,
    START_SECONDS,
    assert_same_rows,
    at,
    message,
    reading,
    collect_sorted_rows,
    write_archive,
)

DAY = 86_400
TOPIC = "site_building_sensors"
SENSORS = [(1, 10, 1, "model", None), (2, None, 1, "model", None)]


@pytest.fixture
def result_of(spark, tmp_path):
    def run_query(query, **tables):
        return collect_sorted_rows(
            query(
                spark,
                write_archive(
                    tmp_path,
                    {"sensors": SENSORS, "alert_rules": DEFAULT_RULES, **tables},
                ),
            )
        )

    return run_query


def make_rule_change(
    change_id,
    rule_no,
    seconds,
    code,
    humidity=(None, None),
    temperature=(None, None),
    deleted=False,
):
    return (
        change_id,
        10,
        rule_no,
        at(seconds),
        deleted,
        *humidity,
        *temperature,
        code,
        "message",
    )


def test_window_uses_rule_versions_from_strictly_before_window_end(result_of):
    changes = [
        make_rule_change(1, 1, -DAY, "hot", temperature=(40, 50)),
        make_rule_change(2, 1, 60, "narrow", temperature=(44, 46)),
        make_rule_change(3, 2, -DAY, "damp", humidity=(40, 60)),
        make_rule_change(4, 2, 70, "damp", humidity=(40, 60), deleted=True),
    ]
    readings = [reading(1, 1, 45, 45), reading(2, 2, 45, 99)]
    assert result_of(
        windows.building_alerts_as_of, readings=readings, rule_changes=changes
    ) == [
        (10, at(0), 1, "temperature", 45, 1, "hot"),
        (10, at(0), 2, "humidity", 50, 3, "damp"),
        (10, at(30), 1, "temperature", 45, 2, "narrow"),
    ]


def test_alert_episode_spans_gaps_of_at_most_thirty_minutes(result_of):
    readings = [
        reading(reading_id, 1, seconds, 45)
        for reading_id, seconds in enumerate([45, 1_875, 3_735])
    ]
    assert result_of(windows.alert_episodes, readings=readings) == [
        (10, "104", at(0), at(1_920), 4),
        (10, "104", at(3_690), at(3_780), 2),
    ]


def test_sustained_breach_skips_nulls_and_ends_when_breach_type_changes(result_of):
    measurements = zip(
        [41, None, 44, 42, 40, 41, 41], [10, 19, 90, 81, 85, None, 99], strict=True
    )
    readings = [reading(n, 1, n, *pair) for n, pair in enumerate(measurements)]
    assert result_of(breaches.sustained_breaches, readings=readings + readings[:1]) == [
        ("hot", 0, 1, at(0), at(3), 3, 44, at(4)),
        ("wet", 2, 1, at(2), at(6), 4, 99, None),
    ]


def test_alarm_clears_at_38_and_ignores_stale_readings(result_of):
    arrivals = [(10, 41), (20, 39), (15, 30), (30, 38), (40, 40), (50, 45)]
    readings = [
        reading(n, 1, seconds, value, received=100 * n)
        for n, (seconds, value) in enumerate(arrivals, 1)
    ]
    assert result_of(breaches.alarm_hysteresis_stream, readings=readings) == [
        (1, 1, "cleared", 4, at(30), 38),
        (1, 1, "raised", 1, at(10), 41),
        (1, 2, "raised", 6, at(50), 45),
    ]


def test_rule_edited_after_midnight_takes_effect_next_day(result_of):
    changes = [
        make_rule_change(1, 1, 0, "hot", temperature=(40, 50)),
        make_rule_change(2, 1, 1, "narrow", temperature=(44, 46)),
        make_rule_change(3, 2, 0, "on the bound", humidity=(50, 60)),
    ]
    readings = [
        reading(1, 1, 0, 45, received=100),
        reading(2, 1, 0, 45, received=DAY + 100),
    ]
    assert result_of(
        rules.rule_reload_stream, readings=readings, rule_changes=changes
    ) == [
        (1, 1, "temperature", date(2024, 1, 1), 10, 45, 1, "hot"),
        (2, 1, "temperature", date(2024, 1, 2), 10, 45, 2, "narrow"),
    ]


def test_z_score_of_exactly_three_is_not_an_anomaly(result_of):
    baseline = [reading(n, 1, n, 29 + 2 * (n % 2)) for n in range(12)]
    readings = [*baseline, reading(12, 1, 100, 33), reading(13, 1, 100, 34)]
    expected = [(13, "temperature", 1, at(100), 34, 12, 30.0, 1.0, 4.0)]
    assert_same_rows(result_of(breaches.rolling_anomalies, readings=readings), expected)


def test_topic_load_report_deduplicates_rows(result_of):
    messages = [message(0, "{}"), message(1, "{}", sent=61), message(2, "{}", sent=62)]
    messages += [message(0, "{}", partition=1, sent=63)] * 2
    expected = [(TOPIC, date(2024, 1, 1), 4, 8, at(60), 3, 2, 0.75)]
    assert result_of(feeds.topic_load_report, sensor_messages=messages) == expected


def test_retry_that_raises_mean_into_rule_range_causes_alerts(result_of):
    def make_message(offset, key, temperature):
        return message(
            offset,
            json.dumps({"timestamp": START_SECONDS + 45, "temperature": temperature}),
            key,
        )

    messages = [
        make_message(0, b"a", 50),
        make_message(1, b"a", 50),
        make_message(2, b"b", 26),
    ]
    expected = [
        (TOPIC, at(start), "temperature", "104", 42, 38, "caused") for start in (0, 30)
    ]
    assert result_of(feeds.retry_alert_impact, sensor_messages=messages) == expected
