"""One small test case per report, with expected results computed by hand from its intended behaviour."""

import json
from datetime import date

import pytest

from airwarden.plans import breaches, climate, feeds, rules, sensors, tuning, windows
from tests.support import (
    DAY,
    DEFAULT_RULES,
    HOUR,
    assert_same_rows,
    at,
    message,
    reading,
    collect_sorted_rows,
    make_sensor_message,
    write_archive,
)

TOPIC = "site_building_sensors"
TODAY = date(2024, 1, 1)
TOMORROW = date(2024, 1, 2)
MICROS = 1_000_000
SENSORS = [
    (1, 10, 0, None, None),
    (2, 10, 0, None, None),
    (3, 10, 1, None, None),
    (4, 10, None, None, None),
]


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, expected, **tables):
        data_dir = write_archive(
            tmp_path, {"sensors": SENSORS, "alert_rules": DEFAULT_RULES, **tables}
        )
        assert_same_rows(collect_sorted_rows(query(spark, data_dir)), expected)

    return assert_query_result


def numbered(*rows):
    """Build readings with sequential IDs starting at 0, plus a duplicate of the first reading."""
    readings = [reading(reading_id, *row) for reading_id, row in enumerate(rows)]
    return [readings[0], *readings]


def make_rule_change(
    change_id, rule_no, seconds, min_temperature, max_temperature, deleted=False
):
    return (
        change_id,
        10,
        rule_no,
        at(seconds),
        deleted,
        None,
        None,
        min_temperature,
        max_temperature,
        "code",
        "message",
    )


def test_breach_is_masked_only_if_neither_window_alerts_on_its_metric(check):
    # The means are 40 around second 35, 25 around second 335, and 35 and 45 in the two windows containing second 635.
    rows = numbered(
        (2, 35, 38),
        (1, 35, 44),
        (1, 335, 45),
        (2, 335, 5),
        (1, 635, 45),
        (None, 605, 25),
    )
    check(windows.masked_breaches, [(1, "temperature", 3, 1, at(35))], readings=rows)


def test_alert_sources_break_ties_by_id_and_exclude_null_sensor_ids(check):
    rows = numbered((3, 5, 50), (2, 5, 50), (1, 5, 30), (None, 5, 90))
    expected = [
        (at(start), "temperature", 54.0, 3, 2, 50.0, 1, 30.0) for start in (-30, 0)
    ]
    check(windows.window_alert_sources, expected, readings=rows)


def test_provisional_alert_invalidated_by_later_readings_is_not_confirmed(check):
    # The running means are 45, 41 and 29.
    rows = numbered((1, 5, 45, 50, 59), (1, 5, 33, 50, 60), (1, 5, -7, 50, 600))
    outcomes = [("104", at(0), 2, 3, False), ("103", at(600), 1, 3, True)]
    expected = [(at(start), *outcome) for start in (-30, 0) for outcome in outcomes]
    check(windows.provisional_alerts_audit, expected, readings=rows)


def test_rule_history_skips_superseded_changes_and_continues_after_deletion(check):
    changes = [
        make_rule_change(1, 1, 0, 1, 2),
        make_rule_change(2, 1, 0, 3, 4),
        make_rule_change(4, 1, 10, 3, 4, True),
        make_rule_change(3, 1, 20, 3, 4),
    ]
    versions = [(1, 2, at(0), at(10)), (2, 3, at(20), None)]
    check(
        rules.building_rules_history,
        [(10, 1, *version, None, None, 3, 4, "code") for version in versions],
        rule_changes=changes,
    )


def test_adjacent_rule_ranges_do_not_overlap(check):
    ranges = [(10, 20), (20, 30), (10, 20), (19, 21), (29, 30), (25, 15)]
    changes = [make_rule_change(n, n, 0, *bounds) for n, bounds in enumerate(ranges, 1)]
    overlaps = [(1, 3, 10, 20, "equal"), (2, 5, 29, 30, "b_within_a")]
    overlaps += [
        (1, 4, 19, 20, "partial"),
        (2, 4, 20, 21, "partial"),
        (3, 4, 19, 20, "partial"),
    ]
    check(
        rules.rule_overlaps,
        [(10, "temperature", *overlap) for overlap in overlaps],
        rule_changes=changes,
    )


def test_rule_edit_impact_counts_kept_lost_and_gained_windows_for_edits_and_deletions(
    check,
):
    changes = [
        make_rule_change(1, 1, 0, 30, 40),
        make_rule_change(2, 1, 1, 0, 1),
        make_rule_change(3, 1, 2, 35, 50),
    ]
    changes += [
        make_rule_change(4, 2, 0, 30, 40),
        make_rule_change(5, 2, 0, 30, 40, True),
        make_rule_change(6, 3, 0, 0, 99, True),
    ]
    rows = numbered((1, 5, 35), (1, 305, 37), (2, 605, 40))
    check(
        tuning.rule_edit_impact,
        [(10, 1, False, 2, 2, 2), (10, 2, True, 0, 4, 0)],
        readings=rows,
        rule_changes=changes,
    )


def test_payload_quality_report_counts_each_invalid_field(check):
    invalid_payload = (
        '{"sensor_id": 1, "timestamp": "soon", "temperature": 40.5, "Humidity": 50}'
    )
    messages = [
        message(0, invalid_payload),
        message(0, invalid_payload),
        message(1, "[]", key=None),
        message(2, "{}"),
    ]
    expected = [
        (TOPIC, at(0), 3, 1, 1, 2, 2, 2, 1, len(invalid_payload)),
        (TOPIC, at(HOUR), 1, 0, 1, 0, 0, 0, 0, None),
    ]
    check(
        feeds.payload_quality_report,
        expected,
        sensor_messages=[*messages, message(3, None, sent=HOUR)],
    )


def test_offset_gaps_are_detected_per_partition(check):
    messages = [
        message(5, None),
        message(6, "", sent=9),
        message(9, "", sent=2),
        message(7, "", partition=1),
    ]
    expected = [("sensor_messages", TOPIC, 0, 7, 8, 2, at(9), at(2))]
    check(
        feeds.offset_gaps,
        expected,
        sensor_messages=messages * 2,
        alert_messages=[message(8, "")],
    )


def test_latency_quantiles_are_not_interpolated(check):
    payloads = [
        json.dumps({"timestamp": 100 + latency, "incident_timestamp": 100})
        for latency in (-1, 2, 60, 61)
    ]
    messages = [
        message(offset, text, topic="a_humidity_alert")
        for offset, text in enumerate([*payloads, "{}"])
    ]
    check(
        feeds.alert_latency,
        [("a_humidity_alert", TODAY, 4, 2.0, 61.0, 61.0, 1)],
        alert_messages=messages * 2,
    )


def test_top_sensor_breach_share_is_relative_to_all_sensors(check):
    rows = numbered(
        (4, 0, 41, 10),
        (4, 1, 41),
        (3, 0, 41),
        (2, 0, 41),
        (1, 0, 35, 81),
        (1, 1, 40, 80),
    )
    rankings = [(1, 4, 2, 2, 0.4), (2, 1, 1, 2, 0.2), (3, 2, 1, 1, 0.2)]
    check(
        breaches.top_breaching_sensors,
        [(10, TODAY, *ranking) for ranking in rankings],
        readings=rows,
    )


def test_value_is_carried_forward_across_midnight_for_at_most_ninety_minutes(check):
    rows = numbered(
        (1, DAY - 1_800, 44, None),
        (1, DAY + 5 * HOUR, 32, None),
        (1, DAY + 5 * HOUR + 1_200, 99, None),
    )
    daily_stats = [
        (TODAY, 1_800 * MICROS, 1_800 * MICROS, 44.0),
        (TOMORROW, 4_800 * MICROS, 3_600 * MICROS, 41.0),
    ]
    check(
        breaches.time_beyond_limits,
        [(1, "temperature", *stats) for stats in daily_stats],
        readings=rows,
    )


def test_temperature_rise_lookback_is_five_minutes_and_excludes_current_timestamp(
    check,
):
    rows = numbered((1, 0, 20), (1, 0, 30), (1, 10, 20), (1, 310, 25), (1, 310.5, 29))
    check(
        breaches.rapid_temperature_rise,
        [(3, 1, at(310), 25, 20, at(10), 5)],
        readings=rows,
    )


def test_clock_skew_uses_median_lag_for_ahead_and_min_lag_for_behind(check):
    lags = [(1, -3), (1, 9), (2, 3), (2, 4), (3, 2), (3, 50), (3, 60)]
    rows = numbered(*((sensor_id, 100, 35, 50, 100 + lag) for sensor_id, lag in lags))
    clock_skews = [
        (1, 2, (-3, -3, 9), 1, "ahead"),
        (2, 2, (3, 3, 4), 0, "behind"),
        (3, 3, (2, 50, 60), 0, "ok"),
    ]
    expected = [
        (sensor_id, count, *(lag * MICROS for lag in lag_stats), *rest)
        for sensor_id, count, lag_stats, *rest in clock_skews
    ]
    check(sensors.sensor_clock_skew, expected, readings=rows)


def test_register_audit_includes_silent_and_unlisted_sensors(check):
    rows = numbered((1, 5), (1, 9, None), (7, 5), (None, 5))
    expected = [
        (1, "active", 10, 2, 1, at(5), at(9)),
        (2, "silent", 10, 0, 0, None, None),
    ]
    expected.append((7, "unlisted", None, 1, 1, at(5), at(5)))
    check(sensors.sensor_register_audit, expected, readings=rows, sensors=SENSORS[:2])


def test_peer_deviation_uses_lower_median_of_hours_with_at_least_three_sensors(check):
    rows = numbered(
        (1, 0, 20),
        (1, 1, 22),
        (2, 0, 24),
        (3, 0, 30),
        (4, 0, 31),
        (1, HOUR, 99),
        (2, HOUR, 0),
    )
    deviations = [(1, 3.0, 0, 1), (2, 0.0, 0, 0), (3, 6.0, 1, 0), (4, 7.0, 1, 0)]
    expected = [
        (sensor_id, TODAY, 10, 1, deviation, deviation, *hour_counts)
        for sensor_id, deviation, *hour_counts in deviations
    ]
    check(sensors.peer_deviation, expected, readings=rows)


def test_correlation_requires_24_shared_hours_and_is_null_for_constant_series(check):
    series = {1: [20, 22] * 12, 2: [31, 29] * 12, 3: [25] * 24, 4: range(23)}
    rows = numbered(
        *(
            (sensor_id, hour * HOUR, value)
            for sensor_id, values in series.items()
            for hour, value in enumerate(values)
        )
    )
    expected = [
        (1, 2, 10, 24, -1.0, 9.0),
        (1, 3, 10, 24, None, 4.0),
        (2, 3, 10, 24, None, 5.0),
    ]
    check(sensors.sensor_correlations, expected, readings=rows)


def test_rollup_distinguishes_null_floor_from_building_subtotal(check):
    rows = numbered((1, 0, 30), (1, 1, 42, 10), (4, 0, None), (None, 0, 36))
    levels = [
        ("floor", 10, 0, 2, 1, 36.0, 30.0, 42, 1),
        ("floor", 10, None, 1, 1, None, 50.0, None, 0),
        ("floor", None, None, 1, 0, 36.0, 50.0, 36, 0),
        ("building", 10, None, 3, 2, 36.0, 110 / 3, 42, 1),
        ("building", None, None, 1, 0, 36.0, 50.0, 36, 0),
        ("estate", None, None, 4, 2, 36.0, 40.0, 42, 1),
    ]
    check(climate.climate_rollup, [(TODAY, *level) for level in levels], readings=rows)


def test_resampling_interpolates_gaps_of_at_most_150_minutes(check):
    rows = numbered((1, 0, 99), (1, 0, 20), (1, 9_000, 30), (1, 18_001, 0))
    observed = [(1, at(0), 20.0, "observed", 0), (1, at(9_000), 30.0, "observed", 0)]
    interpolated = [
        (1, at(1_800 * step), 20.0 + 2 * step, "interpolated", 9_000 * MICROS)
        for step in range(1, 5)
    ]
    check(climate.resample_readings, observed + interpolated, readings=rows)


def test_lateness_considers_only_readings_received_in_earlier_minutes(check):
    arrivals = [(100, 100), (5, 119), (59, 120), (60, 120), (90, 120)]
    rows = numbered(*((1, seconds, 35, 50, received) for seconds, received in arrivals))
    expected = [
        (2, 1, at(59), at(100), 2, 41 * MICROS),
        (3, 1, at(60), at(100), 1, 40 * MICROS),
    ]
    check(tuning.late_readings_report, expected, readings=rows)


def test_handover_streams_each_partition_from_first_message_of_last_day(check):
    arrivals = [DAY - 1, DAY, DAY - 1]
    messages = [
        make_sensor_message(offset, 5, 40 + offset, arrival=arrival)
        for offset, arrival in enumerate(arrivals)
    ]
    messages.append(
        make_sensor_message(9, 5, 45, topic="quiet_building_sensors", arrival=5)
    )
    check(
        windows.window_alerts_handover,
        [(at(start), 2, 2, 42.0, 50.0, 1) for start in (-30, 0)],
        sensor_messages=messages,
    )
