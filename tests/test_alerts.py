"""Window alerts and threshold breaches, checked against hand-computed results."""

import json
from collections import Counter

import pytest

from airwarden import alerts
from airwarden.settings import Windowing
from tests.support import (
    DEFAULT_RULES,
    START_SECONDS,
    at,
    make_dataframe,
    message,
    collect_sorted_rows,
)

# (seconds, temperature, humidity, expected window alert codes, expected breaches). No two readings share a window.
CASES = [
    (5, 35, 50, [], []),
    (125, 30, 40, [], []),
    (245, 40, 60, [], []),
    (365, 29, 20, ["101", "103"], []),
    (485, 41, 80, ["102", "104"], ["temperature"]),
    (605, 35, 0, [], ["humidity"]),
    (725, 35, 100, [], ["humidity"]),
    (845, None, 81, ["102"], ["humidity"]),
    (965, 45, 19, ["101", "104"], ["humidity", "temperature"]),
    (1085, -999, 50, [], []),
]


def make_messages_df(spark, readings):
    payloads = (
        {"timestamp": START_SECONDS + seconds, "temperature": t, "humidity": h}
        for seconds, t, h, *_ in readings
    )
    return make_dataframe(
        spark,
        "sensor_messages",
        [message(n, json.dumps(payload)) for n, payload in enumerate(payloads)],
    )


def test_rule_bounds_are_exclusive(spark):
    result = alerts.window_alerts(
        make_messages_df(spark, CASES),
        make_dataframe(spark, "alert_rules", DEFAULT_RULES),
    )
    expected = [
        (at(seconds - 5 - slide_offset), code)
        for seconds, _, _, codes, _ in CASES
        for slide_offset in (0, 30)
        for code in codes
    ]
    assert collect_sorted_rows(result, "window_start", "code") == sorted(expected)


def test_values_equal_to_threshold_are_not_breaches(spark):
    expected = [
        (offset, metric) for offset, case in enumerate(CASES) for metric in case[4]
    ]
    assert (
        collect_sorted_rows(
            alerts.find_threshold_breaches(make_messages_df(spark, CASES)),
            "msg_offset",
            "metric",
        )
        == expected
    )


def test_window_includes_start_and_excludes_end(spark):
    messages = make_messages_df(spark, [(29.9, 45, 19), (30, 25, 85)])
    result = alerts.window_alerts(
        messages, make_dataframe(spark, "alert_rules", DEFAULT_RULES)
    )
    assert collect_sorted_rows(result, "window_start", "code", "t_avg", "h_avg") == [
        (at(-30), "101", 45, 19),
        (at(-30), "104", 45, 19),
        (at(30), "102", 25, 85),
        (at(30), "103", 25, 85),
    ]


def test_rule_matching_both_metrics_fires_twice(spark):
    rules = make_dataframe(
        spark, "alert_rules", [("5", "45", "55", "33", "37", "105", "both")]
    )
    actual = collect_sorted_rows(
        alerts.window_alerts(make_messages_df(spark, CASES[:1]), rules)
    )
    assert list(Counter(actual).values()) == [2, 2]


def test_custom_window_size_and_slide(spark):
    messages = make_messages_df(spark, [(100, 45, 50)])
    rules = make_dataframe(spark, "alert_rules", DEFAULT_RULES)
    result = alerts.window_alerts(messages, rules, Windowing(size=100, slide=40))
    assert collect_sorted_rows(result, "window_start", "window_end") == [
        (at(40), at(140)),
        (at(80), at(180)),
    ]


@pytest.mark.parametrize("shape", [(60, 0, 10), (30, 60, 10), (60, 30, -1)])
def test_rejects_invalid_window_settings(shape):
    with pytest.raises(ValueError):
        Windowing(*shape)
