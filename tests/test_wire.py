"""Tests for wire format encoding and decoding. All payloads are synthetic, including the corrupted ones."""

import itertools
import json
import random
import uuid
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from airwarden import alerts
from airwarden.functions import wire
from airwarden.settings import Limits
from tests.support import (
    DEFAULT_RULES,
    START_SECONDS,
    at,
    make_dataframe,
    message,
    collect_sorted_rows,
)

NOW = START_SECONDS + 5
PARSED_NULL_FIELDS = (True, None, None, None, None)
PARSED_NON_OBJECT = (False, None, None, None, None)

# Pairs of payload and expected (is_object, sensor_id, event_ts, temperature, humidity).
PAYLOAD_CASES = [
    (
        f'{{"id": 7, "timestamp": {NOW}.9, "temperature": 41, "humidity": 50}}',
        (True, 7, at(5), 41, 50),
    ),
    (
        f'{{"sensor_id": 7, "timestamp": "{NOW}", "humidity": 50, "x": 1}}',
        (True, 7, at(5), None, 50),
    ),
    (
        '{"id": "S-7", "sensor_id": 8, "timestamp": "1.704067205e9"}',
        (True, 8, at(5), None, None),
    ),
    (
        '{"id": 9223372036854775807, "sensor_id": 8}',
        (True, 2**63 - 1, None, None, None),
    ),
    (
        f'{{"id": {2**63}, "temperature": {2**31}, "humidity": -{2**31}}}',
        (True, None, None, None, -(2**31)),
    ),
    ('{"temperature": 40.5, "humidity": 41.0}', PARSED_NULL_FIELDS),
    ('{"temperature": "41", "humidity": 4e1}', PARSED_NULL_FIELDS),
    ('{"temperature": {"humidity": 1}, "humidity": 50}', (True, None, None, None, 50)),
    (
        '{"temperature": true, "Humidity": 50, "diag": {"humidity": 1, "humidity": 2}}',
        PARSED_NULL_FIELDS,
    ),
    (
        '{"temperature": 41, "temperature": "x", "humidity": "x", "humidity": 50}',
        (True, None, None, None, 50),
    ),
    ('{"temper\\u0061ture": 41}', (True, None, None, 41, None)),
    (f'{{"timestamp": {NOW}000, "temperature": 41}}', (True, None, None, 41, None)),
    ('{"timestamp": 0}', (True, None, datetime(1970, 1, 1, tzinfo=UTC), None, None)),
    (
        '{"timestamp": 253402300799.5}',
        (True, None, datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC), None, None),
    ),
    *(
        (f'{{"timestamp": {invalid}}}', PARSED_NULL_FIELDS)
        for invalid in ("-0.5", "1e999", "true", "[5]")
    ),
    *(
        (f'{{"timestamp": "{invalid}"}}', PARSED_NULL_FIELDS)
        for invalid in ("soon", " 5", "5\\n", "5d", "5.", "NaN")
    ),
    (
        f' \n{{"note": "{"x" * 200_000}", "temperature": 41}}\r\n',
        (True, None, None, 41, None),
    ),
    *(
        (invalid, PARSED_NON_OBJECT)
        for invalid in (
            None,
            "",
            "null",
            "7",
            "not json",
            '[{"humidity": 9}]',
            '{"humidity": 9',
        )
    ),
    *(
        (f'{{"temperature": 41}}{suffix}', PARSED_NON_OBJECT)
        for suffix in (" x", "]", "{}", ",{}", ",{}]")
    ),
    *(
        (invalid, PARSED_NON_OBJECT)
        for invalid in (
            "{'temperature': 41}",
            '{"temperature": NaN}',
            '{"temperature": 41,}',
        )
    ),
    (b'{"temperature": 41, "note": "\xc3"}', PARSED_NON_OBJECT),
]


def test_invalid_field_does_not_affect_other_fields(spark):
    messages_df = make_dataframe(
        spark,
        "sensor_messages",
        [message(n, payload) for n, (payload, _) in enumerate(PAYLOAD_CASES)],
    )
    fields = ("sensor_id", "event_ts", "temperature", "humidity")
    decoded_rows = collect_sorted_rows(
        wire.decode_readings(messages_df, *fields), "msg_offset", "is_object", *fields
    )
    assert decoded_rows == [
        (offset, *expected) for offset, (_, expected) in enumerate(PAYLOAD_CASES)
    ]


def parse_with_python(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    def int32_or_none(value):
        return value if type(value) is int and -(2**31) <= value < 2**31 else None

    try:
        fields = json.loads(payload.decode(), parse_constant=reject_constant)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return False, None, None
    return (
        True,
        int32_or_none(fields.get("temperature")),
        int32_or_none(fields.get("humidity")),
    )


def test_decoding_fuzzed_payloads_matches_strict_python_parser(spark):
    rng, payloads = random.Random(5), []
    valid_payloads = [
        b'{"id": 7, "timestamp": "1.5e9", "temperature": 41, "humidity": -50}',
        b'{"temperature":{"a":[1,"b"]},"id":"a\\"\\u00e9,","humidity":20,"x":[{"y":"}"}],"temperature":3}',
    ]
    for _ in range(40_000):
        mutated = bytearray(rng.choice(valid_payloads))
        for _ in range(rng.choice([1, 1, 2, 3])):
            position = rng.randrange(len(mutated))
            noise = rng.choices(b'"\\{}[],:.e-01 \t\0\xc3', k=rng.randrange(3))
            mutated[position : position + rng.randrange(3)] = noise
        payloads.append(bytes(mutated))
    messages_df = make_dataframe(
        spark,
        "sensor_messages",
        [message(n, payload) for n, payload in enumerate(payloads)],
    )
    decoded_df = wire.decode_readings(messages_df, "temperature", "humidity")
    rows = collect_sorted_rows(
        decoded_df, "msg_offset", "is_object", "temperature", "humidity"
    )
    assert [
        (payloads[row[0]], row)
        for row in rows
        if row[1:] != parse_with_python(payloads[row[0]])
    ] == []


@pytest.mark.parametrize("fractional", [False, True])
def test_standard_layout_fast_path_matches_json_parser(spark, fractional):
    sensor_ids = ["0", "7", "07", "-7", "9" * 18, "9" * 19]
    timestamps = [
        "0",
        "5",
        "5.",
        f"{NOW}.250",
        f"{NOW}.0000005",
        f"{NOW}.999999999",
        "9" * 12 + ".9999999",
        f"{NOW}000",
    ]
    temperatures = ["0", "-0", "41", "-999", "041", "40.5", "9" * 9, "9" * 10]
    payloads = [
        f'{{"id":{space}{sensor_id},{space}"timestamp":{space}{ts},{space}"temperature":{space}{value},{space}"humidity":{space}-1}}'
        for space, sensor_id, ts, value in itertools.product(
            ["", " "], sensor_ids, timestamps, temperatures
        )
    ]
    payloads += sorted(
        {"{" + payload.partition(",")[2].lstrip() for payload in payloads}
    )

    def decode_with_prefix(prefix):
        messages_df = make_dataframe(
            spark,
            "sensor_messages",
            [message(n, prefix + text) for n, text in enumerate(payloads)],
        )
        fields = ("sensor_id", "epoch_seconds", "exact_ts", "temperature", "humidity")
        readings_df = wire.decode_readings(messages_df, *fields, fractional=fractional)
        return collect_sorted_rows(
            readings_df.withColumn("exact_ts", F.unix_micros("exact_ts")),
            "msg_offset",
            "is_object",
            *fields,
        )

    # A leading space is insignificant in JSON but bypasses the fast path for the standard layout.
    assert decode_with_prefix("") == decode_with_prefix(" ")


def test_filters_do_not_reparse_payload(spark):
    messages_df = make_dataframe(
        spark, "sensor_messages", [message(0, "{}")]
    ).repartition(1)
    plan = (
        alerts.threshold_alerts(messages_df)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("parseJson") == 1


def test_key_is_unquoted_only_if_valid_json_string(spark):
    key_cases = {
        b'"Ab-1"': "Ab-1",
        b"Ab-1": "Ab-1",
        b'""': "",
        b'"a\\"b\\u00e9\\\\"': 'a"b\xe9\\',
        b'"a" "b"': '"a" "b"',
        b'"a\\q"': '"a\\q"',
        b'"' + b"\\n" * 20_000 + b'"': "\n" * 20_000,
        b"17": "17",
        b"\xff": None,
        None: None,
    }
    messages_df = make_dataframe(
        spark,
        "sensor_messages",
        [message(n, None, key) for n, key in enumerate(key_cases)],
    )
    decoded_rows = collect_sorted_rows(
        wire.decode_envelopes(messages_df), "msg_offset", "key_text", "key_json"
    )
    assert [text for _, text, _ in decoded_rows] == list(key_cases.values())
    assert [encoded and json.loads(encoded) for _, _, encoded in decoded_rows] == list(
        key_cases.values()
    )


def test_encoded_readings_round_trip_exactly(spark):
    timestamps = [
        at(0.000001),
        None,
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(9999, 1, 1, 0, 0, 0, 1, UTC),
    ]
    rows = [
        (n, [2**63 - 1, None][n % 2], ts, [None, -999][n % 2], 50, at(0))
        for n, ts in enumerate(timestamps)
    ]
    readings_df = make_dataframe(spark, "readings", rows * 2)
    messages_df = wire.encode_readings(readings_df, "site_building_sensors")
    decoded_df = wire.decode_readings(
        messages_df, "sensor_id", "exact_ts", "temperature", "humidity"
    )
    assert collect_sorted_rows(
        decoded_df, "sensor_id", "exact_ts", "temperature", "humidity"
    ) == collect_sorted_rows(
        readings_df, "sensor_id", "event_ts", "temperature", "humidity"
    )
    message_rows = collect_sorted_rows(
        wire.decode_as_text(messages_df), "msg_key", "msg_value"
    )
    assert len({uuid.UUID(json.loads(key)) for key, _ in message_rows}) == len(rows) * 2
    assert f'{{"id":{2**63 - 1},"timestamp":{START_SECONDS}.000001,"humidity":50}}' in {
        value for _, value in message_rows
    }


def test_threshold_alerts_use_custom_limits_and_clock(spark):
    payloads = [
        '{"timestamp": 1e15, "temperature": 31, "humidity": 50}',
        '{"temperature": 30, "humidity": 44}',
    ]
    messages_df = make_dataframe(
        spark,
        "sensor_messages",
        [message(n, payload) for n, payload in enumerate(payloads)],
    )
    alerts_df = alerts.threshold_alerts(
        messages_df, Limits(hot=30, dry=45, wet=55), clock=F.lit(at(0.5))
    )
    common_fields = {"timestamp": START_SECONDS + 0.5}
    assert [
        (topic, key, json.loads(value))
        for topic, key, value in collect_sorted_rows(alerts_df)
    ] == [
        (
            "site_humidity_alert",
            b'"key"',
            {**common_fields, "incident_timestamp": None, "humidity": 44},
        ),
        (
            "site_temperature_alert",
            b'"key"',
            {**common_fields, "incident_timestamp": 1e15, "temperature": 31},
        ),
    ]


def test_window_alert_messages_preserve_field_order_and_omit_nulls(spark):
    messages_df = make_dataframe(
        spark,
        "sensor_messages",
        [message(0, f'{{"timestamp": {NOW}, "temperature": 41}}')],
    )
    alerts_df = alerts.window_alerts(
        messages_df,
        make_dataframe(spark, "alert_rules", DEFAULT_RULES),
        run_time=at(90),
    )
    message_rows = collect_sorted_rows(
        wire.decode_as_text(wire.encode_window_alerts(alerts_df, "out")),
        "msg_value",
        "msg_key",
    )
    assert message_rows[1][0] == (
        '{"window":{"start":"2024-01-01T00:00:00.000Z","end":"2024-01-01T00:01:00.000Z"},"t_avg":41.0,'
        '"code":"104","message":"It\'s too hot","timestamp":"2024-01-01 00:01:30.000000"}'
    )
    assert len({uuid.UUID(key) for _, key in message_rows}) == 2


def test_window_timestamps_require_time_zone(spark):
    timestamp_cases = {
        "2024-01-01T00:00:30Z": at(30),
        "2024-01-01T02:00:30.000+02:00": at(30),
        "2023-12-31T23:01-0100": at(60),
        "2024-01-01T00:00:30": None,
        "2024-02-30T00:00:30Z": None,
    }
    payloads = [json.dumps({"window": {"start": text}}) for text in timestamp_cases]
    messages_df = make_dataframe(
        spark,
        "alert_messages",
        [message(n, payload) for n, payload in enumerate(payloads)],
    )
    assert collect_sorted_rows(
        wire.decode_window_alerts(messages_df), "msg_offset", "window_start"
    ) == list(enumerate(timestamp_cases.values()))
