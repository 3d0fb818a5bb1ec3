"""A small synthetic archive of edge-case rows. The corrupted payloads are synthetic too.

Timestamps are coarse-grained so that ties and exact boundary values are common. The data is skewed: one sensor, one
timestamp and one group of duplicates each account for a large share of the readings.
"""

import json
import random
from datetime import UTC, datetime

from tests.support import DEFAULT_RULES, START_SECONDS, at, message, reading

HOUR = 3600
DAY = 24 * HOUR
INT_MAX = 2**31 - 1


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "sensors": _sensors(),
        "readings": _make_readings(rng),
        "alert_rules": _rules(),
        "rule_changes": _make_rule_changes(rng),
        "rule_files": _make_rule_files(),
        "sensor_messages": _make_sensor_messages(rng),
        "alert_messages": _make_alert_messages(rng),
        "inspections": [
            (n, n % 9, at(4 * DAY + n), [True, False, None][n % 3]) for n in range(14)
        ],
    }


def _sensors() -> list[tuple]:
    locations = {
        1: (10, 0),
        2: (10, 1),
        3: (10, 2),
        4: (10, None),
        5: (10, 4),
        6: (20, INT_MAX),
        7: (20, 0),
        8: (None, 1),
    }
    return [
        (sensor, *location, None, None)
        for sensor, location in {**locations, 11: (30, 0), -12: (20, 0)}.items()
    ]


def _make_readings(rng: random.Random) -> list[tuple]:
    def random_temperature() -> int | None:
        return rng.choice([None, -999, 27, 30, 35, 35, 36, 38, 39, 40, 41, 41, 42, 45])

    def random_humidity() -> int | None:
        return rng.choice([None, 0, 15, 19, 19, 20, 40, 50, 60, 80, 81, 81, 85])

    rows = []
    for hour in range(60):
        for sensor in (2, 3, 4, 5, 6, 7, 8, 9, -12, None):
            if rng.random() < 0.8 and not (sensor == 3 and 20 <= hour < 26):
                values = (
                    (33, 44)
                    if sensor == 5 and hour > 20
                    else (random_temperature(), random_humidity())
                )
                if sensor == 7:
                    values = (
                        rng.choice([34, 35, 36] * 6 + [60]),
                        rng.choice([50, 51] * 9 + [70]),
                    )
                rows.append(
                    (
                        sensor,
                        hour * HOUR
                        + rng.choice([0, 0, 29.999999, 30, 1200, 1800, 3599]),
                        *values,
                    )
                )
    for start in (0, DAY - 900, 2 * DAY):
        event_time = start
        for _ in range(90):
            event_time += rng.choice([0, 0.000001, 10, 30, 30, 60, 150, 300, 600])
            rows.append((1, event_time, random_temperature(), random_humidity()))
    rows += [(1, 5 * HOUR, random_temperature(), random_humidity()) for _ in range(60)]
    rows += [
        (2, 7 * HOUR, INT_MAX, -INT_MAX - 1),
        (2, 7 * HOUR + 1, -INT_MAX - 1, INT_MAX),
        (2, None, 50, 90),
    ]
    rows += [
        (3, seconds - START_SECONDS, 41, 10) for seconds in (-45, -0.5, 0, 12, 12, 20)
    ]
    rng.shuffle(rows)

    readings = []
    for reading_id, (sensor, event_time, *values) in enumerate(rows, start=-5):
        lag = rng.choice(
            [0, 0, 1, 1, 10, 45, 70, 200, -30, 3 * HOUR, DAY, 2 * DAY]
            if sensor != 6
            else [3, 5]
        )
        readings.append(
            reading(
                reading_id,
                sensor,
                event_time,
                *values,
                received=max(event_time or 0, 0) + lag,
            )
        )
    duplicated_reading = next(
        row for row in readings if row[1] == 1 and row[3] == 45 and row[4] is not None
    )
    return readings + rng.sample(readings, 40) + [duplicated_reading] * 150


def _rules() -> list[tuple]:
    return [
        *DEFAULT_RULES,
        DEFAULT_RULES[0],
        ("5", " 45 ", "+55", "033", "37.5", "105", None),
        (" 6", "1e1", "90", "34,5", "40", "106", "unreadable bounds"),
        ("x", "55", "45", None, "40", "107", "swapped and missing bounds"),
        (None, "18", "21", "-3000000000", "-500", None, "no code"),
        (
            "99999999999",
            "79",
            "3000000000",
            "39",
            "42",
            "104",
            "shares a code \N{THERMOMETER}",
        ),
    ]


def _make_rule_changes(rng: random.Random) -> list[tuple]:
    def random_bounds(*values: int) -> list[int | None]:
        return (
            sorted(rng.choices(values, k=2))
            if rng.random() < 0.9
            else [None, values[-1]]
        )

    changes = [
        (
            change_id,
            rng.choice([10, 10, 10, 20, 40]),
            rng.choice([1, 1, 1, 1, 2, 3, 4, 5]),
            at(
                rng.choice([-DAY, 0, DAY, 2 * DAY])
                + rng.choice([0, 0, 30, 60, 61, 5 * HOUR + 30, 9 * HOUR])
            ),
            rng.random() < 0.15,
            *random_bounds(-999, 0, 19, 40, 60, 81, 500),
            *random_bounds(-999, 30, 35, 40, 45, 999),
            rng.choice(["201", "202", None]),
            rng.choice(["text", None]),
        )
        for change_id in range(160)
    ]
    return changes + changes[::7]


def _make_rule_files() -> list[tuple]:
    header = "id,humidity_min,humidity_max,temperature_min,temperature_max,code,message"
    lines = [
        '1,0,40,-999,-999,101,"dry, ""very"" dry"',
        " 2 , 60 ,+100,38.5,,W-2,  padded\\ text ",
        "3,1,2,3",
        "4,1,2,3,4,104,too,many",
        "",
        "7000000000,1,2,3,4,105,",
        "6,1e1,2,3,4,106,exponent",
        '"7","1","","3","4","107",""',
        "8,1,2,3,4,,no code",
        "#9,1,2,3,4,109,not a comment",
        ",,,,,,",
        header,
    ]
    return [
        ("plain.csv", at(30 * DAY), "\n".join([header, *lines, lines[0]]) + "\n"),
        (
            "_odd name: 100% a+b/\N{THERMOMETER}~.csv.gz",
            at(0),
            "\r\n".join([header, *lines]),
        ),
        ("header only.csv", at(0), header),
    ]


def _make_message_log(rng: random.Random, entries: list[tuple]) -> list[tuple]:
    """Build a partitioned message log with offset gaps, retries and duplicates."""
    offsets, rows = {}, []
    for topic, key, value, sent_at in entries:
        partition = rng.choice([0, 0, 1])
        for _ in range(rng.choice([1, 1, 1, 2])):
            offset = offsets.get((topic, partition), 2**40 * partition) + rng.choice(
                [1, 1, 1, 1, 2, 9]
            )
            offsets[topic, partition] = offset
            rows.append(message(offset, value, key, topic, partition, sent_at))
    return rows + rng.sample(rows, 15) + [rows[3]] * 50


def _make_sensor_messages(rng: random.Random) -> list[tuple]:
    malformed_payloads = [
        None,
        b"",
        b"\xff\xfe",
        b"null",
        b"[1]",
        b"{}",
        b'{"id": 1,',
        b"ERR",
        b'{"note": "\xc3"}',
    ]
    keys = [
        None,
        b'"a"',
        b"a",
        b'"b\\u00e9\\n"',
        b'"open',
        b"",
        *(f'"k{number}"'.encode() for number in range(40)),
    ]
    topics = [
        "north_building_sensors",
        "north_building_sensors",
        "North_building_sensors",
        "_s\xfcd/\u6e29 a=%*",
    ]
    entries = []
    for step in range(260):
        event_time = START_SECONDS + step * 7.5
        fields = {
            rng.choice(["id", "id", "sensor_id", "Id"]): rng.choice(
                [1, 1, 1, 2, 3, "S-1", 2**63, 4.0]
            ),
            "timestamp": rng.choice(
                [event_time] * 6
                + [
                    str(event_time),
                    f"{event_time:e}",
                    "soon",
                    None,
                    -1,
                    event_time * 1000,
                    0,
                    True,
                ]
            ),
            "temperature": rng.choice(
                [25, 35, 40, 41, 45, 40.5, 41.0, "41", None, 2**31, {"c": 41}]
            ),
            "humidity": rng.choice([10, 19, 20, 50, 80, 81, 80.5, None, [90], True]),
        }
        value = (
            rng.choice(malformed_payloads)
            if rng.random() < 0.1
            else json.dumps(fields, indent=rng.choice([None, 1]))
        )
        topic = rng.choice(topics)
        entries.append((topic, rng.choice(keys), value, step * 20))
    return _make_message_log(rng, entries + entries[:20])


def _make_alert_messages(rng: random.Random) -> list[tuple]:
    entries = []
    for step in range(240):
        sent_at = DAY - 1200 + step * 10
        tenant = rng.choice(["a", "a", "a_b"])
        key = rng.choice([None, b"k", b"k", b"l", b'"k"'])
        alert_type = rng.choice(["temperature", "temperature", "humidity", "window"])
        if alert_type == "window":
            start = rng.choice(
                [
                    "2024-01-01T00:00:00.000Z",
                    "2024-01-01T02:00:00+02:00",
                    "2024-01-01T00:00:30",
                ]
            )
            fields = {
                "window": rng.choice(
                    [{"start": start, "end": "2024-01-01T00:01:00Z"}] * 6
                    + ["none", None]
                ),
                "t_avg": rng.choice([41, 41.5, "41", None]),
                "code": rng.choice(["101", "101", "0101", 101]),
                "message": rng.choice(["text", 5, None]),
            }
        else:
            fields = {
                "timestamp": rng.choice([100, 100.5, 161, 200, "100", None]),
                "incident_timestamp": rng.choice([40, 40.25, 300, None, "40"]),
                alert_type: rng.choice([41, 90, 90, 41.5, None]),
            }
        entries.append(
            (
                f"{tenant}_{alert_type}_alert",
                key,
                json.dumps(fields) if step % 17 else b"\xff",
                sent_at,
            )
        )
    rows = _make_message_log(rng, entries)
    missing_timestamp = datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC)
    for metric in ("temperature", "humidity"):
        rows.append(
            (
                b"k",
                json.dumps({metric: 90}).encode(),
                f"z_{metric}_alert",
                0,
                0,
                missing_timestamp,
                0,
            )
        )
    return rows
