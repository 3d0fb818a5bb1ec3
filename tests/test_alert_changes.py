"""Tests for raised, revised and withdrawn alerts, and the final state seen by a consumer of their topic."""

import json

import pytest
from airwarden.settings import TopicNames
from airwarden.sources.channels import FolderChannel
from airwarden.sources.table import Table
from airwarden.streaming.system import AlertSystem
from tests.support import (
    DEFAULT_RULES,
    at,
    make_dataframe,
    reading,
    collect_sorted_rows,
    make_sensor_message,
)

# Add a second rule with the high-temperature code, and a rule with a null code.
RULES = [
    *DEFAULT_RULES,
    ("5", None, None, "44", "46", "104", "Mind the heat"),
    ("6", None, None, "0", "99", None, None),
]
# One message per batch, all in the same two windows. The running averages are 45, 47, 47, 40, 29 and 41.
BATCHES = [
    [make_sensor_message(n, 5, temperature)]
    for n, temperature in enumerate([45, 49, 47, 19, -15, 101])
]
EXPECTED_CHANGES = [
    (0, "104", "raised", 45),
    (1, "104", "revised", 47),
    (3, "104", "withdrawn", 40),
    (4, "103", "raised", 29),
    (5, "103", "withdrawn", 41),
    (5, "104", "raised", 41),
]


@pytest.fixture
def output(spark, tmp_path):
    return FolderChannel(spark, str(tmp_path / "out"))


def test_rerun_that_withdraws_alert_matches_fresh_run_totals(spark, tmp_path):
    system = AlertSystem.in_folder(
        spark,
        str(tmp_path / "topics"),
        TopicNames.with_prefix("site"),
        str(tmp_path / "p"),
    )
    for run_index, (temperature, expected_alert_count) in enumerate([(45, 2), (25, 0)]):
        system.publish(
            make_dataframe(spark, "readings", [reading(run_index, 1, 65, temperature)])
        )
        system.alert_on_backlog(make_dataframe(spark, "alert_rules", DEFAULT_RULES))
        assert collect_sorted_rows(system.daily_totals()) == [
            (at(0).date(), run_index + 1, 1, 0, expected_alert_count)
        ]
