"""Tests that a backlog yields the same windows and alerts regardless of batch size limit, arrival order or restarts."""

import pytest

from airwarden import cli
from airwarden.functions import wire
from airwarden.plans import feeds
from airwarden.sources.channels import FolderChannel
from airwarden.sources.table import Table
from airwarden.streaming import replay
from tests.support import (
    append_topic_files,
    collect_sorted_rows,
    seconds_since_start,
    make_sensor_message,
)

# One file per batch. The last three are older than the watermark that the earlier batches would set.
OUT_OF_ORDER_BATCHES = [
    [make_sensor_message(n, seconds)]
    for n, seconds in enumerate([1_000, 1_200, 1_400, 1_600, 5, 65, 1_001])
]
# Start times of the closed windows for those batches, and of the two windows that are still open.
CLOSED = [-30, 0, 30, 60, 960, 990, 1_170, 1_200, 1_350, 1_380]
OPEN = [1_560, 1_590]


def get_alert_window_starts(spark, directory):
    published = wire.decode_window_alerts(FolderChannel(spark, str(directory)).read())
    return [
        seconds_since_start(start)
        for (start,) in collect_sorted_rows(published, "window_start")
    ]


@pytest.mark.parametrize("cap", ["--max-per-batch 1", "--max-per-batch 5", ""])
def test_cli_totals_are_independent_of_batch_limit(spark, tmp_path, capsys, cap):
    append_topic_files(tmp_path / "topic", *OUT_OF_ORDER_BATCHES)
    (tmp_path / "rules.csv").write_text("header\n4;-999;-999;40;300;104;hot, too hot\n")
    options = f"--rules {tmp_path}/rules.csv --separator ; --prefix site --captured {tmp_path}/topic {cap}"
    for command, expected_totals in [
        ("run", "|2024-01-01|7|7|0|11|"),
        ("catch-up", "|2024-01-01|11|9|13|11|"),
    ]:
        cli.main(
            f"{command} {options} --output {tmp_path}/{command} --progress {tmp_path}/{command}-progress".split()
        )
        assert expected_totals in capsys.readouterr().out.replace(" ", "")
    assert get_alert_window_starts(spark, tmp_path / "catch-up/window_alerts") == CLOSED


def test_replay_uses_channel_batch_limit_and_resumes_after_restart(spark, tmp_path):
    append_topic_files(tmp_path / "topic", *OUT_OF_ORDER_BATCHES[:5])
    settings = {
        "work": str(tmp_path / "work"),
        "cap": 2,
        "channel": FolderChannel(spark, str(tmp_path / "topic")),
    }
    feeds.topic_replay_capped(spark, str(tmp_path), **settings)
    append_topic_files(tmp_path / "topic", *OUT_OF_ORDER_BATCHES[5:])
    delivered = collect_sorted_rows(
        feeds.topic_replay_capped(spark, str(tmp_path), **settings),
        "msg_offset",
        "batch_no",
    )
    assert delivered == list(enumerate([0, 0, 1, 1, 2, 3, 3]))
    assert not (tmp_path / "work/progress/replay").exists()
