"""Batch-to-stream handover at a cutoff, tested with the fake Kafka broker and folder channels."""

import json

import pytest

from airwarden import cli
from airwarden.plans import windows
from airwarden.sources.channels import KafkaConfig, FolderChannel, KafkaChannel
from tests.stand_in_broker import create_fake_kafka_source, write_partition_log
from tests.support import (
    append_topic_files,
    at,
    make_dataframe,
    collect_sorted_rows,
    make_sensor_message,
)

TOPIC = "site_building_sensors"
# All readings fall in the same two windows. The last partition has never received a message.
PARTITIONS = [
    [make_sensor_message(n, 35, arrival=100 * n) for n in range(3)],
    [make_sensor_message(0, 36, arrival=150)],
    [],
]


@pytest.fixture
def options(spark, tmp_path):
    spark.dataSource.register(create_fake_kafka_source())
    for partition_id, messages in enumerate(PARTITIONS):
        write_partition_log(tmp_path, partition_id, messages)
    (tmp_path / "rules.csv").write_text("header\n4,-999,-999,40,300,104,too hot\n")
    return [
        "--rules",
        f"{tmp_path}/rules.csv",
        "--prefix",
        "site",
        "--progress",
        f"{tmp_path}/progress",
    ]


@pytest.fixture
def on_broker(options, tmp_path):
    return [*options, "--servers", str(tmp_path), "--connector", "StandIn"]


def test_handover_command_uses_given_offsets_and_resumes_from_checkpoint(
    on_broker, tmp_path, capsys
):
    def run_handover(offsets):
        cutoff_args = [
            "--starting-offsets",
            json.dumps({TOPIC: offsets}),
            "--partitions",
            "3",
            "--min-partitions",
            "8",
        ]
        cli.main(["handover", *on_broker, *cutoff_args])
        return capsys.readouterr().out.replace(" ", "")

    assert "|2024-01-01|2|6|2|2|" in run_handover({0: 2, 1: 1})
    write_partition_log(tmp_path, 2, [make_sensor_message(0, 37, -25)])
    assert "|2024-01-01|2|6|4|0|" in run_handover({0: 0, 1: 0})


@pytest.mark.parametrize("partitions", [3, None])
def test_timestamp_handover_covers_partitions_without_history(
    spark, options, awkward_archive, tmp_path, partitions
):
    channel = KafkaChannel(
        spark,
        KafkaConfig([str(tmp_path)]),
        [TOPIC],
        partitions=partitions,
        connector="StandIn",
    )
    result = windows.window_alerts_handover(
        spark, awkward_archive, str(tmp_path / "work"), at(100), channel
    )
    assert (
        collect_sorted_rows(result, "backfilled", "streamed", "t_avg")
        == [(1, 3, 45)] * 2
    )


def test_run_from_latest_offsets_still_counts_entire_topic(on_broker, capsys):
    cli.main(["run", *on_broker, "--starting-offsets", "latest"])
    assert "|2024-01-01|4|0|0|0|" in capsys.readouterr().out.replace(" ", "")


def test_batch_and_stream_offset_ranges_cover_all_partitions(spark):
    channel = KafkaChannel(
        spark, KafkaConfig(["a:1"]), ["a", "b"], partitions={"a": 2, "b": 1}
    )
    cutoff = {"a": {1: 7}}
    batch_options = channel.starting_at(cutoff).batch_options(cutoff)
    stream_options = channel.starting_at(cutoff).stream_options(5)
    assert (
        batch_options["startingOffsets"] == "earliest"
        and "maxOffsetsPerTrigger" not in batch_options
    )
    assert json.loads(batch_options["endingOffsets"]) == {
        "a": {"0": -1, "1": 7},
        "b": {"0": -1},
    }
    assert json.loads(stream_options["startingOffsets"]) == {
        "a": {"0": -2, "1": 7},
        "b": {"0": -2},
    }
    assert "endingOffsets" not in stream_options


@pytest.mark.parametrize(
    "reader, given, complaint",
    [
        ("reader", {"startingOffsets": "latest"}, "can't be latest"),
        (
            "reader",
            {"endingOffsets": json.dumps({TOPIC: {0: 1, 1: 1, 2: -2}})},
            "can't be earliest",
        ),
        (
            "simpleStreamReader",
            {"startingOffsets": json.dumps({TOPIC: {0: 1, 1: 1}})},
            "all partitions",
        ),
        ("simpleStreamReader", {"endingOffsets": "latest"}, "not valid in streaming"),
    ],
)
def test_fake_source_rejects_same_options_as_kafka_connector(
    options, tmp_path, reader, given, complaint
):
    source = create_fake_kafka_source()(
        {"kafka.bootstrap.servers": str(tmp_path), "subscribe": TOPIC, **given}
    )
    with pytest.raises(ValueError, match=complaint):
        getattr(source, reader)(None)


def test_handover_splits_captured_messages_at_given_offsets(options, tmp_path, capsys):
    append_topic_files(tmp_path / "captured", PARTITIONS[0])
    path_args = ["--output", f"{tmp_path}/topics", "--captured", f"{tmp_path}/captured"]
    cli.main(
        [
            "handover",
            *options,
            *path_args,
            "--starting-offsets",
            json.dumps({TOPIC: {0: 1}}),
        ]
    )
    assert "|2024-01-01|2|2|4|2|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize(
    "flag",
    [
        "--min-partitions 4",
        "--username me",
        "--starting-offsets latest",
        '--starting-offsets {"a":{"0":1}}',
    ],
)
def test_folder_channel_rejects_unsupported_flags(options, tmp_path, flag):
    with pytest.raises(SystemExit, match="a folder cannot honour"):
        cli.main(["run", *options, "--output", f"{tmp_path}/topics", *flag.split()])


@pytest.mark.parametrize(
    "flag",
    ["--starting-offsets [1]", "--max-per-batch 0", "--captured {folder}/misspelt"],
)
def test_invalid_flag_exits_before_writing_output(options, tmp_path, flag):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "run",
                *options,
                "--output",
                f"{tmp_path}/topics",
                *flag.format(folder=tmp_path).split(),
            ]
        )
    assert not any(path.is_dir() for path in tmp_path.iterdir())


def test_offset_cutoff_fails_for_messages_without_offsets(spark, tmp_path):
    channel = FolderChannel(spark, str(tmp_path))
    channel.write(make_dataframe(spark, "sensor_messages", PARTITIONS[0]))
    with pytest.raises(Exception, match="these messages have none"):
        channel.read(before={TOPIC: {0: 1}}).collect()
