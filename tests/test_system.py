"""Broker configuration, the Kafka channel and the CLI. All credentials here are dummy test values."""

import pytest
from pyspark.sql import functions as F

from airwarden import alerts, cli
from airwarden.functions import wire
from airwarden.plans import alerting
from airwarden.plans.catalog import get_sql_definition
from airwarden.settings import TopicNames
from airwarden.sources.channels import KafkaConfig
from airwarden.streaming.jobs import catch_up
from airwarden.streaming.system import AlertSystem
from tests.stand_in_broker import (
    read_sent_messages,
    create_fake_kafka_source,
    write_partition_log,
)
from tests.support import (
    DEFAULT_RULES,
    START_SECONDS,
    assert_matches_sql,
    make_dataframe,
    reading,
    make_sensor_message,
    write_archive,
)

BROKER = KafkaConfig(
    ["one:9092", "two:9092"], "SASL_SSL", "PLAIN", "someone", 'pass"wo\\rd'
)


def test_password_is_escaped_and_omitted_from_repr(spark):
    assert BROKER.options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": (
            "org.apache.kafka.common.security.plain.PlainLoginModule required "
            'username="someone" password="pass\\"wo\\\\rd";'
        ),
    }
    assert "pass" not in repr(
        AlertSystem.on_broker(spark, BROKER, TopicNames.with_prefix("site"), "progress")
    )


def test_scram_unauthenticated_and_invalid_auth_configs():
    scram_config = KafkaConfig(["a"], "SASL_SSL", "SCRAM-SHA-512", "u", "p")
    assert "ScramLoginModule" in scram_config.options()["kafka.sasl.jaas.config"]
    assert "kafka.sasl.jaas.config" not in KafkaConfig(["a"]).options()
    for invalid_config in (
        KafkaConfig(["a"], "SASL_SSL"),
        KafkaConfig(["a"], "SASL_SSL", "GSSAPI", "u", "p"),
    ):
        with pytest.raises(ValueError):
            invalid_config.options()


def test_system_subscribes_to_prefixed_topics_from_earliest_offset(spark):
    system = AlertSystem.on_broker(
        spark, BROKER, TopicNames.with_prefix("site"), "progress"
    )
    assert system.topics == TopicNames(
        "site_building_sensors",
        "site_temperature_alert",
        "site_humidity_alert",
        "site_window_alert",
    )
    expected_options = {
        "subscribe": "site_building_sensors",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5",
    }
    assert system.readings.stream_options(max_per_batch=5) == {
        **BROKER.options(),
        **expected_options,
    }


@pytest.fixture
def on_stand_in(spark, tmp_path):
    """Return an AlertSystem on a fake broker seeded with a high-temperature reading followed by a normal one."""
    spark.dataSource.register(create_fake_kafka_source())
    write_partition_log(
        tmp_path, 0, [make_sensor_message(0, 5, 45), make_sensor_message(1, 45, 35)]
    )
    kafka_config = KafkaConfig([str(tmp_path)])
    topics = TopicNames.with_prefix("site")
    return AlertSystem.on_broker(
        spark, kafka_config, topics, str(tmp_path / "progress"), connector="StandIn"
    )


def test_batch_read_and_write_use_connector_schema(on_stand_in, tmp_path):
    on_stand_in.threshold_alerts.write(
        alerts.threshold_alerts(on_stand_in.readings.read())
    )
    ((topic, key, value),) = read_sent_messages(tmp_path)
    assert (topic, key, value["temperature"]) == ("site_temperature_alert", '"key"', 45)


def test_both_live_jobs_use_connector_and_respect_batch_limit(
    spark, on_stand_in, tmp_path
):
    queries = on_stand_in.start_alerting(
        make_dataframe(spark, "alert_rules", DEFAULT_RULES),
        "100 milliseconds",
        max_per_batch=1,
    )
    catch_up(*queries)
    (threshold_topic, _, threshold_alert), (window_topic, _, window_alert) = (
        read_sent_messages(tmp_path)
    )
    assert (threshold_topic, threshold_alert["incident_timestamp"]) == (
        "site_temperature_alert",
        START_SECONDS + 5,
    )
    assert (window_topic, window_alert["window"]["end"]) == (
        "site_window_alert",
        "2024-01-01T00:00:30.000Z",
    )
    assert max(progress.numInputRows for progress in queries[0].recentProgress) == 1
    assert (
        max(
            row.reading_count
            for row in on_stand_in.guard("live").counts.read().collect()
        )
        == 1
    )


def test_cli_run_is_idempotent(spark, tmp_path, capsys):
    archive_dir = write_archive(
        tmp_path / "archive",
        {"readings": [reading(1, 1, 35, 45, 10), reading(2, 1, 500)]},
    )
    (tmp_path / "rules.csv").write_text("header\n4,-999,-999,40,300,104,too hot\n")
    command = f"""run --input {archive_dir}/readings.parquet --rules {tmp_path}/rules.csv --prefix site
        --output {tmp_path}/topics --progress {tmp_path}/progress"""
    for _ in range(2):
        cli.main(command.split())
        assert "|2024-01-01|2|1|1|2|" in capsys.readouterr().out.replace(" ", "")
    assert {
        path.name.removeprefix("sent_to=")
        for path in tmp_path.glob("topics/*/sent_to=*")
    } == set(vars(TopicNames.with_prefix("site")).values())


def test_live_jobs_publish_same_alerts_as_standalone_jobs(spark, awkward_archive):
    messages_df = alerting.live_broker_alerting(spark, awkward_archive)
    is_window_alert = F.col("topic") == "archive_window_alert"
    window_alerts_df = wire.decode_window_alerts(messages_df.where(is_window_alert))
    assert_matches_sql(
        window_alerts_df,
        awkward_archive,
        get_sql_definition(alerting.window_alerts_publish),
    )
    threshold_alerts_df = wire.decode_threshold_alerts(messages_df).withColumnRenamed(
        "topic", "alert_topic"
    )
    assert_matches_sql(
        threshold_alerts_df,
        awkward_archive,
        get_sql_definition(alerting.threshold_alerts_route),
    )


def test_cli_rules_list_and_query_commands(spark, awkward_archive, tmp_path, capsys):
    cli.main(
        [
            "rules",
            "--rules",
            f"{awkward_archive}/alert_rules.parquet",
            "--probe",
            "50",
            "20",
        ]
    )
    assert "It's too cold" in capsys.readouterr().out
    cli.main(["list"])
    assert "window_alerts_stream: The main job" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "rules_preview",
            "--data",
            awkward_archive,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10
