"""Persisted tables: atomic commits, idempotent loads, quarantining and independence from batch boundaries."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from airwarden.operators.windows import compute_window_means
from airwarden.plans import climate, feeds
from airwarden.plans.catalog import get_sql_definition
from airwarden.settings import Windowing
from airwarden.sources import rule_files
from airwarden.sources.archive import Archive
from airwarden.sources.batches import Journal
from airwarden.sources.channels import FolderChannel
from airwarden.sources.table import Table
from airwarden.tables.alert_feeds import LatestWindowAlerts, ThresholdAlertLog
from airwarden.tables.messages import DeduplicatedMessages, IngestedReadings
from airwarden.tables.readings import CorrectedReadings, HourlySummaries
from airwarden.tables.retention import RetainedReadings
from airwarden.tables.rules import LoadedRules
from airwarden.tables.window_alerts import AlertHistory, CurrentAlerts
from tests.support import (
    DAY,
    DEFAULT_RULES,
    START_SECONDS,
    append_archive_files,
    append_topic_files,
    assert_matches_sql,
    at,
    make_dataframe,
    message,
    reading,
    collect_sorted_rows,
    fail_after,
)

SCHEMA = "number int, day date"


def make_numbers_df(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def test_replace_overwrites_only_given_partitions_and_loads_are_idempotent(
    spark, tmp_path
):
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    table = Table(spark, str(tmp_path), SCHEMA, partition_by="day")
    assert table.read().collect() == []
    table.append(
        make_numbers_df(spark, (1, first_day), (2, second_day), (3, None)), load=0
    )
    snapshot_df = table.read()
    table.replace(
        make_numbers_df(spark, (4, first_day)),
        load="fix",
        partitions=["2024-01-01", None],
    )

    reopened = Table(spark, str(tmp_path), SCHEMA, partition_by="day")
    reopened.append(make_numbers_df(spark, (5, first_day)), load=0)
    assert collect_sorted_rows(reopened.read()) == [(2, second_day), (4, first_day)]
    assert collect_sorted_rows(snapshot_df) == [
        (1, first_day),
        (2, second_day),
        (3, None),
    ]
    assert len(reopened.retired_folders()) == 2


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.replace(make_numbers_df(spark, (1, None)), load=0)
    failing_df = make_numbers_df(spark, (2, None), (3, None)).where(
        F.assert_true(F.col("number") == 2).isNull()
    )
    with pytest.raises(Exception, match="not true"):
        table.replace(failing_df, load=1)
    assert collect_sorted_rows(Table(spark, str(tmp_path), SCHEMA).read()) == [
        (1, None)
    ]
    table.replace(make_numbers_df(spark, (2, None)), load=1)
    assert collect_sorted_rows(table.read()) == [(2, None)]


@pytest.mark.parametrize(
    ("kind", "source", "query"),
    [
        (IngestedReadings, "sensor_messages", feeds.readings_ingest),
        (ThresholdAlertLog, "alert_messages", feeds.threshold_alerts_ingest),
        (LatestWindowAlerts, "alert_messages", feeds.window_alerts_latest),
    ],
)
def test_ingestion_handles_out_of_order_and_duplicate_messages(
    spark, tmp_path, awkward_archive, kind, source, query
):
    messages_df = Archive(spark, awkward_archive).read(source)
    bucket = F.pmod("msg_offset", F.lit(3))
    for load_id, condition in [
        (0, bucket == 2),
        (1, bucket != 0),
        (1, bucket != 0),
        (2, bucket != 1),
    ]:
        kind(spark, str(tmp_path)).apply(messages_df.where(condition), load_id)
    assert_matches_sql(
        kind(spark, str(tmp_path)).read(), awkward_archive, get_sql_definition(query)
    )


def test_every_distinct_message_is_stored_or_quarantined(
    spark, tmp_path, awkward_archive
):
    messages_df = Archive(spark, awkward_archive).read("sensor_messages")
    ingested = IngestedReadings(spark, str(tmp_path))
    ingested.apply(messages_df, 0)
    key_cols = ("topic", "partition_id", "msg_offset")
    quarantined_df = ingested.quarantine.read()
    processed_keys = collect_sorted_rows(
        ingested.read(), *key_cols
    ) + collect_sorted_rows(quarantined_df, *key_cols)
    assert sorted(processed_keys) == collect_sorted_rows(
        messages_df.distinct(), *key_cols
    )
    assert set(collect_sorted_rows(quarantined_df, *key_cols, "msg_value")) <= set(
        collect_sorted_rows(messages_df, *key_cols, "msg_value")
    )
    assert set(collect_sorted_rows(quarantined_df, "reason")) == {
        ("not a JSON object",),
        ("no event time",),
        ("no measure",),
    }


def test_deduplication_is_idempotent(spark, tmp_path, awkward_archive):
    first_pass_df = feeds.message_dedup_stream(spark, awkward_archive, str(tmp_path))
    second_pass_df = feeds.message_dedup_stream(
        spark, awkward_archive, channel=FolderChannel(spark, str(tmp_path / "messages"))
    )
    assert collect_sorted_rows(second_pass_df) == collect_sorted_rows(first_pass_df)


def test_deduplication_looks_up_only_batch_fingerprints_and_recovers_from_failure(
    spark, tmp_path
):
    history = [message(0, "{}", partition=partition_id) for partition_id in range(500)]
    append_topic_files(
        tmp_path / "topic",
        history,
        [message(0, "{}"), message(1, "{}"), message(2, "[]")],
    )
    deduplicated = DeduplicatedMessages(spark, str(tmp_path / "kept"))
    job = deduplicated.job(
        FolderChannel(spark, str(tmp_path / "topic")).stream(1),
        str(tmp_path / "progress"),
    )
    with fail_after(Journal, "append"), pytest.raises(StreamingQueryException):
        job.drain()
    (state,) = job.drain().lastProgress.stateOperators
    assert (state.numRowsUpdated, state.numRowsTotal, deduplicated.read().count()) == (
        2,
        501,
        501,
    )
    assert collect_sorted_rows(
        deduplicated.read().where("partition_id = 0"), "msg_offset"
    ) == [(0,), (2,)]


def test_alert_lookup_reads_only_date_partitions_containing_its_key(spark, tmp_path):
    def make_alert(offset, key, day):
        return message(
            offset,
            f'{{"timestamp": {day}, "humidity": 90}}',
            key,
            "site_humidity_alert",
            sent=day * DAY,
        )

    def ingest(*alerts):
        append_topic_files(tmp_path / "alert_messages.parquet", alerts)
        return feeds.threshold_alerts_ingest(
            spark, str(tmp_path), str(tmp_path / "work")
        )

    ingest(make_alert(0, b"a", 0), make_alert(1, b"b", 1))
    # Corrupt an unrelated partition for one run, so that reading it would fail.
    (unrelated_file,) = tmp_path.glob("work/alerts/sent_date=2024-01-02/*/*.parquet")
    original_bytes = unrelated_file.read_bytes()
    unrelated_file.write_text("not Parquet")
    ingest(make_alert(2, b"a", 2), make_alert(3, b"c", 2))
    unrelated_file.write_bytes(original_bytes)
    assert collect_sorted_rows(ingest(), "msg_offset", "deliveries") == [
        (0, 2),
        (1, 1),
        (3, 1),
    ]


def stop(*arguments):
    raise InterruptedError


def test_interrupted_redrive_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    # Synthetic payloads, each malformed in a way that strict ingestion rejects.
    payloads = [
        f'{{"id": 1, "timestamp": {START_SECONDS + 7}000, "temperature": 30}}',
        '{"humidity": "50.5"}',
        "{",
    ]
    ingested = IngestedReadings(spark, str(tmp_path))
    ingested.apply(
        make_dataframe(
            spark,
            "sensor_messages",
            [
                message(offset, payload, sent=9)
                for offset, payload in enumerate(payloads)
            ],
        ),
        0,
    )
    monkeypatch.setattr(ingested.quarantine, "replace", stop)
    with pytest.raises(InterruptedError):
        ingested.redrive()
    resumed = IngestedReadings(spark, str(tmp_path))
    resumed.redrive()
    assert collect_sorted_rows(
        resumed.table.read(),
        "msg_offset",
        "event_ts",
        "time_source",
        "temperature",
        "humidity",
    ) == [
        (0, at(7), "milliseconds", 30, None),
        (1, at(9), "broker", None, 50.5),
    ]
    assert collect_sorted_rows(resumed.quarantine.read(), "msg_offset", "reason") == [
        (2, "not a JSON object")
    ]


def test_retention_purges_expired_readings_and_merges_late_readings_into_summary_once(
    spark, tmp_path, monkeypatch
):
    retained = RetainedReadings(spark, str(tmp_path))
    retained.apply(
        make_dataframe(spark, "readings", [reading(1, 1, 0, 30), reading(2, 1, 5, 45)]),
        0,
    )
    retained.apply(make_dataframe(spark, "readings", [reading(3, 1, 2 * DAY)]), 1)
    stored_ids = {
        reading_id
        for path in tmp_path.glob("readings/*/*/*.parquet")
        for reading_id in pq.read_table(path)[0].to_pylist()
    }
    assert stored_ids == {2, 3, None}

    late_df = make_dataframe(
        spark, "readings", [reading(4, 1, 9, 34, received=3 * DAY)]
    )
    unaffected_partitions = ["2024-01-03"]
    original_files = retained.table.read(unaffected_partitions).inputFiles()
    monkeypatch.setattr(retained._horizon, "replace", stop)
    with pytest.raises(InterruptedError):
        retained.apply(late_df, 2)
    resumed = RetainedReadings(spark, str(tmp_path))
    resumed.apply(late_df, 2)
    assert resumed.table.read(unaffected_partitions).inputFiles() == original_files
    assert collect_sorted_rows(
        resumed.read(), "tier", "reading_id", "reading_count", "t_avg"
    ) == [
        ("raw", 2, 1, 45),
        ("raw", 3, 1, 35),
        ("summary", None, 2, 32),
    ]


def test_every_rule_line_is_loaded_or_quarantined(spark, tmp_path):
    lines = [
        "1,0,40,,,101,fine",
        "2,0,40",
        "x,0,40,,,101,bad id",
        "4,0,40,,,,no code",
        "5,0,n/a,,,101,bad bound",
    ]
    (tmp_path / "my rules.csv").write_text("\n".join(["header", *lines]))
    loaded_rules = LoadedRules(spark, str(tmp_path / "tables"))
    loaded_rules.apply(
        rule_files.read_rule_lines(spark, str(tmp_path / "my rules.csv")), 0
    )
    assert collect_sorted_rows(loaded_rules.read()) == [
        ("my rules.csv", 1, 0, 40, None, None, "101", "fine")
    ]
    assert collect_sorted_rows(loaded_rules.quarantine.read(), "line", "reason") == [
        (lines[1], "not seven fields"),
        (lines[3], "code is missing"),
        (lines[4], "humidity_max is not a plain decimal"),
        (lines[2], "rule_id is not a 32-bit integer"),
    ]


def test_rerun_upserts_corrected_reading_from_later_load(spark, tmp_path):
    rows = [
        reading(1, 1, 0, 35, 50),
        reading(2, None, 0),
        reading(3, 1, 0, 35, None, received=DAY),
    ]
    for load_name, load_rows in [("first", rows[:2]), ("second", rows)]:
        data_dir = append_archive_files(
            tmp_path / "archive", load_name, {"readings": load_rows}
        )
        climate.readings_corrections_merge(spark, data_dir, str(tmp_path))
    corrected = CorrectedReadings(spark, str(tmp_path))
    assert collect_sorted_rows(corrected.read()) == [
        (1, at(0), 3, at(DAY), 35, None, 2, True)
    ]
    assert collect_sorted_rows(corrected.quarantine.read(), "reading_id", "reason") == [
        (2, "no sensor")
    ]


def test_late_reading_with_new_key_is_appended_without_rewrite(spark, tmp_path):
    corrected = CorrectedReadings(spark, str(tmp_path))
    tables = {"readings": [reading(1, 1, 0), reading(2, 1, 5, received=DAY)]}
    climate.readings_corrections_merge(
        spark, append_archive_files(tmp_path / "archive", "all", tables), str(tmp_path)
    )
    assert corrected.table.retired_folders() == []
    assert collect_sorted_rows(corrected.read(), "reading_id", "version_count") == [
        (1, 1),
        (2, 1),
    ]


def test_load_does_not_rewrite_unaffected_partitions(spark, tmp_path):
    summaries = HourlySummaries(spark, str(tmp_path))
    summaries.apply(
        make_dataframe(spark, "readings", [reading(1, 1, 0), reading(2, 1, DAY, 30)]),
        "first",
    )
    original_files = summaries.table.read(["2024-01-01"]).inputFiles()
    summaries.apply(
        make_dataframe(
            spark, "readings", [reading(3, 1, DAY + 5, 45, received=3 * DAY)]
        ),
        "late",
    )
    assert summaries.table.read(["2024-01-01"]).inputFiles() == original_files
    assert collect_sorted_rows(
        summaries.read(), "hour_start", "t_avg", "breach_count"
    ) == [(at(0), 35, 0), (at(DAY), 37.5, 1)]


def test_rebuild_day_overwrites_only_that_day(spark, tmp_path):
    readings_df = make_dataframe(
        spark, "readings", [reading(1, 1, DAY - 1, 45), reading(2, 1, DAY + 1, 43)]
    )
    rules_df = make_dataframe(spark, "alert_rules", DEFAULT_RULES)
    history = AlertHistory(spark, str(tmp_path), Windowing(size=600, slide=300))
    history.rebuild(readings_df, rules_df)
    all_rows = collect_sorted_rows(history.read(), "window_start", "t_avg")
    assert all_rows == [(at(DAY - 600), 45), (at(DAY - 300), 44), (at(DAY), 43)]
    history.rebuild_day(readings_df, rules_df, date(2024, 1, 1))
    assert collect_sorted_rows(history.read(), "window_start", "t_avg") == all_rows
    history.rebuild_day(readings_df, rules_df.limit(0), date(2024, 1, 1))
    assert collect_sorted_rows(history.read(), "window_start", "t_avg") == all_rows[2:]


def test_alert_is_retracted_when_window_mean_leaves_rule_band(spark, tmp_path):
    current_alerts = CurrentAlerts(
        spark, str(tmp_path), make_dataframe(spark, "alert_rules", DEFAULT_RULES)
    )
    rows = [reading(1, 1, 5, 45), reading(2, 1, 35, 25)]
    current_alerts.apply(
        compute_window_means(make_dataframe(spark, "readings", rows[:1])), 0
    )
    assert collect_sorted_rows(current_alerts.read(), "window_start", "code") == [
        (at(-30), "104"),
        (at(0), "104"),
    ]
    current_alerts.apply(
        compute_window_means(make_dataframe(spark, "readings", rows)).where(
            F.col("window_start") >= at(0)
        ),
        1,
    )
    assert collect_sorted_rows(current_alerts.read(), "window_start", "code") == [
        (at(-30), "104"),
        (at(30), "103"),
    ]
