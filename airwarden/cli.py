"""Command-line interface. Run ``python -m airwarden --help``, or pass ``airwarden/__main__.py`` to spark-submit."""

import argparse
import inspect
import os
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airwarden.analytics.rules import preview_rules, probe
from airwarden.functions import clock, wire
from airwarden.functions.measures import sum_columns
from airwarden.plans.catalog import discover_queries, is_resumable
from airwarden.session import build_session
from airwarden.settings import (
    DEFAULT_LIMITS,
    DEFAULT_WINDOWING,
    Limits,
    TopicNames,
    Windowing,
)
from airwarden.sources.archive import SCHEMAS, stream_parquet
from airwarden.sources.batches import CheckpointMismatchError
from airwarden.sources.channels import KafkaConfig, Offsets, offsets_from_json
from airwarden.sources.files import Location
from airwarden.sources.rule_files import read_rules
from airwarden.streaming.jobs import DEFAULT_INTERVAL, print_rows, stopping
from airwarden.streaming.system import AlertSystem
from airwarden.tables.handover import HandoverWindows
from airwarden.tables.loading import cached

# Read the password from the environment to keep it out of the process list and shell history.
PASSWORD_ENV_VAR = "AIRWARDEN_PASSWORD"

_BROKER_ONLY_OPTIONS = (
    "security_protocol",
    "sasl_mechanism",
    "username",
    "partitions",
    "min_partitions",
    "connector",
)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    try:
        options.command(SparkSession.getActiveSession() or build_session(), options)
    except CheckpointMismatchError as error:
        raise SystemExit(str(error)) from error


def _cmd_run(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.input and options.captured:
        raise SystemExit("--input cannot be published to --captured messages")
    system = _build_system(spark, options)
    if options.input:
        system.publish(stream_parquet(spark, options.input, SCHEMAS["readings"]))
    system.alert_on_backlog(_load_rules(spark, options), options.max_per_batch)
    _show_report(system.daily_totals().orderBy("event_date"))


def _cmd_catch_up(spark: SparkSession, options: argparse.Namespace) -> None:
    windows = (
        _build_system(spark, options)
        .catch_up(_load_rules(spark, options), options.max_per_batch)
        .read()
    )
    _show_daily_counts(
        windows.withColumn("closed", F.col("closed").cast("int")),
        "closed",
        "reading_count",
        "alert_count",
    )


def _cmd_handover(spark: SparkSession, options: argparse.Namespace) -> None:
    starting_offsets = options.starting_offsets
    if isinstance(starting_offsets, str) or (
        starting_offsets is not None and options.at
    ):
        raise SystemExit("a handover takes either --at or --starting-offsets as JSON")
    system = _build_system(spark, options)
    windows = HandoverWindows(
        spark,
        f"{options.progress}/handover",
        _load_rules(spark, options),
        system.windowing,
    )
    windows.hand_over(
        system.readings, options.at or starting_offsets, options.max_per_batch
    ).drain()
    _show_daily_counts(windows.read(), "backfilled", "streamed", "alert_count")


def _cmd_live(spark: SparkSession, options: argparse.Namespace) -> None:
    rules = _load_rules(spark, options)
    batch_limit = options.max_per_batch
    queries = _build_system(spark, options).start_alerting(
        rules, options.every, batch_limit, backlog_first=batch_limit is not None
    )
    with stopping(*queries):
        spark.streams.resetTerminated()
        if all(query.isActive for query in queries):
            spark.streams.awaitAnyTermination()
    for query in queries:
        query.awaitTermination()


def _cmd_repair(spark: SparkSession, options: argparse.Namespace) -> None:
    system = _build_system(spark, options)
    if system.guard("live").counts.is_empty():
        raise SystemExit(f"{options.progress} holds no progress of the live command")
    system.repair_job(_load_rules(spark, options)).drain()
    corrections = wire.decode_alert_changes(system.correction_channel().read())
    counts = (
        F.count_if(F.col("action") == action).alias(action)
        for action in ("raised", "revised", "withdrawn")
    )
    _show_report(
        corrections.groupBy(clock.utc_date("window_start").alias("window_date"))
        .agg(*counts)
        .orderBy("window_date")
    )


def _cmd_watch(spark: SparkSession, options: argparse.Namespace) -> None:
    _build_system(spark, options).watch(
        _load_rules(spark, options), options.max_per_batch
    )


def _rules(spark: SparkSession, options: argparse.Namespace) -> None:
    rules = _load_rules(spark, options)
    _show_report(
        probe(rules, *options.probe) if options.probe else preview_rules(rules)
    )


def _load_rules(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return read_rules(spark, options.rules, options.separator)


def _show_daily_counts(windows: DataFrame, *count_columns: str) -> None:
    per_day = windows.groupBy(clock.utc_date("window_start").alias("window_date"))
    _show_report(
        per_day.agg(
            F.count("*").alias("windows"), *sum_columns(*count_columns)
        ).orderBy("window_date")
    )


def _show_report(report: DataFrame) -> None:
    """Print every row of a small report (one row per day or rule)."""
    with cached(report):
        report.show(max(report.count(), 1), truncate=False)


def _cmd_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = discover_queries()[options.name]
    if options.work and not is_resumable(query):
        raise SystemExit(f"{options.name} stores nothing, so it takes no --work folder")
    result = (
        query(spark, options.data, options.work)
        if options.work
        else query(spark, options.data)
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        print_rows(result)


def _build_system(spark: SparkSession, options: argparse.Namespace) -> AlertSystem:
    topics = TopicNames.with_prefix(options.prefix)
    topics = replace(topics, window_alerts=options.window_topic or topics.window_alerts)
    return replace(
        (_build_broker_system if options.servers else _build_file_system)(
            spark, topics, options
        ),
        limits=Limits(options.hot, options.dry, options.wet),
        windowing=Windowing(options.window, options.slide, options.delay),
        fractional=options.fractional,
        max_ahead=vars(options).get("max_ahead"),
        correction_topic=vars(options).get("corrections"),
    )


def _build_broker_system(
    spark: SparkSession, topics: TopicNames, options: argparse.Namespace
) -> AlertSystem:
    if options.captured:
        raise SystemExit(
            "--captured messages take the place of a broker, so they need --output"
        )
    auth_options = _get_provided_options(
        options, "security_protocol", "sasl_mechanism", "username"
    )
    kafka_config = KafkaConfig(
        options.servers.split(","),
        **auth_options,
        password=os.environ.get(PASSWORD_ENV_VAR),
    )
    return AlertSystem.on_broker(
        spark,
        kafka_config,
        topics,
        options.progress,
        **_get_provided_options(options, "connector"),
    ).reading(
        start=options.starting_offsets or "earliest",
        partitions=options.partitions,
        source_options=(
            {"minPartitions": str(options.min_partitions)}
            if options.min_partitions
            else {}
        ),
    )


def _build_file_system(
    spark: SparkSession, topics: TopicNames, options: argparse.Namespace
) -> AlertSystem:
    starting_offsets = (
        {}
        if options.starting_offsets in (None, "earliest")
        else options.starting_offsets
    )
    unsupported = [
        f"--{name.replace('_', '-')}"
        for name in _get_provided_options(options, *_BROKER_ONLY_OPTIONS)
    ]
    if starting_offsets == "latest" or (starting_offsets and not options.captured):
        unsupported.append("these --starting-offsets")
    if unsupported:
        raise SystemExit(f"a folder cannot honour {', '.join(unsupported)}")
    if options.captured and not Location(spark, options.captured).exists():
        raise SystemExit(f"{options.captured} does not exist")
    system = AlertSystem.in_folder(spark, options.output, topics, options.progress)
    return (
        system.reading(path=options.captured, start=starting_offsets)
        if options.captured
        else system
    )


def _get_provided_options(
    options: argparse.Namespace, *names: str
) -> dict[str, str | int]:
    return {
        name: value for name in names if (value := getattr(options, name)) is not None
    }


def _parse_starting_offsets(text: str) -> str | Offsets:
    if text in ("earliest", "latest"):
        return text
    try:
        offsets = offsets_from_json(text)
    except (AttributeError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            'expected earliest, latest or {"topic": {"0": 120}}'
        ) from error
    if any(
        offset < 0
        for partition_offsets in offsets.values()
        for offset in partition_offsets.values()
    ):
        raise argparse.ArgumentTypeError(
            "offsets cannot be negative; leave a partition out to read all of it"
        )
    return offsets


def _parse_count(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("expected a whole number from 1")
    return int(text)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp.replace(tzinfo=timestamp.tzinfo or UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="airwarden", description="Alerting on building sensor telemetry."
    )
    commands = parser.add_subparsers(required=True)
    system_parents = [_build_system_parser()]
    guard_parents = [*system_parents, _build_guard_parser()]

    run = commands.add_parser(
        "run",
        parents=system_parents,
        help="publish readings, alert on the backlog, print daily totals",
    )
    run.add_argument(
        "--input",
        help="Parquet readings to publish first; files already published are skipped",
    )
    run.set_defaults(command=_cmd_run)

    catch_up = commands.add_parser(
        "catch-up",
        parents=guard_parents,
        help="read the backlog, then alert on closed windows",
    )
    catch_up.set_defaults(command=_cmd_catch_up)

    handover = commands.add_parser(
        "handover",
        parents=system_parents,
        help="backfill windows up to a cut, and stream the rest",
    )
    handover.add_argument(
        "--at",
        type=_parse_timestamp,
        help="the time of the cut, in UTC unless it says otherwise",
    )
    handover.set_defaults(command=_cmd_handover)

    live = commands.add_parser(
        "live", parents=guard_parents, help="run both alert jobs until stopped"
    )
    live.add_argument(
        "--every",
        default=DEFAULT_INTERVAL,
        help="time between batches (default: %(default)s)",
    )
    live.set_defaults(command=_cmd_live)

    repair = commands.add_parser(
        "repair",
        parents=system_parents,
        help="correct the alerts of live for its late readings",
    )
    repair.set_defaults(command=_cmd_repair)
    for command in (catch_up, live, repair):
        command.add_argument(
            "--corrections",
            required=command is repair,
            help="a topic for what late readings change",
        )

    watch = commands.add_parser(
        "watch",
        parents=guard_parents,
        help="print the backlog's window alerts, batch by batch",
    )
    watch.set_defaults(command=_cmd_watch)

    rules = commands.add_parser(
        "rules",
        parents=[_build_rule_parser()],
        help="show the first rules, or what a point fires",
    )
    rules.add_argument(
        "--probe", nargs=2, type=float, metavar=("HUMIDITY", "TEMPERATURE")
    )
    rules.set_defaults(command=_rules)

    query = commands.add_parser("query", help="run a named query on an archive")
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument("--data", required=True, help="the archive's folder")
    query.add_argument(
        "--work",
        help="a folder for the job's tables and progress, from which a rerun continues",
    )
    query.add_argument(
        "--output",
        help="a new folder for the result as Parquet; otherwise all its rows are printed",
    )
    query.set_defaults(command=_cmd_query)

    commands.add_parser("list", help="list the named queries").set_defaults(
        command=None
    )
    return parser


def _build_rule_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--rules", required=True, help="rules as CSV or Parquet")
    parser.add_argument(
        "--separator",
        default=",",
        help="what parts the fields of a CSV file (default: a comma)",
    )
    return parser


def _build_guard_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--max-ahead",
        type=float,
        help="seconds by which a sensor's clock may lead the broker's",
    )
    return parser


def _build_system_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False, parents=[_build_rule_parser()])
    parser.add_argument(
        "--prefix", required=True, help="the start of all four topic names"
    )
    parser.add_argument(
        "--window-topic", help="another name for the topic of window alerts"
    )
    parser.add_argument(
        "--progress",
        required=True,
        help="a shared folder in which the jobs save their progress",
    )
    parser.add_argument(
        "--max-per-batch",
        type=_parse_count,
        help="at most this many offsets, or files, in one batch",
    )

    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument("--servers", help="Kafka servers, separated by commas")
    backend_group.add_argument(
        "--output", help="a folder that stands in for the broker"
    )
    parser.add_argument(
        "--captured",
        help="with --output, messages captured from a broker to read as the topic",
    )
    parser.add_argument("--security-protocol", help="default: PLAINTEXT")
    parser.add_argument("--sasl-mechanism", help="default: PLAIN")
    parser.add_argument(
        "--username", help=f"the password is read from {PASSWORD_ENV_VAR}"
    )
    parser.add_argument(
        "--connector",
        help="the name of Spark's data source for the broker (default: kafka)",
    )
    parser.add_argument(
        "--starting-offsets",
        type=_parse_starting_offsets,
        help="for a first run: earliest, latest or JSON offsets",
    )
    parser.add_argument(
        "--partitions",
        type=_parse_count,
        help="how many the readings topic has; needed to seek to offsets",
    )
    parser.add_argument(
        "--min-partitions",
        type=_parse_count,
        help="read the topic in at least this many tasks",
    )

    parser.add_argument(
        "--fractional",
        action="store_true",
        help="let measures such as 40.5 raise threshold alerts",
    )
    parser.add_argument(
        "--hot",
        type=float,
        default=DEFAULT_LIMITS.hot,
        help="alert above this temperature",
    )
    parser.add_argument(
        "--dry",
        type=float,
        default=DEFAULT_LIMITS.dry,
        help="alert below this humidity",
    )
    parser.add_argument(
        "--wet",
        type=float,
        default=DEFAULT_LIMITS.wet,
        help="alert above this humidity",
    )
    parser.add_argument(
        "--window",
        type=int,
        default=DEFAULT_WINDOWING.size,
        help="window length in seconds",
    )
    parser.add_argument(
        "--slide",
        type=int,
        default=DEFAULT_WINDOWING.slide,
        help="seconds between window starts",
    )
    parser.add_argument(
        "--delay",
        type=int,
        default=DEFAULT_WINDOWING.delay,
        help="watermark delay in seconds",
    )
    return parser
