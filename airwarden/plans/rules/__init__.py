"""Pipelines that load, maintain and query alert rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airwarden.analytics import rules
from airwarden.sources import rule_files
from airwarden.sources.archive import Archive
from airwarden.sources.files import read_parquet_folder, new_scratch_path
from airwarden.sources.table import Table
from airwarden.streaming import replay
from airwarden.streaming.jobs import to_folder, to_batch_sink
from airwarden.tables.rules import BuildingRules, LoadedRules, RuleMatches


def _with_archived_names(lines: DataFrame) -> DataFrame:
    return lines.withColumn("file_name", rule_files.archived_name("file_name"))


def rules_csv_load(
    spark: SparkSession, data_dir: str, work: str | None = None, separator: str = ","
) -> DataFrame:
    """Load rule files into a typed table exposed as the ``loaded_rules`` temp view, quarantining invalid lines."""
    work = work or new_scratch_path(spark, "rule-load")
    rule_files.restore_drop_folder(
        Archive(spark, data_dir).read("rule_files"), f"{work}/drop"
    )
    rules_table = LoadedRules(spark, work)
    lines = rule_files.stream_rule_lines(
        spark, f"{work}/drop", separator, files_per_batch=None
    )
    to_batch_sink(
        _with_archived_names(lines), rules_table.apply, f"{work}/progress"
    ).drain()
    rules_table.read().createOrReplaceTempView("loaded_rules")
    return spark.table("loaded_rules")


def rule_files_stream(
    spark: SparkSession, data_dir: str, work: str | None = None, separator: str = ","
) -> DataFrame:
    """Stream rule files from a drop folder into typed rows, one file per micro-batch, oldest first."""
    work = work or new_scratch_path(spark, "rule-stream")
    rule_files.restore_drop_folder(
        Archive(spark, data_dir).read("rule_files"), f"{work}/drop"
    )
    lines = rule_files.stream_rule_lines(spark, f"{work}/drop", separator)
    typed_rules = rule_files.cast_rules_to_integers(_with_archived_names(lines))
    to_folder(typed_rules, f"{work}/rules", f"{work}/progress").drain()
    return read_parquet_folder(spark, f"{work}/rules", typed_rules.schema)


def rule_probe(
    spark: SparkSession, data_dir: str, humidity: float = 50, temperature: float = 20
) -> DataFrame:
    """Return the rules that would fire at the given humidity and temperature."""
    return rules.probe(
        Archive(spark, data_dir).read("alert_rules"), humidity, temperature
    )


def rules_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rules in a deterministic order, using a SQL view."""
    return rules.preview_rules(Archive(spark, data_dir).read("alert_rules"))


def building_rules_merge(
    spark: SparkSession,
    data_dir: str,
    work: str | None = None,
    live: DataFrame | None = None,
) -> DataFrame:
    """Incrementally merge the change log's upserts and deletes into each building's current rules."""
    archive = Archive(spark, data_dir)
    work = work or new_scratch_path(spark, "building-rules")
    rules_table = BuildingRules(spark, f"{work}/rules")
    replay.drain_to_sink(
        rules_table.apply,
        live,
        archive,
        "rule_changes",
        work,
        replay.batch_by_position(F.col("change_id")),
    )
    return rules_table.read()


def building_rules_history(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Store every building rule version with its validity period (SCD Type 2), for auditing past alerts."""
    history = rules.rule_history(Archive(spark, data_dir).read("rule_changes"))
    table = Table(
        spark, work or new_scratch_path(spark, "rule-history"), history.schema
    )
    table.replace(history)
    return table.read()


def rule_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of a building's current rules whose ranges overlap and would alert twice on one condition."""
    return rules.overlapping_rules(Archive(spark, data_dir).read("rule_changes"))


def rule_reload_stream(
    spark: SparkSession,
    data_dir: str,
    work: str | None = None,
    live: DataFrame | None = None,
) -> DataFrame:
    """Evaluate each streamed reading against its building's rules, reloading the rules between micro-batches."""
    archive = Archive(spark, data_dir)
    work = work or new_scratch_path(spark, "rule-matches")
    matches = RuleMatches(
        f"{work}/matches", archive.read("sensors"), lambda: archive.read("rule_changes")
    )
    columns = archive.read("readings").drop("event_ts").columns
    replay.drain_to_sink(
        matches.apply,
        live,
        archive,
        "readings",
        work,
        replay.batch_by_arrival_day(),
        *columns,
    )
    return matches.read()
