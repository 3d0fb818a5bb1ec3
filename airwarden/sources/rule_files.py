"""Read and validate alert rules from hand-edited CSV files."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airwarden.functions import text
from airwarden.functions.computed import with_computed_columns
from airwarden.settings import BOUNDS, RULE_COLUMNS
from airwarden.sources.archive import UNLIMITED_FILE_AGE_OPTIONS, RULE_SCHEMA
from airwarden.sources.files import Location

# Read every field as a string so that one malformed number does not invalidate the whole record.
_LINE_SCHEMA = ", ".join(
    f"{name} string" for name in ("id", *RULE_COLUMNS[1:], "misshapen_line")
)
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "misshapen_line"}


def _extract_data_lines(files_df: DataFrame, separator: str) -> DataFrame:
    """Parse the non-empty lines after each file's header. Unlike Spark's CSV reader, keep lines of only spaces."""
    # Spark reports URI-encoded file names. Escape "+" so that it is not decoded as a space.
    encoded_name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    lines = F.posexplode(F.array_remove(F.split("value", r"[\r\n]+"), "")).alias(
        "line_no", "line"
    )
    lines_df = files_df.select(
        F.url_decode(encoded_name).alias("file_name"), lines
    ).where("line_no > 0")
    fields = F.from_csv("line", _LINE_SCHEMA, {**_CSV_OPTIONS, "sep": separator})
    parsed_df = with_computed_columns(lines_df, fields=fields).select(
        "file_name", "line", "fields.*"
    )
    corrupt_record = F.when(F.trim("line") == "", F.col("line")).otherwise(
        F.col("misshapen_line")
    )
    return (
        parsed_df.withColumn("misshapen_line", corrupt_record)
        .drop("line")
        .withColumnRenamed("id", "rule_id")
    )


def read_rule_lines(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Read a file or directory into string columns. ``misshapen_line`` holds lines without exactly seven fields."""
    return _extract_data_lines(spark.read.text(path, wholetext=True), separator)


def stream_rule_lines(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Stream rule lines from files arriving in a directory, oldest file first."""
    rate_limit = (
        {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    )
    return _extract_data_lines(
        spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS, **rate_limit).text(
            path, wholetext=True
        ),
        separator,
    )


def read_rules(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Read rules as string columns, from Parquet if the path ends in ``.parquet`` and from CSV otherwise."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(RULE_SCHEMA).parquet(path)
    return read_rule_lines(spark, path, separator).select(*RULE_COLUMNS)


def validate_rule_lines(lines_df: DataFrame) -> DataFrame:
    """Parse numeric fields, adding the source text as ``line`` and a rejection ``reason`` for invalid rows."""
    rule_id = text.parse_integer(F.trim("rule_id"))
    bounds = {name: text.parse_plain_decimal(F.trim(name)) for name in BOUNDS}
    reason = (
        F.when(F.col("misshapen_line").isNotNull(), "not seven fields")
        .when(rule_id.isNull(), "rule_id is not a 32-bit integer")
        .when(F.col("code").isNull(), "code is missing")
    )
    for name, bound in bounds.items():
        reason = reason.when(
            F.col(name).isNotNull() & bound.isNull(), f"{name} is not a plain decimal"
        )
    line = F.coalesce(
        "misshapen_line", F.to_csv(F.struct(*RULE_COLUMNS), {"escape": '"'})
    )
    return lines_df.withColumns(
        {"rule_id": rule_id, **bounds, "line": line, "reason": reason}
    ).drop("misshapen_line")


def cast_rules_to_integers(lines_df: DataFrame) -> DataFrame:
    """Cast the first six fields to integers. Invalid values become null; no rows are rejected."""
    integer_cols = [
        text.parse_integer(F.col(name)).alias(name)
        for name in ("rule_id", *BOUNDS, "code")
    ]
    return lines_df.select("file_name", *integer_cols, "message")


def restore_drop_folder(archive_df: DataFrame, target_path: str) -> None:
    """Restore archived rule files to a directory, preserving modification times and skipping existing files.

    File names are escaped because they may contain any character and Spark ignores those starting with ``_`` or
    ``.``. Use ``archived_name`` to recover the original name.
    """
    spark = archive_df.sparkSession
    escaped_name = F.translate(
        F.replace(F.url_encode("file_name"), F.lit("*"), F.lit("%2A")), "%", "~"
    )
    modified_ms = F.greatest(F.unix_millis("modified_ts"), F.lit(0))
    target_dir = Location(spark, target_path)
    staging_dir = target_dir / f"_staged-{uuid.uuid4().hex}"
    files_df = archive_df.select(
        modified_ms.alias("modified"), escaped_name.alias("name"), "body"
    )
    files_df.withColumn("name", F.concat(F.lit("rules-"), "name")).write.partitionBy(
        "modified", "name"
    ).text(staging_dir.path)
    target_dir.make_folder()
    for path in staging_dir.find("modified=*/name=*/*.txt"):
        epoch_millis, name, _ = (part.partition("=")[2] for part in path.split("/"))
        staged_file = staging_dir / path
        target_file = target_dir / f"{name}.csv"
        if not target_file.exists():
            staged_file.set_modified(int(epoch_millis))
            staged_file.move_to(target_file)


def archived_name(restored_name_col: str) -> Column:
    escaped_name = F.regexp_extract(restored_name_col, r"\Arules-(.*)\.csv\z", 1)
    return F.url_decode(F.translate(escaped_name, "~", "%"))
