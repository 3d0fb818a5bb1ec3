"""Alert rule analytics: current state, version history, dry-run evaluation and overlap detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airwarden.operators.bands import (
    cell_id,
    cells_between,
    explode_rule_bands,
    with_numeric_bounds,
    within_band,
)
from airwarden.operators.sequences import Sequences, after, before
from airwarden.settings import BOUNDS, RULE_COLUMNS

RULE_KEY = ("building_id", "rule_no")


def probe(rules: DataFrame, humidity: float, temperature: float) -> DataFrame:
    """Return the rules that match the given humidity or temperature, with a match flag for each metric."""
    evaluated = with_numeric_bounds(rules).select(
        "rule_id",
        "code",
        "message",
        within_band(F.lit(temperature), "temperature").alias("temperature_match"),
        within_band(F.lit(humidity), "humidity").alias("humidity_match"),
    )
    return evaluated.where(F.col("temperature_match") | F.col("humidity_match"))


def preview_rules(
    rules: DataFrame, num_rows: int = 20, view: str = "alert_rules_view"
) -> DataFrame:
    """Register the rules as a temp view and return the first ``num_rows``, ordered by numeric ID, then by text."""
    rules.createOrReplaceTempView(view)
    order_by = ", ".join(f"{name} NULLS LAST" for name in ("id_number", *RULE_COLUMNS))
    query = rf"""
        WITH first_rules AS (
            SELECT *, IF(trim(rule_id) RLIKE r'\A[+-]?[0-9]+\z', try_cast(rule_id AS INT), NULL) AS id_number
            FROM IDENTIFIER(:view)
            ORDER BY {order_by}
            LIMIT {int(num_rows)}
        )
        SELECT row_number() OVER (ORDER BY {order_by}) AS row_no, {", ".join(RULE_COLUMNS)} FROM first_rules
    """
    return rules.sparkSession.sql(query, args={"view": view})


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per rule by ``changed_ts``, breaking ties by ``change_id``. Includes deletions."""
    order_columns = ("changed_ts", "change_id")
    value_columns = [
        name for name in changes.columns if name not in (*RULE_KEY, *order_columns)
    ]
    latest = changes.groupBy(*RULE_KEY).agg(
        F.max(F.struct(*order_columns, *value_columns)).alias("winner")
    )
    return latest.select(*RULE_KEY, "winner.*")


def current_rules(changes: DataFrame) -> DataFrame:
    return latest_changes(changes).where(~F.col("is_deleted"))


def rule_history(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each building rule: numbered versions valid over ``[valid_from, valid_to)``."""
    changelog = Sequences.of(
        changes.drop("message"), RULE_KEY, ["changed_ts", "change_id"], distinct=True
    )
    takes_effect = ~F.col("valid_to").eqNullSafe(F.col("changed_ts"))
    versions = (
        changelog.scan(valid_to=after(F.min, "changed_ts"))
        .where(takes_effect & ~F.col("is_deleted"))
        .scan(earlier=before(F.sum, F.lit(1)))
    )
    return versions.rows.select(
        *RULE_KEY,
        (F.coalesce("earlier", F.lit(0)) + 1).cast("int").alias("version_no"),
        "change_id",
        F.col("changed_ts").alias("valid_from"),
        "valid_to",
        *BOUNDS,
        "code",
    )


def overlapping_rules(changes: DataFrame) -> DataFrame:
    """Find pairs of current rules whose bands overlap for the same building and metric.

    Two bands overlap if and only if one starts inside the other. A binned range join matches each band's lower bound
    to the bands covering its cell, which avoids comparing every pair of rules.
    """
    bands = explode_rule_bands(current_rules(changes.drop("message")), *RULE_KEY)
    band = F.struct("low", "rule_no", "high")
    start_cells = bands.select(
        "building_id", "metric", cell_id("low").alias("cell"), band.alias("later")
    )
    covered_cells = bands.select(
        "building_id",
        "metric",
        cells_between("low", "high").alias("cell"),
        band.alias("earlier"),
    )
    pairs = start_cells.join(covered_cells, ["building_id", "metric", "cell"]).where(
        (F.col("earlier") < F.col("later"))
        & (F.col("later.low") < F.col("earlier.high"))
    )
    in_rule_order = F.col("earlier.rule_no") < F.col("later.rule_no")
    a = F.when(in_rule_order, F.col("earlier")).otherwise(F.col("later"))
    b = F.when(in_rule_order, F.col("later")).otherwise(F.col("earlier"))
    a_within_b = (a["low"] >= b["low"]) & (a["high"] <= b["high"])
    b_within_a = (b["low"] >= a["low"]) & (b["high"] <= a["high"])
    relation = (
        F.when(a_within_b & b_within_a, "equal")
        .when(a_within_b, "a_within_b")
        .when(b_within_a, "b_within_a")
    )
    return pairs.select(
        "building_id",
        "metric",
        a["rule_no"].alias("rule_a"),
        b["rule_no"].alias("rule_b"),
        F.col("later.low").alias("overlap_min"),
        F.least("earlier.high", "later.high").alias("overlap_max"),
        relation.otherwise("partial").alias("relation"),
    )
