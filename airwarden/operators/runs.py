"""Maximal runs of consecutive equal values in a sequence (gaps and islands)."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airwarden.operators.sequences import Sequences
from airwarden.operators.tasks import materialize_if_large, materialize_with_task_sizing

Extreme = tuple[Callable[[str], Column], str]


def runs(
    sequences: Sequences,
    value_cols: Sequence[str],
    min_length: int = 1,
    condition: Column | None = None,
    **extremes: Extreme
) -> DataFrame:
    """Return one row per run of consecutive rows with equal ``value_cols``, using null-safe equality.

    Each run has its keys, ``value_cols`` and ``length``. ``first``, ``last`` and ``next`` are structs of the order
    columns for its first row, its last row and the row after it. Each extra keyword argument adds an aggregate column,
    specified as ``(F.min, name)`` or ``(F.max, name)``. ``condition`` filters runs on ``value_cols``.

    Runs are detected per slice. Only those at a slice boundary, at most two per slice, are then shuffled and merged.
    Large inputs are evaluated eagerly, sliced or not, so that the scan is partitioned as finely as the shuffle.
    """
    condition = F.lit(True) if condition is None else condition
    value = F.struct(*value_cols)
    window = sequences.window
    previous = F.col("_previous")
    following = F.col("_following")
    with_neighbours = sequences.together().rows.withColumns(
        {
            "_previous": F.lag(value).over(window),
            "_following": F.lead(value).over(window),
            "next": F.lead(sequences.place).over(window),
        }
    )
    # Most rows are in no qualifying run, so filter before aggregating. Always keep each slice's first and last row.
    may_reach_min_length = (
        (previous == value) | (following == value) | F.lit(min_length < 2)
    )
    candidates = with_neighbours.where(
        (condition & may_reach_min_length) | previous.isNull() | following.isNull()
    )
    slice_runs = (
        _with_run_id(candidates, previous == value, window)
        .groupBy(*sequences.partition, "_run", *value_cols)
        .agg(*_run_aggregates(sequences.place, sequences.place, F.lit(1), extremes))
    )
    columns = [
        *sequences.keys,
        *value_cols,
        "first",
        "last",
        "next",
        "length",
        *extremes,
    ]
    run_filter = condition & (F.col("length") >= min_length)
    if not sequences.is_cut:
        return materialize_if_large(
            slice_runs.where(run_filter).select(*columns), sequences.row_count
        )

    slice_runs = materialize_with_task_sizing(slice_runs, sequences.row_count)
    is_first_in_slice = F.col("_run") == 1
    at_boundary = sequences.has_cut_key() & (is_first_in_slice | F.col("next").isNull())
    key_window = Window.partitionBy(*sequences.keys).orderBy("first")
    boundary_runs = slice_runs.where(at_boundary).withColumn(
        "next", F.coalesce("next", F.lead("first").over(key_window))
    )
    merged_extremes = {
        name: (aggregate, name) for name, (aggregate, _) in extremes.items()
    }
    merged_runs = (
        _with_run_id(
            boundary_runs,
            is_first_in_slice & (value == F.lag(value).over(key_window)),
            key_window,
        )
        .groupBy(*sequences.keys, "_run", *value_cols)
        .agg(
            *_run_aggregates(
                F.col("first"), F.col("last"), F.col("length"), merged_extremes
            )
        )
    )
    return (
        slice_runs.where(~at_boundary)
        .select(*columns)
        .unionByName(merged_runs.select(*columns))
        .where(run_filter)
    )


def _with_run_id(df: DataFrame, continues_run: Column, window: WindowSpec) -> DataFrame:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = df.withColumn("_opens_run", F.when(continues_run, 0).otherwise(1))
    return flagged.withColumn("_run", F.sum("_opens_run").over(cumulative_window))


def _run_aggregates(
    first: Column, last: Column, length: Column, extremes: Mapping[str, Extreme]
) -> list[Column]:
    return [
        F.min(first).alias("first"),
        F.max(last).alias("last"),
        F.max_by("next", last).alias("next"),
        F.sum(length).alias("length"),
        *(
            aggregate(column).alias(name)
            for name, (aggregate, column) in extremes.items()
        ),
    ]
