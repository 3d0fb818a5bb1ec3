"""Skew-resistant ordered processing per key, which spreads a hot key's rows across tasks.

``Window.partitionBy("sensor_id")`` sorts all of a sensor's readings in a single task. This module first splits long
sequences into slices of bounded size. Window functions run per slice, and cross-slice state (a running total, the last
value, an unfinished run) is derived from per-slice summaries. Slice boundaries (cuts) are sampled, but the result is
exact for any boundaries. If no key needs splitting, the plan is a plain window. The number of tasks scales with the
row count, so task size does not grow with the input.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from airwarden.functions.computed import with_computed_columns
from airwarden.operators.tasks import estimate_task_count, get_rows_per_task
from airwarden.session import get_parallelism, get_tuning_setting
from airwarden.sources.files import materialize

SLICE = "_slice"

_MIN_SLICE_ROWS = 20_000
_MAX_SLICES = 100_000
_SLICES_PER_CORE = 4
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_MERGE_FUNCTIONS = {
    F.min: F.least,
    F.max: F.greatest,
    F.sum: lambda a, b: F.coalesce(a + b, a, b),
}


@dataclass(frozen=True)
class SequenceAggregate:
    """``F.sum``, ``F.min`` or ``F.max`` over a window frame of a row's sequence; null if the frame is empty."""

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    reach: str

    def over(
        self, value: Column | str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by)
        if self.reach != "overall":
            direction = F.asc if self.reach == "before" else F.desc
            window = window.orderBy(*map(direction, order_by)).rowsBetween(
                Window.unboundedPreceding, -1
            )
        return self.aggregate(value).over(window)

    def combine(self, local_value: Column, cross_slice_value: Column) -> Column:
        if self.reach == "overall":
            return F.coalesce(cross_slice_value, local_value)
        return _MERGE_FUNCTIONS[self.aggregate](local_value, cross_slice_value)


def before(
    aggregate: Callable[[Column | str], Column], value: Column | str
) -> SequenceAggregate:
    return SequenceAggregate(aggregate, value, "before")


def after(
    aggregate: Callable[[Column | str], Column], value: Column | str
) -> SequenceAggregate:
    return SequenceAggregate(aggregate, value, "after")


def overall(
    aggregate: Callable[[Column | str], Column], value: Column | str
) -> SequenceAggregate:
    return SequenceAggregate(aggregate, value, "overall")


@dataclass(frozen=True)
class Sequences:
    """Rows ordered within each key, or globally if there are no keys.

    Keys must be non-null, and the order columns must uniquely identify a row within its key.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    slice_count: int
    cut_key_hashes: tuple[int, ...]
    hashed_keys: tuple[str, ...]
    row_count: int
    is_together: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        distinct: bool = False,
        least_slice_rows: int = _MIN_SLICE_ROWS,
    ) -> "Sequences":
        """Split ``df`` into slices. This counts and samples it eagerly, so pass a scan or a materialized DataFrame.

        With ``distinct``, rows are deduplicated on the key and order columns, reusing the window functions' shuffle.
        """
        row_count = df.count()
        slice_rows = _choose_slice_size(df, row_count, least_slice_rows)
        if not keys:
            df = with_computed_columns(df, _whole=F.lit(0))
            keys = ["_whole"]
        boundaries = (
            _find_slice_boundaries(df, keys, order_by, slice_rows)
            if row_count > slice_rows
            else []
        )
        boundary_keys = list(dict.fromkeys(sort_key for _, sort_key in boundaries))
        if distinct and len(boundary_keys) < len(boundaries):
            # A repeated boundary means one row has enough duplicates to fill a slice. Deduplicate before shuffling.
            df = df.dropDuplicates([*keys, *order_by])
            distinct = False
        key_hashes = tuple(sorted({key_hash for key_hash, _ in boundaries}))
        slice_count = max(1, math.ceil(row_count / slice_rows))
        sequences = cls(
            df,
            tuple(keys),
            tuple(order_by),
            slice_count,
            key_hashes,
            tuple(keys),
            row_count,
        )
        sequences = sequences.with_rows(_with_slice_number(sequences, boundary_keys))
        if distinct:
            partitioned = sequences._shuffled()
            return partitioned.with_rows(
                partitioned.rows.dropDuplicates([*sequences.partition, *order_by])
            )
        return sequences

    @property
    def is_cut(self) -> bool:
        return bool(self.cut_key_hashes)

    @property
    def partition(self) -> tuple[str, ...]:
        """The columns that identify one slice of one key."""
        return (*self.keys, SLICE) if self.is_cut else self.keys

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    @property
    def place(self) -> Column:
        return F.struct(*self.order)

    def has_cut_key(self) -> Column:
        """Return a predicate for keys that span multiple slices. Spark pushes this filter down below any shuffle."""
        if not self.is_cut:
            return F.lit(False)
        return F.expr(
            f"{_key_hash_sql(self.hashed_keys)} IN ({', '.join(map(str, self.cut_key_hashes))})"
        )

    def bundle(self) -> Column:
        """Hash whole slices into buckets of roughly one slice's size, for grouped map functions."""
        return F.pmod(F.xxhash64(*self.partition), F.lit(self.slice_count)).alias(
            "_bundle"
        )

    def with_rows(self, df: DataFrame) -> "Sequences":
        return replace(self, rows=df)

    def split_by(self, key: str, df: DataFrame) -> "Sequences":
        """Split ``df``, derived from these rows, by an extra key. Reuses the slice boundaries and any shuffle."""
        return replace(self, rows=df, keys=(*self.keys, key))

    def where(self, condition: Column) -> "Sequences":
        return self.with_rows(self.rows.where(condition))

    def together(self) -> "Sequences":
        """Repartition by slice for window functions. Small inputs rely on the window's own shuffle instead."""
        return (
            self
            if self.is_together
            or not estimate_task_count(self.rows.sparkSession, self.row_count)
            else self._shuffled()
        )

    def _shuffled(self) -> "Sequences":
        task_count = estimate_task_count(self.rows.sparkSession, self.row_count)
        df = (
            self.rows.repartition(task_count, *self.partition)
            if task_count
            else self.rows.repartition(*self.partition)
        )
        return replace(self, rows=df, is_together=True)

    def settled(self) -> "Sequences":
        """Materialize the rows if any key is sliced, so that later scans do not recompute their lineage."""
        return (
            replace(self, rows=materialize(self.rows), is_together=False)
            if self.is_cut
            else self
        )

    def with_slice_values(self, slice_values: DataFrame) -> "Sequences":
        """Join one row per slice of the sliced keys. The slice count is capped, so it is safe to broadcast."""
        return self.with_rows(
            self.rows.join(F.broadcast(slice_values), list(self.partition), "left")
        )

    def scan(self, **aggs: SequenceAggregate) -> "Sequences":
        """Add one column per aggregate."""
        local_cols = {
            name: agg.over(agg.value, self.partition, self.order)
            for name, agg in aggs.items()
        }
        partitioned = self.together()
        scanned = partitioned.with_rows(partitioned.rows.withColumns(local_cols))
        if not self.is_cut:
            return scanned
        slice_totals = (
            self.rows.where(self.has_cut_key())
            .groupBy(*self.partition)
            .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
        )
        carry_names = {name: f"_carried_{name}" for name in aggs}
        carry_df = slice_totals.select(
            *self.partition,
            *(
                agg.over(name, self.keys, [SLICE]).alias(carry_names[name])
                for name, agg in aggs.items()
            ),
        )
        combined = {
            name: agg.combine(F.col(name), F.col(carry_names[name]))
            for name, agg in aggs.items()
        }
        return scanned.with_rows(
            scanned.with_slice_values(carry_df)
            .rows.withColumns(combined)
            .drop(*carry_names.values())
        )

    def ranked(self) -> "Sequences":
        """Add each row's 1-based ``rank`` within its sequence, and the sequence's ``length``."""
        counted = self.scan(
            rank=before(F.sum, F.lit(1)), length=overall(F.sum, F.lit(1))
        )
        return counted.with_rows(
            counted.rows.withColumn("rank", F.coalesce("rank", F.lit(0)) + 1)
        )


def at_quantile(column: str, probability: Fraction) -> Column:
    """On ranked rows, return ``column`` at rank ``ceil(probability * length)``, else null. Exact, not interpolated."""
    scaled_target = F.col("length") * probability.numerator
    scaled_rank = F.col("rank") * probability.denominator
    return F.when(
        (scaled_rank >= scaled_target)
        & (scaled_rank - probability.denominator < scaled_target),
        F.col(column),
    )


def _choose_slice_size(df: DataFrame, row_count: int, min_rows: int) -> int:
    """Choose a slice size small enough to use every core and fit in a task, but large enough to cap the slice count."""
    spark = df.sparkSession
    balanced_size = min(
        row_count // (_SLICES_PER_CORE * get_parallelism(spark)),
        get_rows_per_task(spark) // _SLICES_PER_TASK,
    )
    target_size = get_tuning_setting(spark, "sliceRows", max(balanced_size, min_rows))
    return max(target_size, math.ceil(row_count / _MAX_SLICES))


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"


def _find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], slice_rows: int
) -> list[tuple[int, str]]:
    """Return the key hash and JSON sort key of each row that starts an additional slice, in ascending sort order."""
    step = min(_SAMPLES_PER_SLICE, slice_rows)
    # PySpark ignores the seed if the fraction is passed by position.
    sample = df.select(*keys, *order_by).sample(fraction=step / slice_rows, seed=0)
    numbered = sample.withColumn(
        "_number", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) - 1
    )
    boundaries = numbered.where((F.col("_number") > 0) & (F.col("_number") % step == 0))
    sort_key = F.struct(*keys, *order_by)
    boundary = F.struct(
        sort_key,
        F.expr(_key_hash_sql(keys)).alias("key_hash"),
        F.to_json(sort_key, _JSON_TIMESTAMP_OPTIONS).alias("json"),
    )
    sorted_boundaries = boundaries.agg(
        F.sort_array(F.collect_list(boundary)).alias("cuts")
    )
    key_hashes, boundary_keys = sorted_boundaries.select(
        "cuts.key_hash", "cuts.json"
    ).first()
    return list(zip(key_hashes, boundary_keys, strict=True))


def _with_slice_number(sequences: Sequences, boundary_keys: Sequence[str]) -> DataFrame:
    """Number a sliced key's rows by the count of boundaries at or before them. Binary search finds one bit per step."""
    df, columns = sequences.rows, [*sequences.keys, *sequences.order]
    if not boundary_keys:
        return df.withColumn(SLICE, F.lit(0))
    boundaries_schema = ArrayType(StructType([df.schema[name] for name in columns]))
    at_or_after_sql = "true"
    for name in reversed(columns):
        at_or_after_sql = f"(`{name}` > _cut.`{name}` OR `{name}` = _cut.`{name}` AND {at_or_after_sql})"
    df = df.withColumn("_bits", F.lit(0))
    for bit in reversed(range(len(boundary_keys).bit_length())):
        midpoints = F.from_json(
            F.lit(f"[{','.join(boundary_keys[2**bit - 1 :: 2 * 2**bit])}]"),
            boundaries_schema,
            _JSON_TIMESTAMP_OPTIONS,
        )
        df = df.withColumn("_cut", F.get(midpoints, "_bits"))
        df = df.withColumn("_bits", F.expr(f"2 * _bits + if({at_or_after_sql}, 1, 0)"))
    # The optimizer traces a join key back through plain projections, which is exponential in the number of steps.
    slice_number = F.when(sequences.has_cut_key(), F.col("_bits")).otherwise(0)
    return with_computed_columns(df, **{SLICE: slice_number}).drop("_cut", "_bits")
