"""Range joins between values and the open intervals (bands) of alert rules, without a cross join.

The value range is bucketed into cells. A band is replicated to every cell it overlaps and a value falls in exactly one,
so the range join becomes an equi-join. Global rules use cells split at their own bounds (``BandIndex``). Rules
already keyed by building use fixed-width cells.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airwarden.functions import text
from airwarden.functions.measures import unpivot_metrics
from airwarden.operators.joins import (
    KEYS_PER_TASK,
    can_broadcast,
    fits_broadcast,
    estimate_row_bytes,
)
from airwarden.session import get_parallelism, get_tuning_setting
from airwarden.settings import BOUNDS, METRICS
from airwarden.sources.files import materialize

# Fixed-width cells cover the typical range of both metrics. Out-of-range values fall in the first or last cell.
_CELL_WIDTH = 4
_MIN_CELL_VALUE = -40
_MAX_CELL_VALUE = 140

_MAX_SPLIT_POINTS = 256
_STREAM_SALT_BUCKETS = 16
_METRIC_INDEX_SQL = f"int(metric <=> '{METRICS[1]}')"


def with_numeric_bounds(rules: DataFrame) -> DataFrame:
    """Trim string bounds and parse them as plain decimals. An invalid bound becomes null, and so matches nothing."""
    string_columns = [
        name
        for name, data_type in rules.dtypes
        if name in BOUNDS and data_type == "string"
    ]
    return rules.withColumns(
        {name: text.parse_plain_decimal(F.trim(name)) for name in string_columns}
    )


def within(value: Column, low: Column, high: Column) -> Column:
    """Return whether the value lies strictly between the bounds; false if any argument is null."""
    return F.coalesce((value > low) & (value < high), F.lit(False))


def within_band(value: Column, metric: str) -> Column:
    return within(value, F.col(f"{metric}_min"), F.col(f"{metric}_max"))


def explode_rule_bands(rules: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per non-empty band, with the given rule columns plus ``metric``, ``low`` and ``high``.

    Setting both bounds to -999 disables a metric only because the band is empty; the value is not special-cased.
    """
    lows, highs = (
        [f"{metric}_{bound}" for metric in METRICS] for bound in ("min", "max")
    )
    bands = unpivot_metrics(with_numeric_bounds(rules), low=lows, high=highs)
    return bands.where(F.col("low") < F.col("high")).select(
        *columns, "metric", "low", "high"
    )


def cell_id(value: Column | str) -> Column:
    clamped = F.least(F.greatest(value, F.lit(_MIN_CELL_VALUE)), F.lit(_MAX_CELL_VALUE))
    return F.floor(clamped / _CELL_WIDTH)


def cells_between(low: Column | str, high: Column | str) -> Column:
    return F.explode(F.sequence(cell_id(low), cell_id(high)))


class BandIndex:
    """A range join index whose cells are split at the bands' own bounds.

    With up to about a hundred bands, every bound is a split point, so there are few false candidates. With more, split
    points are quantiles of the bounds and follow the density of the rules. Bands are broadcast if their measured size
    allows. Otherwise each cell is salted in proportion to its join cost, since most means fall into a few cells.
    """

    def __init__(self, bands: DataFrame) -> None:
        spark = bands.sparkSession
        num_quantiles = max(
            get_tuning_setting(spark, "bandCuts", _MAX_SPLIT_POINTS) // 2, 2
        )
        probabilities = _double_array_sql(
            [i / (num_quantiles - 1) for i in range(num_quantiles)]
        )
        quantiles = (
            F.expr(f"percentile_approx({bound}, {probabilities})")
            for bound in ("low", "high")
        )
        row_count, size_bytes, lows, highs = bands.agg(
            F.count("*"), F.sum(estimate_row_bytes(bands)), *quantiles
        ).first()
        self._cuts = sorted(filter(math.isfinite, {*(lows or []), *(highs or [])})) or [
            0.0
        ]
        first, last = (
            f"size(filter({_double_array_sql(self._cuts)}, cut -> cut {predicate}))"
            for predicate in ("<= low", "< high")
        )
        cells = F.expr(
            f"explode(sequence(2 * {first} + {_METRIC_INDEX_SQL}, 2 * {last} + 1, 2))"
        )
        self._listed = bands.withColumn("_band_cell", cells).drop("metric")
        max_fanout = len(self._cuts) + 1
        self.is_small = fits_broadcast(
            spark, row_count * max_fanout, (size_bytes or 0) * max_fanout
        ) or can_broadcast(self._listed)

    def match(self, df: DataFrame, value_col: str, how: str = "inner") -> DataFrame:
        """Join each row to the bands of its ``metric`` that strictly contain its value.

        Unless the bands are broadcast, batch input is scanned twice: first to estimate each cell's join cost.
        """
        bucketed = self._placed(df, value_col)
        conditions = [F.col("_cell") == F.col("_band_cell")]
        if self.is_small:
            band_cells = F.broadcast(self._listed)
        else:
            salt_counts = self._salts(bucketed)
            num_tasks = get_parallelism(df.sparkSession)
            salt = F.pmod(F.xxhash64(*df.columns), salt_counts[F.col("_cell")]).cast(
                "int"
            )
            bucketed = bucketed.withColumn("_salt", salt).repartition(
                num_tasks, "_cell", "_salt"
            )
            band_salt = F.explode(
                F.sequence(F.lit(0), salt_counts[F.col("_band_cell")] - 1)
            )
            band_cells = self._listed.withColumn("_band_salt", band_salt).repartition(
                num_tasks, "_band_cell", "_band_salt"
            )
            conditions.append(F.col("_salt") == F.col("_band_salt"))
        joined = bucketed.join(
            band_cells,
            [*conditions, F.col("metric").isin(*METRICS), is_inside(value_col)],
            how,
        )
        return joined.drop("_cell", "_salt", "_band_cell", "_band_salt", "low", "high")

    def _placed(self, df: DataFrame, value_col: str) -> DataFrame:
        """Add ``_cell``: twice the number of split points at or below the value, plus the metric index.

        A two-level search, across blocks and then within one, keeps the generated code small enough to compile.
        """
        block_size = math.isqrt(len(self._cuts)) + 1
        block_sql = _bucket_index_sql(
            value_col,
            [f"{split!r}D" for split in self._cuts[block_size - 1 :: block_size]],
        )
        offset_sql = _bucket_index_sql(
            value_col,
            [
                f"get({_double_array_sql(self._cuts[i::block_size])}, _blocks)"
                for i in range(block_size - 1)
            ],
        )
        cell_sql = f"2 * ({block_size} * _blocks + {offset_sql}) + {_METRIC_INDEX_SQL} AS _cell"
        return df.selectExpr("*", f"{block_sql} AS _blocks", cell_sql).drop("_blocks")

    def _salts(self, bucketed: DataFrame) -> Column:
        """Return the number of salt buckets per cell. Streams cannot be counted, so they are salted uniformly."""
        cells = range(2 * (len(self._cuts) + 1))
        num_tasks = get_parallelism(bucketed.sparkSession)
        if bucketed.isStreaming:
            return F.array_repeat(
                F.lit(min(num_tasks, _STREAM_SALT_BUCKETS)), len(cells)
            )
        value_counts = dict(bucketed.groupBy("_cell").count().collect())
        band_counts = dict(self._listed.groupBy("_band_cell").count().collect())
        costs = [
            value_counts.get(cell, 0) * (band_counts.get(cell, 0) + 1) for cell in cells
        ]
        cost_per_key = max(sum(costs), 1) / (KEYS_PER_TASK * num_tasks)
        salt_counts = (
            max(
                1, min(math.ceil(costs[cell] / cost_per_key), value_counts.get(cell, 0))
            )
            for cell in cells
        )
        return F.expr(f"array({', '.join(map(str, salt_counts))})")


def _bucket_index_sql(value_col: str, splits: list[str], offset: int = 0) -> str:
    """Build a SQL binary search that counts the ascending split points at or below a value. Nulls must come last."""
    if not splits:
        return str(offset)
    mid = len(splits) // 2
    above = _bucket_index_sql(value_col, splits[mid + 1 :], offset + mid + 1)
    below = _bucket_index_sql(value_col, splits[:mid], offset)
    return f"if(`{value_col}` >= {splits[mid]}, {above}, {below})"


def _double_array_sql(numbers: list[float]) -> str:
    return f"array({', '.join(f'{number!r}D' for number in numbers)})"


def match_bands(
    df: DataFrame, bands: DataFrame | BandIndex, value_col: str, how: str = "inner"
) -> DataFrame:
    """Run ``BandIndex.match``. If ``bands`` is a DataFrame, build a one-off index and evaluate ``df`` only once."""
    if isinstance(bands, BandIndex):
        return bands.match(df, value_col, how)
    index = BandIndex(bands)
    return index.match(
        df if index.is_small or df.isStreaming else materialize(df), value_col, how
    )


def explode_band_cells(bands: DataFrame) -> DataFrame:
    """Return one row per band and overlapping ``cell``, for joins with additional keys such as the building."""
    return bands.withColumn("cell", cells_between("low", "high"))


def unpivot_metrics_to_cells(
    df: DataFrame, value_col: str, temperature_col: str, humidity_col: str
) -> DataFrame:
    """Return one row per non-null ``metric``, with its value in ``value_col`` and that value's ``cell``."""
    unpivoted = unpivot_metrics(
        df, **{value_col: [temperature_col, humidity_col]}
    ).where(F.col(value_col).isNotNull())
    return unpivoted.withColumn("cell", cell_id(value_col))


def is_inside(value_col: str) -> Column:
    """Return whether a value joined to a band by cell lies strictly inside that band."""
    return (F.col(value_col) > F.col("low")) & (F.col(value_col) < F.col("high"))


def unpivot_metric_means(windows: DataFrame) -> DataFrame:
    """Return two rows per window, each with one metric's ``mean_value`` and ``value_count``."""
    return unpivot_metrics(
        windows, mean_value=["t_avg", "h_avg"], value_count=["t_count", "h_count"]
    )


def match_windows(
    windows: DataFrame, bands: DataFrame | BandIndex, how: str = "inner"
) -> DataFrame:
    """Join each window to the bands that contain its mean. A rule that matches on both metrics yields two rows.

    The windows are read once. A union of temperature and humidity branches would give the same rows in batch,
    but in streaming it duplicates the window state and only one copy follows the watermark.
    """
    return match_bands(unpivot_metric_means(windows), bands, "mean_value", how)
