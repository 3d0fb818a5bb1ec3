"""Exact quantiles of a DataFrame without a global sort."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BINS = 4_096


def exact_quantiles(
    df: DataFrame, column: Column, probabilities: Sequence[Fraction]
) -> list[int]:
    """Return the integer at rank ``ceil(p * n)`` of the ``n`` non-null values for each ``p``, or ``[]`` if ``n`` is 0.

    For each quantile, a pass builds a histogram of a few thousand bins over its candidate range, then narrows that
    range to one bin. Only per-bin aggregates are shuffled, and a few passes cover any 64-bit range.
    """
    values_df = df.select(column.alias("number"))
    count, min_value, max_value = values_df.agg(
        F.count("number"), F.min("number"), F.max("number")
    ).first()
    if not count:
        return []
    searches = [
        (math.ceil(probability * count), min_value, max_value)
        for probability in probabilities
    ]
    while any(low < high for _, low, high in searches):
        ranges = sorted({(low, high) for _, low, high in searches})
        when_clauses = " ".join(
            f"WHEN number BETWEEN {low} AND {high} THEN struct({index} AS range, "
            f"number div {(high - low) // _BINS + 1} AS bin)"
            for index, (low, high) in enumerate(ranges)
        )
        bins_df = values_df.groupBy(F.expr(f"CASE {when_clauses} END")).agg(
            F.min("number"), F.max("number"), F.count("*")
        )
        histogram = sorted(
            tuple(row[1:]) for row in bins_df.collect() if row[0] is not None
        )
        searches = [_narrow_range(*search, histogram) for search in searches]
    return [low for _, low, _ in searches]


def _narrow_range(
    rank: int, low: int, high: int, bins: Sequence[tuple[int, int, int]]
) -> tuple[int, int, int]:
    for bin_min, bin_max, count in bins:
        if low <= bin_min <= high:
            if rank <= count:
                return rank, bin_min, bin_max
            rank -= count
    raise RuntimeError("the rows changed between two passes")
