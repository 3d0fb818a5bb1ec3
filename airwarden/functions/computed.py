"""Add derived columns whose expressions are evaluated exactly once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but prevent re-evaluation of expensive expressions.

    The optimizer inlines a projected expression into every filter and join that references it, so a payload would be
    parsed once per condition. Wrapping the expressions in a generator prevents this.
    """
    computed_struct = F.struct(
        *(column.alias(name) for name, column in columns.items())
    )
    return rows.select("*", F.inline(F.array(computed_struct)))
