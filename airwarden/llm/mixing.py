"""Mix sources according to target weights, with an exact word budget per source.

Each document gets a hash key, which defines a deterministic pseudo-random order within its source. A source is repeated
for as many full epochs as its budget allows, followed by a partial epoch that stops where the cumulative word count
reaches the remaining budget. The cutoffs take one row per source, so document text is never shuffled.
"""

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airwarden.llm.rows import pack_columns, unpack_columns
from airwarden.sources.files import Scratch, materialize

Weights = Mapping[str | None, float] | Sequence[float]

_ROWS_PER_RANGE = 100_000
_RANGES_PER_PARTITION = 16
_RANGES_PER_BLOCK = 16
_MAX_RANGES = 500_000


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Return 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def allocate_by_weight(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[Fraction]
) -> list[Fraction]:
    """Split a total by weight, redistributing any excess over a cap to the other shares, up to their own caps."""
    shares = [Fraction(0)] * len(caps)
    remaining_weight = sum(weights)
    for index in sorted(
        (i for i, weight in enumerate(weights) if weight > 0),
        key=lambda i: caps[i] / weights[i],
    ):
        shares[index] = min(caps[index], total * weights[index] / remaining_weight)
        total = total - shares[index]
        remaining_weight = remaining_weight - weights[index]
    return shares


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan that determines how many words to take from each document. Created by ``plan_mix``."""

    docs: DataFrame
    key: Column
    source_col: str
    text_col: str
    sized: DataFrame
    cuts: DataFrame

    def allocation(self) -> DataFrame:
        """Return each row's id, ``source``, ``size``, ``source_size``, ``target`` and number of words ``taken``."""
        df = self._with_cuts(self.sized)
        words_taken = F.col("epochs") * F.col("size") + _last_epoch_words()
        return df.select(
            "row.*",
            "source",
            "size",
            "source_size",
            "target",
            words_taken.alias("taken"),
        )

    def rows(self) -> DataFrame:
        """Return the mixed dataset: one row per sampled document and ``epoch``, with the number of words ``taken``.

        The document that exhausts a source's budget is truncated at the cutoff. Documents with no words are excluded.
        """
        df = pack_columns(
            self.docs,
            source=F.col(self.source_col).cast("string"),
            key=self.key,
            size=word_count(F.col(self.text_col)),
        )
        df = self._with_cuts(df).withColumn("last", _last_epoch_words())
        num_epochs = F.when(
            F.col("size") > 0, F.col("epochs") + (F.col("last") > 0).cast("long")
        ).otherwise(0)
        df = df.withColumn(
            "epoch",
            F.explode(F.when(num_epochs > 0, F.sequence(F.lit(0), num_epochs - 1))),
        )
        text = F.col("row")[self.text_col]
        words_taken = F.when(F.col("epoch") < F.col("epochs"), F.col("size")).otherwise(
            F.col("last")
        )
        truncated_text = F.array_join(
            F.slice(F.split(text, r"(?<=\S)(?=\s)"), 1, words_taken.cast("int")), ""
        )
        output_text = F.when(words_taken < F.col("size"), truncated_text).otherwise(
            text
        )
        return unpack_columns(
            df, **{self.text_col: output_text}, epoch=F.col("epoch"), taken=words_taken
        )

    def _with_cuts(self, df: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(self.cuts), F.col("source").eqNullSafe(F.col("name"))
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    scale: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    max_sources: int = 100_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Allocate ``scale`` times the total word count across sources by weight, capping each at ``max_epochs`` epochs.

    ``weights`` is either a mapping by source name, where unlisted sources get 0, or a sequence cycled over the sources
    in code point order. Null is treated as a regular source and sorts last. Each source gets its target, rounded to a
    whole word. Rows with the same id and text share a sort key and are sampled identically, so a budget that ends on
    them may fall short by less than one word per duplicate. Null texts count as zero words. To bound the broadcast
    size, raises ``ValueError`` if there are more than ``max_sources`` sources.
    """
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col, text_col), 1)
    source = F.col(source_col).cast("string")
    size = word_count(F.col(text_col))
    sizes = materialize(
        docs.select(
            F.struct(id_col).alias("row"),
            source.alias("source"),
            key.alias("key"),
            size.alias("size"),
        )
    )
    totals = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        .take(max_sources + 1)
    )
    if len(totals) > max_sources:
        raise ValueError(f"{source_col} holds more than {max_sources} sources")
    totals.sort(key=lambda total: (total.source is None, total.source))
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    budgets = docs.sparkSession.createDataFrame(
        _compute_source_budgets(totals, weights, scale, max_epochs, num_partitions)
    )
    with Scratch() as scratch:
        cutoffs = materialize(
            budgets.join(_find_cutoff_keys(sizes, budgets, scratch), "number", "left")
        )
    return MixPlan(docs, key, source_col, text_col, sizes, cutoffs)


def _compute_source_budgets(
    totals: list, weights: Weights, scale: float, max_epochs: float, num_partitions: int
) -> pa.Table:
    """Compute each source's target as full epochs plus a remainder, and the number of key ranges used to sort it."""
    names = [total.source for total in totals]
    sizes = [total.size for total in totals]
    weight_iter = (
        (weights.get(name, 0) for name in names)
        if isinstance(weights, Mapping)
        else itertools.cycle(weights)
    )
    exact_weights = [
        Fraction(weight) for weight in itertools.islice(weight_iter, len(names))
    ]
    targets = allocate_by_weight(
        Fraction(scale) * sum(sizes),
        exact_weights,
        [Fraction(max_epochs) * size for size in sizes],
    )
    epoch_splits = [
        divmod(round(target), size or 1)
        for target, size in zip(targets, sizes, strict=True)
    ]
    row_count = sum(total.rows for total in totals)
    num_ranges = min(
        _MAX_RANGES,
        max(_RANGES_PER_PARTITION * num_partitions, row_count // _ROWS_PER_RANGE),
    )
    return pa.table(
        {
            "number": pa.array(range(len(names)), pa.int32()),
            "name": pa.array(names, pa.string()),
            "source_size": pa.array(sizes, pa.int64()),
            "target": pa.array(map(float, targets), pa.float64()),
            "epochs": pa.array([epochs for epochs, _ in epoch_splits], pa.int64()),
            "rest": pa.array([remainder for _, remainder in epoch_splits], pa.int64()),
            "ranges": pa.array(
                [math.ceil(num_ranges * total.rows / row_count) for total in totals],
                pa.int64(),
            ),
        }
    )


def _find_cutoff_keys(
    sizes: DataFrame, budgets: DataFrame, scratch: Scratch
) -> DataFrame:
    """For each source with a partial epoch, find the cutoff key and the words to take from each row with that key.

    Keys are uniformly distributed, so equal-width ranges are balanced regardless of source size. Prefix sums are
    computed within each range and offset by the total of the preceding ranges, which is itself computed in blocks.
    """
    df = sizes.join(
        F.broadcast(budgets), F.col("source").eqNullSafe(F.col("name"))
    ).where("size > 0")
    key_range = F.floor(F.col("key") / 2.0**63 * F.col("ranges")).alias("range")
    key_totals = df.groupBy("number", "rest", key_range, "key").agg(
        F.sum("size").alias("words"), F.count("*").alias("copies")
    )
    key_totals = scratch.materialize(key_totals)

    def sum_preceding_words(order_col: str, *partition_cols: str) -> Column:
        return F.sum("words").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col("words")

    block = F.floor(F.col("range") / _RANGES_PER_BLOCK).alias("block")
    range_totals = key_totals.groupBy("number", block, "range").agg(
        F.sum("words").alias("words")
    )
    block_totals = range_totals.groupBy("number", "block").agg(
        F.sum("words").alias("words")
    )
    block_offsets = block_totals.select(
        "number", "block", sum_preceding_words("block", "number").alias("offset")
    )
    range_offsets = range_totals.join(
        F.broadcast(block_offsets), ["number", "block"]
    ).select(
        "number",
        "range",
        (F.col("offset") + sum_preceding_words("range", "number", "block")).alias(
            "offset"
        ),
    )
    remaining = (
        F.col("rest") - F.col("offset") - sum_preceding_words("key", "number", "range")
    )
    key_budgets = key_totals.join(
        F.broadcast(range_offsets), ["number", "range"]
    ).withColumn("left", remaining)
    return key_budgets.where(F.col("left").between(1, F.col("words"))).select(
        "number",
        F.col("key").alias("cut_key"),
        F.expr("left DIV copies").alias("cut_words"),
    )


def _last_epoch_words() -> Column:
    words_at_cutoff = F.when(
        F.col("key") == F.col("cut_key"), F.least("cut_words", "size")
    ).otherwise(0)
    return F.when(F.col("key") < F.col("cut_key"), F.col("size")).otherwise(
        words_at_cutoff
    )
