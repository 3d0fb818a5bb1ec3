"""Best-fit bin packing of pieces into fixed-capacity sequences, in bulk-synchronous steps.

Each step sorts the pending pieces together with the gaps (free space) of open sequences by descending size. Assignment
then reduces to bracket matching: a gap is an opening bracket, a piece is a closing bracket, and each piece matches the
tightest gap not taken by an earlier piece. Bracket depth is a prefix sum, computed in parallel over ranges of the sort
order, and matching brackets are adjacent at the same depth. The gaps are then reduced for the next step.

A step only considers pieces more than half as long as the longest, so short pieces do not fragment gaps that longer
ones need. A gap that fits the longest piece several times takes that many pieces at once. The number of steps is
therefore logarithmic in the capacity. A new sequence is opened only when the counts prove that the existing gaps are
insufficient.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airwarden.llm.rows import pack_columns, unpack_columns
from airwarden.llm.texts import (
    as_lists,
    offsets_to_parent_indices,
    counts_to_offsets,
    to_utf8_buffer,
)
from airwarden.session import get_parallelism, get_tuning_setting
from airwarden.sources.files import Scratch, materialize

_MIN_RANGE_ROWS = 2_000
_TARGET_RANGE_ROWS = 2_000_000
_MAX_RANGES = 100_000
_RANGES_PER_CORE = 4
_TOKENS_PER_BATCH = 1 << 20
_MODEL_INPUT_COLUMNS = ("input_ids", "position_ids", "segment_ids")


def pack_best_fit(
    pieces: DataFrame, capacity: int = 4096, *, length_col: str = "length"
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within that sequence, both zero-based and contiguous.

    Every row is a separate piece, including duplicates; ties in length are broken by a hash of the input position. Rows
    with a null or non-positive length use no space and get nulls. Raises ``ValueError`` if a piece exceeds the
    capacity. The steps only process ids and sizes, and the driver collects at most two counts per length and one per
    range. The other columns are materialized once and joined back at the end.
    """
    spark = pieces.sparkSession
    df = materialize(
        pack_columns(
            pieces,
            id=F.monotonically_increasing_id(),
            size=F.col(length_col).cast("long"),
        )
    )
    state = df.where("size > 0").select("id", "size", F.lit(False).alias("is_gap"))
    assignment_dfs = [
        spark.range(0).selectExpr("id", "id AS sequence_id", "id AS offset")
    ]
    num_open = 0
    with Scratch() as scratch:
        while (pending := _Census.of(state, capacity)).pieces.any():
            histogram = pending.upper_half()
            num_new = histogram.sequences_needed()
            new_gaps = spark.range(num_open, num_open + num_new).selectExpr(
                "id", f"{capacity}L AS size", "true AS is_gap"
            )
            candidates = state.where(F.col("size") >= int(pending.lengths[0])).union(
                new_gaps
            )
            result = scratch.materialize(
                _step(candidates, histogram.with_empty(num_new), capacity)
            )
            assignment_dfs.append(
                result.where("offset IS NOT NULL").select("id", "sequence_id", "offset")
            )
            state, num_open = (
                result.where("offset IS NULL").select(*state.columns),
                num_open + num_new,
            )
        assignments = materialize(functools.reduce(DataFrame.union, assignment_dfs))
    return unpack_columns(
        df.join(assignments, "id", "left"),
        sequence_id=F.col("sequence_id"),
        offset=F.col("offset"),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed token pieces into one row per sequence, with its ``ids``, ``length`` and piece ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("length")
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        "length",
        F.col("parts.offset").alias("offsets"),
    )


def build_model_inputs(
    pieces: DataFrame, capacity: int = 4096, *, pad_id: int = 0
) -> DataFrame:
    """Build training inputs from packed token pieces: one row per sequence, with three arrays of length ``capacity``.

    ``segment_ids`` numbers the pieces in a sequence from 1 so attention can be masked per piece, and ``position_ids``
    resets to 0 for each piece. In the trailing padding both are 0 and ``input_ids`` is ``pad_id``. Rows with no
    assigned sequence are dropped, and a sequence that exceeds the capacity fails the job.
    """

    def pad_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_per_batch = max(1, _TOKENS_PER_BATCH // capacity)
        for batch in batches:
            for start in range(0, batch.num_rows, rows_per_batch):
                yield _pad_sequences(
                    batch.slice(start, rows_per_batch), capacity, pad_id
                )

    schema = ", ".join(
        ["sequence_id bigint", *(f"{name} array<int>" for name in _MODEL_INPUT_COLUMNS)]
    )
    return assemble_sequences(pieces.where("sequence_id IS NOT NULL")).mapInArrow(
        pad_batches, schema
    )


def sequence_count_lower_bound(
    pieces: DataFrame, capacity: int = 4096, *, length_col: str = "length"
) -> int:
    """Return a lower bound on the sequence count of any packing, to gauge how far a packing may be from optimal."""
    state = pieces.select(
        F.col(length_col).cast("long").alias("size"), F.lit(False).alias("is_gap")
    )
    counts = _Census.of(state.where("size > 0"), capacity).pieces
    # Pieces over half the capacity each need their own sequence; the smaller pieces can only use the gaps these leave.
    large_counts = counts * (2 * np.arange(capacity + 1) > capacity)
    remaining = _Census(counts - large_counts, large_counts[::-1])
    return int(large_counts.sum()) + (
        remaining.sequences_needed() if remaining.pieces.any() else 0
    )


def _pad_sequences(
    sequences: pa.RecordBatch, capacity: int, pad_id: int
) -> pa.RecordBatch:
    lengths = sequences["length"].to_numpy()
    offsets = sequences["offsets"]
    if lengths.max() > capacity:
        raise ValueError(
            f"a sequence of {lengths.max()} tokens does not fit a capacity of {capacity}"
        )
    indices = np.arange(capacity, dtype=np.int32)
    is_token = indices < lengths[:, None]
    ids = np.full(is_token.shape, pad_id, np.int32)
    is_piece_start = np.zeros_like(is_token)
    ids[is_token] = to_utf8_buffer(sequences["ids"])[0].view("<u4")
    is_piece_start[
        offsets_to_parent_indices(
            counts_to_offsets(offsets.value_lengths().to_numpy())
        ),
        offsets.flatten().to_numpy(),
    ] = True
    positions = indices - np.maximum.accumulate(indices * is_piece_start, axis=1)
    arrays = (
        ids,
        positions * is_token,
        is_piece_start.cumsum(axis=1, dtype=np.int32) * is_token,
    )
    return pa.record_batch(
        [sequences["sequence_id"], *map(as_lists, arrays)],
        names=["sequence_id", *_MODEL_INPUT_COLUMNS],
    )


@dataclass(frozen=True)
class _Census:
    """Histograms of pending piece sizes and gap sizes, indexed by size up to the capacity."""

    pieces: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, state: DataFrame, capacity: int) -> "_Census":
        size = F.least("size", F.lit(capacity + 1))
        is_gap, sizes, totals = (
            state.groupBy(F.col("is_gap").cast("int"), size).count().toArrow().columns
        )
        counts = np.zeros((2, capacity + 2), np.int64)
        counts[is_gap.to_numpy(), sizes.to_numpy()] = totals.to_numpy()
        if counts[0, -1]:
            raise ValueError(
                f"{counts[0, -1]} pieces are longer than the capacity of {capacity}"
            )
        return cls(*counts[:, :-1])

    @property
    def lengths(self) -> np.ndarray:
        return np.flatnonzero(self.pieces)

    def upper_half(self) -> "_Census":
        return _Census(
            self.pieces * (2 * np.arange(len(self.pieces)) > self.lengths[-1]),
            self.gaps,
        )

    def with_empty(self, count: int) -> "_Census":
        return _Census(self.pieces, np.append(self.gaps[:-1], self.gaps[-1] + count))

    def sequences_needed(self) -> int:
        """Return a lower bound on new sequences: pieces at or above each length must fit by total size and count."""

        def suffix_sum(values: np.ndarray) -> np.ndarray:
            return np.cumsum(values[::-1])[::-1]

        sizes = np.arange(len(self.gaps))
        lengths = self.lengths
        capacity = sizes[-1]
        gaps_at_least = suffix_sum(self.gaps)
        excess_size = suffix_sum((self.pieces - self.gaps) * sizes)[lengths]
        excess_count = suffix_sum(self.pieces)[lengths] - [
            gaps_at_least[length::length].sum() for length in lengths
        ]
        return int(
            max(
                0,
                -(-excess_size // capacity).min(),
                -(-excess_count // (capacity // lengths)).min(),
            )
        )

    def slots(self) -> np.ndarray:
        """Return how many pieces a gap of each size may take this step. Total slots never exceed pieces plus gaps."""
        sizes = np.arange(len(self.gaps))
        lengths = self.lengths
        guaranteed_slots = sizes // lengths[-1]
        remaining_pieces = np.maximum(
            self.pieces.sum() - counts_to_offsets(guaranteed_slots * self.gaps)[:-1], 0
        )
        needed_slots = -(-remaining_pieces // np.maximum(self.gaps, 1))
        return np.minimum(
            np.maximum(guaranteed_slots, sizes >= lengths[0]), needed_slots
        )

    def classes(self) -> pa.Table:
        """Return the active size classes with their ``slots`` and ranks, by descending size with gaps before pieces."""
        slots = np.stack([np.ones_like(self.pieces), self.slots()], axis=1).ravel()[
            ::-1
        ]
        rank_counts = np.stack([self.pieces, self.gaps], axis=1).ravel()[::-1] * slots
        sizes, is_gap = np.divmod(np.arange(len(rank_counts))[::-1], 2)
        columns = [
            sizes,
            is_gap == 1,
            slots,
            counts_to_offsets(rank_counts)[:-1],
            rank_counts,
        ]
        return pa.table(
            columns, names=["size", "is_gap", "slots", "first", "ranks"]
        ).filter(rank_counts > 0)


def _step(state: DataFrame, histogram: _Census, capacity: int) -> DataFrame:
    """Run one packing step, with one bracket per active piece and gap slot. Inactive rows pass through unchanged.

    Rows of the same size are hash-distributed over that size's ranks, which avoids skew across ranges even if all
    pieces have the same length.
    """
    spark = state.sparkSession
    size_classes = histogram.classes()
    total = int(size_classes["ranks"].to_numpy().sum())
    target_rows = min(
        total // (_RANGES_PER_CORE * get_parallelism(spark)), _TARGET_RANGE_ROWS
    )
    range_rows = max(
        get_tuning_setting(spark, "sliceRows", max(target_rows, _MIN_RANGE_ROWS)),
        total // _MAX_RANGES,
    )
    classified = state.join(
        F.broadcast(spark.createDataFrame(size_classes)), ["size", "is_gap"], "left"
    )
    brackets = classified.where("slots IS NOT NULL").selectExpr(
        *state.columns,
        "first + pmod(xxhash64(id), ranks) AS rank",
        "explode(sequence(1, slots)) AS slot",
    )
    updated = _fill_gaps(
        _match_pieces_to_gaps(
            _with_depths(brackets.withColumn("range", F.expr(f"rank DIV {range_rows}")))
        ),
        capacity,
    )
    inactive = classified.where("slots IS NULL").select(*state.columns)
    return updated.coalesce(math.ceil(total / range_rows)).unionByName(
        inactive, allowMissingColumns=True
    )


def _with_depths(brackets: DataFrame) -> DataFrame:
    """Add the bracket ``depth``: a running sum within each range, offset by the total of the preceding ranges."""
    delta = F.when(F.col("is_gap"), 1).otherwise(-1)
    totals = (
        brackets.groupBy("range")
        .agg(F.sum(delta).alias("change"))
        .toArrow()
        .sort_by("range")
    )
    offsets = pa.table(
        {
            "range": totals["range"],
            "carried": counts_to_offsets(totals["change"].to_numpy())[:-1],
        }
    )
    window = (
        Window.partitionBy("range")
        .orderBy("rank", "id", "slot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = (
        F.col("carried") + F.sum(delta).over(window) + (~F.col("is_gap")).cast("int")
    )
    with_offsets = brackets.join(
        F.broadcast(brackets.sparkSession.createDataFrame(offsets)), "range"
    )
    return with_offsets.withColumn("depth", depth)


def _match_pieces_to_gaps(brackets: DataFrame) -> DataFrame:
    """Add each row's ``sequence_id`` and that sequence's free space (``room``). Both are null for unmatched pieces.

    At a given depth, gaps and pieces alternate with at most one of each per size, so a piece matches the preceding gap.
    """
    gap_info = F.struct(F.col("id").alias("sequence_id"), F.col("size").alias("room"))
    gap = F.when(F.col("is_gap"), gap_info).otherwise(
        F.lag(gap_info).over(Window.partitionBy("depth").orderBy("rank"))
    )
    return (
        brackets.withColumn("gap", gap)
        .where("slot = 1")
        .select("id", "size", "is_gap", "gap.*")
    )


def _fill_gaps(matches: DataFrame, capacity: int) -> DataFrame:
    """Append matched pieces to their sequences, setting each piece's ``offset`` and each gap's remaining ``size``."""
    window = Window.partitionBy(F.coalesce("sequence_id", -1 - F.col("id"))).orderBy(
        "is_gap", F.desc("size"), "id"
    )
    remaining = F.col("room") - (
        F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, 0))
        - F.col("size")
    )
    size = "if(is_gap, left, size) AS size"
    offset = f"if(is_gap, NULL, {capacity} - left) AS offset"
    return matches.withColumn("left", remaining).selectExpr(
        "id", size, "is_gap", "sequence_id", offset
    )
