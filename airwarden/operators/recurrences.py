"""Stateful scans that window functions cannot express, because each step depends on the previous result."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airwarden.operators.sequences import Sequences

STATE = "state"


@dataclass(frozen=True)
class Recurrence:
    """``kernel(opens, seeds, *inputs)`` returns the state after each row in a batch of consecutive sequences.

    ``opens`` flags the first row of each sequence. There, the masked array ``seeds`` holds the initial state, if any.
    """

    kernel: Callable[..., np.ndarray]
    inputs: Sequence[str]
    state_type: str


def linear_scan(
    opens: np.ndarray,
    seeds: np.ma.MaskedArray,
    factors: np.ndarray | float,
    offsets: np.ndarray,
    defaults: np.ndarray,
) -> np.ndarray:
    """Prefix-scan ``state * factor + offset`` by stride doubling, using ``defaults`` where there is no prior state."""
    first_states = np.where(
        np.ma.getmaskarray(seeds), defaults, seeds.filled(0) * factors + offsets
    )
    factors = np.where(opens, 0.0, factors)
    states = np.where(opens, first_states, offsets)
    stride = 1
    while factors[stride:].any():
        states[stride:] += factors[stride:] * states[:-stride]
        factors[stride:] = factors[stride:] * factors[:-stride]
        stride *= 2
    return states


def throttled(
    wait: int,
    opens: np.ndarray,
    seeds: np.ma.MaskedArray,
    times: np.ndarray,
    outcomes: np.ndarray,
) -> np.ndarray:
    """Compute throttle states: a row is accepted if ``time >= state + wait``, and its outcome becomes the new state.

    ``times`` must be ascending within each sequence. Each row points to the next row that would be accepted after it,
    and the chain from each sequence's start is resolved by pointer jumping.
    """
    row_count = len(times)
    starts = np.flatnonzero(opens)
    sequence_ids = np.cumsum(opens) - 1
    unique_times = np.unique(times)
    sort_keys = sequence_ids * (len(unique_times) + 1) + np.searchsorted(
        unique_times, times
    )

    def find_first_eligible(
        target_ids: np.ndarray, min_times: np.ndarray
    ) -> np.ndarray:
        indices = np.searchsorted(
            sort_keys,
            target_ids * (len(unique_times) + 1)
            + np.searchsorted(unique_times, min_times),
        )
        return np.where(
            np.append(sequence_ids, -1)[indices] == target_ids, indices, row_count
        )

    accepted = np.zeros(row_count + 1, bool)
    accepted[
        find_first_eligible(
            sequence_ids[starts], (seeds[starts] + wait).filled(np.iinfo(np.int64).min)
        )
    ] = True
    next_indices = np.append(
        find_first_eligible(sequence_ids, outcomes + wait), row_count
    )
    while (next_indices < row_count).any():
        accepted[next_indices[accepted]] = True
        next_indices = next_indices[next_indices]
    state_indices = np.maximum.accumulate(
        np.where(accepted[:row_count] | opens, np.arange(row_count), 0)
    )
    return np.where(
        accepted[state_indices], outcomes[state_indices], seeds.filled(0)[state_indices]
    )


def with_state(
    sequences: Sequences,
    recurrence: Recurrence,
    compute_seeds: Callable[[Sequences], DataFrame],
) -> DataFrame:
    """Add a ``state`` column holding the recurrence's state before each row.

    All slices are scanned in parallel. ``compute_seeds`` receives the rows of keys that span multiple slices, and must
    derive each slice's initial ``state`` from per-slice summaries.
    """
    if not sequences.is_cut:
        return scan_partitions(
            sequences.together().rows, sequences.partition, sequences.order, recurrence
        )
    seeded = sequences.together().with_slice_values(
        compute_seeds(sequences.where(sequences.has_cut_key()))
    )
    return _scan_from_seeds(
        seeded.rows, sequences.partition, sequences.order, recurrence
    )


def scan_partitions(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    recurrence: Recurrence,
) -> DataFrame:
    """Add a ``state`` column, starting each partition from a null state."""
    return _scan_from_seeds(
        df.withColumn(STATE, F.lit(None).cast(recurrence.state_type)),
        partition_by,
        order_by,
        recurrence,
    )


def _scan_from_seeds(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    recurrence: Recurrence,
) -> DataFrame:
    """Replace the seeds in ``state`` with the running state. Streams Arrow batches to avoid buffering whole groups."""
    kernel = recurrence.kernel
    inputs = list(recurrence.inputs)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_state = None
        for batch in batches:
            opens = batch["_opens"].to_numpy(zero_copy_only=False).copy()
            seed_column = batch[STATE]
            seeds = np.ma.array(
                seed_column.fill_null(0).to_numpy(),
                mask=np.array(seed_column.is_null()),
                copy=True,
            )
            if not opens[0]:
                opens[0], seeds[0] = True, last_state
            states_after = kernel(
                opens, seeds, *(batch[name].to_numpy() for name in inputs)
            )
            states_before = np.ma.where(opens, seeds, np.roll(states_after, 1))
            last_state = states_after[-1]
            states = pa.array(
                states_before.data,
                seed_column.type,
                mask=np.ma.getmaskarray(states_before),
            )
            yield batch.set_column(
                batch.schema.get_field_index(STATE), STATE, states
            ).drop_columns("_opens")

    opens = (
        F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)) == 1
    )
    return (
        df.withColumn("_opens", opens)
        .sortWithinPartitions(*partition_by, *order_by)
        .mapInArrow(scan_batches, df.schema)
    )
