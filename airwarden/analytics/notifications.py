"""Throttle threshold alerts to at most one notification per sensor and metric in each cooldown period.

Whether a breach triggers a notification depends on the previous notification, but a high-volume sensor's slices are
still processed in parallel. For any incoming state, a slice's first notification falls within one cooldown of its
start or on the next breach after that. Each slice is therefore summarised as a mapping from these entry points to the
resulting last notification, and the mappings are chained from the sensor's first breach.
"""

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airwarden.functions import clock
from airwarden.functions.measures import unpivot_breaches, all_not_null
from airwarden.operators.graphs import find_reachable_nodes
from airwarden.operators.readings import select_timed_readings
from airwarden.operators.recurrences import STATE, Recurrence, throttled, with_state
from airwarden.operators.sequences import SLICE, Sequences, after
from airwarden.settings import METRICS, DEFAULT_LIMITS, Limits
from airwarden.sources.files import materialize

_SERIES_KEY = ["sensor_id", "metric"]
_OUTCOME_SCHEMA = (
    f"sensor_id bigint, metric string, {SLICE} int, at bigint, leads_to bigint"
)


def throttled_notifications(
    readings: DataFrame, cooldown_seconds: int = 600, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each notification with its suppressed breach count. Suppressed breaches do not extend the cooldown."""
    if cooldown_seconds < 1:
        raise ValueError("the cooldown must be at least a second")
    cooldown = cooldown_seconds * clock.SECOND
    breaches = unpivot_breaches(
        select_timed_readings(readings, *METRICS), limits
    ).select(
        *_SERIES_KEY, F.unix_micros("event_ts").alias("at"), "reading_id", "measure"
    )
    breaches_with_state = with_state(
        Sequences.of(breaches, _SERIES_KEY, ["at", "reading_id"], distinct=True),
        Recurrence(functools.partial(throttled, cooldown), ["at", "at"], "bigint"),
        lambda sequences: _last_notified_before_slices(sequences, cooldown),
    )
    is_suppressed = F.coalesce(F.col("at") < F.col(STATE) + cooldown, F.lit(False))
    notified_at = (
        F.when(is_suppressed, F.col(STATE)).otherwise(F.col("at")).alias("notified_at")
    )
    notifications = breaches_with_state.groupBy(*_SERIES_KEY, notified_at).agg(
        *(
            F.max(F.when(~is_suppressed, F.col(name))).alias(name)
            for name in ("reading_id", "measure")
        ),
        F.count_if(is_suppressed).alias("suppressed_count"),
    )
    event_ts = F.timestamp_micros("notified_at").alias("event_ts")
    return notifications.select(
        "reading_id", "metric", "sensor_id", event_ts, "measure", "suppressed_count"
    )


def _last_notified_before_slices(sequences: Sequences, cooldown: int) -> DataFrame:
    def summarise_slice(slice_pdf: pd.DataFrame) -> pd.DataFrame:
        return _compute_slice_outcomes(slice_pdf, cooldown)

    slices = sequences.rows.select(*sequences.partition, "at").groupBy(
        *sequences.partition
    )
    return _resolve_chain_by_pointer_jumping(
        materialize(slices.applyInPandas(summarise_slice, _OUTCOME_SCHEMA)), cooldown
    )


def _resolve_chain_by_pointer_jumping(outcomes: DataFrame, cooldown: int) -> DataFrame:
    """Find the last notification before each slice by pointer jumping over the slice summaries.

    With dense breaches, summaries can be as large as their slices, so they are never traversed in a single task.
    Each node is a candidate last notification of a slice, with an edge to the node that would follow it.
    """
    node = F.struct(*_SERIES_KEY, SLICE, "leads_to")
    entries = outcomes.select(
        *_SERIES_KEY, "at", F.lit(True).alias("is_entry"), node.alias("node")
    )
    cooldown_ends = outcomes.select(
        *_SERIES_KEY, F.col("leads_to") + cooldown, F.lit(False), node
    )
    timeline = Sequences.of(
        entries.union(cooldown_ends), _SERIES_KEY, ["at", "is_entry"]
    )
    entry = F.when(F.col("is_entry"), F.struct("at", "node"))
    with_next_entry = timeline.scan(first_due=after(F.min, entry)).rows.where(
        ~F.col("is_entry") & all_not_null("first_due")
    )
    # Deduplicate: several entry points in a slice can map to the same node, which must have only one outgoing edge.
    edges = with_next_entry.select(
        "node", F.col("first_due.node").alias("next")
    ).distinct()
    start_nodes = (
        entries.groupBy(*_SERIES_KEY)
        .agg(F.min(entry)["node"].alias("node"))
        .select("node")
    )
    notified = find_reachable_nodes(start_nodes, edges).select("node.*")

    preceding_window = (
        Window.partitionBy(*_SERIES_KEY)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    all_slices = (
        outcomes.select(*_SERIES_KEY, SLICE)
        .distinct()
        .join(notified, [*_SERIES_KEY, SLICE], "left")
    )
    return all_slices.select(
        *_SERIES_KEY, SLICE, F.max("leads_to").over(preceding_window).alias(STATE)
    )


def _compute_slice_outcomes(slice_pdf: pd.DataFrame, cooldown: int) -> pd.DataFrame:
    """Map each candidate first notification (``at``) to the slice's resulting last notification (``leads_to``)."""
    times = np.unique(slice_pdf["at"].to_numpy())
    next_idx = np.searchsorted(times, times + cooldown)
    last_idx = np.where(next_idx < len(times), next_idx, np.arange(len(times)))
    while (last_idx[last_idx] != last_idx).any():
        last_idx = last_idx[last_idx]
    entry_idx = np.arange(min(next_idx[0] + 1, len(times)))
    # Among consecutive entry points with the same outcome, keep only the latest.
    entry_idx = entry_idx[np.append(np.diff(last_idx[entry_idx]) != 0, True)]
    key = {name: slice_pdf[name].iloc[0] for name in (*_SERIES_KEY, SLICE)}
    return pd.DataFrame(
        {**key, "at": times[entry_idx], "leads_to": times[last_idx[entry_idx]]}
    )
