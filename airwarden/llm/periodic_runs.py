"""Detect consecutive verbatim repetition in text, as produced by looping generators and broken scrapers.

A run with period q contains a long span in which every word equals the word q positions later. Anchors spaced no
farther apart than that span's length are guaranteed to hit it, and the anchor count over all periods is a harmonic sum.
The text's run-length grammar gives the exact longest common extension at each anchor, in both directions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airwarden.llm.recompression import Grammar
from airwarden.llm.rows import pack_columns, unpack_columns
from airwarden.llm.texts import (
    CASE_PRESERVING_TRANSLATION,
    SPACE,
    Words,
    expand_ranges,
    group_into_lists,
    make_chunked_text_udf,
    counts_to_offsets,
    to_utf8_buffer,
)

_RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"
_CHUNK_BYTES = 1 << 20
_ANCHOR_BATCH_SIZE = 1 << 19


def find_runs(
    docs: DataFrame,
    *,
    min_words: int = 24,
    min_repeats: int = 3,
    text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, the text's periodic ``runs``, and a ``collapsed`` text with each run reduced to one period.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal span of words under its
    smallest ``period``, with a ``length`` of at least ``min_words`` words and at least ``min_repeats`` periods. Runs
    may overlap or nest, and are sorted by ``start``, then period. ``collapsed`` omits every word that falls after the
    first period of any run containing it, and joins the remaining words with single spaces.

    Null or blank text yields zero words, no runs and an empty collapsed text. Each row is processed independently and
    in full, so duplicates are preserved and there is no shuffle. A task needs about 150 bytes of memory per word of its
    longest text.
    """
    find_udf = make_chunked_text_udf(
        _RunFinder(min_words, min_repeats).describe, _RESULT_SCHEMA, _CHUNK_BYTES
    )
    df = pack_columns(docs, found=find_udf(F.col(text_col)))
    result = F.col("found")
    return unpack_columns(
        df,
        n_words=result.n_words,
        runs=result.runs,
        collapsed=result.collapsed.cast("string"),
    )


def collapse_runs(
    docs: DataFrame,
    *,
    min_words: int = 24,
    min_repeats: int = 3,
    text_col: str = "text"
) -> DataFrame:
    """Collapse each run (see ``find_runs``) to one period in the text column and add a ``dropped_words`` count.

    Each dropped word is removed with its leading whitespace, and all other bytes are kept. This preserves lines and
    paragraphs, and leaves text without runs unchanged, including null and blank text. No rows are dropped or shuffled.
    """
    collapse_udf = make_chunked_text_udf(
        _RunFinder(min_words, min_repeats).cut,
        "text binary, dropped_words long",
        _CHUNK_BYTES,
    )
    df = pack_columns(
        docs, found=collapse_udf(F.col(text_col)), has_text=F.col(text_col).isNotNull()
    )
    result = F.col("found")
    text = F.when(F.col("has_text"), result.text.cast("string"))
    return unpack_columns(df, **{text_col: text}, dropped_words=result.dropped_words)


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the most repetitions (compared exactly), the first on ties, or null if there are no runs."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run.length * best.period > best.length * run.period, run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)


@dataclass(frozen=True)
class _RunFinder:
    min_words: int
    min_repeats: int

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("a run must hold its period at least twice")

    def cut(self, texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts, CASE_PRESERVING_TRANSLATION)
        starts, ends, periods = self._runs(words)
        keep_mask = _mask_outside_ranges(words, starts + periods, ends)
        columns = [
            _drop_words_preserving_layout(texts, keep_mask),
            np.diff(counts_to_offsets(~keep_mask)[words.bounds]),
        ]
        return pa.StructArray.from_arrays(columns, ["text", "dropped_words"])

    def describe(self, texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts, CASE_PRESERVING_TRANSLATION)
        starts, ends, periods = self._runs(words)
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        runs = pa.StructArray.from_arrays(
            [starts - words.bounds[text_indices], ends - starts, periods],
            ["start", "length", "period"],
        )
        columns = [
            words.counts,
            group_into_lists(text_indices, runs, len(texts)),
            _remove_word_ranges(words, starts + periods, ends),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "runs", "collapsed"])

    def _runs(self, words: Words) -> np.ndarray:
        """Return the start index, exclusive end index and period of each run in a chunk, sorted by start and period."""
        word_ids = words.numbered()
        grammar = Grammar(word_ids, words.bounds)
        run_batches = [np.empty((3, 0), np.int64)]
        for anchors, periods in self._anchors(words):
            matches = np.flatnonzero(word_ids[anchors] == word_ids[anchors + periods])
            anchors = anchors[matches]
            periods = periods[matches]
            query = (
                np.searchsorted(words.bounds, anchors, "right") - 1,
                anchors,
                anchors + periods,
            )
            starts = anchors - grammar.agreeing_before(*query)
            ends = anchors + periods + grammar.agreeing_from(*query)
            run_batches.append(
                _deduplicate_runs(
                    np.stack([starts, ends, periods])[
                        :, ends - starts >= self._least_length(periods)
                    ]
                )
            )
        runs = _deduplicate_runs(np.concatenate(run_batches, axis=1))
        return runs[:, np.lexsort((runs[2], runs[0]))]

    def _least_length(self, periods: np.ndarray) -> np.ndarray:
        return np.maximum(self.min_words, self.min_repeats * periods)

    def _anchors(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of anchors and periods such that every run contains an anchor and the word one period later."""
        period_counts = np.where(
            words.counts >= self.min_words, words.counts // self.min_repeats, 0
        )
        periods = expand_ranges(np.ones_like(period_counts), period_counts)
        spacings = self._least_length(periods) - periods
        counts = (np.repeat(words.counts, period_counts) - periods) // spacings
        origins = np.repeat(words.bounds[:-1] - 1, period_counts)
        splits = (
            np.flatnonzero(
                np.diff(counts_to_offsets(counts)[:-1] // _ANCHOR_BATCH_SIZE)
            )
            + 1
        )
        for origin, spacing, period, count in np.split(
            np.stack([origins, spacings, periods, counts]), splits, axis=1
        ):
            multiples = expand_ranges(np.ones_like(count), count)
            yield np.repeat(origin, count) + multiples * np.repeat(
                spacing, count
            ), np.repeat(period, count)


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Deduplicate runs by start and end, keeping the smallest period. Multiples of that period yield the same span."""
    sorted_runs = runs[:, np.lexsort(runs[::-1])]
    return sorted_runs[:, np.diff(sorted_runs[:2], prepend=-1).any(axis=0)]


def _mask_outside_ranges(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the words outside all of the given ranges, which may overlap."""
    num_bins = len(words.spaces)
    return (
        np.cumsum(
            np.bincount(starts, minlength=num_bins)
            - np.bincount(ends, minlength=num_bins)
        )[:-1]
        == 0
    )


def _drop_words_preserving_layout(texts: pa.Array, keep_mask: np.ndarray) -> pa.Array:
    """Remove each span of dropped words, from the end of the preceding kept word to the end of the span."""
    data, offsets = to_utf8_buffer(texts)
    in_word = np.frombuffer(CASE_PRESERVING_TRANSLATION, np.uint8)[data] != SPACE
    continues_word = np.append(in_word, False)
    continues_word[offsets] = False
    word_ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    cut_points = word_ends[np.flatnonzero(np.diff(keep_mask, append=True))]
    byte_mask = np.repeat(
        np.arange(len(cut_points) + 1) % 2 == 0,
        np.diff(cut_points, prepend=0, append=len(data)),
    )
    removed = counts_to_offsets(cut_points[1::2] - cut_points[::2])[
        np.searchsorted(cut_points[1::2], offsets, "right")
    ]
    buffers = [
        None,
        pa.py_buffer((offsets - removed).astype(np.int32)),
        pa.py_buffer(data[byte_mask]),
    ]
    return pa.Array.from_buffers(pa.binary(), len(texts), buffers)


def _remove_word_ranges(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Remove the given word ranges from each text and join the remaining words with spaces."""
    keep_mask = _mask_outside_ranges(words, starts, ends)
    sizes = np.diff(words.spaces)
    # Each word includes its leading space, except the first word of a text, which is never dropped.
    byte_mask = np.repeat(keep_mask, sizes)
    first_words = words.bounds[:-1][words.counts > 0]
    byte_mask[words.spaces[first_words]] = False
    sizes[first_words] -= 1
    offsets = counts_to_offsets(sizes * keep_mask)[words.bounds].astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(words.data[:-1][byte_mask])]
    return pa.Array.from_buffers(pa.binary(), len(words.counts), buffers)
