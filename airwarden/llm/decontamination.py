"""Benchmark decontamination: detect benchmark passages in documents to keep test data out of the training set."""

import functools
import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airwarden.llm.rows import document_key, pack_columns, unpack_columns
from airwarden.llm.texts import (
    Words,
    make_translation_table,
    distinct,
    expand_ranges,
    group_into_lists,
    make_chunked_text_udf,
    counts_to_offsets,
)
from airwarden.llm.wu_manber import Matcher
from airwarden.sources.files import materialize

_ALPHANUMERIC_TRANSLATION = make_translation_table(
    bytes(range(128)).translate(None, (string.ascii_letters + string.digits).encode())
)
_MATCH_SCHEMA = (
    "words bigint, spans array<struct<start: bigint, end: bigint>>, items array<string>"
)
_CHUNK_BYTES = 2 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    shard_bytes: int = 8 << 20,
    shards_per_pass: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated`` to each row.

    Text is tokenized on non-alphanumeric ASCII characters, with A to Z lower-cased. Each document is searched for every
    sliding window of ``window_words`` words in a benchmark item; a shorter item forms a single window. Words inside a
    match count as hits. Spans are zero-based, end-exclusive word offsets, and ``item_ids`` are sorted as strings.

    Null texts have no words, in both documents and benchmark items. Item ids are deduplicated. An item with a null id
    produces hits but is omitted from ``item_ids``. A row's result depends only on its text.

    The benchmark is sized and then indexed in shards of about ``shard_bytes``, each of which uses about four times that
    in a Python worker. Each pass tokenizes the documents once and searches ``shards_per_pass`` shards, so tune that to
    executor memory. A single pass needs no shuffle. Matches from additional passes are joined back, and each of those
    passes releases its shards when it finishes, which bounds the total broadcast size.
    """
    items = benchmark.select(
        F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text")
    )
    items = items.where(F.col("text").isNotNull()).distinct()
    n_bytes = items.agg(
        F.sum(F.octet_length("text") + F.coalesce(F.octet_length("id"), F.lit(0)) + 1)
    ).first()[0]
    shard_count = max(1, math.ceil((n_bytes or 0) / shard_bytes))

    def broadcast_shards(first_shard: int) -> list[Broadcast]:
        shard_id = F.pmod(F.xxhash64("id", "text"), F.lit(shard_count))
        tables = (
            items.where(shard_id == i).toArrow()
            for i in range(shard_count)[first_shard:][:shards_per_pass]
        )
        return [
            docs.sparkSession.sparkContext.broadcast(
                _WindowIndex.of(table, window_words)
            )
            for table in tables
        ]

    def build_match_column(shards: list[Broadcast]) -> Column:
        return make_chunked_text_udf(
            functools.partial(_search_shards, shards), _MATCH_SCHEMA, _CHUNK_BYTES
        )(F.col(text_col))

    def run_extra_pass(shards: list[Broadcast]) -> DataFrame:
        pass_hits = materialize(
            _distinct_hits(
                docs.select(
                    join_key.alias("document"),
                    build_match_column(shards).alias("found"),
                )
            )
        )
        for shard in shards:
            shard.destroy()
        return pass_hits

    join_key = document_key(id_col, text_col)
    extra_hits = [
        run_extra_pass(broadcast_shards(i))
        for i in range(shards_per_pass, shard_count, shards_per_pass)
    ]
    packed_df = pack_columns(
        docs, document=join_key, found=build_match_column(broadcast_shards(0))
    )
    spans = F.col("found.spans")
    item_ids = F.col("found.items")
    if extra_hits:
        hits = functools.reduce(DataFrame.union, extra_hits)
        hits_by_doc = hits.groupBy("document").agg(
            *(
                F.flatten(F.collect_list(name)).alias(name)
                for name in ("spans", "items")
            )
        )
        packed_df = packed_df.join(hits_by_doc, "document", "left")
        spans = _merge_spans(F.concat(spans, F.coalesce("spans", F.array())))
        item_ids = F.array_union(item_ids, F.coalesce("items", F.array()))
    hit_word_count = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return unpack_columns(
        packed_df,
        n_words=F.col("found.words"),
        n_hit=hit_word_count,
        hit_spans=spans,
        item_ids=F.sort_array(F.array_distinct(item_ids)),
        contaminated=F.size(spans) > 0,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    packed_df = pack_columns(docs, doc_id=F.col(id_col), text=F.col(text_col))
    return unpack_columns(
        find_contamination(packed_df, benchmark).where(~F.col("contaminated"))
    )


def _distinct_hits(matches: DataFrame) -> DataFrame:
    return (
        matches.select("document", "found.spans", "found.items")
        .where(F.size("spans") > 0)
        .distinct()
    )


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent."""

    def merge_or_append(merged: Column, span: Column) -> Column:
        last = F.try_element_at(merged, F.lit(-1))
        extended_span = last.withField("end", F.greatest(last["end"], span["end"]))
        updated_spans = F.array_append(
            F.slice(merged, 1, F.size(merged) - 1), extended_span
        )
        return F.when(last["end"] >= span["start"], updated_spans).otherwise(
            F.array_append(merged, span)
        )

    return F.aggregate(
        F.sort_array(spans),
        F.array().cast("array<struct<start: bigint, end: bigint>>"),
        merge_or_append,
    )


@dataclass(frozen=True)
class _WindowIndex:
    """Pattern index of a shard's distinct word windows. Patterns are space-padded so that only whole words match."""

    matcher: Matcher
    word_counts: np.ndarray
    item_bounds: np.ndarray
    """Pattern ``p`` belongs to the items ``item_numbers[item_bounds[p]:item_bounds[p + 1]]``."""
    item_numbers: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "_WindowIndex":
        words = Words.of(items["text"].combine_chunks(), _ALPHANUMERIC_TRANSLATION)
        text_idx, first, end = words.windows(window_words)
        word_ids = words.numbered()
        pattern_ids = np.zeros(len(first), np.int64)
        for offset in range(window_words):
            word_codes = np.where(
                first + offset < end,
                word_ids[np.minimum(first + offset, end - 1)] + 1,
                0,
            )
            _, unique_idx, pattern_ids = np.unique(
                pattern_ids << 32 | word_codes, return_index=True, return_inverse=True
            )
        starts = words.spaces[first[unique_idx]]
        ends = words.spaces[end[unique_idx]] + 1

        encoded_ids = items["id"].combine_chunks().dictionary_encode()
        window_items = pc.fill_null(encoded_ids.indices, -1).to_numpy()[text_idx]
        item_patterns, item_numbers = np.divmod(
            distinct((pattern_ids << 32 | window_items)[window_items >= 0]), 1 << 32
        )
        item_bounds = counts_to_offsets(
            np.bincount(item_patterns, minlength=len(unique_idx))
        )
        arrays = (
            starts,
            ends - starts,
            (end - first)[unique_idx],
            item_bounds,
            item_numbers,
        )
        starts, lengths, *lookup_tables = (array.astype(np.int32) for array in arrays)
        return cls(
            Matcher(words.data, starts, lengths), *lookup_tables, encoded_ids.dictionary
        )

    def search(self, words: Words) -> tuple[np.ndarray, pa.Table]:
        """Return each match's text index and word range, plus a table of ``item`` ids by text index (``owner``)."""
        positions, pattern_ids = self.matcher.search(words.data)
        first = np.searchsorted(words.spaces, positions)
        text_idx = np.searchsorted(words.bounds, first, "right") - 1
        in_one_text = (
            first + self.word_counts[pattern_ids] <= words.bounds[text_idx + 1]
        )
        text_idx = text_idx[in_one_text]
        first = first[in_one_text]
        pattern_ids = pattern_ids[in_one_text]
        start = first - words.bounds[text_idx]
        return np.stack(
            [text_idx, start, start + self.word_counts[pattern_ids]]
        ), self._items(text_idx, pattern_ids)

    def _items(self, text_idx: np.ndarray, pattern_ids: np.ndarray) -> pa.Table:
        text_idx, pattern_ids = np.divmod(
            distinct(text_idx << 32 | pattern_ids), 1 << 32
        )
        counts = self.item_bounds[pattern_ids + 1] - self.item_bounds[pattern_ids]
        item_idx = self.item_numbers[
            expand_ranges(self.item_bounds[pattern_ids], counts)
        ]
        text_idx, item_idx = np.divmod(
            distinct(np.repeat(text_idx, counts) << 32 | item_idx), 1 << 32
        )
        return pa.table({"owner": text_idx, "item": self.item_ids.take(item_idx)})


def _search_shards(shards: list[Broadcast], texts: pa.Array) -> pa.Array:
    words = Words.of(texts, _ALPHANUMERIC_TRANSLATION)
    matches, item_tables = zip(
        *(shard.value.search(words) for shard in shards), strict=True
    )
    spans = _union_word_ranges(*np.concatenate(matches, axis=1), len(texts))
    items = pa.concat_tables(item_tables).sort_by("owner")
    item_ids = group_into_lists(
        items["owner"].to_numpy(), items["item"].combine_chunks(), len(texts)
    )
    return pa.StructArray.from_arrays(
        [words.counts, spans, item_ids], ["words", "spans", "items"]
    )


def _union_word_ranges(
    text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray, text_count: int
) -> pa.Array:
    """Return the union of the word ranges for each text."""
    starts = np.sort(text_idx << 32 | starts)
    ends = np.sort(text_idx << 32 | ends)
    is_gap = np.concatenate([[True], starts[1:] > ends[:-1], [True]])[: len(starts) + 1]
    text_idx, starts = np.divmod(starts[is_gap[:-1]], 1 << 32)
    spans = pa.StructArray.from_arrays(
        [starts, ends[is_gap[1:]] % (1 << 32)], ["start", "end"]
    )
    return group_into_lists(text_idx, spans, text_count)
