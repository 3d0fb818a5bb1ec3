"""Hash-based passage deduplication that keeps only the first-ranked occurrence of each unit of text.

Passages are often pasted into the middle of a line, where whole-line hashing misses them, so by default lines are
further split into sentences. Only digests are grouped, and each group is reduced to its first occurrence, so a line
that appears in every document shuffles one row per task. A single final join attaches the results to the texts.
"""

import functools
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airwarden.llm.rows import document_key, pack_columns, unpack_columns
from airwarden.llm.texts import (
    SPACE,
    all_characters,
    iter_text_chunks,
    to_code_points,
    distinct,
    group_into_lists,
    lower_case_characters,
    make_chunked_text_udf,
    counts_to_offsets,
)
from airwarden.sources.files import Scratch, materialize

DedupUnit = Literal["sentence", "line", "paragraph"]

_NEWLINES_BETWEEN = {"sentence": 1, "line": 1, "paragraph": 2}
_SENTENCE_ENDS = [ord(mark) for mark in ".!?。！？"]
# Code point ranges of scripts without spaces: Thai and Lao; Chinese and Japanese with their punctuation;
# supplementary Han; fullwidth and halfwidth forms.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x0EFF),
    (0x3001, 0x9FFF),
    (0x20000, 0x3FFFF),
    (0xFF01, 0xFF9F),
)
_MAX_PIECE_WORDS = 15
_GOLDEN_RATIO = np.uint32(0x9E37_79B1)
_REMOVAL_SCHEMA = "text string, spans array<struct<start: bigint, end: bigint>>"


def deduplicate_passages(
    docs: DataFrame,
    *,
    unit: DedupUnit = "sentence",
    min_words: int = 20,
    rank: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate units from each text, and add ``removed_spans`` and ``removed_chars``.

    Units are compared after lower-casing and collapsing whitespace. Every occurrence after the first is a duplicate,
    ordered by ``rank`` if given, then by id, nulls last, then by position in the text. A duplicate whole line or
    paragraph is removed regardless of length. Consecutive duplicate line segments are removed if they total at least
    ``min_words``, which preserves common phrases within a line; set it to 1 to remove every duplicate. Spans are
    zero-based, end-exclusive character offsets into the original text. A span includes the whitespace after its last
    unit, but one that starts mid-line preserves the trailing line break.

    Sentences longer than 15 words are split using content-defined chunking. Any duplicate passage longer than 50 words
    is therefore detected regardless of alignment, and at most 15 words remain at either end. In scripts without spaces,
    such as Chinese, two characters count as a word.

    Null and empty texts, and texts with nothing to remove, are returned unchanged with no spans. Rows with the same id
    and text count as one document and get the same result. Different texts with the same id are ranked by hash.
    """
    min_words = min_words if unit == "sentence" else 1
    text = F.make_valid_utf8(text_col)
    join_key = document_key(id_col, text_col)
    sort_keys = ({} if rank is None else {"rank": rank}) | {"id": F.col(id_col)}
    sort_cols = [
        col
        for name, key in sort_keys.items()
        for col in (key.isNull().alias(f"no_{name}"), key.alias(name))
    ]
    digests = make_chunked_text_udf(
        lambda texts: _Units.of(texts, unit).digest_lists(min_words), "array<bigint>"
    )(text)
    with Scratch() as scratch:
        hashed_df = scratch.materialize(
            docs.select(
                *sort_cols, join_key["text"].alias("text"), digests.alias("units")
            )
        )
        duplicates_df = materialize(_find_duplicate_units(hashed_df))

    @F.arrow_udf(_REMOVAL_SCHEMA)
    def remove_duplicates(texts: pa.Array, duplicates: pa.Array) -> pa.Array:
        return _remove_duplicate_spans(texts, duplicates, unit, min_words)

    original_text = F.col("row")[text_col]
    packed_df = pack_columns(docs, document=join_key).join(
        duplicates_df, "document", "left"
    )
    packed_df = packed_df.withColumn(
        "cut",
        remove_duplicates(
            F.when(F.col("repeats").isNotNull(), F.make_valid_utf8(original_text)),
            "repeats",
        ),
    )
    n_removed = F.aggregate(
        "cut.spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return unpack_columns(
        packed_df,
        **{text_col: F.coalesce("cut.text", original_text)},
        removed_spans=F.col("cut.spans"),
        removed_chars=n_removed,
    )


def _find_duplicate_units(hashed_df: DataFrame) -> DataFrame:
    """Return, for each document, the indices of the digests that have an earlier occurrence.

    ``hashed_df`` must have the sort columns first, ending in ``id`` and the ``text`` hash, followed by ``units``.
    """
    sort_cols = hashed_df.columns[:-1]
    units = hashed_df.select(
        *sort_cols, F.posexplode("units").alias("number", "digest")
    )
    first_occurrences = units.groupBy("digest").agg(
        F.min(F.struct(*sort_cols, "number")).alias("first")
    )
    positions = first_occurrences.select(
        "first.id", "first.text", "first.number"
    ).unionByName(
        hashed_df.select("id", "text", F.size("units").alias("size")),
        allowMissingColumns=True,
    )
    docs = positions.groupBy("id", "text").agg(
        F.collect_list("number").alias("firsts"), F.max("size").alias("size")
    )
    return docs.where(F.size("firsts") < F.col("size")).select(
        F.struct(F.xxhash64("id").alias("id"), "text").alias("document"),
        F.array_except(F.sequence(F.lit(0), F.col("size") - 1), "firsts").alias(
            "repeats"
        ),
    )


@functools.cache
def _build_unspaced_lookup() -> np.ndarray:
    table = np.zeros(len(all_characters()), bool)
    for first, last in _UNSPACED_SCRIPT_RANGES:
        table[first : last + 1] = True
    return table


def _find_word_boundaries(characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of words. In scripts without spaces, each character is a separate token."""
    in_word = characters != SPACE
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    candidate_idx = np.flatnonzero(characters >= min(_UNSPACED_SCRIPT_RANGES)[0])
    unspaced_idx = candidate_idx[_build_unspaced_lookup()[characters[candidate_idx]]]
    bounds = np.append(unspaced_idx, unspaced_idx + 1)
    splits = distinct(bounds[in_word[bounds - 1] & in_word[bounds]])
    return tuple(
        np.insert(offsets, np.searchsorted(offsets, splits), splits)
        for offsets in (starts, ends)
    )


def _anchors(
    characters: np.ndarray, starts: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Select the minimum-hash word in each 15-word window with no unit boundary (winnowing; Schleimer et al., 2003).

    The choice depends only on the window, so copies of a passage are split identically regardless of surrounding text.
    """
    window_count = len(starts) - _MAX_PIECE_WORDS + 1
    if window_count <= 0:
        return np.empty(0, np.int64)
    char_codes = (characters ^ SPACE).astype(np.uint32)
    hashes = (
        np.add.reduceat(char_codes * char_codes * char_codes, starts, dtype=np.uint32)
        * _GOLDEN_RATIO
    )
    keys = np.where(
        is_boundary, -1, (hashes >> 1).astype(np.int64) << 32 | np.arange(len(starts))
    )
    min_keys = functools.reduce(
        np.minimum,
        (keys[shift : shift + window_count] for shift in range(_MAX_PIECE_WORDS)),
    )
    return min_keys[min_keys >= 0] & 0xFFFF_FFFF


@dataclass(frozen=True)
class _Units:
    """Deduplication units for a chunk of texts. Offsets index the concatenated texts, each prefixed with a space."""

    characters: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    half_words: np.ndarray
    opens_line: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, unit: DedupUnit) -> "_Units":
        code_points, bounds = to_code_points(texts)
        code_points = np.insert(code_points, bounds, SPACE)
        text_starts = bounds + np.arange(1, len(bounds) + 1)
        characters = lower_case_characters()[code_points]
        starts, ends = _find_word_boundaries(characters)

        newline_counts = np.bincount(
            np.searchsorted(starts, np.flatnonzero(code_points == ord("\n"))),
            minlength=len(starts) + 1,
        )
        is_boundary = newline_counts >= _NEWLINES_BETWEEN[unit]
        is_boundary[np.searchsorted(starts, text_starts)] = True
        is_line_start = is_boundary.copy()
        if unit == "sentence":
            is_boundary[1:] |= np.isin(characters[ends - 1], _SENTENCE_ENDS)
            is_boundary[_anchors(characters, starts, is_boundary[:-1])] = True
        splits = np.flatnonzero(is_boundary)
        half_words = np.diff(
            counts_to_offsets(2 - _build_unspaced_lookup()[characters[starts]])[splits]
        )
        starts = starts[splits[:-1]]
        ends = ends[splits[1:] - 1]
        text_idx = np.searchsorted(text_starts, starts, "right") - 1
        return cls(
            characters,
            text_starts,
            starts,
            ends,
            half_words,
            is_line_start[splits[:-1]],
            text_idx,
        )

    def digest_lists(self, min_words: int) -> pa.Array:
        """Return each text's digests. Line digests are bit-inverted so they match only whole lines, never segments."""
        first, last, is_line = self._hashed(min_words)
        is_space = self.characters == SPACE
        extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
        collapsed = memoryview(np.delete(self.characters, extra_spaces))
        bounds = self.starts[first], self.ends[last]
        starts, ends = (
            (offsets - np.searchsorted(extra_spaces, offsets)).tolist()
            for offsets in bounds
        )
        digests = map(
            xxhash.xxh3_64_intdigest,
            map(collapsed.__getitem__, map(slice, starts, ends)),
        )
        values = np.fromiter(digests, np.uint64, len(starts)).view(np.int64)
        return group_into_lists(
            self.owners[first],
            pa.array(np.where(is_line, ~values, values)),
            len(self.text_starts) - 1,
        )

    def spans(self, duplicates: pa.Array, min_words: int) -> pa.Array:
        """Return each text's spans to remove: duplicate lines and runs of duplicate units of at least ``min_words``."""
        first_units, last_units, is_line = self._hashed(min_words)
        digest_offsets = np.searchsorted(
            self.owners[first_units], np.arange(len(duplicates))
        )
        duplicate_idx = np.sort(
            digest_offsets[pc.list_parent_indices(duplicates).to_numpy()]
            + duplicates.flatten().to_numpy()
        )
        line_idx = duplicate_idx[is_line[duplicate_idx]]
        first, last = self._runs(first_units[duplicate_idx[~is_line[duplicate_idx]]])
        word_offsets = counts_to_offsets(self.half_words) / 2
        is_long = word_offsets[last + 1] - word_offsets[first] >= min_words
        start_counts = np.bincount(
            np.append(first[is_long], first_units[line_idx]),
            minlength=len(word_offsets),
        )
        end_counts = np.bincount(
            np.append(last[is_long], last_units[line_idx]) + 1,
            minlength=len(word_offsets),
        )
        first, last = self._runs(np.flatnonzero(np.cumsum(start_counts - end_counts)))
        text_idx = self.owners[first]
        ends = np.minimum(
            np.append(self.starts, len(self.characters))[last + 1],
            self.text_starts[text_idx + 1] - 1,
        )
        keep_line_break = (
            ~self.opens_line[first] & np.append(self.opens_line, True)[last + 1]
        )
        ends = np.where(keep_line_break, self.ends[last], ends)
        offsets = [
            self.starts[first] - self.text_starts[text_idx],
            ends - self.text_starts[text_idx],
        ]
        return group_into_lists(
            text_idx,
            pa.StructArray.from_arrays(offsets, ["start", "end"]),
            len(duplicates),
        )

    def _hashed(self, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first and last unit of each range to hash, in order, and whether the range is a whole line.

        Every unit is hashed, as is every line shorter than ``min_words``. Longer duplicate lines are removed as runs of
        duplicate units.
        """
        units = np.arange(len(self.starts))
        bounds = np.flatnonzero(np.append(self.opens_line, True))
        is_short = np.diff(counts_to_offsets(self.half_words)[bounds]) < 2 * min_words
        first = np.append(units, bounds[:-1][is_short])
        last = np.append(units, bounds[1:][is_short] - 1)
        order = np.argsort(first, kind="stable")
        return first[order], last[order], order >= len(units)

    def _runs(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last unit of each run of consecutive units within a text."""
        is_gap = np.diff(units + self.owners[units], prepend=-2, append=-2) != 1
        return units[is_gap[:-1]], units[is_gap[1:]]


def _remove_duplicate_spans(
    texts: pa.Array, duplicates: pa.Array, unit: DedupUnit, min_words: int
) -> pa.Array:
    """Return each deduplicated text and its removed spans. The text is null if nothing was removed."""
    spans = pa.concat_arrays(
        [
            _Units.of(chunk, unit).spans(duplicates[rows], min_words)
            for rows, chunk in iter_text_chunks(texts)
        ]
    )
    deduped_texts = [None] * len(texts)
    for row in np.flatnonzero(spans.value_lengths()):
        text, bounds = texts[row].as_py(), [
            0,
            *(pos for span in spans[row].as_py() for pos in span.values()),
            None,
        ]
        deduped_texts[row] = "".join(
            text[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )
    return pa.StructArray.from_arrays(
        [pa.array(deduped_texts, texts.type), spans], ["text", "spans"]
    )
