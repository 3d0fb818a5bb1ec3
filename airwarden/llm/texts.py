"""Vectorised utilities for extracting bytes, words and character n-grams from Arrow text arrays."""

import functools
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = ord(" ")
WHITESPACE = b" \t\n\x0b\x0c\r"
# Byte translation table for splitting words on whitespace without changing their case.
CASE_PRESERVING_TRANSLATION = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))

_CHUNK_BYTES = 1 << 18
_WINDOW_CHARACTERS = 1 << 18
# A 64-bit key packs a text's index within its chunk into the high bits and an n-gram hash into the low bits.
_OWNER_BITS = 10
_NGRAM_BITS = 64 - _OWNER_BITS
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for every start and count pair."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, sorting is several times faster than hash-based ``np.unique``."""
    ordered = np.sort(values)
    return ordered[
        np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(ordered)]
    ]


def group_into_lists(
    parent_indices: np.ndarray, values: pa.Array, num_lists: int
) -> pa.ListArray:
    """Group values into ``num_lists`` lists by parent index. The values must be sorted by parent index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield consecutive chunks of about ``chunk_bytes``. Nulls become empty; an oversized text gets its own chunk."""
    texts = pc.fill_null(texts, "")
    offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1
        stop = min(max(stop, start + 1), start + (1 << _OWNER_BITS))
        yield slice(start, stop), texts[start:stop]
        start = stop


def make_chunked_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = _CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to one chunk of texts at a time to limit memory use."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for _, chunk in iter_text_chunks(texts, chunk_bytes)]
        )

    return F.arrow_udf(run, return_type)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the byte offsets of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets of each text. Requires valid UTF-8."""
    code_points = np.frombuffer(
        str(to_utf8_buffer(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    return code_points, counts_to_offsets(pc.utf8_length(texts).to_numpy())


def make_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases ASCII letters and maps the separators to spaces."""
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in one byte buffer with a single space before and after each word."""

    data: np.ndarray
    spaces: np.ndarray
    """Byte offsets of the delimiters: word ``i`` lies between ``spaces[i]`` and ``spaces[i + 1]``."""
    bounds: np.ndarray
    """Word offsets of the texts: text ``j`` contains words ``bounds[j]`` to ``bounds[j + 1]`` (exclusive)."""

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        data, offsets = to_utf8_buffer(texts)
        padded = np.insert(
            np.frombuffer(data.tobytes().translate(translation_table), np.uint8),
            offsets,
            SPACE,
        )
        in_word = padded != SPACE
        collapsed = padded[np.concatenate([[True], in_word[1:] | in_word[:-1]])]
        word_ends = np.flatnonzero(in_word[:-1] > in_word[1:])
        text_starts = offsets + np.arange(len(offsets))
        return cls(
            collapsed,
            np.flatnonzero(collapsed == SPACE),
            np.searchsorted(word_ends, text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and end of each ``size``-word window. A shorter, non-empty text is one window."""
        lengths = np.minimum(self.counts, size)
        num_windows = np.where(lengths > 0, self.counts - lengths + 1, 0)
        text_indices = np.repeat(np.arange(len(num_windows)), num_windows)
        starts = expand_ranges(self.bounds[:-1], num_windows)
        return text_indices, starts, starts + lengths[text_indices]

    def coded(self) -> pa.DictionaryArray:
        """Dictionary-encode the words. Each dictionary value includes a leading space."""
        buffers = [None, pa.py_buffer(self.spaces), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.spaces) - 1, buffers
        ).dictionary_encode()

    def numbered(self) -> np.ndarray:
        """Return the dictionary index of each word. Identical words share an index."""
        return self.coded().indices.to_numpy()


def all_characters() -> np.ndarray:
    """Return every code point as a one-character string, for building lookup tables."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


def build_lowercase_lookup() -> np.ndarray:
    """Build a lookup table that maps every code point to its lowercase form."""
    characters = all_characters()
    uppercase = np.flatnonzero(np.strings.isupper(characters))
    table = characters.view(np.uint32)
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return table


@functools.cache
def _build_lowercase_letter_lookup() -> np.ndarray:
    return np.where(
        np.strings.isalpha(all_characters()), build_lowercase_lookup(), SPACE
    )


@functools.cache
def lower_case_characters() -> np.ndarray:
    """Return a lookup table that lowercases every code point and maps all whitespace to a space."""
    return np.where(
        np.strings.isspace(all_characters()), SPACE, build_lowercase_lookup()
    )


def iter_character_ngrams(
    texts: pa.Array, orders: Sequence[int], spanning: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Extract n-grams from a chunk's lowercased letter sequences, each padded with a space on both sides.

    If ``spanning`` is set, digits and symbols are treated as letters, and n-grams up to that order may also cross word
    boundaries.

    Yields three aligned arrays per n-gram order and bounded character window: the text index of each position, the
    hash of the n-gram that starts there, and a mask of the valid n-grams.
    """
    code_points, offsets = to_code_points(texts)
    max_order = max(orders)
    lookup = lower_case_characters() if spanning else _build_lowercase_letter_lookup()
    padded = np.insert(
        lookup[code_points], np.append(offsets, [offsets[-1]] * max_order), SPACE
    )
    text_starts = offsets + np.arange(len(offsets))
    for start in range(0, text_starts[-1], _WINDOW_CHARACTERS):
        size = min(_WINDOW_CHARACTERS, text_starts[-1] - start)
        text_indices = offsets_to_parent_indices(np.clip(text_starts - start, 0, size))
        window = padded[start : start + size + max_order].astype(np.uint64)
        is_letter = window != SPACE
        hashes = np.zeros(size, np.uint64)
        within_word = is_letter[1 : size + 1]
        remaining_chars = (
            text_starts[text_indices + 1] + 1 - np.arange(start, start + size)
            if spanning
            else None
        )
        for order in range(1, max_order + 1):
            hashes += window[order - 1 : order - 1 + size]
            hashes *= GOLDEN_RATIO
            if order <= 2:
                is_valid = is_letter[:size] | is_letter[order - 1 : order - 1 + size]
            else:
                is_valid = within_word = (
                    within_word & is_letter[order - 2 : order - 2 + size]
                )
            if order in orders:
                ngram_hashes = (hashes >> np.uint64(_OWNER_BITS)).view(np.int64)
                yield text_indices, ngram_hashes, (
                    remaining_chars >= order if order <= spanning else is_valid
                )


def count_ngrams(
    texts: pa.Array,
    orders: Sequence[int],
    group_ids: np.ndarray | None = None,
    spanning: int = 0,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, n-gram hashes and counts, sorted by text index and hash.

    If ``group_ids`` is given, aggregate by group instead of by text. Group ids must be less than the number of texts.
    """
    keys, counts = [], []
    for text_indices, ngram_hashes, is_valid in iter_character_ngrams(
        texts, orders, spanning
    ):
        packed_keys = (
            text_indices if group_ids is None else group_ids[text_indices]
        ) << _NGRAM_BITS | ngram_hashes
        unique_keys, key_counts = np.unique(
            packed_keys[is_valid].view(np.uint64), return_counts=True
        )
        keys.append(unique_keys)
        counts.append(key_counts)
    keys = np.concatenate(keys)
    counts = np.concatenate(counts)
    sort_indices = np.argsort(keys, kind="stable")
    keys = keys[sort_indices]
    run_starts = np.flatnonzero(
        np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
    )
    text_indices, ngram_hashes = np.divmod(
        keys[run_starts], np.uint64(1 << _NGRAM_BITS)
    )
    return (
        text_indices.view(np.int64),
        ngram_hashes.view(np.int64),
        np.add.reduceat(counts[sort_indices], run_starts),
    )


class NgramSet:
    """A fixed, sorted set of n-gram hashes with vectorised membership lookup."""

    _FILTER_BITS = 19

    def __init__(self, ngram_hashes: np.ndarray) -> None:
        self._grams = ngram_hashes
        self._may_hold = np.zeros(1 << self._FILTER_BITS, bool)
        self._may_hold[ngram_hashes >> (_NGRAM_BITS - self._FILTER_BITS)] = True

    def find(self, ngram_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matches in ``ngram_hashes`` and their indices in the set."""
        positions = np.flatnonzero(
            self._may_hold[ngram_hashes >> (_NGRAM_BITS - self._FILTER_BITS)]
        )
        member_indices = np.searchsorted(self._grams, ngram_hashes[positions]).clip(
            max=len(self._grams) - 1
        )
        is_member = self._grams[member_indices] == ngram_hashes[positions]
        return positions[is_member], member_indices[is_member]
