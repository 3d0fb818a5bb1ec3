"""Vectorized multi-pattern byte string search (Wu and Manber, 1994), advancing thousands of cursors at once."""

from collections.abc import Iterator

import numpy as np

from airwarden.llm.texts import GOLDEN_RATIO, expand_ranges

# The shortest pattern caps the shift distance, so patterns are split into separate tables at these minimum lengths.
_LENGTH_CLASSES = (8, 16, 28)
_MAX_WINDOW_BYTES = 255
_LANE_BYTES = 1_024
_PREFIX_BITS = 40
_PAIRS_PER_BATCH = 1 << 20


class _ByteReader:
    """Reads up to eight bytes at any offset as a little-endian integer."""

    _MASKS = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)

    def __init__(self, data: np.ndarray) -> None:
        self.size = len(data)
        self._numbers = np.ndarray(
            (len(data) + 1,),
            "<u8",
            np.append(data, np.zeros(8, np.uint8)),
            strides=(1,),
        )

    def read(self, positions: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return self._numbers[positions] & self._MASKS[lengths]

    def hash(self, positions: np.ndarray, length: int, bits: int) -> np.ndarray:
        return (
            self.read(positions, length) * GOLDEN_RATIO >> np.uint64(64 - bits)
        ).view(np.int64)


class _Tables:
    """The shift table and suffix buckets for the first ``window`` bytes of a group of patterns."""

    def __init__(
        self,
        pool: _ByteReader,
        pattern_ids: np.ndarray,
        starts: np.ndarray,
        window: int,
    ) -> None:
        self.window = window
        self.block = min(8, (window + 1) // 2)
        self.last_block = window - self.block
        self.bits = min(23, max(12, (4 * len(pattern_ids) * window).bit_length()))
        self.shifts = np.full(1 << self.bits, self.last_block + 1, np.uint8)
        for offset in range(self.last_block + 1):
            self.shifts[pool.hash(starts + offset, self.block, self.bits)] = (
                self.last_block - offset
            )
        keys = self.keys(pool, starts)
        order = np.argsort(keys)
        self.bucket_keys = keys[order]
        self.patterns = pattern_ids[order]

    def keys(self, data: _ByteReader, starts: np.ndarray) -> np.ndarray:
        """Return each window's key: the suffix hash (bucket) followed by the prefix hash (order within the bucket)."""
        suffix_hashes = data.hash(starts + self.last_block, self.block, self.bits)
        return suffix_hashes << _PREFIX_BITS | data.hash(
            starts, min(8, self.window), _PREFIX_BITS
        )

    def stops(self, text: _ByteReader) -> np.ndarray:
        """Return the window offsets that the shift table cannot rule out, using one cursor per lane of the text."""
        cursors = np.arange(0, text.size - self.window + 1, _LANE_BYTES)
        ends = np.minimum(cursors + _LANE_BYTES, text.size - self.window + 1)
        positions = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                text.hash(cursors + self.last_block, self.block, self.bits)
            ]
            positions.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < ends
            cursors = cursors[is_active]
            ends = ends[is_active]
        return np.concatenate(positions)

    def candidates(self, text: _ByteReader) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate positions and the pattern IDs in their buckets, in batches of bounded size."""
        positions = self.stops(text)
        keys = self.keys(text, positions)
        starts = np.searchsorted(self.bucket_keys, keys, "left")
        counts = np.searchsorted(self.bucket_keys, keys, "right") - starts
        batch_bounds = (
            np.flatnonzero(np.diff(np.cumsum(counts) // _PAIRS_PER_BATCH)) + 1
        )
        for batch in np.split(np.arange(len(positions)), batch_bounds):
            yield np.repeat(positions[batch], counts[batch]), self.patterns[
                expand_ranges(starts[batch], counts[batch])
            ]


class Matcher:
    """Finds every occurrence, overlapping or not, of the non-empty patterns ``pool[start:start + length]``."""

    def __init__(
        self, pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._pool = pool
        self._starts = starts
        self._lengths = lengths
        length_classes = np.searchsorted(_LENGTH_CLASSES, lengths, "right")
        reader = _ByteReader(pool)
        self._tables = [
            _Tables(
                reader,
                pattern_ids,
                starts[pattern_ids],
                min(int(lengths[pattern_ids].min()), _MAX_WINDOW_BYTES),
            )
            for pattern_ids in (
                np.flatnonzero(length_classes == class_id)
                for class_id in np.unique(length_classes)
            )
        ]

    def search(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and pattern ID of each match, in no particular order."""
        text = _ByteReader(data)
        pool = _ByteReader(self._pool)
        matches = [np.empty((2, 0), np.int64)]
        for tables in self._tables:
            for positions, pattern_ids in tables.candidates(text):
                in_bounds = positions + self._lengths[pattern_ids] <= text.size
                matches.extend(
                    self._confirm(
                        text,
                        pool,
                        np.stack([positions[in_bounds], pattern_ids[in_bounds]]),
                    )
                )
        positions, pattern_ids = np.concatenate(matches, axis=1)
        return positions, pattern_ids

    def _confirm(
        self, text: _ByteReader, pool: _ByteReader, pairs: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Verify candidate pairs eight bytes at a time, dropping each at its first mismatch."""
        offset = 0
        while pairs.size:
            remaining = self._lengths[pairs[1]] - offset
            width = np.minimum(remaining, 8)
            is_equal = text.read(pairs[0] + offset, width) == pool.read(
                self._starts[pairs[1]] + offset, width
            )
            yield pairs[:, is_equal & (remaining <= 8)]
            pairs = pairs[:, is_equal & (remaining > 8)]
            offset = offset + 8
