"""Longest common extension (LCE) queries on a run-length grammar of symbol sequences, built by recompression.

Block compression replaces each maximal run of one symbol with a nonterminal. Pair compression then randomly partitions
the alphabet into left and right sets and replaces each adjacent left-right pair, shortening a sequence by about a
quarter. Both steps are local, so equal substrings get the same nonterminals except near their boundaries, and an LCE
query takes a number of steps logarithmic in the match length. Symbol ids are dictionary-encoded and never collide.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from airwarden.llm.texts import expand_ranges


@dataclass(frozen=True)
class DirectionalGrammarView:
    """A view of the grammar indexed by node start for forward traversal, or by node end for backward traversal."""

    lengths: np.ndarray
    """The number of terminals each symbol expands to."""
    children: np.ndarray
    """Each symbol's first child in the traversal direction, which has a lower id; -1 for a terminal."""
    copies: np.ndarray
    """The number of consecutive copies of that child; greater than one for a block."""
    entries: np.ndarray
    """The topmost symbol with a boundary at each position."""
    entry_copies: np.ndarray
    """The number of copies of that symbol remaining in its block from that position."""
    step: int

    def extensions(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the LCE length, in terminals, for each pair of distinct positions."""
        match_lengths = np.zeros(len(first), np.int64)
        pending = np.arange(len(first))
        positions = np.stack([first, second])
        symbols = self.entries[positions]
        copies = self.entry_copies[positions]
        while len(pending):
            is_equal = symbols[0] == symbols[1]
            equal = np.flatnonzero(is_equal)
            unequal = np.flatnonzero(~is_equal)

            skip_lengths = self.lengths[symbols[0, equal]] * copies[:, equal].min(
                axis=0
            )
            match_lengths[pending[equal]] += skip_lengths
            positions[:, equal] += self.step * skip_lengths
            symbols[:, equal], copies[:, equal] = (
                self.entries[positions[:, equal]],
                self.entry_copies[positions[:, equal]],
            )

            to_expand = (symbols[1, unequal] > symbols[0, unequal]).astype(
                np.intp
            ), unequal
            parents = symbols[to_expand]
            symbols[to_expand], copies[to_expand] = (
                self.children[parents],
                self.copies[parents],
            )

            is_active = symbols.min(axis=0) >= 0
            pending = pending[is_active]
            positions = positions[:, is_active]
            symbols = symbols[:, is_active]
            copies = copies[:, is_active]
        return match_lengths


class Grammar:
    """A grammar for multiple sequences, stored in one array of non-negative ``terminals`` delimited by ``offsets``."""

    def __init__(self, terminals: np.ndarray, offsets: np.ndarray) -> None:
        # Unique sentinels on both sides of each sequence stop extensions at the sequence boundaries.
        self._fences = len(offsets)
        self._symbols = np.insert(
            terminals.astype(np.int64) + self._fences, offsets, np.arange(self._fences)
        )
        self._edges = np.arange(len(self._symbols) + 1, dtype=np.int32)
        self._symbol_count = int(self._symbols.max()) + 1
        self._rules = [
            np.repeat(
                np.array([[1], [-1], [-1], [1]], np.int32), self._symbol_count, axis=1
            )
        ]
        self._entries = np.tile(self._symbols.astype(np.int32), (2, 1))
        self._entry_copies = np.ones_like(self._entries)

        rng = np.random.default_rng(0)
        min_length = self._fences + np.count_nonzero(np.diff(offsets))
        while len(self._symbols) > min_length:
            self._compress_blocks()
            self._compress_pairs(rng)

        lengths, left_children, right_children, copies = np.concatenate(
            self._rules, axis=1
        )
        self._forwards = DirectionalGrammarView(
            lengths, left_children, copies, self._entries[0], self._entry_copies[0], 1
        )
        self._backwards = DirectionalGrammarView(
            lengths, right_children, copies, self._entries[1], self._entry_copies[1], -1
        )

    def agreeing_from(
        self, sequence_indices: np.ndarray, first: np.ndarray, second: np.ndarray
    ) -> np.ndarray:
        """Return the forward LCE length from two distinct indices of the same sequence, inclusive."""
        return self._forwards.extensions(
            first + sequence_indices + 1, second + sequence_indices + 1
        )

    def agreeing_before(
        self, sequence_indices: np.ndarray, first: np.ndarray, second: np.ndarray
    ) -> np.ndarray:
        """Return the backward LCE length from two distinct indices of the same sequence, exclusive."""
        return self._backwards.extensions(
            first + sequence_indices, second + sequence_indices
        )

    def _compress_blocks(self) -> None:
        repeats = np.flatnonzero(self._symbols[1:] == self._symbols[:-1]) + 1
        if not len(repeats):
            return
        first_repeats = np.flatnonzero(np.diff(repeats, prepend=-1) > 1)
        block_starts = repeats[first_repeats] - 1
        sizes = np.diff(first_repeats, append=len(repeats)) + 1
        preceding_copies = expand_ranges(np.ones_like(sizes), sizes - 1)
        self._entry_copies[0, self._edges[repeats]] = (
            np.repeat(sizes, sizes - 1) - preceding_copies
        )
        self._entry_copies[1, self._edges[repeats] - 1] = preceding_copies
        self._replace(
            block_starts,
            sizes,
            copies=sizes,
            keys=self._symbols[block_starts] << 32 | sizes,
            absorbed=repeats,
        )

    def _compress_pairs(self, rng: np.random.Generator) -> None:
        multiplier, increment = rng.integers(-(2**63), 2**63 - 1, 2)
        is_left = self._symbols * (multiplier | 1) + increment < 0
        is_content = self._symbols >= self._fences
        pair_starts = np.flatnonzero(
            (is_left & is_content)[:-1] & (~is_left & is_content)[1:]
        )
        if len(pair_starts):
            keys = self._symbols[pair_starts] << 32 | self._symbols[pair_starts + 1]
            self._replace(
                pair_starts,
                2,
                copies=np.ones_like(pair_starts),
                keys=keys,
                absorbed=pair_starts + 1,
            )

    def _replace(
        self,
        group_starts: np.ndarray,
        sizes: np.ndarray | int,
        copies: np.ndarray,
        keys: np.ndarray,
        absorbed: np.ndarray,
    ) -> None:
        """Replace each group of adjacent symbols with a new nonterminal, shared by groups with the same key."""
        encoded_keys = pa.array(keys).dictionary_encode()
        rule_ids = encoded_keys.indices.to_numpy()
        starts = self._edges[group_starts]
        ends = self._edges[group_starts + sizes]
        rules = np.empty((4, len(encoded_keys.dictionary)), np.int32)
        field_values = (
            ends - starts,
            self._symbols[group_starts],
            self._symbols[group_starts + sizes - 1],
            copies,
        )
        for field, values in zip(rules, field_values, strict=True):
            field[rule_ids] = values
        self._rules.append(rules)
        self._symbols[group_starts] = self._entries[0, starts] = self._entries[
            1, ends - 1
        ] = (rule_ids + self._symbol_count)
        self._symbol_count += len(encoded_keys.dictionary)
        keep_mask = np.ones(len(self._edges), bool)
        keep_mask[absorbed] = False
        keep_indices = np.flatnonzero(keep_mask)
        self._symbols, self._edges = (
            self._symbols[keep_indices[:-1]],
            self._edges[keep_indices],
        )
