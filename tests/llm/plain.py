"""Unoptimized Python reference implementations of the operators, written from their definitions."""

import bisect
import functools
import hashlib
import os
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import xxhash
from tokenizers import Tokenizer


def rows(data_dir: Path, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(data_dir / f"{table}.parquet")
            .select(columns)
            .to_pydict()
            .values(),
            strict=True,
        )
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def leaf_hash(*fields: object) -> str:
    return sha256(
        "".join(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def build_merkle_tree(nodes: list[str], fanout: int) -> tuple[str, list[list]]:
    """Return the Merkle root and each leaf's proof: the left and right siblings at every level."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions, strict=True):
            start = position - position % fanout
            proof.append((nodes[start:position], nodes[position + 1 : start + fanout]))
        nodes = [
            sha256("".join(nodes[start : start + fanout]))
            for start in range(0, len(nodes), fanout)
        ]
        positions = [position // fanout for position in positions]
    return nodes[0], proofs


def build_manifest(rows: Sequence[tuple], fanout: int = 16) -> list[tuple]:
    """Return (ID, leaf, subroot, root, proof) for each row. Rows must start with their ID and source."""
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    leaves_by_source = [
        sorted(
            (row[0] is not None, row[0] or 0, leaf_hash(*row), row[0])
            for row in rows
            if row[1] == source
        )
        for source in sources
    ]
    trees = [
        build_merkle_tree([digest for *_, digest, _ in leaves], fanout)
        for leaves in leaves_by_source
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], fanout)
    return [
        (doc_id, digest, subroot, root, proof + subroot_proof)
        for leaves, (subroot, proofs), subroot_proof in zip(
            leaves_by_source, trees, subroot_proofs, strict=True
        )
        for (*_, digest, doc_id), proof in zip(leaves, proofs, strict=True)
    ]


def root_from_proof(node: str, proof: list) -> str:
    for left_siblings, right_siblings in proof:
        node = sha256("".join([*left_siblings, node, *right_siblings]))
    return node


def runs(
    words: list[str], min_words: int = 24, min_repeats: int = 3
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each maximal periodic run of words."""
    detected_runs = []
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = "".join(
            "01"[a == b] for a, b in zip(words, words[period:], strict=False)
        )
        for match in re.finditer("1+", match_mask):
            span = words[match.start() : match.end() + period]
            if len(span) >= max(min_words, min_repeats * period):
                if all(
                    span[shorter_period:] != span[:-shorter_period]
                    for shorter_period in range(1, period)
                ):
                    detected_runs.append((match.start(), len(span), period))
    return sorted(detected_runs, key=lambda run: (run[0], run[2]))


def collapsed(words: list[str], detected_runs: list[tuple[int, int, int]]) -> str:
    dropped_indices = {
        index
        for start, length, period in detected_runs
        for index in range(start + period, start + length)
    }
    return " ".join(
        word for index, word in enumerate(words) if index not in dropped_indices
    )


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


@functools.cache
def _tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))


def token_ids(file: str, text: str | None) -> list[int]:
    return [*_tokenizer(file).encode(text or "", add_special_tokens=False).ids, 1]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> int:
    """Return the number of sequences used by best-fit decreasing bin packing."""
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(best_index) if best_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def findings(
    text: str | None, items: Sequence[tuple]
) -> tuple[int, int, list[str], bool]:
    """Return (word count, matched word count, matched item IDs, contaminated) from n-gram overlap with `items`."""

    def tokenize(value: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").encode().lower()
        )

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        ngram_size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words) - ngram_size + 1):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(matched_id) for matched_id in matched_ids if matched_id is not None),
        bool(matched_positions),
    )
