"""Test token pieces against the reference tokenizer and packing against best-fit decreasing, on synthetic texts."""

import random
from collections import defaultdict

import numpy as np
import pytest

from airwarden.llm.packing import (
    assemble_sequences,
    sequence_count_lower_bound,
    build_model_inputs,
    pack_best_fit,
)
from airwarden.llm.token_pieces import tokenize_into_pieces
from airwarden.session import overridden
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    preserves_conflicting_columns,
    make_prose,
    table,
    with_conflicting_columns,
)

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
# Fragments whose token IDs depend on case, Unicode composition or adjacent characters.
FRAGMENTS = (
    *"aJSİéΣ07.,'<= \n\u00a0\u030c\u0338\u212a漢",
    "'ll",
    "'RE",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
)
TEXTS = (
    *(
        "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 12))
        for seed in range(1_500)
    ),
    *EDGE_CASE_TEXTS,
    *(make_prose(seed, 40 * seed) for seed in range(8)),
    "It's é ́x ΟΔΟΣ Σ a b c\x1cd\x85e <|endoftext|> x<|startoftext|>y 's ' s 12,5 漢字",
    "a " * 63,
    "a " * 64,
)


def validate_and_count_sequences(packed_df, capacity):
    """Assert that sequence IDs and offsets are contiguous and no sequence overflows; return the sequence count."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        packed_df.select("sequence_id", "offset", "length").collect()
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert (
        list(end_offsets) == list(range(len(end_offsets)))
        and max(end_offsets.values()) <= capacity
    )
    return len(end_offsets)


@pytest.mark.parametrize("file", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_pieces_match_tokenizer_ids_and_only_long_documents_are_split(spark, file):
    pieces_df = tokenize_into_pieces(
        make_documents(spark, enumerate(TEXTS)), file, max_tokens=64
    )
    expected = [
        (
            doc_id,
            start // 64,
            start,
            len(ids[start : start + 64]),
            ids[start : start + 64],
        )
        for doc_id, ids in enumerate(plain.token_ids(file, text) for text in TEXTS)
        for start in range(0, len(ids), 64)
    ]
    assert (
        sorted(
            (*row[:4], np.frombuffer(row.ids, "<u4").tolist())
            for row in pieces_df.collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    "length",
    [
        pytest.param(
            lambda rng: min(512, int(rng.lognormvariate(4.3, 1)) + 1),
            id="like documents",
        ),
        pytest.param(lambda rng: rng.randint(1, 512), id="uniform"),
        pytest.param(lambda rng: rng.choice([1, 1, 300]), id="tiny beside large"),
        pytest.param(lambda rng: 171, id="just over a third"),
    ],
)
def test_packing_uses_no_more_sequences_than_best_fit_decreasing(spark, length):
    rng = random.Random(0)
    lengths = [length(rng) for _ in range(3_000)]
    with overridden(spark, {"spark.airwarden.sliceRows": "50"}):
        packed_df = pack_best_fit(table(spark, zip(lengths), "length bigint"), 512)
    assert sorted(row.length for row in packed_df.collect()) == sorted(lengths)
    assert validate_and_count_sequences(packed_df, 512) <= plain.best_fit_decreasing(
        lengths, 512
    )


def test_packing_selects_best_fit_and_prioritizes_longer_pieces(spark):
    packed_df = pack_best_fit(
        table(spark, zip([60, 70, 80, 29, 28, 15]), "length bigint"), 100
    )
    assert {row.length: row.offset for row in packed_df.collect()} == {
        60: 0,
        70: 0,
        80: 0,
        29: 70,
        28: 60,
        15: 80,
    }


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    rows = [
        (None, None),
        (None, None),
        (1, make_prose(1, 30)),
        (1, make_prose(1, 30)),
        (2, "short"),
    ]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(make_documents(spark, rows)),
        WORD_TOKENIZER,
        max_tokens=32,
    )
    packed_df = pack_best_fit(pieces_df, 32)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert preserves_conflicting_columns(packed_df, "offset") and packed_df.where(
        "piece = 0"
    ).count() == len(rows)
    token_count = sum(len(plain.token_ids(WORD_TOKENIZER, text)) for _, text in rows)
    assert sum(row.length for row in sequences.values()) == token_count
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset :].startswith(piece.ids)
            and piece.offset in sequence.offsets
        )


def test_packing_handles_null_zero_and_oversized_lengths_and_empty_input(spark):
    packed_df = pack_best_fit(table(spark, [(None,), (0,), (3,)], "length bigint"), 4)
    assert {tuple(row) for row in packed_df.collect()} == {
        (None, None, None),
        (0, None, None),
        (3, 0, 0),
    }
    with pytest.raises(ValueError, match="longer than the capacity"):
        pack_best_fit(table(spark, [(5,)], "length bigint"), 4)
    assert (
        pack_best_fit(
            tokenize_into_pieces(make_documents(spark, []), WORD_TOKENIZER)
        ).collect()
        == []
    )


def test_model_inputs_are_padded_and_preserve_piece_boundaries(spark):
    packed_pieces = [
        (0, 3, [8, 1]),
        (0, 0, [5, 70_000, 1]),
        (1, 0, [4] * 6),
        (None, None, []),
    ]
    rows = [
        (sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for sequence_id, offset, ids in packed_pieces
    ]
    pieces_df = table(
        spark, rows, "sequence_id bigint, offset bigint, length bigint, ids binary"
    )
    assert sorted(map(tuple, build_model_inputs(pieces_df, 6, pad_id=9).collect())) == [
        (0, [5, 70_000, 1, 8, 1, 9], [0, 1, 2, 0, 1, 0], [1, 1, 1, 2, 2, 0]),
        (1, [4] * 6, [0, 1, 2, 3, 4, 5], [1] * 6),
    ]
    assert build_model_inputs(pieces_df.limit(0), 6).collect() == []


@pytest.mark.parametrize(
    "lengths, fewest",
    [
        ([], 0),
        ([None, 0], 0),
        ([51] * 3, 3),
        ([34] * 6, 3),
        ([60] * 3 + [45] * 2, 4),
        ([50, 50, 100, 99, 1], 3),
    ],
)
def test_lower_bound_matches_known_optimal_packings(spark, lengths, fewest):
    assert (
        sequence_count_lower_bound(table(spark, zip(lengths), "length bigint"), 100)
        == fewest
    )
