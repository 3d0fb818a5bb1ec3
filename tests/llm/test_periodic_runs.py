"""Longest common extension queries and periodic runs, checked against brute force. All texts are synthetic."""

import itertools
import os
import random
import re

import numpy as np
import pytest

from airwarden.llm.periodic_runs import collapse_runs, find_runs
from airwarden.llm.queries import periodic_run_report
from airwarden.llm.recompression import Grammar
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
    make_words,
)


def fibonacci_word(length):
    shorter, longer = "a", "ab"
    while len(longer) < length:
        shorter, longer = longer, longer + shorter
    return longer[:length]


def nested_repeats(rng, depth):
    if depth == 0:
        return rng.choices("abA", k=rng.randint(1, 3))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in nested_repeats(rng, depth - 1)
    ]
    return (unit * 6)[: rng.randint(1, 6 * len(unit))]


def test_longest_common_extensions_are_exact_and_stop_at_sequence_boundaries():
    rng = random.Random(0)
    texts = ["", "a" * 70, "a" * 9, "", fibonacci_word(90), "b"]
    texts += ["".join(nested_repeats(rng, 3))[:80] for _ in range(20)]
    bounds = np.cumsum([0, *map(len, texts)])
    grammar = Grammar(np.frombuffer("".join(texts).encode(), np.uint8), bounds)
    pairs = [
        (n, *pair)
        for n, text in enumerate(texts)
        for pair in itertools.permutations(range(len(text)), 2)
    ]
    sequence_ids, first, second = np.array(pairs).T
    query_args = (
        sequence_ids,
        bounds[sequence_ids] + first,
        bounds[sequence_ids] + second,
    )
    expected_forward = [
        len(os.path.commonprefix([texts[n][i:], texts[n][j:]])) for n, i, j in pairs
    ]
    expected_backward = [
        len(os.path.commonprefix([texts[n][:i][::-1], texts[n][:j][::-1]]))
        for n, i, j in pairs
    ]
    assert grammar.agreeing_from(*query_args).tolist() == expected_forward
    assert grammar.agreeing_before(*query_args).tolist() == expected_backward


@pytest.mark.parametrize("min_words, min_repeats", [(24, 3), (1, 2), (7, 4)])
def test_overlapping_and_nested_runs_match_brute_force(spark, min_words, min_repeats):
    rng = random.Random(min_words)
    texts = [
        rng.choice([" ", "\n\t "]).join(nested_repeats(rng, 4)[:500])
        for _ in range(150)
    ]
    texts += [
        " ".join(fibonacci_word(610)),
        *EDGE_CASE_TEXTS[:5],
        *("x " * count for count in (23, 24)),
    ]
    texts += [
        " ".join(make_words(1, prefix_length) + (make_words(2, 9) * 4)[:size])
        for prefix_length in range(20)
        for size in (26, 27)
    ]
    actual = find_runs(
        make_documents(spark, enumerate(texts)),
        min_words=min_words,
        min_repeats=min_repeats,
    ).collect()
    assert len(actual) == len(texts) and sum(len(row.runs) for row in actual) > 200
    for row in actual:
        words = plain.words_of(row.text)
        runs = plain.runs(words, min_words, min_repeats)
        assert (row.n_words, [tuple(run) for run in row.runs]) == (len(words), runs)
        assert row.collapsed == plain.collapsed(words, runs)


def test_very_long_texts_are_scanned_in_full(spark):
    unit = [f"w{n}" for n in range(70_000)]
    texts = [
        "long " * 300_000,
        " ".join(["start", *unit * 3, "w0", "end"]),
        "z" * 300_000,
    ]
    actual = (
        find_runs(make_documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [[tuple(run) for run in row.runs] for row in actual] == [
        [(0, 300_000, 1)],
        [(1, 210_001, 70_000)],
        [],
    ]
    assert [row.collapsed for row in actual] == [
        "long",
        " ".join(["start", *unit, "end"]),
        texts[2],
    ]


def test_report_selects_first_run_with_most_repeats(spark):
    text = "a b c " * 9 + "d e " * 13 + "f g h i " * 13
    report = (
        periodic_run_report(make_documents(spark, [(1, text), (2, None)]))
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row) for row in report] == [
        (
            1,
            3,
            27,
            26,
            2,
            13_000,
            plain.sha256("0,27,3\n27,26,2\n53,52,4\n"),
            plain.sha256("a b c d e f g h i"),
        ),
        (2, 0, None, None, None, None, plain.sha256(""), plain.sha256("")),
    ]


def test_find_runs_handles_duplicates_nulls_extra_columns_and_empty_input(spark):
    result = find_runs(
        with_conflicting_columns(make_documents(spark, [(None, "x " * 30)] * 2))
    )
    assert [row.collapsed for row in result.collect()] == [
        "x",
        "x",
    ] and preserves_conflicting_columns(result, "runs")
    assert find_runs(make_documents(spark, [])).collect() == []
    assert [
        row.collapsed for row in find_runs(make_documents(spark, [(1, None)])).collect()
    ] == [""]


def test_collapse_runs_removes_only_repeated_words_and_their_leading_whitespace(spark):
    rng = random.Random(1)
    separators = " ", "\n\n", "\t"
    texts = [
        "".join(
            rng.choice(separators) + word * 2 + "é"
            for word in nested_repeats(rng, 3)[:200]
        )[n % 3 :]
        for n in range(120)
    ]
    texts += EDGE_CASE_TEXTS[1:5]
    actual = (
        collapse_runs(make_documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert sum(row.dropped_words > 0 for row in actual) > 30
    for row, text in zip(actual, texts, strict=True):
        runs = plain.runs(plain.words_of(text))
        dropped = {
            index
            for start, length, period in runs
            for index in range(start + period, start + length)
        }
        tokens = re.findall(r"\s*\S+|\s+", text, re.ASCII)
        assert row.text == "".join(
            token for index, token in enumerate(tokens) if index not in dropped
        )
        assert row.dropped_words == len(dropped)


def test_collapse_runs_preserves_paragraphs_nulls_duplicate_rows_and_extra_columns(
    spark,
):
    rows = [
        (1, "Title\n\nand so on" + " and so on" * 40_000 + "\n\nEnd\n"),
        (2, None),
        (2, None),
    ]
    result = collapse_runs(
        with_conflicting_columns(make_documents(spark, rows))
    ).orderBy("doc_id")
    expected = [("Title\n\nand so on\n\nEnd\n", 120_000), (None, 0), (None, 0)]
    assert [
        (row.text, row.dropped_words) for row in result.collect()
    ] == expected and preserves_conflicting_columns(result)
    assert collapse_runs(make_documents(spark, [])).collect() == []
