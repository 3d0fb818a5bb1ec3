"""Tests for per-source budget allocation and row sampling in data mixing."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from airwarden.llm.mixing import plan_mix, allocate_by_weight
from airwarden.llm.queries import plan_standard_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
    make_words,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def corpus():
    rng = random.Random(4)
    sources = ["B", "a", "a", "a", "a", "é", "é", None]
    return [
        (n, " " + "\t ".join(make_words(n, rng.randint(0, 40))), rng.choice(sources))
        for n in range(600)
    ]


def test_redistributes_budget_exceeding_caps():
    caps = [Fraction(10), Fraction(55), Fraction(1_000), Fraction(1_000)]
    assert allocate_by_weight(Fraction(100), [5, 2, 1, 0], caps) == [10, 55, 35, 0]
    assert allocate_by_weight(Fraction(5_000), [5, 2, 1, 0], caps) == [10, 55, 1_000, 0]


def test_each_source_meets_target_word_count(spark):
    rows = corpus()
    mix = plan_standard_mix(table(spark, rows, DOCUMENT_SCHEMA))
    allocation = mix.allocation().collect()
    assert {row.doc_id: row.size for row in allocation} == {
        n: len(text.split()) for n, text, _ in rows
    }
    sizes, targets = (
        {row.source: row[name] for row in allocation}
        for name in ("source_size", "target")
    )
    # In code point order the weights are B 5, a 2, é 1 and null 5, and the two small sources reach their caps.
    remaining_budget = 1.5 * sum(sizes.values()) - 2 * sizes["B"] - 2 * sizes[None]
    assert targets == pytest.approx(
        {
            "B": 2 * sizes["B"],
            None: 2 * sizes[None],
            "a": remaining_budget * 2 / 3,
            "é": remaining_budget / 3,
        }
    )
    for source, target in targets.items():
        source_rows = [row for row in allocation if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1
    assert all(0 <= row.taken <= 2 * row.size for row in allocation)

    sampled_word_counts = Counter()
    for row in mix.rows().collect():
        assert (
            rows[row.doc_id][1].startswith(row.text)
            and len(row.text.split()) == row.taken > 0
        )
        sampled_word_counts[row.doc_id] += row.taken
    assert sampled_word_counts == Counter({row.doc_id: row.taken for row in allocation})


def test_sampling_depends_on_seed_not_row_order(spark):
    def sample_documents(rows, **options):
        allocation_df = plan_mix(
            table(spark, rows, DOCUMENT_SCHEMA), {"a": 1}, scale=0.2, **options
        ).allocation()
        return sorted(
            allocation_df.where("taken > 0")
            .select("doc_id", "taken", "source")
            .collect()
        )

    baseline = sample_documents(corpus())
    assert (
        baseline
        == sample_documents(corpus()[::-1])
        != sample_documents(corpus(), seed=1)
    )
    assert {row.source for row in baseline} == {"a"}


def test_mixing_handles_edge_cases(spark):
    rows = (
        [(None, text, "odd") for text in EDGE_CASE_TEXTS]
        + [(1, "a b c d", "copies")] * 3
        + [(2, None, "mute")]
    )
    docs_df = with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))
    mix = plan_mix(docs_df, [1], scale=5, max_epochs=1.5)
    allocated_word_counts = Counter()
    for row in mix.allocation().collect():
        allocated_word_counts[row.source, row.target] += row.taken
    assert allocated_word_counts == Counter(
        {("odd", 1.5 * 60_007): 90_010, ("copies", 18): 18, ("mute", 0): 0}
    )
    assert preserves_conflicting_columns(mix.rows(), "epoch", "taken")
    empty_mix = plan_standard_mix(table(spark, [], DOCUMENT_SCHEMA))
    assert empty_mix.allocation().collect() == empty_mix.rows().collect() == []
    with pytest.raises(ValueError, match="more than 2 sources"):
        plan_mix(docs_df, [1], max_sources=2)
