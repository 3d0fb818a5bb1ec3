"""Passage deduplication and benchmark decontamination, checked against brute-force implementations."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from airwarden.llm.decontamination import drop_contaminated, find_contamination
from airwarden.llm.line_dedup import deduplicate_passages
from airwarden.llm.wu_manber import Matcher
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    preserves_conflicting_columns,
    make_prose,
    table,
    with_conflicting_columns,
    make_words,
)
from tests.support import get_executed_plan

ITEM_SCHEMA = "item_id bigint, text string"


def clean_and_collect(spark, rows, **options):
    result = deduplicate_passages(make_documents(spark, rows), **options).collect()
    return {row.doc_id: row for row in result}


@pytest.mark.parametrize(
    "options", [{"unit": "line", "min_words": 1}, {"unit": "line"}, {}], ids=str
)
def test_line_dedup_matches_brute_force(spark, options):
    rng = random.Random(0)
    lines = [
        "Één twee",
        "één  TWEE ",
        "",
        " ",
        "three\r",
        "three",
        "😀 four",
        *(make_prose(n, 12) for n in range(30)),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 9))) for _ in range(60)]
    result = clean_and_collect(spark, reversed(list(enumerate(texts))), **options)
    seen = set()
    for doc_id, text in enumerate(texts):
        expected = []
        for line in filter(str.strip, text.split("\n")):
            if (normalized := " ".join(line.lower().split())) not in seen:
                seen.add(normalized)
                expected.append(line.strip())
        row = result[doc_id]
        assert [
            line.strip() for line in row.text.split("\n") if line.strip()
        ] == expected
        removed = {
            position
            for span in row.removed_spans
            for position in range(span.start, span.end)
        }
        assert (
            "".join(
                character
                for position, character in enumerate(text)
                if position not in removed
            )
            == row.text
        )
        assert row.removed_chars == len(removed)


def test_removes_inline_duplicate_passages_and_keeps_common_phrases(spark):
    passage = make_prose("shared", 60)
    run_on = " ".join(make_words("run-on", 51)) + "."
    phrase = "Follow us for more news. "
    texts = [
        f"{phrase}{make_prose(n, 25)[:-1]} {passage} {make_prose(-n - 1, 20)}"
        for n in range(3)
    ]
    texts += [f"{make_prose(n, 15)[:-1]} {run_on} Own end {n}." for n in (3, 4)] + [
        phrase + make_prose(5, 80)
    ]
    result = clean_and_collect(spark, enumerate(texts))
    assert [result[n].text == text for n, text in enumerate(texts)] == [
        True,
        False,
        False,
        True,
        False,
        True,
    ]
    assert (
        result[1].text
        == f"{phrase}{make_prose(1, 25)[:-1]} {make_prose('shared', 10)} {make_prose(-2, 20)}"
    )
    assert (
        result[4].text
        == f"{make_prose(4, 15)[:-1]} {' '.join(make_words('run-on', 1))} Own end 4."
    )


def test_removes_short_duplicate_lines_and_keeps_inline_occurrences(spark):
    footer = "All rights reserved. Do not copy."
    passage = make_prose("shared", 20)
    cases = [
        (f"One. Thanks.\n{footer}\n{passage}", f"One. Thanks.\n{footer}\n{passage}"),
        (f"Two. Thanks.\n{footer.upper()}\nEnd two.", "Two. Thanks.\nEnd two."),
        (f"Three. {footer}\nThanks.", f"Three. {footer}\nThanks."),
        (f"Thanks.\n{footer}\nFour.\n{footer}\n{passage}", "Four.\n"),
    ]
    result = clean_and_collect(spark, enumerate(text for text, _ in cases))
    assert [result[n].text for n in range(4)] == [expected for _, expected in cases]
    assert [len(result[n].removed_spans or []) for n in range(4)] == [0, 1, 0, 2]


def test_removes_unpunctuated_duplicate_passage_mid_sentence(spark):
    passages = [make_words(f"passage {n}", 51) for n in range(40)]
    doc_parts = [
        (
            make_words(f"head {n}", n % 37),
            passages[n % 40],
            make_words(f"tail {n}", n % 23),
        )
        for n in range(200)
    ]
    result = clean_and_collect(
        spark,
        (
            (n, " ".join([*head, *passage, *tail]))
            for n, (head, passage, tail) in enumerate(doc_parts)
        ),
    )
    assert not any(result[n].removed_spans for n in range(40))
    for n, (head, passage, tail) in list(enumerate(doc_parts))[40:]:
        valid_outputs = [
            [*head, *passage[:start], *passage[end:], *tail]
            for start in range(16)
            for end in range(36, 52)
        ]
        assert result[n].text.split() in valid_outputs


def test_removal_starting_mid_line_preserves_trailing_line_break(spark):
    passage = make_prose("shared", 30)
    texts = [
        passage,
        f"Own start. {passage}\n\nHeading",
        f"Other start. {passage} \r\n",
    ]
    texts.append(f"Title\n{passage}\nLast line")
    result = clean_and_collect(spark, enumerate(texts))
    assert [result[n].text for n in (1, 2, 3)] == [
        "Own start. \n\nHeading",
        "Other start.  \r\n",
        "Title\nLast line",
    ]


@pytest.mark.parametrize("stop", ["。", ""])
def test_removes_inline_duplicate_passage_in_script_without_spaces(spark, stop):
    def make_han_text(seed, num_sentences):
        # Synthetic text built from random characters.
        rng = random.Random(seed)
        return "".join(
            "".join(chr(rng.randint(0x4E00, 0x5DFF)) for _ in range(20)) + stop
            for _ in range(num_sentences)
        )

    texts = [
        make_han_text(n, 3) + make_han_text("shared", 20) + make_han_text(n + 10, 3)
        for n in range(2)
    ] + [make_han_text(5, 3) + make_han_text("shared", 1)]
    result = clean_and_collect(spark, enumerate(texts))
    assert (result[0].text, result[2].text) == (texts[0], texts[2])
    assert result[1].text.startswith(make_han_text(1, 3)) and result[1].text.endswith(
        make_han_text(11, 3)
    )
    assert result[1].removed_chars >= (420 if stop else 400 - 2 * 15)


def test_paragraph_dedup_with_custom_rank(spark):
    rows = [(1, "a\nb\n\nc"), (2, "a\n\nA b\n \nd")]
    result = clean_and_collect(
        spark, rows, unit="paragraph", min_words=1, rank=-F.col("doc_id")
    )
    assert (result[1].text, result[2].text) == ("c", rows[1][1])
    assert result[1].removed_spans == [(0, 5)]


def test_passage_dedup_handles_edge_case_rows(spark):
    shared = make_prose("shared", 30)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, shared),
        (50, shared),
        (50, shared),
        (51, f"{shared}\n{shared}"),
    ]
    result = deduplicate_passages(with_conflicting_columns(make_documents(spark, rows)))
    assert preserves_conflicting_columns(result, "removed_spans")
    actual = sorted(
        result.select("doc_id", "text").collect(),
        key=lambda row: (row.doc_id is None, row.doc_id),
    )
    assert [row.text for row in actual] == [
        *EDGE_CASE_TEXTS[:5],
        "long " * 16,
        EDGE_CASE_TEXTS[6],
        shared,
        shared,
        "",
        "",
    ]
    assert deduplicate_passages(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("letters", [2, 20])
def test_matcher_agrees_with_regex_search(letters):
    rng = np.random.default_rng(letters)
    data = rng.integers(letters, size=6_000, dtype=np.uint8)
    lengths = np.append(rng.integers(1, 60, 150), [300, 400])
    starts = np.append(rng.integers(0, 5_900, 150), [0, 5_600])
    text = data.tobytes()
    expected = {
        (match.start(), pattern_id)
        for pattern_id, (start, length) in enumerate(zip(starts, lengths, strict=True))
        for match in re.finditer(
            b"(?=%s)" % re.escape(text[start : start + length]), text
        )
    }
    assert sorted(
        zip(*Matcher(data, starts, lengths).search(data), strict=True)
    ) == sorted(expected)


@pytest.mark.parametrize(
    "shard_bytes, per_pass, is_joined",
    [(100, 2, True), (100, 8, False), (1 << 20, 8, False)],
)
def test_contamination_matches_brute_force(spark, shard_bytes, per_pass, is_joined):
    item_words = make_words("item", 30)
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[15:] + ["x"])),
        (9, "Short É item"),
        (2, "x"),
        (None, "no id"),
    ]
    items += [(3, None), (4, "?!"), (2, "x"), (5, "long long")]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(item_words[:9]),
        item_words[9],
        "_".join(item_words[3:27]).upper(),
        "short É item, short é item",
        "no ID",
    ]
    texts += [
        f"{make_prose(1, 400)} {' '.join(item_words)}",
        "pre" + " ".join(item_words[:10]),
        "short",
        "É item",
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*enumerate(texts), (None, texts[9]), (9, texts[9])])
    )
    result = find_contamination(
        docs,
        table(spark, items, ITEM_SCHEMA),
        shard_bytes=shard_bytes,
        shards_per_pass=per_pass,
    )
    assert ("Join" in get_executed_plan(result)) == is_joined
    rows = result.collect()
    assert len(rows) == len(texts) + 2 and preserves_conflicting_columns(
        result, "contaminated"
    )
    for row in rows:
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            row.contaminated,
        ) == plain.findings(row.text, items)


def test_decontamination_with_empty_tables(spark):
    docs = make_documents(spark, [(1, "a b"), (2, "b c"), (3, None)])
    items = table(spark, [(1, "A")], ITEM_SCHEMA)
    assert sorted(drop_contaminated(docs, items).collect()) == [(2, "b c"), (3, None)]
    assert drop_contaminated(docs, table(spark, [], ITEM_SCHEMA)).count() == 3
    assert find_contamination(make_documents(spark, []), items).collect() == []
