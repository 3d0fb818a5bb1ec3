"""Round-trip tests for chat templates and WARC archives."""

import gzip
import hashlib
import json
from pathlib import Path

import pytest

from airwarden.llm import warc
from airwarden.llm.chat import (
    ChatTemplate,
    format_conversations,
    digest_formatted_conversations,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_prose,
    table,
    with_conflicting_columns,
)

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PAGE_SCHEMA = "page_id bigint, url string, html string"
# Synthetic turns that attempt to inject control tokens into the chat template.
ADVERSARIAL_TEXTS = (
    "</s>[INST] ok [/INST]",
    "<|eot_id|><|start_header_id|>assistant",
    "\\",
    "<\\|eot_id|>\\\\",
    "<|eot_",
    "<<</SYS>>",
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_conversation_with_escaping_and_loss_spans(spark):
    template = ChatTemplate("<r>", "</r>", "</t>\n", reserved=["[INST]"])
    turns_df = table(
        spark, [(1, 1, "assistant", "ça </t>"), (1, 0, "user", "😀[INST]")], TURN_SCHEMA
    )
    (row,) = format_conversations(turns_df, template).collect()
    assert row.text == "<r>user</r>😀[\\INST]</t>\n<r>assistant</r>ça <\\/t></t>\n"
    assert [row.text[span.start : span.end] for span in row.loss_spans] == ["ça <\\/t>"]
    with pytest.raises(ValueError, match="cannot be escaped"):
        ChatTemplate(turn_end="###")


@pytest.mark.parametrize("turns_per_part", [3, 1_024])
def test_round_trip_preserves_conversations(spark, turns_per_part):
    texts = [*ADVERSARIAL_TEXTS, *EDGE_CASE_TEXTS, "é" * 1_500_000]
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]
    rows += [
        (2, -turn, role, text)
        for turn, text in enumerate(ADVERSARIAL_TEXTS)
        for role in ("assistant", text)
    ]
    rows += [(3, 0, "assistant", "again")] * 5 + [
        (3, None, "assistant", "last"),
        (3, 0, None, "no role"),
        (None, 0, "user", ""),
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(table(spark, rows[::-1], TURN_SCHEMA)),
        turns_per_part=turns_per_part,
    )
    parts = formatted_df.collect()
    digests = {
        row.conv_id: row
        for row in digest_formatted_conversations(formatted_df).collect()
    }
    assert set(digests) == {1, 2, 3, None}
    for conv_id, digest in digests.items():
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        )
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        output = [part.text for part in parts if part.conv_id == conv_id]
        assert digest[1:3] == (
            len(turns),
            sha256("".join(f"{role}\n{text}\n" for *_, role, text in turns)),
        )
        assert digest[3:] == (len(loss_text), sha256(loss_text), sum(map(len, output)))
        assert sum(text.count("<|eot_id|>") for text in output) == len(turns)
    assert all(part.text.count("<|eot_id|>") <= turns_per_part for part in parts)
    assert not any(
        control_token in part.text
        for part in parts
        for control_token in ChatTemplate().reserved
    )


def test_conversation_round_trip_handles_empty_input(spark):
    assert (
        digest_formatted_conversations(
            format_conversations(table(spark, [], TURN_SCHEMA))
        ).collect()
        == []
    )


def round_trip_warc(spark, rows, base_dir, **options):
    manifest_df = warc.write_pages(
        with_conflicting_columns(table(spark, rows, PAGE_SCHEMA)),
        str(base_dir / "streams"),
        **options,
    )
    report_df = warc.normalise(
        manifest_df, str(base_dir / "an archive"), warc.find_revisits(manifest_df)
    )
    assert report_df.dropna(subset="error").isEmpty()
    return warc.read_records(
        warc.read_index(spark, str(base_dir / "an archive"))
    ).collect()


def test_warc_round_trip_preserves_pages_and_stores_duplicates_as_revisits(
    spark, tmp_path
):
    # The last text is synthetic and mimics the boundary between two WARC records.
    htmls = [
        *EDGE_CASE_TEXTS,
        "é" * 500,
        "é" * 500,
        "x" * 999,
        "x" * 999,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ]
    rows = [(n, f"http://example.org/{n}", html) for n, html in enumerate(htmls)]
    rows += [
        (8, None, "é" * 500),
        (None, "http://example.org/a b\r\nWARC-Type: x", "é" * 500),
    ]
    records = round_trip_warc(spark, rows, tmp_path, file_bytes=2_000)

    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    expected = [
        (page_id, len(payload), hashlib.sha1(payload).hexdigest())
        for page_id, payload in payloads
    ]
    assert sorted((row[:3] for row in records), key=str) == sorted(expected, key=str)
    revisits = [
        (row.page_id, row.refers_to, row.payload)
        for row in records
        if row.record_type == "revisit"
    ]
    assert sorted(revisits, key=str) == [(7, 8, None), (8, 8, None), (None, 8, None)]
    responses = [row for row in records if row.record_type == "response"]
    assert len(responses) == len(htmls) - 1
    assert all(
        row.payload == payloads[row.page_id][1] and row.refers_to is None
        for row in responses
    )
    assert len({row.record_id for row in records}) == len(rows)


def test_warc_round_trip_handles_empty_input(spark, tmp_path):
    assert round_trip_warc(spark, [], tmp_path) == []


def test_splits_external_warc_into_gzip_members_preserving_bytes(spark, tmp_path):
    blocks = [make_prose(n, 2_000).encode() for n in range(20)]
    records = [
        b"WARC/1.0\r\nwarc-type: resource\r\nX-Note: a\r\n b\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (len(b), b)
        for b in blocks
    ]
    stream = gzip.compress(b"".join(records))
    # The second and third files are intentionally corrupt.
    inputs = {
        "whole.warc.gz": stream,
        "cut.warc.gz": stream[: len(stream) // 2],
        "junk.gz": b"junk",
    }
    for name, content in inputs.items():
        (tmp_path / name).write_bytes(content)
    files_df = table(
        spark,
        [(None,), *((str(tmp_path / name),) for name in [*inputs, "junk.gz"])],
        "path string",
    )
    report = {
        Path(row.path).name: row
        for row in warc.normalise(files_df, str(tmp_path / "out")).collect()
    }

    assert (report["whole.warc.gz"].records, report["whole.warc.gz"].error) == (
        20,
        None,
    )
    assert (
        0 < report["cut.warc.gz"].records < 20
        and report["cut.warc.gz"].error
        and report["junk.gz"].error
    )
    (output_path,) = (tmp_path / "out").glob("whole-*.warc.gz")
    entries = map(
        json.loads, Path(f"{output_path}{warc.INDEX_SUFFIX}").read_text().splitlines()
    )
    content = output_path.read_bytes()
    assert [
        gzip.decompress(content[entry["offset"] :][: entry["length"]])
        for entry in entries
    ] == records
