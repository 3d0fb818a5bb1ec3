"""Format conversations as training text with a loss mask, and parse them back.

Each batch of conversations is rendered at the byte level: offsets are the cumulative sum of the segment lengths, and
each segment type is scattered to its offsets in a single preallocated Arrow buffer.
"""

import functools
import hashlib
import itertools
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airwarden.llm.texts import (
    group_into_lists,
    offsets_to_parent_indices,
    counts_to_offsets,
    to_utf8_buffer,
)
from airwarden.operators.joins import join_lookup
from airwarden.sources.files import materialize

_ESCAPE = "\\"
_ESCAPE_SEQUENCE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_SCATTER_BYTES = 1 << 20
_FORMATTED_SCHEMA = "text string, loss_spans array<struct<start: bigint, end: bigint>>"
_DIGEST_SCHEMA = pa.schema(
    {
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template in which each turn consists of ``role_start``, the role, ``role_end``, the text and ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of every
    delimiter or ``reserved`` token. Any delimiter in the output therefore comes from the template.
    """

    role_start: str = "<|start_header_id|>"
    role_end: str = "<|end_header_id|>\n\n"
    turn_end: str = "<|eot_id|>"
    # Special tokens of common tokenizers, also escaped to prevent token injection.
    reserved: Sequence[str] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
        "<|begin_of_text|>",
        "<|end_of_text|>",
    )

    def __post_init__(self) -> None:
        for token in self.controls:
            overlaps_itself = any(
                token.startswith(token[start:]) for start in range(1, len(token))
            )
            if len(token) < 2 or _ESCAPE in token or overlaps_itself:
                raise ValueError(
                    f"{token!r} cannot be escaped: it is too short, has a backslash or overlaps itself"
                )

    @property
    def controls(self) -> list[str]:
        return [
            self.role_start.strip(),
            self.role_end.strip(),
            self.turn_end.strip(),
            *self.reserved,
        ]

    def escape(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, _ESCAPE, _ESCAPE * 2)
        for token in self.controls:
            texts = pc.replace_substring(texts, token, token[0] + _ESCAPE + token[1:])
        return texts

    def unescape(self, text: str) -> str:
        return _ESCAPE_SEQUENCE_PATTERN.sub(r"\1", text)

    def parse(self, formatted_text: str) -> Iterator[tuple[str, str]]:
        """Yield the unescaped role and text of each turn."""
        for turn in formatted_text.split(self.turn_end)[:-1]:
            role, _, text = turn.removeprefix(self.role_start).partition(self.role_end)
            yield self.unescape(role), self.unescape(text)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1_024,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` into formatted ``text`` with ``loss_spans``.

    Spans are zero-based, end-exclusive character ranges covering the text of ``trained_roles``. A conversation with at
    most ``turns_per_part`` turns produces one row, flagged ``whole``. Longer conversations are split across tasks by
    turn number; concatenate their rows in ``part`` order to reconstruct them.

    Null roles and texts become empty strings. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored.
    """
    cleaned_columns = (
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in ("role", "text")
    )
    cleaned_df = turns.select(
        "conv_id", F.struct("conv_id").alias("conversation"), "turn", *cleaned_columns
    )
    turn_counts = cleaned_df.groupBy("conversation").agg(F.count("*").alias("length"))
    long_conversations = materialize(
        turn_counts.where(F.col("length") > turns_per_part)
    )
    is_unsplit = F.col("length").isNull()
    page = F.when(is_unsplit, 0).otherwise(
        F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(2**63 - 1))
    )
    paged_df = join_lookup(
        cleaned_df, long_conversations, "conversation", "left"
    ).withColumns({"whole": is_unsplit, "page": page})

    page_window = Window.partitionBy("conv_id", "whole", "page").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    ranked_df = paged_df.withColumn("place", F.row_number().over(page_window) - 1)
    parts = ranked_df.groupBy(
        "conv_id",
        "whole",
        "page",
        F.floor(F.col("place") / turns_per_part).alias("piece"),
    ).agg(
        F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("turns")
    )

    @F.arrow_udf(_FORMATTED_SCHEMA)
    def apply_template(conversations: pa.Array) -> pa.Array:
        return _render_conversations(conversations, template, trained_roles)

    formatted_df = parts.select(
        "conv_id",
        F.struct("page", "piece").alias("part"),
        "whole",
        apply_template("turns").alias("result"),
    )
    return formatted_df.select("conv_id", "part", "whole", "result.*")


def digest_formatted_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute checksums for verifying their content and loss masks.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text in the loss spans. Hashing is sequential, so all parts of a long conversation are streamed
    through one task in order.
    """
    parts = formatted_df.select("conv_id", "part", "whole", "text", "loss_spans")
    multipart_df = (
        parts.where(~F.col("whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = (
        f"conv_id {parts.schema['conv_id'].dataType.simpleString()}, n_turns bigint, turns_sha256 string, "
        "loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
    return (
        parts.where("whole")
        .union(multipart_df)
        .mapInArrow(functools.partial(_digest_batches, template), schema)
    )


def _render_conversations(
    conversations: pa.ListArray, template: ChatTemplate, trained_roles: Sequence[str]
) -> pa.Array:
    turns = conversations.flatten()
    turn_offsets = counts_to_offsets(conversations.value_lengths().to_numpy())
    roles = template.escape(turns.field("role"))
    texts = template.escape(turns.field("text"))
    role_start, role_end, turn_end = (
        pa.repeat(delimiter, len(turns))
        for delimiter in (template.role_start, template.role_end, template.turn_end)
    )
    segments = [role_start, roles, role_end, texts, turn_end]
    text_index, segments_per_turn = 3, len(segments)

    byte_offsets = counts_to_offsets(
        np.column_stack([pc.binary_length(segment) for segment in segments]).ravel()
    )
    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    for segment_index, segment in enumerate(segments):
        _scatter(
            segment,
            byte_offsets[segment_index:-1:segments_per_turn],
            np.frombuffer(buffer, np.uint8),
        )
    buffers = [
        None,
        pa.py_buffer(byte_offsets[turn_offsets * segments_per_turn]),
        buffer,
    ]
    formatted_texts = pa.Array.from_buffers(
        pa.large_string(), len(conversations), buffers
    )

    char_offsets = counts_to_offsets(
        np.column_stack([pc.utf8_length(segment) for segment in segments]).ravel()
    )
    trained_indices = np.flatnonzero(
        pc.is_in(turns.field("role"), pa.array(trained_roles, turns.field("role").type))
    )
    conv_indices = offsets_to_parent_indices(turn_offsets)[trained_indices]
    conv_starts = char_offsets[turn_offsets[conv_indices] * segments_per_turn]
    span_bounds = [
        char_offsets[trained_indices * segments_per_turn + text_index + end]
        - conv_starts
        for end in (0, 1)
    ]
    spans = group_into_lists(
        conv_indices,
        pa.StructArray.from_arrays(span_bounds, ["start", "end"]),
        len(conversations),
    )
    return pa.StructArray.from_arrays(
        [formatted_texts.cast(texts.type), spans], ["text", "loss_spans"]
    )


def _scatter(
    segments: pa.Array, output_offsets: np.ndarray, output: np.ndarray
) -> None:
    """Copy each segment to its offset in ``output``. Each byte needs an index, so copy in chunks to bound memory."""
    source, source_offsets = to_utf8_buffer(segments)
    shifts = output_offsets - source_offsets[:-1]
    for start in range(0, len(source), _SCATTER_BYTES):
        end = min(start + _SCATTER_BYTES, len(source))
        output[
            np.repeat(shifts, np.diff(source_offsets.clip(start, end)))
            + np.arange(start, end)
        ] = source[start:end]


def _digest_batches(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    schema = _DIGEST_SCHEMA.insert(
        0, first_batch.schema.field("conv_id").with_nullable(True)
    )
    parts = (
        part
        for batch in itertools.chain([first_batch], batches)
        for part in batch.to_pylist()
    )
    conversations = itertools.groupby(parts, lambda part: part["conv_id"])
    digests = (
        {"conv_id": conv_id, **_digest_conversation(conv_parts, template)}
        for conv_id, conv_parts in conversations
    )
    for rows in itertools.batched(digests, 10_000):
        yield pa.RecordBatch.from_pylist(list(rows), schema)


def _digest_conversation(parts: Iterator[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            span_text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(span_text.encode())
            loss_chars += len(span_text)
    values = (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_DIGEST_SCHEMA.names, values, strict=True))
