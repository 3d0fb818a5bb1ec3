"""Tokenize documents and split the token ids into pieces that fit a model's context window."""

import array
import functools
import json
import os
import re
import string
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from airwarden.llm.rows import unpack_columns
from airwarden.llm.texts import (
    CASE_PRESERVING_TRANSLATION,
    SPACE,
    Words,
    iter_text_chunks,
    expand_ranges,
    counts_to_offsets,
    to_utf8_buffer,
)

_PIECE_SCHEMA = "piece int, start long, length long, ids binary"
_TOKEN_ID_DTYPE = np.dtype("<u4")
_CHUNK_BYTES = 1 << 22
_BATCH_BYTES = 1 << 16
_CACHE_BYTES = 64 << 20

# Normalizer and pre-tokenizer settings of word-level BPE tokenizers. They lowercase the text and split it into letter
# sequences, single digits and symbol sequences, dropping whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_ENDS_A_WORD, _STARTS_ANEW = (
    bytes(chr(byte) in charset for byte in range(256))
    for charset in (
        string.ascii_letters + string.digits,
        string.digits + string.punctuation,
    )
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    max_tokens: int = 4096,
    end_id: int = 1,
    text_col: str = "text",
) -> DataFrame:
    """Replace each text with rows of ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian uint32).

    Each document is encoded as its token ids followed by ``end_id``. No other special tokens are added, but any that
    appear literally in the text are mapped to their ids. Only documents longer than ``max_tokens`` are split, into
    full-length pieces and a remainder. Null or blank text produces only ``end_id``. Rows are not deduplicated.

    ``tokenizer_file`` uses the ``tokenizers`` library format and is read on the driver. Relative paths are resolved
    against ``TOKENIZER_DIR``. If it defines a word-level tokenizer, each distinct word is encoded only once, which
    produces the same ids several times faster.
    """
    if max_tokens < 1:
        raise ValueError("a piece must hold at least one token")
    definition = Path(os.environ.get("TOKENIZER_DIR", ""), tokenizer_file).read_text(
        encoding="utf-8"
    )
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_cached_encoder(broadcast_definition.value)
        for batch in batches:
            for row_slice, texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                ids, offsets = encoder.encode(texts)
                ids_with_eos = np.insert(ids, offsets[1:], end_id).astype(
                    _TOKEN_ID_DTYPE, copy=False
                )
                doc_indices, *columns = _split_into_pieces(
                    ids_with_eos, offsets + np.arange(len(offsets)), max_tokens
                )
                yield pa.record_batch(
                    [batch["row"][row_slice].take(doc_indices), *columns],
                    ["row", *piece_schema.names],
                )

    piece_schema = StructType.fromDDL(_PIECE_SCHEMA)
    passthrough_cols = F.struct(
        *(F.col(f"`{name}`") for name in docs.drop(text_col).columns)
    )
    texts_df = docs.select(
        passthrough_cols.alias("row"), F.make_valid_utf8(text_col).alias("text")
    )
    pieces_df = texts_df.mapInArrow(
        tokenize_batches, StructType([texts_df.schema["row"], *piece_schema])
    )
    return unpack_columns(
        pieces_df, **{name: F.col(name) for name in piece_schema.names}
    )


def _split_into_pieces(
    ids: np.ndarray, doc_offsets: np.ndarray, max_tokens: int
) -> tuple[np.ndarray | pa.Array, ...]:
    """Return the document index, piece index, start, length and packed token ids of each piece."""
    doc_lengths = np.diff(doc_offsets)
    counts = -(-doc_lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), counts)
    piece_indices = expand_ranges(np.zeros_like(counts), counts)
    starts = piece_indices * max_tokens
    lengths = np.minimum(doc_lengths[doc_indices] - starts, max_tokens)
    byte_offsets = counts_to_offsets(lengths * _TOKEN_ID_DTYPE.itemsize)
    packed_ids = pa.Array.from_buffers(
        pa.large_binary(),
        len(doc_indices),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
    )
    return (
        doc_indices,
        piece_indices.astype(np.int32),
        starts,
        lengths,
        packed_ids.cast(pa.binary()),
    )


def _flatten_token_ids(sequences: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = array.array("I"), [0]
    for sequence in sequences:
        ids.fromlist(sequence)
        offsets.append(len(ids))
    return np.array(ids, _TOKEN_ID_DTYPE), np.array(offsets)


class _TokenEncoder:
    """Encodes a batch of texts as a flat array of token ids with per-text offsets."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._is_wordwise = (
            config["normalizer"]
            == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
            and config["pre_tokenizer"]
            == {"type": "Sequence", "pretokenizers": _WORD_PRETOKENIZERS}
            and not any(re.search(r"\s|^[a-z]+$", token) for token in added_tokens)
        )
        self._delicate = "|".join(["[\u0300-\u036f]", *map(re.escape, added_tokens)])
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return (
            self._by_words(self._simplified(texts))
            if self._is_wordwise
            else self._whole(texts)
        )

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = functools.partial(
            self._tokenizer.encode_batch_fast, add_special_tokens=False
        )
        return _flatten_token_ids(
            encoding.ids
            for _, chunk in iter_text_chunks(texts, _BATCH_BYTES)
            for encoding in encode(chunk.to_pylist())
        )

    def _simplified(self, texts: pa.Array) -> pa.Array:
        """Lowercase texts and split off punctuation and digits, giving fewer distinct words with the same token ids.

        Texts containing a combining accent or an added token are skipped, as either step could change their encoding.
        """
        can_normalise = pc.invert(
            pc.match_substring_regex(texts, self._delicate, ignore_case=True)
        )
        data, offsets = to_utf8_buffer(
            pc.if_else(can_normalise, pc.ascii_lower(texts), texts)
        )
        can_end, can_start = (
            np.frombuffer(data.tobytes().translate(table), bool)
            for table in (_ENDS_A_WORD, _STARTS_ANEW)
        )
        splits = np.flatnonzero(can_end[:-1] & can_start[1:]) + 1
        splits = splits[
            can_normalise.to_numpy(zero_copy_only=False)[
                np.searchsorted(offsets, splits, "right") - 1
            ]
        ]
        buffers = offsets + np.searchsorted(splits, offsets), np.insert(
            data, splits, SPACE
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(texts), [None, *map(pa.py_buffer, buffers)]
        )

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts, CASE_PRESERVING_TRANSLATION)
        dict_encoded = words.coded()
        cache_indices = self._entries_of(dict_encoded.dictionary)
        word_indices = dict_encoded.indices.to_numpy()
        starts = self._bounds[cache_indices][word_indices]
        counts = (self._bounds[cache_indices + 1] - self._bounds[cache_indices])[
            word_indices
        ]
        return (
            self._ids[expand_ranges(starts, counts)],
            counts_to_offsets(counts)[words.bounds],
        )

    def _entries_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses. The words must be distinct."""
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        # The cache is the larger side, so build the hash table from the input words and probe it with the cache.
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        uncached = pc.ascii_ltrim(words.take(misses).cast(pa.large_string()), " ")
        # Lowercase ASCII words pass through the normalizer and pre-tokenizer unchanged, so call the model directly.
        is_lower_alpha = pc.and_(
            pc.ascii_is_alpha(uncached), pc.ascii_is_lower(uncached)
        ).to_numpy(zero_copy_only=False)
        tokenize = self._tokenizer.model.tokenize
        fast_path_result = _flatten_token_ids(
            [token.id for token in tokenize(word)]
            for word in uncached.filter(is_lower_alpha).to_pylist()
        )
        for indices, (ids, offsets) in [
            (misses[is_lower_alpha], fast_path_result),
            (misses[~is_lower_alpha], self._whole(uncached.filter(~is_lower_alpha))),
        ]:
            cache_indices[indices] = len(self._words) + np.arange(len(indices))
            self._words = pa.concat_arrays([self._words, words.take(indices)])
            self._bounds = np.concatenate([self._bounds, len(self._ids) + offsets[1:]])
            self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _forget(self) -> None:
        self._words, self._ids, self._bounds = (
            pa.array([], pa.large_binary()),
            np.empty(0, _TOKEN_ID_DTYPE),
            np.zeros(1, np.int64),
        )


@functools.lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> _TokenEncoder:
    """Return one encoder per worker process, so that its word cache is reused across tasks.

    Tokenizer parallelism is off by default because Spark allocates a single core to the process.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _TokenEncoder(definition)
