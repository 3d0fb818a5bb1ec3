"""Language-agnostic text statistics for quality filtering: character class ratios, word lengths and repetition."""

import functools

import numpy as np
import pyarrow as pa

from airwarden.llm.texts import (
    GOLDEN_RATIO,
    WHITESPACE,
    Words,
    all_characters,
    make_translation_table,
    to_code_points,
    offsets_to_parent_indices,
)

_CHARACTER_CLASSES = (
    "symbols",
    "letters",
    "capitals",
    "digits",
    "whitespace",
    "sentence_ends",
    "commas",
    "line_ends",
)
STATISTIC_NAMES = (
    *_CHARACTER_CLASSES,
    "words",
    "word_length",
    "short_words",
    "long_words",
    "commonest_word",
    "repeated_words",
    "repeated_pairs",
    "repeated_runs",
)

_WHITESPACE_TRANSLATION = make_translation_table(WHITESPACE)
_REPETITION_NGRAM_SIZE = 5


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTIC_NAMES`` per text. All are ratios except log word count and log mean word length."""
    words = Words.of(texts, _WHITESPACE_TRANSLATION)
    text_indices = offsets_to_parent_indices(words.bounds)
    word_counts = words.counts
    lengths = np.diff(words.spaces) - 1

    def mean(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)) / np.maximum(
            word_counts, 1
        )

    word_stats = [
        np.log1p(word_counts),
        np.log1p(mean(lengths)),
        mean(lengths <= 3),
        mean(lengths > 15),
    ]
    return np.column_stack(
        [
            _compute_character_ratios(texts),
            *word_stats,
            *_compute_repetition_ratios(words, text_indices),
        ]
    )


@functools.cache
def _build_character_class_lookup() -> np.ndarray:
    characters = all_characters()
    class_ids = np.zeros(len(characters), np.uint8)
    for class_name, members in {
        "letters": np.strings.isalpha(characters),
        "capitals": np.strings.isupper(characters),
        "digits": np.strings.isdigit(characters),
        "whitespace": np.strings.isspace(characters),
        "sentence_ends": [ord(mark) for mark in ".!?。！？"],
        "commas": [ord(mark) for mark in ",;:、，"],
        "line_ends": [ord("\n")],
    }.items():
        class_ids[members] = _CHARACTER_CLASSES.index(class_name)
    return class_ids


def _compute_character_ratios(texts: pa.Array) -> np.ndarray:
    code_points, offsets = to_code_points(texts)
    class_count = len(_CHARACTER_CLASSES)
    bins = (
        np.repeat(
            np.arange(len(texts), dtype=np.uint16) * class_count, np.diff(offsets)
        )
        + _build_character_class_lookup()[code_points]
    )
    counts = np.bincount(bins, minlength=len(texts) * class_count).reshape(
        -1, class_count
    )
    return counts / np.maximum(np.diff(offsets), 1)[:, None]


def _compute_repetition_ratios(
    words: Words, text_indices: np.ndarray
) -> list[np.ndarray]:
    """Compute per-text repetition ratios for the most frequent word and 1-, 2- and 5-grams, excluding first occurrences."""
    word_ids = words.numbered().astype(np.uint64) + np.uint64(1)
    text_count = len(words.counts)
    word_counts = np.maximum(words.counts, 1)
    remaining_words = words.bounds[1:][text_indices] - np.arange(len(text_indices))
    key_prefixes = text_indices.astype(np.uint64) << np.uint64(48)
    hashes = np.zeros(len(word_ids), np.uint64)
    ratios = []
    for ngram_size in range(1, _REPETITION_NGRAM_SIZE + 1):
        hashes = (hashes + np.roll(word_ids, 1 - ngram_size)) * GOLDEN_RATIO
        if ngram_size not in (1, 2, _REPETITION_NGRAM_SIZE):
            continue
        keys, ngram_counts = np.unique(
            (key_prefixes | hashes >> np.uint64(16))[remaining_words >= ngram_size],
            return_counts=True,
        )
        ngram_text_indices = (keys >> np.uint64(48)).view(np.int64)
        if ngram_size == 1:
            max_repeats = np.zeros(text_count, np.int64)
            np.maximum.at(max_repeats, ngram_text_indices, ngram_counts - 1)
            ratios.append(max_repeats / word_counts)
        ratios.append(
            np.bincount(ngram_text_indices, ngram_counts - 1, text_count) / word_counts
        )
    return ratios
