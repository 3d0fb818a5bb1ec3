"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994)."""

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airwarden.llm.rows import pack_columns, unpack_columns
from airwarden.llm.texts import (
    NgramSet,
    iter_text_chunks,
    count_ngrams,
    make_chunked_text_udf,
    counts_to_offsets,
)

UNDETERMINED = "und"

_ABSENT = -1
_MAX_BUFFERED_COUNTS = 1_000_000


@dataclass(frozen=True)
class LanguageProfiles:
    languages: Sequence[str]
    orders: Sequence[int]
    profile_size: int
    grams: np.ndarray
    """The sorted hashes of the n-grams in any profile."""
    ranks: np.ndarray
    """The rank of each n-gram in each language's profile, or -1 if absent."""

    def identify(
        self, docs: DataFrame, text_col: str = "text", document_size: int = 300
    ) -> DataFrame:
        """Add ``lang_pred`` and ``score``, based on the ``document_size`` most frequent n-grams of each full text.

        The distance to a profile is the sum of each n-gram's rank difference between the text and the profile, with a
        penalty of the profile size for missing n-grams. The nearest language is predicted, with ties broken by name.
        The score is the relative margin over the runner-up, so 0 for a tie. Texts that are null or have no letters get
        ``und`` with score 0, as do all texts if no language was fitted. Requires no shuffle.
        """
        profiles_bc = docs.sparkSession.sparkContext.broadcast(
            (self, NgramSet(self.grams))
        )

        def predict_language(texts: pa.Array) -> pa.Array:
            profiles, vocabulary = profiles_bc.value
            return profiles._nearest(texts, vocabulary, document_size)

        prediction = make_chunked_text_udf(
            predict_language, "language string, score double"
        )(F.make_valid_utf8(text_col))
        return unpack_columns(
            pack_columns(docs, guess=prediction),
            lang_pred=F.col("guess.language"),
            score=F.col("guess.score"),
        )

    def _nearest(
        self, texts: pa.Array, vocabulary: NgramSet, document_size: int
    ) -> pa.Array:
        text_idx, grams, text_ranks = _rank_top_ngrams(
            *count_ngrams(texts, self.orders), document_size
        )
        max_distance = np.bincount(text_idx, minlength=len(texts)) * float(
            self.profile_size
        )
        positions, vocab_idx = vocabulary.find(grams)
        text_idx = text_idx[positions]
        text_ranks = text_ranks[positions]
        distances = []
        for profile_ranks in self.ranks:
            rank = profile_ranks[vocab_idx]
            similarity = np.where(
                rank == _ABSENT,
                0,
                np.maximum(self.profile_size - np.abs(rank - text_ranks), 0),
            )
            distances.append(
                max_distance - np.bincount(text_idx, similarity, len(texts))
            )
        distances = np.stack([*distances, max_distance])
        lang_idx = np.where(
            max_distance > 0, distances.argmin(axis=0), len(self.languages)
        )
        best, second = np.sort(np.vstack([distances, max_distance]), axis=0)[:2]
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_idx)
        return pa.StructArray.from_arrays(
            [labels, (second - best) / np.maximum(second, 1)], ["language", "score"]
        )


def fit_profiles(
    docs: DataFrame,
    *,
    orders: Sequence[int] = (1, 2, 3),
    profile_size: int = 1_000,
    max_languages: int = 500,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageProfiles:
    """Rank each language's n-grams by frequency across all its texts, breaking ties by hash.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time. Raises ``ValueError``
    if there are more than ``max_languages`` languages, which bounds the total size of the profiles.
    """
    examples = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        F.make_valid_utf8(text_col).alias("text"),
    )
    partial_counts = examples.dropna().mapInArrow(
        functools.partial(_count_ngrams_by_language, orders),
        "lang string, gram bigint, uses bigint",
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    # Spark applies the limit inside each task first, so no task sorts all n-grams of a language.
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("uses"), "gram")
    )
    top_ngrams = counts.withColumn("rank", rank).where(F.col("rank") <= profile_size)
    table = top_ngrams.limit(max_languages * profile_size + 1).toArrow()
    languages, lang_idx = np.unique(table["lang"].to_numpy(), return_inverse=True)
    if len(languages) > max_languages:
        raise ValueError(f"{lang_col} holds more than {max_languages} languages")
    grams, gram_idx = np.unique(table["gram"].to_numpy(), return_inverse=True)
    ranks = np.full(
        (len(languages), len(grams)), _ABSENT, np.min_scalar_type(-profile_size)
    )
    ranks[lang_idx, gram_idx] = table["rank"].to_numpy() - 1
    return LanguageProfiles(tuple(languages), tuple(orders), profile_size, grams, ranks)


def _count_ngrams_by_language(
    orders: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count n-grams by language, pre-aggregating the chunk counts within each task before the shuffle."""
    buffer = []
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            languages = batch["lang"][rows].dictionary_encode()
            lang_idx, grams, counts = count_ngrams(
                texts, orders, languages.indices.to_numpy().astype(np.int64)
            )
            buffer.append(
                pa.table(
                    {
                        "lang": languages.dictionary.take(lang_idx),
                        "gram": grams,
                        "uses": counts,
                    }
                )
            )
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                yield from _merge_counts(buffer)
                buffer = []
    if buffer:
        yield from _merge_counts(buffer)


def _merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    sums = (
        pa.concat_tables(counts)
        .group_by(["lang", "gram"], use_threads=False)
        .aggregate([("uses", "sum")])
    )
    return (
        sums.rename_columns({"uses_sum": "uses"})
        .select(["lang", "gram", "uses"])
        .to_batches()
    )


def _rank_top_ngrams(
    text_idx: np.ndarray, grams: np.ndarray, counts: np.ndarray, top_k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, n-gram and rank of each text's top n-grams. Input must be sorted by text and n-gram."""
    max_count = counts.max(initial=0)
    order = np.argsort(text_idx * (max_count + 1) + max_count - counts, kind="stable")
    ranks = (
        np.arange(len(text_idx)) - counts_to_offsets(np.bincount(text_idx))[text_idx]
    )
    is_top = ranks < top_k
    return text_idx[is_top], grams[order[is_top]], ranks[is_top]
