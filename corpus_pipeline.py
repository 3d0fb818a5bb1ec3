"""Build a training mix from raw documents: filter by quality, deduplicate, decontaminate and mix sources.

Each stage takes the Spark session, the previous stage's output, and the corpus directory for any auxiliary tables. All
stages require ``doc_id`` and ``text``; the last also requires ``source``. Other columns pass through regardless of
their names or null values, and ``n_chars``, if present, is kept in sync with the text. Empty input gives empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airwarden.llm.decontamination import drop_contaminated
from airwarden.llm.line_dedup import deduplicate_passages
from airwarden.llm.queries import (
    QUALITY_THRESHOLD,
    read_table,
    plan_standard_mix,
    fit_standard_quality_model,
)
from airwarden.llm.rows import pack_columns, unpack_columns
from airwarden.llm.simhash import drop_near_duplicates
from airwarden.sources.files import Scratch, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier scores at or above the threshold. Null and blank texts are dropped.

    Each row is scored only on its full text, so duplicate rows get the same result and null ids are allowed.
    """
    model = fit_standard_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return unpack_columns(
        model.score(pack_columns(docs, text=F.col("text"))).where(
            F.col("score") >= QUALITY_THRESHOLD
        )
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) from each cluster of near duplicates.

    Exact duplicate rows also form a cluster, as do all null and blank texts together.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each passage, and drop documents that become blank as a result.

    Occurrences are ordered by id (nulls last), then by position in the text. Texts that were already null or blank are
    unchanged. Duplicate rows count as one document, so they are not deduplicated against each other.
    """
    deduplicated = deduplicate_passages(
        pack_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    )
    is_changed = F.col("removed_chars") > 0
    filtered = deduplicated.where(~is_changed | F.col("text").rlike(r"\S"))
    return unpack_columns(filtered, text=F.col("text"), **_recompute_char_counts(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Each row is checked only on its full text, so duplicate rows get the same result. Null and blank texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document and ``epoch`` sampled by the standard mix, with the sampled word count in ``taken``.

    Existing ``epoch`` and ``taken`` columns are overwritten. A null source is treated as its own source, duplicate rows
    are sampled identically, and null and blank texts are dropped.
    """
    return plan_standard_mix(docs).rows().withColumns(_recompute_char_counts(docs))


def _recompute_char_counts(docs: DataFrame) -> dict[str, Column]:
    return (
        {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
        if "n_chars" in docs.columns
        else {}
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Intermediate results are materialized as Parquet and deleted once consumed."""
    docs, (*filter_stages, (_, final_stage)) = (
        read_table(spark, sf_dir, "documents"),
        STAGES,
    )
    with Scratch() as scratch:
        for _, stage in filter_stages:
            docs = scratch.advance(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
