"""Named queries that each run one operator, with its standard settings, on the full tables of a corpus directory.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``.
Documents marked ``held_out`` are excluded from training so that they can be used to evaluate model accuracy.
"""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airwarden.llm import merkle, warc
from airwarden.llm.decontamination import find_contamination
from airwarden.llm.embedding_dedup import find_near_duplicate_vectors
from airwarden.llm.language import fit_profiles
from airwarden.llm.line_dedup import deduplicate_passages
from airwarden.llm.mixing import MixPlan, plan_mix
from airwarden.llm.packing import pack_best_fit
from airwarden.llm.periodic_runs import find_runs, most_repeated_run
from airwarden.llm.quality import QualityModel, fit_quality_model
from airwarden.llm.simhash import find_near_duplicate_groups
from airwarden.llm.token_pieces import tokenize_into_pieces
from airwarden.llm.toxicity import fit_toxicity
from airwarden.sources.files import Location, new_scratch_path

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(str(data_dir), f"{name}.parquet"))


def _in_fold(fold: int, fold_count: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % fold_count
    ).eqNullSafe(fold)


def _select_predictions(
    scored_docs: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_docs.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be toxic, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return _select_predictions(model.score(docs), held_out, TOXICITY_THRESHOLD)


def fit_standard_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality model, excluding the fifth of the documents that ``quality_scores`` holds out."""
    return fit_quality_model(docs, labels.where(~_in_fold(0, 5)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be high quality, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_standard_quality_model(docs, read_table(spark, data_dir, "labels"))
    return _select_predictions(model.score(docs), _in_fold(0, 5), QUALITY_THRESHOLD)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    predictions = fit_profiles(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate group, using a minimum cosine similarity of 0.9."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate group, using a maximum Hamming distance of 4."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report their positions in the original text."""
    return deduplicate_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark items, and a digest of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix 1.5 times the corpus size, cycling source weights 5, 2 and 1, with at most two epochs per source."""
    return plan_mix(docs, (5, 2, 1), scale=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the standard mix takes from each document."""
    allocation = plan_standard_mix(
        read_table(spark, data_dir, "documents")
    ).allocation()
    return allocation.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, normalise the archives with payload deduplication, and read every record back."""
    streams_path = new_scratch_path(spark, "warc-streams")
    archive_path = new_scratch_path(spark, "warc")
    manifest = warc.write_pages(read_table(spark, data_dir, "pages"), streams_path)
    corrupt_file = (
        warc.normalise(manifest, archive_path, warc.find_revisits(manifest))
        .dropna(subset="error")
        .first()
    )
    if corrupt_file:
        raise OSError(f"{corrupt_file.path} is damaged: {corrupt_file.error}")
    Location(spark, streams_path).remove()
    records = warc.read_records(warc.read_index(spark, archive_path), payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def manifest_audit(docs: DataFrame, observed_col: str) -> DataFrame:
    """Build the documents' Merkle manifest and verify each text in ``observed_col`` against its inclusion proof."""
    observed_leaf = merkle.leaf_digest(
        *(
            F.col(observed_col if name == "text" else name)
            for name in merkle.DOCUMENT_FIELDS
        )
    )
    proofs = merkle.write_manifest(
        docs.withColumn("found_leaf", observed_leaf), keep=["found_leaf"]
    ).proofs()
    return proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.concat_ws("", merkle.get_sibling_digests("proof")), 256).alias(
            "proof_sha256"
        ),
        merkle.folded_root("found_leaf", "proof").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, most repeated run, and digests of its runs and collapsed text."""
    docs_with_runs = find_runs(docs.select("doc_id", "text")).withColumn(
        "best", most_repeated_run(F.col("runs"))
    )
    lines = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    return docs_with_runs.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 4,096-token sequences and return the position of each document piece."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = tokenize_into_pieces(docs, "word_bpe_49k.json", max_tokens=CONTEXT_TOKENS)
    return pack_best_fit(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )
