"""Report queries that each apply one corpus operator to full tables, with production parameters.

``source`` is a directory containing the Parquet tables ``documents`` (doc_id, text, lang, source),
``labels`` (doc_id, quality), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.llm.corpus import SHUFFLE_CLEANUP_CONF, evaluate_once
from lendflow.llm.decontamination import build_contamination_report
from lendflow.llm.exact_dedup import mark_exact_duplicates
from lendflow.llm.jaccard_join import cluster_near_duplicates
from lendflow.llm.language_id import fit_language_model, identify_languages
from lendflow.llm.license_templates import LICENSE_NAMES
from lendflow.llm.licenses import scan_licenses
from lendflow.llm.line_dedup import dedup_lines
from lendflow.llm.mixing import assign_cyclic_weights, plan_mix
from lendflow.llm.quality import fit_quality_model, score_quality
from lendflow.llm.rule_ensemble import RuleEnsemble
from lendflow.llm.token_counts import (
    get_max_prefix_length,
    compute_prefix_token_counts,
    get_total_tokens,
)
from lendflow.llm.warc import read_warc_files, write_warc_files
from lendflow.llm.web_archive import archive_pages, build_page_index, restore_records
from lendflow.session import session_settings
from lendflow.sources.storage import new_shared_folder

CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a corpus table from the ``source`` directory."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Report the canonical document and group size for each document's exact-duplicate group."""
    return mark_exact_duplicates(read_table(spark, source, "documents"))


def count_document_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's bytes and tokens, and the characters that fit in the context window."""
    return compute_prefix_token_counts(read_table(spark, source, "documents")).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        get_total_tokens().alias("n_tokens"),
        (get_total_tokens() > CONTEXT_TOKENS).alias("over_limit"),
        get_max_prefix_length(CONTEXT_TOKENS).alias("chars_within_limit"),
    )


def detect_document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's license family positions, detected licenses and best match score."""
    families = [template.label for template in LICENSE_NAMES]
    scanned = scan_licenses(read_table(spark, source, "documents"))
    family_matches = F.filter("matches", lambda match: match.label.isin(families))
    return scanned.withColumn("base", family_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


def similar_document_groups(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents into connected components at 0.85 Jaccard similarity on 4-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, source, "documents"), width=4, similarity=0.85
    )


def predict_document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_table(spark, source, "documents")
    is_held_out = _is_in_fold(2, of=4)
    model = fit_language_model(docs.filter(~is_held_out))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def dedup_document_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove each document's lines that are near duplicates of an earlier line in the corpus."""
    return dedup_lines(read_table(spark, source, "documents")).selectExpr(
        "doc_id", "n_lines", "bigint(size(removed_lines)) AS n_removed", "text"
    )


def check_benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and the longest match length."""
    docs = read_table(spark, source, "documents")
    return build_contamination_report(docs, read_table(spark, source, "benchmark"))


def archive_and_index_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Archive all pages, export the archive as WARC files, then read those back and index them.

    Writes ``archive/`` and ``warc/`` under ``target``, which defaults to a new scratch directory.
    """
    target = target or new_shared_folder(spark, "pages").path
    archive_pages(read_table(spark, source, "pages"), f"{target}/archive")
    with session_settings(spark, SHUFFLE_CLEANUP_CONF):
        write_warc_files(restore_records(spark, f"{target}/archive"), f"{target}/warc")
    return build_page_index(read_warc_files(spark, f"{target}/warc"))


def train_quality_model(spark: SparkSession, source: str) -> RuleEnsemble:
    """Train the quality model, holding out one of three folds of the labels."""
    train_labels = read_table(spark, source, "labels").filter(~_is_in_fold(1, of=3))
    return fit_quality_model(read_table(spark, source, "documents"), train_labels)


def score_document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Score and classify each document's quality, holding out one of three folds from training."""
    scored = score_quality(
        read_table(spark, source, "documents"), train_quality_model(spark, source)
    )
    return scored.select("doc_id", evaluate_once(score=F.col("score"))).select(
        "doc_id",
        _is_in_fold(1, of=3).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def compute_source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Compute the words each document contributes to a mix with cyclic source weights 1, 2, 3."""
    docs = read_table(spark, source, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
