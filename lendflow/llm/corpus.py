"""Shared Spark helpers for corpus operators: column selection, row keys and materialization."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendflow.operators.skew import repartition_small_scan
from lendflow.session import session_settings
from lendflow.sources.storage import materialize

# By default, shuffle files remain on the executors until the next garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitize_text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid column name collisions."""
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return repartition_small_scan(texts)


def build_row_key() -> Column:
    """Build a non-null key that sorts by id (nulls last) and distinguishes texts sharing an id."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its shuffle files."""
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive expressions so the optimizer cannot duplicate them at each downstream use."""
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )


def exclude_doc_ids(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_docs`` on ``doc_id``, preserving all columns."""
    excluded_ids = excluded_docs.select("doc_id").alias("unwanted")
    return docs.alias("docs").join(
        excluded_ids, F.expr("docs.doc_id = unwanted.doc_id"), "left_anti"
    )


def to_exact_fraction(similarity: float) -> Fraction:
    """Convert a similarity to a fraction so that ties are resolved with integer arithmetic."""
    if not 0 < similarity <= 1:
        raise ValueError(f"a similarity is above 0 and at most 1, not {similarity}")
    return Fraction(similarity).limit_denominator(10_000)
