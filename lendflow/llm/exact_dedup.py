"""Exact deduplication by a tree merge of sorted digest runs, using built-in Spark functions.

Texts are duplicates if they are identical after collapsing ASCII whitespace to single spaces. Each
input partition produces one run of digests. Each round merges the runs whose ids differ only in
their low-order bits, as in a binomial tree, until one run holds the smallest id for each text.
The merge shuffles digests rather than texts, and each run holds one entry per distinct text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendflow.llm.corpus import evaluate_once, build_row_key, stored, select_texts
from lendflow.operators.skew import salted_join

FAN_IN = 16

# Matches any whitespace sequence other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"
# Byte length and a second, independent hash guard against digest collisions.
_DEDUP_KEY = ["digest", "n_bytes", "witness"]


class DigestCollisionError(RuntimeError):
    """Raised when different texts have the same digest, length and secondary hash."""


def normalize_whitespace(text: Column) -> Column:
    """Collapse each sequence of ASCII whitespace to a single space."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def mark_exact_duplicates(
    docs: DataFrame, fan_in: int = FAN_IN, verify: bool = True
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each input row.

    Each duplicate group keeps its smallest id, with nulls sorted last. Rows with the same id and
    text all count towards ``group_size`` and get the same result. If ``verify`` is true, the texts
    in each group are also compared byte by byte, at the cost of an extra scan.
    """
    return _assign_duplicate_groups(docs, fan_in, verify).select(
        "key.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("key") == F.col("keeper")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, fan_in: int = FAN_IN, verify: bool = True
) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` keeps, deduplicated by id and text."""
    canonical_keys = (
        _assign_duplicate_groups(docs, fan_in, verify)
        .filter("key = keeper")
        .select("key")
    )
    keyed_docs = docs.select(build_row_key().alias("key"), F.struct("*").alias("row"))
    return (
        keyed_docs.join(canonical_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def merge_runs(entries: DataFrame, runs: int, fan_in: int = FAN_IN) -> DataFrame:
    """Merge runs 0 to ``runs - 1`` into a single run, ``fan_in`` at a time.

    Input columns are ``run, digest, n_bytes, witness, keeper, group_size``. ``min`` over a struct
    uses a sort aggregate, so each task sorts by digest and combines adjacent duplicates before the
    shuffle, and the reducers merge their input the same way. Merged runs are partitioned by digest,
    so the root of the tree has the same parallelism as its leaves.
    """
    if fan_in < 2:
        raise ValueError(f"a merge takes at least two runs, not {fan_in}")
    while True:
        entries = entries.groupBy(
            *_DEDUP_KEY, F.expr(f"run div {fan_in}").alias("run")
        ).agg(F.min("keeper").alias("keeper"), F.sum("group_size").alias("group_size"))
        if runs <= fan_in:
            return entries.drop("run")
        runs = -(-runs // fan_in)


def verify_duplicates(docs: DataFrame, members: DataFrame) -> None:
    """Raise if the ``members`` (``key, keeper``) of any group differ in normalized text."""
    texts = select_texts(docs).select(build_row_key().alias("key"), "text")
    distinct_texts = (
        texts.join(members.distinct(), "key")
        .select("keeper", normalize_whitespace(F.col("text")))
        .distinct()
    )
    collision = stored(
        distinct_texts.groupBy("keeper").count().filter("count > 1")
    ).first()
    if collision:
        raise DigestCollisionError(
            f"different texts share the digest of document {collision.keeper.doc_id}"
        )


def _assign_duplicate_groups(docs: DataFrame, fan_in: int, verify: bool) -> DataFrame:
    doc_digests = stored(
        select_texts(docs)
        .select(
            evaluate_once(
                key=build_row_key(), normal=normalize_whitespace(F.col("text"))
            )
        )
        .select(
            "key",
            F.spark_partition_id().alias("run"),
            F.unhex(F.sha2("normal", 256)).alias("digest"),
            F.octet_length("normal").alias("n_bytes"),
            F.xxhash64("normal").alias("witness"),
        )
    )
    num_runs = doc_digests.selectExpr("coalesce(max(run), 0) + 1").first()[0]
    entries = doc_digests.selectExpr(
        "run", *_DEDUP_KEY, "key AS keeper", "1L AS group_size"
    )
    duplicate_groups = stored(
        merge_runs(entries, num_runs, fan_in).filter("group_size > 1")
    )
    if verify:
        members = salted_join(doc_digests, duplicate_groups, _DEDUP_KEY, "inner")
        verify_duplicates(docs, members.select("key", "keeper"))
    return salted_join(doc_digests, duplicate_groups, _DEDUP_KEY).selectExpr(
        "key",
        "digest",
        "coalesce(keeper, key) AS keeper",
        "coalesce(group_size, 1) AS group_size",
    )
