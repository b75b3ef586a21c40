"""Detect near-duplicate job files so that they only need to be converted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.estate.inventory import read_inventory
from lendflow.operators.pairs import pairs_across
from lendflow.operators.rows import with_column_no_pushdown
from lendflow.operators.similar_sets import find_similar_sets
from lendflow.operators.skew import salted_join
from lendflow.sources.storage import materialize


def find_near_duplicate_files(jobs: DataFrame, threshold: float) -> DataFrame:
    """Return file pairs from different jobs with expression-set similarity >= ``threshold``.

    Sets are deduplicated before comparison, then expanded to job pairs and finally to file pairs,
    so exact copies and multiple versions of a job add no work beyond the pairs they produce.
    """
    expressions = F.expr(
        "sort_array(array_distinct(flatten(nodes.expressions).expression))"
    )
    files = materialize(
        with_column_no_pushdown(jobs, "items", expressions)
        .filter("size(items) > 0")
        .selectExpr(
            "path", "job_id", "items", "unhex(sha2(to_json(items), 256)) AS set_id"
        )
    )
    distinct_sets = materialize(
        files.groupBy("set_id").agg(F.first("items").alias("items"))
    )
    self_pairs = distinct_sets.selectExpr("set_id", "set_id", "size(items)", "1D")
    set_pairs = find_similar_sets(distinct_sets, threshold).union(self_pairs)

    job_sets = materialize(files.select("set_id", "job_id").distinct())
    left_matches = salted_join(
        job_sets.toDF("set_id_1", "job_1"), set_pairs, ["set_id_1"], "inner"
    )
    pairs = pairs_across(
        materialize(left_matches), job_sets.toDF("set_id_2", "job_2"), ["set_id_2"]
    ).filter("if(set_id_1 = set_id_2, job_1 < job_2, job_1 != job_2)")
    for side in (1, 2):
        join_keys = [f"set_id_{side}", f"job_{side}"]
        paths = files.select("set_id", "job_id", "path").toDF(
            *join_keys, f"file_{side}"
        )
        pairs = salted_join(paths, pairs, join_keys, "inner")
    return pairs.selectExpr(
        "least(file_1, file_2) AS path_1",
        "greatest(file_1, file_2) AS path_2",
        "shared AS shared_expressions",
        "similarity",
    )


def find_similar_jobs(
    spark: SparkSession, source: str, *, threshold: float = 0.8
) -> DataFrame:
    """Find job files that share most of their expressions, by Jaccard similarity."""
    return find_near_duplicate_files(
        read_inventory(spark, source, "expressions"), threshold
    )
