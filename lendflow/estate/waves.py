"""Migration wave planning: producers precede consumers, and jobs in a cycle migrate together."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.estate.access import JOB_NODE_EXPR, build_job_table_edges
from lendflow.estate.complexity import (
    SCORED_SECTIONS,
    score_complexity,
    build_effort_aggregates,
)
from lendflow.estate.declarations import BUILTIN_ROUTINES
from lendflow.estate.inventory import read_inventory
from lendflow.operators import graph
from lendflow.operators.lookups import lookup
from lendflow.sources.storage import materialize


def assign_waves(files: DataFrame) -> DataFrame:
    """Assign each job to a group of mutually dependent jobs and its earliest migration wave."""
    edges = materialize(build_job_table_edges(files))
    cycles = materialize(graph.strong_components(edges))
    for endpoint in ("src", "dst"):
        edges = lookup(edges, cycles.toDF(endpoint, f"{endpoint}_cycle"), [endpoint])
    # An edge into a job or a cycle adds one wave; an edge into a table adds none.
    depths = graph.longest_distances(
        edges.selectExpr(
            "nvl(src_cycle, src) AS src",
            "nvl(dst_cycle, dst) AS dst",
            "int(access = 'READ' OR dst_cycle IS NOT NULL) AS distance",
        )
    )
    members = (
        files.selectExpr("job_id", f"{JOB_NODE_EXPR} AS node")
        .distinct()
        .join(cycles, "node", "left")
        .selectExpr("job_id", "nvl(component, node) AS node")
    )
    groups = (
        members.groupBy("node")
        .agg(F.min("job_id").alias("group_id"), F.count("*").alias("group_size"))
        .join(depths, "node", "left")
    )
    return lookup(members, groups, ["node"]).selectExpr(
        "job_id", "group_id", "group_size", "1 + nvl(depth, 0) AS wave"
    )


def compute_migration_waves(spark: SparkSession, source: str) -> DataFrame:
    """Order jobs into waves: producers migrate before consumers, and cycles migrate together."""
    return assign_waves(materialize(read_inventory(spark, source, "settings")))


def build_migration_plan(
    spark: SparkSession,
    source: str,
    *,
    stock_routines: Sequence[str] = BUILTIN_ROUTINES,
) -> DataFrame:
    """Summarize each migration wave: job count, largest cycle, file complexity tiers and effort."""
    files = materialize(read_inventory(spark, source, *SCORED_SECTIONS))
    return (
        lookup(score_complexity(files, stock_routines), assign_waves(files), ["job_id"])
        .groupBy("wave")
        .agg(
            F.count_distinct("job_id").alias("jobs"),
            F.max("group_size").alias("largest_group"),
            *build_effort_aggregates(),
        )
    )
