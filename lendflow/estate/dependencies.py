"""Build and publish the job dependency graph report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.estate.access import (
    extract_table_accesses,
    build_dependency_edges,
    classify_table_roles,
)
from lendflow.estate.declarations import (
    BUILTIN_ROUTINES,
    find_shared_parameters,
    get_routine_usage,
)
from lendflow.estate.inventory import read_inventory
from lendflow.sources.catalog import Table
from lendflow.sources.json_reports import write_json_report
from lendflow.sources.storage import Folder, materialize
from lendflow.sources.warehouse import Warehouse

GRAPH_REPORT = "dependency_graph.json"

EDGES = Table(
    "edges", "from_job string, to_job string, via_table string, relationship string"
)
SHARED_PARAMETERS = Table(
    "shared_parameters", "parameter_name string, job_id string, job_count bigint"
)
ROUTINE_USAGE = Table(
    "routine_usage", "routine_name string, job_id string, job_count bigint"
)


def publish_graph(
    jobs: DataFrame, reports: Folder, builtin_routines: Sequence[str] = BUILTIN_ROUTINES
) -> dict[str, DataFrame]:
    """Publish edges, per-file table accesses, table roles, shared parameters and routine usage.

    Returns the sections keyed by name so that callers do not have to parse the report.
    """
    file_accesses = materialize(extract_table_accesses(jobs, ["path", "job_id"]))
    job_accesses = file_accesses.drop("path").distinct()
    tables_by_file = (
        jobs.select("path", "job_id")
        .unionByName(file_accesses, allowMissingColumns=True)
        .groupBy("path", "job_id")
        .agg(
            F.expr(
                "array_sort(collect_list(if(access = 'READ', table_name, NULL))) AS reads"
            ),
            F.expr(
                "array_sort(collect_list(if(access = 'WRITE', table_name, NULL))) AS writes"
            ),
        )
    )
    edges = build_dependency_edges(job_accesses, job_accesses)
    sections = {
        EDGES.name: lambda: materialize(edges).withColumn(
            "relationship", F.lit("produces_for")
        ),
        "jobs": tables_by_file,
        "tables": classify_table_roles(job_accesses),
        SHARED_PARAMETERS.name: find_shared_parameters(jobs),
        ROUTINE_USAGE.name: get_routine_usage(jobs, builtin_routines),
    }
    return write_json_report(reports, GRAPH_REPORT, sections)


def job_dependencies(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the dependency graph and return its edges (producer, consumer and linking table)."""
    reports = Warehouse(spark, source, target).reports
    jobs = read_inventory(spark, source, "contexts", "routines", "settings")
    return publish_graph(materialize(jobs), reports)[EDGES.name]
