"""Build the migration manifest of each job's structure, complexity and conversion status."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.estate.access import extract_table_accesses, count_edges
from lendflow.estate.complexity import (
    SCORED_SECTIONS,
    score_complexity,
    build_effort_aggregates,
)
from lendflow.estate.dependencies import EDGES
from lendflow.estate.inventory import parse_job_files, read_job_files, split_malformed
from lendflow.estate.listings import count_components
from lendflow.functions.dates import timestamp_literal
from lendflow.operators.lookups import lookup
from lendflow.sources.catalog import Table
from lendflow.sources.json_reports import write_json_report
from lendflow.sources.storage import Folder, materialize

MANIFEST_REPORT = "migration_manifest.json"

# Columns taken from the conversion status records, which are keyed by job file path.
_CONVERSION_COLUMNS = ("conversion_status", "converted_file", "test_file")

SUMMARY = Table(
    "summary",
    """total_jobs bigint, malformed_files bigint, total_components bigint, total_connections bigint,
    domains bigint, total_edges bigint, target_tables bigint, straightforward bigint,
    moderate bigint, complex bigint, total_effort_hours double, avg_effort_hours double,
    percent_complete int""",
)


def build_manifest(
    jobs: DataFrame, complexity: DataFrame, statuses: DataFrame | None = None
) -> DataFrame:
    """Build one nested manifest entry per job file.

    ``statuses`` contains ``path, conversion_status`` for files whose conversion has started, and
    optionally ``converted_file`` and ``test_file``. A file with multiple status records is complete
    only if all of them are ``COMPLETE``. Unscored files get the tier ``UNKNOWN``.
    """
    entries = jobs.join(complexity.drop("job_id", "domain"), "path", "left")
    status_cols = (
        []
        if statuses is None
        else [name for name in _CONVERSION_COLUMNS if name in statuses.columns]
    )
    if status_cols:
        incomplete_first_order = [
            F.col("conversion_status") != "COMPLETE",
            *status_cols,
        ]
        entries = lookup(
            entries,
            statuses.select("path", *status_cols),
            ["path"],
            incomplete_first_order,
        )
    missing_cols = {
        name: F.lit(None).cast("string")
        for name in _CONVERSION_COLUMNS
        if name not in status_cols
    }
    output_nodes_expr = "filter(nodes, n -> contains(n.component_name, 'Output'))"
    return entries.withColumns(missing_cols).selectExpr(
        "path",
        "domain",
        "job_name",
        "transform(nodes, n -> struct(n.unique_name, n.component_name)) AS components",
        "connections",
        "routines AS routines_used",
        f"""filter(transform({output_nodes_expr}, n -> btrim(n.table_text, '"')), name -> name != '')
            AS target_tables""",
        """struct(nvl(complexity_score, 0) AS complexity_score, nvl(tier, 'UNKNOWN') AS tier,
            nvl(effort_hours, 0) AS effort_hours,
            nvl(reasons, array()) AS reasons) AS complexity""",
        "nvl(conversion_status, 'NOT_STARTED') AS conversion_status",
        "converted_file",
        "test_file",
    )


def flatten_manifest(manifest: DataFrame) -> DataFrame:
    """Flatten the manifest, converting arrays to comma-separated strings."""
    return manifest.selectExpr(
        "path",
        "domain",
        "job_name",
        """array_join(transform(components, c -> concat(c.unique_name, ':', c.component_name)), ',')
            AS components""",
        "size(connections) AS connection_count",
        "array_join(routines_used, ',') AS routines_used",
        "array_join(target_tables, ',') AS target_tables",
        "complexity.complexity_score",
        "complexity.tier",
        "complexity.effort_hours",
        "conversion_status",
    )


def percent_complete() -> Column:
    """Return an aggregate for the rounded percentage of fully converted files in a manifest."""
    percent_expr = (
        "100 * count_if(conversion_status = 'COMPLETE') / greatest(count(*), 1)"
    )
    return F.expr(f"int(round({percent_expr})) AS percent_complete")


def summarize_estate(
    manifest: DataFrame, malformed: DataFrame, edge_count_df: DataFrame
) -> DataFrame:
    """Return one row of estate-wide metrics. ``edge_count_df`` must contain a single row."""
    target_tables = manifest.select(F.explode("target_tables")).distinct()
    counts = {
        "malformed_files": malformed.groupBy().count(),
        "total_edges": edge_count_df,
        "target_tables": target_tables.groupBy().count(),
    }
    return (
        manifest.select("*", "complexity.*")
        .agg(
            F.expr("count(*) AS total_jobs"),
            F.expr("nvl(sum(size(components)), 0) AS total_components"),
            F.expr("nvl(sum(size(connections)), 0) AS total_connections"),
            F.expr("count(DISTINCT domain) AS domains"),
            *build_effort_aggregates(),
            percent_complete(),
        )
        .withColumns({name: count.scalar() for name, count in counts.items()})
        .selectExpr(*SUMMARY.columns)
    )


def publish_manifest(
    manifest: DataFrame,
    malformed: DataFrame,
    graph: Mapping[str, DataFrame],
    reports: Folder,
    run_time: datetime,
) -> DataFrame:
    """Publish the manifest, ``graph`` sections and estate totals, and return the manifest."""
    manifest = materialize(manifest)
    component_counts = count_components(
        manifest.selectExpr("path", "components AS nodes")
    )
    summary = summarize_estate(manifest, malformed, graph[EDGES.name].groupBy().count())
    sections = {
        "jobs": manifest,
        **{f"dependency_graph/{name}": df for name, df in graph.items()},
        "component_distribution": component_counts.orderBy(
            F.desc("node_count"), "component_name"
        ),
        "domains": manifest.select("domain").distinct(),
        "target_tables": manifest.selectExpr(
            "explode(target_tables) AS table_name"
        ).distinct(),
        SUMMARY.name: summary.withColumn("generated_at", timestamp_literal(run_time)),
    }
    write_json_report(reports, MANIFEST_REPORT, sections)
    return manifest


def compute_estate_summary(
    spark: SparkSession, source: str, *, statuses: DataFrame | None = None
) -> DataFrame:
    """Compute a single-row estate summary without publishing any reports."""
    parsed = parse_job_files(
        read_job_files(Folder(spark, source)), SCORED_SECTIONS
    ).drop("xml")
    jobs, malformed = split_malformed(materialize(parsed))
    manifest = build_manifest(jobs, materialize(score_complexity(jobs)), statuses)
    return summarize_estate(
        manifest, malformed, count_edges(extract_table_accesses(jobs))
    )
