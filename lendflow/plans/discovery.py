"""ETL estate discovery: job inventory, dependency graph, complexity report and manifest."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lendflow.clock import DEFAULT_RUN_TIME
from lendflow.estate.complexity import COMPLEXITY, COMPLEXITY_REPORT, publish_complexity
from lendflow.estate.conversion import compute_conversion_progress
from lendflow.estate.declarations import BUILTIN_ROUTINES
from lendflow.estate.dependencies import (
    EDGES,
    GRAPH_REPORT,
    ROUTINE_USAGE,
    SHARED_PARAMETERS,
    publish_graph,
)
from lendflow.estate.inventory import (
    INVENTORY,
    INVENTORY_REPORT,
    MALFORMED,
    publish_inventory,
)
from lendflow.estate.manifest import (
    MANIFEST_REPORT,
    SUMMARY,
    flatten_manifest,
    build_manifest,
    publish_manifest,
)
from lendflow.session import run_concurrently
from lendflow.sources.json_reports import read_json_section
from lendflow.sources.warehouse import Warehouse

STAGES = ("inventory", "dependencies", "complexity", "manifest")


def run_discovery_stages(
    warehouse: Warehouse,
    start_at: str = "inventory",
    stock_routines: Sequence[str] = BUILTIN_ROUTINES,
    statuses: DataFrame | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> tuple[DataFrame, DataFrame]:
    """Publish each stage's report from ``start_at`` onward and return the inventory and manifest.

    Earlier stages are skipped. Their published reports are read instead and must already exist.
    """
    if start_at not in STAGES:
        raise ValueError(
            f"the stages are {', '.join(STAGES)}; there is no {start_at!r}"
        )
    stages_to_run = STAGES[STAGES.index(start_at) :]
    reports = warehouse.reports

    if "inventory" in stages_to_run:
        jobs, malformed = publish_inventory(warehouse)
    else:
        jobs = read_json_section(reports, INVENTORY_REPORT, INVENTORY)
        malformed = read_json_section(reports, INVENTORY_REPORT, MALFORMED)

    def publish_or_read_graph() -> dict[str, DataFrame]:
        sections = (EDGES, SHARED_PARAMETERS, ROUTINE_USAGE)
        if "dependencies" in stages_to_run:
            published = publish_graph(jobs, reports, stock_routines)
            return {section.name: published[section.name] for section in sections}
        return {s.name: read_json_section(reports, GRAPH_REPORT, s) for s in sections}

    def publish_or_read_complexity() -> DataFrame:
        if "complexity" in stages_to_run:
            return publish_complexity(jobs, reports, stock_routines)
        return read_json_section(reports, COMPLEXITY_REPORT, COMPLEXITY)

    graph, scores = run_concurrently(
        warehouse.spark, publish_or_read_graph, publish_or_read_complexity
    )
    manifest = build_manifest(jobs, scores, statuses)
    return jobs, publish_manifest(manifest, malformed, graph, reports, run_time)


def discovery_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    start_at: str = "inventory",
    stock_routines: Sequence[str] = BUILTIN_ROUTINES,
    statuses: DataFrame | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish all four reports for the job files at ``source`` and return the estate summary."""
    warehouse = Warehouse(spark, source, target)
    run_discovery_stages(warehouse, start_at, stock_routines, statuses, run_time)
    return read_json_section(warehouse.reports, MANIFEST_REPORT, SUMMARY)


def job_manifest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    start_at: str = "inventory",
    stock_routines: Sequence[str] = BUILTIN_ROUTINES,
    statuses: DataFrame | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish the migration manifest and upstream reports, and return one flat row per job file."""
    warehouse = Warehouse(spark, source, target)
    _, manifest = run_discovery_stages(
        warehouse, start_at, stock_routines, statuses, run_time
    )
    return flatten_manifest(manifest)


def conversion_progress(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    start_at: str = "inventory",
    statuses: DataFrame | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish the manifest with conversion statuses and report jobs blocked by upstream jobs.

    ``statuses`` has the columns ``path, conversion_status, converted_file, test_file``. If the
    discovery reports already exist at ``target``, start at the ``manifest`` stage.
    """
    warehouse = Warehouse(spark, source, target)
    inventory, manifest = run_discovery_stages(
        warehouse, start_at, statuses=statuses, run_time=run_time
    )
    return compute_conversion_progress(inventory, manifest, run_time)
