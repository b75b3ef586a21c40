"""Score each job's migration complexity, with reasons, a tier and an effort estimate."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.estate.declarations import BUILTIN_ROUTINES, custom_routines
from lendflow.estate.expressions import MAPPER_COMPONENT, expression_score
from lendflow.estate.inventory import read_inventory
from lendflow.functions.bands import Bands
from lendflow.operators.rows import with_column_no_pushdown
from lendflow.sources.catalog import Table
from lendflow.sources.json_reports import write_json_report
from lendflow.sources.storage import Folder, materialize
from lendflow.sources.warehouse import Warehouse

COMPLEXITY_REPORT = "complexity_report.json"

COMPLEXITY = Table(
    "jobs",
    """path string, job_id string, domain string, complexity_score int, tier string,
    effort_hours double, expression_count int, expression_score int, reasons array<string>""",
)

SCORED_SECTIONS = (
    "contexts",
    "routines",
    "connections",
    "settings",
    "schemas",
    "expressions",
)

TIERS = Bands((30, 60), ("STRAIGHTFORWARD", "MODERATE", "COMPLEX"))
# Effort estimate by tier: base hours plus hours per complexity point.
_BASE_HOURS = Bands(TIERS.cuts, (1, 2, 4))
_HOURS_PER_POINT = Bands(TIERS.cuts, (0.1, 0.2, 0.3))


class _ComplexityFactor(NamedTuple):
    """A scoring rule defined by SQL expressions.

    Each element ``n`` of the array ``of`` that satisfies ``when`` contributes ``points`` and an
    optional ``reason``.
    """

    of: str
    when: str
    points: str
    reason: str = "string(NULL)"


# Migration complexity factors, in the order that their reasons are reported.
_COMPLEXITY_FACTORS = (
    _ComplexityFactor("array(size(nodes))", "n >= 5", "10", "n || ' components'"),
    _ComplexityFactor("array(size(nodes))", "n IN (3, 4)", "5"),
    _ComplexityFactor(
        "array(size(connections))", "n >= 4", "10", "n || ' connections (multi-flow)'"
    ),
    _ComplexityFactor(
        "array(expression_score)",
        "n > 30",
        "25",
        "'Complex tMap expressions (score=' || n || ')'",
    ),
    _ComplexityFactor(
        "array(expression_score)",
        "n BETWEEN 16 AND 30",
        "15",
        "'Moderate tMap expressions (score=' || n || ')'",
    ),
    _ComplexityFactor("array(expression_score)", "n BETWEEN 1 AND 15", "5"),
    _ComplexityFactor(
        "output_flows",
        "n > 1",
        "15",
        "'tMap has ' || n || ' output flows (split/reject)'",
    ),
    _ComplexityFactor(
        "joined_sources",
        "n > 1",
        "10 * (n - 1)",
        "'tMap joins ' || n || ' input sources'",
    ),
    _ComplexityFactor(
        "array(custom)",
        "size(n) > 0",
        "8 * size(n)",
        "'Custom routines: ' || array_join(n, ', ')",
    ),
    _ComplexityFactor(
        "array(parameter_count)", "n > 5", "5", "n || ' context parameters'"
    ),
    _ComplexityFactor(
        "nodes.component_name",
        "n = 'tDBRow'",
        "10",
        "'Uses tDBRow (dynamic SQL execution)'",
    ),
    _ComplexityFactor(
        "array(databases)",
        "size(n) > 1",
        "10",
        "'Cross-database: ' || array_join(n, ', ')",
    ),
)


def score_complexity(
    jobs: DataFrame, stock_routines: Sequence[str] = BUILTIN_ROUTINES
) -> DataFrame:
    """Score each inventory row. Factors depend only on that job file, so no shuffle is needed."""
    mappers_sql = f"filter(nodes, m -> m.component_name = '{MAPPER_COMPONENT}')"
    has_join_sql = (
        "exists(m.expressions, e -> e.is_variable OR e.expression RLIKE 'row[23]')"
    )
    sources_sql = "filter(connections, c -> c.target_node = m.unique_name).source_node"
    mapper_expressions = F.expr(f"flatten({mappers_sql}.expressions).expression")
    metrics_df = with_column_no_pushdown(
        jobs, "scores", F.transform(mapper_expressions, expression_score)
    )
    metrics_df = metrics_df.withColumn(
        "custom", custom_routines(stock_routines)
    ).selectExpr(
        "*",
        "size(scores) AS expression_count",
        "aggregate(scores, 0, (total, score) -> total + score) AS expression_score",
        f"""transform({mappers_sql}, m -> size(filter(m.schemas, s -> s.connector = 'FLOW')))
            AS output_flows""",
        f"""transform(filter({mappers_sql}, m -> {has_join_sql}), m -> size(array_distinct({sources_sql})))
            AS joined_sources""",
        "size(flatten(contexts.parameters)) AS parameter_count",
        "array_sort(array_distinct(filter(nodes.db_version, v -> v != ''))) AS databases",
    )
    factors_sql = ", ".join(
        f"""transform(filter({factor.of}, n -> {factor.when}),
            n -> struct({factor.points} AS points, {factor.reason} AS reason))"""
        for factor in _COMPLEXITY_FACTORS
    )
    scored_df = metrics_df.withColumn(
        "factors", F.expr(f"concat({factors_sql})")
    ).selectExpr(
        "*",
        "aggregate(factors.points, 0, (total, points) -> total + points) AS complexity_score",
        "array_compact(factors.reason) AS reasons",
    )
    score = F.col("complexity_score")
    effort_hours = F.round(
        _BASE_HOURS.of(score) + _HOURS_PER_POINT.of(score) * score, 1
    )
    tiered_df = scored_df.withColumns(
        {"tier": TIERS.of(score), "effort_hours": effort_hours}
    )
    return tiered_df.selectExpr(*COMPLEXITY.columns)


def build_effort_aggregates() -> list[Column]:
    """Build aggregate expressions for job counts per tier and exact total and mean effort."""
    total_sql = "nvl(sum(CAST(effort_hours AS decimal(18,1))), 0)"
    return [
        *_build_tier_counts(),
        F.expr(f"double({total_sql}) AS total_effort_hours"),
        F.expr(
            f"double(round({total_sql} / greatest(count(*), 1), 1)) AS avg_effort_hours"
        ),
    ]


def publish_complexity(
    jobs: DataFrame,
    reports_dir: Folder,
    stock_routines: Sequence[str] = BUILTIN_ROUTINES,
) -> DataFrame:
    """Write a report of jobs by descending complexity, with a summary; return the scored jobs."""
    scored_df = materialize(score_complexity(jobs, stock_routines))
    sections = {
        COMPLEXITY.name: scored_df.orderBy(F.desc("complexity_score"), "path"),
        "summary": scored_df.agg(
            F.count("*").alias("total_jobs"), *build_effort_aggregates()
        ),
    }
    write_json_report(reports_dir, COMPLEXITY_REPORT, sections)
    return scored_df


def report_job_complexity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    stock_routines: Sequence[str] = BUILTIN_ROUTINES,
) -> DataFrame:
    """Publish the complexity report, and return each job file's score, tier and effort."""
    reports_dir = Warehouse(spark, source, target).reports
    jobs = read_inventory(spark, source, *SCORED_SECTIONS)
    return publish_complexity(jobs, reports_dir, stock_routines).drop(
        "domain", "reasons"
    )


def list_complexity_reasons(
    spark: SparkSession,
    source: str,
    *,
    stock_routines: Sequence[str] = BUILTIN_ROUTINES,
) -> DataFrame:
    """List, in order, the reasons behind each job file's complexity score."""
    return (
        score_complexity(
            read_inventory(spark, source, *SCORED_SECTIONS), stock_routines
        )
        .selectExpr("path", "posexplode_outer(reasons) AS (place, reason)")
        .filter("reason IS NOT NULL")
        .selectExpr("path", "place + 1 AS reason_no", "reason")
    )


def count_tiers_by_domain(
    spark: SparkSession,
    source: str,
    *,
    stock_routines: Sequence[str] = BUILTIN_ROUTINES,
) -> DataFrame:
    """Cross-tabulate job files by business domain and complexity tier."""
    scored_df = score_complexity(
        read_inventory(spark, source, *SCORED_SECTIONS), stock_routines
    )
    return scored_df.groupBy("domain").agg(*_build_tier_counts())


def _build_tier_counts() -> list[Column]:
    return [
        F.expr(f"count_if(tier = '{tier}') AS {tier.lower()}") for tier in TIERS.labels
    ]
