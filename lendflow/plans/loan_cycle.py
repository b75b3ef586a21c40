"""Loan application pipeline, from daily file ingestion to decision."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lendflow.clock import DEFAULT_RUN_TIME, build_load_id
from lendflow.loans.ingest import (
    APPLICATION_INTAKE,
    DAILY_APPLICATIONS,
    parse_applications,
)
from lendflow.loans.scoring import MODEL_VERSION, loan_risk_scoring, loan_status_update
from lendflow.operators.rows import latest_per_key
from lendflow.plans.steps import RunLog, Step, run_steps
from lendflow.session import run_concurrently
from lendflow.sources.catalog import LOAN_APPLICATION, LOAN_RISK_SCORES, Table
from lendflow.sources.delimited import read_feed_lines, route_lines
from lendflow.sources.files import LINE_KEY
from lendflow.sources.storage import materialize
from lendflow.sources.warehouse import Place, Warehouse

# Staging table for applications found in each cycle's files that are not yet in loan_application.
NEW_APPLICATIONS = Table("new_applications", DAILY_APPLICATIONS.record.ddl)


def loan_decision_cycle(
    spark: SparkSession,
    source: Place,
    target: Place | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    model_version: str = MODEL_VERSION,
) -> DataFrame:
    """Ingest, merge, score and update applications, and return every application's final state.

    Duplicate applications are resolved by keeping the last line, and existing applications are not
    replaced. To resume an interrupted run, call again with the same ``target`` and ``run_time``.
    """
    warehouse = Warehouse(spark, source, target)
    job_args = warehouse.places
    load_id = build_load_id(run_time)

    def score_applications() -> int:
        return loan_risk_scoring(
            *job_args, run_time=run_time, model_version=model_version
        ).count()

    def update_statuses() -> int:
        return loan_status_update(*job_args, run_time=run_time).count()

    steps = [
        Step("ingest", lambda: _find_new_applications(warehouse, load_id).count()),
        Step(
            "merge",
            lambda: _add_new_applications(warehouse, load_id).count(),
            ("ingest",),
        ),
        Step("score", score_applications, ("merge",)),
        Step("write_back", update_statuses, ("score",)),
    ]
    run_steps(steps, RunLog(warehouse, build_load_id(run_time, "loan_cycle")))

    new_flags = warehouse.read_load(NEW_APPLICATIONS, load_id).selectExpr(
        "application_id", "true AS is_new"
    )
    factors = warehouse.read(LOAN_RISK_SCORES).select(
        "application_id", "decision_factors"
    )
    return (
        warehouse.read(LOAN_APPLICATION)
        .join(new_flags, "application_id", "left")
        .join(factors, "application_id", "left")
        .selectExpr(
            "application_id",
            "nvl(is_new, false) AS is_new",
            "loan_type",
            "status",
            "risk_score",
            "last_updated",
            "decision_factors",
        )
    )


def _find_new_applications(warehouse: Warehouse, load_id: str) -> DataFrame:
    parsed = parse_applications(read_feed_lines(warehouse.source, DAILY_APPLICATIONS))
    applications, rejects = route_lines(materialize(parsed))
    new_applications = latest_per_key(applications, ["application_id"], LINE_KEY).join(
        warehouse.read_or_empty(LOAN_APPLICATION), "application_id", "left_anti"
    )
    stored, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(NEW_APPLICATIONS, new_applications, load_id),
        lambda: APPLICATION_INTAKE.set_aside(warehouse, rejects, load_id),
    )
    return stored


def _add_new_applications(warehouse: Warehouse, load_id: str) -> DataFrame:
    empty_df = warehouse.read_or_empty(LOAN_APPLICATION).limit(0)
    new_applications = empty_df.unionByName(
        warehouse.read_load(NEW_APPLICATIONS, load_id), allowMissingColumns=True
    )
    return warehouse.append(LOAN_APPLICATION, new_applications, load_id)
