"""Consolidate rejected and updated rows from multiple jobs in the audit table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lendflow.clock import DEFAULT_RUN_TIME
from lendflow.customers.validation import (
    build_reject_records,
    validate_active_customers,
)
from lendflow.loans import scoring
from lendflow.session import run_concurrently
from lendflow.sources.audit import AUDIT_LOG, log_rows
from lendflow.sources.catalog import CUSTOMER_MASTER
from lendflow.sources.warehouse import Place, Warehouse


def audit_rows(
    spark: SparkSession,
    source: Place,
    target: Place | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Log customer rejects, scoring rejects and status updates, and return the audit table."""
    warehouse = Warehouse(spark, source, target)
    customer_rejects = build_reject_records(
        validate_active_customers(warehouse.read(CUSTOMER_MASTER)), run_time
    )
    scoring_rejects = scoring.build_scoring_rejects(
        scoring.read_pending_applications(warehouse), run_time
    )
    status_updates = scoring.read_recent_scores(warehouse, run_time)
    run_concurrently(
        spark,
        lambda: log_rows(
            warehouse,
            "customer_rejects",
            customer_rejects,
            "validation_errors",
            run_time,
        ),
        lambda: log_rows(
            warehouse, "scoring_rejects", scoring_rejects, "validation_errors", run_time
        ),
        lambda: log_rows(
            warehouse, "status_updates", status_updates, "decision", run_time
        ),
    )
    return warehouse.read(AUDIT_LOG)
