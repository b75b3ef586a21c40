"""Nightly batch entry point that orchestrates all fourteen lending jobs."""

from collections.abc import Callable, Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.clock import DEFAULT_RUN_TIME, build_load_id
from lendflow.customers.addresses import address_standardization
from lendflow.customers.dimension import customer_dimension_load, get_added_versions
from lendflow.customers.duplicates import dedup_customer
from lendflow.customers.extract import STG_CUSTOMER, customer_extract
from lendflow.customers.validation import (
    CUSTOMER_VALIDATION_RESULTS,
    customer_validation,
)
from lendflow.functions.dates import timestamp_literal
from lendflow.loans.ingest import loan_application_ingest
from lendflow.loans.scoring import (
    loan_risk_scoring,
    loan_status_update,
    read_recent_scores,
)
from lendflow.payments.matching import payment_discrepancy, payment_match
from lendflow.payments.settlement import settle_payments
from lendflow.plans.steps import RunLog, Step, run_steps
from lendflow.regulatory.compliance import occ_compliance_report, regulatory_archive
from lendflow.regulatory.disclosure import cfpb_extract
from lendflow.sources.catalog import Table
from lendflow.sources.storage import materialize
from lendflow.sources.warehouse import Place, Warehouse

JobParameters = Mapping[str, Mapping[str, Any]]


def build_nightly_steps(
    warehouse: Warehouse, run_time: datetime, parameters: JobParameters
) -> list[Step]:
    """Build the nightly steps, defining each job's dependencies and reported row count."""
    job_args = warehouse.places

    def build_step(
        name: str,
        job: Callable[..., DataFrame],
        depends_on: str | None = None,
        rows_to_count: Callable[[DataFrame], DataFrame] = lambda result: result,
    ) -> Step:
        def run() -> int:
            return rows_to_count(
                job(*job_args, run_time=run_time, **parameters.get(name, {}))
            ).count()

        return Step(name, run, (depends_on,) if depends_on else ())

    def read_current_run(table: Table, timestamp_column: str) -> DataFrame:
        return warehouse.read(table).filter(
            F.col(timestamp_column) == timestamp_literal(run_time)
        )

    def with_staged_customers(
        job: Callable[..., DataFrame],
    ) -> Callable[..., DataFrame]:
        def run(*args: Any, **kwargs: Any) -> DataFrame:
            return job(
                *args, staged=read_current_run(STG_CUSTOMER, "etl_load_ts"), **kwargs
            )

        return run

    def read_valid_customers(_: DataFrame) -> DataFrame:
        return read_current_run(CUSTOMER_VALIDATION_RESULTS, "validated_at")

    def read_new_versions(_: DataFrame) -> DataFrame:
        return get_added_versions(warehouse, run_time)

    def filter_exact_matches(pairs: DataFrame) -> DataFrame:
        return pairs.filter("match_type != 'NAME'")

    def update_loan_statuses(*args: Any, **kwargs: Any) -> DataFrame:
        # Materialize so the update, its log and the row count share one scan of the score history.
        scores = materialize(read_recent_scores(warehouse, run_time))
        applications = loan_status_update(*args, scores=scores, **kwargs)
        updated = applications.filter(
            F.col("last_updated") == timestamp_literal(run_time)
        )
        return updated.join(scores, "application_id", "left_semi")

    extract = "customer_extract"
    return [
        build_step(extract, customer_extract),
        build_step(
            "customer_validation",
            customer_validation,
            rows_to_count=read_valid_customers,
        ),
        build_step(
            "customer_dimension_load",
            with_staged_customers(customer_dimension_load),
            extract,
            read_new_versions,
        ),
        build_step("address_standardization", address_standardization),
        build_step(
            "dedup_customer",
            with_staged_customers(dedup_customer),
            extract,
            filter_exact_matches,
        ),
        build_step("loan_application_ingest", loan_application_ingest),
        build_step("loan_risk_scoring", loan_risk_scoring),
        build_step("loan_status_update", update_loan_statuses, "loan_risk_scoring"),
        build_step("payment_match", payment_match),
        build_step("payment_discrepancy", payment_discrepancy, "payment_match"),
        build_step("payment_settlement", settle_payments, "payment_match"),
        build_step("cfpb_extract", cfpb_extract, "loan_status_update"),
        build_step("occ_compliance_report", occ_compliance_report, "loan_risk_scoring"),
        build_step("regulatory_archive", regulatory_archive),
    ]


def nightly_batch_run(
    spark: SparkSession,
    source: Place,
    target: Place | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    parameters: JobParameters | None = None,
    only: str | None = None,
) -> DataFrame:
    """Run all nightly jobs, or the one named by ``only``, and return their statuses and row counts.

    ``parameters`` maps each job name to its keyword arguments. Independent jobs run concurrently.
    To resume an interrupted run, call again with the same ``target`` and ``run_time``.
    """
    warehouse = Warehouse(spark, source, target)
    steps = build_nightly_steps(warehouse, run_time, parameters or {})
    unknown_jobs = set(parameters or {}) - {step.name for step in steps}
    if unknown_jobs:
        raise ValueError(f"parameters for unknown jobs: {sorted(unknown_jobs)}")
    log = RunLog(warehouse, build_load_id(run_time, "nightly"))
    run_steps(steps, log, only)
    return log.latest().select("job_name", "status", "rows_out")
