"""The quarterly portfolio report, and the archive of filed reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.clock import DEFAULT_RUN_TIME, get_calendar_quarter, build_load_id
from lendflow.functions.money import exact_sum
from lendflow.loans.portfolio import (
    DELINQUENCY_DAYS,
    loan_portfolio,
    build_outcome_conditions,
)
from lendflow.operators.rows import compute_group_rates, filter_trailing_window
from lendflow.sources.catalog import COMPLIANCE_REPORTS, Table
from lendflow.sources.delimited import read_report, write_delimited
from lendflow.sources.storage import Folder
from lendflow.sources.warehouse import Place, Warehouse

OCC_COMPLIANCE_REPORT = Table(
    "occ_compliance_report",
    """loan_type string NOT NULL, total_loans bigint NOT NULL, total_volume double NOT NULL,
    decline_rate double NOT NULL, delinquency_rate_30 double NOT NULL,
    delinquency_rate_60 double NOT NULL, delinquency_rate_90 double NOT NULL,
    quarter string NOT NULL""",
)

RESTORED_REPORTS = Table("compliance_reports_restored", COMPLIANCE_REPORTS.ddl)

RETENTION_MONTHS = 84
_ARCHIVE_SEPARATOR = "|"


def occ_compliance_report(
    spark: SparkSession,
    source: Place,
    target: Place | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    quarter: str | None = None,
) -> DataFrame:
    """Write and return the full portfolio's volume, decline and delinquency rates by loan type.

    ``quarter`` is an output label, not a filter; it defaults to the run date's quarter.
    """
    warehouse = Warehouse(spark, source, target)
    quarter = quarter or get_calendar_quarter(run_time).label
    delinquency_rates = {
        f"delinquency_rate_{days}": f"delinquent_{days}" for days in DELINQUENCY_DAYS
    }
    report = compute_group_rates(
        loan_portfolio(warehouse, run_time),
        keys=["loan_type"],
        size="total_loans",
        counts=build_outcome_conditions(),
        rates={"decline_rate": "declines", **delinquency_rates},
        also=[exact_sum("requested_amount").alias("total_volume")],
    ).withColumn("quarter", F.lit(quarter))
    return warehouse.append(
        OCC_COMPLIANCE_REPORT, report, build_load_id(run_time, quarter)
    )


def write_archive(reports: DataFrame, folder: Folder, name: str) -> str:
    """Write reports newest first, quoting every field so that any text round-trips unchanged."""
    newest_first = [F.desc("generated_at"), "report_id"]
    return write_delimited(
        reports,
        folder,
        name,
        separator=_ARCHIVE_SEPARATOR,
        quote_all=True,
        order_by=newest_first,
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the reports from an archive. A malformed record fails the job."""
    return read_report(spark, path, COMPLIANCE_REPORTS, _ARCHIVE_SEPARATOR)


def regulatory_archive(
    spark: SparkSession,
    source: Place,
    target: Place | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    retention_months: int = RETENTION_MONTHS,
) -> DataFrame:
    """Export the reports within the retention period to a dated archive, and return them."""
    warehouse = Warehouse(spark, source, target)
    reports = warehouse.read(COMPLIANCE_REPORTS)
    retained = filter_trailing_window(
        reports, "generated_at", run_time, months=retention_months
    )
    write_archive(
        retained, warehouse.reports, f"regulatory_archive_{run_time:%Y%m%d}.csv"
    )
    return retained


def archive_restore(
    spark: SparkSession,
    source: Place,
    target: Place | None = None,
    *,
    archive: str | None = None,
) -> DataFrame:
    """Restore reports from an archive into ``compliance_reports_restored``, and return them.

    If ``archive`` is omitted, all reports are archived first, to exercise a lossless round trip.
    """
    warehouse = Warehouse(spark, source, target)
    if archive is None:
        reports = warehouse.read(COMPLIANCE_REPORTS)
        archive = write_archive(
            reports, warehouse.reports, "regulatory_archive_full.csv"
        )
    return warehouse.replace(RESTORED_REPORTS, read_archive(spark, archive))
