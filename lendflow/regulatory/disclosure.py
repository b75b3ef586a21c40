"""The loan application disclosure extract, denial rates and adverse action checks."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.clock import DEFAULT_RUN_TIME, get_calendar_quarter
from lendflow.functions.bands import Bands
from lendflow.functions.dates import US_DATE, format_date
from lendflow.functions.money import currency_text
from lendflow.functions.text import clean_upper
from lendflow.operators.lookups import lookup
from lendflow.operators.rows import compute_group_rates
from lendflow.sources.catalog import (
    ADVERSE_ACTIONS,
    CUSTOMER_MASTER,
    LOAN_APPLICATION,
    LOAN_RISK_SCORES,
)
from lendflow.sources.delimited import write_delimited
from lendflow.sources.storage import materialize
from lendflow.sources.warehouse import Place, Warehouse

INCOME_BRACKETS = Bands(
    (50_000, 100_000), ("LOW", "MEDIUM", "HIGH"), missing="NOT_REPORTED"
)


def build_disclosure_rows(warehouse: Warehouse, start: date, end: date) -> DataFrame:
    """Return one row per application in the period, with action taken, location and income bracket.

    Action precedence: an adverse action in the period, then the scoring decision, then the status.
    The first three characters of the ZIP code are used as a proxy for the census tract.
    """
    applications = (
        warehouse.read(LOAN_APPLICATION)
        .filter(F.col("application_date").between(start, end))
        .select(
            "application_id",
            "customer_id",
            "loan_type",
            "requested_amount",
            "application_date",
            "status",
        )
    )
    customers = warehouse.read(CUSTOMER_MASTER).select(
        "customer_id", "state_code", "zip_code", "annual_income"
    )
    decisions = warehouse.read(LOAN_RISK_SCORES).select("application_id", "decision")
    denials = (
        warehouse.read(ADVERSE_ACTIONS)
        .filter(F.col("adverse_action_date").between(start, end))
        .selectExpr("application_id", "'DENIED' AS denial")
        .distinct()
    )
    return (
        lookup(applications, customers, ["customer_id"])
        .join(decisions, "application_id", "left")
        .join(denials, "application_id", "left")
        .select(
            "application_id",
            "loan_type",
            currency_text(F.col("requested_amount")).alias("requested_amount"),
            format_date("application_date", US_DATE).alias("application_date"),
            F.expr("coalesce(denial, decision, status) AS action_taken"),
            "state_code",
            F.expr(
                "if(length(zip_code) >= 3, left(zip_code, 3), NULL) AS census_tract"
            ),
            INCOME_BRACKETS.of(F.col("annual_income")).alias("income_bracket"),
            F.lit(f"{start} to {end}").alias("report_period"),
        )
    )


def cfpb_extract(
    spark: SparkSession,
    source: Place,
    target: Place | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Write and return the disclosure extract for a period (default: the run date's quarter)."""
    warehouse = Warehouse(spark, source, target)
    start, end = _resolve_period(run_time, start, end)
    disclosures = materialize(build_disclosure_rows(warehouse, start, end))
    write_delimited(
        disclosures, warehouse.reports, f"cfpb_hmda_{end}.csv", separator="|"
    )
    return disclosures


def denial_rates(
    spark: SparkSession,
    source: Place,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compute denial and approval rates by state and income bracket from a period's disclosures."""
    disclosures = build_disclosure_rows(
        Warehouse(spark, source), *_resolve_period(run_time, start, end)
    )
    state = clean_upper("state_code")
    action = F.col("action_taken")
    return compute_group_rates(
        disclosures.withColumn(
            "state_code", F.when(state != "", state).otherwise("UNKNOWN")
        ),
        keys=["state_code", "income_bracket"],
        size="applications",
        counts={
            "denied": action.isin("DENIED", "AUTO_DECLINE"),
            "approved": action == "AUTO_APPROVE",
        },
        rates={"denial_rate": "denied", "approval_rate": "approved"},
    )


def adverse_action_audit(spark: SparkSession, source: Place) -> DataFrame:
    """Find applications whose status is inconsistent with their adverse action records."""
    warehouse = Warehouse(spark, source)
    actions = (
        warehouse.read(ADVERSE_ACTIONS)
        .distinct()
        .groupBy("application_id")
        .agg(
            F.count("*").alias("actions"),
            F.min("adverse_action_date").alias("first_action_date"),
            F.expr("any(notice_sent = 'Y') AS notified"),
        )
    )
    checks = {
        "NO_ACTION": "status = 'AUTO_DECLINE' AND actions = 0",
        "NO_NOTICE": "NOT notified",
        "APPROVED_WITH_ACTION": "status = 'AUTO_APPROVE' AND actions > 0",
        "ACTION_TOO_EARLY": "first_action_date < application_date",
    }
    findings = F.array(
        *(F.when(F.expr(condition), name) for name, condition in checks.items())
    )
    return (
        warehouse.read(LOAN_APPLICATION)
        .join(actions, "application_id", "left")
        .fillna(0, ["actions"])
        .withColumn("finding", F.explode(findings))
        .filter("finding IS NOT NULL")
        .select("application_id", "finding", "status", "actions", "first_action_date")
    )


def _resolve_period(
    run_time: datetime, start: date | None, end: date | None
) -> tuple[date, date]:
    quarter = get_calendar_quarter(run_time)
    start = start or quarter.first_day
    end = end or quarter.last_day
    if start > end:
        raise ValueError(f"the period starts on {start}, after its end on {end}")
    return start, end
