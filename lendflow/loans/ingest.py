"""Ingest the daily loan application files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.clock import DEFAULT_RUN_TIME, build_load_id
from lendflow.functions.dates import ISO_DATE, US_DATE, timestamp_literal
from lendflow.functions.money import currency_text, safe_divide
from lendflow.functions.text import clean_upper
from lendflow.loans.ratios import (
    RATIO_DECIMAL_PLACES,
    loan_to_value,
    annual_debt_service,
)
from lendflow.operators.screening import screen_dates
from lendflow.operators.validation import OnError
from lendflow.sources.catalog import Table
from lendflow.sources.delimited import (
    QUARANTINE_DDL,
    Feed,
    read_feed_lines,
    parse_lines,
    route_lines,
    split_fields,
)
from lendflow.sources.files import LINE_KEY
from lendflow.sources.intake import FeedIngestion
from lendflow.sources.storage import materialize
from lendflow.sources.warehouse import Place, Warehouse

DAILY_APPLICATIONS = Feed(
    Table(
        "daily_applications",
        """application_id string NOT NULL, customer_id string NOT NULL, loan_type string NOT NULL,
        requested_amount double NOT NULL, term_months int NOT NULL, interest_rate double,
        collateral_type string, collateral_value double, annual_income double NOT NULL,
        credit_score int NOT NULL, application_date date NOT NULL, status string NOT NULL""",
    )
)

APPLICATION_QUARANTINE = Table("application_quarantine", QUARANTINE_DDL)

STG_LOAN_APPLICATION = Table(
    "stg_loan_application",
    """file_name string NOT NULL, line_no bigint NOT NULL, application_id string NOT NULL,
    customer_id string NOT NULL, loan_type string NOT NULL, requested_amount double NOT NULL,
    formatted_amount string NOT NULL, term_months int NOT NULL, interest_rate double NOT NULL,
    dti_ratio double NOT NULL, ltv_ratio double, application_date date NOT NULL,
    ingested_at timestamp_ntz NOT NULL""",
)


def parse_applications(lines: DataFrame) -> DataFrame:
    """Parse lines into typed rows, normalize ``loan_type`` and set a reject reason on invalid rows.

    The schema allows a null interest rate, but it is required here to calculate the payment.
    """
    rate_missing = "reason IS NULL AND interest_rate IS NULL"
    return parse_lines(lines, DAILY_APPLICATIONS).withColumns(
        {
            "loan_type": clean_upper("loan_type"),
            "reason": F.expr(f"if({rate_missing}, 'MISSING_RATE', reason)"),
            "column_name": F.expr(f"if({rate_missing}, 'interest_rate', column_name)"),
        }
    )


def stage_applications(applications: DataFrame, run_time: datetime) -> DataFrame:
    """Add the formatted amount, DTI and LTV ratios, and ingestion timestamp.

    DTI excludes existing debt, which is not available at this stage.
    """
    debt_to_income = safe_divide(
        annual_debt_service(), F.col("annual_income"), fallback=0.0
    )
    return applications.withColumns(
        {
            "formatted_amount": currency_text(F.col("requested_amount")),
            "dti_ratio": F.round(debt_to_income, RATIO_DECIMAL_PLACES),
            "ltv_ratio": loan_to_value(),
            "ingested_at": timestamp_literal(run_time),
        }
    )


APPLICATION_INTAKE = FeedIngestion(
    DAILY_APPLICATIONS,
    parse_applications,
    stage_applications,
    STG_LOAN_APPLICATION,
    APPLICATION_QUARANTINE,
)


def loan_application_ingest(
    spark: SparkSession,
    source: Place,
    target: Place | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    on_error: OnError = "reject",
) -> DataFrame:
    """Append applications from new files to ``stg_loan_application`` and return this run's rows."""
    warehouse = Warehouse(spark, source, target)
    APPLICATION_INTAKE.load_new_files(warehouse, run_time, on_error=on_error)
    staged = warehouse.read_or_empty(STG_LOAN_APPLICATION)
    return staged.filter(F.col("ingested_at") == timestamp_literal(run_time)).drop(
        *LINE_KEY
    )


def delivered_applications(
    spark: SparkSession, source: Place, *, on_error: OnError = "reject"
) -> DataFrame:
    """Return all fields of the valid rows in the application files, without writing any output."""
    lines = read_feed_lines(Warehouse(spark, source).source, DAILY_APPLICATIONS)
    return route_lines(parse_applications(lines), on_error)[0]


def application_rejects(
    spark: SparkSession,
    source: Place,
    target: Place | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    on_error: OnError = "reject",
) -> DataFrame:
    """Quarantine and return invalid lines with their reasons, or fail fast, per ``on_error``."""
    warehouse = Warehouse(spark, source, target)
    parsed = parse_applications(read_feed_lines(warehouse.source, DAILY_APPLICATIONS))
    rejects = materialize(route_lines(parsed, on_error)[1])
    APPLICATION_INTAKE.set_aside(warehouse, rejects, build_load_id(run_time))
    return rejects


def normalize_dates(
    spark: SparkSession,
    source: Place,
    *,
    from_pattern: str = ISO_DATE,
    to_pattern: str = US_DATE,
    on_error: OnError = "reject",
) -> DataFrame:
    """Parse and reformat the date of each well-formed application line and add a quarter label."""
    lines = read_feed_lines(Warehouse(spark, source).source, DAILY_APPLICATIONS)
    raw_dates = (
        split_fields(lines, DAILY_APPLICATIONS)
        .filter("well_formed")
        .selectExpr(*LINE_KEY, "application_date AS date_text")
    )
    return screen_dates(raw_dates, "date_text", from_pattern, to_pattern, on_error)
