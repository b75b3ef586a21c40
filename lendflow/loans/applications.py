"""Validate, enrich and extract loan applications."""

from collections.abc import Mapping
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.clock import DEFAULT_RUN_TIME
from lendflow.functions.money import is_valid_amount
from lendflow.operators.lookups import lookup_effective_version
from lendflow.operators.screening import screen_amounts
from lendflow.operators.validation import Rule, validate
from lendflow.sources.catalog import DIM_CUSTOMER, INPUT_TABLES, LOAN_APPLICATION
from lendflow.sources.connectors import read_query
from lendflow.sources.warehouse import Place, Warehouse

LENDING_LIMIT = 500_000.0

LARGE_APPLICATIONS_BY_SURNAME = """
    SELECT a.application_id, a.customer_id, c.last_name, a.requested_amount, a.application_date,
           a.status
    FROM {loan_application} a JOIN {customer_master} c ON a.customer_id = c.customer_id
    WHERE a.application_date BETWEEN :start_date AND :end_date
      AND a.requested_amount >= :min_amount
      AND startswith(c.last_name, :name_start)
"""

DEFAULT_PARAMETERS = {
    "start_date": date(2024, 1, 1),
    "end_date": date(2024, 3, 31),
    "min_amount": 10_000.0,
    "name_start": "O'",
}


def parameterized_query(
    spark: SparkSession,
    source: Place,
    *,
    sql: str = LARGE_APPLICATIONS_BY_SURNAME,
    parameters: Mapping[str, Any] = DEFAULT_PARAMETERS,
) -> DataFrame:
    """Run a SQL query that references input tables as ``{table}`` and parameters as ``:name``."""
    warehouse = Warehouse(spark, source)
    tables = {t.name: warehouse.read(t) for t in INPUT_TABLES if f"{{{t.name}}}" in sql}
    return read_query(spark, sql, parameters, tables)


def application_validation(
    spark: SparkSession,
    source: Place,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    limit: float = LENDING_LIMIT,
) -> DataFrame:
    """Flag invalid application values that the scorecard would silently accept."""
    rules = [
        Rule(
            "amount_valid",
            "INVALID_AMOUNT",
            is_valid_amount(F.col("requested_amount"), limit),
        ),
        Rule("term_valid", "INVALID_TERM", F.col("term_months") > 0),
        Rule("rate_valid", "INVALID_RATE", F.col("interest_rate") >= 0),
        Rule("income_valid", "INVALID_INCOME", F.col("annual_income") > 0),
        Rule(
            "score_valid",
            "INVALID_CREDIT_SCORE",
            F.col("credit_score").between(300, 850),
        ),
        Rule("date_valid", "DATED_AHEAD", F.col("application_date") <= run_time.date()),
    ]
    validated = validate(Warehouse(spark, source).read(LOAN_APPLICATION), rules)
    return validated.select(
        "application_id", *(rule.flag for rule in rules), "validation_errors"
    )


def enrich_amounts(
    spark: SparkSession, source: Place, *, limit: float = LENDING_LIMIT, places: int = 2
) -> DataFrame:
    """Round, format and validate each application's amount, and calculate its monthly payment."""
    input_cols = ["requested_amount", "interest_rate", "term_months"]
    applications = (
        Warehouse(spark, source)
        .read(LOAN_APPLICATION)
        .select("application_id", *input_cols)
    )
    amount_col, rate_col, term_col = input_cols
    enriched = screen_amounts(
        applications,
        amount_col,
        limit=limit,
        places=places,
        rate=rate_col,
        term=term_col,
    )
    return enriched.drop(*input_cols)


def application_customer_as_of(spark: SparkSession, source: Place) -> DataFrame:
    """Join each application to the customer version effective as of its application date."""
    warehouse = Warehouse(spark, source)
    application_cols = ["application_id", "customer_id", "application_date"]
    customer_cols = ["dim_customer_sk", "full_name", "account_status", "credit_score"]
    effective_date_cols = ["eff_start_date", "eff_end_date"]
    return lookup_effective_version(
        warehouse.read(LOAN_APPLICATION).select(application_cols),
        warehouse.read(DIM_CUSTOMER).select(
            "customer_id", *effective_date_cols, *customer_cols
        ),
        keys=["customer_id"],
        on="application_date",
        start="eff_start_date",
        end="eff_end_date",
        tie_break="dim_customer_sk",
    ).select(*application_cols, *customer_cols)
