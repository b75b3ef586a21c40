"""Validate customer identifiers and contact details."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.clock import DEFAULT_RUN_TIME, build_load_id
from lendflow.functions import identifiers
from lendflow.functions.dates import timestamp_literal
from lendflow.operators.rows import split_rows
from lendflow.operators.screening import screen_ssns
from lendflow.operators.validation import Rule, validate
from lendflow.session import run_concurrently
from lendflow.sources.catalog import CUSTOMER_MASTER, Table
from lendflow.sources.warehouse import Place, Warehouse

CUSTOMER_VALIDATION_RESULTS = Table(
    "customer_validation_results",
    """customer_id string NOT NULL, ssn_valid boolean NOT NULL, email_valid boolean NOT NULL,
    phone_valid boolean NOT NULL, zip_valid boolean NOT NULL, validation_status string NOT NULL,
    validated_at timestamp_ntz NOT NULL""",
)

CUSTOMER_REJECTS = Table(
    "customer_rejects",
    """customer_id string NOT NULL, validation_errors string NOT NULL,
    flagged_at timestamp_ntz NOT NULL""",
)


def build_contact_rules() -> list[Rule]:
    """Return the validation rules for active customers, in the order that failures are reported."""
    return [
        Rule("ssn_valid", "INVALID_SSN", identifiers.is_valid_ssn(F.col("ssn"))),
        Rule(
            "email_valid", "INVALID_EMAIL", identifiers.is_valid_email(F.col("email"))
        ),
        Rule(
            "phone_valid",
            "INVALID_PHONE",
            identifiers.is_valid_phone(F.col("phone_primary")),
        ),
        Rule("zip_valid", "INVALID_ZIP", identifiers.is_valid_zip(F.col("zip_code"))),
    ]


def validate_active_customers(customers: DataFrame) -> DataFrame:
    """Return active customers with one flag per rule and a ``validation_errors`` column."""
    return validate(
        customers.filter("account_status = 'ACTIVE'"), build_contact_rules()
    )


def build_reject_records(validated_df: DataFrame, run_time: datetime) -> DataFrame:
    """Build reject log records for the customers that failed validation."""
    return validated_df.filter("validation_errors IS NOT NULL").select(
        "customer_id",
        "validation_errors",
        timestamp_literal(run_time).alias("flagged_at"),
    )


def customer_validation(
    spark: SparkSession,
    source: Place,
    target: Place | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Validate active customers, write valid and rejected rows separately, and return both."""
    warehouse = Warehouse(spark, source, target)
    results_df = validate_active_customers(warehouse.read(CUSTOMER_MASTER)).select(
        "customer_id",
        "ssn_valid",
        "email_valid",
        "phone_valid",
        "zip_valid",
        F.expr("if(validation_errors IS NULL, 'PASS', 'REJECT') AS validation_status"),
        "validation_errors",
        timestamp_literal(run_time).alias("validated_at"),
    )
    valid_df, rejected_df = split_rows(results_df, F.col("validation_errors").isNull())
    load_id = build_load_id(run_time)
    run_concurrently(
        spark,
        lambda: warehouse.append(CUSTOMER_VALIDATION_RESULTS, valid_df, load_id),
        lambda: warehouse.append(
            CUSTOMER_REJECTS, build_reject_records(rejected_df, run_time), load_id
        ),
    )
    return results_df


def customer_rejects(
    spark: SparkSession, source: Place, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return active customers that fail validation and their errors, without writing output."""
    return build_reject_records(
        validate_active_customers(Warehouse(spark, source).read(CUSTOMER_MASTER)),
        run_time,
    )


def screen_identifiers(
    spark: SparkSession, source: Place, *, show_last: int = 4
) -> DataFrame:
    """Validate, format and mask every customer's SSN."""
    customers = (
        Warehouse(spark, source).read(CUSTOMER_MASTER).select("customer_id", "ssn")
    )
    return screen_ssns(customers, "ssn", show_last).drop("ssn")
