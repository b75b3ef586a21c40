"""Input table schemas. Output tables are declared alongside the jobs that write them."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType

# Placeholder for the number of hash buckets, which is set per warehouse.
BUCKET_COUNT = ":buckets"


def hash_bucket(column: str) -> str:
    """Return a SQL expression that hash-partitions rows evenly, colocating equal column values."""
    return f"int(pmod(xxhash64({column}), {BUCKET_COUNT}))"


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema, and upsert and partitioning settings.

    Tables that support upserts define a ``key``, and ``newest_by`` determines the latest row per
    key. Incrementally updated tables are partitioned by a SQL expression that evaluates to a date
    or a :func:`hash_bucket`.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    newest_by: tuple[str, ...] = ()
    partition_by: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def file_name(self) -> str:
        """The name of the table's file or folder within a source folder."""
        return f"{self.name}.parquet"

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


CUSTOMER_MASTER = Table(
    "customer_master",
    """customer_id string NOT NULL, first_name string NOT NULL, last_name string NOT NULL,
    ssn string, date_of_birth date, email string, phone_primary string, address_line1 string,
    address_line2 string, city string, state_code string, zip_code string,
    account_status string NOT NULL, credit_score int, customer_since date,
    last_updated timestamp_ntz, annual_income double""",
)

# Change feed for the customer master. Rows with the same update_id are duplicate deliveries.
CUSTOMER_UPDATES = Table(
    "customer_updates", f"update_id bigint NOT NULL, {CUSTOMER_MASTER.ddl}"
)

# SCD Type 2: a version is valid from eff_start_date (inclusive) to eff_end_date (exclusive).
DIM_CUSTOMER = Table(
    "dim_customer",
    """dim_customer_sk bigint NOT NULL, customer_id string NOT NULL, full_name string NOT NULL,
    ssn_masked string, email string, account_status string NOT NULL, credit_score int,
    eff_start_date date NOT NULL, eff_end_date date, is_current int NOT NULL""",
)

LOAN_APPLICATION = Table(
    "loan_application",
    """application_id string NOT NULL, customer_id string NOT NULL, loan_type string NOT NULL,
    requested_amount double NOT NULL, term_months int NOT NULL, interest_rate double,
    annual_income double NOT NULL, credit_score int NOT NULL, employment_years int,
    existing_debt double, collateral_value double, application_date date NOT NULL,
    status string NOT NULL, risk_score int, last_updated timestamp_ntz""",
    key=("application_id",),
    newest_by=("last_updated",),
)

LOAN_RISK_SCORES = Table(
    "loan_risk_scores",
    """application_id string NOT NULL, customer_id string NOT NULL, risk_score int NOT NULL,
    risk_tier string NOT NULL, dti_ratio double NOT NULL, ltv_ratio double,
    decision string NOT NULL, decision_factors string NOT NULL,
    scored_at timestamp_ntz NOT NULL""",
    key=("application_id",),
    newest_by=("scored_at",),
)

# One row per denial reason for an application.
ADVERSE_ACTIONS = Table(
    "adverse_actions",
    """application_id string NOT NULL, adverse_action_code string NOT NULL,
    adverse_action_date date NOT NULL, notice_sent string NOT NULL""",
)

# One row per monthly bill of a loan. A bill may be restated or duplicated.
LOAN_BALANCE = Table(
    "loan_balance",
    """loan_id string NOT NULL, customer_id string NOT NULL, outstanding_balance double NOT NULL,
    monthly_payment_due double NOT NULL, due_date date NOT NULL, days_past_due int NOT NULL,
    application_id string""",
)

# Rows with the same payment_id are duplicate deliveries.
INCOMING_PAYMENTS = Table(
    "incoming_payments",
    """payment_id string NOT NULL, loan_id string NOT NULL, customer_id string NOT NULL,
    payment_amount double NOT NULL, payment_date date NOT NULL, payment_method string NOT NULL,
    reference_num string, reconciled string, reconciled_date timestamp_ntz,
    received_at timestamp_ntz NOT NULL""",
    key=("payment_id",),
    newest_by=("reconciled_date",),
)

# Manual payment review outcomes: FINE, ERROR or FRAUD, or null while pending.
PAYMENT_REVIEWS = Table(
    "payment_reviews",
    """review_id bigint NOT NULL, payment_id string NOT NULL, outcome string,
    reviewed_at timestamp_ntz NOT NULL""",
)

COMPLIANCE_REPORTS = Table(
    "compliance_reports",
    """report_id string NOT NULL, report_type string NOT NULL, quarter string NOT NULL,
    generated_at timestamp_ntz NOT NULL, report_data string NOT NULL""",
)

# ETL job definition files. They are analysed as data and never executed.
JOB_DOCUMENTS = Table("job_documents", "path string NOT NULL, xml string NOT NULL")

INPUT_TABLES = (
    CUSTOMER_MASTER,
    CUSTOMER_UPDATES,
    DIM_CUSTOMER,
    LOAN_APPLICATION,
    LOAN_RISK_SCORES,
    ADVERSE_ACTIONS,
    LOAN_BALANCE,
    INCOMING_PAYMENTS,
    COMPLIANCE_REPORTS,
    JOB_DOCUMENTS,
)
