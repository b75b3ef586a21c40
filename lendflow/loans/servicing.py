"""Loan servicing reports: snapshots, the loan tape, vintage analysis and cash flow forecasts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.clock import DEFAULT_RUN_TIME
from lendflow.functions.dates import fiscal_quarter
from lendflow.loans.amortization import filter_approved_loans, build_repayment_schedules
from lendflow.loans.portfolio import DELINQUENCY_BANDS
from lendflow.operators.lookups import lookup
from lendflow.operators.rows import compute_group_rates, latest_per_key
from lendflow.operators.skew import salted_join
from lendflow.sources.catalog import LOAN_APPLICATION, LOAN_BALANCE, Table
from lendflow.sources.delimited import read_report, write_delimited
from lendflow.sources.warehouse import Place, Warehouse

LOAN_SNAPSHOTS = Table(
    "loan_snapshots",
    f"snapshot_date date NOT NULL, {LOAN_BALANCE.ddl}, delinquency_band string NOT NULL",
)

LOAN_TAPE = Table(
    "loan_tape",
    """loan_id string NOT NULL, loan_type string, application_date date, requested_amount double,
    term_months int, interest_rate double, credit_score int, outstanding_balance double NOT NULL,
    monthly_payment_due double NOT NULL, days_past_due int NOT NULL""",
)

# Break ties between restated bills by highest delinquency, then highest balance and payment due.
_BILL_ORDER = (
    "due_date",
    "days_past_due",
    "outstanding_balance",
    "monthly_payment_due",
    "customer_id",
    "application_id",
)


def read_latest_loan_states(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Read each loan's latest bill due on or before the run date."""
    bills = warehouse.read(LOAN_BALANCE).filter(F.col("due_date") <= run_time.date())
    return latest_per_key(bills, ["loan_id"], _BILL_ORDER)


def snapshot_loans(
    spark: SparkSession,
    source: Place,
    target: Place | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Append every loan's state to ``loan_snapshots``, once per run date, and return it."""
    warehouse = Warehouse(spark, source, target)
    snapshot = read_latest_loan_states(warehouse, run_time).withColumns(
        {
            "snapshot_date": F.lit(run_time.date()),
            "delinquency_band": DELINQUENCY_BANDS.of(F.col("days_past_due")),
        }
    )
    return warehouse.append(LOAN_SNAPSHOTS, snapshot, run_time.date().isoformat())


def loan_tape(
    spark: SparkSession,
    source: Place,
    target: Place | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Export each loan's terms and state to CSV, excluding PII, and return the exported rows."""
    warehouse = Warehouse(spark, source, target)
    terms = warehouse.read(LOAN_APPLICATION).drop("customer_id")
    tape = lookup(
        read_latest_loan_states(warehouse, run_time), terms, ["application_id"]
    )
    name = f"loan_tape_{run_time:%Y%m%d}.csv"
    path = write_delimited(
        tape.select(LOAN_TAPE.columns), warehouse.reports, name, quote_all=True
    )
    return read_report(spark, path, LOAN_TAPE)


def vintage_delinquency(
    spark: SparkSession, source: Place, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compute the share of loans over 30 days past due by quarterly vintage and months on book."""
    warehouse = Warehouse(spark, source)
    loan_months = (
        warehouse.read(LOAN_BALANCE)
        .filter(F.col("due_date") <= run_time.date())
        .groupBy(
            "application_id", "loan_id", F.trunc("due_date", "month").alias("due_month")
        )
        .agg(F.max("days_past_due").alias("days_past_due"))
    )
    applications = warehouse.read(LOAN_APPLICATION).select(
        "application_id", "application_date"
    )
    with_vintage = salted_join(
        loan_months, applications, ["application_id"], "inner"
    ).select(
        fiscal_quarter("application_date").alias("vintage"),
        F.expr(
            "int(months_between(due_month, trunc(application_date, 'month'))) months_on_book"
        ),
        "days_past_due",
    )
    return compute_group_rates(
        with_vintage,
        keys=["vintage", "months_on_book"],
        size="loans",
        counts={"delinquent": F.col("days_past_due") > 30},
        rates={"delinquency_rate": "delinquent"},
    )


def cash_flow_forecast(
    spark: SparkSession, source: Place, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Sum the scheduled principal and interest on approved loans for each future month.

    Assumes the first payment is due in the month after the application date.
    """
    loans = filter_approved_loans(Warehouse(spark, source).read(LOAN_APPLICATION))
    return (
        build_repayment_schedules(loans, label="application_date")
        .withColumn(
            "due_month", F.expr("add_months(trunc(application_date, 'month'), month)")
        )
        .filter(F.col("due_month") > run_time.date())
        .groupBy("due_month")
        .agg(
            F.expr("count(*) AS loans"),
            F.expr("CAST(sum(payment) - sum(interest) AS decimal(28,2)) AS principal"),
            F.expr("sum(interest) AS interest"),
            F.expr("sum(balance) AS closing_balance"),
        )
    )
