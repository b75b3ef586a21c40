"""Reconciliation of payments against bills."""

from collections.abc import Collection
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.clock import DEFAULT_RUN_TIME, build_load_id
from lendflow.functions.dates import timestamp_literal
from lendflow.functions.money import currency_text, to_decimal
from lendflow.operators.lookups import lookup, lookup_as_of, sum_per_period
from lendflow.operators.reconcile import match_status, reconcile
from lendflow.operators.rows import filter_trailing_window
from lendflow.sources.catalog import INCOMING_PAYMENTS, LOAN_BALANCE, Table
from lendflow.sources.delimited import write_delimited
from lendflow.sources.storage import materialize
from lendflow.sources.warehouse import Place, Warehouse

TOLERANCE = 0.01

# settlement_status is set manually to put a payment on hold or mark it as settled externally.
PAYMENT_RECONCILIATION = Table(
    "payment_reconciliation",
    """payment_id string NOT NULL, loan_id string NOT NULL, customer_id string NOT NULL,
    payment_date date NOT NULL, due_date date, payment_amount double NOT NULL, amount_due double,
    variance double, match_status string NOT NULL, reconciled_at timestamp_ntz NOT NULL,
    settlement_status string""",
    partition_by="trunc(payment_date, 'month')",
)

PAYMENT_SETTLEMENT = Table(
    "payment_settlement",
    """payment_id string NOT NULL, loan_id string NOT NULL, payment_date date NOT NULL,
    settlement_amount double NOT NULL, settlement_type string NOT NULL,
    settled_at timestamp_ntz NOT NULL""",
    partition_by=PAYMENT_RECONCILIATION.partition_by,
)

_BILL_LOOKUP_ARGS = {"on": "payment_date", "since": "due_date", "value": "amount_due"}
_PAYMENT_COLUMNS = [
    "payment_id",
    "loan_id",
    "customer_id",
    "payment_date",
    "payment_amount",
]


def select_unreconciled_payments(payments: DataFrame) -> DataFrame:
    """Select the columns needed for matching from unreconciled payments, keeping duplicates."""
    return payments.filter("reconciled = 'N'").selectExpr(*_PAYMENT_COLUMNS)


def read_amounts_due(warehouse: Warehouse) -> DataFrame:
    """Read ``loan_id, due_date, amount_due`` for every bill.

    Restated bills are not deduplicated here; downstream lookups use the highest amount.
    """
    bills = warehouse.read(LOAN_BALANCE)
    return bills.selectExpr("loan_id", "due_date", "monthly_payment_due AS amount_due")


def read_bills_for_payments(warehouse: Warehouse, payments: DataFrame) -> DataFrame:
    """Return :func:`read_amounts_due` filtered to the loans referenced by ``payments``."""
    return read_amounts_due(warehouse).join(
        payments.select("loan_id").distinct(), "loan_id", "semi"
    )


def with_bill_due(payments: DataFrame, bills: DataFrame) -> DataFrame:
    """Join each payment to its loan's latest bill due as of the payment date, and deduplicate."""
    # The join co-locates duplicate payment rows, so deduplicating afterwards saves a shuffle.
    return lookup_as_of(payments, bills, ["loan_id"], **_BILL_LOOKUP_ARGS).distinct()


def match_as_of_payment_date(
    payments: DataFrame, bills: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Reconcile each distinct payment individually against the bill due as of its payment date."""
    return reconcile(
        with_bill_due(payments, bills), "payment_amount", "amount_due", tolerance
    )


def to_reconciliation_rows(matched: DataFrame, run_time: datetime) -> DataFrame:
    """Convert match results to new rows for the reconciliation table."""
    return matched.withColumns(
        {"reconciled_at": timestamp_literal(run_time), "settlement_status": F.lit(None)}
    )


def collect_payment_dates(payments: DataFrame) -> list[date]:
    """Collect the distinct payment dates. Their low cardinality makes this safe for the driver."""
    return [day for (day,) in payments.select("payment_date").distinct().collect()]


def is_paid_on(dates: Collection[date | None]) -> Column:
    """Return a predicate for ``payment_date`` in ``dates``, where None matches a null date."""
    literals = ", ".join(f"DATE '{day}'" for day in dates if day)
    in_dates = F.expr(f"payment_date IN ({literals})" if literals else "false")
    return in_dates | F.col("payment_date").isNull() if None in dates else in_dates


def read_by_payment_dates(
    warehouse: Warehouse, table: Table, *dates: date
) -> DataFrame:
    """Read rows for the given payment dates from a table partitioned by payment month."""
    return warehouse.read_or_empty(table, _to_month_starts(dates)).filter(
        is_paid_on(dates)
    )


def payment_match(
    spark: SparkSession,
    source: Place,
    target: Place | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    payment_date: date | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Match one day's unreconciled payments to the amounts due, then store and return the results.

    ``payment_date`` defaults to the run date. Payments processed by an earlier run are skipped.
    """
    warehouse = Warehouse(spark, source, target)
    day = payment_date or run_time.date()
    processed_ids = read_by_payment_dates(
        warehouse, PAYMENT_RECONCILIATION, day
    ).select("payment_id")
    unreconciled = select_unreconciled_payments(
        warehouse.read(INCOMING_PAYMENTS)
    ).filter(F.col("payment_date") == day)
    # Materialize because the payments are reused to filter bills, sample for skewed keys and join.
    payments = materialize(
        unreconciled.distinct().join(processed_ids, "payment_id", "left_anti")
    )
    bills = read_bills_for_payments(warehouse, payments).filter(
        F.col("due_date") <= day
    )
    with_bills = lookup(
        payments, bills, ["loan_id"], order_by=["due_date", "amount_due"]
    )
    matched = reconcile(with_bills, "payment_amount", "amount_due", tolerance)
    results = to_reconciliation_rows(matched, run_time)
    stored = warehouse.append(
        PAYMENT_RECONCILIATION, results, build_load_id(run_time, day)
    )
    return stored.drop("payment_date", "due_date", "settlement_status")


def payment_match_backfill(
    spark: SparkSession,
    source: Place,
    target: Place | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    payment_date: date | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Backfill and return match results for unreconciled payments, for one date or all dates.

    A new result replaces the payment's stored one but preserves its ``settlement_status``. Results
    for other dates, and for payments that are settled or no longer in the backlog, are unchanged.
    """
    warehouse = Warehouse(spark, source, target)
    backlog = select_unreconciled_payments(warehouse.read(INCOMING_PAYMENTS))
    if payment_date:
        backlog = backlog.filter(F.col("payment_date") == payment_date)
        dates = [payment_date]
    else:
        dates = collect_payment_dates(backlog)
    months = _to_month_starts(dates)

    existing = warehouse.read_or_empty(PAYMENT_RECONCILIATION, months)
    settled = existing.join(
        read_by_payment_dates(warehouse, PAYMENT_SETTLEMENT, *dates),
        "payment_id",
        "semi",
    )
    unsettled = backlog.join(settled, "payment_id", "left_anti")
    manual_statuses = (
        existing.filter("settlement_status IS NOT NULL")
        .groupBy("payment_id")
        .agg(F.max("settlement_status").alias("settlement_status"))
    )
    matched = match_as_of_payment_date(
        unsettled, read_amounts_due(warehouse), tolerance
    )
    results = to_reconciliation_rows(matched, run_time).drop("settlement_status")
    unchanged = existing.join(unsettled, "payment_id", "left_anti")
    merged = unchanged.unionByName(results.join(manual_statuses, "payment_id", "left"))
    warehouse.replace_partitions(
        PAYMENT_RECONCILIATION, merged, months, build_load_id(run_time)
    )
    stored = read_by_payment_dates(warehouse, PAYMENT_RECONCILIATION, *dates).join(
        backlog, "payment_id", "semi"
    )
    return stored.drop("customer_id", "reconciled_at", "settlement_status")


def payment_discrepancy(
    spark: SparkSession,
    source: Place,
    target: Place,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    report_date: date | None = None,
) -> DataFrame:
    """Publish and return the discrepancy report for payments reconciled since yesterday.

    ``report_date`` only labels the report, and defaults to the run date.
    """
    warehouse = Warehouse(spark, source, target)
    label = (report_date or run_time.date()).isoformat()
    discrepancies = warehouse.read(PAYMENT_RECONCILIATION).filter(
        "match_status != 'MATCHED'"
    )
    amount_columns = ("payment_amount", "amount_due", "variance")
    report = filter_trailing_window(
        discrepancies, "reconciled_at", run_time, days=1
    ).select(
        "payment_id",
        "loan_id",
        "customer_id",
        *(currency_text(F.col(name)).alias(name) for name in amount_columns),
        F.col("match_status").alias("discrepancy_type"),
        F.lit(label).alias("report_date"),
    )
    write_delimited(
        report, warehouse.reports, f"discrepancy_report_{label}.csv", quote_all=True
    )
    return report


def statement_reconciliation(
    spark: SparkSession, source: Place, *, tolerance: float = TOLERANCE
) -> DataFrame:
    """Reconcile each bill against its total paid, summing split payments and flagging unpaid bills."""
    warehouse = Warehouse(spark, source)
    bills = read_amounts_due(warehouse)
    daily_totals = (
        warehouse.read(INCOMING_PAYMENTS)
        .select("payment_id", "loan_id", "payment_date", "payment_amount")
        .distinct()
        .groupBy("loan_id", "payment_date")
        .agg(
            F.count("*").alias("payments"),
            F.sum(to_decimal(F.col("payment_amount"))).alias("paid"),
        )
    )
    statements = (
        sum_per_period(daily_totals, bills, ["loan_id"], **_BILL_LOOKUP_ARGS)
        .select(
            "loan_id",
            "due_date",
            to_decimal(F.col("amount_due")).alias("amount_due"),
            "payments",
            to_decimal(F.col("paid")).alias("amount_paid"),
        )
        .withColumn("difference", to_decimal(F.expr("amount_paid - amount_due")))
    )
    status = match_status(F.col("difference"), Decimal(str(tolerance)))
    return statements.withColumn(
        "match_status", F.when(F.col("payments") == 0, "UNPAID").otherwise(status)
    )


def _to_month_starts(dates: Collection[date]) -> set[date]:
    return {day.replace(day=1) for day in dates}
