"""Settling matched payments exactly once, and marking them reconciled at the source."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.clock import DEFAULT_RUN_TIME, build_load_id
from lendflow.functions.bands import Bands
from lendflow.functions.dates import timestamp_literal
from lendflow.operators.merge import update_from
from lendflow.operators.rows import split_rows
from lendflow.payments.matching import (
    PAYMENT_RECONCILIATION,
    PAYMENT_SETTLEMENT,
    is_paid_on,
    collect_payment_dates,
    read_by_payment_dates,
)
from lendflow.sources.catalog import INCOMING_PAYMENTS, Table
from lendflow.sources.warehouse import Place, Warehouse

AUTO_SETTLEMENT_LIMIT = 5000.0


def build_settlements(
    match_results: DataFrame, settled: DataFrame, run_time: datetime, auto_limit: float
) -> DataFrame:
    """Build one settlement per matched payment that is not on hold or already in ``settled``.

    Payments above ``auto_limit`` are routed to manual review.
    """
    settlement_types = Bands((auto_limit,), ("AUTO", "MANUAL_REVIEW"), closed="right")
    eligible = match_results.filter(
        "match_status = 'MATCHED' AND settlement_status IS NULL"
    )
    unsettled = eligible.join(settled, "payment_id", "left_anti").dropDuplicates(
        ["payment_id"]
    )
    return unsettled.select(
        "payment_id",
        "loan_id",
        "payment_date",
        F.col("payment_amount").alias("settlement_amount"),
        settlement_types.of(F.col("payment_amount")).alias("settlement_type"),
        timestamp_literal(run_time).alias("settled_at"),
    )


def store_settlements(
    warehouse: Warehouse,
    day: date | None,
    run_time: datetime,
    auto_limit: float = AUTO_SETTLEMENT_LIMIT,
) -> DataFrame:
    """Append settlements for matched, unsettled payments and return this run's settlements."""
    match_results = _read_day_or_all(warehouse, PAYMENT_RECONCILIATION, day)
    settled = _read_day_or_all(warehouse, PAYMENT_SETTLEMENT, day)
    settlements = build_settlements(match_results, settled, run_time, auto_limit)
    return warehouse.append(
        PAYMENT_SETTLEMENT, settlements, build_load_id(run_time, day or "all")
    )


def mark_reconciled(warehouse: Warehouse, day: date | None, run_time: datetime) -> None:
    """Mark settled payments, including duplicate rows, as reconciled at their settlement time.

    Uses the stored settlements rather than a single run's output, so it completes an interrupted
    run and writes nothing for a day that is already processed.
    """
    settled = _read_day_or_all(warehouse, PAYMENT_SETTLEMENT, day).select(
        "payment_id", "settled_at"
    )
    payments = warehouse.read(INCOMING_PAYMENTS)
    is_unreconciled = F.expr("reconciled IS DISTINCT FROM 'Y'")
    candidates = payments.filter(
        is_unreconciled & is_paid_on([day]) if day else is_unreconciled
    )
    # Use the source rows' dates, since a duplicate's payment date may differ from its settlement's.
    if dates := collect_payment_dates(
        candidates.join(settled, "payment_id", "left_semi")
    ):
        # Join only the unreconciled payments on those dates. Other rows pass through unchanged.
        pending, unchanged = split_rows(payments, is_unreconciled & is_paid_on(dates))
        updates = {"reconciled": "'Y'", "reconciled_date": "settled_at"}
        merged = unchanged.unionByName(
            update_from(pending, settled, ["payment_id"], updates)
        )
        warehouse.replace(
            INCOMING_PAYMENTS, merged, build_load_id(run_time, day or "all")
        )


def settle_payments(
    spark: SparkSession,
    source: Place,
    target: Place,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    payment_date: date | None = None,
    auto_limit: float = AUTO_SETTLEMENT_LIMIT,
) -> DataFrame:
    """Settle matched payments, mark them reconciled and return this run's settlements.

    ``payment_date`` limits processing to one day's partition. Settlements are written first, so a
    failure can leave a settled payment for the next run to mark, but never marks an unsettled one.
    """
    warehouse = Warehouse(spark, source, target)
    settlements = store_settlements(warehouse, payment_date, run_time, auto_limit)
    mark_reconciled(warehouse, payment_date, run_time)
    return settlements.drop("payment_date")


def read_settlement_states(warehouse: Warehouse) -> DataFrame:
    """Return each payment's reconciliation flags and settlement summary for consistency checks."""
    settled = (
        warehouse.read_or_empty(PAYMENT_SETTLEMENT)
        .groupBy("payment_id")
        .agg(
            F.expr("max(settlement_type) settlement_type"),
            F.expr("int(count(*)) settlements"),
        )
    )
    flags = warehouse.read(INCOMING_PAYMENTS).select(
        "payment_id", "reconciled", "reconciled_date"
    )
    return (
        flags.distinct().join(settled, "payment_id", "left").fillna(0, ["settlements"])
    )


def _read_day_or_all(warehouse: Warehouse, table: Table, day: date | None) -> DataFrame:
    return (
        read_by_payment_dates(warehouse, table, day)
        if day
        else warehouse.read_or_empty(table)
    )
