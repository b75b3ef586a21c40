"""Streaming jobs for exactly-once payment settlement and control totals."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.clock import DEFAULT_RUN_TIME
from lendflow.payments import matching
from lendflow.payments.matching import PAYMENT_RECONCILIATION, PAYMENT_SETTLEMENT
from lendflow.payments.settlement import AUTO_SETTLEMENT_LIMIT, build_settlements
from lendflow.sources.catalog import INCOMING_PAYMENTS, Table
from lendflow.sources.warehouse import Place, Warehouse
from lendflow.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stream,
    read_table_stream,
)

PAYMENT_TOTALS = Table(
    "payment_totals",
    """payment_date date NOT NULL, payment_method string NOT NULL, payments bigint NOT NULL,
    amount_total decimal(28,2) NOT NULL, late_payments bigint NOT NULL""",
    key=("payment_date", "payment_method"),
)


def stream_payment_settlement(
    spark: SparkSession,
    source: Place,
    target: Place | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    tolerance: float = matching.TOLERANCE,
    auto_limit: float = AUTO_SETTLEMENT_LIMIT,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Match and settle incoming unreconciled payments; return match results with their settlements.

    Payments are deduplicated against the reconciliation and settlement tables instead of stream
    state, so the stream and the nightly batch can alternate on the same target, and either can
    complete the other's partial run.
    """
    warehouse = Warehouse(spark, source, target)
    now = pace.clock(run_time)

    def settle_payments(batch_df: DataFrame, load_id: str) -> None:
        payment_dates = matching.collect_payment_dates(batch_df)

        def read_existing(table: Table) -> DataFrame:
            return matching.read_by_payment_dates(
                warehouse, table, *payment_dates
            ).join(batch_df, "payment_id", "semi")

        new_payments = batch_df.join(
            read_existing(PAYMENT_RECONCILIATION), "payment_id", "left_anti"
        )
        bills = matching.read_bills_for_payments(warehouse, batch_df)
        matched = matching.match_as_of_payment_date(new_payments, bills, tolerance)
        warehouse.append(
            PAYMENT_RECONCILIATION,
            matching.to_reconciliation_rows(matched, now()),
            load_id,
        )
        reconciled = read_existing(PAYMENT_RECONCILIATION)
        settled = read_existing(PAYMENT_SETTLEMENT)
        settlements = build_settlements(reconciled, settled, now(), auto_limit)
        warehouse.append(PAYMENT_SETTLEMENT, settlements, load_id)

    stream = matching.select_unreconciled_payments(
        read_table_stream(warehouse.source, INCOMING_PAYMENTS, pace)
    )
    run_stream(
        warehouse,
        "payment_settlement",
        stream,
        settle_payments,
        pace,
        lambda df: df.distinct(),
    )
    settled = warehouse.read_or_empty(PAYMENT_SETTLEMENT).select(
        "payment_id", "settlement_type"
    )
    return (
        warehouse.read_or_empty(PAYMENT_RECONCILIATION)
        .select("payment_id", "loan_id", "payment_amount", "amount_due", "match_status")
        .join(settled, "payment_id", "left")
    )


def stream_payment_totals(
    spark: SparkSession,
    source: Place,
    target: Place | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return daily control totals by payment method, deduplicating on payment ID.

    There is no watermark because duplicate or late payments can arrive at any time. The state store
    therefore retains every payment ID, evenly distributed by hash partitioning.
    """
    warehouse = Warehouse(spark, source, target)
    totals = (
        read_table_stream(warehouse.source, INCOMING_PAYMENTS, pace)
        .select(
            "payment_id",
            "payment_date",
            "payment_method",
            "payment_amount",
            "received_at",
        )
        .dropDuplicates(["payment_id"])
        .groupBy("payment_date", "payment_method")
        .agg(
            F.expr("count(*) AS payments"),
            F.expr("sum(CAST(payment_amount AS decimal(28,2))) AS amount_total"),
            F.expr("count_if(date(received_at) > payment_date) AS late_payments"),
        )
    )

    def upsert_totals(updated_totals: DataFrame, load_id: str) -> None:
        warehouse.upsert(PAYMENT_TOTALS, updated_totals, load_id)

    run_stream(warehouse, "payment_totals", totals, upsert_totals, pace)
    return warehouse.read_or_empty(PAYMENT_TOTALS)
