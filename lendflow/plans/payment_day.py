"""Daily payment close: match and settle payments, then mark them as reconciled."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lendflow.clock import DEFAULT_RUN_TIME
from lendflow.payments.matching import TOLERANCE, payment_match
from lendflow.payments.settlement import AUTO_SETTLEMENT_LIMIT, settle_payments
from lendflow.sources.warehouse import Place, Warehouse


def close_payment_day(
    spark: SparkSession,
    source: Place,
    target: Place | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    payment_date: date | None = None,
    tolerance: float = TOLERANCE,
    auto_limit: float = AUTO_SETTLEMENT_LIMIT,
) -> DataFrame:
    """Match and settle one day's payments (default: the run date) and return the settlements.

    Idempotent: a rerun completes a close interrupted at any point, and is otherwise a no-op.
    """
    warehouse_args = Warehouse(spark, source, target).places
    date_kwargs = {"run_time": run_time, "payment_date": payment_date}
    payment_match(*warehouse_args, tolerance=tolerance, **date_kwargs)
    return settle_payments(*warehouse_args, auto_limit=auto_limit, **date_kwargs)
