"""Payment statistics. Distinct counts and quantiles are approximated with bounded-size sketches."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.clock import DEFAULT_RUN_TIME
from lendflow.functions.money import exact_sum
from lendflow.functions.sketches import build_hll_sketch
from lendflow.operators.rows import filter_trailing_window
from lendflow.payments.matching import (
    TOLERANCE,
    read_amounts_due,
    match_as_of_payment_date,
)
from lendflow.sources.catalog import INCOMING_PAYMENTS
from lendflow.sources.warehouse import Place, Warehouse


def trailing_paying_loans(
    spark: SparkSession, source: Place, *, days: int = 30
) -> DataFrame:
    """Estimate distinct paying loans and customers over a trailing window for each payment date.

    HyperLogLog sketches are built once per day, so only the sketches are replicated across windows.
    """
    daily_sketches = (
        Warehouse(spark, source)
        .read(INCOMING_PAYMENTS)
        .groupBy("payment_date")
        .agg(
            build_hll_sketch("loan_id").alias("loans"),
            build_hll_sketch("customer_id").alias("customers"),
        )
    )
    window_ends = F.sequence("payment_date", F.date_add("payment_date", days - 1))
    return (
        daily_sketches.withColumn("window_end", F.explode(window_ends))
        .groupBy("window_end")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("loans")).alias("approx_loans"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
            F.max("payment_date").alias("last_paid"),
        )
        .filter("last_paid = window_end")
        .drop("last_paid")
    )


def recent_receipts(
    spark: SparkSession,
    source: Place,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    months: int = 1,
    days: int = 0,
) -> DataFrame:
    """Aggregate payments received per loan over the trailing ``months`` and ``days``."""
    payments = Warehouse(spark, source).read(INCOMING_PAYMENTS)
    return (
        filter_trailing_window(
            payments, "received_at", run_time, months=months, days=days
        )
        .select("payment_id", "loan_id", "payment_amount", "received_at")
        .distinct()
        .groupBy("loan_id")
        .agg(
            F.count("*").alias("payments"),
            exact_sum("payment_amount").alias("amount_received"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def payment_variance_quantiles(
    spark: SparkSession, source: Place, *, tolerance: float = TOLERANCE
) -> DataFrame:
    """Estimate monthly quantiles of over- and underpayments to evaluate the matching tolerance."""
    warehouse = Warehouse(spark, source)
    payments = warehouse.read(INCOMING_PAYMENTS).select(
        "payment_id", "loan_id", "payment_date", "payment_amount"
    )
    quantiles = F.percentile_approx("variance", [0.5, 0.9, 0.99], accuracy=1000)
    return (
        match_as_of_payment_date(payments, read_amounts_due(warehouse), tolerance)
        .filter("match_status IN ('OVERPAYMENT', 'UNDERPAYMENT')")
        .groupBy(
            F.trunc("payment_date", "month").alias("payment_month"), "match_status"
        )
        .agg(
            F.count("*").alias("payments"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p50", "p90", "p99"])
            ),
            F.max("variance").alias("max_variance"),
        )
    )
