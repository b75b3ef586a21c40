"""Payment screening, surrogate key assignment and enrichment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.functions.identifiers import pseudonymize
from lendflow.operators.lookups import lookup, lookup_all
from lendflow.operators.ordering import assign_keys
from lendflow.operators.rows import latest_per_key
from lendflow.operators.screening import screen_account_numbers
from lendflow.operators.skew import salted_join
from lendflow.sources.catalog import (
    CUSTOMER_MASTER,
    INCOMING_PAYMENTS,
    LOAN_APPLICATION,
    LOAN_BALANCE,
)
from lendflow.sources.storage import materialize
from lendflow.sources.warehouse import Place, Warehouse


def read_distinct_payments(warehouse: Warehouse, *columns: str) -> DataFrame:
    """Read ``payment_id`` and ``columns`` once per payment. Redelivered rows are exact duplicates."""
    return (
        warehouse.read(INCOMING_PAYMENTS).selectExpr("payment_id", *columns).distinct()
    )


def screen_payment_references(
    spark: SparkSession, source: Place, *, show_last: int = 4
) -> DataFrame:
    """Validate each payment reference as an account number and as a card number, and mask it."""
    payments = read_distinct_payments(
        Warehouse(spark, source), "payment_method", "reference_num"
    )
    return screen_account_numbers(payments, "reference_num", show_last).drop(
        "reference_num"
    )


def duplicate_payments(spark: SparkSession, source: Place) -> DataFrame:
    """Return payments that duplicate an earlier charge under a different ID, with the original ID."""
    charge_key = [
        "loan_id",
        "payment_date",
        "payment_amount",
        "payment_method",
        "reference_num",
    ]
    payments = (
        Warehouse(spark, source)
        .read(INCOMING_PAYMENTS)
        .filter("reference_num IS NOT NULL")
        .select(
            "payment_id",
            *charge_key,
            "received_at",
            F.xxhash64(*charge_key).alias("fingerprint"),
        )
    )
    # Duplicates are rare, so prefiltering on a compact hash leaves few rows to compare exactly.
    duplicate_hashes = payments.groupBy("fingerprint").count().filter("count > 1")
    candidates = materialize(
        salted_join(payments, duplicate_hashes, ["fingerprint"], "inner")
        .select("payment_id", *charge_key, "received_at")
        .withColumn("reference_num", pseudonymize(F.col("reference_num")))
        .distinct()
    )
    originals = candidates.groupBy(charge_key).agg(
        F.expr(
            "min(struct(received_at, payment_id)).payment_id AS original_payment_id"
        ),
        F.count("*").alias("charges"),
    )
    return (
        salted_join(candidates, originals, charge_key, "inner")
        .filter("payment_id != original_payment_id")
        .select("payment_id", "original_payment_id", *charge_key, "charges")
        .drop("payment_method", "reference_num")
    )


def surrogate_keys(
    spark: SparkSession,
    source: Place,
    *,
    order_by: Sequence[str] = ("loan_id", "payment_date"),
    start: int = 1,
    step: int = 1,
) -> DataFrame:
    """Assign each payment a gap-free ``payment_sk``, ordered by ``order_by`` and then payment ID."""
    payments = read_distinct_payments(Warehouse(spark, source), *order_by)
    return assign_keys(payments, "payment_sk", [*order_by, "payment_id"], start, step)


def unique_lookup(spark: SparkSession, source: Place) -> DataFrame:
    """Enrich every payment row with customer attributes, its loan's latest bill and the loan type."""
    warehouse = Warehouse(spark, source)
    payment_columns = ["payment_id", "loan_id", "payment_amount"]
    customer_columns = ["state_code", "account_status"]
    bill_columns = ["due_date", "monthly_payment_due", "days_past_due"]
    bills = warehouse.read(LOAN_BALANCE).select(
        "loan_id", *bill_columns, "application_id"
    )
    # Look up the loan type once per loan, before joining to the much larger payments table.
    loans = lookup(
        latest_per_key(bills, ["loan_id"], [*bill_columns, "application_id"]),
        warehouse.read(LOAN_APPLICATION).select("application_id", "loan_type"),
        ["application_id"],
    )
    payments = warehouse.read(INCOMING_PAYMENTS).select(*payment_columns, "customer_id")
    customers = warehouse.read(CUSTOMER_MASTER).select("customer_id", *customer_columns)
    enriched = lookup_all(payments, {"customer_id": customers, "loan_id": loans})
    return enriched.select(
        *payment_columns, *customer_columns, *bill_columns, "loan_type"
    )
