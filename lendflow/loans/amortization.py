"""Loan amortization schedules, exact to the cent."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.functions.money import to_cents
from lendflow.loans.ratios import level_payment
from lendflow.operators.skew import repartition_small_scan
from lendflow.session import pickle_module_by_value
from lendflow.sources.catalog import LOAN_APPLICATION, Table
from lendflow.sources.warehouse import Place, Warehouse

pickle_module_by_value(__name__)

AMORTIZATION_SCHEDULE = Table(
    "amortization_schedule",
    """application_id string NOT NULL, level_payment decimal(18,2) NOT NULL, month int NOT NULL,
    payment decimal(18,2) NOT NULL, interest decimal(18,2) NOT NULL,
    balance decimal(18,2) NOT NULL, interest_to_date decimal(18,2) NOT NULL""",
)

# Annual rates are stored in ten-thousandths of a percent; dividing by this gives the monthly rate.
_RATE_DIVISOR = 10_000 * 100 * 12
_MAX_CENTS = 10**18
_MONTHS_PER_BATCH = 12
_AMOUNT_COLUMNS = [
    "level_payment",
    "payment",
    "interest",
    "balance",
    "interest_to_date",
]


def filter_approved_loans(applications: DataFrame) -> DataFrame:
    """Return approved applications with a positive amount and term and a non-null rate."""
    return applications.filter(
        """status = 'AUTO_APPROVE' AND requested_amount > 0 AND term_months > 0
        AND interest_rate IS NOT NULL"""
    )


def build_repayment_schedules(
    loans: DataFrame, label: str = "application_id"
) -> DataFrame:
    """Return the ``label`` column, payment, interest and balance for each loan and ``month``.

    Interest is rounded monthly, so each balance depends on the previous one and has no closed form.
    Each task therefore amortizes a whole batch of loans month by month in integer cents and streams
    the results, so memory use does not grow with the loan term.
    """
    loan_terms = repartition_small_scan(loans).select(
        label,
        to_cents(F.col("requested_amount")).alias("balance"),
        to_cents(level_payment()).alias("level_payment"),
        F.expr(
            "bigint(CAST(greatest(interest_rate, 0) AS decimal(14,4)) * 10000) AS rate"
        ),
        "term_months",
    )
    amount_schema = ", ".join(f"{name} decimal(18,2)" for name in _AMOUNT_COLUMNS)
    return loan_terms.mapInArrow(
        _amortize_batches,
        f"{label} {dict(loan_terms.dtypes)[label]}, month int, {amount_schema}",
    )


def amortization_schedule(
    spark: SparkSession, source: Place, target: Place | None = None
) -> DataFrame:
    """Write each approved loan's schedule; return its length, final payment and total interest."""
    warehouse = Warehouse(spark, source, target)
    loans = filter_approved_loans(warehouse.read(LOAN_APPLICATION))
    schedule = warehouse.replace(
        AMORTIZATION_SCHEDULE, build_repayment_schedules(loans)
    )
    return schedule.filter("balance = 0").selectExpr(
        "application_id",
        "level_payment",
        "month AS months",
        "payment AS final_payment",
        "interest_to_date AS total_interest",
    )


def _amortize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels, *input_columns = batch.columns
        column_names = [batch.schema.names[0], "month", *_AMOUNT_COLUMNS]
        for month_batch in batched(
            _iter_monthly_amounts(*(column.to_numpy() for column in input_columns)),
            _MONTHS_PER_BATCH,
        ):
            loan_indices, months, *amounts = map(np.concatenate, zip(*month_batch))
            yield pa.record_batch(
                [labels.take(loan_indices), months, *map(_cents_to_dollars, amounts)],
                column_names,
            )


def _iter_monthly_amounts(
    balance: np.ndarray, installment: np.ndarray, rate: np.ndarray, term: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the active loans' indices, the month number and the amounts for each month."""
    loan_indices, interest_to_date, month = (
        np.arange(len(balance)),
        np.zeros_like(balance),
        0,
    )
    while len(loan_indices):
        month += 1
        if (
            interest_to_date + balance * (1 + rate / _RATE_DIVISOR)
        ).max() >= _MAX_CENTS:
            raise OverflowError("a loan's amounts have outgrown 16 digits of dollars")
        # Split the balance so that multiplying by the rate does not overflow int64.
        high, low = np.divmod(balance, _RATE_DIVISOR)
        interest = high * rate + (low * rate + _RATE_DIVISOR // 2) // _RATE_DIVISOR
        payoff_amount = balance + interest
        is_active = (month < term) & (payoff_amount > installment)
        payment = np.where(is_active, installment, payoff_amount)
        balance, interest_to_date = payoff_amount - payment, interest_to_date + interest
        months = np.full(len(loan_indices), month, dtype=np.int32)
        yield loan_indices, months, installment, payment, interest, balance, interest_to_date
        loan_indices, balance, installment, rate, term, interest_to_date = (
            values[is_active]
            for values in (
                loan_indices,
                balance,
                installment,
                rate,
                term,
                interest_to_date,
            )
        )


def _cents_to_dollars(cents: np.ndarray) -> pa.Array:
    return pa.array(cents).cast(pa.decimal128(19, 0)).view(pa.decimal128(18, 2))
