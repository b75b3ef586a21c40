"""Tests that statement reconciliation limits shuffles and retains every bill in edge cases."""

from datetime import date
from decimal import Decimal

import pytest

from lendflow.payments.matching import statement_reconciliation
from lendflow.sources.catalog import INCOMING_PAYMENTS, LOAN_BALANCE
from tests.support import records as make
from tests.support.tables import assert_same_rows, get_executed_plan, write_table

pytestmark = pytest.mark.usefixtures("large_data_plans")

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 10) for month in (1, 2, 3, 4))


def run_statement_reconciliation(
    spark, source_dir, bills: list[dict], payments: list[dict]
):
    write_table(source_dir, LOAN_BALANCE, bills)
    return statement_reconciliation(
        spark, write_table(source_dir, INCOMING_PAYMENTS, payments)
    )


def make_statement_row(
    loan_id, due_date, due: str | None, payment_count: int, paid: str, status: str
) -> tuple:
    amount_due, difference = (
        (Decimal(due), Decimal(paid) - Decimal(due)) if due else (None, None)
    )
    return (
        loan_id,
        due_date,
        amount_due,
        payment_count,
        Decimal(paid),
        difference,
        status,
    )


def test_bill_aggregation_reuses_timeline_partitioning(spark, small_source):
    plan = get_executed_plan(statement_reconciliation(spark, small_source))
    assert plan.count("FileScan") == 2
    assert plan.count("Sort [") == 1
    assert plan.count("Exchange") == 3
    assert "Aggregate" not in plan.partition("Exchange")[0]


def test_bills_are_preaggregated_only_for_skewed_loans(spark, tmp_path):
    payments = [make.payment("P1", "L1", 1.0, JANUARY)]
    for restatements, is_preaggregated in ((3, False), (500, True)):
        bills = [make.bill("L1", float(-i), JANUARY) for i in range(-1, restatements)]
        result = run_statement_reconciliation(spark, tmp_path, bills, payments)
        assert (
            "partial_max(amount_due" in get_executed_plan(result)
        ) == is_preaggregated
        assert_same_rows(
            result, [make_statement_row("L1", JANUARY, "1", 1, "1", "MATCHED")]
        )


def test_split_duplicate_early_and_missing_payments(spark, tmp_path):
    bills = [
        *(
            make.bill("L1", amount, JANUARY)
            for amount in (90.0, 100.0, 100.0, None, 80.0)
        ),
        *(make.bill("L1", 100.0, due_date) for due_date in (FEBRUARY, MARCH, APRIL)),
        make.bill("L2", 5.0, JANUARY),
    ]
    payments = [
        make.payment("early", "L1", 7.0, date(2024, 1, 9)),
        *[make.payment("twice", "L1", 60.0001, JANUARY)] * 2,
        make.payment("rest", "L1", 40.0, date(2024, 2, 9)),
        make.payment("changed", "L1", 150.0, MARCH),
        make.payment("changed", "L1", -25.0, MARCH),
        make.payment("late", "L1", 0.0001, date(2025, 1, 1)),
        make.payment("no bill", "L3", 5.0, JANUARY),
    ]
    assert_same_rows(
        run_statement_reconciliation(spark, tmp_path, bills, payments),
        [
            make_statement_row("L1", JANUARY, "100", 2, "100.0001", "MATCHED"),
            make_statement_row("L1", FEBRUARY, "100", 0, "0", "UNPAID"),
            make_statement_row("L1", MARCH, "100", 2, "125", "OVERPAYMENT"),
            make_statement_row("L1", APRIL, "100", 1, "0.0001", "UNDERPAYMENT"),
            make_statement_row("L2", JANUARY, "5", 0, "0", "UNPAID"),
        ],
    )


def test_null_loan_ids_dates_and_amounts(spark, tmp_path):
    bills = [
        *(
            make.bill(loan_id, amount, None)
            for loan_id in (None, "L1", "L2")
            for amount in (2.0, 1.0)
        ),
        make.bill(None, 3.0, JANUARY),
        make.bill("L1", 4.0, FEBRUARY),
        make.bill("L1", None, MARCH),
    ]
    payments = [
        make.payment("no loan", None, 3.0, JANUARY),
        make.payment("no date", "L1", 2.0, None),
        make.payment("early", "L1", 2.0, JANUARY),
        make.payment("no amount", "L1", None, FEBRUARY),
        *[make.payment(None, "L1", 4.0, MARCH)] * 2,
    ]
    assert_same_rows(
        run_statement_reconciliation(spark, tmp_path, bills, payments),
        [
            *(
                make_statement_row(loan_id, None, "2", 0, "0", "UNPAID")
                for loan_id in (None, "L1", "L2")
            ),
            make_statement_row(None, JANUARY, "3", 0, "0", "UNPAID"),
            make_statement_row("L1", FEBRUARY, "4", 1, "0", "UNDERPAYMENT"),
            make_statement_row("L1", MARCH, None, 1, "4", "UNMATCHED"),
        ],
    )


def test_empty_tables(spark, tmp_path):
    assert run_statement_reconciliation(
        spark, tmp_path, [], [make.payment("P1", "L1", 1.0)]
    ).isEmpty()
    unpaid = run_statement_reconciliation(
        spark, tmp_path, [make.bill("L1", 1.0, JANUARY)], []
    )
    assert_same_rows(unpaid, [make_statement_row("L1", JANUARY, "1", 0, "0", "UNPAID")])
