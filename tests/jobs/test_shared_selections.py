"""Tests that a job scans its input once, even when several outputs depend on it."""

from datetime import timedelta

import pytest

from lendflow.loans.scoring import SCORING_REJECTS, STATUS_UPDATE_LOG, loan_risk_scoring
from lendflow.payments.matching import payment_match
from lendflow.plans.nightly import nightly_batch_run
from lendflow.sources import catalog
from lendflow.sources.warehouse import Warehouse
from tests.support import records as make
from tests.support.records import NOON
from tests.support.tables import assert_same_rows, write_table
from tests.support.writes import planned_scans

pytestmark = pytest.mark.usefixtures("large_data_plans")


def count_scans(path: str, scans: list[str]) -> int:
    return sum(f"/{path}" in scan for scan in scans)


def test_pending_applications_are_scanned_once(spark, small_source, target):
    with planned_scans(spark) as scans:
        scores = loan_risk_scoring(spark, small_source, target)
    assert count_scans("loan_application.parquet", scans) == 1
    assert count_scans("customer_master.parquet", scans) == 1
    assert not count_scans("loan_application.parquet", scores.inputFiles())


def test_daily_payments_are_scanned_once(spark, small_source, target):
    with planned_scans(spark) as scans:
        payment_match(spark, small_source, target)
    assert count_scans("incoming_payments.parquet", scans) == 1


def test_recent_scores_are_scanned_once(spark, small_source, target):
    with planned_scans(spark) as scans:
        nightly_batch_run(spark, small_source, target, only="loan_status_update")
    assert count_scans("loan_risk_scores/", scans) == 1


def test_loan_decisions_handle_duplicate_and_null_ids(spark, tmp_path, target):
    applications = [
        *[make.application("twice", "C1")] * 2,
        make.application(None, "C1"),
        make.application("no customer", None),
        make.application("no rate", "C1", interest_rate=None),
        make.application("scored earlier", "C1", status="MANUAL_REVIEW"),
        make.application("only stamped", "C1", status="FUNDED", last_updated=NOON),
    ]
    scores = [
        make.score("scored earlier", NOON - timedelta(days=1)),
        make.score("only stamped", NOON - timedelta(days=2)),
        make.score("no application", NOON),
    ]
    write_table(
        tmp_path, catalog.CUSTOMER_MASTER, [make.customer("C1"), make.customer(None)]
    )
    write_table(tmp_path, catalog.LOAN_RISK_SCORES, scores)
    source = write_table(tmp_path, catalog.LOAN_APPLICATION, applications)
    run_summary = nightly_batch_run(spark, source, target, only="loan_status_update")
    assert_same_rows(
        run_summary.drop("status"),
        [("loan_risk_scoring", 3), ("loan_status_update", 5)],
    )

    warehouse = Warehouse(spark, source, target)
    expected_ids = ["twice", "twice", None, "scored earlier", "no application"]
    assert_same_rows(
        warehouse.read(STATUS_UPDATE_LOG).select("application_id"), zip(expected_ids)
    )
    assert_same_rows(
        warehouse.read(SCORING_REJECTS).select("application_id"), [("no rate",)]
    )


def test_payment_match_handles_duplicate_ids_null_ids_and_empty_day(
    spark, tmp_path, target
):
    payments = [
        *[make.payment("twice", "L1", 100.0)] * 2,
        make.payment("twice", "L1", 50.0),
        make.payment(None, "L1", 100.0),
        make.payment("no loan", None, 100.0),
    ]
    write_table(
        tmp_path, catalog.LOAN_BALANCE, [make.bill("L1", 100.0), make.bill(None, 100.0)]
    )
    source = write_table(tmp_path, catalog.INCOMING_PAYMENTS, payments)
    assert_same_rows(
        payment_match(spark, source, target).select("payment_id", "match_status"),
        [
            ("twice", "MATCHED"),
            ("twice", "UNDERPAYMENT"),
            (None, "MATCHED"),
            ("no loan", "UNMATCHED"),
        ],
    )
    assert payment_match(
        spark, source, target, run_time=NOON + timedelta(days=1)
    ).isEmpty()
