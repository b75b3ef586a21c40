"""Tests for job outputs and their idempotency across reruns and restarts after a failure."""

import json
from bisect import insort
from datetime import date, timedelta
from pathlib import Path

import pytest

from lendflow.customers import addresses, dimension, validation
from lendflow.loans import scoring
from lendflow.payments import matching, settlement
from lendflow.plans.loan_cycle import loan_decision_cycle
from lendflow.plans.nightly import nightly_batch_run
from lendflow.plans.payment_day import close_payment_day
from lendflow.regulatory.disclosure import cfpb_extract
from lendflow.sources import catalog
from lendflow.sources.warehouse import Warehouse
from lendflow.streaming.payments import stream_payment_settlement
from tests.support import records as make
from tests.support.records import NOON, TODAY
from tests.support.stops import stop_before_writing
from tests.support.tables import (
    assert_matches_spec,
    assert_same_rows,
    read_report_records,
    collect_rows,
    write_table,
)

LATER = NOON + timedelta(hours=1)


@pytest.fixture
def warehouse(spark, small_source, target) -> Warehouse:
    return Warehouse(spark, small_source, target)


@pytest.fixture
def payment_source(spark, tmp_path) -> str:
    yesterday = TODAY - timedelta(days=1)
    payments = [
        *[make.payment("paid", "L1", 100.01)] * 2,
        make.payment("large", "L2", 5000.01),
        make.payment("half", "L1", 50.0),
        make.payment("stray", 'L"9', 1234.5),
        make.payment("old", "L1", 100.0, yesterday),
    ]
    bills = [make.bill("L1", 100.0, yesterday), make.bill("L2", 5000.0)]
    write_table(tmp_path, catalog.LOAN_BALANCE, bills)
    return write_table(tmp_path, catalog.INCOMING_PAYMENTS, payments)


def test_validation_writes_each_result_once_to_one_output(
    spark, small_source, target, warehouse
):
    for _ in range(2):
        results = validation.customer_validation(spark, small_source, target)
    valid_df = warehouse.read(validation.CUSTOMER_VALIDATION_RESULTS)
    assert_same_rows(
        valid_df, results.filter("validation_status = 'PASS'").drop("validation_errors")
    )
    assert_matches_spec(
        warehouse.read(validation.CUSTOMER_REJECTS), small_source, "customer_rejects"
    )


def test_interrupted_dimension_load_preserves_previous_state(
    spark, small_source, target, warehouse
):
    rows_before = collect_rows(warehouse.read(catalog.DIM_CUSTOMER))
    with stop_before_writing("dim_customer"):
        dimension.customer_dimension_load(spark, small_source, target)
    assert_same_rows(warehouse.read(catalog.DIM_CUSTOMER), rows_before)
    for run_time in (NOON, LATER):
        dimension_df = dimension.customer_dimension_load(
            spark, small_source, target, run_time=run_time
        )
        assert_matches_spec(dimension_df, small_source, "customer_dimension_load")


def test_surrogate_keys_start_at_one_and_null_safe_comparison_is_opt_in(
    spark, tmp_path, target
):
    def load_dimension(day: int, null_safe: bool, **changes) -> list[tuple]:
        source = write_table(
            tmp_path, catalog.CUSTOMER_MASTER, [make.customer("C1", **changes)]
        )
        dimension_df = dimension.customer_dimension_load(
            spark,
            source,
            target,
            effective_date=date(2024, 2, day),
            null_safe=null_safe,
        )
        return sorted(
            collect_rows(
                dimension_df.select("dim_customer_sk", "eff_end_date", "is_current")
            )
        )

    assert load_dimension(1, False) == [(1, None, 1)]
    assert load_dimension(2, False, email="a@example.test") == [(1, None, 1)]
    assert load_dimension(3, True, email="a@example.test") == [
        (1, date(2024, 2, 3), 0),
        (2, None, 1),
    ]


def test_incremental_scd2_load_matches_full_load(spark, small_source, target):
    for cutoff_date in (date(2024, 1, 17), None, None):
        history = dimension.scd2_history(
            spark, small_source, target, through=cutoff_date
        )
    assert_matches_spec(history, small_source, "scd2_history")


def test_dimension_repair_is_idempotent(spark, source, target):
    assert (
        not dimension.repair_customer_dimension(spark, source, target)
        .filter("repaired")
        .isEmpty()
    )
    assert (
        dimension.repair_customer_dimension(spark, source, target)
        .filter("repaired")
        .isEmpty()
    )


def test_address_standardization_is_idempotent(spark, source, target):
    for _ in range(2):
        standardized = addresses.address_standardization(spark, source, target)
    assert_matches_spec(standardized, source, "address_standardization")
    quarantine = Warehouse(spark, source, target).read(addresses.ADDRESS_QUARANTINE)
    assert_same_rows(
        quarantine.filter("file_name LIKE '%/zz/%'").select("line_no", "reason"),
        [(6, "MALFORMED"), (7, "MALFORMED"), (8, "MALFORMED"), (9, "MISSING_VALUE")],
    )


def test_scoring_upserts_scores_and_quarantines_unscorable_applications(
    spark, source, target
):
    for _ in range(2):
        scores = scoring.loan_risk_scoring(spark, source, target)
    assert_same_rows(
        scores.filter("customer_id = 'X1'").select(
            "dti_ratio", "risk_score", "decision_factors"
        ),
        [
            (0.4107, 75, "credit=75;employment=75;dti=75;model=v3.2"),
            (999.0, 50, "credit=75;employment=50;dti=25;model=v3.2"),
        ],
    )
    store = Warehouse(spark, source, target)
    assert_matches_spec(store.read(catalog.LOAN_RISK_SCORES), source, "upserted_scores")
    rejects = store.read(scoring.SCORING_REJECTS).filter("application_id LIKE 'Y%'")
    assert_same_rows(rejects, [("Y3", "MISSING_RATE;", NOON)])


def test_restart_completes_write_back_without_duplicate_settlements(
    spark, payment_source, target
):
    store = Warehouse(spark, payment_source, target)
    with stop_before_writing("incoming_payments"):
        close_payment_day(spark, payment_source, target)
    for run_time in (LATER, NOON):
        close_payment_day(spark, payment_source, target, run_time=run_time)
    unsettled = [
        (payment_id, "N", None, None, 0) for payment_id in ("half", "stray", "old")
    ]
    settled = [("paid", "Y", NOON, "AUTO", 1), ("large", "Y", NOON, "MANUAL_REVIEW", 1)]
    assert_same_rows(settlement.read_settlement_states(store), unsettled + settled)
    assert store.read(catalog.INCOMING_PAYMENTS).count() == 6
    assert store.read(matching.PAYMENT_RECONCILIATION).count() == 4

    report = matching.payment_discrepancy(spark, payment_source, target)
    assert_same_rows(
        report,
        [
            (
                "half",
                "L1",
                "X1",
                "$50.00",
                "$100.00",
                "$50.00",
                "UNDERPAYMENT",
                "2024-01-15",
            ),
            ("stray", 'L"9', "X1", "$1,234.50", None, None, "UNMATCHED", "2024-01-15"),
        ],
    )
    csv_rows = read_report_records(
        Path(target, "reports", "discrepancy_report_2024-01-15.csv")
    )
    assert_same_rows([row.values() for row in csv_rows], report.fillna(""))
    two_days_later = NOON + timedelta(days=2)
    later_report = matching.payment_discrepancy(
        spark, payment_source, target, run_time=two_days_later
    )
    assert later_report.isEmpty()


def test_held_payment_is_not_settled(spark, payment_source, target):
    store = Warehouse(spark, payment_source, target)
    table = matching.PAYMENT_RECONCILIATION
    matching.payment_match(spark, payment_source, target)
    hold_expr = "if(payment_id = 'large', 'HELD', NULL) AS settlement_status"
    store.replace(
        table, store.read(table).selectExpr("* EXCEPT (settlement_status)", hold_expr)
    )
    settled = settlement.settle_payments(
        spark, payment_source, target, auto_limit=100.0
    )
    assert_same_rows(settled, [("paid", "L1", 100.01, "MANUAL_REVIEW", NOON)])


def test_backfill_rerun_overwrites_only_requested_date(spark, payment_source, target):
    matching.payment_match_backfill(spark, payment_source, target)
    matching.payment_match_backfill(
        spark,
        payment_source,
        target,
        payment_date=TODAY,
        tolerance=50.0,
        run_time=LATER,
    )
    reconciliation = Warehouse(spark, payment_source, target).read(
        matching.PAYMENT_RECONCILIATION
    )
    assert_same_rows(
        reconciliation.groupBy("match_status", "reconciled_at").count(),
        [("MATCHED", NOON, 1), ("MATCHED", LATER, 3), ("UNMATCHED", LATER, 1)],
    )


def test_backfill_preserves_holds_and_settled_matches(spark, payment_source, target):
    store = Warehouse(spark, payment_source, target)
    table = matching.PAYMENT_RECONCILIATION
    matching.payment_match(spark, payment_source, target)
    hold_expr = "if(payment_id = 'large', 'HELD', NULL) AS settlement_status"
    store.replace(
        table, store.read(table).selectExpr("* EXCEPT (settlement_status)", hold_expr)
    )
    settlement.settle_payments(spark, payment_source, target)
    backlog = matching.payment_match_backfill(
        spark, payment_source, target, run_time=LATER
    )
    assert {row.payment_id for row in backlog.collect()} == {
        "large",
        "half",
        "stray",
        "old",
    }
    matched = store.read(table).filter("match_status = 'MATCHED'")
    assert_same_rows(
        matched.select("payment_id", "reconciled_at", "settlement_status"),
        [("paid", NOON, None), ("large", LATER, "HELD"), ("old", LATER, None)],
    )
    settled = settlement.settle_payments(spark, payment_source, target, run_time=LATER)
    assert_same_rows(settled.select("payment_id"), [("old",)])


@pytest.mark.parametrize("stream_stops", [True, False])
def test_payments_settle_exactly_once_across_stream_and_batch(
    spark, payment_source, target, stream_stops
):
    with stop_before_writing("payment_settlement"):
        interrupted_job = (
            stream_payment_settlement if stream_stops else close_payment_day
        )
        interrupted_job(spark, payment_source, target)
    if stream_stops:
        close_payment_day(spark, payment_source, target)
    result = stream_payment_settlement(spark, payment_source, target)
    expected_types = {
        "paid": "AUTO",
        "old": "AUTO",
        "large": "MANUAL_REVIEW",
        "half": None,
        "stray": None,
    }
    assert_same_rows(
        result.select("payment_id", "settlement_type"), expected_types.items()
    )


def test_discrepancy_report_window_begins_at_start_of_previous_day(
    spark, payment_source, target
):
    midnight = NOON.replace(hour=0)
    before_midnight = midnight - timedelta(microseconds=1)
    for run_time in (before_midnight, midnight):
        matching.payment_match(
            spark, payment_source, target, run_time=run_time, tolerance=-1.0
        )
    next_day = NOON + timedelta(days=1)
    report = matching.payment_discrepancy(
        spark, payment_source, target, run_time=next_day
    )
    assert {row.payment_id for row in report.collect()} == {
        "paid",
        "large",
        "half",
        "stray",
    }


def test_disclosure_file_matches_returned_rows(spark, small_source, target):
    result = cfpb_extract(spark, small_source, target)
    csv_rows = read_report_records(
        Path(target, "reports", "cfpb_hmda_2024-03-31.csv"), "|"
    )
    assert list(csv_rows[0]) == result.columns
    assert_same_rows([row.values() for row in csv_rows], result.fillna(""))


def test_loan_cycle_recovers_from_failure_at_each_stage(spark, small_source, target):
    stage_tables = [
        "application_quarantine",
        "loan_application",
        "scoring_rejects",
        "status_update_log",
    ]
    for table_name in stage_tables:
        with stop_before_writing(table_name):
            loan_decision_cycle(spark, small_source, target)
    result = loan_decision_cycle(spark, small_source, target)
    assert_matches_spec(result, small_source, "loan_decision_cycle")


def read_logged_statuses(target: str) -> dict[str, list[str]]:
    statuses = {}
    for path in Path(target).glob("run_log/*/*.json"):
        event = json.loads(path.read_text())
        insort(statuses.setdefault(event["job_name"], []), event["status"])
    return statuses


def test_next_nightly_run_processes_only_new_applications(spark, tmp_path, target):
    write_table(tmp_path, catalog.CUSTOMER_MASTER, [make.customer("C1")])
    applications = []
    run_times = [NOON, NOON + timedelta(days=3)]
    for application_id, run_time in zip(("first", "second"), run_times):
        applications.append(make.application(application_id, "C1"))
        source = write_table(tmp_path, catalog.LOAN_APPLICATION, applications)
        run_summary = nightly_batch_run(
            spark, source, target, run_time=run_time, only="loan_status_update"
        )
        assert_same_rows(run_summary.select("rows_out"), [(1,), (1,)])
    decisions = Warehouse(spark, source, target).read(catalog.LOAN_APPLICATION)
    expected = [("AUTO_APPROVE", run_time) for run_time in run_times]
    assert_same_rows(decisions.select("status", "last_updated"), expected)


def test_nightly_batch_runs_selected_job_with_parameters(spark, payment_source, target):
    parameters = {"payment_match": {"tolerance": 50.0}}
    run_summary = nightly_batch_run(
        spark, payment_source, target, only="payment_settlement", parameters=parameters
    )
    assert_same_rows(
        run_summary,
        [("payment_match", "SUCCESS", 4), ("payment_settlement", "SUCCESS", 3)],
    )
    with pytest.raises(ValueError, match="typo"):
        nightly_batch_run(spark, payment_source, target, only="typo")
