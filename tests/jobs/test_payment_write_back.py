"""Test that marking settled payments as reconciled prunes its scan and still finds all duplicates."""

from datetime import timedelta

import pytest

from lendflow.payments.matching import PAYMENT_SETTLEMENT
from lendflow.payments.settlement import mark_reconciled
from lendflow.sources.catalog import INCOMING_PAYMENTS
from lendflow.sources.warehouse import Warehouse
from tests.support import records as make
from tests.support.records import NOON, TODAY
from tests.support.tables import assert_same_rows, create_df, write_table
from tests.support.writes import planned_scans

pytestmark = pytest.mark.usefixtures("large_data_plans")

YESTERDAY = TODAY - timedelta(days=1)
EARLIER = NOON - timedelta(days=1)


def make_warehouse_with_settlement(
    spark, source_dir, target: str, payments: list[dict]
) -> Warehouse:
    warehouse = Warehouse(
        spark, write_table(source_dir, INCOMING_PAYMENTS, payments), target
    )
    settlement = ("settled", "L1", TODAY, 100.0, "AUTO", NOON)
    warehouse.append(
        PAYMENT_SETTLEMENT,
        create_df(spark, PAYMENT_SETTLEMENT.ddl, [settlement]),
        "day",
    )
    return warehouse


def test_join_scan_pushes_down_affected_payment_dates(spark, tmp_path, target):
    payments = [
        make.payment("settled", "L1", 100.0),
        make.payment("open", "L1", 9.0, YESTERDAY),
    ]
    warehouse = make_warehouse_with_settlement(spark, tmp_path, target, payments)
    with planned_scans(spark) as scans:
        mark_reconciled(warehouse, None, NOON)
    pushed_filters = [
        scan.partition("PushedFilters")[2]
        for scan in scans
        if "incoming_payments" in scan
    ]
    assert [
        f"EqualTo(payment_date,{TODAY})" in filters for filters in pushed_filters
    ] == [False, True]


@pytest.mark.parametrize("day", [None, TODAY])
def test_duplicates_with_other_or_null_dates_are_marked_unless_filtered_by_day(
    spark, tmp_path, target, day
):
    payments = [
        *[make.payment("settled", "L1", 100.0)] * 2,
        make.payment("settled", "L1", 100.0, reconciled=None),
        make.payment("settled", "L1", 100.0, reconciled="Y", reconciled_date=EARLIER),
        *(
            make.payment("settled", "L1", 100.0, other_date)
            for other_date in (YESTERDAY, None)
        ),
        make.payment("open", "L1", 9.0, None),
        make.payment(None, None, None),
    ]
    warehouse = make_warehouse_with_settlement(spark, tmp_path, target, payments)
    for _ in range(2):
        mark_reconciled(warehouse, day, NOON)
    other_date_status = ("N", None) if day else ("Y", NOON)
    payments_df = warehouse.read(INCOMING_PAYMENTS)
    assert_same_rows(
        payments_df.select(
            "payment_id", "payment_date", "reconciled", "reconciled_date"
        ),
        [
            *[("settled", TODAY, "Y", NOON)] * 3,
            ("settled", TODAY, "Y", EARLIER),
            *(
                ("settled", other_date, *other_date_status)
                for other_date in (YESTERDAY, None)
            ),
            ("open", None, "N", None),
            (None, TODAY, "N", None),
        ],
    )
    assert len(warehouse.loads(INCOMING_PAYMENTS)) == 1


def test_nothing_is_written_without_payments(spark, tmp_path, target):
    warehouse = make_warehouse_with_settlement(spark, tmp_path, target, [])
    mark_reconciled(warehouse, None, NOON)
    assert not warehouse.loads(INCOMING_PAYMENTS)
