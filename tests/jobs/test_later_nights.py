"""Test incremental runs on files, updates and source rows that arrived after the previous run."""

from datetime import date, timedelta
from pathlib import Path

from lendflow.customers.addresses import ADDRESS_QUARANTINE, address_standardization
from lendflow.customers.dimension import scd2_history
from lendflow.loans import ingest
from lendflow.loans.scoring import STATUS_UPDATE_LOG, loan_status_update
from lendflow.plans.deliveries import daily_delivery_load
from lendflow.sources import catalog
from lendflow.sources.warehouse import Warehouse
from tests.support import records as make
from tests.support.records import NOON, TODAY
from tests.support.stops import stop_before_writing
from tests.support.tables import (
    assert_same_rows,
    write_table,
)

NEXT_NIGHT = NOON + timedelta(days=1)
APPLICATIONS = "stg_loan_application"
ADDRESSES = "stg_address_standardized"


def write_feed_file(source: Path, feed: str, relative_path: str, *lines: str) -> None:
    (source / feed / relative_path).parent.mkdir(parents=True, exist_ok=True)
    (source / feed / relative_path).write_text("\n".join(["header", *lines]))


def make_application_line(application_id: str) -> str:
    return f"{application_id},C1,AUTO,1000,12,5.0,,,50000,700,2024-01-15,SUBMITTED"


def test_incremental_run_loads_only_new_files(spark, tmp_path, target):
    def run_nightly_load(run_time):
        addresses_df = address_standardization(
            spark, str(tmp_path), target, run_time=run_time
        )
        staged_df = ingest.loan_application_ingest(
            spark, str(tmp_path), target, run_time=run_time
        )
        return addresses_df.select("city", "standardized_at"), staged_df.select(
            "application_id"
        )

    write_feed_file(
        tmp_path, "address_corrections", "2/a.csv", "C1,1 Road,,Town,TX,12345", "broken"
    )
    write_feed_file(
        tmp_path, "daily_applications", "2/a.csv", make_application_line("A1"), "broken"
    )
    run_nightly_load(NOON)
    write_feed_file(
        tmp_path, "daily_applications", "1/late.csv", make_application_line("A2")
    )
    write_feed_file(
        tmp_path, "daily_applications", "3/a.csv", make_application_line("A3")
    )
    addresses_df, staged_df = run_nightly_load(NEXT_NIGHT)
    assert_same_rows(addresses_df, [("TOWN", NOON)])
    assert_same_rows(staged_df, [("A2",), ("A3",)])
    assert ingest.application_rejects(spark, str(tmp_path), target).count() == 1
    warehouse = Warehouse(spark, str(tmp_path), target)
    tables = (
        ingest.STG_LOAN_APPLICATION,
        ingest.APPLICATION_QUARANTINE,
        ADDRESS_QUARANTINE,
    )
    assert [warehouse.read(table).count() for table in tables] == [3, 1, 1]


def test_delivery_load_skips_other_deliveries_and_resumes_after_failure(
    spark, tmp_path, target
):
    # Deliberately not gzip data, so that opening either file would fail the load.
    write_feed_file(tmp_path, "daily_applications", "monday-2/x.csv.gz")
    write_feed_file(tmp_path, "address_corrections", "monday-2/x.csv.gz")
    write_feed_file(
        tmp_path,
        "daily_applications",
        "monday/a.csv",
        make_application_line("A1"),
        "broken",
    )
    write_feed_file(
        tmp_path, "address_corrections", "monday/a.csv", "C1,,,,,", "C1,x,,,,"
    )
    with stop_before_writing(APPLICATIONS, "address_quarantine"):
        daily_delivery_load(spark, str(tmp_path), target, delivery="monday")
    write_feed_file(
        tmp_path, "address_corrections", "tuesday/a.csv", "C1,,,,,", "C2,,,,,", ",,,,,"
    )
    daily_delivery_load(
        spark, str(tmp_path), target, delivery="tuesday", run_time=NEXT_NIGHT
    )
    write_feed_file(
        tmp_path, "daily_applications", "monday/b.csv", make_application_line("A1")
    )
    summary_df = daily_delivery_load(spark, str(tmp_path), target, delivery="monday")
    assert_same_rows(
        summary_df,
        [
            ("monday", APPLICATIONS, 2, 1, 2, 0, 2),
            ("tuesday", APPLICATIONS, 0, 0, 0, 0, 2),
            ("monday", ADDRESSES, 1, 0, 1, 0, 1),
            ("tuesday", ADDRESSES, 1, 1, 1, 1, 2),
        ],
    )
    assert (
        Warehouse(spark, str(tmp_path), target)
        .read(ingest.STG_LOAN_APPLICATION)
        .count()
        == 2
    )


def test_same_day_update_overwrites_scd2_version_and_keeps_surrogate_key(
    spark, tmp_path, target
):
    updates = []
    for update_id, hour in enumerate((9, 18)):
        updates.append(
            make.update(update_id, "C1", NOON.replace(hour=hour), credit_score=hour)
        )
        source = write_table(tmp_path, catalog.CUSTOMER_UPDATES, updates)
        dimension_df = scd2_history(spark, source, target)
    versions_df = dimension_df.select(
        "dim_customer_sk", "credit_score", "eff_start_date", "is_current"
    )
    assert_same_rows(versions_df, [(1, 18, TODAY, 1)])


def test_status_update_writes_full_snapshot_and_prefers_newer_source_rows(
    spark, tmp_path, target
):
    write_table(
        tmp_path,
        catalog.LOAN_RISK_SCORES,
        [make.score(app_id, NOON) for app_id in "ab"],
    )
    applications = {app_id: make.application(app_id, "C1") for app_id in "abc"}
    source = write_table(tmp_path, catalog.LOAN_APPLICATION, applications.values())
    loan_status_update(spark, source, target)
    warehouse = Warehouse(spark, source, target)
    (snapshot,) = warehouse.live_folders(catalog.LOAN_APPLICATION)
    statuses = [("a", "AUTO_DECLINE"), ("b", "AUTO_DECLINE"), ("c", "PENDING_REVIEW")]
    assert_same_rows(
        spark.read.parquet(snapshot.path).select("application_id", "status"), statuses
    )
    assert all(
        snapshot.path in path
        for path in warehouse.read(catalog.LOAN_APPLICATION).inputFiles()
    )
    expected_log = [(app_id, "X1", "AUTO_DECLINE", 10, NOON) for app_id in "ab"]
    assert_same_rows(warehouse.read(STATUS_UPDATE_LOG), expected_log)

    applications["a"] |= {"status": "WITHDRAWN", "last_updated": NEXT_NIGHT}
    applications["d"] = make.application("d", "C1", application_date=date(2024, 1, 16))
    write_table(tmp_path, catalog.LOAN_APPLICATION, applications.values())
    updated_df = loan_status_update(
        spark, source, target, run_time=NOON + timedelta(days=5)
    )
    expected = [("a", "WITHDRAWN"), *statuses[1:], ("d", "PENDING_REVIEW")]
    assert_same_rows(updated_df.select("application_id", "status"), expected)
