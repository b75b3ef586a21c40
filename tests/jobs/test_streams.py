"""Tests that streaming results are independent of arrival order, batch size and restarts."""

import random
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lendflow.loans.ingest import APPLICATION_QUARANTINE
from lendflow.payments.matching import read_bills_for_payments
from lendflow.sources.catalog import CUSTOMER_UPDATES
from lendflow.sources.warehouse import Warehouse
from lendflow.streaming import customers, estate, feeds, payments
from lendflow.streaming.runner import TriggerConfig
from tests.support import plain_estate
from tests.support.job_files import build_etl_job_file
from tests.support.records import NOON, update
from tests.support.stops import stop_before_writing
from tests.support.tables import (
    assert_matches_spec,
    assert_same_rows,
    create_df,
    read_records,
    write_table,
)


def write_shuffled_parts(
    source: str, table_name: str, input_dir: Path, parts: range
) -> str:
    """Randomly split a table into three parts and write the requested ones to ``input_dir``."""
    table = pq.read_table(f"{source}/{table_name}.parquet")
    permutation = random.Random(0).sample(range(len(table)), len(table))
    (input_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    for part in parts:
        pq.write_table(
            table.take(permutation[part::3]),
            input_dir / f"{table_name}.parquet" / f"{part}.parquet",
        )
    return str(input_dir)


def write_input_files(input_dir: Path, files: list[tuple[str, str]]) -> None:
    for name, text in files:
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_text(text)


@pytest.mark.parametrize(
    "job, table_name, stop_at, spec",
    [
        (
            customers.stream_customer_history,
            "customer_updates",
            "customer_history",
            None,
        ),
        (
            customers.stream_validation_monitor,
            "customer_updates",
            "customer_update_rejects",
            "hourly_validation",
        ),
        (payments.stream_payment_totals, "incoming_payments", "payment_totals", None),
        (
            payments.stream_payment_settlement,
            "incoming_payments",
            "payment_settlement",
            "settled_payments",
        ),
    ],
)
def test_table_streams_match_spec_after_restart(
    spark, source, tmp_path, target, job, table_name, stop_at, spec
):
    input_dir = write_shuffled_parts(source, table_name, tmp_path / "inbox", range(2))
    Path(input_dir, "loan_balance.parquet").symlink_to(f"{source}/loan_balance.parquet")
    with stop_before_writing(stop_at, after_writes=1):
        job(spark, input_dir, target, pace=TriggerConfig(files_per_batch=1))
    write_shuffled_parts(source, table_name, tmp_path / "inbox", range(2, 3))
    assert_matches_spec(job(spark, input_dir, target), source, spec or stop_at)
    if job is customers.stream_validation_monitor:
        warehouse = Warehouse(spark, input_dir, target)
        rejects = warehouse.read(customers.UPDATE_REJECTS).filter(
            "validation_errors LIKE 'INVALID%;'"
        )
        (rejected_count,) = (
            warehouse.read(customers.HOURLY_VALIDATION)
            .selectExpr("sum(rejected)")
            .first()
        )
        assert (
            rejects.count()
            == rejects.select("update_id").distinct().count()
            == rejected_count
        )
        assert list(Path(target).glob("stream_progress/*/state/**/*.changelog"))


def test_small_batch_rewrites_one_history_partition(
    spark, small_source, tmp_path, target
):
    input_dir = write_shuffled_parts(
        small_source, "customer_updates", tmp_path, range(3)
    )
    files_before = set(
        customers.stream_customer_history(spark, input_dir, target).inputFiles()
    )
    write_table(
        tmp_path / CUSTOMER_UPDATES.file_name, CUSTOMER_UPDATES, [update(1, "C1", NOON)]
    )
    files_after = set(
        customers.stream_customer_history(spark, input_dir, target).inputFiles()
    )
    assert len(files_after - files_before) == 1 < len(files_after)


def test_payment_batch_reads_only_bills_for_its_loans(spark, small_source):
    loan_id = read_records(small_source, "loan_balance")[0]["loan_id"]
    bills = read_bills_for_payments(
        Warehouse(spark, small_source), create_df(spark, "loan_id string", [[loan_id]])
    )
    assert {bill.loan_id for bill in bills.collect()} == {loan_id}


@pytest.mark.parametrize(
    "job, feed, stop_at, spec",
    [
        (
            feeds.stream_address_upsert,
            "address_corrections",
            "address_quarantine",
            "latest_addresses",
        ),
        (
            feeds.stream_application_ingest,
            "daily_applications",
            "stg_loan_application",
            "staged_application_lines",
        ),
    ],
)
def test_raw_file_streams_match_spec_after_restart(
    spark, source, tmp_path, target, job, feed, stop_at, spec
):
    lines = sorted(tuple(line.values()) for line in read_records(source, feed))
    files = [
        (name, "".join(f"{text}\n" for _, _, text in file_lines))
        for name, file_lines in groupby(lines, key=lambda line: line[0])
    ]
    write_input_files(tmp_path / feed, files[3:])
    with stop_before_writing(stop_at, after_writes=1):
        job(spark, str(tmp_path), target, pace=TriggerConfig(files_per_batch=3))
    write_input_files(tmp_path / feed, files[:3])
    assert_matches_spec(job(spark, str(tmp_path), target), source, spec)
    if job is feeds.stream_application_ingest:
        quarantine = Warehouse(spark, source, target).read(APPLICATION_QUARANTINE)
        assert_matches_spec(quarantine, source, "application_rejects")


def test_clock_advances_only_with_interval_trigger(monkeypatch):
    seconds = [100.0]
    monkeypatch.setattr("lendflow.streaming.runner.monotonic", lambda: seconds[-1])
    interval_clock = TriggerConfig(interval="1 minute").clock(NOON)
    catch_up_clock = TriggerConfig().clock(NOON)
    seconds.append(160.0)
    assert (interval_clock(), catch_up_clock()) == (NOON.replace(minute=1), NOON)


def test_dependency_graph_uses_latest_file_per_job(spark, source, tmp_path, target):
    input_dir = write_shuffled_parts(
        source, "job_documents", tmp_path / "inbox", range(3)
    )
    with stop_before_writing("current_job_dependencies", after_writes=1):
        estate.stream_job_dependencies(
            spark, input_dir, target, pace=TriggerConfig(files_per_batch=2)
        )
    edges = estate.stream_job_dependencies(spark, input_dir, target)

    documents = read_records(source, "job_documents")
    files = sorted(
        plain_estate.well_formed(documents), key=lambda file: (file.version, file.path)
    )
    latest_by_job = {file.job_id: file for file in files}
    assert_same_rows(edges, plain_estate.dependencies(latest_by_job.values()))
    job_paths = {
        document["path"] for document in documents if document["path"].endswith(".item")
    }
    malformed_paths = job_paths - {file.path for file in files}
    malformed_df = Warehouse(spark, input_dir, target).read(estate.MALFORMED_JOB_FILES)
    assert_same_rows(malformed_df, [(path,) for path in malformed_paths])


def test_newer_version_replaces_edges_and_stale_version_is_ignored(
    spark, tmp_path, target
):
    def ingest_job_files(*documents: dict):
        write_input_files(
            tmp_path / "jobs", [tuple(document.values()) for document in documents]
        )
        return estate.stream_job_dependencies(spark, str(tmp_path / "jobs"), target)

    reader_job = build_etl_job_file("d/r_0.2.item", ["A", "B"], [])
    initial_edges = ingest_job_files(
        build_etl_job_file("d/w_0.9.item", [], ["A"]), reader_job
    )
    assert_same_rows(initial_edges, [("d/w", "d/r", "A")])
    files_before = set(initial_edges.inputFiles())
    with_unrelated_jobs = ingest_job_files(
        build_etl_job_file("d/x_0.1.item", [], ["X"]),
        build_etl_job_file("d/y_0.1.item", ["X"], []),
    )
    assert files_before < set(with_unrelated_jobs.inputFiles())
    updated_edges = ingest_job_files(
        build_etl_job_file("d/w_0.10.item", [], ["B", "C"]),
        build_etl_job_file("d/r_0.1.item", ["C"], []),
        # Intentionally truncated: a malformed newer version must not replace a valid one.
        {"path": "d/w_0.11.item", "xml": "<r>"},
    )
    assert_same_rows(updated_edges, [("d/w", "d/r", "B"), ("d/x", "d/y", "X")])
