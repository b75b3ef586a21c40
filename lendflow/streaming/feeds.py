"""Streaming ingestion of delimited feed files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lendflow.clock import DEFAULT_RUN_TIME
from lendflow.customers.addresses import ADDRESS_INGESTION, STG_ADDRESS_STANDARDIZED
from lendflow.loans.ingest import APPLICATION_INTAKE, STG_LOAN_APPLICATION
from lendflow.sources.warehouse import Place, Warehouse
from lendflow.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_feed_stream


def stream_application_ingest(
    spark: SparkSession,
    source: Place,
    target: Place | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stage or quarantine each incoming application line exactly once; return the staging table."""
    warehouse = Warehouse(spark, source, target)
    now = pace.clock(run_time)

    def ingest_applications(lines: DataFrame, load_id: str) -> None:
        APPLICATION_INTAKE.store(warehouse, lines, now(), load_id)

    run_feed_stream(
        warehouse,
        "application_ingest",
        APPLICATION_INTAKE.feed,
        ingest_applications,
        pace,
    )
    return warehouse.read_or_empty(STG_LOAN_APPLICATION).drop("ingested_at")


def stream_address_upsert(
    spark: SparkSession,
    source: Place,
    target: Place | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert incoming address corrections and return the standardized addresses.

    Files are ordered by name, not arrival time, so a late file never overwrites a newer correction.
    """
    warehouse = Warehouse(spark, source, target)
    now = pace.clock(run_time)

    def upsert_addresses(lines: DataFrame, load_id: str) -> None:
        ADDRESS_INGESTION.store(warehouse, lines, now(), load_id)

    run_feed_stream(
        warehouse, "address_upsert", ADDRESS_INGESTION.feed, upsert_addresses, pace
    )
    return warehouse.read_or_empty(STG_ADDRESS_STANDARDIZED).drop("standardized_at")
