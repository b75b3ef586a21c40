"""Incremental nightly ingestion of application and address file deliveries."""

from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendflow.clock import DEFAULT_RUN_TIME
from lendflow.customers.addresses import ADDRESS_INGESTION
from lendflow.loans.ingest import APPLICATION_INTAKE
from lendflow.session import run_concurrently
from lendflow.sources.delimited import list_feed_files
from lendflow.sources.intake import FILE_COUNTS, FeedIngestion, delivery_of_file
from lendflow.sources.warehouse import Place, Warehouse

_INTAKES = (APPLICATION_INTAKE, ADDRESS_INGESTION)


def daily_delivery_load(
    spark: SparkSession,
    source: Place,
    target: Place | None = None,
    *,
    delivery: str | date | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load new files from one delivery, or all deliveries in order, and summarize all loads to date.

    A delivery is a top-level directory in the two feeds. Reloading it ingests only new files and
    completes any interrupted load. The result has one row per delivery and staging table, where
    ``table_rows`` is the running total of rows inserted through that delivery.
    """
    warehouse = Warehouse(spark, source, target)

    def load_feed(ingestion: FeedIngestion) -> None:
        for name in (
            _list_pending_deliveries(warehouse, ingestion)
            if delivery is None
            else [str(delivery)]
        ):
            ingestion.load_new_files(warehouse, run_time, name)

    run_concurrently(spark, *(partial(load_feed, ingestion) for ingestion in _INTAKES))
    return _summarize_loads(warehouse)


def _list_pending_deliveries(
    warehouse: Warehouse, ingestion: FeedIngestion
) -> list[str]:
    """List deliveries with new files in order, then the latest one, whose load may be incomplete."""
    files = list_feed_files(warehouse.source, ingestion.feed)
    ingested_files = warehouse.read_or_empty(ingestion.ledger).selectExpr(
        "file_name", "true AS is_taken"
    )
    deliveries = (
        files.join(ingested_files, "file_name", "left")
        .groupBy(delivery_of_file())
        .agg(F.expr("any(is_taken IS NULL)"))
        .collect()
    )
    deliveries.sort()
    return [name for name, has_new_files in deliveries if has_new_files] + [
        name for name, _ in deliveries[-1:]
    ]


def _summarize_loads(warehouse: Warehouse) -> DataFrame:
    ledgers = (
        warehouse.read_or_empty(ingestion.ledger).withColumn(
            "loaded_table", F.lit(ingestion.table.name)
        )
        for ingestion in _INTAKES
    )
    is_target = F.col("loaded_table") == F.col("target_table")
    cumulative_window = Window.partitionBy("target_table").orderBy("delivery")
    return (
        reduce(DataFrame.union, ledgers)
        .withColumn(
            "target_table",
            F.explode(F.lit([ingestion.table.name for ingestion in _INTAKES])),
        )
        .groupBy(delivery_of_file().alias("delivery"), "target_table")
        .agg(
            F.count_distinct(F.when(is_target, F.col("file_name"))).alias("files"),
            *(
                F.sum(F.when(is_target, F.col(name)).otherwise(0)).alias(name)
                for name in FILE_COUNTS
            ),
        )
        .withColumn("table_rows", F.sum("rows_inserted").over(cumulative_window))
    )
