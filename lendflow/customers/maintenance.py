"""Bulk upserts, updates and deletes on the customer tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lendflow.clock import DEFAULT_RUN_TIME
from lendflow.customers.addresses import (
    ADDRESS_CORRECTIONS,
    parse_corrections,
    standardize_corrections,
)
from lendflow.functions.dates import timestamp_literal
from lendflow.functions.text import concat_non_null
from lendflow.operators.merge import delete_matching, update_from, upsert
from lendflow.sources.catalog import CUSTOMER_MASTER, CUSTOMER_UPDATES, DIM_CUSTOMER
from lendflow.sources.delimited import read_feed_lines, route_lines
from lendflow.sources.warehouse import Place, Warehouse


def upsert_customers(
    spark: SparkSession, source: Place, target: Place | None = None
) -> DataFrame:
    """Upsert the latest change-feed record per customer and return the updated customer master."""
    warehouse = Warehouse(spark, source, target)
    customers = upsert(
        warehouse.read(CUSTOMER_MASTER),
        warehouse.read(CUSTOMER_UPDATES),
        keys=["customer_id"],
        order_by=["last_updated", "update_id"],
    )
    return warehouse.replace(CUSTOMER_MASTER, customers)


def update_customer_addresses(
    spark: SparkSession,
    source: Place,
    target: Place | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Apply standardized address corrections to existing customers; return the customer master."""
    warehouse = Warehouse(spark, source, target)
    lines = read_feed_lines(warehouse.source, ADDRESS_CORRECTIONS)
    corrections, _ = route_lines(parse_corrections(lines))
    customers = update_from(
        warehouse.read(CUSTOMER_MASTER),
        standardize_corrections(corrections, run_time),
        keys=["customer_id"],
        assignments={
            "address_line1": "address_line1",
            "address_line2": "address_line2",
            "city": "city",
            "state_code": "state_code",
            "zip_code": concat_non_null("-", "zip5", "zip4"),
            "last_updated": timestamp_literal(run_time),
        },
    )
    return warehouse.replace(CUSTOMER_MASTER, customers)


def delete_closed_customers(
    spark: SparkSession, source: Place, target: Place | None = None
) -> DataFrame:
    """Delete all dimension versions of customers with closed accounts; return remaining rows."""
    warehouse = Warehouse(spark, source, target)
    closed_customers = warehouse.read(CUSTOMER_MASTER).filter(
        "account_status = 'CLOSED'"
    )
    remaining_versions = delete_matching(
        warehouse.read(DIM_CUSTOMER), closed_customers, keys=["customer_id"]
    )
    return warehouse.replace(DIM_CUSTOMER, remaining_versions)
