"""Standardize address corrections received from branches and partners."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.clock import DEFAULT_RUN_TIME
from lendflow.functions.dates import timestamp_literal
from lendflow.functions.text import clean_upper, replace_words
from lendflow.operators.rows import latest_per_key
from lendflow.sources.catalog import Table, hash_bucket
from lendflow.sources.delimited import (
    QUARANTINE_DDL,
    Feed,
    read_feed_lines,
    parse_lines,
    route_lines,
)
from lendflow.sources.files import LINE_KEY
from lendflow.sources.intake import FeedIngestion
from lendflow.sources.warehouse import Place, Warehouse

ADDRESS_CORRECTIONS = Feed(
    Table(
        "address_corrections",
        """customer_id string NOT NULL, address_line1 string, address_line2 string, city string,
        state_code string, zip_code string""",
    )
)

ADDRESS_QUARANTINE = Table("address_quarantine", QUARANTINE_DDL)

# file_name and line_no identify the source line of each customer's address.
STG_ADDRESS_STANDARDIZED = Table(
    "stg_address_standardized",
    """customer_id string NOT NULL, address_line1 string, address_line2 string, city string,
    state_code string, zip5 string, zip4 string, file_name string NOT NULL,
    line_no bigint NOT NULL, standardized_at timestamp_ntz NOT NULL""",
    key=("customer_id",),
    newest_by=("file_name", "line_no"),
    partition_by=hash_bucket("customer_id"),
)

# Postal abbreviations, applied to whole words of the first address line.
STREET_ABBREVIATIONS = {
    "STREET": "ST",
    "AVENUE": "AVE",
    "BOULEVARD": "BLVD",
    "DRIVE": "DR",
    "APARTMENT": "APT",
    "SUITE": "STE",
}


def parse_corrections(lines: DataFrame) -> DataFrame:
    """Parse each line into an address correction or a reject reason."""
    return parse_lines(lines, ADDRESS_CORRECTIONS)


def standardize_corrections(corrections: DataFrame, run_time: datetime) -> DataFrame:
    """Standardize the latest correction per customer, using the whole record including nulls."""
    has_zip4 = "contains(zip_code, '-') AND length(zip_code) >= 10"
    return latest_per_key(corrections, ["customer_id"], LINE_KEY).select(
        "customer_id",
        replace_words(clean_upper("address_line1"), STREET_ABBREVIATIONS).alias(
            "address_line1"
        ),
        *(
            clean_upper(name).alias(name)
            for name in ("address_line2", "city", "state_code")
        ),
        F.expr("left(zip_code, 5) AS zip5"),
        F.expr(f"if({has_zip4}, substr(zip_code, 7), NULL) AS zip4"),
        *LINE_KEY,
        timestamp_literal(run_time).alias("standardized_at"),
    )


ADDRESS_INGESTION = FeedIngestion(
    ADDRESS_CORRECTIONS,
    parse_corrections,
    standardize_corrections,
    STG_ADDRESS_STANDARDIZED,
    ADDRESS_QUARANTINE,
)


def address_standardization(
    spark: SparkSession,
    source: Place,
    target: Place | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert corrections from new files into ``stg_address_standardized`` and return its addresses.

    A record never overwrites one from a later file, even if the files arrive out of order.
    """
    warehouse = Warehouse(spark, source, target)
    ADDRESS_INGESTION.load_new_files(warehouse, run_time)
    return warehouse.read_or_empty(STG_ADDRESS_STANDARDIZED).drop(*LINE_KEY)


def find_address_rejects(spark: SparkSession, source: Place) -> DataFrame:
    """Return the correction lines that fail schema validation, without writing output."""
    lines = read_feed_lines(Warehouse(spark, source).source, ADDRESS_CORRECTIONS)
    return route_lines(parse_corrections(lines))[1]
