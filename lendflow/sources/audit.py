"""Shared audit table for rejected and updated rows from any job."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.clock import build_load_id
from lendflow.functions.dates import timestamp_literal
from lendflow.sources.catalog import Table
from lendflow.sources.warehouse import Warehouse

AUDIT_LOG = Table(
    "audit_log",
    """label string NOT NULL, record_key string, detail string, payload string NOT NULL,
    logged_at timestamp_ntz NOT NULL""",
)

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def log_rows(
    warehouse: Warehouse,
    label: str,
    df: DataFrame,
    detail_column: str,
    run_time: datetime,
) -> DataFrame:
    """Append rows of any schema to the audit table as JSON, once per label and run.

    The first column is the record key. ``detail_column`` is also stored separately for filtering.
    """
    if "ssn" in map(str.lower, df.columns):
        raise ValueError("the audit table must not hold SSNs; drop or mask the column")
    entries = df.select(
        F.lit(label).alias("label"),
        F.col(df.columns[0]).alias("record_key"),
        F.col(detail_column).alias("detail"),
        F.to_json(F.struct("*"), _JSON_OPTIONS).alias("payload"),
        timestamp_literal(run_time).alias("logged_at"),
    )
    return warehouse.append(AUDIT_LOG, entries, build_load_id(run_time, label))
