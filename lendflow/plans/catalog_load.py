"""Warehouse load for catalog tables that other teams query by name."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.clock import DEFAULT_RUN_TIME, build_load_id
from lendflow.customers.extract import STG_CUSTOMER
from lendflow.functions.dates import timestamp_literal
from lendflow.loans.scoring import SCORING_REJECTS, STATUS_UPDATE_LOG
from lendflow.payments.matching import PAYMENT_RECONCILIATION, PAYMENT_SETTLEMENT
from lendflow.plans.nightly import JobParameters, build_nightly_steps
from lendflow.plans.steps import RunLog, run_steps
from lendflow.sources import catalog
from lendflow.sources.warehouse import Place, Warehouse

_JOBS = (
    "customer_extract",
    "customer_dimension_load",
    "loan_risk_scoring",
    "loan_status_update",
    "payment_match",
    "payment_settlement",
)

# Maps each table these jobs modify to the column recording when a row was last written.
LOAD_TIMESTAMP_COLUMNS = {
    STG_CUSTOMER: "etl_load_ts",
    catalog.DIM_CUSTOMER: "eff_start_date",
    catalog.LOAN_RISK_SCORES: "scored_at",
    catalog.LOAN_APPLICATION: "last_updated",
    PAYMENT_RECONCILIATION: "reconciled_at",
    PAYMENT_SETTLEMENT: "settled_at",
    catalog.INCOMING_PAYMENTS: "reconciled_date",
}

# Every table that the load reads or writes.
TABLES = (
    catalog.CUSTOMER_MASTER,
    catalog.LOAN_BALANCE,
    *LOAD_TIMESTAMP_COLUMNS,
    SCORING_REJECTS,
    STATUS_UPDATE_LOG,
)


def warehouse_load(
    spark: SparkSession,
    source: Place,
    target: Place | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    parameters: JobParameters | None = None,
) -> DataFrame:
    """Run the customer, loan and payment loads and return row counts per table.

    Counts cover all rows and those written by this run; duplicate payment rows count once.
    Pass ``NamedTables`` to load between catalog, database or directory-based tables. To resume an
    interrupted run, call again with the same ``target`` and ``run_time``.
    """
    warehouse = Warehouse(spark, source, target)
    steps = [
        s
        for s in build_nightly_steps(warehouse, run_time, parameters or {})
        if s.name in _JOBS
    ]
    run_steps(steps, RunLog(warehouse, build_load_id(run_time, "warehouse")))

    def summarize_table(table: catalog.Table) -> DataFrame:
        df = warehouse.read(table)
        timestamp_field = table.schema[LOAD_TIMESTAMP_COLUMNS[table]]
        is_current_run = F.col(timestamp_field.name) == timestamp_literal(
            run_time
        ).cast(timestamp_field.dataType)
        return (df.distinct() if table is catalog.INCOMING_PAYMENTS else df).select(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_if(is_current_run).alias("rows_stamped"),
        )

    return reduce(DataFrame.union, map(summarize_table, LOAD_TIMESTAMP_COLUMNS))
