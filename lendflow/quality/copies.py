"""Copy operational tables and reconcile each copy using control totals."""

from collections.abc import Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from lendflow.operators.validation import OnError
from lendflow.session import run_concurrently
from lendflow.sources.catalog import (
    CUSTOMER_MASTER,
    INCOMING_PAYMENTS,
    LOAN_APPLICATION,
    LOAN_BALANCE,
    Table,
)
from lendflow.sources.connectors import FolderTable, Location, read_table
from lendflow.sources.storage import Folder
from lendflow.sources.warehouse import Place, Warehouse

# Maps each operational table to the amount column summed for its control total.
CONTROL_AMOUNTS = {
    CUSTOMER_MASTER: "annual_income",
    LOAN_APPLICATION: "requested_amount",
    LOAN_BALANCE: "outstanding_balance",
    INCOMING_PAYMENTS: "payment_amount",
}

_TOTALS_DDL = """table_name string, row_count bigint, distinct_keys bigint, null_values bigint,
    amount_total decimal(28,2)"""
_ADDITIVE_TOTALS = ["row_count", "null_values", "amount_total"]


class CopyMismatch(RuntimeError):
    """The change in a destination's control totals does not match the appended rows."""


def compute_control_totals(
    df: DataFrame, table: Table, amount_column: str
) -> DataFrame:
    """Return one row of control totals for reconciling a copy with its source."""
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in table.columns)
    amount_total_sql = f"coalesce(sum(CAST({amount_column} AS decimal(28,2))), 0)"
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        "count(*) AS row_count",
        f"count(DISTINCT {table.columns[0]}) AS distinct_keys",
        f"coalesce(sum({null_count_sql}), 0) AS null_values",
        f"CAST({amount_total_sql} AS decimal(28,2)) AS amount_total",
    )


def copy_table(
    spark: SparkSession,
    table: Table,
    amount_column: str,
    origin: Location,
    destination: Location,
    reject_location: Location | None = None,
) -> Row:
    """Append a table to ``destination``, then reconcile and return the destination's totals.

    Rows that violate the declared schema go to ``reject_location``, or fail the copy if it is unset.
    """

    def compute_additive_totals(df: DataFrame) -> Row:
        return (
            compute_control_totals(df, table, amount_column)
            .select(_ADDITIVE_TOTALS)
            .first()
        )

    df, rejected_df = read_table(
        spark, origin, table, "reject" if reject_location else "fail"
    )
    # Compute totals first, so an invalid row fails the copy before anything is written.
    subtotals = [compute_additive_totals(df)]
    if destination.exists(spark):
        subtotals.append(compute_additive_totals(destination.read(spark)))
    if reject_location:
        reject_location.append(rejected_df)
    destination.append(df)

    totals = compute_control_totals(
        destination.read(spark), table, amount_column
    ).first()
    for name in _ADDITIVE_TOTALS:
        if totals[name] != (expected := sum(subtotal[name] for subtotal in subtotals)):
            raise CopyMismatch(
                f"{name} of {table.name} is {totals[name]}, not {expected}"
            )
    return totals


def table_scan(
    spark: SparkSession,
    source: Place,
    target: Place | None = None,
    *,
    on_error: OnError = "fail",
    origins: Mapping[str, Location] | None = None,
    destinations: Mapping[str, Location] | None = None,
) -> DataFrame:
    """Copy the operational tables and return control totals computed from the written copies.

    Each table is read from its folder under ``source`` and written under ``<target>/copies``,
    unless ``origins`` or ``destinations`` specifies a catalog or database table for it.
    """
    warehouse = Warehouse(spark, source, target)
    copies_folder = warehouse.target / "copies"

    def run_copy(table: Table, amount_column: str) -> dict:
        def build_location(folder: Folder) -> FolderTable:
            return FolderTable((folder / table.file_name).path)

        origin = (origins or {}).get(table.name, build_location(warehouse.source))
        destination = (destinations or {}).get(
            table.name, build_location(copies_folder)
        )
        reject_location = (
            build_location(copies_folder / "rejects") if on_error == "reject" else None
        )
        return copy_table(
            spark, table, amount_column, origin, destination, reject_location
        ).asDict()

    totals = run_concurrently(
        spark, *(partial(run_copy, *entry) for entry in CONTROL_AMOUNTS.items())
    )
    return spark.createDataFrame(pa.Table.from_pylist(totals), _TOTALS_DDL)
