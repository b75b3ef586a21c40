"""Column profiling and referential integrity checks."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.functions.sketches import build_hll_sketch
from lendflow.quality.copies import CONTROL_AMOUNTS
from lendflow.sources import catalog
from lendflow.sources.warehouse import Place, Warehouse


class ForeignKey(NamedTuple):
    """A child table column that references the parent table column of the same name."""

    child: catalog.Table
    column: str
    parent: catalog.Table


FOREIGN_KEYS = (
    ForeignKey(catalog.DIM_CUSTOMER, "customer_id", catalog.CUSTOMER_MASTER),
    ForeignKey(catalog.LOAN_APPLICATION, "customer_id", catalog.CUSTOMER_MASTER),
    ForeignKey(catalog.LOAN_BALANCE, "customer_id", catalog.CUSTOMER_MASTER),
    ForeignKey(catalog.INCOMING_PAYMENTS, "customer_id", catalog.CUSTOMER_MASTER),
    ForeignKey(catalog.LOAN_RISK_SCORES, "application_id", catalog.LOAN_APPLICATION),
    ForeignKey(catalog.ADVERSE_ACTIONS, "application_id", catalog.LOAN_APPLICATION),
    ForeignKey(catalog.LOAN_BALANCE, "application_id", catalog.LOAN_APPLICATION),
    ForeignKey(catalog.INCOMING_PAYMENTS, "loan_id", catalog.LOAN_BALANCE),
)


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute null count, max string length and approximate cardinality per column in one pass."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if(`{name}` IS NULL) AS null_count"),
            F.max(F.length(name if dtype == "string" else F.lit(None))).alias(
                "max_length"
            ),
            F.hll_sketch_estimate(build_hll_sketch(name)).alias("approx_distinct"),
        )
        for name, dtype in df.dtypes
    ]
    profile_df = df.agg(F.array(*profiles).alias("profiles"))
    return profile_df.select(
        F.lit(table_name).alias("table_name"), F.inline("profiles")
    )


def column_profile(spark: SparkSession, source: Place) -> DataFrame:
    """Profile every column of the operational tables. Distinct counts have about 2% error."""
    warehouse = Warehouse(spark, source)
    profiles = (
        profile_columns(warehouse.read(table), table.name) for table in CONTROL_AMOUNTS
    )
    return reduce(DataFrame.unionByName, profiles)


def count_orphans(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Return one row of orphan counts. Both sides are reduced to one row per key before joining."""
    parent_keys = parent_df.select(join_key).distinct().withColumn("known", F.lit(True))
    is_orphan = f"{join_key} IS NOT NULL AND known IS NULL"
    return (
        child_df.groupBy(join_key)
        .count()
        .join(parent_keys, join_key, "left")
        .selectExpr(
            "coalesce(sum(count), 0) AS child_rows",
            f"coalesce(sum(count) FILTER (WHERE {join_key} IS NULL), 0) AS null_rows",
            f"coalesce(sum(count) FILTER (WHERE {is_orphan}), 0) AS orphan_rows",
            f"count_if({is_orphan}) AS orphan_keys",
        )
    )


def orphan_references(spark: SparkSession, source: Place) -> DataFrame:
    """Count the orphan rows for each foreign key that the jobs join on."""
    warehouse = Warehouse(spark, source)
    tables = {table for fk in FOREIGN_KEYS for table in (fk.child, fk.parent)}
    table_dfs = {table: warehouse.read(table) for table in tables}
    counts = (
        count_orphans(table_dfs[child], table_dfs[parent], column).selectExpr(
            f"'{child.name}' AS child_table",
            f"'{column}' AS child_column",
            f"'{parent.name}' AS parent_table",
            "*",
        )
        for child, column, parent in FOREIGN_KEYS
    )
    return reduce(DataFrame.unionByName, counts)
