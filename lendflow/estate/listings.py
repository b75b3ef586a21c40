"""Flatten job files into listings of components, columns, connections and declarations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.estate.inventory import read_inventory
from lendflow.operators.ordering import assign_keys
from lendflow.operators.rows import explode_with_position


def explode_components(
    jobs: DataFrame, keep_cols: Sequence[str] = ("path",)
) -> DataFrame:
    """Return one row per node with the job's ``keep_cols``, ``node_no`` and the node's fields."""
    return explode_with_position(jobs, keep_cols, "nodes", "node_no")


def list_job_components(spark: SparkSession, source: str) -> DataFrame:
    """List every component of every job file with its main settings."""
    return explode_components(read_inventory(spark, source, "settings"))


def list_job_columns(spark: SparkSession, source: str) -> DataFrame:
    """List every column that the job files declare, as a data dictionary."""
    nodes = explode_components(read_inventory(spark, source, "schemas", "columns"))
    schemas = explode_with_position(nodes, ["path", "node_no"], "schemas", "schema_no")
    key_cols = ["path", "node_no", "schema_no"]
    keep_cols = [*key_cols, "connector", "schema_name"]
    columns = explode_with_position(schemas, keep_cols, "columns", "column_no")
    return columns.selectExpr(
        *key_cols, "column_no", f"* EXCEPT ({', '.join(key_cols)}, column_no)"
    )


def list_job_connections(spark: SparkSession, source: str) -> DataFrame:
    """List the flows and triggers between the components of every job file."""
    jobs = read_inventory(spark, source, "connections")
    return explode_with_position(jobs, ["path"], "connections", "connection_no")


def list_job_parameters(spark: SparkSession, source: str) -> DataFrame:
    """List every job file's context parameters per environment, with passwords redacted."""
    jobs = read_inventory(spark, source, "contexts")
    contexts = explode_with_position(jobs, ["path"], "contexts", "context_no")
    keep_cols = ["path", "context_no", "context_name"]
    key_cols = ["path", "context_no", "parameter_no"]
    parameters = explode_with_position(
        contexts, keep_cols, "parameters", "parameter_no"
    )
    return parameters.selectExpr(*key_cols, f"* EXCEPT ({', '.join(key_cols)})")


def list_job_routines(spark: SparkSession, source: str) -> DataFrame:
    """List every routine that each job file declares, including built-ins and duplicates."""
    return (
        read_inventory(spark, source, "routines")
        .selectExpr("path", "posexplode(routines) AS (place, routine_name)")
        .selectExpr("path", "place + 1 AS routine_no", "routine_name")
    )


def count_components(jobs: DataFrame) -> DataFrame:
    """Count nodes by component type."""
    return (
        explode_components(jobs)
        .groupBy("component_name")
        .agg(F.count("*").alias("node_count"))
    )


def component_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Count the estate's components by type and rank them by descending count."""
    counts = count_components(read_inventory(spark, source))
    ranked = assign_keys(counts, "position", [F.desc("node_count"), "component_name"])
    return ranked.selectExpr(
        "component_name", "node_count", "int(position) AS position"
    )
