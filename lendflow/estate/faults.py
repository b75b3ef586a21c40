"""Detect structural faults in job definitions that would block conversion."""

from pyspark.sql import DataFrame, SparkSession

from lendflow.estate.inventory import read_inventory

_NODE_NAMES_EXPR = "nodes.unique_name"
_CONNECTION_ENDPOINTS_EXPR = "concat(connections.source_node, connections.target_node)"
_REFERENCED_VARIABLES_EXPR = r"""flatten(transform(n.expressions, e ->
    regexp_extract_all(e.expression, r'(?<!\w)Var\.(\w+)')))"""
_DEFINED_VARIABLES_EXPR = "filter(n.expressions, e -> e.is_variable).column_name"

# Maps each fault type to a SQL expression that returns the offending names in a job file.
_FAULT_CHECKS = {
    "REPEATED_NODE_NAME": f"filter({_NODE_NAMES_EXPR}, (name, no) -> array_position({_NODE_NAMES_EXPR}, name) <= no)",
    "UNKNOWN_NODE": f"array_except({_CONNECTION_ENDPOINTS_EXPR}, {_NODE_NAMES_EXPR})",
    "UNCONNECTED_NODE": f"if(size(nodes) > 1, array_except({_NODE_NAMES_EXPR}, {_CONNECTION_ENDPOINTS_EXPR}), NULL)",
    "UNKNOWN_VARIABLE": f"""flatten(transform(nodes, n ->
        array_except({_REFERENCED_VARIABLES_EXPR}, {_DEFINED_VARIABLES_EXPR})))""",
}


def find_job_faults(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate node names, unknown or unconnected nodes, and undefined variables."""
    map_entries = ", ".join(
        f"'{fault}', {check_expr}" for fault, check_expr in _FAULT_CHECKS.items()
    )
    return (
        read_inventory(spark, source, "connections", "settings", "expressions")
        .selectExpr("path", f"explode(map({map_entries})) AS (fault, subjects)")
        .selectExpr("path", "fault", "explode(array_distinct(subjects)) AS subject")
    )
