"""Trace column lineage within a job, through mapper variables and data flows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.estate.expressions import MAPPER_COMPONENT, explode_expressions
from lendflow.estate.inventory import read_inventory
from lendflow.estate.listings import explode_components
from lendflow.operators.rows import with_column_no_pushdown

LINEAGE_SECTIONS = ("connections", "settings", "expressions")

# These connection types trigger a node and carry no data.
_TRIGGER_PATTERN = "_OK|_ERROR|RUN_IF|ITERATE"


def build_definition(name: Column, dependencies: Column) -> Column:
    """Build a struct of a name and its direct dependencies for :func:`traverse_dependencies`."""
    return F.struct(name.alias("defined"), dependencies.alias("uses"))


def traverse_dependencies(names: Column, definitions: Column) -> Column:
    """Return ``names`` and their transitive dependencies as one array per depth level.

    Definitions are local to a job file, so this breadth-first search runs within a row and needs
    no shuffle. Each level contains only unvisited names, so cycles are handled safely.
    """

    def expand_frontier(levels: Column, _: Column) -> Column:
        frontier = F.element_at(levels, -1)
        dependencies = F.filter(
            definitions, lambda d: F.array_contains(frontier, d.defined)
        ).uses
        unvisited = F.array_except(F.flatten(dependencies), F.flatten(levels))
        return F.when(
            F.size(frontier) > 0, F.array_append(levels, unvisited)
        ).otherwise(levels)

    return F.aggregate(
        definitions, F.array(names).cast("array<array<string>>"), expand_frontier
    )


def build_mapper_lineage(jobs: DataFrame) -> DataFrame:
    """Resolve each mapper output to its input columns, with the minimum number of variable hops."""
    variables = F.transform(
        F.expr("filter(expressions, e -> e.is_variable)"),
        lambda e: build_definition(
            F.concat(F.lit("Var."), e.column_name),
            _extract_qualified_references(e.expression),
        ),
    )
    inputs = F.expr("filter(connections, c -> c.target_node = unique_name).label")
    mappers = explode_components(jobs, ["path", "connections"]).filter(
        F.col("component_name") == MAPPER_COMPONENT
    )
    mappers = mappers.withColumns({"variables": variables, "inputs": inputs})

    levels = traverse_dependencies(
        _extract_qualified_references(F.col("expression")), F.col("variables")
    )
    output_cols = ["path", "node_no", "expression_no", "output_name", "column_name"]
    return (
        explode_expressions(mappers, ["path", "node_no", "variables", "inputs"])
        .filter("NOT is_variable")
        .select(*output_cols, "inputs", F.posexplode(levels).alias("hops", "names"))
        .withColumn("name", F.explode("names"))
        .withColumn("source_flow", F.substring_index("name", ".", 1))
        .filter("source_flow != 'Var' AND array_contains(inputs, source_flow)")
        .selectExpr(
            *output_cols,
            "source_flow",
            "split_part(name, '.', 2) AS source_column",
            "hops",
        )
    )


def trace_upstream_flows(jobs: DataFrame) -> DataFrame:
    """Return each upstream ``flow`` for every ``input`` flow of the node ``unique_name``.

    Components such as sorts and filters pass columns through unchanged, so flows are traced
    upstream through every non-mapper node. The result also includes the input flow itself.
    """
    job_flows = jobs.selectExpr(
        "path",
        f"filter(nodes, n -> n.component_name = '{MAPPER_COMPONENT}').unique_name AS mappers",
        f"filter(connections, c -> c.connector NOT RLIKE '{_TRIGGER_PATTERN}') AS flows",
    )
    flow_definitions = F.transform(
        F.expr("filter(flows, out -> NOT array_contains(mappers, out.source_node))"),
        lambda outgoing: build_definition(
            outgoing.label,
            F.filter(
                "flows", lambda flow: flow.target_node == outgoing.source_node
            ).label,
        ),
    )
    upstream_flows = F.flatten(
        traverse_dependencies(F.array("label"), F.col("continuations"))
    )
    return (
        with_column_no_pushdown(job_flows, "continuations", flow_definitions)
        .select("path", "continuations", F.inline("flows"))
        .select("path", "target_node", "label", F.explode(upstream_flows))
        .toDF("path", "unique_name", "input", "flow")
    )


def trace_column_lineage(spark: SparkSession, source: str) -> DataFrame:
    """Trace each mapper output column through the mapper's variables to its input columns."""
    return build_mapper_lineage(read_inventory(spark, source, *LINEAGE_SECTIONS))


def _extract_qualified_references(expression: Column) -> Column:
    """Extract distinct qualified references, including overlaps: "a.b.c" yields "a.b" and "b.c"."""
    return F.array_distinct(
        F.regexp_extract_all(expression, F.lit(r"(?<!\w)(?=(\w++\.\w++))"))
    )
