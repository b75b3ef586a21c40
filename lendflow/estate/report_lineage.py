"""Cross-job column lineage from the estate's terminal datasets back to its sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.estate.access import extract_table_accesses, normalize_table_name
from lendflow.estate.inventory import read_inventory
from lendflow.estate.lineage import (
    LINEAGE_SECTIONS,
    build_definition,
    trace_upstream_flows,
    traverse_dependencies,
    build_mapper_lineage,
)
from lendflow.estate.listings import explode_components
from lendflow.estate.select_lists import (
    extract_column_references,
    normalize_query,
    extract_select_items,
    resolve_column_table,
)
from lendflow.operators.graph import shortest_distances
from lendflow.operators.lookups import lookup
from lendflow.operators.merge import delete_matching
from lendflow.operators.rows import with_column_no_pushdown
from lendflow.operators.skew import limit_broadcast_size, salted_join
from lendflow.session import run_concurrently
from lendflow.sources.storage import materialize

# Identifies a flow column within a job file. Table and file columns use a (dataset, column) struct.
_FLOW_COLUMN_KEY = ["path", "flow", "name"]
# Placeholder for a source column that cannot be resolved.
_UNKNOWN_COLUMN_EXPR = "named_struct('dataset', string(NULL), 'column', string(NULL))"


def build_report_lineage(jobs: DataFrame) -> DataFrame:
    """Map each report column to its source columns, across any number of jobs.

    A ``report`` is a table or file that jobs write but never read. A trace ends at a ``source``
    column that no job writes. ``is_external`` is false if jobs write other columns of that source,
    which indicates a lineage gap. ``jobs_crossed`` is the number of jobs on the shortest path.

    If the SQL is too complex to resolve a column's origin, the trace ends in a row with a null
    source and ``is_resolved`` false. The same applies to any trace through a table written by a SQL
    statement; if that table is itself a report, the report column is also null.
    """
    # Paths and column names compress so well that on-disk size underestimates broadcast size.
    with limit_broadcast_size(jobs.sparkSession):
        return materialize(_build_lineage_traces(jobs))


def trace_estate_column_lineage(spark: SparkSession, source: str) -> DataFrame:
    """Trace each report column back across jobs, SQL and mappers to its source columns."""
    jobs = read_inventory(spark, source, *LINEAGE_SECTIONS, "schemas", "columns")
    return build_report_lineage(materialize(jobs))


def _build_lineage_traces(jobs: DataFrame) -> DataFrame:
    reads, writes, mappings, accesses = run_concurrently(
        jobs.sparkSession,
        lambda: materialize(_resolve_input_columns(jobs)),
        lambda: materialize(_get_output_flows(jobs)),
        lambda: materialize(_get_column_mappings(jobs)),
        lambda: materialize(_get_reads_and_sql_writes(jobs)),
    )
    sql_targets = accesses.filter("access = 'WRITE'").select("dataset")
    flow_columns = (
        reads.select(_FLOW_COLUMN_KEY)
        .union(mappings.select(_FLOW_COLUMN_KEY))
        .distinct()
    )
    written_columns = materialize(
        writes.join(flow_columns, ["path", "flow"])
        .filter("size(declared) = 0 OR array_contains(declared, name)")
        .selectExpr(*_FLOW_COLUMN_KEY, "struct(dataset, name AS column) AS src")
    )
    # Edges point from a job's output column to each input column it is derived from.
    input_columns = reads.selectExpr(
        "path", "flow || '.' || name AS flow_column", "dst"
    )
    derivations = _trace_through_mappers(written_columns, mappings).join(
        input_columns, ["path", "flow_column"]
    )
    unresolved_edges = (
        salted_join(reads.select("dst.*").distinct(), sql_targets, ["dataset"], "inner")
        .unionByName(sql_targets, allowMissingColumns=True)
        .selectExpr("struct(dataset, column) AS src", f"{_UNKNOWN_COLUMN_EXPR} AS dst")
    )
    edges = materialize(
        derivations.select("src", "dst").union(unresolved_edges).distinct()
    )

    upstream_columns = edges.selectExpr("dst AS src").distinct()
    queried_tables = accesses.filter("access = 'READ'").select("dataset")
    consumed_datasets = reads.select("dst.dataset").union(queried_tables)
    report_edges = delete_matching(
        edges.select("*", "src.dataset"), consumed_datasets, ["dataset"]
    )
    traces = shortest_distances(
        edges.join(upstream_columns, "src", "left_semi"),
        starts=report_edges.selectExpr("src AS origin", "dst AS node"),
        ends=delete_matching(upstream_columns, written_columns, ["src"]).selectExpr(
            "src AS node", "src AS goal"
        ),
    ).selectExpr(
        "origin.dataset AS report",
        "origin.column AS report_column",
        "goal.dataset AS source",
        "goal.column AS source_column",
        "distance + 1 AS jobs_crossed",
    )
    written_datasets = writes.select("dataset").union(sql_targets).distinct()
    return lookup(
        traces, written_datasets.selectExpr("dataset AS source", "*"), ["source"]
    ).selectExpr(
        *traces.columns,
        "source IS NOT NULL AND dataset IS NULL AS is_external",
        "source IS NOT NULL AS is_resolved",
    )


def _trace_through_mappers(
    written_columns: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Trace each written column ``src`` through mapper chains to every upstream ``flow_column``."""
    definition = build_definition(F.expr("flow || '.' || name"), F.array("used"))
    # Safe to collect: a job file's mappings are no larger than the file, which already fit in a row.
    mappings_by_path = mappings.groupBy("path").agg(
        F.collect_list(definition).alias("steps")
    )
    levels = traverse_dependencies(
        F.expr("array(flow || '.' || name)"), F.expr("coalesce(steps, array())")
    )
    return written_columns.join(mappings_by_path, "path", "left").select(
        "path", "src", F.explode(F.flatten(levels)).alias("flow_column")
    )


def _get_io_nodes(jobs: DataFrame, node_type: str) -> DataFrame:
    """Return input or output nodes with their ``declared`` columns and table or file name."""
    table = normalize_table_name(F.expr("""nullif(btrim(table_text, '"'), '')"""))
    file = F.expr(
        r"""'file:' || nullif(regexp_extract(file_text, r'([^/"]*)"?\s*\z'), '')"""
    )
    declared_expr = (
        "flatten(filter(schemas, s -> s.connector = 'FLOW').columns).column_name"
    )
    return (
        explode_components(jobs, ["path", "connections"])
        .filter(F.col("component_name").contains(node_type))
        .withColumn("dataset", F.coalesce(table, file))
        .withColumn(
            "declared", F.expr(f"transform({declared_expr}, name -> upper(name))")
        )
    )


def _resolve_input_columns(jobs: DataFrame) -> DataFrame:
    """Resolve each input flow column to its source columns ``dst``, or the unknown placeholder.

    A query's select items map to the declared columns by position. For a named table or file, or a
    bare ``SELECT *``, columns are matched by name.
    """
    column_refs = (
        F.when(F.expr(r"dataset IS NOT NULL OR items = array('*')"), F.array("name"))
        .when(F.expr(r"exists(items, item -> item RLIKE r'\*\s*$')"), F.lit(None))
        .when(
            F.size("items") == F.size("declared"),
            extract_column_references(F.expr("items[place]")),
        )
    )
    dataset = F.coalesce(
        "dataset", resolve_column_table(F.col("mention"), F.col("query"))
    )
    source_column = F.struct(
        "dataset", F.substring_index("mention", ".", -1).alias("column")
    )
    dst = F.when(F.col("dataset").isNotNull(), source_column).otherwise(
        F.expr(_UNKNOWN_COLUMN_EXPR)
    )
    flows = F.expr("filter(connections, c -> c.source_node = unique_name).label")
    return (
        with_column_no_pushdown(
            _get_io_nodes(jobs, "Input"), "query", normalize_query(F.col("query_text"))
        )
        .withColumns({"items": extract_select_items(F.col("query")), "flows": flows})
        .selectExpr("*", "posexplode(declared) AS (place, name)")
        .withColumn("mention", F.explode(F.coalesce(column_refs, F.array(F.lit(None)))))
        .withColumn("dataset", dataset)
        .withColumn("flow", F.explode("flows"))
        .select(*_FLOW_COLUMN_KEY, dst.alias("dst"))
    )


def _get_reads_and_sql_writes(jobs: DataFrame) -> DataFrame:
    """Return ``dataset, access`` for all table reads and for writes made by SQL statements."""
    non_output_nodes = F.expr(
        "filter(nodes, n -> NOT contains(n.component_name, 'Output'))"
    )
    return extract_table_accesses(
        jobs.withColumn("nodes", non_output_nodes), keep=()
    ).toDF("dataset", "access")


def _get_column_mappings(jobs: DataFrame) -> DataFrame:
    """Return the upstream flow columns (``used``) for each mapper output column."""
    upstream_flows = trace_upstream_flows(jobs).selectExpr(
        "path", "input AS source_flow", "flow AS used_flow"
    )
    return (
        build_mapper_lineage(jobs)
        .join(upstream_flows, ["path", "source_flow"])
        .selectExpr(
            "path",
            "output_name AS flow",
            "upper(column_name) AS name",
            "used_flow || '.' || upper(source_column) AS used",
        )
    )


def _get_output_flows(jobs: DataFrame) -> DataFrame:
    """Return each output's ``dataset`` and ``declared`` columns with every upstream ``flow``."""
    outputs = _get_io_nodes(jobs, "Output").filter("dataset IS NOT NULL")
    output_flows = outputs.join(trace_upstream_flows(jobs), ["path", "unique_name"])
    return output_flows.select("path", "dataset", "declared", "flow")
