"""Table-level lineage: the tables each job reads and writes, and the resulting job dependencies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.estate.inventory import read_inventory
from lendflow.estate.listings import explode_components
from lendflow.operators.pairs import pairs_across
from lendflow.operators.skew import salted_join

JOB_NODE_EXPR = "concat('job ', job_id)"
_TABLE_NODE_EXPR = "concat('table ', table_name)"

# Capture the name in a lookahead without consuming it, so "valid_from FROM t" still matches t.
_TABLE_NAME_LOOKAHEAD = r"\s+(?=(\w+(?:\.\w+)*+))"
_SQL_READ_PATTERN = rf"(?i)(?:FROM|JOIN){_TABLE_NAME_LOOKAHEAD}"
_SQL_WRITE_PATTERN = rf"(?i)(?:UPDATE|INSERT\s+INTO){_TABLE_NAME_LOOKAHEAD}"


def normalize_table_name(name: Column | str) -> Column:
    """Return the unqualified, uppercase table name used for comparisons."""
    return F.upper(F.substring_index(name, ".", -1))


def extract_table_accesses(
    jobs: DataFrame, keep: Sequence[str] = ("job_id",)
) -> DataFrame:
    """Return distinct rows of the ``keep`` columns, ``table_name`` and ``access`` (READ or WRITE).

    A node's table setting takes precedence when present. Table names are extracted from SQL by
    regex because it is vendor-specific SQL with embedded program code, which no parser accepts.
    """
    components = explode_components(jobs, keep).selectExpr(
        *keep,
        """nvl(btrim(table_text, '"'), '') AS setting""",
        "contains(component_name, 'Input') AS is_input",
        "contains(component_name, 'Output') AND NOT is_input AS is_output",
        "if(setting = '', nvl(query_text, ''), '') AS reading_sql",
        "if(component_name = 'tDBRow', nvl(query_text, ''), '') AS writing_sql",
    )
    table_refs = components.selectExpr(
        *keep,
        rf"""explode(map(
            'READ', if(is_input AND setting != '', array(setting),
                       filter(regexp_extract_all(reading_sql, r'{_SQL_READ_PATTERN}'),
                              name -> name NOT RLIKE r'(?i)(^|\.)DUAL$')),
            'WRITE', if(is_output AND setting != '', array(setting),
                        regexp_extract_all(writing_sql, r'{_SQL_WRITE_PATTERN}'))
        )) AS (access, names)""",
    )
    return (
        table_refs.withColumn("name", F.explode("names"))
        .select(*keep, normalize_table_name("name").alias("table_name"), "access")
        .distinct()
    )


def build_dependency_edges(writers: DataFrame, readers: DataFrame) -> DataFrame:
    """Join writes to reads on table name to build ``from_job, to_job, via_table`` edges."""
    writes = writers.filter("access = 'WRITE'").selectExpr(
        "table_name via_table", "job_id from_job"
    )
    reads = readers.filter("access = 'READ'").selectExpr(
        "table_name via_table", "job_id to_job"
    )
    edges = pairs_across(writes, reads, ["via_table"]).filter("from_job != to_job")
    return edges.select("from_job", "to_job", "via_table")


def count_edges(accesses: DataFrame) -> DataFrame:
    """Return the dependency edge count as a single row, without enumerating the edges.

    Each table contributes one edge per writer-reader pair, excluding self-loops.
    """
    return (
        accesses.groupBy("table_name", "job_id")
        .agg(
            F.expr("any(access = 'WRITE') AS writes"),
            F.expr("any(access = 'READ') AS reads"),
        )
        .groupBy("table_name")
        .agg(
            F.expr(
                "count_if(writes) * count_if(reads) - count_if(writes AND reads) AS edges"
            )
        )
        .selectExpr("nvl(sum(edges), 0) AS edges")
    )


def classify_table_roles(accesses: DataFrame) -> DataFrame:
    """Count each table's readers and writers, and classify it as source, sink or intermediate."""
    role_expr = """CASE WHEN writer_jobs = 0 THEN 'SOURCE' WHEN reader_jobs = 0 THEN 'SINK'
              ELSE 'INTERMEDIATE' END"""
    return (
        accesses.groupBy("table_name")
        .agg(
            F.expr("count_if(access = 'READ') AS reader_jobs"),
            F.expr("count_if(access = 'WRITE') AS writer_jobs"),
        )
        .withColumn("table_role", F.expr(role_expr))
    )


def build_job_table_edges(jobs: DataFrame) -> DataFrame:
    """Build a ``src, dst`` edge for each access to a table that is both written and read.

    The graph is bipartite, with jobs and tables as nodes. A table with many writers and readers,
    or a job with many tables, therefore adds one edge per access rather than one per pair.
    """
    accesses = extract_table_accesses(jobs)
    intermediate_tables = (
        classify_table_roles(accesses)
        .filter("table_role = 'INTERMEDIATE'")
        .select("table_name")
    )
    return salted_join(
        accesses, intermediate_tables, ["table_name"], "inner"
    ).selectExpr(
        "job_id",
        "access",
        f"if(access = 'WRITE', {JOB_NODE_EXPR}, {_TABLE_NODE_EXPR}) AS src",
        f"if(access = 'WRITE', {_TABLE_NODE_EXPR}, {JOB_NODE_EXPR}) AS dst",
    )


def table_access(spark: SparkSession, source: str) -> DataFrame:
    """List the tables that each job reads and writes, across all versions of the job."""
    return extract_table_accesses(read_inventory(spark, source, "settings"))


def list_referenced_tables(spark: SparkSession, source: str) -> DataFrame:
    """List every table referenced by a job, with its role: source, sink or intermediate."""
    return classify_table_roles(table_access(spark, source))
