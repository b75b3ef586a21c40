"""Analyze the context parameters, routines and table columns declared by jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.estate.access import normalize_table_name
from lendflow.estate.inventory import (
    parse_job_files,
    read_inventory,
    read_job_files,
    split_malformed,
)
from lendflow.estate.listings import explode_components
from lendflow.operators.rows import with_column_no_pushdown
from lendflow.operators.skew import with_group_size
from lendflow.sources.storage import Folder, materialize

# Routines that ship with the design tool and do not need to be converted.
BUILTIN_ROUTINES = (
    "DataOperation",
    "Numeric",
    "StringHandling",
    "StudioDate",
    "StudioString",
    "StudioStringUtil",
)

# Matches leaf elements that cannot reference a context parameter, even in escaped form.
# These make up most of a job file.
_LEAF_WITHOUT_CONTEXT_PATTERN = (
    r"""<\w(?![^<]*?(?:context\.|&#))(?:[^"'<>/]++|"[^"<]*+"|'[^'<]*+')*+/>"""
)


def custom_routines(builtin_routines: Sequence[str]) -> Column:
    """Return a job's custom routine names in document order, including duplicates."""
    return F.filter("routines", lambda name: ~name.isin(*builtin_routines))


def find_shared_parameters(jobs: DataFrame) -> DataFrame:
    """Return ``parameter_name, job_id, job_count`` for parameters declared by multiple jobs."""
    name_expr = "explode(flatten(contexts.parameters).parameter_name) AS parameter_name"
    declarations = (
        jobs.selectExpr(name_expr, "job_id")
        .filter("parameter_name IS NOT NULL")
        .distinct()
    )
    return with_group_size(declarations, ["parameter_name"], "job_count", at_least=2)


def get_routine_usage(
    jobs: DataFrame, builtin_routines: Sequence[str] = BUILTIN_ROUTINES
) -> DataFrame:
    """Return ``routine_name, job_id, job_count`` for each custom routine and declaring job."""
    names = F.explode(custom_routines(builtin_routines))
    declarations = jobs.select(names.alias("routine_name"), "job_id")
    return with_group_size(declarations.distinct(), ["routine_name"], "job_count")


def shared_parameters(spark: SparkSession, source: str) -> DataFrame:
    """List context parameters declared by multiple jobs, along with those jobs."""
    jobs = read_inventory(spark, source, "contexts").select("job_id", "contexts")
    return find_shared_parameters(materialize(jobs))


def routine_usage(
    spark: SparkSession,
    source: str,
    *,
    builtin_routines: Sequence[str] = BUILTIN_ROUTINES
) -> DataFrame:
    """List the jobs that declare each custom routine, whether or not they call it."""
    jobs = read_inventory(spark, source, "routines").select("job_id", "routines")
    return get_routine_usage(materialize(jobs), builtin_routines)


def find_unused_parameters(spark: SparkSession, source: str) -> DataFrame:
    """Find parameters that a job file declares but never references in a node attribute."""
    jobs, _ = split_malformed(
        parse_job_files(read_job_files(Folder(spark, source)), ["contexts"])
    )
    names = F.expr("flatten(contexts.parameters).parameter_name")
    unused_names = F.filter(
        F.array_distinct("names"),
        lambda name: ~_is_parameter_referenced(name, F.col("values")),
    )
    declaration_count_expr = (
        "size(filter(names, name -> name = parameter_name)) AS declarations"
    )
    return (
        with_column_no_pushdown(
            jobs, "values", _extract_context_attributes(F.col("xml"))
        )
        .withColumn("names", names)
        .withColumn("parameter_name", F.explode(unused_names))
        .filter("parameter_name != ''")
        .selectExpr("path", "parameter_name", declaration_count_expr)
    )


def find_schema_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find table columns that job files declare with different types or lengths."""
    jobs = read_inventory(spark, source, "settings", "schemas", "columns")
    declarations = (
        explode_components(jobs, ["job_id"])
        .selectExpr(
            "job_id",
            """btrim(table_text, '"') AS target""",
            "inline(flatten(filter(schemas, s -> s.connector = 'FLOW').columns))",
        )
        .filter("target != '' AND column_name IS NOT NULL")
        .select(
            "job_id",
            normalize_table_name("target").alias("table_name"),
            F.upper("column_name").alias("column_name"),
            F.expr("nvl(column_type, '') AS type"),
            F.expr(
                "concat(nvl(column_type, ''), '(', nvl(column_length, ''), ')') AS form"
            ),
        )
    )
    return (
        declarations.groupBy("table_name", "column_name")
        .agg(
            F.expr("array_sort(collect_set(form)) AS forms"),
            F.expr("count(DISTINCT job_id) AS jobs"),
            F.expr("min(type) != max(type) AS type_conflict"),
        )
        .filter("size(forms) > 1")
        .withColumn("forms", F.array_join("forms", ","))
    )


def _extract_context_attributes(xml: Column) -> Column:
    """Extract node attribute values, at any depth, that reference a context parameter.

    References can appear in elements that the inventory does not model, so the nodes are reparsed
    without a fixed schema and converted to JSON, where attribute keys are prefixed with "@".
    """
    pruned_xml = F.regexp_replace(xml, _LEAF_WITHOUT_CONTEXT_PATTERN, "")
    nodes_json = F.to_json(
        F.from_xml(pruned_xml, "node array<variant>", {"attributePrefix": "@"})
    )
    quoted_values = F.regexp_extract_all(
        nodes_json, F.lit(r'[{,]"@[^"]*+":("(?:[^"\\]++|\\.)*+")')
    )
    context_values = F.filter(quoted_values, lambda value: value.contains("context."))
    return F.from_json(
        F.format_string("[%s]", F.concat_ws(",", context_values)), "array<string>"
    )


def _is_parameter_referenced(name: Column, values: Column) -> Column:
    """Check whether any value references ``context.<name>``, excluding prefix-only matches."""
    escaped_name = F.regexp_replace(name, r"\p{Punct}", r"\\$0")
    pattern = F.format_string(r"context\.%s(?!\w)", escaped_name)
    return F.exists(values, lambda value: F.regexp_like(value, pattern))
