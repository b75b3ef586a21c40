"""Score and grade mapper expressions by conversion complexity."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendflow.estate.inventory import read_inventory
from lendflow.estate.listings import explode_components
from lendflow.operators.rows import explode_with_position

MAPPER_COMPONENT = "tMap"

# Points per group of substrings, added once if the expression contains any substring in the group.
_CONSTRUCT_POINTS = {
    (".replaceAll(", ".replace("): 3,
    (".substring(",): 2,
    (".contains(", ".matches("): 3,
    ("Math.",): 3,
    ("Integer.parseInt", "(int)", "(double)"): 2,
}
# Detects routines as method calls on a capitalized name. Also matches some column names.
_ROUTINE_CALL_PATTERN = r"[A-Z][a-zA-Z]+\.\w+\("


def expression_score(text: Column) -> Column:
    """Score an expression by its constructs, branches, logical operators and length."""

    def contains_any(*substrings: str) -> Column:
        return text.rlike("|".join(map(re.escape, substrings)))

    branch_count = F.regexp_count(text, F.lit("[?]"))
    scoring_rules = [
        *(
            (contains_any(*substrings), points)
            for substrings, points in _CONSTRUCT_POINTS.items()
        ),
        (text.rlike(_ROUTINE_CALL_PATTERN), 4),
        (text.contains("?") & text.contains(":"), 5 + 3 * branch_count),
    ]
    return (
        sum(
            F.when(condition, points).otherwise(0)
            for condition, points in scoring_rules
        )
        + 2 * F.regexp_count(text, F.lit("&&|[|][|]"))
        + F.greatest((F.length(text) / 80).cast("int") - 1, F.lit(0))
    )


def explode_expressions(nodes: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per expression with ``keep_cols``, ``expression_no`` and its fields."""
    return explode_with_position(nodes, keep_cols, "expressions", "expression_no")


def score_expressions(spark: SparkSession, source: str) -> DataFrame:
    """List every output and variable expression with its conversion complexity score."""
    nodes = explode_components(read_inventory(spark, source, "expressions"))
    expressions = explode_expressions(nodes, ["path", "node_no"])
    score = expression_score(F.col("expression"))
    return expressions.drop("is_variable").withColumn("score", score)


def find_expression_hotspots(
    spark: SparkSession, source: str, *, top: int = 50
) -> DataFrame:
    """Return the ``top`` mapper output expressions, ranking long or conditional ones first."""
    nodes = explode_components(
        read_inventory(spark, source, "expressions"), ["path", "job_id"]
    )
    mappers = nodes.filter(F.col("component_name") == MAPPER_COMPONENT)
    grade_expr = """CASE WHEN length(expression) > 100 OR contains(expression, '?') THEN 1
                       WHEN length(expression) > 50 THEN 2 ELSE 3 END"""
    sort_cols = ["grade_no", "path", "node_no", "expression_no"]
    return (
        explode_expressions(mappers, ["path", "job_id", "node_no"])
        .filter("NOT is_variable")
        .withColumn("grade_no", F.expr(grade_expr))
        .orderBy(sort_cols)
        .limit(top)
        .withColumn("position", F.row_number().over(Window.orderBy(sort_cols)))
        .selectExpr(
            "position",
            "path",
            "job_id",
            "column_name",
            "expression",
            "elt(grade_no, 'High', 'Medium', 'Low') AS grade",
        )
    )
