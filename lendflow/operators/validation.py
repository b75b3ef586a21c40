"""Row validation against named rules and declared schemas."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

OnError = Literal["fail", "reject"]

# Patterns a string must match to be cast to a number or date. Spark's casts are more lenient: they
# accept "1e3", "NaN", "+7" and "2024-1-5 whatever".
_STRICT_TYPE_PATTERNS = {
    IntegralType: "-?[0-9]+",
    FractionalType: "-?[0-9]+(?:[.][0-9]+)?",
    DateType: "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


class Rule(NamedTuple):
    """A validation rule: its flag column, error code, and the condition valid rows satisfy."""

    flag: str
    code: str
    holds: Column


def validate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a flag per rule, and ``validation_errors``: the error codes, or null for a valid row.

    The codes are in rule order and each ends in a semicolon. A rule that evaluates to null fails.
    """
    flagged = df.withColumns({r.flag: F.coalesce(r.holds, F.lit(False)) for r in rules})
    error_codes = F.concat_ws(
        "", *(F.when(~F.col(rule.flag), f"{rule.code};") for rule in rules)
    )
    return flagged.withColumn("validation_errors", F.nullif(error_codes, F.lit("")))


def check_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast columns to their declared types and report any schema violation in each row.

    Returns the ``keep`` columns, the declared columns, a ``reason`` and the ``column_name`` of the
    first field with that error. ``MISSING_VALUE`` (a null in a required field) takes precedence
    over ``BAD_TYPE`` (a failed cast). ``reason`` and ``column_name`` are null for a valid row.
    """
    input_types = {field.name.lower(): field.dataType for field in df.schema}
    missing_cols = [
        name for name in schema.fieldNames() if name.lower() not in input_types
    ]
    if missing_cols:
        raise ValueError(f"declared columns are absent from the input: {missing_cols}")

    cast_exprs = {
        field.name: _strict_cast_sql(field, input_types[field.name.lower()])
        for field in schema
    }
    null_checks = [
        f"if(`{f.name}` IS NULL, '{f.name}', NULL)" for f in schema if not f.nullable
    ]
    type_checks = [
        f"if(`{name}` IS NOT NULL AND {cast_sql} IS NULL, '{name}', NULL)"
        for name, cast_sql in cast_exprs.items()
        if cast_sql != f"`{name}`"
    ]
    checked = df.selectExpr(
        *keep,
        *(f"{cast_sql} AS `{name}`" for name, cast_sql in cast_exprs.items()),
        f"coalesce({', '.join([*null_checks, 'string(NULL)'])}) AS _missing",
        f"coalesce({', '.join([*type_checks, 'string(NULL)'])}) AS _mistyped",
    )
    return checked.selectExpr(
        "* EXCEPT (_missing, _mistyped)",
        """CASE WHEN _missing IS NOT NULL THEN 'MISSING_VALUE'
                WHEN _mistyped IS NOT NULL THEN 'BAD_TYPE' END AS reason""",
        "coalesce(_missing, _mistyped) AS column_name",
    )


def route_rejects(
    checked: DataFrame, on_error: OnError, identify_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame with ``reason`` and ``column_name`` columns into valid and rejected rows.

    With ``on_error="fail"``, reading an invalid row from either output fails the job. The error
    identifies the row only by its ``identify_by`` columns, to keep PII out of the logs.
    """
    if on_error not in ("fail", "reject"):
        raise ValueError(f"on_error is 'fail' or 'reject', not {on_error!r}")
    is_valid = F.col("reason").isNull()
    if on_error == "fail":
        error_message = F.concat_ws(
            " ", "reason", "column_name", F.lit("in row"), *identify_by
        )
        is_valid = F.when(is_valid, True).otherwise(F.raise_error(error_message))
    return checked.filter(is_valid).drop("reason", "column_name"), checked.filter(
        ~is_valid
    )


def enforce_schema(
    df: DataFrame, schema: StructType, on_error: OnError = "fail"
) -> tuple[DataFrame, DataFrame]:
    """Return rows that conform to ``schema``, and rejects as ``reason, column_name, record``."""
    with_raw_record = df.selectExpr("*", "to_json(struct(*)) AS _record")
    checked = check_schema(with_raw_record, schema, keep=["_record"])
    valid, rejected = route_rejects(
        checked, on_error, identify_by=schema.fieldNames()[:1]
    )
    return valid.drop("_record"), rejected.selectExpr(
        "reason", "column_name", "_record AS record"
    )


def _strict_cast_sql(field: StructField, source_type: DataType) -> str:
    """Build SQL that casts a column to its declared type, returning null for invalid values."""
    column_sql = f"`{field.name}`"
    target_type = field.dataType
    if source_type == target_type:
        return column_sql
    if isinstance(source_type, StringType):
        for type_class, pattern in _STRICT_TYPE_PATTERNS.items():
            if isinstance(target_type, type_class):
                column_sql = (
                    rf"if({column_sql} RLIKE r'\A *{pattern} *\z', {column_sql}, NULL)"
                )
    elif isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        column_sql = f"if({column_sql} % 1 = 0, {column_sql}, NULL)"
    return f"try_cast({column_sql} AS {target_type.simpleString()})"
