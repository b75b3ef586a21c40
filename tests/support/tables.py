"""Helpers for creating, writing and comparing small test tables."""

import csv
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendflow.sources.catalog import Table
from lendflow.specs import load_spec_sql


def create_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)


def write_table(folder: Path, table: Table, rows: Iterable[Mapping]) -> str:
    """Write rows as a Parquet input table, filling missing columns with nulls."""
    schema = to_arrow_schema(table.schema.toNullable())
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), folder / f"{table.name}.parquet"
    )
    return str(folder)


def read_records(source: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{source}/{table_name}.parquet").to_pylist()


def read_report_records(report_dir: Path, delimiter: str = ",") -> list[dict]:
    """Read the records from a published report's CSV part files without Spark."""
    records = []
    for part_path in sorted(report_dir.glob("part-*")):
        with open(part_path, newline="", encoding="utf-8") as file:
            records += csv.DictReader(file, delimiter=delimiter)
    return records


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match, ignoring order but counting duplicates.

    Doubles are compared to 12 significant digits.
    """
    actual_counts = _to_multiset(actual)
    expected_counts = _to_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"unexpected: {extra[:5]}\nmissing: {missing[:5]}"


def query(source: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for path in Path(source).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(sql)


def assert_matches_spec(actual_df: DataFrame, source: str, spec_name: str) -> None:
    expected = query(source, load_spec_sql(spec_name))
    assert actual_df.columns == expected.columns
    assert_same_rows(actual_df, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _to_multiset(data: DataFrame | Iterable) -> Counter:
    rows = collect_rows(data) if isinstance(data, DataFrame) else data
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return f"{value + 0.0:.12g}"
    return repr(value) if isinstance(value, list | dict) else value
